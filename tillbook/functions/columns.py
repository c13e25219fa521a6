"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, struct


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each expression with its keyword name."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Explode each input row into one row per record. Records must share the same field names."""
    return inline(array(*[struct(*alias_columns(**record)) for record in records]))


def single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from the given constant expressions."""
    return spark.range(0, 1, numPartitions=1).select(*alias_columns(**columns))


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer can treat as an empty relation."""
    return (
        single_row_df(spark, row=expr(f"CAST(NULL AS STRUCT<{schema}>)"))
        .select("row.*")
        .limit(0)
    )
