"""Shuffles whose partition count scales with the row count.

With the session's fixed number of partitions, the hash table or sort buffer of a task grows with
the input until it spills.
"""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession

ROWS_PER_TASK = 500_000


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Estimate the number of tasks for a row count, with a minimum of one per core."""
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def estimate_tasks_for_table(materialized_df: DataFrame) -> int:
    """Estimate the number of tasks from a table's row count. The table should be cheap to count."""
    return estimate_task_count(materialized_df.sparkSession, materialized_df.count())


def repartition_and_group(
    rows: DataFrame, num_partitions: int, *keys: str
) -> GroupedData:
    """Repartition and group by high-cardinality keys, with nearly as many groups as rows.

    Rows are shuffled before aggregation, so a task holds only its own partition's groups rather
    than those of a whole input split. All rows of a group stream through a single task.
    """
    return rows.repartition(num_partitions, *keys).groupBy(*keys)
