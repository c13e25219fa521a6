"""Normalisation of manually entered product codes and names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, pandas_udf, regexp_replace, trim


def tidy(text: Column | str) -> Column:
    """Normalise to Unicode NFC, uppercase, and trim and collapse whitespace; return null if empty.

    Spark has no Unicode normaliser and its ``upper`` depends on the JVM locale, so those two steps
    run in a pandas UDF. Apply this to distinct values rather than to every row.
    """

    @pandas_udf("string")
    def to_nfc_upper(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.upper()

    normalised = trim(regexp_replace(to_nfc_upper(text), r"[ \t\r\n]+", " "))
    return nullif(normalised, lit(""))
