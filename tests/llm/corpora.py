"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Leading and  trailing\t\twhite space \n\n",
    "no break em\u0085next\x1cseparator   wide　  end",
    "ÀÉÎ İstanbul ΟΔΟΣ Straße é J̌ ́mark 中文 文本。 😀 👩‍👩‍👧 \x00nul",
    "it's we'll I'M 12345 3.14 a<|endoftext|>b \n\n<|endoftext|> <|ENDOFTEXT|> <|startoftext|>",
    "line\r\nline\r\nline\n\n\nlast\n\n",
    "a" * 5_000,
]
# Names of the output and intermediate columns used by the operators.
CONFLICTING_COLUMNS = (
    "score passages matches licenses token_ids n_tokens n_words kept label id text_hash start "
    "block fingerprint root digest size taken weight epoch _record _key _salt _range _source _plan "
    "_repeats _had_text _scan _our_id _their_id _length _3 dotted.name"
).split()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "ith", "bra"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(
        w + "." * (i % 11 == 10 or i == n_words - 1) for i, w in enumerate(words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def make_edge_case_rows(
    long_text_words: int = 70_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, duplicate rows and ids, and null ids."""
    rng = random.Random(3)
    duplicate_text = generate_text(rng, 70)
    extra_rows = [
        (50, generate_text(rng, long_text_words)),
        (51, duplicate_text),
        (51, duplicate_text),
        (51, generate_text(rng, 60)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, duplicate_text),
        (None, generate_text(rng, 65)),
        (None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in docs.columns}
    )


def assert_conflicting_columns_preserved(
    rows: list, overwritten_columns: list[str]
) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )


def run_sql(query: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
