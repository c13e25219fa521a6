"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the SparkSession, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns. Null text is treated as empty, null ids
sort last, and a null source is treated as a distinct source. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.llm import mixing, queries, simhash, substrings
from tillbook.llm.documents import apply_preserving_columns
from tillbook.session import get_session
from tillbook.sources.scratch import loop_scope, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`."""
    model = queries.fit_production_toxicity_model(spark, sf_dir)
    is_clean = col("score") < queries.SCORE_THRESHOLD
    return apply_preserving_columns(docs, lambda df: model.score(df).filter(is_clean))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping the document with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 20+ words, keeping the first occurrence. No rows are dropped."""
    window_size = substrings.WINDOW_WORDS
    return apply_preserving_columns(
        docs, lambda df: substrings.remove_repeats(df, longest=window_size)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget, returning one row per sampled document per epoch."""
    return apply_preserving_columns(
        docs, lambda df: mixing.apply_mix_plan(queries.plan_production_mix(df))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token ids, plus digests of the ids and the decoded text."""
    return queries.with_round_trip_digests(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    with loop_scope(spark) as start_iteration:
        for _, stage in STAGES:
            start_iteration()
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder of corpus tables")
    parser.add_argument("output", help="a new folder for the tokenized mix")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)
