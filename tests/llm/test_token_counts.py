import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm import corpora
from tillbook.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER, tokenizer_path
from tillbook.llm.token_counts import count_tokens


def make_reference_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER, "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library(unusual_spark, tmp_path, name):
    rows = corpora.make_edge_case_rows()
    reference_count = make_reference_counter(tokenizer_path(name))
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(unusual_spark, rows)
    )
    expected = [
        (n, len((text or "").encode()), reference_count(text or ""), False)
        for n, text in rows
    ]
    assert_same_rows(
        count_tokens(docs, tokenizer_path(name), str(tmp_path)).collect(), expected
    )


def test_only_distinct_cache_misses_are_appended(spark, tmp_path):
    def count_with_cache(texts, name=COUNTING_TOKENIZER):
        docs = corpora.create_documents_df(spark, list(enumerate(texts)))
        counts = sorted(
            count_tokens(docs, tokenizer_path(name), str(tmp_path)).collect()
        )
        return [row.cached for row in counts], spark.read.parquet(str(tmp_path)).count()

    assert count_with_cache(["a b", " a\n\tb ", "a b", "c"]) == ([False] * 4, 2)
    assert count_with_cache(["a  b", "d"]) == ([True, False], 3)
    assert count_with_cache(["c", "d"]) == ([True, True], 3)
    # This tokenizer has its own cache entries and is whitespace-sensitive.
    assert count_with_cache(["a b", "a  b"], ENCODING_TOKENIZER) == ([False, False], 5)
    assert len(list(tmp_path.glob("tokenizer=*/run=*"))) == 3


def test_cached_count_is_used_instead_of_encoding(spark, tmp_path):
    docs = corpora.create_documents_df(spark, [(1, "some words")])
    path = tokenizer_path(COUNTING_TOKENIZER)
    count_tokens(docs, path, str(tmp_path))
    # Simulate a concurrent run by appending a second, fake cache entry for the same text.
    entries = spark.read.parquet(str(tmp_path))
    fake_entries = entries.selectExpr(
        "tokenizer", "'other' AS run", "digest", "-5L AS n_tokens"
    )
    fake_entries.write.mode("append").partitionBy("tokenizer", "run").parquet(
        str(tmp_path)
    )
    assert count_tokens(docs, path, str(tmp_path)).collect() == [(1, 10, -5, True)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    path = tokenizer_path(COUNTING_TOKENIZER)
    assert (
        count_tokens(
            corpora.create_documents_df(spark, []), path, str(tmp_path / "new")
        ).collect()
        == []
    )
