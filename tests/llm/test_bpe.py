import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm import corpora
from tillbook.llm import arrays, bpe
from tillbook.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER, tokenizer_path


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(ENCODING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_encode_matches_reference_tokenizer_on_edge_cases(path, library, monkeypatch):
    monkeypatch.setattr(arrays, "MEMO_BYTES", 1_500_000)
    rng = random.Random(12)
    parts = [
        *"aaeeln0019.=-_*'",
        "'s",
        "'ll",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x0b",
    ]
    parts += [*"\x1c\x85\xa0   　é«“中😀\U00031350", "<|endoftext|>", "<|", "ing"]
    tokens = [
        library.decode([token_id]) for token_id in range(library.get_vocab_size())
    ]
    batches = [
        ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)],
        ["".join(rng.choices(tokens, k=4)).replace(" ", "") for _ in range(10_000)],
        [part * n for part in parts for n in range(1, 70)],
        tokens,
        [
            f"a{chr(codepoint)}b {chr(codepoint)}?! x{chr(codepoint)}."
            for codepoint in range(0x530)
        ],
        [""],
    ]
    encoder = bpe.TextEncoder(bpe.read_vocabulary(path))
    for texts in batches:
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_trie_encoder_visits_shared_prefix_once(path):
    encoder = bpe.TrieEncoder(bpe.read_vocabulary(path))
    encoder.encode(pa.array(["token", "tokens", "tokenizer", "token", "tokenized"]))
    assert encoder.visited_nodes == len("token" + "s" + "izer" + "d")


def test_edge_case_rows_round_trip(spark, path, library):
    rows = corpora.make_edge_case_rows()
    encoded_df = bpe.encode(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows)), path
    )
    decoded_df = encoded_df.withColumn(
        "back", bpe.decode_token_ids(col("token_ids"), path)
    )
    result = bpe.round_trip(decoded_df, path).collect()
    assert len(result) == len(rows)
    corpora.assert_conflicting_columns_preserved(result, ["token_ids"])
    for row in result:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.packed_ids == struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)
        assert row.back == row.decoded_text == (row.text or "")
    assert bpe.encode(corpora.create_documents_df(spark, []), path).collect() == []


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(spark, path, library):
    rng = random.Random(13)
    id_lists = [
        rng.choices([*range(300), 50_256, 60_000], k=i % 12) for i in range(400)
    ]
    rows = [(ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists]
    rows += [(None, ""), ([None, -1, 64], "a")]
    df = spark.createDataFrame(rows, "ids array<int>, t string")
    result = df.withColumn("back", bpe.decode_token_ids(col("ids"), path)).collect()
    assert [row.back for row in result] == [row.t for row in result]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(tokenizer_path(COUNTING_TOKENIZER))
