import random

import pyarrow as pa
import pytest

from tests.llm import corpora
from tillbook.llm import arrays


@pytest.mark.parametrize("length", [1, 2, 5, 40, 10_000])
def test_hashes_uniquely_identify_windows_across_chunk_boundaries(monkeypatch, length):
    monkeypatch.setattr(arrays, "HASHED_AT_ONCE", 7)
    text = " ".join(
        [corpora.generate_text(random.Random(20), 150), *corpora.EDGE_CASE_TEXTS[1:]]
        * 3
    )
    words = corpora.split_on_whitespace(text)
    windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    for word_hashes in arrays.split_words(pa.array([text])).hashes(lanes=2):
        hashes = arrays.window_hashes(word_hashes, length).tolist()
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )
