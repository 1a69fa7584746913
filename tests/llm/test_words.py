"""Tests for the tokenizer and shared DataFrame helpers."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskdesk.llm import frames
from riskdesk.llm.frames import lookup, sum_arrays
from riskdesk.llm.words import Tokenizer, WordCache
from riskdesk.workspace import create_small_dataframe
from tests.comparison import get_query_plan, collect_sorted_rows

CHARACTERS = "abAB1é́ßЖ日本の \n\0_-.😀"


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(CHARACTERS, max_size=30), max_size=8),
    st.integers(1, 400),
)
def test_tokens_and_hashes_are_independent_of_chunk_size(texts, chunk_bytes):
    tokens, hash_by_word = [], {}
    for _, words in Tokenizer(chunk_bytes).chunks(pa.array(texts, pa.string())):
        for text_idx in range(words.texts):
            word_indices = range(*words.bounds[text_idx : text_idx + 2])
            tokens.append([words.spell(word_idx) for word_idx in word_indices])
            for word_idx in word_indices:
                word_hash = words.hashes[word_idx]
                assert (
                    hash_by_word.setdefault(words.spell(word_idx), word_hash)
                    == word_hash
                )
    pattern = r"(?V1)[日本の]|[[\p{L}\p{N}\p{M}]--[日本の]]+"
    assert tokens == [regex.findall(pattern, (text or "").lower()) for text in texts]
    assert len(set(hash_by_word.values())) == len(hash_by_word)


def test_invalid_utf8_bytes_act_as_word_delimiters():
    # Synthetic corrupt text.
    ((_, words),) = Tokenizer().chunks(pa.array([b"ab\xffcd"]).view(pa.string()))
    assert [words.spell(0), words.spell(1)] == ["ab", "cd"]


def test_undersized_word_cache_returns_correct_values():
    def get_word_lengths(words, indices):
        return (words.ends - words.starts)[indices, None]

    cache = WordCache(get_word_lengths, np.zeros(1, np.int64), size=32)
    words = Tokenizer().split(
        [" ".join("x" * length for length in [*range(1, 30)] * 2)]
    )
    for _ in range(2):
        assert cache(words)[:, 0].tolist() == [*range(1, 30)] * 2


@pytest.mark.parametrize(
    "limit", [frames.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_lookup_matches_null_and_hot_keys_with_either_join_strategy(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = create_small_dataframe(
        spark, [(7, "hot"), (None, "none"), (1, "one")], "key long, label string"
    )
    joined_df = lookup(df, F.col("key"), lookup_df, "found", salt_by="id")
    counts = collect_sorted_rows(joined_df.groupBy("found.label").count())
    assert counts == [(None, 298), ("hot", 301), ("none", 300), ("one", 1)]
    assert ("hashpartitioning" in get_query_plan(joined_df)) <= (limit == 0)


def test_multi_slice_arrays_are_summed_across_partitions(spark):
    def compute_histogram(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return np.bincount(np.array(ids, int) % 10_000, minlength=20_000)

    total = sum_arrays(
        spark.range(30_000, numPartitions=7), compute_histogram, (2, 10_000)
    )
    assert (total[0] == 3).all() and not total[1].any()
