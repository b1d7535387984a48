"""Tests for the array helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from axlehouse.llm import tasks
from axlehouse.llm.words import join_words, rolling_hashes, split_terms, split_words

TEXTS = st.lists(
    st.text(st.sampled_from("aB é\t\n\x0b\x0c\r\x1c\x85\xa0.\U0001f69a"), max_size=12)
)


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(0, 2))
def test_splits_words_on_ascii_whitespace(texts, slice_start):
    words, offsets = split_words(pa.array(texts, pa.string())[slice_start:])
    expected = [
        " ".join(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in texts[slice_start:]
    ]
    assert join_words(words, offsets).to_pylist() == expected


def test_split_terms_lowercases_and_strips_punctuation():
    terms, vocabulary = split_terms(
        pa.array(["skipped", "“Été”—OK,\xa0x2!", "", "中文。字"])[1:]
    )
    actual = [vocabulary.take(terms[row]).to_pylist() for row in range(3)]
    assert actual == [["été", "ok", "x2"], [], ["中文", "字"]]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.integers(1, 5))
def test_rolling_hashes_match_polynomial_reference(values, width):
    base = 0x9E3779B97F4A7C15
    expected = [
        sum(
            value * base**n
            for n, value in enumerate(values[start : start + width][::-1])
        )
        % 2**64
        for start in range(len(values) - width + 1)
    ]
    assert rolling_hashes(np.array(values, np.uint64), width, base).tolist() == expected


def test_split_batch_bounds_chunk_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 10)
    texts = ["abcd", None, "efgh", "x" * 35, "", "ijkl", "mnop", "qrst"]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in tasks.split_batch(batch)]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 10 for chunk in chunks)


def test_sums_arrays_across_tasks(spark):
    shape = (3, tasks.SLICE_LENGTH - 1)

    def compute_partial_sum(chunk):
        partial_sum = np.zeros(shape)
        partial_sum[2, chunk["id"].to_numpy()] = partial_sum[0, 0] = 1
        yield tasks.to_slices(partial_sum)

    partial_sums = tasks.map_chunks(
        spark.range(100, numPartitions=4), compute_partial_sum, tasks.SLICE_SCHEMA
    )
    total = tasks.sum_slices(partial_sums, shape, np.float64)
    assert (total[0, 0], total[2, :100].sum(), total.sum()) == (4, 100, 104)
