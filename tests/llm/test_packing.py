"""Test token ids against the reference tokenizer, and that both packing strategies are lossless."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from axlehouse.llm import token_ids
from axlehouse.llm.queries import packed_token_matrices, related_sequences
from axlehouse.llm.retrieval_packing import Bm25Index, pack_by_retrieval
from axlehouse.llm.term_statistics import TermStatistics, term_counts
from axlehouse.llm.token_ids import DocumentTokenizer, tokenizer_path
from axlehouse.llm.token_matrices import (
    PackedShard,
    best_fit_decreasing,
    read_pieces,
    write_token_matrices,
)
from tests.llm.support import EDGE_CASE_ROWS, VOCABULARY, documents, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZé.,' \n\t\r\x1c\x85\xa0 \u3000\u0301Σ7中\U0001f69a\uffff",
    "'s",
    "word",
]
FRAGMENTS += ["<|endoftext|>", " ", " "]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(
        spark, tokenizer_path(WORD_BPE), 2, literal_specials=False
    )


def reference_token_ids(texts, name=WORD_BPE, end_id=2) -> list[list[int]]:
    reference = Tokenizer.from_file(tokenizer_path(name))
    return [
        reference.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def sequence_lengths(pieces, width: int) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        assert 0 < piece.length <= width - piece.offset
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def assert_each_token_packed_once(pieces, rows) -> None:
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, len(ids), position, token)
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for position, token in enumerate(ids)
    )


@pytest.mark.parametrize(("name", "literal"), [(WORD_BPE, False), (BYTE_BPE, True)])
def test_piecewise_tokenization_matches_reference(spark, name, literal):
    doc_tokenizer = DocumentTokenizer.load(spark, tokenizer_path(name), 2, literal)
    reference = Tokenizer.from_file(tokenizer_path(name))
    reference.encode_special_tokens = literal
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)]
    actual = doc_tokenizer.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert actual[i].tolist() == [
            *reference.encode(text, add_special_tokens=False).ids,
            2,
        ], text


def test_full_word_cache_does_not_change_token_ids(monkeypatch, tokenizer):
    monkeypatch.setattr(token_ids, "CACHED_PIECES", 50)
    texts = [generate_text(seed % 7, 100) for seed in range(20)]
    assert [
        tokenizer.encode(pa.array([text]))[0].tolist() for text in texts
    ] == reference_token_ids(texts)


@settings(deadline=None, derandomize=True)
@given(st.data(), st.sampled_from([1, 7, 16]))
def test_segment_tree_finds_best_fit(data, width):
    lengths = data.draw(st.lists(st.integers(1, width), max_size=40))
    rows, offsets = best_fit_decreasing(lengths, width)
    row_sizes = Counter()
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        candidate_sizes = [
            size for size in row_sizes.values() if size + lengths[piece] <= width
        ]
        assert (
            offsets[piece] == row_sizes[rows[piece]] == max(candidate_sizes, default=0)
        )
        row_sizes[rows[piece]] += lengths[piece]


def test_matrices_store_all_tokens_with_boundaries_and_positions(
    spark, tmp_path, tokenizer
):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 3 * n)) for n in range(60)]
    output_dir = tmp_path / "with space"
    write_token_matrices(
        documents(spark, rows), str(output_dir), tokenizer, 100, shard_tokens=1000
    )
    pieces = read_pieces(spark, str(output_dir)).collect()
    assert_each_token_packed_once(pieces, rows)
    assert np.mean(sequence_lengths(pieces, 100)) > 98
    assert all(
        piece.length == min(100, piece.doc_tokens - piece.start) for piece in pieces
    )

    shards = {
        path.name: PackedShard.load(str(path))
        for path in (output_dir / "shards").iterdir()
    }
    lengths_by_row = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        lengths_by_row[piece.shard, piece.row].append(piece.length)
    for (name, row), lengths in lengths_by_row.items():
        positions = [
            i for length in [*lengths, 100 - sum(lengths)] for i in range(length)
        ]
        assert shards[name].boundaries(row).tolist() == [0, *np.cumsum(lengths)]
        assert shards[name].position_ids(row).tolist() == positions
        assert set(shards[name].ids[row, sum(lengths) :]) <= {2}
    assert {shard.ids.dtype.name for shard in shards.values()} == {"uint16"}
    with pytest.raises(AnalysisException, match="exists"):
        write_token_matrices(documents(spark, rows), str(output_dir), tokenizer)


def test_index_scores_match_bm25_formula(spark):
    corpus = [
        random.Random(n).choices(VOCABULARY[: 5 + 9 * n], k=2 * n) for n in range(40)
    ]
    texts = [" ".join(words) for words in corpus]
    statistics = TermStatistics.of(documents(spark, list(enumerate(texts))))
    avg_doc_length = statistics.terms / statistics.documents
    index = Bm25Index(
        *term_counts(pa.array(texts)), statistics.rarity(), avg_doc_length
    )

    def score_term(term: str, doc: list[str]) -> float:
        doc_freq = sum(term in words for words in corpus)
        idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / 39)
        return idf * 2.2 * doc.count(term) / (doc.count(term) + length_norm)

    for query_id in (0, 3, 39):
        expected = [
            sum(score_term(term, doc) for term in set(corpus[query_id]))
            for doc in corpus
        ]
        assert index.scores(query_id) == pytest.approx(expected, rel=1e-4)


def test_packs_related_documents_into_same_sequence(spark, tokenizer):
    def make_topic_text(n: int) -> str:
        return " ".join(
            random.Random(n).choices(VOCABULARY[1000 * (n % 8) :][:60], k=40)
        )

    docs = documents(
        spark, [(n, f"{generate_text(n, 30)} {make_topic_text(n)}") for n in range(160)]
    )
    pieces = (
        pack_by_retrieval(docs, tokenizer, 1024)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    pairs = [
        (a, b) for a, b in zip(pieces, pieces[1:]) if a.sequence_id == b.sequence_id
    ]
    assert np.mean([a.doc_id % 8 == b.doc_id % 8 for a, b in pairs]) > 0.85
    assert all(a.score >= b.score for a, b in pairs if a.offset)
    assert all((piece.score is None) == (piece.offset == 0) for piece in pieces)


def test_distributes_duplicates_across_shards_without_loss(
    spark, without_broadcasts, tokenizer
):
    rows = (
        EDGE_CASE_ROWS
        + [(n, generate_text(1, 300)) for n in range(150)]
        + [(7, generate_text(2, 300))] * 150
    )
    pieces = pack_by_retrieval(documents(spark, rows), tokenizer, 256, 50_000).collect()
    assert_each_token_packed_once(pieces, rows)
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert max(docs_per_shard.values()) < 50
    assert sum(length < 256 for length in sequence_lengths(pieces, 256)) <= len(
        docs_per_shard
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_packing_handles_empty_input_and_null_text(spark, tmp_path, tokenizer, rows):
    write_token_matrices(documents(spark, rows), str(tmp_path), tokenizer)
    assert_each_token_packed_once(read_pieces(spark, str(tmp_path)).collect(), rows)
    assert_each_token_packed_once(
        pack_by_retrieval(documents(spark, rows), tokenizer).collect(), rows
    )


@pytest.mark.parametrize(
    ("query", "name", "end_id", "width"),
    [
        (related_sequences, WORD_BPE, 2, 4096),
        (packed_token_matrices, BYTE_BPE, 50256, 2048),
    ],
)
def test_packs_sample_corpus_losslessly(spark, sample, query, name, end_id, width):
    docs = spark.read.parquet(f"{sample}/documents.parquet").collect()
    ids = dict(
        zip(
            (d.doc_id for d in docs),
            reference_token_ids((d.text for d in docs), name, end_id),
        )
    )
    pieces = query(spark, sample).collect()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        token_counts[piece.doc_id] += piece.length
        expected_ids = ids[piece.doc_id][piece.start : token_counts[piece.doc_id]]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert np.mean(sequence_lengths(pieces, width)) > 0.99 * width
