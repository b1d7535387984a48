"""Pack related documents into the same training sequence using BM25 retrieval.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context
Utilization" (2023). Greedy packing is sequential, so the corpus is partitioned into equal-sized
shards that are indexed and packed in parallel. Documents that share terms are co-located, and all
shards score with corpus-wide term statistics.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    floor,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from axlehouse.llm.corpus import KEY, select_keyed_text
from axlehouse.llm.tasks import (
    SLICE_SCHEMA,
    Columns,
    split_batch,
    map_groups,
    map_partitions,
)
from axlehouse.llm.term_statistics import (
    BUCKET_BITS,
    BUCKETS,
    TermStatistics,
    TermAccumulator,
    term_counts,
)
from axlehouse.llm.token_ids import DocumentTokenizer
from axlehouse.llm.words import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    concat_ragged,
    utf8_bytes,
)
from axlehouse.operators.joins import lookup_join
from axlehouse.storage import materialize

WINDOW_TOKENS = 4096
SHARD_BYTES = 6 * 1024**2

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Per-document overhead added to the text size, which also bounds the number of rows in a shard.
_ROW_BYTES = 256
_FAMILIES = 1024
_BUCKETS_PER_SHARD = 32
# Terms in more than this fraction of a shard's documents store their postings as a dense row.
_DENSE_SHARE = 1 / 12


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    window_tokens: int = WINDOW_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize the documents, split the token ids into pieces and pack them into sequences.

    Each sequence starts with a seed document whose terms form the query. The shard's unused
    documents follow in descending ``score`` order. A document that overflows is split and its
    remainder seeds the next sequence, so only the last sequence of a shard needs padding.

    Each output row is a piece with ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the token ``ids`` as little-endian 32-bit integers, its ``sequence_id``
    and ``offset`` in that sequence, and its ``score``, which is null for a seed.

    Null or empty text is encoded as just the end token, and long text spans multiple sequences.
    All rows are packed, including those with null or duplicate ids. Score ties are broken by id,
    nulls last. Empty input yields empty output, and other columns are ignored.
    """
    schema = f"doc_id long, text string, route long, bytes long, {SLICE_SCHEMA}"
    texts = select_keyed_text(docs).select("doc_id", "text")
    profile = materialize(
        map_partitions(texts, _profile_documents, schema), "routed-texts"
    )
    statistics = TermStatistics.from_tallies(
        profile.select("slice", "numbers").dropna()
    )
    idf = docs.sparkSession.sparkContext.broadcast(statistics.rarity())
    avg_doc_length = max(statistics.terms, 1) / max(statistics.documents, 1)

    def pack_shard(shard_id: int, table: pa.Table) -> Columns:
        table = table.sort_by([(name, "ascending") for name in KEY]).combine_chunks()
        chunks = [
            chunk["text"]
            for batch in table.to_batches()
            for chunk in split_batch(batch)
        ]
        tokens = concat_ragged([tokenizer.encode(chunk) for chunk in chunks])
        terms, counts = zip(*map(term_counts, chunks))
        index = Bm25Index(
            concat_ragged(terms), np.concatenate(counts), idf.value, avg_doc_length
        )
        rows, starts, lengths, sequences, offsets, scores = zip(
            *_fill_windows(index, tokens.lengths.tolist(), window_tokens)
        )
        return (
            table["doc_id"].take(list(rows)),
            starts,
            lengths,
            tokens.lengths[list(rows)],
            [tokens[r][s : s + n].tobytes() for r, s, n in zip(rows, starts, lengths)],
            (shard_id << 32) + np.array(sequences),
            offsets,
            scores,
        )

    sharded = _assign_shards(
        profile.filter("route IS NOT NULL").drop("slice", "numbers"), shard_bytes
    )
    return map_groups(
        sharded,
        "shard",
        pack_shard,
        "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long,"
        " offset long, score double",
    )


class Bm25Index:
    """Inverted index for one shard, with a precomputed BM25 weight for each posting."""

    def __init__(
        self, terms: Ragged, counts: np.ndarray, idf: np.ndarray, avg_doc_length: float
    ):
        self._terms = terms
        rows = terms.rows
        length_norm = K1 * (
            1 - B + B * np.bincount(rows, counts, len(terms)) / avg_doc_length
        )
        weights = idf[terms.values] * (K1 + 1) * counts / (counts + length_norm[rows])

        doc_freqs = np.bincount(terms.values, minlength=BUCKETS)
        frequent_terms = np.flatnonzero(doc_freqs > max(_DENSE_SHARE * len(terms), 1))
        self._dense_row = np.full(BUCKETS, -1, np.int32)
        self._dense_row[frequent_terms] = np.arange(len(frequent_terms))
        dense_rows = self._dense_row[terms.values]
        dense = np.flatnonzero(dense_rows >= 0)
        sparse = np.flatnonzero(dense_rows < 0)
        self._dense = np.zeros((len(frequent_terms), len(terms)), np.float32)
        self._dense[dense_rows[dense], rows[dense]] = weights[dense]

        doc_freqs[frequent_terms] = 0
        by_term = sparse[np.argsort(terms.values[sparse])]
        self._starts = lengths_to_offsets(doc_freqs)
        self._rows = rows[by_term]
        self._weights = weights[by_term]

    def scores(self, seed: int) -> np.ndarray:
        """Score every document using the distinct terms of document ``seed`` as the query."""
        query = self._terms[seed]
        starts = self._starts[query]
        postings = concat_ranges(starts, self._starts[query + 1] - starts)
        dense_rows = self._dense_row[query]
        return self._dense[dense_rows[dense_rows >= 0]].sum(axis=0) + np.bincount(
            self._rows[postings], self._weights[postings], len(self._terms)
        )


def _fill_windows(
    index: Bm25Index, lengths: list[int], window_tokens: int
) -> Iterator[tuple]:
    """Pack greedily, yielding the row, start, length, sequence, offset and score of each piece."""
    unused = np.ones(len(lengths), bool)
    tokens_packed = 0
    seed, scores = 0, None
    for _ in lengths:
        if tokens_packed and scores is None:
            scores = np.where(unused, index.scores(seed), -1.0)
        row = int(scores.argmax()) if tokens_packed else seed
        unused[row] = False
        score = None
        if tokens_packed:
            score, scores[row] = float(scores[row]), -1.0
        start = 0
        while start < lengths[row]:
            sequence, offset = divmod(tokens_packed, window_tokens)
            if offset == 0:
                seed, scores, score = row, None, None
            length = min(lengths[row] - start, window_tokens - offset)
            yield row, start, length, sequence, offset, score
            start += length
            tokens_packed += length


def _profile_documents(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield documents with routing keys and sizes, then the partition's term counts, in one pass."""
    accumulator = TermAccumulator()
    for chunk in chunks:
        terms, counts = term_counts(chunk["text"])
        accumulator.add(terms, counts)
        doc_bytes = utf8_bytes(chunk["text"]).lengths + _ROW_BYTES
        yield *chunk.columns, _routing_keys(terms, counts), doc_bytes, *[
            pa.nulls(len(chunk))
        ] * 2
    slice_ids, slice_values = accumulator.slices()
    yield *[pa.nulls(len(slice_ids))] * 4, slice_ids, slice_values


def _routing_keys(terms: Ragged, counts: np.ndarray) -> np.ndarray:
    """Compute three-part routing keys such that similar documents tend to share a key prefix.

    The first part, the family, comes from the most frequent term and separates languages and
    formats. The other two are the smallest term hashes which, as in MinHash, match with a
    probability that reflects the documents' term overlap.
    """
    keys = np.zeros(len(terms), np.int64)
    nonempty = np.flatnonzero(terms.lengths)
    first = terms.offsets[nonempty]
    last = terms.offsets[nonempty + 1] - 1
    family = (
        np.maximum.reduceat(counts * _FAMILIES + terms.values % _FAMILIES, first)
        % _FAMILIES
    )
    min_hash = terms.values[first]
    second_hash = terms.values[np.minimum(first + 1, last)]
    keys[nonempty] = (family << BUCKET_BITS | min_hash) << BUCKET_BITS | second_hash
    return keys


def _assign_shards(routed: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each family a contiguous byte range of its size, and split the full range into shards.

    Documents with the same minimum term hash (``kin``) form a bucket that hashes to one offset in
    the family's range. Oversized buckets are split by the second term hash, then salted into as
    many buckets as needed. Shards therefore consist of small buckets even if the corpus is skewed.
    """
    bucket_bytes = shard_bytes / _BUCKETS_PER_SHARD
    keyed = routed.withColumn("kin", shiftright("route", BUCKET_BITS))
    keyed = keyed.withColumn("family", shiftright("kin", BUCKET_BITS))

    def sum_bytes_by(key: str) -> DataFrame:
        return keyed.groupBy(key).agg(F.sum("bytes").alias(f"{key}_bytes"))

    # Duplicate rows differ only by position. Salt before any shuffle to keep it stable on retry.
    salted = keyed.withColumn("draw", xxhash64("doc_id", monotonically_increasing_id()))
    # This unpartitioned window and the broadcast both have at most ``_FAMILIES`` rows.
    range_end = F.sum("family_bytes").over(Window.orderBy("family"))
    salted = salted.join(
        broadcast(sum_bytes_by("family").withColumn("end", range_end)), "family"
    )
    hot_keys = sum_bytes_by("kin").filter(col("kin_bytes") > bucket_bytes)
    salted = lookup_join(salted, hot_keys, ["kin"], "left")
    hot_keys = sum_bytes_by("route").filter(col("route_bytes") > bucket_bytes)
    salted = lookup_join(salted, hot_keys, ["route"], "left")

    bucket_hash = xxhash64(
        expr("if(kin_bytes IS NULL, kin, route)"),
        pmod("draw", ceil(col("route_bytes") / bucket_bytes)),
    )
    byte_offset = col("end") - 1 - pmod(bucket_hash, col("family_bytes"))
    return select_keyed_text(salted, floor(byte_offset / shard_bytes).alias("shard"))
