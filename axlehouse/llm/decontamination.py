"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents are split into overlapping passages and compared with the benchmark by cosine similarity
in a latent space. Similar pairs are candidates, which are then verified with a weighted longest
common subsequence (LCS). A lower LCS threshold applies when the item's answer also appears nearby.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from axlehouse.llm.corpus import KEY, select_keyed_text, clean_text
from axlehouse.llm.latent_space import (
    NO_TERM,
    PASSAGE_TERMS,
    RANK,
    LatentSpace,
    split_into_blocks,
    fit_latent_space,
    mask_duplicate_terms,
    normalize_rows,
)
from axlehouse.llm.tasks import Columns, map_chunks
from axlehouse.llm.term_statistics import term_buckets
from axlehouse.llm.words import Ragged, concat_ranges, term_hashes
from axlehouse.operators.joins import lookup_join
from axlehouse.storage import checkpoint_dataframe

# The benchmark is broadcast in blocks of roughly this much text, with one corpus scan per block.
BENCHMARK_BLOCK_BYTES = 8 * 1024**2

# Longer items are split evenly into probes of at most this many terms. Any probe can flag a leak.
PROBE_TERMS = 48
# Number of trailing terms used as a fallback answer for items that have none.
CLOSING_TERMS = 8

_STRIDE = PASSAGE_TERMS // 2
# Number of context terms included on each side of a passage when verifying a candidate.
_MARGIN = 32
_ITEM_BYTES = 128
_TILE_SIZE = 1024
# Size of the per-region hash bitmap used to quickly rule out terms the region does not contain.
_PREFILTER_SIZE = 2048


@dataclass(frozen=True)
class LeakRules:
    """Leak thresholds. Shares are fractions of a probe's terms, half by count, half by rarity."""

    # Minimum candidate cosine similarity, as a fraction of that expected for a verbatim copy.
    closeness: float = 0.45
    min_share: float = 0.55
    min_share_with_answer: float = 0.4
    # Shorter items would match by chance.
    min_item_terms: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer: str | None = None,
    rank: int = RANK,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``; ``answer`` names its optional answer column.
    ``rank`` is passed to :func:`fit_latent_space`. Both the fit and the search cover every passage.
    The result has ``doc_id``, the key, ``item_id``, the maximum ``cosine`` and ``lcs_share``,
    ``answer_found`` and ``near_term``, the term offset of the first matching passage.

    Case and punctuation are ignored. Null or empty documents and items never match, and long ones
    are not truncated. Duplicate rows in either table are reported once, and null ids stay null.
    An empty input produces no rows, and other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    keyed_docs = select_keyed_text(docs)
    items = checkpoint_dataframe(
        benchmark.select(
            col("item_id").cast("long").alias("item_id"),
            clean_text().alias("text"),
            (clean_text(answer) if answer else lit("")).alias("answer"),
        ).distinct()
    )
    space = fit_latent_space(keyed_docs, items, rank)
    broadcast_space = sc.broadcast(space)
    item_bytes = octet_length(concat("text", "answer")) + _ITEM_BYTES
    num_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
        )
        broadcast_probes = sc.broadcast(Probes.of(block_items.toArrow(), space, rules))
        return map_chunks(
            keyed_docs,
            lambda chunk: broadcast_probes.value.leaks_in(
                chunk, broadcast_space.value, rules
            ),
            "doc_id long, sort_id long, text_hash long, item_id long, cosine double,"
            " lcs_share double, answer_found boolean, near_term long",
        )

    return (
        reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))
        .groupBy("doc_id", *KEY, "item_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("cosine", "lcs_share", "answer_found")
            ),
            F.min("near_term").alias("near_term"),
        )
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``item_ids`` and max ``lcs_share``."""
    leaks_by_doc = leaks.groupBy(KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.round(F.max("lcs_share"), 4).alias("lcs_share"),
    )
    return lookup_join(
        select_keyed_text(docs).drop("text"), leaks_by_doc, KEY, "left"
    ).select(
        "doc_id",
        col("lcs_share").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("lcs_share").alias("lcs_share"),
    )


@dataclass(frozen=True)
class Probes:
    """Search index for a benchmark block. The first two fields are per item, the rest per probe."""

    item_ids: pa.Array
    answers: list[bytes]
    item: np.ndarray
    terms_to_end: np.ndarray
    terms: np.ndarray
    shares: np.ndarray
    vectors: np.ndarray
    min_cosines: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, space: LatentSpace, rules: LeakRules) -> "Probes":
        """Split ``items`` into probes and project them into ``space``."""
        item_ids, item_texts, item_answers = (
            column.combine_chunks() for column in items.columns
        )
        hashes, item_answers = term_hashes(item_texts), term_hashes(item_answers)
        answers = [
            (
                item_answers[row]
                if len(item_answers[row])
                else hashes[row][-CLOSING_TERMS:]
            ).tobytes()
            for row in range(len(items))
        ]
        num_probes = -(-hashes.lengths // PROBE_TERMS) * (
            hashes.lengths >= rules.min_item_terms
        )
        item = np.repeat(np.arange(len(items)), num_probes)
        probe = concat_ranges(0, num_probes)
        start, end = (
            hashes.lengths[item] * (probe + step) // num_probes[item] for step in (0, 1)
        )
        sizes = end - start

        term_mask = np.arange(PROBE_TERMS) < sizes[:, None]
        terms = np.zeros(term_mask.shape, np.uint64)
        terms[term_mask] = hashes.values[
            concat_ranges(hashes.offsets[item] + start, sizes)
        ]
        buckets = np.where(term_mask, term_buckets(terms), NO_TERM)
        weights = space.weights[buckets]
        shares = (
            weights / weights.sum(axis=1, keepdims=True) + term_mask / sizes[:, None]
        ) / 2

        # At any alignment, some passage overlaps a verbatim copy by at least this many terms.
        overlap = np.minimum(np.minimum(sizes, PASSAGE_TERMS), (sizes + _STRIDE) / 2)
        expected_cosines = np.minimum(overlap / np.sqrt(sizes * PASSAGE_TERMS), 0.75)
        return cls(
            item_ids,
            answers,
            item,
            hashes.lengths[item] - start + item_answers.lengths[item],
            terms,
            shares.astype(np.float32),
            normalize_rows(space.project(mask_duplicate_terms(buckets))),
            (rules.closeness * expected_cosines).astype(np.float32),
        )

    def leaks_in(
        self, chunk: pa.RecordBatch, space: LatentSpace, rules: LeakRules
    ) -> Iterator[Columns]:
        """Yield the candidate matches in ``chunk`` that meet the LCS thresholds in ``rules``."""
        terms = term_hashes(chunk["text"])
        min_score = min(rules.min_share, rules.min_share_with_answer)
        for row, start, probe, cosine in self._candidates(terms, space):
            doc_start = terms.offsets[row]
            doc_end = terms.offsets[row + 1]
            search_start = np.maximum(doc_start + start - _MARGIN, doc_start)
            positions = search_start[:, None] + np.arange(PASSAGE_TERMS + 2 * _MARGIN)
            regions = terms.values.take(positions, mode="clip") * (
                positions < doc_end[:, None]
            )
            scores = weighted_lcs(
                self.terms[probe], self.shares[probe], regions, min_score
            )

            has_answer = np.zeros(len(row), bool)
            search_end = np.minimum(
                positions[:, -1] + self.terms_to_end[probe], doc_end
            )
            for i in np.flatnonzero(scores >= min_score):
                context_bytes = terms.values[search_start[i] : search_end[i]].tobytes()
                has_answer[i] = self.answers[self.item[probe[i]]] in context_bytes
            thresholds = np.where(
                has_answer, rules.min_share_with_answer, rules.min_share
            )
            if len(hits := np.flatnonzero(scores >= thresholds)):
                doc_cols = chunk.select(["doc_id", *KEY]).take(row[hits]).columns
                item_ids = self.item_ids.take(self.item[probe[hits]])
                yield *doc_cols, item_ids, cosine[hits], scores[hits], has_answer[
                    hits
                ], start[hits]

    def _candidates(
        self, terms: Ragged, space: LatentSpace
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (row, term offset, probe, cosine) for passages similar to a probe.

        Each passage vector sums two adjacent half-passages, so each term is projected only once.
        """
        half_passages = split_into_blocks(terms, _STRIDE)
        rows = half_passages.rows
        has_next = np.append(rows[1:] == rows[:-1], False)
        for offset in range(0, len(rows), 8 * _TILE_SIZE):
            vectors = space.project(
                half_passages.values[offset : offset + 8 * _TILE_SIZE + 1]
            )
            vectors[:-1] += (
                vectors[1:] * has_next[offset : offset + len(vectors) - 1, None]
            )
            vectors = normalize_rows(vectors[: 8 * _TILE_SIZE])
            for probe_offset in range(0, len(self.vectors), _TILE_SIZE // 4):
                tile = slice(probe_offset, probe_offset + _TILE_SIZE // 4)
                cosines = vectors @ self.vectors[tile].T
                hits = np.flatnonzero(cosines >= self.min_cosines[tile])
                for batch in (
                    hits[i : i + _TILE_SIZE] for i in range(0, len(hits), _TILE_SIZE)
                ):
                    passage, probe = np.divmod(batch, cosines.shape[1])
                    row = rows[offset + passage]
                    start = (offset + passage - half_passages.offsets[row]) * _STRIDE
                    yield row, start, probe_offset + probe, cosines.ravel()[batch]


def weighted_lcs(
    probes: np.ndarray, weights: np.ndarray, regions: np.ndarray, min_score: float = 0.0
) -> np.ndarray:
    """Compute the weighted longest common subsequence score of each (probe, region) pair.

    Pairs that could not reach ``min_score`` in any term order skip alignment and score 0.
    """
    offsets = np.arange(len(probes), dtype=np.int32)[:, None] * _PREFILTER_SIZE
    bitmap = np.zeros(len(probes) * _PREFILTER_SIZE, bool)
    bitmap[offsets + (regions.astype(np.int32) & (_PREFILTER_SIZE - 1))] = True
    may_match = bitmap[offsets + (probes.astype(np.int32) & (_PREFILTER_SIZE - 1))]
    candidates = np.flatnonzero((may_match * weights).sum(axis=1) >= min_score)

    scores = np.zeros(len(probes), np.float32)
    if len(candidates):
        regions = regions[candidates]
        dp = np.zeros((len(candidates), regions.shape[1] + 1), np.float32)
        for term, weight in zip(probes[candidates].T, weights[candidates].T):
            match_scores = dp[:, :-1] + (regions == term[:, None]) * weight[:, None]
            dp[:, 1:] = np.maximum.accumulate(
                np.maximum(dp[:, 1:], match_scores), axis=1
            )
        scores[candidates] = dp[:, -1]
    return scores
