"""Detect toxic passages by finding the maximal-scoring segments of a text.

Each term is scored by its log-odds of coming from a toxic document, under a Dirichlet prior (Monroe
et al., "Fightin' Words", 2008). Background terms get a slightly negative score. All maximal
segments are found in linear time (Ruzzo and Tompa, 1999). In clean text, the top segment score
follows a length-dependent extreme value distribution (Karlin and Altschul, 1990), which gives each
segment a p-value. As a result, a long document is not flagged for an isolated word, and a short
toxic passage is not diluted by the text around it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    col,
    desc,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    median,
    pmod,
    sign,
    size,
    struct,
    transform,
    when,
)

from axlehouse.llm.corpus import KEY, select_keyed_text, clean_text
from axlehouse.llm.tasks import (
    SLICE_SCHEMA,
    Columns,
    map_chunks,
    map_partitions,
    to_slices,
    sum_slices,
    with_computed_columns,
)
from axlehouse.llm.words import Ragged, hash_strings, split_terms, term_hashes
from axlehouse.operators.joins import lookup_join, sparse_join
from axlehouse.storage import checkpoint_dataframe, materialize

MAX_FEATURES = 65_536
THRESHOLD = 0.3
SIGNIFICANCE = 0.05

# Out-of-vocabulary terms fall back to prefixes of these lengths, which covers unseen inflections.
STEM_LENGTHS = (5, 4)
# Total pseudocount of the prior, distributed by overall frequency. Each term gets an extra 0.5.
PRIOR_TERMS = 1000
# Terms with lower log-odds are treated as background terms.
MIN_LOG_ODDS = 2.0

_FOLDS = 4
# Cap on a term's count per document, so that repetition cannot inflate its significance.
_MAX_MENTIONS = 3
# Odd multipliers, one per MinHash signature.
_SIGNATURE_SEEDS = (
    np.random.default_rng(0).integers(2**63, size=5, dtype=np.uint64) * 2 + 1
)
_SEGMENTS_SCHEMA = (
    "n_terms long, segments array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The ``scores`` of hashed terms and stems, with background score ``ordinary`` for the rest."""

    features: np.ndarray
    scores: np.ndarray
    ordinary: float

    @classmethod
    def from_counts(cls, features: pd.DataFrame, counts: np.ndarray) -> "Lexicon":
        """Build a lexicon of the features significantly overrepresented in toxic documents.

        ``features`` has the columns ``feature``, ``level`` (0 for a whole term) and ``stem``.
        ``counts`` is indexed by count type (raw, capped), label (clean, toxic) and feature, with
        totals in the last position. Stems are evaluated only on the terms that fall back to them,
        i.e. those without their own entry.
        """
        (occurrences, capped_counts), totals = counts[:, :, :-1], counts[0, :, -1:] + 1
        capped_ratio = capped_counts / np.maximum(occurrences, 1e-9)
        stem_idx = pd.Index(features["feature"]).get_indexer(features["stem"])
        covered = np.zeros_like(occurrences)
        scores = np.zeros(len(features))
        for level in range(1 + len(STEM_LENGTHS)):
            level_idx = np.flatnonzero(features["level"] == level)
            residual = np.maximum(occurrences - covered, 0)[:, level_idx]
            log_odds = _log_odds(residual, totals)
            llr = _log_likelihood_ratio(residual * capped_ratio[:, level_idx], totals)
            scores[level_idx] = (
                log_odds
                * (log_odds >= MIN_LOG_ODDS)
                * (llr > math.log(len(features) + 1))
            )
            level_idx = level_idx[stem_idx[level_idx] >= 0]
            np.add.at(
                covered.T,
                stem_idx[level_idx],
                np.where(scores > 0, occurrences, covered).T[level_idx],
            )

        selected = scores > 0
        background_counts = totals - (occurrences - covered)[:, selected].sum(
            axis=1, keepdims=True
        )
        clean, toxic = np.log(np.maximum(background_counts, 1) / totals).ravel()
        hashes = features["feature"].to_numpy()
        return cls(hashes[selected], scores[selected], min(toxic - clean, -1e-3))

    def segments(self, chunk: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the term count and :func:`maximal_segments` of each text."""
        terms, features = _extract_features(chunk)
        feature_lookup = pd.Index(self.features)
        scores = np.zeros(features.shape[1])
        for indices in map(feature_lookup.get_indexer, features[::-1]):
            scores[indices >= 0] = self.scores[indices[indices >= 0]]
        hits = np.flatnonzero(scores[terms.values])
        hits_by_text = Ragged(hits, np.searchsorted(hits, terms.offsets))
        segments_by_text = [[] for _ in range(len(terms))]
        for row in np.flatnonzero(hits_by_text.lengths):
            positions = hits_by_text[row] - terms.offsets[row]
            hit_scores = scores[terms.values[hits_by_text[row]]]
            segments_by_text[row] = maximal_segments(
                positions.tolist(), hit_scores.tolist(), self.ordinary
            )
        return terms.lengths, segments_by_text


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores in clean text.

    A text of ``n`` terms is expected to have ``rate * n * exp(-decay * s)`` segments scoring
    above ``s``.
    """

    rate: float
    decay: float

    def surprise(self, score: Column) -> Column:
        """Return the negative log p-value of ``score`` for a clean text of ``n_terms`` terms."""
        log_expected = log(self.rate * col("n_terms")) - self.decay * score
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -20, -log_expected).otherwise(exact)

    def evidence(self) -> Column:
        """Return ``log1p`` of the total surprisal of the significant ``segments``.

        Falls back to the highest surprisal if no segment is significant.
        """
        surprisals = transform("segments", lambda segment: self.surprise(segment.score))
        significant = F.filter(surprisals, lambda x: x > -math.log(SIGNIFICANCE))
        total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
        return log1p(greatest(total, array_max(surprisals)))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and calibration parameters.

    A text with no evidence has probability ``base_rate``. Evidence raises the probability along a
    logistic curve.
    """

    lexicon: Lexicon
    law: ExtremeValueDistribution
    base_rate: float
    intercept: float
    slope: float

    def chance(self) -> Column:
        """Return the probability that a text is toxic, given its ``n_terms`` and ``segments``."""
        sigmoid = 1 / (1 + exp(-self.intercept - self.slope * self.law.evidence()))
        return self.base_rate + (1 - self.base_rate) * sigmoid * sign(size("segments"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_features: int = MAX_FEATURES
) -> ToxicityModel:
    """Fit a model on all documents whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``.

    The lexicon is selected from the ``max_features`` terms and stems with the highest document
    frequency among toxic examples. The null distribution and calibration curve are fitted on the
    out-of-fold scores of all examples.

    Label rows containing nulls are ignored, and an id with conflicting labels is treated as toxic.
    Duplicates and near-duplicates share the weight of one example. If there are no toxic examples,
    every text scores 0.
    """
    examples = _weighted_examples(select_keyed_text(docs), labels)
    features = _frequent_features(examples.where("toxic = 1"), max_features)
    counts = _count_features(examples, features["feature"].to_numpy())

    out_of_fold_counts = [
        np.delete(counts, fold, axis=0).sum(axis=0) for fold in range(_FOLDS)
    ]
    lexicons = docs.sparkSession.sparkContext.broadcast(
        [
            Lexicon.from_counts(features, train_counts)
            for train_counts in out_of_fold_counts
        ]
    )

    def score_out_of_fold(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for fold, lexicon in enumerate(lexicons.value):
            held_out = chunk.filter(pc.equal(chunk["fold"], fold))
            yield held_out["toxic"], held_out["weight"], *lexicon.segments(
                held_out["text"]
            )

    schema = f"toxic int, weight double, {_SEGMENTS_SCHEMA}"
    scored = checkpoint_dataframe(map_chunks(examples, score_out_of_fold, schema))
    null_dist = _fit_extreme_value_distribution(scored.where("toxic = 0"))
    histogram = (
        scored.groupBy(ceil(null_dist.evidence() * 50) / 50, "toxic")
        .sum("weight")
        .collect()
    )
    calibration = _fit_calibration(*np.array(sorted(histogram), float).reshape(-1, 3).T)
    return ToxicityModel(
        Lexicon.from_counts(features, counts.sum(axis=0)), null_dist, *calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, key, ``score``, ``predicted`` and significant ``passages``.

    ``score`` is the toxicity probability, based only on the text, and ``predicted`` is 1 if it is
    at least ``threshold``. Each passage has ``start`` and ``end`` term offsets, a ``score`` and a
    ``p_value``.

    Null and empty texts get no passages and the minimum score. Long texts are not truncated. Rows
    with null or duplicate ids are preserved, and identical texts get identical scores. Empty input
    produces empty output. Extra columns are ignored.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)

    def find_segments(chunk: pa.RecordBatch) -> Iterator[Columns]:
        yield *chunk.select(["doc_id", *KEY]).columns, *lexicon.value.segments(
            chunk["text"]
        )

    def with_p_value(segment: Column) -> Column:
        return segment.withField("p_value", exp(-model.law.surprise(segment.score)))

    passages = F.filter(
        transform("segments", with_p_value), lambda x: x.p_value < SIGNIFICANCE
    )
    return (
        map_chunks(
            select_keyed_text(docs),
            find_segments,
            f"doc_id long, sort_id long, text_hash long, {_SEGMENTS_SCHEMA}",
        )
        .select(
            "doc_id", *KEY, model.chance().alias("score"), passages.alias("passages")
        )
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )


def without_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts as toxic, leaving the rest unchanged.

    Rows are scored as they are read, so no shuffle is needed regardless of how many are dropped.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    wrapped = docs.select(struct("*").alias("document"), clean_text().alias("text"))
    scored = with_computed_columns(
        wrapped, lambda chunk: lexicon.value.segments(chunk), _SEGMENTS_SCHEMA
    )
    return scored.where(model.chance() < threshold).select("document.*")


def maximal_segments(
    positions: list[int], scores: list[float], background_score: float
) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and score of every maximal segment, from left to right.

    Terms at ``positions`` have the given positive ``scores``; all others have ``background_score``.
    Each stack entry points to the nearest earlier entry that starts at a lower cumulative score,
    which keeps the search for merge candidates linear overall.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total, end = 0.0, 0
    for start, score in zip(positions, scores):
        low = total + (start - end) * background_score
        total, end = low + score, start + 1
        link = len(stack) - 1
        while link >= 0:
            prev_start, _, prev_low, prev_high, prev_link = stack[link]
            if prev_low < low:
                if prev_high >= total:
                    break
                start, low = prev_start, prev_low
                del stack[link:]
            link = prev_link
        stack.append((start, end, low, total, link))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _log_odds(occurrences: np.ndarray, totals: np.ndarray) -> np.ndarray:
    prior = 0.5 + PRIOR_TERMS * occurrences.sum(axis=0) / totals.sum()
    rates = (occurrences + prior) / (totals + PRIOR_TERMS + 1)
    clean, toxic = np.log(rates / (1 - rates))
    return toxic - clean


def _log_likelihood_ratio(observed: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each feature's log-likelihood ratio of per-class rates versus a single pooled rate."""
    expected = observed.sum(axis=0) * totals / totals.sum()
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return (observed * np.log(ratios)).sum(axis=0)


def _extract_features(chunk: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's terms as vocabulary indices, and the vocabulary's feature hashes.

    The hashes have one row per level: whole terms first, then stems of decreasing length.
    """
    terms, vocabulary = split_terms(chunk)
    features = [hash_strings(vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        features.append(
            hash_strings(stems.dictionary)[stems.indices.to_numpy()] + length
        )
    return terms, np.array(features).view(np.int64)


def _weighted_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled texts with a ``fold`` and a ``weight`` of 1 / near-duplicate count.

    The count is the median number of examples sharing each of the text's MinHash signatures.
    Without this weighting, every word in a heavily duplicated toxic text would appear toxic.
    """
    valid_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    # Fitting takes four passes, so materialize the examples to scan the corpus only once.
    labelled = materialize(
        sparse_join(docs, valid_labels, ["doc_id"]).drop("doc_id"), "labelled-texts"
    )
    signatures = checkpoint_dataframe(
        map_chunks(
            labelled,
            _minhash_signatures,
            "sort_id long, text_hash long, toxic int, signature long",
        )
    )
    duplicate_counts = (
        signatures.groupBy("signature", "toxic").count().where("count > 1")
    )
    weights = (
        lookup_join(signatures, duplicate_counts, ["signature", "toxic"], "left")
        .fillna(1, ["count"])
        .distinct()
        .groupBy(*KEY, "toxic")
        .agg((1 / median("count")).alias("weight"))
    )
    # Join weights only for duplicates, so that no pass has to shuffle all the labelled texts.
    weighted = sparse_join(
        labelled, weights.where("weight < 1"), [*KEY, "toxic"], "left"
    )
    fold = pmod("text_hash", lit(_FOLDS)).alias("fold")
    return weighted.fillna(1, ["weight"]).select("text", "toxic", "weight", fold)


def _minhash_signatures(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Compute MinHash signatures over each text's shingles of up to three terms."""
    terms = term_hashes(chunk["text"])
    rows, shingles = terms.rows, terms.values.copy()
    for lag in (1, 2):
        shingles[lag:] += (terms.values[:-lag] >> lag) * (rows[lag:] == rows[:-lag])
    non_empty = np.flatnonzero(terms.lengths)
    for seed in _SIGNATURE_SEEDS:
        signatures = np.full(len(chunk), seed)
        signatures[non_empty] = np.minimum.reduceat(
            shingles * seed, terms.offsets[non_empty]
        )
        yield *chunk.select([*KEY, "toxic"]).columns, signatures.view(np.int64)


def _count_per_text(
    rows: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, feature index) pairs and their counts, skipping negative indices."""
    pairs, counts = np.unique(
        (rows << 32 | feature_idx)[feature_idx >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _frequent_features(toxic_examples: DataFrame, limit: int) -> pd.DataFrame:
    """Return up to ``limit`` features that occur in multiple toxic examples.

    Features are sorted by weighted document frequency, highest first.
    """

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Iterator[Columns]:
        terms, features = _extract_features(chunk["text"])
        for level, (codes, uniques) in enumerate(map(pd.factorize, features)):
            stems = np.zeros_like(uniques)
            stems[codes] = features[level + 1] if level < len(STEM_LENGTHS) else 0
            rows, feature_idx, _ = _count_per_text(terms.rows, codes[terms.values])
            doc_freq = np.bincount(
                feature_idx, chunk["weight"].to_numpy()[rows], len(uniques)
            )
            yield uniques, np.full(len(uniques), level), stems, doc_freq

    return (
        map_chunks(
            toxic_examples,
            count_doc_frequencies,
            "feature long, level long, stem long, examples double",
        )
        .groupBy("feature")
        .agg(
            *(F.min(name).alias(name) for name in ("level", "stem")),
            F.round(F.sum("examples"), 3).alias("examples"),
        )
        .where("examples > 1.5")
        .orderBy(desc("examples"), "feature")
        .limit(limit)
        .toArrow()
        .to_pandas()
    )


def _count_features(examples: DataFrame, features: np.ndarray) -> np.ndarray:
    """Compute weighted feature counts per fold, in the layout :meth:`Lexicon.from_counts` expects."""
    shape = (_FOLDS, 2, 2, len(features) + 1)
    broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape)
        feature_lookup = pd.Index(broadcast_features.value)
        for chunk in chunks:
            terms, hashes = _extract_features(chunk["text"])
            fold, toxic, weight = (
                chunk[name].to_numpy() for name in ("fold", "toxic", "weight")
            )
            np.add.at(counts, (fold, 0, toxic, -1), weight * terms.lengths)
            for indices in map(feature_lookup.get_indexer, hashes):
                rows, feature_idx, term_freq = _count_per_text(
                    terms.rows, indices[terms.values]
                )
                for count_type, freq in enumerate(
                    [term_freq, np.minimum(term_freq, _MAX_MENTIONS)]
                ):
                    np.add.at(
                        counts,
                        (fold[rows], count_type, toxic[rows], feature_idx),
                        weight[rows] * freq,
                    )
        yield to_slices(counts.astype(np.float32))

    return sum_slices(
        map_partitions(examples, count_partition, SLICE_SCHEMA), shape, np.float32
    ).astype(float)


def _fit_extreme_value_distribution(
    clean_examples: DataFrame,
) -> ExtremeValueDistribution:
    """Fit the peaks over ``MIN_LOG_ODDS`` by maximum likelihood.

    One pseudo-observation acts as a prior.
    """
    excess_expr = (
        f"aggregate(segments, 0D, (total, it) -> total + it.score - {MIN_LOG_ODDS})"
    )
    exprs = ("size(segments)", excess_expr, "n_terms")
    num_peaks, total_excess, num_terms = clean_examples.selectExpr(
        *(f"1 + zeroifnull(sum(weight * {expr}))" for expr in exprs)
    ).first()
    # For true log-odds and independent terms the decay rate is 1; repeated terms only lower it.
    decay = min(num_peaks / total_excess, 1.0)
    return ExtremeValueDistribution(
        num_peaks / num_terms * math.exp(decay * MIN_LOG_ODDS), decay
    )


def _fit_calibration(
    evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray
) -> list[float]:
    """Return the base rate and the intercept and slope of a logistic regression.

    The regression is fitted by Newton's method on the examples with nonzero evidence. Platt's
    smoothed targets and one clean pseudo-observation at zero evidence keep the coefficients finite.
    """
    no_evidence = evidence == 0
    base_rate = (
        weight[no_evidence] @ toxic[no_evidence] / (weight[no_evidence].sum() + 1)
    )
    evidence = np.append(evidence[~no_evidence], 0)
    toxic = np.append(toxic[~no_evidence], 0)
    weight = np.append(weight[~no_evidence], 1)
    positives = weight @ toxic
    negatives = weight @ (1 - toxic)
    target = np.where(
        toxic == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    target[-1] = 0.01
    inputs = np.column_stack([np.ones_like(evidence), evidence])
    coefficients = np.zeros(2)
    for _ in range(100):
        prob = 1 / (1 + np.exp(-inputs @ coefficients))
        hessian = inputs.T * (weight * prob * (1 - prob)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weight * (target - prob)))
        coefficients += step / max(1.0, np.abs(step).max())
    return [float(base_rate), float(coefficients[0]), max(float(coefficients[1]), 0.0)]
