"""Rejecting documents whose text statistics are far from those of their language and source.

All steps are built-in expressions. Texts are read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from axlehouse.llm.corpus import select_keyed_text
from axlehouse.llm.covariance import chi_square_quantile, with_robust_distances
from axlehouse.llm.expressions import let
from axlehouse.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each statistic, transformed to even out its variance, and the least spread it is credited with.
# Most documents have no symbol and no repeated line at all; without a least spread, the first one
# would be infinitely far from normal. A few imagined ordinary lines and words keep a single repeat
# from being a large share of a short text.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.03,
    "asin(sqrt(n_dup_lines / (n_lines + 5)))": 0.12,
    "asin(sqrt(n_repeat_words / (n_words + 100)))": 0.12,
}


def score_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    support: float = 0.75,
    confidence: float = 0.9999,
) -> DataFrame:
    """Give each row ``doc_id``, its ``COUNTS``, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base rules if it is short or mostly repeats itself. The others get a robust
    Mahalanobis ``distance`` from their group (see :func:`robust_distances` for ``support``), and
    are kept within the ellipsoid that holds ``confidence`` of a normal distribution.

    Null and empty texts have zero counts and fail the base rules, with a null distance. Long
    texts count in full. Null is a group value like any other, and a document alone in its group is
    kept. Every row is returned, whether its id is null or repeated; equal statistics count once
    in the fit. No rows give no rows, and other columns are ignored.
    """
    group = to_json(array(*(col(name).cast("string") for name in groups), lit("")))
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    counted = materialize(
        select_keyed_text(docs, group.alias("group"))
        .select("doc_id", "group", inline(array(text_statistics(col("text")))))
        .withColumn("base_failed", expr(base_failed)),
        "text-statistics",
    )
    vector = when(~col("base_failed"), array(*map(expr, FEATURES)))
    scored = with_robust_distances(
        counted.withColumn("vector", vector), [*FEATURES.values()], support
    )
    limit = chi_square_quantile(confidence, len(FEATURES)) ** 0.5
    kept = ~col("base_failed") & (col("distance") <= limit)
    return scored.select(
        "doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance"
    )


def text_statistics(text: Column) -> Column:
    """A struct of ``COUNTS`` and ``n_lines``. Only lines with a word count, as lines or repeats."""

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - _count_distinct(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )


def _count_distinct(strings: Column) -> Column:
    """By sorting, which stays fast for a text with very many lines."""

    def changes(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda each, place: ~each.eqNullSafe(get(ordered, place - 1))
        )

    return size(let(sort_array(strings), changes))


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows by a 64-bit hash, take those with an equal neighbour, and measure them."""

    def window(start: Column) -> Column:
        members = (words[start + step] for step in range(REPEAT_WINDOW))
        return struct(xxhash64(*members).alias("hash"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(each: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (each["hash"] == before["hash"]) | (each["hash"] == after["hash"])

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, place: least(
                start - get(starts, place - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), window)
    repeated = let(let(sort_array(windows), repeated_starts), covered)
    return when(size(words) > REPEAT_WINDOW, repeated).otherwise(0)
