"""Skew-aware joins and join types that Spark does not provide."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    get,
    last,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from axlehouse.functions.clock import time_bucket
from axlehouse.operators.sequences import SLICE
from axlehouse.storage import checkpoint_dataframe

BROADCAST_LIMIT_SETTING = "spark.axlehouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A key with this fraction of the rows is always treated as hot, so there are at most 500 hot keys.
HOT_KEY_SHARE = 0.002

# The Bloom filter stores one row per block of _BLOCK_WORDS 64-bit words. _BLOCK_BYTES is an upper
# bound on the broadcast size of each row.
_BLOCK_WORDS = 16
_BLOCK_BYTES = 256

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is materialised eagerly so that its actual size determines the join strategy.
    """
    lookup = checkpoint_dataframe(lookup)
    return choose_join_strategy(lookup)(facts, lookup, keys, how)


def sparse_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a :func:`lookup_join` optimised for wide ``facts`` with a low match rate.

    If the lookup exceeds the broadcast limit, a Bloom filter within that limit pre-filters the
    facts so that only possible matches are shuffled. At one key per byte of the limit, the false
    positive rate is about 1/6. Beyond that, the filter is not worth the second scan and is skipped.
    """
    lookup = checkpoint_dataframe(lookup)
    join_fn = choose_join_strategy(lookup)
    limit_bytes = _broadcast_limit(lookup)
    if join_fn is _broadcast_join or (lookup_count := lookup.count()) > limit_bytes:
        return join_fn(facts, lookup, keys, how)
    num_blocks = max(min(lookup_count // _BLOCK_WORDS, limit_bytes // _BLOCK_BYTES), 1)
    bloom, might_contain = _build_bloom_filter(
        lookup, _key_hash(facts, lookup, keys), num_blocks
    )
    joined = join_fn(facts.join(bloom, might_contain, "left_semi"), lookup, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        facts.join(bloom, might_contain, "left_anti"), allowMissingColumns=True
    )


def _build_bloom_filter(
    df: DataFrame, key_hash: Column, num_blocks: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter and its membership predicate. Each key sets three bits of one word."""

    def hash_index(shift: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    block = hash_index(22, num_blocks)
    word = hash_index(18, _BLOCK_WORDS)
    one = lit(1).cast("long")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (
            call_function("shiftleft", one, hash_index(shift, 64))
            for shift in (0, 6, 12)
        ),
    )
    words = (expr(f"bit_or(if(word = {i}, bits, 0))") for i in range(_BLOCK_WORDS))
    bloom = (
        df.select(block.alias("_block"), word.alias("word"), mask.alias("bits"))
        .groupBy("_block")
        .agg(array(*words).alias("_words"))
    )
    might_contain = (block == col("_block")) & (
        get("_words", word).bitwiseAND(mask) == mask
    )
    return broadcast(checkpoint_dataframe(bloom)), might_contain


def choose_join_strategy(lookup: DataFrame) -> Join:
    """Choose a broadcast join if ``lookup`` fits the broadcast limit, otherwise a salted join."""
    row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return _broadcast_join if total_bytes <= _broadcast_limit(lookup) else salted_join


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _broadcast_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return facts.join(broadcast(lookup), list(keys), how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``facts`` to spread it across all partitions.

    Hot keys are detected in one pass with a fixed-size sketch, and only their lookup rows are
    replicated. ``how`` must be a join type that drops unmatched lookup rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be a {how} join")
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = _key_hash(facts, lookup, keys)
    hot_keys = (
        facts.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    is_hot = key_hash.isin(hot_keys)
    hashable_cols = [
        _quoted_column(field.name)
        for field in facts.schema
        if _is_hashable(field.dataType)
    ]
    # Hashing the partition ID spreads identical rows and keeps salts stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), lit(num_salts))
    lookup_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
        .join(lookup.withColumn("_salt", explode(lookup_salts)), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _key_hash(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to common types, so equal keys hash alike on both sides."""
    common_schema = facts.select(*keys).union(lookup.select(*keys)).schema
    return xxhash64(
        *(_quoted_column(field.name).cast(field.dataType) for field in common_schema)
    )


def _is_hashable(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return all(_is_hashable(field.dataType) for field in data_type)
        case ArrayType():
            return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def filter_by_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``lookup``, using null-safe equality.

    If ``lookup`` is small, ``df`` is filtered during the scan without a shuffle.
    """
    return _apply_key_filters(df, lookup, keys, ["left_semi"])[0]


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` into matched and unmatched rows, matching as in :func:`filter_by_keys`."""
    return _apply_key_filters(df, lookup, keys, ["left_semi", "left_anti"])


def _apply_key_filters(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], join_types: Sequence[str]
) -> list[DataFrame]:
    if df.isEmpty():
        return [df] * len(join_types)
    key = struct(*keys).alias("_key")
    lookup_keys = checkpoint_dataframe(lookup.select(key).distinct())
    join_fn = choose_join_strategy(lookup_keys)
    return [
        join_fn(df.select("*", key), lookup_keys, ["_key"], how).drop("_key")
        for how in join_types
    ]


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time: str,
    change_time: str,
    slice_width: timedelta = SLICE,
) -> DataFrame:
    """Join each event to the values of its key's latest change at or before the event time.

    ``changes`` must have one row per key and time. Events before the first change get nulls. Both
    inputs are unioned into one timeline, so each event matches at most one change. Values are
    forward-filled within each time slice, and across slices using one summary row per slice.
    """
    value_cols = [name for name in changes.columns if name not in (key, change_time)]
    timeline = checkpoint_dataframe(
        events.select(key, col(event_time).alias("_time"), struct("*").alias("_event"))
        .unionByName(
            changes.select(
                key, col(change_time).alias("_time"), struct(*value_cols).alias("_new")
            ),
            allowMissingColumns=True,
        )
        .withColumn("_slice", time_bucket("_time", slice_width))
    )
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_start_values = (
        timeline.groupBy(key, "_slice")
        .agg(
            max_by("_new", when(col("_new").isNotNull(), col("_time"))).alias(
                "_closing"
            )
        )
        .select(
            key,
            "_slice",
            last("_closing", True).over(prior_slices_window).alias("_opening"),
        )
    )
    forward_fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_time", col("_new").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_value", last("_new", True).over(forward_fill_window))
        .filter(col("_event").isNotNull())
        .join(slice_start_values, [key, "_slice"], "left")
        .withColumn("_value", coalesce("_value", "_opening"))
        .select("_event.*", "_value.*")
    )


def join_nearby_days(
    anchors: DataFrame,
    daily_rows: DataFrame,
    key: str,
    anchor_date: str,
    date: str,
    offsets: range,
) -> DataFrame:
    """Range join each anchor to the ``daily_rows`` with its key dated ``offsets`` days after it.

    The date difference is returned as ``offset_days``. Joining on the key alone would compare every
    anchor with the key's full history. Instead, dates are grouped into bins as wide as the range,
    so each anchor joins to at most two bins.
    """
    min_offset, max_offset = offsets[0], offsets[-1]

    def date_bin(column: str, offset: int) -> str:
        return (
            f"floor((unix_date({column}) + {offset}) / {max_offset - min_offset + 1})"
        )

    bins = expr(
        f"explode(sequence({date_bin(anchor_date, min_offset)}, {date_bin(anchor_date, max_offset)}))"
    )
    return (
        anchors.withColumn("_band", bins)
        .join(daily_rows.withColumn("_band", expr(date_bin(date, 0))), [key, "_band"])
        .withColumn("offset_days", datediff(date, anchor_date))
        .filter(col("offset_days").between(min_offset, max_offset))
        .drop("_band")
    )
