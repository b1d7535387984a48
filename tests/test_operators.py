"""Compare the generic operators with brute-force implementations on input skewed by one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    median,
    spark_partition_id,
)

from axlehouse.operators.components import connected_components
from axlehouse.operators.itemsets import frequent_itemsets
from axlehouse.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    as_of_join,
    join_nearby_days,
    lookup_join,
    salted_join,
    sparse_join,
)
from axlehouse.operators.medians import with_median_candidate
from axlehouse.operators.sequences import (
    find_flagged_runs,
    aggregate_slices,
    filter_with_previous,
    with_next,
    with_previous,
)
from axlehouse.operators.versions import diff_rows, upsert
from tests.support import (
    assert_rows,
    at,
    bytes_shuffled,
    day,
    physical_plan,
    session_settings,
    to_sorted_tuples,
)


def generate_skewed_keys(rng: random.Random, size: int) -> list[str]:
    return rng.choices(["hot", "b", "c", "d"], [6, 1, 1, 1], k=size)


CHANGE_STRATEGY = st.tuples(
    st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 3)
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(CHANGE_STRATEGY), st.randoms())
def test_upsert_is_independent_of_batching_and_order(spark, changes, rng):
    rows = [(key, value, rank) for rank, (key, value) in enumerate(changes)]
    expected = list(
        {key or rank: (key, value, rank) for key, value, rank in rows}.values()
    )
    shuffled = rng.sample(rows, len(rows))
    split_index = rng.randint(0, len(rows))
    target = spark.createDataFrame([], "key string, value int, rank int")
    for batch in (
        shuffled[:split_index],
        shuffled[split_index:],
        shuffled[:split_index],
    ):
        source = spark.createDataFrame(batch, target.schema)
        target = upsert(target, source, "key", ["rank"]).drop(
            "merge_action", "merged_rows"
        )
    assert_rows(target, expected)


def test_upsert_reports_merge_action_and_row_count(spark):
    schema = "key string, value int, rank int"
    target = spark.createDataFrame([("a", 1, 0), ("b", 1, 1), (None, 1, 2)], schema)
    source = spark.createDataFrame(
        [("a", None, 3), ("c", 2, 4), (None, 2, 5)] * 2, schema
    )
    assert_rows(
        upsert(target, source, "key", ["rank"]).drop("rank"),
        [
            ("a", None, "updated", 2),
            ("b", 1, "kept", 0),
            ("c", 2, "inserted", 2),
            (None, 1, "kept", 0),
            (None, 2, "inserted", 2),
        ],
    )


def test_diff_rows_uses_null_safe_comparison(spark):
    schema = "key int, x int, y int"
    before = spark.createDataFrame(
        [(1, None, None), (2, None, 1), (3, None, None)], schema
    )
    after = spark.createDataFrame(
        [(1, None, None), (2, 1, None), (4, None, None)], schema
    )
    expected = [(2, "UPDATE", "x,y"), (3, "DELETE", None), (4, "INSERT", None)]
    assert_rows(diff_rows(before, after, ["key"], ["x", "y"]), expected)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_finds_previous_and_next_rows_across_slices(spark, width):
    rng = random.Random(width)
    pairs = set(zip(generate_skewed_keys(rng, 400), rng.choices(range(600), k=400)))
    df = spark.createDataFrame(sorted(pairs), "key string, time int")
    times_by_key = {key: [t for k, t in pairs if k == key] for key, _ in pairs}
    window_args = ("key", ["time"], ["time"], expr(f"time DIV {width}"))
    assert_rows(
        with_previous(df, *window_args).selectExpr(
            "key", "time", "previous.time AS other"
        ),
        [
            (k, t, max((o for o in times_by_key[k] if o < t), default=None))
            for k, t in pairs
        ],
    )
    assert_rows(
        with_next(df, *window_args).selectExpr("key", "time", "next.time AS other"),
        [
            (k, t, min((o for o in times_by_key[k] if o > t), default=None))
            for k, t in pairs
        ],
    )


@pytest.mark.parametrize("slice_minutes", [1, 7, 10_000])
def test_aggregates_and_filters_consecutive_rows_across_slices(spark, slice_minutes):
    rng = random.Random(slice_minutes)
    pairs = sorted(
        set(zip(generate_skewed_keys(rng, 400), rng.choices(range(600), k=400)))
    )
    events = [(key, at(minutes=minute), rng.randrange(10)) for key, minute in pairs]
    adjacent_events = [(a, b) for a, b in zip(events, events[1:]) if a[0] == b[0]]
    df = spark.createDataFrame(events, "key string, time timestamp_ntz, x int")
    width = timedelta(minutes=slice_minutes)
    for direction in ("previous", "next"):
        totals = aggregate_slices(
            df, "key", "time", {"y": expr(f"x * {direction}.x")}, direction, width
        )
        expected = [
            (key, sum(a[2] * b[2] for a, b in adjacent_events if a[0] == key))
            for key in dict(pairs)
        ]
        assert_rows(totals.groupBy("key").sum("y"), expected)
    increases = filter_with_previous(
        df, "key", "time", expr("x > previous.x + 3"), width
    )
    expected = [(*b, a[1]) for a, b in adjacent_events if b[2] > a[2] + 3]
    assert_rows(
        increases.selectExpr("key", "time", "x", "previous.time AS since"), expected
    )


@pytest.mark.parametrize("slice_minutes", [1, 4, 60])
def test_flagged_runs_are_independent_of_slice_width(spark, slice_minutes):
    rng = random.Random(3)
    pairs = sorted(
        set(zip(generate_skewed_keys(rng, 600), rng.choices(range(900), k=600)))
    )
    events = [(key, at(minutes=minute), rng.random() < 0.8, 1) for key, minute in pairs]
    max_gap = timedelta(minutes=5)
    expected = []
    previous = (None, None, False)
    for key, time, flag, _ in events:
        if (
            flag
            and previous[2]
            and previous[0] == key
            and time - previous[1] <= max_gap
        ):
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        elif flag:
            expected.append((key, time, time, 1))
        previous = (key, time, flag)
    df = spark.createDataFrame(
        events, "key string, time timestamp_ntz, flag boolean, n int"
    )
    width = timedelta(minutes=slice_minutes)
    assert_rows(
        find_flagged_runs(df, "key", "time", "flag", max_gap, {"n": F.sum}, width),
        expected,
    )


def test_as_of_join_uses_latest_change_even_if_null(spark):
    rng = random.Random(5)
    events = [
        (key, at(minutes=15 * rng.randrange(60)))
        for key in generate_skewed_keys(rng, 300)
    ]
    changes = {
        (key, at(minutes=15 * rng.randrange(60))): rng.choice([None, 1, 2, 3])
        for key in generate_skewed_keys(rng, 25)
    }

    def get_value_as_of(key, time):
        return changes.get(
            max((c for c in changes if c[0] == key and c[1] <= time), default=None)
        )

    joined = as_of_join(
        spark.createDataFrame(events, "key string, time timestamp_ntz"),
        spark.createDataFrame(
            [(*change, value) for change, value in changes.items()],
            "key string, since timestamp_ntz, value int",
        ),
        *("key", "time", "since"),
    )
    assert_rows(
        joined, [(key, time, get_value_as_of(key, time)) for key, time in events]
    )


@pytest.mark.parametrize("offsets", [range(-7, 0), range(-7, 8), range(3, 4)])
def test_join_nearby_days_returns_each_pair_once(spark, offsets):
    day_numbers = [*range(25), *range(-20_105, -20_085)]
    days = spark.createDataFrame(
        [("k", day(n)) for n in day_numbers], "key string, day date"
    )
    joined = join_nearby_days(
        days.toDF("key", "anchor"), days, "key", "anchor", "day", offsets
    )
    expected = [
        (day(a), day(b), b - a)
        for a in day_numbers
        for b in day_numbers
        if b - a in offsets
    ]
    assert_rows(joined, expected, "anchor", "day", "offset_days")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, without_broadcasts, how):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    facts = spark.range(3000).selectExpr("id", skewed_key_expr)
    lookup = spark.range(0, 3000, 2).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    assert_rows(
        salted_join(facts, lookup, ["key"], how),
        to_sorted_tuples(facts.join(lookup, "key", how)),
    )


def test_salted_join_matches_int_hot_key_to_long_lookup_key(spark, without_broadcasts):
    facts = spark.range(1000).selectExpr("id", "CAST(id * 0 AS int) AS key")
    assert salted_join(facts, spark.range(3).toDF("key"), ["key"]).count() == 1000


def test_salted_join_preserves_complex_types_and_special_column_names(
    spark, without_broadcasts
):
    extra_columns = [
        "struct(array(map('a', id))) AS nested",
        "parse_json('{}') AS v",
        "id AS `a.b``c`",
    ]
    facts = spark.range(50).selectExpr("id % 2 AS key", *extra_columns)
    joined = salted_join(facts, spark.range(1).toDF("key"), ["key"])
    assert joined.dtypes == facts.dtypes
    assert sorted(row["a.b`c"] for row in joined.collect()) == list(range(0, 50, 2))


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, without_broadcasts
):
    facts = spark.range(0, 6400, numPartitions=64).selectExpr("id * 0 AS key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = salted_join(facts, spark.range(5).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) < 6400 / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_and_limits_shuffle_size(
    spark, without_broadcasts, how
):
    facts = spark.range(20_000).selectExpr(
        "nullif(int(id), 7) AS key", "md5(string(id)) AS wide"
    )
    lookup = spark.range(0, 30_000, 100).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    shuffle_bytes_before = bytes_shuffled(spark)
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "4096"}):
        result = sparse_join(facts, lookup, ["key"], how).toArrow()
    assert bytes_shuffled(spark) - shuffle_bytes_before < 20_000 * 32 / 5
    assert_rows(result, to_sorted_tuples(facts.join(lookup, "key", how)))


def test_lookup_join_does_not_broadcast_above_threshold(spark, without_broadcasts):
    assert "Broadcast" not in physical_plan(
        lookup_join(spark.range(9), spark.range(3), ["id"])
    )


def test_median_candidates_preserve_exact_median_and_reduce_cardinality(spark):
    rng = random.Random(11)
    groups = {
        "even": [rng.expovariate(1) for _ in range(40_000)],
        "split": [0.0] * 6000 + [9.0] * 6000,
        None: [rng.gauss(0, 1) for _ in range(15_001)],
        "small": [1.0, 2.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = spark.createDataFrame(rows, "key string, value double")
    result = (
        with_median_candidate(df, ["key"], "value", "middle")
        .groupBy("key")
        .agg(median("middle"), count("middle"), count_distinct("middle") < 100)
    )
    assert_rows(
        result, [(k, statistics.median(g), len(g), True) for k, g in groups.items()]
    )


def find_connected_components(edges) -> list[tuple]:
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2999, leaf) for leaf in range(2000, 2300)],
        *[(rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)],
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    result = connected_components(spark.createDataFrame(edges, "x int, y int"))
    assert_rows(result, find_connected_components(edges))


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    weights = range(10, 0, -1)
    baskets = [
        rng.choices("abcdefghij", weights, k=rng.randint(1, 8)) for _ in range(200)
    ]
    counts = Counter(
        items
        for b in baskets
        for size in (1, 2, 3)
        for items in combinations(sorted(set(b)), size)
    )
    df = spark.createDataFrame(
        [(n, item) for n, b in enumerate(baskets) for item in b],
        "basket int, item string",
    )
    result = frequent_itemsets(df, ["basket"], "item", 3, 5, Fraction(7, 100))
    assert_rows(
        result, [(list(items), n, n / 200) for items, n in counts.items() if n >= 14]
    )


def test_frequent_itemsets_respect_max_size(spark):
    df = spark.range(40 * 5).selectExpr("id DIV 40 AS basket", "id % 40 AS item")
    assert (
        frequent_itemsets(df, ["basket"], "item", 2, 5, Fraction(1)).count() == 40 + 780
    )
