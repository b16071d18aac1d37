"""Tests that compare the skew-safe operators with brute-force results on inputs dominated by one hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablework.operators.columns import (
    MAX_COLUMNS,
    MAX_COLUMNS_SETTING,
    collect_column_metadata,
)
from tablework.operators import components
from tablework.operators.components import connected_components
from tablework.operators.cooccurrence import find_frequent_pairs
from tablework.operators.estimates import approx_frequent_values
from tablework.operators.intervals import daily_peak_concurrency, merge_intervals
from tablework.operators.joins import asof_join, lookup_join
from tablework.operators.ordered import OrderedRows
from tablework.session import materialize, overridden
from tests.support.tables import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_aggregates_span_partitions_of_hot_key(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaabcdz"), pos, rng.choice([None, rng.randrange(-50, 50)]))
        for pos in range(600)
    ]
    ordered = OrderedRows.of(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        ["place"],
    )
    result_df = ordered.with_preceding(
        totals={"total": "value"}, maxima={"greatest": "value"}
    ).rows

    preceding, expected = defaultdict(list), []
    for key, pos, value in rows:
        expected.append(
            (key, pos, sum(preceding[key]), max(preceding[key], default=None))
        )
        preceding[key] += [] if value is None else [value]
    assert_rows(result_df.select("key", "place", "total", "greatest"), expected)
    assert ordered.rows.filter("key = 'a'").select("_slice").distinct().count() > 3
    assert (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("_slice").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("gap", [0, 3, 7, 25])
def test_intervals_merge_across_partitions(spark, gap):
    rng = random.Random(gap)
    starts = [rng.randrange(-500, 3000) for _ in range(250)]
    rows = [
        (rng.choice("aaab"), start, start + rng.choice([0, 0, 1, 10, 65]), 1)
        for start in starts
    ]
    rows += [*rows[:20], ("a", 1000, 2200, 1)]
    intervals_df = spark.createDataFrame(
        rows, "key string, start long, end long, n int"
    )

    expected = []
    for (key, start, end, _), n in sorted(Counter(rows).items()):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, prev_start, prev_end, n_intervals, n_rows = expected[-1]
            expected[-1] = (
                key,
                prev_start,
                max(end, prev_end),
                n_intervals + 1,
                n_rows + n,
            )
        else:
            expected.append((key, start, end, 1, n))
    assert_rows(merge_intervals(intervals_df, ["key"], ["n"], gap), expected)


def test_long_intervals_cost_no_more_than_short_ones(spark):
    """Exploding these intervals by day would produce two billion rows."""
    last_day = 20_000
    intervals_df = spark.range(100_000).selectExpr(
        "id % 500 AS member", "id AS start", f"{last_day} * 86400L + 1 AS end"
    )
    expected_intervals = [
        (member, member, last_day * 86_400 + 1, 200) for member in range(500)
    ]
    assert_rows(merge_intervals(intervals_df, ["member"]), expected_intervals)
    expected_peaks = [(500, max(499, day * 86_400)) for day in range(last_day + 1)]
    assert_rows(daily_peak_concurrency(intervals_df, "member"), expected_peaks)


def test_connected_components_of_chain_star_and_small_graphs(spark, many_partitions):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 200), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1400, 1600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(45)
    ] * 2

    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(
        labels_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_sorted_chain_contracts_multiple_hops_per_iteration(spark, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda *args: materialize_calls.append(args) or materialize(*args),
    )
    labels_df = connected_components(
        spark.range(64).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_rows(labels_df, [(node, 0) for node in range(65)])
    assert len(materialize_calls) == 4


@pytest.mark.parametrize("min_together", [1, 2, 3])
def test_frequent_pairs_are_exact_across_basket_sizes(spark, min_together):
    rng = random.Random(4)
    sizes = [40, 30, 30, 20, 9, *[1, 2, 3, 4] * 15]
    baskets = {
        basket_id: set(rng.sample(range(40), size))
        for basket_id, size in enumerate(sizes)
    }
    rows = [(basket_id, item) for basket_id, items in baskets.items() for item in items]
    items_df = spark.createDataFrame(
        [*rows, *rows[:9], (None, 1), (1, None)], "basket int, product int"
    )

    support = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, support[a], support[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_together
    ]
    assert_rows(
        find_frequent_pairs(items_df, "basket", "product", min_together, tile_items=4),
        expected,
    )


def test_frequent_pairs_avoid_pair_explosion_on_large_basket(spark):
    """All 200,000 items in the largest basket are frequent, so a self-join would produce twenty billion pairs."""
    basket_expr = "explode(array(-1, id DIV 2, 1000000 + id DIV 2)) AS basket"
    items_df = spark.range(200_000).selectExpr("id AS product", basket_expr)
    pairs_df = find_frequent_pairs(items_df, "basket", "product", min_together=3)
    assert tuple(pairs_df.agg(F.count("*"), F.max("n_together")).first()) == (
        100_000,
        3,
    )


def test_asof_join(spark):
    rng = random.Random(5)
    keys = ["a"] * 6 + ["b", "c", None]
    left = [(rng.choice(keys), rng.choice([None, *range(200)])) for _ in range(200)]
    right = [
        (rng.choice(keys[:7]), rng.randrange(20, 200, 9), rng.choice([None, "x", "y"]))
        for _ in range(60)
    ]
    joined_df = asof_join(
        spark.createDataFrame(left, "key string, time int"),
        spark.createDataFrame(right, "key string, time int, tag string"),
        ["key"],
        "time",
    )

    def find_match(key, time):
        candidates = [
            (t, tag)
            for k, t, tag in right
            if k == key and time is not None and t <= time
        ]
        return max(
            candidates,
            key=lambda candidate: (candidate[0], candidate[1] or ""),
            default=(None, None),
        )

    assert_rows(
        joined_df.select("key", "time", "match.time", "match.tag"),
        [(*row, *find_match(*row)) for row in left],
    )


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark):
    settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
        "advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in {**settings, "forceOptimizeSkewedJoin": "false"}.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)
    try:
        skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
            "IF(id % 10 > 0, 0, id) AS key", "id"
        )
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
        spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(None,), (1,)], "key int")
    assert_rows(
        lookup_join(df, df.withColumn("found", F.lit(True)), ["key"], "left"),
        [(None, None), (1, True)],
    )


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    """Frequent values come first, followed by far more rare values than the sketch can track."""
    value_expr = """
        CASE WHEN id < 100000 THEN 'hot' WHEN id < 104000 THEN concat('w', id % 10)
             WHEN id < 105000 THEN concat('c', id % 10) ELSE string(id) END
    """
    df = spark.range(0, 300_000, numPartitions=5).selectExpr(f"{value_expr} AS value")
    actual = {
        row.value: row for row in approx_frequent_values(df, "value", 0.001).collect()
    }
    expected = {"hot": 100_000, **{f"w{i}": 400 for i in range(10)}}
    assert actual.keys() == expected.keys()
    assert all(
        0 <= actual[value].estimate - n <= 75 and actual[value].n_total == 300_000
        for value, n in expected.items()
    )


def test_column_limit_fits_max_sheet_width_and_is_configurable(spark):
    assert len(collect_column_metadata(spark.range(16_384))) == 16_384
    with pytest.raises(ValueError, match="long form"):
        collect_column_metadata(spark.range(MAX_COLUMNS + 1))
    with overridden(spark, {MAX_COLUMNS_SETTING: "5"}), pytest.raises(
        ValueError, match="more than 5"
    ):
        collect_column_metadata(spark.range(6))
