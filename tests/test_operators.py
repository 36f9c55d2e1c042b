"""Tests for the generic operators, validated against brute-force implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import permutations, product

import pytest
from pyspark.errors import PythonException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymap.operators import logistic
from tallymap.operators.asof import asof_join_forward
from tallymap.operators.components import connected_components, link_to_anchors
from tallymap.operators.edits import one_edit_pairs
from tallymap.operators.logistic import logistic_coefficients
from tallymap.operators.lookups import narrowed_to
from tallymap.operators.reshape import replicate_rows, sum_by_key
from tallymap.operators.sampling import stratified_sample
from tallymap.operators.skew import (
    deduplicate_within_batches,
    detect_hot_keys,
    salted_join,
    with_sequence,
)
from tallymap.operators.summaries import frequent_values, with_group_median
from tallymap.session import literal_table
from tests.support import to_multiset


@pytest.fixture(scope="module")
def spread_out(spark):
    """Return a session that shuffles small inputs across multiple partitions, like large inputs on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_out, how):
    rows = (
        [("hot", value % 9) for value in range(60)]
        + [("hot alone", 0)] * 30
        + [("cold", 1), ("left", 2), (None, 3)]
    )
    skewed_df = literal_table(spread_out, rows, "key string, a int")
    right_rows = [("hot", 1), ("hot", 2), ("cold", 3), ("right", 4), (None, 5)]
    right_df = literal_table(spread_out, right_rows, "key string, b int")
    assert detect_hot_keys(skewed_df, "key", hot_rows=10) == ["hot", "hot alone"]
    assert to_multiset(
        salted_join(skewed_df, right_df, "key", how, hot_rows=10)
    ) == to_multiset(skewed_df.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spread_out):
    skewed_df = spread_out.range(9000).withColumn("key", F.lit("hot"))
    joined_df = salted_join(
        skewed_df,
        literal_table(spread_out, [("hot",)], "key string"),
        "key",
        hot_rows=1000,
    )
    assert max(to_multiset(joined_df.select(F.spark_partition_id())).values()) < 3000


def test_detects_all_hot_keys_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(3000 * 12).select((F.col("id") % 3000).alias("key"))
    assert sorted(detect_hot_keys(df, "key", hot_rows=10)) == list(range(3000))


@pytest.mark.parametrize("hot", [[], ["a"]])
def test_with_sequence_matches_window_partitioned_by_key(spark, hot):
    rng = random.Random(1)
    rows = [
        (key, position, rng.random() < 0.6)
        for key in "ab"
        for position in rng.sample(range(-200, 200), 80)
    ]
    df = literal_table(spark, rows, "key string, at int, counts boolean")
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*", F.count_if("counts").over(window), F.lead("at").over(window)
    )
    assert to_multiset(
        with_sequence(df, "key", "at", F.floor(F.col("at") / 10), F.col("counts"), hot)
    ) == to_multiset(expected_df)


def test_deduplicate_within_batches_keeps_every_distinct_row(spark):
    df = literal_table(
        spark, [("a", 1)] * 50 + [("a", None), (None, None)] * 5, "x string, y int"
    ).coalesce(1)
    assert to_multiset(deduplicate_within_batches(df)) == Counter(
        [("a", 1), ("a", None), (None, None)]
    )


def test_batch_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(100).selectExpr("string(id) AS key")
    batch_df = literal_table(spark, [("7",), ("7",), ("x",), (None,)], "key string")
    assert to_multiset(narrowed_to(df, batch_df, "key")) == {("7",): 1}
    assert narrowed_to(df, batch_df, "key", max_bytes=100) is df


def test_asof_join_forward_matches_brute_force(spark):
    rng = random.Random(6)
    tolerance = timedelta(days=20)

    def generate_timestamp():
        return datetime(1969, 11, 1, tzinfo=UTC) + timedelta(
            days=rng.randrange(150), microseconds=rng.randrange(2)
        )

    starts = [(rng.choice("ab"), row_id, generate_timestamp()) for row_id in range(300)]
    events = [
        (rng.choice("ac"), rng.choice("xy"), generate_timestamp()) for _ in range(25)
    ]
    expected = {}
    for (key, row_id, start_time), (event_key, series, event_time) in product(
        starts, events
    ):
        if key == event_key and start_time <= event_time <= start_time + tolerance:
            expected[row_id, series] = min(
                event_time, expected.get((row_id, series), event_time)
            )

    joined_df = asof_join_forward(
        literal_table(spark, starts, "key string, number int, start_time timestamp"),
        literal_table(
            spark, events * 2, "key string, series string, event_time timestamp"
        ),
        key="key",
        series="series",
        within_days=tolerance.days,
    )
    assert {
        (row.number, row.series): row.event_time.astimezone(UTC)
        for row in joined_df.collect()
    } == expected


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_on_chain_star_and_cycle(spread_out, links_per_task):
    chain = [f"c{i:03}" for i in random.Random(2).sample(range(300), 300)]
    star = [f"s{i:02}" for i in range(80)]
    edges = [
        *zip(chain, chain[1:]),
        *(("s40", leaf) for leaf in star),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("o", "o"),
    ]
    edges_df = literal_table(spread_out, edges * 2, "a string, b string")
    actual = dict(connected_components(edges_df, links_per_task).collect())
    assert actual == dict.fromkeys(chain, "c000") | dict.fromkeys(
        star, "s00"
    ) | dict.fromkeys("xyz", "x")


def test_connected_components_and_salted_join_support_struct_keys(spread_out):
    nodes = random.Random(2).sample(list(product(range(-3, 4), repeat=2)), 49)
    edges_df = literal_table(
        spread_out,
        zip(nodes, nodes[1:]),
        "a struct<x: int, y: int>, b struct<x: int, y: int>",
    )
    result_df = connected_components(edges_df, links_per_task=10)
    assert dict(result_df.collect()) == dict.fromkeys(nodes, (-3, -3))
    assert (
        salted_join(
            result_df, result_df.groupBy("component").count(), "component", hot_rows=10
        ).count()
        == 49
    )


def test_anchors_link_only_shared_keys(spark):
    rows = [
        ("b", "k"),
        ("a", "k"),
        ("c", "own"),
        ("c", "own"),
        ("d", None),
        ("e", None),
    ]
    links_df = link_to_anchors(
        literal_table(spark, rows, "node string, key string"), "node", "key"
    )
    assert to_multiset(links_df.select("node", "anchor")) == Counter(
        [("a", "a"), ("b", "a")]
    )


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("Aé𝒵", repeat=size)
    ]
    df = literal_table(
        spark,
        [("b", word) for word in words * 2] + [("other", "AA")],
        "block string, text string",
    )
    expected = Counter(
        ("b", *pair) for pair in permutations(words, 2) if is_one_edit_apart(*pair)
    )
    assert to_multiset(one_edit_pairs(df, "block", "text")) == expected


def test_group_medians_are_exact(spread_out):
    rng = random.Random(3)
    groups = {
        f"n{size}": [rng.expovariate(1) for _ in range(size)]
        for size in (1, 2, 3, 10, 5001, 9998, 60_000)
    }
    groups["ties"] = [0.0] * 20_000 + [1.0] * 20_000
    df = literal_table(
        spread_out,
        [(key, x) for key in groups for x in groups[key]],
        "key string, x double",
    )
    medians_df = (
        with_group_median(df.repartition(5), "key", "x", "median")
        .select("key", "median")
        .distinct()
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    total, min_share = 200_000, 0.01
    expr = "CASE WHEN id % 4 = 0 THEN 'quarter' WHEN id % 100 = 1 THEN 'just enough' WHEN id % 250 = 3 THEN 'rare' END"
    df = spark.range(total, numPartitions=5).selectExpr(
        f"coalesce({expr}, string(id)) AS x"
    )
    estimates = {
        row.value: row for row in frequent_values(df, "x", min_share).collect()
    }
    assert estimates.keys() == {"quarter", "just enough"}
    for value, true_count in (("quarter", 50_000), ("just enough", 2000)):
        assert (
            true_count
            <= estimates[value].estimated_rows
            <= true_count + total * min_share / 2
        )
        assert estimates[value].total_rows == total


def test_stratified_sample_is_correctly_sized_deterministic_and_uniform(spark):
    df = spark.range(20_003).selectExpr(
        "id", "if(id < 20000, id % 200, NULL) AS stratum"
    )
    sample = stratified_sample(df, ["stratum"], ["id"], size=10, seed=0).collect()
    sample_sizes = Counter(
        (row.stratum, row.stratum_size, row.weight) for row in sample
    )
    assert sample_sizes == {(stratum, 100, 10.0): 10 for stratum in range(200)} | {
        (None, 3, 1.0): 3
    }

    decile_counts = Counter(row.id // 2000 for row in sample if row.stratum is not None)
    assert all(150 < count < 250 for count in decile_counts.values())
    assert set(
        stratified_sample(
            df.repartition(5), ["stratum"], ["id"], size=10, seed=0
        ).collect()
    ) == set(sample)
    assert set(
        stratified_sample(df, ["stratum"], ["id"], size=10, seed=1).collect()
    ) != set(sample)


def test_sum_by_key_matches_null_keys_and_returns_null_for_missing_side(spark):
    left_df = literal_table(
        spark, [(None, 1), (None, 2), ("a", 0)], "key string, x int"
    )
    right_df = literal_table(spark, [(None, 5), ("b", 7)], "key string, y int")
    assert to_multiset(sum_by_key(["key"], left_df, right_df)) == Counter(
        [(None, 3, 5), ("a", 0, None), ("b", None, 7)]
    )


def test_replicates_rows_by_count_column(spread_out):
    counts = {"a": 1, None: 10_000, "b": 25_001}
    df = literal_table(spread_out, counts.items(), "key string, copies bigint")
    assert to_multiset(replicate_rows(df, "copies")) == {
        (key,): count for key, count in counts.items()
    }


def test_logistic_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_NEWTON_STEPS", 1)
    rows = [("g", "a", 100, 99), ("g", "b", 100, 1)]
    df = literal_table(
        spark, rows, "model string, f string, trials bigint, successes bigint"
    )
    with pytest.raises(PythonException, match="has not converged"):
        logistic_coefficients(df, "model", ["f"]).collect()


def test_logistic_fit_has_zero_gradient(spark):
    cells = [
        ("a", "x", 900, 700),
        ("a", "y", 40, 0),
        ("b", "x", 10**7, 10**7),
        ("b", None, 55, 20),
        (None, "", 3, 1),
    ]
    rows = [("g", *cell) for cell in cells] + [("no failures", "a", "x", 4, 4)]
    df = literal_table(
        spark, rows, "model string, f string, g string, trials bigint, successes bigint"
    )
    terms = logistic_coefficients(df, "model", ["f", "g"]).collect()
    fitted = {(term.factor, term.value): term.coefficient for term in terms}
    assert {term.model for term in terms} == {"g"}

    gradient = {
        term: 0.0 if term[0] == "intercept" else coefficient
        for term, coefficient in fitted.items()
    }
    for f, g, trials, successes in cells:
        active_terms = [
            term for term in (("intercept", None), ("f", f), ("g", g)) if term in fitted
        ]
        probability = 1 / (1 + math.exp(-sum(fitted[term] for term in active_terms)))
        for term in active_terms:
            gradient[term] += trials * probability - successes
    assert list(gradient.values()) == pytest.approx([0] * 6, abs=1e-6)
