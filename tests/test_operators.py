"""Test the generic operators against brute-force references on skewed inputs with a single hot key."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from serieslake.operators.frames import split_by_time
from serieslake.operators.graphs import connected_components, follow_chains
from serieslake.operators.latest import get_earliest_per_key, latest
from serieslake.operators.neighbours import find_nearest_neighbours
from serieslake.operators.ordered import (
    as_of_join_backward,
    as_of_join_forward,
    with_running_total,
    run_length_encode,
)
from serieslake.operators.pairs import SALT_COLUMNS, salted_join, salt_and_copartition
from serieslake.operators.prefixes import explode_prefixes
from serieslake.operators.skew import deduplicate_stream, lookup_join, reduce_by_key
from serieslake.operators.timelines import to_timelines
from tests.builders import rows, rows_read

pytestmark = pytest.mark.usefixtures("as_on_large_data")


def skewed_keys(rng, count):
    return rng.choices(["a", "hot", "m", "z"], [1, 20, 1, 2], k=count)


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_and_earliest_respect_ordering_and_preserve_nulls(spark, partitions):
    df = spark.createDataFrame(
        [("k", 1, 9.0), ("k", 3, None), ("k", 2, 5.0)],
        "key string, at int, value double",
    )
    assert rows(latest(df.repartition(partitions), ["key"], ["at"])) == [("k", 3, None)]
    assert rows(get_earliest_per_key(df.repartition(partitions), ["key"], ["at"])) == [
        ("k", 1, 9.0)
    ]


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    data = [
        (key, ts, rng.randint(-5, 5)) for ts, key in enumerate(skewed_keys(rng, 500))
    ]
    expected = []
    for _, group in groupby(sorted(data), lambda row: row[0]):
        group_rows = list(group)
        expected += [
            (*row, total)
            for row, total in zip(
                group_rows, accumulate(row[2] for row in group_rows), strict=True
            )
        ]
    df = spark.createDataFrame(data, "key string, at int, amount int")
    assert rows(with_running_total(df, ["key"], ["at"], "amount", "total")) == expected


@pytest.mark.parametrize("change_rate", [0, 0.004, 0.3, 1])
def test_run_length_encode_handles_runs_within_and_across_partitions(
    spark, change_rate
):
    rng = random.Random(2)
    data, value = [], None
    for row_id, key in enumerate(sorted(skewed_keys(rng, 800))):
        if rng.random() < change_rate:
            value = rng.choice(
                [candidate for candidate in (None, 1.0, 2.0) if candidate != value]
            )
        data.append((key, row_id // 3, row_id, value))

    expected = []
    for key, group in groupby(data, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, lambda row: row[3])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, i + 1, run[0][3], len(run), starts[i], starts[i + 1])
            for i, run in enumerate(runs)
        ]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "key string, at int, id int, value double")
    assert rows(run_length_encode(df, ["key"], ["at", "id"], "value")) == expected


@pytest.mark.parametrize(("distinct", "length"), [(True, 5), (False, 10)])
def test_run_length_encode_handles_duplicates_consistently_for_hot_cold_and_null_keys(
    spark, monkeypatch, distinct, length
):
    monkeypatch.setattr("serieslake.operators.skew.HOT_SHARE", 0.2)
    sizes = {None: 400, "cold": 20, "hot": 400}
    data = [
        (key, ts, float(ts // 5 % 2))
        for key, size in sizes.items()
        for ts in range(size)
    ]
    expected = [
        (
            key,
            ts // 5 + 1,
            float(ts // 5 % 2),
            length,
            ts,
            ts + 5 if ts + 5 < size else None,
        )
        for key, size in sizes.items()
        for ts in range(0, size, 5)
    ]
    df = spark.createDataFrame(data * 2, "key string, at int, value double")
    assert rows(run_length_encode(df, ["key"], ["at"], "value", distinct)) == expected


def test_as_of_joins_include_exact_matches_and_ignore_null_timestamps(spark):
    rng = random.Random(3)
    facts = [
        (key, rng.randrange(60), rng.randrange(1000)) for key in skewed_keys(rng, 150)
    ]
    probes = (
        [(key, rng.randrange(-5, 65)) for key in skewed_keys(rng, 200)]
        + [("hot", 30)] * 300
        + [("hot", None)]
    )
    fact_df = spark.createDataFrame(
        [*facts, ("hot", None, 5000), ("hot", None, -1)], "key string, at int, fact int"
    )
    probe_df = spark.createDataFrame(probes, "key string, at int")

    def brute_force_join(agg_func, sign):
        def find_matches(key, ts):
            return (
                fact
                for fact_key, fact_ts, fact in facts
                if fact_key == key and ts is not None and sign * fact_ts <= sign * ts
            )

        return Counter(
            (key, ts, agg_func(find_matches(key, ts), default=None))
            for key, ts in probes
        )

    assert Counter(
        rows(as_of_join_backward(probe_df, fact_df, ["key"], "at", "fact"))
    ) == brute_force_join(max, 1)
    assert Counter(
        rows(as_of_join_forward(probe_df, fact_df, ["key"], "at", "fact"))
    ) == brute_force_join(min, -1)


def test_explode_prefixes_matches_literally(spark):
    names = ["a_b", "a%b", "axb", "A_b", "ação", "", "a"]
    prefixes = ["a_", "a%", "a", "", "açã", "a_bc", "a?"]
    prefixes_df = spark.createDataFrame(
        [(prefix,) for prefix in prefixes], "prefix string"
    )
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    matches = explode_prefixes(names_df, col("name"), prefixes_df, "prefix").join(
        prefixes_df, "prefix"
    )
    assert rows(matches) == sorted(
        (prefix, name)
        for prefix in prefixes
        for name in names
        if name.startswith(prefix)
    )


def test_salted_join_matches_standard_join_and_bounds_bucket_size(spark):
    rng = random.Random(4)
    left = spark.createDataFrame(
        list(enumerate([*skewed_keys(rng, 120), "left only"])), "l int, key string"
    )
    right = spark.createDataFrame(
        list(enumerate(skewed_keys(rng, 60))), "r int, key string"
    )
    assert rows(salted_join(left, right, "key", "l", "r", side=10)) == rows(
        left.join(right, "key")
    )
    for salted_df in salt_and_copartition(left, right, "key", "l", "r", side=10):
        assert (
            salted_df.groupBy("key", *SALT_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 25
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_and_keeps_hot_keys_distributed(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE id END AS key"
    facts = spark.range(9000, numPartitions=6).selectExpr("id", key_expr)
    lookup = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(facts, lookup, "key", how)
    assert rows(joined) == rows(facts.join(lookup, "key", how))
    assert (
        max(Counter(rows(joined.select("key", spark_partition_id()))).values()) == 500
    )


def test_reduce_by_key_bounds_rows_per_task_and_keeps_hot_key_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr("serieslake.operators.skew.ROWS_PER_TASK", 500)
    facts = spark.range(18000, numPartitions=18).selectExpr(
        "CASE WHEN id % 3 > 0 THEN id DIV 3 END AS key"
    )

    def count_by_key_and_task(df):
        return (
            df.withColumn("task", spark_partition_id()).groupBy("key", "task").count()
        )

    counts = reduce_by_key(facts, ["key"], count_by_key_and_task)
    assert rows(counts.dropna(), "key", "count") == [(key, 2) for key in range(6000)]
    rows_per_task = [count for _, count in rows(counts.groupBy("task").sum("count"))]
    assert sum(rows_per_task) == 18000 and max(rows_per_task) <= 1000


@pytest.mark.parametrize(
    ("key", "passes"), [("id", 2), ("CASE WHEN id % 1000 > 0 THEN id END", 3)]
)
def test_reduce_by_key_requires_third_scan_only_for_hot_keys(
    spark, monkeypatch, key, passes
):
    monkeypatch.setattr("serieslake.operators.skew.ROWS_PER_TASK", 10_000)
    facts = spark.range(50_000, numPartitions=4).selectExpr(f"{key} AS key")
    assert (
        rows_read(
            spark, lambda: reduce_by_key(facts, ["key"], DataFrame.distinct).count()
        )
        == passes * 50_000
    )


def test_deduplicate_stream_removes_duplicates_and_preserves_nulls(spark):
    distinct_rows = [(1, None), (2, ""), (3, "ação")]
    assert (
        rows(
            deduplicate_stream(
                spark.createDataFrame(distinct_rows * 50, "id int, text string"), ["id"]
            )
        )
        == distinct_rows
    )


def test_to_timelines_fills_missing_steps_with_null(spark):
    points = [("a", 9, 3.0), ("a", 5, 1.0), ("a", 6, 2.0), ("b", 1, 7.0)]
    df = spark.createDataFrame(points, "k string, t int, v double")
    assert rows(to_timelines(df, "k", "t", "v")) == [
        ("a", 5, [1.0, 2.0, None, None, 3.0]),
        ("b", 1, [7.0]),
    ]


def test_follow_chains_resolves_deep_chains_and_detects_cycles(spark):
    links = {node: node + 1 for node in range(300)} | dict.fromkeys(
        range(1000, 1200), 150
    )
    links |= {
        2000: None,
        2001: 2000,
        3000: 3000,
        4000: 4001,
        4001: 4002,
        4002: 4003,
        4003: 4001,
    }

    def traverse(start):
        node, hops = start, 0
        while links.get(node) is not None:
            node, hops = links[node], hops + 1
            if hops > len(links):
                return start, None, None, None
        return start, node, hops, node in links

    df = spark.createDataFrame(list(links.items()), "node int, next int")
    assert rows(follow_chains(df)) == [traverse(node) for node in sorted(links)]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:], strict=False)) + [
        (299, leaf) for leaf in range(200, 299)
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)] + [
        (600, 600)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        rows(connected_components(spark.createDataFrame(edges, "node int, peer int")))
        == expected
    )


def test_split_by_time_assigns_boundary_rows_to_later_batch(spark):
    timestamps = [
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 1, 1),
        datetime(2026, 1, 1),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp_ntz")
    batches = split_by_time(df, "at", [date(2026, 1, 1), date(2025, 1, 1)])
    assert [rows(batch) for batch in batches] == [[(ts,)] for ts in timestamps]


@pytest.mark.parametrize(
    ("distinct", "copies"), [(2000, 1000), (3, 0), (1, 40), (1, 0), (0, 0)]
)
def test_nearest_neighbours_meet_recall_threshold_on_random_and_duplicate_vectors(
    spark, distinct, copies
):
    vectors = np.random.default_rng(6).normal(size=(distinct, 36))
    vectors = np.vstack([vectors, *[vectors[:1]] * copies])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id string, vector array<double>"
    )
    neighbours = find_nearest_neighbours(points, 5, recall=0.95).neighbours
    result = [
        (int(a), int(b), similarity, rank)
        for a, b, similarity, rank in rows(neighbours)
    ]

    k = min(5, len(vectors) - 1)
    expected_ranks = [(a, rank + 1) for a in range(len(vectors)) for rank in range(k)]
    assert sorted((a, rank) for a, _, _, rank in result) == expected_ranks
    assert len({(a, b) for a, b, _, _ in result if a != b}) == len(result)
    exact_similarities = vectors @ vectors.T
    assert np.allclose(
        [similarity for _, _, similarity, _ in result],
        [exact_similarities[a, b] for a, b, _, _ in result],
    )
    np.fill_diagonal(exact_similarities, -2)
    sorted_similarities = np.sort(exact_similarities, axis=1)
    hits = sum(
        similarity >= sorted_similarities[a, -k] - 1e-9
        for a, _, similarity, _ in result
    )
    assert hits >= 0.9 * len(result)


def test_nearest_neighbour_search_scales_subquadratically(spark):
    def count_comparisons(size):
        vectors = np.random.default_rng(size).normal(size=(size, 24))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        points = spark.createDataFrame(
            pa.table({"id": list(map(str, range(size))), "vector": list(vectors)})
        )
        search = find_nearest_neighbours(points, 5)
        result = search.neighbours.toArrow().to_pandas().astype({"id": int})
        assert (np.bincount(result.id, minlength=size) == 5).all()

        kth_similarity = np.sort(vectors[:500] @ vectors.T)[:, -6]
        sample = result[result.id < 500]
        assert (sample.similarity >= kth_similarity[sample.id] - 1e-9).mean() >= 0.8
        return search.comparisons

    # An all-pairs search would need 64x the comparisons for 8x the input.
    assert count_comparisons(8_000) < 20 * count_comparisons(1_000)
