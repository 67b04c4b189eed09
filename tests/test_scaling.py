"""Check that the utilities for hot keys and large tables return exact results and distribute work across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit, spark_partition_id, when

from funnelmill.operators import chains
from funnelmill.scaling.components import find_connected_components
from funnelmill.scaling.folds import OrderedFold, fold_in_order
from funnelmill.scaling.hot_keys import build_oversized_group_filter
from funnelmill.scaling.linear import solve, salt_and_partition_links
from funnelmill.scaling.lookups import broadcast_blocks, look_up
from funnelmill.scaling.numbering import with_global_position, with_running_total
from funnelmill.scaling.ordering import (
    with_ordered_group_columns,
    split_into_sorted_pieces,
)
from funnelmill.scaling.sliding import with_trailing_aggregates
from funnelmill.settings import MAX_GROUP_ROWS, MAX_LOCAL_BYTES, overridden
from funnelmill.sources.scratch import materialize, create_work_folder
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 240_000


@pytest.fixture
def skewed(spark):
    """Yield events spaced ten seconds apart, with a third of the rows on one hot key."""
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 5000).cast("string"))
    conf = {
        MAX_GROUP_ROWS.key: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        yield spark.range(NUM_ROWS).select(
            key.alias("key"), (col("id") * 10).alias("epoch_s"), lit("e").alias("event")
        )


def get_largest_partition_share(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_sampling_detects_only_the_hot_key(skewed):
    for df in (skewed, materialize(skewed)):
        assert collect_sorted_rows(
            df.where(build_oversized_group_filter(df, ["key"])).groupBy("key").count()
        ) == [("hot", NUM_ROWS // 3)]
        assert build_oversized_group_filter(df.where("key != 'hot'"), ["key"]) is None


def test_detects_all_oversized_groups_at_high_cardinality(spark):
    df = spark.range(100_000).selectExpr("if(id < 60000, id % 15000, id) AS key")
    with overridden(spark, {MAX_GROUP_ROWS.key: 3}):
        oversized_df = df.where(build_oversized_group_filter(df, ["key"]))
    assert (
        oversized_df.where("key < 15000").count() == 60_000
        and oversized_df.count() < 61_000
    )


@pytest.mark.parametrize(
    "second", ["epoch_s", "0L"], ids=["over many hours", "with a stuck clock"]
)
def test_hot_key_is_split_into_fixed_size_pieces_across_partitions(skewed, second):
    pieces_df = split_into_sorted_pieces(
        skewed.withColumn("epoch_s", expr(second)), ["key"], col("epoch_s"), 300
    )
    hot_df = pieces_df.where("key = 'hot'")
    full_pieces = [(piece, 267, 300) for piece in range(1, 267)]
    assert collect_sorted_rows(hot_df.selectExpr("piece", "pieces", "size(items)")) == [
        *full_pieces,
        (267, 267, 200),
    ]
    assert get_largest_partition_share(hot_df) < 0.25


def test_salting_distributes_hub_links_across_partitions(skewed):
    salted_df, _ = salt_and_partition_links(
        skewed.selectExpr("epoch_s AS node", "key AS neighbour")
    )
    assert get_largest_partition_share(salted_df) < 0.2


@pytest.mark.parametrize(
    "second", ["epoch_s", "0L"], ids=["over many hours", "all copies of one row"]
)
def test_hot_key_sort_is_distributed_across_partitions(skewed, second):
    ordered_df = with_ordered_group_columns(
        skewed.withColumn("epoch_s", expr(second)),
        ["key"],
        lags={"before": ("epoch_s", 1)},
    )
    assert get_largest_partition_share(ordered_df.where("before IS NOT NULL")) < 0.2


def test_fold_processes_hot_key_in_hourly_buckets(skewed):
    max_bucket_size_fold = OrderedFold(whole=F.size, part=F.size, combine=array_max)
    folded_df = fold_in_order(
        skewed, ["key"], col("epoch_s"), max_bucket_size_fold, "longest"
    )
    assert collect_sorted_rows(folded_df.where("key = 'hot'")) == [("hot", 120)]


def test_lookup_too_large_to_broadcast_distributes_hot_key(spark, skewed):
    lookup_df = create_df(
        spark,
        [("hot", 1), *((str(key), 2) for key in range(100))],
        "key string, value int",
    )
    expected = collect_sorted_rows(
        skewed.join(lookup_df, "key", "left").groupBy("value").count()
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        look_up(skewed, lookup_df, ["key"], ["epoch_s"], "left")
    )
    with overridden(spark, {MAX_LOCAL_BYTES.key: 100}):
        joined_df = look_up(skewed, lookup_df, ["key"], ["epoch_s"], "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_largest_partition_share(joined_df) < 0.3
    assert collect_sorted_rows(joined_df.groupBy("value").count()) == expected


def test_broadcast_blocks_contain_every_row_exactly_once(spark):
    with overridden(spark, {MAX_LOCAL_BYTES.key: 2000}):
        blocks = [
            block.value["id"].to_pylist()
            for block in broadcast_blocks(spark.range(1000))
        ]
    assert len(blocks) == 4
    assert sorted(row_id for block in blocks for row_id in block) == list(range(1000))


def test_positions_lags_and_minima(spark, either_route):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaaabc"), rng.randrange(-3, 4) * 2000, rng.choice("xy"))
        for _ in range(90)
    ]
    expected = []
    for key in "abc":
        group = sorted(row for row in rows if row[0] == key)
        expected += [
            (*row, n + 1, group[n - 2][2] if n >= 2 else None, group[0][1])
            for n, row in enumerate(group)
        ]
    events_df = create_df(spark, rows, "key string, epoch_s bigint, event string")
    ordered_df = with_ordered_group_columns(
        events_df,
        ["key"],
        lags={"two_back": ("event", 2)},
        minima={"start": col("epoch_s")},
    )
    assert_same_rows(collect_sorted_rows(ordered_df), expected)


@pytest.mark.parametrize("span", [0, 1, 7])
def test_trailing_sums_and_minima(spark, span):
    rng = random.Random(span)
    points = [
        (rng.choice("ab"), rng.randrange(-20, 20), rng.randrange(100))
        for _ in range(60)
    ]
    expected = []
    for key, time, value in points:
        window_values = [
            other_value
            for other_key, other_time, other_value in points
            if other_key == key and 0 <= time - other_time <= span
        ]
        expected.append((key, time, value, sum(window_values), min(window_values)))
    df = create_df(spark, points, "key string, time bigint, value bigint")
    value = col("value")
    assert_same_rows(
        collect_sorted_rows(
            with_trailing_aggregates(
                df, ["key"], col("time"), span, {"sum": value}, {"min": value}
            )
        ),
        expected,
    )


def test_global_positions_are_consecutive_across_partitions(spark):
    unsorted_df = spark.range(0, 5000, 1, 4).select(
        (col("id") * 7919 % 5000).alias("number")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_position(unsorted_df, ["number"], "position")
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (number, number + 1) for number in range(5000)
    ]


def test_long_chain_forms_one_connected_component(spark, either_route):
    chain = random.Random(2).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), (501, 500), (500, 501), (600, 600), (700, None)]
    components_df = find_connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 150)),
        (501, 500),
    ]


@pytest.mark.parametrize("nodes", [40, 2000], ids=["dense", "sparse"])
def test_solver_matches_numpy_on_slowly_converging_systems(spark, nodes):
    rng = random.Random(3)
    links = [
        (node, rng.randrange(nodes), 0.333) for node in range(nodes) for _ in range(3)
    ]
    matrix = np.eye(nodes)
    for node, neighbour, weight in links:
        matrix[node, neighbour] -= weight
    constants = [rng.random() for _ in range(nodes)]
    solution_df = solve(
        create_df(spark, links, "node int, neighbour int, weight double"),
        create_df(spark, enumerate(constants), "node int, value double").withColumn(
            "system", lit("only")
        ),
    )
    assert_same_rows(
        collect_sorted_rows(solution_df.drop("system")),
        enumerate(np.linalg.solve(matrix, constants).tolist()),
    )


def test_work_folders_are_created_under_spark_checkpoint_dir(spark, checkpoint_dir):
    assert create_work_folder(spark).path.startswith(f"{checkpoint_dir}/")


def test_running_totals_span_ranges_without_single_partition_shuffle(spark):
    values = [None if i < 300 else i % 7 - 4 for i in range(1000)]
    df = create_df(
        spark, [(i // 2, value) for i, value in enumerate(values)], "at int, value int"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_total(df, ["at"], "value", "total")
    expected = [
        (sort_key, sum(filter(None, values[: 2 * sort_key + 2])))
        for sort_key in range(500)
    ]
    assert collect_sorted_rows(totals_df.select("at", "total")) == sorted(expected * 2)
    assert "SinglePartition" not in get_physical_plan(totals_df)


@pytest.mark.parametrize("hubs", [3, 20])
def test_long_tail_nodes_are_solved_exactly_without_computing_all_pairs(
    spark, monkeypatch, hubs
):
    num_nodes = 600
    rng = np.random.default_rng(0)
    solutions = []
    transitions = np.zeros((num_nodes, num_nodes))
    rewards = rng.random(num_nodes)
    transitions[:3], transitions[:, :3] = rng.random((3, num_nodes)), rng.random(
        (num_nodes, 3)
    )
    transitions[tuple(rng.integers(num_nodes, size=(2, 200)))] = transitions[
        [7, 8, 9], [8, 7, 9]
    ] = 1
    transitions *= 0.8 / transitions.sum(axis=1, keepdims=True)
    links_df = create_df(
        spark,
        zip(*transitions.nonzero(), transitions[transitions > 0]),
        "node bigint, neighbour bigint, weight double",
    )
    nodes_df = create_df(
        spark,
        zip(range(num_nodes), transitions.sum(axis=0), rewards),
        "node bigint, visits double, reward double",
    )

    def solve_and_record(*args):
        solutions.append(solve(*args))
        return solutions[-1]

    monkeypatch.setattr(chains, "solve", solve_and_record)
    visits = np.linalg.inv(np.eye(num_nodes) - transitions)
    expected = np.column_stack([range(num_nodes), visits.diagonal(), visits @ rewards])
    assert np.allclose(
        collect_sorted_rows(
            chains.expected_visits_and_rewards(links_df, nodes_df, hubs)
        ),
        expected,
        rtol=1e-10,
        atol=0,
    )
    assert (
        sum(solution_df.count() for solution_df in solutions) < (hubs + 6) * num_nodes
    )
