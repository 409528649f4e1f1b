"""Tests for the generic operators against brute-force results, with chunks and tiles small enough to force splitting."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachmart.operators.as_of import as_of_join
from reachmart.operators.components import connected_components
from reachmart.operators.minhash import compute_signatures, find_candidate_pairs
from reachmart.operators.overlap import (
    count_shared_members,
    find_overlapping_sets,
    with_degree,
)
from reachmart.operators.scans import (
    BAND_BITS,
    distinct_with_previous,
    with_running_total,
    with_sliding_total,
    with_row_number,
)
from reachmart.operators.sessions import merge_spans
from reachmart.operators.skew import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    find_hot_keys,
    join_lookup,
    salted_join,
    splittable_join,
    with_group_aggregates,
)
from reachmart.operators.walks import solve_random_walks
from tests.support import assert_same_rows, get_final_plan, make_df, to_sorted_rows

BAND_WIDTH = 2**BAND_BITS
POINTS_SCHEMA = "key string, time long, amount long"


def generate_points(seed: int, size: int = 150) -> list[tuple]:
    """Generate distinct rows with timestamps clustered around band boundaries, leaving some bands empty."""
    rng = random.Random(seed)
    times = [
        band * BAND_WIDTH + offset
        for band in (-3, 0, 1, 2, 9)
        for offset in (-61, -60, -2, -1, 0, 1, 59, 60, 5000)
    ]
    return sorted(
        {
            (rng.choice("aaab"), rng.choice(times), rng.randrange(1, 5))
            for _ in range(size)
        }
    )


@pytest.fixture(params=[1000, 70], ids=["no hot key", "one hot key"])
def hot_key_rows(request, setting) -> None:
    setting(HOT_KEY_SETTING, str(request.param))


def test_running_total(spark):
    rows = generate_points(1)

    def sum_amounts(key: str, max_time: float) -> int:
        return sum(
            amount
            for row_key, time, amount in rows
            if row_key == key and time <= max_time
        )

    expected = [
        (key, time, amount, sum_amounts(key, time), sum_amounts(key, np.inf))
        for key, time, amount in rows
    ]
    assert_same_rows(
        with_running_total(
            make_df(spark, rows, POINTS_SCHEMA), ["key"], "time", "amount"
        ),
        expected,
    )


def test_distinct_with_previous(spark, hot_key_rows):
    rows = generate_points(2)
    expected = [
        (*row, previous[1:] if previous[0] == row[0] else None)
        for previous, row in pairwise([(None,), *rows])
    ]
    duplicated_df = make_df(spark, rows + rows[:9], POINTS_SCHEMA)
    assert_same_rows(
        distinct_with_previous(duplicated_df, ["key"], ["time", "amount"]), expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("first", "last"), [(0, 59), (-60, -1), (-2, 2), (1, 61), (-3 * BAND_WIDTH, -1)]
)
def test_sliding_total(spark, first, last):
    rows = generate_points(3)
    expected = [
        (
            *row,
            sum(
                amount
                for key, time, amount in rows
                if key == row[0] and first <= time - row[1] <= last
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        with_sliding_total(
            make_df(spark, rows, POINTS_SCHEMA), ["key"], "amount", first, last
        ),
        expected,
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("within", [None, 0, 60, 2 * BAND_WIDTH])
def test_as_of_join(spark, hot_key_rows, within, forward):
    left_rows = [*generate_points(4), *generate_points(4, 20), ("c", 0, 1)]
    right_rows = generate_points(5, 40)

    def find_match(key: str, time: int) -> tuple | None:
        sign = 1 if forward else -1
        candidates = sorted(
            (sign * (row[1] - time), row[1:]) for row in right_rows if row[0] == key
        )
        return next(
            (
                row
                for distance, row in candidates
                if 0 <= distance <= (np.inf if within is None else within)
            ),
            None,
        )

    joined_df = as_of_join(
        make_df(spark, left_rows, POINTS_SCHEMA),
        make_df(spark, right_rows, POINTS_SCHEMA),
        ["key"],
        within,
        forward,
    )
    assert_same_rows(joined_df, [(*row, find_match(*row[:2])) for row in left_rows])


def test_with_group_aggregates(spark, hot_key_rows):
    rows = generate_points(9)
    first_times = {
        key: min(time for row_key, time, _ in rows if row_key == key) for key in "ab"
    }
    later_counts = {
        key: sum(
            row_key == key and time > first_times[key] for row_key, time, _ in rows
        )
        for key in "ab"
    }
    agg_steps = {"first": F.min("time")}, {
        "later": F.count_if(F.col("time") > F.col("first"))
    }
    result_df = with_group_aggregates(
        make_df(spark, rows, POINTS_SCHEMA), ["key"], *agg_steps
    )
    assert_same_rows(
        result_df, [(*row, first_times[row[0]], later_counts[row[0]]) for row in rows]
    )


def test_with_row_number_across_partitions(spark, many_partitions):
    df = spark.range(3 * BAND_WIDTH).withColumn("key", F.col("id") % 2)
    numbered_df = with_row_number(df, ["key"], [F.desc("id")], "number")
    assert (
        numbered_df.filter(
            F.col("number") == F.floor((3 * BAND_WIDTH + 1 - F.col("id")) / 2)
        ).count()
        == 3 * BAND_WIDTH
    )


def test_merge_spans_merges_nested_intervals(spark):
    spans = [
        ("a", *span, 1)
        for span in [
            (0, 9000),
            (10, 20),
            (5000, 5000),
            (10_800, 10_800),
            (12_601, 12_601),
        ]
    ]
    merged_df = merge_spans(
        make_df(
            spark,
            spans,
            "user_id string, session_start long, session_end long, events long",
        )
    )
    assert to_sorted_rows(merged_df) == [("a", 0, 10_800, 4), ("a", 12_601, 12_601, 1)]


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_preserves_results(
    spark, many_partitions, setting, how
):
    setting(HOT_KEY_SETTING, "50")
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    skewed_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(0, 500, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    assert len(find_hot_keys(skewed_df, ["key"]).pieces_by_hash) == 2
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salted_join_rejects_full_joins_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(TypeError, match="same key types"):
        salted_join(spark.range(1), make_df(spark, [(0,)], "id int"), ["id"])


@pytest.mark.side_by_side
@pytest.mark.parametrize("tile_size", [3, 128])
def test_shared_members(spark, tile_size):
    rng = random.Random(6)
    sets = {
        f"set-{i}": {"everywhere", *map(str, rng.sample(range(60), i % 8))}
        for i in range(40)
    }
    sets |= {
        "twin": {"x", "y"},
        "other twin": {"x", "y"},
        "apart": set(map(str, range(20))),
    }
    rows = [(set_id, member) for set_id in sets for member in sets[set_id]]
    memberships_df = make_df(spark, rows, "set_id string, member string")
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    assert_same_rows(
        count_shared_members(with_degree(memberships_df), tile_size),
        [row for row in overlaps if row[2] >= 1],
    )
    assert_same_rows(
        find_overlapping_sets(memberships_df, tile_size),
        [row for row in overlaps if row[2] >= 2],
    )


@pytest.mark.parametrize("size", [8, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(spark, size):
    members = [
        (set_id, str(i + offset))
        for set_id, offset in (("a", 0), ("b", size // 4))
        for i in range(size)
    ]
    (_, signature_a), (_, signature_b) = compute_signatures(
        make_df(spark, members, "set_id string, member string"), 512
    ).collect()
    assert np.mean(np.equal(signature_a, signature_b)) == pytest.approx(0.6, abs=0.08)


@pytest.mark.side_by_side
@pytest.mark.parametrize("size", [4, 40, 400])
def test_lsh_banding_has_high_recall_at_60_percent_similarity_and_no_disjoint_pairs(
    spark, size
):
    members_df = spark.range(300 * size).select(
        F.floor(F.col("id") / size).alias("couple"), F.col("id") % size
    )
    paired_df = members_df.toDF("couple", "number").withColumn(
        "side", F.explode(F.lit([0, 1]))
    )
    memberships_df = paired_df.select(
        (F.col("couple") * 2 + F.col("side")).alias("set_id"),
        F.concat_ws("-", "couple", F.col("number") + F.col("side") * (size // 4)).alias(
            "member"
        ),
    )
    candidate_pairs = to_sorted_rows(find_candidate_pairs(memberships_df))
    assert len(candidate_pairs) == len(set(candidate_pairs)) >= 294
    assert all(a % 2 == 0 and b == a + 1 for a, b in candidate_pairs)


def test_connected_components_of_chain_star_and_ring_split_across_tasks(
    spark, many_partitions, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    vertices = list(map(str, range(700)))
    random.Random(7).shuffle(vertices)
    chain = vertices[:400]
    star = vertices[400:600]
    ring = vertices[600:698]
    pair = vertices[698:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
        pair,
        pair[::-1],
    ]
    components = defaultdict(list)
    for vertex, component in connected_components(
        make_df(spark, edges, "a string, b string"), 1
    ).collect():
        components[component].append(vertex)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, ring, pair))
    )
    assert all(component in members for component, members in components.items())


@pytest.mark.parametrize(
    ("broadcast_bytes", "chance"),
    [("100000", 0.2), ("0", 0.002)],
    ids=["in tasks", "by joins"],
)
def test_random_walks_match_matrix_inversion(spark, setting, broadcast_bytes, chance):
    setting(BROADCAST_SETTING, broadcast_bytes)
    rng = np.random.default_rng(8)
    transition_matrix = rng.random((9, 9)) * (rng.random((9, 9)) < 0.3) * chance
    rewards = rng.random(9) * (1 - transition_matrix.sum(axis=1))
    expected_visits = np.linalg.inv(np.eye(9) - transition_matrix)
    states_df = make_df(
        spark, zip(map(str, range(9)), rewards), "state string, reward double"
    )
    transitions = [
        (str(origin), str(target), transition_matrix[origin, target])
        for origin, target in np.argwhere(transition_matrix)
    ]
    result_df = solve_random_walks(
        states_df,
        make_df(spark, transitions, "origin string, target string, chance double"),
    )
    assert_same_rows(
        result_df,
        zip(map(str, range(9)), expected_visits @ rewards, expected_visits.diagonal()),
    )


def test_find_hot_keys_returns_all_keys_larger_than_a_shuffle_partition(spark, setting):
    df = spark.range(1100 * 50_000).select((F.col("id") % 1100).alias("key"))
    assert not find_hot_keys(df, ["key"])
    setting("spark.sql.shuffle.partitions", "3000")
    assert len(find_hot_keys(df, ["key"]).pieces_by_hash) == 1100


def test_join_lookup_broadcasts_only_below_size_threshold(
    spark, many_partitions, setting
):
    setting(BROADCAST_SETTING, "1000")
    plans = [
        get_final_plan(join_lookup(spark.range(9), spark.range(size), ["id"]))
        for size in (10, 100)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_aqe_splits_skewed_join_between_two_aggregations(
    spark, many_partitions, setting
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    skewed_df = spark.range(50_000).select("id", F.least("id", F.lit(100)).alias("key"))
    joined_df = (
        splittable_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert "skew=true" in get_final_plan(joined_df)
