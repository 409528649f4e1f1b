"""Expected total reward and expected visits to the start state, for each state of an absorbing Markov chain.

Both are computed by iterating over the sparse transitions until the survival probability is negligible,
with no iteration limit. Only two numbers per state are kept, never a states-by-states matrix.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.operators.skew import fits_broadcast, splittable_join
from reachmart.session import materialize_as_table

CONVERGENCE_TOLERANCE = 1e-11

_ID_ENCODING_SHRINK_FACTOR = 5
_TRANSITIONS_PER_TASK = 10**8
_ROWS_PER_BLOCK = 10**9

# Maximum deflation coefficient: subtracting a larger multiple of the quasi-stationary distribution loses precision.
_MAX_LINGERING = 100


def solve_random_walks(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the expected total ``value`` and ``own_visits`` (including the first) of a walk from each ``state``.

    ``states`` holds each string ``state`` and its ``reward`` per visit, which must not exceed its absorption
    probability. ``transitions`` holds ``origin, target, chance``. If both are small enough to broadcast, start
    states are partitioned across tasks; otherwise iterative joins process one block of start states at a time.
    """
    states = materialize_as_table(states)
    transitions = materialize_as_table(transitions)
    can_broadcast = fits_broadcast(
        transitions, _ID_ENCODING_SHRINK_FACTOR
    ) and fits_broadcast(states)
    return (
        _solve_in_tasks(states, transitions)
        if can_broadcast
        else _solve_by_joins(states, transitions)
    )


def _solve_in_tasks(states: DataFrame, transitions: DataFrame) -> DataFrame:
    spark = states.sparkSession
    transition_table = transitions.toArrow()
    state_names, rewards = (
        column.combine_chunks() for column in states.toArrow().columns
    )
    endpoint_indices = (
        pc.index_in(transition_table[endpoint], state_names).to_numpy().astype(np.int64)
        for endpoint in ("origin", "target")
    )
    broadcast_graph = spark.sparkContext.broadcast(
        (
            state_names,
            rewards.to_numpy(),
            *endpoint_indices,
            transition_table["chance"].to_numpy(),
        )
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_names, rewards, origins, targets, probabilities = broadcast_graph.value
        num_states = len(rewards)

        def propagate(distribution: np.ndarray) -> np.ndarray:
            return np.bincount(
                targets, probabilities * distribution[origins], num_states
            )

        values, survival, quasi_stationary = (
            rewards,
            np.ones(num_states),
            np.ones(num_states),
        )
        while survival.max(initial=0) > CONVERGENCE_TOLERANCE:
            values = rewards + np.bincount(
                origins, probabilities * values[targets], num_states
            )
            survival, quasi_stationary = np.bincount(
                origins, probabilities * survival[targets], num_states
            ), propagate(quasi_stationary)

        # Deflation: long walks converge to the quasi-stationary distribution. Propagate it once here and
        # subtract it from every walk, which leaves a residual that decays several times faster.
        distribution = quasi_stationary = quasi_stationary / (
            quasi_stationary.sum() or 1
        )
        quasi_stationary_visits, coefficients = np.zeros(num_states), survival / (
            quasi_stationary @ survival or np.inf
        )
        while distribution.sum() > CONVERGENCE_TOLERANCE / _MAX_LINGERING:
            quasi_stationary_visits, distribution = (
                quasi_stationary_visits + distribution,
                propagate(distribution),
            )

        # Iteratively prune states with no incoming or no outgoing edges, as they can't be part of a cycle.
        edges = np.stack([origins, targets])
        while not (
            keep_mask := np.isin(edges[0], edges[1]) & np.isin(edges[1], edges[0])
        ).all():
            edges = edges[:, keep_mask]
        may_return = np.bincount(edges[0], minlength=num_states) > 0

        def compute_own_visits(start: int) -> float:
            if not may_return[start]:
                return 1.0
            coefficient = (
                coefficients[start] if coefficients[start] <= _MAX_LINGERING else 0.0
            )
            residual = -coefficient * quasi_stationary
            visits = coefficient * quasi_stationary_visits[start]
            residual[start] += 1
            while np.abs(residual).sum() > CONVERGENCE_TOLERANCE:
                visits = visits + residual[start]
                residual = propagate(residual)
            return visits

        for start_ids in (batch["id"].to_numpy() for batch in batches):
            columns = [
                state_names.take(start_ids),
                values[start_ids],
                list(map(compute_own_visits, start_ids)),
            ]
            yield pa.record_batch(columns, names=["state", "value", "own_visits"])

    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        len(state_names) * len(transition_table) // _TRANSITIONS_PER_TASK,
    )
    start_ids = spark.range(len(state_names), numPartitions=num_tasks)
    return start_ids.mapInArrow(
        solve_partition, "state string, value double, own_visits double"
    )


def _solve_by_joins(states: DataFrame, transitions: DataFrame) -> DataFrame:
    num_blocks = math.ceil(states.count() ** 2 / _ROWS_PER_BLOCK)
    result = None
    mass_at_start = F.when(F.col("state") == F.col("start"), F.col("mass")).otherwise(0)
    for block in range(num_blocks):
        start_states = states.filter(F.pmod(F.xxhash64("state"), num_blocks) == block)
        walks = start_states.select(
            F.col("state").alias("start"), "state", F.lit(1.0).alias("mass")
        )
        while (
            not walks.groupBy("start")
            .sum("mass")
            .filter(F.col("sum(mass)") > CONVERGENCE_TOLERANCE)
            .isEmpty()
        ):
            contributions = splittable_join(walks, states, ["state"]).select(
                "start", F.col("mass") * F.col("reward"), mass_at_start
            )
            contributions = (
                result.union(contributions) if result else contributions
            ).toDF("state", "value", "own_visits")
            totals = (F.sum(column).alias(column) for column in ("value", "own_visits"))
            result = materialize_as_table(contributions.groupBy("state").agg(*totals))
            next_steps = splittable_join(
                walks, transitions.withColumnRenamed("origin", "state"), ["state"]
            )
            mass = F.sum(F.col("mass") * F.col("chance")).alias("mass")
            walks = materialize_as_table(
                next_steps.groupBy("start", F.col("target").alias("state")).agg(mass)
            )
    return result
