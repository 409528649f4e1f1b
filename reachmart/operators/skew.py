"""Hot key detection, and joins and window aggregates that tolerate data skew.

Adaptive query execution (AQE) never splits a window, and splits a skewed join only when both sides come
directly from a shuffle. That isn't the case for a lookup table that was just aggregated by the join key.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.functions.names import quoted, unique_column_name
from reachmart.session import materialize

# A key is hot if it has more rows than both an average shuffle partition and this minimum, so there are
# fewer hot keys than partitions. The session setting overrides that rule with a fixed row threshold.
MIN_HOT_KEY_ROWS = 20_000
HOT_KEY_SETTING = "spark.reachmart.hotKeyRows"

# The maximum measured size of a broadcast lookup, and the session setting that overrides it.
BROADCAST_BYTES = 16 * 2**20
BROADCAST_SETTING = "spark.reachmart.broadcastBytes"

_SAMPLES_PER_SALT = 100
_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the key columns, as a mapping from key hash to number of salt buckets."""

    columns: Sequence[str]
    pieces_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    # These expressions are built as SQL strings because a thousand literals would each cost a JVM call.
    @cached_property
    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces_by_hash)
        return F.expr(f"{self._hash} IN ({hashes})" if self else "false")

    @cached_property
    def pieces(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {num_salts}"
            for key_hash, num_salts in self.pieces_by_hash.items()
        )
        return F.when(self.is_hot, F.expr(f"map({entries})[{self._hash}]")).otherwise(1)

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(f'`{column}`' for column in self.columns)})"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys from a sample. The estimate affects only how rows are partitioned, never the results."""
    conf = df.sparkSession.conf
    threshold_override = conf.get(HOT_KEY_SETTING, None)
    row_threshold = int(threshold_override or MIN_HOT_KEY_ROWS)
    sample_threshold = min(_SAMPLES_PER_SALT, row_threshold)
    sample_counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(sample_threshold / row_threshold, seed=0)
        .groupBy("key")
        .count()
    )
    samples_per_salt = F.lit(sample_threshold)
    if threshold_override is None:
        samples_per_partition = sample_counts.agg(F.sum("count")).scalar() / int(
            conf.get("spark.sql.shuffle.partitions")
        )
        samples_per_salt = F.greatest(samples_per_salt, samples_per_partition)
    salt_counts = sample_counts.select(
        "key", F.ceil(F.col("count") / samples_per_salt).alias("pieces")
    )
    return HotKeys(keys, dict(salt_counts.filter(F.col("pieces") > 1).collect()))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key, as an inner, left, semi or anti join.

    Rows of a hot key are distributed over several salts and its lookup rows are replicated to each salt.
    Pass ``hot_keys`` if they can be detected from something cheaper to compute than ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup's unmatched rows")
    if [dtype for _, dtype in df.select(*keys).dtypes] != [
        dtype for _, dtype in lookup.select(*keys).dtypes
    ]:
        raise TypeError(
            "Hot keys are recognised by their hash, so both sides need the same key types"
        )
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    # The partition ID spreads out duplicate rows and, unlike a random number, is stable across task retries.
    hashable_cols = (
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    )
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(
        salt_col,
        F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), hot_keys.pieces),
    )
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), hot_keys.pieces - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def splittable_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions, avoiding the hot key detection scan that salting needs.

    Using a struct of the keys as the join key forces a dedicated shuffle on both sides, regardless of
    upstream or downstream grouping. The join is null-safe: a null key matches a null key.
    """
    join_key = F.struct(*keys)
    return (
        df.withColumn("_key", join_key)
        .join(lookup.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def total_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate that estimates the broadcast size of the columns in bytes."""
    byte_lengths = (
        F.zeroifnull(F.octet_length(F.col(quoted(name)).cast("string")))
        for name in columns
    )
    return F.zeroifnull(
        F.sum(sum(length + _BYTES_PER_VALUE for length in byte_lengths))
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def fits_broadcast(lookup: DataFrame, shrink_factor: int = 1) -> bool:
    """Check whether ``lookup``, which should be a stored table, is small enough to broadcast.

    Pass the expected size reduction as ``shrink_factor`` if it will be broadcast in a more compact encoding.
    """
    (size_bytes,) = lookup.agg(total_bytes(lookup.columns)).first()
    return size_bytes / shrink_factor <= get_broadcast_limit(lookup.sparkSession)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` if it is small enough, to avoid shuffling ``df``; otherwise use ``salted_join``."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *steps: Mapping[str, Column]
) -> DataFrame:
    """Add named group-level aggregates to every row. Each step may reference columns from earlier steps.

    Regular keys use a single shuffle and a window. Rows of hot keys aren't shuffled: their aggregates,
    one row per hot key, are added with a broadcast join. Keys must not be null.
    """
    hot_keys = find_hot_keys(df, keys)
    regular_df = df.filter(~hot_keys.is_hot)
    hot_df = df.filter(hot_keys.is_hot)
    for step in steps:
        regular_df = regular_df.withColumns(
            {name: expr.over(Window.partitionBy(*keys)) for name, expr in step.items()}
        )
        if hot_keys:
            hot_aggregates = materialize(
                hot_df.groupBy(*keys).agg(
                    *(expr.alias(name) for name, expr in step.items())
                )
            )
            hot_df = hot_df.join(F.broadcast(hot_aggregates), list(keys))
    return regular_df.unionByName(hot_df) if hot_keys else regular_df
