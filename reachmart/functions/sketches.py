"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# Number of salt buckets in which a group's map-side sketches are merged before the final merge.
MERGE_SALT_BUCKETS = 256


def hash_id(column: str) -> Column:
    """Hash an id to a long, preserving nulls. Sketches would otherwise skip the empty string, a valid id."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def build_hll_sketch(hashed_ids: Column) -> Column:
    """Aggregate hashed ids into a HyperLogLog sketch."""
    return F.hll_sketch_agg(hashed_ids, HLL_PRECISION)


def estimate_hll_union(sketch_column: str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def merge_salt() -> Column:
    """Return a salt for the grouping key so that no single reducer has to merge every map task's sketch."""
    return F.pmod(F.spark_partition_id(), MERGE_SALT_BUCKETS).alias("lane")
