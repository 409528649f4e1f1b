"""Find campaigns with near-duplicate audiences using MinHash LSH instead of an all-pairs comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.analytics.audiences import get_audience_members
from reachmart.functions.sketches import hash_id, merge_salt
from reachmart.operators.minhash import find_candidate_pairs
from reachmart.operators.overlap import with_pair_attributes
from reachmart.sources.feeds import SENDS, Source, read_feed

MIN_JACCARD_SIMILARITY = 0.5

# Theta sketches with 2^12 entries are exact for audiences up to that size and accurate to about 0.02 above it.
THETA_PRECISION = 12


def find_similar_audiences(
    sends: DataFrame, min_similarity: float = MIN_JACCARD_SIMILARITY
) -> DataFrame:
    """Return campaign pairs whose recipients have an estimated Jaccard similarity of at least ``min_similarity``.

    MinHash banding generates candidate pairs, with near-complete recall at similarities of 0.6 and above.
    More precise Theta sketches then score each candidate. The cost per send is independent of the user's activity.
    """
    members = get_audience_members(sends)
    audience_sketches = (
        members.groupBy("set_id", merge_salt())
        .agg(F.theta_sketch_agg(hash_id("member"), THETA_PRECISION).alias("users"))
        .groupBy("set_id")
        .agg(F.theta_union_agg("users", THETA_PRECISION).alias("users"))
    )
    intersection = F.theta_intersection("users_a", "users_b")
    union = F.theta_union("users_a", "users_b", THETA_PRECISION + 1)
    similarity = F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
    return (
        with_pair_attributes(find_candidate_pairs(members), audience_sketches)
        .select(
            F.col("set_a").alias("campaign_a"),
            F.col("set_b").alias("campaign_b"),
            similarity.alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def approx_similar_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Find campaigns that are sent to largely the same users, as candidates for merging."""
    return find_similar_audiences(read_feed(spark, source, SENDS))
