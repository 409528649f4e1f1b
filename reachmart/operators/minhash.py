"""Generate candidate pairs of similar sets with MinHash LSH banding, given ``set_id, member`` rows.

Signatures use one-permutation hashing (Li, Owen and Zhang, NIPS 2012): each member is hashed once,
into one of the signature's bins. Bins that a small set leaves empty are densified by copying from a
non-empty bin, probed in a random order common to all sets (Shrivastava, ICML 2017).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.operators.overlap import (
    count_shared_members,
    with_pair_attributes,
    with_degree,
)
from reachmart.session import materialize

# Sets with Jaccard similarity 0.6 become candidates with probability 0.999, those with 0.05 with probability 0.0003.
NUM_BANDS = 48
BINS_PER_BAND = 4

_TRIES = 8


def compute_signatures(memberships: DataFrame, num_bins: int) -> DataFrame:
    """Compute each set's ``signature``. Two sets match at a position with probability equal to their similarity."""
    member_hash = F.xxhash64("member")
    bin_index = F.pmod(member_hash, num_bins).cast("int").alias("bin")
    bin_minima = memberships.groupBy("set_id", bin_index).agg(
        F.min(member_hash).alias("low")
    )
    minima_by_set = bin_minima.groupBy("set_id").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "low"))).alias("lows")
    )
    sparse_signature = F.transform(
        F.sequence(F.lit(0), F.lit(num_bins - 1)),
        lambda position: F.col("lows")[position],
    )

    def densify_bin(bin_value: Column, position: Column) -> Column:
        """Fill an empty bin by random probing. If all probes miss, few bins are non-empty, so pick one by hash."""
        probes = [
            F.pmod(F.hash(position, F.lit(num_bins + attempt)), num_bins)
            for attempt in range(_TRIES)
        ]
        fallback_ranks = F.transform(
            F.map_keys("lows"),
            lambda source_bin: F.hash(position, source_bin).cast("long") * num_bins
            + source_bin,
        )
        source_bins = [*probes, F.pmod(F.array_min(fallback_ranks), num_bins)]
        return F.coalesce(
            bin_value, *(F.col("with_gaps")[source_bin] for source_bin in source_bins)
        )

    signature = F.transform("with_gaps", densify_bin)
    return minima_by_set.withColumn("with_gaps", sparse_signature).select(
        "set_id", signature.alias("signature")
    )


def find_candidate_pairs(
    memberships: DataFrame,
    num_bands: int = NUM_BANDS,
    bins_per_band: int = BINS_PER_BAND,
) -> DataFrame:
    """Return the pairs ``set_a < set_b`` whose signatures match on a whole band. Identical sets always match.

    Sets with the same signature would collide in every band, so they are deduplicated into one ``family`` first.
    """
    signatures = materialize(
        compute_signatures(memberships, num_bands * bins_per_band).withColumn(
            "family", F.xxhash64("signature")
        )
    )
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(num_bands - 1)),
        lambda band: F.xxhash64(
            band, F.slice("signature", band * bins_per_band + 1, bins_per_band)
        ),
    )
    family_pairs = _pairs_sharing_bucket(
        signatures.select("family", F.explode(buckets)).distinct()
    )
    cross_family_pairs = with_pair_attributes(
        family_pairs, signatures.select("family", "set_id").toDF("set_id", "name")
    )
    same_family_pairs = _pairs_sharing_bucket(signatures.select("set_id", "family"))
    return same_family_pairs.union(
        cross_family_pairs.select(
            F.least("name_a", "name_b"), F.greatest("name_a", "name_b")
        )
    )


def _pairs_sharing_bucket(bucket_assignments: DataFrame) -> DataFrame:
    """Return the pairs of IDs (first column) that share a bucket (second column)."""
    return count_shared_members(
        with_degree(bucket_assignments.toDF("set_id", "member"))
    ).drop("shared")
