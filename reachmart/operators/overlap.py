"""Find sets that share members, given distinct ``set_id, member`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.session import materialize

TILE_SIZE = 128


def with_degree(memberships: DataFrame) -> DataFrame:
    """Add ``degree``, the number of sets containing a member. Members of only one set form no pairs and are dropped."""
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    return memberships.join(degrees.filter(F.col("degree") > 1), "member")


def count_shared_members(
    shared_memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count ``shared`` members for ``set_a < set_b``, from the output of ``with_degree``.

    This is a blocked sparse matrix product. A member's sets are hashed into tiles of about
    ``tile_size`` and each pair of tiles is a separate group, so a high-degree member is
    distributed across the cluster. Matches are counted on the map side before the shuffle.
    """
    num_tiles = F.ceil(F.col("degree") / tile_size)
    tiled = shared_memberships.select(
        "member",
        "set_id",
        F.pmod(F.xxhash64("set_id"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
    ).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    tile_pairs = tiled.groupBy("member", "low", "high").agg(
        F.collect_list(F.when(F.col("tile") == F.col("low"), F.col("set_id"))).alias(
            "one"
        ),
        F.collect_list(F.when(F.col("tile") == F.col("high"), F.col("set_id"))).alias(
            "other"
        ),
    )
    return (
        tile_pairs.withColumn("one", F.explode("one"))
        .withColumn("other", F.explode("other"))
        .filter((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("set_a"),
            F.greatest("one", "other").alias("set_b"),
        )
        .agg(F.count("*").alias("shared"))
    )


def with_pair_attributes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the attributes of ``sets`` (one row per ``set_id``) to ``pairs``, as ``<column>_a`` and ``<column>_b``."""
    attribute_cols = [column for column in sets.columns if column != "set_id"]
    for side in ("a", "b"):
        renamed = sets.select("set_id", *attribute_cols).toDF(
            f"set_{side}", *(f"{column}_{side}" for column in attribute_cols)
        )
        pairs = pairs.join(renamed, f"set_{side}")
    return pairs


def find_overlapping_sets(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return exact ``set_a, set_b, shared`` rows for the sets that share at least two members.

    A member of nearly every set would generate nearly all pairs, most of them below the threshold. So each
    set excludes its *anchor*, its highest-degree member (prefix filtering; Chaudhuri et al., ICDE 2006).
    Only the smaller of two sets' anchors can be in both, so sets with two shared members still match
    on another one, and a single lookup per pair restores the exact count.
    """
    shared_memberships = materialize(with_degree(memberships))
    anchors = shared_memberships.groupBy("set_id").agg(
        F.max(F.struct("degree", "member")).alias("anchor")
    )
    non_anchors = shared_memberships.join(
        anchors.select("set_id", "anchor.member"), ["set_id", "member"], "left_anti"
    )
    candidate_pairs = with_pair_attributes(
        count_shared_members(non_anchors, tile_size), anchors
    ).withColumns(
        {
            "member": F.least("anchor_a", "anchor_b")["member"],
            "set_id": F.when(
                F.col("anchor_a") < F.col("anchor_b"), F.col("set_b")
            ).otherwise(F.col("set_a")),
        }
    )
    with_anchor_match = candidate_pairs.join(
        shared_memberships, ["set_id", "member"], "left"
    )
    shared_count = F.col("shared") + F.isnotnull("degree").cast("long")
    return with_anchor_match.select(
        "set_a", "set_b", shared_count.alias("shared")
    ).filter(F.col("shared") >= 2)
