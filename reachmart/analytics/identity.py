"""Identity resolution: link user ids that share a device or advertising id, directly or transitively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.identifiers import is_placeholder, all_not_null
from reachmart.marts.campaigns import (
    get_campaign_interactions,
    compute_exact_reach,
    score,
)
from reachmart.operators.components import connected_components
from reachmart.operators.skew import with_group_aggregates
from reachmart.session import materialize
from reachmart.sources.feeds import Feed, Feeds, Source, read_feeds, union_all

LINKING_COLUMNS = ("device_id", "ad_id")


def extract_user_identifiers(feeds: Feeds) -> DataFrame:
    """Return distinct ``user_id, kind, handle`` rows from all feeds. ``handle`` is null for missing or placeholder ids."""

    def explode_identifiers(feed: Feed, df: DataFrame) -> DataFrame:
        identifier_cols = [
            F.when(~is_placeholder(name), F.col(name))
            for name in LINKING_COLUMNS
            if name in feed.schema.names
        ]
        return df.filter(all_not_null("user_id")).select(
            "user_id", F.posexplode(F.array(*identifier_cols)).alias("kind", "handle")
        )

    return materialize(
        union_all(
            explode_identifiers(feed, df) for feed, df in feeds.items()
        ).distinct()
    )


def resolve_identities(user_identifiers: DataFrame) -> DataFrame:
    """Map each user who shares an identifier to an ``identity``, one of the user ids in their connected component.

    Each user is linked only to the identifier's minimum user id, so there are never more edges than input rows.
    """
    users_with_hub = with_group_aggregates(
        user_identifiers.filter(all_not_null("handle")),
        ["kind", "handle"],
        {"hub": F.min("user_id")},
    )
    edges = users_with_hub.select("user_id", "hub").toDF("a", "b")
    return connected_components(edges).toDF("user_id", "identity")


def build_identity_clusters(feeds: Feeds) -> DataFrame:
    """Return every non-null user with their cluster's id (its minimum user id) and size."""
    user_identifiers = extract_user_identifiers(feeds)
    aggregates = {"least": F.min("user_id"), "users": F.count("*")}
    linked_users = with_group_aggregates(
        resolve_identities(user_identifiers), ["identity"], aggregates
    )
    return (
        user_identifiers.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("least", "user_id").alias("cluster_id"),
            F.coalesce("users", F.lit(1)).alias("cluster_users"),
        )
    )


def popularity_by_identity(feeds: Feeds) -> DataFrame:
    """Build the campaign mart, counting each identity cluster as a single user."""
    touches = (
        get_campaign_interactions(feeds)
        .distinct()
        .join(resolve_identities(extract_user_identifiers(feeds)), "user_id", "left")
    )
    return score(
        compute_exact_reach(
            touches.withColumn("user_id", F.coalesce("identity", "user_id"))
        )
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster user ids that are linked by shared device or advertising ids."""
    return build_identity_clusters(read_feeds(spark, source))


def campaign_popularity_by_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Score campaigns by resolved identity, so that multiple accounts on shared devices count once."""
    return popularity_by_identity(read_feeds(spark, source))
