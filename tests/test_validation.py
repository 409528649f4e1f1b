"""Tests that validation splits each feed into accepted and quarantined rows without dropping or modifying any."""

import pytest
from pyspark.sql import functions as F

from reachmart.quality.validation import (
    REJECTION_REASONS,
    read_accepted,
    read_quarantined,
    validate_feeds,
)
from reachmart.sources.feeds import CLICKS, FeedSchemaError, read_feeds
from tests.support import assert_same_rows


def test_rerun_splits_only_new_source_into_accepted_and_quarantined(
    spark, sample_source, awkward_source, environment
):
    validate_feeds(read_feeds(spark, sample_source), environment.raw)
    feeds = read_feeds(spark, awkward_source)
    validate_feeds(feeds, environment.raw)
    for feed, source_df in feeds.items():
        accepted_df = read_accepted(feed, environment.raw)
        quarantined_df = read_quarantined(feed, environment.raw)
        assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
        assert_same_rows(
            accepted_df.unionByName(quarantined_df.drop(*REJECTION_REASONS)), source_df
        )


def test_rejects_column_type_mismatch_before_writing(
    spark, awkward_source, environment
):
    feeds = read_feeds(spark, awkward_source)
    with pytest.raises(FeedSchemaError, match="time is string, not bigint"):
        validate_feeds(
            {
                **feeds,
                CLICKS: feeds[CLICKS].withColumn("time", F.col("time").cast("string")),
            },
            environment.raw,
        )
    assert environment.raw.tables() == []
