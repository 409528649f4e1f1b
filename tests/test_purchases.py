"""Tests for revenue, checkouts, baskets and JSON properties, using hand-computed examples."""

from reachmart.analytics.attribution import revenue_by_last_click
from reachmart.analytics.baskets import generate_association_rules, build_baskets
from reachmart.analytics.holdouts import measure_lift
from reachmart.analytics.journeys import checkout_outcomes
from reachmart.analytics.revenue import compute_buyer_totals
from reachmart.functions.clock import DAY, HOUR, WEEK
from reachmart.operators.skew import HOT_KEY_SETTING
from reachmart.plans.typed_events import TYPE_MISMATCH_EVENTS, custom_events_typed
from reachmart.quality.profiles import profile_properties
from reachmart.sources.feeds import BEHAVIORS, CLICKS, PURCHASES, pick
from tests.support import (
    START_TIME,
    make_feeds,
    assert_same_rows,
    write_feed_files,
    make_df,
    epoch_to_datetime,
    to_sorted_rows,
)


def make_purchase(
    user_id: str, time_offset: int, price: int = 1, product_id: str = "tea"
) -> dict:
    return {
        "user_id": user_id,
        "time": START_TIME + time_offset,
        "product_id": product_id,
        "properties": f'{{"price": {price}}}',
    }


def test_refund_is_attributed_to_campaign_of_original_purchase(spark):
    clicks = [
        {"user_id": "ann", "time": START_TIME + offset, "campaign_id": campaign}
        for offset, campaign in ((0, "A"), (20, "B"))
    ]
    purchase = make_purchase("ann", 10, 100) | {"event_id": 99}
    purchases = [
        purchase,
        purchase,
        make_purchase("ann", 30, -100),
        make_purchase("ann", 40, -7, "never bought"),
    ]
    feeds = make_feeds(spark, {CLICKS: clicks, PURCHASES: purchases})
    assert to_sorted_rows(revenue_by_last_click(feeds[PURCHASES], feeds[CLICKS])) == [
        (None, 0, 0, -7.0),
        ("A", 1, 1, 0.0),
    ]


def test_refunds_are_attributed_when_user_is_a_hot_key_but_user_product_pairs_are_not(
    spark, setting
):
    setting(HOT_KEY_SETTING, "3")
    clicks = [
        {"user_id": "ann", "time": START_TIME + offset, "campaign_id": campaign}
        for offset, campaign in ((0, "A"), (20, "B"))
    ]
    purchases = [
        make_purchase("ann", 10, 100),
        make_purchase("ann", 25, 5, "jam"),
        make_purchase("ann", 30, -60),
    ]
    purchases += [
        make_purchase("ann", 40, -7, "never bought"),
        make_purchase("ann", 50, -2, None),
    ]
    feeds = make_feeds(spark, {CLICKS: clicks, PURCHASES: purchases})
    result_df = revenue_by_last_click(feeds[PURCHASES], feeds[CLICKS])
    assert to_sorted_rows(result_df) == [
        (None, 0, 0, -9.0),
        ("A", 1, 1, 40.0),
        ("B", 1, 1, 5.0),
    ]


def test_checkout_outcomes_ignore_refunds_and_mark_open_checkouts_pending(spark):
    start_offsets = {"quick": 0, "slow": 0, "refunded": 0, "undecided": 1}
    checkouts = [
        {"user_id": user, "time": START_TIME + offset, "event_name": "checkout_started"}
        for user, offset in start_offsets.items()
    ]
    last_load = {"loaded_at": epoch_to_datetime(START_TIME + WEEK)}
    purchases = [
        make_purchase("quick", HOUR),
        make_purchase("slow", DAY) | last_load,
        make_purchase("refunded", 5, -20),
    ]
    feeds = make_feeds(spark, {BEHAVIORS: checkouts, PURCHASES: purchases})
    (daily_outcomes,) = (
        checkout_outcomes(feeds[BEHAVIORS], feeds[PURCHASES])
        .drop("event_date")
        .collect()
    )
    assert daily_outcomes.asDict() == {
        "checkouts": 4,
        "completed": 1,
        "recovered": 1,
        "abandoned": 1,
        "pending": 1,
    }


def test_lift_window_starts_at_each_users_first_send_or_holdout(spark):
    def make_assignments_df(*rows: tuple):
        timestamped_rows = [(*keys, START_TIME + offset) for *keys, offset in rows]
        return make_df(
            spark, timestamped_rows, "campaign_id string, user_id string, time long"
        )

    sends_df = make_assignments_df(
        ("A", "ann", 10),
        ("A", "ann", DAY),
        ("A", "bob", 10),
        ("A", "leaked", 0),
        ("no controls", "ann", 0),
    )
    holdouts_df = make_assignments_df(
        ("A", "cat", 50), ("A", "cat", 50), ("A", "leaked", 50), ("A", None, 50)
    )
    purchase_offsets = {
        "ann": [9, 10, 20, WEEK + 10, WEEK + 11],
        "bob": [11],
        "cat": [49],
        "leaked": [20, 60],
    }
    purchases = [
        make_purchase("bob", 12, -1),
        *(
            make_purchase(user, offset)
            for user in purchase_offsets
            for offset in purchase_offsets[user]
        ),
    ]
    result_df = measure_lift(
        sends_df, holdouts_df, make_feeds(spark, {PURCHASES: purchases})[PURCHASES]
    )
    assert_same_rows(result_df, [("A", 2, 4, 2, 1, 3.0, 2 * (2 / 2 + 0.5 / 2) ** 0.5)])


def test_cents_are_rounded_once_from_exact_values(spark):
    expected_cents = {
        '{"price": 0.01, "discount": 0.5}': 1,
        '{"price": 0.01, "discount": 0.50000000000000001}': 0,
        '{"price": 10, "discount": 1.000000000000000001}': 1000,
        '{"price": -0.005}': -1,
        '{"price": -0.005, "discount": 1e-400}': 0,
        '{"price": 0.004' + "9" * 60 + "}": 0,
        '{"price": 0.01000001, "discount": 0.50000050}': 0,
        '{"price": 12345678901234.565}': 1234567890123457,
        '{"price": 1e400}': 0,
        '{"price": 1e2, "discount": NaN}': 0,
    }
    rows = [
        {"user_id": payload, "time": START_TIME, "properties": payload}
        for payload in expected_cents
    ]
    totals_df = compute_buyer_totals(make_feeds(spark, {PURCHASES: rows})[PURCHASES])
    assert dict(totals_df.select("user_id", "spend_cents").collect()) == expected_cents


def test_association_rules_handle_baskets_of_any_size(spark):
    baskets = ["abc", "abcc", "a", ["b", *map(str, range(3000))]]
    rows = [
        make_purchase("ann", offset, 1, product)
        for offset, basket in enumerate(baskets)
        for product in basket
    ]
    purchases_df = make_feeds(
        spark, {PURCHASES: [*rows, make_purchase("ann", 2, -1, "b")]}
    )[PURCHASES]
    expected = [
        *(
            ([antecedent], consequent, 2, 2 / 3, 8 / 9)
            for antecedent, consequent in ("ab", "ba")
        ),
        *(([antecedent], "c", 2, 2 / 3, 4 / 3) for antecedent in "ab"),
        *(
            (list(antecedent), consequent, 2, 1.0, 4 / 3)
            for *antecedent, consequent in ("ca", "cb", "acb", "bca")
        ),
        (["a", "b"], "c", 2, 1.0, 2.0),
    ]
    assert_same_rows(generate_association_rules(build_baskets(purchases_df)), expected)


def test_typed_events_flag_type_mismatches_and_quarantine_invalid_rows(
    spark, tmp_path, warehouse, environment
):
    # The last payload is deliberately truncated.
    payloads = [
        '{"te\\u0072m": "a\\"b", "hits": 3, "hits": 3, "filters": ["x", ""], "cart": {"total": 1e1}, "cart.total": 2}',
        '{"term": 5, "hits": "3", "filters": ["x", null], "cart": [{"total": 1}], "stars": null}',
        None,
        '{"hits": 3',
    ]
    source = write_feed_files(
        tmp_path / "feeds",
        {BEHAVIORS: [{"properties": payload} for payload in payloads]},
    )
    for _ in range(2):
        typed_df = custom_events_typed(spark, source, warehouse=warehouse)
    assert to_sorted_rows(
        typed_df.select(
            "event_id", "term", "hits", "filters", "cart_total", "misfits", "malformed"
        )
    ) == [
        (0, 'a"b', 3.0, ["x", ""], 10.0, 0, False),
        (1, None, None, None, None, 3, False),
        (2, None, None, None, None, 0, False),
        (3, None, None, None, None, 0, True),
    ]
    quarantined_df = environment.processed.read(TYPE_MISMATCH_EVENTS).select(
        "event_id", "properties"
    )
    assert to_sorted_rows(quarantined_df) == [(1, payloads[1]), (3, payloads[3])]


def test_duplicate_json_key_is_profiled_once(spark):
    feeds = make_feeds(
        spark,
        {PURCHASES: [{"properties": '{"b": 1, "a": "x", "b": 2, "c": null, "b": 3}'}]},
    )
    profile_df = profile_properties(pick(feeds, [PURCHASES])).drop("feed")
    assert to_sorted_rows(profile_df) == [
        ("a", "string", 1),
        ("b", "number", 1),
        ("c", "null", 1),
    ]
