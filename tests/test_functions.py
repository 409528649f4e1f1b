"""Edge-case tests for the date/time and JSON column expressions."""

import json
from collections import Counter
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachmart.analytics.revenue import compute_buyer_totals
from reachmart.functions.clock import (
    LAST_VALID_TIME,
    event_date,
    load_epoch_seconds,
    week_start,
)
from reachmart.functions.properties import is_json_object
from reachmart.quality.profiles import profile_properties
from reachmart.sources.feeds import PURCHASES
from tests.support import PROPERTIES, START_TIME, make_feeds, make_df, to_sorted_rows

# Synthetic inputs: malformed JSON that a lenient parser might accept, and valid JSON that a naive one might mishandle.
TRICKY_JSON = [
    '{"a": 1}]',
    '{"a": 1},{"seal": "1"}]}',
    '{"a": 1}], "items": [{"a": 2}',
    '{"a": 1}, {"b": 2}',
    '{"a": 1,}',
    '{"a": 1, "a": 2} trailing',
    '{"a": 1, "a": 2, "b": [NaN]}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": [1,}, "b": 2}',
    '{"a": "raw\ttab"}',
    '{"a": "\\x"}',
    '{"a": 1} // note',
    '"text"',
    '""',
    "5",
    '{"seal": 5, "items": [], "unparsed": "x"}',
    '{"a": 1, "a": 2, "b": {"c": 1, "c": 2}}',
    '{"big": 1e400, "s": "s", "t": "true", "o": "{}", "e": ""}',
    json.dumps({"long": 'say "hi" \\ ' * 20_000}),
]


def parse_member_types(text: str | None) -> set[tuple[str, str]] | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text,
            parse_constant=reject_constant,
            object_pairs_hook=lambda members: dict(reversed(members)),
        )
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, dict):
        return None
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    return {
        (key, type_names.get(type(value), "number")) for key, value in parsed.items()
    }


def assert_parsed_like_python(spark, texts):
    df = make_df(spark, [(text,) for text in texts], "properties string")
    for text, is_object in df.select(
        "properties", is_json_object(df.properties)
    ).collect():
        assert is_object == (parse_member_types(text) is not None), text
    expected = Counter(
        member for text in texts for member in parse_member_types(text) or []
    )
    assert {
        (name, json_type): count
        for _, name, json_type, count in profile_properties({PURCHASES: df}).collect()
    } == expected


def test_json_example_parsing_matches_python(spark):
    assert_parsed_like_python(spark, PROPERTIES + TRICKY_JSON)


@st.composite
def damaged_json(draw) -> str:
    """Generate serialized JSON objects, most of them deliberately corrupted at one position."""
    strings = st.text('ab"\\é {', max_size=3)
    scalars = (
        st.none() | st.booleans() | st.integers(-99, 99) | st.floats(-9, 9) | strings
    )
    values = (
        scalars
        | st.lists(scalars, max_size=2)
        | st.dictionaries(strings, scalars, max_size=2)
    )
    text = json.dumps(draw(st.dictionaries(strings, values, max_size=3)))
    index = draw(st.integers(0, len(text)))
    return (
        text[:index]
        + draw(st.sampled_from(["", *'{}[]",:\\ 0e-.\n']))
        + text[index + draw(st.integers(0, 1)) :]
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(damaged_json(), min_size=40, max_size=40))
def test_malformed_json_parsing_matches_python(spark, texts):
    assert_parsed_like_python(spark, texts)


def test_cents_are_exact_and_round_half_away_from_zero(spark):
    expected = {
        '{"price": 1.005}': 101,
        '{"price": -1.005}': -101,
        '{"price": 0.05, "discount": 0.3}': 4,
        '{"price": 0.05, "discount": 0.30000000000000004}': 3,
        '{"price": 12345678901234.565}': 1234567890123457,
        '{"price": 2.5E1, "discount": 1e-1}': 2250,
        '{"price": 3, "price": 3, "discount": -0.5}': 300,
    }
    purchases = [
        {"user_id": text, "time": START_TIME, "properties": text} for text in expected
    ]
    totals = compute_buyer_totals(make_feeds(spark, {PURCHASES: purchases})[PURCHASES])
    assert dict(totals.select("user_id", "spend_cents").collect()) == expected


def test_dates_are_utc_and_weeks_start_on_sunday(spark):
    times = make_df(
        spark,
        [
            (0,),
            (1,),
            (START_TIME - 1,),
            (START_TIME,),
            (LAST_VALID_TIME,),
            (LAST_VALID_TIME + 1,),
        ],
        "time long",
    )
    assert [
        row[1:]
        for row in to_sorted_rows(
            times.select("time", event_date(), week_start(event_date()))
        )
    ] == [
        (None, None),
        (date(1970, 1, 1), date(1969, 12, 28)),
        (date(2025, 3, 1), date(2025, 2, 23)),
        (date(2025, 3, 2), date(2025, 3, 2)),
        (date(2099, 12, 31), date(2099, 12, 27)),
        (None, None),
    ]


def test_load_times_round_down_and_ignore_daylight_saving(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 500_000),),
        (datetime(2025, 3, 9, 2, 30, 0, 999_999),),
    ]
    seconds = make_df(spark, timestamps, "loaded_at timestamp_ntz").select(
        load_epoch_seconds() - F.lit(START_TIME)
    )
    assert to_sorted_rows(seconds) == [(-1 - START_TIME,), (7 * 86_400 + 9_000,)]
