"""Helpers for building small test feeds and comparing results with their SQL definitions."""

import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmart.functions.clock import DAY, HOUR, LAST_VALID_TIME, WEEK
from reachmart.marts.campaigns import CAMPAIGN_MART
from reachmart.marts.users import USER_MART
from reachmart.plans.landing import union_raw_tables, read_landed
from reachmart.sources.feeds import ALL_FEEDS, Feed, Feeds
from reachmart.sources.warehouse import Environment, Warehouse
from reachmart.specs import load_sql_definition

Rows = Mapping[Feed, list[dict]]

# Sunday 2025-03-02 00:00 UTC.
START_TIME = 1_740_873_600

_EXTREME_TIMES = [LAST_VALID_TIME, LAST_VALID_TIME + 1, 2**63 - 1, -(2**63)]

# Synthetic JSON payloads, including deliberately malformed entries.
PROPERTIES = [
    '{"price": 19.99, "discount": 0.15}',
    '{"discount":0.5,"price":0.01}',
    '{"price": -0.05, "discount": 0.3}',
    '{"price": 1.005}',
    '{"price": 7, "discount": 1}',
    '{"price": 1e2, "discount": 15}',
    '{"price": 3.5, "discount": "0.5"}',
    '{"pr\\u0069ce": 12.5, "a.b": [1], "dark mode": false, "größe": null}',
    '{"price": "9.99"}',
    '{"Price": 4, "offer": {"price": 4}}',
    '{"price": null, "note": "say \\"hi\\" \\\\", "": {}}',
    ' {"price": true}\n',
    "{}",
    '{"price": 5',
    '{"price": 5} trailing',
    '{"price": 5}{"price": 6}',
    "{'price': 5}",
    '[{"price": 5}]',
    "null",
    "",
    None,
]


def epoch_to_datetime(seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_edge_case_rows(seed: int, size: int = 260) -> Rows:
    """Generate synthetic feeds with many nulls, near-identical IDs, duplicates, ties and boundary timestamps."""
    rng = random.Random(seed)
    users = ["guest"] * 8 + [
        "ann",
        "Ann",
        "ann ",
        "",
        " ",
        "é",
        "é",
        "～",
        "\U0001f600",
        None,
    ]
    campaigns = ["always-on"] * 3 + ["spring", "Spring", "", "～", "\U0001f600", None]
    event_names = ["app_opened", "checkout_started", "Account_Deleted", "", None]
    offsets = [0, 0, 1, 59, 60, 1800, 1801, HOUR, HOUR + 1, DAY, 3 * DAY, WEEK - 1]

    def make_event(index: int) -> dict:
        time = (
            START_TIME
            + rng.randrange(5) * WEEK
            + rng.choice(offsets)
            + rng.choice([0, 0, *offsets])
        )
        user = rng.choice(users) if rng.random() < 0.75 else f"rare-{rng.randrange(40)}"
        if index < 14:
            user, time = "script", START_TIME + 5 * index
        delay = rng.choice([0, 600, 600, -90, DAY, 3 * WEEK])
        loaded_at = epoch_to_datetime(time + delay).replace(
            microsecond=rng.choice([0, 7])
        )
        return {
            "event_id": rng.choice([index] * 9 + [index // 2]),
            "user_id": user,
            "time": (
                time
                if rng.random() < 0.9
                else rng.choice([None, 0, 1, -5, time * 1000, *_EXTREME_TIMES])
            ),
            "content_card_id": rng.choice(["a", "a", "b", "", None]),
            "campaign_id": (
                rng.choice(campaigns)
                if rng.random() < 0.7
                else f"niche-{rng.randrange(25)}"
            ),
            "product_id": rng.choice(["tea", "Tea", "  ", None]),
            "event_name": rng.choice(event_names * 9 + ["account_deleted"]),
            "properties": rng.choice(PROPERTIES),
            "device_id": rng.choice(
                [f"device-{user}"] * 60
                + [None, "", "00-0 0"] * 9
                + [f"id-{rng.randrange(9)}"]
            ),
            "ad_id": rng.choice(
                [None, "0000-0000", f"ad-{user}"] * 15 + [f"id-{rng.randrange(9)}"]
            ),
            "platform": rng.choice(["phone", " Phone ", "tv", "unknown", "", None]),
            "country": rng.choice(["NA", "na ", "DE", None]),
            "loaded_at": loaded_at if rng.random() < 0.95 else None,
        }

    feeds = {feed: [make_event(index) for index in range(size)] for feed in ALL_FEEDS}
    for rows in feeds.values():
        rows += rng.sample(rows, size // 20)
        rows += [
            row | {rng.choice(["user_id", "time", "loaded_at"]): None}
            for row in rng.sample(rows, size // 20)
        ]
        rng.shuffle(rows)
    return feeds


def _to_arrow_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    rows_with_ids = [{"event_id": index} | row for index, row in enumerate(rows)]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(feed.schema))


def write_feed_files(folder: Path, rows: Rows) -> str:
    """Add one Parquet file to each feed's folder. Columns missing from a row are written as null."""
    for feed in ALL_FEEDS:
        feed_dir = folder / f"{feed.name}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(feed, rows.get(feed, [])),
            feed_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def new_warehouse(folder: Path) -> Warehouse:
    return Warehouse(str(folder / f"warehouse-{uuid.uuid4().hex}"))


def make_feeds(spark: SparkSession, rows: Rows) -> Feeds:
    """Create a DataFrame for each of the five feeds. Feeds missing from ``rows`` are empty."""
    return {
        feed: spark.createDataFrame(
            _to_arrow_table(feed, rows.get(feed, [])), feed.schema
        )
        for feed in ALL_FEEDS
    }


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(source: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each source table registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to a sorted list of tuples, nulls first."""
    if isinstance(result, DataFrame):
        result = map(tuple, result.collect())
    elif isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(result, key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def assert_matches_definition(result: DataFrame, source: str, name: str) -> None:
    """Assert that column names, column types and rows match the named SQL definition."""
    expected = run_sql(source, load_sql_definition(name))
    actual_schema = [
        (column.name, column.type) for column in to_arrow_schema(result.schema)
    ]
    assert actual_schema == [
        (column.name, column.type) for column in expected.schema
    ], f"{actual_schema} is not {expected.schema}"
    assert_same_rows(result, expected)


def assert_matches_full_refresh(environment: Environment, source: str) -> None:
    """Assert that an environment's seven tables match a full refresh from ``source``."""
    assert_matches_definition(
        union_raw_tables(read_landed(environment.raw, ALL_FEEDS)), source, "raw_layer"
    )
    assert_matches_definition(
        environment.processed.read(USER_MART), source, "user_mart"
    )
    assert_matches_definition(
        environment.processed.read(CAMPAIGN_MART), source, "campaign_mart"
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan, omitting the initial plans replaced by adaptive query execution."""
    df.collect()
    plan_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_indent is None or indent < initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)
