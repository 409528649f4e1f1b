"""Parse custom events into typed columns, and copy rows that violate the schema to a separate table for inspection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.properties import (
    parse_tagged_members,
    member_name,
    member_type,
)
from reachmart.session import run_in_parallel, materialize_as_table
from reachmart.sources.feeds import BEHAVIORS, Source, read_feed
from reachmart.sources.warehouse import LOCAL, Warehouse, open_environment

TYPED_EVENTS = "custom_events_typed"
TYPE_MISMATCH_EVENTS = "custom_events_misfits"

# Expected JSON type of each top-level member that is extracted into a column of the same name.
PROPERTY_TYPES = {
    "product_id": "string",
    "term": "string",
    "price": "number",
    "quantity": "number",
    "hits": "number",
    "stars": "number",
    "filters": "array",
}

_EVENT_COLUMNS = ("event_id", "user_id", "time", "event_name")


def typed_events(behaviors_df: DataFrame) -> DataFrame:
    """Extract JSON members into typed columns, adding a ``misfits`` count and a ``malformed`` flag to each row.

    ``misfits`` counts the members with a type mismatch. These become null, as do missing and null members.
    ``malformed`` is true if the properties are not a single JSON object. Only rows with either error keep ``properties``.
    """
    members = {name: F.col("members")[f"s{name}"] for name in (*PROPERTY_TYPES, "cart")}
    cart = members.pop("cart")
    members["cart_total"] = F.from_json(
        F.when(member_type(cart) == "object", cart), "map<string, string>"
    )["stotal"]
    typed_columns = {
        name: _cast_json_value(member, PROPERTY_TYPES.get(name, "number"))
        for name, member in members.items()
    }
    mismatch_count = sum(
        (members[name].isNotNull() & F.isnull(name)).cast("int") for name in members
    )
    return (
        behaviors_df.select(
            *_EVENT_COLUMNS,
            "properties",
            parse_tagged_members(F.col("properties")).alias("members"),
        )
        .withColumns(typed_columns)
        .withColumns(
            {
                "misfits": mismatch_count,
                "malformed": F.isnotnull("properties") & F.isnull("members"),
            }
        )
        .withColumn(
            "properties",
            F.when((F.col("misfits") > 0) | F.col("malformed"), F.col("properties")),
        )
        .select(*_EVENT_COLUMNS, *typed_columns, "misfits", "malformed", "properties")
    )


def _cast_json_value(tagged_value: Column, json_type: str) -> Column:
    """Cast a value from ``parse_tagged_members`` to a string, double or string array, or null on a type mismatch."""
    matching_value = F.when(member_type(tagged_value) == json_type, tagged_value)
    if json_type != "array":
        return (
            member_name(matching_value)
            if json_type == "string"
            else matching_value.try_cast("double")
        )
    items = F.from_json(matching_value, "array<string>")
    return F.when(
        F.forall(items, lambda item: member_type(item) == "string"),
        F.transform(items, member_name),
    )


def custom_events_typed(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the typed custom events table and the table of invalid rows, and return the typed table."""
    processed = open_environment(spark, environment, warehouse).processed
    parsed_df = materialize_as_table(typed_events(read_feed(spark, source, BEHAVIORS)))
    table_dfs = {
        TYPED_EVENTS: parsed_df.drop("properties"),
        TYPE_MISMATCH_EVENTS: parsed_df.filter(F.isnotnull("properties")),
    }
    return run_in_parallel(
        spark, lambda name: processed.table(name).replace(table_dfs[name]), table_dfs
    )[0].read()
