"""Helpers for escaping column names and avoiding name collisions."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
