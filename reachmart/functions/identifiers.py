"""Predicates on identifiers. Ids are never normalised: case and spaces are significant, and empty ids are valid."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmart.functions.clock import has_valid_time


def all_not_null(*columns: str) -> Column:
    """Check whether all the columns are non-null."""
    return reduce(and_, (F.isnotnull(column) for column in columns))


def all_not_null_with_valid_time(*columns: str) -> Column:
    """Check whether all the columns are non-null and the row has a valid event time."""
    return all_not_null(*columns) & has_valid_time()


def is_blank(column: str) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return F.coalesce(F.trim(column) == "", F.lit(True))


def is_placeholder(column: str) -> Column:
    """Check whether a device or advertising id is missing or a placeholder, such as an all-zero opt-out id."""
    return F.coalesce(F.btrim(column, F.lit("0- ")) == "", F.lit(True))
