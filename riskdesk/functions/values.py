"""Small helpers for numbers, counts and literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0. The tinyint literal avoids widening the input's numeric type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def rate_per_second(amount: Column, seconds: Column) -> Column:
    """Return the amount per second, or null unless ``seconds`` is positive."""
    return F.when(seconds > 0, amount / seconds)


def literal_array(values: Sequence, element_type: DataType) -> Column:
    """Build a constant array that stays a single node in the query plan. Use dicts for structs."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))
