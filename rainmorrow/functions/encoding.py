"""Encode readings as numeric features and detect readings that cannot be encoded."""

import json
import math
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, isnull, radians, sin, try_element_at, when

from rainmorrow.functions.values import json_literal
from rainmorrow.schema import (
    COMPASS_DEGREES,
    COMPASS_POINTS,
    NO,
    NUMERIC_READINGS,
    WIND_DIRECTIONS,
    YES,
)

# Allowed values for each categorical reading.
VOCABULARIES = {
    **dict.fromkeys(WIND_DIRECTIONS, COMPASS_POINTS),
    "rain_today": (YES, NO),
}


def compass_degrees(direction: Column) -> Column:
    """Convert a compass point to degrees from north. Unrecognized values become null."""
    degrees_map = json_literal(json.dumps(COMPASS_DEGREES), "map<string, double>")
    return try_element_at(degrees_map, direction)


def encode_flag(flag: Column) -> Column:
    """Map ``Yes`` to 1, ``No`` to 0 and anything else to null."""
    return when(flag == YES, 1).when(flag == NO, 0)


def decode_flag(condition: Column) -> Column:
    """Map true to ``Yes`` and false to ``No``, preserving nulls."""
    return when(condition, YES).when(~condition, NO)


def encode_readings(
    readings: Mapping[str, Column], month_no: Column
) -> dict[str, Column]:
    """Encode the 20 readings and the month as 25 features in standard order.

    Wind directions and the month use cyclical (sine/cosine) encoding, so that NNW is adjacent to
    N and December to January.
    """
    features = {name: readings[name] for name in NUMERIC_READINGS}
    features["rain_today"] = encode_flag(readings["rain_today"]).cast("double")
    angles = {
        name: radians(compass_degrees(readings[name])) for name in WIND_DIRECTIONS
    }
    angles["month"] = month_no * (math.tau / 12)
    for name, angle in angles.items():
        features[f"{name}_sin"] = sin(angle)
        features[f"{name}_cos"] = cos(angle)
    return features


def encoding_error_conditions() -> dict[str, Column]:
    """Return a predicate per validated column that is true when its value cannot be encoded.

    Null categorical values can be imputed, but unknown categories and null dates cannot.
    """
    conditions = {"obs_date": isnull("obs_date")}
    for name, allowed_values in VOCABULARIES.items():
        allowed_sql = ", ".join(f"'{value}'" for value in allowed_values)
        conditions[name] = expr(f"{name} IS NOT NULL AND {name} NOT IN ({allowed_sql})")
    return conditions


def is_encodable() -> Column:
    """Return whether all 25 features can be computed for a report after imputation."""
    return ~reduce(or_, encoding_error_conditions().values())
