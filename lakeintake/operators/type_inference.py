"""Infer catalog data types from text values.

Each value is mapped to a bitmask of its compatible types. Masks are intersected with bitwise AND, which is
associative and commutative, so partial results merge in any order and only one integer per field is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import VALUE_PATTERNS
from lakeintake.functions.text import matches

_TYPE_BITS = {name: 1 << index for index, name in enumerate(VALUE_PATTERNS)}


def get_compatible_type_mask(value: Column) -> Column:
    """Return the bitmask of types compatible with ``value``. Null carries no type information and returns null."""
    return sum(
        matches(value, VALUE_PATTERNS[name]).cast("int") * bit
        for name, bit in _TYPE_BITS.items()
    )


def get_narrowest_type(type_mask: Column) -> Column:
    """Return the first of INTEGER, DECIMAL, DATE and BOOLEAN set in ``type_mask``, or STRING if it is zero or null."""
    return F.coalesce(
        *[
            F.when(type_mask.bitwiseAND(bit) > 0, name)
            for name, bit in _TYPE_BITS.items()
        ],
        F.lit("STRING"),
    )


def infer_types(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer ``field_types`` per group of ``records``: the narrowest type valid for all ``field_values`` at each position."""
    exploded = records.select(
        *keys, F.posexplode("field_values").alias("place", "value")
    )
    data_type = get_narrowest_type(
        F.bit_and(get_compatible_type_mask(F.col("value")))
    ).alias("data_type")
    ordered_types = F.expr(
        "sort_array(collect_list(struct(place, data_type))).data_type AS field_types"
    )
    return (
        exploded.groupBy(*keys, "place")
        .agg(data_type)
        .groupBy(*keys)
        .agg(ordered_types)
    )
