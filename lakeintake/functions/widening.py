"""Schema merging and type widening. Columns are matched by name, case-insensitively."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeintake.functions.digests import column

MAX_DECIMAL_DIGITS = 38
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}
_DOUBLE_COMPATIBLE_TYPES = {ByteType, ShortType, IntegerType, FloatType, DoubleType}


def widest(one: DataType, other: DataType) -> DataType:
    """Return the narrowest common type that represents both types losslessly, falling back to string."""
    type_classes = {type(one), type(other)}
    if type_classes == {StructType}:
        fields: dict[str, StructField] = {}
        for field in (*one, *other):
            existing = fields.get(field.name.lower(), field)
            fields[field.name.lower()] = StructField(
                existing.name, widest(existing.dataType, field.dataType)
            )
        return StructType(list(fields.values()))
    if type_classes == {ArrayType}:
        return ArrayType(widest(one.elementType, other.elementType))
    if type_classes == {MapType}:
        return MapType(
            widest(one.keyType, other.keyType), widest(one.valueType, other.valueType)
        )
    if one == other:
        return one
    if type_classes <= _INTEGER_DIGITS.keys():
        return max(one, other, key=_get_integer_digits_and_scale)
    if type_classes <= {*_INTEGER_DIGITS, DecimalType}:
        integer_digits, scale = map(
            max,
            _get_integer_digits_and_scale(one),
            _get_integer_digits_and_scale(other),
        )
        return (
            DecimalType(integer_digits + scale, scale)
            if integer_digits + scale <= MAX_DECIMAL_DIGITS
            else StringType()
        )
    if type_classes <= _DOUBLE_COMPATIBLE_TYPES:
        return DoubleType()
    return (
        TimestampNTZType()
        if type_classes == {DateType, TimestampNTZType}
        else StringType()
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge ``schemas`` with type widening. The last schema's columns come first, followed by dropped columns."""
    return reduce(widest, reversed(list(schemas)), StructType())


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to a ``merge_schemas`` result that includes its schema, filling missing columns with null."""
    return df.select(
        _align_fields_by_name(
            {field.name: column(field.name) for field in df.schema}, df.schema, schema
        )
    )


def union_with_merged_schema(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` after aligning them to their merged schema."""
    schema = merge_schemas(df.schema for df in dfs)
    return reduce(DataFrame.union, [align_to_schema(df, schema) for df in dfs])


def _get_integer_digits_and_scale(number: DataType) -> tuple[int, int]:
    """Return the digit counts before and after the decimal point for an integral or decimal type."""
    if isinstance(number, DecimalType):
        return number.precision - number.scale, number.scale
    return _INTEGER_DIGITS[type(number)], 0


def _align_fields_by_name(
    values: Column | dict[str, Column],
    source_schema: StructType,
    target_schema: StructType,
) -> list[Column]:
    source_fields = {
        field.name.lower(): (values[field.name], field.dataType)
        for field in source_schema
    }
    null_field = F.lit(None), NullType()
    return [
        _cast_by_name(
            *source_fields.get(field.name.lower(), null_field), field.dataType
        ).alias(field.name)
        for field in target_schema
    ]


def _cast_by_name(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, matching struct fields by name rather than by position."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    match source_type, target_type:
        case StructType(), StructType():
            return F.when(
                value.isNotNull(),
                F.struct(*_align_fields_by_name(value, source_type, target_type)),
            )
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: _cast_by_name(
                    item, source_type.elementType, target_type.elementType
                ),
            )
        case MapType(), MapType():
            with_cast_keys = F.transform_keys(
                value,
                lambda key, _: _cast_by_name(
                    key, source_type.keyType, target_type.keyType
                ),
            )
            return F.transform_values(
                with_cast_keys,
                lambda _, item: _cast_by_name(
                    item, source_type.valueType, target_type.valueType
                ),
            )
    return value.cast(target_type)
