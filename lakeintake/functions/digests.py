"""Row hashes, checksums and sizes, used by loads to distinguish changed deliveries from duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame) -> Column:
    """Compute a 64-bit hash over all columns of ``df`` that is sensitive to the position of nulls."""
    values = [
        (
            column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else column(name)
        )
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(*values, *map(F.isnull, values))


def content_digest(hashes: Column) -> Column:
    """Aggregate non-null row hashes, including duplicates, into an order-independent checksum."""
    return F.md5(
        F.concat_ws("/", F.count(hashes), F.sum(hashes.cast("decimal(20, 0)")))
    )


def line_digest(condition: Column | None = None) -> Column:
    """Compute the ``content_digest`` of landed lines, optionally filtered by ``condition``."""
    hashes = F.xxhash64("file_name", "line_no", "line_text")
    return content_digest(hashes if condition is None else F.when(condition, hashes))


def row_size_bytes(df: DataFrame) -> Column:
    """Estimate row size as the byte length of string and binary columns plus 8 bytes for each other column."""
    variable_width_columns = [
        column(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(8 * (len(df.columns) - len(variable_width_columns))).cast(
        "bigint"
    )
    return sum(
        (F.zeroifnull(F.octet_length(value)) for value in variable_width_columns),
        fixed_bytes,
    )
