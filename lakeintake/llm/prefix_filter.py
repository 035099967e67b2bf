"""Prefix filtering: split large groups of sets into much smaller candidate groups without losing any similar pair.

Elements are sorted by ascending frequency within their group. If two sets meet the Jaccard threshold,
their first common element must fall within a prefix of each, with a shorter prefix for the smaller set.
Pages that only share a template have their unique elements first, so their prefixes do not overlap.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeintake.llm.arrays import flatten_to_bytes, to_list_array
from lakeintake.llm.components import connected_components
from lakeintake.operators.joins import lookup_join
from lakeintake.runtime import materialize

_ELEMENT_KEYS = ["group", "element"]


def find_candidate_groups(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``id`` and new ``group`` of each member that may be similar to another in its current group.

    A ``payload`` is a set of 64-bit elements. Each candidate is linked to one set per element, never to all of them.
    """
    sets = members_df.selectExpr(
        "group",
        "id",
        "xxhash64(payload) AS variant",
        "length(payload) div 8 AS size",
        "payload",
    )
    unpacked = F.arrow_udf(_unpack_payloads, "array<long>")("payload")
    elements = sets.distinct().select(
        "group", "id", "variant", "size", F.explode(unpacked).alias("element")
    )
    shared = (
        elements.groupBy(*_ELEMENT_KEYS)
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    freq_window = Window.partitionBy("group", "id", "variant").orderBy(
        F.desc("holders"), "element"
    )
    # ``remaining`` is an upper bound on the overlap of any pair whose first common element is this one.
    ranked = lookup_join(elements, shared, _ELEMENT_KEYS).withColumn(
        "remaining", F.row_number().over(freq_window)
    )
    remaining = F.col("remaining").cast("long")
    size = F.col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefixes = materialize(ranked.where(remaining * denominator >= size * numerator))
    index_prefixes = prefixes.where(
        remaining * (numerator + denominator) >= 2 * size * numerator
    )
    smallest = index_prefixes.groupBy(*_ELEMENT_KEYS).agg(
        F.min(F.struct("size", "id")).alias("smallest")
    )
    is_candidate = (
        remaining * (numerator + denominator)
        >= (size + F.col("smallest.size")) * numerator
    )
    edges = (
        lookup_join(prefixes, smallest, _ELEMENT_KEYS)
        .where(is_candidate)
        .selectExpr("id AS a", "smallest.id AS b")
    )
    return (
        connected_components(edges)
        .selectExpr("component AS group", "explode(array(id, component)) AS id")
        .distinct()
    )


def _unpack_payloads(payloads: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(payloads)
    return to_list_array(data.copy().view(np.int64), offsets // 8)
