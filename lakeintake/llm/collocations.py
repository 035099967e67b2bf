"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.phrase_counts import SHARD_BYTES, count_phrases
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import top_n_per_group

SCORE_SCALE = 1000
_SIDES = ("left", "right")


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    absorbed_percent: int = 100,
    text_column: str = "text",
    language_column: str = "lang",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language, scored by ``score_phrases``, with a 1-based ``rank``.

    Ties are broken by descending count, then by phrase in UTF-8 byte order. See ``count_phrases`` for the definition
    of a phrase and the handling of nulls, long texts and duplicate rows. Empty input returns an empty result.
    """
    phrase_counts = count_phrases(
        docs, min_count, max_words, text_column, language_column, shard_bytes
    )
    order = [F.desc("score"), F.desc("count"), "phrase"]
    return top_n_per_group(
        score_phrases(phrase_counts, absorbed_percent), ["lang"], order, top
    )


def score_phrases(phrase_counts: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases from ``count_phrases``, dropping those subsumed by a longer phrase.

    Splitting a phrase in two gives a ``left_count`` and a ``right_count``. The ``score`` is
    ``floor(1000 * count * total / (left_count * right_count))`` at the lowest-scoring split point, ``cut`` (the first
    on ties). A phrase is dropped if one longer phrase accounts for at least ``absorbed_percent`` of its occurrences.
    ``left_extensions`` and ``right_extensions`` count the frequent phrases that extend it by one word.
    """
    counts = phrase_counts.select(
        "lang", F.array_join("words", " ").alias("phrase"), "count"
    )
    splits = phrase_counts.where("size(words) > 1").withColumn(
        "cut", F.expr("explode(sequence(1, size(words) - 1))")
    )
    splits = splits.selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "count",
        "cut",
        "array_join(slice(words, 1, cut), ' ') AS left_part",
        "array_join(slice(words, cut + 1, size(words)), ' ') AS right_part",
    )
    for side in _SIDES:
        splits = lookup_join(
            splits,
            counts.toDF("lang", f"{side}_part", f"{side}_count"),
            ["lang", f"{side}_part"],
        )
    splits = lookup_join(
        splits,
        phrase_counts.where("size(words) = 0").selectExpr("lang", "count AS total"),
        ["lang"],
    )
    observed = _to_decimal("count") * _to_decimal("total") * SCORE_SCALE
    expected = _to_decimal("left_count") * _to_decimal("right_count")
    score = F.call_function("div", observed, expected).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        splits.groupBy("lang", "phrase", "count", "total")
        .agg(weakest_split)
        .join(_aggregate_extensions(phrase_counts), ["lang", "phrase"], "left")
        .fillna(0)
        .where(
            _to_decimal("longer_count") * 100 < _to_decimal("count") * absorbed_percent
        )
        .select(
            "lang",
            "phrase",
            "count",
            "total",
            "weakest.*",
            "left_extensions",
            "right_extensions",
        )
    )


def _aggregate_extensions(phrase_counts: DataFrame) -> DataFrame:
    """Count each phrase's one-word extensions on each side.

    ``longer_count`` is the count of the most frequent one, an upper bound for any longer phrase containing the phrase.
    """
    extensions = phrase_counts.where("size(words) > 2").selectExpr(
        "lang",
        "count",
        "stack(2, 'left', slice(words, 2, size(words)), 'right', slice(words, 1, size(words) - 1)) AS (side, shorter)",
    )
    extension_counts = [
        F.count_if(F.col("side") == side).alias(f"{side}_extensions") for side in _SIDES
    ]
    by_phrase = extensions.groupBy("lang", F.array_join("shorter", " ").alias("phrase"))
    return by_phrase.agg(F.max("count").alias("longer_count"), *extension_counts)


def _to_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(19, 0)")
