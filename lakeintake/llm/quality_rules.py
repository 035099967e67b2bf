"""Quality rules evaluated as a short-circuit cascade using only built-in Spark functions.

A *rule* is a SQL condition that rejects a text. It may reference ``text`` and the *metrics* below, which
can depend on each other. A cascade evaluates the rules in order and computes each metric lazily, only
for texts that have not been rejected yet. The order is chosen greedily from a sample: the next rule is
the one that rejects the most remaining texts per unit of additional time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeintake.llm.frames import valid_text

REPEAT_WINDOW = 8

# Each metric takes linear time or one sort, so long texts stay cheap. None is referenced inside another's
# lambda, where the optimizer could inline it and cause it to be recomputed for each element.
METRICS = {
    "words": r"regexp_extract_all(text, r'[^ \t-\r]+', 0)",
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(array_join(words, '')))",
    "n_letters": r"bigint(length(regexp_replace(text, r'[^\p{L}\p{M}]+', '')))",
    "n_capitals": r"bigint(length(regexp_replace(text, r'\P{Lu}+', '')))",
    "n_symbols": "bigint(octet_length(text) - octet_length(regexp_replace(text, '[#*$%&|<>]+', '')))",
    "n_ellipses": r"bigint(regexp_count(text, r'\.{3,}|…'))",
    "lines": r"filter(split(text, r'\n'), line -> line RLIKE r'[^ \t-\r]')",
    "n_lines": "bigint(size(lines))",
    "n_dup_lines": "n_lines - size(array_distinct(lines))",
    "n_bullet_lines": r"bigint(size(filter(lines, line -> line RLIKE r'\A[ \t]*+[-*•] ')))",
    "windows": f"""
        regexp_extract_all(array_join(words, ' '), '(?=((?:[^ ]++ ){{{REPEAT_WINDOW - 1}}}[^ ]++)|)[^ ]++ ?', 1)""",
    "n_windows": f"int(greatest(n_words - {REPEAT_WINDOW - 1}, 0))",
    "whole_windows": "slice(windows, 1, n_windows)",
    "sorted_windows": """
        if(size(array_distinct(whole_windows)) < n_windows,
           sort_array(transform(whole_windows, (run, place) -> struct(run, place))), NULL)""",
    "repeat_starts": """
        sort_array(flatten(zip_with(sorted_windows, slice(sorted_windows, 2, n_windows),
                                    (one, next) -> if(one.run = next.run, array(one.place, next.place), array()))))""",
    "n_repeat_words": f"""
        coalesce(aggregate(zip_with(repeat_starts, slice(repeat_starts, 2, size(repeat_starts)),
                                    (one, next) -> least(next - one, {REPEAT_WINDOW})), 0L, (a, b) -> a + b), 0)""",
}

BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
STANDARD_RULES = BASE_RULES | {
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "many_ellipses": "100 * n_ellipses > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "only_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "placeholder": "text RLIKE '(?i)lorem ipsum'",
}


@dataclass(frozen=True)
class CascadeStage:
    """A rule in a cascade, with its rejection rate and incremental time per text, over the texts that reach it."""

    name: str
    condition: str
    selectivity: float = 0
    nanoseconds: float = 0


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order, and the metrics that are ``reported`` for every text."""

    stages: tuple[CascadeStage, ...]
    reported: tuple[str, ...] = ()


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = STANDARD_RULES,
    reported: Sequence[str] = (),
    text_column: str = "text",
    sample_rows: int = 2000,
) -> Cascade:
    """Order ``rules`` by rejections per unit cost, profiled on the executors over about ``sample_rows`` texts.

    The ``reported`` metrics are always computed, so they add no cost. Rules that reject nothing in the
    sample are ordered cheapest first, and empty input preserves the given order. The order affects
    performance and which rule is reported when several fail, but never which texts are kept.
    """
    if unknown := set(reported) - METRICS.keys():
        raise ValueError(f"There are no such measures: {sorted(unknown)}")
    texts_df = docs.select(valid_text(text_column).alias("text"))
    sample_df = texts_df.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    profile = _profile_rules(sample_df, list(rules.values()))
    n_sampled = max(sum(row.n_rows for row in profile), 1)
    steps = [*_resolve_required_metrics(rules.values()), *rules.values()]
    costs = {
        step: sum(row.times[index] for row in profile) / n_sampled
        for index, step in enumerate(steps)
    }
    failure_counts = [
        ({name for name, fails in zip(rules, row.verdicts) if fails}, row.n_rows)
        for row in profile
    ]
    return Cascade(
        order_rules(rules, failure_counts, costs, _resolve_required_metrics(reported)),
        tuple(reported),
    )


def order_rules(
    rules: Mapping[str, str],
    failure_counts: Sequence[tuple[Collection[str], int]],
    costs: Mapping[str, float],
    paid_for: Collection[str] = (),
) -> tuple[CascadeStage, ...]:
    """Order rules greedily, given the text count per set of failed rules and the cost of each metric and condition."""
    pending, stages = dict(rules), []

    def estimate_stage(name: str) -> CascadeStage:
        new_metrics = set(_resolve_required_metrics([rules[name]])) - {
            *paid_for,
            *_resolve_required_metrics(stage.condition for stage in stages),
        }
        n_rejected = sum(count for failed, count in failure_counts if name in failed)
        # Additive smoothing lets rules that reject nothing in the sample still be ranked by cost.
        selectivity = (n_rejected + 0.5) / (
            sum(count for _, count in failure_counts) + 1
        )
        return CascadeStage(
            name,
            rules[name],
            selectivity,
            sum(costs[step] for step in (*new_metrics, rules[name])),
        )

    while pending:
        best = max(
            map(estimate_stage, pending),
            key=lambda stage: stage.selectivity / max(stage.nanoseconds, 1),
        )
        stages.append(best)
        del pending[best.name]
        failure_counts = [
            (failed, count)
            for failed, count in failure_counts
            if best.name not in failed
        ]
    return tuple(stages)


def apply_cascade(
    docs: DataFrame, cascade: Cascade, text_column: str = "text"
) -> DataFrame:
    """Add the reported metrics, ``rejected_by`` (the first rule that a text fails, if any) and ``kept``.

    Existing columns with these names are replaced. Null text is treated as empty, and a null condition does not
    reject. Each text is evaluated in full and independently, so duplicate rows get identical results and empty
    input produces empty output. No shuffle is required, and task memory is proportional to the longest text.
    """
    not_rejected = F.isnull("rejected_by")
    df = docs.select(
        F.struct("*").alias("given"),
        valid_text(text_column).alias("text"),
        F.lit(None).cast("string").alias("rejected_by"),
    )
    for name in _resolve_required_metrics(cascade.reported):
        df = df.withColumn(name, F.expr(METRICS[name]))
    for stage in cascade.stages:
        for name in _resolve_required_metrics([stage.condition]):
            if name not in df.columns:
                df = df.withColumn(name, F.when(not_rejected, F.expr(METRICS[name])))
        df = df.withColumn(
            "rejected_by",
            F.coalesce("rejected_by", F.when(F.expr(stage.condition), stage.name)),
        )
    added_cols = [*cascade.reported, "rejected_by", "kept"]
    passthrough_cols = [
        F.col("given")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    # The generator blocks predicate pushdown, so filtering the result does not make the optimizer inline every metric.
    return df.withColumn("kept", not_rejected).select(
        *passthrough_cols, F.inline(F.array(F.struct(*added_cols)))
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = STANDARD_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` whose text passes all ``rules``, preserving all columns; see ``apply_cascade``."""
    wrapped_df = docs.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    return (
        apply_cascade(wrapped_df, plan_cascade(wrapped_df, rules))
        .where("kept")
        .select("row.*")
    )


def cascade_report(
    docs: DataFrame, cascade: Cascade, text_column: str = "text"
) -> DataFrame:
    """Return one row per 1-based ``stage``, with its ``rule`` and its ``reached`` and ``rejected`` text counts.

    ``selectivity`` is ``rejected / reached``, or null if no text reached the stage. A large deviation from
    ``estimated_selectivity`` means the planning sample is not representative of these texts. Duplicates are counted.
    """
    rule_names = [stage.name for stage in cascade.stages]
    if not rule_names:
        raise ValueError("A cascade without rules has nothing to report")
    evaluated_df = apply_cascade(
        docs.select(F.col(text_column).alias("text")), Cascade(cascade.stages)
    )
    stage_stats = [
        F.struct(
            F.lit(index + 1).alias("stage"),
            F.lit(stage.name).alias("rule"),
            F.count(
                F.when(F.col("kept") | F.col("rejected_by").isin(rule_names[index:]), 1)
            ).alias("reached"),
            F.count(F.when(F.col("rejected_by") == stage.name, 1)).alias("rejected"),
            F.lit(float(stage.nanoseconds)).alias("estimated_nanoseconds"),
            F.lit(float(stage.selectivity)).alias("estimated_selectivity"),
        )
        for index, stage in enumerate(cascade.stages)
    ]
    report_df = evaluated_df.agg(F.array(*stage_stats).alias("stages")).select(
        F.inline("stages")
    )
    return report_df.withColumn("selectivity", F.try_divide("rejected", "reached"))


def _resolve_required_metrics(expressions: Iterable[str]) -> list[str]:
    """Return the metrics referenced by ``expressions`` and their transitive dependencies, in dependency order."""
    referenced = set(re.findall(r"\w+", " ".join(expressions).lower()))
    for name, expression in reversed(METRICS.items()):
        if name in referenced:
            referenced.update(re.findall(r"\w+", expression))
    return [name for name in METRICS if name in referenced]


def _profile_rules(sample_df: DataFrame, conditions: Sequence[str]) -> list[Row]:
    """Return ``n_rows`` and the ``times`` spent on each metric and condition, grouped by ``verdicts``."""
    verdicts = {
        f"verdict_{index}": condition for index, condition in enumerate(conditions)
    }
    steps = {
        name: METRICS[name] for name in _resolve_required_metrics(conditions)
    } | verdicts
    for name, expression in steps.items():
        timed = F.struct(
            _nano_time().alias("start"),
            F.expr(expression).alias("value"),
            _nano_time().alias("stop"),
        )
        results = {
            name: F.col("timed.value"),
            f"time_of_{name}": F.expr("timed.stop - timed.start"),
        }
        sample_df = sample_df.withColumn("timed", timed).withColumns(results)
    times = F.array(*[F.sum(f"time_of_{name}") for name in steps]).alias("times")
    return (
        sample_df.groupBy(F.array(*verdicts).alias("verdicts"))
        .agg(F.count("*").alias("n_rows"), times)
        .collect()
    )


def _nano_time() -> Column:
    return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
