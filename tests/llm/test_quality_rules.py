import random
import re
from collections import defaultdict

import pytest

from lakeintake.llm.quality_rules import (
    STANDARD_RULES,
    Cascade,
    CascadeStage,
    apply_cascade,
    cascade_report,
    filter_by_rules,
    order_rules,
    plan_cascade,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_edge_case_corpus,
    to_multiset,
    generate_text,
    with_clashing_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Synthetic low-quality texts that each violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 8)} {generate_text(3, 30)} {generate_text(2, 8)}",
    "odd_word_length": generate_text(4, 900).replace(" ", "", 870),
    "many_symbols": generate_text(5, 30) + " <#>|",
    "many_ellipses": generate_text(6, 30).replace(" ", "... ", 4),
    "repeated_lines": f"home\n{generate_text(7, 30)}\nhome",
    "only_bullets": "\n".join(f" - {generate_text(n, 9)}" for n in range(8, 12)),
    "few_letters": " ".join(str(1000 + n) for n in range(30)),
    "shouting": generate_text(12, 30).upper(),
    "placeholder": f"Lorem ipsum {generate_text(13, 30)}",
}


def brute_force(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngram_starts = defaultdict(list)
    for start in range(len(words) - 7):
        ngram_starts[tuple(words[start : start + 8])].append(start)
    repeated_positions = {
        start + n
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a ", "😀\t", "#", "\n", "\r\n", "\xa0", "\x85"]
    rows = make_edge_case_corpus() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    rows += [
        (1, f"{generate_text(1, 120_000)} {generate_text(1, 30_000)}"),
        (2, "x" * 2_000_000),
        (3, "a\n" * 100_000),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        "words",
        "given",
        "N_WORDS",
        "kept",
        "timed",
    )
    result = apply_cascade(
        docs, plan_cascade(docs, reported=METRIC_COLUMNS, sample_rows=50)
    )
    expected = [(doc_id, *brute_force(text), "extra", "extra") for doc_id, text in rows]
    assert to_multiset(
        result.select("doc_id", *METRIC_COLUMNS, "words", "`a.b`").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("direction", [1, -1])
def test_each_rule_rejects_its_sample_regardless_of_order(spark, direction):
    cascade = Cascade(
        tuple(CascadeStage(*rule) for rule in STANDARD_RULES.items())[::direction]
    )
    docs = spark.createDataFrame(
        [*LOW_QUALITY_TEXTS.items(), (None, generate_text(14, 20))],
        "flaw string, text string",
    )
    result = apply_cascade(docs, cascade).collect()
    assert [(row.rejected_by, row.kept) for row in result] == [
        (row.flaw, row.flaw is None) for row in result
    ]


def test_cascade_short_circuits_after_rejection(spark):
    raising_stage = CascadeStage(
        "trap",
        "if(n_words < 20, raise_error('A rejected text was looked at'), n_lines > 1)",
    )
    docs = spark.createDataFrame(
        [
            (1, "short"),
            (2, generate_text(1, 30)),
            (3, None),
            (4, generate_text(1, 30) + "\nb"),
        ],
        DOCS_SCHEMA,
    )
    result = apply_cascade(
        docs, Cascade((CascadeStage("short", "length(text) < 9"), raising_stage))
    )
    assert [row.rejected_by for row in result.collect()] == [
        "short",
        None,
        "short",
        "trap",
    ]
    assert [row.doc_id for row in result.where("kept").collect()] == [2]


def test_orders_rules_by_marginal_rejections_and_marginal_cost():
    rules = {
        "twin": "n_symbols > 1",
        "slow": "n_words < 5",
        "best": "n_symbols > 0",
        "cheap": "n_capitals > 9",
    }
    costs = dict.fromkeys(rules.values(), 10) | {
        "n_symbols": 10,
        "words": 500,
        "n_words": 10,
        "n_capitals": 30,
    }
    sample = [
        ({"best", "twin"}, 30),
        ({"best"}, 5),
        ({"slow"}, 40),
        ({"cheap"}, 10),
        (set(), 15),
    ]
    assert [stage.name for stage in order_rules(rules, sample, costs)] == [
        "best",
        "cheap",
        "slow",
        "twin",
    ]
    assert (
        order_rules(rules, sample, costs, paid_for=["words", "n_words"])[0].name
        == "slow"
    )


def test_plan_measures_cost_and_selectivity(spark):
    docs = spark.createDataFrame(
        [(n, generate_text(n, 600) + "!" * (n % 4 == 0)) for n in range(400)],
        DOCS_SCHEMA,
    )
    rules = {
        "costly": "n_repeat_words >= 0 AND endswith(text, '!')",
        "cheap": "endswith(text, '!')",
    }
    cheap, costly = plan_cascade(docs, rules).stages
    assert cheap.name == "cheap" and 0 < cheap.nanoseconds < costly.nanoseconds
    assert (cheap.selectivity, costly.selectivity) == pytest.approx((0.25, 0), abs=0.01)


def test_filter_preserves_columns_and_duplicate_rows(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
        (2, None),
        (3, ""),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "kept", "rejected_by"
    )
    assert filter_by_rules(docs).collect() == docs.collect()[:3]
    assert (
        filter_by_rules(docs, {}).count()
        == filter_by_rules(docs, {"unknown": "NULL = 1"}).count()
        == 5
    )
    assert not filter_by_rules(docs.limit(0)).collect()


def test_report_counts_input_and_rejected_rows_per_stage(spark):
    stages = (
        CascadeStage("short", "n_words < 2", 0.5),
        CascadeStage("signs", "n_symbols > 0", 0.1),
        CascadeStage("long", "n_words > 9"),
    )
    texts = [None, "", "#", "a #", "a #", "a b", "a b c", "b c"]
    docs = spark.createDataFrame(
        [(text, "extra") for text in texts], "text string, kept string"
    )
    columns = [
        "stage",
        "rule",
        "reached",
        "rejected",
        "estimated_selectivity",
        "selectivity",
    ]
    expected = [
        (1, "short", 8, 3, 0.5, 0.375),
        (2, "signs", 5, 2, 0.1, 0.4),
        (3, "long", 3, 0, 0, 0),
    ]
    assert cascade_report(docs, Cascade(stages)).select(columns).collect() == expected
    empty_input_report = (
        cascade_report(docs.limit(0), Cascade(stages))
        .select("reached", "selectivity")
        .collect()
    )
    assert empty_input_report == [(0, None)] * 3
