import re

import pytest

from lakeintake import runtime
from lakeintake.llm.decontamination import find_benchmark_items
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_edge_case_corpus,
    to_multiset,
    edited,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic benchmark with items of varying length.
BENCHMARK = [
    (size, generate_text(1000 + size, size))
    for size in (1, 2, 3, 4, 5, 6, 12, 13, 20, 21, 36, 37, 70, 300)
]


def tokenize_words(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def shingle_set(words, width):
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force(rows, items):
    tokenized_items = sorted(
        (item_id, tokenize_words(text))
        for item_id, text in set(items)
        if item_id is not None
    )
    item_shingles = [
        (item_id, width, shingle_set(words, width))
        for item_id, words in tokenized_items
        if (width := min(len(words), 5))
    ]
    for doc_id, text in rows:
        words = tokenize_words(text)
        doc_shingles = {width: shingle_set(words, width) for width in range(1, 6)}
        containments = [
            (item_id, len(shingles & doc_shingles[width]) / len(shingles))
            for item_id, width, shingles in item_shingles
        ]
        matches = tuple(match for match in containments if match[1] >= 0.75)
        yield doc_id, bool(matches), matches


def collect_results(result):
    return [
        (row.doc_id, row.contaminated, tuple(map(tuple, row.matches)))
        for row in result.drop("text").collect()
    ]


@pytest.mark.parametrize("shard_bytes", [2**24, 2500])
def test_contaminated_and_edge_case_rows_match_brute_force(spark, shard_bytes):
    items = [
        *BENCHMARK,
        BENCHMARK[0],
        (-1, None),
        (-2, ""),
        (-3, "two words"),
        (None, generate_text(1, 60)),
    ]
    rows = make_edge_case_corpus()
    for size, text in BENCHMARK:
        words = text.split()
        split_text = f"{' '.join(words[: size // 2])} {generate_text(1, 500)} {' '.join(words[size // 2 :])}"
        variants = [
            text,
            text.upper(),
            "“" + ", ".join(words) + "”",
            edited(text, 1, 1),
            split_text,
        ]
        variants.append(edited(text, 2, min(size, 3)))
        rows += [
            (
                size * 1000 + n,
                f"{generate_text(n, 37 * n)}\n{variant} {generate_text(size, 91 * n)}",
            )
            for n, variant in enumerate(variants)
        ]
    rows.append((1, f"{generate_text(9, 200_000)} {BENCHMARK[2][1]}"))
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "matches", "_matches", "item_id"
    )
    result = find_benchmark_items(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=shard_bytes
    )
    expected = list(brute_force(rows, items))
    assert 50 < sum(contaminated for _, contaminated, _ in expected) < 100
    assert to_multiset(collect_results(result)) == to_multiset(expected)


def test_finds_short_items_and_items_without_spaces(spark):
    items = [
        (1, "What is the capital?"),
        (2, "天地玄黄宇宙洪荒，日月盈昃辰宿列张。"),
        (3, "寒来"),
    ]
    rows = [
        (1, "what is the capital"),
        (2, "他说天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往"),
        (3, "The capital is what, 寒?"),
    ]
    result = find_benchmark_items(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    assert collect_results(result) == [
        (1, True, ((1, 1),)),
        (2, True, ((2, 1), (3, 1))),
        (3, False, ()),
    ]


def test_sharded_benchmark_does_not_materialize_corpus(spark, monkeypatch):
    row_counts, original_store = [], runtime.store
    monkeypatch.setattr(
        runtime,
        "store",
        lambda *args: row_counts.append((df := original_store(*args)).count()) or df,
    )
    docs = spark.createDataFrame(
        [*BENCHMARK[-3:], *[(-n, generate_text(n, 9)) for n in range(200)]], DOCS_SCHEMA
    )
    result = find_benchmark_items(
        docs, spark.createDataFrame(BENCHMARK[-3:], ITEMS_SCHEMA), shard_bytes=1
    )
    assert result.where("contaminated").count() == max(row_counts) == 3


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK), (BENCHMARK[:1], []), (BENCHMARK[:1], [(1, "")])],
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, rows, items):
    result = find_benchmark_items(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    assert collect_results(result) == [(doc_id, False, ()) for doc_id, _ in rows]
