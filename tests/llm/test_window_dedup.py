import pytest

from lakeintake.llm.window_dedup import remove_repeated_windows
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_edge_case_corpus,
    to_multiset,
    generate_text,
    with_clashing_columns,
)


def brute_force(rows, width):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_seen.setdefault(tuple(words[start : start + width]), (doc_id, start))
    for doc_id, words in tokenized:
        starts = range(len(words) - width + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if first_seen[tuple(words[start : start + width])] < (doc_id, start)
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        n_spans = sum(position - 1 not in removed for position in removed)
        kept_words = tuple(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), n_spans, kept_words


def collect_results(df):
    for row in df.collect():
        yield row.doc_id, row.n_words, row.n_removed, len(row.removed_spans), tuple(
            row.kept_text.encode().split()
        )


@pytest.mark.parametrize(("width", "partitions"), [(20, 1), (20, 7), (3, 4)])
def test_edge_case_rows_match_brute_force(spark, width, partitions):
    docs = with_clashing_columns(
        spark.createDataFrame(make_edge_case_corpus(), DOCS_SCHEMA),
        "n_words",
        "kept_text",
    )
    result = remove_repeated_windows(docs.repartition(partitions), width)
    assert to_multiset(collect_results(result)) == to_multiset(
        brute_force(make_edge_case_corpus(), width)
    )
    assert result.columns == [*docs.columns, "n_removed", "removed_spans"]


def test_bucket_count_for_100tb_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        "lakeintake.llm.window_dedup.bucket_count", lambda *_: 25_000_000
    )
    result = remove_repeated_windows(
        spark.createDataFrame(make_edge_case_corpus(), DOCS_SCHEMA)
    )
    assert to_multiset(collect_results(result)) == to_multiset(
        brute_force(make_edge_case_corpus(), 20)
    )


def test_merges_overlapping_windows_and_preserves_whitespace(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d"), (2, "x\n\na  b c d\ty\nz")], DOCS_SCHEMA
    )
    second_doc = remove_repeated_windows(docs, 3).where("doc_id = 2").first()
    assert (
        second_doc.kept_text,
        [tuple(span) for span in second_doc.removed_spans],
    ) == ("x\n\ny\nz", [(1, 4)])


def test_removes_duplicates_at_end_of_very_long_text(spark):
    rows = [
        (1, generate_text(1, 40)),
        (2, f"{generate_text(2, 300_000)} {'w' * 100_000} {generate_text(1, 40)}"),
    ]
    result = remove_repeated_windows(spark.createDataFrame(rows, DOCS_SCHEMA)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert to_multiset(result.collect()) == to_multiset([(1, 40, 0), (2, 300_041, 40)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_multiset(
        collect_results(
            remove_repeated_windows(spark.createDataFrame(rows, DOCS_SCHEMA))
        )
    ) == to_multiset(brute_force(rows, 20))
