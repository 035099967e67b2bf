import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeintake.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from lakeintake.llm.suffix_dedup import remove_earlier_matches
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_edge_case_corpus,
    to_multiset,
    generate_text,
    with_clashing_columns,
)


def brute_force(rows, length=50):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        removed = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - length + 1) if doc_id is not None else []:
            if first_seen[data[start : start + length]] < doc_id:
                removed[start : start + length] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~removed[:-1]].tobytes()
        yield doc_id, len(data), removed.sum(), (
            removed[:-1] & ~removed[1:]
        ).sum(), kept_bytes


def collect_results(df):
    return df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    ).collect()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 97, 97, 97, 255]), min_size=30, max_size=90),
    st.integers(1, 30),
    st.randoms(),
)
def test_longest_previous_factors_match_brute_force(values, depth, rng):
    data = bytes(values)
    starts = np.arange(len(data) - depth + 1)
    positions = np.array([rng.randrange(9) for _ in starts])
    suffix_array, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    suffixes = [data[start : start + depth] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    suffix_positions = list(zip(suffixes, positions[suffix_array]))
    expected = [
        max(
            (len(os.path.commonprefix([a, b])) for b, j in suffix_positions if j < i),
            default=0,
        )
        for a, i in suffix_positions
    ]
    assert longest_previous_factors(positions[suffix_array], lcp).tolist() == expected


@pytest.mark.parametrize(
    ("length", "partitions", "crowded_from"), [(50, 1, 4096), (50, 7, 4), (13, 4, 2)]
)
def test_edge_case_rows_match_brute_force(spark, length, partitions, crowded_from):
    docs = with_clashing_columns(
        spark.createDataFrame(make_edge_case_corpus(), DOCS_SCHEMA),
        "n_bytes",
        "kept_bytes",
    )
    result = remove_earlier_matches(
        docs.repartition(partitions), length, crowded_from=crowded_from
    )
    assert to_multiset(collect_results(result)) == to_multiset(
        brute_force(make_edge_case_corpus(), length)
    )
    assert result.where("NOT is_valid_utf8(kept_text) OR spans != 'extra'").isEmpty()


def test_drops_partially_removed_utf8_character_from_text(spark):
    docs = spark.createDataFrame([(1, "12345678é"), (2, "<12345678è>")], DOCS_SCHEMA)
    second_doc = remove_earlier_matches(docs, 8).where("doc_id = 2").first()
    assert (second_doc.kept_bytes, second_doc.kept_text) == (b"<\xa8>", "<>")


def test_matches_very_long_texts_across_blocks(spark):
    long_text = generate_text(1, 280_000) + "-" * 500_000
    rows = [(1, long_text), (2, f"<{long_text}>")]
    result = remove_earlier_matches(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).selectExpr("doc_id", "n_bytes - n_removed")
    assert to_multiset(result.collect()) == to_multiset(
        [(1, len(long_text.encode())), (2, 2)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_multiset(
        collect_results(
            remove_earlier_matches(spark.createDataFrame(rows, DOCS_SCHEMA))
        )
    ) == to_multiset(brute_force(rows))


def test_bucket_count_for_100tb_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        "lakeintake.llm.suffix_dedup.bucket_count", lambda *_: 50_000_000
    )
    result = remove_earlier_matches(
        spark.createDataFrame(make_edge_case_corpus(), DOCS_SCHEMA), crowded_from=25
    )
    assert to_multiset(collect_results(result)) == to_multiset(
        brute_force(make_edge_case_corpus())
    )
