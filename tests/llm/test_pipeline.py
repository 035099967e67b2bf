import pytest

import corpus_pipeline
from lakeintake.llm.jobs import load_standard_vocabulary
from lakeintake.llm.tokenization import decode
from lakeintake.runtime import materialize
from tests.llm.samples import (
    make_edge_case_corpus,
    to_multiset,
    edited,
    generate_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A synthetic benchmark item, a passage shared by several documents, and the syllables of a second language.
ITEM = generate_text(901, 30)
PASSAGE = generate_text(902, 70)
FOREIGN = "жа ки ло ми ну"


def table(spark, texts):
    rows = [
        (doc_id, text, "bb" if "ж" in (text or "") else "aa", None, len(text or ""))
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)} | {
        20 + n: generate_text(n, 99, FOREIGN) for n in range(10)
    }
    clean_docs[30] = f"{generate_text(30, 90)} [{PASSAGE}]"
    dirty_docs = {
        40: "12 34 ?!",
        41: clean_docs[1],
        42: edited(clean_docs[2], 1, 2),
        43: f"{generate_text(43, 90)} ({PASSAGE}) {generate_text(44, 50)}",
        44: f"{generate_text(45, 300)} {ITEM} {generate_text(46, 300)}",
        45: PASSAGE,
    }
    table(spark, (clean_docs | dirty_docs).items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    result = decode(
        corpus_pipeline.run(spark, folder), load_standard_vocabulary()
    ).collect()
    assert {row.doc_id: row.decoded_text for row in result} == clean_docs | {
        43: f"{generate_text(43, 90)} () {generate_text(44, 50)}"
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    docs = table(
        spark,
        [
            *make_edge_case_corpus(),
            (1, generate_text(77, 100_000)),
            (2, generate_text(2, 9, FOREIGN)),
        ],
    )
    docs = with_clashing_columns(
        docs,
        "score",
        "lang_pred",
        "kept",
        "n_removed",
        "contaminated",
        "others",
        "token_ids",
    )
    result = materialize(stage(spark, docs, folder))
    assert result.where("doc_id = 1").count() == 1
    if stage is not corpus_pipeline.encode_tokens:
        assert result.dtypes == docs.dtypes
        assert result.where(
            "score != 'extra' OR others != 'extra' OR n_chars != length(text)"
        ).isEmpty()
    assert not stage(spark, table(spark, []), folder).collect()


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_known_languages, [(1, None), (2, ""), (3, " ")]),
        (
            corpus_pipeline.keep_first_of_near_copies,
            [(4, PASSAGE), (5, PASSAGE), (5, ITEM)],
        ),
        (corpus_pipeline.cut_repeated_passages, [(5, PASSAGE)]),
        (corpus_pipeline.drop_benchmark_leaks, [(5, ITEM), (None, ITEM)]),
    ],
)
def test_stage_handles_nulls_blanks_and_duplicates(spark, folder, stage, dropped):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, PASSAGE),
        (4, PASSAGE),
        (5, PASSAGE),
        (5, ITEM),
        (None, ITEM),
    ]
    result = stage(spark, materialize(table(spark, rows).coalesce(1)), folder)
    assert to_multiset(result.select("doc_id", "text").collect()) == to_multiset(
        rows
    ) - to_multiset(dropped)


def test_every_row_is_encoded_and_null_text_has_no_tokens(spark, folder):
    encoded = corpus_pipeline.encode_tokens(
        spark, table(spark, [(1, None), (2, "a"), (2, "a"), (None, "")]), folder
    )
    expected = [(1, 0, True), (2, 1, True), (2, 1, True), (None, 0, True)]
    assert to_multiset(encoded.drop("token_ids").collect()) == to_multiset(expected)


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, folder
):
    docs = spark.createDataFrame(
        [(1, "abc", None, None, 3), (2, "123", None, None, 3)], DOCUMENTS_SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
    ] == [1]
