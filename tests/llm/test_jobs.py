"""Validate job output on the test tables against SQL, brute force, the tokenizers library and held-out labels."""

import os
import zlib
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from lakeintake import cli
from lakeintake.llm import jobs
from lakeintake.llm.__main__ import COMMANDS
from lakeintake.llm.preferences import format_preferences
from lakeintake.sources.tables import read_table
from tests.comparing import assert_same_rows, data_dir, run_sql
from tests.llm.samples import to_multiset
from tests.llm.test_suffix_dedup import brute_force


def documents(spark, scale):
    return read_table(spark, data_dir(scale), "documents")


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in jobs.SQL_FOLDER.glob("*.sql"))
)
def test_job_matches_reference_sql(spark, name):
    expected = run_sql(
        (jobs.SQL_FOLDER / f"{name}.sql").read_text("utf-8"), data_dir("sf0.01")
    )
    assert_same_rows(getattr(jobs, name)(spark, data_dir("sf0.01")).toArrow(), expected)


def test_repeated_bytes_match_brute_force(spark):
    rows = brute_force(documents(spark, "sf0.001").select("doc_id", "text").collect())
    expected = [
        (*counts, sha256(retained_bytes).hexdigest())
        for *counts, retained_bytes in rows
    ]
    assert to_multiset(
        jobs.repeated_bytes(spark, data_dir("sf0.001")).collect()
    ) == to_multiset(expected)


def test_tokens_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc in documents(spark, "sf0.01").collect():
        ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert to_multiset(
        jobs.document_tokens(spark, data_dir("sf0.01")).collect()
    ) == to_multiset(expected)


def test_language_accuracy_on_held_out_documents(spark):
    labels = documents(spark, "sf0.1").select("doc_id", "lang")
    rows = (
        jobs.document_languages(spark, data_dir("sf0.1"))
        .join(labels, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) / len(correct) > 0.99


def test_quality_accuracy_on_held_out_documents(spark):
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    rows = (
        jobs.document_quality(spark, data_dir("sf0.1")).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(correct) / len(correct) > 0.99


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shard(spark):
    assignments = jobs.document_shards(spark, data_dir("sf0.1"))
    counts = dict(assignments.groupBy("shard").count().collect())
    assert counts == pytest.approx(dict.fromkeys(range(16), 625), rel=0.15)
    assert to_multiset(
        assignments.where("shard != grown_shard")
        .select("grown_shard")
        .distinct()
        .collect()
    ) == to_multiset([(16,)])


def test_sharding_and_formatting_plans_have_no_python_operators(spark):
    turns = read_table(spark, data_dir("sf0.001"), "conversations")
    for result in (
        jobs.document_shards(spark, data_dir("sf0.001")),
        format_preferences(turns, turns),
    ):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(
            keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_bytes,
        jobs.repeated_words,
        jobs.near_copies,
        jobs.document_languages,
    ],
)
def test_job_tolerates_invalid_utf8(spark, tmp_path, job):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "repeat(string(X'80FF6120C3'), 30) AS text", "'aa' AS lang"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert len(job(spark, str(tmp_path)).collect()) == 3


def test_operator_runs_from_cli(spark, tmp_path):
    spark.createDataFrame(
        [(1, "a b c"), (2, "x a b")], "id long, text string"
    ).write.parquet(f"{tmp_path}/docs")
    options = [
        "--docs",
        f"{tmp_path}/docs",
        "--window",
        "2",
        "--id-column",
        "id",
        "--save",
        f"{tmp_path}/cut",
    ]
    cli.main(["remove_repeated_windows", *options], COMMANDS)
    assert dict(
        spark.read.parquet(f"{tmp_path}/cut").select("id", "kept_text").collect()
    ) == {1: "a b c", 2: "x "}
