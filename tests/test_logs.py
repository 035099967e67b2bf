"""Tests for log search. All log lines are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeintake.operators import logs, rejects
from lakeintake.plans import reports
from tests.building import collect_sorted, table

MAIN = "/servers/one/logs/catalina.out"
FLUSHED = datetime(2024, 1, 1)


def make_log_lines(spark, text_by_line_no, path=MAIN):
    """Build a log DataFrame from ``text_by_line_no``, with every row duplicated."""
    return table(
        spark,
        "log_lines",
        [(path, line_no, text, FLUSHED) for line_no, text in text_by_line_no.items()]
        * 2,
    )


@pytest.mark.parametrize("radius", [0, 3, 300])
def test_context_finds_nearest_match_across_blocks(spark, radius):
    hits = [-258, 0, 255, 258, 1800]
    line_numbers = range(-900, 2400, 3)
    lines_df = make_log_lines(
        spark, {line_no: "hit" if line_no in hits else "" for line_no in line_numbers}
    )
    distances = [
        (line_no, min(abs(line_no - hit) for hit in hits)) for line_no in line_numbers
    ]
    context_df = logs.context(lines_df, F.col("line_text") == "hit", radius)
    assert collect_sorted(context_df, "line_no", "distance") == [
        row for row in distances if row[1] <= radius
    ]


def test_lines_after_match_and_tail_handle_duplicates_and_gaps(spark):
    lines_df = make_log_lines(
        spark, {1: "a", 3: "hit", 4: "hit", 90_000: "é", 200_000: "", 200_001: "z"}
    )
    assert collect_sorted(
        logs.get_lines_after_first_match(lines_df, F.col("line_text") == "hit", 2),
        "line_no",
    ) == [(4,), (90_000,)]
    assert collect_sorted(logs.tail(lines_df, 6), "line_no") == [
        (90_000,),
        (200_000,),
        (200_001,),
    ]
    assert collect_sorted(logs.tail(lines_df, 5), "line_no") == [(200_000,), (200_001,)]
    assert logs.tail(lines_df, 1).isEmpty()


def test_parse_error_entries(spark):
    texts = [
        "before any entry",
        "2024-03-10 02:30:00,120 ERROR app - failed",
        "first.Trouble: details",
        "Caused by: deeper.Trouble: details",
        "2024-02-30 00:00:00,000 INFO no such day, so not an entry",
        "Caused by: deepest.Trouble",
        "Jun 5, 2024 12:07:05 AM ERROR app - failed",
        "",
        "Jun 5, 2024 13:07:05 PM ERROR no such hour",
        "Jun 5, 2024 12:07:06 PM ERROR app - alone",
        "Jun 5, 2024 1:07:06 PM ERRORS app - another level",
    ]
    errors_df = logs.parse_error_entries(
        make_log_lines(spark, {i * 30_000: text for i, text in enumerate(texts)})
    )
    assert collect_sorted(errors_df, "logged_at", "line_count", "root_cause") == [
        (datetime(2024, 3, 10, 2, 30, 0, 120_000), 5, "deepest.Trouble"),
        (datetime(2024, 6, 5, 0, 7, 5), 3, ""),
        (datetime(2024, 6, 5, 12, 7, 6), 1, None),
    ]


def test_support_bundle_is_partitioned_by_host_and_section(spark, tmp_path):
    main_log_df = make_log_lines(
        spark,
        {
            1: "INFO Schema upgrade",
            2: "Jan 2, 2024 3:04:59 PM WARN",
            3: "INFO next",
            99: "INFO far",
        },
    )
    gc_log_rows = [
        (f"/servers/two/logs/gc.{day}.log", 1, "pause", datetime(2024, 1, 9 - day))
        for day in (1, 2)
    ]
    lines_df = main_log_df.union(table(spark, "log_lines", gc_log_rows))
    bundle_df = reports.write_support_bundle(
        lines_df, datetime(2024, 1, 2, 15, 4), f"{tmp_path}/bundle"
    )
    assert collect_sorted(
        bundle_df.where("section != 'tail'"), "section", "file_path", "line_no"
    ) == [
        ("after_error", MAIN, 3),
        ("after_error", MAIN, 99),
        ("newest", "/servers/two/logs/gc.1.log", 1),
        ("restarts", MAIN, 1),
        ("restarts", MAIN, 3),
    ]
    assert [
        row.line_no
        for row in spark.read.parquet(
            f"{tmp_path}/bundle/host=one/section=tail"
        ).collect()
    ] == [1, 2, 3, 99]


def test_reject_reasons_are_read_from_all_gzip_logs_of_matching_deliveries(
    spark, tmp_path
):
    files = {
        "crm/offers/1/log/log_0.gz": "1\ttoo long\tx\nno tab\n",
        "crm/offers/1/log/log_1.gz": "2\ttoo long\n3\t\n",
        "crm/offers/1/log/other.gz": "4\tnot a reject log\n",
        "crm/visits/1/log/log_0.gz": "5\tanother entity\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(gzip.compress(content.encode()))
    actual = reports.list_reject_reasons(spark, str(tmp_path), "crm/off*/*").collect()
    assert [tuple(row) for row in actual] == [
        ("crm", "offers", "1", reason) for reason in ("", "no tab", "too long")
    ]


def test_tied_reasons_share_a_rank(spark):
    lines_df = make_log_lines(
        spark, dict(enumerate("aaabbccd")), "/receiving/crm/offers/1/log/log_0.gz"
    )
    ranked_df = rejects.rank_reject_reasons(rejects.filter_reject_logs(lines_df))
    assert collect_sorted(ranked_df, "reason", "reason_rank", "reason_share") == [
        ("a", 1, 3 / 8),
        ("b", 2, 2 / 8),
        ("c", 2, 2 / 8),
        ("d", 4, 1 / 8),
    ]
