"""Tests for streaming from a directory of message files. The malformed messages are synthetic test data."""

import json
import time
from datetime import datetime, timedelta, timezone
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from lakeintake.operators import messages
from lakeintake.schemas import SCHEMAS
from lakeintake.streaming import batches, captures, dock, upserts
from lakeintake.streaming.brokers import (
    FolderBroker,
    KafkaBroker,
    from_kafka_columns,
    watch_folder,
)
from tests.building import (
    DELIVERY_KEY,
    make_landed_lines,
    layout,
    collect_sorted,
    table,
)

NOON = datetime(2024, 3, 10, 12)


def make_message(offset, value, at=NOON, topic="changes"):
    return topic, 0, offset, at, None, value


def make_change_event(offset, account="a", at="02:30:00", op="upsert", **extra_fields):
    payload = {
        "op": op,
        "account": account,
        "changed_at": f"2024-03-10 {at}",
        **extra_fields,
    }
    return make_message(offset, json.dumps(payload).encode())


@pytest.fixture
def broker(tmp_path):
    (tmp_path / "feed").mkdir()
    return FolderBroker(str(tmp_path / "feed"))


@pytest.fixture
def publish(spark, broker):
    def append_rows(*rows, schema="topic_messages"):
        table(spark, schema, rows).coalesce(1).write.parquet(
            broker.folder, mode="append"
        )

    return append_rows


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "destination")


@pytest.fixture
def crash_once(monkeypatch):
    """Return a job runner that fails after fully processing a micro-batch, so Spark replays it on restart."""

    def failing_run(stream, process_batch, *args):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        batches.run(stream, process_and_fail, *args)

    def run_with_injected_failure(module, job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(module, "run", failing_run)
            job()

    return run_with_injected_failure


def test_valid_message_requires_single_strict_json_object_with_expected_types(spark):
    prefix = '{"op":"upsert","account":"a","changed_at":"2024-03-10 02:30:00"'
    valid = [
        "}",
        ',"tier":null,"cents":-9223372036854775808}\n',
        r',"tier":"privé","other":[1,{"cents":"x"}]}',
    ]
    invalid = [
        "",
        "} x",
        "}]",
        "},{}",
        ",}",
        ',"tier":5}',
        ',"cents":"5"}',
        ',"cents":5.0}',
        ',"cents":1e3}',
    ]
    invalid += [
        ',"cents":9223372036854775808}',
        ',"cents":05}',
        ",'tier':'x'}",
        ',"x":NaN}',
        ',"tier":"a\tb"}',
    ]
    texts = [prefix + suffix for suffix in valid + invalid]
    for old, new in (
        ("upsert", "UPSERT"),
        ('"a"', "7"),
        ('"a"', "null"),
        ("03-10", "02-30"),
        (":00", ":00.5"),
        ("{", "[{"),
    ):
        texts.append(prefix.replace(old, new) + "}")
    values = [text.encode() for text in texts] + [
        None,
        b"",
        b"null",
        prefix.encode() + b',"tier":"\xff"}',
    ]
    messages_df = table(
        spark,
        "topic_messages",
        [make_message(offset, value) for offset, value in enumerate(values)],
    )
    parsed = collect_sorted(
        messages.parse_json(messages_df, messages.ACCOUNT_CHANGE_MEMBERS),
        "offset_no",
        "is_valid",
        "changed_at",
        "tier",
        "cents",
    )
    changed_at = datetime(2024, 3, 10, 2, 30)
    assert parsed[:3] == [
        (0, True, changed_at, None, None),
        (1, True, changed_at, None, -(2**63)),
        (2, True, changed_at, "privé", None),
    ]
    assert parsed[3:] == [
        (offset, False, None, None, None) for offset in range(3, len(values))
    ]


def test_backlog_capture_is_exactly_once_across_crashes_and_redelivery(
    spark, broker, publish, destination, crash_once
):
    def capture():
        return captures.capture_backlog(spark, broker, destination, ["changes"])

    old_message = make_message(1, b"\xff", NOON - timedelta(days=400))
    publish(
        old_message,
        old_message,
        make_message(2, b""),
        make_message(1, b"other", topic="other"),
    )
    capture()
    publish(old_message, make_message(3, b""), make_message(4, None))
    crash_once(captures, capture)
    publish(make_message(4, None), make_message(5, b"new"))
    assert collect_sorted(capture(), "offset_no", "msg_value") == [
        (1, b"\xff"),
        (2, b""),
        (3, b""),
        (4, None),
        (5, b"new"),
    ]


def test_capture_can_skip_preexisting_messages(spark, broker, publish, destination):
    publish(make_message(1, b"old"))
    assert captures.capture_backlog(
        spark, broker, destination, from_beginning=False
    ).isEmpty()
    publish(make_message(2, b"new", datetime.now(timezone.utc).replace(tzinfo=None)))
    assert collect_sorted(
        captures.capture_backlog(spark, broker, destination, from_beginning=False),
        "offset_no",
    ) == [(2,)]


def test_interval_includes_start_and_excludes_end(spark, broker, publish, destination):
    values = {-1: b"early", 0: b" a\r\n\tb", 1: b"\xff", 59: b"", 60: b"late"}
    publish(
        *[
            make_message(second, value, NOON + timedelta(seconds=second))
            for second, value in values.items()
        ]
    )
    captured_df = captures.capture_interval(
        spark, broker, destination, "changes", 60, NOON
    )
    assert collect_sorted(captured_df, "offset_no", "message_text") == [
        (0, " a\r\n\tb"),
        (1, None),
        (59, ""),
    ]


def test_polling_stops_automatically_and_late_changes_are_partitioned_by_event_hour(
    spark, broker, publish, destination
):
    landing = captures.JsonLanding(destination, hourly_by="changed_at")
    publish(
        make_change_event(1),
        make_change_event(2, at="12:00:00"),
        make_message(3, b"ping"),
    )
    start_time = time.monotonic()
    captures.capture_json(spark, broker, "changes", landing, batches.Polling(0.2, 1))
    assert time.monotonic() - start_time >= 1
    publish(
        make_change_event(1),
        make_change_event(4, "b", "02:59:59", "delete"),
        make_message(3, b"ping"),
    )
    captures.capture_json(spark, broker, "changes", landing)
    assert collect_sorted(messages.summarize_hourly_changes(landing.valid(spark))) == [
        ("20240310020000", 2, 1, 2, 2),
        ("20240310120000", 1, 0, 1, 0),
    ]
    assert collect_sorted(
        landing.messages(spark).where("NOT is_valid"), "offset_no", "msg_value"
    ) == [(3, b"ping")]


def test_late_upsert_does_not_restore_deleted_account(
    spark, broker, publish, destination, crash_once
):
    def apply_changes():
        return upserts.follow_accounts(spark, broker, "changes", destination)

    publish(
        make_change_event(1, "gone", "05:00:00", "delete"),
        make_change_event(2, "kept", tier="gold", cents=1),
    )
    crash_once(upserts, apply_changes)
    publish(
        make_change_event(3, "gone", "04:00:00"), make_change_event(4, "kept", cents=2)
    )
    apply_changes()
    publish(make_message(5, b"nothing valid in this batch"))
    assert collect_sorted(apply_changes(), "account", "tier", "cents") == [
        ("kept", None, 2)
    ]


def test_late_order_state_does_not_overwrite_newer_state(
    spark, broker, publish, destination
):
    for states in (
        [(1, 2, "DATA", "FINISHED"), (2, 0, "DATA", "RUNNING")],
        [(1, 1, "DATA", "RUNNING"), (2, 3, "DATA", "FAILED")],
    ):
        publish(*states, schema="work_orders")
    current_df = upserts.upsert_order_states(
        watch_folder(spark, broker.folder, SCHEMAS["work_orders"], 1), destination
    )
    assert collect_sorted(current_df, "order_id", "load_status") == [
        (1, "FINISHED"),
        (2, "FAILED"),
    ]


def test_dock_validation_does_not_double_count_replayed_batch(
    spark, broker, publish, destination, crash_once
):
    def validate():
        lines_df = watch_folder(spark, broker.folder, SCHEMAS["landed_lines"])
        return dock.validate_arrivals(
            lines_df, table(spark, "cat_fields", layout(1, id="INTEGER")), destination
        )

    publish(*make_landed_lines("1", "x", first=3), schema="landed_lines")
    validate()
    publish(
        *make_landed_lines("id", "1"),
        *make_landed_lines("not delimited", name="a.tmp"),
        schema="landed_lines",
    )
    crash_once(dock, validate)
    assert collect_sorted(validate()) == [(1, 2, 0, 1, 1, DELIVERY_KEY, 1 / 3)]
    stored_rows = collect_sorted(
        spark.read.parquet(f"{destination}/lines"), "lake_zone", "line_text"
    )
    assert stored_rows == [
        ("chaff", "id"),
        ("good", "1"),
        ("good", "1"),
        ("quarantine", "x"),
    ]


def test_kafka_reader_options_and_column_mapping(spark):
    kafka = KafkaBroker("broker.invalid:9092")
    assert (
        kafka.reader_options(["a", "b"], None).items()
        >= {"subscribe": "a,b", "startingOffsets": "earliest"}.items()
    )
    assert (
        kafka.reader_options(None, datetime(1970, 1, 2))["startingTimestamp"]
        == "86400000"
    )
    source_df = spark.sql(
        "SELECT 't' topic, 1 partition, 2L offset, TIMESTAMP '2024-03-10 02:30:00Z' timestamp, X'01' key, X'FF' value"
    )
    assert collect_sorted(from_kafka_columns(source_df)) == [
        ("t", 1, 2, datetime(2024, 3, 10, 2, 30), b"\x01", b"\xff")
    ]


@pytest.mark.parametrize(
    "offsets",
    [
        [5, 5, 6, 9, 200_000],
        [-1, 0, 63, 64, 127, 129, 9_000_000],
        [*range(130)],
        [0, 63],
    ],
)
def test_offset_audit_detects_gaps_within_and_across_bitmap_words(spark, offsets):
    distinct = sorted(set(offsets))
    gaps = [curr - prev - 1 for prev, curr in pairwise(distinct) if curr - prev > 1]
    counts = (
        len(distinct),
        len(offsets) - len(distinct),
        len(gaps),
        sum(gaps),
        max(gaps, default=0),
    )
    messages_df = table(
        spark, "topic_messages", [make_message(offset, None) for offset in offsets]
    )
    assert collect_sorted(messages.audit_offsets(messages_df)) == [
        ("changes", 0, distinct[0], distinct[-1], *counts)
    ]
