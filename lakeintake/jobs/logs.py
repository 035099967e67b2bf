"""Jobs that analyze collected server logs, reject logs and captured topic messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators import ledger, logs, messages, rejects
from lakeintake.operators.joins import lookup_join
from lakeintake.plans import reports
from lakeintake.runtime import new_temp_path
from lakeintake.sources.tables import read_table

ERROR_TIME = datetime(2024, 6, 15, 9, 47)


def support_log_bundle(
    spark: SparkSession,
    data_dir: str,
    error_time: datetime = ERROR_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Bundle the lines after an error, restart context, log tails and the latest auxiliary logs from all servers."""
    lines = read_table(spark, data_dir, "log_lines")
    bundle = reports.write_support_bundle(
        lines, error_time, out_dir or new_temp_path(spark, "support")
    )
    return bundle.select("section", "file_path", "line_no", "line_text")


def log_error_context(
    spark: SparkSession,
    data_dir: str,
    error_time: datetime = ERROR_TIME,
    radius: int = 1000,
) -> DataFrame:
    """Extract ``radius`` lines before and after each application log line matching the minute of ``error_time``."""
    return logs.context(
        _read_application_lines(spark, data_dir),
        logs.mentions_minute(error_time),
        radius,
    )


def log_error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline error entries and extract their root cause."""
    return logs.parse_error_entries(_read_application_lines(spark, data_dir))


def failed_load_log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the application log errors for each failed load."""
    states = read_table(spark, data_dir, "work_orders")
    loads = ledger.get_current_orders(
        states, "load_status", "delivery_id", load_type=ledger.DATA_LOAD
    )
    errors = logs.summarize_delivery_errors(_read_application_lines(spark, data_dir))
    failed_loads = lookup_join(
        loads.where(F.col("load_status") == ledger.FAILED),
        errors,
        ["delivery_id"],
        "left",
    )
    return failed_loads.select("order_id", *errors.columns).fillna(
        {"error_count": 0, "file_count": 0}
    )


def reject_reason_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each entity's record rejection reasons across all its deliveries."""
    return rejects.rank_reject_reasons(
        rejects.filter_reject_logs(read_table(spark, data_dir, "log_lines"))
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit captured topic messages for redeliveries and offset gaps."""
    return messages.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def _read_application_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.filter_application_logs(read_table(spark, data_dir, "log_lines"))
