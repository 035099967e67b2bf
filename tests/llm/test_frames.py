from concurrent.futures import ThreadPoolExecutor
from threading import Event

from lakeintake.llm.frames import (
    SHUFFLE_CLEANUP_SETTING,
    distilled,
    ensure_deterministic_order,
)
from lakeintake.runtime import materialize


def test_scan_is_not_sorted_regardless_of_column_names(spark):
    materialized = materialize(spark.range(9).selectExpr("id", "id AS Exchange")).where(
        "Exchange > 2"
    )
    assert ensure_deterministic_order(materialized, "id") is materialized


def test_shuffled_rows_are_sorted_even_if_an_rdd_hides_the_shuffle(spark):
    shuffled = spark.range(9, 0, -1).repartition(1)
    for df in (shuffled, shuffled.rdd.toDF(shuffled.schema)):
        assert [
            row.id for row in ensure_deterministic_order(df, "id").collect()
        ] == list(range(1, 10))


def test_shuffle_cleanup_stays_enabled_until_last_concurrent_job_ends(spark):
    initial_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    observed_values = []
    first_started, second_started = Event(), Event()

    def run_first_job():
        first_started.set()
        second_started.wait(60)
        return spark.range(1)

    def run_second_job():
        second_started.set()
        first_future.result(60)
        observed_values.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        return spark.range(1)

    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(distilled, spark, run_first_job)
        first_started.wait(60)
        distilled(spark, run_second_job)
    assert (
        initial_value,
        *observed_values,
        spark.conf.get(SHUFFLE_CLEANUP_SETTING),
    ) == ("false", "true", "false")
