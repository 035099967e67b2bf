from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeintake.functions import times
from tests.building import collect_sorted, table

NEW_YORK = "America/New_York"
KEYS = {
    ("BigInt", "bigint"): {
        1533092400999: "20180801030000",
        -1: "19691231235959",
        2**63 - 1: None,
        None: None,
    },
    ("Timestamp", "timestamp_ntz"): {
        datetime(2018, 8, 1, 3, 0, 0, 999_999): "20180801030000",
        datetime(2018, 3, 11, 2, 30): "20180311023000",
        datetime(1, 1, 1): "00010101000000",
    },
    ("YYYYMM", "string"): {
        "201808": "20180801000000",
        "201813": None,
        "000001": None,
        " 201808": None,
        "２０１８08": None,
    },
    ("YYYYMMDD", "string"): {
        "20240229": "20240229000000",
        "20230229": None,
        "2024022\n": None,
        "": None,
    },
}


def test_dst_gap_shifts_forward_and_overlap_uses_earlier_instant(spark):
    keys_df = table(
        spark,
        "key string",
        [("20180311023000",), ("20181104013000",), ("20181104246000",)],
    )
    expected = [
        None,
        times.to_epoch_millis(datetime(2018, 3, 11, 7, 30)),
        times.to_epoch_millis(datetime(2018, 11, 4, 5, 30)),
    ]
    assert collect_sorted(
        keys_df.select(times.key_to_millis(F.col("key"), NEW_YORK))
    ) == [(value,) for value in expected]
