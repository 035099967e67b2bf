import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from lakeintake.functions.delimited import TextFormat
from lakeintake.functions.text import BYTE_ORDER_MARK
from lakeintake.operators import records
from lakeintake.operators.fixed_length import FixedField, parse_fixed_length_records
from lakeintake.sources import files
from tests.building import DELIVERY_KEY, layout, collect_sorted, table


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@pytest.mark.parametrize(
    "terminator, split_bytes", [("\n", 2**20), ("\n", 97), ("\r\n", 97)]
)
def test_line_numbers_and_byte_offsets_do_not_depend_on_splits(
    spark, settings, tmp_path, terminator, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    texts = random.Random(1).choices(["", "same", "é\r", "x" * 150], k=60)
    lines_by_file = {
        "a b+c%20.log": texts,
        "marked.log": [BYTE_ORDER_MARK + "first", *texts, "last"],
        "packed.log.gz": texts,
    }
    expected = []
    for name, lines in lines_by_file.items():
        content = (
            terminator.join(lines) + ("" if lines[-1] == "last" else terminator)
        ).encode()
        write(
            tmp_path / name, gzip.compress(content) if name.endswith(".gz") else content
        )
        offsets = accumulate(
            (len((line + terminator).encode()) for line in lines), initial=0
        )
        expected += [
            (str(tmp_path / name), n, *row)
            for n, row in enumerate(zip(offsets, lines), start=1)
        ]
    assert (
        collect_sorted(
            files.read_numbered_lines(spark, f"{tmp_path}/*.log*", terminator)
        )
        == expected
    )


@pytest.mark.parametrize(
    "charset, mark",
    [("UTF-8", BYTE_ORDER_MARK), ("ISO-8859-1", ""), ("UTF-16LE", BYTE_ORDER_MARK)],
)
def test_read_dock_decodes_configured_charset(spark, tmp_path, charset, mark):
    write(
        tmp_path / "7" / DELIVERY_KEY / "a.csv",
        f'{mark}id;name\r\n1;"Zoë\n;"\r\n2;"open\r\n'.encode(charset),
    )
    text_format = TextFormat(delimiter=";", charset=charset)
    lines_df = files.read_dock(spark, f"{tmp_path}/*/*/*.csv", text_format)
    assert collect_sorted(lines_df)[0] == (7, DELIVERY_KEY, "a.csv", 1, "id;name")
    assert collect_sorted(
        records.parse_records(lines_df, text_format), "line_no", "field_values"
    ) == [(2, ["1", "Zoë\n;"]), (3, None)]


def test_invalid_utf8_is_classified_as_encoding_error(spark, tmp_path):
    # The corrupted line is synthetic test data.
    write(tmp_path / "1" / DELIVERY_KEY / "a.csv", b"name\r\nZo\xc3\xab\r\nZo\xeb\r\n")
    classified_df = records.classify(
        files.read_dock(spark, f"{tmp_path}/*/*/*"),
        table(spark, "cat_fields", layout(1, name=None)),
    )
    assert collect_sorted(classified_df, "line_no", "reason") == [
        (1, "header"),
        (2, None),
        (3, "encoding"),
    ]


def test_landing_copies_exactly_the_matching_files(spark, tmp_path):
    expected_files = {
        "a/rows-1.csv": b"\xef\xbb\xbf\xff\r\x1a",
        "b [2]/rows-.csv": b"x" * 9_000_000,
        "a/rows-empty.csv": b"",
    }
    for name, content in {
        **expected_files,
        "a/ROWS-2.csv": b"case",
        "a/deeper/rows-3.csv": b"depth",
    }.items():
        write(tmp_path / "remote" / name, content)
    for _ in range(2):
        listing_df = files.land_files(
            spark, f"{tmp_path}/remote/*/rows-*.csv", f"{tmp_path}/dock"
        )
    landing_dir = tmp_path / "dock"
    assert {
        str(path.relative_to(landing_dir)): path.read_bytes()
        for path in landing_dir.rglob("*")
        if path.is_file()
    } == expected_files
    assert collect_sorted(listing_df) == sorted(
        (f"file:{landing_dir}/{n}", len(c), hashlib.sha256(c).hexdigest())
        for n, c in expected_files.items()
    )


def test_fixed_length_files_are_read_in_record_aligned_blocks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(files, "BLOCK_BYTES", 50)
    write(
        tmp_path / "a.dat", b"".join(b"%07d" % number for number in range(100)) + b"12"
    )
    blocks_df = files.read_blocks(spark, f"{tmp_path}/?.dat", 7)
    parsed_df = parse_fixed_length_records(
        blocks_df, "content", 7, [FixedField("number", 7, "INTEGER")]
    )
    result_df = parsed_df.selectExpr(
        "byte_offset DIV 7 + record_no - 1", "number", "is_short"
    )
    assert collect_sorted(result_df) == [
        (number, number, False) for number in range(100)
    ] + [(100, None, True)]


def test_lands_and_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    delivery_files = [
        (DELIVERY_KEY, "a.csv"),
        (DELIVERY_KEY, "_b c.csv"),
        (DELIVERY_KEY, ".d.csv"),
        (DELIVERY_KEY, "_e=1.csv"),
        ("_late", "x.csv"),
    ]
    for key, name in [*delivery_files, (DELIVERY_KEY, ".a.csv.12ab.draft")]:
        write(tmp_path / "remote" / "1" / key / name, f"{name}\r\n".encode())
    files.land_files(spark, f"{tmp_path}/remote/*/*/*", f"{tmp_path}/_dock")
    lines_df = files.read_dock(spark, f"{tmp_path}/_dock/*/*/*")
    assert collect_sorted(lines_df) == sorted(
        (1, key, name, 1, name) for key, name in delivery_files
    )
