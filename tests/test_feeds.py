"""Tests for ingesting raw feed files in various formats. The malformed bytes, quotes and settings are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from lakeintake.jobs import feeds as jobs
from lakeintake.operators import feed_settings, ledger, raw_lines
from lakeintake.operators.feeds import FeedPipeline
from lakeintake.plans import dock_loads, feed_loads
from lakeintake.schemas import LINE_KEY_COLUMNS
from lakeintake.sources import files
from lakeintake.sources.formats import QUOTED_TEXT
from lakeintake.sources.lake import Lake
from tests import feed_model as model
from tests.building import (
    DELIVERY_KEY,
    make_catalog,
    list_data_files,
    populate_catalog,
    layout,
    collect_sorted,
    make_property_rows,
    table,
)
from tests.comparing import data_dir, run_sql

LATER_DELIVERY_KEY = "20240102000000"


def fetch_sql_rows(query):
    return [
        tuple(row.values()) for row in run_sql(query, data_dir("sf0.01")).to_pylist()
    ]


@pytest.fixture(scope="module")
def given():
    properties = fetch_sql_rows("FROM cat_properties") + fetch_sql_rows(
        "FROM feed_properties"
    )
    sources = fetch_sql_rows("SELECT nid, source_nid FROM cat_entities")
    return list(
        model.deliveries(fetch_sql_rows("FROM feed_blocks"), properties, sources)
    )


@pytest.fixture(scope="module")
def layouts():
    return dict(
        fetch_sql_rows(
            "SELECT entity_nid, list(data_type ORDER BY field_position, nid) FROM cat_fields GROUP BY 1"
        )
    )


def split_into_blocks(entity, file_name, content, delivery_key=DELIVERY_KEY):
    rng = random.Random(len(content))
    offsets = [
        0,
        *sorted(rng.choices(range(len(content) + 1), k=len(content) // 20)),
        len(content),
    ]
    return [
        (entity, delivery_key, file_name, 700 * n - 2000, content[start:end])
        for n, (start, end) in enumerate(zip(offsets, offsets[1:]))
    ]


def make_feeds(spark, blocks, properties, split_bytes):
    blocks_df = table(spark, "feed_blocks", blocks)
    return FeedPipeline(
        blocks_df,
        feed_settings.resolve_settings(
            make_catalog(spark, cat_properties=properties), blocks_df
        ),
        split_bytes,
    )


def test_sample_file_selection_and_parsing_match_reference_model(spark, given):
    expected_files = [
        (*key, name, *row)
        for key, feed_format, delivery_files in given
        if feed_format
        for name, row in feed_format.pick(delivery_files).items()
    ]
    assert collect_sorted(jobs.pick_files_by_rule(spark, data_dir("sf0.01"))) == sorted(
        expected_files
    )
    assert collect_sorted(
        jobs.scan_multiline_records(spark, data_dir("sf0.01"), 512)
    ) == sorted(model.expected_scan_rows(given))


def test_fuzzed_input_matches_reference_model_across_charsets_with_small_splits(
    spark, monkeypatch
):
    monkeypatch.setattr("lakeintake.operators.ordering.BLOCK_BITS", 2)
    monkeypatch.setattr(raw_lines, "LONGEST_FRAMING_LINE", 0)
    rng, blocks, properties = random.Random(1), [], []
    for entity in range(300):
        config = {
            "record.characterset": rng.choice(list(model.CODECS)),
            "record.field.delimiter": rng.choice([",", r"\001", "^", "¦"]),
            "record.open.quote": rng.choice(['"', '"', "["]),
            "record.close.quote": rng.choice([None, None, "]"]),
            "record.record.terminator": rng.choice([None, r"\n", r"\r"]),
            "record.last.field.has.delimiter": rng.choice([None, None, None, "true"]),
            "record.max.byte.count": rng.choice(["9", "30", None]),
            "record.min.byte.count": rng.choice([None, None, "4"]),
        }
        for prefix in (
            "header.line",
            "trailer.line",
            "header.record",
            "trailer.record",
        ):
            config[f"{prefix}.count"] = rng.choice("0002")
        config |= {
            "header.byte.count": str(entity % 4),
            "trailer.byte.count": str(entity % 3),
        }
        feed_format = model.FeedFormat(
            {name: value for name, value in config.items() if value}
        )
        has_bom = rng.random() < 0.3
        codec = (
            rng.choice(["utf-8", "utf-16-le", "utf-16-be"])
            if has_bom
            else feed_format.codec
        )
        syntax_tokens = [
            feed_format.terminator,
            feed_format.delimiter,
            feed_format.open,
            feed_format.close,
            feed_format.close + feed_format.terminator,
        ]
        data_tokens = [
            "a",
            "é",
            " ",
            "\r",
            "\n",
            "\x1a",
            "😀\ufffe\u0a0d\u0d00\u0100\u0a00",
            " " * 70,
            "x" * 70,
        ]
        encoded_tokens = [
            token.encode(codec, "replace") for token in syntax_tokens + data_tokens
        ] + [b"\xd8\xd8"]
        sampled_tokens = rng.choices(
            encoded_tokens,
            [30, 14, 8, 4, 14, 14, 4, 3, 1, 1, 1, 2, 1, 1, 1],
            k=rng.randrange(90),
        )
        suffix = rng.choice([b"", b"", b"\n", "\x1a".encode(codec)])
        content = ("\ufeff" * has_bom).encode(codec) + b"".join(sampled_tokens) + suffix
        blocks += split_into_blocks(
            entity, "f", b"\n" * (entity % 4) + content + b'"' * (entity % 3)
        )
        properties += make_property_rows(entity, config)
    body_df = make_feeds(spark, blocks, properties, 6).rows.where("part = 'body'")
    expected = sorted(model.expected_scan_rows(model.deliveries(blocks, properties)))
    assert (
        collect_sorted(
            body_df.selectExpr(
                *LINE_KEY_COLUMNS, "line_count", "flaw IS NULL", "field_values"
            )
        )
        == expected
    )
    assert sum(row[4] > 1 for row in expected) > 100


def test_file_selection_handles_glob_manifest_and_setting_edge_cases(spark):
    count_prefix, time_prefix = model.EXTRACTION_RULES
    rules = {
        f"{count_prefix}.method": "MANIFEST_REGEX",
        f"{count_prefix}.argument": r"(?:n|\()=([^;]*)",
    }
    rules |= {
        f"{time_prefix}.method": "FILENAME_REGEX",
        f"{time_prefix}.argument": "_(.*)",
        "dataset.date.time.pattern": "yyyyMMdd",
    }
    globs = ["*", "a?[1]*", "*a*_*9", r"\E.+", "", "😀?"]
    configs = [
        rules | {"src.file.glob": glob, "dataset.manifest.file.glob": m}
        for glob in globs
        for m in (None, "*.m")
    ]
    configs += [
        {f"{count_prefix}.argument": r"[(]\((?:x)"},
        {"record.open.quote": ","},
        {"record.field.delimiter": r"\040"},
    ]
    configs += [
        {"header.line.count": ""},
        {"record.validation.regex": "a)(b"},
        {f"{time_prefix}.method": "ASK"},
    ]
    contents = dict.fromkeys(
        ["ab[1]_20240229", "ab[1]_20230229", "AB[1]", r"\E.+", "😀😀", "a\n[1]"], b""
    )
    contents["1.m"] = (
        "ab[1]_20240229;n=1\rgone_20240101 n=0012\n#AB[1]\n😀😀|n=1234567890123".encode()
    )
    contents["2.m"] = b"\xef\xbb\xbfAB[1]\r\n1.m;n=5\n x\n"
    contents[
        "2.m"
    ] += b"ab[1]_20240229;n=2\nab[1]_20240229;n=3\nab[1]_20240229;n=4;\xff"
    blocks = [
        row
        for nid in range(len(configs))
        for file in contents.items()
        for row in split_into_blocks(nid, *file)
    ]
    properties = [
        row
        for nid, config in enumerate(configs)
        for row in make_property_rows(nid, config)
    ]
    valid_deliveries = [
        (key, feed_format.pick(delivery_files))
        for key, feed_format, delivery_files in model.deliveries(blocks, properties)
        if feed_format
    ]
    expected = sorted(
        (*key, name, *row)
        for key, file_states in valid_deliveries
        for name, row in file_states.items()
    )
    assert (
        collect_sorted(make_feeds(spark, blocks, properties, 8).files) == expected
        and len(valid_deliveries) == 12
    )


def test_quoted_text_file_round_trips_across_splits(spark, tmp_path):
    notes = ['a\n"b",\n\n', "\n", '"\n"', " é\r\n\\", None, "x\n" * 3000]
    source_df = table(spark, "id int, note string", enumerate(notes * 20))
    QUOTED_TEXT.writer(source_df.coalesce(1)).save(f"{tmp_path}/text")
    result_df = feed_loads.read_quoted_text(
        spark, f"{tmp_path}/text/part-*", "id int, note string", stretch_bytes=1000
    )
    assert collect_sorted(result_df) == collect_sorted(source_df)


def test_onboards_sample_entities_without_a_schema(spark, given, layouts, tmp_path):
    headers = {}
    loaded_records = defaultdict(list)
    rejected_counts = Counter()
    for (entity, *_), feed_format, content in model.select_feed_files(given):
        if (
            entity in layouts
            or feed_format.given.get("header.defines.field.names") != "true"
        ):
            continue
        header_lines = feed_format.lines(content)[: feed_format.ends["line"][0]][:1]
        header = (
            feed_format.fields(header_lines)
            if header_lines and header_lines != [None]
            else None
        )
        header = (
            [name.strip(" ") for name in header] if isinstance(header, list) else None
        )
        if header and headers.setdefault(entity, header) == header:
            records = [fields for _, _, fields, _ in feed_format.records(content)]
            loaded_records[entity] += [
                [v.strip(" ") for v in fields]
                for fields in records
                if len(fields or ()) == len(header)
            ]
            rejected_counts[entity] += sum(
                len(fields or ()) != len(header) for fields in records
            )
        else:
            rejected_counts[entity] += len(feed_format.lines(content)) - sum(
                record[1] - 1 for record in feed_format.records(content)
            )
    expected = []
    for entity, header in headers.items():
        for index, name in enumerate(header):
            values = [record[index] for record in loaded_records[entity]]
            matching_types = [
                t
                for t in ("INTEGER", "DECIMAL", "DATE", "BOOLEAN")
                if all(model.matches_type(v, t) for v in values)
            ]
            name = f"field_{index + 1}" if name in ("", *header[:index]) else name
            data_type = (
                matching_types[0] if matching_types and any(values) else "STRING"
            )
            expected.append(
                (entity, index + 1, name, data_type, len(values), values.count(""))
            )
    assert (
        collect_sorted(
            jobs.onboard_from_headers(spark, data_dir("sf0.01"), str(tmp_path))
        )
        == sorted(expected)
        != []
    )
    quarantine_df = dock_loads.read_side_output(
        Lake.open(spark, str(tmp_path)), "quarantine"
    )
    assert dict(collect_sorted(quarantine_df.groupBy("entity_nid").count())) == {
        e: rejected_counts[e] for e in headers if rejected_counts[e]
    }


def test_loads_sample_feeds_according_to_their_settings(spark, given, layouts):
    formats = dict(
        fetch_sql_rows(
            "SELECT nid, coalesce(stored_format, 'PARQUET') FROM cat_entities"
        )
    )
    load_results = {
        row[:2]: row
        for row in jobs.load_feed_deliveries(spark, data_dir("sf0.01")).collect()
    }
    assert (
        len(load_results) == len(given)
        and sum(row.good_count for row in load_results.values()) > 1000
    )
    for key, feed_format, delivery_files in given:
        row, types, file_states = (
            load_results[key],
            layouts.get(key[0]),
            feed_format.pick(delivery_files) if feed_format else {},
        )
        contents = [
            delivery_files[name]
            for name, (state, *_) in file_states.items()
            if state == "picked"
        ]
        contents_to_validate = (
            contents
            if feed_format and feed_format.given.get("enable.validation") != "false"
            else []
        )
        if (
            not feed_format
            or not types
            or any(state == "missing" for state, *_ in file_states.values())
        ):
            assert (row.load_status, row.stored_count) == ("FAILED", 0)
        elif invalid_parts := [
            part
            for part in ("header", "trailer")
            for content in contents_to_validate
            if feed_format.misses(part, content)
        ]:
            assert (
                row.load_status
                == {"header": "FAILED_SCHEMA_CHANGE", "trailer": "FAILED"}[
                    invalid_parts[0]
                ]
            )
        else:
            records = [
                record[2:]
                for content in contents
                for record in feed_format.records(content)
            ]
            accepted = [
                fields
                for fields, text in records
                if fields
                and (not contents_to_validate or feed_format.regex.fullmatch(text))
            ]
            well_formed = [fields for fields in accepted if len(fields) == len(types)]
            type_mismatches = [
                f
                for f in well_formed
                if contents_to_validate
                and not all(
                    model.matches_type(v.strip(" "), t) for v, t in zip(f, types)
                )
            ]
            assert (row.load_status, row.bad_count) == (
                "FINISHED",
                len(records) - len(well_formed),
            )
            assert (
                row.stored_count == row.good_count == len(well_formed) - row.ugly_count
            )
            assert bool(contents_to_validate) or not row.ugly_count
            assert (
                "default.field.nullif.pattern" in feed_format.given
                or row.ugly_count >= len(type_mismatches)
            )
            assert row.stored_format == (formats[key[0]] if row.good_count else None)


def test_charsets_load_identically_and_redelivery_overwrites_rows(
    spark, lake, tmp_path
):
    def write_delivery(entity, text, codec):
        (delivery_dir := tmp_path / "dock" / str(entity) / DELIVERY_KEY).mkdir(
            parents=True, exist_ok=True
        )
        (delivery_dir / "a.txt").write_bytes(text.encode(codec))

    def run_load(*storage_formats):
        populate_catalog(
            lake,
            cat_entities=[
                {"nid": n, "sname": f"e{n}", "stored_format": f}
                for n, f in enumerate(storage_formats)
            ],
        )
        feed_loads.load_feeds(
            lake, files.read_dock_blocks(spark, f"{tmp_path}/dock/*/*/*")
        )

    properties = make_property_rows(
        2, {"record.characterset": "ISO_8859_1"}
    ) + make_property_rows(3, {"record.characterset": "EBCDIC"})
    fields = [
        field
        for nid in range(4)
        for field in layout(nid, amount="DECIMAL", note="STRING")
    ]
    populate_catalog(lake, cat_fields=fields, cat_properties=properties)
    for entity, codec in enumerate(["utf-8", "utf-16", "latin-1", "cp500"]):
        write_delivery(
            entity,
            'amount,note\r\n1.5,"é\t""x""\r\ny"\r\n2,"open\r\nx,unfit\r\n,\r\n',
            codec,
        )
    run_load("PARQUET", "TEXT_TAB_DELIMITED", "TEXT_CTRL_A", None)
    expected = [
        (DELIVERY_KEY, None, None),
        (DELIVERY_KEY, Decimal("1.5"), 'é\t"x"\r\ny'),
    ]
    assert [collect_sorted(feed_loads.feed_rows(lake, nid)) for nid in range(4)] == [
        expected
    ] * 3 + [[]]
    assert collect_sorted(
        spark.table("feed_records").selectExpr("cells[0].DECIMAL")
    ) == [(None,), (Decimal("1.5"),)]

    write_delivery(2, "amount,note\r\n", "latin-1")
    run_load("TEXT_TAB_DELIMITED", "TEXT_TAB_DELIMITED", "TEXT_CTRL_A", None)
    stored_counts_df = (
        feed_loads.get_feed_store(lake)
        .values(1)
        .groupBy("entity_nid", "stored_format")
        .count()
    )
    assert collect_sorted(stored_counts_df) == [
        (0, "TEXT_TAB_DELIMITED", 2),
        (1, "TEXT_TAB_DELIMITED", 2),
    ]
    assert (
        collect_sorted(dock_loads.read_side_output(lake, "quarantine"), "reason")
        == [("quoting",)] * 2 + [("type",)] * 2
    )
    failed_df = ledger.get_current_orders(lake.ledger()).where("load_status = 'FAILED'")
    assert collect_sorted(failed_df, "entity_nid", "info_message") == [
        (3, "The setting record.characterset cannot be EBCDIC")
    ]


def test_onboarding_retry_registers_unknown_entity_after_commit_failure(
    spark, lake, monkeypatch
):
    populate_catalog(
        lake,
        cat_properties=make_property_rows(7, {"header.defines.field.names": "true"}),
    )
    blocks = split_into_blocks(7, "a", b'"open\r\n1') + split_into_blocks(
        7, "b", b"n, n ,,d\r\n1,true,,2024-02-29\r\nshort"
    )
    blocks = table(
        spark,
        "feed_blocks",
        blocks
        + split_into_blocks(7, "a", b'n,"n",,d\r\n 2.5 ,1,,', LATER_DELIVERY_KEY),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lake, "commit", lambda *_: 1 / 0)
        feed_loads.onboard_from_headers(lake, blocks)
    feed_loads.onboard_from_headers(lake, blocks)
    feed_df = feed_loads.feed_rows(lake, 7)
    assert feed_df.dtypes[1:] == [
        ("n", "decimal(20,2)"),
        ("field_2", "string"),
        ("field_3", "string"),
        ("d", "date"),
    ]
    assert collect_sorted(feed_df) == [
        (DELIVERY_KEY, 1, "true", None, date(2024, 2, 29)),
        (LATER_DELIVERY_KEY, Decimal("2.5"), "1", None, None),
    ]
    deliveries_df = lake.finished_deliveries("delivery_id", "good_count", "bad_count")
    assert collect_sorted(deliveries_df) == [
        (f"feeds.entity_7.{DELIVERY_KEY}", 1, 3),
        (f"feeds.entity_7.{LATER_DELIVERY_KEY}", 1, 0),
    ]
    assert len(list_data_files(lake, "feeds")) == 2
