from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakeintake import cli, runtime
from tests.building import DELIVERY_KEY, collect_sorted, table
from tests.comparing import data_dir


def is_materialized(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert runtime.new_temp_path(
        make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_fake_session({}))


def test_loop_retains_only_last_two_states(spark):
    state = runtime.LoopState()
    iterations = [
        state.advance(spark.range(count), F.count("*")) for count in (1, 2, 3)
    ]
    assert [count for _, count in iterations] == [1, 2, 3]
    assert [is_materialized(df) for df, _ in iterations] == [False, True, True]


def test_cleanup_removes_only_intermediates_created_in_scope(spark, tmp_path):
    existing_df = runtime.materialize(spark.range(1))
    with runtime.removing_intermediates():
        (intermediate_df,) = runtime.run_in_parallel(
            spark, lambda: runtime.materialize(existing_df)
        )
        output_df = runtime.store(intermediate_df, str(tmp_path / "output"))
    assert [
        is_materialized(df) for df in (existing_df, intermediate_df, output_df)
    ] == [True, False, True]


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for arguments in ([], *([name] for name in cli.COMMANDS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--error-time" in capsys.readouterr().out


def test_cli_passes_parameters_to_job(spark, tmp_path):
    options = "--sort-by nid --descending --start 0 --count 2".split()
    cli.main(
        [
            "catalog_page",
            "--data-dir",
            data_dir("sf0.001"),
            *options,
            "--save",
            str(tmp_path / "page"),
        ]
    )
    (_, first_nid), (_, second_nid) = collect_sorted(
        spark.read.parquet(str(tmp_path / "page")), "list_position", "nid"
    )
    assert first_nid > second_nid


def test_cli_accepts_table_and_lake_paths_and_json_settings(spark, lake, tmp_path):
    table(spark, "month string", [("202401",)]).write.parquet(str(tmp_path / "rows"))
    partition_spec = '{"column": "month", "key_format": "YYYYMM"}'
    cli.main(
        [
            "load_table",
            "--lake",
            lake.root,
            "--rows",
            str(tmp_path / "rows"),
            "--source",
            "s",
            "--entity",
            "e",
            "--by",
            partition_spec,
        ]
    )
    assert collect_sorted(lake.finished_deliveries("delivery_id")) == [
        (f"s.e.{DELIVERY_KEY}",)
    ]
