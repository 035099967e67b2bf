"""Command-line interface: ``python -m lakeintake COMMAND --option value ...``.

A command's options map to its function's parameters. Pass a table as a Parquet path,
a lake as its directory, a database as a JDBC URL, a broker as ``kafka://HOSTS``
or a directory, and any group of settings as a JSON object. The source for stored queries is a
database or a directory of tables.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from lakeintake.jobs import get_all_jobs
from lakeintake.plans import (
    catalog_updates,
    configured_imports,
    dock_loads,
    evolution,
    exports,
    feed_loads,
    imports,
    merges,
    packed_loads,
    range_imports,
    reports,
    summaries,
    table_loads,
    table_versions,
    traced_views,
)
from lakeintake.runtime import build_session, removing_intermediates
from lakeintake.sources import files
from lakeintake.sources.database import Database
from lakeintake.sources.lake import Lake
from lakeintake.sources.table_folder import TableFolder
from lakeintake.streaming import captures, upserts
from lakeintake.streaming.brokers import Broker, FolderBroker, KafkaBroker

# Read credentials from the environment to keep them out of process listings and shell history.
USER_ENV_VAR = "LAKEINTAKE_DB_USER"
PASSWORD_ENV_VAR = "LAKEINTAKE_DB_PASSWORD"
KAFKA_PREFIX = "kafka://"

COMMANDS: dict[str, Callable] = {
    "import_table": imports.import_table,
    "import_buckets": imports.import_buckets,
    "import_query": imports.import_query,
    "import_increment": imports.import_increment,
    "import_range": range_imports.import_range,
    "imported_ranges": range_imports.imported_ranges,
    "import_as_configured": configured_imports.import_as_configured,
    "extract_text": imports.extract_text,
    "onboard_schema": imports.onboard_schema,
    "land_files": files.land_files,
    "read_dock": files.read_dock,
    "read_dock_blocks": files.read_dock_blocks,
    "read_quoted_text": feed_loads.read_quoted_text,
    "number_lines": files.read_numbered_lines,
    "load_table": table_loads.load_by_partition,
    "load_by_name": table_loads.load_by_name,
    "load_command_output": table_loads.load_command_output,
    "read_table_history": table_versions.history_rows,
    "load_packed": packed_loads.load_packed,
    "read_packed": packed_loads.read_packed,
    "repack": packed_loads.repack,
    "load_feeds": feed_loads.load_feeds,
    "onboard_feeds": feed_loads.onboard_from_headers,
    "read_feed": feed_loads.feed_rows,
    "register_folders": traced_views.register_folders,
    "save_view": traced_views.save_view,
    "read_view": traced_views.view_rows,
    "range_quantiles": summaries.range_quantiles,
    "read_all_versions": evolution.read_all_versions,
    "redeliver": dock_loads.redeliver,
    "merge_changes": merges.merge_changes,
    "export_good_records": exports.export_good_records,
    "reject_reasons": reports.list_reject_reasons,
    "grant_permissions": catalog_updates.grant_permissions,
    "capture_backlog": captures.capture_backlog,
    "capture_interval": captures.capture_interval,
    "capture_json": captures.capture_json,
    "follow_accounts": upserts.follow_accounts,
    **get_all_jobs(),
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run a command and display or save its result."""
    args = vars(build_parser(commands).parse_args(argv))
    command = commands[args.pop("command")]
    output_path = args.pop("save", None)
    spark = build_session()
    param_types = _get_parameter_types(command)
    kwargs = {
        name: spark
        for name, param_type in param_types.items()
        if param_type is SparkSession
    }
    kwargs.update(
        {
            name: _convert_argument(spark, param_types[name], value)
            for name, value in args.items()
        }
    )
    with removing_intermediates():
        result = command(**kwargs)
        if isinstance(result, DataFrame) and output_path:
            result.write.parquet(output_path)
        elif isinstance(result, DataFrame):
            result.show()
        elif result is not None:
            print(result)


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``commands``."""
    parser = argparse.ArgumentParser(prog="lakeintake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        params = inspect.signature(command).parameters
        for param_name, param_type in _get_parameter_types(command).items():
            if param_type is not SparkSession:
                _add_option(subparser, params[param_name], param_type)
    return parser


def _get_parameter_types(command: Callable) -> dict[str, Any]:
    """Return each parameter's annotated type, using the first member of a union."""
    hints = {
        name: hint for name, hint in get_type_hints(command).items() if name != "return"
    }
    return {
        name: get_args(hint)[0] if isinstance(hint, UnionType) else hint
        for name, hint in hints.items()
    }


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, param_type: Any
) -> None:
    required = param.default is param.empty
    kwargs = {
        "required": required,
        "help": None if required else f"default: {param.default!r}",
    }
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif get_origin(param_type) in (tuple, Sequence, Collection):
        kwargs["nargs"] = "*"
    parser.add_argument("--" + param.name.replace("_", "-"), **kwargs)


def _convert_argument(spark: SparkSession, param_type: Any, value: Any) -> Any:
    if isinstance(value, list):
        return tuple(
            _convert_argument(spark, get_args(param_type)[0], item) for item in value
        )
    if param_type is DataFrame:
        return spark.read.parquet(value)
    if param_type is Lake:
        return Lake.open(spark, value)
    if param_type is Database and not value.startswith("jdbc:"):
        return TableFolder(value)
    if param_type is Database:
        return Database(
            value, os.environ.get(USER_ENV_VAR), os.environ.get(PASSWORD_ENV_VAR)
        )
    if param_type is Broker:
        return (
            KafkaBroker(value.removeprefix(KAFKA_PREFIX))
            if value.startswith(KAFKA_PREFIX)
            else FolderBroker(value)
        )
    if param_type is datetime:
        return datetime.fromisoformat(value)
    if get_origin(param_type) is Mapping:
        return json.loads(value)
    return (
        param_type(**json.loads(value))
        if is_dataclass(param_type)
        else param_type(value)
    )
