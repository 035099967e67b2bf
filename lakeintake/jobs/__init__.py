"""Ready-to-run jobs. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

Further parameters have defaults and can be set from the command line. A job that writes takes
``out_dir``; without one it writes to a new folder under the cluster's shared folder.

``sql/<job>.sql`` states a job's result with default parameters in DuckDB's SQL, as an independent check.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from lakeintake.jobs import catalog, dock, feeds, ledger, lineage, loads, logs, metadata

SQL_FOLDER = Path(__file__).parent / "sql"


def get_all_jobs() -> dict[str, Callable]:
    """Every job of this package, by name."""
    return {
        name: job
        for module in (loads, dock, feeds, catalog, metadata, lineage, ledger, logs)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """The statement in ``<name>.sql``, with each ``-- include: part`` line replaced by that shared part."""

    def shared_part(line: re.Match) -> str:
        beside = folder / "shared"
        return load_expected_sql(
            line[1],
            beside if (beside / f"{line[1]}.sql").exists() else SQL_FOLDER / "shared",
        )

    return re.sub(
        r"^-- include: (\w+)$",
        shared_part,
        (folder / f"{name}.sql").read_text("utf-8"),
        flags=re.MULTILINE,
    )
