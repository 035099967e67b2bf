"""File system helpers built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_exists_checker(spark: SparkSession, directory: str) -> Callable[[str], bool]:
    """Return an existence check for paths relative to ``directory``, resolving the file system only once."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    append_suffix = hadoop_path.suffix
    return lambda relative_path: file_system.exists(append_suffix(f"/{relative_path}"))


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the Hadoop glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def write_json_file(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON value to a new file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(json.dumps(content).encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has already stored {path}")


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read a value written by ``write_json_file``, or return None if the file does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def folder_name(name: str) -> str:
    """Percent-encode ``name`` as a single path segment that is safe from path traversal and not hidden from Spark."""
    if not name:
        raise ValueError("A folder cannot be named after empty text")
    encoded = quote(name, safe="")
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded


def escaped(name: Column | str) -> Column:
    """Percent-encode a column of non-empty names as path segments, like ``folder_name``."""
    encoded = F.url_encode(name)
    for pattern, replacement in {
        r"\+": "%20",
        r"\*": "%2A",
        r"\A\.": "%2E",
        r"\A_": "%5F",
    }.items():
        encoded = F.regexp_replace(encoded, pattern, replacement)
    return encoded


def unescape_name(name: Column | str) -> Column:
    """Decode a name encoded by ``escaped``. Names with invalid percent-encoding are returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
