"""Byte-level file I/O inside Spark tasks, for operations that Spark's built-in readers and writers do not support.

This module is pickled by value with each task, so the package does not need to be installed on the executors.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

CHUNK_BYTES = 8 * 1024 * 1024
# File systems accessible from tasks, as a mapping from Hadoop URI scheme to Arrow URI scheme.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "gs": "gs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
}


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(/.*)", qualified_path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


@contextmanager
def published(qualified_path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temp file that is renamed to the target on success, so task retries are safe."""
    file_system, path = resolve_arrow_path(qualified_path)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def list_matches(
    name_regex: str, of_files: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each ``source`` directory and yield the ``source`` and ``size`` of entries matching ``name_regex``.

    Matches files if ``of_files`` is true, and directories otherwise.
    """
    for batch in batches:
        sources = []
        sizes = []
        for directory in batch["source"].to_pylist():
            file_system, path = resolve_arrow_path(directory)
            for entry in file_system.get_file_info(
                FileSelector(path, allow_not_found=True)
            ):
                if entry.is_file == of_files and re.fullmatch(
                    name_regex, entry.base_name
                ):
                    sources.append(f"{directory}/{entry.base_name}")
                    sizes.append(entry.size)
        yield pa.record_batch(
            {
                "source": pa.array(sources, pa.string()),
                "size": pa.array(sizes, pa.int64()),
            }
        )


def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each ``source`` to its ``target`` in chunks, and append the size and SHA-256 of the written bytes."""
    for batch in batches:
        sizes = []
        digests = []
        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            file_system, path = resolve_arrow_path(source)
            digest = hashlib.sha256()
            with file_system.open_input_stream(
                path, compression=None
            ) as reader, published(target) as writer:
                while chunk := reader.read_buffer(CHUNK_BYTES):
                    writer.write(chunk)
                    digest.update(chunk)
                sizes.append(writer.tell())
            digests.append(digest.hexdigest())
        batch_with_sizes = batch.append_column(
            "byte_count", pa.array(sizes, pa.int64())
        )
        yield batch_with_sizes.append_column("sha256", pa.array(digests, pa.string()))


def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read ``length`` bytes at ``byte_offset`` from each ``source`` file and append them as ``content``."""
    for batch in batches:
        for index, byte_range in enumerate(batch.to_pylist()):
            file_system, path = resolve_arrow_path(byte_range["source"])
            with file_system.open_input_file(path) as reader:
                content = reader.read_at(
                    byte_range["length"], byte_range["byte_offset"]
                )
            yield batch.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def write_packed_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each binary ``line`` to the gzip file at ``path``, and yield each ``path`` written.

    Rows with the same ``path`` must be contiguous.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["line"].to_pylist())
    )
    for path, lines in groupby(rows, itemgetter(0)):
        with published(path) as stream, gzip.GzipFile(
            "", "wb", 1, stream, mtime=0
        ) as gzip_file:
            gzip_file.writelines(line + b"\n" for _, line in lines)
        yield pa.record_batch({"path": [path]})


def empty_packed_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overwrite each ``<stem><number>.gz`` numbered ``first`` or higher with an empty gzip file, yielding its ``path``."""
    for stem, first_index in (
        row
        for batch in batches
        for row in zip(batch["stem"].to_pylist(), batch["first"].to_pylist())
    ):
        directory, _, prefix = stem.rpartition("/")
        file_system, path = resolve_arrow_path(directory)
        for entry in file_system.get_file_info(
            FileSelector(path, allow_not_found=True)
        ):
            name_match = re.fullmatch(
                rf"{re.escape(prefix)}([0-9]+)\.gz", entry.base_name
            )
            if name_match and int(name_match[1]) >= first_index:
                with published(f"{directory}/{entry.base_name}") as stream:
                    stream.write(gzip.compress(b"", mtime=0))
                yield pa.record_batch({"path": [entry.path]})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
