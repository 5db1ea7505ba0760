"""Listing and reading trees of many small files inside Spark tasks.

Spark's own file sources leave out empty files and names that start with ``_`` or ``.``; a tracking
store uses both. Here each task lists folders or reads files through PyArrow's filesystems (local,
HDFS, S3, GCS, Azure), so the tree never passes through one process.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from itertools import batched

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from loadlens.session import qualified_path, ship_package

#: Folder levels that are dealt out to tasks anew; below them one task lists a whole subtree.
SPREAD_LEVELS = 3
_ENTRIES = "name string, folder boolean, size_bytes long, modified timestamp"


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The filesystem that a full path names, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _expand(root: str, recursive: bool) -> Callable:
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(root)
        for batch in batches:
            is_folder = batch["folder"].astype(bool)
            yield batch[~is_folder]
            for folder in batch.loc[is_folder, "name"]:
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=recursive))
                for part in batched(found, 10_000):
                    yield pd.DataFrame({
                        "name": [entry.path[len(base):].lstrip("/") for entry in part],
                        "folder": [entry.type == fs.FileType.Directory for entry in part],
                        "size_bytes": pd.array([entry.size for entry in part], "Int64"),
                        "modified": pd.to_datetime([entry.mtime for entry in part], utc=True)})
    return expand


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, on any level: name (path below the root), size_bytes, modified."""
    ship_package(spark)
    root = qualified_path(spark, root)
    tasks = 4 * spark.sparkContext.defaultParallelism  # each starts a Python worker, which takes longer than a small listing
    entries = spark.createDataFrame([("", True, None, None)], _ENTRIES)
    for _ in range(SPREAD_LEVELS):
        entries = entries.mapInPandas(_expand(root, recursive=False), _ENTRIES).repartition(tasks, "name")
    return entries.mapInPandas(_expand(root, recursive=True), _ENTRIES).filter("not folder").drop("folder")


def read_contents(files: DataFrame, root: str) -> DataFrame:
    """(name, content) of the listed files, which must be small enough to hold one by one."""
    root = qualified_path(files.sparkSession, root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(root)

        def contents(names: pd.Series) -> Iterator[tuple[str, bytes]]:
            for name in names:
                with filesystem.open_input_stream(f"{base}/{name}") as stream:
                    yield name, stream.read()

        for batch in batches:
            for rows in batched(contents(batch["name"]), 100):
                yield pd.DataFrame(rows, columns=["name", "content"])

    return files.select("name").mapInPandas(read, "name string, content binary")


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """(name, line) for every line of the listed files, which are read as UTF-8 piece by piece."""
    root = qualified_path(files.sparkSession, root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(root)

        def lines(names: pd.Series) -> Iterator[tuple[str, str]]:
            for name in names:
                with filesystem.open_input_stream(f"{base}/{name}") as stream:
                    for line in io.TextIOWrapper(stream, "utf-8", errors="replace", newline="\n"):
                        yield name, line.rstrip("\r\n")

        for batch in batches:
            for rows in batched(lines(batch["name"]), 10_000):
                yield pd.DataFrame(rows, columns=["name", "line"])

    return files.select("name").mapInPandas(read, "name string, line string")
