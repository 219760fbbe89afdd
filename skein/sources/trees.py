"""Folder trees read file by file, on any file system that Arrow can open.

Spark's own readers skip files and folders whose names start with ``.`` or
``_``.  Storage reports and archives need those too, so folders are listed and
files are read inside Spark tasks instead.  Paths are relative to the top
folder, their parts joined by ``/``.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import cut_lineage

# rows and bytes handed to Spark at a time
_LINES_AT_ONCE = 10_000
_BYTES_AT_ONCE = 2 << 20


def _spread(paths: DataFrame) -> DataFrame:
    """Deal paths out to every core: a path is tiny, but the file or folder behind it is not."""
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism, "path")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, size)`` of every file at any depth below ``folder``; folders give no row.

    One job per level of the tree: each task lists some of the level's folders.
    """

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(folder)
        top = top.rstrip("/")
        for batch in batches:
            for path in batch["path"]:
                found = store.get_file_info(fs.FileSelector(f"{top}/{path}".rstrip("/")))
                yield pd.DataFrame({
                    "path": [info.path[len(top) + 1:] for info in found],
                    "size": [info.size or 0 for info in found],
                    "is_folder": [info.type == fs.FileType.Directory for info in found],
                })

    folders = spark.createDataFrame([("",)], "path string")
    levels = []
    while not folders.isEmpty():
        level = cut_lineage(_spread(folders).mapInPandas(children, "path string, size bigint, is_folder boolean"))
        levels.append(level.where(~F.col("is_folder")).select("path", "size"))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels)


def read_texts(files: DataFrame, folder: str) -> DataFrame:
    """``(path, content)``: the whole UTF-8 text of each file in ``files``.

    Line ends and a leading byte order mark are kept; each maximal part of an
    invalid byte sequence becomes U+FFFD.
    """

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(f"{top.rstrip('/')}/{path}", compression=None) as file:
                    content = file.read()
                rows.append((path, content.decode("utf-8", errors="replace")))
                held += len(content)
                if held >= _BYTES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=["path", "content"])
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=["path", "content"])

    return _spread(files.select("path")).mapInPandas(texts, "path string, content string")


def read_text_lines(files: DataFrame, folder: str) -> DataFrame:
    """``(path, line)`` for every line of each file in ``files``, read as a stream of UTF-8 text.

    Lines end in LF, CR or CRLF, which are cut off; invalid bytes become U+FFFD.
    """

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(folder)
        rows = []
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(f"{top.rstrip('/')}/{path}", compression=None) as file:
                    for line in io.TextIOWrapper(file, encoding="utf-8", errors="replace", newline=None):
                        rows.append((path, line.removesuffix("\n")))
                        if len(rows) == _LINES_AT_ONCE:
                            yield pd.DataFrame(rows, columns=["path", "line"])
                            rows = []
        yield pd.DataFrame(rows, columns=["path", "line"])

    return _spread(files.select("path")).mapInPandas(lines, "path string, line string")
