"""Whole-file binary sources and ZIP archives.

Archives are not splittable, so a job over them scales with the number of
archives: each task opens its archives from storage by path and unpacks them
with the standard ``zipfile`` module, streaming members line by line into
Arrow batches of bounded size.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import ship_package

ZIPPED_LINES_SCHEMA = "archive string, member string, line_no bigint, value string, member_size bigint"

_BATCH_ROWS = 10_000


def read_binary(spark: SparkSession, path: str, glob: str | None = None,
                recursive: bool = False) -> DataFrame:
    """Whole files as rows: path, modificationTime, length, content."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def open_path(path: str):
    """Open a file by URI (local, HDFS, S3, ...) for random access."""
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _member_frames(archive: str, zf: zipfile.ZipFile) -> Iterator[pd.DataFrame]:
    for info in zf.infolist():
        if info.is_dir():
            continue
        with zf.open(info) as member:
            # newline=None ends lines at LF, CR LF or CR and hands them back ending in LF
            text = io.TextIOWrapper(member, encoding="utf-8", newline=None)
            chunk: list[str] = []
            first = 1
            for line in text:
                chunk.append(line[:-1] if line.endswith("\n") else line)
                if len(chunk) == _BATCH_ROWS:
                    yield _frame(archive, info, first, chunk)
                    first += len(chunk)
                    chunk = []
            if chunk:
                yield _frame(archive, info, first, chunk)


def _frame(archive: str, info: zipfile.ZipInfo, first: int, chunk: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"archive": archive, "member": info.filename,
                         "line_no": range(first, first + len(chunk)), "value": chunk,
                         "member_size": info.file_size})


def _unzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for archive in pdf["path"]:
            with open_path(archive) as raw, zipfile.ZipFile(raw) as zf:
                yield from _member_frames(archive, zf)


def zipped_lines(files: DataFrame) -> DataFrame:
    """Lines of every member of every archive listed in ``files`` (a ``path``
    column of file URIs): archive, member, line_no (1-based within the
    member), value (without its line ending) and member_size (uncompressed
    bytes).

    Each task opens its archives from storage by path and streams members
    line by line, so memory stays bounded by one batch of lines whatever the
    archive or member size.
    """
    ship_package(files.sparkSession)
    return files.select("path").mapInPandas(_unzip_batches, ZIPPED_LINES_SCHEMA)


def read_zipped_lines(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """``zipped_lines`` over the archives found at ``path``; only the file
    listing comes from ``binaryFile`` (its content column is never read)."""
    return zipped_lines(read_binary(spark, path, glob).select("path"))


def _write_archives(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs

    lines = (line for batch in batches for line in zip(batch["member"], batch["value"]))
    for member, own in groupby(lines, key=itemgetter(0)):
        fs, path = pafs.FileSystem.from_uri(f"{folder}/{hashlib.sha256(member.encode()).hexdigest()}.zip")
        fs.create_dir(os.path.dirname(path))
        with (fs.open_output_stream(path) as raw, zipfile.ZipFile(raw, "w", zipfile.ZIP_DEFLATED) as archive,
              archive.open(member, "w", force_zip64=True) as out):
            for _, value in own:
                out.write(f"{value}\n".encode())
        yield pd.DataFrame({"member": [member]})


def write_zipped_lines(lines: DataFrame, path: str, member: str, order: str, value: str = "value") -> None:
    """Write the lines of each ``member``, by ``order``, as the only member of a ZIP archive of its own below ``path``.

    Tasks stream their archives straight to storage.  An archive is named after the digest of its member's name, so a
    repeated task replaces what the lost one wrote.
    """
    spark = lines.sparkSession
    ship_package(spark)
    folder = path if ":" in path else f"file:{path}"
    ordered = lines.select(F.col(member).alias("member"), F.col(order).alias("place"), F.col(value).alias("value"))
    ordered = ordered.repartition("member").sortWithinPartitions("member", "place").select("member", "value")
    ordered.mapInPandas(partial(_write_archives, folder), "member string").count()
