"""Image metadata extracted in bulk from whole-file binary rows.

Input rows are files read whole (``path``, ``content``; the ``binaryFile``
source or a table of the same shape).  Decoding runs per file in Arrow
batches with ``mapInPandas``; Spark spreads the files over tasks.  Batch size
in bytes is bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``.  A
file that cannot be read gets defaults and an error text instead of failing
the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import exif
from kestrel.functions.arrays import lookup_or_default, rational_value
from kestrel.session import scratch_path, ship_package
from kestrel.sources.tables import read_table_file

METADATA_SCHEMA = ("path string, datetime string, exposure_s double, width int, height int, "
                   "orientation int, has_error boolean, error string")
TAGS_SCHEMA = "path string, tags map<string,string>, error string"


def _int_or(value: object, default: int) -> int:
    return value if isinstance(value, int) else default


def metadata_record(path: str, content: bytes) -> dict:
    """The five fields of one file, with defaults."""
    tags, error = exif.read_exif(content)
    exposure = tags.get(exif.EXPOSURE_TIME)
    exposure_s = 0.0
    if isinstance(exposure, tuple) and len(exposure) == 2 and exposure[1]:
        exposure_s = exposure[0] / exposure[1]
    datetime = tags.get(exif.DATETIME)
    return {
        "path": path,
        "datetime": datetime if isinstance(datetime, str) else "",
        "exposure_s": float(exposure_s),
        "width": _int_or(tags.get(exif.EXIF_WIDTH), 0),
        "height": _int_or(tags.get(exif.EXIF_HEIGHT), 0),
        "orientation": _int_or(tags.get(exif.ORIENTATION), 1),
        "has_error": error is not None,
        "error": error,
    }


def _metadata_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [metadata_record(p, c) for p, c in zip(pdf["path"], pdf["content"])]
        yield pd.DataFrame(rows, columns=["path", "datetime", "exposure_s", "width", "height",
                                          "orientation", "has_error", "error"])


def image_metadata(files: DataFrame) -> DataFrame:
    """path, datetime, exposure_s, width, height, orientation, has_error, error."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_metadata_batches, METADATA_SCHEMA)


def _tag_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        paths, maps, errors = [], [], []
        for p, c in zip(pdf["path"], pdf["content"]):
            tags, error = exif.read_all_tags(c)
            paths.append(p)
            maps.append(tags)
            errors.append(error)
        yield pd.DataFrame({"path": paths, "tags": maps, "error": errors})


def image_exif_tags(files: DataFrame) -> DataFrame:
    """(path, tags, error): every decoded tag (main, EXIF and GPS directories)
    as name -> value text; tags without a standard name keep their number."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_tag_batches, TAGS_SCHEMA)


def image_exif_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    return image_exif_tags(read_table_file(spark, folder, "image_files"))


def save_image_metadata(files: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the metadata rows as a JSON-lines text folder."""
    image_metadata(files).write.mode(mode).json(path)


def image_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "image-metadata")
    save_image_metadata(read_table_file(spark, folder, "image_files"), out)
    return spark.read.schema(METADATA_SCHEMA).json(out)


def read_image_folder(spark: SparkSession, path: str, glob: str = "*.[jJ][pP][gG]") -> DataFrame:
    """Image files found below ``path``, read whole."""
    from kestrel.sources.archives import read_binary

    return read_binary(spark, path, glob, recursive=True).select("path", "content")


def flattened_tags(tags: DataFrame) -> DataFrame:
    """One row per (path, tag, value)."""
    return tags.select("path", F.explode("tags").alias("tag", "value"))


CAMERA_SCHEMA = "has_error boolean, tags map<string,string>, exposure struct<numerator:long,denominator:long>"


def _camera_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for content in pdf["content"]:
            tags, error = exif.read_exif(content)
            texts = {exif.tag_name(tag): tags[tag] for tag in (exif.MAKE, exif.DATETIME) if isinstance(tags.get(tag), str)}
            exposure = tags.get(exif.EXPOSURE_TIME)
            rows.append((error is not None, texts, exposure if isinstance(exposure, tuple) and len(exposure) == 2 else None))
        yield pd.DataFrame(rows, columns=["has_error", "tags", "exposure"])


def camera_report(files: DataFrame) -> DataFrame:
    """Per camera make: images, broken files, first and last time taken, and mean exposure in seconds.

    Images without a make, and files that cannot be read, count under ``unknown``.
    """
    ship_package(files.sparkSession)
    read = files.select("content").mapInPandas(_camera_batches, CAMERA_SCHEMA)
    taken = F.nullif(lookup_or_default("tags", exif.tag_name(exif.DATETIME), ""), F.lit(""))
    return read.groupBy(lookup_or_default("tags", exif.tag_name(exif.MAKE), "unknown").alias("make")).agg(
        F.count(F.lit(1)).alias("images"), F.count_if("has_error").alias("broken"),
        F.min(taken).alias("first_taken"), F.max(taken).alias("last_taken"),
        F.avg(rational_value("exposure.numerator", "exposure.denominator")).alias("mean_exposure_s"))


def camera_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return camera_report(read_table_file(spark, folder, "image_files"))
