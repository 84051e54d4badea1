"""Typed access to the Parquet tables the jobs read.

Every input table is one Parquet file (or folder) named ``<table>.parquet``
below a folder the caller passes in.  Readers return plain DataFrames, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view."""
    return spark.table(name)


# Declared schemas of the raw inputs, used where a reader must not infer.
HOURLY_TEMPS_SCHEMA = (
    "station string, month int, day int, hour int, temp_f10 int, flag string, "
    "latitude double, longitude double, elevation double, state string, name string"
)
CURATED_WEATHER_SCHEMA = (
    "station string, month int, day int, hour int, temp_c double, flag string, "
    "latitude double, longitude double, elevation double, state string, name string"
)
SONGS_SCHEMA = "id bigint, title string, year int, artist string, genre string, text string"
PEOPLE_SCHEMA = "name string, height int, weight double, sex string, birth_date date"
LINES_SCHEMA = "value string"


def inline_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small literal relation, for lookups written in code."""
    return spark.createDataFrame(list(rows), schema)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=()) -> None:
    """Snappy Parquet, optionally partitioned by columns; an existing ``path`` is
    an error unless ``mode`` says otherwise."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def preview(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """A few rows: any ``n`` rows, or the first ``n`` by ``order_by``."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
