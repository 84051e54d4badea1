"""Catalog steps: databases, external and managed tables, inserts, partitions.

These work with Spark's session catalog through SQL statements, so they run
the same with the in-memory catalog and with a shared metastore.  Data files
of managed tables live below the database location; external tables point at
files that outlive the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import fresh_name, scratch_path


def use_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create ``name`` if absent (at ``location`` when given) and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    spark.catalog.setCurrentDatabase(name)


def list_catalog(spark: SparkSession, database: str, table: str | None = None) -> DataFrame:
    """Databases, the tables of ``database`` and, if given, the columns of
    ``table``, as rows (kind, name, detail)."""
    parts = [
        spark.sql("SHOW DATABASES").select(F.lit("database").alias("kind"), F.col("namespace").alias("name"),
                                           F.lit(None).cast("string").alias("detail")),
        spark.sql(f"SHOW TABLES IN {database}").select(F.lit("table").alias("kind"), F.col("tableName").alias("name"),
                                                       F.col("namespace").alias("detail")),
    ]
    if table:
        parts.append(spark.sql(f"DESCRIBE TABLE {database}.{table}").select(
            F.lit("column").alias("kind"), F.col("col_name").alias("name"), F.col("data_type").alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_external_table(spark: SparkSession, name: str, path: str, schema: str | None = None,
                          fmt: str = "csv", options: dict[str, str] | None = None) -> DataFrame:
    """Query files in place.  CSV files keep their header out of the rows with
    the ``header`` option.  Dropping the table leaves the files."""
    opts = {"header": "true"} if fmt == "csv" else {}
    opts.update(options or {})
    cols = f"({schema}) " if schema else ""
    opt_sql = f" OPTIONS ({', '.join(f'{k} {chr(39)}{v}{chr(39)}' for k, v in opts.items())})" if opts else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols}USING {fmt}{opt_sql} LOCATION '{path}'")
    return spark.table(name)


def create_managed_table(spark: SparkSession, name: str, schema: str,
                         partition_by: Sequence[str] = ()) -> None:
    """An empty Parquet table, optionally partitioned (partition columns move
    to the end of the schema, so inserts go by name)."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{parts}")


def insert_values(spark: SparkSession, table: str, rows: Sequence[Sequence[object]]) -> None:
    """Append literal rows (``INSERT INTO ... VALUES``)."""
    view = fresh_name("literal_rows")
    spark.createDataFrame([tuple(r) for r in rows], spark.table(table).schema).createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} SELECT * FROM {view}")


def insert_select(df: DataFrame, table: str) -> None:
    """Append a query result, matching columns by name."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(table)


def insert_partitioned(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Route rows to partitions by value; with ``overwrite`` only the
    partitions present in ``df`` are replaced.

    That rule is stored with the table, so other jobs of the session keep theirs."""
    spark = df.sparkSession
    if overwrite:
        spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')")
        spark.catalog.refreshTable(table)
    df.select(*spark.table(table).columns).write.insertInto(table, overwrite=overwrite)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The partition layout of ``table`` (``SHOW PARTITIONS``)."""
    return spark.sql(f"SHOW PARTITIONS {table}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table; an external table's files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered under the given view names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names and types of a DataFrame as rows (column, type)."""
    return df.sparkSession.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields],
                                           "column string, type string")


def run_report(spark: SparkSession, text: str, tables: dict[str, DataFrame], **parameters) -> DataFrame:
    """Answer a report written as SQL text over tables given by name.

    The text names a table as ``{name}`` and a parameter as ``:name``.  The tables are cached
    while the report runs, its rows are stored, and then nothing stays cached.
    """
    cached = {name: table.cache() for name, table in tables.items()}
    path = scratch_path(spark, "report")
    try:
        result = spark.sql(text, args=parameters, **cached)
        result.write.parquet(path)
    finally:
        for table in cached.values():
            table.unpersist()
    return spark.read.schema(result.schema).parquet(path)


def list_fields(spark: SparkSession, database: str) -> DataFrame:
    """Every field of every table of ``database``: ``table_name``, ``position`` from 1, ``column_name``, ``data_type``."""
    tables = spark.sql(f"SHOW TABLES IN {database}").where("not isTemporary").collect()
    fields = [(table.tableName, place, column.name, column.dataType.replace("timestamp_ntz", "timestamp"))
              for table in tables for place, column in enumerate(spark.catalog.listColumns(f"{database}.{table.tableName}"), 1)]
    return spark.createDataFrame(fields, "table_name string, position int, column_name string, data_type string")
