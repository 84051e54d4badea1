"""Loading raw hourly-temperature deliveries into curated tables.

Flow:

1. ``classify_csv_lines``: raw CSV lines (file, line_no, value) are
   classified as header, empty, valid data or quarantined, in one pass with
   column expressions (Spark's own CSV parser splits the fields).
2. ``weather_csv_ingest``: valid rows become a typed Celsius table written
   as Snappy Parquet plus a copy partitioned by month; invalid lines go to a
   quarantine table with a reason.  Reruns overwrite, never append.
3. ``weather_table_build``: typed readings -> curated Celsius table in a
   database, a month-partitioned copy, row counts checked across stages.
4. ``reload_months``: dynamic partition overwrite replaces only the months
   being reloaded, so a rerun never duplicates rows and other months' files
   stay untouched.
5. ``weather_delivery_merge``: a new delivery replaces the station hours it
   names in the curated table and adds the others.

Every job writes below a folder it is given (or a fresh folder below the
session's checkpoint root) and reads its result back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.csv_record import parse_reading
from kestrel.functions.temperature import f10_to_celsius
from kestrel.operators.user_code import map_records
from kestrel.sources.catalog import create_external_table, drop_table, insert_partitioned, list_fields
from kestrel.session import fresh_name, scratch_path
from kestrel.sources.csv import (INTEGER_TEXT, csv_field_count, csv_fields, is_csv_record, is_integer_text, is_number_text,
                                 quotes_balanced, read_csv_inferred)
from kestrel.sources.tables import CURATED_WEATHER_SCHEMA, read_table_file, table_path

# The header line of a delivery file and its field names, in file order.
CSV_HEADER = "STATION,MONTH,DAY,HOUR,TEMP,FLAG,LATITUDE,LONGITUDE,ELEVATION,STATE,NAME"
CSV_FIELDS = CSV_HEADER.split(",")
STATION_HOUR = ["station", "month", "day", "hour"]
CURATED_COLUMNS = [c.split()[0] for c in CURATED_WEATHER_SCHEMA.split(", ")]
SUMMER_MONTHS = (6, 7, 8)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "temp_csv_lines")


# ---------------------------------------------------------------- parsing

def classify_csv_lines(lines: DataFrame) -> DataFrame:
    """Add ``line`` (value without one trailing CR), the split fields (one
    string column per CSV field), ``kind`` (header, empty, data or invalid)
    and ``reason`` for invalid lines.

    The fields come out of ``inline_outer(array(from_csv(...)))``: the parser runs
    once per line, and later filters on the fields cannot be pushed below it,
    so they never re-run the parser for each field they read.
    """
    line = F.regexp_replace(F.col("value"), r"\r\z", "")
    staged = lines.select("file", "line_no", "value", line.alias("line"))
    split = staged.select("*", F.inline_outer(F.array(csv_fields(F.col("line"), CSV_FIELDS))))
    f = {name: F.col(name) for name in CSV_FIELDS}
    temp, elev = f["TEMP"], f["ELEVATION"]
    checks = [
        (~quotes_balanced(F.col("line")), "unbalanced quotes"),
        (csv_field_count(F.col("line")) != len(CSV_FIELDS), "field count"),
        (~is_csv_record(F.col("line"), len(CSV_FIELDS)), "misplaced quote"),
        (~(is_integer_text(f["MONTH"]) & f["MONTH"].try_cast("int").between(1, 12)), "month"),
        (~(is_integer_text(f["DAY"]) & f["DAY"].try_cast("int").between(1, 31)), "day"),
        (~(is_integer_text(f["HOUR"]) & f["HOUR"].try_cast("int").between(1, 24)), "hour"),
        (~(temp.isNull() | temp.rlike(INTEGER_TEXT)), "temperature"),
        (~is_number_text(f["LATITUDE"]), "latitude"),
        (~is_number_text(f["LONGITUDE"]), "longitude"),
        (~(elev.isNull() | is_number_text(elev)), "elevation"),
    ]
    reason = F.lit(None).cast("string")
    for failed, label in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(True)), F.lit(label)).otherwise(reason)
    kind = (F.when(F.col("line") == "", "empty")
             .when(F.col("line") == CSV_HEADER, "header")
             .when(reason.isNull(), "data")
             .otherwise("invalid"))
    classified = split.withColumn("reason", reason).withColumn("kind", kind)
    return classified.withColumn("reason", F.when(F.col("kind") == "invalid", F.col("reason")))


def _typed_fields() -> dict[str, Column]:
    """Curated column name -> typed expression over the split CSV fields."""
    return {
        "station": F.col("STATION"),
        "month": F.col("MONTH").try_cast("int"),
        "day": F.col("DAY").try_cast("int"),
        "hour": F.col("HOUR").try_cast("int"),
        "temp_c": f10_to_celsius(F.col("TEMP").try_cast("double")),
        "flag": F.col("FLAG"),
        "latitude": F.col("LATITUDE").try_cast("double"),
        "longitude": F.col("LONGITUDE").try_cast("double"),
        "elevation": F.col("ELEVATION").try_cast("double"),
        "state": F.col("STATE"),
        "name": F.col("NAME"),
    }


READING_COLUMNS = ["file", "line_no"] + CURATED_COLUMNS
# Schema of the ingest's output: typed fields for data lines, the raw value
# and a reason for quarantined ones, and the line kind as partition column.
STAGED_SCHEMA = "file string, line_no bigint, " + CURATED_WEATHER_SCHEMA + ", value string, reason string, kind string"


def typed_readings(classified: DataFrame) -> DataFrame:
    """Valid data lines as typed Celsius readings."""
    typed = [expr.alias(name) for name, expr in _typed_fields().items()]
    return classified.filter(F.col("kind") == "data").select("file", "line_no", *typed)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == "invalid").select("file", "line_no", "value", "reason")


def weather_csv_ingest(lines: DataFrame, out_path: str) -> dict[str, str]:
    """Parse a CSV delivery in one pass and write, below ``out_path``:

    * ``lines/kind=data``     valid rows as a typed Snappy Parquet table,
    * ``lines/kind=invalid``  quarantined lines with file, line_no, value, reason,
    * ``lines/kind=header`` and ``lines/kind=empty``  the skipped lines as
      (file, line_no) only, so every line of the delivery is accounted for,
    * ``readings_by_month``   the valid rows partitioned by month.

    The raw lines are scanned once: every line goes out in one write
    partitioned by its kind, and the written lines must number exactly the
    delivered ones (headers + empty + valid + quarantined = lines).  Every
    output is written with overwrite, so a rerun replaces it.  Returns the
    paths; read them with ``read_ingested`` and ``read_quarantine``.
    """
    classified = classify_csv_lines(lines)
    is_data = F.col("kind") == "data"
    out = classified.select(
        "file", "line_no", *[F.when(is_data, expr).alias(name) for name, expr in _typed_fields().items()],
        F.when(~is_data, F.col("value")).alias("value"), "reason", "kind")
    paths = {"lines": f"{out_path}/lines", "readings": f"{out_path}/lines/kind=data",
             "by_month": f"{out_path}/readings_by_month"}
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "snappy")
        .partitionBy("kind").parquet(paths["lines"]))
    spark = lines.sparkSession
    written, raw = spark.read.schema(STAGED_SCHEMA).parquet(paths["lines"]).count(), lines.count()
    if written != raw:
        raise RuntimeError(f"ingest accounted for {written} of {raw} delivered lines")
    write_month_partitions(read_ingested(spark, paths), paths["by_month"])
    return paths


def _staged(spark: SparkSession, paths: dict[str, str], kind: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(paths["lines"]).filter(F.col("kind") == kind)


def read_ingested(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The typed rows written by ``weather_csv_ingest``."""
    return _staged(spark, paths, "data").select(*READING_COLUMNS)


def read_quarantine(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The quarantined lines written by ``weather_csv_ingest``."""
    return _staged(spark, paths, "invalid").select("file", "line_no", "value", "reason")


def weather_csv_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    paths = weather_csv_ingest(csv_lines(spark, folder), scratch_path(spark, "csv-ingest"))
    return read_ingested(spark, paths)


_CSV_VALID_SQL = f"""
WITH l AS (SELECT file, line_no, regexp_replace(value, '\\r$', '') AS line FROM temp_csv_lines),
d AS (SELECT file, line_no, line FROM l WHERE line <> '' AND line <> '{CSV_HEADER}'),
p AS (SELECT file, line_no, line,
             regexp_extract_all(line, '("([^"]|"")*"|[^,]*)(,|$)') AS parts FROM d),
s AS (SELECT file, line_no, line,
             list_transform(parts, lambda x: regexp_replace(regexp_replace(x, ',$', ''), '^"(.*)"$', '\\1')) AS v
      FROM p),
t AS (SELECT file, line_no, line, list_filter(v, lambda x, i: i <= len(v) - 1 OR x <> '') AS v,
             len(regexp_replace(line, '"([^"]|"")*"', '', 'g')) - len(replace(regexp_replace(line, '"([^"]|"")*"', '', 'g'), ',', '')) + 1 AS nf
      FROM s),
valid AS (SELECT * FROM t
WHERE nf = 11
  AND regexp_full_match(v[2], '[+-]?[0-9]+') AND TRY_CAST(v[2] AS INT) BETWEEN 1 AND 12
  AND regexp_full_match(v[3], '[+-]?[0-9]+') AND TRY_CAST(v[3] AS INT) BETWEEN 1 AND 31
  AND regexp_full_match(v[4], '[+-]?[0-9]+') AND TRY_CAST(v[4] AS INT) BETWEEN 1 AND 24
  AND (v[5] = '' OR regexp_full_match(v[5], '[+-]?[0-9]+'))
  AND regexp_full_match(v[7], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(v[8], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND (v[9] = '' OR regexp_full_match(v[9], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
"""

WEATHER_CSV_INGEST_SQL = _CSV_VALID_SQL + """
SELECT file, line_no, v[1] AS station, TRY_CAST(v[2] AS INT) AS month, TRY_CAST(v[3] AS INT) AS day,
       TRY_CAST(v[4] AS INT) AS hour,
       CASE WHEN v[5] <> '' THEN (TRY_CAST(v[5] AS INT) / 10 - 32) * 5 / 9 END AS temp_c,
       nullif(v[6], '') AS flag, TRY_CAST(v[7] AS DOUBLE) AS latitude, TRY_CAST(v[8] AS DOUBLE) AS longitude,
       TRY_CAST(nullif(v[9], '') AS DOUBLE) AS elevation, nullif(v[10], '') AS state, nullif(v[11], '') AS name
FROM valid
"""

CSV_LINES_USER_PARSE_SQL = _CSV_VALID_SQL + """
SELECT file, line_no, nullif(v[10], '') AS state, TRY_CAST(v[2] AS INT) AS month, TRY_CAST(v[5] AS INT) AS temp_f10
FROM valid WHERE v[5] <> '' AND TRY_CAST(v[2] AS INT) IN (6, 7, 8)
"""


def weather_load_reconcile(lines: DataFrame, out_path: str) -> DataFrame:
    """Counts per stage: raw, header, empty, parsed, quarantined, loaded.

    ``raw`` counts the input lines directly; the per-kind counts come from the
    ingest's output, grouped by its partition column (no line is parsed
    twice); ``loaded`` counts the rows read back from the typed table.
    Laws: raw = header + empty + parsed + quarantined, loaded = parsed.
    """
    paths = weather_csv_ingest(lines, out_path)
    spark = lines.sparkSession
    kinds = spark.read.schema(STAGED_SCHEMA).parquet(paths["lines"]).select("kind").agg(
        F.count_if(F.col("kind") == "header").alias("header"),
        F.count_if(F.col("kind") == "empty").alias("empty"),
        F.count_if(F.col("kind") == "data").alias("parsed"),
        F.count_if(F.col("kind") == "invalid").alias("quarantined"),
    )
    middle = ["header", "empty", "parsed", "quarantined"]
    stack = "stack({n}, {pairs}) AS (stage, rows)".format(
        n=len(middle), pairs=", ".join(f"'{s}', {s}" for s in middle))
    raw = lines.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw").alias("stage"), "rows")
    loaded = read_ingested(spark, paths).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("loaded").alias("stage"), "rows")
    return raw.unionByName(kinds.selectExpr(stack)).unionByName(loaded)


WEATHER_LOAD_RECONCILE_SQL = _CSV_VALID_SQL + f""",
c AS (SELECT (SELECT count(*) FROM temp_csv_lines) AS raw,
             (SELECT count(*) FROM l WHERE line = '{CSV_HEADER}') AS header,
             (SELECT count(*) FROM l WHERE line = '') AS empty,
             (SELECT count(*) FROM valid) AS parsed)
SELECT 'raw' AS stage, raw AS rows FROM c
UNION ALL SELECT 'header', header FROM c
UNION ALL SELECT 'empty', empty FROM c
UNION ALL SELECT 'parsed', parsed FROM c
UNION ALL SELECT 'quarantined', raw - header - empty - parsed FROM c
UNION ALL SELECT 'loaded', parsed FROM c
"""


def weather_load_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    return weather_load_reconcile(csv_lines(spark, folder), scratch_path(spark, "csv-reconcile"))


def csv_lines_user_parse(lines: DataFrame, months: Sequence[int] = SUMMER_MONTHS) -> DataFrame:
    """Parse delivery lines with a user-written per-record function that
    keeps (state, month, temp_f10) of valid data lines in ``months``.  A
    temperature too large for ``temp_f10`` is NULL there."""
    wanted = set(int(m) for m in months)

    def parse(rec: dict) -> dict | None:
        parsed = parse_reading(rec["value"])
        if parsed is None or parsed["temp_f10"] is None or parsed["month"] not in wanted:
            return None
        if abs(parsed["temp_f10"]) >= 2 ** 31:
            parsed["temp_f10"] = None
        return {"file": rec["file"], "line_no": rec["line_no"], **parsed}

    return map_records(lines.select("file", "line_no", "value"), parse,
                       "file string, line_no long, state string, month int, temp_f10 int")


def csv_lines_user_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines_user_parse(csv_lines(spark, folder))


# ---------------------------------------------------------------- curated tables

def curated_readings(df: DataFrame) -> DataFrame:
    """hourly_temps with temp_f10 replaced by temp_c."""
    return df.select("station", "month", "day", "hour", f10_to_celsius("temp_f10").alias("temp_c"),
                     "flag", "latitude", "longitude", "elevation", "state", "name")


def delivered_hours(readings: DataFrame) -> DataFrame:
    """One row per station hour of an ingested delivery: that of the greatest file and line number."""
    values = [c for c in CURATED_COLUMNS if c not in STATION_HOUR]
    latest = F.max_by(F.struct(*values), F.struct("file", "line_no")).alias("latest")
    return readings.groupBy(*STATION_HOUR).agg(latest).select(*STATION_HOUR, "latest.*").select(*CURATED_COLUMNS)


def merge_delivery(table: str, readings: DataFrame) -> None:
    """Replace the station hours of ``table`` that ``readings`` delivers, and add the new ones.

    The merged rows are written beside the table's files before the table is pointed at
    them in one step.  A run that fails before leaves the old rows in place, and merging
    the same delivery again changes nothing.  ``table`` must be an external Parquet table;
    files of earlier states are left for whoever may still read them.
    """
    spark = readings.sparkSession
    delivered = delivered_hours(readings)
    same_hour = [F.col(f"stock.{c}").eqNullSafe(F.col(f"new.{c}")) for c in STATION_HOUR]
    untouched = spark.table(table).alias("stock").join(delivered.select(*STATION_HOUR).alias("new"), same_hour, "left_anti")
    location = scratch_path(spark, table.replace(".", "-"))
    untouched.select(*CURATED_COLUMNS).unionByName(delivered).write.option("compression", "snappy").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def weather_delivery_merge(stock: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Merge a CSV delivery into a new curated Celsius ``table`` made from ``stock``; invalid lines are quarantined."""
    spark = stock.sparkSession
    location = scratch_path(spark, table.replace(".", "-"))
    curated_readings(stock).write.option("compression", "snappy").parquet(location)
    create_external_table(spark, table, location, fmt="parquet")
    paths = weather_csv_ingest(lines, scratch_path(spark, "delivery"))
    merge_delivery(table, read_ingested(spark, paths))
    return spark.table(table).select(*CURATED_COLUMNS)


def weather_delivery_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    stock = read_table_file(spark, folder, "hourly_temps")
    return weather_delivery_merge(stock, csv_lines(spark, folder), fresh_name("merged_readings"))


WEATHER_DELIVERY_MERGE_SQL = f"""
WITH delivered AS (SELECT * FROM ({WEATHER_CSV_INGEST_SQL})
                   QUALIFY row_number() OVER (PARTITION BY station, month, day, hour ORDER BY file DESC, line_no DESC) = 1)
SELECT station, month, day, hour, temp_c, flag, latitude, longitude, elevation, state, name FROM delivered
UNION ALL
SELECT station, month, day, hour, (temp_f10 / 10 - 32) * 5 / 9, flag, latitude, longitude, elevation, state, name
FROM hourly_temps h WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.station = h.station AND d.month = h.month
                                      AND d.day = h.day AND d.hour = h.hour)
"""


def write_month_partitions(curated: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a month-partitioned Snappy Parquet copy.

    The ``rebalance`` hint clusters rows by month so each task writes few
    partition folders, while adaptive execution splits a large month over
    several tasks and merges small ones, keeping files near the advisory size.
    """
    (curated.hint("rebalance", "month").write.mode(mode).option("partitionOverwriteMode", "static")
        .option("compression", "snappy").partitionBy("month").parquet(path))


def save_by_month(curated: DataFrame, table: str) -> None:
    """Write a managed Snappy Parquet table partitioned by month."""
    (curated.hint("rebalance", "month").write.mode("overwrite").format("parquet")
        .option("compression", "snappy").partitionBy("month").saveAsTable(table))


def weather_table_build(spark: SparkSession, raw_path: str, database: str, location: str) -> dict[str, str]:
    """Curated Celsius table (managed, Snappy Parquet) and its month-partitioned
    copy in ``database``; row counts of input, table and copy must agree.

    The delivered Parquet files at ``raw_path`` are registered in place as an
    external table (no copy); the curated tables are written from it, and
    dropping the external table at the end leaves the delivered files alone.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    source = create_external_table(spark, f"{database}.readings_raw", raw_path, fmt="parquet")
    (curated_readings(source).write.mode("overwrite").format("parquet").option("compression", "snappy")
        .saveAsTable(f"{database}.readings"))
    save_by_month(spark.table(f"{database}.readings"), f"{database}.readings_by_month")
    counts = {
        "input": source.count(),
        "curated": spark.table(f"{database}.readings").count(),
        "partitioned": spark.table(f"{database}.readings_by_month").count(),
    }
    if len(set(counts.values())) != 1:
        raise RuntimeError(f"row counts disagree across stages: {counts}")
    drop_table(spark, f"{database}.readings_raw")
    return {"readings": f"{database}.readings", "by_month": f"{database}.readings_by_month",
            "raw_files": raw_path}


def weather_table_build_job(spark: SparkSession, folder: str) -> DataFrame:
    database = fresh_name("weather")
    tables = weather_table_build(spark, table_path(folder, "hourly_temps"), database, scratch_path(spark, database))
    return spark.table(tables["readings"]).select(*CURATED_COLUMNS)


def _month_table(spark: SparkSession, folder: str) -> str:
    """The readings of ``folder`` as a new month-partitioned table; returns its name."""
    database = fresh_name("weather")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, database)}'")
    save_by_month(curated_readings(read_table_file(spark, folder, "hourly_temps")), f"{database}.readings_by_month")
    return f"{database}.readings_by_month"


WEATHER_TABLE_BUILD_SQL = """
SELECT station, month, day, hour, (temp_f10 / 10 - 32) * 5 / 9 AS temp_c, flag, latitude, longitude,
       elevation, state, name FROM hourly_temps
"""


def weather_partition_listing(spark: SparkSession, table: str) -> DataFrame:
    """Partitions of a month-partitioned table with their row counts.

    ``SHOW PARTITIONS`` lists the layout from the catalog; the counts come
    from an aggregation over the partition column only.
    """
    listed = spark.sql(f"SHOW PARTITIONS {table}").select(F.col("partition"))
    listed = listed.withColumn("month", F.regexp_extract("partition", r"month=(\d+)", 1).cast("int"))
    counts = spark.table(table).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    return listed.join(counts, "month").select("partition", "month", "rows")


def weather_partition_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    return weather_partition_listing(spark, _month_table(spark, folder))


WEATHER_PARTITION_LISTING_SQL = """
SELECT 'month=' || CAST(month AS VARCHAR) AS partition, month, count(*) AS rows FROM hourly_temps GROUP BY month
"""


def reload_months(spark: SparkSession, raw: DataFrame, table: str, months: Sequence[int]) -> None:
    """Replace only the given months of a month-partitioned table.

    Dynamic partition overwrite replaces the partitions present in the new
    rows and leaves every other partition's files untouched, so a rerun never
    duplicates rows.  A requested month with no input rows is emptied with
    ``ALTER TABLE ... DROP PARTITION``.
    """
    months = sorted(set(int(m) for m in months))
    fresh = curated_readings(raw.filter(F.col("month").isin(months)))
    # which of the requested months have rows: at most len(months) values reach the driver
    present = {r["month"] for r in fresh.select("month").distinct().limit(len(months)).collect()}
    if present:
        insert_partitioned(fresh.hint("rebalance", "month"), table, overwrite=True)
    for m in months:
        if m not in present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (month={m})")


def weather_partition_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the month-partitioned table, reload the summer months twice, return its content."""
    raw = read_table_file(spark, folder, "hourly_temps")
    table = _month_table(spark, folder)
    for _ in range(2):
        reload_months(spark, raw, table, SUMMER_MONTHS)
    return spark.table(table).select(*CURATED_COLUMNS)


WEATHER_PARTITION_RELOAD_SQL = WEATHER_TABLE_BUILD_SQL


def recovered_f10(temp_c: Column) -> Column:
    """The integer temp_f10 behind a converted Celsius value."""
    return F.round((temp_c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)) * F.lit(10.0)).cast("long")


def summer_partition_means(spark: SparkSession, table: str,
                           months: Sequence[int] = SUMMER_MONTHS) -> DataFrame:
    """(state, mean_c, readings) from the requested month partitions only.

    The filter on the partition column becomes a ``PartitionFilters`` entry
    of the scan; means use the exact integer readings recovered from Celsius,
    so they equal the ranking computed from the raw readings.
    """
    from kestrel.functions.temperature import mean_celsius_from_sum

    rows = spark.table(table).filter(F.col("month").isin(list(months)) & F.col("temp_c").isNotNull())
    sums = rows.groupBy("state").agg(F.sum(recovered_f10(F.col("temp_c"))).alias("s"),
                                     F.count(F.lit(1)).alias("readings"))
    return sums.select("state", mean_celsius_from_sum("s", "readings").alias("mean_c"), "readings")


def summer_ranking_from_partitions(spark: SparkSession, table: str,
                                   months: Sequence[int] = SUMMER_MONTHS) -> DataFrame:
    """States ranked by mean summer Celsius, scanning only summer partitions."""
    from kestrel.operators.relational import rank_all

    means = summer_partition_means(spark, table, months)
    return rank_all(means, [F.col("mean_c").desc(), F.col("state").asc()]).select(
        "state", "mean_c", "readings", "rank")


def summer_ranking_from_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    return summer_ranking_from_partitions(spark, _month_table(spark, folder))


SUMMER_RANKING_FROM_PARTITIONS_SQL = """
SELECT state, mean_c, readings,
       CAST(row_number() OVER (ORDER BY mean_c DESC, state) AS INT) AS rank
FROM (SELECT state, ((sum(temp_f10) / count(temp_f10)) / 10 - 32) * 5 / 9 AS mean_c, count(*) AS readings
      FROM hourly_temps
      WHERE month IN (6, 7, 8) AND temp_f10 IS NOT NULL
      GROUP BY state)
"""


def storage_footprint(raw_lines: DataFrame, curated_files: DataFrame) -> DataFrame:
    """Bytes behind the raw delivery (UTF-8 lines plus line breaks) and behind
    the curated Parquet files.  ``curated_files`` is a file-source DataFrame
    (its ``_metadata`` column names each file and its size)."""
    raw = raw_lines.agg(
        F.lit("raw_csv").alias("dataset"),
        F.count_distinct("file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.octet_length("value") + F.lit(1)).cast("long").alias("bytes"),
    )
    files = curated_files.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("size"))
    per_file = files.groupBy("p").agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    curated = per_file.agg(
        F.lit("curated_parquet").alias("dataset"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
    )
    return raw.unionByName(curated)


def weather_storage_footprint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, files and rows behind the raw CSV delivery and the curated Parquet table."""
    lines = csv_lines(spark, folder)
    paths = weather_csv_ingest(lines, scratch_path(spark, "csv-footprint"))
    return storage_footprint(lines, _staged(spark, paths, "data"))


def weather_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV delivery folder read with header names and inferred types."""
    return read_csv_inferred(spark, path)


def build_weather_tables(spark: SparkSession, csv_path: str, database: str, location: str) -> DataFrame:
    """Load CSV delivery files as they are into Celsius tables, checking counts.

    1. an external CSV table over ``csv_path`` with the declared schema; each
       file's header is skipped and an unparseable field reads as NULL;
    2. header lines repeated inside a file are left out (their STATION field
       is the header text), the rest converted to Celsius and appended to a
       managed Snappy Parquet table;
    3. the same rows go to a table partitioned by month, partitions chosen by
       value;
    4. stage counts are compared: raw lines = headers + empty lines + parsed
       rows, and parsed = loaded = partitioned rows;
    5. the external table is dropped; the delivery files stay.

    Returns the stage counts as (stage, rows).  Unlike ``weather_csv_ingest``
    this keeps rows with unparseable fields (as NULLs) instead of
    quarantining them, the way a table with a declared schema reads them.
    """
    from kestrel.operators.relational import counts_by_stage
    from kestrel.sources.catalog import create_managed_table, insert_select, use_database
    from kestrel.sources.tables import HOURLY_TEMPS_SCHEMA
    from kestrel.sources.text import read_lines

    previous = spark.catalog.currentDatabase()
    use_database(spark, database, location)
    try:
        raw = create_external_table(spark, f"{database}.delivery_csv", csv_path, HOURLY_TEMPS_SCHEMA)
        parsed = raw.filter(F.col("station").isNull() | (F.col("station") != CSV_FIELDS[0]))
        create_managed_table(spark, f"{database}.readings_csv", CURATED_WEATHER_SCHEMA)
        insert_select(curated_readings(parsed), f"{database}.readings_csv")
        create_managed_table(spark, f"{database}.readings_csv_by_month", CURATED_WEATHER_SCHEMA, ["month"])
        insert_partitioned(spark.table(f"{database}.readings_csv").hint("rebalance", "month"),
                           f"{database}.readings_csv_by_month")
        lines = read_lines(spark, csv_path).select(F.regexp_replace("value", "\r$", "").alias("line"))
        stages = counts_by_stage({
            "raw": lines,
            "header": lines.filter(F.col("line") == CSV_HEADER),
            "empty": lines.filter(F.col("line").rlike(r"^[\x00-\x20]*$")),  # the CSV reader skips lines of blanks too
            "parsed": parsed,
            "loaded": spark.table(f"{database}.readings_csv"),
            "partitioned": spark.table(f"{database}.readings_csv_by_month"),
        })
        counts = {r["stage"]: r["rows"] for r in stages.collect()}
        if not (counts["raw"] == counts["header"] + counts["empty"] + counts["parsed"]
                and counts["parsed"] == counts["loaded"] == counts["partitioned"]):
            raise RuntimeError(f"stage counts do not reconcile: {counts}")
        drop_table(spark, f"{database}.delivery_csv")
        return stages
    finally:
        spark.catalog.setCurrentDatabase(previous)


# ---------------------------------------------------------------- all tables in one database

TABLES = ("hourly_temps", "temp_csv_lines", "songs", "verses", "stopwords", "typed_lines", "sensor_feed", "image_files",
          "people", "player_seasons", "teams", "state_names")


def catalog_fields(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Register the input tables of ``folder`` in ``database``, where they lie, and list every table with its fields."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLES:
        create_external_table(spark, f"{database}.{name}", table_path(folder, name), fmt="parquet")
    return list_fields(spark, database)


def catalog_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields of all tables of ``folder``; each folder has a database of its own, which later runs find again."""
    return catalog_fields(spark, folder, f"tables_{crc32(folder.rstrip('/').encode())}")
