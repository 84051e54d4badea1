"""CSV delivery ingest, curated tables, partition reloads and plan shape."""
import os
import re

import pytest
from pyspark.sql import functions as F

from kestrel.functions.csv_record import parse_reading
from kestrel.plans import warehouse, weather
from kestrel.session import fresh_name
from kestrel.sources.catalog import run_report
from kestrel.sources.csv import read_csv_typed
from kestrel.sources.tables import HOURLY_TEMPS_SCHEMA

HEADER = warehouse.CSV_HEADER
GOOD = "USY1,7,4,12,805,C,31.5,-99.25,67.8,TX,PLAIN NAME"


def delivery(spark, values):
    rows = [("f1.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


# made-up delivery lines, several deliberately broken
ODD_LINES = [HEADER, GOOD, GOOD + "\r", "", HEADER + "\r", 'USY2,8,1,1,,,40,-100,,CA,"A, B"',
             "USY1,7,4,25,805,C,31.5,-99.25,67.8,TX,X", "USY1,7,4,1,M,C,31.5,-99.25,67.8,TX,X",
             "USY1,7,4,1", 'USY1,7,4,1,1,C,1,2,3,TX,"open', "USY1,13,4,1,1,C,1,2,3,TX,X",
             "USY1,7,4,1,1,C,1,2,3,TX,X,extra", "USY1,7,4,1,-5,C,1e1,-.5,,TX,"]


def test_classification_and_reconcile_law(spark, scratch):
    lines = delivery(spark, ODD_LINES)
    kinds = {r.line_no: (r.kind, r.reason) for r in warehouse.classify_csv_lines(lines).collect()}
    assert [kinds[i][0] for i in range(1, 14)] == [
        "header", "data", "data", "empty", "header", "data", "invalid", "invalid", "invalid", "invalid",
        "invalid", "invalid", "data"]
    stages = {r.stage: r.rows for r in warehouse.weather_load_reconcile(lines, scratch + "/w").collect()}
    assert stages["raw"] == stages["header"] + stages["empty"] + stages["parsed"] + stages["quarantined"]
    assert stages["loaded"] == stages["parsed"] == 4


def test_ingest_values_and_rerun(spark, scratch):
    lines = delivery(spark, ODD_LINES)
    for _ in range(2):
        paths = warehouse.weather_csv_ingest(lines, scratch + "/w")
    rows = {r.line_no: r for r in warehouse.read_ingested(spark, paths).collect()}
    assert len(rows) == 4
    assert rows[6].name == "A, B" and rows[6].temp_c is None and rows[6].elevation is None and rows[6].flag is None
    assert rows[13].latitude == 10.0 and rows[13].longitude == -0.5 and rows[13].name is None
    assert abs(rows[2].temp_c - (80.5 - 32) * 5 / 9) < 1e-12
    assert warehouse.read_quarantine(spark, paths).count() == 6
    assert spark.read.parquet(paths["by_month"]).count() == 4


def test_user_parse_equals_column_parse(spark):
    lines = delivery(spark, ODD_LINES)
    user = sorted((r.line_no, r.state, r.month, r.temp_f10)
                  for r in warehouse.csv_lines_user_parse(lines, (7, 8)).collect())
    typed = warehouse.typed_readings(warehouse.classify_csv_lines(lines)).filter(
        F.col("temp_c").isNotNull() & F.col("month").isin(7, 8)).collect()
    assert [u[0] for u in user] == sorted(r.line_no for r in typed) == [2, 3, 13]
    assert parse_reading(GOOD) == {"state": "TX", "month": 7, "temp_f10": 805}


def test_read_csv_typed_skips_each_header(spark, scratch):
    for i in range(2):
        with open(os.path.join(scratch, f"part{i}.csv"), "w") as fh:
            fh.write(HEADER + "\n" + GOOD + "\n" + "USY1,7,4,12,,C,31.5,-99.25,,TX,\n")
    df = read_csv_typed(spark, scratch, HOURLY_TEMPS_SCHEMA)
    rows = df.collect()
    assert len(rows) == 4 and sum(r.temp_f10 is None for r in rows) == 2


def test_table_build_reload_and_listing(spark, scratch, sf001):
    raw = weather.readings(spark, sf001)
    tables = warehouse.weather_table_build(spark, sf001 + "/hourly_temps.parquet", "wh_test_build", scratch + "/db")
    part_dir = spark.sql(f"DESCRIBE FORMATTED {tables['by_month']}").filter("col_name = 'Location'").first().data_type
    january = [f for f in os.listdir(part_dir.replace("file:", "") + "/month=1") if f.endswith(".parquet")]
    mtime = {f: os.path.getmtime(part_dir.replace("file:", "") + "/month=1/" + f) for f in january}
    for _ in range(2):
        warehouse.reload_months(spark, raw, tables["by_month"], (6, 7, 8))
    assert spark.table(tables["by_month"]).count() == raw.count()
    after = {f: os.path.getmtime(part_dir.replace("file:", "") + "/month=1/" + f) for f in january}
    assert after == mtime
    listing = {r.month: (r.partition, r.rows) for r in warehouse.weather_partition_listing(spark, tables["by_month"]).collect()}
    want = {r.month: r["count"] for r in raw.groupBy("month").count().collect()}
    assert {m: v[1] for m, v in listing.items()} == want and listing[1][0] == "month=1"
    assert os.path.exists(tables["raw_files"]) and spark.read.parquet(tables["raw_files"]).count() == raw.count()


def test_summer_ranking_reads_only_summer_partitions(spark, scratch, sf001):
    raw = weather.readings(spark, sf001)
    tables = warehouse.weather_table_build(spark, sf001 + "/hourly_temps.parquet", "wh_test_prune", scratch + "/db")
    means = warehouse.summer_partition_means(spark, tables["by_month"])
    plan = means._jdf.queryExecution().executedPlan().toString()
    ranked = warehouse.summer_ranking_from_partitions(spark, tables["by_month"])
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ IN \(6,7,8\)", plan)
    flat = weather.summer_state_ranking(raw)
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, flat.collect()))


def test_storage_footprint_counts_files(spark, scratch):
    lines = delivery(spark, ODD_LINES)
    paths = warehouse.weather_csv_ingest(lines, scratch + "/w")
    staged = spark.read.parquet(paths["readings"])
    rows = {r.dataset: r for r in warehouse.storage_footprint(lines, staged).collect()}
    assert rows["raw_csv"].bytes == sum(len(v.encode()) + 1 for v in ODD_LINES)
    files = [f for f in os.listdir(paths["readings"].replace("file:", "")) if f.endswith(".parquet")]
    sizes = sum(os.path.getsize(os.path.join(paths["readings"].replace("file:", ""), f)) for f in files)
    assert rows["curated_parquet"].bytes == sizes and rows["curated_parquet"].rows == 4


def test_ingest_rerun_leaves_no_stale_kinds(spark, scratch):
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        warehouse.weather_csv_ingest(delivery(spark, ODD_LINES), scratch + "/w")
        paths = warehouse.weather_csv_ingest(delivery(spark, [HEADER, GOOD]), scratch + "/w")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert warehouse.read_quarantine(spark, paths).count() == 0
    assert warehouse.read_ingested(spark, paths).count() == 1


def test_empty_delivery(spark, scratch):
    lines = spark.createDataFrame([], "file string, line_no bigint, value string")
    paths = warehouse.weather_csv_ingest(lines, scratch + "/w")
    assert warehouse.read_ingested(spark, paths).count() == 0
    assert warehouse.read_quarantine(spark, paths).count() == 0
    stages = {r.stage: r.rows for r in warehouse.weather_load_reconcile(lines, scratch + "/r").collect()}
    assert set(stages.values()) == {0}


def test_merged_delivery_replaces_hours_and_reruns_change_nothing(spark, scratch):
    # Made-up readings: "a" is delivered again, twice, the second time without a temperature.
    stock = spark.createDataFrame(
        [("a", 1, 1, 1, 320, "C", 1.0, 2.0, None, "AA", None)] * 2 + [("b", 1, 1, 1, 500, None, 1.0, 2.0, 3.0, "BB", "kept")] * 2,
        HOURLY_TEMPS_SCHEMA)
    values = ["a,1,1,1,410,C,1,2,,AA,x", "a,1,1,1,,C,1,2,,AA,y\r", "c,12,31,24,-40,,1,2,3,CC,", "d,1,1,25,1,,1,2,3,CC,"]
    lines = spark.createDataFrame([("f", n, value) for n, value in enumerate(values)], "file string, line_no long, value string")
    table = fresh_name("merge_test")
    first = sorted(map(tuple, warehouse.weather_delivery_merge(stock, lines, table).collect()), key=str)
    assert [row[:5] for row in first] == [("a", 1, 1, 1, None), ("b", 1, 1, 1, 10.0), ("b", 1, 1, 1, 10.0), ("c", 12, 31, 24, -20.0)]
    delivery = warehouse.read_ingested(spark, warehouse.weather_csv_ingest(lines, f"{scratch}/again"))
    warehouse.merge_delivery(table, delivery)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == first
    broken = delivery.withColumn("flag", F.raise_error(F.lit("the delivery cannot be read")).cast("string"))
    with pytest.raises(Exception, match="cannot be read"):
        warehouse.merge_delivery(table, broken)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == first
    spark.sql(f"DROP TABLE {table}")


def test_only_one_trailing_carriage_return_is_stripped(spark):
    # Made-up lines with line ends that do not belong to them.
    values = ["\r", "\r\r", warehouse.CSV_HEADER + "\r", warehouse.CSV_HEADER + "\r\r", "a,1,1,1,805\n,C,1,2,,AA,x", "a,1,1,1,805,C,1,2,,AA,x\r"]
    lines = spark.createDataFrame([("f", n, value) for n, value in enumerate(values)], "file string, line_no long, value string")
    kinds = {row.line_no: row.kind for row in warehouse.classify_csv_lines(lines).select("line_no", "kind").collect()}
    assert [kinds[n] for n in range(6)] == ["empty", "invalid", "header", "invalid", "invalid", "data"]


def test_all_tables_are_listed_with_their_fields(spark, sf001):
    rows = [tuple(row) for row in warehouse.catalog_fields_job(spark, sf001).collect()]
    assert len({row[0] for row in rows}) == 12
    assert [row[1:] for row in sorted(rows) if row[0] == "image_files"] == [
        (1, "path", "string"), (2, "modification_time", "timestamp"), (3, "length", "bigint"), (4, "content", "binary")]
    spark.range(1).createOrReplaceTempView("only_for_this_session")
    assert sorted(rows) == sorted(map(tuple, warehouse.catalog_fields_job(spark, sf001).collect()))


def test_reports_leave_nothing_cached(spark):
    names = spark.createDataFrame([("x", 1), ("y", 2)], "name string, n int")
    report = run_report(spark, "SELECT name FROM {people} WHERE n >= :least", {"people": names}, least=2)
    assert [row.name for row in report.collect()] == ["y"] and not names.is_cached
    with pytest.raises(Exception):
        run_report(spark, "SELECT missing FROM {people}", {"people": names})
    assert not names.is_cached
