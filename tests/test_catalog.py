"""Catalog steps, the people register, and SQL-versus-DataFrame forms."""
import os

from pyspark.sql import functions as F

from kestrel.functions.text import tokenize
from kestrel.operators.relational import join_on
from kestrel.plans import reports, weather
from kestrel.sources import catalog
from kestrel.sources.csv import parse_delimited
from kestrel.sources.tables import PEOPLE_SCHEMA, preview

HEADER = "STATION,MONTH,DAY,HOUR,TEMP,FLAG,LATITUDE,LONGITUDE,ELEVATION,STATE,NAME"
SCHEMA = ("station string, month int, day int, hour int, temp_f10 int, flag string, latitude double, "
          "longitude double, elevation double, state string, name string")


def test_people_register_twice_on_fresh_databases(spark, scratch):
    people = spark.createDataFrame(
        [("Ann", 170, 60.5, "F", None), ("Ann", 170, 60.5, "F", None), ("Bo", None, None, None, None)], PEOPLE_SCHEMA)
    previous = spark.catalog.currentDatabase()
    try:
        first = reports.people_register(spark, people, "reg_a", scratch + "/a")
        second = reports.people_register(spark, people, "reg_b", scratch + "/b")
        assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, people.collect()), key=str)
        assert sorted(map(tuple, second.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
        listed = {(r.kind, r.name) for r in catalog.list_catalog(spark, "reg_a", "people").collect()}
        assert ("database", "reg_a") in listed and ("table", "people") in listed and ("column", "birth_date") in listed
    finally:
        spark.catalog.setCurrentDatabase(previous)


def test_external_csv_table_skips_headers_and_keeps_files(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    for i in range(2):
        with open(os.path.join(folder, f"part{i}.csv"), "w") as fh:
            fh.write(HEADER + "\nUSY1,7,4,12,805,C,31.5,-99.25,67.8,TX,A\nUSY1,7,4,13,,C,31.5,-99.25,,TX,\n")
    raw = catalog.create_external_table(spark, "default.raw_csv_probe", folder, SCHEMA)
    assert raw.count() == 4 and raw.filter(F.col("temp_f10").isNull()).count() == 2
    catalog.drop_table(spark, "default.raw_csv_probe")
    assert sorted(os.listdir(folder)) == ["part0.csv", "part1.csv"]


def test_partitioned_insert_replaces_only_present_partitions(spark, scratch):
    catalog.use_database(spark, "part_probe", scratch + "/db")
    try:
        catalog.create_managed_table(spark, "part_probe.t", "v int, m int", partition_by=["m"])
        catalog.insert_values(spark, "part_probe.t", [(1, 1), (2, 2), (3, 2)])
        fresh = spark.createDataFrame([(9, 2)], "v int, m int")
        for _ in range(2):
            catalog.insert_partitioned(fresh, "part_probe.t", overwrite=True)
        assert sorted(map(tuple, spark.table("part_probe.t").collect())) == [(1, 1), (9, 2)]
        assert sorted(r.partition for r in catalog.list_partitions(spark, "part_probe.t").collect()) == ["m=1", "m=2"]
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_sql_text_equals_dataframe_ranking(spark, sf001):
    df = weather.readings(spark, sf001)
    via_sql = {r.state: (r.mean_c, r.readings, r["rank"]) for r in weather.summer_state_ranking_sql(spark, df).collect()}
    via_df = {r.state: (r.mean_c, r.readings, r["rank"]) for r in weather.summer_state_ranking(df).collect()}
    assert via_sql.keys() == via_df.keys()
    for state, (m, n, rank) in via_df.items():
        assert abs(via_sql[state][0] - m) < 1e-9 and via_sql[state][1:] == (n, rank)


def test_parse_delimited_drops_headers(spark):
    lines = spark.createDataFrame([(HEADER,), ("USY1,7,4,12,805,C,31.5,-99.25,67.8,TX,A",), ("USY1,x,4",)],
                                  "value string")
    rows = parse_delimited(lines, SCHEMA, header_pattern="^STATION,").collect()
    assert len(rows) == 2 and rows[0].temp_f10 == 805 and rows[1].month is None


def test_tokenize_modes(spark):
    df = spark.createDataFrame([(" Don't  stop ",)], "v string")
    r = df.select(tokenize("v", "space").alias("a"), tokenize("v", "whitespace").alias("b"),
                  tokenize("v", "normalized").alias("c")).first()
    assert r.a == ["", "Don't", "", "stop", ""] and r.b == ["Don't", "stop"] and r.c == ["don", "t", "stop"]


def test_join_on_keeps_both_keys_and_preview(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, "z")], "k int, v string")
    rows = join_on(a, b, "k", "k").select("l.k", "r.k", "l.v", "r.v").collect()
    assert [tuple(r) for r in rows] == [(1, 1, "x", "z")]
    assert [r.k for r in preview(a, 1, [F.col("k").desc()]).collect()] == [2]


def test_build_weather_tables_from_csv_files(spark, scratch):
    from kestrel.plans import warehouse

    folder = os.path.join(scratch, "delivery")
    os.makedirs(folder)
    # made-up delivery files: a repeated header, an empty line, one of blanks, a non-numeric TEMP, CRLF endings
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write(HEADER + "\nUSY1,7,4,12,805,C,31.5,-99.25,67.8,TX,A\n" + HEADER + "\n\n \t \nUSY1,7,4,13,M,C,31.5,-99.25,,TX,\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as fh:
        fh.write(HEADER + "\r\nUSY2,1,2,3,320,,40.0,-100.0,5,CA,\"B, C\"\r\n")
    previous = spark.catalog.currentDatabase()
    stages = {r.stage: r.rows for r in warehouse.build_weather_tables(
        spark, folder + "/*.csv", "csv_build_probe", scratch + "/db").collect()}
    assert spark.catalog.currentDatabase() == previous
    assert stages == {"raw": 8, "header": 3, "empty": 2, "parsed": 3, "loaded": 3, "partitioned": 3}
    rows = {(r.station, r.hour): r for r in spark.table("csv_build_probe.readings_csv").collect()}
    assert rows[("USY1", 13)].temp_c is None and rows[("USY2", 3)].temp_c == 0.0
    assert rows[("USY2", 3)].name == "B, C"
    assert sorted(os.listdir(folder)) == ["a.csv", "b.csv"]
