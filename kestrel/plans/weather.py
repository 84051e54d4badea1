"""Weather-station questions over hourly readings.

Input rows follow ``HOURLY_TEMPS_SCHEMA``: one reading per station and hour,
``temp_f10`` = round(10 x degrees F) or NULL.  Station metadata (position,
elevation, state, name) repeats on every row of a station.

Means are computed from the integer sum and count of ``temp_f10`` and
converted to Celsius once.  That equals the mean of converted readings, is
independent of row order, and lets Spark combine partial aggregates before
the shuffle.  Each reading weighs the same whatever its station.

Every ``*_job(spark, folder)`` function reads ``<folder>/hourly_temps.parquet``
(and any lookup it needs) and returns the answer as a DataFrame.  The
``*_SQL`` constants state the same answers in DuckDB SQL over tables of the
same names; the test suite compares the two.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.temperature import celsius_to_fahrenheit, f10_to_celsius, mean_celsius_from_sum
from kestrel.functions.text import bucket_label, prefix, token_count
from kestrel.operators.relational import extreme_row, join_lookup, rank_all, top_per_group
from kestrel.operators.user_code import reduce_by_key
from kestrel.sources.catalog import run_sql
from kestrel.sources.tables import read_table_file

SUMMER_MONTHS = (6, 7, 8)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "hourly_temps")


def _state_sums(df: DataFrame, months: Sequence[int] | None) -> DataFrame:
    rows = df.filter(F.col("temp_f10").isNotNull())
    if months is not None:
        rows = rows.filter(F.col("month").isin(list(months)))
    return rows.groupBy("state").agg(F.sum("temp_f10").alias("temp_sum"),
                                     F.count("temp_f10").alias("readings"))


# ---------------------------------------------------------------- rankings

def summer_state_ranking(df: DataFrame, months: Sequence[int] = SUMMER_MONTHS) -> DataFrame:
    """States by mean Celsius over the given months, warmest first.

    Filter on stored columns (pushed to the scan), partial (sum, count) per
    state before the shuffle, then a rank over the per-state rows.
    """
    sums = _state_sums(df.select("state", "month", "temp_f10"), months)
    means = sums.select("state", mean_celsius_from_sum("temp_sum", "readings").alias("mean_c"),
                        F.col("readings").cast("long").alias("readings"))
    ranked = rank_all(means, [F.col("mean_c").desc(), F.col("state").asc()])
    return ranked.select("state", "mean_c", "readings", "rank")


def summer_state_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return summer_state_ranking(readings(spark, folder))


def summer_state_ranking_sql(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The same ranking written as SQL text over a temporary view; Catalyst
    plans it like the DataFrame form.  The global rank uses a window, which
    suits the small per-state result."""
    return run_sql(spark, """
        SELECT state, mean_c, readings, CAST(row_number() OVER (ORDER BY mean_c DESC, state) AS INT) AS rank
        FROM (SELECT state, ((sum(temp_f10) / count(temp_f10)) / 1e1 - 32) * 5 / 9 AS mean_c,
                     count(temp_f10) AS readings
              FROM summer_readings
              WHERE month IN (6, 7, 8) AND temp_f10 IS NOT NULL
              GROUP BY state)""", summer_readings=df)


SUMMER_STATE_RANKING_SQL = """
SELECT state, mean_c, readings,
       CAST(row_number() OVER (ORDER BY mean_c DESC, state) AS INT) AS rank
FROM (SELECT state, ((sum(temp_f10) / count(temp_f10)) / 10 - 32) * 5 / 9 AS mean_c, count(*) AS readings
      FROM hourly_temps
      WHERE month IN (6, 7, 8) AND temp_f10 IS NOT NULL
      GROUP BY state)
"""


def state_mean_user_merge(df: DataFrame, months: Sequence[int] = SUMMER_MONTHS) -> DataFrame:
    """Per-state (sum, count) pairs merged by a user-written pair addition.

    The merge runs map-side per partition, then in a salted and a final
    shuffle, so the result does not depend on how rows were grouped.
    """
    rows = (df.filter(F.col("temp_f10").isNotNull() & F.col("month").isin(list(months)))
              .select("state", F.col("temp_f10").cast("long").alias("temp_sum"),
                      F.lit(1).cast("long").alias("readings")))

    def add_pairs(partials: pd.DataFrame) -> dict:
        return {"temp_sum": int(partials["temp_sum"].sum()), "readings": int(partials["readings"].sum())}

    merged = reduce_by_key(rows, ["state"], ["temp_sum", "readings"], add_pairs,
                           "state string, temp_sum long, readings long")
    return merged.select("state", "temp_sum", "readings",
                         mean_celsius_from_sum("temp_sum", "readings").alias("mean_c"))


def state_mean_user_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_mean_user_merge(readings(spark, folder))


STATE_MEAN_USER_MERGE_SQL = """
SELECT state, CAST(sum(temp_f10) AS BIGINT) AS temp_sum, count(*) AS readings,
       (sum(temp_f10) / count(*) / 10 - 32) * 5 / 9 AS mean_c
FROM hourly_temps
WHERE month IN (6, 7, 8) AND temp_f10 IS NOT NULL
GROUP BY state
"""


def warmest_state_by_month(df: DataFrame) -> DataFrame:
    """For each month the state with the highest mean Celsius (ties: smallest state)."""
    rows = df.select("month", "state", "temp_f10").filter(F.col("temp_f10").isNotNull())
    sums = rows.groupBy("month", "state").agg(F.sum("temp_f10").alias("s"), F.count("temp_f10").alias("n"))
    means = sums.select("month", "state", mean_celsius_from_sum("s", "n").alias("mean_c"))
    best = top_per_group(means, ["month"], [F.col("mean_c").desc(), F.col("state").asc()], 1)
    return best.select("month", "state", "mean_c")


def warmest_state_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return warmest_state_by_month(readings(spark, folder))


WARMEST_STATE_BY_MONTH_SQL = """
SELECT month, state, mean_c FROM (
  SELECT month, state, mean_c,
         row_number() OVER (PARTITION BY month ORDER BY mean_c DESC, state) AS rn
  FROM (SELECT month, state, ((sum(temp_f10) / count(temp_f10)) / 10 - 32) * 5 / 9 AS mean_c
        FROM hourly_temps WHERE temp_f10 IS NOT NULL GROUP BY month, state))
WHERE rn = 1
"""


def monthly_mean_temps(df: DataFrame) -> DataFrame:
    """Mean Celsius and non-NULL reading count per month."""
    sums = df.groupBy("month").agg(F.sum("temp_f10").alias("s"), F.count("temp_f10").alias("readings"))
    return sums.select("month", mean_celsius_from_sum("s", "readings").alias("mean_c"),
                       F.col("readings").cast("long").alias("readings"))


def monthly_mean_temps_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_mean_temps(readings(spark, folder))


MONTHLY_MEAN_TEMPS_SQL = """
SELECT month, ((sum(temp_f10) / count(temp_f10)) / 10 - 32) * 5 / 9 AS mean_c, count(temp_f10) AS readings
FROM hourly_temps GROUP BY month
"""


def high_station_anomaly(df: DataFrame, above_m: float = 1500) -> DataFrame:
    """Station mean minus state mean for stations above ``above_m`` metres.

    One aggregation produces (sum, count) per station; the state totals are a
    window over those per-station rows, so the readings are shuffled once.
    The state mean covers every station of the state; the elevation filter
    comes last.
    """
    rows = df.select("station", "state", "elevation", "temp_f10").filter(F.col("temp_f10").isNotNull())
    per_station = rows.groupBy("station", "state").agg(
        F.sum("temp_f10").alias("s"), F.count("temp_f10").alias("n"), F.max("elevation").alias("elevation"))
    by_state = Window.partitionBy("state")
    with_state = (per_station
                  .withColumn("state_s", F.sum("s").over(by_state))
                  .withColumn("state_n", F.sum("n").over(by_state)))
    high = with_state.filter(F.col("elevation") > F.lit(float(above_m)))
    return high.select(
        "station", "state",
        mean_celsius_from_sum("s", "n").alias("station_mean_c"),
        mean_celsius_from_sum("state_s", "state_n").alias("state_mean_c"),
    ).withColumn("diff", F.col("station_mean_c") - F.col("state_mean_c"))


def high_station_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    return high_station_anomaly(readings(spark, folder))


HIGH_STATION_ANOMALY_SQL = """
WITH r AS (SELECT station, state, elevation, temp_f10 FROM hourly_temps WHERE temp_f10 IS NOT NULL),
st AS (SELECT station, state, max(elevation) AS elevation, ((sum(temp_f10) / count(temp_f10)) / 10 - 32) * 5 / 9 AS station_mean_c
       FROM r GROUP BY station, state),
sm AS (SELECT state, ((sum(temp_f10) / count(temp_f10)) / 10 - 32) * 5 / 9 AS state_mean_c FROM r GROUP BY state)
SELECT st.station, st.state, station_mean_c, state_mean_c, station_mean_c - state_mean_c AS diff
FROM st JOIN sm ON st.state = sm.state
WHERE st.elevation > 1500
"""


# ---------------------------------------------------------------- stations

def station_count(df: DataFrame) -> DataFrame:
    """Number of distinct station codes."""
    return df.agg(F.count_distinct("station").alias("stations"))


def station_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_count(readings(spark, folder))


STATION_COUNT_SQL = "SELECT count(DISTINCT station) AS stations FROM hourly_temps"


def northernmost_station(df: DataFrame) -> DataFrame:
    """The station at the greatest latitude (ties: smallest code)."""
    return extreme_row(df.select("station", "name", "latitude"),
                       [F.col("latitude").desc_nulls_last(), F.col("station").asc()])


def northernmost_station_job(spark: SparkSession, folder: str) -> DataFrame:
    return northernmost_station(readings(spark, folder))


NORTHERNMOST_STATION_SQL = """
SELECT station, name, latitude FROM hourly_temps
ORDER BY latitude DESC NULLS LAST, station LIMIT 1
"""


def state_with_most_stations(df: DataFrame) -> DataFrame:
    """The state with the most distinct stations (ties: smallest code)."""
    per_state = df.select("state", "station").distinct().groupBy("state").agg(
        F.count(F.lit(1)).alias("stations"))
    return extreme_row(per_state, [F.col("stations").desc(), F.col("state").asc()])


def state_with_most_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_with_most_stations(readings(spark, folder))


STATE_WITH_MOST_STATIONS_SQL = """
SELECT state, count(DISTINCT station) AS stations FROM hourly_temps
GROUP BY state ORDER BY stations DESC, state LIMIT 1
"""


def wide_states(df: DataFrame, degrees: float = 8) -> DataFrame:
    """States whose stations span more than ``degrees`` of longitude."""
    spans = df.groupBy("state").agg((F.max("longitude") - F.min("longitude")).alias("lon_span"))
    return spans.filter(F.col("lon_span") > F.lit(float(degrees)))


def wide_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return wide_states(readings(spark, folder))


WIDE_STATES_SQL = """
SELECT state, max(longitude) - min(longitude) AS lon_span FROM hourly_temps
GROUP BY state HAVING max(longitude) - min(longitude) > 8
"""


def station_directory(df: DataFrame) -> DataFrame:
    """Distinct (station, state, name) combinations, NULL name kept as a value."""
    return df.select("station", "state", "name").distinct()


def station_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_directory(readings(spark, folder))


STATION_DIRECTORY_SQL = "SELECT DISTINCT station, state, name FROM hourly_temps"


def station_name_features(df: DataFrame) -> DataFrame:
    """Text features of each distinct (station, name)."""
    names = df.select("station", "name").distinct()
    return names.select(
        "station", "name",
        F.lower("station").alias("station_lower"),
        F.length("name").cast("int").alias("name_length"),
        token_count("name").alias("name_words"),
        F.replace(F.col("name"), F.lit("A"), F.lit("4")).alias("name_a4"),
        prefix("station", 2).alias("code_prefix"),
    )


def station_name_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_name_features(readings(spark, folder))


STATION_NAME_FEATURES_SQL = """
SELECT station, name, lower(station) AS station_lower,
       CAST(length(name) AS INT) AS name_length,
       CAST(len(string_split(name, ' ')) AS INT) AS name_words,
       replace(name, 'A', '4') AS name_a4,
       substr(station, 1, 2) AS code_prefix
FROM (SELECT DISTINCT station, name FROM hourly_temps)
"""


# ---------------------------------------------------------------- counts

def cold_reading_count(df: DataFrame, state: str = "ND", below_c: float = -10) -> DataFrame:
    """Readings of one state strictly below ``below_c`` degrees C.

    Besides the exact Celsius test, a looser integer bound on ``temp_f10``
    is added so the Parquet scan can skip row groups.
    """
    f10_bound = int((below_c * 9 / 5 + 32) * 10) + 1
    rows = df.filter((F.col("state") == state) & (F.col("temp_f10") <= f10_bound))
    cold = rows.filter(f10_to_celsius("temp_f10") < F.lit(float(below_c)))
    return cold.agg(F.count(F.lit(1)).alias("readings"))


def cold_reading_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return cold_reading_count(readings(spark, folder))


COLD_READING_COUNT_SQL = """
SELECT count(*) AS readings FROM hourly_temps
WHERE state = 'ND' AND (temp_f10 / 10 - 32) * 5 / 9 < -10
"""


def readings_per_state(df: DataFrame) -> DataFrame:
    """Rows per state code, NULL temperatures and repeats included."""
    return df.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))


def readings_per_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return readings_per_state(readings(spark, folder))


READINGS_PER_STATE_SQL = "SELECT state, count(*) AS rows FROM hourly_temps GROUP BY state"


def temperature_extremes(df: DataFrame) -> DataFrame:
    """Lowest and highest Celsius reading; the conversion is increasing, so
    the extremes of ``temp_f10`` are converted."""
    ext = df.agg(F.min("temp_f10").alias("lo"), F.max("temp_f10").alias("hi"))
    return ext.select(f10_to_celsius("lo").alias("min_c"), f10_to_celsius("hi").alias("max_c"))


def temperature_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return temperature_extremes(readings(spark, folder))


TEMPERATURE_EXTREMES_SQL = """
SELECT min((temp_f10 / 10 - 32) * 5 / 9) AS min_c, max((temp_f10 / 10 - 32) * 5 / 9) AS max_c
FROM hourly_temps
"""


def weather_null_profile(df: DataFrame) -> DataFrame:
    """Total rows and NULL counts of temperature, elevation and name."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("temp_f10").isNull()).alias("null_temps"),
        F.count_if(F.col("elevation").isNull()).alias("null_elevation"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
    )


def weather_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return weather_null_profile(readings(spark, folder))


WEATHER_NULL_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE temp_f10 IS NULL) AS null_temps,
       count(*) FILTER (WHERE elevation IS NULL) AS null_elevation,
       count(*) FILTER (WHERE name IS NULL) AS null_name
FROM hourly_temps
"""


def reading_redeliveries(df: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Station hours delivered more than once, and whether copies disagree.

    Nearly every row is a group of its own, so counting copies before they are
    moved saves nothing.  Rows are moved once, the hours of a station's day
    together, and the number of tasks follows the number of rows, so each task
    holds only its share of the groups, however large the table is.

    A station's month has at most 744 hours.  Where it has more rows than a task
    should take, they are mostly copies: these are counted where they are read,
    and only the counts are moved.  So even a station hour re-delivered millions
    of times never sends its copies to one task.
    """
    day_key = ["station", "month", "day"]
    hour_key = [*day_key, "hour"]
    rows = df.count()
    tasks = max(1, math.ceil(rows / rows_per_task))
    # No more than a thousand months can each have over a thousandth of the rows.
    crowded = F.broadcast(df.groupBy("station", "month").count()
                          .where(F.col("count") > max(rows_per_task, rows // 1000)).select("station", "month"))

    def copies(readings: DataFrame) -> DataFrame:
        per_value = readings.groupBy(*hour_key, "temp_f10").agg(F.count(F.lit(1)).alias("n"))
        return per_value.groupBy(*hour_key).agg(
            F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("temp_values"))

    values = df.select(*hour_key, "temp_f10")
    usual = values.join(crowded, ["station", "month"], "left_anti").repartition(tasks, *day_key)
    per_hour = copies(usual).unionByName(copies(values.join(crowded, ["station", "month"], "left_semi")))
    return (per_hour.filter(F.col("copies") > 1)
            .withColumn("conflict", F.col("temp_values") > 1))


def reading_redeliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    return reading_redeliveries(readings(spark, folder))


READING_REDELIVERIES_SQL = """
SELECT station, month, day, hour, count(*) AS copies,
       count(DISTINCT temp_f10) + max(CASE WHEN temp_f10 IS NULL THEN 1 ELSE 0 END) AS temp_values,
       count(DISTINCT temp_f10) + max(CASE WHEN temp_f10 IS NULL THEN 1 ELSE 0 END) > 1 AS conflict
FROM hourly_temps GROUP BY station, month, day, hour HAVING count(*) > 1
"""


# ---------------------------------------------------------------- row-wise

def state_month_readings(df: DataFrame, state: str = "TX", month: int = 11) -> DataFrame:
    """Station, day, hour and Celsius of one state's readings in one month."""
    rows = df.filter((F.col("state") == state) & (F.col("month") == month))
    return rows.select("station", "day", "hour", f10_to_celsius("temp_f10").alias("temp_c"))


def state_month_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_month_readings(readings(spark, folder))


STATE_MONTH_READINGS_SQL = """
SELECT station, day, hour, (temp_f10 / 10 - 32) * 5 / 9 AS temp_c FROM hourly_temps
WHERE state = 'TX' AND month = 11
"""


def readings_with_state_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join to the state-name lookup, broadcast after a size check."""
    joined = join_lookup(df.select("state", "station", "month", "day", "hour", "temp_f10"),
                         names.select("state", "state_name"), "state", "inner")
    return joined.select("state", "state_name", "station", "month", "day", "hour",
                         f10_to_celsius("temp_f10").alias("temp_c"))


def readings_with_state_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return readings_with_state_names(readings(spark, folder), read_table_file(spark, folder, "state_names"))


READINGS_WITH_STATE_NAMES_SQL = """
SELECT h.state, s.state_name, h.station, h.month, h.day, h.hour,
       (h.temp_f10 / 10 - 32) * 5 / 9 AS temp_c
FROM hourly_temps h JOIN state_names s ON h.state = s.state
"""


def day_bucket_labels(df: DataFrame) -> DataFrame:
    """Each reading's day of month labelled '1-10' or '11-31'."""
    return df.select("station", "month", "day", "hour",
                     bucket_label("day", 10, "1-10", "11-31").alias("day_bucket"))


def day_bucket_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return day_bucket_labels(readings(spark, folder))


DAY_BUCKET_LABELS_SQL = """
SELECT station, month, day, hour, CASE WHEN day <= 10 THEN '1-10' ELSE '11-31' END AS day_bucket
FROM hourly_temps
"""


def complete_readings(df: DataFrame) -> DataFrame:
    """Readings with no NULL in any column, repeats kept."""
    return df.dropna(how="any")


def complete_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return complete_readings(readings(spark, folder))


COMPLETE_READINGS_SQL = """
SELECT * FROM hourly_temps
WHERE station IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
  AND temp_f10 IS NOT NULL AND flag IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND elevation IS NOT NULL AND state IS NOT NULL AND name IS NOT NULL
"""


def readings_zero_filled(df: DataFrame) -> DataFrame:
    """Readings with a missing temperature replaced by 0."""
    return df.select("station", "month", "day", "hour", "temp_f10").fillna({"temp_f10": 0})


def readings_zero_filled_job(spark: SparkSession, folder: str) -> DataFrame:
    return readings_zero_filled(readings(spark, folder))


READINGS_ZERO_FILLED_SQL = """
SELECT station, month, day, hour, coalesce(temp_f10, 0) AS temp_f10 FROM hourly_temps
"""


def station_coordinates(df: DataFrame) -> DataFrame:
    """State and coordinates under the names usa_state, gps_lat, gps_long."""
    return df.select("state", "latitude", "longitude").toDF("usa_state", "gps_lat", "gps_long")


def station_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_coordinates(readings(spark, folder))


STATION_COORDINATES_SQL = """
SELECT state AS usa_state, latitude AS gps_lat, longitude AS gps_long FROM hourly_temps
"""


def weather_to_fahrenheit(df: DataFrame) -> DataFrame:
    """Each reading in Celsius and converted back to Fahrenheit."""
    celsius = df.select("station", "month", "day", "hour", f10_to_celsius("temp_f10").alias("temp_c"))
    return celsius.withColumn("temp_f", celsius_to_fahrenheit("temp_c"))


def weather_to_fahrenheit_job(spark: SparkSession, folder: str) -> DataFrame:
    return weather_to_fahrenheit(readings(spark, folder))


WEATHER_TO_FAHRENHEIT_SQL = """
SELECT station, month, day, hour, (temp_f10 / 10 - 32) * 5 / 9 AS temp_c,
       ((temp_f10 / 10 - 32) * 5 / 9) * 9 / 5 + 32 AS temp_f
FROM hourly_temps
"""


def any_rows_preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, unchanged (which ones is left to the engine)."""
    return df.limit(n)


def any_rows_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return any_rows_preview(readings(spark, folder))


# ---------------------------------------------------------------- coverage and layout

HOURS_PER_YEAR = 365 * 24


def station_hour_coverage(df: DataFrame) -> DataFrame:
    """Per station: distinct hours with a reading and their share of the
    year's 8,760 hours, so means resting on few hours stand out.

    Re-deliveries of an hour count once; hours with a NULL temperature do not
    count, and a station without any reading has 0 hours.  Distinct station hours are found with map-side combine (copies
    collapse before the shuffle), then counted per station.
    """
    read = F.col("temp_f10").isNotNull()
    hours = df.select("station", F.when(read, F.struct("month", "day", "hour")).alias("h")).distinct()
    per_station = hours.groupBy("station").agg(F.count("h").alias("hours"))
    return per_station.withColumn("coverage", F.col("hours") / F.lit(float(HOURS_PER_YEAR)))


def station_hour_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_hour_coverage(readings(spark, folder))


STATION_HOUR_COVERAGE_SQL = """
SELECT station, count(DISTINCT (month, day, hour)) FILTER (WHERE temp_f10 IS NOT NULL) AS hours,
       count(DISTINCT (month, day, hour)) FILTER (WHERE temp_f10 IS NOT NULL) / 8760.0 AS coverage
FROM hourly_temps GROUP BY station
"""


def state_month_matrix(df: DataFrame) -> DataFrame:
    """Mean Celsius per state as one row with a column per month (m1 .. m12).

    A pivot over the twelve fixed months, written as conditional sums and
    counts in one aggregation: a single shuffle of per-task partials (a
    ``pivot`` call would plan two aggregations).
    """
    rows = df.filter(F.col("temp_f10").isNotNull()).select("state", "month", "temp_f10")
    aggs = []
    for m in range(1, 13):
        in_month = F.when(F.col("month") == m, F.col("temp_f10"))
        aggs += [F.sum(in_month).alias(f"s{m}"), F.count(in_month).alias(f"n{m}")]
    wide = rows.groupBy("state").agg(*aggs)
    return wide.select("state", *[mean_celsius_from_sum(f"s{m}", f"n{m}").alias(f"m{m}") for m in range(1, 13)])


def state_month_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_month_matrix(readings(spark, folder))


STATE_MONTH_MATRIX_SQL = "SELECT state, " + ", ".join(
    f"((sum(temp_f10) FILTER (WHERE month = {m}) / count(temp_f10) FILTER (WHERE month = {m})) / 10 - 32) * 5 / 9"
    f" AS m{m}" for m in range(1, 13)
) + " FROM hourly_temps WHERE temp_f10 IS NOT NULL GROUP BY state"


# Days before each month in a 365-day year (the readings carry no year).
DAYS_BEFORE_MONTH = (0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334)


def hour_of_year(month: str = "month", day: str = "day", hour: str = "hour") -> Column:
    """0-based hour of a 365-day year; ``hour`` runs 1-24."""
    offsets = F.array(*[F.lit(d) for d in DAYS_BEFORE_MONTH])
    day_index = F.try_element_at(offsets, F.col(month)) + F.col(day) - 1
    return (day_index * 24 + F.col(hour) - 1).cast("int")


def station_gap_runs(df: DataFrame) -> DataFrame:
    """Per station: hours with a reading and the longest run of consecutive
    hours without one, the year's start and end included.

    Re-delivered hours collapse map-side first (distinct station hours), so a
    window over one station never holds more than the year's 8,760 rows and
    one for its hours without a reading.  A station without any reading has 0
    hours and a gap of the whole year.
    """
    read = F.col("temp_f10").isNotNull()
    hours = df.select("station", F.when(read, hour_of_year()).alias("h")).distinct()
    by_station = Window.partitionBy("station").orderBy("h")
    gaps = hours.select(
        "station", "h",
        (F.col("h") - F.coalesce(F.lag("h").over(by_station), F.lit(-1)) - 1).alias("gap_before"),
        F.when(F.lead("h").over(by_station).isNull(), F.lit(HOURS_PER_YEAR - 1) - F.col("h"))
         .otherwise(F.lit(0)).alias("gap_after"),
    )
    return gaps.groupBy("station").agg(
        F.count("h").alias("hours"),
        F.coalesce(F.greatest(F.max("gap_before"), F.max("gap_after")), F.lit(HOURS_PER_YEAR)).cast("int")
         .alias("longest_gap"),
    )


def station_gap_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return station_gap_runs(readings(spark, folder))


STATION_GAP_RUNS_SQL = """
WITH h AS (SELECT DISTINCT station,
                  CAST(([0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][month] + day - 1) * 24 + hour - 1 AS INT) AS h
           FROM hourly_temps WHERE temp_f10 IS NOT NULL),
g AS (SELECT station, h,
             h - coalesce(lag(h) OVER (PARTITION BY station ORDER BY h), -1) - 1 AS gap_before,
             CASE WHEN lead(h) OVER (PARTITION BY station ORDER BY h) IS NULL THEN 8759 - h ELSE 0 END AS gap_after
      FROM h)
SELECT station, count(*) AS hours, CAST(greatest(max(gap_before), max(gap_after)) AS INT) AS longest_gap
FROM g GROUP BY station
UNION ALL
SELECT station, 0, 8760 FROM hourly_temps GROUP BY station HAVING count(temp_f10) = 0
"""
