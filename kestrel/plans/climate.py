"""Longer views of the station readings: gaps filled, zones, heat waves, elevation, data quality.

Input rows are those of ``hourly_temps``.  Jobs and ``*_SQL`` constants follow
the same conventions as ``kestrel.plans.weather``.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.temperature import f10_to_celsius, mean_celsius_from_sum
from kestrel.operators.relational import join_lookup, join_on
from kestrel.plans.weather import readings
from kestrel.session import scratch_path
from kestrel.sources.tables import inline_table

EARTH_KM = 6371.0
STATION_HOUR = ["station", "month", "day", "hour"]
HOUR = ["month", "day", "hour"]
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
# Completeness codes of a reading and what they mean.
FLAG_MEANINGS = [("C", "complete"), ("S", "standard"), ("R", "representative"), ("P", "provisional"), ("Q", "quasi-normal")]


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- missing hours

def station_positions(df: DataFrame) -> DataFrame:
    """Every station at the smallest latitude and longitude of its rows."""
    return df.groupBy("station").agg(F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"))


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance on a sphere by the haversine formula, rounded to metres."""
    lat, lon, other_lat, other_lon = map(F.radians, (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def near_stations(positions: DataFrame, within_km: float) -> DataFrame:
    """All ordered pairs of stations at most ``within_km`` apart: ``station``, ``other``, ``distance_km``.

    Stations are put in cubes whose edge is that distance, so a pair lies in
    the same or in adjoining cubes, also at the poles and across the date line.
    """
    edge = within_km * 1.001 / EARTH_KM
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    placed = positions.select("*", *[F.floor(axis / edge).alias(f"cube{k}") for k, axis in enumerate(axes)])
    steps = F.array(*[F.struct(*[F.lit(step).alias(f"step{k}") for k, step in enumerate(steps)])
                      for steps in product((-1, 0, 1), repeat=3)])
    around = placed.select("station", "latitude", "longitude", *[f"cube{k}" for k in range(3)], F.inline(steps))
    around = around.select("station", "latitude", "longitude", *[(F.col(f"cube{k}") + F.col(f"step{k}")).alias(f"cube{k}")
                                                                 for k in range(3)])
    others = placed.select(F.col("station").alias("other"), F.col("latitude").alias("other_lat"),
                           F.col("longitude").alias("other_lon"), *[f"cube{k}" for k in range(3)])
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_lat"), F.col("other_lon"))
    pairs = around.join(others, [f"cube{k}" for k in range(3)]).where("station != other")
    return pairs.select("station", "other", distance.alias("distance_km")).where(F.col("distance_km") <= within_km)


def nearby_first(positions: DataFrame, within_km: float, first: int) -> DataFrame:
    """Pairs of stations with their ``place``: 1 for the nearest other station, and so on.

    A station has all others up to ``within_km`` or, if there are none, the ``first`` nearest
    of all.  It also has itself, at place 0 and a distance below all others.
    """
    nearest_first = Window.partitionBy("station").orderBy("distance_km", "other")
    near = near_stations(positions, within_km).withColumn("place", F.row_number().over(nearest_first))
    near = _stored(near, "near-stations")
    others = positions.select(F.col("station").alias("other"), F.col("latitude").alias("other_lat"),
                              F.col("longitude").alias("other_lon"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_lat"), F.col("other_lon"))
    remote = positions.join(near, "station", "left_anti").join(others, F.col("station") != F.col("other")).select(
        "station", "other", distance.alias("distance_km"))
    remote = remote.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= first)
    own = positions.select("station", F.col("station").alias("other"), F.lit(-1.0).alias("distance_km"), F.lit(0).alias("place"))
    return near.unionByName(remote).unionByName(own)


def missing_hours_infill(df: DataFrame, within_km: float = 250.0, first: int = 4) -> DataFrame:
    """Every station hour without a reading, estimated by the nearest other station that has one.

    The ``first`` nearest stations fill nearly all hours, so only they are asked at
    first, together with the station itself: an hour that another of its own rows
    fills is not missing.  The hours left are compared with the stations up to
    ``within_km``, then with all readings of that hour; both take only the readings of
    the hours of the year that are still open.  An hour that no station has stays
    without an estimate.
    """
    def known(rows: DataFrame) -> DataFrame:
        hours = rows.where("temp_f10 IS NOT NULL").groupBy(*STATION_HOUR).agg(
            F.sum("temp_f10").alias("temp_sum"), F.count("temp_f10").alias("n"))
        return hours.select(F.col("station").alias("other"), *HOUR, mean_celsius_from_sum("temp_sum", "n").alias("temp_c"))

    def known_at(open_hours: DataFrame) -> DataFrame:
        # A year has no more than 8,784 hours, however many readings there are.
        return known(df.join(F.broadcast(open_hours.select(*HOUR).distinct()), HOUR, "left_semi"))

    def nearest(candidates: DataFrame) -> DataFrame:
        best = F.when(F.col("temp_c").isNotNull(), F.struct("distance_km", "other", "temp_c"))
        return candidates.groupBy(*STATION_HOUR).agg(F.min(best).alias("best"))

    positions = _stored(station_positions(df), "station-positions")
    neighbours = _stored(nearby_first(positions, within_km, first), "neighbours")
    # Rows without a station or time match no others, so their readings are counted here.
    unplaced = " OR ".join(f"{key} IS NULL" for key in STATION_HOUR)
    gaps = df.where(f"temp_f10 IS NULL OR {unplaced}").groupBy(*STATION_HOUR).agg(F.count("temp_f10").alias("n")).where("n = 0")
    asked = gaps.select(*STATION_HOUR).join(neighbours.where(F.col("place") <= first), "station", "left")
    # Stored before they are ranked: tasks that also hold all readings have no second sort to keep in memory.
    answers = _stored(asked.join(known(df), ["other", *HOUR], "left"), "answers")
    missing = _stored(nearest(answers).where("best IS NULL OR best.other != station"), "missing-hours")

    left = missing.where("best IS NULL").select(*STATION_HOUR)
    asked = left.join(neighbours.where(F.col("place") > first), "station")
    close = _stored(nearest(asked.join(known_at(asked), ["other", *HOUR])), "close-neighbours")
    rest = left.join(close, STATION_HOUR, "left_anti").join(positions, "station")
    other_place = positions.select(F.col("station").alias("other"), F.col("latitude").alias("other_lat"),
                                   F.col("longitude").alias("other_lon"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_lat"), F.col("other_lon"))
    far = nearest(rest.join(known_at(rest).join(other_place, "other"), HOUR).withColumn("distance_km", distance))
    filled = missing.where("best IS NOT NULL").unionByName(left.join(close.unionByName(far), STATION_HOUR, "left"))
    return filled.select(*STATION_HOUR, F.col("best.other").alias("neighbour"), "best.distance_km", "best.temp_c")


def missing_hours_infill_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_hours_infill(readings(spark, folder))


MISSING_HOURS_INFILL_SQL = """
WITH h AS (SELECT station, month, day, hour, avg((temp_f10 / 10 - 32) * 5 / 9) AS temp_c
           FROM hourly_temps GROUP BY ALL),
p AS (SELECT station, radians(min(latitude)) AS lat, radians(min(longitude)) AS lon FROM hourly_temps GROUP BY station),
c AS (SELECT m.station, m.month, m.day, m.hour, k.station AS neighbour, k.temp_c,
             CASE WHEN k.station IS NOT NULL THEN round(2 * 6371 * asin(sqrt(least(1,
               pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))), 3) END AS distance_km
      FROM h m JOIN p a ON a.station = m.station
      LEFT JOIN (h k JOIN p b ON b.station = k.station)
        ON k.month = m.month AND k.day = m.day AND k.hour = m.hour AND k.temp_c IS NOT NULL
      WHERE m.temp_c IS NULL)
SELECT station, month, day, hour, neighbour, distance_km, temp_c FROM c
QUALIFY row_number() OVER (PARTITION BY station, month, day, hour ORDER BY distance_km, neighbour) = 1
"""


# ---------------------------------------------------------------- climate zones

def yearly_profiles(df: DataFrame) -> DataFrame:
    """Per station the twelve monthly means in Celsius, NULL unless every month has a reading."""
    months = df.groupBy("station", "month").agg(F.sum("temp_f10").alias("temp_sum"), F.count("temp_f10").alias("n"))
    month = F.struct("month", mean_celsius_from_sum("temp_sum", "n").alias("mean_c"))
    means = months.groupBy("station").agg(F.sort_array(F.collect_list(F.when(F.col("n") > 0, month))).alias("means"))
    return means.select("station", F.when(F.size("means") == 12, F.col("means.mean_c")).alias("profile"))


def distances_to(centres: list[list[float]]) -> Column:
    """Euclidean distances from ``profile`` to each of a few centres, as an array."""
    return F.array(*[F.sqrt(sum(((F.get("profile", F.lit(m)) - F.lit(value)) ** 2 for m, value in enumerate(centre)), F.lit(0.0)))
                     for centre in centres])


def first_centres(profiles: DataFrame, k: int) -> list[list[float]]:
    """``k`` different profiles far from each other, or all if there are fewer: each is the
    farthest from those before it."""
    start = profiles.orderBy("profile").first()
    centres = [list(start["profile"])] if start else []
    while centres and len(centres) < k:
        gap = F.array_min(distances_to(centres))
        farthest = profiles.select("profile", gap.alias("gap")).orderBy(F.desc("gap"), "profile").first()
        if farthest["gap"] == 0:
            break
        centres.append(list(farthest["profile"]))
    return centres


def climate_zones(df: DataFrame, k: int = 5, slack: float = 0.01) -> DataFrame:
    """Stations grouped by their yearly course of temperature, zone 1 the warmest.

    Every step assigns the stations to the nearest centre and moves the centres to the
    mean of their members, until no station is more than ``slack`` farther from its own
    centre than from another.  The driver sees ``k`` centres per step.  Stations
    without a reading in some month have neither zone nor distance.
    """
    stations = _stored(yearly_profiles(df), "profiles")
    profiles = stations.where("profile is not null")
    centres = first_centres(profiles, k)
    while centres:
        near = distances_to(centres)
        zoned = profiles.select("station", "profile", (F.array_position(near, F.array_min(near)) - 1).cast("int").alias("place"))
        means = [F.round(F.avg(F.get("profile", F.lit(m))), 9).alias(f"m{m}") for m in range(12)]
        found = {row["place"]: list(row)[1:] for row in zoned.groupBy("place").agg(*means).collect()}
        if len(found) < len(centres):  # an empty zone starts again at the station that fits its own worst
            worst = profiles.orderBy(F.desc(F.array_min(near)), "profile").first()["profile"]
            empty = min(set(range(len(centres))) - found.keys())
            centres = [found.get(place, centre) for place, centre in enumerate(centres)]
            centres[empty] = list(worst)
            continue
        moved = [found[place] for place in range(len(centres))]
        own = F.get(distances_to(moved), F.col("place"))
        if zoned.where(own > (1 + slack) * F.array_min(distances_to(moved))).isEmpty():
            break
        centres = moved
    if not centres:
        return stations.select("station", F.lit(None).cast("int").alias("zone"), F.lit(None).cast("double").alias("distance"))
    warmest_first = sorted(range(len(moved)), key=lambda place: (-math.fsum(moved[place]), place))
    zone = F.get(F.array(*[F.lit(warmest_first.index(place) + 1) for place in range(len(moved))]), F.col("place"))
    zones = zoned.select(F.col("station").alias("member"), zone.alias("zone"), own.alias("distance"))
    return stations.join(zones, F.col("station") == F.col("member"), "left").select("station", "zone", "distance")


def climate_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    return climate_zones(readings(spark, folder))


# ---------------------------------------------------------------- heat waves

def day_of_year(month: str, day: str) -> Column:
    """Day 1 to 365 of a year without a leap day; NULL for dates it does not have."""
    before = F.array(*[F.lit(sum(MONTH_DAYS[:m])) for m in range(12)])
    lengths = F.array(*[F.lit(days) for days in MONTH_DAYS])
    place = F.col(month) - 1
    return F.when(F.col(day).between(1, F.get(lengths, place)), F.get(before, place) + F.col(day))


def heat_waves(df: DataFrame, min_days: int = 3, hot_c: float = 30.0) -> DataFrame:
    """Runs of at least ``min_days`` days on which a station reached ``hot_c``.

    Days are reduced to their highest reading first, so a station has at most 365
    rows to put in order.  A run's days all lie equally far from their rank.
    """
    days = df.groupBy("station", "month", "day").agg(F.max("temp_f10").alias("peak"))
    days = days.withColumn("year_day", day_of_year("month", "day")).where(
        F.col("year_day").isNotNull() & (f10_to_celsius("peak") >= hot_c))
    rank = F.row_number().over(Window.partitionBy("station").orderBy("year_day"))
    date = F.struct("year_day", "month", "day")
    waves = days.withColumn("run", F.col("year_day") - rank).groupBy("station", "run").agg(
        F.min(date).alias("start"), F.max(date).alias("end"), F.count(F.lit(1)).cast("int").alias("days"),
        F.max("peak").alias("peak"))
    return waves.where(F.col("days") >= min_days).select(
        "station", F.col("start.month").alias("start_month"), F.col("start.day").alias("start_day"),
        F.col("end.month").alias("end_month"), F.col("end.day").alias("end_day"), "days", f10_to_celsius("peak").alias("peak_c"))


def heat_waves_job(spark: SparkSession, folder: str) -> DataFrame:
    return heat_waves(readings(spark, folder))


HEAT_WAVES_SQL = """
WITH d AS (SELECT station, try_cast(printf('2001-%02d-%02d', month, day) AS DATE) AS date, max(temp_f10) AS peak
           FROM hourly_temps GROUP BY ALL HAVING date IS NOT NULL AND (max(temp_f10) / 10 - 32) * 5 / 9 >= 30),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INT) AS run FROM d)
SELECT station, CAST(month(min(date)) AS INT) AS start_month, CAST(day(min(date)) AS INT) AS start_day,
       CAST(month(max(date)) AS INT) AS end_month, CAST(day(max(date)) AS INT) AS end_day,
       CAST(count(*) AS INT) AS days, (max(peak) / 10 - 32) * 5 / 9 AS peak_c
FROM r GROUP BY station, run HAVING count(*) >= 3
"""


# ---------------------------------------------------------------- elevation

def elevation_effect(df: DataFrame) -> DataFrame:
    """How much colder a month gets with elevation and with distance from the equator.

    Readings are reduced to one mean per station and month, then a plane is fitted
    through the stations of each month by least squares, from variances and covariances
    that Spark merges across tasks.  Stations without an elevation are left out.  The
    coefficients are NULL where the stations do not determine them.
    """
    months = df.groupBy("station", "month").agg(
        F.sum("temp_f10").alias("total"), F.count("temp_f10").alias("readings"),
        F.min("latitude").alias("latitude"), F.min("elevation").alias("elevation"))
    places = months.groupBy("station").agg(F.abs(F.min("latitude")).alias("degrees"), (F.min("elevation") / 1000).alias("km"))
    means = months.where("readings > 0").select("station", "month", mean_celsius_from_sum("total", "readings").alias("mean_c"))
    moments = means.join(places.where("km IS NOT NULL"), "station").groupBy("month").agg(
        F.count(F.lit(1)).alias("stations"), F.avg("mean_c").alias("c"), F.avg("degrees").alias("d"), F.avg("km").alias("k"),
        F.var_pop("degrees").alias("dd"), F.var_pop("km").alias("kk"), F.covar_pop("degrees", "km").alias("dk"),
        F.covar_pop("degrees", "mean_c").alias("dc"), F.covar_pop("km", "mean_c").alias("kc"))
    dd, kk, dk, dc, kc = (F.col(name) for name in ("dd", "kk", "dk", "dc", "kc"))
    area = dd * kk - dk * dk  # zero, but for rounding, when all stations lie on one line
    fitted = moments.withColumn("area", F.when((F.col("stations") > 2) & (area > 1e-12 * dd * kk), area)).select(
        "*", ((kk * dc - dk * kc) / F.col("area")).alias("per_degree_c"), ((dd * kc - dk * dc) / F.col("area")).alias("per_km_c"))
    base = F.col("c") - F.col("per_degree_c") * F.col("d") - F.col("per_km_c") * F.col("k")
    return fitted.select("month", "stations", base.alias("base_c"), "per_degree_c", "per_km_c")


def elevation_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    return elevation_effect(readings(spark, folder))


# Regressing on what elevation leaves unexplained gives the coefficient of latitude, and the other way round.
ELEVATION_EFFECT_SQL = """
WITH p AS (SELECT station, abs(min(latitude)) AS d, min(elevation) / 1000 AS k FROM hourly_temps GROUP BY station HAVING k IS NOT NULL),
m AS (SELECT station, month, (avg(temp_f10) / 10 - 32) * 5 / 9 AS c FROM hourly_temps WHERE temp_f10 IS NOT NULL GROUP BY ALL),
f AS (SELECT month, count(*) AS n, avg(c) AS c, avg(d) AS d, avg(k) AS k, regr_slope(c, k) AS ck, regr_slope(c, d) AS cd,
             regr_slope(d, k) AS dk, regr_slope(k, d) AS kd, corr(d, k) AS r FROM m JOIN p USING (station) GROUP BY month),
b AS (SELECT *, CASE WHEN n > 2 AND 1 - r * r > 1e-12 THEN (cd - ck * kd) / (1 - dk * kd) END AS per_degree_c,
             CASE WHEN n > 2 AND 1 - r * r > 1e-12 THEN (ck - cd * dk) / (1 - dk * kd) END AS per_km_c FROM f)
SELECT month, n AS stations, c - per_degree_c * d - per_km_c * k AS base_c, per_degree_c, per_km_c FROM b
"""


# ---------------------------------------------------------------- data quality

def reading_quality_report(df: DataFrame, meanings: list[tuple[str, str]] = FLAG_MEANINGS) -> DataFrame:
    """Readings, missing values and share of all rows per state and completeness code, with the code's meaning.

    Codes that are not on the list, and readings without one, keep their row.
    """
    counts = df.groupBy("state", "flag").agg(
        F.count("temp_f10").alias("readings"), F.count_if(F.col("temp_f10").isNull()).alias("missing"))
    rows = F.col("readings") + F.col("missing")
    shares = counts.withColumn("share", rows / F.sum(rows).over(Window.partitionBy("state")))
    codes = inline_table(df.sparkSession, meanings, "code string, meaning string")
    return join_on(shares, codes, "flag", "code", "left").select(
        "state", "flag", "code", "meaning", "readings", "missing", "share")


def reading_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reading_quality_report(readings(spark, folder))


READING_QUALITY_REPORT_SQL = """
WITH c AS (SELECT state, flag, count(temp_f10) AS readings, count(*) - count(temp_f10) AS missing FROM hourly_temps GROUP BY ALL)
SELECT state, flag, code, meaning, readings, missing, (readings + missing) / sum(readings + missing) OVER (PARTITION BY state) AS share
FROM c LEFT JOIN (VALUES ('C', 'complete'), ('S', 'standard'), ('R', 'representative'), ('P', 'provisional'),
                         ('Q', 'quasi-normal')) m(code, meaning) ON flag = code
"""


def suspect_readings(df: DataFrame, sigmas: float = 3) -> DataFrame:
    """Readings more than ``sigmas`` standard deviations from their station's mean of the month.

    Sums of the raw integers are taken first, so equal readings deviate by exactly
    nothing.  They are joined back to the readings rather than spread over a window: a
    station with most of the rows is never gathered in one task.
    """
    t = F.col("temp_f10")
    taken = df.where(t.isNotNull())
    usual = taken.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(t.cast("long")).alias("total"), F.sum(t.cast("long") * t).alias("squares"))
    n, total = F.col("n"), F.col("total")
    whole = "decimal(19,0)"
    spread = (n.cast(whole) * F.col("squares").cast(whole) - total.cast(whole) * total.cast(whole)).cast("double")
    usual = usual.select("station", "month", "n", "total", spread.alias("spread"))  # n * (n - 1) times the variance
    away = (n * t - total).cast("double")  # n times the deviation
    far = join_lookup(taken, usual, ["station", "month"]).where(
        away * away * (n - 1) > float(sigmas) ** 2 * n * F.col("spread"))
    return far.select("station", "month", "day", "hour", f10_to_celsius("temp_f10").alias("temp_c"),
                      mean_celsius_from_sum("total", "n").alias("mean_c"),
                      (F.sqrt(F.col("spread") / n / (n - 1)) / 18).alias("sd_c"))


def suspect_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return suspect_readings(readings(spark, folder))


SUSPECT_READINGS_SQL = """
WITH t AS (SELECT station, month, day, hour, (temp_f10 / 10 - 32) * 5 / 9 AS temp_c FROM hourly_temps WHERE temp_f10 IS NOT NULL)
SELECT *, avg(temp_c) OVER m AS mean_c, stddev_samp(temp_c) OVER m AS sd_c FROM t
WINDOW m AS (PARTITION BY station, month) QUALIFY abs(temp_c - mean_c) > 3 * sd_c AND sd_c > 1e-9
"""
