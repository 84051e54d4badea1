"""Questions about when sensor events happened, whatever the order they arrive in.

A stream keeps every different reading once: its keyed state remembers all
readings, so one sent again is dropped however late, and the file sink makes the
result exactly-once across restarts.  Windows and as-of joins then read the kept
events by their own time, so arrival order and micro-batches cannot matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.streaming.sensors import _VALID_SQL, decode_sensor_events
from kestrel.streaming.words import read_table_stream, write_stream_files

READING_SCHEMA = "cust_id bigint, ts timestamp, temperature double"
EVENT_SCHEMA = "cust_id bigint, ts timestamp, event_type string, temperature double"


def temperature_readings(events: DataFrame) -> DataFrame:
    """Temperature updates that carry a value."""
    return events.where((F.col("event_type") == "temp_update") & F.col("temperature").isNotNull())


def keep_distinct(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append the different rows of ``stream`` to ``path`` until the available input is consumed.

    A later call with the same folders goes on where the last one stopped.
    """
    write_stream_files(stream.dropDuplicates(), path, checkpoint).awaitTermination()


def keep_events(lines: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """The different events of a stream of sensor lines, kept below ``path``, timed to the nearest microsecond."""
    ts = F.timestamp_micros(F.round(F.col("epoch_s") * 1e6).cast("long"))
    events = decode_sensor_events(lines, keep_epoch=True).withColumn("ts", ts)
    keep_distinct(events.select("cust_id", "ts", "event_type", "temperature"), path, checkpoint)
    return lines.sparkSession.read.schema(EVENT_SCHEMA).parquet(path)


def window_summary(readings: DataFrame, minutes: int = 5) -> DataFrame:
    """Number, mean, lowest and highest temperature per customer and window of event time."""
    start = F.window("ts", f"{minutes} minutes")["start"]
    return readings.groupBy("cust_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temp"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))


def sensor_five_minute_temps(lines: DataFrame, path: str, checkpoint: str, minutes: int = 5) -> DataFrame:
    """Temperatures per customer in windows of event time, over a stream of sensor lines.

    Different readings are kept below ``path``.  Late ones count in the window of
    their own time and none is dropped; a reading sent again counts once.
    """
    readings = temperature_readings(decode_sensor_events(lines)).select("cust_id", "ts", "temperature")
    keep_distinct(readings, path, checkpoint)
    return window_summary(lines.sparkSession.read.schema(READING_SCHEMA).parquet(path), minutes)


def sensor_five_minute_temps_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_five_minute_temps(read_table_stream(spark, folder, "sensor_feed"), scratch_path(spark, "readings"),
                                    scratch_path(spark, "readings-checkpoint"))


_EVENTS_SQL = f"""
SELECT cust_id, make_timestamp(CAST(floor(epoch_s * 1000000) AS BIGINT)) AS ts, event_type, temperature FROM ({_VALID_SQL})
"""

SENSOR_FIVE_MINUTE_TEMPS_SQL = f"""
SELECT cust_id, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start, count(*) AS readings,
       avg(temperature) AS mean_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM (SELECT DISTINCT cust_id, ts, temperature FROM ({_EVENTS_SQL})
      WHERE event_type = 'temp_update' AND temperature IS NOT NULL) GROUP BY ALL
"""


def alarm_context(events: DataFrame) -> DataFrame:
    """Each alarm with the customer's latest reading at or before it; NULL where there is none.

    Readings and alarms are sorted together within each customer's hour, and the last
    reading seen is carried along.  An alarm before the first reading of its hour takes
    the last one of the hours before, which are one row each.  So a customer with most of
    the events is spread over many tasks, and nothing is paired.
    """
    readings = temperature_readings(events).select("cust_id", "ts", F.struct("ts", "temperature").alias("reading"),
                                                   F.lit(0).alias("is_alarm"))
    alarms = events.where(F.col("event_type") == "alarm").select("cust_id", "ts").distinct().select(
        "cust_id", "ts", F.lit(None).cast(readings.schema["reading"].dataType).alias("reading"), F.lit(1).alias("is_alarm"))
    both = readings.unionByName(alarms).withColumn("hour", F.date_trunc("hour", "ts"))
    so_far = (Window.partitionBy("cust_id", "hour").orderBy("ts", "is_alarm", "reading")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("cust_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("cust_id", "hour").agg(F.max("reading").alias("last_reading")).select(
        "cust_id", "hour", F.last("last_reading", ignorenulls=True).over(earlier).alias("carried"))
    seen = both.withColumn("seen", F.last("reading", ignorenulls=True).over(so_far)).where("is_alarm = 1")
    found = F.coalesce("seen", "carried")
    return seen.join(hours, ["cust_id", "hour"]).select(
        "cust_id", F.col("ts").alias("alarm_ts"), found["ts"].alias("reading_ts"), found["temperature"].alias("temperature"))


def alarm_context_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the different sensor events of the stream, then show what came before each alarm."""
    return alarm_context(keep_events(read_table_stream(spark, folder, "sensor_feed"), scratch_path(spark, "events"),
                                     scratch_path(spark, "events-checkpoint")))


_ROUNDED_EVENTS_SQL = f"""
SELECT cust_id, make_timestamp(CAST(round(epoch_s * 1000000) AS BIGINT)) AS ts, event_type, temperature FROM ({_VALID_SQL})
"""

ALARM_CONTEXT_SQL = f"""
WITH e AS ({_ROUNDED_EVENTS_SQL}),
r AS (SELECT cust_id, ts, max(temperature) AS temperature FROM e
      WHERE event_type = 'temp_update' AND temperature IS NOT NULL GROUP BY ALL)
SELECT a.cust_id, a.ts AS alarm_ts, r.ts AS reading_ts, r.temperature
FROM (SELECT DISTINCT cust_id, ts FROM e WHERE event_type = 'alarm') a
ASOF LEFT JOIN r ON a.cust_id = r.cust_id AND a.ts >= r.ts
"""


def sensor_outages(events: DataFrame, minutes: float = 15) -> DataFrame:
    """Every time a customer's readings stopped for more than ``minutes``.

    The last reading counts too if the feed, whoever sent its last event, went on for
    longer than that.  Readings are put in order within each customer's hour; the last of
    an hour is followed by the first of the next hour that has any.
    """
    readings = temperature_readings(events).select("cust_id", "ts", F.date_trunc("hour", "ts").alias("hour")).distinct()
    hours = readings.groupBy("cust_id", "hour").agg(F.min("ts").alias("first_ts")).select(
        "cust_id", "hour", F.lead("first_ts").over(Window.partitionBy("cust_id").orderBy("hour")).alias("next_hour_ts"))
    following = F.lead("ts").over(Window.partitionBy("cust_id", "hour").orderBy("ts"))
    silent = readings.withColumn("next_ts", following).join(hours, ["cust_id", "hour"]).select(
        "cust_id", F.col("ts").alias("silent_from"), F.coalesce("next_ts", "next_hour_ts").alias("silent_until"))
    feed_end = events.agg(F.max("ts")).scalar()
    micros = F.unix_micros(F.coalesce("silent_until", feed_end)) - F.unix_micros("silent_from")
    return silent.withColumn("silence_s", micros / 1e6).where(F.col("silence_s") > minutes * 60)


def sensor_outages_from_stream(lines: DataFrame, path: str, checkpoint: str, minutes: float = 15) -> DataFrame:
    """``sensor_outages`` over a stream of sensor lines, whose different events are kept below ``path``.

    After a restart with the same folders the stream goes on where it stopped.  An outage that
    late or new readings end or split is corrected, since all kept events are read again.
    """
    return sensor_outages(keep_events(lines, path, checkpoint), minutes)


def sensor_outages_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_outages_from_stream(read_table_stream(spark, folder, "sensor_feed"), scratch_path(spark, "outage-events"),
                                      scratch_path(spark, "outage-events-checkpoint"))


SENSOR_OUTAGES_SQL = f"""
WITH e AS ({_ROUNDED_EVENTS_SQL}),
r AS (SELECT DISTINCT cust_id, ts FROM e WHERE event_type = 'temp_update' AND temperature IS NOT NULL),
g AS (SELECT cust_id, ts AS silent_from, lead(ts) OVER (PARTITION BY cust_id ORDER BY ts) AS silent_until FROM r)
SELECT *, (epoch_us(coalesce(silent_until, (SELECT max(ts) FROM e))) - epoch_us(silent_from)) / 1e6 AS silence_s
FROM g WHERE silence_s > 900
"""
