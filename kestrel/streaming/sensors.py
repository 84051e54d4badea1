"""Decoding and summarising a JSON-lines sensor stream.

Each line is one JSON object with ``ts`` (epoch seconds, fractional),
``event_type`` (``temp_update``, ``alarm``, others kept as written),
``cust_id`` (integer) and, on readings, ``temperature``.  Decoding uses a
declared schema; a line that is not such an object goes to a quarantine with
its text.  The decode is a pure column transformation, so it serves both the
stream and batch replays of the same lines.

The streaming job writes each micro-batch's decoded rows and quarantined
lines below folders named by batch id; a replayed batch overwrites its own
folders, so a restart from the checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timefmt import (DEFAULT_ORIGIN_EPOCH, elapsed_seconds, epoch_to_timestamp, floor_div,
                                       format_epoch_minutes, timestamp_to_epoch)
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table_file
from kestrel.streaming.words import read_table_stream, run_counts_to_latest

SENSOR_JSON_SCHEMA = "ts double, event_type string, cust_id bigint, temperature double, _corrupt string"
DECODED_SCHEMA = "ts timestamp, event_type string, cust_id bigint, temperature double"


def _parsed(value: Column) -> Column:
    return F.from_json(value, SENSOR_JSON_SCHEMA,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})


def _one_event(value: Column) -> Column:
    """True when the text is one JSON object with a number ``ts`` and a string ``event_type``.

    Inside an array, text behind the object is a syntax error and a second
    object a second element; the plain parser would stop after the first.
    """
    array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(array, path, "variant"))

    return (kind("$[0].ts").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)") & (kind("$[0].event_type") == "STRING")
            & F.try_variant_get(array, "$[1]", "variant").isNull())


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add the parsed fields (``ts``, ``event_type``, ``cust_id``,
    ``temperature``, ``_corrupt``) and ``valid``.

    The JSON parser runs once per line: its struct is unpacked with
    ``inline_outer(array(...))``, which later filters cannot be pushed below.
    """
    parsed = lines.select("*", F.inline_outer(F.array(_parsed(F.col("value")))))
    valid = (_one_event(F.col("value")) & F.col("_corrupt").isNull() & F.col("ts").isNotNull()
             & F.col("event_type").isNotNull() & F.col("cust_id").isNotNull())
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def decode_sensor_events(lines: DataFrame, keep_epoch: bool = False) -> DataFrame:
    """Valid lines as typed events: ts (UTC timestamp), event_type, cust_id, temperature."""
    cols = [epoch_to_timestamp(F.col("ts")).alias("ts"), "event_type", "cust_id", "temperature"]
    if keep_epoch:
        cols.append(F.col("ts").alias("epoch_s"))
    return with_parsed(lines.select("value")).filter("valid").select(*cols)


def quarantine_sensor_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not decode, with their text."""
    return with_parsed(lines.select("value")).filter(~F.col("valid")).select("value")


def decode_stream(spark: SparkSession, lines: DataFrame, out_path: str, checkpoint: str):
    """Start a stream that writes each micro-batch below
    ``<out_path>/batch_id=<id>``, decoded rows and quarantined lines in one
    pass partitioned by ``kind``; a replayed batch overwrites its folder."""

    def save(batch: DataFrame, batch_id: int) -> None:
        staged = with_parsed(batch.select("value"))
        out = staged.select(
            F.when(F.col("valid"), epoch_to_timestamp(F.col("ts"))).alias("ts"),
            F.when(F.col("valid"), F.col("event_type")).alias("event_type"),
            F.when(F.col("valid"), F.col("cust_id")).alias("cust_id"),
            F.when(F.col("valid"), F.col("temperature")).alias("temperature"),
            F.when(~F.col("valid"), F.col("value")).alias("value"),
            F.when(F.col("valid"), "decoded").otherwise("quarantine").alias("kind"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy("kind").parquet(f"{out_path}/batch_id={batch_id}"))

    return (lines.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _read_kind(spark: SparkSession, out_path: str, kind: str) -> DataFrame:
    schema = DECODED_SCHEMA + ", value string, batch_id long, kind string"
    return spark.read.schema(schema).parquet(out_path).filter(F.col("kind") == kind)


def read_decoded(spark: SparkSession, out_path: str) -> DataFrame:
    """Decoded rows of every micro-batch written by ``decode_stream``."""
    return _read_kind(spark, out_path, "decoded").select("ts", "event_type", "cust_id", "temperature")


def read_sensor_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Quarantined lines of every micro-batch written by ``decode_stream``."""
    return _read_kind(spark, out_path, "quarantine").select("value")


def run_decode(spark: SparkSession, lines: DataFrame, label: str = "sensor") -> str:
    """Decode a line stream until the available input is consumed; returns the
    output folder (read it with ``read_decoded`` / ``read_sensor_quarantine``).
    An empty batch -1 is written first so an empty input still reads back."""
    out = scratch_path(spark, f"{label}-decoded")
    empty = spark.createDataFrame([], DECODED_SCHEMA + ", value string, kind string")
    empty.write.partitionBy("kind").parquet(f"{out}/batch_id=-1")
    decode_stream(spark, lines, out, scratch_path(spark, f"{label}-decode-checkpoint")).awaitTermination()
    return out


def sensor_event_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the sensor feed as a stream, quarantining bad lines; return the decoded rows."""
    return read_decoded(spark, run_decode(spark, read_table_stream(spark, folder, "sensor_feed")))


def customer_summary(events: DataFrame) -> DataFrame:
    """Per customer: temperature updates, readings among them, their mean
    temperature, alarms, first and last event time."""
    is_update = F.col("event_type") == "temp_update"
    reading = is_update & F.col("temperature").isNotNull()
    return events.groupBy("cust_id").agg(
        F.count_if(is_update).alias("updates"),
        F.count_if(reading).alias("readings"),
        F.avg(F.when(reading, F.col("temperature"))).alias("mean_temp"),
        F.count_if(F.col("event_type") == "alarm").alias("alarms"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def sensor_customer_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-customer summary over the decoded sensor stream to its final state."""
    events = decode_sensor_events(read_table_stream(spark, folder, "sensor_feed"))
    return run_counts_to_latest(spark, customer_summary(events), "sensor-summary", ["cust_id"])


def sensor_time_formats(events: DataFrame, origin_epoch: int = DEFAULT_ORIGIN_EPOCH) -> DataFrame:
    """Epoch seconds, UTC minute text and elapsed seconds, days and weeks since ``origin_epoch``."""
    elapsed = elapsed_seconds("epoch_s", origin_epoch)
    return events.select(
        "epoch_s", format_epoch_minutes("epoch_s").alias("ts_text"),
        elapsed.alias("elapsed_s"), floor_div(elapsed, 86400).alias("elapsed_days"),
        floor_div(elapsed, 604800).alias("elapsed_weeks"))


def sensor_time_formats_job(spark: SparkSession, folder: str) -> DataFrame:
    events = decode_sensor_events(read_table_file(spark, folder, "sensor_feed"), keep_epoch=True)
    return sensor_time_formats(events)


def encode_sensor_events(events: DataFrame) -> DataFrame:
    """Decoded events back to JSON lines; NULL temperatures are omitted."""
    record = F.struct(timestamp_to_epoch("ts").alias("ts"), "event_type", "cust_id", "temperature")
    return events.select(F.to_json(record).alias("line"))


def sensor_event_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sensor events written back as JSON lines."""
    return encode_sensor_events(decode_sensor_events(read_table_file(spark, folder, "sensor_feed")))


_VALID_SQL = """
SELECT TRY_CAST(json_extract(value, '$.ts') AS DOUBLE) AS epoch_s,
       json_extract_string(value, '$.event_type') AS event_type,
       TRY_CAST(json_extract(value, '$.cust_id') AS BIGINT) AS cust_id,
       TRY_CAST(json_extract(value, '$.temperature') AS DOUBLE) AS temperature
FROM sensor_feed
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.ts') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
  AND json_type(value, '$.event_type') = 'VARCHAR'
  AND json_type(value, '$.cust_id') IN ('UBIGINT', 'BIGINT')
"""

SENSOR_EVENT_DECODE_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_s * 1000000) AS BIGINT)) AS ts, event_type, cust_id, temperature
FROM ({_VALID_SQL})
"""

SENSOR_CUSTOMER_SUMMARY_SQL = f"""
SELECT cust_id,
       count(*) FILTER (WHERE event_type = 'temp_update') AS updates,
       count(*) FILTER (WHERE event_type = 'temp_update' AND temperature IS NOT NULL) AS readings,
       avg(temperature) FILTER (WHERE event_type = 'temp_update' AND temperature IS NOT NULL) AS mean_temp,
       count(*) FILTER (WHERE event_type = 'alarm') AS alarms,
       min(make_timestamp(CAST(floor(epoch_s * 1000000) AS BIGINT))) AS first_ts,
       max(make_timestamp(CAST(floor(epoch_s * 1000000) AS BIGINT))) AS last_ts
FROM ({_VALID_SQL}) GROUP BY cust_id
"""

SENSOR_TIME_FORMATS_SQL = f"""
SELECT epoch_s,
       strftime(make_timestamp(CAST(floor(epoch_s * 1000000) AS BIGINT)), '%Y-%m-%d %H:%M') AS ts_text,
       CAST(floor(epoch_s - 1503340000) AS BIGINT) AS elapsed_s,
       CAST(floor(floor(epoch_s - 1503340000) / 86400) AS BIGINT) AS elapsed_days,
       CAST(floor(floor(epoch_s - 1503340000) / 604800) AS BIGINT) AS elapsed_weeks
FROM ({_VALID_SQL})
"""
