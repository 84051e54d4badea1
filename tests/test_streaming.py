"""Streams equal their batch twins across micro-batches and a restart."""
import json
import os

from pyspark.sql import functions as F

from kestrel.streaming import sensors, words


def land(spark, folder, values):
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.mode("append").parquet(folder)


def run_twice(spark, scratch, batches, build):
    """Land the first batch, run, stop; land the rest, restart from the checkpoint."""
    landing, out, ckpt = scratch + "/landing", scratch + "/out", scratch + "/ckpt"
    land(spark, landing, batches[0])
    stream = words.read_line_stream(spark, landing, "parquet", max_files_per_trigger=1)
    words.write_snapshots(build(stream), out, ckpt).awaitTermination()
    for b in batches[1:]:
        land(spark, landing, b)
    stream = words.read_line_stream(spark, landing, "parquet", max_files_per_trigger=1)
    words.write_snapshots(build(stream), out, ckpt).awaitTermination()
    return {r.word: r["count"] for r in words.latest_snapshot(spark, out).collect()}


BATCHES = [["a  b", "", "A b"], ["b\tc a", "  lead"], ["trail ", "a"]]


def test_word_count_across_restart_equals_batch(spark, scratch):
    got = run_twice(spark, scratch, BATCHES, words.stream_word_count)
    flat = [v for b in BATCHES for v in b]
    batch = words.stream_word_count(spark.createDataFrame([(v,) for v in flat], "value string"))
    assert got == {r.word: r["count"] for r in batch.collect()}
    assert got["a"] == 3 and got[""] == 5 and got["b\tc"] == 1
    snapshots = [d for d in os.listdir(scratch + "/out") if d.startswith("batch_id=")]
    assert len(snapshots) == 3


def test_folding_stopwords_example(spark, scratch):
    stop = spark.createDataFrame([("this",), ("is",), ("an",), ("An ",)], "word string")
    got = run_twice(spark, scratch, [["This is an hello world example"], []],
                    lambda s: words.stream_count_folding_stopwords(s, stop))
    assert got == {"example": 1, "hello": 1, "world": 1, "stopword": 3}


def test_without_stopwords_and_long_words(spark, scratch):
    stop = spark.createDataFrame([("the",)], "word string")
    got = run_twice(spark, scratch, [["The Engine engine", "the   x"], ["ENGINES!"]],
                    lambda s: words.stream_count_without_stopwords(s, stop))
    assert got == {"engine": 2, "x": 1, "engines!": 1}
    got = run_twice(spark, scratch + "/b", [["Engine ENGINE tiny", "engines!"], []], words.stream_long_word_count)
    assert got == {"engine": 2, "engines!": 1}


def test_file_sink_exactly_once_across_restart(spark, scratch):
    landing, sink, ckpt = scratch + "/landing", scratch + "/sink", scratch + "/ckpt"
    land(spark, landing, ["a b", ""])
    for extra in ([], [["b  c"], ["a"]]):
        for b in extra:
            land(spark, landing, b)
        stream = words.read_line_stream(spark, landing, "parquet", max_files_per_trigger=1)
        words.write_stream_files(words.stream_tokens(stream), sink, ckpt).awaitTermination()
    got = sorted(r.word for r in spark.read.parquet(sink).collect())
    assert got == sorted(["a", "b", "", "b", "", "c", "a"])


# made-up sensor lines, one cut off and one with a non-integer customer id
SENSOR_LINES = [
    '{"ts": 1503340000.25, "event_type": "temp_update", "cust_id": 1, "temperature": 21.5}',
    '{"cust_id": 1, "event_type": "alarm", "ts": 1503340001.0}',
    '{"temperature": null, "cust_id": 2, "event_type": "temp_update", "ts": 1503340002.5}',
    '{"ts": 1503340003.0, "event_type": "heartbeat", "cust_id": 3}',
    '{"ts": 1503340004.0, "event_type": "temp_upd',
    '{"ts": 1503340005.0, "event_type": "alarm", "cust_id": 1.5}',
    '{"ts": 1503340006.0, "event_type": 7, "cust_id": 1}',
]


def test_sensor_decode_quarantine_and_summary(spark, scratch):
    feed = spark.createDataFrame([(v,) for v in SENSOR_LINES], "value string")
    decoded = sensors.decode_sensor_events(feed)
    assert decoded.count() == 4 and sensors.quarantine_sensor_lines(feed).count() == 3
    summary = {r.cust_id: r for r in sensors.customer_summary(decoded).collect()}
    assert (summary[1].updates, summary[1].readings, summary[1].alarms, summary[1].mean_temp) == (1, 1, 1, 21.5)
    assert (summary[2].updates, summary[2].readings, summary[2].mean_temp) == (1, 0, None)
    assert (summary[3].updates, summary[3].alarms) == (0, 0)


def test_sensor_stream_decode_restart(spark, scratch):
    landing, out, ckpt = scratch + "/landing", scratch + "/out", scratch + "/ckpt"
    land(spark, landing, SENSOR_LINES[:3])
    for extra in ([], [SENSOR_LINES[3:]]):
        for b in extra:
            land(spark, landing, b)
        stream = words.read_line_stream(spark, landing, "parquet", max_files_per_trigger=1)
        sensors.decode_stream(spark, stream, out, ckpt).awaitTermination()
    assert sensors.read_decoded(spark, out).count() == 4
    assert sensors.read_sensor_quarantine(spark, out).count() == 3


def test_encode_round_trip(spark):
    feed = spark.createDataFrame([(v,) for v in SENSOR_LINES], "value string")
    decoded = sensors.decode_sensor_events(feed)
    encoded = sensors.encode_sensor_events(decoded)
    lines = [json.loads(r.line) for r in encoded.collect()]
    assert all("temperature" not in d for d in lines if d["event_type"] == "alarm")
    assert set().union(*[d.keys() for d in lines]) <= {"ts", "event_type", "cust_id", "temperature"}
    again = sensors.decode_sensor_events(encoded.select(F.col("line").alias("value")))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, decoded.collect()))


def test_time_formats(spark):
    feed = spark.createDataFrame([(SENSOR_LINES[0],)], "value string")
    r = sensors.sensor_time_formats(sensors.decode_sensor_events(feed, keep_epoch=True)).first()
    assert (r.ts_text, r.elapsed_s, r.elapsed_days, r.elapsed_weeks) == ("2017-08-21 18:26", 0, 0, 0)


def test_update_batches_equal_complete_snapshots(spark, scratch):
    stop = spark.createDataFrame([("the",)], "word string")
    landing = scratch + "/landing"
    for b in (["the cat  The dog", "cat"], ["dog dog", ""], ["bird"]):
        land(spark, landing, b)
    def build(s):
        return words.stream_count_without_stopwords(s, stop)

    stream = words.read_line_stream(spark, landing, "parquet", max_files_per_trigger=1)
    words.write_update_batches(build(stream), scratch + "/upd", scratch + "/ckpt-u").awaitTermination()
    latest = {r.word: r["count"] for r in words.latest_per_key(spark, scratch + "/upd", ["word"]).collect()}
    stream = words.read_line_stream(spark, landing, "parquet", max_files_per_trigger=1)
    words.write_snapshots(build(stream), scratch + "/snap", scratch + "/ckpt-s").awaitTermination()
    snap = {r.word: r["count"] for r in words.latest_snapshot(spark, scratch + "/snap").collect()}
    assert latest == snap == {"cat": 2, "dog": 3, "bird": 1}


def test_empty_stream_gives_empty_typed_result(spark, scratch):
    landing = scratch + "/landing"
    spark.createDataFrame([], "value string").write.parquet(landing)
    stream = words.read_line_stream(spark, landing, "parquet")
    latest = words.run_counts_to_latest(spark, words.stream_long_word_count(stream), "empty", ["word"])
    assert latest.count() == 0 and latest.columns == ["word", "count"]
    stream = words.read_line_stream(spark, landing, "parquet")
    snap = words.run_counts_to_snapshot(spark, words.stream_word_count(stream), "empty")
    assert snap.count() == 0 and snap.columns == ["word", "count"]


def test_sensor_decode_of_an_empty_stream(spark, scratch):
    landing = scratch + "/landing"
    spark.createDataFrame([], "value string").write.parquet(landing)
    out = sensors.run_decode(spark, words.read_line_stream(spark, landing, "parquet"), "empty")
    assert sensors.read_decoded(spark, out).count() == 0
    assert sensors.read_sensor_quarantine(spark, out).count() == 0
