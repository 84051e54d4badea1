"""Event-time jobs over sensor lines made up for these tests."""
import json
import random

from kestrel.streaming import event_time
from kestrel.streaming.sensors import decode_sensor_events
from kestrel.streaming.words import read_line_stream

START = 1_772_409_600  # a whole multiple of five minutes


def lines(seed):
    random.seed(seed)
    events = [{"ts": START + random.randrange(4000) / 4, "event_type": "temp_update", "cust_id": random.randint(1, 3),
               "temperature": random.choice([None, 20.5, 21.0, 22.25])} for _ in range(400)]
    events += [{"ts": START + random.randrange(4000) / 4 + delta, "event_type": "alarm", "cust_id": random.randint(1, 4)}
               for delta in (-9000, 0, 7200) for _ in range(20)]
    events += events[::9]  # sent again
    random.shuffle(events)
    return [json.dumps(event) for event in events] + ["{cut off"]


def windows(text):
    found = {}
    for e in {(e["cust_id"], e["ts"], e.get("temperature")) for e in map(json.loads, text[:-1]) if e["event_type"] == "temp_update"}:
        if e[2] is not None:
            found.setdefault((e[0], int(e[1] // 300 * 300)), []).append(e[2])
    return {key: (len(v), round(sum(v) / len(v), 9), min(v), max(v)) for key, v in found.items()}


def test_windows_survive_restarts_in_any_order(spark, scratch):
    text = lines(1)
    results = []
    for name, parts in (("one", [text]), ("three", [text[250:], text[100:250], text[:100] + text[300:330]])):
        for part in parts:  # every part arrives after the query has stopped
            spark.createDataFrame([(line,) for line in part], "value string").write.mode("append").text(f"{scratch}/{name}")
            stream = read_line_stream(spark, f"{scratch}/{name}", "text", max_files_per_trigger=1)
            rows = event_time.sensor_five_minute_temps(stream, f"{scratch}/{name}-out", f"{scratch}/{name}-state")
        results.append({(r.cust_id, int(r.epoch)): (r.readings, round(r.mean_temp, 9), r.min_temp, r.max_temp)
                        for r in rows.selectExpr("*", "unix_timestamp(window_start) AS epoch").collect()})
    assert results == [windows(text)] * 2


def test_alarms_see_the_latest_reading(spark):
    text = lines(2)
    events = [json.loads(line) for line in text[:-1]]
    expected = set()
    for alarm in events:
        if alarm["event_type"] == "alarm":
            before = [(e["ts"], e["temperature"]) for e in events if e.get("temperature") is not None
                      and e["cust_id"] == alarm["cust_id"] and e["ts"] <= alarm["ts"]]
            expected.add((alarm["cust_id"], alarm["ts"], *max(before, default=(None, None))))
    found = event_time.alarm_context(decode_sensor_events(spark.createDataFrame([(t,) for t in text], "value string")))
    rows = found.selectExpr("cust_id", "unix_micros(alarm_ts) / 1e6", "unix_micros(reading_ts) / 1e6", "temperature").collect()
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected


def test_outages_survive_restarts_in_any_order(spark, scratch):
    text = lines(3)
    events = [json.loads(line) for line in text[:-1]]
    end = max(e["ts"] for e in events)
    expected = set()
    for cust in (1, 2, 3):
        times = sorted({e["ts"] for e in events if e["cust_id"] == cust and e.get("temperature") is not None})
        expected |= {(cust, a, b, (b or end) - a) for a, b in zip(times, times[1:] + [None]) if (b or end) - a > 30}
    assert any(until is None for _, _, until, _ in expected) and len(expected) > 3
    for name, parts in (("one", [text]), ("two", [text[200:], text[:260]])):
        for part in parts:  # the second part arrives after the query has stopped
            spark.createDataFrame([(line,) for line in part], "value string").write.mode("append").text(f"{scratch}/{name}")
            stream = read_line_stream(spark, f"{scratch}/{name}", "text", max_files_per_trigger=1)
            found = event_time.sensor_outages_from_stream(stream, f"{scratch}/{name}-out", f"{scratch}/{name}-state", minutes=0.5)
        rows = found.selectExpr("cust_id", "unix_micros(silent_from) / 1e6", "unix_micros(silent_until) / 1e6", "silence_s").collect()
        assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected
