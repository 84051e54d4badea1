"""The command line finds every job and runs one."""
from kestrel.__main__ import discover_jobs, main


def test_discovers_jobs_with_descriptions(capsys):
    jobs = discover_jobs()
    assert {"summer_state_ranking", "weather_csv_ingest", "stream_word_count", "image_metadata"} <= set(jobs)
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "summer_state_ranking" in out and "warmest first" in out


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    assert main(["run", "station_count", sf001, "--out", scratch + "/out"]) == 0
    assert spark.read.parquet(scratch + "/out").first().stations > 0


def test_explain_prints_the_plan(capsys, spark, sf001):
    assert main(["run", "cold_reading_count", sf001, "--explain"]) == 0
    assert "PushedFilters" in capsys.readouterr().out
