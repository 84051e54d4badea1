"""Physical plans have the shape the jobs are designed for."""
import pytest
from pyspark.sql import functions as F

from kestrel.plans import reports, songs, verses, weather


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_flagship_pushes_filters_and_prunes_columns(spark, sf001):
    means = weather._state_sums(weather.readings(spark, sf001).select("state", "month", "temp_f10"), (6, 7, 8))
    plan = plan_of(means)
    assert "PushedFilters: [IsNotNull(temp_f10), In(month, [6,7,8])]" in plan
    assert "ReadSchema: struct<month:int,temp_f10:int,state:string>" in plan
    assert "partial_sum" in plan and "partial_count" in plan


@pytest.mark.parametrize("job", [
    weather.summer_state_ranking_job, weather.warmest_state_by_month_job, weather.high_station_anomaly_job,
    weather.reading_redeliveries_job, weather.state_with_most_stations_job, verses.clean_word_count_job,
    verses.word_count_job, songs.top_words_job, songs.keyword_share_job, reports.shorthanded_goals_by_team_job,
])
def test_native_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_stop_words_are_broadcast(spark, sf001):
    plan = plan_of(verses.clean_word_count_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_redeliveries_combine_before_each_shuffle(spark, sf001):
    plan = plan_of(weather.reading_redeliveries_job(spark, sf001))
    assert plan.count("partial_count") >= 1 and "partial_sum" in plan


def test_point_filters_reach_the_scan(spark, sf001):
    plan = plan_of(weather.state_month_readings_job(spark, sf001))
    assert "EqualTo(state,TX)" in plan and "EqualTo(month,11)" in plan
    plan = plan_of(weather.cold_reading_count_job(spark, sf001))
    assert "EqualTo(state,ND)" in plan and "LessThanOrEqual(temp_f10,141)" in plan


def test_term_frequencies_need_no_shuffle(spark, sf001):
    plan = plan_of(songs.term_frequencies_job(spark, sf001))
    assert "Exchange" not in plan and "Generate inline(" in plan


def test_state_month_matrix_is_one_aggregation(spark, sf001):
    import re

    plan = plan_of(weather.state_month_matrix_job(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1 and "partial_sum" in plan


def test_redelivery_tasks_keep_their_size_when_the_table_grows(spark):
    hours = 600_000
    hour = F.col("id") % hours
    rows = spark.range(2 * hours).select(
        (hour / 8064).cast("int").cast("string").alias("station"), (hour / 672 % 12).cast("int").alias("month"),
        (hour / 24 % 28).cast("int").alias("day"), (hour % 24).cast("int").alias("hour"),
        (F.col("id") / hours).cast("int").alias("temp_f10"))
    shares = (weather.reading_redeliveries(rows).groupBy(F.spark_partition_id())
              .agg(F.sum("copies").alias("rows")).collect())
    assert sum(share.rows for share in shares) == 2 * hours
    assert max(share.rows for share in shares) < 260_000


def test_copies_of_one_hour_from_many_tasks_add_up(spark):
    none = (F.col("id") / 1000).cast("int")
    temp = (F.col("id") % 4).cast("int")
    copies = spark.range(0, 1000, 1, 8).select(
        none.cast("string").alias("station"), none.alias("month"), none.alias("day"), none.alias("hour"),
        F.when(temp > 0, temp).alias("temp_f10"))
    found = weather.reading_redeliveries(copies, rows_per_task=10).collect()
    assert [tuple(row) for row in found] == [("0", 0, 0, 0, 1000, 4, True)]


def test_readings_move_once_to_find_redeliveries(spark, sf001):
    plan = plan_of(weather.reading_redeliveries_job(spark, sf001))
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_crowded_months_and_rows_without_station_are_counted_like_others(spark):
    copies = [("hot", 1, 1, 1, t) for t in [5] * 40 + [None] * 2] + [("hot", 1, 1, 2, 7), ("hot", 2, 1, 1, 7), ("hot", 2, 1, 1, 7)]
    copies += [(None, 1, 1, 1, 5)] * 30 + [(None, None, 1, 1, None), (None, None, 1, 1, 3), ("one", 1, 1, 1, None)]
    rows = spark.createDataFrame(copies, "station string, month int, day int, hour int, temp_f10 int")
    want = {("hot", 1, 1, 1, 42, 2, True), ("hot", 2, 1, 1, 2, 1, False), (None, 1, 1, 1, 30, 1, False), (None, None, 1, 1, 2, 2, True)}
    for rows_per_task in (10, 1000):
        found = [tuple(row) for row in weather.reading_redeliveries(rows, rows_per_task).collect()]
        assert len(found) == 4 and set(found) == want
