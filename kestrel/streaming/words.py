"""Running word counts over a stream of text lines.

Sources are any streaming DataFrame with a ``value`` string column: a folder
of text or Parquet files replayed with ``maxFilesPerTrigger``, or a socket.
Tokenizing is the same Column code as the batch jobs, so a stream and its
batch twin agree however the lines are cut into micro-batches.

Running counts keep one state row per distinct word in the state store,
checkpointed with the query, so a restart resumes without losing or double
counting lines.  Two ways out:

* complete mode re-emits the whole table each trigger; ``write_snapshots``
  stores each emission as its own folder named by batch id (a replayed batch
  overwrites its folder) and ``latest_snapshot`` reads the newest one back;
* update mode emits only the rows a trigger changed; ``write_update_batches``
  stores those and ``latest_per_key`` keeps the newest row of every key.
  Its cost per trigger follows the input, not the size of the state.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from kestrel.functions.text import split_spaces
from kestrel.operators.relational import exclude_listed, mark_listed
from kestrel.session import scratch_path
from kestrel.sources.tables import LINES_SCHEMA
from kestrel.sources.text import stopword_set

STOPWORD_TOKEN = "stopword"


def read_line_stream(spark: SparkSession, path: str, fmt: str = "text", glob: str | None = None,
                     max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """An unbounded stream of lines (``value string``) from ``path``.

    ``fmt`` is ``text``, ``parquet`` or ``socket`` (``host``/``port`` options;
    not fault tolerant, for demonstrations only)."""
    reader = spark.readStream.format(fmt)
    if fmt != "socket":
        reader = reader.schema(LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load() if fmt == "socket" else reader.load(path)


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay ``<folder>/<table>.parquet``, a single file or a folder of part files, as a stream.

    Streams take folders only, unless the path is a pattern; this one matches
    just the table's own name."""
    return read_line_stream(spark, f"{folder.rstrip('/')}/{table}.parque[t]", "parquet",
                            max_files_per_trigger=max_files_per_trigger)


def stream_tokens(lines: DataFrame) -> DataFrame:
    """Stateless split of each line at every single space: one ``word`` row per
    piece, case kept, empty pieces included."""
    return lines.select(F.explode(split_spaces("value")).alias("word"))


def stream_words(lines: DataFrame) -> DataFrame:
    """Single-space pieces, empty ones dropped, lower-cased."""
    tokens = stream_tokens(lines).filter(F.col("word") != "")
    return tokens.select(F.lower("word").alias("word"))


def _count(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stream_word_count(lines: DataFrame) -> DataFrame:
    """Running count of every token since the stream started."""
    return _count(stream_tokens(lines))


def stream_long_word_count(lines: DataFrame, longer_than: int = 5) -> DataFrame:
    """Running case-insensitive count of words longer than ``longer_than``."""
    return _count(stream_words(lines).filter(F.length("word") > longer_than))


def stream_count_without_stopwords(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Running count of words not on the static stop-word list (stream-static anti join)."""
    return _count(exclude_listed(stream_words(lines), stopword_set(stop), "word"))


def stream_count_folding_stopwords(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Running count in which every stop word counts as the token ``stopword``."""
    marked = mark_listed(stream_words(lines), stopword_set(stop), "word", "_stop")
    folded = marked.select(F.when(F.col("_stop"), F.lit(STOPWORD_TOKEN)).otherwise(F.col("word")).alias("word"))
    return _count(folded)


# ---------------------------------------------------------------- sinks

def write_snapshots(counts: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                    interval: str | None = None) -> StreamingQuery:
    """Write the complete running result of every micro-batch to
    ``<out_path>/batch_id=<id>``; a replayed batch overwrites its own folder."""

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "5 seconds")
    return writer.start()


def write_update_batches(counts: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Write only the rows each micro-batch changed (update output mode) to
    ``<out_path>/batch_id=<id>``; a replayed batch overwrites its folder.
    Cheaper than complete snapshots when the state is large."""

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(save)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_per_key(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key across the batches of ``write_update_batches``
    (a partial ``max_by`` per key, combined map-side)."""
    rows = spark.read.parquet(out_path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_counts_to_latest(spark: SparkSession, counts: DataFrame, label: str, keys: list[str]) -> DataFrame:
    """Run a running aggregation in update mode until the available input is
    consumed and return the final value of every key."""
    out = scratch_path(spark, f"{label}-updates")
    _seed_empty_batch(spark, counts, out)
    write_update_batches(counts, out, scratch_path(spark, f"{label}-checkpoint")).awaitTermination()
    return latest_per_key(spark, out, keys)


def _seed_empty_batch(spark: SparkSession, result: DataFrame, out_path: str) -> None:
    """An empty batch -1 with the result's schema, so reading the output works
    (and yields nothing) even when the input produced no micro-batch."""
    spark.createDataFrame([], result.schema).write.mode("overwrite").parquet(f"{out_path}/batch_id=-1")


def latest_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest snapshot written by ``write_snapshots``."""
    snapshots = spark.read.parquet(out_path)
    newest = snapshots.agg(F.max("batch_id").alias("b")).first()["b"]
    return snapshots.filter(F.col("batch_id") == newest).drop("batch_id")


def write_stream_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                       available_now: bool = True) -> StreamingQuery:
    """Append rows to a file sink; its commit log makes the output exactly-once
    across restarts from ``checkpoint``."""
    writer = (stream.writeStream.outputMode("append").format(fmt)
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_console(counts: DataFrame, interval: str = "5 seconds", checkpoint: str | None = None,
                  output_mode: str = "complete") -> StreamingQuery:
    """Print every row of the result on a processing-time trigger until the
    query is stopped.  The driver holds one partition at a time."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}: {', '.join(batch.columns)}")
        for row in batch.toLocalIterator():
            print(*row, sep="\t")

    writer = counts.writeStream.outputMode(output_mode).foreachBatch(show).trigger(processingTime=interval)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


class BatchProgress(StreamingQueryListener):
    """Input rows of every batch of one query; the query itself remembers only the latest."""

    def __init__(self) -> None:
        self.ended = threading.Event()
        self._events, self._query = {}, None

    def follow(self, query_id: str) -> None:
        self._query = query_id

    @property
    def rows(self) -> dict[int, int]:
        return self._events.get(self._query, {})

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        self._events.setdefault(str(batch.id), {})[batch.batchId] = batch.numInputRows

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self._query:
            self.ended.set()


def run_counts_to_snapshot(spark: SparkSession, counts: DataFrame, label: str) -> DataFrame:
    """Run a running count until the available input is consumed and return
    its final complete result, read back from the snapshot files."""
    out = scratch_path(spark, f"{label}-snapshots")
    _seed_empty_batch(spark, counts, out)
    query = write_snapshots(counts, out, scratch_path(spark, f"{label}-checkpoint"))
    query.awaitTermination()
    return latest_snapshot(spark, out)


# ---------------------------------------------------------------- jobs over the typed-lines table

def stream_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table_stream(spark, folder, "typed_lines")
    return run_counts_to_snapshot(spark, stream_word_count(lines), "word-count")


def stream_long_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table_stream(spark, folder, "typed_lines")
    return run_counts_to_latest(spark, stream_long_word_count(lines), "long-word-count", ["word"])


def stream_count_without_stopwords_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table_stream(spark, folder, "typed_lines")
    stop = spark.read.parquet(f"{folder}/stopwords.parquet")
    return run_counts_to_latest(spark, stream_count_without_stopwords(lines, stop), "content-word-count", ["word"])


def stream_count_folding_stopwords_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table_stream(spark, folder, "typed_lines")
    stop = spark.read.parquet(f"{folder}/stopwords.parquet")
    return run_counts_to_latest(spark, stream_count_folding_stopwords(lines, stop), "folded-word-count", ["word"])


def stream_word_count_console_job(spark: SparkSession, folder: str) -> DataFrame:
    """Print running counts on a five-second trigger until all lines are
    consumed, then stop; returns the progress of each micro-batch."""
    lines = read_table_stream(spark, folder, "typed_lines")
    progress = BatchProgress()
    spark.streams.addListener(progress)
    try:
        query = write_console(stream_word_count(lines), "5 seconds", scratch_path(spark, "console-checkpoint"))
        progress.follow(str(query.id))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        progress.ended.wait(timeout=60)
    finally:
        spark.streams.removeListener(progress)
    return spark.createDataFrame(sorted(progress.rows.items()), "batch_id long, input_rows long")


_TOKENS_SQL = "SELECT unnest(string_split(value, ' ')) AS word FROM typed_lines"
_WORDS_SQL = f"SELECT lower(word) AS word FROM ({_TOKENS_SQL}) WHERE word <> ''"
_STOP_SQL = """SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS word FROM stopwords
               WHERE lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) <> ''"""

STREAM_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word"
STREAM_LONG_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_WORDS_SQL}) WHERE length(word) > 5 GROUP BY word"
STREAM_COUNT_WITHOUT_STOPWORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({_WORDS_SQL}) WHERE word NOT IN ({_STOP_SQL}) GROUP BY word
"""
STREAM_COUNT_FOLDING_STOPWORDS_SQL = f"""
SELECT CASE WHEN word IN ({_STOP_SQL}) THEN 'stopword' ELSE word END AS word, count(*) AS count
FROM ({_WORDS_SQL}) GROUP BY 1
"""
