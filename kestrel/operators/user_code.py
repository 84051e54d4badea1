"""Adapters that run user-written code on the executors.

* ``transform_script``  pipes rows through an external program (SQL TRANSFORM)
* ``add_resource``      ships a file to every executor; ``list_resources`` shows them
* ``map_records``       a per-record Python function, run over Arrow batches
* ``flat_map_records``  a one-to-many Python function, run over Arrow batches
* ``reduce_by_key``     a user's associative merge, combined map-side, then in
                        two shuffles (salted, then by key) so no task receives
                        an unbounded number of partials for one hot key

All of them keep Python at the edge: Spark still partitions, shuffles and
schedules the work, and rows cross into Python in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kestrel.session import fresh_name, ship_package


def add_resource(spark: SparkSession, path: str) -> None:
    """Ship a file to the working folder of every executor (``ADD FILE``)."""
    spark.sql(f"ADD FILE '{path}'")


def list_resources(spark: SparkSession) -> DataFrame:
    """The files shipped to executors so far (``LIST FILES``): one column ``resource``."""
    return spark.sql("LIST FILES").toDF("resource")


def transform_script(df: DataFrame, cols: Sequence[str], command: str, schema: str) -> DataFrame:
    """Pipe ``cols`` through ``command`` on the executors (``SELECT TRANSFORM``).

    Fields travel tab-separated, one row per line, NULL as ``\\N``; the
    program's output lines are split into ``schema``.
    """
    view = fresh_name("transform_input")
    df.createOrReplaceTempView(view)
    col_list = ", ".join(f"`{c}`" for c in cols)
    command_sql = command.replace("'", "\\'")
    tabs = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' LINES TERMINATED BY '\\n'"
    return df.sparkSession.sql(
        f"SELECT TRANSFORM({col_list}) {tabs} USING '{command_sql}' AS ({schema}) {tabs} FROM {view}")


def map_records(df: DataFrame, fn: Callable[[dict], dict | None], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every record; a ``None`` result drops the record.
    ``fn`` takes and returns plain dicts; it runs over Arrow batches, so whole
    numbers stay whole and NULL arrives as ``None``."""
    ship_package(df.sparkSession)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = map(fn, batch.to_pylist())
            yield pa.RecordBatch.from_pylist([r for r in results if r is not None], schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def flat_map_records(df: DataFrame, column: str, fn: Callable[[object], Sequence[object]],
                     out_col: str, out_type: str = "string") -> DataFrame:
    """Apply a one-to-many ``fn`` to ``column``; one output row per item."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            items = pdf[column].map(lambda v: list(fn(v)) if v is not None else [])
            exploded = items.explode().dropna()
            yield pd.DataFrame({out_col: exploded.to_numpy()})

    return df.select(column).mapInPandas(run, f"`{out_col}` {out_type}")


def reduce_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  merge: Callable[[pd.DataFrame], dict], schema: str,
                  salts: int = 64, flush_keys: int = 100_000) -> DataFrame:
    """Fold ``values`` per key with a user's associative, commutative ``merge``.

    ``merge`` receives the partials of one key as a pandas DataFrame with the
    ``values`` columns and returns one merged dict.  ``schema`` is the DDL of
    the key and value columns.  Three steps:

    1. per partition, partials are merged in memory and flushed whenever more
       than ``flush_keys`` distinct keys are held (map-side combine);
    2. partials are shuffled by (key, salt) and merged, so a hot key is spread
       over ``salts`` tasks;
    3. at most ``salts`` partials per key are shuffled by key and merged.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    values = list(values)

    def merge_frame(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pdf[keys + values]
        rows = []
        for key, group in pdf.groupby(keys, dropna=False, sort=False):
            key = key if isinstance(key, tuple) else (key,)
            merged = merge(group[values])
            rows.append({**dict(zip(keys, key)), **merged})
        return pd.DataFrame(rows, columns=keys + values)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        held_rows = 0
        for pdf in batches:
            held.append(merge_frame(pdf[keys + values]))
            held_rows += len(held[-1])
            if held_rows > flush_keys:
                merged = merge_frame(pd.concat(held, ignore_index=True))
                if len(merged) > flush_keys:
                    yield merged
                    held, held_rows = [], 0
                else:
                    held, held_rows = [merged], len(merged)
        if held:
            yield merge_frame(pd.concat(held, ignore_index=True))

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return merge_frame(pdf[keys + values])

    partials = df.select(*keys, *values).mapInPandas(combine, schema)
    salted = partials.withColumn("_salt", F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(salts)).cast("int"))
    level1 = salted.groupBy(*keys, "_salt").applyInPandas(
        lambda pdf: merge_group(pdf.drop(columns=["_salt"])), schema)
    return level1.groupBy(*keys).applyInPandas(merge_group, schema)
