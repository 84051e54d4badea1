"""kestrel: Spark-native analytics for weather stations, lyrics, verse text,
sensor streams, image metadata and sports reports.

The package is a set of plain functions from DataFrames to DataFrames:

* ``kestrel.sources``   readers for lines, CSV deliveries, ZIP archives and binary files
* ``kestrel.functions`` Column expressions (unit conversions, tokenizers, arrays, time)
* ``kestrel.operators`` reusable relational building blocks (checked broadcast joins,
  ranked top-k, user-code adapters)
* ``kestrel.plans``     complete batch jobs, one module per subject area
* ``kestrel.streaming`` Structured Streaming jobs over line and sensor streams
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
