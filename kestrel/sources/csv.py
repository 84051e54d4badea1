"""CSV readers and a line-level CSV splitter.

The file readers wrap ``spark.read.csv`` for the three ways a delivery can be
typed: a declared schema (the default, no extra scan), header names with
inferred types, and inferred types with names supplied by position.

``csv_fields`` works on lines that are already in a table.  It splits with
Spark's own CSV parser (``from_csv``) and counts fields separately, because
the parser pads short records and drops the tail of long ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.csv_record import FIELD, QUOTED_FIELD

# Stands for "no value" while reading, so that an unquoted empty field reads
# as NULL and a quoted empty field as ''.  Spark would otherwise map both to NULL.
NULL_SENTINEL = "\u0000"
# An integer, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number, optionally signed, with an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_csv_typed(spark: SparkSession, path: str, schema: str, header: bool = True,
                   sep: str = ",") -> DataFrame:
    """CSV with a declared schema; each file's header line is skipped and an
    empty field reads as NULL."""
    return spark.read.schema(schema).csv(path, header=header, sep=sep, mode="PERMISSIVE")


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with names from the header and types inferred from the data.
    Inference costs one extra pass over the files."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_csv_headerless(spark: SparkSession, path: str, names: Sequence[str],
                        multiline: bool = True) -> DataFrame:
    """Headerless, double-quoted CSV with inferred types; columns are named by
    position.  ``multiline`` keeps quoted fields with line breaks whole; a
    quoted empty field reads as '' and an unquoted one as NULL."""
    df = spark.read.csv(path, header=False, inferSchema=True, multiLine=multiline,
                        quote='"', escape='"', nullValue=NULL_SENTINEL, lineSep="\n")
    return df.toDF(*names)


def write_csv_headerless(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as headerless, double-quoted CSV that ``read_csv_headerless``
    reads back exactly: NULL as an empty field, '' as a quoted empty field,
    surrounding spaces kept."""
    (df.write.mode(mode)
       .option("quote", '"').option("escape", '"').option("quoteAll", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("emptyValue", '""')
       .csv(path, header=False))


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields excluded."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "")
    return (F.size(F.split(unquoted, ",", -1))).cast("int")


def quotes_balanced(line: Column) -> Column:
    """True when the line has an even number of double quotes."""
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    return (quotes % 2) == 0


def is_csv_record(line: Column, fields: int) -> Column:
    """True when the line is exactly ``fields`` fields, with quotes only around whole ones."""
    return line.rlike(rf"^{FIELD}(?:,{FIELD}){{{fields - 1}}}\z")


def csv_fields(line: Column, names: Sequence[str]) -> Column:
    """Split a CSV line into a struct of string fields named ``names``.
    Quoted fields are unquoted; empty unquoted fields become NULL."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(line, schema, {"mode": "PERMISSIVE", "escape": '"', "quote": '"'})


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull()


def is_number_text(c: Column) -> Column:
    return c.rlike(NUMBER_TEXT)


def parse_delimited(lines: DataFrame, schema: str, header_pattern: str | None = None,
                    sep: str = ",", column: str = "value") -> DataFrame:
    """Typed rows from delimited text lines: lines matching ``header_pattern``
    are dropped, the rest are split with Spark's CSV parser and cast to
    ``schema`` (a field that does not parse becomes NULL).  The parser runs
    once per line; its struct is unpacked with ``inline_outer``."""
    kept = lines if header_pattern is None else lines.filter(~F.col(column).rlike(header_pattern))
    parsed = F.from_csv(F.col(column), schema, {"sep": sep, "mode": "PERMISSIVE"})
    return kept.select(F.inline_outer(F.array(parsed)))
