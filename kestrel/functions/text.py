"""Text Column functions shared by the batch and streaming jobs.

Three tokenizers are in use, and they differ on purpose:

* ``split_spaces``     every single space separates; empty pieces are kept
                       (raw word count, running stream counts)
* ``split_whitespace`` runs of white space separate; empty pieces dropped
                       (verse statistics, user tokenizer)
* ``normalize_text``   lower-case, every run of non-alphanumerics becomes one
                       space, trimmed (lyrics); words are then single-space pieces

Letters and digits are the Unicode classes ``\\p{L}`` and ``\\p{N}``, so
accented words stay whole and the underscore counts as punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of characters that are neither letters nor digits.
NON_ALNUM_RUN = r"[^\p{L}\p{N}]+"
# One character that is neither a letter, a digit nor white space.
PUNCTUATION_CHAR = r"(?U)[^\p{L}\p{N}\s]"
# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# to hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space.  Written out so that Java and
# Python regular expressions split on exactly the same characters.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
WHITESPACE_RUN = WHITE_SPACE_CLASS + "+"
# A maximal run of letters, or of letters and digits.
LETTER_RUN = r"\p{L}+"
WORD_RUN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_spaces(c: Column | str) -> Column:
    """Split at every U+0020; doubled spaces and empty text give empty tokens."""
    return F.split(_col(c), " ", -1)


def split_whitespace(c: Column | str) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.array_remove(F.split(_col(c), WHITESPACE_RUN, -1), F.lit(""))


def nonempty_space_tokens(c: Column | str) -> Column:
    """Single-space pieces with empty ones dropped."""
    return F.array_remove(split_spaces(c), F.lit(""))


def normalize_text(c: Column | str) -> Column:
    """NULL -> ''; lower case; non-alphanumeric runs -> one space; trimmed."""
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    return F.trim(F.regexp_replace(lowered, NON_ALNUM_RUN, " "))


def normalized_word_count(text: Column | str) -> Column:
    """Words of normalised text: 0 for '', else the single-space pieces."""
    text = _col(text)
    return F.when(text == "", F.lit(0)).otherwise(F.size(F.split(text, " ", -1))).cast("int")


def delete_punctuation(c: Column | str) -> Column:
    """Lower-case and delete every character that is not a letter, digit or space."""
    return F.regexp_replace(F.lower(_col(c)), PUNCTUATION_CHAR, "")


def clean_word(c: Column | str) -> Column:
    """A stop-word entry as compared: lower case, surrounding white space removed."""
    return F.regexp_replace(F.lower(_col(c)), r"(?U)^\s+|\s+$", "")


def token_count(c: Column | str) -> Column:
    """Pieces when split at every single space (an empty text counts 1;
    NULL stays NULL whatever the session's ANSI setting)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.size(split_spaces(c))).cast("int")


def swap_case(c: Column | str) -> Column:
    """Invert the case of every letter; other characters unchanged."""
    chars = F.split(_col(c), "", -1)
    flipped = F.transform(
        chars,
        lambda ch: F.when(ch == F.upper(ch), F.lower(ch)).otherwise(F.upper(ch)),
    )
    return F.array_join(flipped, "")


def letter_runs(c: Column | str) -> Column:
    """Every maximal run of Unicode letters."""
    return F.regexp_extract_all(_col(c), F.lit(LETTER_RUN), 0)


def word_runs(c: Column | str) -> Column:
    """Every maximal run of letters and digits."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_RUN), 0)


def prefix(c: Column | str, n: int) -> Column:
    """The first n characters (the whole text when shorter)."""
    return F.substring(_col(c), 1, n)


def bucket_label(c: Column | str, bound, low: str, high: str) -> Column:
    """``low`` when c <= bound, else ``high`` (NULL takes ``high``)."""
    return F.when(_col(c) <= F.lit(bound), F.lit(low)).otherwise(F.lit(high))


def tokenize(c: Column | str, mode: str = "space") -> Column:
    """Tokens by mode: ``space`` (every single space, empty tokens kept),
    ``whitespace`` (runs of white space, empty dropped) or ``normalized``
    (lower case, non-alphanumeric runs as separators, empty dropped)."""
    if mode == "space":
        return split_spaces(c)
    if mode == "whitespace":
        return split_whitespace(c)
    if mode == "normalized":
        return nonempty_space_tokens(normalize_text(c))
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def with_token_counts(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Add ``out``: the distinct tokens of the array column ``tokens`` with
    their counts, as array<struct<word, count>>, computed inside each row.

    The tokens are sorted and each run of equal tokens becomes one entry
    (n log n per row, no shuffle).  The sorted array and the run starts are
    separate columns on purpose: a lambda that referred to an outer
    expression would re-evaluate it on every call.
    """
    ordered = df.withColumn("_sorted", F.sort_array(F.col(tokens)))
    n = F.size(F.col("_sorted"))
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    with_starts = ordered.withColumn("_starts", F.filter(
        positions,
        lambda i: F.when(i == 1, F.lit(True)).otherwise(
            F.element_at(F.col("_sorted"), i) != F.element_at(F.col("_sorted"), i - 1)),
    ))
    counted = with_starts.withColumn(out, F.transform(
        F.col("_starts"),
        lambda start, k: F.struct(
            F.element_at(F.col("_sorted"), start).alias("word"),
            (F.coalesce(F.try_element_at(F.col("_starts"), k + 2), n + 1) - start).cast("int").alias("count"),
        ),
    ))
    return counted.drop("_sorted", "_starts")


def with_term_frequency_map(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Add ``out``: map<word, count> of the array column ``tokens``, counted
    inside each row (see ``with_token_counts``)."""
    counted = with_token_counts(df, tokens, "_counts")
    return counted.withColumn(out, F.map_from_entries(F.col("_counts"))).drop("_counts")
