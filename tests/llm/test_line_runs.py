"""Removal of common lines on made-up texts, against plain counting."""
import random
from collections import Counter

import pytest

from kestrel.llm import line_runs

SCHEMA = "doc_id long, text string, high int, dropped string"


def plain(texts, min_documents, min_chars):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = [(text or "").split("\n") for text in texts]
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(fold) for line in lines] for lines in split]
    found = Counter(key for own in keys for key in set(own) if len(key) >= min_chars)
    result = []
    for lines, own in zip(split, keys):
        kept = [line for line, key in zip(lines, own) if found[key] < min_documents]
        result.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


@pytest.mark.parametrize("min_documents, min_chars, batches", [(10, 1, 6), (3, 4, 10), (1, 1, 1)])
def test_common_lines_match_plain_counting(spark, min_documents, min_chars, batches):
    random.seed(2)
    pool = ["Share this.", " share THIS.\t", "É", "é", "ok", " ok", "a\x0b", "", "  ", "x" * 3000] + [f"line {n}" for n in range(60)]
    texts = ["\n".join(random.choices(pool, k=random.randint(0, 12))) for _ in range(70)]
    texts += [None, "", "\n\n", "\n".join(["Share this."] * 2000), texts[0], texts[0], "end\r\nof\r\n"]
    docs = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)], SCHEMA)
    rows = {row.doc_id: tuple(row)[1:] for row in
            line_runs.drop_common_lines(docs, min_documents, min_chars, batches).collect()}
    assert [rows[k] for k in range(len(texts))] == plain(texts, min_documents, min_chars)


def test_runs_are_merged_and_dropped(spark):
    before = {table.name for table in spark.catalog.listTables()}
    runs = line_runs.LineRuns(spark, min_documents=4)
    for batch in range(10):
        runs.add(spark.createDataFrame([(1, 1), (2, batch)] + [(3, 3)] * (batch == 9) * 4, "high long, low long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(map(tuple, runs.common_lines().collect())) == [(1, 1), (3, 3)]
    runs.drop()
    assert {table.name for table in spark.catalog.listTables()} == before


def test_empty_table_and_repeated_null_rows(spark):
    assert line_runs.drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    nulls = spark.createDataFrame([(None, None, None, None)] * 2 + [(None, "a\nb", None, None)] * 10, SCHEMA)
    assert sorted(map(tuple, line_runs.drop_common_lines(nulls).collect()), key=str) == (
        [(None, 1, 0, "")] * 2 + [(None, 2, 2, "")] * 10)
