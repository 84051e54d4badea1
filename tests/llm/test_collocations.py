"""Collocations on made-up texts, against plain counting."""
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm import collocations, hash_filter


def expected(rows, support, limit):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(words[k:k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            words = phrase.split(" ")
            if len(words) == 1 or a < support:
                continue
            if any(100 * n >= 50 * a and n >= support and f" {phrase} " in f" {longer} " and longer != phrase
                   for longer, n in found.items() if longer.count(" ") > phrase.count(" ")):
                continue
            cuts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((10 ** 6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:limit], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, odd spacing, copies, an empty text and NULLs."""
    random.seed(11)
    words = ["".join(random.choices("abcDé", k=random.randint(1, 4))) for _ in range(40)]
    phrases = ["new York city", "ad hoc", "in the end of", "é\tñ"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "; "]
    texts = ["".join(random.choice([*words, *phrases]) + random.choice(marks) for _ in range(random.randint(0, 150)))
             for _ in range(90)]
    texts += [texts[0], "x " * 3000, "", None, " \t\n", "\xa0a b\xa0", "longword" * 4000 + " b"]
    return [(random.choice(["en", "de", None, "und"]), text) for text in texts]


@pytest.mark.parametrize("filter_bytes, portion", [(hash_filter.FILTER_BYTES, collocations.BYTES_AT_ONCE), (64, 500)])
def test_collocations_match_plain_counting(spark, monkeypatch, rows, filter_bytes, portion):
    monkeypatch.setattr(hash_filter, "FILTER_BYTES", filter_bytes)  # small: several filters, each with a pass of its own
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", portion)
    docs = spark.createDataFrame([(k, text, lang, 1, "x") for k, (lang, text) in enumerate(rows)],
                                 "doc_id long, text string, lang string, a int, phrase string")
    found = collocations.mine_collocations(docs.repartition(5), support=10, per_language=60)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 60)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_019, 3_000_000_021, 4_000_000_007
    counts = spark.createDataFrame([("en", "p q", 2, a), ("en", "p", 1, l), ("en", "q", 1, r)],
                                   "lang string, phrase string, words int, a long")
    assert collocations.scored_cuts(counts).first().score == 10 ** 6 * a * a // (l * r)


def test_empty_table_and_null_rows(spark):
    schema = "doc_id long, text string, lang string"
    assert collocations.mine_collocations(spark.createDataFrame([], schema)).count() == 0
    nulls = spark.createDataFrame([(None, None, None)] * 3 + [(None, "a b", None)] * 12, schema)
    assert [tuple(row) for row in collocations.mine_collocations(nulls).collect()] == [("und", 1, "a b", 12, 12, 12, 24, 10 ** 6)]


def test_no_frequent_hash_is_missed(spark):
    hashes = hash_filter.mixed(np.arange(1, 3001, dtype=np.uint64))
    counts = np.arange(3000) % 7
    parts = [hash_filter.packed_hashes(np.repeat(hashes, counts)[k::3], 8, 4) for k in range(3)]
    rows = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    frequent = hash_filter.frequent_hashes(spark.createDataFrame(rows, hash_filter.PACKED), 4)
    marked = sum(f.holds(hashes) for f in hash_filter.hash_filters(frequent, 8))
    assert marked[counts >= 4].all() and marked[counts < 4].mean() < 0.2
