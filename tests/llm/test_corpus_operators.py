"""Corpus operators on small made-up documents, against plain Python."""
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from kestrel.llm import (
    common, components, exact_dedup, line_dedup, mixing, packing, pseudonyms, quality, sharding, simhash, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, document int, `key` int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, sources=None):
    """Documents with columns whose names the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None if t is None else len(t), "x", i, None) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, near copies, noise, one very long text, empty texts and NULL."""
    random.seed(7)
    vocabulary = ["".join(random.choices("abcdeéñ", k=random.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(random.choices(vocabulary, k=random.randint(1, 120))) + "." for _ in range(120)]
    near = [prose[5].replace(" ", "  ", 1), prose[5] + " more", prose[9].upper()]
    long = ". ".join(" ".join(random.choices(vocabulary, k=9)).capitalize() for _ in range(700))
    return prose + prose[:20] + near + ["", None, " \n\t", "one", "a b", "x x x x x x x", "same line.\nsame line.\n", long]


OPERATORS = {
    "shard": lambda d: sharding.shard_documents(d, 4), "mix": mixing.mix_sources, "mixed": mixing.mixed_documents,
    "judge": quality.judge_documents, "clean": quality.clean_documents, "copies": exact_dedup.group_copies,
    "drop copies": exact_dedup.drop_copies, "near": simhash.near_duplicates, "drop near": simhash.drop_near_duplicates,
    "pack": packing.pack_documents, "repeats": line_dedup.remove_repeats,
    "pseudonyms": lambda d: pseudonyms.pseudonymise(d, "k"),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_tagger([], [])),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_all_null_rows(spark, name):
    empty = table(spark, [])
    assert OPERATORS[name](empty).count() == 0
    nulls = spark.createDataFrame([(None,) * 8, (None,) * 8, (1, "a b c.", None, None, None, None, None, None)], SCHEMA)
    OPERATORS[name](nulls).collect()


def test_shards_move_only_into_the_new_one(spark, texts):
    rows = sharding.shard_documents(table(spark, texts), 16).collect()
    slots = defaultdict(list)
    for row in rows:
        text = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert row.grown_shard in (row.shard, 16)
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_jump_buckets_are_even():
    counts = np.bincount(sharding.jump_buckets(np.random.default_rng(1).integers(0, 2 ** 63, 40_000).astype("u8"), 10))
    assert len(counts) == 10 and counts.min() > 3700


def test_jump_buckets_follow_the_published_loop():
    def bucket(key, buckets):
        last, following = -1, 0
        while following < buckets:
            last, key = following, (key * 2862933555777941757 + 1) % 2 ** 64
            following = int((last + 1) * (2 ** 31 / ((key >> 33) + 1)))
        return last

    keys = [0, 1, 2 ** 64 - 1, *map(random.Random(3).getrandbits, [64] * 300)]
    for buckets in (1, 2, 16, 17):
        assert sharding.jump_buckets(np.array(keys, dtype="u8"), buckets).tolist() == [bucket(k, buckets) for k in keys]


def test_mix_meets_the_targets(spark, texts):
    sources = [[None, "b", "a", "c", "c", "c"][i % 6] for i in range(len(texts))]
    rows = mixing.mix_sources(table(spark, texts, sources)).collect()
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(WORD.findall(text or ""))
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    target, full = {}, set()
    while True:  # share out again until no source exceeds three times its size
        room = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else room * weight[s] / sum(weight[o] for o in sizes if o not in full)
                  for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for row in rows:
        assert row.target == pytest.approx(target[row.source]) and row.source_size == sizes[row.source]
        assert row.taken == row.copies * row.size and row.copies <= 3
        taken[row.source] += row.taken
    largest = max(row.size for row in rows)
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in sizes)


def test_quality_counts(spark, texts):
    for row in quality.judge_documents(table(spark, texts)).collect():
        text = texts[row.document.doc_id] or ""
        words, windows = WORD.findall(text), defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k:k + 3])].append(k)
        repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_quality_removes_failed_lines(spark):
    prose = "\n".join(" ".join(f"word{n}x{k}" for k in range(9)) + "." for n in range(8))
    menu = "\n".join(["Home | News | Sport | Weather."] * 3)
    docs = table(spark, [prose, prose + "\nAll rights reserved.", menu + "\n" + "no end of line here\n" * 20])
    kept = {row.doc_id: row for row in quality.clean_documents(docs).collect()}
    assert set(kept) == {0, 1} and kept[0].text == prose
    assert kept[1].text == prose and kept[1].n_chars == len(prose)


def test_lines_with_a_complete_sentence_stay(spark):
    prose = " ".join(f"word{n} and{n} so{n} on{n}." for n in range(20))
    lines = [prose + " cut", prose + " " * 40, prose + "\t\r", "这是一个完整的句子。还有"]
    failed = ["See vol. 3 no. 12", "no end of line here"]
    rows = quality.judge_documents(table(spark, ["\n".join([line, prose]) for line in lines + failed])).collect()
    assert {r.document.doc_id: r.clean_text for r in rows} == dict(enumerate(
        ["\n".join([line, prose]) for line in lines] + [prose] * len(failed)))


def test_only_rows_of_short_items_are_navigation(spark):
    prose = " ".join(f"word{n} and{n} so{n} on{n}." for n in range(20))
    lines = ["Il dit « oui », puis « non », puis « bien » et « merci ».", "La col·lecció, la instal·lació i la pel·lícula.",
             prose + " A | b | c | d. " + prose]
    menus = ["Home › News › Sport › Weather.", "• Home • News • Sport.", "One | two | three | four."]
    rows = quality.judge_documents(table(spark, ["\n".join([line, prose]) for line in lines + menus])).collect()
    assert {r.document.doc_id: r.clean_text for r in rows} == dict(enumerate(
        ["\n".join([line, prose]) for line in lines] + [prose] * len(menus)))


def weak_digest(text):
    return (common.F.length(text) % 7).cast("string")


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, weak_digest])
def test_exact_copies_even_when_digests_collide(spark, texts, digest):
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[fold(text)].append(i)
    rows = exact_dedup.group_copies(table(spark, texts), digest).collect()
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[fold(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        if digest is exact_dedup.sha256_hex:
            assert row.digest == hashlib.sha256(fold(texts[row.doc_id]).encode()).hexdigest()


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, weak_digest])
def test_later_deliveries_join_the_same_groups(spark, tmp_path, digest):
    deliveries = [[(1, "one"), (2, "Two"), (3, None)], [(5, "ONE"), (4, "four"), (0, "")], [(9, "two"), (8, "two!")]]
    seen = []
    for number, rows in enumerate(deliveries):
        path = str(tmp_path / f"day={number} 100%")  # a name that is written otherwise in a file's address
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
        seen += [(i, (text or "").lower()) for i, text in rows]
        found = exact_dedup.decided_copies(spark.read.parquet(path), digest, str(tmp_path / "state")).collect()
        groups = {i: [other for other, same in seen if same == text] for i, text in seen}
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == sorted(
            (i, max(group), len(group), i == max(group)) for i, group in groups.items())


def test_texts_without_a_copy_are_left_out_where_they_are_read(spark, tmp_path):
    table(spark, ["one", "ONE", "two", None, "", "three"]).write.parquet(str(tmp_path / "docs"))
    docs = exact_dedup.located(spark.read.parquet(str(tmp_path / "docs")))
    arrivals = docs.select(weak_digest(exact_dedup.folded(common.F.col("document.text"))).alias("digest"), "locator")
    groups = arrivals.groupBy("digest").agg(common.F.count("locator").alias("group_size"))
    differing = exact_dedup.differing_digests(arrivals, groups)
    assert "might_contain" in differing._jdf.queryExecution().optimizedPlan().toString()
    assert [row.digest for row in differing.collect()] == ["3"]  # "one" and "two"


def test_repeated_rows_leave_one(spark):
    docs = table(spark, ["a", "a", "b"])
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs.unionByName(docs)).collect()) == [1, 2]


def test_components_of_chains_and_hubs(spark):
    links = [(n, n + 1) for n in range(50, 90)] + [(7, n) for n in range(200, 260)] + [(3, 3), (260, 259)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 50 for n in range(50, 91)} | {n: 7 for n in [7, *range(200, 261)]}


@pytest.mark.parametrize("cell, shared", [(4096, 1), (16, 1), (16, 3)])
def test_simhash_groups(spark, texts, monkeypatch, cell, shared):
    monkeypatch.setattr(simhash, "CELL", cell)  # small cells: crowded blocks are dealt into parts
    monkeypatch.setattr(simhash, "blocks_shared", lambda n_prints, radius: shared)
    crowd = [f"w{n % 3} " * 3 for n in range(3)] + [None] * 30
    everything = texts + crowd
    rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, everything)).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    assert prints[everything.index(None)] == 0
    group = {i: i for i in prints}
    for _ in group:
        before = dict(group)
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
        if group == before:
            break
    assert {i: r.component_id for i, r in rows.items()} == group


def test_fingerprint_bits_are_majorities(texts):
    for text in texts[::9] + ["A b", "É É x Y", None, " "]:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % 2 ** 64 == expected


def test_near_fingerprints_agree_under_a_mask():
    assert [simhash.blocks_shared(n, 3) for n in (0, 10 ** 8, 10 ** 9, 10 ** 12)] == [1, 1, 2, 3]
    random.seed(5)
    for shared, n_masks in ((1, 4), (2, 10), (3, 20)):
        masks = simhash.block_masks(shared, 3)
        assert len(masks) == n_masks and all(-2 ** 63 <= mask < 2 ** 63 for mask in masks)
        for _ in range(500):
            difference = sum(1 << bit for bit in random.sample(range(64), 3))
            assert any(difference & mask == 0 for mask in masks)


def test_local_groups_link_chains():
    prints = np.array([0, 0b111, 0b111111, 0xFF << 40, 0xFFFF << 20], dtype=np.uint64)
    group = simhash.local_groups(prints, 3)
    assert group[0] == group[1] == group[2] and len(set(group.tolist())) == 3


def test_word_encoder_agrees_with_the_tokenizer():
    definition = packing.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    odd = ["", None, "  Hello World's  I'M 1234 don'T'S ...!! x%%% .a. 'll a-b_c", "<|startoftext|>x y<|endoftext|>, <|",
           "İstanbul ΣΑΣ ſ K ﬁ é e\u0301 ñandú ÀÉÿ", "漢字。 Привет, мир! 😀 ½ ±²³ ª µ ×÷", "\x00a\x1cb \x7f\x85 a\xa0b \u200b"]
    array = pa.array(["sliced off", *odd]).slice(1)
    for text, ids in zip(odd, packing.WordEncoder(definition).encode(array), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert packing.portions(pa.array(["abc", None, "d" * 9, "", "e"]), 4) == [(0, 2), (2, 3)]


def test_plan_finds_the_mixes_that_fill_sequences():
    counts = np.zeros(2049, dtype=np.int64)
    counts[[1028, 520, 516]], counts[504] = 6_000, 12_000  # best fit alone needs 11,000 sequences
    plan = packing.sequence_plan(counts, 2048)
    assert sum(number for number, _ in plan) <= 9_050
    assert Counter({length: sum(n * dict(lot).get(length, 0) for n, lot in plan) for length in (1028, 520, 516, 504)}) == {
        1028: 6_000, 520: 6_000, 516: 6_000, 504: 12_000}


def test_packing_is_a_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    odd = texts + ["It's 10.05, isn't it... <|endoftext|> É.,", "A B. C,", "é ́x 0 00"]
    tokenizer, capacity = Tokenizer.from_file(path), 256
    sequences = defaultdict(list)
    pieces = defaultdict(list)
    for row in packing.pack_documents(table(spark, odd), capacity).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    total = 0
    for i, text in enumerate(odd):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        total += len(ids)
        expected = [(k, at, len(ids[at:at + capacity]), zlib.crc32(ids[at:at + capacity].tobytes()))
                    for k, at in enumerate(range(0, len(ids), capacity))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[i]) == expected
    assert len(sequences) <= total / capacity * 1.05 + 1


def test_repeated_passages_are_removed_once(spark):
    passage = " ".join(f"word{n}" for n in range(12)) + "."
    docs = ["Own start here. " + passage + " Own end.", "Another one. " + passage.upper() + " Short.", passage + "\n" + passage, None]
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(table(spark, docs), min_run=12).collect()}
    assert rows[0].text == docs[0] and rows[0].n_removed == 0
    assert passage.upper() not in rows[1].text and rows[1].text.startswith("Another one.") and rows[1].text.endswith("Short.")
    assert rows[2].text.strip() == "" and [s.first_doc_id for s in rows[2].spans] == [0, 0]
    assert all(docs[i][s.start:s.end].lower() == passage for i in (1, 2) for s in rows[i].spans)
    assert rows[3].text is None


def test_chance_repeats_stay(spark):
    # Made-up texts: single sentences that recur alone stay, the same ones in one unbroken run go.
    said = [" ".join(f"say{n}x{k}" for k in range(9)) + "." for n in range(4)]
    docs = [" ".join(said), f"New words here. {said[0]} Others there. {said[2]} {said[3]} End.", f"Start anew. {said[1]} {said[2]}\n{said[3]} Finish now."]
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(table(spark, docs)).collect()}
    assert [rows[k].n_removed for k in (0, 1)] == [0, 0] and rows[1].text == docs[1] and rows[1].spans == []
    assert rows[2].text.split() == ["Start", "anew.", "Finish", "now."]


def test_repeated_passages_of_short_sentences_are_removed(spark):
    # Made-up texts: one- and two-word sentences, alone, in a shared passage and in a text that repeats itself.
    passage = " ".join(f"Ab{n}!! Cd{n} ef." for n in range(20))
    docs = ["Own start. " + passage + " Own end.", "Other. " + passage + " Other one.", "Ab3!! New. Cd5 ef. Text. Ab9!! Here. Cd1 ef.",
            "Ha! " * 9 + "Ha!", "Ho! " * 100]
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(table(spark, docs)).collect()}
    assert [rows[i].text for i in (0, 2, 3)] == [docs[i] for i in (0, 2, 3)]
    assert rows[1].text.split() == ["Other.", "Other", "one."] and {s.first_doc_id for s in rows[1].spans} == {0}
    assert rows[4].text.split() == ["Ho!"] * 6
    for row in rows.values():
        ends = [0, *(s.end for s in row.spans)]
        assert all(s.start >= end for s, end in zip(row.spans, ends))
        assert row.n_removed == len(docs[row.doc_id]) - len(row.text)


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers, addresses and the token are made up for this test.
    docs = ["Card 4539578763621486 and +1 (017) 555-7713.", "4539578763621486", "4539578763621487", "mail und.34@mail7.example.com.",
            "host 129.38.82.176, not 999.1.1.1", "on 1999-12-31, not 1999-13-31", 'token = "04dbebab91ab85687d33"', None, "plain"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, docs), "secret").collect()}
    card = re.search(r"\d{16}", rows[0].text)[0]
    assert rows[1].text == card != docs[1] and rows[2].text == docs[2]
    digits = [int(c) * (2 - k % 2) for k, c in enumerate(card)]
    assert sum(d - 9 if d > 9 else d for d in digits) % 10 == 0
    assert [re.sub(r"\d", "9", rows[i].text) == re.sub(r"\d", "9", docs[i]) for i in (0, 1, 5)] == [True] * 3
    assert "999.1.1.1" in rows[4].text and "129.38.82.176" not in rows[4].text
    assert "1999-13-31" in rows[5].text and "1999-12-31" not in rows[5].text
    assert "und.34@" not in rows[3].text and "04dbeb" not in rows[6].text and len(rows[6].text) == len(docs[6])
    assert rows[7].text is None and rows[8].n_replaced == 0


def test_pseudonyms_cover_other_ways_of_writing(spark):
    # Numbers, dates and passwords are made up for this test.
    values = ["555-123-4567", "+1 555 123 4567", "(555) 123-4567", "+420 601 234 567", "4111 1111 1111 1111", "4111111111111111",
              "378282246310005", "3782 822463 10005", "31.12.1999", "12/31/1999", "1999/12/31"]
    docs = [f"It is {v}, yes." for v in values] + ["password: hunter2.", "on 1.2.1999 it", "in 1999 and 2000, 12 345 678 of 10.5"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, docs), "secret").collect()}
    digits = [re.sub(r"\D", "", rows[i].text) for i in range(len(values))]
    for i, value in enumerate(values):
        assert value not in rows[i].text and re.sub(r"\d", "9", rows[i].text) == re.sub(r"\d", "9", docs[i])
    assert digits[0] == digits[2] == digits[1][1:] and digits[4] == digits[5] and digits[6] == digits[7]
    assert digits[8][4:] + digits[8][2:4] + digits[8][:2] == digits[10] and int(digits[9][2:4]) > 12
    assert re.fullmatch(r"password: [0-9a-f]{7}\.", rows[11].text)
    assert re.fullmatch(r"on \d+\.\d+\.\d{4} it", rows[12].text) and rows[12].n_replaced == 1
    assert rows[13].text == docs[13]


def test_long_unbroken_text_and_missing_key(spark):
    docs = ["a1" * 150_000, "x" * 99_999 + " write to jo@mail.example.com"]  # the address is made up
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, docs), "secret").collect()}
    assert rows[0].text == docs[0] and rows[1].n_replaced == 1 and "jo@" not in rows[1].text
    with pytest.raises(ValueError):
        pseudonyms.document_pseudonyms(spark, "unused")


def test_clean_words_are_learnt_from_whole_texts():
    # Made-up words: "late" stands only behind the first 64 words of clean texts.
    clean = [" ".join([f"c{n}x{k}" for k in range(90)] + ["late"] * 60) for n in range(30)]
    tagger = toxicity.fit_tagger(clean + [f"t{n} vile{n} vilest " * 3 for n in range(30)], [0] * 30 + [1] * 30)
    assert tagger.weights.get("=late", 0) < 0


def test_permutation_is_one_to_one(spark):
    values = spark.range(189 * 11).select(pseudonyms.permuted(common.F.col("id"), (189, 11), "k", "x").alias("p"))
    assert sorted(r.p for r in values.collect()) == list(range(189 * 11))


def test_chain_marginals_match_enumeration():
    potentials, transition = np.array([0.3, -1.0, 2.0, 0.1]), np.array([[1.5, 0.4], [0.7, 2.0]])
    total = np.zeros(4)
    weights = 0
    for states in np.ndindex(2, 2, 2, 2):
        weight = np.exp(potentials @ states) * np.prod([transition[a, b] for a, b in zip(states, states[1:])])
        total, weights = total + weight * np.array(states), weights + weight
    free = [np.empty(0), potentials, np.zeros(700)]
    found = toxicity.chain_marginals(free, np.array([0, 4, 700]), transition)
    # A first word is entered from either state alike, which the transition then weighs.
    start = transition.sum(axis=0)
    total, weights = np.zeros(4), 0
    for states in np.ndindex(2, 2, 2, 2):
        weight = start[states[0]] * np.exp(potentials @ states) * np.prod([transition[a, b] for a, b in zip(states, states[1:])])
        total, weights = total + weight * np.array(states), weights + weight
    assert np.allclose(found[1], total / weights) and len(found[2]) == 700


def test_toxic_texts_are_found_in_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    labels = common.read_table_file(spark, folder, "labels").select("doc_id", "toxic")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert len(rows) > 500 and sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.95
