"""Packing tokenised documents into sequences of fixed length.

Only the number of pieces of each length matters, so the plan is made on the
length histogram, which never has more than ``capacity`` rows.  A configuration
is a set of lengths that fits one sequence.  The linear program that covers all
pieces with the fewest configurations is solved by multiplicative weights: a
dynamic program over the knapsack finds the configurations of highest price, and
lengths that they cover ahead of others become cheaper.  Its fractional answer
is rounded to whole sequences and the few pieces left are packed by best fit.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, stored, with_total_before
from kestrel.session import ship_package

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
ID_BYTES = 4

# The tokenizer drops white space and never joins words across it, so distinct words are encoded once.
PIECES_KEPT = 400_000
BYTES_AT_ONCE = 1 << 22
CLOSING_MARKS = ".,;:!?)*#%\""
# Words whose lower case and pieces are the same by every version of Unicode; not those that may hold a special token.
PLAIN_WORD = re.compile(r"(?!.*<\|)[!-~À-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write a byte that has no visible character in Latin-1 as a character from 256 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_LEVEL = {byte: 256 + place for place, byte in enumerate(HIDDEN_BYTES)}


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit numbers, from a cache of encoded pieces.

    Words are cut by the pattern of the tokenizer's definition and new pieces go
    straight to its model.  Words of other scripts than Latin, and those
    that may hold a special token, take the tokenizer's own way.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        split = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.known: dict[str, bytes] = {}

    def _piece_ids(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LEVEL)
            ids = b"".join([token.id.to_bytes(ID_BYTES, "little") for token in self.model.tokenize(written)])
            self.known[piece] = ids
        return ids

    def _word_ids(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            lower = word.lower()
            letters = lower.rstrip(CLOSING_MARKS)
            if letters.isalpha():  # most words: one piece, and one more for the marks behind it
                marks = lower[len(letters):]
                return self._piece_ids(letters) + (self._piece_ids(marks) if marks else b"")
            return b"".join(map(self._piece_ids, self.pieces(lower)))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text (a string array); none for NULL."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        distinct = words.flatten().dictionary_encode()
        if len(self.known) > PIECES_KEPT:
            self.known.clear()
        encoded = pa.array(map(self._word_ids, distinct.dictionary.to_pylist()), pa.large_binary())
        in_order = encoded.take(distinct.indices)
        ends = np.frombuffer(in_order.buffers()[1], dtype=np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        data = in_order.buffers()[2]
        return [data[start:end].to_pybytes() for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]


def portions(texts: pa.Array, most_bytes: int = BYTES_AT_ONCE) -> list[tuple[int, int]]:
    """(first row, number of rows) of parts that hold about ``most_bytes`` each, whole texts only."""
    total = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    starts = [0, *(np.flatnonzero(np.diff(total // most_bytes)) + 1).tolist(), len(texts)]
    return [(start, end - start) for start, end in zip(starts, starts[1:]) if end > start]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Tokenise whole texts and cut those that exceed ``capacity``.

    Every document ends with id 0.  Returns ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32``.  A NULL text is empty: one piece with the
    closing id alone.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    id_type = docs.schema["doc_id"].dataType

    def cut(batches):
        encoder = word_encoder(definition.value)
        closing = END_ID.to_bytes(ID_BYTES, "little")
        for batch in batches:
            for portion in portions(batch.column(1)):
                part = batch.slice(*portion)
                rows = [
                    (row, piece, start // ID_BYTES, len(ids) // ID_BYTES, zlib.crc32(ids))
                    for row, text in enumerate(encoder.encode(part.column(1)))
                    for piece, start in enumerate(range(0, len(text) + ID_BYTES, capacity * ID_BYTES))
                    for ids in [(text + closing)[start:start + capacity * ID_BYTES]]
                ]
                row, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                     *(pa.array(values, pa.int64()) for values in (start, length, crc))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(
        cut, f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long")


def fillings(price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the highest price for every room, and a length to put there first (0: none)."""
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        total = price[1:room + 1] + best[room - 1::-1][:room]
        at = int(np.argmax(total))
        if total[at] > best[room - 1]:
            best[room], first[room] = total[at], at + 1
        else:
            best[room], first[room] = best[room - 1], first[room - 1]
    return best, first


def configurations(counts: np.ndarray, capacity: int, rounds: int = 40, step: float = 0.15) -> dict[tuple, float]:
    """A fractional solution: how often to use each configuration (a tuple of lengths).

    In every round the prices of the lengths fix the best filling for any room.
    Each length, longest first, is used with its best filling until ``step`` of
    some length's pieces are taken.  The price of a length falls with the share
    of its pieces already taken, so scarce ones are kept for later rounds.
    """
    left, uses = counts.astype(float), {}
    size = np.arange(capacity + 1)
    whole = np.maximum(counts, 1)
    for _ in range(rounds if counts.any() else 0):
        taken = 1 - left / whole
        weight = np.exp(-0.05 * (taken - taken[counts > 0].mean()))
        _, first = fillings(np.where(left > 1e-9 * whole, size * weight, -1.0), capacity)
        for length in np.flatnonzero(left > 1e-9 * whole)[::-1]:
            lot, room = {int(length): 1}, capacity - int(length)
            while room and first[room]:
                lot[int(first[room])] = lot.get(int(first[room]), 0) + 1
                room -= int(first[room])
            times = min(min(left[part], step * counts[part]) / times for part, times in lot.items())
            if times > 0:
                for part, number in lot.items():
                    left[part] -= number * times
                key = tuple(sorted(lot.items(), reverse=True))
                uses[key] = uses.get(key, 0.0) + times
    return uses


def rounded(uses: dict[tuple, float], counts: np.ndarray) -> tuple[list[tuple[int, tuple]], np.ndarray]:
    """Whole numbers of sequences for the configurations, most used first, and the pieces left over."""
    left, plan = counts.copy(), []
    for lot, times in sorted(uses.items(), key=lambda use: -use[1]):
        number = min(int(np.ceil(times)), *(int(left[part]) // count for part, count in lot))
        if number > 0:
            plan.append((number, lot))
            for part, count in lot:
                left[part] -= number * count
    return plan, left


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple]]:
    """Pack pieces longest first, each room with the longest piece that fits; equal sequences at once."""
    left, plan = counts.copy(), []
    while left.any():
        lot, room = {}, capacity
        for part in np.flatnonzero(left)[::-1].tolist():
            if part <= room:
                lot[part] = min(room // part, int(left[part]))
                room -= lot[part] * part
        number = min(int(left[part]) // count for part, count in lot.items())
        plan.append((number, tuple(lot.items())))
        for part, count in lot.items():
            left[part] -= number * count
    return plan


def sequence_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple]]:
    """How many sequences of which lengths take ``counts[length]`` pieces of every length."""
    plan, left = rounded(configurations(counts, capacity), counts)
    return plan + best_fit(left, capacity)


def plan_slots(plan: list[tuple[int, tuple]]) -> tuple[np.ndarray, ...]:
    """The plan by length and rank among pieces of that length.

    Returns sorted keys (length * 2**40 + first rank of a run) with the run's
    first sequence and the offset in it; a run has one piece per sequence.
    """
    keys, sequences, offsets = [], [], []
    next_rank, next_sequence = {}, 0
    for number, lot in plan:
        offset = 0
        for length, count in lot:
            for _ in range(count):
                rank = next_rank.get(length, 0)
                keys.append((length << 40) + rank)
                sequences.append(next_sequence)
                offsets.append(offset)
                next_rank[length] = rank + number
                offset += length
        next_sequence += number
    order = np.argsort(np.array(keys, dtype=np.int64))
    return tuple(np.array(values, dtype=np.int64)[order] for values in (keys, sequences, offsets))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of 1 to ``capacity`` tokens.

    The driver sees one count per length; the plan it makes is bounded by
    ``capacity`` too.  Pieces find their place by their rank among those of
    equal length.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    slots = pieces.sparkSession.sparkContext.broadcast(plan_slots(sequence_plan(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, sequences, offsets = slots.value
        wanted = (length.to_numpy() << 40) + rank.to_numpy()
        run = np.searchsorted(keys, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + wanted - keys[run], "offset": offsets[run]})

    ranked = with_total_before(
        pieces.select("*", F.xxhash64("doc_id", "piece").alias("draw"), F.lit(1).alias("one")),
        "length", "draw", "one", "rank", ties=("doc_id", "piece"))
    return ranked.select(*pieces.columns, place("length", "rank").alias("place")).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Place every document's tokens in as few sequences as the plan finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``.  Pieces fill a sequence from 0
    without gaps.  Repeated rows are packed each on their own; an empty table
    gives an empty result.
    """
    return pack_pieces(stored(token_pieces(docs, capacity, tokenizer), "pieces"), capacity)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, folder))
