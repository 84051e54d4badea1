"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in
turn.  Rows are kept (K), given another role (R) or deleted (D), and empty turns are
inserted (I).  A dynamic program finds the cheapest edits.  The edits so far, the
audit, are nodes of a tree that share their beginnings; of two audits of equal cost
the smaller text wins, which the longest common prefix decides.

Long conversations are cut into segments that are solved at the same time, each
for every state it may start in, and then chained.
"""

from __future__ import annotations

import hashlib
from collections import deque
from functools import cmp_to_key

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.session import ship_package

SEGMENT = 4096
BLANKS = " \t\n\x0b\x0c\r"
MODULUS = (1 << 61) - 1
# What was written last: nothing, a system turn, a user turn, an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
BY_INITIAL = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
CLOSING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROW = ["conv_id", "turn", "role", "digest"]

SEGMENT_COLUMNS = ("segment long, turn long, role string, digest binary, least_turn long, last_turn long, n_turns long,"
                   " last string, illegal long, blank long, duplicate long, truncated long,"
                   " moves array<struct<entry:int,exit:int,cost:long,rank:int,audit:string>>")
MOVE = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()), ("audit", pa.string())])
SEGMENT_FIELDS = [
    ("segment", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("digest", pa.binary()), ("least_turn", pa.int64()),
    ("last_turn", pa.int64()), ("n_turns", pa.int64()), ("last", pa.string()), ("illegal", pa.int64()), ("blank", pa.int64()),
    ("duplicate", pa.int64()), ("truncated", pa.int64()), ("moves", pa.list_(MOVE))]


class Audits:
    """Texts that grow at their end, as nodes that share what they have in common.

    Every node has a rolling hash of its text and its ancestors 1, 2, 4, ... steps
    up, so two texts are compared in a logarithmic number of steps.
    """

    def __init__(self):
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [[]]

    def add(self, parent: int, letter: str) -> int:
        ancestors = [parent]
        while len(self.up[ancestors[-1]]) >= len(ancestors):
            ancestors.append(self.up[ancestors[-1]][len(ancestors) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * 1_000_003 + ord(letter) + 1) % MODULUS)
        self.up.append(ancestors)
        return len(self.letter) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def compare(self, a: int, b: int) -> int:
        """Negative, zero or positive as the text of ``a`` is before, equal to or after that of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._at_depth(a, depth), self._at_depth(b, depth)
        if self.hash[x] != self.hash[y]:
            for step in reversed(range(len(self.up[x]))):  # up to the last place where they differ
                if step < len(self.up[x]) and self.hash[self.up[x][step]] != self.hash[self.up[y][step]]:
                    x, y = self.up[x][step], self.up[y][step]
        order = 0
        while x != y:  # equal hashes are believed only where the nodes are the same
            if self.letter[x] != self.letter[y]:
                order = -1 if self.letter[x] < self.letter[y] else 1
            x, y = self.up[x][0], self.up[y][0]
        return order or self.depth[a] - self.depth[b]

    def _at_depth(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node


def offer(audits: Audits, cells: list, state: int, cost: int, parent: int, letter: str) -> None:
    """Put an audit in the cell of its state if it is cheaper, or as cheap and smaller."""
    held = cells[state]
    if held is None or cost < held[0]:
        cells[state] = (cost, audits.add(parent, letter))
    elif cost == held[0]:
        node = audits.add(parent, letter)
        if audits.compare(node, held[1]) < 0:
            cells[state] = (cost, node)


def solve(rows: list[tuple[str, str]], entry: int) -> list[tuple[int, int, int, str]]:
    """The best audit of ``rows`` for every state they can end in.

    ``rows`` has the initial of the role and the fault of each row.  Returns (exit, cost, rank,
    audit); ranks order the audits as texts.  Audits end with a row, never an
    insertion, so none begins with another.
    """
    audits, cells = Audits(), [None] * 4
    cells[entry] = (0, 0)
    for initial, fault in rows:
        for source, target in ((EMPTY, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)):
            if cells[source]:
                offer(audits, cells, target, cells[source][0] + INSERT, cells[source][1], "I")
        before, cells = cells, [None] * 4
        for state, cell in enumerate(before):
            if cell is None:
                continue
            cost, node = cell
            offer(audits, cells, state, cost + DELETE, node, "D")
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED * (fault == "truncated")
                if initial in BY_INITIAL[state]:
                    offer(audits, cells, BY_INITIAL[state][initial], cost, node, "K")
                offer(audits, cells, FOLLOWING[state], cost + REROLE, node, "R")
    ends = [(state, *cell) for state, cell in enumerate(cells) if cell]
    ends.sort(key=cmp_to_key(lambda a, b: audits.compare(a[2], b[2])))
    return [(state, cost, rank, audits.text(node)) for rank, (state, cost, node) in enumerate(ends)]


def chain(segments: list[list[tuple[int, int, int, int]]]) -> tuple[int, list[tuple[int, int]]]:
    """The cheapest way through the segments of a conversation: its cost and (entry, exit) of each.

    A segment is a list of (entry, exit, cost, rank).  Ways that agree so far are in one
    state, so the ranks of their next moves decide which audit is smaller.
    """
    audits, cells = Audits(), [(0, 0), None, None, None]
    for moves in segments:
        before, cells = cells, [None] * 4
        for entry, leaving, cost, rank in moves:
            if before[entry]:
                offer(audits, cells, leaving, before[entry][0] + cost, before[entry][1], str(rank))
    ends = [(cell[0] + INSERT * len(CLOSING[state]), cell[1]) for state, cell in enumerate(cells) if cell]
    cost, node = min(ends, key=cmp_to_key(lambda a, b: a[0] - b[0] or audits.compare(a[1], b[1])))
    way, state = [], EMPTY
    for moves, rank in zip(segments, audits.text(node)):
        leaving = next(move[1] for move in moves if (move[0], str(move[3])) == (state, rank))
        way.append((state, leaving))
        state = leaving
    return cost, way


def text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(F.col("text").cast("binary"), 256)), 1, 16).alias("digest")


def judged_turns(turns: DataFrame) -> DataFrame:
    """One row per different turn row, without its text: number of copies and what is wrong with it."""
    text = F.col("text")
    last = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    rows = turns.select("conv_id", "turn", "role", text_digest(), (last == "").alias("blank"),
                        (~last.isin(*".!?")).alias("open"))
    rows = stored(rows.groupBy(*ROW, "blank", "open").agg(F.count(F.lit(1)).alias("copies")), "turns")
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first")).select(
        *[F.col(c).alias(f"first_{c}") for c in ("conv_id", "role", "digest")], F.col("first.turn").alias("first_turn"))
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ROW]
    return rows.join(first, same, "left").select(*rows.columns, F.col("first_role").isNull().alias("seen"))


def solve_segments(judged: DataFrame) -> DataFrame:
    """Best audits of every segment, with the counts that conversations are described by."""
    id_type = judged.schema["conv_id"].dataType.simpleString()

    def solved(batches):
        part, number = TaskContext.get().partitionId(), 0
        segment, rows, current = None, [], None

        def finished():
            entries = [EMPTY] if segment.pop("starts") else range(4)
            segment["moves"] = [dict(zip(("entry", "exit", "cost", "rank", "audit"), (entry, *end)))
                                for entry in entries for end in solve(rows, entry)]
            return segment

        for batch in batches:
            done = []
            for conv_id, turn, role, digest, blank, is_open, copies, seen in zip(*(c.to_pylist() for c in batch.columns)):
                for copy in range(copies):
                    fault = "blank" if blank else "duplicate" if seen or copy else "truncated" if is_open else ""
                    if segment is None or conv_id != current or len(rows) == SEGMENT:
                        if segment:
                            done.append(finished())
                        # Only the first conversation of a partition may have begun in an earlier one.
                        starts = conv_id != current if number else part == 0
                        current, rows = conv_id, []
                        segment = {"conv_id": conv_id, "segment": (part << 32) + number, "turn": turn, "role": role,
                                   "digest": digest, "least_turn": turn, "last_turn": turn,
                                   "n_turns": int(turn is not None), "last": role[:1], "illegal": 0,
                                   "blank": 0, "duplicate": 0, "truncated": 0, "starts": starts}
                        number += 1
                    else:
                        segment["illegal"] += segment["last"] + role[:1] not in ("su", "ua", "au")
                        segment["n_turns"] += turn != segment["last_turn"]
                    segment["last"], segment["last_turn"] = role[:1], turn
                    if segment["least_turn"] is None:  # turns without a number come first
                        segment["least_turn"] = turn
                    if fault:
                        segment[fault] += 1
                    rows.append((role[:1], fault))
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow_schema(batch))
        if segment:
            yield pa.RecordBatch.from_pylist([finished()], arrow_schema(batch))

    def arrow_schema(batch):
        return pa.schema([batch.schema.field("conv_id"), *SEGMENT_FIELDS])

    ordered = judged.repartitionByRange(*ROW).sortWithinPartitions(*ROW)
    return stored(ordered.select(*ROW, "blank", "open", "copies", "seen").mapInArrow(
        solved, f"conv_id {id_type}, {SEGMENT_COLUMNS}"), "segments")


def choose_audits(segments: DataFrame) -> DataFrame:
    """The way through each conversation: a row per segment, the last one with the conversation's ``report``."""
    id_type = segments.schema["conv_id"].dataType.simpleString()
    counts = ["blank", "duplicate", "truncated"]

    def described(parts):
        cost, way = chain([[(m["entry"], m["exit"], m["cost"], m["rank"]) for m in part["moves"]] for part in parts])
        joints = list(zip(parts, parts[1:]))
        turns = [t for part in parts for t in (part["least_turn"], part["last_turn"]) if t is not None]
        n_turns = sum(p["n_turns"] for p in parts) - sum(a["last_turn"] == b["turn"] is not None for a, b in joints)
        illegal = sum(p["illegal"] for p in parts) + sum(a["last"] + b["role"][:1] not in ("su", "ua", "au") for a, b in joints)
        report = {"gaps": max(turns) - min(turns) + 1 - n_turns if turns else 0, "illegal": illegal, "cost": cost,
                  "closing": CLOSING[way[-1][1]], **{c: sum(p[c] for p in parts) for c in counts}}
        return [{"conv_id": part["conv_id"], "segment": part["segment"], "entry": entry, "exit": leaving,
                 "report": report if part is parts[-1] else None} for part, (entry, leaving) in zip(parts, way)]

    def chosen(batches):
        parts, schema = [], None
        for batch in batches:
            done = []
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("segment", pa.int64()), ("entry", pa.int32()),
                                ("exit", pa.int32()), ("report", pa.struct([(c, pa.int64()) for c in [
                                    "gaps", *counts, "illegal", "cost"]] + [("closing", pa.string())]))])
            for part in batch.to_pylist():
                if parts and part["conv_id"] != parts[0]["conv_id"]:
                    done += described(parts)
                    parts = []
                parts.append(part)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if parts:
            yield pa.RecordBatch.from_pylist(described(parts), schema)

    light = segments.withColumn("moves", F.transform("moves", lambda m: m.dropFields("audit")))
    return stored(light.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        chosen, f"conv_id {id_type}, segment long, entry int, exit int, report struct<gaps:long,blank:long,duplicate:long,"
                "truncated:long,illegal:long,cost:long,closing:string>"), "audits")


def repaired_turns(turns: DataFrame, pieces: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``role``, ``text``.

    ``pieces`` has the chosen audit of every segment beside its first row.  It is dealt
    out among the texts, so each text moves once and one row at a time is in memory.  A
    conversation's turns follow each other in one partition.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    texts = turns.select("conv_id", "turn", "role", text_digest(), F.lit(None).cast("long").alias("segment"), "text")
    both = texts.unionByName(pieces.select(*ROW, "segment", F.col("audit").alias("text")))

    def edited(batches):
        current, waiting, state, rows, schema = None, deque(), EMPTY, [], None

        def insert():
            nonlocal state
            while waiting and waiting[0] == "I":
                waiting.popleft()
                state = FOLLOWING[state]
                rows.append((current, ROLES[state], ""))

        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("role", pa.string()), ("text", pa.string())])
            for conv_id, role, segment, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    insert()  # what the last conversation ends with
                    current, waiting, state = conv_id, deque(), EMPTY
                if segment is not None:
                    waiting.extend(text)
                    continue
                insert()
                edit = waiting.popleft()
                if edit != "D":
                    state = BY_INITIAL[state][role[:1]] if edit == "K" else FOLLOWING[state]
                    rows.append((conv_id, role if edit == "K" else ROLES[state], text))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
            rows.clear()
        insert()
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    return both.repartition("conv_id").sortWithinPartitions(*ROW, F.col("segment").asc_nulls_last()).select(
        "conv_id", "role", "segment", "text").mapInArrow(edited, f"conv_id {id_type}, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, read turn by turn from ``repaired_turns``."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digested(batches):
        current, digest, schema = None, None, None
        for batch in batches:
            done = []
            schema = pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())])
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role}:{text}".encode()
                if digest and conv_id == current:
                    digest.update(b"\n" + line)
                    continue
                if digest:
                    done.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
                current, digest = conv_id, hashlib.sha256(line)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "repaired_sha256": digest.hexdigest()}], schema)

    return repaired.mapInArrow(digested, f"conv_id {id_type}, repaired_sha256 string")


def filled_turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def chosen_audits(turns: DataFrame) -> DataFrame:
    """The audit of every segment beside its first row; the last one of a conversation has its ``report``."""
    segments = solve_segments(judged_turns(turns))
    chosen = choose_audits(segments).drop("conv_id")
    audit = F.filter("moves", lambda m: (m["entry"] == F.col("entry")) & (m["exit"] == F.col("exit")))[0]["audit"]
    return stored(segments.join(chosen, "segment").select(
        *ROW, "segment", F.concat(audit, F.coalesce("report.closing", F.lit(""))).alias("audit"), "report"), "pieces")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All conversations repaired: ``conv_id``, ``role``, ``text``, in order within each partition.

    Turns are ordered by ``turn`` (NULL first), then by role and digest of the text.  A
    blank turn, or one whose role and text came before in its conversation, is deleted.
    NULL roles and texts count as one blank.  An empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    turns = filled_turns(turns)
    return repaired_turns(turns, chosen_audits(turns))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations`` (column ``conv_id``) and how it is repaired.

    Returns ``conv_id``, the numbers ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (neighbours whose roles do not follow each other), the
    ``cost`` of the cheapest repair, its ``audit`` (one letter per edit) and the digest of
    the repaired text.  A conversation without turns has zeros and an empty audit.
    Rows are treated as in ``repair_conversations``.
    """
    ship_package(turns.sparkSession)
    turns = filled_turns(turns)
    pieces = chosen_audits(turns)
    in_order = F.sort_array(F.collect_list(F.struct("segment", "audit")))
    audits = pieces.groupBy("conv_id").agg(
        F.array_join(F.transform(in_order, lambda piece: piece["audit"]), "").alias("audit"),
        F.max("report").alias("report")).withColumnRenamed("conv_id", "audited")
    digests = conversation_digests(repaired_turns(turns, pieces)).withColumnRenamed("conv_id", "digested")
    return (
        conversations.select("conv_id").distinct()
        .join(audits, F.col("conv_id").eqNullSafe(F.col("audited")), "left")
        .join(digests, F.col("conv_id").eqNullSafe(F.col("digested")), "left")
        .select("conv_id", *[F.coalesce(f"report.{c}", F.lit(0)).alias(c)
                             for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                F.coalesce("audit", F.lit("")).alias("audit"),
                F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
    )
