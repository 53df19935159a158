"""Repair of conversations whose turns are missing, empty, repeated, cut or misattributed.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. The cheapest edits that reach such a form
come from a min-plus product: every turn is a small matrix that holds, for
each role before and after it, the least cost and the edits that cost it.
Matrices multiply in any grouping, so

* turns are range-partitioned by conversation and turn, and each task
  reduces its runs of turns to one matrix each: a conversation of any length
  spreads over tasks, and only its matrices meet in one place;
* frequent neighbours are replaced by rules (Re-Pair), and the matrix of a
  rule is computed once for all conversations that use it.

Edits: K keeps a turn (0), R gives it the role user or assistant (2), D
deletes it (3), I inserts an empty user or assistant turn (2). A turn that is
cut short costs 1 unless it is deleted; blank and repeated turns must be
deleted. Of equally cheap edits, the ASCII-least sequence is taken.

A NULL role or text counts as one space, NULL turns stand first, and turns
of one number follow a hash of role and text. Turns of a NULL conversation
form one conversation. Other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.storage import stored

# Turns reduced to one matrix; longer conversations have several.
RUN_TURNS = 4096
# Rules a task remembers before it starts a new grammar.
MAX_RULES = 1 << 14
# Longest audit kept as one string; longer ones are ropes that share their parts.
LEAF = 256

# Roles by first letter, and the state after a turn of that role; state 0 is the beginning.
SYSTEM, USER, ASSISTANT, OTHER = 1, 2, 3, 4
STATES = 4
FOLLOWS = {(0, SYSTEM), (0, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
FINAL = (0, ASSISTANT)
# Symbols of turns: one that must go, or a role with whether the text is cut short.
DELETED = 0
SYMBOLS = 1 + 2 * OTHER


class Rope:
    """Two texts one after the other, not copied together."""

    __slots__ = ("left", "right", "size")

    def __init__(self, left, right):
        self.left, self.right, self.size = left, right, len(left) + len(right)

    def __len__(self) -> int:
        return self.size

    def __str__(self) -> str:
        out, waiting = [], [self]
        while waiting:
            part = waiting.pop()
            if isinstance(part, Rope):
                waiting += (part.right, part.left)
            else:
                out.append(part)
        return "".join(out)


def chain(a, b):
    return a + b if len(a) + len(b) <= LEAF else Rope(a, b)


def better(a, b):
    """The cheaper of two (cost, audit) or None; of equally cheap ones the ASCII-least.

    Equally cheap audits of the same turns are never prefixes of each other
    (what follows would cost more), so the least parts make the least whole.
    """
    if a is None or b is None:
        return b if a is None else a
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if a[1] is b[1] or str(a[1]) <= str(b[1]) else b


def product(a: list, b: list) -> list:
    """Min-plus product of two matrices, given as rows of ``STATES`` entries."""
    out = []
    for start in range(0, len(a), STATES):
        row = [None] * STATES
        for middle, first in enumerate(a[start:start + STATES]):
            if first is None:
                continue
            for end, second in enumerate(b[middle * STATES:(middle + 1) * STATES]):
                if second is not None and (row[end] is None or first[0] + second[0] <= row[end][0]):
                    row[end] = better(row[end], (first[0] + second[0], chain(first[1], second[1])))
        out += row
    return out


IDENTITY = [(0, "") if s == t else None for s in range(STATES) for t in range(STATES)]


def _insertions() -> list:
    step = [(2, "I") if (s, t) in FOLLOWS and t != SYSTEM else None for s in range(STATES) for t in range(STATES)]
    once = [better(a, b) for a, b in zip(IDENTITY, step)]
    return product(once, once)  # two turns more are enough to reach any state


INSERTIONS = _insertions()


def turn_matrix(symbol: int) -> list:
    """Insertions before a turn, then what may happen to it."""
    role, cut = (symbol + 1) // 2, (symbol + 1) % 2
    edits = []
    for s in range(STATES):
        for t in range(STATES):
            best = (3, "D") if s == t else None
            if symbol != DELETED and (s, t) in FOLLOWS:
                if t == role:
                    best = better(best, (cut, "K"))
                elif t != SYSTEM:
                    best = better(best, (2 + cut, "R"))
            edits.append(best)
    return product(INSERTIONS, edits)


class Grammar:
    """Re-Pair rules over sequences of turn symbols, with the matrix of every rule."""

    def __init__(self):
        self.rules: dict[tuple[int, int], int] = {}
        self.matrices = [turn_matrix(s) for s in range(SYMBOLS)]

    def _replace(self, flat: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        at = np.flatnonzero((flat[:-1] == pair[0]) & (flat[1:] == pair[1]))
        if pair[0] == pair[1] and len(at):
            # Of overlapping places, every second one.
            begins = np.diff(at, prepend=-2) != 1
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0]
        flat = flat.copy()
        flat[at] = self.rules[pair]
        return np.delete(flat, at + 1)

    def reduce(self, sequences: list[bytes]) -> list[list]:
        """The matrix of each sequence, from rules shared by all of them."""
        flat = np.concatenate([np.r_[np.frombuffer(s, np.uint8).astype(np.int64), -1] for s in sequences])
        for pair in self.rules:
            flat = self._replace(flat, pair)
        while len(flat) > 1:
            inside = (flat[:-1] >= 0) & (flat[1:] >= 0)
            pairs, n = np.unique((flat[:-1] << 32 | flat[1:])[inside], return_counts=True)
            if not len(n) or n.max() < 2:
                break
            first, second = divmod(int(pairs[n.argmax()]), 1 << 32)
            self.rules[first, second] = len(self.matrices)
            self.matrices.append(product(self.matrices[first], self.matrices[second]))
            flat = self._replace(flat, (first, second))
        out, matrix = [], IDENTITY
        for symbol in flat.tolist():
            if symbol < 0:
                out.append(matrix)
                matrix = IDENTITY
            else:
                matrix = self.matrices[symbol] if matrix is IDENTITY else product(matrix, self.matrices[symbol])
        return out


def _rows(turns: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    return turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("place"))


def faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, copy, role, fault`` for every turn, without its text.

    ``role`` is a number by the first letter. ``fault`` is 'blank',
    'duplicate' (role and text seen earlier), 'truncated' or NULL. Equal
    turns are counted before they are shuffled.
    """
    trimmed = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    initial = F.substring("role", 1, 1)
    counted = _rows(turns).select(
        "conv_id", "turn", "place",
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
        .otherwise(OTHER).alias("role"),
        F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    ).groupBy("conv_id", "turn", "place", "role", "fault").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted, "conversation-turns")
    order = F.struct(F.col("turn").isNotNull(), "turn")
    first = stored(counted.groupBy("conv_id", "place").agg(F.min(order).alias("first")), "conversation-first-turns") \
        .select(F.col("conv_id").alias("c"), F.col("place").alias("p"), "first")
    rows = counted.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p")))
    again = (F.col("copy") > 1) | (order > F.col("first"))
    return rows.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")).select(
        "conv_id", "turn", "place", "copy", "role",
        F.when(again & (F.coalesce("fault", F.lit("")) != "blank"), "duplicate").otherwise(F.col("fault")).alias("fault"))


COUNTS = ("blank", "duplicate", "truncated", "illegal")
_ENTRY = ", ".join(f"{c} bigint" for c in ("turns", "lo", "hi", *COUNTS))


def _illegal(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    good = np.zeros((OTHER + 1, OTHER + 1), bool)
    for s, t in FOLLOWS:
        good[s, t] = s > 0
    return ~good[before, after]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce sorted turns to runs of one conversation each, with counts and a matrix."""
    grammar, part, number = Grammar(), TaskContext.get().partitionId(), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if len(grammar.rules) > MAX_RULES:
            grammar = Grammar()
        conv = batch.column("conv_id").fill_null(0).to_numpy() + 0
        unknown = batch.column("conv_id").is_null().to_numpy(zero_copy_only=False)
        role, symbol = batch.column("role").to_numpy(), batch.column("symbol").to_numpy().astype(np.uint8)
        fault = batch.column("kind").to_numpy()
        edges = np.flatnonzero((np.diff(conv) != 0) | (np.diff(unknown.astype(int)) != 0)) + 1
        edges = np.r_[0, edges, len(conv)]
        cuts = np.concatenate([np.arange(a, b, RUN_TURNS) for a, b in zip(edges[:-1], edges[1:])])
        ends = np.r_[cuts[1:], len(conv)]
        sequences = [symbol[a:b].tobytes() for a, b in zip(cuts, ends)]
        known = {s: i for i, s in enumerate(dict.fromkeys(sequences))}
        matrices = grammar.reduce(list(known))
        costs = [[-1 if e is None else e[0] for e in m] for m in matrices]
        audits = [["" if e is None else str(e[1]) for e in m] for m in matrices]
        turns = batch.column("turn")
        wrong = np.r_[False, _illegal(role[:-1], role[1:])]
        rows = []
        for i, (a, b, s) in enumerate(zip(cuts.tolist(), ends.tolist(), sequences)):
            numbers = turns.slice(a, b - a).drop_null().to_numpy()
            rows.append({
                "conv_id": None if unknown[a] else int(conv[a]), "part": part, "number": number + i,
                "turns": int(np.count_nonzero(np.diff(numbers))) + 1 if len(numbers) else 0,
                "lo": int(numbers[0]) if len(numbers) else None, "hi": int(numbers[-1]) if len(numbers) else None,
                **{c: int(np.count_nonzero(fault[a:b] == k + 1)) for k, c in enumerate(COUNTS[:3])},
                "illegal": int(wrong[a + 1:b].sum()), "first": int(role[a]), "last": int(role[b - 1]),
                "costs": costs[known[s]], "audits": audits[known[s]]})
        number += len(rows)
        yield pa.RecordBatch.from_pylist(rows, schema=RUN_SCHEMA)


RUN_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int64()), ("number", pa.int64())]
    + [(c, pa.int64()) for c in ("turns", "lo", "hi", *COUNTS, "first", "last")]
    + [("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))])
REPAIRS = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _joined(runs: Iterator[dict]) -> Iterator[dict]:
    """Fold each conversation's runs, in order, into its repair."""
    now = None

    def finished() -> dict:
        ends = product(now["row"], INSERTIONS)
        cost, audit = better(ends[FINAL[0]], ends[FINAL[1]])
        gaps = now["hi"] - now["lo"] + 1 - now["turns"] if now["turns"] else 0
        return {"conv_id": now["conv_id"], "gaps": gaps, **{c: now[c] for c in COUNTS},
                "cost": cost, "audit": str(audit)}

    for run in runs:
        matrix = [None if c < 0 else (c, a) for c, a in zip(run.pop("costs"), run.pop("audits"))]
        if now is None or now["conv_id"] != run["conv_id"]:
            if now is not None:
                yield finished()
            now = run | {"row": matrix[:STATES]}
            continue
        now["row"] = product(now["row"], matrix)
        now["illegal"] += int(_illegal(np.array(now["last"]), np.array(run["first"])))
        now["turns"] += run["turns"] - (run["turns"] > 0 and now["hi"] == run["lo"])
        for c in COUNTS:
            now[c] += run[c]
        now["lo"] = run["lo"] if now["lo"] is None else now["lo"]
        now["hi"], now["last"] = run["hi"] if run["hi"] is not None else now["hi"], run["last"]
    if now is not None:
        yield finished()


def repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its missing turn numbers, faults, and the cheapest edits.

    ``illegal`` counts neighbours whose roles may not follow each other.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for repair in _joined(row for batch in batches for row in batch.to_pylist()):
            rows.append(repair)
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in REPAIRS.split(", ")])
    kind = F.when(F.col("fault") == "blank", 1).when(F.col("fault") == "duplicate", 2) \
        .when(F.col("fault") == "truncated", 3).otherwise(0)
    order = ["conv_id", "turn", "place", "copy"]
    ordered = (faults(turns).select(*order, "role", kind.alias("kind"))
               .withColumn("symbol", F.when(F.col("kind").isin(1, 2), DELETED)
                           .otherwise(2 * F.col("role") - 1 + (F.col("kind") == 3).cast("int")))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    spec = ("conv_id bigint, part bigint, number bigint, " + _ENTRY
            + ", first bigint, last bigint, costs array<bigint>, audits array<string>")
    runs = ordered.mapInArrow(_runs, spec)
    return (runs.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
            .mapInArrow(fold, REPAIRS))


NAMES = {USER: "user", ASSISTANT: "assistant"}


def _edited(rows: Iterator[dict]) -> Iterator[tuple]:
    """Apply each conversation's edits to its turns: ``conv_id, role, text``.

    A conversation's edits come first, then its turns in order.
    """
    conv, edits, state = None, iter(""), 0

    def insert() -> tuple:
        nonlocal state
        state = ASSISTANT if state == USER else USER
        return conv, NAMES[state], ""

    for row in rows:
        if row["audit"] is not None:
            for _ in edits:  # after the last turn, only insertions are left
                yield insert()
            conv, edits, state = row["conv_id"], iter(row["audit"]), 0
            continue
        edit = next(edits)
        while edit == "I":
            yield insert()
            edit = next(edits)
        if edit == "R":
            yield (*insert()[:2], row["text"])
        elif edit == "K":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[row["role"][0]]
            yield conv, row["role"], row["text"]
    for _ in edits:
        yield insert()


def _with_edits(turns: DataFrame, repaired: DataFrame) -> DataFrame:
    """Turns behind their conversation's edits, in order, one conversation after the other."""
    none = F.lit(None).cast("string")
    heads = repaired.select("conv_id", F.lit(None).cast("bigint").alias("turn"), none.alias("role"), none.alias("text"),
                            F.lit(0).cast("bigint").alias("place"), "audit")
    both = heads.unionByName(_rows(turns).withColumn("audit", none)).withColumn("after", F.col("audit").isNull())
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "after", "turn", "place") \
        .select("conv_id", "role", "text", "audit")


def repaired_turns(turns: DataFrame, repaired: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn`` (from 0), ``role, text``."""
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, turn = object(), 0
        for conv, role, text in _edited(row for batch in batches for row in batch.to_pylist()):
            turn = turn + 1 if conv == last else 0
            last = conv
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "turn": turn, "role": role, "text": text}], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _with_edits(turns, repaired).mapInArrow(edit, "conv_id bigint, turn bigint, role string, text string")


def repair_digests(turns: DataFrame, repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a digest of each repaired conversation's ``role:text`` lines.

    A digest reads one conversation in order, so its turns pass through one
    task, which holds one of them at a time. Conversations without turns are left out.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, rows = None, None, []
        for name, role, text in _edited(row for batch in batches for row in batch.to_pylist()):
            if state is None or name != conv:
                if state is not None:
                    rows.append({"conv_id": conv, "repaired_sha256": state.hexdigest()})
                conv, state = name, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if state is not None:
            rows.append({"conv_id": conv, "repaired_sha256": state.hexdigest()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return _with_edits(turns, repaired).mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repairs and digests for every ``conv_id`` of ``conversations``, also those without turns left."""
    found = stored(repairs(turns), "conversation-repairs")
    digests = repair_digests(turns, found).withColumnRenamed("conv_id", "d")
    listed = conversations.select(F.col("conv_id").cast("bigint").alias("c")).distinct()
    nothing = hashlib.sha256(b"").hexdigest()
    return (listed.join(found, F.col("c").eqNullSafe(F.col("conv_id")), "left")
            .join(digests, F.col("c").eqNullSafe(F.col("d")), "left")
            .select(F.col("c").alias("conv_id"),
                    *[F.coalesce(n, F.lit(0)).alias(n) for n in ("gaps", *COUNTS, "cost")],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")))
