"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers encode a space and the text. Their tokens are byte ranges
of it; two tokens are linked when their ranges overlap, and wherever two
tokens end together, the ranges fall into groups. A pair of ids linked
often across the corpus shows which token of one vocabulary stands for
which of the other.

Texts are encoded once and stored as packed ids. The ranges of all texts of
a slice are then merged in lockstep: one state vector holds a pointer into
either token sequence for every text (long texts have several), each step
emits a link from every pointer pair and moves the pointer whose token ends
first, or both, which is a cut; texts that are done leave the vector.

Pair counts come from all texts. The most frequent pairs, a bounded number,
travel to every task; links of rarer pairs look their count up in a join.

A text that is NULL or empty, or whose tokens do not spell it (one that holds
U+2581, which the second tokenizer writes for a space), has no tokens:
zeros and an empty digest. Repeated rows each have a result, other columns
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import slices, spread
from quern.llm.tables import documents
from quern.llm.tokens import Pieces, grown
from quern.llm.workers import kept, release
from quern.storage import stored

# Pairs whose counts travel to every task, at 16 bytes each.
FREQUENT_PAIRS = 1 << 20
# First-side tokens one pointer pair passes; a longer text has several pairs.
LANE = 256
# Pairs a task gathers before it passes their counts on.
GATHERED = 1 << 21
# Distinct pieces of text a worker remembers with their ids.
REMEMBERED = 600_000
SPACE_MARK = "▁"


def byte_alphabet() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for
    the characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer's vocabulary, and the ids of pieces it has encoded."""

    def __init__(self, encode, spelled: list[bytes]):
        self.encode = encode  # texts, each taken with a space before it -> arrays of ids
        self.spelled = np.array([*spelled, b""], object)[:-1]
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        self.after_space = np.array([s[:1] == b" " for s in spelled])
        self.forget()

    def forget(self) -> None:
        self.ids, self.used = np.zeros(1 << 16, np.uint16), 0
        self.begins, self.counts = np.zeros(1 << 16, np.int64), np.full(1 << 16, -1, np.int64)

    def learn(self, places: np.ndarray, runs: list[str], total: int) -> None:
        """Encode pieces many at a time; each begins at its leading space."""
        self.begins, self.counts = grown(self.begins, total), grown(self.counts, total, -1)
        if not runs:
            return
        ids = np.concatenate([self.encode([run[1:]])[0] for run in runs])
        begins = np.flatnonzero(self.after_space[ids])
        self.ids = grown(self.ids, self.used + len(ids))
        self.ids[self.used:self.used + len(ids)] = ids
        self.begins[places] = self.used + begins
        self.counts[places] = np.diff(begins, append=len(ids))
        self.used += len(ids)


class TwoTokenizers:
    """A byte-level tokenizer and a SentencePiece model, over the same pieces of text.

    Neither has a token that holds a space behind another character, so a text
    cut at its spaces gives the same ids as the whole, as long as no piece is
    empty or ends in white space; a text with such a piece is encoded whole.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        import sentencepiece
        from tokenizers import Tokenizer
        first = Tokenizer.from_str(definition)
        first.encode_special_tokens = True  # their strings are plain text here
        alphabet = byte_alphabet()
        names = [""] * first.get_vocab_size()
        for name, i in first.get_vocab().items():
            names[i] = name
        second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in range(len(second))]
        self.sides = (
            Side(lambda texts: [np.array(e.ids, np.uint16) for e in first.encode_batch_fast(
                [" " + t for t in texts], add_special_tokens=False)],
                [bytes(alphabet[c] for c in name) for name in names]),
            Side(lambda texts: [np.array(ids, np.uint16) for ids in second.encode(texts, num_threads=1)], pieces))
        self.known = Pieces()

    def encode(self, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of every text on both sides; none where they do not spell it."""
        if self.known.count > REMEMBERED:
            self.known = Pieces()
            for side in self.sides:
                side.forget()
        texts = column.to_pylist()
        usable = [bool(t) and SPACE_MARK not in t for t in texts]
        if not all(usable):
            column = pa.array([text if ok else "" for text, ok in zip(texts, usable)], pa.string())
        numbers, offsets, places, runs = self.known.of(column)
        for side in self.sides:
            side.learn(places, runs, self.known.count)
        nothing = np.zeros(0, np.uint16)
        out = []
        for text, ok, i, j in zip(texts, usable, offsets[:-1], offsets[1:]):
            ids = (nothing, nothing)
            if ok:
                ids = tuple(side.encode([text])[0] if (counts := side.counts[numbers[i:j]]).min() < 0
                            else side.ids[spread(side.begins[numbers[i:j]], counts)] for side in self.sides)
                whole = b" " + text.encode()
                if any(b"".join(side.spelled[x].tolist()) != whole for side, x in zip(self.sides, ids)):
                    ids = (nothing, nothing)
            out.append(ids)
        return out


def merge(a_ends: np.ndarray, b_ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts between two token sequences over the same texts.

    ``a_ends`` and ``b_ends`` are the tokens' last bytes, counted over all
    texts; ``offsets`` tells where each text's first-side tokens begin.
    Returns both tokens of every link, and of every cut.
    """
    counts = np.diff(offsets)
    lanes = -(-counts // LANE)
    a = LANE * spread(np.zeros_like(lanes), lanes) + np.repeat(offsets[:-1], lanes)
    stop = np.minimum(a + LANE, np.repeat(offsets[1:], lanes))
    b = np.searchsorted(b_ends, np.r_[0, a_ends][a], side="right")
    links, cuts = ([], []), ([], [])
    while len(a):
        links[0].append(a)
        links[1].append(b)
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        cuts[0].append(a[together])
        cuts[1].append(b[together])
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (*links, *cuts))


STORED = pa.schema([("docs", pa.list_(pa.int64())), ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())),
                    ("ids", pa.binary())])


def encoded(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Store the ids of all texts, a slice of texts a row."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = shared.value
        both = kept(("two", hash(files)), lambda: TwoTokenizers(*files))
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for part in slices(batch, "text"):
                ids = both.encode(part.column("text"))
                sides = list(zip(*ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("doc_id").to_pylist()], STORED.field(0).type),
                     *[pa.array([[len(x) for x in side]], STORED.field(1).type) for side in sides],
                     pa.array([pack(np.concatenate([x for side in sides for x in side]).astype("<u2").tobytes())],
                              pa.binary())], schema=STORED)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInArrow(encode, "docs array<bigint>, a array<int>, b array<int>, ids binary"), "token-pairs")


class Slice:
    """The merged tokens of one stored slice of texts."""

    def __init__(self, row: dict, sizes: tuple[np.ndarray, np.ndarray]):
        self.docs = row["docs"]
        self.offsets = [np.r_[0, np.cumsum(row[side], dtype=np.int64)] for side in "ab"]
        ids = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["ids"]), "<u2")
        self.ids = ids[:self.offsets[0][-1]], ids[self.offsets[0][-1]:]
        ends = [np.cumsum(size[i]) for size, i in zip(sizes, self.ids)]
        self.link_a, self.link_b, self.cut_a, self.cut_b = merge(*ends, self.offsets[0])
        self.pairs = self.ids[0][self.link_a].astype(np.int64) * len(sizes[1]) + self.ids[1][self.link_b]

    def by_text(self, a: np.ndarray) -> np.ndarray:
        """The text of each first-side token."""
        return np.searchsorted(self.offsets[0], a, side="right") - 1

    def groups(self, names: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """Every text's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` are ids as text with each ending."""
        ends = [np.zeros(len(i), bool) for i in self.ids]
        ends[0][self.cut_a] = ends[1][self.cut_b] = True
        cuts = [np.r_[0, np.sort(c) + 1] for c in (self.cut_a, self.cut_b)]
        group = [np.cumsum(e) - e for e in ends]
        out = np.empty(len(ends[0]) + len(ends[1]), object)
        out[np.arange(len(ends[0])) + cuts[1][group[0]]] = names[0][ends[0].astype(int), self.ids[0]]
        out[np.arange(len(ends[1])) + cuts[0][group[1] + 1]] = names[1][ends[1].astype(int), self.ids[1]]
        bounds = self.offsets[0] + self.offsets[1]
        return ["".join(out[i:j].tolist())[:-1] for i, j in zip(bounds[:-1], bounds[1:])]


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(n, starts) if len(keys) else n


def pair_counts(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``pair, n, best`` of all linked id pairs; ``best`` marks the highest count of the second id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def emit() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for i in range(batch.num_rows):
                new = np.unique(Slice(batch.slice(i, 1).to_pylist()[0], sizes).pairs, return_counts=True)
                keys, n = _summed(np.r_[keys, new[0]], np.r_[n, new[1]])
                if len(keys) > GATHERED:
                    yield emit()
                    keys, n = keys[:0], n[:0]
        yield emit()

    counts = stored(tokens.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")),
                    "token-pair-counts")
    second = F.col("pair") % len(sizes[1])
    # One row for each id of the second vocabulary at most.
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    return stored(counts.join(F.broadcast(highest), second == F.col("b"))
                  .select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pair-ranks")


def frequent(counts: DataFrame, limit: int) -> int:
    """The least count, a power of two, that at most ``limit`` pairs reach (1 when all pairs fit)."""
    # One row for each power of two.
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    least, total = 62, 0
    for power, n in sorted(sizes, reverse=True):
        total += n
        if total > limit:
            return 1 << least
        least = power
    return 1


RESULT = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
                   + [("groups_sha256", pa.string()), ("rare", pa.list_(pa.int64()))])


def alignments(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """For every row of ``docs``: its tokens, groups and links, and how its links rank in the corpus.

    Columns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. Both files are read here and travel with the tasks.
    """
    definition, model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()
    sizes = tuple(side.sizes for side in TwoTokenizers(definition, model).sides)
    tokens = encoded(docs, definition, model)
    counts = pair_counts(tokens, sizes)
    least = frequent(counts, FREQUENT_PAIRS)
    common = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (common.column("pair").to_numpy(), common.column("n").to_numpy(), common.column("best").to_numpy()))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        pairs, n, best = shared.value
        names = tuple(np.array([[f"{i}{mark}" for i in range(len(size))] for mark in marks], object)
                      for size, marks in zip(sizes, (",|", ",;")))
        for batch in batches:
            for i in range(batch.num_rows):
                part = Slice(batch.slice(i, 1).to_pylist()[0], sizes)
                texts, text = len(part.docs), part.by_text(part.link_a)
                at = np.minimum(np.searchsorted(pairs, part.pairs), max(len(pairs) - 1, 0))
                found = pairs[at] == part.pairs if len(pairs) else np.zeros(len(at), bool)
                rare = [[]] * texts
                if not found.all():
                    order = np.argsort(text[~found], kind="stable")
                    rare = np.split(part.pairs[~found][order], np.cumsum(np.bincount(text[~found], minlength=texts))[:-1])
                ranked, counted = (np.bincount(text[found], weights=x[at[found]], minlength=texts).astype(np.int64)
                                   for x in (best, n)) if len(pairs) else (np.zeros(texts, np.int64),) * 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.docs, pa.int64()), *[pa.array(np.diff(o)) for o in part.offsets],
                     pa.array(np.bincount(part.by_text(part.cut_a), minlength=texts)),
                     pa.array(np.bincount(text, minlength=texts)), pa.array(ranked), pa.array(counted),
                     pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in part.groups(names)]),
                     pa.array(rare, pa.list_(pa.int64()))], schema=RESULT)

    columns = ", ".join(f"{c} bigint" for c in RESULT.names[:7]) + ", groups_sha256 string, rare array<bigint>"
    found = tokens.mapInArrow(report, columns)
    if least == 1:
        return found.drop("rare")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "token-alignments")
    rest = (found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
            .join(counts.where(F.col("n") < least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return found.join(rest, "row", "left").select(
        *RESULT.names[:5], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignments(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                      os.path.join(folder, "piece_bpe_32k.model"))
