"""Documents as token ids, packed with Simple-8b and read back.

Documents are range-partitioned by id, encoded, and written as a table of
shards: each shard holds whole documents in order, their ids packed into
64-bit words, the block offsets, and the number of ids before it in its
partition. Partition totals (one small row each) then place every shard in
the whole sequence, so no task sees more than its own part.

The text of a NULL document is empty, and an empty text is its end id
alone. Rows that repeat an id stand next to each other; a NULL id comes
first. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.llm import simple8b
from quern.llm.arrays import range_hashes, slices, spread, text_bytes
from quern.llm.tables import documents
from quern.llm.workers import kept
from quern.storage import stored

# Ids gathered before a shard is written; a longer document makes a longer shard.
SHARD_IDS = 1 << 20
# Distinct pieces a worker remembers; past it the memory starts afresh.
REMEMBERED = 1_500_000
SHARDS = ("part int, before bigint, n_ids bigint, doc_ids array<bigint>, "
          "counts array<bigint>, words binary, blocks array<bigint>")


# Last bytes of white space characters in UTF-8; other characters may share them.
SPACE_ENDS = np.zeros(256, bool)
SPACE_ENDS[[c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]] = True


class Pieces:
    """Numbers the distinct pieces between the spaces of texts; number 0 is the empty piece.

    A piece is found by a hash of its bytes, then compared with the bytes kept
    of it. One that only shares a hash is given number 0: no ids are kept for it.
    """

    def __init__(self):
        self.hashes, self.numbers = np.zeros(1, np.uint64), np.zeros(1, np.int64)  # in order of the hashes
        self.data, self.ends = np.zeros(1 << 20, np.uint8), np.zeros(1 << 16, np.int64)
        self.count = 1

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """The numbers of all pieces, text after text, and where each text's begin; then what is new.

        That is the numbers of new pieces that do not end in white space, and
        the pieces themselves, each behind a space and 500 in a string: what a
        tokenizer returns is far larger than the ids kept of it.
        """
        data, rows = text_bytes(column)
        gap = data == 0x20
        spaces = np.flatnonzero(gap)
        offsets = np.arange(len(rows)) + np.searchsorted(spaces, rows)
        starts, ends = np.empty((2, offsets[-1]), np.int64)
        inner = np.ones(len(starts) + 1, bool)
        inner[offsets] = False
        starts[offsets[:-1]], starts[inner[:-1]] = rows[:-1], spaces + 1
        ends[offsets[1:] - 1], ends[inner[1:]] = rows[1:], spaces
        hashes, first, where = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes
        numbers = self._add(data, starts[first[new]], ends[first[new]])
        fresh = _runs(data, numbers, starts[first[new]], ends[first[new]])
        self.numbers = np.insert(self.numbers, at[new], numbers)
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        found = self.numbers[np.searchsorted(self.hashes, hashes)][where]
        sizes, begins = ends - starts, self.ends[found - (found > 0)]
        same = sizes == self.ends[found] - begins
        wrong = np.flatnonzero(self.data.take(spread(begins, sizes), mode="clip") != data[~gap])
        same[np.searchsorted(np.cumsum(sizes), wrong, side="right")] = False
        return np.where(same, found, 0), offsets, *fresh

    def _add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        first, used = self.count, self.ends[self.count - 1]
        self.count += len(starts)
        self.ends = grown(self.ends, self.count)
        self.ends[first:self.count] = used + np.cumsum(ends - starts)
        total = self.ends[self.count - 1]
        self.data = grown(self.data, total)
        self.data[used:total] = data[spread(starts, ends - starts)]
        return np.arange(first, self.count)


def _runs(data: np.ndarray, numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[str]]:
    closed = np.ones(len(ends), bool)
    for i in np.flatnonzero(SPACE_ENDS[data[ends - 1]]):
        closed[i] = not data[max(starts[i], ends[i] - 4):ends[i]].tobytes().decode(errors="ignore")[-1].isspace()
    sizes = (ends - starts)[closed] + 1
    joined = data[spread(starts[closed] - 1, sizes)]
    begins = np.cumsum(sizes) - sizes
    joined[begins] = 0x20
    cuts = [*begins[::500].tolist(), len(joined)]
    return numbers[closed], [joined[i:j].tobytes().decode() for i, j in zip(cuts[:-1], cuts[1:])]


def grown(values: np.ndarray, size: int, fill: int = 0) -> np.ndarray:
    """``values``, doubled with ``fill`` until it holds ``size`` items."""
    while size > len(values):
        values = np.concatenate([values, np.full_like(values, fill)])
    return values


class PieceEncoder:
    """A byte-level tokenizer that encodes each distinct piece of text once.

    The tokenizer splits a text before every space that follows a visible
    character and encodes the parts on their own. So a text cut at its
    spaces gives the same ids as the whole text, as long as no piece is
    empty or ends in white space; a text with such a piece is encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.known = Pieces()
        self.ids = np.zeros(1 << 16, np.int32)
        self.begins = np.zeros(1 << 16, np.int64)
        self.counts = np.full(1 << 16, -1, np.int64)
        self.used = 0

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, places: np.ndarray, runs: list[str]) -> None:
        """Encode new pieces many at a time; each begins at its leading space."""
        self.begins = grown(self.begins, self.known.count)
        self.counts = grown(self.counts, self.known.count, -1)
        if not runs:
            return
        ids = np.concatenate([self.whole([run])[0] for run in runs])
        begins = np.flatnonzero(self.after_space[ids])
        self.ids = grown(self.ids, self.used + len(ids))
        self.ids[self.used:self.used + len(ids)] = ids
        self.begins[places] = self.used + begins
        self.counts[places] = np.diff(begins, append=len(ids))
        self.used += len(ids)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of every text."""
        if self.known.count > REMEMBERED:
            self.forget()
        texts = column.to_pylist()
        numbers, offsets, *new = self.known.of(column)
        self.learn(*new)
        counts = self.counts[numbers]
        unsafe = np.minimum.reduceat(counts, offsets[:-1]) < 0
        counts[offsets[:-1]] = 0  # no space stands before a text's first piece
        counts = np.maximum(counts, 0)
        ids = self.ids[spread(self.begins[numbers], counts)]
        bounds = np.r_[0, np.cumsum(counts)][offsets]
        heads = self.whole([text.partition(" ")[0] for text in texts])
        return [self.whole([text])[0] if alone else np.concatenate([head, ids[i:j]])
                for text, alone, head, i, j in zip(texts, unsafe, heads, bounds[:-1], bounds[1:])]


def _shard(before: int, docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    values = np.concatenate(ids)
    words, blocks = simple8b.encode(values)
    columns = [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([before], pa.int64()),
               pa.array([len(values)], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
               pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
               pa.array([words.astype("<u8").tobytes()], pa.binary()),
               pa.array([blocks], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SHARDS.split(", ")])


def write_shards(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and store them as shards in id order.

    The tokenizer's definition is read here and travels with the tasks, so
    only this process needs the file.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition = shared.value
        encoder = kept(hash(definition), lambda: PieceEncoder(definition))
        before, names, ids, held = 0, [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                names += part.column("doc_id").to_pylist()
                new = [np.append(x, np.int32(end_id))
                       for x in encoder.encode(part.column("text"))]
                ids += new
                held += sum(map(len, new))
                if held >= SHARD_IDS:
                    yield _shard(before, names, ids)
                    before, names, ids, held = before + held, [], [], 0
        if names:
            yield _shard(before, names, ids)

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(encode, SHARDS), "token-shards")


def placed(shards: DataFrame) -> DataFrame:
    """Shards with ``start``: the number of ids before them in the whole sequence."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skipped")))
    # One row for each partition that wrote shards, whatever the data's size.
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("skipped"))


def _documents(batches: Iterator[pa.RecordBatch]):
    """Decode shards: document ids, starts, counts, and the ids of all of them."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), row["n_ids"]).astype("<u4")
            counts = np.array(row["counts"], np.int64)
            ends = np.cumsum(counts)
            yield row["doc_ids"], ends - counts, counts, row["start"], ids


def read_ids(shards: DataFrame) -> DataFrame:
    """``doc_id, start, ids``: every document's token ids, as stored."""

    def decode(batches):
        for docs, firsts, counts, start, ids in _documents(batches):
            for doc, first, count in zip(docs, firsts, counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc], pa.int64()), pa.array([start + first], pa.int64()),
                     pa.array([ids[first:first + count].astype(np.int64)], pa.list_(pa.int64()))],
                    ["doc_id", "start", "ids"])

    return placed(shards).select("doc_ids", "counts", "n_ids", "words", "start").mapInArrow(
        decode, "doc_id bigint, start bigint, ids array<bigint>")


def read_digests(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: where each document's ids stand, and their checksum.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """

    def digest(batches):
        for docs, firsts, counts, start, ids in _documents(batches):
            sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(firsts, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(start + firsts, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed(shards).select("doc_ids", "counts", "n_ids", "words", "start").mapInArrow(
        digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store all documents as token ids and report what the stored files hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    shards = write_shards(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
    return read_digests(shards)
