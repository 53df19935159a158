"""Remove byte strings that occur more than once anywhere in the corpus.

Every byte covered by a ``LENGTH``-byte string that also starts somewhere
else, in the same document or another, is removed. Strings are judged on
the input and never cross documents.

Equal strings are found by sorting suffixes column by column. A Burrows-
Wheeler transform of whole documents would need as many rounds as the
longest one has bytes, and one place for all of them. So documents are
first cut into short pieces that can be sorted apart:

1. In every ``LENGTH``-byte string, the ``ANCHOR``-byte part with the least
   hash is its anchor. Equal strings have equal anchors at the same offset,
   so only pieces around a common anchor can share a string. A piece spans
   all strings that hold its anchor.
2. Pieces that are equal as a whole are settled by their hash; one of them
   stands for all in the next step. Of many equal ones in a slice of texts,
   two are sent to meet those of other slices; the rest are settled at once
   and spread over all partitions.
3. Different pieces around one anchor form a small collection, aligned at
   it. Each round inserts the next symbol of every piece: it updates the
   order of the pieces by their symbols so far, read backwards (the
   positional Burrows-Wheeler transform), and how far back each one agrees
   with its neighbour. Neighbours that agree on ``LENGTH`` symbols share a
   string. The columns lie in a temporary file that is read once, in order.
4. An anchor with more different pieces than one collection may hold, such
   as a licence line in a third of all documents, is dealt again. Its strings
   are halved by where they begin; all strings of one half share more bytes
   than the anchor, and these are the new key. Steps 2 and 3 follow for the
   shorter pieces, and so on: strings with one beginning are wholly equal.
   These few anchors' hashes go to all tasks, which find the places in the
   texts again; so no text moves for it.

NULL texts are empty; texts shorter than ``LENGTH`` are left as they are.
Repeated rows count as separate documents and remove each other, like any
other repetition.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import mix, range_hashes, slices, text_bytes, window_mask, window_minima
from quern.llm.tables import documents
from quern.storage import stored

LENGTH = 400
ANCHOR = 100
# Different pieces that are sorted together; an anchor with more is dealt again.
COLLECTION = 20_000
_KEYS = ["doc", "copy"]


def anchors(data: np.ndarray, rows: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors and their hashes."""
    n = len(data) - anchor + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(n)
    hashes = range_hashes(data, starts, starts + anchor)
    at = np.flatnonzero(window_minima(hashes, window_mask(rows, length), length - anchor + 1))
    return at, hashes[at]


def _extent(begin: np.ndarray, first, last, low, high, length: int):
    """The piece of strings that start ``first`` to ``last`` bytes behind ``begin``, within the document."""
    return np.maximum(begin + first, low), np.minimum(begin + last + length, high)


def beyond_two(pieces: np.ndarray) -> np.ndarray:
    """True for the third and later occurrences of a value."""
    out = np.zeros(len(pieces), bool)
    order = np.argsort(pieces, kind="stable")
    ordered = pieces[order]
    out[order[2:]] = ordered[2:] == ordered[:-2]
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``hash`` and ``piece``, those whose hash is repeated.

    ``whole``: another row has the same piece. ``speaks``: the first row of
    its piece. One row is held back, as its successor may be in the next batch.
    A row settled before carries the complement of its place (a negative
    ``at``), comes last in its piece and never speaks.
    """
    held, before = None, (None, None)

    def judge(table: pa.Table, following) -> Iterator[pa.RecordBatch]:
        hashes, pieces = table["hash"].to_numpy(), table["piece"].to_numpy()
        n = len(hashes)
        same, equal = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
        same[1:n] = hashes[1:] == hashes[:-1]
        equal[1:n] = same[1:n] & (pieces[1:] == pieces[:-1])
        same[0], same[n] = hashes[0] == before[0], hashes[-1] == following[0]
        equal[0] = same[0] and pieces[0] == before[1]
        equal[n] = same[n] and pieces[-1] == following[1]
        at = table["at"].to_numpy()
        settled = at < 0
        out = (table.drop_columns(["piece", "at"]).append_column("at", pa.array(np.maximum(at, ~at)))
               .append_column("whole", pa.array(equal[1:] | equal[:-1] | settled))
               .append_column("speaks", pa.array(~equal[:-1] & ~settled)))
        yield from out.filter(pa.array(same[1:] | same[:-1] | settled)).to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        held = table.slice(table.num_rows - 1)
        if table.num_rows > 1:
            following = (held["hash"][0].as_py(), held["piece"][0].as_py())
            table = table.slice(0, table.num_rows - 1)
            yield from judge(table, following)
            before = (table["hash"][-1].as_py(), table["piece"][-1].as_py())
    if held is not None:
        yield from judge(held, (None, None))


def marked(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Add ``hot`` to rows sorted by ``hash``: true for speaking rows whose hash has more than ``limit`` of them.

    At most that many rows, and one batch, are held back.
    """
    held, hot_hash = None, None

    def flagged(rows: pa.RecordBatch | pa.Table, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
        table = rows if isinstance(rows, pa.Table) else pa.Table.from_batches([rows])
        yield from table.append_column("hot", pa.array(hot)).to_batches()

    for batch in batches:
        silent = batch.filter(pc.invert(batch.column("speaks")))
        yield from flagged(silent, np.zeros(silent.num_rows, bool))
        table = pa.Table.from_batches([batch.filter(batch.column("speaks"))])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        hashes = table["hash"].to_numpy()
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        sizes = np.diff(np.r_[starts, len(hashes)])
        hot = (sizes > limit) | (hashes[starts] == hot_hash)
        # The last hash may go on in the next batch.
        done = len(hashes) if hot[-1] else int(starts[-1])
        hot_hash = hashes[-1] if hot[-1] else None
        yield from flagged(table.slice(0, done), np.repeat(hot, sizes)[:done])
        held = table.slice(done)
    if held is not None:
        yield from flagged(held, np.zeros(held.num_rows, bool))


def shared_extents(pieces: list[bytes], skipped: np.ndarray, columns: int,
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """For aligned pieces, the part of each that strings shared with another piece cover.

    ``skipped`` is the number of empty columns before each piece. Results
    are column ranges; an empty one where nothing is shared. All strings
    found for a piece hold its anchor, so together they cover one range.
    """
    n = len(pieces)
    sizes = np.array([len(p) for p in pieces])
    low, high = np.full(n, columns), np.zeros(n, np.int64)
    with tempfile.TemporaryFile() as file:
        table = np.memmap(file, np.uint8, "w+", shape=(columns, n))
        for a in range(0, n, 4096):
            block = np.zeros((min(4096, n - a), columns), np.uint8)
            for k, (piece, skip) in enumerate(zip(pieces[a:a + 4096], skipped[a:a + 4096])):
                block[k, skip:skip + len(piece)] = np.frombuffer(piece, np.uint8)
            table[:, a:a + 4096] = block.T
        order, since = np.arange(n), np.zeros(n + 1, np.int64)  # since: where the agreement with the one before begins
        for column in range(columns):
            symbols = table[column][order].astype(np.int16)
            absent = (column < skipped[order]) | (column >= (skipped + sizes)[order])
            symbols[absent] = 256
            moved = np.argsort(symbols, kind="stable")
            # Agreement of neighbours in the new order: the latest beginning among all that stood between them.
            ranges = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).reshape(-1)
            latest = np.maximum.reduceat(since, ranges)[::2] if n > 1 else np.zeros(0, np.int64)
            symbols, order = symbols[moved], order[moved]
            broken = (symbols[1:] != symbols[:-1]) | (symbols[1:] == 256)
            since[0], since[1:n] = column + 1, np.where(broken, column + 1, latest)
            if column + 1 >= length:
                agrees = np.zeros(n + 1, bool)
                agrees[1:n] = since[1:n] <= column + 1 - length
                found = order[agrees[1:] | agrees[:-1]]
                low[found] = np.minimum(low[found], column + 1 - length)
                high[found] = column + 1
        del table
    return low, high


def _collections(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows sorted by ``hash`` in runs of whole groups, of about ``size`` rows."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < size:
            continue
        table = pa.Table.from_batches(held)
        hashes = table["hash"].to_numpy()
        cut = int(np.searchsorted(hashes, hashes[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            count = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def placed(texts: DataFrame) -> DataFrame:
    """Texts by their keys. Two joins of one query use these same columns, so Spark moves the texts once for both."""
    return texts.select("doc", "copy", "text").repartition(*_KEYS)


def repeated_ranges(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
                    collection: int = COLLECTION) -> DataFrame:
    """``doc, copy, found``: byte ranges (``low``, ``high``) covered by repeated strings."""
    reach = length - anchor

    def dealt(hashes, pieces, docs: pa.Array, copies: pa.Array, at: np.ndarray) -> list[pa.Array]:
        return [pa.array(hashes.view(np.int64)), pa.array(pieces.view(np.int64)), docs, copies,
                pa.array(np.where(beyond_two(pieces), ~at, at).astype(np.int32))]

    def cut(hot: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Pieces around all anchors, or what comes of those whose hashes were too frequent in each round of ``hot``."""
        def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    data, rows = text_bytes(part.column("text"))
                    at, hashes = anchors(data, rows, length, anchor)
                    first, last, node = np.zeros(len(at), np.int64), np.full(len(at), reach), np.zeros(len(at), np.uint64)

                    def extent() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                        row = np.searchsorted(rows, at, "right") - 1
                        low, high = _extent(at - reach, first, last, rows[row], rows[row + 1], length)
                        # Equal pieces must also hold the anchor at the same place.
                        return row, rows[row], mix(range_hashes(data, low, high) + (at - low).astype(np.uint64)) ^ node

                    row, start, pieces = extent()
                    for frequent in hot:
                        again = np.flatnonzero(np.isin(hashes.view(np.int64), frequent))
                        # Equal pieces are removed as a whole already; one of them goes on for all.
                        again = again[np.unique(pieces[again], return_index=True)[1]]
                        at, first, last = at[again], first[again], last[again]
                        middle = (first + last) // 2
                        at, first, last = np.r_[at, at], np.r_[first, middle + 1], np.r_[middle, last]
                        row = np.searchsorted(rows, at, "right") - 1
                        # What all strings of a half share must lie within the document.
                        fits = ((first <= last) & (at - reach + last >= rows[row])
                                & (at - reach + first + length <= rows[row + 1]))
                        at, first, last = at[fits], first[fits], last[fits]
                        node = (first * (reach + 1) + last).astype(np.uint64)
                        hashes = mix(range_hashes(data, at - reach + last, at - reach + first + length) + node)
                        row, start, pieces = extent()
                    docs, copies = (part.column(k).take(pa.array(row)) for k in _KEYS)
                    nodes = {"first": first, "last": last} if hot else {}
                    yield pa.RecordBatch.from_arrays(
                        [*dealt(hashes, pieces, docs, copies, at - start), *(pa.array(v.astype(np.int32)) for v in nodes.values())],
                        ["hash", "piece", "doc", "copy", "at", *nodes])

        return pieces_of

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, copy, text, wanted in zip(*(batch.column(c) for c in ("doc", "copy", "text", "wanted"))):
                data = text.as_buffer().to_pybytes()
                at, first, last, hashes, whole = (wanted.values.field(k) for k in range(5))
                low, high = _extent(at.to_numpy() - reach, first.to_numpy(), last.to_numpy(), 0, len(data), length)
                yield pa.RecordBatch.from_arrays(
                    [hashes, pa.array([doc.as_py()] * len(at), pa.int64()), pa.array([copy.as_py()] * len(at), pa.int64()),
                     at, first, whole, pa.array([data[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                    ["hash", "doc", "copy", "at", "first", "whole", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _collections(batches, collection):
            hashes = table["hash"].to_numpy()
            same = np.r_[False, hashes[1:] == hashes[:-1], False]
            table = table.filter(pa.array(same[1:] | same[:-1])).combine_chunks()
            if not table.num_rows:
                continue
            at, first = (table[k].to_numpy().astype(np.int64) for k in ("at", "first"))
            low, high = shared_extents(table["piece"].to_pylist(), np.maximum(reach - at, first), reach + length, length)
            found = pa.array((high > low) & ~table["whole"].to_numpy())
            out = pa.table([table["doc"], table["copy"], pa.array((at - reach + low).astype(np.int32)),
                            pa.array((at - reach + high).astype(np.int32))], ["doc", "copy", "low", "high"])
            yield from out.filter(found).to_batches()

    def common(rows: DataFrame) -> DataFrame:
        """Rows whose hash is repeated; stored, as it decides what is dealt again."""
        nodes = [c for c in ("first", "last") if c in rows.columns]
        names = ["doc", "copy", "at", *nodes, "hash", "whole", "speaks", "hot"]

        def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.select(names) for batch in marked(_runs(batches), collection))

        found = (rows.repartition("hash", F.when(F.col("at") < 0, F.col("doc")))
                 .sortWithinPartitions("hash", "piece", F.desc("at"))
                 .mapInArrow(runs, "doc bigint, copy bigint, at int, " + "".join(f"{c} int, " for c in nodes)
                             + "hash bigint, whole boolean, speaks boolean, hot boolean"))
        if not nodes:
            found = found.withColumns({"first": F.lit(0), "last": F.lit(reach)})
        return stored(found, "repeated-strings")

    schema = "hash bigint, piece bigint, doc bigint, copy bigint, at int"
    level = common(texts.mapInArrow(cut([]), schema))
    found, hot = level, []
    # One round for each halving of ``reach`` at most, and none without a hot anchor. Each hash
    # collected stands for more than ``collection`` different pieces.
    while frequent := [row["hash"] for row in level.where("hot").select("hash").distinct().collect()]:
        hot.append(np.array(frequent, np.int64))
        level = common(texts.mapInArrow(cut([*hot]), f"{schema}, first int, last int"))
        found = found.unionByName(level)
    # Pieces of one document at most.
    wanted = (found.where("speaks AND NOT hot").groupBy(*_KEYS)
              .agg(F.collect_list(F.struct("at", "first", "last", "hash", "whole")).alias("wanted")))
    pieces = (placed(texts).join(wanted, _KEYS).select("doc", "copy", "text", "wanted")
              .mapInArrow(fetch, "hash bigint, doc bigint, copy bigint, at int, first int, whole boolean, piece binary")
              .repartition("hash").sortWithinPartitions("hash"))
    partly = pieces.mapInArrow(compare, "doc bigint, copy bigint, low int, high int")
    begin = F.col("at") - reach
    wholly = found.where("whole").select(*_KEYS, (begin + F.col("first")).alias("low"),
                                         (begin + F.col("last") + length).alias("high"))
    # Ranges of one document at most.
    return partly.unionByName(wholly).groupBy(*_KEYS).agg(F.collect_list(F.struct("low", "high")).alias("found"))


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
                             collection: int = COLLECTION) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every row's remaining bytes."""
    text = F.coalesce("text", F.lit(""))
    # The lowest bit of ``copy`` tells rows without an id.
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64(text).bitwiseAND(F.lit(-2)).bitwiseOR(F.col("doc_id").isNull().cast("bigint")).alias("copy"),
        text.alias("text"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not found.is_valid:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                low, high = (found.values.field(k).to_numpy() for k in range(2))
                np.add.at(change, np.maximum(low, 0), 1)
                np.subtract.at(change, np.minimum(high, len(data)), 1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = zip(*rows) if rows else [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("copy"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc", "copy", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated_ranges(texts, length, anchor, collection)
    return (placed(texts).join(found, _KEYS, "left").select("doc", "copy", "text", "found")
            .mapInArrow(strip, "doc bigint, copy bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .select(F.when(F.col("copy") % 2 == 0, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))


def document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated strings, as counts and a hash of what is left."""
    return without_repeated_strings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
