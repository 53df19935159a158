"""Quality rules: text statistics and word perplexity bands by language.

An interpolated Kneser-Ney model of word pairs is trained for each language
on all of its texts. The model grows with the corpus, so it is kept as sorted
hash arrays, split by hash range; no task holds all of it. Slices of texts
ask the ranges for their pairs, then for their words (see ``ngrams``). The
texts are stored once. Only answers are stored beside them, and a step's
shuffle files are deleted before the next one starts.

A text's own pairs do not count as seen, or words in random order would look
familiar. Words are runs of letters and digits without case; a character of
a script written without spaces is a word of its own.

A document's perplexity a character must lie in a band around its language's
median, as wide on each side as a multiple of the quartile's distance there.
Text above the band is noise to the model. The lower limit is for text made of
few common words; it looks at the words alone, without what pairs tell, since
a text whose near copies are in the corpus has familiar pairs and is not bad.
Bands follow the documents that pass the base rules, each text counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import (IS_SPACE, mix, range_hashes, slices, text_bytes, window_hashes, window_mask,
                              word_hashes, words)
from quern.llm.ngrams import (BITS, REQUESTED, REQUESTS, Texts, answered, followed, numbered, own_counts, ranges,
                              requests, sliced, text_blocks, totals, with_totals_in_turns)
from quern.llm.tables import documents, unused_name
from quern.storage import stored

# Fewest words, and the share (in percent) of words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED = 50
# From the median to a limit, in distances to the quartile on that side, and at least in bits a character.
SPREADS = 6.0
LEAST_WIDTH = 0.5

SYMBOLS = b"#*$%&|<>"


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
for _kept in (range(48, 58), range(97, 123)):
    _FOLD[list(_kept)] = list(_kept)
_FOLD[65:91] = np.arange(97, 123)
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin."""
    data, rows = text_bytes(texts)
    folded = _FOLD[data]
    capitals = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    folded[capitals] += 32                             # accented Latin letters
    edges = np.zeros(len(data) + 1, bool)
    edges[rows] = True
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))  # kana and Chinese characters, of three bytes
    edges[alone] = edges[alone + 3] = True
    inside = np.r_[False, folded != 32, False]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edges[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edges[1:])) + 1
    return range_hashes(folded, starts, ends), np.searchsorted(starts, rows)


def marked_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words, apart for each language, with a mark of the language behind them.

    Texts without words have no mark.
    """
    hashes, offsets = terms(batch.column("text"))
    counts, marks = np.diff(offsets), mix(batch.column("mark").to_numpy().view(np.uint64))
    worded = counts > 0
    hashes = mix(hashes ^ np.repeat(marks, counts))
    return np.insert(hashes, offsets[1:][worded], marks[worded]), counts + worded


class Pairs:
    """The pairs of words of a slice: sorted keys, and which one ends at each place.

    The language's mark stands before each text, too. ``before`` is the
    first word of the pair at each place, and ``at`` the first place of each pair.
    """

    def __init__(self, texts: Texts, bits: int):
        self.before = np.roll(texts.text, 1)
        self.before[texts.offsets[:-1]] = texts.text[texts.offsets[1:] - 1]
        keys = followed(texts.words[self.before], texts.words[texts.text]) >> np.uint64(BITS - bits)
        self.keys, self.numbers = numbered(keys)
        self.at = np.empty(len(self.keys), np.int32)
        self.at[self.numbers[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")


def cuts(once: int, twice: int, thrice: int, four_times: int) -> np.ndarray:
    """What is taken off a pair seen once, twice, or more often.

    It follows from how many pairs occur one to four times. A small corpus
    that lacks some of them takes off a half each time; no cut leaves its bounds.
    """
    n = np.array([once, twice, thrice, four_times], float)
    if not n.all():
        return np.full(3, 0.5)
    times = np.arange(1, 4)
    return np.clip(times - (times + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1], 0.1, times - 0.1)


def _pair_totals(slices: DataFrame, parts: int, bits: int) -> DataFrame:
    """Answers to all slices: how often each of their pairs occurs."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                texts = Texts(batch.slice(i, 1).to_pylist()[0])
                found = Pairs(texts, bits)
                for asked in requests(texts.slice, 0, found.keys, [np.bincount(found.numbers)], parts, bits):
                    yield pa.RecordBatch.from_pylist([asked], schema=REQUESTED)

    return stored(totals(slices.mapInArrow(ask, REQUESTS)), "pair-totals", drop_shuffles=True)


def _word_requests(slices: DataFrame, pair_totals: DataFrame, parts: int, bits: int) -> DataFrame:
    """What each slice knows of its words, as requests for the totals.

    That is after how many words a word stands; how many pairs it begins that
    occur once, twice and more often; and how often it begins one. A pair is
    told by the first slice that asks for it. ``kinds`` has five numbers for
    each of ``langs``: all pairs, and those that occur one to four times.
    """
    def tell(texts: Texts, answers: pa.Table) -> pa.Table:
        found = Pairs(texts, bits)
        total, first = answered(answers, 0)
        at, n, size = found.at[first == 1], total[first == 1], len(texts.words)
        v, w = found.before[at], texts.text[at]
        facts = [np.bincount(w, minlength=size), *[np.bincount(v[k], minlength=size) for k in (n == 1, n == 2, n > 2)],
                 np.bincount(found.before, minlength=size)]
        langs, lang = np.unique(texts.marks, return_inverse=True)
        lang = lang[np.searchsorted(texts.offsets, at, side="right") - 1]
        kinds = np.stack([np.bincount(lang[k], minlength=len(langs)) for k in (n > 0, n == 1, n == 2, n == 3, n == 4)], 1)
        rows = requests(texts.slice, 1, texts.words, facts, parts)
        rows[0] |= {"langs": langs, "kinds": kinds.ravel()}
        return pa.Table.from_pylist(rows, schema=schema)

    schema = REQUESTED
    for name in ("langs", "kinds"):
        schema = schema.append(pa.field(name, pa.list_(pa.int64())))
    return with_totals_in_turns(slices, pair_totals, tell, REQUESTS + ", langs array<bigint>, kinds array<bigint>",
                                "word-requests")


def perplexities(texts: DataFrame) -> DataFrame:
    """``id, bits, plain_bits`` of all ``texts`` (``id``, ``text``, and ``lang`` as a hash) that have words.

    Both are base-2 logarithms of the perplexity a word; ``plain_bits`` leaves
    out what seen pairs tell. A pair's own text does not count as seeing it.
    """
    slices = sliced(texts.select("id", "text", F.col("lang").alias("mark")), marked_words)
    parts, bits = ranges(slices)
    pair_totals = _pair_totals(slices, parts, bits)
    asked = _word_requests(slices, pair_totals, parts, bits)
    # One row for each language.
    kinds = {row["lang"]: (row["kinds"][0], cuts(*row["kinds"][1:])) for row in asked.select(
        F.posexplode("langs").alias("i", "lang"), "kinds").groupBy("lang").agg(
        F.array(*[F.sum(F.col("kinds")[F.col("i") * 5 + k]) for k in range(5)]).alias("kinds")).collect()}
    word_totals = stored(totals(asked.drop("langs", "kinds")), "word-totals", drop_shuffles=True)

    def score(texts: Texts, answers: pa.Table) -> pa.Table:
        after, once, twice, more, begins = answered(answers, 1)
        found, total = Pairs(texts, bits), answered(answers, 0)[0]
        sums = []
        for i, j in text_blocks(texts.offsets):
            here, lengths = slice(texts.offsets[i], texts.offsets[j]), texts.counts[i:j]
            row = np.repeat(np.arange(j - i), lengths)
            v, w, pair = found.before[here], texts.text[here], found.numbers[here]
            seen = total[pair] - own_counts(row, pair)
            cut = np.array([kinds[m][1] for m in texts.marks[i:j].tolist()])
            every = np.array([kinds[m][0] for m in texts.marks[i:j].tolist()])
            spare = cut[row, 0] * once[v] + cut[row, 1] * twice[v] + cut[row, 2] * more[v]
            share = after[w] / every[row]
            plain = np.log2(spare / begins[v] * share)
            gain = np.where(seen > 0, np.log2(1 + (seen - cut[row, np.clip(seen, 1, 3) - 1]) * (seen > 0) / (spare * share)), 0)
            sums.append([-np.bincount(row, x, j - i) / lengths for x in (plain + gain, plain)])
        return pa.table({"id": texts.ids, **{name: np.concatenate([s[k] for s in sums])
                                             for k, name in enumerate(("bits", "plain_bits"))}})

    # Equal texts have equal results.
    return (with_totals_in_turns(slices, pair_totals.unionByName(word_totals), score,
                                 "id bigint, bits double, plain_bits double", "text-perplexities")
            .groupBy("id").agg(F.first("bits").alias("bits"), F.first("plain_bits").alias("plain_bits")))


def _sums(marks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` over each row's range."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[rows])


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated windows."""
    data, rows = text_bytes(texts)
    w = words(texts)
    lines = []
    for text in texts.cast(pa.binary()).to_pylist():
        worded = [line for line in text.split(b"\n") if line.strip()]
        lines.append(len(worded) - len(set(worded)))
    repeated = np.zeros(len(w.starts), bool)
    row = np.repeat(np.arange(len(texts)), w.counts)
    windows = window_hashes(word_hashes(w), 3) + row[:max(0, len(row) - 2)].astype(np.uint64)
    at = np.flatnonzero(window_mask(w.offsets, 3))
    if len(at):
        _, number, n = np.unique(windows[at], return_inverse=True, return_counts=True)
        again = at[n[number] > 1]
        for k in range(3):
            repeated[again + k] = True
    return {"n_words": w.counts, "word_chars": _sums(~IS_SPACE[data] & (data & 0xC0 != 0x80), rows),
            "n_symbols": _sums(_IS_SYMBOL[data], rows), "n_dup_lines": np.array(lines, np.int64),
            "n_repeat_words": _sums(repeated, w.offsets)}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _text_key(text: Column, lang: Column) -> Column:
    return F.xxhash64(text, lang)


def scored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row with a struct ``quality``, its counts, and ``bits`` and ``plain_bits`` a character.

    They are base-2 logarithms of the perplexity; texts without words have
    none, and equal texts have equal ones. ``id`` is the text's hash. Long words tell more than short ones, so visible characters
    are the measure.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found = statistics(part.column("_text"))
                quality = pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in COUNTS], list(COUNTS))
                pairs_each = np.diff(terms(part.column("_text"))[1]) + 1
                density = pairs_each / np.maximum(found["word_chars"], 1)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), quality, pa.array(density)],
                                                 [*names, "quality", "density"])

    # Positions instead of names: the caller's columns may be called anything.
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns)],
                       _language(), text.alias("_text")).withColumnRenamed("lang", "_lang") \
        .withColumn("id", _text_key(F.col("_text"), F.col("_lang")))
    names = [c for c in rows.columns if c != "_text"]
    schema = ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names),
                        "quality struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">", "density double"])
    texts = rows.select("id", F.col("_text").alias("text"), F.xxhash64("_lang").alias("lang"))
    bits = stored(perplexities(texts), "perplexities")
    return rows.mapInArrow(count, schema).join(bits, "id", "left") \
        .withColumn("bits", F.col("bits") * F.col("density")) \
        .withColumn("plain_bits", F.col("plain_bits") * F.col("density")).drop("density")


def _base_failed() -> Column:
    q = F.col("quality")
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED * q["n_words"])


def judged(rows: DataFrame) -> DataFrame:
    """Stored rows of ``scored`` with ``base_failed`` and ``kept``."""
    def quartiles(c: str) -> Column:
        return F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(c)

    def width(near: Column, far: Column) -> Column:
        return F.greatest(SPREADS * (far - near), F.lit(LEAST_WIDTH))

    once = (rows.where(~_base_failed() & F.col("bits").isNotNull()).groupBy("_lang", "id")
            .agg(F.first("bits").alias("bits"), F.first("plain_bits").alias("plain_bits")))
    q, plain = F.col("bits"), F.col("plain_bits")
    bands = (once.groupBy(F.col("_lang").alias("band_lang")).agg(quartiles("bits"), quartiles("plain_bits"))
             .select("band_lang", (q[1] + width(q[1], q[2])).alias("highest"),
                     (plain[1] - width(plain[0], plain[1])).alias("lowest")))
    inside = (F.col("bits") <= F.col("highest")) & (F.col("plain_bits") >= F.col("lowest"))
    # One row for each language.
    return (rows.join(F.broadcast(bands), F.col("_lang") == F.col("band_lang"), "left")
            .withColumn("base_failed", _base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    rows = stored(scored(docs, []), "quality-scores")
    bad = unused_name(docs, "bad")
    rejected = stored(judged(rows).where(~F.col("kept")).select(F.col("id").alias(bad)).distinct(), "rejected-texts")
    # Only the few rejected texts are looked up; Spark decides how by their size.
    return docs.join(rejected, _text_key(F.coalesce("text", F.lit("")), _language()) == F.col(bad), "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document; NULL texts have no words and fail."""
    docs = documents(spark, data_dir)
    rows = stored(scored(docs, ["doc_id"]), "quality-scores")
    return judged(rows).select(F.col("_0").alias("doc_id"), *[f"quality.{c}" for c in COUNTS],
                               "base_failed", "kept", F.pow(F.lit(2.0), F.col("bits")).alias("perplexity"),
                               F.col("_lang").alias("lang"))
