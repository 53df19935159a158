"""Secrets in text: patterns, and strings a primed compressor finds new.

Three patterns find assigned credentials, access keys and long hexadecimal
runs. Beside them, every string near a sensitive word is measured with
zstandard: how many bytes does it add to the compressed text around it,
when the compressor already knows the corpus's own identifiers? Names that
people write again and again cost next to nothing; a random key costs up to
one byte a character, and is reported as ``novel``.

Positions are code points, the end exclusive. Matches of one kind never
overlap; kinds may. NULL and empty texts have no secrets.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.arrays import slices, text_bytes
from quern.llm.tables import documents, keyed_documents

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SENSITIVE = re.compile(
    r"password|passwd|pwd|secret|token|api[_ -]?key|private[_ -]?key|access[_ -]?key|credential|bearer|authorization",
    re.ASCII | re.IGNORECASE)
# A string of key characters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}", re.ASCII)
_SENSITIVE_PARTS = (b"passw", b"pwd", b"secret", b"token", b"key", b"credential", b"bearer", b"authoriz")
IDENTIFIER = re.compile(rb"[A-Za-z_][A-Za-z0-9_]*(?:_|[0-9]|[a-z][A-Z])[A-Za-z0-9_]*")

# Characters between a candidate and a sensitive word, or the part of a key before it.
NEAR = 200
# Characters on either side that the compressor sees with a candidate.
CONTEXT = 200
# Compressed bytes a character from which a string counts as incompressible.
NOVELTY = 0.6
# The corpus's most frequent identifiers that prime the compressor.
IDENTIFIERS = 4096

_IS_HEX = np.zeros(256, bool)
_IS_HEX[list(b"0123456789abcdef")] = True


def identifiers(docs: DataFrame, limit: int = IDENTIFIERS) -> list[str]:
    """The names written most often in all texts (ties by name)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, _ = text_bytes(part.column("text"))
                found = Counter(x for x in IDENTIFIER.findall(data.tobytes()) if 6 <= len(x) <= 64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.decode() for x in found], pa.string()),
                     pa.array(list(found.values()), pa.int64())], ["name", "n"])

    names = keyed_documents(docs).select("text").mapInArrow(count, "name string, n bigint")
    top = (names.groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") > 1)
           .orderBy(F.desc("n"), "name").limit(limit))
    return [r["name"] for r in top.collect()]


class Novelty:
    """Marginal compressed size under a dictionary of known identifiers."""

    def __init__(self, names: list[str]):
        content = "\n".join(reversed(names)).encode()  # what comes last is cheapest to refer to
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) \
            if len(content) >= 8 else None
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        """Bytes that ``text[start:end]`` adds to its surroundings, for each of its characters."""
        before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
        alone = len(self.compressor.compress((before + after).encode()))
        whole = len(self.compressor.compress((before + text[start:end] + after).encode()))
        return (whole - alone) / (end - start)


def base_spans(text: str, raw: bytes) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the three patterns."""
    low, spans = raw.lower(), []
    if b"passw" in low or b"secret" in low or b"token" in low or b"api" in low:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans


def novel_spans(text: str, low: bytes, novelty: Novelty) -> list[tuple[int, int, int]]:
    """Incompressible strings near a sensitive word, on any line; they hold letters and digits.

    A key may go on over many lines, so a string found carries the search on.
    """
    if not any(x in low for x in _SENSITIVE_PARTS):
        return []
    spans, done = [], 0  # candidates that begin before ``done`` were measured
    for word in SENSITIVE.finditer(text):
        at, reach = max(done, word.start() - NEAR), word.end() + NEAR
        while at <= reach and (m := CANDIDATE.search(text, at)) and m.start() <= reach:
            at = m.end()
            if (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
                    and novelty(text, m.start(), m.end()) >= NOVELTY):
                spans.append((m.start(), 3, m.end()))
                reach = max(reach, m.end() + NEAR)
        done = max(done, at)
    return spans


def _long_hex(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """True for texts that may hold 32 hexadecimal digits in a row.

    Such a run covers eight places in a row that are four bytes apart.
    """
    run = _IS_HEX[data[::4]]
    for step in (1, 2, 4):
        run = run[:-step] & run[step:] if len(run) > step else run[:0]
    at = np.flatnonzero(run) * 4
    return np.searchsorted(at, rows[1:]) > np.searchsorted(at, np.maximum(rows[:-1] - 3, 0))


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, n_novel, base_sha256, spans`` for every row.

    ``spans`` lists ``kind:start:end`` by start, then kind; ``base_sha256``
    is the hash of the same list without ``novel`` ones. ``names`` prime
    the compressor; by default they are counted in ``docs``.
    """
    names = identifiers(docs) if names is None else names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(names)
        for batch in batches:
            for part in slices(batch, "text"):
                column, rows = part.column("text"), []
                hexes = _long_hex(*text_bytes(column))
                for text, raw, has_hex in zip(column.to_pylist(), column.cast(pa.binary()).to_pylist(), hexes):
                    base = base_spans(text, raw)
                    if has_hex:
                        base += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 32]
                    base.sort()
                    new = novel_spans(text, raw.lower(), novelty)
                    kinds = Counter(kind for _, kind, _ in base)
                    rows.append((kinds[0], kinds[1], kinds[2], len(new),
                                 hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + new))))
                counts = [pa.array(x, pa.int64()) for x in list(zip(*rows))[:4]]
                texts = [pa.array(x, pa.string()) for x in list(zip(*rows))[4:]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, *texts], columns)

    schema = ("doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_novel bigint, "
              "base_sha256 string, spans string")
    columns = [c.split()[0] for c in schema.split(", ")]
    return keyed_documents(docs).select("doc_id", "text").mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(documents(spark, data_dir))
