"""Word and shingle hashes of whole text columns, computed on their UTF-8 bytes.

Everything works on Arrow string arrays with numpy, a slice of about a megabyte
at a time, so that memory does not depend on the number of documents in a task.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
SLICE_BYTES = 1 << 20
SLICE_ROWS = 60_000
# Document frequencies are kept in this many cells, whatever the corpus holds.
CELL_BITS = 18

_STEP = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(lower: bool, separators: set[int]) -> np.ndarray:
    codes = np.arange(256)
    if lower:
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    values = mix(codes.astype(np.uint64) + np.uint64(1000)) | np.uint64(1)
    values[list(separators)] = 0
    return values


_SPACE = {9, 10, 11, 12, 13, 32}
# Words are runs of bytes other than white space, as written.
WORDS = byte_values(False, _SPACE)
# Terms also end at ASCII punctuation and ignore the case of ASCII letters.
TERMS = byte_values(True, {c for c in range(128) if not chr(c).isalnum()})

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * SLICE_BYTES:  # one very long text; don't keep tables of its size
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and the last ends."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends.astype(np.int64) - int(ends[0])


def slices(*columns: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` bytes together (a megabyte), but at least one row each."""
    size = sum(np.diff(text_bytes(c)[1]) for c in columns)
    if not len(size):
        return
    total, begin = np.cumsum(size), 0
    while begin < len(size):
        before = int(total[begin - 1]) if begin else 0
        end = int(np.searchsorted(total, before + limit, "right"))
        end = min(max(end, begin + 1), begin + SLICE_ROWS)
        yield begin, end
        begin = end


def _word_starts(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the words begin; a text never continues a word of the one before it."""
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(values)]
    begins[heads] = inside[heads]
    return np.flatnonzero(begins)


def word_hashes(texts: pa.Array, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of the first word of each text (and the total)."""
    data, ends = text_bytes(texts)
    values = table[data]
    at = _word_starts(values, ends)
    first = np.searchsorted(at, ends)
    if not len(at):
        return np.zeros(0, np.uint64), first
    powers, inverses = _power_tables(len(data))
    sums = np.add.reduceat(values * powers[: len(data)], at)
    return mix(sums * inverses[at]), first


def prefix_hashes(texts: pa.Array, sizes: tuple[int, ...], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the first bytes of each word, for every size that the word exceeds."""
    data, ends = text_bytes(texts)
    values = np.append(table[data], np.zeros(max(sizes) + 1, np.uint64))
    at = _word_starts(values[: len(data)], ends)
    of = np.searchsorted(ends, at, "right") - 1
    last = ends[1:][of]
    total, longer = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for j in range(max(sizes) + 1):
        longer &= (at + j < last) & (values[at + j] != 0)
        if j in sizes:
            found.append((of[longer], mix(total[longer] + np.uint64(j))))
        total = mix(total ^ values[at + j])
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def word_texts(first: np.ndarray) -> np.ndarray:
    """For each word the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words; a shorter text is one run."""
    of, n = word_texts(first), len(hashes)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    out_of, out = [], []
    if n >= size:
        runs = sum(hashes[j : n - size + 1 + j] * factors[j] for j in range(size))
        whole = of[: n - size + 1] == of[size - 1 :]
        out_of.append(of[: n - size + 1][whole])
        out.append(runs[whole])
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for j in range(size - 1):
            at = first[short] + j
            total += np.where(j < count[short], hashes[np.minimum(at, n - 1)] * factors[j], np.uint64(0))
        out_of.append(short)
        out.append(total)
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(out_of), mix(np.concatenate(out))


def distinct(of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs in that order, with how often each occurs."""
    if not len(of):
        return of, hashes, np.zeros(0, np.int64)
    order = np.argsort(hashes)
    order = order[np.argsort(of[order].astype(np.uint16), kind="stable")]
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return of[at], hashes[at], np.diff(at, append=len(of))


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of each text with their counts."""
    return distinct(*shingles(*word_hashes(texts)))


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text with their counts."""
    hashes, first = word_hashes(texts, TERMS)
    return distinct(word_texts(first), hashes)


def cells(hashes: np.ndarray) -> np.ndarray:
    """The cell that counts each hash."""
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def document_shares(texts: DataFrame, features: Callable[[pa.Array], tuple]) -> np.ndarray:
    """For each cell, the share of all documents that hold a feature of that cell.

    ``texts`` has one text column.  Every document counts.  Features that meet
    in one cell by chance add the same share to nearly all cells, whatever the
    size of the corpus; the median cell measures that share and it is taken
    off.  So shares of a few thousandths and more are reliable and rarer
    features look alike.  An empty table gives zeros.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << CELL_BITS, np.int64), 0
        for batch in batches:
            column = batch.column(0)
            rows += len(column)
            for a, b in slices(column):
                seen += np.bincount(cells(features(column[a:b])[1]), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int64()), pa.array(np.append(seen[used], rows), pa.int64())], ["cell", "n"]
        )

    found = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    at, n = found["cell"].to_numpy(), found["n"].to_numpy()
    counts = np.zeros(1 << CELL_BITS)
    counts[at[at >= 0]] = n[at >= 0]
    return np.clip((counts - np.median(counts)) / max(int(n[at < 0].sum()), 1), 0, 1)
