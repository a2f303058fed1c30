"""Alignment of the tokens that two vocabularies make of the same text.

Side A is a byte-level vocabulary, side B one of word pieces that puts a blank
before each text; A reads the text with that blank, so both cover the same bytes.
Each token looks up the other side's token that covers its first byte; both
directions together are all overlaps.  Overlapping tokens that end together are
linked, and those places cut the tokens of both sides into groups.

A text that is null or empty, or whose tokens don't add up to its bytes (the
letter U+2581 reads as a blank, for one), has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.llm.pieces import PieceCache, byte_letters, tokenizer_encoder
from pingflow.llm.words import slices
from pingflow.session import cut_lineage

_RUNS = re.compile(r" +[^ ]*|[^ ]+").findall
# Each side keeps the ids of the pieces it saw, about twice as many bytes at most.
CACHE_BYTES = 80 << 20
# Links are counted so many at a time.
COUNT_LINKS = 1 << 21


@dataclass
class Side:
    """The tokens of some texts in a row: ids, each text's number of tokens, and their bytes' ends."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """For each token the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass
class Aligned:
    """Tokens of both sides, and overlapping pairs of them as positions in ``a`` and ``b``."""

    a: Side
    b: Side
    overlaps: np.ndarray

    @cached_property
    def links(self) -> np.ndarray:
        """The overlapping pairs that end together, in order."""
        ia, ib = self.overlaps
        last = np.full(len(self.a.ids), -1)
        together = self.a.ends[ia] == self.b.ends[ib]
        last[ia[together]] = ib[together]
        found = np.flatnonzero(last >= 0)
        return np.stack([found, last[found]])


def _covering(tokens: Side, others: Side) -> np.ndarray:
    """For each token the position of the other side's token that holds its first byte."""
    frames = [pd.DataFrame({"text": s.text, "at": np.append(0, s.ends[:-1])}) for s in (tokens, others)]
    frames[1]["found"] = np.arange(len(others.ids))
    return pd.merge_asof(*frames, on="at", by="text")["found"].to_numpy(np.int64)


def _blank_pieces(text: str) -> list[str]:
    """The text cut before each row of blanks; B's tokens never go on with a blank after another letter."""
    return _RUNS(text) if "\0" in text or "  " in text else text.replace(" ", "\0 ").split("\0")[1:]


def _data(values: pa.Array) -> bytes:
    """The bytes of all values in a row."""
    return values.buffers()[2].to_pybytes() if len(values) else b""


class Aligner:
    """Both vocabularies, with the bytes of each of their tokens."""

    def __init__(self, a: str, b: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        described = json.loads(a)
        entries = described["model"]["vocab"] | {t["content"]: t["id"] for t in described["added_tokens"]}
        held = {i: bytes(map(letters.get, entry)) for entry, i in entries.items() if set(entry) <= letters.keys()}
        self.a_bytes = pa.array([held.get(i, b"") for i in range(max(held) + 1)], pa.binary())
        model = SentencePieceProcessor(model_proto=b)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.b_bytes = pa.array(
            [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], pa.binary()
        )
        blank = array("H", [model.piece_to_id("▁")]).tobytes()

        def encode(pieces: list[str]) -> Iterator[bytes]:
            """The model puts the first blank back."""
            found = model.encode([p.removeprefix(" ") for p in pieces], num_threads=1)
            return (blank if p == " " else array("H", ids).tobytes() for p, ids in zip(pieces, found, strict=True))

        self.a, self.b = tokenizer_encoder(a, CACHE_BYTES), PieceCache(encode, _blank_pieces, CACHE_BYTES)
        self.names = self._names()

    def _names(self) -> pa.Array:
        """Every id with each mark that may follow it: ``,`` and ``|`` on side A, ``,`` ``;`` and none on side B."""
        a = [f"{i}{mark}" for i in range(len(self.a_bytes)) for mark in ",|"]
        return pa.array(a + [f"{i}{mark}" for i in range(len(self.b_bytes)) for mark in (",", ";", "")], pa.binary())

    def _sides(self, texts: pa.Array) -> list[Side]:
        spaced = [f" {t}" if t else "" for t in texts.to_pylist()]
        wanted = [t.encode() for t in spaced]
        whole, sides = np.ones(len(texts), bool), []
        for parts, table in ((self.a.texts(pa.array(spaced, pa.string())), self.a_bytes), (self.b.texts(spaced), self.b_bytes)):
            ids, counts = np.frombuffer(b"".join(parts), np.uint16).astype(np.int64), np.array([len(p) // 2 for p in parts], np.int64)
            joined = table.take(pa.array(ids))
            ends = np.append(0, np.cumsum(pc.binary_length(joined)))
            data = _data(joined)
            cuts = ends[np.append(0, np.cumsum(counts))].tolist()
            whole &= [data[x:y] == t for x, y, t in zip(cuts, cuts[1:], wanted, strict=False)]
            sides.append((ids, counts, np.diff(ends)))
        return [Side(i[k := np.repeat(whole, n)], n * whole, np.cumsum(size[k])) for i, n, size in sides]

    def align(self, texts: pa.Array) -> Aligned:
        """Tokens and overlaps of all texts."""
        a, b = self._sides(texts)
        of_a, of_b = _covering(a, b), _covering(b, a)
        # Tokens that begin together have found each other twice.
        later = np.append(0, a.ends)[of_b] != np.append(0, b.ends[:-1]) if len(of_b) else np.zeros(0, bool)
        pairs = [[np.arange(len(of_a)), of_a], [of_b[later], np.flatnonzero(later)]]
        return Aligned(a, b, np.concatenate(pairs, axis=1))

    def digests(self, found: Aligned) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3`` with decimal ids; '' without tokens."""
        (la, lb), a, b = found.links, found.a, found.b
        n_a, n_b = len(a.ids), len(b.ids)
        order = np.empty(n_a + n_b, np.int64)
        group = np.searchsorted(la, np.arange(n_a))
        closes, mark = np.zeros(n_a, np.int64), np.zeros(n_b, np.int64)
        closes[la] = 1
        order[np.arange(n_a) + np.append(0, lb + 1)[group]] = 2 * a.ids + closes
        mark[lb] = 1
        mark[np.cumsum(b.counts)[b.counts > 0] - 1] = 2
        order[np.arange(n_b) + la[np.searchsorted(lb, np.arange(n_b))] + 1] = 2 * len(self.a_bytes) + 3 * b.ids + mark
        written = self.names.take(pa.array(order))
        ends = np.append(0, np.cumsum(pc.binary_length(written)))[np.append(0, np.cumsum(a.counts + b.counts))].tolist()
        data = _data(written)
        return [hashlib.sha256(data[x:y]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def _aligner(a: str, b: bytes) -> Aligner:
    """One for each worker, so that what it has seen serves later tasks."""
    return Aligner(a, b)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))


def align_texts(documents: DataFrame, a: str, b: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``a_ids``, ``b_ids`` and the overlaps as positions in them.

    ``a`` is the content of a byte-level vocabulary file (JSON), ``b`` that of a
    sentencepiece model.  The n-th overlap joins tokens ``a_at[n]`` and ``b_at[n]``.
    Repeated rows stay; other columns are left out.
    """
    held = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = [id_col, "a_ids", "b_ids", "a_at", "b_at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a, b)
        for batch in batches:
            for x, y in slices(batch.column(1)):
                found = aligner.align(batch.column(1)[x:y])
                of = found.a.text[found.overlaps[0]]
                order = np.lexsort((found.overlaps[1], found.overlaps[0]))
                counts = np.bincount(of, minlength=y - x)
                at = [o[order] - (np.cumsum(s.counts) - s.counts)[of[order]] for o, s in zip(found.overlaps, (found.a, found.b), strict=True)]
                ids = [_lists(s.ids, s.counts) for s in (found.a, found.b)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[x:y], *ids, *(_lists(v, counts) for v in at)], names)

    kind = held.schema["id"].dataType.simpleString()
    return held.mapInArrow(run, f"`{id_col}` {kind}, " + ", ".join(f"{n} array<int>" for n in names[1:]))


def link_statistics(documents: DataFrame, a: str, b: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the numbers of its tokens, groups and links, and how usual the links are.

    An id pair counts as often as the whole corpus links it.  ``n_best`` is the
    number of links whose pair counts most among all pairs of their B id (ties
    included), ``count_sum`` the sum of counts over the links, ``groups_sha256``
    the digest of ``Aligner.digests``.

    Linked tokens end with the same bytes, so the two vocabularies alone bound the
    number of pairs, and their counts fit in every task.
    """
    held = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = held.schema["id"].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a, b)
        for batch in batches:
            for x, y in slices(batch.column(1)):
                found = aligner.align(batch.column(1)[x:y])
                la, lb = found.links
                pairs = (found.b.ids[lb] << 16 | found.a.ids[la]).astype(np.uint32)
                n = np.bincount(found.a.text[la], minlength=y - x)
                ends = np.append(0, 4 * np.cumsum(n)).tolist()
                data = pairs.tobytes()
                links = pa.array([data[i:j] for i, j in zip(ends, ends[1:], strict=False)], pa.binary())
                arrays = [*map(pa.array, (found.a.counts, found.b.counts, n, n)), pa.array(aligner.digests(found), pa.string()), links]
                yield pa.RecordBatch.from_arrays([batch.column(0)[x:y], *arrays], ["id", *numbers, "groups_sha256", "links"])

    schema = f"id {kind}, " + ", ".join(f"{n} long" for n in numbers) + ", groups_sha256 string, links binary"
    aligned = cut_lineage(held.mapInArrow(run, schema))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = memoryview(b"".join(batch.column(0).to_pylist()))
            for x in range(0, len(data), 4 * COUNT_LINKS):
                pair, n = np.unique(np.frombuffer(data[x : x + 4 * COUNT_LINKS], np.uint32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counted = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = counted.toArrow().sort_by("pair")
    pair, n = table["pair"].to_numpy(), table["n"].to_numpy()
    _, first, size = np.unique(pair >> 16, return_index=True, return_counts=True)
    best = n == np.repeat(np.maximum.reduceat(n, first) if len(n) else n, size)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((2, len(batch)), np.int64)
            for k, links in enumerate(batch.column(6)):
                at = np.searchsorted(pair, np.frombuffer(links.as_buffer(), np.uint32))
                sums[:, k] = best[at].sum(), n[at].sum()
            arrays = [*batch.columns[:5], *map(pa.array, sums), batch.column(5)]
            yield pa.RecordBatch.from_arrays(arrays, [id_col, *numbers, "n_best", "count_sum", "groups_sha256"])

    columns = ", ".join(f"{c} long" for c in [*numbers, "n_best", "count_sum"])
    return aligned.mapInArrow(look_up, f"`{id_col}` {kind}, {columns}, groups_sha256 string")
