"""Byte-pair encoding and decoding of text columns with a given vocabulary.

The vocabulary is a file of ranks (base64 of a token's bytes, its id).  Merges
run in order of rank: positions wait in one bucket per rank, and a bitmap of two
levels finds the lowest rank in use, so a run of any length takes time nearly in
proportion to it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm.pieces import PieceCache
from pingflow.llm.words import slices

# The split pattern that the vocabulary was made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Ids are decoded so many at a time, whole rows each, which bounds a task's memory.
DECODE_IDS = 200_000
# New runs are merged together until they have so many bytes.
MERGE_BYTES = 1 << 16


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class BytePairs:
    """Encoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.cache = PieceCache(PieceCache(self._encode, regex.compile(SPLIT).findall).texts)
        self.bytes = np.array([ranks.get(bytes([i]), -1) for i in range(256)])
        pairs = [(token[0] << 8 | token[1], rank) for token, rank in ranks.items() if len(token) == 2]
        self.pairs = np.full(1 << 16, -1)
        self.pairs[[p for p, _ in pairs]] = [rank for _, rank in pairs]

    def merge(self, runs: Sequence[bytes]) -> list[bytes]:
        """Ids of each run of the split pattern, four bytes each; no run may be empty.

        In a run, the pair of lowest rank merges first, and the leftmost of that
        rank.  Runs don't touch each other, so all share one queue: ``buckets``
        has the positions of each rank, ``leaves`` a bit for each rank in use and
        ``top`` a bit for each leaf with a bit.
        """
        find, data = self.ranks.get, b"".join(runs)
        n, ends = len(data), np.cumsum([len(run) for run in runs])
        values = np.frombuffer(data, np.uint8).astype(np.int64)
        first = np.append(self.pairs[values[:-1] << 8 | values[1:]], -1)
        first[ends - 1] = -1
        waiting = first.tolist()  # rank of each token with its right neighbour
        ids = self.bytes[values].tolist()
        after = list(range(1, n + 1))  # where the token at a position ends
        links = np.arange(-1, n)
        links[0] = links[ends] = -1
        before = links.tolist()  # the left neighbour; -1 where a run begins
        buckets: dict[int, list[int]] = {}
        leaves = [0] * ((max(self.ranks.values(), default=0) >> 8) + 1)
        top = 0
        for i in np.flatnonzero(first >= 0).tolist():
            rank = waiting[i]
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                leaves[rank >> 8] |= 1 << (rank & 255)
                top |= 1 << (rank >> 8)
        while top:
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf << 8 | (bits & -bits).bit_length() - 1
            leaves[leaf] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
            bucket = buckets.pop(rank)
            if len(bucket) > 1:
                bucket.sort()
            for k, i in enumerate(bucket):
                if waiting[i] != rank:
                    continue  # one of its tokens has merged meanwhile
                middle = after[i]
                end = after[i] = after[middle]
                ids[i], ids[middle] = rank, -1
                waiting[i] = waiting[middle] = -1
                lowest = rank
                left, right = before[i], before[end]
                if left >= 0:
                    pair = waiting[left] = find(data[left:end], -1)
                    if pair >= 0:
                        if pair in buckets:
                            buckets[pair].append(left)
                        else:
                            buckets[pair] = [left]
                            leaves[pair >> 8] |= 1 << (pair & 255)
                            top |= 1 << (pair >> 8)
                        if pair < lowest:
                            lowest = pair
                if right >= 0:
                    before[end] = i
                    pair = waiting[i] = find(data[i : after[end]], -1)
                    if pair >= 0:
                        if pair in buckets:
                            buckets[pair].append(i)
                        else:
                            buckets[pair] = [i]
                            leaves[pair >> 8] |= 1 << (pair & 255)
                            top |= 1 << (pair >> 8)
                        if pair < lowest:
                            lowest = pair
                if lowest < rank and k + 1 < len(bucket):  # the new pair goes before the rest of the bucket
                    buckets[rank] = bucket[k + 1 :]
                    leaves[leaf] |= 1 << (rank & 255)
                    top |= 1 << leaf
                    break
        found = np.array(ids, np.int32)
        live = found >= 0
        cuts = [0, *(4 * np.cumsum(live)[ends - 1]).tolist()]
        packed = found[live].tobytes()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _encode(self, runs: list[str]) -> list[bytes]:
        """The ids of each run; those that aren't a token themselves are merged, so many bytes at a time."""
        codes = [run.encode() for run in runs]
        out = [b"" if (rank := self.ranks.get(code)) is None else rank.to_bytes(4, "little") for code in codes]
        held, size = [], 0
        for k, code in enumerate(codes):
            if not out[k]:
                held.append(k)
                size += len(code)
            if held and (size >= MERGE_BYTES or k + 1 == len(codes)):
                for i, ids in zip(held, self.merge([codes[i] for i in held]), strict=True):
                    out[i] = ids
                held, size = [], 0
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null counts as empty."""
        parts = self.cache.texts(texts.fill_null("").to_pylist())
        ends = np.cumsum([0, *map(len, parts)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


class _Ranks(dict):
    """Ranks that one encoder of a worker serves for all its tasks."""

    def __hash__(self) -> int:
        return hash(frozenset(self.items()))


@lru_cache(maxsize=1)
def _encoder(ranks: _Ranks) -> BytePairs:
    return BytePairs(ranks)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file from any storage that Spark reaches."""
    return parse_ranks(bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``documents`` with the text column replaced by ``ids_col``, an array of token ids.

    Whole texts are encoded, without special tokens; a null text has no ids.
    """
    rest = [c for c in documents.columns if c != text_col and c != ids_col]
    shared = _Ranks(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            texts = batch.column(len(rest))
            for a, b in slices(texts):
                ids = encoder.encode(texts[a:b])
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns[:-1]), ids], [*rest, ids_col])

    held = documents.select(*(F.col(f"`{c}`") for c in rest), F.col(text_col))
    schema = held.select(*(F.col(f"`{c}`") for c in rest), F.lit(None).cast("array<int>").alias(ids_col)).schema
    return held.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``out_col``, the bytes of each row's ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    names = [c for c in encoded.columns if c != out_col]
    at = names.index(ids_col)
    schema = encoded.select(*(F.col(f"`{c}`") for c in names), F.lit(None).cast("binary").alias(out_col)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array([tokens.get(i, b"") for i in range(max(tokens, default=0) + 1)], pa.binary())
        for whole in batches:
            begin, total = 0, np.cumsum(pc.fill_null(pc.list_value_length(whole.column(at)), 0).to_numpy(zero_copy_only=False))
            while begin < len(total):
                before = int(total[begin - 1]) if begin else 0
                end = max(int(np.searchsorted(total, before + DECODE_IDS, "right")), begin + 1)
                batch = whole.slice(begin, end - begin)
                # The tokens in a row are the texts in a row; only the ends differ.
                parts = table.take(batch.column(at).flatten())
                ends = np.concatenate([[0], np.cumsum(pc.binary_length(parts).to_numpy())])[np.append(0, total[begin:end] - before)]
                texts = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), parts.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*names, out_col])
                begin = end

    return encoded.select(*(F.col(f"`{c}`") for c in names)).mapInArrow(run, schema)
