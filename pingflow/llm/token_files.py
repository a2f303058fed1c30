"""Token-id files: documents in id order, compressed with one Huffman code.

A folder of Parquet files holds blocks, one row each.  A block has some whole
documents and decodes alone:

=============  ============================================================
``doc_ids``    the documents in ascending order
``lengths``    number of ids of each document, the end id included
``start``      number of ids in all blocks before this one
``points``     where every ``SEGMENT``-th id begins, in bits
``payload``    the code words of all ids, first bit first
=============  ============================================================

``code/`` beside ``blocks/`` holds the length of each id's code word.  Code words
are canonical: shorter first, then by id, so lengths alone define the code.  No
code word is longer than 16 bits, so one table of 65,536 entries decodes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm.pieces import tokenizer_encoder
from pingflow.llm.words import slices
from pingflow.session import cut_lineage

LONGEST = 16
SEGMENT = 128
BLOCK_IDS = 1 << 17
# Texts that are encoded together: more of them share more pieces.
ENCODED_BYTES = 16 << 20

_BLOCK = "doc_ids array<long>, lengths array<int>, start long, points array<int>, payload binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with no word over ``longest`` bits; 0 for unused ids.

    Packages of two are merged with the single symbols once for each bit; how
    often a symbol is among the cheapest entries is its length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need code words of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.float64)
    level, pairs_at = single, [np.zeros(len(single), bool)]
    for _ in range(longest - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, packages])
        at = np.argsort(both, kind="stable")
        level = both[at]
        pairs_at.append(at >= len(single))
    wanted = 2 * len(single) - 2
    for is_pair in reversed(pairs_at):
        pairs_in = int(is_pair[:wanted].sum())
        lengths[order[: wanted - pairs_in]] += 1
        wanted = 2 * pairs_in
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """The canonical code word of each symbol."""
    words, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    for symbol in sorted(np.flatnonzero(lengths).tolist(), key=lambda s: (lengths[s], s)):
        code <<= int(lengths[symbol]) - last
        last = int(lengths[symbol])
        words[symbol] = code
        code += 1
    return words


def pack(ids: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The code words of ``ids`` in a row, and where each segment begins."""
    size = lengths[ids]
    at = np.cumsum(size) - size
    total = int(size.sum())
    cell = at >> 5
    value = words[ids] << (64 - size - (at & 31)).astype(np.uint64)
    out = np.zeros(total // 32 + 3, np.uint64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    if len(first):
        out[cell[first]] |= np.bitwise_or.reduceat(value >> np.uint64(32), first)
        out[cell[first] + 1] |= np.bitwise_or.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes()[: total // 8 + 4], at[::SEGMENT].astype(np.int32)


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and length of the code word that begins each run of ``LONGEST`` bits."""
    words, symbol, size = code_words(lengths), np.zeros(1 << LONGEST, np.int32), np.ones(1 << LONGEST, np.int64)
    for s in np.flatnonzero(lengths):
        free = LONGEST - int(lengths[s])
        a = int(words[s]) << free
        symbol[a : a + (1 << free)], size[a : a + (1 << free)] = s, lengths[s]
    return symbol, size


def unpack(payload: bytes, points: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block; all segments are decoded side by side."""
    symbol, size = table
    data = np.frombuffer(payload + b"\0\0\0\0", np.uint8).astype(np.uint32)
    window = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    at, last = points.astype(np.int64), len(window) - 1
    out = np.zeros((SEGMENT, len(points)), np.int32)
    for k in range(SEGMENT):
        bits = (window[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32)) & np.uint32(0xFFFF)
        out[k] = symbol[bits]
        at += size[bits]
    return out.T.reshape(-1)[:n]


def _concat(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode whole texts, append ``end_id`` to each and write them under ``path``.

    ``tokenizer_path`` is a JSON file of a byte-level vocabulary of at most
    65,536 ids.  A null text counts as empty; documents without an id come
    first and keep a null id; rows that repeat an id stand beside each other.
    An empty table writes files without blocks.
    """
    spark = documents.sparkSession
    content = spark.read.text(tokenizer_path, wholetext=True).first()[0]
    end = np.array([end_id], np.uint16).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(content)
        for batch in batches:
            for a, b in slices(batch.column(1), limit=ENCODED_BYTES):
                ids = encoder.texts(batch.column(1)[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], _concat([x + end for x in ids])], ["id", "ids"])

    ordered = (
        documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    # The checkpoint keeps the partitions and their order.
    encoded = cut_lineage(ordered.mapInArrow(encode, "id long, ids binary").withColumn("part", F.spark_partition_id()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(1 << 16, np.int64), None
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16), minlength=1 << 16)
            part = batch.column(1)[0].as_py() if len(batch) else part
        if part is not None:
            used = np.flatnonzero(total)
            keys, n = np.append(used, -1 - part), np.append(total[used], total.sum())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["key", "n"])

    found = encoded.select("ids", "part").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    keys, n = table["key"].to_numpy(), table["n"].to_numpy()
    counts = np.zeros(1 << 16, np.int64)
    counts[keys[keys >= 0]] = n[keys >= 0]
    begins, before = {}, 0
    for key, ids in sorted(((-1 - k, v) for k, v in zip(keys.tolist(), n.tolist(), strict=True) if k < 0)):
        begins[key], before = before, before + ids
    lengths = code_lengths(counts)
    words = code_words(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, held, size = None, [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), np.uint16)
            payload, points = pack(ids, words, lengths)
            columns = [[[i for i, _ in held]], [[len(x) // 2 for _, x in held]], [start], [points], [payload]]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int32()), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["doc_ids", "lengths", "start", "points", "payload"])

        for batch in batches:
            for one, ids, part in zip(*batch.columns, strict=True):
                start = begins[part.as_py()] if start is None else start
                held.append((one.as_py(), ids.as_py()))
                size += len(held[-1][1]) // 2
                if size >= BLOCK_IDS:
                    yield block()
                    start, held, size = start + size, [], 0
        if held:
            yield block()

    encoded.mapInArrow(compress, _BLOCK).write.parquet(f"{path}/blocks")
    code = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers in a row).
    """
    code = spark.read.parquet(f"{path}/code").toArrow()
    lengths = np.zeros(1 << 16, np.int64)
    lengths[code["id"].to_numpy()] = code["bits"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for doc_ids, sizes, start, points, payload in zip(*batch.columns, strict=True):
                ends = np.cumsum(sizes.values.to_numpy().astype(np.int64))
                ids = unpack(payload.as_py(), points.values.to_numpy(), int(ends[-1]), table)
                begins = np.concatenate([[0], ends[:-1]])
                out = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins, ends, strict=True)]
                arrays = [doc_ids.values, pa.array(begins + start.as_py()), _concat(out)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").select("doc_ids", "lengths", "start", "points", "payload")
    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")
