"""Document fingerprints from the terms that are neither too common nor too rare.

A text keeps the terms whose document frequency lies in a band.  Each random subset
of the lexicon hashes all kept terms that belong to it, in order.  Subsets come in
several sizes, the same for every text: a small edit changes few hashes of the
large ones, and of a long or much edited text some small ones still agree.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pingflow.llm.words import cells, document_shares, mix, slices, text_terms

SUBSETS = 24
# The subsets hold these shares of the lexicon.
SHARES = (1 / 2, 1 / 8, 1 / 32, 1 / 128, 1 / 512)
# A size tells how alike two texts are if so many of its subsets have terms of either.
LEAST_SUBSETS = 8
# Terms in fewer or more of the documents than these shares are left out.
BAND = (0.001, 0.1)


def term_band(documents: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """For each cell of the lexicon, whether its terms are kept; counted over all documents."""
    shares = document_shares(documents.select(text_col), text_terms)
    return (shares >= band[0]) & (shares <= band[1])


def fingerprint_texts(texts: pa.Array, band: np.ndarray) -> np.ndarray:
    """A row of hashes for each text, ``SUBSETS`` for each of ``SHARES``; 0 stands for a subset without terms.

    A text without terms in the band uses all its terms.
    """
    of, term, _ = text_terms(texts)
    keep = band[cells(term)]
    keep |= (np.bincount(of[keep], minlength=len(texts)) == 0)[of]
    of, term = of[keep], term[keep]
    out = np.zeros((len(texts), len(SHARES) * SUBSETS), np.uint16)
    first = np.flatnonzero(np.diff(of, prepend=-1))
    seeds = np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k, seed in enumerate(seeds if len(of) else []):
        # One draw places a term in the subset of this number for all sizes.
        drawn = mix(term + seed)
        for i, share in enumerate(SHARES):
            # Terms are distinct and a sum has no order, so it stands for the sorted list.
            total = np.add.reduceat(np.where(drawn <= np.uint64(share * 2**64), mix(drawn), np.uint64(0)), first)
            out[of[first], i * SUBSETS + k] = np.where(total > 0, total % np.uint64(65535) + np.uint64(1), 0)
    return out


def with_fingerprints(documents: DataFrame, columns: dict[str, str], band: np.ndarray) -> DataFrame:
    """``documents`` with a fingerprint of each text column in ``columns`` (text column: new column).

    The text columns are dropped.  Equal texts have equal fingerprints; null
    counts as empty.
    """
    rest = [c for c in documents.columns if c not in columns and c not in columns.values()]
    width = 2 * len(SHARES) * SUBSETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.columns[len(rest) :]
            for a, b in slices(*texts):
                prints = []
                for column in texts:
                    held = fingerprint_texts(column[a:b], band).astype(">u2").tobytes().hex()
                    prints.append(pa.array([held[i : i + 2 * width] for i in range(0, len(held), 2 * width)], pa.string()))
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns[: len(rest)]), *prints], names)

    names = [*rest, *columns.values()]
    held = documents.select(*(F.col(f"`{c}`") for c in rest), *columns)
    schema = held.select(*(F.col(f"`{c}`") for c in rest), *(F.lit("").alias(c) for c in columns.values())).schema
    return held.mapInArrow(run, schema)


def _hashes(prints: Sequence[str]) -> np.ndarray:
    held = bytes.fromhex("".join(prints))
    return np.frombuffer(held, ">u2").reshape(len(prints), len(SHARES), SUBSETS)


def likenesses(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Share of equal hashes (0 to 1), at the size of subsets where it is largest.

    Subsets without terms in either text don't count.  Equal fingerprints are alike by 1.
    """
    x, y = _hashes(a), _hashes(b)
    same, seen = ((x == y) & (x > 0)).sum(axis=2), ((x > 0) | (y > 0)).sum(axis=2)
    return np.where((x == y).all(axis=(1, 2)), 1.0, (same / np.maximum(seen, LEAST_SUBSETS)).max(axis=1))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likenesses`` of two fingerprint columns."""
    return pd.Series(likenesses(a.tolist(), b.tolist()) if len(a) else [], dtype=float)
