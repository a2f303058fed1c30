"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root is a rule,
a conjunction of bounds on statistics.  A logistic regression with an
absolute-value penalty keeps few rules, and those become one Spark expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.llm.sparse_regression import fit_grades
from pingflow.llm.words import WORDS, distinct, slices, text_bytes, word_hashes, word_texts
from pingflow.session import cut_lineage

# At most about this many labelled documents are used for fitting.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 20, 3
PENALTY = 0.001

_PUNCTUATION = set(b".,;:!?'\"()-")
_KINDS = {
    "capitals": [c for c in range(128) if chr(c).isupper()],
    "digits": [c for c in range(128) if chr(c).isdigit()],
    "marks": sorted(_PUNCTUATION),
    "symbols": [c for c in range(33, 127) if not chr(c).isalnum() and c not in _PUNCTUATION],
    "other_bytes": list(range(128, 256)),
}
# Shares of a text's bytes, then of its words and lines.
STATISTICS = [*_KINDS, "log_words", "word_length", "distinct_words", "distinct_lines", "short_words", "long_words"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; zeros for null and empty texts."""
    data, ends = text_bytes(texts)
    size = np.maximum(np.diff(ends), 1)
    columns = []
    for codes in _KINDS.values():
        table = np.zeros(256, np.int64)
        table[codes] = 1
        total = np.concatenate([[0], np.cumsum(table[data])])
        columns.append((total[ends[1:]] - total[ends[:-1]]) / size)
    hashes, first = word_hashes(texts)
    words = np.diff(first)
    some = np.maximum(words, 1)
    space = np.concatenate([[0], np.cumsum(WORDS[data] == 0)])
    letters = np.diff(ends) - (space[ends[1:]] - space[ends[:-1]])
    of = word_texts(first)
    begins = np.flatnonzero((WORDS[data] != 0) & (WORDS[np.roll(data, 1)] == 0)) if len(data) else np.zeros(0, np.int64)
    columns += [np.log1p(words), letters / some, np.bincount(distinct(of, hashes)[0], minlength=len(texts)) / some]
    lines, ends_at = word_hashes(texts, _LINES)
    n_lines = np.maximum(np.diff(ends_at), 1)
    columns.append(np.bincount(distinct(word_texts(ends_at), lines)[0], minlength=len(texts)) / n_lines)
    gaps = np.diff(begins, append=len(data))
    where = np.searchsorted(ends, begins, "right") - 1
    for odd in (gaps <= 3, gaps >= 14):
        columns.append(np.bincount(where[odd], minlength=len(texts)) / some)
    return np.stack(columns, axis=1)


_LINES = np.where(np.arange(256) == 10, np.uint64(0), WORDS | np.uint64(1))


def with_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and the statistics of its whole text."""
    held = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                table = text_statistics(batch.column(1)[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *map(pa.array, table.T.copy())], [id_col, *STATISTICS])

    kind = held.schema["id"].dataType.simpleString()
    return held.mapInArrow(run, ", ".join([f"`{id_col}` {kind}", *(f"{s} double" for s in STATISTICS)]))


@dataclass(frozen=True)
class Rule:
    """All of ``bounds`` hold: (statistic, whether it is above, value)."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(s) > v if above else F.col(s) <= v for s, above, v in self.bounds))


@dataclass
class RuleModel:
    """Weighted rules; ``score`` is the probability of label 1."""

    base: float
    rules: list[tuple[float, Rule]]

    def score(self) -> Column:
        """The model as an expression over the statistics."""
        total = reduce(Column.__add__, (F.when(r.column(), w).otherwise(0.0) for w, r in self.rules), F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[Rule]:
    """The rules of all paths in Spark's description of a forest (``toDebugString``)."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        found = re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if "Tree " in line:
            path = []
        elif found:
            path = [p for p in path if p[0] < depth]
            path.append((depth, (STATISTICS[int(found[1])], found[2] == ">", float(found[3]))))
            rules.add(Rule(tuple(sorted({b for _, b in path}))))
    return rules


def fit_rules(labelled: DataFrame, label_col: str = "label") -> RuleModel:
    """Fit on a bounded random sample of rows with statistics and a 0/1 label.

    Rows without label are left out.  If fewer than two labels occur, the model
    has no rules and its score is the smoothed share of label 1.
    """
    known = labelled.where(F.col(label_col).isNotNull())
    n, ones = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col(label_col).cast("int")), F.lit(0))).first()
    if not 0 < ones < n:
        return RuleModel(float(np.log((ones + 1) / (n - ones + 1))), [])
    known = known.select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    if n > SAMPLE_ROWS:
        known = known.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1_000_000)) < int(1_000_000 * SAMPLE_ROWS / n))
    known = cut_lineage(known.repartition(4))  # the sample alone
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7).fit(features)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda r: r.bounds)
    if not rules:
        return RuleModel(float(np.log((ones + 1) / (n - ones + 1))), [])
    fired = F.array_compact(F.array(*(F.when(r.column(), F.lit(i)) for i, r in enumerate(rules))))
    table = known.select(F.col("label").cast("int").alias("label"), fired.alias("fired")).toArrow().combine_chunks()
    held = table["fired"].combine_chunks()
    row = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()))
    weights, threshold = fit_grades(table["label"].to_numpy(), row, held.flatten().to_numpy(), len(rules), PENALTY)
    return RuleModel(-float(threshold[0]), [(float(w), r) for w, r in zip(weights, rules, strict=True) if w])
