"""Exact ranked search of all documents for a set of query texts.

A document's score for a query is the sum over the query's terms of a weight, which
rare terms have more of, times the term's impact, which grows with its share of the
document.  Both are whole numbers, so equal scores are equal on every machine.

Queries and documents are each grouped in a hierarchy whose nodes hold, for every
term, the largest value below them.  The product of two nodes is at least the score
of any query and document below them.  Where it is less than the weakest score that
a query of the node still needs, the whole batch of pairs is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingflow.llm.words import TERMS, distinct, slices, word_hashes, word_texts
from pingflow.session import cut_lineage

# Queries are searched in blocks that have about so many terms together.
BLOCK_TERMS = 1 << 13
# So many documents form one hierarchy, whose nodes have so many children.
TREE_DOCUMENTS, CHILDREN = 512, 8
# A query's best documents are first chosen in so many groups.
GROUPS = 64

_NO_ID = np.iinfo(np.int64).min


def term_weights(holding: np.ndarray, documents: int) -> np.ndarray:
    """Weight of terms that so many of the documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)


def impacts(times: np.ndarray, terms: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Impact of a term that occurs so many ``times`` in a document of so many ``terms``.

    ``total`` is the number of terms in all ``documents`` that have any.
    """
    length = 75 + 25 * terms * documents // max(total, 1)
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def hierarchy(values: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of groups of rows: the rows themselves first, the root last."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), CHILDREN), axis=0))
    return levels


def _below(nodes: np.ndarray, size: int) -> np.ndarray:
    """The children of nodes in a level of ``size`` nodes."""
    found = (nodes[:, None] * CHILDREN + np.arange(CHILDREN)).ravel()
    return found[found < size]


class Search:
    """The best documents so far for some queries, a row of term weights each."""

    def __init__(self, queries: np.ndarray, top: int) -> None:
        # Queries with the same heaviest term stand beside each other.
        self.order = np.lexsort((queries.sum(axis=1), queries.argmax(axis=1)))
        # Terms are rows here, so that those of a few documents are read in one go.
        self.levels, self.top = [np.ascontiguousarray(level.T) for level in hierarchy(queries[self.order])], top
        self.scores = np.zeros((len(queries), top), queries.dtype)
        self.ids = np.full((len(queries), top), np.iinfo(np.int64).max)
        self.needed = self._needed()

    def _needed(self) -> list[np.ndarray]:
        """For each node the weakest score that a query below it still needs."""
        levels = [np.maximum(self.scores[:, -1], 1)]
        for _ in self.levels[1:]:
            levels.append(np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), CHILDREN)))
        return levels

    def add(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Compare documents with all queries; document ``row[i]`` has the ``impact[i]`` of ``term[i]``."""
        # Those that can score most come first, so that later ones need more.
        order = np.argsort(-np.bincount(row, impact, len(ids)), kind="stable")
        values = np.zeros((len(ids), len(self.levels[0])), self.scores.dtype)
        values[np.argsort(order)[row], term] = impact
        levels = hierarchy(values)
        self._visit(len(self.levels) - 1, np.zeros(1, np.int64), len(levels) - 1, 0, ids[order], levels)

    def _visit(self, depth: int, nodes: np.ndarray, level: int, node: int, ids: np.ndarray, levels: list[np.ndarray]) -> None:
        """Compare the queries below ``nodes`` with the documents below ``node``, the larger side split first."""
        held = np.flatnonzero(levels[level][node])
        bound = levels[level][node][held] @ self.levels[depth][held]
        nodes = nodes[bound[nodes] >= self.needed[depth][nodes]]
        if not len(nodes):
            return
        if depth and (depth >= level or level == 1):
            self._visit(depth - 1, _below(nodes, self.levels[depth - 1].shape[1]), level, node, ids, levels)
        elif level > 1:
            for child in _below(np.array([node]), len(levels[level - 1])).tolist():
                self._visit(depth, nodes, level - 1, child, ids, levels)
        else:
            rows = _below(np.array([node]), len(ids)) if level else np.array([node])
            self._score(nodes, ids[rows], (levels[0][np.ix_(rows, held)] @ self.levels[0][held]).T[nodes])

    def _score(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Put documents among the best of the queries that they score enough for."""
        better = (scores >= self.needed[0][queries, None]).any(axis=1)
        for query, found in zip(queries[better].tolist(), scores[better], strict=True):
            both, named = np.append(self.scores[query], found), np.append(self.ids[query], ids)
            best = np.lexsort((named, -both))[: self.top]
            self.scores[query], self.ids[query] = both[best], named[best]
        if better.any():
            self.needed = self._needed()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of all that scored above 0."""
        query, place = np.nonzero(self.scores > 0)
        return self.order[query], self.ids[query, place], self.scores[query, place].astype(np.int64)


def _term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One stored row per document: ``id``, ``n`` terms, and those of the vocabulary (``terms``) with their ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                hashes, first = word_hashes(batch.column(1)[a:b], TERMS)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                of, term, times = distinct(word_texts(first)[known], at[known].astype(np.uint64))
                ends = np.searchsorted(of, np.arange(b - a + 1))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.astype(np.int32))) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(np.diff(first)), *lists], ["id", "n", "terms", "times"])

    return cut_lineage(documents.mapInArrow(run, "id long, n long, terms array<int>, times array<int>"))


def _statistics(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms in all, and how many documents hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 2, np.int64)
        for batch in batches:
            n = batch.column(0).to_numpy()
            seen += np.append(np.bincount(batch.column(1).flatten(), minlength=size), [(n > 0).sum(), n.sum()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(seen)], ["term", "n"])

    found = counted.select("n", "terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size + 2, np.int64)
    totals[found["term"].to_numpy()] = found["n"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _search_block(documents: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """The best documents of each task for each text: ``query`` (its place in the list), ``id``, ``score``."""
    hashes, first = word_hashes(pa.array(texts, pa.string()), TERMS)
    if not len(hashes):
        return documents.sparkSession.createDataFrame([], "query long, id long, score long")
    vocabulary, term = np.unique(hashes, return_inverse=True)
    counted = _term_counts(documents, vocabulary)
    n_documents, total, holding = _statistics(counted, len(vocabulary))
    weights = term_weights(holding, n_documents)
    queries = np.zeros((len(texts), len(vocabulary)), np.int64)
    np.add.at(queries, (word_texts(first), term), weights[term])
    # Sums below 2**53 are exact as floating-point numbers, which multiply much faster.
    if queries.sum(axis=1).max() < 1 << 33:
        queries = queries.astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, top)
        for whole in batches:
            for begin in range(0, len(whole), TREE_DOCUMENTS):
                batch = whole.slice(begin, TREE_DOCUMENTS)
                terms, times = (batch.column(k).flatten().to_numpy() for k in (2, 3))
                row = np.repeat(np.arange(len(batch)), np.diff(batch.column(2).offsets.to_numpy()))
                impact = impacts(times.astype(np.int64), batch.column(1).to_numpy()[row], n_documents, total)
                search.add(batch.column(0).fill_null(_NO_ID).to_numpy(), row, terms, impact)
        query, ids, scores = search.best()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(run, "query long, id long, score long")


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents for each query: query id, ``rank`` from 1, document id and ``score``.

    Terms are runs of letters and digits (any letter outside ASCII counts), the case
    of A to Z aside.  Only scores above 0 count; equal ones go by ascending document
    id.  Null texts have no terms.  Each row of ``queries`` is ranked for itself;
    rows that repeat a document are ranked beside each other, and a document
    without an id comes first among equals.  Document ids are whole numbers.

    Every block of queries reads all documents once, so ``queries`` may be of any
    size, but is meant to be small beside the documents.
    """
    spark = documents.sparkSession
    held = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = queries.schema[query_id_col].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, query long, id long, score long")
    block, size, number = [], 0, 0

    def searched(block: list) -> DataFrame:
        names = spark.createDataFrame([(i, number + k, k) for k, (i, _) in enumerate(block)], f"item {kind}, query long, place long")
        best = _search_block(held, [t for _, t in block], top).withColumnRenamed("query", "place")
        return best.join(F.broadcast(names), "place").select("item", "query", "id", "score")

    for row in queries.select(query_id_col, query_text_col).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "") // 4 + 1
        if size >= 2 * BLOCK_TERMS:
            found = found.unionByName(searched(block))
            number, block, size = number + len(block), [], 0
    if block:
        found = found.unionByName(searched(block))
    best = [F.desc("score"), F.asc_nulls_first("id")]
    group = F.pmod(F.xxhash64("id"), F.lit(GROUPS))
    first = found.withColumn("place", F.row_number().over(Window.partitionBy("query", group).orderBy(*best))).where(F.col("place") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
