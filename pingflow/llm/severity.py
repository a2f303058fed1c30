"""Severity of toxic language by ordinal regression on the terms of a text.

One weight per term serves all grades, and ordered thresholds part them.  The
weights are fitted with an absolute-value penalty, so that ordinary terms weigh
nothing however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.llm.sparse_regression import fit_grades, sigmoid
from pingflow.llm.words import TERMS, distinct, prefix_hashes, slices, text_terms
from pingflow.session import cut_lineage

# At most about this many labelled documents are used for fitting.
SAMPLE_ROWS = 20_000
# A term is a feature if at least so many toxic documents hold it, and so many
# times as often as clean ones, and the excess is so many standard deviations of chance.
LEAST_DOCUMENTS = 4
LIFT = 3
DEVIATIONS = 4
PENALTY = 2e-4
# Sizes in bytes of the beginnings of terms that count as terms too.
STEMS = (4, 5, 6)


@dataclass
class SeverityModel:
    """Sorted hashes of the features, their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """For each text the probabilities that its grade is at least 1, 2, ..."""
        of, feature = _known(*_terms(texts), self.features)
        total = np.bincount(of, self.weights[feature], len(texts))
        return sigmoid(total[:, None] - self.thresholds[None, :])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of each text and the beginnings of longer ones, which inflected forms share."""
    of, term, _ = text_terms(texts)
    begins_of, begin = prefix_hashes(texts, STEMS, TERMS)
    return distinct(np.concatenate([of, begins_of]), np.concatenate([term, begin]))[:2]


def _known(of: np.ndarray, term: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature number of those terms that are features."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(features, term), len(features) - 1)
    hit = features[at] == term
    return of[hit], at[hit]


def weak_grades(toxic: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Three grades from yes/no labels: 0 clean, 1 toxic, 2 toxic with many features.

    ``held`` is the number of features in each document; grade 2 has more of them
    than the median toxic document.
    """
    middle = np.median(held[toxic > 0]) if (toxic > 0).any() else 0
    return np.where(toxic > 0, 1 + (held > middle), 0)


def _features(known: DataFrame) -> np.ndarray:
    """Hashes of the terms that toxic documents hold much more often than clean ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy() > 0
            for a, b in slices(batch.column(0)):
                of, term = _terms(batch.column(0)[a:b])
                term, number = np.unique(term, return_inverse=True)
                bad = np.bincount(number[toxic[a:b][of]], minlength=len(term))
                clean = np.bincount(number, minlength=len(term)) - bad
                arrays = [pa.array(x.view(np.int64)) for x in (term, bad, clean)]
                yield pa.RecordBatch.from_arrays(arrays, ["term", "bad", "clean"])

    toxic, clean = known.agg(F.count_if(F.col("y") > 0), F.count_if(F.col("y") == 0)).first()
    counts = known.mapInArrow(count, "term long, bad long, clean long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean"))
    often = F.col("bad") * max(clean, 1) >= LIFT * F.col("clean") * max(toxic, 1)
    chance = (F.col("bad") + F.col("clean")) * (toxic / max(toxic + clean, 1))
    sure = F.col("bad") - chance >= DEVIATIONS * F.sqrt(chance)
    found = counts.where((F.col("bad") >= LEAST_DOCUMENTS) & often & sure).select("term").toArrow()
    return np.sort(found["term"].to_numpy().view(np.uint64))


def sample_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """A random sample of about ``SAMPLE_ROWS`` labelled ids at most, small enough to send to every task."""
    known = labels.select(id_col, label_col).where(F.col(label_col).isNotNull())
    share = min(1.0, SAMPLE_ROWS / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_severity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", graded: bool = False) -> SeverityModel:
    """Fit on a bounded random sample of labelled documents (``SAMPLE_ROWS``).

    ``label_col`` holds grades 0, 1, 2, ... if ``graded``, else yes/no labels, from
    which ``weak_grades`` makes three grades.  Rows without label are left out.
    With no label, or one grade only, every text gets the one grade known (0).
    """
    known = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("t"), F.col(label_col).cast("int").alias("y"))
    share = min(1.0, SAMPLE_ROWS / max(known.count(), 1))
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("t"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = cut_lineage(known)
    features = _features(known)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                of, feature = _known(*_terms(batch.column(0)[a:b]), features)
                ends = np.searchsorted(of, np.arange(b - a + 1))
                held = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(1)[a:b], held], ["y", "features"])

    rows = known.mapInArrow(hold, "y int, features array<int>").toArrow().combine_chunks()
    if not rows.num_rows:
        return SeverityModel(features, np.zeros(len(features)), np.full(1, 40.0))
    held = rows["features"].combine_chunks()
    size, grades = np.diff(held.offsets.to_numpy()), rows["y"].to_numpy()
    grades = grades if graded else weak_grades(grades, size)
    of = np.repeat(np.arange(len(held)), size)
    return SeverityModel(features, *fit_grades(grades, of, held.flatten().to_numpy(), len(features), PENALTY))


def score_severity(documents: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, expected ``severity``, likeliest ``grade`` and ``toxic``.

    ``toxic`` is true if a grade above 0 is likelier than not.  Whole texts are
    scored; null and empty texts have no terms and get the model's base rate.
    """
    held = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                above = model.at_least(batch.column(1)[a:b])
                each = -np.diff(above, axis=1, prepend=1.0, append=0.0)
                arrays = [batch.column(0)[a:b], *map(pa.array, (above.sum(axis=1), each.argmax(axis=1), above[:, 0] >= 0.5))]
                yield pa.RecordBatch.from_arrays(arrays, [id_col, "severity", "grade", "toxic"])

    kind = held.schema["id"].dataType.simpleString()
    return held.mapInArrow(score, f"`{id_col}` {kind}, severity double, grade long, toxic boolean")
