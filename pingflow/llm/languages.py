"""Languages of the words of a text, also where it changes between languages.

A linear-chain conditional random field labels each word with a language.  What a
word says by itself comes from its beginning and end, its runs of three bytes and a
lexicon of frequent words; learned transitions say how likely the language changes
from one word to the next.  The forward-backward algorithm gives the probability of
each language at each word, given the whole text.

Labelled documents have one language each.  So that the field also learns what a
change looks like, it is trained on passages of different documents in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.llm.words import byte_values, mix, slices, text_bytes, word_hashes

# At most about this many labelled documents are used for fitting, a passage of so many characters of each.
SAMPLE_ROWS, PASSAGE = 6000, 240
# So many passages follow each other in a training text.
TEXT_PASSAGES = 8
EPOCHS, BATCH_TEXTS, RATE, DECAY = 6, 40, 0.3, 1e-6
# Features share so many cells; the lexicon has the words that so many passages of the sample hold.
CELLS, LEAST_PASSAGES = 1 << 16, 4
AFFIXES = (1, 2, 3, 4)
UNKNOWN = "und"

# Words are runs of letters; ASCII letters count without their case.
LETTERS = byte_values(True, {c for c in range(128) if not chr(c).isalpha()})


@dataclass
class Words:
    """The words of some texts in a row: each word's number among the distinct ones, and the number of words of each text.

    ``features`` are the cells of all distinct words in a row, beginning at ``begins``.
    """

    kind: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    features: np.ndarray
    begins: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Whether a word is the first of its text."""
        out = np.zeros(len(self.kind), bool)
        out[(np.cumsum(self.counts) - self.counts)[self.counts > 0]] = True
        return out


def find_words(texts: pa.Array) -> Words:
    """The words of each text and the features of the distinct ones; a null text has none."""
    # A break after each text, so that no feature reaches into the next one.
    ends = [pa.scalar(end, pa.large_string()) for end in ("", "\n")]
    texts = pc.binary_join_element_wise(texts.fill_null("").cast(pa.large_string()), *ends)
    hashes, first = word_hashes(texts, LETTERS)
    values = np.concatenate([[0], LETTERS[text_bytes(texts)[0]], np.zeros(max(AFFIXES), np.uint64)]).astype(np.uint64)
    inside = values != 0
    begin = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    hashes, one, kind = np.unique(hashes, return_index=True, return_inverse=True)
    begin, end = begin[one], end[one]
    size, factors = end - begin, mix(np.arange(1, 20, dtype=np.uint64)) | np.uint64(1)
    # Three bytes around each byte of a word, the breaks beside it included.
    around = np.zeros(len(values), np.uint64)
    around[1:-1] = values[:-2] * factors[0] + values[1:-1] * factors[1] + values[2:] * factors[2]
    begins = np.cumsum(size + 2 * len(AFFIXES)) - size - 2 * len(AFFIXES)
    features = np.zeros(int((size + 2 * len(AFFIXES)).sum()), np.uint64)
    of = np.repeat(np.arange(len(size)), size)
    step = np.arange(len(of)) - (np.cumsum(size) - size)[of]
    features[begins[of] + 2 * len(AFFIXES) + step] = around[begin[of] + step]
    head, tail = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
    for k in range(max(AFFIXES)):
        # Shorter words go on with 0: their affixes are the whole word.
        more = k < size
        head = head + np.where(more, values[np.minimum(begin + k, end - 1)], np.uint64(0)) * factors[4 + k]
        tail = tail + np.where(more, values[np.maximum(end - 1 - k, begin)], np.uint64(0)) * factors[10 + k]
        if k + 1 in AFFIXES:
            at = begins + 2 * AFFIXES.index(k + 1)
            features[at], features[at + 1] = head + np.uint64(k), tail + np.uint64(k)
    return Words(kind, np.diff(first), hashes, (mix(features) >> np.uint64(48)).astype(np.int64) % CELLS, begins)


def forward_backward(words: np.ndarray, change: np.ndarray, start: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward values of each word, scaled to add up to 1.

    ``words`` has a row for each word with a weight for each label, ``change`` and
    ``start`` those of transitions and first labels; ``first`` marks where a text
    begins.  All texts are one chain, which forgets its past at every first word.
    It is cut into about as many stretches as each has words: a product of matrices
    carries each stretch from its beginning to its end, so all go on side by side.
    """
    n, k = words.shape
    steps = max(int(n**0.5), 1)
    rows = -(-n // steps)
    weight, new = np.ones((rows * steps, k)), np.ones(rows * steps, bool)
    weight[:n], new[:n] = words, first
    weight, new = weight.reshape(rows, steps, k), new.reshape(rows, steps, 1)

    def ahead(values: np.ndarray, t: int) -> np.ndarray:
        fresh = values.sum(axis=-1, keepdims=True) * start
        out = np.where(new[:, t].reshape(rows, *[1] * (values.ndim - 1)), fresh, values @ change)
        return out * weight[:, t].reshape(rows, *[1] * (values.ndim - 2), k)

    carried = np.broadcast_to(np.eye(k), (rows, k, k))
    for t in range(steps):
        carried = ahead(carried, t)
        carried = carried / carried.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((rows, k)) / k, np.ones((rows, k)) / k
    for r in range(1, rows):
        enter[r] = enter[r - 1] @ carried[r - 1]
        enter[r] /= enter[r].sum()
        leave[-r - 1] = carried[-r] @ leave[-r]
        leave[-r - 1] /= leave[-r - 1].sum()
    forward, backward = np.empty((rows, steps, k)), np.empty((rows, steps, k))
    for t in range(steps):
        enter = ahead(enter, t)
        enter = forward[:, t] = enter / enter.sum(axis=1, keepdims=True)
    for t in reversed(range(steps)):
        backward[:, t] = leave
        met = leave * weight[:, t]
        leave = np.where(new[:, t], (met @ start)[:, None], met @ change.T)
        leave = leave / leave.sum(axis=1, keepdims=True)
    return forward.reshape(-1, k)[:n], backward.reshape(-1, k)[:n]


@dataclass
class LanguageModel:
    """Weights of features and lexicon words for each language, and of changes between languages."""

    languages: list[str]
    cells: np.ndarray
    lexicon: np.ndarray
    entries: np.ndarray
    change: np.ndarray
    start: np.ndarray

    def _entry(self, words: Words) -> np.ndarray:
        """Place of each distinct word in the lexicon; one past its end for others."""
        if not len(self.lexicon):
            return np.zeros(len(words.hashes), np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, words.hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words.hashes, at, len(self.lexicon))

    def word_weights(self, words: Words) -> np.ndarray:
        """Weight of each language for each word by itself."""
        if not len(words.kind):
            return np.zeros((0, len(self.languages)))
        total = np.add.reduceat(self.cells[words.features], words.begins) + self.entries[self._entry(words)]
        return np.exp(np.clip(total - total.max(axis=1, keepdims=True), -30, 0))[words.kind]

    def probabilities(self, words: Words) -> np.ndarray:
        """Probability of each language at each word, given its whole text."""
        ahead, back = forward_backward(self.word_weights(words), np.exp(self.change), np.exp(self.start), words.first)
        both = ahead * back
        return both / both.sum(axis=1, keepdims=True)

    def gradient(self, words: Words, labels: np.ndarray) -> list[np.ndarray]:
        """How the log-likelihood of the labels grows with ``cells``, ``entries``, ``change`` and ``start``."""
        weight, change, k = self.word_weights(words), np.exp(self.change), len(self.languages)
        ahead, back = forward_backward(weight, change, np.exp(self.start), words.first)
        both = ahead * back
        missing = np.eye(k)[labels] - both / both.sum(axis=1, keepdims=True)
        kinds = np.stack([np.bincount(words.kind, m, len(words.hashes)) for m in missing.T], axis=1)
        size = np.diff(np.append(words.begins, len(words.features)))
        cells = np.stack([np.bincount(words.features, np.repeat(m, size), CELLS) for m in kinds.T], axis=1)
        entries = np.zeros_like(self.entries)
        np.add.at(entries, self._entry(words), kinds)
        entries[-1] = 0
        later = np.flatnonzero(~words.first)
        pairs = ahead[later - 1][:, :, None] * change * (weight * back)[later][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        seen = np.bincount(labels[later - 1] * k + labels[later], minlength=k * k).reshape(k, k)
        return [cells, entries, seen - pairs.sum(axis=0), missing[words.first].sum(axis=0)]


def _training_texts(texts: list[str], labels: np.ndarray) -> Iterator[tuple[Words, np.ndarray]]:
    """Passages in random order as texts of several, so many at a time, with the label of each word."""
    order = np.random.default_rng(13).permutation(len(texts))
    for a in range(0, len(order), BATCH_TEXTS * TEXT_PASSAGES):
        part = order[a : a + BATCH_TEXTS * TEXT_PASSAGES]
        words = find_words(pa.array([texts[i] for i in part]))
        of = np.repeat(labels[part], words.counts)
        words.counts = np.add.reduceat(words.counts, np.arange(0, len(part), TEXT_PASSAGES))
        if len(of):
            yield words, of


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Fit on a bounded random sample (``SAMPLE_ROWS``) of documents, every language alike.

    Rows without text or label are left out.  Without any, the model has no language.
    """
    known = labelled.select(F.col(text_col).alias("t"), F.col(label_col).cast("string").alias("y")).where("t is not null and y is not null")
    counts = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    k = len(languages)
    draw = F.pmod(F.xxhash64("t"), F.lit(1_000_000))
    wanted = [F.lit(False), *((F.col("y") == y) & (draw < int(min(1, SAMPLE_ROWS / k / n) * 1_000_000)) for y, n in counts.items())]
    # A passage from anywhere in the text.
    at = F.pmod(F.xxhash64(F.lit(2), "t"), F.greatest(F.length("t") - PASSAGE, F.lit(1))).cast("int") + 1
    rows = known.where(F.array_contains(F.array(*wanted), True)).select("y", F.substring("t", at, F.lit(PASSAGE)).alias("t")).collect()
    rows.sort()
    labels = np.array([languages.index(r["y"]) for r in rows], np.int64)
    batches = list(_training_texts([r["t"] for r in rows], labels))
    lexicon, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w, _ in batches)]), return_counts=True)
    lexicon = lexicon[seen >= min(LEAST_PASSAGES, len(batches))]
    model = LanguageModel(languages, np.zeros((CELLS, k)), lexicon, np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)), np.zeros(k))
    parts = [model.cells, model.entries, model.change, model.start]
    moved = [np.full_like(p, 1e-8) for p in parts]
    for _ in range(EPOCHS if k > 1 else 0):
        for words, of in batches:
            for part, total, step in zip(parts, moved, model.gradient(words, of), strict=True):
                step = step / len(of) - DECAY * part
                total += step**2
                part += RATE * step / np.sqrt(total)
    return model


def tag_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, main ``language``, its ``share`` of the words, and the ``spans`` of one language.

    ``share`` is the expected share, from 0 to 1.  ``spans`` lists the likeliest
    language of each stretch of words with the number of words.  A text that is
    null or has no letter is ``und`` with share 0 and has no spans, and so is any text
    for a model without languages.  Repeated rows stay; other columns are left out.
    """
    held = documents.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text"))
    names = pa.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *tag(batch.column(1)[a:b])], [id_col, "language", "share", "spans"])

    def tag(texts: pa.Array) -> list[pa.Array]:
        words = find_words(texts)
        of, k = np.repeat(np.arange(len(texts)), words.counts), len(model.languages)
        if not k or not len(of):
            of, found = of[:0], np.zeros((0, max(k, 1)))
        else:
            found = model.probabilities(words)
        shares = np.stack([np.bincount(of, p, len(texts)) for p in found.T], axis=1) / np.maximum(words.counts, 1)[:, None]
        main = np.where(shares.sum(axis=1) > 0, shares.argmax(axis=1), k)
        label = found.argmax(axis=1)
        begins = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
        spans = pa.StructArray.from_arrays([names.take(pa.array(label[begins])), pa.array(np.diff(begins, append=len(of)))], ["language", "words"])
        ends = pa.array(np.searchsorted(of[begins], np.arange(len(texts) + 1)), pa.int32())
        return [names.take(pa.array(main)), pa.array(np.clip(shares.max(axis=1), 0, 1)), pa.ListArray.from_arrays(ends, spans)]

    kind = held.schema["id"].dataType.simpleString()
    return held.mapInArrow(run, f"`{id_col}` {kind}, language string, share double, spans array<struct<language: string, words: long>>")
