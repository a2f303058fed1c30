"""Near-duplicate documents by weighted minimum hashing.

Each document is the set of its five-word shingles, weighted by how often the
document holds them and how few documents share them.  Improved consistent
weighted sampling draws ``bands * rows`` samples per document, so that two
documents agree in a sample with the probability of their weighted Jaccard
similarity.  Documents that agree in all samples of a band share a bucket, and
the exact similarity of the whole texts decides.

First, each member of a bucket is compared with two others only.  Where that
leaves members in different classes, an exact filter finds the pairs among them
that can still be similar enough: such texts share one of their rarest shingles.
Before that, each such text meets the most typical holders of its shingles, which
joins most classes that belong together at the cost of a few pairs for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.llm.words import cells, document_shares, mix, slices, text_shingles, word_hashes, word_texts
from pingflow.operators.graph import connected_components
from pingflow.session import cut_lineage

BANDS, ROWS = 10, 3
SIMILARITY = 0.8
# Shingles found in a smaller share of the documents all weigh the most.
RARE_SHARE = 0.1
# A bucket's members meet its centre in this many tasks.
SPREAD = 16
# Texts meet typical holders of their shingles so often at most, before all pairs left are filtered.
ROUNDS = 3


def shingle_weights(shares: np.ndarray) -> np.ndarray:
    """Damped inverse document frequency: 2 for rare shingles, 1 for those in all documents.

    The damping keeps a large group of near copies together: its common text is
    frequent because of the group itself.
    """
    return 1 + np.log(np.maximum(shares, RARE_SHARE)) / np.log(RARE_SHARE)


def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.Generator(np.random.PCG64(20))
    pair = draw.gamma(2, 1, (2, 1 << 16)).astype(np.float32)
    return pair[0], np.log(pair[1]), draw.random(1 << 16, np.float32)


_TABLES: list = []


def _samples(of: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent weighted samples of each text that has shingles.

    A sample is the smallest value of a text's shingles.  A shingle's value
    depends on its hash and the step of its weight alone, so equal values mean
    the same shingle at the same step.
    """
    if not _TABLES:
        _TABLES.extend(_random_tables())
    scale, log_c, shift = _TABLES
    at = np.flatnonzero(np.diff(of, prepend=-1))
    log_w = np.log(weights).astype(np.float32)
    out = np.empty((n, len(at)), np.float32)
    for k, factor in enumerate(mix(np.arange(500, 500 + n, dtype=np.uint64)) | np.uint64(1)):
        random = hashes * factor
        i, j = (random >> np.uint64(48)).astype(np.intp), ((random >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.intp)
        r, b = scale[i], shift[i]
        out[k] = np.minimum.reduceat(log_c[j] - r * (np.floor(log_w / r + b) - b + 1), at)
    return out


def _sign(texts: pa.Array, weights: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Two hashes of each text's words in order, and its bucket in each band."""
    hashes, first = word_hashes(texts)
    place = (np.arange(len(hashes)) - first[:-1][word_texts(first)]).astype(np.uint64)
    full = np.flatnonzero(np.diff(first))
    keys = np.zeros((2, len(texts)), np.uint64)
    buckets: list = [[]] * len(texts)
    if len(full):
        for k in range(2):
            keys[k, full] = np.add.reduceat(mix(hashes + mix(place + np.uint64(k << 40))), first[:-1][full])
        of, shingle, count = text_shingles(texts)
        samples = _samples(of, shingle, count * weights[cells(shingle)], bands * rows).view(np.uint32).astype(np.uint64)
        band = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(full), axis=1)
        for row in range(rows):
            band = mix(band * np.uint64(31) + samples[row::rows] + np.uint64(row))
        for text, held in zip(full, band.T.view(np.int64), strict=True):
            buckets[text] = held
    return keys[0].view(np.int64), keys[1].view(np.int64), buckets


def similarities(a: pa.Array, b: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts; 0 if neither has words."""
    sides = [text_shingles(x) for x in (a, b)]
    of, shingle = (np.concatenate([s[k] for s in sides]) for k in (0, 1))
    weight = np.concatenate([s[2] for s in sides]) * weights[cells(shingle)]
    order = np.lexsort((shingle, of))
    of, shingle, weight = of[order], shingle[order], weight[order]
    both = np.flatnonzero((of[1:] == of[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(of[both], np.minimum(weight[both], weight[both + 1]), len(a))
    total = np.bincount(of, weight, len(a))
    return shared / np.maximum(total - shared, 1e-12)


def _met_centres(texts: DataFrame) -> DataFrame:
    """Every member of a bucket that holds several texts: ``bucket, part, node, centres``.

    A bucket has one or two centres: the text that meets most others over all its
    buckets, and the text with the smallest id.  Comparing each member with those
    alone, the number of pairs grows with the number of texts, not with its square.
    """
    members = texts.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = cut_lineage(members.join(shared, "bucket"))
    part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    reach = met.groupBy("node").agg(F.sum("n").alias("reach"))
    centres = (
        met.join(reach, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", (-F.col("node")).alias("minus"))).alias("top"), F.min("node").alias("first"))
        .select("bucket", F.array_distinct(F.array(-F.col("top.minus"), "first")).alias("centres"), part)
    )
    spread = met.select("bucket", "node", F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int").alias("part"))
    return cut_lineage(spread.join(centres, ["bucket", "part"]))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("centre"), F.greatest(a, b).alias("node")]


def _unsettled(met: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts that share a bucket with one of another class without being compared: ``node, component``."""
    rest = met.where(~F.array_contains("centres", F.col("node"))).select("bucket", "part", "node")
    rest = rest.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    mixed = rest.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return rest.join(mixed.where("least < most").select("bucket", part), ["bucket", "part"]).select("node", "component").distinct()


def rarest_shingles(texts: pa.Array, weights: np.ndarray, shares: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """Shingles of which two texts share one if they are similar enough: text, shingle, ``rest``, and each text's weight.

    ``rest`` is what the text weighs from that shingle on, in one order of all
    shingles, rare ones first.  The list ends where the rest weighs less than what
    the text must share with any similar one.
    """
    of, shingle, count = text_shingles(texts)
    weight = count * weights[cells(shingle)]
    order = np.lexsort((shingle, shares[cells(shingle)], of))
    of, shingle, weight = of[order], shingle[order], weight[order]
    total = np.bincount(of, weight, len(texts))
    before = np.cumsum(weight) - weight
    rest = np.cumsum(total)[of] - before + 1e-6
    listed = rest >= similarity * total[of]
    return of[listed], shingle[listed], rest[listed], total


def _typical_holders(listed: DataFrame, similarity: float) -> DataFrame:
    """At most two pairs for each text: with holders of its rarest and of its most common shared shingle.

    A shingle stands for the text of its largest class that has the fewest rarer ones.
    """
    typical = F.max(F.struct(F.col("rest") / F.col("size"), "node", "size", "rest")).alias("typical")
    held = listed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), typical)
    held = held.groupBy("shingle").agg(F.max(F.struct("n", "component", "typical")).alias("top"), F.count(F.lit(1)).alias("classes"))
    other, common = F.col("top.typical"), similarity / (1 + similarity) * (F.col("size") + F.col("top.typical.size"))
    met = listed.join(held.where("classes > 1"), "shingle").where(F.col("component") != F.col("top.component"))
    met = met.where(F.least("rest", other["rest"]) >= common).select("node", F.struct("rest", other["node"].alias("centre")).alias("by"))
    met = met.groupBy("node").agg(F.array(F.max("by"), F.min("by")).alias("ends")).select("node", F.explode("ends.centre").alias("centre"))
    return met.select(*_pair("centre", "node")).distinct()


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``node, component``, every text) after joining those that ``links`` connect."""
    ends = [classes.select(F.col("node").alias(end), F.col("component").alias(f"{end}_class")) for end in ("centre", "node")]
    between = links.join(ends[0], "centre").join(ends[1], "node")
    merged = connected_components(between, "centre_class", "node_class", keys=()).select(F.col("node").alias("old"), F.col("component").alias("new"))
    out = classes.join(merged, classes["component"] == merged["old"], "left")
    return cut_lineage(out.select("node", F.coalesce("new", "component").alias("component")))


def _similar_enough(listed: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different classes that share a listed shingle, of ``node, component, size, shingle, rest``.

    From the first shingle that two texts share, both must still hold the weight that
    similar texts of their sizes have in common.  A shingle's largest class is
    not paired with itself, so a large group of near copies costs no more than its
    size for each text outside it.
    """
    held = listed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    held = held.groupBy("shingle").agg(F.max_by("component", "n").alias("largest"), F.count(F.lit(1)).alias("classes"))
    listed = cut_lineage(listed.join(held.where("classes > 1").select("shingle", "largest"), "shingle"))
    a, b = listed.where("component != largest").alias("a"), listed.alias("b")
    common = similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size"))
    fits = (F.col("a.component") != F.col("b.component")) & (F.least("a.rest", "b.rest") >= common)
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & fits).select(*_pair("a.node", "b.node")).distinct()


def _row_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, as ids may repeat."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def _classes(documents: DataFrame, id_col: str, text_col: str, similarity: float, bands: int, rows: int) -> DataFrame:
    """For each row its ``id`` (a row key), ``doc`` id, ``class_id`` and the class's first row (``kept``)."""
    held = documents.select(_row_key(id_col, text_col).alias("id"), F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    weights = shingle_weights(document_shares(held.select("text"), text_shingles))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            for a, b in slices(column):
                k1, k2, buckets = _sign(column[a:b], weights, bands, rows)
                arrays = [*(c[a:b] for c in batch.columns[:2]), pa.array(k1), pa.array(k2), pa.array(buckets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "doc", "k1", "k2", "buckets"])

    signed = cut_lineage(held.mapInArrow(sign, "id long, doc long, k1 long, k2 long, buckets array<long>"))
    texts = cut_lineage(
        signed.where("doc is not null")
        .groupBy("k1", "k2")
        .agg(F.min("id").alias("node"), F.first("buckets").alias("buckets"), F.min(F.struct("doc", "id")).alias("least"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2), batch.column(3)):
                part = batch.slice(a, b - a)
                near = similarities(part.column(2), part.column(3), weights) >= similarity
                yield part.select([0, 1]).filter(pa.array(near))

    def linked(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("centre", "node")).alias("id")).distinct()
        compared = cut_lineage(held.join(wanted, "id", "left_semi"))
        return cut_lineage(
            pairs.join(compared.select(F.col("id").alias("node"), F.col("text").alias("node_text")), "node")
            .join(compared.select(F.col("id").alias("centre"), F.col("text").alias("centre_text")), "centre")
            .select("centre", "node", "centre_text", "node_text")
            .mapInArrow(verify, "centre long, node long")
        )

    met = _met_centres(texts)
    pairs = met.select(F.explode("centres").alias("centre"), "node").where("centre != node")
    pairs = cut_lineage(pairs.select(*_pair("centre", "node")).distinct())
    links = linked(pairs)
    classes = connected_components(links, "centre", "node", keys=())
    unsettled = cut_lineage(_unsettled(met, classes))
    if not unsettled.isEmpty():
        rest = cut_lineage(held.join(unsettled, held["id"] == unsettled["node"]).select("node", "component", "text"))
        shares = document_shares(rest.select("text"), text_shingles)

        def list_rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in slices(batch.column(2)):
                    of, shingle, left, size = rarest_shingles(batch.column(2)[a:b], weights, shares, similarity)
                    named = [batch.column(k)[a:b].take(pa.array(of)) for k in (0, 1)]
                    arrays = [*named, pa.array(size[of]), pa.array(shingle.view(np.int64)), pa.array(left)]
                    yield pa.RecordBatch.from_arrays(arrays, ["node", "component", "size", "shingle", "rest"])

        listed = rest.mapInArrow(list_rarest, "node long, component long, size double, shingle long, rest double")
        listed, classes = cut_lineage(listed), texts.select("node").join(classes, "node", "left")
        classes = cut_lineage(classes.select("node", F.coalesce("component", "node").alias("component")))
        # Once typical holders join no more classes, only the filter for all pairs is left.
        steps = [_typical_holders] * ROUNDS + [_similar_enough]
        while steps:
            more = cut_lineage(steps.pop(0)(listed, similarity).join(pairs, ["centre", "node"], "left_anti"))
            found = None if more.isEmpty() else linked(more)
            if found is None or found.isEmpty():
                steps = steps[-1:]
                continue
            classes, pairs = _joined(classes, found), pairs.unionByName(more)
            listed = listed.drop("component").join(classes, "node")
    named = texts.select("k1", "k2", "node", "least").join(classes, "node", "left")
    named = cut_lineage(named.select("k1", "k2", "least", F.coalesce("component", "node").alias("component")))
    first = named.groupBy("component").agg(F.min("least").alias("first"))
    named = named.join(first, "component").select("k1", "k2", "first")
    out = signed.select("id", "doc", "k1", "k2").join(named, ["k1", "k2"], "left")
    known = F.col("doc").isNotNull()
    return out.select("id", "doc", F.when(known, F.col("first.doc")).alias("class_id"), F.when(known, F.col("first.id")).alias("kept"))


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per document: its id, ``class_id`` and whether it is ``first`` of its class.

    Documents linked by a similarity of at least ``similarity``, directly or
    through others, form a class, named after its smallest id.  Texts with the
    same words in the same order are one text, so texts without words form a
    class of their own.  Ids are whole numbers; rows that repeat an id stay, each with
    the class of its own text.  A document without an id is in no class (null) and
    counts as first.
    """
    found = _classes(documents, id_col, text_col, similarity, bands, rows)
    return found.select(F.col("doc").alias(id_col), "class_id", F.coalesce(F.col("doc") == F.col("class_id"), F.lit(True)).alias("first"))


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id (all columns, as given).

    Of rows that repeat both id and text one stays.  Documents without an id all stay.
    """
    found = cut_lineage(_classes(documents, id_col, text_col, SIMILARITY, BANDS, ROWS).where("doc is not null").select("id", "kept"))
    extra = found.where("id != kept").select("id").distinct()
    out = documents.join(extra, _row_key(id_col, text_col) == extra["id"], "left_anti")
    again = cut_lineage(found.where("id = kept").groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id"))
    if again.isEmpty():
        return out
    same = _row_key(id_col, text_col) == again["id"]
    return out.join(again, same, "left_anti").unionByName(out.join(again, same, "left_semi").dropDuplicates([id_col, text_col]))
