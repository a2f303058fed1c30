"""Graph algorithms over per-day edge tables, as iterated DataFrame jobs.

Every graph is keyed by ``keys`` (normally ``date``), so all days run in the
same jobs.  Each iteration is a join and an aggregation; the state is cut
from its lineage with a reliable checkpoint every few rounds, so the plans
stay small and a lost executor recomputes at most one block of rounds.
Components and cores keep links and state as Parquet: the links are stored
once, and Spark knows that the state is small and sends it to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingflow.session import cut_lineage, store


def _nodes(edges: DataFrame, keys: list[str], src: str, dst: str) -> DataFrame:
    return edges.select(*keys, F.explode(F.array(F.col(src), F.col(dst))).alias("node")).distinct()


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    keys: Sequence[str] = ("date",),
    nodes: DataFrame | None = None,
    max_iter: int = 100,
) -> DataFrame:
    """Weakly connected components: ``keys..., node, component``.

    ``component`` is the smallest node id of the component.  Each round
    takes the minimum label over a node's neighbours (hash-min) and then
    jumps each label to its own label (pointer jumping), which needs a
    number of rounds logarithmic in the diameter.  ``nodes`` may add nodes
    without edges; each is its own component.  Labels that still change after
    ``max_iter`` rounds are an error.
    """
    keys = list(keys)
    pairs = store(edges.select(*keys, F.col(src).alias("a"), F.col(dst).alias("b")).distinct(), "links")
    e = pairs.where(F.col("a") != F.col("b"))
    all_nodes = _nodes(pairs, keys, "a", "b")
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select(*keys, "node")).distinct()
    labels = store(all_nodes.select(*keys, "node", F.col("node").alias("label")), "labels")
    for _ in range(max_iter):
        forth = e.join(labels.withColumnRenamed("node", "a"), on=[*keys, "a"]).select(*keys, F.col("b").alias("node"), "label")
        back = e.join(labels.withColumnRenamed("node", "b"), on=[*keys, "b"]).select(*keys, F.col("a").alias("node"), "label")
        via_neighbours = forth.unionByName(back).groupBy(*keys, "node").agg(F.min("label").alias("nl"))
        hashed = labels.join(via_neighbours, on=[*keys, "node"], how="left").select(
            *keys,
            "node",
            F.col("label").alias("old"),
            F.least("label", F.coalesce("nl", "label")).alias("label"),
        )
        jumped = hashed.join(
            hashed.select(*keys, F.col("node").alias("label"), F.col("label").alias("ll")),
            on=[*keys, "label"],
            how="left",
        ).select(*keys, "node", F.least("label", F.coalesce("ll", "label")).alias("label"), "old")
        step = store(jumped, "labels")
        changed = step.where(F.col("label") != F.col("old")).limit(1).count()
        labels = step.select(*keys, "node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components still change after {max_iter} rounds")


def core_numbers(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    keys: Sequence[str] = ("date",),
    max_iter: int = 1000,
) -> DataFrame:
    """Core number of every node: ``keys..., node, core``.

    It is the largest k for which the node belongs to a group whose members each
    have at least k neighbours in it.  Every node begins with its number of
    neighbours, and in each round takes the largest k that at least k neighbours
    still reach; where nothing falls any more, these are the core numbers.  A node
    linked only to itself has core 0.  Numbers that still fall after ``max_iter``
    rounds are an error.
    """
    keys = list(keys)
    pair = store(edges.select(*keys, F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct(), "links")
    one_way = pair.where(F.col("a") != F.col("b"))
    links = one_way.unionByName(one_way.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
    links = store(links.repartition(*keys, "a"), "links")
    degree = links.groupBy(*keys, F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("core"))
    cores = store(_nodes(pair, keys, "a", "b").join(degree, [*keys, "node"], "left").fillna(0, ["core"]), "cores")
    ranked = F.sort_array(F.collect_list("core"), asc=False)
    for _ in range(max_iter):
        # A node's links lie together, so one list of numbers for each node is moved, not every link.
        near = links.join(cores.withColumnRenamed("node", "b"), [*keys, "b"]).groupBy(*keys, F.col("a").alias("node")).agg(ranked.alias("near"))
        lower = near.select(*keys, "node", F.size(F.filter("near", lambda core, place: core > place)).cast("long").alias("k"))
        step = cores.join(lower, [*keys, "node"], "left")
        step = store(step.select(*keys, "node", F.col("core").alias("old"), F.coalesce("k", "core").alias("core")), "cores")
        cores = step.drop("old")
        if step.where("core < old").isEmpty():
            return cores
    raise RuntimeError(f"core numbers still fall after {max_iter} rounds")


def pagerank_by_graph(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    keys: Sequence[str] = ("date",),
    damping: float = 0.85,
    tol: float = 1e-13,
    max_iter: int = 1000,
) -> DataFrame:
    """Weighted PageRank with one task per graph: ``keys..., node, rank``.

    Meant for graphs whose edge list is bounded independently of the data
    volume, such as one day's flows between municipalities (at most one edge
    per ordered zone pair).  The edges are first aggregated per pair by
    Spark, grouped by ``keys`` and handed to a vectorised power iteration in
    ``applyInPandas``; the graphs of different days run in parallel.  Same
    semantics as ``pagerank``.
    """
    import numpy as np
    import pandas as pd

    keys = list(keys)
    pairs = edges.groupBy(*keys, F.col(src).alias("a"), F.col(dst).alias("b")).agg(
        F.sum(F.col(weight).cast("double")).alias("w")
    )
    key_fields = [pairs.schema[k] for k in keys]
    out_schema = T.StructType(
        [*key_fields, T.StructField("node", T.StringType()), T.StructField("rank", T.DoubleType())]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = pd.Index(pd.unique(pd.concat([pdf["a"], pdf["b"]], ignore_index=True)))
        n = len(nodes)
        ai, bi, w = nodes.get_indexer(pdf["a"]), nodes.get_indexer(pdf["b"]), pdf["w"].to_numpy()
        out = np.bincount(ai, weights=w, minlength=n)
        share = w / out[ai]
        dangling = out == 0
        r = np.full(n, 1.0 / n)
        for _ in range(max_iter):
            flow = np.bincount(bi, weights=r[ai] * share, minlength=n)
            nxt = (1.0 - damping) / n + damping * (flow + r[dangling].sum() / n)
            done = np.abs(nxt - r).sum() < tol
            r = nxt
            if done:
                break
        else:
            raise RuntimeError(f"ranks still change after {max_iter} rounds")
        res = pd.DataFrame({"node": nodes.astype(str), "rank": r})
        for k in keys:
            res.insert(len(res.columns) - 2, k, pdf[k].iloc[0])
        return res[[*keys, "node", "rank"]]

    return pairs.groupBy(*keys).applyInPandas(solve, schema=out_schema)


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    keys: Sequence[str] = ("date",),
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    block: int = 10,
) -> DataFrame:
    """Weighted PageRank per graph: ``keys..., node, rank``.

    Each node passes ``damping`` of its rank to its out-neighbours in
    proportion to edge weight; nodes without out-edges spread theirs evenly
    over all nodes; every node also receives ``(1 - damping) / N``.  Ranks
    sum to 1 per graph.  Iterates until the largest per-graph L1 change over
    a block of ``block`` rounds is below ``tol``.
    """
    keys = list(keys)
    nodes = _nodes(edges, keys, src, dst)
    size = nodes.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    agg_edges = edges.groupBy(*keys, F.col(src).alias("a"), F.col(dst).alias("b")).agg(
        F.sum(F.col(weight).cast("double")).alias("w")
    )
    out_w = agg_edges.groupBy(*keys, "a").agg(F.sum("w").alias("_out"))
    norm = cut_lineage(
        agg_edges.join(out_w, on=[*keys, "a"]).select(*keys, "a", "b", (F.col("w") / F.col("_out")).alias("p"))
    )
    base = cut_lineage(nodes.join(F.broadcast(size), on=keys).select(*keys, "node", "_n"))
    ranks = cut_lineage(base.select(*keys, "node", (F.lit(1.0) / F.col("_n")).alias("rank")))

    def one_round(r: DataFrame) -> DataFrame:
        # One linear chain per round: every node's rank flows along its
        # out-edges; a node without out-edges keeps a null target, and those
        # rows add up to the day's dangling mass.
        spread = r.withColumnRenamed("node", "a").join(norm, on=[*keys, "a"], how="left").select(
            *keys,
            F.col("b").alias("node"),
            (F.col("rank") * F.col("p")).alias("_c"),
            F.when(F.col("b").isNull(), F.col("rank")).alias("_d"),
        )
        summed = spread.groupBy(*keys, "node").agg(F.sum("_c").alias("_in"), F.sum("_d").alias("_dn"))
        # The null-target row matches no node; the full join keeps it, so the
        # window below sees the dangling mass without a second branch.
        joined = base.join(summed, on=[*keys, "node"], how="full")
        with_mass = joined.withColumn("_dangling", F.sum("_dn").over(Window.partitionBy(*keys)))
        return with_mass.where(F.col("_n").isNotNull()).select(
            *keys,
            "node",
            (
                F.lit(1.0 - damping) / F.col("_n")
                + F.lit(damping)
                * (F.coalesce("_in", F.lit(0.0)) + F.coalesce("_dangling", F.lit(0.0)) / F.col("_n"))
            ).alias("rank"),
        )

    done = 0
    while done < max_iter:
        nxt = ranks
        for _ in range(block):
            nxt = one_round(nxt)
        nxt = cut_lineage(nxt)
        done += block
        delta = (
            nxt.join(ranks.withColumnRenamed("rank", "_old"), on=[*keys, "node"])
            .groupBy(*keys)
            .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("d"))
            .agg(F.max("d").alias("m"))
            .collect()[0]["m"]
        )
        ranks = nxt
        if delta is None or delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change after {max_iter} rounds")
