"""URL filter: host and path rules, and character models for URLs without a rule.

Two models learn from the URLs that the rules decide, one from accepted and one
from blocked ones.  Each predicts a character from up to two before it: the
longer context is trusted as far as it was seen, and the shorter one fills in.
A URL's mean difference in log-likelihood per character is compared with a
threshold that is calibrated on URLs kept out of a first pair of models; the final
pair learns from all.

Characters fall into 41 classes, so a model is a table of fixed size, and a URL
is scored by one expression without any join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingflow.session import cut_lineage

# The weight of the shorter context, in observations.
SMOOTHING = 4.0

_PLAIN = "abcdefghijklmnopqrstuvwxyz0123456789/.-"
_CLASSES = 41  # 0: before the start; 1 to 39: _PLAIN; 40: any other character
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, ASCII letters in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _ASCII_UPPER, _ASCII_UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the ``host/path`` rules that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        at = rule.index("/")
        on_host = (host == rule[:at]) | host.endswith(f".{rule[:at]}")
        tests.append(F.when(on_host & path.startswith(rule[at:]), F.lit(rule)))
    return F.coalesce(*tests) if tests else F.lit(None).cast("string")


def _runs(host: Column, path: Column) -> Column:
    """Each character of host and path with the two before it, as the number of a run of three classes."""
    plain = F.regexp_replace(F.lower(F.concat(host, path)), r"[^a-z0-9/.\-]", "_")
    marked = F.concat(F.lit("  "), plain)

    def place(i: Column) -> Column:  # 0 for the marks of the start
        return F.instr(F.lit(_PLAIN + "_"), F.substring(marked, i, F.lit(1)))

    run = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(plain), F.lit(1))),
        lambda i: (place(i) * _CLASSES + place(i + 1)) * _CLASSES + place(i + 2),
    )
    return F.when(F.length(plain) > 0, run).otherwise(F.array().cast("array<int>"))


def _log_ratios(counts: DataFrame) -> list[float]:
    """From counts ``n`` by ``accepted`` and ``run``: for every run, the log of how much likelier its last class is in accepted URLs than in blocked ones."""
    size = _CLASSES**3
    seen = counts.groupBy("accepted", "run").agg(F.sum("n").alias("n"))
    grid = counts.sparkSession.range(2 * size).select((F.col("id") >= size).alias("accepted"), (F.col("id") % size).cast("int").alias("run"))
    table = grid.join(seen, ["accepted", "run"], "left").select(
        "accepted",
        "run",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.floor(F.col("run") / _CLASSES).alias("before"),
        F.floor(F.col("run") / _CLASSES % _CLASSES).alias("last"),
        (F.col("run") % _CLASSES).alias("char"),
    )

    def count(*columns: str) -> Column:
        return F.sum("n").over(Window.partitionBy("accepted", *columns))

    chance = (count("char") + 1) / (count() + _CLASSES)
    chance = (count("last", "char") + SMOOTHING * chance) / (count("last") + SMOOTHING)
    chance = (F.col("n") + SMOOTHING * chance) / (count("before") + SMOOTHING)
    logs = table.select("run", F.when(F.col("accepted"), F.log(chance)).otherwise(-F.log(chance)).alias("log"))
    return [r["ratio"] for r in logs.groupBy("run").agg(F.sum("log").alias("ratio")).orderBy("run").collect()]


def _score(runs: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character; 0 without characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(runs, F.lit(0.0), lambda a, run: a + F.get(table, run)) / F.greatest(F.size(runs), F.lit(1))


def _threshold(scored: DataFrame) -> float:
    """The score that parts accepted from blocked URLs with the fewest errors, both kinds weighing the same.

    It lies in the middle between the two neighbouring scores that it parts.
    """
    bins = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    below, every = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    caught = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.greatest(F.sum("bad").over(every), F.lit(1))
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.greatest(F.sum("good").over(every), F.lit(1))
    middle = (F.col("score") + F.lag("score").over(Window.orderBy("score"))) / 2
    best = bins.select(middle.alias("cut"), (caught - lost).alias("gain")).orderBy(F.desc("gain"), "cut").first()
    return best["cut"] if best and best["cut"] is not None and best["gain"] > 0 else -math.inf


def filter_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` that fits, ``verdict`` and ``score``.

    Rules are written ``host/path``; the longest that fits decides, and ``rule`` is
    null where none fits and the models decide.  Their ``score`` is higher the
    more a URL is like accepted ones.  Where the rules accept no URL at all, or
    block none, all URLs without a rule are allowed.  A missing URL, or one
    without ``://``, has an empty host and path and a score of 0.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    accepted = F.col("rule").isin(*allow)
    known = judged.where(F.col("rule").isNotNull())
    kept_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 4
    labelled = known.select(accepted.alias("accepted"), _runs(F.col("host"), F.col("path")).alias("runs"), kept_out.alias("kept_out"))
    labelled = cut_lineage(labelled)
    runs = labelled.select("accepted", "kept_out", F.explode("runs").alias("run"))
    counts = cut_lineage(runs.groupBy("accepted", "kept_out", "run").agg(F.count(F.lit(1)).alias("n")))
    trial = _log_ratios(counts.where("not kept_out"))
    threshold = _threshold(labelled.where("kept_out").select("accepted", _score(F.col("runs"), trial).alias("score")))
    ratios = _log_ratios(counts)
    out = judged.withColumn("score", _score(_runs(F.col("host"), F.col("path")), ratios))
    good = F.when(F.col("rule").isNull(), F.col("score") >= F.lit(threshold)).otherwise(accepted)
    return out.select(id_col, "host", "path", "rule", F.when(good, "allow").otherwise("block").alias("verdict"), "score")
