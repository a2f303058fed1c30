"""Quality rules: counts within a text, and lines that repeat over a host's documents.

A host's pages share menus, notices and footers.  A line that stands in too many
documents of its host is such boilerplate and is removed; a document that loses
nearly all its words with those lines is rejected.

Copies of one text also repeat its lines.  So documents of a host with the same
lines, apart from case, digits, white space and order, count once, and every
boilerplate line stays in one of the documents that hold it.  Near copies share
most lines, so one of them stays whole: no text is lost from the corpus.

Lines without a letter or with marks of program code are never boilerplate, and
short lines are never removed, as they may belong to a list, a table or a poem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
# A line is boilerplate if it stands in more than this many documents of its host,
# however many the host has.
LEAST_DOCUMENTS = 20
# A document is depleted if boilerplate holds more than this share of its words.
DEPLETED = 0.8
# Shorter boilerplate lines stay in the documents that are kept.
LEAST_WORDS = 6
# A boilerplate line meets the documents that hold it in this many tasks.
SPREAD = 16


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ in case, digits or white space only; null for those that are never boilerplate."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{N}+", "0"), r"\s+", " "))
    return F.when(line.rlike(r"\p{L}") & ~line.rlike(r"[{}\[\]();=<>\\]"), F.xxhash64(plain))


def _line_words(line: Column) -> Column:
    return F.size(F.split(F.trim(line), r"\s+"))


def with_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with the counts of the base rules and their verdict ``base_failed``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, the number of words inside five-word windows that occur
    at least twice.  Columns of these names are replaced.  A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = _lines(text)
    out = documents.withColumn("_words", F.filter(F.split(text, f"{SPACE}+"), lambda w: w != ""))
    words, last = F.col("_words"), F.size("_words") - WINDOW
    out = out.withColumn(
        "_windows",
        F.when(
            last >= 0,
            F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(WINDOW)))),
        ),
    )
    windows = F.col("_windows")
    # Sorted by hash, repeated windows are neighbours.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    out = out.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    by_hash = F.col("_sorted")
    again = F.filter(
        by_hash,
        lambda x, k: (F.when(k > 0, F.get(by_hash, k - 1)["h"]) == x["h"]) | (F.get(by_hash, k + 1)["h"] == x["h"]),
    )
    out = out.withColumn("_starts", F.array_sort(F.transform(again, lambda x: x["i"])))
    starts = F.col("_starts")
    covered = F.transform(starts, lambda x, k: F.least(F.coalesce(F.get(starts, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    n_repeat = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(SPACE)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": n_repeat,
    }
    out = out.withColumns({name: count.cast("long") for name, count in counts.items()})
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("_words", "_windows", "_sorted", "_starts")


def _keys(host_col: str, text_col: str) -> list[Column]:
    """Hashes that name a document by its host and text; the same for repeated rows."""
    return [F.xxhash64(host_col).alias("_host"), F.xxhash64(F.lit(1), text_col).alias("_document")]


def _hashed_lines(documents: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """One stored row per document: its keys, and the hash and number of words of each line."""
    lines = _lines(F.col(text_col))
    return cut_lineage(
        documents.select(
            *_keys(host_col, text_col),
            F.transform(lines, _line_hash).alias("hashes"),
            F.transform(lines, _line_words).alias("sizes"),
        )
    )


def _common_lines(hashed: DataFrame, least: int) -> DataFrame:
    """Lines of ``_hashed_lines`` above the limit: ``_host``, ``line``, ``n`` documents, and the ``owner`` that keeps it."""
    texts = hashed.select("_host", "_document", F.array_sort(F.array_distinct(F.array_compact("hashes"))).alias("lines"))
    texts = texts.groupBy("_host", F.xxhash64("lines").alias("text")).agg(F.first("lines").alias("lines"), F.min("_document").alias("one"))
    lines = texts.select("_host", "one", F.explode("lines").alias("line"))
    return lines.groupBy("_host", "line").agg(F.count(F.lit(1)).alias("n"), F.min("one").alias("owner")).where(F.col("n") > least)


def boilerplate_lines(documents: DataFrame, host_col: str = "source", text_col: str = "text", least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines above the limit: hashes ``_host`` and ``line``, ``n`` documents, and the ``owner`` that keeps the line.

    ``n`` counts documents, those with the same lines once.  A missing host is a host of its own.
    """
    return _common_lines(_hashed_lines(documents, host_col, text_col), least)


def _judged(documents: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """``documents`` with their keys, counts, boilerplate lines, the share of words in those, and ``kept``."""
    hashed = _hashed_lines(documents, host_col, text_col)
    part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    common = _common_lines(hashed, LEAST_DOCUMENTS).select("_host", "line", "owner", part)
    total = F.aggregate("sizes", F.lit(0), lambda a, x: a + x).alias("total")
    lines = hashed.select("_host", "_document", "sizes", total, F.posexplode("hashes").alias("at", "line"))
    lines = lines.select("_host", "_document", "total", "at", "line", F.get("sizes", F.col("at")).alias("words"))
    lines = lines.withColumn("part", F.pmod("_document", F.lit(SPREAD)).cast("int"))
    # Rows that repeat a document repeat its lines at the same places.
    found = lines.join(common, ["_host", "line", "part"]).where(F.col("_document") != F.col("owner"))
    found = found.select("_host", "_document", "total", "at", "line", "words").distinct()
    shares = found.groupBy("_host", "_document").agg(
        F.collect_set("line").alias("boilerplate"), (F.sum("words") / F.first("total")).alias("share")
    )
    counted = with_counts(documents.select("*", *_keys(host_col, text_col)), text_col)
    out = counted.join(shares, ["_host", "_document"], "left").withColumn("removed_share", F.coalesce("share", F.lit(0.0)))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= DEPLETED))


def judge_documents(documents: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per document: id, the counts of ``with_counts``, ``base_failed`` and ``kept``.

    ``kept`` is false for a document that fails the base rules or is depleted;
    ``removed_share`` is the share of its words that stand in boilerplate lines.
    """
    slim = documents.select(F.col(id_col), F.col(host_col), F.col(text_col))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_share"]
    return _judged(slim, host_col, text_col).select(id_col, *counts)


def clean_documents(documents: DataFrame, host_col: str = "source", text_col: str = "text", size_col: str | None = "n_chars") -> DataFrame:
    """The documents that pass all rules, without their boilerplate lines.

    All columns are kept; ``size_col``, if given, becomes the number of characters
    left where lines were removed.
    """
    judged = _judged(documents.select(host_col, text_col), host_col, text_col)
    # Stored, so that the filter doesn't pull all the counts apart again.
    judged = cut_lineage(judged.select("_host", "_document", F.col("kept").alias("_kept"), F.col("boilerplate").alias("_boilerplate")))
    changed = judged.where("not _kept or _boilerplate is not null").dropDuplicates(["_host", "_document"])
    found = documents.select("*", *_keys(host_col, text_col)).join(changed, ["_host", "_document"], "left")
    rest = F.filter(F.split(text_col, "\n"), lambda line: (_line_words(line) < LEAST_WORDS) | ~F.coalesce(F.array_contains("_boilerplate", _line_hash(line)), F.lit(False)))
    shorter = F.col("_boilerplate").isNotNull()
    out = found.where(F.coalesce("_kept", F.lit(True)))
    out = out.withColumn(text_col, F.when(shorter, F.array_join(rest, "\n")).otherwise(F.col(text_col)))
    if size_col:
        out = out.withColumn(size_col, F.when(shorter, F.length(text_col).cast("long")).otherwise(F.col(size_col)))
    return out.select(*documents.columns)
