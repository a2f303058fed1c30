"""Ready-made jobs over the tables of a corpus: ``job(spark, tables) -> DataFrame``.

``tables`` is a folder that holds ``documents.parquet`` and the other tables.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm import (
    alignment,
    byte_pairs,
    languages,
    lexical_search,
    line_rules,
    mixing,
    near_duplicates,
    perspectives,
    quality_model,
    severity,
    token_files,
    url_filter,
)
from pingflow.session import cut_lineage, scratch_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """Path of a vocabulary file; a plain path is on this machine, not on the session's default storage."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder if ':' in folder else f'file://{folder}'}/{name}"


def held_out(id_col: str = "doc_id") -> Column:
    """Every third document, by a checksum of its id, whose label no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document as a probability, learnt from the labelled ones that aren't held out."""
    statistics, model = _quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    score = model.score()
    return statistics.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).alias("predicted")
    )


def _quality(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, quality_model.RuleModel]:
    statistics = cut_lineage(quality_model.with_statistics(documents))
    learnt = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return statistics, quality_model.fit_rules(statistics.join(learnt, "doc_id"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality model accepts."""
    statistics, model = _quality(documents, labels)
    # As a stored column: a filter on the whole expression takes the optimizer minutes.
    scores = cut_lineage(statistics.select("doc_id", model.score().alias("score")))
    rejected = scores.where("score < 0.5").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(*documents.columns)


def line_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return line_rules.judge_documents(_table(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document stands in a mixture that tempers the sizes of the sources."""
    return mixing.mix_sources(_table(spark, tables, "documents")).select("doc_id", "source", "slot", "place")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.filter_urls(
        _table(spark, tables, "pages"), allow=["org/", "com/fr/"], block=["example.org/es/", "example.org/en/1", "com/de/"]
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables, "documents"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, with checksums of its ids and of the text they decode to."""
    return encode_and_decode(_table(spark, tables, "documents").select("doc_id", "text"))


def encode_and_decode(documents: DataFrame, *others: str) -> DataFrame:
    """Encode ``text``, decode the ids, and return ``doc_id`` with the digests of both and the ``others`` columns."""
    ranks = byte_pairs.read_ranks(documents.sparkSession, _vocabulary("byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(documents.select("doc_id", "text", *others), ranks)
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *others,
    )


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of toxic language in every document, learnt from the labelled ones."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    labels = severity.sample_labels(_table(spark, tables, "labels"))
    return severity.score_severity(documents, severity.fit_severity(documents.join(F.broadcast(labels), "doc_id")))


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation as training text from each participant's point of view."""
    return perspectives.rotate_perspectives(_table(spark, tables, "conversations"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a word-piece model line up in every document."""
    bytewise = spark.read.text(_vocabulary("byte_bpe_50k.json"), wholetext=True).first()[0]
    pieces = spark.read.format("binaryFile").load(_vocabulary("piece_bpe_32k.model")).select("content").first()[0]
    return alignment.link_statistics(_table(spark, tables, "documents"), bytewise, bytes(pieces))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty best documents of the corpus for every benchmark item."""
    return lexical_search.search_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, learnt from the documents outside every fourth, by a checksum of the id."""
    documents = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    left_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit_languages(documents.where(~left_out))
    return languages.tag_languages(documents, model).select(
        "doc_id", left_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score")
    )
