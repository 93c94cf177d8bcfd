"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and applies one operator to a whole table
with the parameters for production.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.article_text import article_texts
from dimflow.llm.collocations import collocations
from dimflow.llm.context_tree import score_texts
from dimflow.llm.licences import licence_passages
from dimflow.llm.line_index import drop_repeated_lines
from dimflow.llm.line_quality import fit_line_field, score_quality
from dimflow.llm.lsh_forest import near_duplicate_classes
from dimflow.llm.packing import pack
from dimflow.llm.secret_spans import secret_spans
from dimflow.llm.semantic_leaks import benchmark_leaks
from dimflow.llm.tokens import token_pieces
from dimflow.llm.weighted_fingerprints import hexadecimal, in_ranges, likeness, with_fingerprint, with_next


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold() -> Column:
    """One of five folds for each document, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of each document by a context tree learnt from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.coalesce(_fold() != 1, F.lit(True)).alias("train"))
    scores = score_texts(docs)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), *scores.columns[2:])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of each document after lines found in ten documents went."""
    kept = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secret_spans(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, how like it is to that of the next document, and to its own text with a third replaced.

    The last third of an edited text is the beginning of the next document.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_fingerprint(in_ranges(docs, "doc_id", "text"), "text", "print")
    docs = with_next(docs, "doc_id", "text", {"text": "next_text", "print": "next_print"})
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - third), F.substring("next_text", F.lit(1), third))
    docs = with_fingerprint(docs.withColumn("edited", edited), "edited", "edited_print")
    return docs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        hexadecimal("print").alias("fingerprint"),
        hexadecimal("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learnt from labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    field = fit_line_field(docs, _table(spark, folder, "labels").where(_fold() != 0))
    held_out = F.coalesce(_fold() == 0, F.lit(False)).alias("held_out")
    return score_quality(docs, field).select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of each document that put it under a licence."""
    return licence_passages(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licences")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document, and the links of its text."""
    return near_duplicate_classes(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id", "n_links")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item in each document that holds it."""
    found = benchmark_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return article_texts(_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language."""
    return collocations(_table(spark, folder, "documents"))
