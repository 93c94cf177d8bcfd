"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder), where the folder holds the
tables of labels and benchmark items. All stages but the last return documents in
the columns they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.line_index import drop_repeated_lines
from dimflow.llm.line_quality import fit_line_field, score_quality
from dimflow.llm.lsh_forest import near_duplicate_classes, one_of_each_class
from dimflow.llm.packing import pack
from dimflow.llm.rows import stored
from dimflow.llm.semantic_leaks import benchmark_leaks
from dimflow.llm.tokens import token_pieces

#: Documents with a lower quality go.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of line quality accepts, learnt from the labelled ones."""
    field = fit_line_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, field, score="_quality").where(F.col("_quality") >= LEAST_QUALITY).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_class(near_duplicate_classes(docs)).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.where(F.size("leaks") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack(token_pieces(docs, known_words=200_000, forget=True).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored and read again by the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
