"""Phrases whose words occur together far more often than apart.

A phrase's score compares how often it occurs with how often its two parts do, at the
cut where they hold together least. Phrases that mostly occur inside a longer one
are left to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.phrase_trie import phrase_counts


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, share: int = 80) -> DataFrame:
    """The ``top`` collocations of two to four words in each language, best first.

    Letters A to Z count as a to z, and phrases don't reach over ``.,;:!?`` or line
    ends. A phrase must occur ``least`` times; it goes if a longer one that holds it
    occurs at least ``share`` percent as often. ``a``, ``l`` and ``r`` count the phrase
    and its parts, ``n`` all words of the language. Ties go by ``a``, then by the
    phrase. A NULL language counts as ``und`` and a NULL text as empty; repeated rows
    count each; other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = phrase_counts(texts, least)
    phrases = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    candidates = phrases.where(F.col("size") > 1)

    # every part of a candidate occurs as often as the candidate, and so is in the table
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("first"), _words(F.col("k") + 1, F.col("size")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = candidates.where(F.col("size") > 2).select("lang", "words", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("count"))
    longer = longer.select("lang", "words", "n", "count", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("count") + 1)).alias("start"))
    inside = longer.groupBy("lang", _words(F.col("start"), F.col("count")).alias("phrase")).agg(F.max("n").alias("longer"))
    apart = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    words = counts.where(F.col("phrase") == "").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
