"""Occupation codes told from the words of an offer.

A word speaks for a code if it is much more frequent there than among all offers; the logarithm of that ratio is
its evidence. An offer gets the code with the most evidence together with the code's own frequency. Counting and
scoring are joins and aggregations. Evidence is held in whole millionths, so sums are the same in any order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import text_words
from offerlake.session import work_dir
from offerlake.sources.tables import saved

#: A word must be this many times as frequent under a code as overall to speak for it.
LEAST_RATIO = 2.0
#: Occurrences by which rare words are drawn towards the overall frequency.
SMOOTHING = 2.0
_SCALE = 1_000_000


class Model(NamedTuple):
    """``words`` (word, code, evidence), ``codes`` (code, prior) and the most frequent code."""

    words: DataFrame
    codes: DataFrame
    usual: str | None


def words_of(title: Column, description: Column) -> Column:
    """Distinct words, letters and digits without case and accents; those of the title count again as title words."""

    def words(text: Column, mark: str) -> Column:
        return F.transform(F.array_distinct(text_words(text)), lambda w: F.concat(F.lit(mark), w))

    return F.concat(words(title, "title:"), words(description, ""))


def _scaled(ratio: Column) -> Column:
    return F.round(F.log(ratio) * _SCALE).cast("bigint")


def learn(offers: DataFrame, all_offers: DataFrame | None = None) -> Model:
    """Learn from rows of title, description and code; rows without a code teach nothing.

    ``all_offers`` may give the most frequent code when ``offers`` is empty. The model is saved in the shared
    folder and read from there.
    """
    offers = offers.where("code is not null")
    spark = offers.sparkSession
    sizes = saved(offers.groupBy("code").agg(F.count(F.lit(1)).alias("size")), work_dir(spark, "occupation-codes"))
    total = F.lit(sizes.agg(F.sum("size")).first()[0] or 1)
    pairs = offers.select("code", F.explode(words_of(F.col("title"), F.col("description"))).alias("word"))
    pairs = saved(pairs.groupBy("word", "code").agg(F.count(F.lit(1)).alias("n")), work_dir(spark, "occupation-words"))
    overall = pairs.groupBy("word").agg(F.sum("n").alias("of_word"))
    share = F.col("of_word") / total
    ratio = (F.col("n") + SMOOTHING * share) / (F.col("size") + SMOOTHING) / share
    telling = pairs.join(overall, "word").join(sizes, "code").withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    words = saved(telling.select("word", "code", _scaled(F.col("ratio")).alias("evidence")), work_dir(spark, "occupation-evidence"))
    by_size = sizes if all_offers is None or not sizes.isEmpty() else all_offers.groupBy("code").agg(F.count(F.lit(1)).alias("size"))
    usual = by_size.orderBy(F.desc("size"), "code").first()
    return Model(words, sizes.select("code", _scaled(F.col("size") / total).alias("prior")), usual and usual["code"])


def predict(offers: DataFrame, model: Model) -> DataFrame:
    """source, id and the code of every offer; the most frequent code if no word speaks for any.

    ``offers`` has unique (source, id) rows with title and description. Equal texts get equal codes.
    """
    text = F.struct("title", "description")
    texts = offers.select("source", "id", F.sha2(F.to_json(text, {"ignoreNullFields": "false"}), 256).alias("text"), "title", "description")
    distinct = texts.groupBy("text").agg(F.first("title").alias("title"), F.first("description").alias("description"))
    words = distinct.select("text", F.explode(words_of(F.col("title"), F.col("description"))).alias("word"))
    evidence = words.join(model.words, "word").groupBy("text", "code").agg(F.sum("evidence").alias("evidence"))
    scored = evidence.join(model.codes, "code").withColumn("less", -(F.col("evidence") + F.col("prior")))
    best = scored.groupBy("text").agg(F.min(F.struct("less", "code"))["code"].alias("code"))
    return texts.join(best, "text", "left").select("source", "id", F.coalesce("code", F.lit(model.usual)).alias("code"))


def accuracy(offers: DataFrame, model: Model) -> DataFrame:
    """One row: n_offers, the share predicted right, and the share that the most frequent code alone would get."""
    numbered = offers.withColumn("source", F.sha2(F.to_json(F.struct("title", "description", "code")), 256))
    known = numbered.dropDuplicates(["source", "id"])
    compared = known.select("source", "id", F.col("code").alias("right")).join(predict(known, model), ["source", "id"])
    return compared.agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.avg((F.col("code") == F.col("right")).cast("int")).alias("accuracy"),
        F.avg((F.col("right") == F.lit(model.usual)).cast("int")).alias("accuracy_of_usual_code"),
    )
