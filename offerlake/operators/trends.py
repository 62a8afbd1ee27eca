"""Words that gain or lose ground in the offers from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import text_words
from offerlake.operators.joins import broadcast_if_small


def term_trends(offers: DataFrame) -> DataFrame:
    """week, word, n_offers, share and share_before for every word of a week's offers.

    ``offers`` has first_seen, title and description, one row per offer; weeks start on Monday. An offer counts once
    for a word. ``share_before`` is the word's share in the calendar week before: 0 if only the word was missing
    then, NULL if there were no offers at all.
    """
    dated = offers.withColumn("week", F.trunc("first_seen", "week"))
    of_week = dated.groupBy("week").agg(F.count(F.lit(1)).alias("of_week"))
    before = of_week.select(F.date_add("week", 7).alias("week"), F.col("of_week").alias("of_week_before"))
    weeks = of_week.join(before, "week", "left")

    words = F.array_distinct(F.concat(text_words(F.col("title")), text_words(F.col("description"))))
    counted = dated.select("week", F.explode(words).alias("word")).groupBy("week", "word").agg(F.count(F.lit(1)).alias("n_offers"))
    # A word has one row a week, so its window stays as short as the calendar.
    earlier = Window.partitionBy("word").orderBy("week")
    follows = F.lag("week").over(earlier) == F.date_sub("week", 7)
    counted = counted.withColumn("_before", F.when(follows, F.lag("n_offers").over(earlier)).otherwise(0))
    return counted.join(broadcast_if_small(weeks), "week").select(
        "week",
        "word",
        "n_offers",
        (F.col("n_offers") / F.col("of_week")).alias("share"),
        (F.col("_before") / F.col("of_week_before")).alias("share_before"),
    )
