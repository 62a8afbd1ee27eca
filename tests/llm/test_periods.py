"""Periodic runs against a plain search for every period. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from offerlake.llm import periods


def runs_of(words):
    """(start, length, period) of every run, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_text(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        if rng.random() < 0.5:
            words += rng.choices("abcdefghijk", k=rng.randint(0, 40))
        else:
            period = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 31, 33, 64, 70])
            root = rng.choices("abé" if rng.random() < 0.5 else "ab", k=period)
            words += (root * 7)[: rng.randint(period, 7 * period)]
    return words


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [" ".join(made_up_text(rng)) for _ in range(400)]
    texts += [None, "", " \t\n", "one", "la " * 23, "la " * 24, "  la\tla\n" * 3000 + "end", "x y z " * 20 + "x " + "y z x " * 20]
    rows = [(i if i % 50 else None, text, "") for i, text in enumerate(texts)]
    # Repeated rows, one id with two texts, and a column named as a new one.
    documents = spark.createDataFrame(rows + rows[-3:] + [(7, "la la", "")], "id int, text string, runs string")
    found = periods.with_runs(documents, "id", "text")
    out = found.withColumn("left", periods.collapse(F.col("text"), F.col("runs"))).collect()
    assert sorted((str(r["key"]), str(r["text"])) for r in out) == sorted(
        (str(r["id"]), str(r["text"])) for r in documents.collect()
    )
    for row in out:
        words = (row["text"] or "").split()
        runs = runs_of(words)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["left"] == collapsed(words, runs)


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "id int, text string")
    assert periods.with_runs(none, "id", "text").collect() == []
