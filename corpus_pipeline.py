"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, documents, root) and returns the documents it keeps, with their columns; the last
one returns token ids. Documents may have further columns of any names; these stay as they are. An empty table
gives an empty one. ``run`` writes every stage's result to the shared folder before the next begins, so
a stage reads its input from files and a lost executor repeats nothing before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import bpe, language, mixing, near_text, repeats
from offerlake.llm.tables import whole_texts, written
from offerlake.sources.tables import read_table

#: Bytes a text's code may take in its best language; beyond it the text is none of them.
MOST_BITS_PER_BYTE = 8.0
MAX_REPEATS = 2.0


def identify_languages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop texts in no known language: empty ones, ones without a letter, and ones that every language's
    statistics would only make longer. A missing ``lang`` is filled in."""
    whole_texts(spark)
    trees = spark.sparkContext.broadcast(language.learn(documents, "text", "lang", "doc_id"))
    found = documents.withColumn("_found", language.identify(F.col("text"), trees))
    known = (F.col("_found.language") != language.UNDETERMINED) & (F.col("_found.bits_per_byte") <= MOST_BITS_PER_BYTE)
    return found.where(known).withColumn("lang", F.coalesce("lang", "_found.language")).select(documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once if its row repeats."""
    whole_texts(spark)
    found = near_text.near_duplicates(documents, "doc_id", "text")
    kept = found.where("kept").select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash")).distinct()
    hashed = documents.withColumn("_hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(kept["_key"]) & (hashed["_hash"] == kept["_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_hash"]).select(documents.columns)


def _set_aside(documents: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all others in one, out of the way of the columns that it adds."""
    others = [F.col(f"`{name}`") for name in documents.columns if name not in used]
    return documents.select(*used, F.struct(F.lit(True), *others).alias("_others"))


def _brought_back(rows: DataFrame, documents: DataFrame, *used: str) -> DataFrame:
    """Rows of a stage with the columns of its documents: those used, and all others as they were."""
    return rows.select(
        *[F.col(f"`{name}`" if name in used else f"_others.`{name}`").alias(name) for name in documents.columns]
    )


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has. Characters that a cut runs through go as a whole, and
    documents of which nothing is left go too."""
    whole_texts(spark)
    cut = repeats.remove_repeats(_set_aside(documents, "doc_id", "text"), "doc_id", "text", whole_characters=True)
    left = cut.withColumn("text", F.col("kept").cast("string")).where("text <> ''")
    return _brought_back(
        left.withColumn("n_chars", F.length("text").cast("bigint")), documents, "doc_id", "text", "n_chars"
    )


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Weigh sources more evenly by repeating documents of small ones, and put the mixture in order."""
    rows = _set_aside(documents, "doc_id", "source", "text")
    mixed = mixing.mix(rows, "source", "doc_id", mixing.word_tokens(F.col("text")), MAX_REPEATS)
    ordered = mixed.repartitionByRange("position").sortWithinPartitions("position")
    return _brought_back(ordered, documents, "doc_id", "source", "text")


def encode_tokens(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same bytes."""
    whole_texts(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = documents.select("doc_id", "source", bpe.encode_checked(F.col("text"), ranks).alias("encoded"))
    n_tokens = F.floor(F.octet_length("encoded.ids") / 4).cast("bigint")
    return encoded.select("doc_id", "source", "encoded.ids", n_tokens.alias("n_tokens"), "encoded.restored")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        documents = written(stage(spark, documents, root), f"pipeline-{name}")
    return STAGES[-1][1](spark, documents, root)
