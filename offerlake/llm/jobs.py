"""Jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder.

Each takes (spark, root) and returns one row per document, vector or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import bpe, language, mixing, near_text, near_vectors, neighbours, pieces, quality, repeats, sharding, token_counts
from offerlake.llm.tables import whole_texts
from offerlake.sources.tables import read_table

SHARDS = 8
TOKEN_LIMIT = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    whole_texts(spark)
    return read_table(spark, root, "documents")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id's digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers))
    documents = _documents(spark, root)
    encoded = documents.select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    documents = _documents(spark, root).select("doc_id", "text")
    left = repeats.remove_repeats(documents, "doc_id", "text")
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates by two-word shingles, and whether it stands for it."""
    found = near_text.near_duplicates(_documents(spark, root), "doc_id", "text", words=2)
    return found.select(
        F.col("key").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("key").eqNullSafe(F.col("component")).alias("kept"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle with shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = _documents(spark, root).select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text).cast("bigint").alias("text_crc32"),
    )
    sharded = sharding.into_shards(sizes, ["doc_id", "text_crc32", "size"], SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's group of near duplicates by cosine, and whether it stands for it."""
    found = near_vectors.near_duplicates(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return found.select(
        F.col("key").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("key").eqNullSafe(F.col("component")).alias("kept"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learnt from the labelled documents outside the held-out fold."""
    documents = _documents(spark, root)
    trees = language.learn(documents.where(_fold(4) != 2), "text", "lang", "doc_id")
    found = language.identify(F.col("text"), spark.sparkContext.broadcast(trees))
    return documents.select("doc_id", (_fold(4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.probability").alias("score"),
        "found.bits_per_byte",
    )


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of tokens, and whether it passes the limit of one training sequence."""
    model = token_counts.read_model(_vocabulary("piece_bpe_32k.model", tokenizers))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    counted = _documents(spark, root).select(
        "doc_id", n_bytes.alias("n_bytes"), token_counts.count_tokens(F.col("text"), model).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def piece_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = token_counts.read_model(_vocabulary("piece_bpe_32k.model", tokenizers))
    encoded = _documents(spark, root).select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    decoded = encoded.withColumn("decoded", pieces.decode(F.col("ids"), model))
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The mixture in which small sources are repeated up to twice, one row for each document taken."""
    documents = _documents(spark, root).withColumn("n_tokens", mixing.word_tokens(F.col("text")))
    mixed = mixing.mix(documents.drop("text"), "source", "doc_id", F.col("n_tokens"))
    return mixed.select("doc_id", "source", "n_tokens", "source_weight", "epoch", "position")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from the labels outside the held-out fold."""
    documents = _documents(spark, root)
    labels = read_table(spark, root, "labels").where(F.col("quality").isNotNull() & (_fold(5) != 0))
    machine = quality.learn(documents, "text", labels, "quality", "doc_id")
    scored = documents.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        quality.score(F.col("text"), spark.sparkContext.broadcast(machine)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
