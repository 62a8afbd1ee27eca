"""Mixing document sources to target weights.

The natural token shares p of the sources are tempered to weights proportional to p ** exponent: 1 keeps
the corpus as it is, 0 weighs all sources alike. The exponent is bisected to the flattest mixture that
repeats no document beyond a limit, or to the mildest one that reaches a target entropy.

The weights are realised in whole documents. Each source's documents fall into blocks by their key's
hash; every epoch takes the blocks in an order of its own until the source's token budget is used up,
and the last block is cut at the document where the budget ends. Running sums are taken over blocks and
inside one block of each source only, so a source may hold any share of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.tables import written
from offerlake.operators.joins import broadcast_if_small

BLOCK_DOCUMENTS = 10_000
#: Bisection steps decided by one pass over the sources, and passes.
_LEVELS, _PASSES = 4, 5


def word_tokens(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def fit_exponent(sources: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent in 0..1 for a table of sources with their ``share`` of all tokens.

    With ``entropy`` (in bits) the largest exponent whose weights reach it, 0 if none does; otherwise the
    smallest with which no source is repeated over ``max_repeats`` times as often as the largest one.
    """
    low, high = 0.0, 1.0
    steps = 1 << _LEVELS
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / steps for i in range(1, steps)]
        powers = [F.pow("share", F.lit(a)) for a in tried]
        if entropy is None:
            found = [F.pow(F.max("share") / F.min("share"), F.lit(1 - a)) <= max_repeats for a in tried]
        else:
            # The entropy of w = q / sum(q) is log(sum(q)) - sum(q log q) / sum(q).
            found = [F.log2(F.sum(q)) - F.sum(q * F.log2(q)) / F.sum(q) < entropy for q in powers]
        row = sources.agg(*[F.coalesce(f, F.lit(True)).alias(str(i)) for i, f in enumerate(found)]).first()
        # The answers turn from False to True as the exponent grows.
        first = next((i for i, true in enumerate(row) if true), steps - 1)
        edges = [low, *tried, high]
        low, high = edges[first], edges[first + 1]
    return high if entropy is None else low


def mix(
    documents: DataFrame,
    source: str,
    key: str,
    tokens: Column,
    max_repeats: float = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The documents of the mixture, once for each time they are taken.

    Adds ``epoch`` (0 for a document's first turn), ``position`` (0 to 1: in this order every stretch
    of the mixture holds the sources by their weights) and ``source_weight``; columns of these names
    are replaced. ``budget`` is the mixture's size in tokens; by default it is the least that keeps every
    document. A NULL source is a source of its own. Documents without tokens cost nothing and are kept
    once if their source has no tokens at all, else with their block. Documents with equal keys are taken
    together.
    """
    documents = documents.drop("epoch", "position", "source_weight")
    blocks = max(1, -(-documents.count() // BLOCK_DOCUMENTS))
    hashed = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    # A NULL source gets a name that no other has.
    marks = {
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        "_block": F.pmod(hashed, F.lit(blocks)),
        "_turn": F.xxhash64(hashed),
    }
    sizes = written(documents.select(*[c.alias(n) for n, c in marks.items()], tokens.alias("_tokens")), "mix-sizes")
    of_block = written(sizes.groupBy("_source", "_block").agg(F.sum("_tokens").alias("_size")), "mix-blocks")
    of_source = of_block.groupBy("_source").agg(F.sum("_size").alias("_total"))
    total = of_source.agg(F.sum("_total")).first()[0] or 0
    shares = of_source.withColumn("share", F.col("_total") / F.lit(float(max(total, 1))))
    alive = shares.where("share > 0")
    exponent = fit_exponent(alive, max_repeats, entropy)
    norm, largest = alive.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    if norm is None:
        norm, largest = 1.0, 1.0
    spent = float(budget) if budget is not None else total * norm * largest ** (1 - exponent)

    weight = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / norm).otherwise(0.0)
    # Rounding guards whole epochs against the last digit of a power.
    plan = shares.withColumn("source_weight", weight).withColumn(
        "_epochs",
        F.when(F.col("share") > 0, F.round(F.col("source_weight") * spent / F.col("_total"), 9)).otherwise(1.0),
    )
    turns = (
        of_block.join(plan.select("_source", "_total", "_epochs", "source_weight"), "_source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("_epochs").cast("int") - 1)))
        .where(F.col("epoch") < F.col("_epochs"))
    )
    order = Window.partitionBy("_source", "epoch").orderBy(F.xxhash64("_block", "epoch", F.lit(seed)), "_block")
    before = F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    room = (F.col("_epochs") - F.col("epoch")) * F.col("_total") - F.col("_before")
    turns = turns.withColumn("_before", before).withColumn("_room", room).where("_room > 0 or _total = 0")
    turns = written(turns, "mix-turns")

    # Where a budget ends inside a block, its documents are taken in hash order as far as they fit.
    cut = turns.where("_room < _size").select("_source", "_block", "epoch", "_room")
    inside = Window.partitionBy("_source", "_block", "epoch").orderBy("_turn")
    ends = (
        sizes.join(cut, ["_source", "_block"])
        .withColumn("_sum", F.sum("_tokens").over(inside))
        .groupBy("_source", "_block", "epoch")
        .agg(F.max(F.when(F.col("_sum") <= F.col("_room"), F.col("_turn"))).alias("_last"))
        .withColumn("_cut", F.lit(True))
    )
    # A row for each block and epoch: for fewer than a hundred thousand the texts need no shuffle.
    taken = turns.join(ends, ["_source", "_block", "epoch"], "left").where("_cut is null or _last is not null")
    # A document's place inside its block follows from its hash.
    within = (F.col("_turn") / F.lit(2.0**64) + 0.5) * F.col("_size")
    start = F.col("epoch") * F.col("_total") + F.col("_before") + within
    position = F.when(F.col("_total") > 0, F.least(start / (F.col("_epochs") * F.col("_total")), F.lit(1.0)))
    return (
        documents.withColumns(marks)
        .join(broadcast_if_small(taken), ["_source", "_block"])
        .where("_last is null or _turn <= _last")
        .withColumn("position", F.coalesce(position, F.lit(0.0)))
        .select(*[F.col(f"`{c}`") for c in documents.columns], "epoch", "position", "source_weight")
    )
