"""Mixing sources to target weights, with DataFrame functions only.

Each source is cut into many blocks of documents by a hash. From the target of
each source follows how often each of its blocks is taken. These exact quotas
are tickets, which a tree deals out to the output shards: at every node half of
the tickets, chosen at random, go left. So the counts per source on each side
follow the multivariate hypergeometric distribution, every shard is a small copy
of the mix, and no block is drawn twice for one ticket. Documents then follow
their blocks and are shuffled within their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
PARTS = 1024  # of a shard, each as mixed as the whole, so that a shard of any size is shuffled by many tasks


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def block_of(document: Column, blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), document), F.lit(blocks)).cast("int")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the sum of all sizes. A target stops at ``most`` times its source's
    size; what is over goes to the others by weight. So the target of source s is
    min(most * size, level * weight) for one common level. Taking sources in
    the order in which a rising level fills them, the level is that of the
    first source which it doesn't fill.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * most
    filling = Window.orderBy(F.col("full") / F.col("weight"), "place")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    unfilled = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct("step", "level"))
    return (sizes.withColumn("place", place).withColumn("weight", weight).withColumn("full", full)
            .withColumn("level", level).withColumn("step", F.row_number().over(filling))
            .withColumn("level", F.min(unfilled).over(everything)["level"])
            .select("source", "source_size",
                    F.least(F.col("full").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target")))


def block_quotas(blocks: DataFrame, seed: int) -> DataFrame:
    """How often each block is taken (``copies``), for rows with ``source``, ``block``, ``words``, ``source_size``, ``target``.

    All blocks are taken as often as the target holds the whole source. In
    a random order, those that still fit what is left are taken once more. A
    source has a fixed number of blocks, so its array is small at any size.
    """
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    ordered = F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed + 1), "source", "block").alias("order"), "block", "words")))
    start = F.struct((F.col("target") - F.col("passes") * F.col("source_size")).alias("left"),
                     F.array().cast("array<int>").alias("taken"))

    def take(state: Column, block: Column) -> Column:
        fits = (block["words"] <= state["left"]) & (block["words"] > 0)
        return F.when(fits, F.struct((state["left"] - block["words"]).alias("left"),
                                     F.array_append(state["taken"], block["block"]).alias("taken"))).otherwise(state)

    more = F.array_contains("taken", F.col("b.block")).cast("int")
    return (blocks.groupBy("source", "source_size", "target").agg(ordered.alias("blocks")).withColumn("passes", passes)
            .withColumn("taken", F.aggregate("blocks", start, take)["taken"])
            .select("source", "source_size", "target", "passes", "taken", F.explode("blocks").alias("b"))
            .select("source", "source_size", "target", F.col("b.block").alias("block"), (F.col("passes") + more).cast("int").alias("copies")))


def deal(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal one ticket per copy of each block to 2 ** ``levels`` shards; adds ``shards``, the shard of each copy."""
    tickets = quotas.where("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
                                                F.lit(0).alias("shard"))
    for level in range(levels):
        node = Window.partitionBy("shard")
        draw = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + 2 + level), "source", "block", "copy"), "source", "block", "copy"))
        odd = F.pmod(F.xxhash64(F.lit(seed + level), "shard"), F.lit(2))  # which side gets the odd ticket
        right = draw > F.floor((F.count("*").over(node) + odd) / 2)
        tickets = tickets.withColumn("right", right).withColumn("shard", F.col("shard") * 2 + F.col("right").cast("int")).drop("right")
    dealt = tickets.groupBy("source", "block").agg(F.array_sort(F.collect_list("shard")).alias("shards"))
    same = quotas["source"].eqNullSafe(dealt["source"]) & (quotas["block"] == dealt["block"])
    return quotas.join(dealt, same, "left").select(quotas["*"], F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, blocks: int = 1024,
             levels: int = 6, seed: int = 7) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target``, ``copies`` and ``shards``.

    Needs ``doc_id``, ``text`` and ``source``; columns named like the new ones
    are replaced. Every row stays, those that the mix leaves out with no copies.
    A null text has size 0; null sources are one source; repeated rows count as
    often as they come and share a block. An empty table gives no rows.
    The same rows give the same mix at every run, however they are partitioned.
    """
    new = ("size", "source_size", "target", "copies", "shards", "_block")
    docs = docs.drop(*new).withColumn("size", word_count(F.col("text"))).withColumn("_block", block_of(F.col("doc_id"), blocks, seed))
    words = docs.groupBy("source", F.col("_block").alias("block")).agg(F.sum("size").alias("words"))
    aims = targets(words.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    aims = aims.withColumnRenamed("source", "_source")
    quotas = deal(block_quotas(words.join(aims, words["source"].eqNullSafe(aims["_source"])).drop("_source"), seed), levels, seed)
    quotas = quotas.withColumnRenamed("source", "_source")
    same = docs["source"].eqNullSafe(quotas["_source"]) & (docs["_block"] == quotas["block"])
    return docs.join(quotas, same).drop("_source", "_block", "block")


def mix(docs: DataFrame, seed: int = 7, **how) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` that the mix takes, as often as it does, by shard and shuffled within.

    Takes the arguments of ``plan_mix`` and returns the columns of ``docs``.
    """
    own = {c: c if c in ("doc_id", "text", "source") else f"_own_{i}" for i, c in enumerate(docs.columns)}
    planned = plan_mix(docs.withColumnsRenamed(own), seed=seed, **how)
    taken = planned.select(*own.values(), F.posexplode("shards").alias("_copy", "_shard"))
    order = F.xxhash64(F.lit(seed), "doc_id", "_copy")
    part = F.pmod(order, F.lit(PARTS))
    shuffled = taken.repartition("_shard", part).sortWithinPartitions("_shard", part, order)
    return shuffled.select(*[F.col(name).alias(c) for c, name in own.items()])
