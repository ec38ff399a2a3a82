"""Mixing sources to target weights with a low-discrepancy schedule.

The schedule is a sequence of slots. Slot i takes the golden-ratio point frac(i * phi);
the source whose stretch of the cumulative weights holds that point fills the slot. So every
stretch of the schedule, not only the whole, keeps close to the weights. The k-th slot of a
source takes the k-th block of that source's shuffled texts, beginning anew after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.running import with_running_total
from eventide.session import materialize

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
#: Blocks hold about this many words, but a source has at least LEAST_BLOCKS (or one a word).
BLOCK_WORDS = 4096
LEAST_BLOCKS = 1024
GOLDEN = 0.6180339887498949
SLOTS_EACH = 100_000


def words(text: Column) -> Column:
    """How many runs of characters other than ASCII white space a text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """How many words each source gives, from (source, size) rows: adds source_size, target.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the total by
    weight. None gives more than ``passes`` times what it has; the excess is shared again.
    That is: each source gives min(passes * size, level * weight) for one common level,
    found by taking sources in the order in which a rising level reaches their limit.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    full = Window.orderBy("_reach", F.col("source").cast("binary")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    limits = (total.withColumn("_weight", weight.cast("double")).withColumn("_limit", F.col("source_size") * float(passes))
              .withColumn("_reach", F.col("_limit") / F.col("_weight")))
    levels = (limits.withColumn("_left", F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(full), F.lit(0.0)))
              .withColumn("_level", F.col("_left") / (F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(full), F.lit(0.0)))))
    level = F.max(F.when(F.col("_level") <= F.col("_reach"), F.col("_level"))).over(whole)
    return levels.withColumn("_at", level).select(
        "source", "source_size", F.least("_limit", F.coalesce(F.col("_at") * F.col("_weight"), F.col("_limit"))).alias("target"))


def schedule(targets: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """The mix as slots: (slot, source, turn, block, blocks).

    ``turn`` counts the slots of a source from 0, ``blocks`` says into how many blocks its
    texts are cut, and ``block`` is the one that the slot takes. Turns beyond the last allowed
    pass are left out. ``targets`` has one row for each source; the list of sources becomes
    part of the plan.
    """
    blocks = F.least("source_size", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS)))
    upto = Window.orderBy(F.col("source").cast("binary").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    shares = (targets.where("source_size > 0").withColumn("blocks", blocks.cast("long"))
              .withColumn("upto", F.sum(F.col("target") / F.col("source_size") * F.col("blocks")).over(upto))
              .orderBy("upto").collect())
    length = round(shares[-1]["upto"]) if shares else 0
    rungs = F.array(*(F.lit(r["upto"] / shares[-1]["upto"]) for r in shares[:-1])).cast("array<double>")
    own = F.array(*(F.struct(F.lit(r["source"]).cast("string").alias("source"), F.lit(r["blocks"]).cast("long").alias("blocks")) for r in shares))
    if not shares:
        own = F.expr("array(struct(cast(null AS string) AS source, 0L AS blocks))")
    slots = (targets.sparkSession.range(length).withColumnRenamed("id", "slot")
             .withColumn("_point", F.col("slot") * F.lit(GOLDEN) % 1)
             .withColumn("_k", F.size(F.filter(rungs, lambda rung: rung <= F.col("_point"))))
             .withColumn("_part", F.floor(F.col("slot") / SLOTS_EACH)))
    # Slots are ranked per source within parts of the schedule, each starting from the parts before.
    earlier = Window.partitionBy("_k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (slots.groupBy("_k", "_part").count()
              .select("_k", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy("_k", "_part").orderBy("slot")) - 1
    return (slots.withColumn("_rank", rank).join(before, ["_k", "_part"])
            .select("slot", (F.col("_rank") + F.col("_before")).alias("turn"), F.element_at(own, F.col("_k") + 1).alias("own"))
            .where(F.col("turn") < F.col("own.blocks") * passes)
            .select("slot", "own.source", "turn", (F.col("turn") % F.col("own.blocks")).alias("block"), "own.blocks"))


def mix(docs: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """Add to rows of (doc_id, source, size): source_size, target and ``taken``, the words the mix takes.

    The texts of a source stand in hashed order and are cut into blocks of equal word counts.
    A document gives what it has in each block, as often as the schedule takes the block.
    Repeated rows count each on their own; rows without words give nothing. Reruns agree.
    """
    targets = materialize(source_targets(docs, passes=passes), "mix-targets")
    uses = (schedule(targets, passes).groupBy("source", "block", "blocks").agg(F.count("*").alias("_uses"))
            .select(F.col("source").alias("_s"), F.col("block").alias("_b"), "_uses"))
    blocks = F.least("source_size", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS))).cast("long")
    small = F.broadcast(targets.withColumnRenamed("source", "_of"))
    placed = materialize(
        with_running_total(docs, "source", ["doc_id"], "size", "_start", docs.count())
        .join(small, F.col("source").eqNullSafe(F.col("_of"))).drop("_of").withColumn("_blocks", blocks), "mix-placed")
    # Block b holds the words from b * source_size / blocks, rounded down, to where the next begins.
    block_of = lambda word: F.floor(((word + 1) * F.col("_blocks") - 1) / F.col("source_size"))
    begins = lambda block: F.floor(block * F.col("source_size") / F.col("_blocks"))
    end = F.col("_start") + F.col("size")
    parts = (placed.where("size > 0")
             .select("source", "_start", "size", "source_size", "_blocks", F.explode(F.sequence(block_of(F.col("_start")), block_of(end - 1))).alias("_block"))
             .withColumn("_words", F.least(end, begins(F.col("_block") + 1)) - F.greatest(F.col("_start"), begins(F.col("_block")))))
    taken = (parts.join(uses, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
             .groupBy(F.col("source").alias("_s"), F.col("_start").alias("_at")).agg(F.sum(F.col("_words") * F.col("_uses")).alias("taken")))
    return (placed.join(taken, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_start") == F.col("_at")) & (F.col("size") > 0), "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")).drop("_s", "_at", "_start", "_blocks"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = materialize(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "mix-sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken")
