"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source whose target is at least its size gives that many
whole copies of each document for certain. The rest is sampled: each document draws a random number u,
fixed by its key, and is ranked by the odds of u over the odds of its inclusion probability. From the
lowest rank on, each document that still fits into the words wanted is taken and any other is passed
over, until what is missing is less than any document left. One more document, if one brings the source
closer to its target, closes that gap.

Everything is DataFrame expressions. Each round goes down the ranking to the next document that does not
fit. It finds that place from a histogram of the ranks, so a source holding most of the rows is spread
over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import WORD, staged

RANK_BINS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """Target words per source from (source, source_size): one row per source.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all words.
    A target stops at ``most_copies`` times its source's size; the excess goes to the others by weight.
    """
    everywhere = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    cycle = F.array(*map(F.lit, map(float, weights)))
    at = sizes.withColumn("weight", F.element_at(cycle, (turn % len(weights) + 1).cast("int")))
    at = at.withColumn("most", F.col("source_size") * F.lit(float(most_copies))).withColumn("all_words", F.sum("source_size").over(everywhere))
    # Sources fill up in order of most / weight. The level that one would reach if it were the first not
    # to fill up is what is left of the total over the weights that are left.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("all_words") * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    at = at.withColumn("level", left / F.sum("weight").over(onward)).withColumn("turn", F.row_number().over(filling))
    open_turn = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct("turn", "level"))
    at = at.withColumn("open_level", F.min(open_turn).over(everywhere).getField("level"))
    target = F.least(F.col("most"), F.coalesce(F.col("open_level") * F.col("weight"), F.col("most")))
    return at.select("source", "source_size", target.alias("target"))


def ranking_stretches(open_: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source: the ``stretches`` of its ranking with what fits in each, and the ``gap`` left at the end.

    ``open_`` has source, rank (0 to 1) and size; ``wanted`` has source and gap, the words to take. Of the
    documents ranked after ``after`` and before ``stop``, those of at most ``fits`` words are taken.
    """
    state = wanted.select("source", F.lit(-1.0).alias("after"), F.col("gap").cast("double").alias("gap"))
    done = state.select("source", "after", F.lit(-1.0).alias("stop"), F.col("gap").alias("fits"), "gap")
    while True:
        same = F.col("o.source").eqNullSafe(F.col("s.source"))
        fitting = open_.alias("o").join(state.alias("s"), same & (F.col("rank") > F.col("after")) & (F.col("size") <= F.col("gap")))
        fitting = fitting.select("o.source", "after", "gap", "rank", "size", F.floor(F.col("rank") * RANK_BINS).alias("bin"))
        bins = fitting.groupBy("source", "after", "gap", "bin").agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bin")
        bins = bins.withColumn("upto", F.sum("words").over(upto)).withColumn("before", F.col("upto") - F.col("words"))
        # The last bin that begins within the gap holds the first document that does not fit, if there is one.
        edge = bins.where("before <= gap").groupBy("source").agg(F.max_by(F.struct("bin", "before"), "bin").alias("edge")).select("source", "edge.*")
        on_edge = F.col("f.source").eqNullSafe(F.col("e.source")) & (F.col("f.bin") == F.col("e.bin"))
        near = fitting.alias("f").join(edge.alias("e"), on_edge).select("f.source", "after", "gap", "rank", "size", "before")
        near = near.withColumn("reached", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
        within = F.col("reached") <= F.col("gap")
        step = near.groupBy("source", "after", "gap").agg(
            F.min(F.when(~within, F.col("rank"))).alias("stop"), F.max(F.when(within, F.col("reached")).otherwise(F.col("before"))).alias("taken"))
        stop = F.coalesce("stop", F.lit(2.0)).alias("stop")
        step = staged(step.select("source", "after", stop, F.col("gap").alias("fits"), (F.col("gap") - F.col("taken")).alias("gap")), "mix-stretches")
        if not step.take(1):
            break
        done = done.union(step)
        state = step.where("stop <= 1").select("source", F.col("stop").alias("after"), "gap")
    return done.groupBy("source").agg(F.collect_list(F.struct("after", "stop", "fits")).alias("stretches"), F.min("gap").alias("gap"))


def mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_copies: float = 2,
    seed: int = 17, key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Per document: doc_id, size in words, source_size, target (its source's words wanted), copies, taken.

    ``taken`` is size times copies. Null and empty texts have size 0 and are never taken. Rows that agree
    in key, text size and source share their draw and are taken or left together.
    """
    sized = staged(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = staged(
        targets.withColumn("sure", F.floor(ratio + 1e-12)).withColumn("chance", F.greatest(ratio - F.col("sure"), F.lit(0.0)))
        .withColumn("wanted", F.col("target") - F.col("sure") * F.col("source_size")), "mix-targets")

    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (draw / (1 - draw)) / (F.col("chance") / (1 - F.col("chance")))
    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    ranked = sized.alias("d").join(targets.alias("t"), same_source).select("doc_id", "d.source", "size", "source_size", "target", "sure", "chance", "wanted")
    # odds / (1 + odds) orders the documents as the odds do, within 0 to 1.
    ranked = ranked.withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(F.lit(2.0)))

    open_ = staged(ranked.where("chance > 0 AND size > 0").select("source", "rank", "size"), "mix-ranks")
    stretches = staged(ranking_stretches(open_, targets.select("source", F.col("wanted").alias("gap"))), "mix-cuts")
    is_source = F.col("r.source").eqNullSafe(F.col("c.source"))
    low = F.exists("stretches", lambda s: (F.col("rank") > s["after"]) & (F.col("rank") < s["stop"]) & (F.col("size") <= s["fits"]))
    chosen = ranked.alias("r").join(stretches.alias("c"), is_source).select("r.*", "gap", low.alias("low"))
    # Rows that share their rank are taken together, so they count together.
    spare = chosen.where("NOT low AND chance > 0 AND size > 0 AND size < 2 * gap").groupBy("source", "gap", "rank").agg(F.sum("size").alias("size"))
    spare = spare.where("abs(size - gap) < gap")
    spare = spare.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "rank")).getField("rank").alias("closing"))
    is_source = F.col("r.source").eqNullSafe(F.col("s.source"))
    copies = F.col("sure") + (F.col("low") | F.coalesce(F.col("rank") == F.col("closing"), F.lit(False))).cast("long")
    out = chosen.alias("r").join(spare.alias("s"), is_source, "left").withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", F.col("r.source").alias("source"))
