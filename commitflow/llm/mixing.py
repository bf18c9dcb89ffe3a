"""Mixing sources to target weights: how often each document enters a training mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitflow.session import checkpoint_frame

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> F.Column:
    """Words of a text, divided by ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``(source, size)`` -> ``(source, source_size, target)``: the tokens each source gives to the mix.

    Sources in code-point order (null last) take the ``weights`` in turn.  ``share`` times
    all tokens is dealt out by weight; a source stops at ``most`` times its own size, and
    what it can't take goes to the others by weight.  The windows see one row per source.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    limits = ranked.withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
    limits = limits.withColumn("limit", most * F.col("source_size"))
    # By the level at which each source is full: those before it are full, the others share the rest.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(after))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least("limit", F.coalesce(F.greatest(level, F.lit(0.0)) * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(seed) -> F.Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / F.lit(float(1 << 53))


def _copies(rate, seed) -> F.Column:
    return (F.floor(rate) + (_draw(seed) < rate - F.floor(rate)).cast("long")).cast("long")


def source_rates(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seeds: int = 16
) -> tuple[DataFrame, DataFrame]:
    """The document sizes ``(doc_id, source, size)`` and per source its target, repetition rate and seed.

    A draw per document leaves a source of few or very uneven documents some way off its
    target.  So ``seeds`` seeds are summed per source in one aggregation, and the one whose
    mix comes nearest to the target is kept.
    """
    sizes = checkpoint_frame(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    rates = checkpoint_frame(targets.withColumn("rate", rate), small=True)
    tried = sizes.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    sums = tried.groupBy("r.source", "r.target").agg(
        *(F.sum(F.col("size") * _copies(F.col("rate"), F.lit(s))).alias(f"taken_{s}") for s in range(seeds))
    )
    gaps = F.array(*(F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("gap"), F.lit(s).alias("seed")) for s in range(seeds)))
    seed = sums.select("source", F.array_min(gaps)["seed"].alias("seed"))
    chosen = rates.alias("r").join(seed.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
    return sizes, checkpoint_frame(chosen.select("r.*", "seed"), small=True)


def mix_plan(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(doc_id, source, text)`` -> one row per document with its size, its source's target and ``copies``.

    A source's repetition rate is its target over its size.  Each document enters the mix
    floor(rate) times, and once more with a probability equal to the fraction, drawn from a
    hash of its ``doc_id``: reruns agree, and equal ids draw alike.  Null sources form one
    source; texts without a word have size 0 and may be drawn like any other.
    """
    sizes, rates = source_rates(docs, weights, share, most)
    joined = sizes.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    return joined.select("d.doc_id", "d.size", "r.source_size", "r.target", _copies(F.col("rate"), F.col("seed")).alias("copies"))


def mixed_documents(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, broadcast_sources: int = 100_000
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_plan` says.

    Texts stay where they are read as long as there are at most ``broadcast_sources`` sources.
    """
    _, rates = source_rates(docs, weights, share, most)
    small = rates.count() <= broadcast_sources
    rates = rates.select(F.struct("source", "rate", "seed").alias("_mix"))
    rates = F.broadcast(rates) if small else rates
    rate, seed = F.col("_mix.rate"), F.col("_mix.seed")
    times = F.array_repeat(F.lit(0), _copies(rate, seed).cast("int"))
    mixed = docs.join(rates, docs["source"].eqNullSafe(F.col("_mix.source")))
    return mixed.withColumn("_copy", F.explode(times)).select(*(docs[c] for c in docs.columns))
