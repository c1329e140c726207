"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored

# A Poisson count with a larger mean is drawn as a sum of counts with means up to this.
PART_MEAN = 16.0
# P(count > 96) is below 1e-40 at a mean of 16.
LARGEST_PART = 96
# The table of rates goes to every executor while it has at most this many sources (800 bytes each).
BROADCAST_SOURCES = 10_000
# With more sources, the documents of each are dealt to this many groups before they meet their rate.
SALTS = 64


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, passes: float = 1.0) -> DataFrame:
    """Returns ``source, weight, rate``: the target share of each source and how often to repeat its documents.

    Shares are of text bytes, each document counting at least one.  Without
    ``weights`` a source's share follows its size to the power ``temperature``.
    With them, sources not named get none.  ``passes`` is the size of the
    mixture in sizes of the input.  A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("double").alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(temperature))
    elif weights:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        share = F.coalesce(F.when(F.col("source").isNotNull(), named[F.col("source")]), F.lit(0.0))
    else:
        share = F.lit(0.0)
    sizes = sizes.withColumn("share", share)
    total = sizes.agg(F.sum("size").alias("size"), F.sum("share").alias("share")).first()
    weight = F.col("share") / F.lit(total["share"] or 1.0)
    return sizes.select("source", weight.alias("weight"), (weight * F.lit(passes * (total["size"] or 0.0)) / F.col("size")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(count <= k) for k from 0 on."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(done: Column, k: Column) -> Column:
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(done["sums"], F.array(F.element_at(done["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_PART)), first, add, lambda done: done["sums"])


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) fixed by the hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.5,
    passes: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Repeats documents so that sources meet their target weights, in a random order over all partitions.

    ``docs`` has ``source``, ``text``, ``doc_id`` and any other columns.  A
    document appears a Poisson number of times whose mean is its source's rate
    (see ``source_rates``); the number is the inverted distribution at a hash
    of seed, id and text, so reruns and retried tasks agree.  Returns the
    columns of ``docs`` and ``repetition`` (int, from 1; replaces a column of
    that name).  Equal rows get equal counts; an empty table stays empty.
    """
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int")
    rates = source_rates(docs, weights, temperature, passes).where("rate > 0").select(F.col("source").alias("rated"), parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("sums"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), F.col("source").alias("drawn_from"))
    one_part = lambda i: F.size(F.filter(F.col("sums"), lambda p: p < _uniform(F.lit(seed), F.col("draw"), i)))
    count = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda done, i: done + one_part(i))
    rates = stored(rates, "source-rates")
    same_source = F.col("drawn_from").eqNullSafe(F.col("rated"))
    if rates.count() <= BROADCAST_SOURCES:
        rated = rows.join(F.broadcast(rates), same_source)
    else:
        rates = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rated = rows.join(rates, same_source & (F.pmod("draw", F.lit(SALTS)) == F.col("salt")))
    repeated = (
        rated
        .withColumn("count", count)
        .where("count > 0")
        .select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("repetition"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "draw", "repetition"))
    )
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "repetition"]
    return repeated.repartition("place").sortWithinPartitions("place").select(*kept, "repetition")
