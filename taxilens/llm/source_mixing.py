"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.stored import stored

#: Hash values are cut to this many bits to make evenly spread numbers from 0 to 1.
_BITS = 52

#: A larger mean rate is drawn as the sum of several equal ones, which keeps exp(-rate) above 0.
_LARGEST_RATE = 64


def _uniform(*parts: Column) -> Column:
    """An evenly spread number in (0, 1) that depends only on ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 64 - _BITS) + F.lit(0.5)) / F.lit(float(1 << _BITS))


def _poisson(uniform: Column, rate: Column) -> Column:
    """The smallest k at which the Poisson distribution function reaches ``uniform``.

    Walks k upwards with the probability of k and the sum so far.  The walk
    covers all k whose remaining probability double precision can express.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    begin = F.struct(F.lit(0).alias("k"), F.exp(-rate).alias("p"), F.exp(-rate).alias("total"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        following = F.struct(k.alias("k"), p.alias("p"), (state["total"] + p).alias("total"))
        return F.when(state["total"] < uniform, following).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), last), begin, step, lambda state: state["k"])


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                 temperature: float = 0.7, size: float = 1.0,
                 text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per source, how often each of its documents must be repeated on average.

    Returns ``source, chars, share, rate``: the characters the source has, its
    share of the mixture and ``rate``.  See ``mix_sources`` for the parameters.
    """
    length = F.greatest(F.coalesce(F.length(F.col(f"`{text_col}`")), F.lit(0)), F.lit(1))
    sizes = docs.groupBy(F.col(f"`{source_col}`").alias("source")).agg(
        F.sum(length.cast("double")).alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(float(temperature)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    weighted = sizes.withColumn("weight", weight)
    whole = weighted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return (weighted.join(F.broadcast(whole))
            .withColumn("share", share)
            .select("source", "chars", "share",
                    (F.lit(float(size)) * F.col("all_chars") * F.col("share")
                     / F.col("chars")).alias("rate")))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                temperature: float = 0.7, size: float = 1.0, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Repeat and leave out documents so that each source gets its share of the text, shuffled.

    ``weights`` gives the share of each source; a source it lacks gets none.
    Without it, a source's share follows its number of characters to the
    power ``temperature``, which lifts small sources.  The result holds about
    ``size`` times the characters of ``docs``.

    Every document is repeated a Poisson number of times around the mean rate
    of its source: the distribution is inverted at a number hashed from
    ``seed``, the id and the text, so a rerun gives the same rows.  Returns
    the columns of ``docs`` and ``copy`` (from 1), in random order over all
    sources: rows go to partitions by a hash and are sorted by it there.

    A null source is a source of its own.  Null and empty texts count as one
    character, so they are drawn like others.  Rows that are equal in id and
    text are repeated equally often.  A column named ``copy`` is replaced.
    An empty table gives an empty one.
    """
    names = [c for c in docs.columns if c != "copy"]
    rates = stored(source_rates(docs, weights, temperature, size, text_col, source_col), "source_rates")
    document = F.struct(*[F.col(f"`{c}`") for c in names]).alias("document")
    key = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    drawn = (docs.select(document, key.alias("draw"), F.col(f"`{source_col}`").alias("of"))
             .join(rates.select("source", "rate"), F.col("of").eqNullSafe(F.col("source"))))
    parts = F.greatest(F.ceil(F.col("rate") / _LARGEST_RATE).cast("int"), F.lit(1))
    times = F.aggregate(
        F.sequence(F.lit(1), parts), F.lit(0),
        lambda sum_, part: sum_ + _poisson(_uniform(F.col("draw"), part), F.col("rate") / parts))
    return (drawn.withColumn("times", times).where("times > 0")
            .select("document", "draw", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
            .withColumn("place", F.xxhash64("draw", "copy"))
            .repartition("place").sortWithinPartitions("place")
            .select("document.*", "copy"))
