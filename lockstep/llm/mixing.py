"""Resample the sources of a corpus to target mixture weights using Poisson sampling.

A source's *rate* is the expected number of copies of each of its documents needed to reach its
target weight. Each document's copy count is drawn from a Poisson distribution with that mean, by
inverse transform sampling on a hash of the document. Documents are sampled independently,
so a source of any size is spread across all tasks, and retried tasks produce the same counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.documents import materialize, uniform
from lockstep.operators.skew import salted_join

COPIES_PER_TASK = 4096


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, mixture ``weight`` and sampling ``rate`` of each ``source``.

    ``weights`` are relative. Omitted sources get zero weight, and the weight of a source with
    no data is redistributed to the others. By default, a source is weighted by its size to the
    power ``1 / temperature``. The mixture is ``epochs`` times as large as the input. Sizes are document
    counts unless ``size`` gives a per-document size, such as a token count. Null sizes count as 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    if weights is None:
        raw_weight = F.pow("size", 1 / temperature)
    else:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        raw_weight = F.coalesce(*weight_exprs, F.lit(0.0))
    doc_size = (
        F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    )
    source_stats = materialize(
        docs.groupBy("source")
        .agg(F.sum(doc_size).alias("size"))
        .withColumn("wanted", F.when(F.col("size") > 0, raw_weight).otherwise(0.0))
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("wanted")).first()
    weight = F.col("wanted") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(weight * (epochs * (total_size or 0.0)), F.col("size")), F.lit(0.0)
    )
    return source_stats.select(
        "source", "size", weight.alias("weight"), rate.alias("rate")
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Probability masses are tracked in log space to avoid underflow at large rates. The sum is truncated
    where the remaining tail is far below double precision.
    """

    def make_state(log_mass: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_mass.alias("log_mass"), cdf.alias("below"), count.alias("count")
        )

    def update_state(state: Column, next_count: Column) -> Column:
        cdf = state["below"] + F.exp(state["log_mass"])
        count = F.when(cdf <= probability, next_count).otherwise(state["count"])
        return make_state(state["log_mass"] + F.log(rate / next_count), cdf, count)

    zero = F.lit(0).cast("long")
    counts = F.sequence(zero + 1, F.ceil(rate + 10 * F.sqrt(rate) + 12))
    quantile = F.aggregate(
        counts,
        make_state(-rate, F.lit(0.0), zero),
        update_state,
        lambda state: state["count"],
    )
    return F.when(rate > 0, quantile).otherwise(zero)


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row of ``docs`` at its source's ``rate`` and return them in a global pseudo-random order.

    The output has the same columns as the input. Null is treated as a regular source, and sources
    without a rate are dropped. Sampling depends on ``seed``, ``doc_id`` and ``text``, including nulls,
    so duplicate rows each get the same number of copies. Texts are never truncated, and empty
    input returns no rows.
    """
    # Temporarily rename the input columns by position to avoid collisions with the helper columns.
    temp_columns = [f"column_{index}" for index in range(len(docs.columns))]
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed_docs = docs.select(F.struct("source"), row_hash, "*").toDF(
        "key", "identity", *temp_columns
    )
    with_rates = salted_join(
        keyed_docs,
        rates.select(F.struct("source").alias("key"), "rate"),
        ["key"],
        ["identity"],
    )
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(F.col("rate"), uniform("identity"))
    )
    chunks = with_counts.withColumn(
        "first",
        F.expr(
            f"explode(if(copies > 0, sequence(1, copies, {COPIES_PER_TASK}), null))"
        ),
    )
    if not rates.filter(F.col("rate") > COPIES_PER_TASK).isEmpty():
        chunks = chunks.repartition("identity", "first")
    copies = chunks.withColumn(
        "copy",
        F.expr(
            f"explode(sequence(first, least(copies, first + {COPIES_PER_TASK - 1})))"
        ),
    )
    return (
        copies.orderBy(F.xxhash64("identity", "copy"))
        .select(*temp_columns)
        .toDF(*docs.columns)
    )
