"""Mixes documents of several sources so that each fills its share of a word budget.

Shares follow weights, but no source may be used more than ``max_repeats``
times over; what it cannot fill goes to the others by weight.  A source first
gives its documents as often as they fit whole.  What is left of its budget is
a subset-sum problem over document sizes: documents are counted by exact size,
an even share of every size is taken, and a bounded knapsack over the sizes
that remain hits the last words of the budget.  Which documents of a size are
taken depends on a seeded hash only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.llm.ordered import running_total
from wxlake.llm.words import word_count
from wxlake.session import shared_root


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int, exact: int = 50_000) -> np.ndarray:
    """How many documents of each size to take for a total of ``budget`` words, or just under it.

    All but about ``exact`` words are dealt in proportion; the knapsack settles the rest.
    """
    total = int(sizes @ counts)
    if budget <= 0 or total == 0:
        return np.zeros(len(sizes), np.int64)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    rest = budget - int(sizes @ taken)
    order = np.random.default_rng(seed).permutation(len(sizes))
    for i in order:
        if rest > exact and 0 < sizes[i] <= rest and taken[i] < counts[i]:
            taken[i] += 1
            rest -= int(sizes[i])
    # Bit s of ``sums`` says that s words can be reached; each step adds a power of two of one size.
    sums, steps, mask = 1, [], (1 << (rest + 1)) - 1
    for i in order:
        left, lot = int(counts[i] - taken[i]), 1
        while left > 0 and 0 < sizes[i] * lot <= rest and not sums >> rest & 1:
            lot = min(lot, left)
            steps.append((i, lot, sums))
            sums |= sums << int(sizes[i] * lot) & mask
            left -= lot
            lot *= 2
    reached = sums.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> reached & 1:
            taken[i] += lot
            reached -= int(sizes[i]) * lot
    return taken


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """source, source_no, source_size, target: targets add up to the sum of all sizes.

    Sources in order of code points, null last, take the ``weights`` in turn.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    sources = running_total(sources, [F.col("source").asc_nulls_last()], "one", "source_no")
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.select("source", "source_no", "source_size", turn.alias("weight"), (max_repeats * F.col("source_size")).alias("most")).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    each, full = 0.0, -1
    while True:  # every round fills at least one more source, in practice many at once
        above = F.col("weight") * each >= F.col("most")
        n, used, weight = sources.agg(
            F.count_if(above), F.sum(F.when(above, F.col("most")).otherwise(0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == full or not weight:
            break
        each, full = (total - used) / weight, n
    return sources.select("source", "source_no", "source_size", F.least(F.col("weight") * each, F.col("most").cast("double")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, *, seed: int = 11, rows_per_lot: int = 10_000
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies, taken.

    ``size`` is the number of words, ``target`` the budget of the document's
    source and ``copies`` how often the mix holds the document (0 to
    ``max_repeats``); ``taken`` is ``copies * size``.  Null texts have size 0.
    Null sources form one source, the last.  Repeated rows are separate documents.
    The same table and seed always give the same mix.
    """
    shared_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, max_repeats)
    lots = 1 + sizes.count() // rows_per_lot  # so that no size of a source has to be ranked in one task
    dealt = (
        sizes.join(targets, sizes.source.eqNullSafe(targets.source))
        .select("doc_id", "size", "source_no", "source_size", "target", F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
        .withColumn("lot", F.pmod("draw", F.lit(lots)))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    )
    counted = dealt.groupBy("source_no", "source_size", "target", "whole", "size", "lot").count().checkpoint()

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        group = group.sort_values("size")
        budget = round(row.target - row.whole * row.source_size)
        taken = fill_budget(group["size"].to_numpy(), group["n"].to_numpy(), budget, seed)
        return pd.DataFrame({"source_no": group.source_no, "size": group["size"], "wanted": taken})

    by_size = counted.groupBy("source_no", "source_size", "target", "whole", "size").agg(F.sum("count").alias("n"))
    wanted = by_size.groupBy("source_no").applyInPandas(fit, "source_no long, size long, wanted long")
    earlier = Window.partitionBy("source_no", "size").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        counted.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .join(wanted, ["source_no", "size"])
        .select("source_no", "size", "lot", (F.col("wanted") - F.col("before")).alias("quota"))
    )
    place = F.row_number().over(Window.partitionBy("source_no", "size", "lot").orderBy("draw", "doc_id"))
    return (
        dealt.withColumn("place", place)
        .join(quotas, ["source_no", "size", "lot"])
        .withColumn("copies", (F.col("whole") + (F.col("place") <= F.col("quota")).cast("int")).cast("int"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
