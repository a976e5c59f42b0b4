"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.session import shared_root


def local_components(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """For each of ``n`` points the smallest point that the links ``a[i]`` to ``b[i]`` lead to."""
    label = np.arange(n) if label is None else label.copy()
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        for end in (a, b):
            np.minimum.at(label, label[end], low)
        while not np.array_equal(label, after := label[label]):
            label = after


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``: component is the smallest node reachable.

    Each round gives every node the smallest label among its neighbours and then
    follows labels one step further, so the number of rounds grows with the
    logarithm of a component's width.  Labels are stored between rounds.
    """
    shared_root(links.sparkSession)
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.unionByName(links.select(F.col(b).alias("node"), F.col(a).alias("other"))).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        ahead = labels.select(F.col("node").alias("low"), F.col("component").alias("ahead"))
        after = closer.join(ahead, "low").select("node", F.least("low", "ahead").alias("new"), "component").checkpoint()
        moved = after.where("new != component").limit(1).count()
        labels = after.select("node", F.col("new").alias("component"))
        if not moved:
            return labels
