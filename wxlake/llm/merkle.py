"""A manifest that proves which documents a dataset holds, as a Merkle tree.

Every row has a digest.  Rows of one shard form a tree in which ``fanout``
consecutive nodes are hashed into one, and the tops of all shards form another
tree above them.  Its root stands for the whole dataset, and a row's proof (the
siblings on its way to the root) shows that the row belongs to it without
reading any other.

Proofs are made by pointer jumping.  Each node knows the digests beside it and
where it is hashed into.  In every round nodes are joined with the node they
point to, take over its pointer and append its siblings to their own, so the
distance covered doubles until all of them reach the root.  Rows take the last
step: as all rows of one run share the way up from there, only nodes jump.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.llm.ordered import running_total
from wxlake.operators.sizing import broadcast_if_small
from wxlake.session import shared_root

#: The tree above the shards.
TOP = -1

_NO_STEPS = "array<struct<left:string,right:string>>"


def digest(*columns: Column) -> Column:
    """SHA-256 of all values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """tree, place, members: every ``fanout`` consecutive nodes of a tree that has more than one."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest")))  # fanout of them at most
    runs = nodes.where("n > 1").groupBy("tree", "n", F.floor(F.col("place") / fanout).alias("up")).agg(F.transform(members, lambda m: m["digest"]).alias("members"))
    return runs.select("tree", F.ceil(F.col("n") / fanout).alias("n"), F.col("up").alias("place"), "members")


def _grow(nodes: DataFrame, fanout: int) -> tuple[DataFrame | None, DataFrame]:
    """All runs of some trees with their level, and the tops (tree, digest); nodes have tree, n, place and digest."""
    level, runs, tops = 0, None, nodes.where("n = 1").select("tree", "digest")
    while not nodes.where("n > 1").isEmpty():
        level += 1
        made = _runs(nodes, fanout).withColumn("level", F.lit(level)).checkpoint()
        runs = made if runs is None else runs.unionByName(made)
        nodes = made.select("tree", "n", "place", F.sha2(F.array_join("members", ""), 256).alias("digest"))
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest"))
    return runs, tops.checkpoint()


def _beside(members: Column, at: Column) -> Column:
    """The members of a run to the left and to the right of one of them (from 0)."""
    left, right = F.slice(members, F.lit(1), at), F.slice(members, at + 2, F.size(members))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _node(tree: Column | str, level: Column | str, place: Column | str) -> Column:
    return F.concat_ws("/", tree, level, place)


def _jump(runs: DataFrame, fanout: int) -> DataFrame:
    """node, members, proof, top: each run with the way from its node to the root, and the top of its tree."""
    made = F.sha2(F.array_join("members", ""), 256)
    is_top = (F.col("n") == 1) & (F.col("tree") != TOP)
    up = F.when(is_top, _node(F.lit(TOP), F.lit(1), F.floor(F.col("tree") / fanout))).otherwise(_node("tree", F.col("level") + 1, F.floor(F.col("place") / fanout)))
    at = F.when(is_top, F.col("tree")).otherwise(F.col("place")) % fanout
    nodes = runs.select(_node("tree", "level", "place").alias("node"), "members", up.alias("up"), at.cast("int").alias("at"), F.when(is_top, made).alias("top"))
    above = nodes.select(F.col("node").alias("up"), F.col("members").alias("run"))
    step = F.when(F.col("run").isNotNull(), F.array(_beside(F.col("run"), F.col("at")))).otherwise(F.array().cast(_NO_STEPS))
    nodes = nodes.join(above, "up", "left").select("node", "members", F.when(F.col("run").isNotNull(), F.col("up")).alias("up"), step.alias("proof"), "top").checkpoint()
    while not nodes.where("up is not null").isEmpty():
        ahead = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("proof").alias("more"), F.col("top").alias("own_top"))
        nodes = (
            nodes.join(ahead, "up", "left")
            .select("node", "members", F.col("next").alias("up"), F.when(F.col("more").isNull(), F.col("proof")).otherwise(F.concat("proof", "more")).alias("proof"), F.coalesce("top", "own_top").alias("top"))
            .checkpoint()
        )
    return nodes


@dataclass
class Manifest:
    """``root`` of a dataset, and ``rows``: the given columns with leaf, subroot and proof (steps of left and right siblings)."""

    root: str | None
    rows: DataFrame


def build_manifest(leaves: DataFrame, shard: str, order: str, fanout: int = 16) -> Manifest:
    """The manifest of rows that have their digest in ``leaf``.

    Rows of one ``shard`` lie together, in ascending ``order`` (null first); rows
    that share a place are ordered by digest.  Shards are ordered too, null first.
    A shard with a single row has that row's digest as its top, and a dataset with
    a single shard has the shard's top as its root.  An empty table has no root.
    """
    shared_root(leaves.sparkSession)
    leaves = leaves.checkpoint()
    by_place = [F.col(shard).asc_nulls_first(), F.col(order).asc_nulls_first(), F.col("leaf")]
    placed = running_total(leaves.withColumn("_one", F.lit(1)), by_place, "_one", "_at").drop("_one")

    # Where a shard starts in the whole order, and how many rows it has.
    shards = placed.groupBy(F.col(shard).alias("_shard")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).withColumn("_one", F.lit(1))
    shards = running_total(shards, [F.col("_shard").asc_nulls_first()], "_one", "_tree").drop("_one").checkpoint()
    n_shards = shards.count()
    placed = placed.join(broadcast_if_small(shards), placed[shard].eqNullSafe(shards["_shard"])).withColumn("_at", F.col("_at") - F.col("_first")).drop("_shard", "_first")

    runs, tops = _grow(placed.select(F.col("_tree").alias("tree"), F.col("_n").alias("n"), F.col("_at").alias("place"), F.col("leaf").alias("digest")), fanout)
    above, root = _grow(tops.select(F.lit(TOP).alias("tree"), F.lit(n_shards).alias("n"), F.col("tree").alias("place"), "digest"), fanout)
    if above is not None:
        runs = above if runs is None else runs.unionByName(above)
    found = root.first()
    alone = placed.withColumn("subroot", F.col("leaf")).withColumn("proof", F.array().cast(_NO_STEPS))
    if runs is None:
        return Manifest(found and found.digest, alone.drop("_tree", "_n", "_at"))

    ways = _jump(runs, fanout).select(F.col("node").alias("_up"), F.col("members").alias("_run"), F.col("proof").alias("_way"), F.col("top").alias("_top"))
    single = F.col("_n") == 1
    at = F.when(single, F.col("_tree")).otherwise(F.col("_at"))
    up = _node(F.when(single, TOP).otherwise(F.col("_tree")), F.lit(1), F.floor(at / fanout))
    steps = F.concat(F.array(_beside(F.col("_run"), (at % fanout).cast("int"))), "_way")
    rows = placed.withColumn("_up", up).join(ways, "_up", "left")
    rows = rows.withColumn("subroot", F.when(single, F.col("leaf")).otherwise(F.col("_top"))).withColumn("proof", F.when(F.col("_run").isNull(), F.array().cast(_NO_STEPS)).otherwise(steps))
    return Manifest(found.digest, rows.drop("_up", "_run", "_way", "_top", "_tree", "_n", "_at"))
