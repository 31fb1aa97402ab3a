"""A Merkle manifest of a table: digests that prove which rows a data set holds.

Every row is a leaf, a SHA-256 digest of its fields. The leaves of one group (a
language) are ordered by id, and eight consecutive digests at a time are hashed
into a parent until one digest is left, the group's subroot. Subroots, ordered by
group, form a tree of the same kind, whose top is the root. A row's proof is the
digests beside its path; with them anyone can compute the root from the row alone.

The manifest is content-addressed: per level it stores digest-to-children records.
To find proofs, requests descend from the root. At each node the digit of their
rank selects one child, and the digests of the other children join the path,
which is reversed in the end. Requests for leaves under the same node travel
as one row, so no node is looked up by more rows than it has places in the tree, and
paths are only spread over single leaves in the last step.

Ranks come from range partitions of the sorted leaves, counted first and numbered
then, so a group that holds most rows is split over many tasks.

Defined results: a null group comes first; a null field is hashed as ``-``; rows
with equal ids are ordered by their digest, and equal rows have equal
proofs; an empty table has an empty manifest; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.components import written
from tripscope.sources.tables import read_table

FANOUT = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Tree:
    """Digest-to-children records of many trees, leaf parents first, and the digest at the top of each tree."""

    levels: list[DataFrame]
    tops: DataFrame


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of all values in order, each preceded by its length in bytes."""
    texts = [value.cast("string") for value in fields.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their number from 0 within ``tree``, in the order of ``order``."""
    parts = written(rows.repartitionByRange(tree, *order).withColumn("part", F.spark_partition_id()), "manifest_sorted")
    sizes = parts.groupBy(tree, "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(tree).alias("of_tree"), F.col("part").alias("of_part"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    inside = parts.withColumn("place", F.row_number().over(Window.partitionBy(tree, "part").orderBy(*order)))
    same = F.col(tree).eqNullSafe(F.col("of_tree")) & (F.col("part") == F.col("of_part"))
    return inside.join(starts, same).select(*rows.columns, (F.col("start") + F.col("place") - 1).alias("rank"))


def build_tree(nodes: DataFrame) -> Tree:
    """Hash ``nodes`` (``tree``, ``rank``, ``digest``) upwards until each tree has one digest.

    ``tops`` has ``tree``, ``digest`` and ``depth``, the number of levels below it.
    """
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    level = nodes.join(sizes, "tree")
    levels, tops = [], level.where("size = 1").select("tree", "digest", F.lit(0).alias("depth"))
    while largest > 1:
        level = (
            level.where("size > 1")
            .withColumn("parent", F.expr(f"rank div {FANOUT}"))
            # Spread by parent, or a large tree would stay where its size was joined.
            .repartition("tree", "parent")
            .groupBy("tree", "parent")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"), F.first("size").alias("below"))
            .select("tree", F.col("parent").alias("rank"), F.sha2(F.array_join("children", ""), 256).alias("digest"), "children", F.ceil(F.col("below") / FANOUT).alias("size"))
        )
        level = written(level, "manifest_level")
        levels.append(level.select("digest", "children"))
        tops = tops.unionByName(level.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("depth")))
        largest = -(-largest // FANOUT)
    return Tree(levels, tops)


def _step() -> Column:
    """The digests before and after place ``digit`` among ``children``, joined."""
    return F.struct(
        F.array_join(F.slice("children", F.lit(1), F.col("digit")), "").alias("before"),
        F.array_join(F.slice("children", F.col("digit") + 2, F.lit(FANOUT)), "").alias("after"),
    )


def descend(tree: Tree, starts: DataFrame, stop_above: int = 0) -> DataFrame:
    """Follow the records from ``starts`` (``tree``, ``digest``, ``depth``, ``path``) down to ``stop_above`` levels above the leaves.

    Returns one row per node reached: ``tree``, its ``rank`` on that level, ``digest``
    and ``path``, the steps from the top of the path to it. Trees too low to have such a level keep their start.
    """
    starts = starts.select("tree", "digest", "depth", "path", F.lit(0).cast("long").alias("rank"))
    found = starts.where(F.col("depth") >= len(tree.levels))
    for height in range(len(tree.levels), stop_above, -1):
        records = tree.levels[height - 1].dropDuplicates(["digest"])
        found = (
            found.join(records, "digest")
            .select("tree", "path", "rank", "children", F.posexplode("children").alias("digit", "child"))
            .select(
                "tree",
                F.col("child").alias("digest"),
                F.lit(height - 1).alias("depth"),
                F.concat("path", F.array(_step())).alias("path"),
                (F.col("rank") * FANOUT + F.col("digit")).alias("rank"),
            )
            .unionByName(starts.where(F.col("depth") == height - 1))
        )
    return found.unionByName(starts.where(F.col("depth") < min(stop_above, len(tree.levels))))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def with_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, the steps from each ``leaf`` up to the root.

    A step holds the joined digests before and after the path among its siblings.
    """
    # Written first, since range partitioning reads its input twice and texts should be hashed once.
    placed = written(ranked(written(leaves, "manifest_digests"), group, [order, "leaf"]), "manifest_leaves")
    # Groups get numbers in their order, so that all trees have plain keys.
    groups = written(ranked(placed.select(group).distinct().withColumn("all", F.lit(0)), "all", [group]).select(F.col(group).alias("of_group"), F.col("rank").alias("tree")), "manifest_groups")
    placed = placed.join(groups, F.col(group).eqNullSafe(F.col("of_group"))).drop("of_group")
    below = build_tree(placed.select("tree", "rank", F.col("leaf").alias("digest")))
    above = build_tree(below.tops.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), "digest"))

    top = above.tops.first()
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    root = above.tops.select("tree", "digest", "depth", no_steps.alias("path"))
    subroots = descend(above, root).select(F.col("rank").alias("tree"), "path")
    starts = subroots.join(below.tops, "tree").select("tree", "digest", "depth", "path", F.col("digest").alias("subroot"))
    tops = written(starts, "manifest_subroots")
    # One level above the leaves, requests split up: each meets its parent's record and path.
    parents = descend(below, tops.drop("subroot"), stop_above=1)
    records = below.levels[0].dropDuplicates(["digest"]) if below.levels else None
    lone = parents.where("depth = 0").select("tree", "rank", "path", F.lit(None).cast("array<string>").alias("children"))
    paths = lone if records is None else parents.where("depth = 1").join(records, "digest").select("tree", "rank", "path", "children").unionByName(lone)
    requests = placed.withColumn("parent", F.expr(f"rank div {FANOUT}")).withColumn("digit", F.expr(f"int(rank % {FANOUT})"))
    met = requests.join(paths.withColumnRenamed("rank", "parent"), ["tree", "parent"]).join(tops.select("tree", "subroot"), "tree")
    steps = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", F.array(_step())))
    return met.select(*leaves.columns, "subroot", F.lit(top and top.digest).cast("string").alias("root"), F.reverse(steps).alias("proof"))


def tamper_check(docs: DataFrame) -> DataFrame:
    """Prove every document, and recompute the root after lower-casing the text of every third one by checksum of its id."""
    fields = {name: F.col(name) for name in FIELDS}
    tampered = fields | {"text": F.translate("text", UPPER, LOWER)}
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf_digest(fields).alias("leaf"), F.when(chosen, leaf_digest(tampered)).alias("tampered"))
    proofs = with_proofs(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tamper_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all stored documents, with their check."""
    return tamper_check(read_table(spark, data_dir, "documents"))
