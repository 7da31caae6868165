"""Merkle manifest of a dataset: one root digest, and a proof per row that leads to it.

Rows are the leaves of one tree per group, in a given order; the groups' roots are the
leaves of a last tree.  Every node is labelled with the interval of leaf ranks it covers, so
intervals nest along each path to the root.  Working down from the top, each level finds its
parents by a join on containment, bucketed by the parents' span; what a parent's interval
covers beside the node's own are the siblings that its proof needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.operators import ordered
from eventide.operators.joins import broadcast_if_bounded

# Consecutive nodes that make a node of the next level.
FAN_OUT = 3

EMPTY_PROOF = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read the same."""
    values = [value.cast("string") for value in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return digest(F.concat(*fields))


def _span(level: int) -> Column:
    return F.lit(FAN_OUT**level).cast("long")


def _bucket(low: Column, level: int) -> Column:
    """Number of the span of a level that a leaf rank lies in."""
    return F.floor((low - low % _span(level)) / _span(level))


def _is_root() -> Column:
    return F.col("_high") - F.col("_low") == F.col("_size")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The trees' levels from the leaves up, which have _tree, _size (of the tree), _low, _high and _digest."""
    levels = [leaves]
    largest = leaves.agg(F.max("_size")).collect()[0][0] or 0
    while FAN_OUT ** (len(levels) - 1) < largest:
        child = F.struct("_low", "_high", "_digest")
        nodes = (
            levels[-1].where(~_is_root())
            .groupBy("_tree", "_size", _bucket(F.col("_low"), len(levels)).alias("_bucket"))
            .agg(F.array_sort(F.collect_list(child)).alias("_children"))
        )
        joined = F.array_join(F.col("_children._digest"), "")
        labelled = nodes.select(
            "_tree", "_size", "_children",
            F.array_min("_children._low").alias("_low"), F.array_max("_children._high").alias("_high"),
            digest(joined).alias("_digest"),
        )
        levels.append(labelled.checkpoint())
    return levels


def _with_proofs(levels: list[DataFrame]) -> DataFrame:
    """The leaves with _proof: the siblings left and right of each node on the path to the tree's root."""
    above = None
    for level, nodes in reversed(list(enumerate(levels))):
        if above is None:
            above = nodes.withColumn("_proof", F.array().cast(EMPTY_PROOF))
            continue
        parents = above.select(
            F.col("_tree").alias("_in_tree"), F.col("_low").alias("_from"), F.col("_high").alias("_to"),
            F.col("_children").alias("_family"), F.col("_proof").alias("_onward"),
        )
        contained = (
            (F.col("_tree") == F.col("_in_tree"))
            & (_bucket(F.col("_low"), level + 1) == _bucket(F.col("_from"), level + 1))
            & (F.col("_from") <= F.col("_low")) & (F.col("_high") <= F.col("_to"))
        )
        left = F.filter("_family", lambda sibling: sibling["_high"] <= F.col("_low"))
        right = F.filter("_family", lambda sibling: sibling["_low"] >= F.col("_high"))
        step = F.struct(*(F.array_join(side["_digest"], "").alias(name) for side, name in ((left, "left"), (right, "right"))))
        proof = F.when(F.col("_in_tree").isNull(), F.array().cast(EMPTY_PROOF)).otherwise(F.concat(F.array(step), "_onward"))
        above = nodes.join(parents, contained, "left").withColumn("_proof", proof).drop(*parents.columns)
    return above


def _planted(rows: DataFrame, tree: Column, start: Column, size: Column) -> DataFrame:
    """Rows with _position and _digest as leaves."""
    low = (F.col("_position") - start).cast("long")
    return rows.withColumns({"_tree": tree, "_size": size, "_low": low, "_high": low + 1})


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` of their group, ``root`` of all groups and ``proof`` from leaf to root.

    ``leaf`` names the column that holds each row's digest.  Leaves ascend by ``order`` within their
    ``group``, and groups ascend too; null comes first in both and is a value like any other.  Rows that
    share group and order follow their digest.  A single row is its own root, with an empty proof, and an
    empty table gives an empty one.  Other columns are kept; none may begin with an underscore or be named
    like the new ones.
    """
    session.checkpoint_dir(rows.sparkSession)
    placed = ordered.dense_positions(rows.withColumn("_digest", F.col(leaf)), [group, order, "_digest"], "_position").checkpoint()
    groups = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_position").alias("_start"), F.count("*").alias("_rows")).checkpoint()
    n_groups = groups.count()
    with_group = placed.join(broadcast_if_bounded(groups, n_groups), F.col(group).eqNullSafe(F.col("_group")))
    leaves = _planted(with_group, F.col("_start"), F.col("_start"), F.col("_rows")).drop("_group", "_start", "_rows", "_position").checkpoint()
    levels = _grow(leaves)

    subroots = levels[0].where(_is_root()).select("_tree", "_digest")
    for nodes in levels[1:]:
        subroots = subroots.unionByName(nodes.where(_is_root()).select("_tree", "_digest"))
    tops = ordered.dense_positions(subroots.withColumnRenamed("_tree", "_of"), ["_of"], "_position")
    top_levels = _grow(_planted(tops, F.lit(0).cast("long"), F.lit(1), F.lit(n_groups).cast("long")).checkpoint())
    root = top_levels[-1].where(_is_root()).select("_digest").head()
    ends = _with_proofs(top_levels).select("_of", F.col("_digest").alias("subroot"), F.col("_proof").alias("_last"))

    proven = _with_proofs(levels).join(broadcast_if_bounded(ends, n_groups), F.col("_tree") == F.col("_of"))
    whole = F.lit(root and root["_digest"]).cast("string").alias("root")
    return proven.select(*rows.columns, "subroot", whole, F.concat("_proof", "_last").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof; it differs from the manifest's if the row was changed."""
    return F.aggregate(proof, leaf, lambda below, step: digest(F.concat(step["left"], below, step["right"])))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings, in order."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))
