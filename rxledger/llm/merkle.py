"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves. Each group of rows has a tree of its own, and the trees' roots
are the leaves of one more tree. In a tree, every ``FANOUT`` neighbours become
one node, level by level, until a single node is left.

Neighbours share their siblings, so a proof is kept with the run of nodes
rather than with each of them. A run starts out knowing itself and the run
above. Joining the runs to the ones they know doubles that distance and joins
the pieces of the proof, until all of them reach the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import materialize, with_first
from rxledger.operators.keys import assign_keys

FANOUT = 8
# Runs high up in the tree are shared by many below; up to so many of them are broadcast.
BROADCAST_RUNS = 1000
_TOP = -1  # the tree over the groups
_RUNS = "tree bigint, height int, number bigint, members array<string>, last boolean"


def row_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of one row: each field as its length in bytes, a colon and its text, or ``-`` for null."""

    def part(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def sibling_digest(siblings: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _grow(nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame, int]:
    """Build trees from their leaves: all runs, the root of each tree, and the height above the tallest.

    ``nodes`` has ``tree``, ``place`` (from 0), ``nodes`` (how many the tree has
    on this level) and ``digest``. A run has ``tree``, ``height``, ``number``,
    ``members`` (digests in order) and ``last``, true at the top of its tree.
    """
    runs = nodes.sparkSession.createDataFrame([], _RUNS)
    digest = F.sha2(F.array_join("members", ""), 256).alias("digest")
    roots = nodes.filter("nodes = 1").select("tree", "digest")
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        above = F.ceil(F.col("nodes") / FANOUT)
        members = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda m: m["digest"])
        level = materialize(
            nodes.filter("nodes > 1")
            .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("number"), above.alias("above"))
            .agg(members.alias("members")),
            "merkle_runs",
        )
        runs = runs.unionByName(
            level.select("tree", F.lit(height).alias("height"), "number", "members", (F.col("above") == 1).alias("last"))
        )
        nodes = level.select("tree", F.col("number").alias("place"), F.col("above").alias("nodes"), digest)
        roots = roots.unionByName(nodes.filter("nodes = 1").select("tree", "digest"))
        height, most = height + 1, -(-most // FANOUT)
    return runs, roots, height


def _run_id(tree: str | int, height: Column | int, number: Column) -> Column:
    return F.concat_ws("/", F.lit(tree) if isinstance(tree, int) else F.col(tree), F.lit(height), number.cast("bigint"))


def _reach_root(runs: DataFrame, height: int) -> DataFrame:
    """The path of every run to the root, by pointer jumping.

    ``runs`` has ``run`` (its id), ``height``, ``above`` (the id of the run that
    its node is in, null at the root), ``path`` (one step, the run itself) and
    ``subroot`` (known at the top of a group's tree).
    """
    distance = 1
    while distance < height:
        # Up to FANOUT**distance runs point to the same one. Where that is a large share of all, few are pointed to.
        known = runs.filter(F.col("height") >= distance).select(
            F.col("run").alias("above"), F.col("above").alias("next"), F.col("path").alias("rest"), F.col("subroot").alias("found")
        )
        if known.limit(BROADCAST_RUNS + 1).count() <= BROADCAST_RUNS:
            known = F.broadcast(known)
        path = F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
        runs = materialize(
            runs.join(known, "above", "left").select(
                "run", "height", F.col("next").alias("above"), path.alias("path"), F.coalesce("subroot", "found").alias("subroot")
            ),
            "merkle_paths",
        )
        distance *= 2
    return runs


def manifest(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "lang", **extra: Column) -> DataFrame:
    """Digest, subroot, root and proof of every row.

    Returns ``doc_id``, ``leaf`` (digest of ``fields``), ``subroot`` (root of
    the row's group), ``root`` and ``siblings``, the digests ``before`` and
    ``after`` the row's node on each level up to the root (see :func:`fold`).
    ``extra`` adds columns computed from ``docs`` in the same pass.

    Groups are ordered by ``group_col`` and rows by ``id_col``, null first. Rows
    that repeat an id are ordered by their digests, and equal rows are leaves of
    their own. A single row is the root itself and has no siblings. An empty
    table gives an empty result.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves = materialize(
        docs.select(F.col(id_col).alias("doc_id"), group.alias("group"), row_digest(fields).alias("leaf"),
                    F.struct(F.lit(0).alias("_"), *(column.alias(name) for name, column in extra.items())).alias("extra")),
        "merkle_leaves",
    )
    order = [F.col("group"), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    numbered = materialize(assign_keys(leaves, "position", order, start=0, cheap_input=True), "merkle_leaves")
    placed = materialize(
        with_first(numbered, "group", F.col("position")).select(
            "doc_id", "leaf", "extra", F.col("first").alias("tree"),
            (F.col("position") - F.col("first")).alias("place"), F.col("key_rows").alias("nodes"),
        ),
        "merkle_leaves",
    )
    runs, subroots, height = _grow(placed.select("tree", "place", "nodes", F.col("leaf").alias("digest")), 0)
    # Trees are named by the position of their first leaf, so their names are in the order of the groups.
    groups = materialize(assign_keys(subroots, "place", ["tree"], start=0), "merkle_groups")
    n_groups = F.lit(groups.count())
    top = groups.select(F.lit(_TOP).cast("bigint").alias("tree"), "place", n_groups.alias("nodes"), "digest")
    top_runs, root, top_height = _grow(top, height)
    root = root.first()

    def linked(runs: DataFrame, above: Column, place: Column, subroot: Column) -> DataFrame:
        step = F.struct("members", place.cast("int").alias("place_above"))
        return runs.select(_run_id("tree", F.col("height"), F.col("number")).alias("run"), "height", above.alias("above"),
                           F.array(step).alias("path"), subroot.cast("string").alias("subroot"))

    in_run = F.col("number") % FANOUT
    next_run = F.when(~F.col("last"), _run_id("tree", F.col("height") + 1, F.floor(F.col("number") / FANOUT)))
    top_run = F.when(n_groups > 1, _run_id(_TOP, height, F.floor(F.col("group_place") / FANOUT)))
    of_group = groups.select("tree", F.col("place").alias("group_place"), F.col("digest").alias("subroot"))
    paths = _reach_root(
        linked(runs.filter("not last"), next_run, in_run, F.lit(None))
        .unionByName(linked(runs.filter("last").join(of_group, "tree"), top_run, F.col("group_place") % FANOUT, F.col("subroot")))
        .unionByName(linked(top_runs, next_run, in_run, F.lit(None))),
        top_height,
    )
    # The only row of a group is its subroot, and its first run is in the top tree.
    several = placed.filter("nodes > 1").select(
        "doc_id", "leaf", "extra", _run_id("tree", 0, F.floor(F.col("place") / FANOUT)).alias("run"),
        (F.col("place") % FANOUT).cast("int").alias("place"), F.lit(None).cast("string").alias("own_subroot"),
    )
    alone = placed.filter("nodes = 1").drop("place").join(of_group, "tree").select(
        "doc_id", "leaf", "extra", top_run.alias("run"),
        (F.col("group_place") % FANOUT).cast("int").alias("place"), F.col("leaf").alias("own_subroot"),
    )

    def beside(step: Column, i: Column) -> Column:
        place = F.when(i == 0, F.col("place")).otherwise(F.get("path", i - 1)["place_above"])
        return F.struct(F.array_join(F.slice(step["members"], F.lit(1), place), "").alias("before"),
                        F.array_join(F.slice(step["members"], place + 2, F.lit(FANOUT)), "").alias("after"))

    no_path = F.array().cast(paths.schema["path"].dataType)
    return (
        several.unionByName(alone).join(paths.select("run", "path", "subroot"), "run", "left")
        .withColumn("path", F.coalesce("path", no_path))
        .select("doc_id", "leaf", F.coalesce("own_subroot", "subroot").alias("subroot"), F.lit(root and root["digest"]).alias("root"),
                F.transform("path", beside).alias("siblings"), *(F.col(f"extra.{name}").alias(name) for name in extra))
    )
