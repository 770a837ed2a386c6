"""Merkle manifest of a table: proves to anyone who knows the root that a row is unchanged.

Rows are the leaves of one tree for each group. Consecutive runs of ``ARITY`` nodes are hashed
into their parent until a node remains, the group's subroot; the subroots are the leaves of a
last tree, whose top is the root. A level is built by joining the first node of each run with
its siblings, whose places follow from its own; these first nodes then become the parents.
Nodes are spread by group and place, so a group of any size is no heavier than many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.ordering import with_global_position
from fareflow.session import broadcast_if_small, cut_lineage, run_folder, write_table

#: Nodes that share a parent.
ARITY = 8
#: Fields of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What a node is hashed with: the digests to its left and to its right, in order.
STEP = "struct<before: string, after: string>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hex text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows give the same bytes; null: '-'."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Place each leaf (lang, doc_id, leaf, ...) in its group's tree.

    Returns the leaves with ``tree`` (number of the group, null first, then bytewise) and
    ``place`` (from 0, by doc_id and leaf), and one row for each tree with its ``size``.
    """
    placed = with_global_position(leaves, [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("leaf")], "place", 0)
    groups = placed.groupBy("lang").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = cut_lineage(with_global_position(groups, [F.asc_nulls_first("lang")], "tree", 0))
    few = broadcast_if_small(groups.withColumnRenamed("lang", "group_lang"))
    placed = placed.join(few, F.col("lang").eqNullSafe(F.col("group_lang")))
    return placed.withColumn("place", F.col("place") - F.col("first")).drop("first", "group_lang"), groups.select("tree", "size")


def _runs(nodes: DataFrame) -> DataFrame:
    """Digests of each run of siblings, and that of their parent, from nodes (tree, place, digest, size)."""
    offset = F.explode(F.sequence(F.lit(0), F.lit(ARITY - 1))).alias("slot")
    heads = nodes.where(F.col("place") % ARITY == 0).select("tree", F.col("place").alias("head"), "size", offset)
    siblings = heads.withColumn("place", F.col("head") + F.col("slot")).where("place < size")
    members = F.transform(F.array_sort(F.collect_list(F.struct("slot", "digest"))), lambda x: x["digest"])
    runs = siblings.join(nodes.select("tree", "place", "digest"), ["tree", "place"]).groupBy("tree", "head", "size").agg(
        members.alias("run"))
    return runs.select("tree", F.expr(f"head div {ARITY}").alias("place"), F.ceil(F.col("size") / ARITY).alias("size"),
                       "run", digest(F.array_join("run", "")).alias("digest"))


def _step(run: str, slot: Column) -> Column:
    """What the node at ``slot`` of a run is hashed with."""
    side = lambda start, length: F.array_join(F.slice(run, start, length), "")
    return F.struct(side(F.lit(1), slot).alias("before"), side(slot + 2, F.lit(ARITY)).alias("after"))


def build(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Runs of each level (leaves first) and the top of each tree (tree, level, digest)."""
    levels, tops = [], None
    while True:
        done = nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest")
        tops = done if tops is None else tops.union(done)
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return levels, tops
        nodes = write_table(_runs(nodes), f"{folder}/level_{len(levels)}")
        levels.append(nodes)


def paths_to_runs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The steps from each run of leaves up (tree, place of the parent, run, path).

    ``tops`` has tree, level and path: the steps from the top of a tree on. A tree of one leaf
    has no run (null). From a level to the one below, a path is joined to a run, not to a node.
    """
    above = tops.where(F.col("level") == len(levels)).select("tree", F.lit(0).cast("long").alias("place"), "path")
    for level in reversed(range(len(levels))):
        runs = levels[level].select("tree", "place", "run").join(above, ["tree", "place"])
        alone = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), "path")
        if level == 0:
            return runs.unionByName(alone, allowMissingColumns=True)
        nodes = runs.select("tree", "place", "run", "path", F.posexplode("run").alias("slot", "digest"))
        above = nodes.select("tree", (F.col("place") * ARITY + F.col("slot")).alias("place"),
                             F.concat(F.array(_step("run", F.col("slot"))), "path").alias("path")).union(alone)
    return above.select("tree", "place", F.lit(None).cast("array<string>").alias("run"), "path")


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Subroot, root and proof of every leaf (lang, doc_id, leaf, and any other columns).

    Leaves of a lang ascend by doc_id, null first; of equal ids the smaller leaf comes first.
    Repeated rows are leaves of their own. An empty table has no root and gives no rows.

    Returns the columns of ``leaves`` with subroot, root and path: for each level, the digests
    to the left and right of the node on the way to the root (see ``folded`` and ``proof``).
    """
    spark = leaves.sparkSession
    folder = run_folder(spark, "manifest")
    leaves = write_table(leaves, f"{folder}/leaves")
    placed, groups = numbered(leaves)
    placed = write_table(placed, f"{folder}/placed")
    levels, tops = build(placed.select("tree", "place", F.col("leaf").alias("digest"), "size"), f"{folder}/groups")
    tops = cut_lineage(tops)
    # The subroots are the leaves of one more tree, in the order of their groups.
    upper = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                        F.lit(groups.count()).cast("long").alias("size"))
    upper_levels, root = build(upper, f"{folder}/root")
    root = cut_lineage(root)
    ways = _to_leaves(upper.select("tree", "place", F.col("digest").alias("subroot")),
                      paths_to_runs(upper_levels, root.select("tree", "level", F.array().cast(f"array<{STEP}>").alias("path"))))
    ways = ways.join(F.broadcast(root.select("tree", F.col("digest").alias("root"))), "tree")  # one row
    ways = cut_lineage(ways.select(F.col("place").alias("tree"), "subroot", "root", "path").join(tops, "tree"))
    full = _to_leaves(placed, paths_to_runs(levels, ways.select("tree", "level", "path")))
    return full.join(broadcast_if_small(ways.select("tree", "subroot", "root")), "tree").select(
        *leaves.columns, "subroot", "root", "path")


def _to_leaves(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Nodes (tree, place, ...) with their path: their own step, then the path of their run."""
    own = nodes.withColumn("slot", (F.col("place") % ARITY).cast("int")).withColumn("up", F.expr(f"place div {ARITY}"))
    found = own.join(runs.withColumnRenamed("place", "up"), ["tree", "up"])
    step = F.when(F.col("run").isNull(), F.col("path")).otherwise(F.concat(F.array(_step("run", F.col("slot"))), "path"))
    return found.withColumn("path", step).drop("up", "slot", "run")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof(path: Column) -> Column:
    """All siblings on the way to the root as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def document_leaf(docs: DataFrame, text: Column) -> Column:
    return digest(*(field(text if name == "text" else docs[name]) for name in FIELDS))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, checked on a copy in which a third of the texts are in lower case.

    ``verified`` is true where the copy's row still leads to the root.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 3 == 0, F.lit(False))
    copy = F.when(changed, document_leaf(docs, F.translate(docs["text"], CAPITALS, CAPITALS.lower())))
    leaves = docs.select("lang", "doc_id", document_leaf(docs, docs["text"]).alias("leaf"), copy.alias("copy"))
    found = merkle_manifest(leaves).withColumn("folded_root", folded(F.coalesce("copy", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
