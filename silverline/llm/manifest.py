"""Merkle manifest of a table: one root hash, and a proof for every row.

Each row is a leaf.  Within a group (a source), three consecutive nodes at a
time are hashed into their parent until one is left; the groups' last nodes
are hashed likewise into the root.  Whoever holds the root can check one
row with the siblings along its way up, and nothing else of the table.

A level of the tree is a pair of window functions.  Its nodes stand on the
rows of their first leaves, so siblings are a fixed number of rows before or
after: ``lag`` and ``lead`` fetch them, the node's slot in its run of three
and the run's length say which of them count, and the row of a run's first
child hashes the parent.  Windows hold ``CHUNK`` rows, a whole subtree.
The subtrees' top nodes form a table of their own that is ``CHUNK`` times
smaller and is climbed in the same way, so a source of any size is spread
over many tasks.

Defined results: NULL fields are hashed as ``-``; rows without an id come
first in their source, rows without a source form one source, the first;
repeated rows are a leaf each, with equal ids ordered by their hashes; an
empty table has no root and gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import hash_part
from silverline.llm.order import stored_in_order, with_place
from silverline.plans.common import materialize

#: Nodes that are hashed into one, levels climbed within a window, and rows of such a window.
RUN, LEVELS = 3, 5
CHUNK = RUN ** LEVELS


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Hash of a row: every field as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def climb(nodes: DataFrame) -> DataFrame:
    """Hash ``LEVELS`` levels of subtrees (columns ``tree``, ``place``, ``total``, ``node``).

    Adds ``path``, the siblings before and after the row's ancestor on each
    level, and ``top``, the subtree's last node, on the row at its start.
    """
    kept = [*nodes.columns, "chunk"]
    nodes = nodes.selectExpr("*", f"place div {CHUNK} as chunk", "node as top")
    in_chunk = "partition by tree, chunk order by place"
    for level in range(LEVELS):
        step = RUN ** level
        at, count = f"place div {step}", f"ceil(total / {step})"
        nodes = nodes.selectExpr(
            *kept, "top", f"{at} % {RUN} as slot", f"least({RUN}, {count} - {at} + {at} % {RUN}) as length", f"{count} > 1 as open",
            *[f"{side}(top, {k * step}) over ({in_chunk}) as {side}{k}" for side in ("lag", "lead") for k in (1, 2)])
        before = "concat(if(slot = 2, lag2, ''), if(slot > 0, lag1, ''))"
        after = "concat(if(slot + 1 < length, lead1, ''), if(slot + 2 < length, lead2, ''))"
        nodes = nodes.selectExpr(
            *kept, f"if(place % {step} = 0 and open, struct({before} as before, {after} as after), null) as step{level}",
            f"if(place % {step * RUN} = 0, if(open, sha2(concat(top, {after}), 256), top), null) as top")
        kept.append(f"step{level}")
    # The rows of one node share the siblings that stand on its first leaf.
    steps = [f"last(step{k}, true) over ({in_chunk} rows between unbounded preceding and current row)" for k in range(LEVELS)]
    return nodes.selectExpr(*kept[:-LEVELS], "top", f"array_compact(array({', '.join(steps)})) as path")


def with_paths(nodes: DataFrame, most: int) -> DataFrame:
    """Add to every node ``path``, all siblings up to its tree's last node, and ``last``, that node.

    ``nodes`` is stored, and ``most`` is the largest number of nodes in a tree.
    """
    spark = nodes.sparkSession
    tops = climb(nodes).where(F.col("place") % CHUNK == 0).select(
        "tree", F.col("chunk").alias("place"), F.ceil(F.col("total") / CHUNK).alias("total"), F.col("top").alias("node"))
    tops = materialize(spark, tops, "manifest_subtrees")
    if most > CHUNK:
        tops = with_paths(tops, -(-most // CHUNK))
        above, last = F.col("path"), F.col("last")
    else:
        above, last = F.array().cast("array<struct<before:string,after:string>>"), F.col("node")
    tops = tops.select(F.col("tree").alias("of_tree"), F.col("place").alias("of_chunk"), above.alias("above"), last.alias("last"))
    joined = climb(nodes).join(tops, (F.col("tree") == F.col("of_tree")) & (F.col("chunk") == F.col("of_chunk")))
    return joined.withColumn("path", F.concat("path", "above")).drop("of_tree", "of_chunk", "above", "top", "chunk")


def numbered(rows: DataFrame, name: str, *order: str) -> tuple[DataFrame, int]:
    """Store the rows with ``place`` and ``total`` within their ``tree``; also the largest total."""
    placed = with_place(stored_in_order(rows, name, "tree", *order), "at")
    trees = materialize(rows.sparkSession, placed.groupBy(F.col("tree").alias("of_tree")).agg(
        F.min("at").alias("start"), F.count("*").alias("total")), f"{name}_trees")
    placed = placed.join(trees, F.col("tree") == F.col("of_tree")).withColumn("place", F.col("at") - F.col("start"))
    return placed.drop("of_tree", "at", "start"), trees.agg(F.max("total")).first()[0] or 0


@dataclass
class Manifest:
    """``rows``: the leaves with ``path``, ``subroot`` and ``root``; ``subroots``: one row per tree."""

    rows: DataFrame
    subroots: DataFrame


def build(leaves: DataFrame, *order: str) -> Manifest:
    """The manifest of leaves with columns ``group`` (text), ``node`` (their hash) and any others.

    Within a group, leaves stand in the given order and then by hash.
    """
    spark = leaves.sparkSession
    # NULL comes before every name, the empty one included.
    leaves = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("+"), "group"), F.lit("")))
    nodes, most = numbered(leaves, "manifest_leaves", *order, "node")
    subtrees = with_paths(nodes, most)
    subroots = subtrees.where("place = 0").select(F.col("tree").alias("group"), F.col("last").alias("node"), F.lit("").alias("tree"))
    groups, many = numbered(subroots, "manifest_subroots", "group")
    groups = materialize(spark, with_paths(groups, many).select(
        F.col("group").alias("of_tree"), F.col("path").alias("above"), F.col("node").alias("subroot"), F.col("last").alias("root")),
        "manifest_groups")
    rows = subtrees.join(groups, F.col("tree") == F.col("of_tree")).withColumn("path", F.concat("path", "above"))
    return Manifest(rows.drop("above", "of_tree", "tree", "place", "total", "last"), groups)


def proof(path: Column) -> Column:
    """Hash of all siblings from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and a check of each against a copy.

    In every second document, by a hash of its id, the copy has lost its line
    breaks; only documents that had some then fail the check.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    altered = F.when(hash_part(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    hashed = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    leaves = docs.select("doc_id", F.col("source").alias("group"), hashed(F.col("text")).alias("node"), hashed(altered).alias("copy"))
    rows = build(leaves, "doc_id").rows.withColumn("folded_root", folded(F.col("copy"), F.col("path")))
    return rows.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", proof(F.col("path")).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
