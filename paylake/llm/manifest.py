"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are the leaves of one tree per source, in order of their id; the roots of these trees are the
leaves of a last tree.  Up to ``FAN_OUT`` neighbouring nodes have one parent, whose digest is that of
their digests.

Digests travel by time-forward processing (Chiang et al., "External-Memory Graph Algorithms", 1995).
Nodes carry labels, their level, tree and place, that put children before their parents.  Whoever
knows a digest sends it to the parent's label, and a priority queue hands messages out in order of
label, so a node has all its children's digests when its turn comes.  A sweep in reversed order then
sends proofs down: a child's proof is its siblings followed by the proof of its parent.

The queue has to hold messages for all rows of a dataset, so Spark's shuffle is that queue: it keeps
the messages on disk and brings those of one label together.  As nodes of a level do not depend on
each other, one delivery serves a whole level, and no node ever receives more than ``FAN_OUT`` messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.corpus import table
from paylake.session import checkpoint_dir

FAN_OUT = 16
#: Fields of a document that its digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Of the query's documents, those whose id has a crc32 that this divides are tampered with.
TAMPERED_EVERY = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Left and right siblings, joined, on every level of the way to the root.
PROOF = "array<struct<left: string, right: string>>"


# ------------------------------------------------------------------ trees over tables

def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, each node's place in its ``tree`` from 0, and ``size``, the nodes of that tree.

    Nodes are sorted across all tasks at once, so a large tree spreads over many; only the counts per
    task and tree are added up.  Equal nodes are told apart by their place in the input.
    """
    placed = (nodes.withColumn("_row", F.monotonically_increasing_id()).orderBy("tree", *order, "_row")
              .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    parts = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return (placed.join(shifts, ["tree", "_part"]).withColumn("at", F.col("_row") + F.col("_shift"))
            .drop("_part", "_row", "_shift"))


def _joined(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda child: child["leaf"]), "")


def _send_up(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes``, with the ``children`` they heard from in order; a lone node is its own parent."""
    sent = F.struct("at", *[c for c in nodes.columns if c not in ("tree", "at", "size")])
    heard = (nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("parent"))
             .agg(F.array_sort(F.collect_list(sent)).alias("children"), F.first("size").alias("below")))
    own = F.when(F.col("below") > 1, F.sha2(_joined(F.col("children")), 256)).otherwise(F.col("children")[0]["leaf"])
    return heard.select("tree", F.col("parent").alias("at"), F.ceil(F.col("below") / FAN_OUT).alias("size"), own.alias("leaf"),
                        "children", "below")


def _raised(nodes: DataFrame) -> list[DataFrame]:
    """The levels above ``nodes``, the last with one node for each tree."""
    levels = [_send_up(nodes).checkpoint()]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(_send_up(levels[-1].select("tree", "at", "size", "leaf")).checkpoint())
    return levels


def _send_down(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The nodes below all levels with ``proof`` and ``subroot``, given those of the roots (``tree, at, proof, subroot``)."""
    for level in reversed(levels):
        heard = level.select("tree", "at", "children", "below").join(proofs.select("tree", "at", "proof", "subroot"), ["tree", "at"])
        step = F.struct(_joined(F.slice("children", 1, F.col("pos"))).alias("left"),
                        _joined(F.slice("children", F.col("pos") + 2, F.lit(FAN_OUT))).alias("right"))
        proofs = (heard.select("tree", "children", "below", "proof", "subroot", F.posexplode("children").alias("pos", "child"))
                  .select("tree", "child.*", F.when(F.col("below") > 1, F.concat(F.array(step), "proof")).otherwise(F.col("proof")).alias("proof"),
                          "subroot"))
    return proofs


def merkle_proofs(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``leaves`` has a digest ``leaf``, a text ``tree`` that is never missing, and the columns that
    ``order`` names; all its columns are kept, beside the node's place ``at``.  Trees are ordered by
    their text.  ``proof`` lists, from the leaf to the root, the siblings left and right of the node on
    that level.  An empty table gives an empty result.
    """
    checkpoint_dir(leaves.sparkSession)
    levels = _raised(numbered(leaves, *order))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "leaf")
    top = _raised(numbered(subroots, "name"))
    root = top[-1].first()
    ends = top[-1].select("tree", "at", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"))
    starts = _send_down(top, ends).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("at"), "proof",
                                          F.col("leaf").alias("subroot")).checkpoint()
    return _send_down(levels, starts).withColumn("root", F.lit(root and root["leaf"]).cast("string"))


# ------------------------------------------------------------------ documents

def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes and its value, or ``-`` if it is missing."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to: that of the manifest, if the row is the one it lists."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def document_proofs(docs: DataFrame, presented: Column) -> DataFrame:
    """``doc_id, leaf, presented, subroot, root, proof`` for every document.

    ``presented`` is the text that someone hands in for a document, to be checked against the manifest;
    its column has the digest of that document.  Documents without a source form the first tree;
    within a tree those without an id come first.  Rows that share an id are ordered by their digest,
    and a repeated row is a leaf each time.
    """
    fields = [F.col(name) for name in FIELDS]
    leaves = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_digest(*fields).alias("leaf"),
                         F.when(~presented.eqNullSafe(F.col("text")), row_digest(*fields[:-1], presented)).alias("presented"),
                         F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"))
    return (merkle_proofs(leaves, "doc_id", "leaf")
            .select("doc_id", "leaf", F.coalesce("presented", "leaf").alias("presented"), "subroot", "root", "proof"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which a fifth of the texts lost their capitals."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % TAMPERED_EVERY == 0
    presented = F.when(tampered, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return (document_proofs(table(spark, tables_dir, "documents"), presented)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded_root(F.col("presented"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
