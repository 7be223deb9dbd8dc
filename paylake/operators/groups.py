"""Groups of wallets in the transfer graph: where money can return to its sender, and who trades closely.

Both are found by passing small values along the links until nothing changes.  Each round is a join
and an aggregation over all links at once and is stored in the shared checkpoint folder, so neither a large
group nor a wallet with many partners has to fit in one task.  Tables of wallets are merged with the links, never
broadcast: they are small as files but not in the memory of Spark's driver.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.time import utc_date
from paylake.session import checkpoint_dir

MAX_ROUNDS = 1_000


def _stored(rows: DataFrame) -> DataFrame:
    """The rows from a table in the session's checkpoint folder.

    Unlike a checkpoint, a table tells its true size.  Sizes estimated from earlier rounds multiply with
    every join, which soon slows down planning.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/rounds-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _settled(step, rows: DataFrame, progress, what: str) -> DataFrame:
    """Apply ``step`` until ``progress(rows)``, one number, stays the same."""
    before = progress(rows)
    for _ in range(MAX_ROUNDS):
        rows = _stored(step(rows))
        now = progress(rows)
        if now == before:
            return rows
        before = now
    raise RuntimeError(f"{what} did not settle in {MAX_ROUNDS} rounds")


def _on_both(links: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Links whose two ends are both among (``left_semi``) or both not among (``left_anti``) the nodes."""
    for end in ("src", "dst"):
        links = links.join(nodes.select("part", F.col("node").alias(end)).hint("merge"), ["part", end], how)
    return links.select("part", "src", "dst")


def _trimmed(links: DataFrame) -> DataFrame:
    """Leave out links that start where none ends or end where none starts, while a tenth of them goes."""
    before = links.count()
    while before:
        ends = links.select("part", F.col("dst").alias("node"))
        on = links.select("part", F.col("src").alias("node")).join(ends.hint("merge"), ["part", "node"], "left_semi").distinct()
        links = _stored(_on_both(links, on, "left_semi"))
        now = links.count()
        if now > 0.9 * before:
            break
        before = now
    return links


def _least_source(links: DataFrame) -> DataFrame:
    """``part, node, least``: the smallest node from which links lead to each node, itself included."""
    def step(known: DataFrame) -> DataFrame:
        along = (links.join(known.select("part", F.col("node").alias("src"), "least").hint("merge"), ["part", "src"])
                 .select("part", F.col("dst").alias("node"), "least"))
        nearer = _stored(known.unionByName(along).groupBy("part", "node").agg(F.min("least").alias("least")))
        # What leads to a node's source leads to the node: long chains settle in few rounds.
        sources = nearer.select("part", F.col("node").alias("least"), F.col("least").alias("further"))
        return nearer.join(sources.hint("merge"), ["part", "least"], "left").select("part", "node", F.coalesce("further", "least").alias("least"))

    nodes = links.select("part", F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("least", F.col("node"))
    return _settled(step, _stored(nodes), lambda known: known.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0], "the sources")


def cyclic_groups(links: DataFrame) -> DataFrame:
    """Strongly connected groups of two or more nodes: ``part, node, group_id, group_size``.

    ``links`` has ``part, src, dst``, the nodes as bigint; each part is a graph of its own, and a group's id
    is its smallest node.  Every node learns the smallest node that leads to it, and among nodes that
    share it, the smallest it leads to; where both agree, the node is in that node's group.  Such
    groups are taken out and the rest is searched again (forward-backward colouring, Orzan, "On
    Distributed Verification and Verified Distribution", 2004).

    Nodes are compared by a hash that no two share (xxhash64 maps 64-bit integers one to one), so that
    chains of ascending numbers take no longer than others.
    """
    ends = [F.xxhash64(F.col(end).cast("bigint")).alias(end) for end in ("src", "dst")]
    named = _stored(links.filter(F.col("src") != F.col("dst")).select("part", "src", "dst").distinct())
    left = _stored(named.select("part", *ends))
    found = None
    for _ in range(MAX_ROUNDS):
        left = _trimmed(left)
        if left.isEmpty():
            break
        forward = _least_source(left)
        for end in ("src", "dst"):
            least = forward.select("part", F.col("node").alias(end), F.col("least").alias(f"{end}_least"))
            left = left.join(least.hint("merge"), ["part", end])
        left = _stored(left.filter("src_least = dst_least").select("part", "src", "dst"))
        backward = _least_source(left.select("part", F.col("dst").alias("src"), F.col("src").alias("dst")))
        grouped = _stored(forward.join(backward.hint("merge"), ["part", "node", "least"]))
        found = grouped if found is None else found.unionByName(grouped)
        left = _stored(_on_both(left, grouped, "left_anti"))
    else:
        raise RuntimeError(f"groups were left after {MAX_ROUNDS} rounds")
    if found is None:
        return named.select("part", F.col("src").alias("node"), F.col("src").alias("group_id"), F.lit(0).cast("bigint").alias("group_size")).limit(0)
    names = named.select("part", F.explode(F.array("src", "dst")).alias("name")).distinct().withColumn("node", F.xxhash64(F.col("name").cast("bigint")))
    members = _stored(found.join(names.hint("merge"), ["part", "node"]).select("part", "least", F.col("name").alias("node")))
    groups = members.groupBy("part", "least").agg(F.min("node").alias("group_id"), F.count("*").alias("group_size"))
    return members.join(groups.filter("group_size > 1").hint("merge"), ["part", "least"]).select("part", "node", "group_id", "group_size")


def return_money_groups(*transfers: DataFrame) -> DataFrame:
    """Per UTC day, the groups of wallets within which money can come back to whoever sent it.

    Columns: day, account_id, group_id (the group's smallest wallet), group_size.  Two wallets share a
    group if the day's transfers lead from each to the other, in whatever order they were made.
    """
    links = [t.select(utc_date("ts").alias("part"), F.col("payer_id").alias("src"), F.col("payee_id").alias("dst")) for t in transfers]
    for more in links[1:]:
        links[0] = links[0].unionByName(more)
    return cyclic_groups(links[0]).select(F.col("part").alias("day"), F.col("node").alias("account_id"), "group_id", "group_size")


def dense_transfer_groups(*transfers: DataFrame) -> DataFrame:
    """How closely each wallet trades: ``account_id, partners, core``.

    Two wallets are partners if either ever paid the other.  ``core`` is the greatest k for which the
    wallet belongs to a set of wallets that each have k partners in the set.  It starts as the number of
    partners and falls to the greatest k for which k partners have at least k themselves, until all
    agree (Montresor et al., "Distributed k-Core Decomposition", 2013).  A wallet's partners are counted
    by their value first, so a collector with very many is a few hundred rows.
    """
    pairs = [t.filter("payer_id <> payee_id").select(F.inline(F.array(
        F.struct(F.col("payer_id").alias("account_id"), F.col("payee_id").alias("partner")),
        F.struct(F.col("payee_id").alias("account_id"), F.col("payer_id").alias("partner"))))) for t in transfers]
    for more in pairs[1:]:
        pairs[0] = pairs[0].unionByName(more)
    links = _stored(pairs[0].distinct())
    partners = _stored(links.groupBy("account_id").agg(F.count("*").alias("partners")))
    at_least = Window.partitionBy("account_id").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def step(known: DataFrame) -> DataFrame:
        values = (links.join(known.withColumnRenamed("account_id", "partner").hint("merge"), "partner")
                  .groupBy("account_id", "core").agg(F.count("*").alias("rows")))
        return (values.withColumn("rows", F.sum("rows").over(at_least))
                .groupBy("account_id").agg(F.max(F.least("core", "rows")).alias("core")))

    core = _settled(step, partners.withColumnRenamed("partners", "core"), lambda known: known.agg(F.sum("core")).first()[0], "the cores")
    return partners.join(core.hint("merge"), "account_id").select("account_id", "partners", F.col("core").cast("int").alias("core"))
