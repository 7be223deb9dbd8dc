"""Transfer-graph analyses: payment rings, reciprocal transfers, connected networks, fund
tracing, PageRank and heavy payees.

Wallets are nodes and de-duplicated transfers are directed, timed edges payer -> payee.

Time-bounded joins.  A ring closes within ``within`` of its first leg, so every leg's time
falls in the first leg's time bucket (bucket width = ``within``) or the next one.  Legs are
joined on (wallet, bucket) after listing each row under the buckets it may meet, which keeps
a busy wallet from being paired with its whole history: the rows sharing a join key are those
of one wallet in one bucket.  Before any ring join, :func:`ring_candidate_edges` drops edges
that cannot lie on a ring because the payee pays nobody, or the payer is paid by nobody,
near that time; a collector wallet that only receives thus leaves the join entirely.  Rings of
three are built from their quietest wallet (:func:`ring_corners`), which keeps the work small at
wallets that both receive and pay all the time.

Iterative algorithms (components, PageRank, tracing) run one Spark job per round and cut the
lineage every round with a reliable ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.time import bucket_index, parse_interval_micros, seconds_between
from paylake.operators.ledger import MONEY, transfers_dedup
from paylake.session import checkpoint_dir

RING_WINDOW = "5 minutes"
TRACE_HOPS = 3
DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-10
PAGERANK_MAX_ROUNDS = 1_000
LINKS_PER_TASK = 250_000
TOP_PAYEES = 20
HEAVY_SHARE = 0.01


def timed_edges(transfers: DataFrame, within: str = RING_WINDOW) -> DataFrame:
    """De-duplicated transfers with microsecond time ``tm`` and time bucket ``bk``."""
    width = parse_interval_micros(within)
    return (transfers_dedup(transfers)
            .select("transfer_id", "payer_id", "payee_id", "amount", "ts",
                    F.unix_micros("ts").alias("tm"))
            .withColumn("bk", F.floor(F.col("tm") / F.lit(width))))


def _near(bucket: Column) -> Column:
    return F.array(bucket - 1, bucket, bucket + 1)


def ring_candidate_edges(edges: DataFrame) -> DataFrame:
    """Edges u -> v (not self-transfers) such that v pays someone and u is paid by someone
    within one bucket of the edge's bucket: a necessary condition for lying on a ring."""
    pays = (edges.select(F.col("payer_id").alias("node"), F.explode(_near(F.col("bk"))).alias("bk"))
            .distinct())
    paid = (edges.select(F.col("payee_id").alias("node"), F.explode(_near(F.col("bk"))).alias("bk"))
            .distinct())
    e = edges.filter(F.col("payer_id") != F.col("payee_id"))
    e = e.join(pays.withColumnRenamed("node", "payee_id"), ["payee_id", "bk"], "left_semi")
    return e.join(paid.withColumnRenamed("node", "payer_id"), ["payer_id", "bk"], "left_semi")


def _leg(edges: DataFrame, n: int, src: str, dst: str) -> DataFrame:
    return edges.select(F.col("transfer_id").alias(f"id{n}"), F.col("payer_id").alias(src),
                        F.col("payee_id").alias(dst), F.col("amount").alias(f"amt{n}"),
                        F.col("ts").alias(f"ts{n}"), F.col("tm").alias(f"t{n}"), F.col("bk").alias(f"bk{n}"))


def ring_edges(transfers: DataFrame, within: str = RING_WINDOW) -> DataFrame:
    """The de-duplicated, pruned edge set the ring joins read, materialised once.

    Every ring join reads the same edges up to three times; a reliable checkpoint stores them
    once (a fraction of the transfers after pruning) instead of re-running the dedup shuffle
    and the pruning semi-joins for each leg.
    """
    checkpoint_dir(transfers.sparkSession)
    base = timed_edges(transfers, within).checkpoint()
    return ring_candidate_edges(base).checkpoint()


def _by_activity(edges: DataFrame) -> DataFrame:
    """Edges listed under every window ``w`` (buckets ``w`` and ``w + 1``) they lie in, with ``quiet_payer``:
    whether the payer has fewer transfers in that window than the payee (ties: the smaller id)."""
    posted = edges.withColumn("w", F.explode(F.array(F.col("bk") - 1, F.col("bk"))))
    activity = (posted.select("w", F.explode(F.array("payer_id", "payee_id")).alias("node"))
                .groupBy("w", "node").agg(F.count(F.lit(1)).alias("n")))
    for side in ("payer", "payee"):
        ranks = activity.select("w", F.col("node").alias(f"{side}_id"),
                                F.struct("n", F.col("node").alias("id")).alias(f"{side}_rank"))
        posted = posted.join(ranks, ["w", f"{side}_id"])
    return posted.withColumn("quiet_payer", F.col("payer_rank") < F.col("payee_rank")).drop("payer_rank", "payee_rank")


def _window_leg(posted: DataFrame, src: str, dst: str, name: str) -> DataFrame:
    return posted.select("w", F.col("payer_id").alias(src), F.col("payee_id").alias(dst),
                         F.struct("tm", "transfer_id", "payer_id", "payee_id", "amount", "ts", "bk").alias(name))


def ring_corners(posted: DataFrame, width: int) -> DataFrame:
    """Transfers p -> x and x -> q that meet at ``x``, the quietest of the three wallets in the window.

    Every ring of three has exactly one such corner, so the transfers into a busy wallet are never
    paired with those out of it, however many there are.
    """
    into = _window_leg(posted.filter(~F.col("quiet_payer")), "p", "x", "leg_in")
    out = _window_leg(posted.filter("quiet_payer"), "x", "q", "leg_out")
    return (into.join(out, ["w", "x"])
            .filter((F.col("p") != F.col("q")) & (F.abs(F.col("leg_in.tm") - F.col("leg_out.tm")) < width)))


def _rings3(transfers: DataFrame, within: str) -> DataFrame:
    width = parse_interval_micros(within)
    posted = _by_activity(ring_edges(transfers, within)).checkpoint()
    closed = (ring_corners(posted, width).join(_window_leg(posted, "q", "p", "leg_back"), ["w", "q", "p"])
              .select("w", F.array_sort(F.array("leg_in", "leg_out", "leg_back")).alias("legs")))
    first, second, third = (F.col("legs")[n] for n in range(3))
    # The window of the first leg reports the ring; the next-earlier one may see it too.
    rings = closed.filter((first["bk"] == F.col("w")) & (first["payee_id"] == second["payer_id"])
                          & (first["tm"] < second["tm"]) & (second["tm"] < third["tm"])
                          & (third["tm"] < first["tm"] + width))
    return rings.select(*[leg[field].alias(name) for n, leg in enumerate((first, second, third))
                          for field, name in (("payer_id", "abc"[n]), ("transfer_id", f"id{n + 1}"),
                                              ("amount", f"amt{n + 1}"), ("ts", f"ts{n + 1}"))])


def payment_cycles(transfers: DataFrame, within: str = RING_WINDOW) -> DataFrame:
    """Rings A -> B -> C -> A of three distinct wallets with t1 < t2 < t3 < t1 + within.

    Strictly rising times report each ring once, from its earliest leg; a ring closing at
    exactly ``within`` is not one.
    """
    return _rings3(transfers, within).select(
        F.col("a").alias("account_a"), F.col("b").alias("account_b"), F.col("c").alias("account_c"),
        F.col("id1").alias("transfer_1"), F.col("id2").alias("transfer_2"), F.col("id3").alias("transfer_3"),
        F.col("ts1").alias("start_ts"), F.col("ts3").alias("end_ts"))


def cycle_participants(transfers: DataFrame, within: str = RING_WINDOW) -> DataFrame:
    """Per wallet in some ring: rings, money it paid along them, first and last ring times."""
    rings = _rings3(transfers, within)
    members = rings.select("ts1", "ts3", F.inline(F.array(
        F.struct(F.col("a").alias("account_id"), F.col("amt1").alias("paid")),
        F.struct(F.col("b").alias("account_id"), F.col("amt2").alias("paid")),
        F.struct(F.col("c").alias("account_id"), F.col("amt3").alias("paid")))))
    return (members.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("rings"), F.sum("paid").cast(MONEY).alias("amount_sent"),
                 F.min("ts1").alias("first_seen"), F.max("ts3").alias("last_seen")))


def reciprocal_transfers(transfers: DataFrame, within: str = RING_WINDOW) -> DataFrame:
    """Transfers A -> B answered by B -> A within ``within`` (strictly later, strictly less)."""
    width = parse_interval_micros(within)
    edges = timed_edges(transfers, within).filter(F.col("payer_id") != F.col("payee_id"))
    out = _leg(edges, 1, "a", "b").withColumn("_jb", F.explode(F.array(F.col("bk1"), F.col("bk1") + 1)))
    back = _leg(edges, 2, "b2", "a2")
    return (out.join(back, (out["b"] == back["b2"]) & (out["a"] == back["a2"]) & (out["_jb"] == back["bk2"]))
            .filter((F.col("t2") > F.col("t1")) & (F.col("t2") < F.col("t1") + width))
            .select(F.col("a").alias("account_a"), F.col("b").alias("account_b"),
                    F.col("id1").alias("transfer_1"), F.col("id2").alias("transfer_2"),
                    F.col("amt1").alias("amount_out"), F.col("amt2").alias("amount_back"),
                    seconds_between("ts1", "ts2").alias("seconds_between")))


def longer_payment_cycles(transfers: DataFrame, min_wallets: int = 4, within: str = RING_WINDOW,
                          ids_order_ties: bool = False) -> DataFrame:
    """Rings of ``min_wallets`` or more distinct wallets, each leg later than the one before, closing
    within ``within`` of the first leg; each ring once, from its earliest leg.

    With ``ids_order_ties`` the transfer ids tell the order of transfers of the same time; otherwise no
    two legs of a ring may share their time.  Paths grow one leg per round by a join on (last wallet,
    time bucket); a path is dropped as soon as it revisits a wallet or runs out of time, and the search
    ends when no partial ring is left, so rings of any length are found.
    Columns: ring_size, accounts (in ring order), transfers (leg ids), total_amount, start_ts, end_ts.
    """
    width = parse_interval_micros(within)
    edges = ring_edges(transfers, within)
    order = F.struct(F.col("tm"), F.col("transfer_id") if ids_order_ties else F.lit(0))
    legs = edges.select(F.col("payer_id").alias("_from"), F.col("payee_id").alias("_to"),
                        F.col("transfer_id").alias("_id"), F.col("amount").alias("_amount"), F.col("tm").alias("_t"),
                        order.alias("_at"), F.col("ts").alias("_ts"), F.col("bk").alias("_bk"))
    paths = legs.select(F.array("_from", "_to").alias("accounts"), F.array("_id").alias("transfers"),
                        F.col("_amount").cast(MONEY).alias("total_amount"), F.col("_t").alias("t_first"),
                        F.col("_at").alias("last"), F.col("_ts").alias("start_ts"), F.col("_bk").alias("bk_first"))
    found = None
    size = 1
    while not paths.isEmpty():
        size += 1
        stepping = paths.withColumn("_jb", F.explode(F.array(F.col("bk_first"), F.col("bk_first") + 1)))
        step = (stepping.join(legs, (F.element_at("accounts", -1) == F.col("_from")) & (F.col("_jb") == F.col("_bk")))
                .filter((F.col("_at") > F.col("last")) & (F.col("_t") < F.col("t_first") + width))
                .select("accounts", F.concat("transfers", F.array("_id")).alias("transfers"),
                        (F.col("total_amount") + F.col("_amount")).cast(MONEY).alias("total_amount"), "t_first",
                        F.col("_at").alias("last"), "start_ts", F.col("_ts").alias("end_ts"), "bk_first", "_to",
                        (F.col("_to") == F.element_at("accounts", 1)).alias("closes")))
        step = step.filter(F.col("closes") | ~F.array_contains("accounts", F.col("_to"))).checkpoint()
        if size >= min_wallets:
            rings = step.filter("closes").select(F.lit(size).alias("ring_size"), "accounts", "transfers",
                                                 "total_amount", "start_ts", "end_ts")
            found = rings if found is None else found.unionByName(rings)
        paths = step.filter("not closes").select(
            F.concat("accounts", F.array("_to")).alias("accounts"), "transfers", "total_amount", "t_first", "last",
            "start_ts", "bk_first")
    if found is None:
        schema = ("ring_size int, accounts array<bigint>, transfers array<bigint>, total_amount decimal(18,2), "
                  "start_ts timestamp, end_ts timestamp")
        return transfers.sparkSession.createDataFrame([], schema)
    return found


# ------------------------------------------------------------------ connected networks

def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = (down.join(low, "u")
              .select(F.inline(F.array(F.struct(F.col("v").alias("x"), F.col("m").alias("y")),
                                       F.struct(F.col("u").alias("x"), F.col("m").alias("y"))))))
    return (linked.filter(F.col("x") != F.col("y"))
            .select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its network's centre: no wallet is both a leaf
    and a centre, and no leaf has two centres.  Edges point from the larger wallet to the
    smaller, so each centre is then its network's smallest wallet.  One aggregation."""
    roles = (edges.select(F.col("u").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
             .unionByName(edges.select(F.col("v").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))))
    clashes = (roles.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre"))
               .filter((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0))))
    return clashes.limit(1).count() == 0


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest reachable node of every node of an undirected graph: columns ``node``, ``component``.

    ``links`` has two bigint columns ``u`` and ``v``; direction, repeats and self-links do not
    matter (a node seen only in self-links is a component of its own).  Alternates large-star and
    small-star rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until
    the edges form stars around each component's smallest node.  Rounds are O(log n); each is a few
    aggregations and joins, never a per-component collection, so one giant component is fine.
    Raises ``RuntimeError`` if ``max_rounds`` rounds do not settle the graph.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.filter(F.col("u") != F.col("v"))
             .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint())
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges)).checkpoint()
        if _is_star_forest(edges):
            break
    else:
        raise RuntimeError(f"the components did not settle in {max_rounds} rounds")
    star = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(star, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def transfer_components(transfers: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected networks of wallets, ignoring direction and time; self-transfers add no link.

    Wallets only seen in self-transfers form networks of one.
    """
    links = transfers.select(F.col("payer_id").alias("u"), F.col("payee_id").alias("v"))
    labelled = connected_components(links, max_rounds).select(
        F.col("node").alias("account_id"), F.col("component").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("account_id", "component_id", "component_size")


# ------------------------------------------------------------------ tracing and ranking

def fund_trace(transfers: DataFrame, hops: int = TRACE_HOPS, within: str = RING_WINDOW) -> DataFrame:
    """Wallets reachable from ring wallets by 1 to ``hops`` outgoing transfers (time ignored):
    the shortest distance from any ring wallet and how many ring wallets reach each one.

    Breadth-first search over (seed, wallet) pairs: each round extends only the pairs first
    reached in the previous round, so every pair is expanded once, at its shortest distance.
    """
    checkpoint_dir(transfers.sparkSession)
    rings = _rings3(transfers, within)
    seeds = (rings.select(F.explode(F.array("a", "b", "c")).alias("seed")).distinct()
             .withColumn("node", F.col("seed")))
    links = (transfers_dedup(transfers).filter(F.col("payer_id") != F.col("payee_id"))
             .select(F.col("payer_id").alias("node"), F.col("payee_id").alias("next")).distinct()
             .checkpoint())
    reached = None
    frontier = seeds.checkpoint()
    for hop in range(1, hops + 1):
        step = (frontier.join(links, "node").select("seed", F.col("next").alias("node")).distinct())
        if reached is not None:
            step = step.join(reached.select("seed", "node"), ["seed", "node"], "left_anti")
        step = step.withColumn("hops", F.lit(hop)).checkpoint()
        reached = step if reached is None else reached.unionByName(step)
        frontier = step.select("seed", "node")
    return (reached.groupBy(F.col("node").alias("account_id"))
            .agg(F.min("hops").cast("int").alias("min_hops"),
                 F.count_distinct("seed").alias("seeds_reaching")))


def account_pagerank(transfers: DataFrame, damping: float = DAMPING, tolerance: float = PAGERANK_TOLERANCE,
                     max_rounds: int = PAGERANK_MAX_ROUNDS, checkpoint_every: int = 5) -> DataFrame:
    """PageRank of wallets on money flow: edge payer -> payee weighted by the total amount
    between them; wallets without outgoing money spread their score over all wallets.  The
    graph is the wallets of the transfers between two different wallets.

    Scores sum to 1.  Rounds run until no score moves by more than ``tolerance``.  The edges are
    normalised and dealt out by payer once and stay where they are; a round is one Spark job that
    sends the scores to them, sums what flows to each wallet and observes, on the same pass, the
    largest change and the score held by wallets without outgoing edges (two numbers for the
    driver).  Scores are kept in executor storage between rounds and cut from their lineage with a
    reliable checkpoint every ``checkpoint_every`` rounds, so a lost executor costs at most that
    many rounds of recomputation.
    """
    from pyspark import StorageLevel
    from pyspark.sql import Observation

    spark = transfers.sparkSession
    checkpoint_dir(spark)
    # Self-transfers move no money between wallets: they are left out of the graph entirely.
    weights = (transfers_dedup(transfers).filter(F.col("payer_id") != F.col("payee_id"))
               .groupBy(F.col("payer_id").alias("src"), F.col("payee_id").alias("dst"))
               .agg(F.sum("amount").cast("double").alias("w")).checkpoint())
    # One row per wallet: what it pays out, null if nothing.
    nodes = (weights.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.col("w").alias("paid")),
                                             F.struct(F.col("dst").alias("id"), F.lit(None).cast("double").alias("paid")))))
             .groupBy("id").agg(F.sum("paid").alias("out")).checkpoint())
    n, dangling = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("out").isNull())).first()
    if n == 0:
        return spark.createDataFrame([], "account_id bigint, score double")
    # Each wallet also has a link to itself that carries no money but its old score and whether it is dangling.
    links = (weights.join(nodes.withColumnRenamed("id", "src"), "src")
             .select("src", "dst", (F.col("w") / F.col("out")).alias("p"), F.lit(None).cast("boolean").alias("dangling"))
             .unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"),
                                       F.col("out").isNull().alias("dangling"))))
    tasks = max(spark.sparkContext.defaultParallelism, (weights.count() + n) // LINKS_PER_TASK)
    links = links.repartition(tasks, "src").persist(StorageLevel.MEMORY_AND_DISK)
    rank = nodes.select("id", F.lit(1.0 / n).alias("score")).repartition(tasks, "id")
    dangling_mass = dangling / n
    cached = None
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        # The previous scores are read once: reading them twice would double the plan every round
        # until the next checkpoint.  Dealt out like the links, they meet them without another shuffle.
        new = (links.join(rank.hint("shuffle_hash"), F.col("src") == F.col("id"))
               .select("dst", "dangling", "p", "score").repartition(tasks, "dst")
               .groupBy("dst")
               .agg(F.max(F.when(F.col("dangling").isNotNull(), F.col("score"))).alias("old"),
                    F.max("dangling").alias("dangling"), F.sum(F.col("score") * F.col("p")).alias("inflow"))
               .select(F.col("dst").alias("id"), "dangling", "old",
                       (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("score")))
        if round_no % checkpoint_every == 0:
            new = new.checkpoint()
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = Observation(f"pagerank_round_{round_no}")
        new.observe(stats, F.max(F.abs(F.col("score") - F.col("old"))).alias("change"),
                    F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)).alias("dangling")
                    ).write.format("noop").mode("overwrite").save()
        if cached is not None:
            cached.unpersist()
        cached = new if round_no % checkpoint_every else None
        rank = new.select("id", "score")
        result = stats.get
        dangling_mass = result["dangling"]
        if result["change"] <= tolerance:
            break
    links.unpersist()
    return rank.select(F.col("id").alias("account_id"), "score")


def approx_top_payees(transfers: DataFrame, k: int = TOP_PAYEES, share: float = HEAVY_SHARE) -> DataFrame:
    """The wallets receiving the most transfers, found without counting every wallet.

    A frequent-items pass (Karp, Schenker and Papadimitriou, as in ``DataFrame.stat.freqItems``)
    returns every payee above half of ``share`` of all transfers, plus possibly some false
    candidates, in a summary of at most 2/share ids; only those candidates are then counted,
    in one filtered pass.  Counts are never below the truth (they are exact for candidates).
    """
    t = transfers_dedup(transfers).select("payee_id")
    found = t.stat.freqItems(["payee_id"], support=share / 2).first()
    candidates = [int(x) for x in (found[0] if found else []) if x is not None]
    if not candidates:
        return transfers.sparkSession.createDataFrame([], "account_id bigint, est_transfers bigint")
    return (t.filter(F.col("payee_id").isin(candidates))
            .groupBy(F.col("payee_id").alias("account_id"))
            .agg(F.count(F.lit(1)).alias("est_transfers"))
            .orderBy(F.desc("est_transfers"), F.asc("account_id"))
            .limit(k))


_DEDUP = "(SELECT DISTINCT ON (transfer_id) * FROM transfers)"

PAYMENT_CYCLES_SQL = f"""
WITH t AS (SELECT transfer_id, payer_id, payee_id, amount, ts FROM {_DEDUP} d)
SELECT t1.payer_id AS account_a, t2.payer_id AS account_b, t3.payer_id AS account_c,
       t1.transfer_id AS transfer_1, t2.transfer_id AS transfer_2, t3.transfer_id AS transfer_3,
       t1.ts AS start_ts, t3.ts AS end_ts
FROM t t1 JOIN t t2 ON t2.payer_id = t1.payee_id AND t2.ts > t1.ts AND t2.ts < t1.ts + INTERVAL 5 MINUTE
          JOIN t t3 ON t3.payer_id = t2.payee_id AND t3.payee_id = t1.payer_id
                   AND t3.ts > t2.ts AND t3.ts < t1.ts + INTERVAL 5 MINUTE
WHERE t1.payer_id <> t2.payer_id AND t2.payer_id <> t3.payer_id AND t1.payer_id <> t3.payer_id
"""

CYCLE_PARTICIPANTS_SQL = f"""
WITH t AS (SELECT transfer_id, payer_id, payee_id, amount, ts FROM {_DEDUP} d),
     r AS (SELECT t1.payer_id AS a, t2.payer_id AS b, t3.payer_id AS c, t1.amount AS m1, t2.amount AS m2,
                  t3.amount AS m3, t1.ts AS s, t3.ts AS e
           FROM t t1 JOIN t t2 ON t2.payer_id = t1.payee_id AND t2.ts > t1.ts AND t2.ts < t1.ts + INTERVAL 5 MINUTE
                     JOIN t t3 ON t3.payer_id = t2.payee_id AND t3.payee_id = t1.payer_id
                              AND t3.ts > t2.ts AND t3.ts < t1.ts + INTERVAL 5 MINUTE
           WHERE t1.payer_id <> t2.payer_id AND t2.payer_id <> t3.payer_id AND t1.payer_id <> t3.payer_id),
     m AS (SELECT a AS account_id, m1 AS paid, s, e FROM r UNION ALL SELECT b, m2, s, e FROM r
           UNION ALL SELECT c, m3, s, e FROM r)
SELECT account_id, count(*) AS rings, CAST(sum(paid) AS DECIMAL(18, 2)) AS amount_sent,
       min(s) AS first_seen, max(e) AS last_seen
FROM m GROUP BY account_id
"""

RECIPROCAL_TRANSFERS_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d WHERE payer_id <> payee_id)
SELECT t1.payer_id AS account_a, t1.payee_id AS account_b, t1.transfer_id AS transfer_1,
       t2.transfer_id AS transfer_2, t1.amount AS amount_out, t2.amount AS amount_back,
       (epoch_us(t2.ts) - epoch_us(t1.ts)) / 1e6 AS seconds_between
FROM t t1 JOIN t t2 ON t2.payer_id = t1.payee_id AND t2.payee_id = t1.payer_id
                   AND t2.ts > t1.ts AND t2.ts < t1.ts + INTERVAL 5 MINUTE
"""
