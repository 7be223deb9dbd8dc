"""Place rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size, and shards take
turns claiming their best free slot until none is left (Eisenbud et al., "Maglev: A Fast and Reliable
Software Network Load Balancer", 2016).  Shards get equally many slots, give or take one, and adding or
removing a shard moves few rows between the others.  A row's key is hashed to a slot, so placing it
takes one look-up in a broadcast table whose size is fixed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import table

#: Slots of the table: a prime, and over a hundred for each of the shards.
SLOTS = 16381
SHARDS = 64


def _number(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot.

    ``slots`` must be a prime, so that every shard's steps of its own length pass all slots.
    """
    if len(set(shards)) < len(shards) or not shards:
        raise ValueError("shards need distinct names, and there must be one")
    if slots < len(shards) or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime that is no less than the number of shards")
    order = sorted(range(len(shards)), key=lambda i: shards[i])
    at = [_number(f"start {name}") % slots for name in shards]
    step = [_number(f"step {name}") % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = order[turn % len(order)]
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def assign_shards(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (its name); columns of these names are replaced.

    Equal keys go to the same shard; rows without a key share one slot.  Use a key that splits hot
    groups, such as the document's own id.
    """
    owner = ",".join(map(str, fill_slots(shards, slots)))
    names = F.array(*map(F.lit, shards))
    lookup = rows.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owner), ",")).alias("slot", "owner")).select(
        "slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(lookup), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id")
    return assign_shards(docs, F.col("doc_id"), [f"shard-{n:03d}" for n in range(SHARDS)])
