"""Merchant profiles that seem to describe one merchant, found by similar names in one district.

Names are compared by their grams, runs of three characters.  Two names whose shares of common grams
reach the threshold must share one of their rarest grams (prefix filtering, Chaudhuri et al., "A
Primitive Operator for Similarity Joins in Data Cleaning", 2006), so only these few are joined on.
Each distinct name is compared once, however many documents carry it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.session import checkpoint_dir

GRAM = 3
SIMILARITY = 0.8


def plain_text(text: str | None) -> str | None:
    """Lower case, without accents, and with white space as single spaces."""
    if text is None:
        return None
    letters = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())


@F.pandas_udf(T.StringType())
def plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text)


def similar_names(names: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``district, name_a, name_b, similarity`` for distinct names ``name_a < name_b`` of one district.

    ``names`` has ``district`` and ``name``, each pair once.  Similarity is the number of common grams
    divided by that of all grams of both names.
    """
    checkpoint_dir(names.sparkSession)
    last = F.greatest(F.length("name") - GRAM + 1, F.lit(1))
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(F.col("name"), at, F.lit(GRAM))))
    named = names.filter(F.length("name") > 0).withColumn("grams", grams).checkpoint()
    listed = named.select("district", "name", F.explode("grams").alias("gram"))
    rarity = listed.groupBy("gram").agg(F.count("*").alias("names"))
    ordered = (listed.join(rarity, "gram").groupBy("district", "name")
               .agg(F.array_sort(F.collect_list(F.struct("names", "gram"))).alias("rarest")))
    # Names with this many grams outside the first ones cannot miss each other there.
    telling = F.size("rarest") - F.ceil(F.size("rarest") * threshold - 1e-9).cast("int") + 1
    keyed = ordered.select("district", "name", F.size("rarest").alias("size"),
                           F.explode(F.slice("rarest", F.lit(1), telling)).alias("key")).select("*", "key.gram").drop("key").checkpoint()
    left, right = (keyed.select("district", "gram", F.col("name").alias(f"name_{side}"), F.col("size").alias(f"size_{side}")) for side in "ab")
    pairs = (left.join(right, ["district", "gram"])
             .filter((F.col("name_a") < F.col("name_b"))
                     & (F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9))
             .select("district", "name_a", "name_b").distinct())
    for side in "ab":
        pairs = pairs.join(named.select("district", F.col("name").alias(f"name_{side}"), F.col("grams").alias(f"grams_{side}")),
                           ["district", f"name_{side}"])
    similarity = F.size(F.array_intersect("grams_a", "grams_b")) / F.size(F.array_union("grams_a", "grams_b"))
    return pairs.select("district", "name_a", "name_b", similarity.alias("similarity")).filter(F.col("similarity") >= threshold)


def same_merchant_profiles(merchants: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Pairs of documents of one district with similar names and no tax id in common: ``id_a, id_b, similarity``.

    Case, accents and white space do not count; documents without a name or district match nothing.
    """
    checkpoint_dir(merchants.sparkSession)
    docs = merchants.select("_id", "tax_id", plain("district").alias("district"), plain("name").alias("name")).checkpoint()
    names = docs.filter("name <> '' AND district IS NOT NULL").select("district", "name").distinct()
    same = names.select("district", F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("similarity"))
    pairs = same.unionByName(similar_names(names, threshold))
    for side in "ab":
        pairs = pairs.join(docs.select("district", F.col("name").alias(f"name_{side}"), F.col("_id").alias(side), F.col("tax_id").alias(f"tax_{side}")),
                           ["district", f"name_{side}"])
    one_way = (F.col("name_a") != F.col("name_b")) | (F.col("a") < F.col("b"))
    return (pairs.filter(one_way & F.coalesce(F.col("tax_a") != F.col("tax_b"), F.lit(True)))
            .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "similarity"))
