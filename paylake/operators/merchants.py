"""Searches and reports over the merchant collection.

Documents differ in shape by business type; a field a document lacks is null.  Text compares
exactly (case, spaces and accents count) and every stored document counts, including
documents loaded more than once under a new ``_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake import schemas
from paylake.functions import payments as rules
from paylake.operators.payments import valid_transactions
from paylake.operators.sqlparts import FEE, VALID, round2

PREMIUM_RATING = 4.3
HIGH_VALUE_BILLING = 10_000
HOME_DEPARTMENT = "Lima"
DEFAULT_TYPES = ("bodega", "farmacia")
# Fields of a document apart from its id and load batch.
DOCUMENT_FIELDS = [f.name for f in schemas.MERCHANT_FIELDS.fields]


def premium_merchants(merchants: DataFrame, min_rating: float = PREMIUM_RATING) -> DataFrame:
    """Active merchants rated above ``min_rating``, best first, then by name."""
    return (merchants.filter(F.col("is_active") & (F.col("rating") > min_rating))
            .select("name", "merchant_type", "rating")
            .orderBy(F.desc("rating"), F.asc("name")))


def high_value_delivery(merchants: DataFrame, department: str = HOME_DEPARTMENT,
                        min_billing: float = HIGH_VALUE_BILLING) -> DataFrame:
    """Merchants of ``department`` that deliver and bill above ``min_billing``, active or not."""
    return (merchants.filter(F.col("accepts_delivery") & (F.col("department") == department)
                             & (F.col("monthly_amount") > min_billing))
            .select("name", "monthly_amount", "district"))


def merchants_of_types(merchants: DataFrame, types=DEFAULT_TYPES) -> DataFrame:
    """Merchants whose type is exactly one of ``types``, active or not."""
    return merchants.filter(F.col("merchant_type").isin(list(types))).select("name", "merchant_type")


def billing_by_type(merchants: DataFrame, department: str = HOME_DEPARTMENT) -> DataFrame:
    """Billing report per type over active merchants of ``department``.

    Missing amounts add nothing (0.0 when all are missing); the mean rating skips missing
    ratings and rounds half to even to one decimal; highest billing first.
    """
    return (merchants.filter(F.col("is_active") & (F.col("department") == department))
            .groupBy("merchant_type")
            .agg(F.count(F.lit(1)).alias("merchant_count"),
                 F.coalesce(F.sum("monthly_amount"), F.lit(0.0)).alias("total_billing"),
                 F.bround(F.avg("rating"), 1).alias("avg_rating"),
                 F.count_if(F.col("accepts_delivery")).alias("with_delivery"))
            .orderBy(F.desc("total_billing"), F.asc("merchant_type")))


def merchants_by_district(merchants: DataFrame) -> DataFrame:
    """Active merchants per (department, district): count, billing, mean rating, delivery."""
    return (merchants.filter(F.col("is_active"))
            .groupBy("department", "district")
            .agg(F.count(F.lit(1)).alias("merchant_count"),
                 F.coalesce(F.sum("monthly_amount"), F.lit(0.0)).alias("total_billing"),
                 F.avg("rating").alias("avg_rating"),
                 F.count_if(F.col("accepts_delivery")).alias("with_delivery")))


def count_documents(merchants: DataFrame) -> DataFrame:
    """Number of stored documents, repeated loads included."""
    return merchants.agg(F.count(F.lit(1)).alias("document_count"))


def find_first(merchants: DataFrame, name: str) -> DataFrame:
    """The document named exactly ``name`` with the lowest (_batch, _id); no rows if none."""
    return (merchants.filter(F.col("name") == F.lit(name))
            .orderBy("_batch", "_id").limit(1))


def field_profile(merchants: DataFrame) -> DataFrame:
    """Per (merchant type, field): documents of the type and those where the field is set.

    One aggregation computes every field's non-null count side by side; the wide row per type
    is then unpivoted into one row per field.  An empty array counts as set.
    """
    wide = merchants.groupBy("merchant_type").agg(
        F.count(F.lit(1)).alias("doc_count"),
        *[F.count(F.col(f)).alias(f"filled__{f}") for f in DOCUMENT_FIELDS])
    return (wide.unpivot(["merchant_type", "doc_count"], [f"filled__{f}" for f in DOCUMENT_FIELDS],
                         "field_name", "filled_count")
            .select("merchant_type", F.regexp_replace("field_name", "^filled__", "").alias("field_name"),
                    "doc_count", "filled_count"))


def duplicate_tax_ids(merchants: DataFrame) -> DataFrame:
    """Tax ids held by two or more documents, their batch range and whether the copies differ.

    Copies conflict when any field other than ``_id`` and ``_batch`` differs (null equals
    null): the smallest and largest document of the group are then different.
    """
    doc = F.struct(*[F.col(f) for f in DOCUMENT_FIELDS])
    return (merchants.filter(F.col("tax_id").isNotNull())
            .groupBy("tax_id")
            .agg(F.count(F.lit(1)).alias("doc_count"),
                 F.min("_batch").alias("first_batch"),
                 F.max("_batch").alias("last_batch"),
                 F.min(doc).alias("_lo"), F.max(doc).alias("_hi"))
            .filter(F.col("doc_count") >= 2)
            .select("tax_id", "doc_count", "first_batch", "last_batch",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def latest_by_tax_id(merchants: DataFrame) -> DataFrame:
    """One document per tax id: the one loaded last (highest _batch, then highest _id)."""
    rest = [c for c in schemas.MERCHANT_COLUMNS if c not in ("_batch", "_id")]
    return (merchants.filter(F.col("tax_id").isNotNull())
            .groupBy("tax_id")
            .agg(F.max(F.struct("_batch", "_id", *[c for c in rest if c != "tax_id"])).alias("d"))
            .select(*[F.col("tax_id") if c == "tax_id" else F.col(f"d.{c}").alias(c)
                      for c in schemas.MERCHANT_COLUMNS]))


def menu_price_summary(merchants: DataFrame) -> DataFrame:
    """Per district, over documents with a menu: restaurants, dishes and dish prices.

    Each document's menu is summarised in place with array functions (entry count, price
    sum and count, min, max), so no row per dish is materialised or shuffled.
    """
    prices = F.filter(F.col("menu.price"), lambda p: p.isNotNull())
    per_doc = (merchants.filter(F.col("menu").isNotNull())
               .select("district",
                       F.size("menu").alias("entries"),
                       F.aggregate(prices, F.lit(0.0), lambda acc, p: acc + p).alias("price_sum"),
                       F.size(prices).alias("price_count"),
                       F.array_min(prices).alias("lo"),
                       F.array_max(prices).alias("hi")))
    return (per_doc.groupBy("district")
            .agg(F.count(F.lit(1)).alias("restaurants"),
                 F.sum("entries").cast("bigint").alias("dishes"),
                 F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
                 F.min("lo").alias("min_price"),
                 F.max("hi").alias("max_price")))


def coverage_zone_counts(merchants: DataFrame) -> DataFrame:
    """Per zone: documents covering it (taxi coverage) and dispatching to it (companies).

    A zone named twice in one document counts once; null arrays and elements add nothing.
    """
    def zones(column: str, kind: str) -> DataFrame:
        return (merchants.select(F.explode(F.array_distinct(F.col(column))).alias("zone"))
                .filter(F.col("zone").isNotNull())
                .withColumn("kind", F.lit(kind)))

    both = zones("coverage_zones", "taxi").unionByName(zones("dispatch_zones", "company"))
    return (both.groupBy("zone")
            .agg(F.count_if(F.col("kind") == "taxi").alias("taxis"),
                 F.count_if(F.col("kind") == "company").alias("companies")))


def district_merchant_payment_overlap(merchants: DataFrame, payments: DataFrame) -> DataFrame:
    """Per district named in either input: active merchant profiles beside valid
    person-to-merchant payments and their fee revenue.

    Both sides are aggregated to one row per district before the full outer join, so the join
    moves only district-sized data whatever the payment volume.
    """
    m = (merchants.filter(F.col("district").isNotNull()).groupBy("district")
         .agg(F.count_if(F.col("is_active")).alias("active_merchants")))
    p = (payments.filter(F.col("district").isNotNull())
         .withColumn("_merchant_payment",
                     rules.is_valid() & (F.col("txn_type") == rules.MERCHANT_PAYMENT))
         .groupBy("district")
         .agg(F.count_if(F.col("_merchant_payment")).alias("merchant_payments"),
              F.sum(F.when(F.col("_merchant_payment"), rules.merchant_fee())).alias("_fees")))
    return (m.join(p, "district", "full")
            .select("district",
                    F.coalesce("active_merchants", F.lit(0)).cast("bigint").alias("active_merchants"),
                    F.coalesce("merchant_payments", F.lit(0)).cast("bigint").alias("merchant_payments"),
                    F.coalesce(rules.money(F.col("_fees")), F.lit(0.0)).alias("fee_revenue")))


PREMIUM_MERCHANTS_SQL = """
SELECT name, merchant_type, rating FROM merchants
WHERE is_active AND rating > 4.3 ORDER BY rating DESC, name
"""

HIGH_VALUE_DELIVERY_SQL = """
SELECT name, monthly_amount, district FROM merchants
WHERE accepts_delivery AND department = 'Lima' AND monthly_amount > 10000
"""

MERCHANTS_OF_TYPES_SQL = """
SELECT name, merchant_type FROM merchants WHERE merchant_type IN ('bodega', 'farmacia')
"""

BILLING_BY_TYPE_SQL = """
SELECT merchant_type, count(*) AS merchant_count,
       coalesce(sum(monthly_amount), 0.0) AS total_billing,
       round_even(avg(rating), 1) AS avg_rating,
       count(*) FILTER (WHERE accepts_delivery) AS with_delivery
FROM merchants WHERE is_active AND department = 'Lima'
GROUP BY merchant_type ORDER BY total_billing DESC
"""

MERCHANTS_BY_DISTRICT_SQL = """
SELECT department, district, count(*) AS merchant_count,
       coalesce(sum(monthly_amount), 0.0) AS total_billing, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE accepts_delivery) AS with_delivery
FROM merchants WHERE is_active GROUP BY department, district
"""

COUNT_DOCUMENTS_SQL = "SELECT count(*) AS document_count FROM merchants"

MERCHANT_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT merchant_type, '{f}' AS field_name, count(*) AS doc_count, count({f}) AS filled_count "
    f"FROM merchants GROUP BY merchant_type" for f in DOCUMENT_FIELDS)

DUPLICATE_TAX_IDS_SQL = """
SELECT tax_id, count(*) AS doc_count, min(_batch) AS first_batch, max(_batch) AS last_batch,
       count(DISTINCT to_json(struct_pack({fields}))) > 1 AS conflicting
FROM merchants WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) >= 2
""".format(fields=", ".join(f"{f} := {f}" for f in DOCUMENT_FIELDS))

LATEST_MERCHANT_BY_TAX_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY _batch DESC, _id DESC) AS rn
  FROM merchants WHERE tax_id IS NOT NULL) m
WHERE rn = 1
"""

MENU_PRICE_SUMMARY_SQL = """
WITH docs AS (SELECT row_number() OVER () AS doc, district, menu FROM merchants WHERE menu IS NOT NULL),
     per_district AS (SELECT district, count(*) AS restaurants, sum(len(menu)) AS dishes
                      FROM docs GROUP BY district),
     prices AS (SELECT district, unnest(menu).price AS price FROM docs)
SELECT p.district, p.restaurants, CAST(p.dishes AS BIGINT) AS dishes,
       avg(x.price) AS avg_price, min(x.price) AS min_price, max(x.price) AS max_price
FROM per_district p LEFT JOIN prices x ON x.district IS NOT DISTINCT FROM p.district
GROUP BY p.district, p.restaurants, p.dishes
"""

COVERAGE_ZONE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT doc, zone FROM (SELECT row_number() OVER () AS doc,
                                                  unnest(coverage_zones) AS zone FROM merchants)),
     d AS (SELECT DISTINCT doc, zone FROM (SELECT row_number() OVER () AS doc,
                                                  unnest(dispatch_zones) AS zone FROM merchants)),
     zones AS (SELECT zone, 'taxi' AS kind FROM c WHERE zone IS NOT NULL
               UNION ALL SELECT zone, 'company' FROM d WHERE zone IS NOT NULL)
SELECT zone, count(*) FILTER (WHERE kind = 'taxi') AS taxis,
       count(*) FILTER (WHERE kind = 'company') AS companies
FROM zones GROUP BY zone
"""

DISTRICT_MERCHANT_PAYMENT_OVERLAP_SQL = f"""
WITH m AS (SELECT district, count(*) FILTER (WHERE is_active) AS active_merchants
           FROM merchants WHERE district IS NOT NULL GROUP BY district),
     p AS (SELECT district,
                  count(*) FILTER (WHERE {VALID} AND txn_type = 'persona_a_comercio') AS merchant_payments,
                  sum(CASE WHEN {VALID} AND txn_type = 'persona_a_comercio' THEN {FEE} END) AS fees
           FROM payments WHERE district IS NOT NULL GROUP BY district)
SELECT coalesce(m.district, p.district) AS district,
       coalesce(m.active_merchants, 0) AS active_merchants,
       coalesce(p.merchant_payments, 0) AS merchant_payments,
       coalesce({round2('p.fees')}, 0.0) AS fee_revenue
FROM m FULL OUTER JOIN p ON m.district = p.district
"""
