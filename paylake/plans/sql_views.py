"""Reports asked in SQL of silver, which is registered under a name for the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators import payments as ops
from paylake.sources import tables

SILVER_VIEW = "silver_payments"

MONTHLY_DISTRICT_GROWTH = """
WITH monthly AS (
    SELECT left(txn_date, 7) AS month, district, count(*) AS txn_count, sum(amount) AS total
    FROM {view}
    GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN month IS NOT NULL
                   THEN lag(total) OVER (PARTITION BY district, month IS NULL ORDER BY month) END AS previous
    FROM monthly
)
SELECT month, district, txn_count, round(total, 2) AS volume, round(previous, 2) AS previous_volume,
       try_divide(round(total, 2), round(previous, 2)) AS growth_factor
FROM compared
"""


def register_silver(silver: DataFrame, name: str = SILVER_VIEW) -> str:
    """Name silver for SQL in this session; returns the view name."""
    silver.createOrReplaceTempView(name)
    return name


def monthly_district_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's valid volume by month, beside its latest earlier month."""
    view = register_silver(ops.silver_transform(tables.payments(spark, tables_dir)))
    return spark.sql(MONTHLY_DISTRICT_GROWTH.format(view=view))
