"""Declared schemas of the raw tables and the derived layers.

Reading with a declared schema keeps types stable when a file is missing a column or a
producer changes a type, and it lets the Parquet scan skip schema inference.
"""

from pyspark.sql import types as T

PAYMENTS = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("txn_date", T.StringType()),
    T.StructField("txn_time", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("is_merchant", T.BooleanType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]

# Silver adds three derived columns to every payment column.
SILVER = T.StructType(PAYMENTS.fields + [
    T.StructField("amount_band", T.StringType()),
    T.StructField("is_peak_hour", T.BooleanType()),
    T.StructField("fee", T.DoubleType()),
])

TRANSFERS = T.StructType([
    T.StructField("transfer_id", T.LongType()),
    T.StructField("payer_id", T.LongType()),
    T.StructField("payee_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

CORE_LEDGER = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("transfer_id", T.LongType()),
    T.StructField("debit_account", T.LongType()),
    T.StructField("credit_account", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("booked_at", T.TimestampType()),
    T.StructField("entry_state", T.StringType()),
])

WALLETS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("opening_balance", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("home_district", T.StringType()),
])

APP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("device_os", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MENU_ITEM = T.StructType([
    T.StructField("dish", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

# Merchant documents: the fields every business type shares, then the ones that vary by
# type.  A document lacking a field stores null there.
MERCHANT_FIELDS = T.StructType([
    T.StructField("tax_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("merchant_type", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("legal_rep", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("monthly_amount", T.DoubleType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("hours", T.StructType([
        T.StructField("opens", T.StringType()),
        T.StructField("closes", T.StringType()),
    ])),
    T.StructField("accepts_delivery", T.BooleanType()),
    T.StructField("menu", T.ArrayType(MENU_ITEM)),
    T.StructField("table_capacity", T.LongType()),
    T.StructField("employee_count", T.LongType()),
    T.StructField("delivery_platforms", T.ArrayType(T.StringType())),
    T.StructField("featured_products", T.ArrayType(T.StringType())),
    T.StructField("sells_prescription", T.BooleanType()),
    T.StructField("licence_code", T.StringType()),
    T.StructField("vehicle", T.StructType([
        T.StructField("plate", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("seats", T.LongType()),
    ])),
    T.StructField("coverage_zones", T.ArrayType(T.StringType())),
    T.StructField("sectors", T.ArrayType(T.StringType())),
    T.StructField("wholesale_clients", T.LongType()),
    T.StructField("dispatch_zones", T.ArrayType(T.StringType())),
    T.StructField("environment", T.StringType()),
])

# Stored documents carry their id and load batch in front of the fields.
MERCHANTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_batch", T.LongType()),
] + MERCHANT_FIELDS.fields)

MERCHANT_COLUMNS = [f.name for f in MERCHANTS.fields]

MERCHANT_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

INSTANT_TRANSFERS = T.StructType([
    T.StructField("commit_no", T.LongType()),
    T.StructField("payer_id", T.LongType()),
    T.StructField("payee_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("ts", T.TimestampType()),
])

TABLES = {
    "instant_transfers": INSTANT_TRANSFERS,
    "payments": PAYMENTS,
    "transfers": TRANSFERS,
    "core_ledger": CORE_LEDGER,
    "wallets": WALLETS,
    "app_events": APP_EVENTS,
    "merchants": MERCHANTS,
    "merchant_feed": MERCHANT_FEED,
}
