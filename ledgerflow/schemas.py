"""Declared schemas of every input and output table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the drinks export and of the ledger of billed drinks, all text.
DRINK_COLUMNS = (
    "first_name", "last_name", "purchased_at", "product",
    "quantity", "amount", "paid_status", "note",
)
# Columns of the court export and of the court ledger, all text.
COURT_COLUMNS = (
    "play_date", "start_time", "end_time", "players",
    "duration", "amount", "paid_status", "court",
)
# Columns of the member roster, all text.
ROSTER_COLUMNS = (
    "first_name", "last_name", "gender", "postcode", "phone", "mobile", "email",
    "street", "city", "payment_type", "iban", "bic", "mandate",
)

PAYER = ("first_name", "last_name")


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CONTACTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("family_name", T.StringType()),
    T.StructField("primary_email", T.StringType()),
    T.StructField("salutation", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("iban", T.StringType()),
    T.StructField("method_of_payment", T.IntegerType()),
    T.StructField("is_company", T.BooleanType()),
    T.StructField("groups", T.ArrayType(T.StringType())),
])

CONTACT_GROUPS = T.StructType([
    T.StructField("group_id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("url", T.StringType()),
])

ISSUED_INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType(), False),
    T.StructField("inv_number", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("contact_id", T.LongType()),
    T.StructField("total_price", T.DecimalType(18, 2)),
    T.StructField("kind", T.StringType()),
])

ITEM = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(28, 2)),
    T.StructField("description", T.StringType()),
    T.StructField("tax_rate", T.DecimalType(5, 2)),
    T.StructField("tax_name", T.StringType()),
    T.StructField("billing_account", T.StringType()),
])

INVOICE_OUTBOX = T.StructType([
    T.StructField("inv_number", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("contact_id", T.LongType()),
    T.StructField("related_address", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("payment_information", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("selection_acc", T.LongType()),
    T.StructField("total_price", T.DecimalType(28, 2)),
    T.StructField("items", T.ArrayType(ITEM)),
])

# Flat invoice rows of a committed run, with the payer's names.
INVOICES = T.StructType([
    T.StructField("inv_number", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("contact_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("payment_information", T.StringType()),
    T.StructField("total_price", T.DecimalType(28, 2)),
    T.StructField("item_count", T.IntegerType()),
])

# The club's log of earlier runs, and what those runs wrote.
BILLING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])
RUN_INVOICES = T.StructType([T.StructField("run_id", T.LongType()), *INVOICES.fields])

CONTACT_OUTBOX = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "first_name", "family_name", "primary_email", "private_email", "salutation",
        "street", "city", "zip", "mobile_phone", "private_phone", "iban", "bic",
        "sepa_mandate",
    )]
    + [T.StructField(c, T.IntegerType()) for c in (
        "method_of_payment", "preferred_email_field", "preferred_communication_way",
    )]
    + [
        T.StructField("is_company", T.BooleanType()),
        T.StructField("groups", T.ArrayType(T.StringType())),
    ]
)

# Guest records as earlier onboarding runs of the log wrote them.
RUN_CONTACTS = T.StructType([T.StructField("run_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in (
    "first_name", "family_name", "zip", "primary_email", "salutation", "street", "city", "mobile_phone",
    "private_phone", "iban", "bic", "sepa_mandate",
)] + [T.StructField("method_of_payment", T.IntegerType()), T.StructField("groups", T.ArrayType(T.StringType()))])

REJECTS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("detail", T.StringType()),
])

# Typed drinks rows (the export after parsing).
DRINK_ROWS = T.StructType([
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("purchased_at", T.TimestampNTZType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("paid_status", T.StringType()),
    T.StructField("note", T.StringType()),
])

OPEN_BALANCES = T.StructType([
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("open_amount", T.DecimalType(28, 2)),
    T.StructField("open_lines", T.LongType()),
    T.StructField("open_quantity", T.LongType()),
    T.StructField("first_purchase", T.TimestampNTZType()),
    T.StructField("last_purchase", T.TimestampNTZType()),
])
