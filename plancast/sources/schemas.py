"""Declared schemas of the four raw planning sources.

* ``deal_records``  -- CRM extracts of closed deals; a deal is extracted again
  when it changes, the latest extract is current.
* ``ledger_lines``  -- ERP budget against actual by unit, month, department and
  cost type; a line may be restated by a later load.
* ``invoice_weeks`` -- weekly invoicing per unit and region.
* ``region_ops``    -- monthly operational metrics per unit and region.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEAL_RECORDS = _schema(
    ("deal_id", StringType()),
    ("entity_id", LongType()),
    ("close_date", DateType()),
    ("region", StringType()),
    ("category", StringType()),
    ("stage", StringType()),
    ("deal_value", DoubleType()),
    ("sales_rep_id", StringType()),
    ("budget_target", DoubleType()),
    ("actual_revenue", DoubleType()),
    ("extracted_at", TimestampType()),
    ("notes", StringType()),
)

LEDGER_LINES = _schema(
    ("entity_id", LongType()),
    ("month", DateType()),
    ("department", StringType()),
    ("cost_type", StringType()),
    ("gl_account", StringType()),
    ("budget", DoubleType()),
    ("actual", DoubleType()),
    ("variance", DoubleType()),
    ("variance_pct", DoubleType()),
    ("loaded_at", TimestampType()),
)

INVOICE_WEEKS = _schema(
    ("entity_id", LongType()),
    ("region", StringType()),
    ("week_start", DateType()),
    ("invoice_count", LongType()),
    ("gross_revenue", DoubleType()),
    ("cogs", DoubleType()),
    ("opex", DoubleType()),
    ("total_cost", DoubleType()),
    ("gross_margin", DoubleType()),
    ("loaded_at", TimestampType()),
)

REGION_OPS = _schema(
    ("entity_id", LongType()),
    ("month", DateType()),
    ("region", StringType()),
    ("invoice_count", LongType()),
    ("avg_invoice_value", DoubleType()),
    ("avg_days_to_pay", DoubleType()),
    ("churn_rate_pct", DoubleType()),
    ("new_customers", LongType()),
    ("support_tickets", LongType()),
    ("loaded_at", TimestampType()),
)

SOURCES: dict[str, StructType] = {
    "deal_records": DEAL_RECORDS,
    "ledger_lines": LEDGER_LINES,
    "invoice_weeks": INVOICE_WEEKS,
    "region_ops": REGION_OPS,
}

# Column holding the period each source row describes.
PERIOD_COLUMN: dict[str, str] = {
    "deal_records": "close_date",
    "ledger_lines": "month",
    "invoice_weeks": "week_start",
    "region_ops": "month",
}

# Column holding the time the row reached the source.
LOAD_COLUMN: dict[str, str] = {
    "deal_records": "extracted_at",
    "ledger_lines": "loaded_at",
    "invoice_weeks": "loaded_at",
    "region_ops": "loaded_at",
}
