"""Fixed schemas of the raw sheets and the raw-header to column-name maps."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

# Orders sheet: raw header as typed in the sheet -> column name of the raw table.
ORDER_HEADERS = {
    "Order ID": "order_id",
    "Date of Order": "date_of_order",
    "Day of the Week": "day_of_week",
    "Customer Name": "customer_name",
    "Rider Name": "rider_name",
    "Order Area/Location": "order_area",
    "Station": "station",
    "Order Type": "order_type",
    "Comments": "comments",
    "Referral Code": "referral_code",
    "Cost Price (Per kg/liter)": "cost_price",
    "Selling Price (Per kg/Liter)": "selling_price",
    "Litre/Kg Sold": "litre_kg_sold",
    "Delivery Cost (how much we paid to the Rider)": "delivery_cost",
    "Delivery Fee (Amount we Collected from the customer)": "delivery_fee",
    "Revenue (Total Customer Payment)": "total_payment",
    "COGS(naira)": "cogs",
    "Order Time": "order_time",
    "Fulfillment Start Time": "fulfillment_start_time",
    "Order Completion Time": "order_completion_time",
}

# Targets sheet: raw header -> column name.
TARGET_HEADERS = {
    "Period": "period",
    "Period Type": "period_type",
    "Target GMV": "target_gmv",
    "Target Revenue": "target_revenue",
    "Target Profit": "target_profit",
    "Target Orders": "target_orders",
    "Target Delivery Cost": "target_delivery_cost",
    "Notes": "notes",
}

ORDER_TEXT_COLUMNS = list(ORDER_HEADERS.values())
TARGET_TEXT_COLUMNS = [c for c in TARGET_HEADERS.values() if c != "notes"]


def _text_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField("sheet_row", LongType(), False)]
        + [StructField(c, StringType(), True) for c in columns]
    )


ORDER_ENTRIES_SCHEMA = _text_schema(ORDER_TEXT_COLUMNS)
TARGET_ENTRIES_SCHEMA = _text_schema(TARGET_TEXT_COLUMNS)

RIDER_ALIASES_SCHEMA = StructType(
    [StructField("spelling", StringType(), False), StructField("rider", StringType(), False)]
)

TARGET_EXPORTS_SCHEMA = StructType(
    [
        StructField("export_id", LongType(), False),
        StructField("exported_at", TimestampNTZType(), False),
        StructField("file_name", StringType(), False),
        StructField("body", StringType(), False),
    ]
)
