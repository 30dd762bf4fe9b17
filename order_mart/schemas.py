"""Declared shapes of the inputs and of the reporting table.

Every input is a flat table. Keys are ``bigint``, money is ``decimal(12,2)``,
``*_dt`` columns are dates and ``*_ts`` / ``*_time`` columns are zone-less
timestamps. Nothing here is inferred from data: the report's plan is built
against these names and types, and :mod:`order_mart.sources.schema_check`
refuses to start a run whose inputs do not provide them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and Spark type names of the accumulating-snapshot fact table,
# one row per order item and load, in storage order.
FACT_COLUMNS: list[tuple[str, str]] = [
    ("sales_item_key", "bigint"),
    ("order_key", "bigint"),
    ("item_created_at_dt", "date"),
    ("item_updated_at_ts", "timestamp_ntz"),
    ("item_updated_at_dt", "date"),
    ("status", "string"),
    ("last_del_status_dt", "date"),
    ("last_rej_status_dt", "date"),
    ("last_confirm_status_dt", "date"),
    ("mobile_order", "int"),
    ("sla_max_days", "int"),
    ("region_name", "string"),
    ("last_status", "string"),
    ("price", "decimal(12,2)"),
    ("sku", "string"),
    ("url_key", "string"),
    ("seller_key", "bigint"),
    ("seller_name_eg", "string"),
    ("shipping_fees", "decimal(12,2)"),
    ("original_shipping_fees", "decimal(12,2)"),
    ("shipping_by", "string"),
    ("last_status_dt", "date"),
    ("last_actual_status_dt", "date"),
    ("last_actual_dc_status_dt", "date"),
    ("last_dc_status", "string"),
    ("last_dc_status_not_blank", "string"),
    ("last_status_not_blank", "string"),
    ("payment_method", "string"),
    ("seller_commission", "decimal(12,2)"),
    ("discount_amount", "decimal(12,2)"),
    ("sales_item_rules_applied", "string"),
    ("coupon_rule_key", "bigint"),
    ("coupon_code", "string"),
    ("coupon_rule_name", "string"),
    ("coupon_type", "string"),
    ("coupon_rule_discount_amount", "decimal(12,2)"),
    ("coupon_rule_action", "string"),
    ("last_return_status_dt", "date"),
    ("last_can_status_dt", "date"),
    ("last_ready_to_ship_dt", "date"),
    ("last_being_returned_dt", "date"),
    ("last_at_dc_dt", "date"),
    ("first_at_dc_dt", "date"),
    ("last_being_fixed_dt", "date"),
    ("last_refunded_dt", "date"),
    ("last_shipped_dt", "date"),
    ("last_inprogress_dt", "date"),
    ("last_being_exchanged_dt", "date"),
    ("last_dc_canceled_dt", "date"),
    ("last_dc_returned_to_seller_dt", "date"),
    ("last_dc_scheduled_dt", "date"),
    ("last_dc_returned_dt", "date"),
    ("last_c_delivered_dt", "date"),
    ("last_dc_received_dt", "date"),
    ("last_dc_intransit_dt", "date"),
    ("last_dc_rejected_dt", "date"),
    ("last_placed_dt", "date"),
    ("product_key", "bigint"),
    ("owner_name", "string"),
    ("deposit", "decimal(12,2)"),
    ("last_status_reason", "string"),
    ("last_status_sub_reason", "string"),
    ("last_can_status_reason", "string"),
    ("last_can_status_sub_reason", "string"),
    ("last_rej_status_reason", "string"),
    ("last_rej_status_sub_reason", "string"),
    ("last_return_status_reason", "string"),
    ("last_return_status_sub_reason", "string"),
    ("address_region", "string"),
    ("address_city", "string"),
    ("shipping_value", "decimal(12,2)"),
    ("item_value", "decimal(12,2)"),
    ("is_shipping_inclusive", "int"),
    ("parent_item_key", "bigint"),
    ("item_created_at_ts", "timestamp_ntz"),
    ("last_status_time", "timestamp_ntz"),
    ("last_status_agent", "string"),
    ("last_del_status_time", "timestamp_ntz"),
    ("last_del_status_agent", "string"),
    ("last_can_status_time", "timestamp_ntz"),
    ("last_can_status_agent", "string"),
    ("last_rej_status_time", "timestamp_ntz"),
    ("last_rej_status_agent", "string"),
    ("last_return_status_time", "timestamp_ntz"),
    ("last_return_status_agent", "string"),
    ("last_confirm_status_time", "timestamp_ntz"),
    ("last_confirm_status_agent", "string"),
    ("last_ready_to_ship_time", "timestamp_ntz"),
    ("last_ready_to_ship_agent", "string"),
    ("last_being_returned_time", "timestamp_ntz"),
    ("last_being_returned_agent", "string"),
    ("first_at_dc_time", "timestamp_ntz"),
    ("first_at_dc_agent", "string"),
    ("last_shipped_time", "timestamp_ntz"),
    ("last_shipped_agent", "string"),
    ("last_inprogress_time", "timestamp_ntz"),
    ("last_inprogress_agent", "string"),
    ("cod_fees", "decimal(12,2)"),
    ("first_del_status_dt", "date"),
    ("first_del_status_time", "timestamp_ntz"),
    ("first_del_status_agent", "string"),
]

# The lookup tables and the holiday calendar.
LOOKUP_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "retail_app_order_items": [("item_key", "bigint"), ("client_key", "bigint")],
    "retail_app_employees": [("client_key", "bigint"), ("store_key", "bigint")],
    "retail_app_stores": [("store_key", "bigint"), ("store_name", "string")],
    "product": [
        ("product_key", "bigint"),
        ("commercial_cat", "string"),
        ("commercial_sub_cat", "string"),
        ("commercial_sub_sub_cat", "string"),
        ("commercial_material", "string"),
    ],
    "comm_sub_old": [("id", "bigint")],
    "comm_sub": [("sku", "string"), ("sub_start_date", "date"), ("sub_end_date", "date")],
    "public_holidays": [("holiday_date", "date"), ("holiday_name", "string")],
}

FACT_TABLE = "sales_order_item_accum_facts"

# Every input of the report, by table name, in the order the report joins them.
INPUT_COLUMNS: dict[str, list[tuple[str, str]]] = {FACT_TABLE: FACT_COLUMNS, **LOOKUP_COLUMNS}


_SIMPLE_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """The ``DataType`` for a Spark SQL type name such as ``decimal(12,2)``."""
    name = name.strip().lower()
    if name.startswith("decimal(") and name.endswith(")"):
        precision, scale = (int(x) for x in name[len("decimal(") : -1].split(","))
        return T.DecimalType(precision, scale)
    return _SIMPLE_TYPES[name]


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable ``StructType`` from (name, Spark type name) pairs."""
    return T.StructType([T.StructField(name, spark_type(kind), True) for name, kind in columns])


def input_schema(table: str) -> T.StructType:
    """The declared schema of one input table."""
    return struct_of(INPUT_COLUMNS[table])
