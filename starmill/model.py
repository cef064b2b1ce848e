"""The sales warehouse: datasets, dimensions, fact and their rules.

Three landing datasets (daily sales files, customer and product master
extracts) feed a calendar, two type-2 dimensions and one sales fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from starmill.sources.landing import LANDING_CSV
from starmill.specs import (
    SEVERITY_ERROR,
    SEVERITY_WARNING,
    ColumnMask,
    ColumnRule,
    DatasetSpec,
    DimensionLookup,
    FactSpec,
    RowRule,
    Scd2Spec,
    TableRule,
)

# Roles that read personal data in clear.
PII_EXEMPT_ROLES = ("pii_reader", "data_engineer")

SALES_SOURCE = T.StructType(
    [
        T.StructField("sales_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("net_amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("source_system", T.StringType()),
    ]
)

CUSTOMER_SOURCE = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

PRODUCT_SOURCE = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("effective_date", T.DateType()),
    ]
)

# Columns every landed row carries besides its source fields.
LANDING_EXTRA = {
    "sales": [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())],
    "customer": [T.StructField("source_file", T.StringType())],
    "product": [T.StructField("source_file", T.StringType())],
}


def landing_schema(source: T.StructType, dataset: str) -> T.StructType:
    return T.StructType([*source.fields, *LANDING_EXTRA[dataset]])


ALLOWED_PRODUCT_STATUS = ("ACTIVE", "INACTIVE", "DELISTED")

SALES_DATASET = DatasetSpec(
    name="sales_transactions",
    file_format="csv",
    source_schema=SALES_SOURCE,
    columns=(
        ColumnRule("sales_id", ("trim",)),
        ColumnRule("order_date"),
        ColumnRule("customer_id", ("trim",)),
        ColumnRule("product_id", ("trim",)),
        ColumnRule("quantity"),
        ColumnRule("net_amount"),
        ColumnRule("currency", ("trim", "upper")),
        ColumnRule("source_system", ("trim", "upper")),
    ),
    bronze_table="sales_transactions",
    silver_table="sales_transactions",
    rules=(
        RowRule("row_count", severity=SEVERITY_ERROR),
        RowRule("not_null", "sales_id", SEVERITY_ERROR),
        RowRule("not_null", "customer_id", SEVERITY_ERROR),
        RowRule("not_null", "product_id", SEVERITY_ERROR),
        RowRule("not_negative", "net_amount", SEVERITY_WARNING),
    ),
    reader_options={"header": "true", "sep": ",", "dateFormat": "yyyy-MM-dd"},
    file_glob="sales_transactions_*.csv",
)

CUSTOMER_DATASET = DatasetSpec(
    name="customer_master",
    file_format="csv",
    source_schema=CUSTOMER_SOURCE,
    columns=(
        ColumnRule("customer_id", ("trim",)),
        ColumnRule("customer_name", ("trim",)),
        ColumnRule("region", ("trim",)),
        ColumnRule("channel", ("trim",)),
        ColumnRule("email", ("trim",)),
        ColumnRule("last_modified"),
    ),
    bronze_table="customer_master",
    silver_table="customer_master",
    rules=(
        RowRule("row_count", severity=SEVERITY_ERROR),
        RowRule("not_null", "customer_id", SEVERITY_ERROR),
        RowRule("not_null", "customer_name", SEVERITY_WARNING),
    ),
    masks=(ColumnMask("customer_name", "mask_name", PII_EXEMPT_ROLES),),
    reader_options={"header": "true", "sep": ","},
    file_glob="customer_master_*.csv",
)

PRODUCT_DATASET = DatasetSpec(
    name="product_master",
    file_format="json",
    source_schema=PRODUCT_SOURCE,
    columns=(
        ColumnRule("product_id", ("trim",)),
        ColumnRule("product_name", ("trim",)),
        ColumnRule("brand", ("trim",)),
        ColumnRule("category", ("trim",)),
        ColumnRule("status", ("trim", "upper")),
        ColumnRule("effective_date"),
    ),
    bronze_table="product_master",
    silver_table="product_master",
    rules=(
        RowRule("row_count", severity=SEVERITY_ERROR),
        RowRule("not_null", "product_id", SEVERITY_ERROR),
        RowRule("not_null", "product_name", SEVERITY_WARNING),
        RowRule("allowed_values", "status", SEVERITY_WARNING, values=ALLOWED_PRODUCT_STATUS),
    ),
    reader_options={"multiLine": "true"},
    file_glob="product_master_*.json",
)

# Sales files of partners, who name and write things their own way.
PARTNER_SALES_DATASET = DatasetSpec(
    name="partner_sales",
    file_format="csv",
    source_schema=T.StructType([T.StructField(c, T.StringType()) for c in ("txn_no", "sold_on", "cust", "item", "qty", "amount")]),
    columns=(
        ColumnRule("txn_no", ("trim",), "sales_id"),
        ColumnRule("sold_on", (("cast", "date", "dd.MM.yyyy"),), "order_date"),
        ColumnRule("cust", ("trim",), "customer_id"),
        ColumnRule("item", ("trim",), "product_id"),
        ColumnRule("qty", (("cast", "int"),), "quantity"),
        ColumnRule("amount", (("cast", "decimal(18,2)"),), "net_amount"),
        ColumnRule("source_system", constant="PARTNER"),
    ),
    bronze_table="partner_sales",
    silver_table="partner_sales",
    reader_options={**LANDING_CSV, "sep": ";"},
    file_glob="partner_*.csv",
)

# Customer extracts whose columns grow over time: only the first ones are
# declared from the start, and columns without a rule are kept as they come.
GROWING_CUSTOMER_DATASET = DatasetSpec(
    name="customer_history",
    file_format="csv",
    source_schema=T.StructType([T.StructField(c, T.StringType()) for c in ("customer_id", "customer_name", "region")]),
    columns=(
        ColumnRule("customer_id", ("trim",)),
        ColumnRule("customer_name", ("trim",)),
        ColumnRule("region", ("trim",)),
        ColumnRule("channel", ("trim",), optional=True),
    ),
    bronze_table="customer_history",
    silver_table="customer_history",
)

CUSTOMER_DIMENSION = Scd2Spec(
    name="customer",
    target_table="dim_customer",
    natural_key="customer_id",
    surrogate_key="customer_key",
    tracked_columns=("customer_name", "region", "channel"),
    effective_from_column="last_modified",
    tie_break_columns=("last_modified",),
    rules=(
        TableRule("not_null", "customer_key", SEVERITY_ERROR),
        TableRule("not_null", "customer_id", SEVERITY_ERROR),
        TableRule("not_null", "effective_from", SEVERITY_ERROR),
        TableRule("duplicate_key", columns=("customer_id", "effective_from"), severity=SEVERITY_ERROR),
    ),
    masks=(ColumnMask("customer_name", "mask_name", PII_EXEMPT_ROLES),),
)

PRODUCT_DIMENSION = Scd2Spec(
    name="product",
    target_table="dim_product",
    natural_key="product_id",
    surrogate_key="product_key",
    tracked_columns=("product_name", "brand", "category", "status"),
    effective_from_column="effective_date",
    rules=(
        TableRule("not_null", "product_key", SEVERITY_ERROR),
        TableRule("not_null", "product_id", SEVERITY_ERROR),
        TableRule(
            "allowed_values", "status", SEVERITY_WARNING, values=(*ALLOWED_PRODUCT_STATUS, "UNKNOWN")
        ),
        TableRule("duplicate_key", columns=("product_id", "effective_from"), severity=SEVERITY_ERROR),
    ),
)

SALES_FACT = FactSpec(
    target_table="fact_sales",
    bridge_table="late_arriving_dimension_bridge",
    transaction_id_column="sales_id",
    transaction_date_column="order_date",
    hash_columns=("source_system", "sales_id", "order_date"),
    measures=("quantity", "net_amount"),
    degenerate_columns=("currency", "source_system"),
    dimensions=(
        DimensionLookup("customer", "customer_id", "customer_id", "customer_key"),
        DimensionLookup("product", "product_id", "product_id", "product_key"),
    ),
    dedupe_order=("net_amount", "quantity", "customer_id", "product_id", "currency"),
    rules=(
        TableRule("not_null", "transaction_hash", SEVERITY_ERROR),
        TableRule("not_null", "date_key", SEVERITY_ERROR),
        TableRule("not_negative", "net_amount", SEVERITY_WARNING),
        TableRule("zero_check", "quantity", SEVERITY_WARNING),
        TableRule(
            "referential_integrity", "customer_key", SEVERITY_WARNING,
            ref_table="dim_customer", ref_column="customer_key",
        ),
        TableRule(
            "referential_integrity", "product_key", SEVERITY_WARNING,
            ref_table="dim_product", ref_column="product_key",
        ),
    ),
)

# Calendar span of the date dimension.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
CALENDAR_RULES = (
    TableRule("row_count_min", severity=SEVERITY_ERROR, minimum=(CALENDAR_END - CALENDAR_START).days + 1),
    TableRule("not_null", "date_key", SEVERITY_ERROR),
)
