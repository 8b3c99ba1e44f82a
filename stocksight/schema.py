"""Column layouts for every layer of the inventory warehouse.

The point-of-sale extract lands 37 text columns per store, item and business
date.  Bronze types them and renames them to lower snake case; silver adds
master attributes and consumption averages; gold reshapes them into a star
schema and a reporting mart.  Keeping the names here, once, lets every
operator select in layout order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 37 landed columns, in the landing layout's order.
LANDED_COLUMNS = [
    "Date", "Store_Name", "Store_Code", "Branch_Labels", "SKU", "TYPE", "Category", "NAME",
    "MEASURING_UNIT", "Opening_Balance", "Opening_Cost", "Closing_Balance", "Closing_Cost",
    "Activity", "Yield", "Sales", "Sales_Cost", "Returns", "Returns_Cost", "Voided",
    "Voided_Cost", "Purchase", "Purchase_Cost", "Audit_Variance", "Audit_Variance_Cost",
    "Adjustment", "Adjustment_Cost", "Shrinkage", "Shrinkage_Cost", "Transfer_In",
    "Transfer_In_Cost", "Transfer_Out", "Transfer_Out_Cost", "Housemade", "Housemade_Cost",
    "House_Consumed", "House_Consumed_Cost",
]

# The 27 quantity and cost measures among them (landed as text, typed as double).
MEASURE_COLUMNS = [
    "Opening_Balance", "Opening_Cost", "Closing_Balance", "Closing_Cost", "Yield",
    "Sales", "Sales_Cost", "Returns", "Returns_Cost", "Voided", "Voided_Cost",
    "Purchase", "Purchase_Cost", "Audit_Variance", "Audit_Variance_Cost",
    "Adjustment", "Adjustment_Cost", "Shrinkage", "Shrinkage_Cost",
    "Transfer_In", "Transfer_In_Cost", "Transfer_Out", "Transfer_Out_Cost",
    "Housemade", "Housemade_Cost", "House_Consumed", "House_Consumed_Cost",
]

# The eight text columns that stay text after typing.
TEXT_COLUMNS = [
    "Store_Name", "Store_Code", "Branch_Labels", "TYPE", "Category", "NAME",
    "MEASURING_UNIT", "Activity",
]

# Landed fields that early (flat layout) files did not carry yet.
LATE_FIELDS = ["Yield", "House_Consumed", "House_Consumed_Cost"]

LINEAGE_COLUMNS = ["_source_file", "_load_dt", "_ingested_at"]

LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDED_COLUMNS])

RAW_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields
    + [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_load_dt", T.DateType()),
        T.StructField("_ingested_at", T.TimestampNTZType()),
    ]
)


def snake(name: str) -> str:
    """Landed column name to its typed, lower snake case name."""
    return name.lower()


# Typed bronze names, in landed order.
TYPED_COLUMNS = [snake(c) for c in LANDED_COLUMNS]
TYPED_MEASURES = [snake(c) for c in MEASURE_COLUMNS]
BRONZE_COLUMNS = TYPED_COLUMNS + LINEAGE_COLUMNS
BRONZE_KEY = ["date", "store_name", "sku"]

SKU_TYPE = T.DecimalType(38, 0)

# Master spreadsheets: declared schemas, first column is the join key.
MASTER_SCHEMAS = {
    "outlet_category": T.StructType([
        T.StructField("store_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]),
    "item_category": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("criticality", T.StringType()),
        T.StructField("frozen_ambient", T.StringType()),
        T.StructField("case_size", T.IntegerType()),
    ]),
    "chest_freezer_data": T.StructType([
        T.StructField("item_name", T.StringType()),
        T.StructField("frozen_capacity_in_ltr_for_one_unit", T.DoubleType()),
    ]),
    "freezer_capacity_data": T.StructType([
        T.StructField("outlet_name", T.StringType()),
        T.StructField("available_space_in_ltr", T.DoubleType()),
    ]),
    "store_master_data": T.StructType([
        T.StructField("outlet_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("field_coach", T.StringType()),
        T.StructField("area_coach", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]),
    "indent_cycle_data": T.StructType([
        T.StructField("store_name", T.StringType()),
        T.StructField("last_indent_date", T.DateType()),
        T.StructField("indent_cycle", T.IntegerType()),
    ]),
}

MASTER_NAMES = list(MASTER_SCHEMAS)

# Master attributes that resolved rows carry, in resolved order.
MASTER_ATTRIBUTES = [
    "store_region", "criticality", "frozen_ambient", "case_size",
    "frozen_capacity_in_ltr_for_one_unit", "available_space_in_ltr",
    "outlet_type", "field_coach", "area_coach", "city", "state",
    "last_indent_date", "indent_cycle",
]

RESOLVED_COLUMNS = TYPED_COLUMNS + ["adc_7_days", "adc_28_days"] + MASTER_ATTRIBUTES + LINEAGE_COLUMNS

CONFORMED_COLUMNS = (
    TYPED_COLUMNS + ["adc_7_days", "adc_28_days"] + MASTER_ATTRIBUTES
    + ["date_key", "store_key", "product_key"]
)

# Fact: conformed without descriptive store and date columns.
FACT_DROPPED = [
    "date", "store_name", "store_code", "branch_labels", "name",
    "store_region", "outlet_type", "field_coach", "area_coach",
]
FACT_COLUMNS = [c for c in CONFORMED_COLUMNS if c not in FACT_DROPPED]

# Store names that are spreadsheet artefacts or a retired outlet, not stores.
EXCLUDED_STORE_NAMES = ["Loading...", "#REF!", "Retired Store", "Retired Store\n"]

# Activity types the extract pivots, and the landed column pair each one fills.
ACTIVITY_COLUMNS = {
    "Sales": ("Sales", "Sales_Cost"),
    "Voided": ("Voided", "Voided_Cost"),
    "Purchase": ("Purchase", "Purchase_Cost"),
    "Audit": ("Audit_Variance", "Audit_Variance_Cost"),
    "Adjustment": ("Adjustment", "Adjustment_Cost"),
    "Shrinkage": ("Shrinkage", "Shrinkage_Cost"),
    "Transfer In": ("Transfer_In", "Transfer_In_Cost"),
    "Transfer Out": ("Transfer_Out", "Transfer_Out_Cost"),
}

# Record fields of the point-of-sale API that map to landed text columns.
RECORD_TEXT_FIELDS = {
    "SKU": "skuCode",
    "TYPE": "itemType",
    "Category": "categoryName",
    "NAME": "itemName",
    "MEASURING_UNIT": "measuringUnit",
    "Activity": "activity",
}

# Record fields that map to landed measures directly (not via activities).
RECORD_MEASURE_FIELDS = {
    "Opening_Balance": "openingBalance",
    "Opening_Cost": "openingCost",
    "Closing_Balance": "closingBalance",
    "Closing_Cost": "closingCost",
    "Yield": "Yield",
    "Returns": "Returns",
    "Returns_Cost": "Returns_Cost",
    "Housemade": "Housemade",
    "Housemade_Cost": "Housemade_Cost",
    "House_Consumed": "House_Consumed",
    "House_Consumed_Cost": "House_Consumed_Cost",
}

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("branch", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("last_key_sent", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

DIRECTORY_SCHEMA = T.StructType([
    T.StructField("list_pos", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
])
