"""Typed readers for the ERP and shop-floor tables.

Every input has a declared schema, so a scan never infers types and a column that drifts in type
fails at read time instead of deep inside a report. Tables are stored as Parquet, one folder or
file per table named ``<table>.parquet`` below a common folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, in Spark DDL, of the tables the reports read.
SCHEMAS: dict[str, str] = {
    "fixed_assets": (
        "asset_code string, shop_code string, maintenance_code string, resource_type string, "
        "description string, life_months int, remaining_months int, remaining_days int, "
        "depreciation_count int, origin string, brand string, model string, serial string"),
    "erp_users": (
        "user_id bigint, user_code string, user_name string, license_code string, superuser string, "
        "locked string, created date, last_login date, last_logout date"),
    "articles": (
        "item_code string, item_name string, secondary_code string, group_code int, group_name string, "
        "lead_time int, min_level decimal(18,6), weight_g decimal(18,6), stock_unit string, "
        "sales_unit string, last_purchase_price decimal(18,6), watched string, watch_customer string, "
        "target_days int, updated_at timestamp_ntz"),
    "bin_stock": (
        "item_code string, warehouse string, warehouse_name string, on_hand decimal(18,6), "
        "committed decimal(18,6), on_order decimal(18,6), avg_price decimal(18,6), "
        "stock_value decimal(18,6), snapshot_at timestamp_ntz"),
    "doc_headers": (
        "doc_id bigint, obj_type int, doc_num bigint, series int, doc_date date, canceled string, "
        "doc_status string, indicator string, partner_code string, partner_name string, comments string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"),
    "doc_lines": (
        "doc_id bigint, line_num int, obj_type int, item_code string, warehouse string, "
        "quantity decimal(18,6), price decimal(18,6), line_total decimal(18,6), open_qty decimal(18,6), "
        "base_type int, base_id bigint, base_ref string, work_order bigint, position_no int, "
        "machine_code string, branch string, area string, department string, machine string"),
    "transfer_postings": (
        "trans_seq bigint, transfer_id bigint, line_num bigint, item_code string, warehouse string, "
        "doc_date date, in_qty decimal(18,6), out_qty decimal(18,6), created_at timestamp_ntz"),
    "stock_ledger": (
        "trans_seq bigint, trans_type int, base_ref string, line_num int, item_code string, "
        "warehouse string, doc_date date, calc_price decimal(18,6), in_qty decimal(18,6), "
        "out_qty decimal(18,6), created_at timestamp_ntz"),
    "work_orders": (
        "work_order bigint, doc_num bigint, mold_code string, area string, start_date date, "
        "status string, std_cavities int, usable_cavities int, std_cycle decimal(18,6), "
        "positions array<struct<position_no: int, item_code: string, produced_qty: decimal(18,6), "
        "closed: string, closed_at: timestamp_ntz, resources: array<string>>>"),
    "shop_events": (
        "event_id bigint, work_order bigint, event_kind string, event_ts timestamp_ntz, "
        "ingest_ts timestamp_ntz, reason string, cycle decimal(18,6), cavities int, machine string"),
    "login_log": (
        "user_code string, action string, session_ts timestamp_ntz, session_date date, "
        "workstation string, client_version string"),
    "catalog_objects": (
        "object_id bigint, object_kind string, schema_name string, object_name string, category_id int, "
        "category_name string, object_text string, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "dependencies array<struct<base_schema: string, base_name: string, base_type: string>>"),
    "export_lines": "file_name string, line_no bigint, raw binary",
    # Metered energy per machine and day; optional, read only by the energy-per-kilogram report.
    "energy_readings": "reading_id bigint, machine string, day date, kwh decimal(18,6)",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A table with no rows and the declared schema, for an optional input that is absent."""
    return spark.createDataFrame([], SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections reach the Parquet scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).doc_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
