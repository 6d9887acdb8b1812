"""Ready-to-run jobs: each takes a session and the folder holding the tables, and returns a DataFrame.

Report parameters are set to the values a daily run uses; the functions in ``tallyspark.plans``
take them as arguments for other runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.merge import path_exists
from tallyspark.plans import backtest, baskets, inventory, lineage, loads, molds, planning, production, supply, usage, valuation, view_graph
from tallyspark.session import work_dir
from tallyspark.sources import exports
from tallyspark.sources.tables import Tables, empty_table, table_path
from tallyspark.streaming import consumption, downtime, streams

# Report date of the scheduled runs (the day after the data's last business day).
REPORT_DATE = dt.date(2026, 7, 1)
# First month that is no longer part of the machines' energy baselines.
ENERGY_BASELINE_END = dt.date(2025, 7, 1)
# First and last day of the replayed reorder rule.
BACKTEST_PERIOD = (dt.date(2025, 7, 1), dt.date(2026, 6, 30))


def stock_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supply.stock_coverage(t.articles, t.bin_stock, t.doc_headers, t.doc_lines, REPORT_DATE)


def stock_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supply.stock_by_warehouse(t.articles, t.bin_stock)


def trailing_consumption(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supply.trailing_consumption(t.doc_headers, t.doc_lines, REPORT_DATE)


def stock_coverage_export(spark: SparkSession, folder: str) -> DataFrame:
    return supply.stock_coverage_export(stock_coverage(spark, folder))


def compliance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return supply.compliance_summary(stock_coverage(spark, folder))


def branch_stock_rebalancing(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supply.branch_stock_rebalancing(t.articles, t.bin_stock, t.doc_headers, t.doc_lines, REPORT_DATE)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supply.demand_forecast(t.doc_headers, t.doc_lines, REPORT_DATE)


def coverage_digest(spark: SparkSession, folder: str) -> DataFrame:
    return supply.coverage_digest(stock_coverage(spark, folder))


def reorder_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return supply.reorder_suggestions(stock_coverage(spark, folder))


def reorder_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return supply.reorder_calendar(stock_coverage(spark, folder), REPORT_DATE)


def coverage_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-light changes between 90 days before the report date and the report date."""
    t = Tables(spark, folder)
    return supply.coverage_status_changes(t.articles, t.bin_stock, t.doc_headers, t.doc_lines,
                                          REPORT_DATE - dt.timedelta(days=90), REPORT_DATE)


def abc_classification(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes over the twelve months before the report date."""
    t = Tables(spark, folder)
    return supply.abc_classification(t.doc_headers, t.doc_lines,
                                     REPORT_DATE.replace(year=REPORT_DATE.year - 1), REPORT_DATE)


def approx_daily_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supply.approx_daily_demand_quantiles(t.doc_headers, t.doc_lines)


# ----------------------------------------------------------------------------- inventory

# Month of the movement report and period of the latest-movement report.
MOVEMENT_YEAR, MOVEMENT_MONTH = 2026, 6
MOVEMENT_PERIOD = (dt.date(2023, 1, 1), REPORT_DATE)
# Years of the costed production receipts.
RECEIPT_YEARS = (2025, 2026)
# Tables whose presence and size the census reports; the last is not part of the data set.
CENSUS_TABLES = ("articles", "bin_stock", "doc_headers", "doc_lines", "stock_ledger", "stock_transfers")


def current_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.current_stock(t.bin_stock, t.articles, t.doc_headers, t.doc_lines)


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.stock_movements(t.doc_headers, t.doc_lines, MOVEMENT_YEAR, MOVEMENT_MONTH)


def latest_movements(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.latest_movements(t.doc_headers, t.doc_lines, t.articles, *MOVEMENT_PERIOD)


def monthly_item_flow(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.monthly_item_flow(t.doc_headers, t.doc_lines)


def work_order_receipts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.work_order_receipts(t.doc_headers, t.doc_lines, t.stock_ledger, t.articles,
                                         RECEIPT_YEARS)


def receipt_cost_variance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.receipt_cost_variance(
        inventory.work_order_receipts(t.doc_headers, t.doc_lines, t.stock_ledger, t.articles))


def production_receipts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.production_receipts(t.doc_headers, t.doc_lines, t.articles, t.work_orders)


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.table_census(spark, CENSUS_TABLES, folder)


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.stock_reconciliation(t.bin_stock, t.stock_ledger)


def slow_moving_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.slow_moving_stock(t.bin_stock, t.stock_ledger, REPORT_DATE)


def negative_stock_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.negative_stock_check(t.bin_stock, t.stock_ledger)


def ledger_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.ledger_running_balance(t.stock_ledger)


def fifo_stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.fifo_stock_ageing(t.bin_stock, t.stock_ledger, REPORT_DATE)


def items_delivered_together(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return baskets.items_delivered_together(t.doc_headers, t.doc_lines)


def reorder_policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return backtest.reorder_policy_backtest(t.articles, t.doc_headers, t.doc_lines, *BACKTEST_PERIOD)


def transfer_flow(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.transfer_flow(Tables(spark, folder).transfer_postings)


def late_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inventory.late_documents(t.doc_headers)


# First and last month of the valuation kept by month.
VALUED_MONTHS = (dt.date(2025, 7, 1), dt.date(2026, 6, 1))


def stock_value_by_level(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return valuation.stock_value_by_level(t.bin_stock, t.articles)


def fifo_issue_cost(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.fifo_issue_cost(Tables(spark, folder).stock_ledger)


def month_end_stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loads.month_end_stock_valuation(t.bin_stock, t.stock_ledger, t.transfer_postings, *VALUED_MONTHS,
                                           output_root(spark, "month_end_stock_valuation", folder))


# ----------------------------------------------------------------------------- plans for reorders


def material_requirements_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The plan; suggested items that no work order ever received are listed beside it, by report date."""
    t = Tables(spark, folder)
    root = output_root(spark, "material_requirements_plan", folder)
    suggestions = reorder_suggestions(spark, folder).checkpoint()
    loads.replace_partitions(planning.never_produced(suggestions, t.doc_headers, t.doc_lines), os.path.join(root, "never_produced"),
                             "report_date", [REPORT_DATE.isoformat()])
    return planning.material_requirements_plan(suggestions, t.doc_headers, t.doc_lines, t.bin_stock)


def mold_capacity_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The plan; suggested items that no mold has made are listed beside it, by report date."""
    t = Tables(spark, folder)
    root = output_root(spark, "mold_capacity_plan", folder)
    suggestions = reorder_suggestions(spark, folder).checkpoint()
    loads.replace_partitions(planning.without_mold(suggestions, t.work_orders), os.path.join(root, "without_mold"),
                             "report_date", [REPORT_DATE.isoformat()])
    return planning.mold_capacity_plan(suggestions, t.work_orders, t.shop_events)


# ----------------------------------------------------------------------------- molds

# Year checked by the cycle-time validation reports.
CYCLE_CHECK_YEAR = 2026


def mold_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return molds.mold_performance(t.fixed_assets, t.work_orders, t.shop_events)


def mold_performance_timed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return molds.mold_performance_timed(t.fixed_assets, t.work_orders, t.shop_events)


def mold_performance_by_order(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return molds.mold_performance_by_order(t.fixed_assets, t.work_orders, t.shop_events)


def mold_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return molds.mold_failure_rate(t.work_orders, t.shop_events)


def orders_without_timings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return molds.orders_without_timings(t.work_orders, t.shop_events)


def zero_cycle_orders(spark: SparkSession, folder: str) -> DataFrame:
    return molds.zero_cycle_orders(mold_performance_by_order(spark, folder), CYCLE_CHECK_YEAR)


def positive_cycle_molds(spark: SparkSession, folder: str) -> DataFrame:
    return molds.positive_cycle_molds(mold_performance(spark, folder), CYCLE_CHECK_YEAR)


def cycle_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return molds.cycle_reconciliation(t.fixed_assets, t.work_orders, t.shop_events, CYCLE_CHECK_YEAR)


def cycle_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return molds.cycle_completeness(mold_performance_by_order(spark, folder))


def mold_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return molds.mold_key_mismatches(t.fixed_assets, t.work_orders)


def mold_cycle_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return molds.mold_cycle_deviation(mold_performance(spark, folder))


def mold_cycle_shifts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return molds.mold_cycle_shifts(t.work_orders, t.shop_events)


# ----------------------------------------------------------------------------- production


def kg_processed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return production.kg_processed(t.work_orders, t.articles, t.doc_lines)


def kg_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    return production.kg_by_department_month(kg_processed(spark, folder))


def energy_per_kg(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per kilogram by machine and month; energy stays NULL while the folder holds no
    ``energy_readings`` table."""
    t = Tables(spark, folder)
    readings = (t.energy_readings if path_exists(spark, table_path(folder, "energy_readings"))
                else empty_table(spark, "energy_readings"))
    return production.energy_per_kg(kg_processed(spark, folder), readings)


def energy_baseline(spark: SparkSession, folder: str) -> DataFrame:
    readings = (Tables(spark, folder).energy_readings if path_exists(spark, table_path(folder, "energy_readings"))
                else empty_table(spark, "energy_readings"))
    return production.energy_baseline(kg_processed(spark, folder), readings, ENERGY_BASELINE_END)


def work_order_material_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return production.work_order_material_balance(t.work_orders, t.doc_headers, t.doc_lines, t.articles)


def receipt_position_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return production.receipt_position_reconciliation(t.work_orders, t.doc_headers, t.doc_lines)


# ----------------------------------------------------------------------------- users and licences


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    return usage.active_users(Tables(spark, folder).erp_users, REPORT_DATE)


def locked_users(spark: SparkSession, folder: str) -> DataFrame:
    return usage.locked_users(Tables(spark, folder).erp_users, REPORT_DATE)


def license_summary(spark: SparkSession, folder: str) -> DataFrame:
    return usage.license_summary(Tables(spark, folder).erp_users)


def user_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.user_session_stats(t.erp_users, t.login_log, REPORT_DATE)


def user_activity_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return usage.user_activity_buckets(Tables(spark, folder).erp_users, REPORT_DATE)


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.top_users(t.erp_users, t.login_log, REPORT_DATE)


def unused_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return usage.unused_licenses(Tables(spark, folder).erp_users, REPORT_DATE)


def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return usage.login_sessions(Tables(spark, folder).login_log)


def peak_concurrent_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return usage.peak_concurrent_users(t.login_log, t.erp_users)


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return usage.approx_monthly_active_users(Tables(spark, folder).login_log)


# ----------------------------------------------------------------------------- catalog

# Schema holding the site's reporting views, and the saved-query categories the area report covers.
VIEW_SCHEMA = "SBO_PLANTA"
QUERY_CATEGORIES = ("Produccion", "Inventario", "Calidad", "Sistema")


def classify_saved_queries(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.classify_saved_queries(Tables(spark, folder).catalog_objects, QUERY_CATEGORIES)


def view_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.view_lineage(Tables(spark, folder).catalog_objects, VIEW_SCHEMA)


def views_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.views_per_area(Tables(spark, folder).catalog_objects, VIEW_SCHEMA)


def views_using_tables(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.views_using_tables(Tables(spark, folder).catalog_objects, VIEW_SCHEMA)


def view_dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.view_dependency_closure(Tables(spark, folder).catalog_objects)


def tables_referenced_by_queries(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.tables_referenced_by_queries(Tables(spark, folder).catalog_objects)


def duplicate_query_texts(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.duplicate_query_texts(Tables(spark, folder).catalog_objects)


def orphan_views(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.orphan_views(Tables(spark, folder).catalog_objects)


# Time of the catalog load that the impact report looks back to.
CATALOG_LOADED = dt.datetime(2026, 1, 1)


def catalog_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    impact = view_graph.catalog_change_impact(Tables(spark, folder).catalog_objects, CATALOG_LOADED)
    return loads.record_changed_objects(impact, CATALOG_LOADED, output_root(spark, "catalog_change_impact", folder))


def view_rebuild_order(spark: SparkSession, folder: str) -> DataFrame:
    return view_graph.view_rebuild_order(Tables(spark, folder).catalog_objects)


# ----------------------------------------------------------------------------- loads and exports


def output_root(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job that keeps tables writes them: below the session's work folder, one folder per
    job and source folder, so runs over different sources never mix."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return work_dir(spark, job, tag)


def read_delimited_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_delimited_export(Tables(spark, folder).export_lines)


def repair_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return exports.repair_split_rows(read_delimited_export(spark, folder))


def coerce_export_columns(spark: SparkSession, folder: str) -> DataFrame:
    return exports.coerce_export_columns(repair_split_rows(spark, folder))


def export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_file_summary(Tables(spark, folder).export_lines)


def ingest_stock_export(spark: SparkSession, folder: str) -> DataFrame:
    return loads.ingest_stock_export(Tables(spark, folder).export_lines,
                                     output_root(spark, "ingest_stock_export", folder))


def merge_document_headers(spark: SparkSession, folder: str) -> DataFrame:
    return loads.merge_document_headers(Tables(spark, folder).doc_headers,
                                        output_root(spark, "merge_document_headers", folder))


def load_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loads.load_document_lines(t.doc_lines, t.doc_headers, t.articles,
                                     output_root(spark, "load_document_lines", folder))


def load_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_stock_ledger(Tables(spark, folder).stock_ledger,
                                   output_root(spark, "load_stock_ledger", folder))


def catalog_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    return loads.catalog_snapshot_load(Tables(spark, folder).catalog_objects,
                                       output_root(spark, "catalog_snapshot_load", folder))


def quarantine_shop_events(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loads.quarantine_shop_events(t.shop_events, t.work_orders,
                                        output_root(spark, "quarantine_shop_events", folder))


def daily_stock_alert_run(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loads.daily_stock_alert_run(t.articles, t.bin_stock, t.doc_headers, t.doc_lines, REPORT_DATE,
                                       output_root(spark, "daily_stock_alert_run", folder))


# ----------------------------------------------------------------------------- streams


def stream_ledger_balances(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_ledger_balances(spark, folder, output_root(spark, "stream_ledger_balances", folder))


def ingest_shop_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.ingest_shop_events_stream(spark, folder, output_root(spark, "ingest_shop_events_stream", folder))


def ingest_login_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.ingest_login_stream(spark, folder, output_root(spark, "ingest_login_stream", folder))


def incremental_consumption_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.incremental_consumption_refresh(
        spark, folder, output_root(spark, "incremental_consumption_refresh", folder), REPORT_DATE)


def machine_downtime_stream(spark: SparkSession, folder: str) -> DataFrame:
    return downtime.machine_downtime_stream(spark, folder, output_root(spark, "machine_downtime_stream", folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return usage.rolling_active_users(Tables(spark, folder).login_log, output_root(spark, "rolling_active_users", folder))
