"""Reference SQL (DuckDB dialect) stating what a registered job returns, one file per job.

Each file is a single SELECT over the tables registered as views under their own names. The SQL
is deliberately naive -- plain joins, window ranking, integer arithmetic where rounding matters --
so that it checks the Spark plans, which are written for scale, against a direct statement of the
result.
"""

from __future__ import annotations

from importlib import resources

TABLES = ["fixed_assets", "erp_users", "articles", "bin_stock", "doc_headers", "doc_lines", "stock_ledger",
          "work_orders", "shop_events", "login_log", "catalog_objects", "export_lines", "energy_readings",
          "transfer_postings"]


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
