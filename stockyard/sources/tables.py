"""Explicit schemas of the stored and landed tables, and their readers.

Tables are read with a fixed schema (never inferred), so a landed file with a
drifting column type fails loudly instead of silently changing a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Metric columns of the wide yearly-facts table, in stored order.
METRIC_COLUMNS = [
    "sales", "expenses", "operating_profit", "opm", "other_income", "interest",
    "depreciation", "profit_before_tax", "tax", "net_profit", "eps_in_rs",
    "dividend_payout", "equity_capital", "reserves", "borrowings",
    "other_liabilities", "total_liabilities", "fixed_assets", "cwip",
    "investments", "other_assets", "total_assets", "cash_from_operating_activity",
    "cash_from_investing_activity", "cash_from_financing_activity",
    "net_cash_flow", "debtor_days", "inventory_days", "days_payable",
    "cash_conversion_cycle", "working_capital_days", "roce", "promoters", "fiis",
    "diis", "government", "public", "no_of_shareholders",
]


def _schema(ddl: str) -> str:
    return ddl


# Schemas as DDL strings; ``spark.read.schema`` accepts them directly.
SCHEMAS: dict[str, str] = {
    "market_indexes": _schema(
        "index_id INT, name STRING, link STRING, linktype STRING, country STRING, modifiedon DATE"
    ),
    "stock_master": _schema(
        "stock_id BIGINT, index_id INT, symbol STRING, name STRING, date_of_listing DATE, "
        "isin_number STRING, sector STRING, industry STRING, about STRING"
    ),
    "listing_lines": _schema(
        "index_id INT, file_name STRING, line_no INT, line STRING, landed_at TIMESTAMP_NTZ"
    ),
    "page_snapshots": _schema("stock_id BIGINT, html STRING, modifiedon DATE"),
    "fetch_responses": _schema(
        "stock_id BIGINT, basis STRING, url STRING, status INT, html STRING, "
        "fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ"
    ),
    "refresh_requests": _schema("request_id BIGINT, run_day DATE, index_id INT, stock_id BIGINT"),
    "search_results": _schema("query STRING, body STRING, fetched_at TIMESTAMP_NTZ"),
    "yearly_financials": _schema(
        "stock_id BIGINT, year INT, " + ", ".join(f"{m} DOUBLE" for m in METRIC_COLUMNS)
    ),
    "endpoint_docs": _schema(
        "doc_id BIGINT, source STRING, protocol STRING, kind STRING, "
        "fetched_at TIMESTAMP_NTZ, body STRING"
    ),
    "proxy_lines": _schema("list_name STRING, line_no INT, line STRING"),
}

# Long form of the yearly facts; the two flags say where a value came from.
FACTS_LONG_SCHEMA = _schema(
    "stock_id BIGINT, year INT, metric STRING, value DOUBLE, is_filled BOOLEAN, is_ttm BOOLEAN"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
