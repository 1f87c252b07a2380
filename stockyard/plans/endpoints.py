"""Proxy list jobs over fetched source documents and saved list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import endpoints as ep
from ..operators.merge import global_row_number
from ..session import state_dir
from ..sources import store
from ..sources.tables import Tables
from .defaults import PROTOCOL


def extract_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every endpoint-shaped match in each plain-text source document, in order."""
    return ep.text_endpoints(Tables(spark, data_dir).endpoint_docs)


def table_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host:port pairs of the endpoint table of each HTML source document."""
    return ep.table_endpoints(Tables(spark, data_dir).endpoint_docs)


def union_endpoints(spark: SparkSession, data_dir: str, protocol: str = PROTOCOL) -> DataFrame:
    """All candidate endpoints of the documents tagged with a protocol."""
    return ep.union_endpoints(Tables(spark, data_dir).endpoint_docs, protocol)


def valid_endpoints(spark: SparkSession, data_dir: str, protocol: str = PROTOCOL) -> DataFrame:
    """The shape check of every saved proxy list entry."""
    return ep.valid_endpoints(Tables(spark, data_dir).proxy_lines, protocol)


def first_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per host of each saved list: the first in file order."""
    return ep.first_per_host(Tables(spark, data_dir).proxy_lines)


def write_proxy_lists(entries: DataFrame, root: str) -> str:
    """Write each list as one entry per line, as a new version under ``root``
    (``<version>/list_name=<name>/part-*``); see ``store.write_lines``."""
    path = store.new_version_path(root)
    (
        entries.repartitionByRange("list_name", "line_no")
        .sortWithinPartitions("list_name", "line_no")
        .select("list_name", "entry")
        .write.mode("errorifexists")
        .partitionBy("list_name")
        .text(path)
    )
    return path


def proxy_list_entries(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Trimmed entries of the saved lists; the lists are written back as a new version."""
    entries = ep.list_entries(Tables(spark, data_dir).proxy_lines)
    write_proxy_lists(entries, out_root or state_dir(spark, "proxy-lists"))
    return entries


def refresh_proxy_list(spark: SparkSession, data_dir: str, protocol: str = PROTOCOL,
                       out_root: str | None = None) -> DataFrame:
    """Harvest, shape-check and de-duplicate endpoints of a protocol, then write
    the list (one endpoint per line, in order) as the new current version,
    superseding the previous one."""
    kept = ep.harvest(Tables(spark, data_dir).endpoint_docs, protocol)
    ranked = global_row_number(kept, ["doc_id", "position"], "position_rank").select(
        F.col("position_rank").cast("bigint").alias("position"), "endpoint"
    )
    ranked = store.materialize(ranked, "proxy-list-ranked")
    store.write_lines(ranked.orderBy("position"), "endpoint",
                      out_root or state_dir(spark, f"proxy-list-{protocol}"))
    return ranked


def endpoint_yield_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, failures, candidates, valid candidates and hosts per source and protocol."""
    return ep.yield_by_source(Tables(spark, data_dir).endpoint_docs)


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct valid hosts per protocol (HyperLogLog++)."""
    return ep.approx_distinct_hosts(Tables(spark, data_dir).endpoint_docs)


# Reference SQL (DuckDB, tables as views under their names).

_ENTRIES = """
(SELECT list_name, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS entry
 FROM (SELECT DISTINCT list_name, line_no, line FROM proxy_lines))
"""

PROXY_LIST_ENTRIES_SQL = f"""
SELECT list_name, line_no, entry FROM {_ENTRIES} WHERE entry <> ''
"""

VALID_ENDPOINTS_SQL = f"""
SELECT list_name, line_no, entry AS endpoint,
       regexp_full_match(entry, '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}(:[0-9]{{1,5}})?') AS valid
FROM {_ENTRIES} WHERE entry <> ''
"""

FIRST_PER_HOST_SQL = f"""
SELECT list_name, line_no, entry AS endpoint FROM (
  SELECT *, row_number() OVER (PARTITION BY list_name, split_part(entry, ':', 1) ORDER BY line_no) AS rn
  FROM {_ENTRIES} WHERE entry <> '')
WHERE rn = 1
"""

EXTRACT_ENDPOINTS_SQL = """
SELECT doc_id, CAST(i AS INTEGER) AS position, m[i] AS endpoint
FROM (SELECT doc_id, regexp_extract_all(body, '[0-9]{1,3}(?:\\.[0-9]{1,3}){3}(?::[0-9]{1,5})?') AS m
      FROM endpoint_docs WHERE kind = 'text' AND body IS NOT NULL),
     LATERAL (SELECT unnest(generate_series(1, len(m))) AS i)
"""
