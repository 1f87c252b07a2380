"""Proxy endpoints: harvesting from source documents and checking saved lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.endpoints import (
    CHECKABLE_PROTOCOLS,
    endpoint_matches,
    host_of,
    is_endpoint_shape,
)
from ..functions.text import trim_space
from . import html


def text_endpoints(docs: DataFrame) -> DataFrame:
    """Every endpoint-shaped match of each text document, 1-based in order."""
    text = docs.filter((F.col("kind") == "text") & F.col("body").isNotNull())
    return text.select(
        "doc_id", F.posexplode(endpoint_matches("body")).alias("position", "endpoint")
    ).select("doc_id", (F.col("position") + 1).cast("int").alias("position"), "endpoint")


def table_endpoints(docs: DataFrame) -> DataFrame:
    """Distinct endpoints of the endpoint table of each HTML document.

    Each row's first two cells are joined as 'host:port' (decoded, not
    trimmed); the distinct joined values then pass through the endpoint
    pattern, and the distinct matches per document are kept.
    """
    tables = docs.filter((F.col("kind") == "table") & F.col("body").isNotNull())
    rows = html.endpoint_table_rows(tables, ["doc_id"])
    pairs = rows.select("doc_id", F.explode(F.array_distinct("pairs")).alias("pair"))
    return pairs.select("doc_id", F.explode(endpoint_matches("pair")).alias("endpoint")).distinct()


def select_documents(docs: DataFrame, protocol: str) -> DataFrame:
    """Documents tagged exactly with ``protocol``; 'socks' also takes socks4
    and socks5. Selecting no document is an error."""
    wanted = [protocol] + (["socks4", "socks5"] if protocol == "socks" else [])
    chosen = docs.filter(F.col("protocol").isin(*wanted))
    if chosen.select("doc_id").limit(1).count() == 0:
        raise ValueError(f"no source document is tagged with protocol {protocol!r}")
    return chosen


def candidate_endpoints(docs: DataFrame) -> DataFrame:
    """(doc_id, position, endpoint) of text and table documents alike; a
    table document's position is the endpoint's rank in text order."""
    from_tables = table_endpoints(docs).withColumn(
        "position", F.row_number().over(Window.partitionBy("doc_id").orderBy("endpoint")).cast("int")
    )
    return text_endpoints(docs).unionByName(from_tables.select("doc_id", "position", "endpoint"))


def union_endpoints(docs: DataFrame, protocol: str) -> DataFrame:
    return candidate_endpoints(select_documents(docs, protocol))


def check_protocol(protocol: str) -> str:
    if protocol.lower() not in CHECKABLE_PROTOCOLS:
        raise ValueError(f"protocol {protocol!r} is not one of {', '.join(CHECKABLE_PROTOCOLS)}")
    return protocol.lower()


def list_entries(lines: DataFrame) -> DataFrame:
    """Saved list lines, trimmed, blank ones dropped, copies of a line dropped."""
    return (
        lines.dropDuplicates(["list_name", "line_no"])
        .select("list_name", "line_no", trim_space("line").alias("entry"))
        .filter(F.col("entry") != "")
    )


def valid_endpoints(lines: DataFrame, protocol: str) -> DataFrame:
    check_protocol(protocol)
    return list_entries(lines).select(
        "list_name", "line_no", F.col("entry").alias("endpoint"),
        is_endpoint_shape("entry").alias("valid"),
    )


def first_per_host(lines: DataFrame) -> DataFrame:
    """The first entry of each host in each list, by line_no (min over a
    sort key, so a host repeated many times never gathers in one task)."""
    e = list_entries(lines).withColumn("host", host_of("entry"))
    return e.groupBy("list_name", "host").agg(F.min(F.struct("line_no", "entry")).alias("f")).select(
        "list_name", F.col("f.line_no").alias("line_no"), F.col("f.entry").alias("endpoint")
    )


def harvest(docs: DataFrame, protocol: str) -> DataFrame:
    """Valid candidates of the protocol, first per host in (doc_id, position) order."""
    cands = union_endpoints(docs, protocol).filter(is_endpoint_shape("endpoint"))
    return cands.withColumn("host", host_of("endpoint")).groupBy("host").agg(
        F.min(F.struct("doc_id", "position", "endpoint")).alias("f")
    ).select("f.doc_id", "f.position", "f.endpoint")


def yield_by_source(docs: DataFrame) -> DataFrame:
    """Per (source, protocol): documents, failed fetches, candidates, valid
    candidates and distinct valid hosts."""
    per_doc = docs.groupBy("source", "protocol").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("body").isNull(), 1)).alias("n_failed"),
    )
    cands = candidate_endpoints(docs).join(docs.select("doc_id", "source", "protocol"), "doc_id")
    per_cand = cands.withColumn("_valid", is_endpoint_shape("endpoint")).groupBy("source", "protocol").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count(F.when(F.col("_valid"), 1)).alias("n_valid"),
        F.count_distinct(F.when(F.col("_valid"), host_of("endpoint"))).alias("n_hosts"),
    )
    out = per_doc.join(per_cand, ["source", "protocol"], "left")
    return out.select(
        "source", "protocol",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["n_docs", "n_failed", "n_candidates", "n_valid", "n_hosts"]],
    )


def approx_distinct_hosts(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid hosts per stored protocol."""
    cands = candidate_endpoints(docs).join(docs.select("doc_id", "protocol"), "doc_id")
    valid = cands.filter(is_endpoint_shape("endpoint"))
    per = valid.groupBy("protocol").agg(F.approx_count_distinct(host_of("endpoint"), rsd).alias("est_hosts"))
    return docs.select("protocol").distinct().join(per, "protocol", "left").select(
        "protocol", F.coalesce("est_hosts", F.lit(0)).cast("bigint").alias("est_hosts")
    )
