"""Triage of search hits: severity grades, display order, pages and counts.

Every step is keyed by the search (``query_id`` by default). A search holds at
most ``k`` hits, so each per-search window is small; all windows share the
same partitioning on the key, so Spark shuffles once for the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrawl.functions import exprs as X
from logtrawl.functions import patterns as P


def classify_severity(df: DataFrame, message: str = "message") -> DataFrame:
    """Adds ``severity`` and ``severity_rank`` from keywords in the message."""
    sev, rank = X.severity(message)
    return df.withColumn("severity", sev).withColumn("severity_rank", rank)


def rank_by_severity(hits: DataFrame, by: str = "query_id", rank: str = "rank") -> DataFrame:
    """Adds ``position``: Critical first, then High, Medium, Low; search rank within a grade."""
    if "severity_rank" not in hits.columns:
        hits = classify_severity(hits)
    w = Window.partitionBy(by).orderBy(F.col("severity_rank").asc(), F.col(rank).asc())
    return hits.withColumn("position", F.row_number().over(w))


def paginate(ranked: DataFrame, page_size: int = P.PAGE_SIZE, by: str = "query_id") -> DataFrame:
    """Adds page, page_count, hit_count, first_row and last_row to each ordered hit."""
    hit_count = F.count(F.lit(1)).over(Window.partitionBy(by))
    page = ((F.col("position") - 1) / page_size).cast("int") + 1
    return (
        ranked.withColumn("hit_count", hit_count)
        .withColumn("page", page)
        .withColumn("page_count", F.greatest(F.lit(1), F.ceil(F.col("hit_count") / page_size)).cast("int"))
        .withColumn("first_row", ((F.col("page") - 1) * page_size + 1).cast("int"))
        .withColumn("last_row", F.least(F.col("page") * page_size, F.col("hit_count")).cast("int"))
    )


def severity_breakdown(ranked: DataFrame, by: str = "query_id") -> DataFrame:
    """Hits per key and grade; grades without hits give no row."""
    return ranked.groupBy(by, "severity", "severity_rank").agg(F.count(F.lit(1)).alias("hit_count"))
