"""The stored search index: full rebuild, source deletes, and the refresh lock.

The index table holds one row per searchable store row with its vector,
partitioned like the store by ``app_name`` and ``source_file``; the refresh
stream adds a third partition level, the batch that wrote the rows. Deleting a
source is dropping the same partition folder from the store and the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtrawl.operators.search import INDEX_COLUMNS, search_corpus
from logtrawl.operators.ledger import Ledger
from logtrawl.operators.store import (
    LOAD_COLUMN, ORIGIN_COLUMNS, delete_partitions, for_partitioned_write, path_exists, read_loads, without_removed,
)
from logtrawl.operators.word_model import WordModel, embed_texts
from logtrawl.sources import files

INDEX_SCHEMA = (
    "log_id long, message string, log_level string, component string, embedding array<float>, "
    "app_name string, source_file string"
)
STORE_INDEX_SCHEMA = f"{INDEX_SCHEMA}, origin string, origin_file string, origin_pos long, {LOAD_COLUMN} string"
REFRESH_MARKER = "_refresh_running"


def index_rows(logs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Corpus rows left-joined to their non-null vectors (embedding null when missing)."""
    vec = vectors.filter(F.col("embedding").isNotNull()).select("log_id", "embedding")
    return search_corpus(logs).join(vec, "log_id", "left")


def rebuild_index(logs: DataFrame, vectors: DataFrame, index_path: str) -> dict:
    """Write the whole index; report corpus rows left out for lack of a vector.

    The count is taken with ``observe`` during the write, so the store is read
    once. Returns the observed counts.
    """
    obs = Observation("index_rebuild")
    rows = index_rows(logs, vectors).observe(
        obs,
        F.count(F.lit(1)).alias("corpus_rows"),
        F.count_if(F.col("embedding").isNull()).alias("rows_without_vector"),
    )
    rows = for_partitioned_write(rows.filter(F.col("embedding").isNotNull()).select(*INDEX_COLUMNS), "app_name", "source_file")
    (
        rows.write.mode("overwrite")
        .partitionBy("app_name", "source_file")
        .parquet(index_path)
    )
    return dict(obs.get)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The index with an explicit schema (partition values stay strings)."""
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path).select(*INDEX_COLUMNS)


def index_new_loads(spark: SparkSession, store_path: str, index_path: str, model: WordModel) -> dict:
    """Embed the rows of all loads that the index has not taken in yet, and add them.

    The index keeps a record of the loads it holds. The rest come from the store's
    ledger, so rows already indexed are neither read nor embedded again. Rows are
    written under their load, so a refresh that failed half-way replaces what it
    wrote. Rows without a message or whose message gives no vector are left out;
    the report counts them.
    """
    record = f"{index_path.rstrip('/')}/_taken_in"
    taken = set(files.names(spark, record))
    loads = [load for load in Ledger(spark, store_path).finished_loads() if load not in taken]
    report = {"loads": len(loads), "rows": 0, "rows_without_message": 0, "rows_without_embedding": 0}
    if not loads:
        return report
    set_refresh_marker(spark, index_path, True)
    try:
        counts = Observation("new_loads")
        no_message = F.col("message").isNull()
        # The store has large files beside small ones; dealt by id, every task embeds as many rows.
        found = read_loads(spark, store_path, loads).repartition("log_id")
        rows = embed_texts(found, "message", model).observe(
            counts,
            F.count("*").alias("rows"),
            F.count_if(no_message).alias("rows_without_message"),
            F.count_if(~no_message & F.col("embedding").isNull()).alias("rows_without_embedding"),
        )
        rows = rows.where("embedding is not null").select(*INDEX_COLUMNS, *ORIGIN_COLUMNS, LOAD_COLUMN)
        keys = ("app_name", "source_file")
        write = for_partitioned_write(rows, *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy(*keys, LOAD_COLUMN).parquet(index_path)
        for load in loads:
            files.write_new(spark, f"{record}/{load}", "")
        return report | counts.get
    finally:
        set_refresh_marker(spark, index_path, False)


def read_store_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The index that ``index_new_loads`` keeps, with the origin of each row."""
    rows = without_removed(spark.read.schema(STORE_INDEX_SCHEMA).parquet(index_path), index_path)
    return rows.select(*ORIGIN_COLUMNS, *INDEX_COLUMNS)


def refresh_running(spark: SparkSession, index_path: str) -> bool:
    return path_exists(spark, f"{index_path}/{REFRESH_MARKER}")


def set_refresh_marker(spark: SparkSession, index_path: str, on: bool) -> None:
    """Create or remove the marker that tells deletes a refresh is writing."""
    p, fs = files.locate(spark, f"{index_path}/{REFRESH_MARKER}")
    if on:
        fs.create(p, True).close()
    elif fs.exists(p):
        fs.delete(p, False)


def matched_sources(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested (app_name, source_file) pairs present in the store, with their rows."""
    pairs = requests.select("app_name", "source_file").dropDuplicates()
    inv = store.groupBy("app_name", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    return inv.join(pairs, ["app_name", "source_file"], "inner")


def delete_sources_everywhere(
    spark: SparkSession, store: DataFrame, store_path: str, index_path: str | None, requests: DataFrame
) -> dict:
    """Drop the requested sources from the store and the index.

    Refuses to run while an index refresh is writing. Only the matched pairs
    (at most one per request) reach the driver, to name the folders to drop.
    Returns the sources and rows removed.
    """
    if index_path and refresh_running(spark, index_path):
        raise RuntimeError("an index refresh is writing; run the delete after it finishes")
    matched = matched_sources(store, requests).collect()
    pairs = [(r["app_name"], r["source_file"]) for r in matched]
    removed_store = delete_partitions(spark, store_path, pairs)
    removed_index = delete_partitions(spark, index_path, pairs) if index_path else 0
    return {
        "sources_removed": len(pairs),
        "rows_removed": int(sum(r["rows"] for r in matched)),
        "store_folders_dropped": removed_store,
        "index_folders_dropped": removed_index,
    }
