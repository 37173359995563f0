"""Reading the input tables and finding the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Schemas of the input tables. Reading with a declared schema skips the
# footer-inference job and fails loudly if a table's types drift.
SCHEMAS = {
    "log_files": "file_id long, app_name string, file_name string, content string, uploaded_at timestamp_ntz",
    "line_feed": (
        "agent_id long, file_path string, line_offset long, app_name string, raw_line string, "
        "emitted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "parsed_logs": (
        "log_id long, app_name string, timestamp string, log_level string, component string, message string, "
        "source_file string, ingested_at timestamp_ntz"
    ),
    "message_vectors": "log_id long, embedding array<float>, embedded_at timestamp_ntz",
    "search_requests": (
        "query_id long, query string, app_name string, log_level string, component string, "
        "query_vector array<float>, asked_at timestamp_ntz"
    ),
    "model_replies": (
        "reply_id long, query_id long, backend string, attempt int, response string, error string, "
        "replied_at timestamp_ntz"
    ),
    "model_backends": "backend_id long, backend string, priority int, enabled boolean",
    "word_vectors": "word_id long, word string, vector array<float>",
    "canned_replies": "canned_id long, backend string, query string, response string, error string",
    "delete_requests": "request_id long, app_name string, source_file string, requested_at timestamp_ntz",
}
TABLES = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet`` (file or folder)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stores, indexes, quarantine tables and stream checkpoints live below it, so
    every executor and a restarted driver see the same files.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/logtrawl/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder, if not already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")
