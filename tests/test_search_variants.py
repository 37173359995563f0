import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F
from logtrawl.operators import search as S
from logtrawl.plans import search_jobs


def test_approx_search_recall_and_exact_scores(spark, sf01):
    index = search_jobs.search_index(spark, sf01)
    searches = search_jobs.searches(spark, sf01)
    exact = S.search_logs(index, searches).select("query_id", "log_id", "score")
    # Eight cells: searches allowing more than 1,000 rows (the unfiltered ones
    # here) go through the probed cells, the rest are answered exactly.
    approx = S.approx_search_logs(index, searches, clusters=8, exact_below=1000).select(
        "query_id", "log_id", "score", "rank"
    )
    found = exact.join(approx.select("query_id", "log_id").withColumn("hit", F.lit(1)), ["query_id", "log_id"], "left")
    recall = found.groupBy("query_id").agg((F.count("hit") / F.count("*")).alias("r")).agg(F.avg("r")).first()[0]
    assert recall >= 0.9
    # Every returned row is a true candidate with its exact score: compare with
    # an exact search that keeps every candidate.
    every = S.search_logs(index, searches, k=100_000).select("query_id", "log_id", F.col("score").alias("exact_score"))
    joined = approx.join(every, ["query_id", "log_id"])
    assert joined.count() == approx.count()
    assert joined.filter(F.col("score") != F.col("exact_score")).count() == 0
    assert approx.groupBy("query_id", "log_id").count().filter("count > 1").count() == 0


def test_a_large_index_does_not_copy_searches_to_more_cells(spark, monkeypatch):
    copies = []

    def routed(row_cells, search_cells, *args, **kwargs):
        copies.append(search_cells.count())
        return route(row_cells, search_cells, *args, **kwargs)

    route = S.routed_top_k
    monkeypatch.setattr(S, "routed_top_k", routed)
    monkeypatch.setattr(S, "ROWS_PER_CLUSTER", 4)  # as many cells as for a hundred million rows
    angle = F.col("id") * 0.01
    rows = spark.range(400).select(
        F.col("id").alias("log_id"), F.lit("m").alias("message"), *[F.lit("x").alias(c) for c in S.FILTERS], F.lit("s").alias("source_file"),
        F.array(F.cos(angle), F.sin(angle)).cast("array<float>").alias("embedding"),
    )
    searches = rows.limit(20).select(
        F.col("log_id").alias("query_id"), F.lit("q").alias("query"), *[F.lit("").alias(c) for c in S.FILTERS], F.col("embedding").alias("query_vector")
    )
    S.approx_search_logs(rows, searches, exact_below=0)
    assert 0 < copies[0] <= 10 * 20


def _logs(spark, rows):
    return spark.createDataFrame(
        [(i, m, "app", "INFO", "c", "app_upload") for i, m in rows],
        "log_id long, message string, app_name string, log_level string, component string, source_file string",
    )


def _letter_counts():
    """A stand-in embedding model for the test: counts of a few letters."""
    import numpy as np

    letters = "aeiorst"

    def predict(texts):
        return np.array([[t.lower().count(c) for c in letters] for t in texts], dtype=np.float32)

    return predict


def test_distinct_message_estimates_within_five_percent(spark, sf01, odd):
    from logtrawl.plans import store_reports

    for d in (sf01, odd):
        est = store_reports.approx_distinct_messages_by_app(spark, d)
        logs = spark.read.parquet(f"{d}/parsed_logs.parquet")
        exact = logs.groupBy("app_name").agg(F.count_distinct("message").alias("exact"))
        rows = est.join(exact, "app_name", "full_outer").collect()
        assert rows and all(r["exact"] is not None and r["distinct_messages"] is not None for r in rows)
        assert all(abs(r["distinct_messages"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_blocks_of_a_search_are_scored_in_tasks_of_their_own(spark, monkeypatch):
    def task_of_block(rows, searches, k):
        task = TaskContext.get().partitionId()
        return pd.DataFrame({"query_id": searches["query_id"], "log_id": task, "score": 1.0})

    monkeypatch.setattr(S, "block_top_k", task_of_block)
    places = [(str(i), i, "x", "x", [1.0]) for i in range(40)]
    cells = spark.createDataFrame(places, "cell string, log_id long, log_level string, component string, embedding array<float>")
    searches = spark.createDataFrame(places, "cell string, query_id long, log_level string, component string, query_vector array<float>")
    tasks = S.routed_top_k(cells, searches).select("log_id").distinct().count()
    assert tasks >= 20
