"""Plan-level checks: where Python runs, what reaches the scan, and that
results do not depend on how the data is partitioned."""

from pyspark.sql import functions as F

from logtrawl.plans import search_jobs, store_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def _formatted(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_runs_python_once_in_the_block_kernel(spark, sf01):
    plan = _plan(search_jobs.search_and_triage(spark, sf01))
    assert plan.count("FlatMapCoGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_index_rows_meet_the_cell_plan_without_a_shuffle(spark, sf01):
    plan = _plan(search_jobs.search_logs(spark, sf01))
    assert "BroadcastHashJoin [cell" in plan and "SortMergeJoin [cell" not in plan


def test_app_filter_reaches_the_scan(spark, sf01):
    formatted = _formatted(store_reports.recent_logs(spark, sf01))
    assert "EqualTo(app_name,checkout)" in formatted
    pruned = _formatted(store_reports.severity_by_app(spark, sf01))
    assert "ReadSchema: struct<app_name:string,message:string>" in pruned


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_configure_sets_adaptive_execution(spark):
    from logtrawl.session import configure

    keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.shuffle.partitions",
            "spark.sql.streaming.stateStore.providerClass", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.coalescePartitions.enabled",
            "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        conf = configure(spark, input_bytes=10 * 1024**3, streaming_state=False)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert int(conf["spark.sql.shuffle.partitions"]) >= 40
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_pages_partition_hits_and_breakdown_sums(spark, sf01):
    paged = search_jobs.paginate(spark, sf01)
    bad = (
        paged.groupBy("query_id")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("position").alias("d"),
            F.min("position").alias("lo"),
            F.max("position").alias("hi"),
            F.max("hit_count").alias("hits"),
            F.sum(F.col("last_row") - F.col("first_row") + 1).alias("shown"),
        )
        .filter(
            (F.col("n") != F.col("d"))
            | (F.col("lo") != 1)
            | (F.col("hi") != F.col("hits"))
            | (F.col("n") != F.col("hits"))
        )
    )
    assert bad.count() == 0
    assert paged.filter((F.col("position") < F.col("first_row")) | (F.col("position") > F.col("last_row"))).count() == 0
    breakdown = search_jobs.severity_breakdown(spark, sf01).groupBy("query_id").agg(F.sum("hit_count").alias("s"))
    hits = paged.groupBy("query_id").agg(F.count("*").alias("n"))
    assert breakdown.join(hits, "query_id", "full_outer").filter(F.col("s").isNull() | (F.col("s") != F.col("n"))).count() == 0


def test_delete_preview_plus_survivors_is_the_store(spark, odd):
    preview = store_reports.deletion_preview(spark, odd).first()
    survivors = store_reports.delete_sources_survivors(spark, odd).count()
    store = spark.read.parquet(f"{odd}/parsed_logs.parquet").count()
    assert preview["matched_rows"] + survivors == store


def test_repeated_searches_fold_text_and_filters(spark):
    import datetime

    from logtrawl.operators.catalog import repeated_searches

    t = datetime.datetime(2026, 2, 1, 10, 0)
    rows = [
        (1, "Disk  Full", "checkout", "", None, t + datetime.timedelta(minutes=5)),
        (2, "\tdisk full ", "checkout", None, None, t),
        (3, "disk full", "Checkout", None, None, t),
        (4, "disk full", None, None, None, t),
    ]
    df = spark.createDataFrame(rows, "query_id long, query string, app_name string, log_level string, component string, asked_at timestamp_ntz")
    got = [tuple(r) for r in repeated_searches(df).collect()]
    assert got == [("disk full", "checkout", None, None, 2, 2, t, t + datetime.timedelta(minutes=5))]


def test_recent_rows_break_load_time_ties_by_id(spark):
    import datetime

    from logtrawl.operators.catalog import recent_logs, recent_logs_per_app

    t = datetime.datetime(2026, 2, 1, 9, 0)
    rows = [(i, "checkout", "ts", "INFO", "c", f"m{i}", "checkout_upload", t) for i in range(1, 13)]
    rows += [(100, "checkout", "ts", "INFO", "c", "old", "checkout_upload", t - datetime.timedelta(hours=1)),
             (200, "Checkout ", "ts", "INFO", "c", "other app", "x", t + datetime.timedelta(hours=1))]
    logs = spark.createDataFrame(
        rows,
        "log_id long, app_name string, timestamp string, log_level string, component string, message string, "
        "source_file string, ingested_at timestamp_ntz",
    )
    got = [(r["rank"], r["log_id"]) for r in recent_logs(logs, "checkout").orderBy("rank").collect()]
    assert got == [(k + 1, 12 - k) for k in range(10)]
    per_app = {(r["app_name"], r["rank"]): r["log_id"] for r in recent_logs_per_app(logs).collect()}
    assert per_app[("Checkout ", 1)] == 200 and per_app[("checkout", 10)] == 3


def test_source_inventory_groups_nulls_and_orders(spark):
    import datetime

    from logtrawl.operators.catalog import source_inventory

    t = datetime.datetime(2026, 2, 1, 9, 0)
    h = datetime.timedelta(hours=1)
    rows = [(1, "a", "a_upload", t), (2, "a", "a_upload", t + h), (3, "b", None, t + 2 * h), (4, "b", None, t + 2 * h),
            (5, None, "x.log", t + 2 * h), (6, "b", "b.log", t)]
    logs = spark.createDataFrame(rows, "log_id long, app_name string, source_file string, ingested_at timestamp_ntz")
    got = [(r["position"], r["app_name"], r["source_file"], r["row_count"]) for r in source_inventory(logs).orderBy("position").collect()]
    assert got == [(1, None, "x.log", 1), (2, "b", None, 2), (3, "a", "a_upload", 2), (4, "b", "b.log", 1)]
