import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtrawl.functions import topk
from logtrawl.functions.topk import block_top_k
from logtrawl.operators import search as S
from logtrawl.operators import store as ST
from logtrawl.operators import triage as T

HIT_SCHEMA = "query_id long, rank int, log_id long, message string, log_level string, component string"


def _hits(spark, rows):
    return spark.createDataFrame(rows, HIT_SCHEMA)


def test_relevance_gate_cases(spark):
    queries = spark.createDataFrame(
        [(1, "refused"), (2, "zebra"), (3, "db io"), (4, "time"), (5, "Échec")], "query_id long, query string"
    )
    rows = []
    for q in (1, 2, 3, 4, 5):
        for r in range(1, 51):
            msg = "connection refused" if (q == 1 and r == 7) else ("timeout" if q == 4 and r == 3 else "ok")
            msg = "ÉCHEC total" if (q == 5 and r == 50) else msg
            rows.append((q, r, q * 100 + r, msg, "INFO", "c"))
    kept = S.relevance_gate(_hits(spark, rows), queries).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in kept} == {1: 50, 3: 50, 4: 50, 5: 50}


def test_search_corpus_keeps_empty_messages(spark):
    logs = spark.createDataFrame(
        [(1, None), (2, ""), (3, " ")], "log_id long, message string"
    ).select("log_id", "message", *[F.lit("x").alias(c) for c in ("app_name", "log_level", "component", "source_file")])
    assert sorted(r["log_id"] for r in S.search_corpus(logs).collect()) == [2, 3]


def test_pages_and_breakdown(spark):
    rows = [(1, r, r, "invalid" if r % 2 else "ok", "INFO", "c") for r in range(1, 24)]
    ranked = T.rank_by_severity(_hits(spark, rows))
    paged = T.paginate(ranked).filter(F.col("page") == 3).orderBy("position").collect()
    assert [r["position"] for r in paged] == [21, 22, 23]
    assert {(r["first_row"], r["last_row"], r["page_count"], r["hit_count"]) for r in paged} == {(21, 23, 3, 23)}
    first = T.rank_by_severity(_hits(spark, rows)).orderBy("position").first()
    assert first["severity"] == "Medium" and first["rank"] == 1
    low_only = T.severity_breakdown(T.rank_by_severity(_hits(spark, [(2, 1, 1, "ok", "INFO", "c")]))).collect()
    assert [(r["severity"], r["hit_count"]) for r in low_only] == [("Low", 1)]


def _raises():
    def call(system, user):
        raise TimeoutError("no answer")

    return call


def _answers():
    return lambda system, user: "ROOT CAUSE: disk\\nSEVERITY: high"


def _empty():
    return lambda system, user: ""


def _brute(rows, searches, k):
    out = []
    for s in searches.itertuples():
        q = np.asarray(s.query_vector, dtype=np.float64)
        cands = []
        for r in rows.itertuples():
            e = np.asarray(r.embedding, dtype=np.float64)
            if len(e) != len(q) or not np.any(e) or not np.any(q):
                continue
            if s.log_level not in (None, "") and r.log_level != s.log_level:
                continue
            if s.component not in (None, "") and r.component != s.component:
                continue
            score = round(float(e @ q / (np.linalg.norm(e) * np.linalg.norm(q))), 6)
            cands.append((-score, r.log_id))
        for neg, lid in sorted(cands)[:k]:
            out.append((s.query_id, lid, -neg))
    return sorted(out)


def test_block_kernel_matches_brute_force():
    rng = np.random.default_rng(7)
    n = 300
    emb = [rng.integers(-2, 3, 4).astype(np.float32) for _ in range(n)]  # small integers: many exact ties
    emb[5] = np.zeros(4, np.float32)
    emb[6] = np.ones(3, np.float32)
    rows = pd.DataFrame({
        "log_id": rng.permutation(10_000)[:n].astype(np.int64),
        "log_level": rng.choice(["INFO", "WARN", None], n),
        "component": rng.choice(["a", "b"], n),
        "embedding": emb,
    })
    searches = pd.DataFrame({
        "query_id": np.arange(6, dtype=np.int64),
        "log_level": [None, "WARN", "", None, "NOPE", None],
        "component": [None, None, "a", "b", None, None],
        "query_vector": [rng.integers(-2, 3, 4).astype(np.float32) for _ in range(5)] + [np.zeros(4, np.float32)],
    })
    got = block_top_k(rows, searches, 7)
    got = sorted(zip(got["query_id"], got["log_id"], got["score"]))
    assert got == _brute(rows, searches, 7)


def test_block_kernel_passes_over_words_that_no_search_has(monkeypatch):
    rng = np.random.default_rng(5)
    counts = (rng.random((3_000, 64)) < 0.05).astype(np.float32)
    wanted = np.zeros((40, 64), np.float32)
    wanted[np.arange(40), rng.integers(0, 6, 40)] = 1
    wanted[np.arange(40), rng.integers(0, 6, 40)] += 1
    ids = np.arange(3_000)
    rows = pd.DataFrame({"log_id": ids, "log_level": None, "component": None, "embedding": list(counts)})
    searches = pd.DataFrame({"query_id": ids[:40], "log_level": None, "component": None, "query_vector": list(wanted)})
    widths, best = [], topk._best
    monkeypatch.setattr(topk, "_best", lambda rows, *rest: widths.append(rows.shape[1]) or best(rows, *rest))
    got = block_top_k(rows, searches, 900)  # more than share a word with a search
    assert sorted(zip(got["query_id"], got["log_id"], got["score"])) == _brute(rows, searches, 900)
    assert max(widths) <= 6


def test_block_kernel_looks_closer_at_few_scores(monkeypatch):
    rng = np.random.default_rng(8)
    rows, searches = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rng.normal(size=(30_011, 8)), rng.normal(size=(50, 8))))
    looked_at, find = [], np.flatnonzero
    monkeypatch.setattr(np, "flatnonzero", lambda x: looked_at.append(np.size(x)) or find(x))
    search, row, micro = topk._best(rows, rows.astype(np.float32), searches, 20)
    monkeypatch.undo()
    scores = np.rint(searches @ rows.T * topk.MICRO).astype(np.int64)
    for i in range(50):
        best = np.lexsort((np.arange(len(rows)), -scores[i]))[:20]
        assert row[search == i].tolist() == best.tolist() and micro[search == i].tolist() == scores[i, best].tolist()
    assert sum(looked_at) < scores.size / 4


def test_block_kernel_keeps_the_best_of_many_rows_with_ties():
    rng = np.random.default_rng(11)
    vectors = rng.integers(-3, 4, (9_000, 6)).astype(np.float32)
    wanted = rng.normal(size=(300, 6)).astype(np.float32)
    vectors[2_000:5_000] = wanted[0]  # far more copies of a search's best row than it may return
    log_ids = rng.permutation(9_000).astype(np.int64)
    rows = pd.DataFrame({"log_id": log_ids, "log_level": ["INFO"] * 9_000, "component": ["a"] * 9_000, "embedding": list(vectors)})
    searches = pd.DataFrame({"query_id": np.arange(300), "log_level": [None] * 300, "component": [None] * 300, "query_vector": list(wanted)})
    got = block_top_k(rows, searches, 20).groupby("query_id")["log_id"].apply(list)
    units = [x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30) for x in (vectors.astype(float), wanted.astype(float))]
    scores = np.round(units[0] @ units[1].T, 6)
    scores[~vectors.any(axis=1)] = -2
    for i in range(300):
        assert got[i] == log_ids[np.lexsort((log_ids, -scores[:, i]))[:20]].tolist()


def test_copies_of_rows_and_searches_grow_with_the_tables(spark):
    def copies(rows, searches):
        cell = F.lit("*").alias("cell")
        row_cells = spark.range(rows).select(cell, F.array(F.lit(1.0)).alias("embedding"))
        plan = S._cell_plan(row_cells, spark.range(searches).select(cell), 50, S.ROWS_PER_BLOCK, S.SEARCHES_PER_BLOCK).first()
        return rows * plan["_nq"] + searches * 50 * plan["_nb"]

    assert copies(4_000_000, 200_000) < 15 * copies(400_000, 20_000)


def test_routed_search_matches_kernel_on_one_block(spark):
    rng = np.random.default_rng(3)
    n = 500
    apps = rng.choice(["hot", "cold", None], n, p=[0.6, 0.3, 0.1])
    index = pd.DataFrame({
        "log_id": np.arange(n, dtype=np.int64),
        "message": ["m"] * n,
        "app_name": apps,
        "log_level": rng.choice(["INFO", "ERROR"], n),
        "component": rng.choice(["x", "y"], n),
        "source_file": ["s"] * n,
        "embedding": [rng.normal(size=8).astype(np.float32).tolist() for _ in range(n)],
    })
    searches = pd.DataFrame({
        "query_id": np.arange(40, dtype=np.int64),
        "query": ["q"] * 40,
        "app_name": [["hot", "cold", None, "", "absent"][i % 5] for i in range(40)],
        "log_level": [[None, "ERROR"][i % 2] for i in range(40)],
        "component": [None] * 40,
        "query_vector": [rng.normal(size=8).astype(np.float32).tolist() for _ in range(40)],
    })
    idx = spark.createDataFrame(index, "log_id long, message string, app_name string, log_level string, component string, source_file string, embedding array<float>")
    srch = spark.createDataFrame(searches, "query_id long, query string, app_name string, log_level string, component string, query_vector array<float>")
    # Small blocks force many buckets per cell.
    got = S.search_logs(idx, srch, k=10, rows_per_block=40, searches_per_block=3)
    got = sorted((r["query_id"], r["log_id"], r["score"]) for r in got.collect())
    want = []
    for s in searches.itertuples():
        app = s.app_name if s.app_name not in (None, "") else None
        sub = index if app is None else index[index["app_name"] == app]
        want += _brute(sub[["log_id", "log_level", "component", "embedding"]], pd.DataFrame([s._asdict()]), 10)
    assert got == sorted(want)


def test_append_stores_fields_of_any_length(spark):
    tmp = tempfile.mkdtemp(prefix="append-")
    ok = spark.createDataFrame([("a", "t", "INFO", "c", "m", "a_upload")], "app_name string, timestamp string, log_level string, component string, message string, source_file string")
    ST.append_logs(spark, f"{tmp}/store", ok)
    long = ok.unionByName(ok.withColumn("component", F.lit("X" * 300)))
    ST.append_logs(spark, f"{tmp}/store", long)
    store = ST.read_store(spark, f"{tmp}/store")
    assert sorted(len(r["component"]) for r in store.collect()) == [1, 1, 300]
    high = store.agg(F.max("log_id")).first()[0]
    again = ST.append_logs(spark, f"{tmp}/store", ok)
    assert again.first()["log_id"] > high


def test_block_kernel_skips_non_finite_vectors():
    rows = pd.DataFrame({
        "log_id": np.array([1, 2, 3], dtype=np.int64),
        "log_level": ["INFO"] * 3,
        "component": ["a"] * 3,
        "embedding": [np.array([1, 0], np.float32), np.array([np.nan, 1], np.float32), np.array([0, 1], np.float32)],
    })
    searches = pd.DataFrame({
        "query_id": np.array([7, 8], dtype=np.int64),
        "log_level": [None, None],
        "component": [None, None],
        "query_vector": [np.array([1, 1], np.float32), np.array([np.inf, 0], np.float32)],
    })
    got = block_top_k(rows, searches, 5)
    assert sorted(zip(got["query_id"], got["log_id"])) == [(7, 1), (7, 3)]
