"""Search, triage and diagnosis jobs, each a function of (spark, tables_dir).

The index these jobs search is derived from the store and the embedding
model's message vectors (``rebuild_search_index``); searches come from the
``search_requests`` table and recorded backend calls from ``model_replies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrawl.operators import context, replies
from logtrawl.operators import diagnose as D
from logtrawl.operators import search as S
from logtrawl.operators import triage as T
from logtrawl.operators.store import delete_sources
from logtrawl.plans.store_reports import INCIDENT_GRADE_SQL, severity_case_sql
from logtrawl.sources.tables import read_table, run_dir


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows: searchable store rows with a non-null message vector."""
    logs = read_table(spark, tables_dir, "parsed_logs")
    return S.attach_vectors(S.search_corpus(logs), read_table(spark, tables_dir, "message_vectors"))


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def filter_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filter_attributes(search_index(spark, tables_dir), searches(spark, tables_dir))


def hits(spark: SparkSession, tables_dir: str, q: DataFrame | None = None) -> DataFrame:
    """Exact top-50 hits of every search; message columns come from the store rows."""
    q = searches(spark, tables_dir) if q is None else q
    logs = read_table(spark, tables_dir, "parsed_logs")
    return S.search_logs(search_index(spark, tables_dir), q, attributes=logs)


def search_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits(spark, tables_dir)


def search_after_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search an index that holds only the store rows surviving the delete requests."""
    logs = delete_sources(read_table(spark, tables_dir, "parsed_logs"), read_table(spark, tables_dir, "delete_requests"))
    index = S.attach_vectors(S.search_corpus(logs), read_table(spark, tables_dir, "message_vectors"))
    return S.search_logs(index, searches(spark, tables_dir), attributes=logs)


def gated_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = searches(spark, tables_dir)
    return S.relevance_gate(hits(spark, tables_dir, q), q)


def relevance_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gated_hits(spark, tables_dir).select(*S.HIT_COLUMNS)


def search_and_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered top-50, relevance gate, severity grade and display order."""
    ranked = T.rank_by_severity(gated_hits(spark, tables_dir))
    return ranked.select(
        "query_id", "position", "rank", "score", "log_id", "message", "app_name", "log_level", "component",
        "severity", "severity_rank",
    )


def hit_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every displayed hit among the three lines stored before and after it in its source."""
    return context.hit_context(search_and_triage(spark, tables_dir), read_table(spark, tables_dir, "parsed_logs"))


def rank_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_and_triage(spark, tables_dir).select(
        "query_id", "position", "rank", "log_id", "severity", "severity_rank"
    )


def paginate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.paginate(search_and_triage(spark, tables_dir)).select(
        "query_id", "position", "log_id", "page", "page_count", "hit_count", "first_row", "last_row"
    )


def search_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first page of each search as a user sees it, with page counts."""
    paged = T.paginate(search_and_triage(spark, tables_dir)).filter(F.col("page") == 1)
    return paged.select(
        "query_id", "position", "log_id", "severity", "message", "hit_count", "page_count",
        F.least(F.lit(10), F.col("hit_count")).cast("int").alias("last_row"),
    )


def severity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.severity_breakdown(search_and_triage(spark, tables_dir)).select(
        "query_id", "severity", "severity_rank", "hit_count"
    )


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_prompts(search_and_triage(spark, tables_dir), searches(spark, tables_dir))


def incident_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.incident_severity(search_and_triage(spark, tables_dir)).select(
        "query_id", "hit_count", "error_count", "warn_count", "grade"
    )


def affected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.affected_components(search_and_triage(spark, tables_dir))


def message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.message_patterns(search_and_triage(spark, tables_dir))


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rule_report(search_and_triage(spark, tables_dir), searches(spark, tables_dir))


def complete_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning recorded backend call of each search."""
    return D.complete_prompts(read_table(spark, tables_dir, "model_replies"))


def response_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.response_lines(complete_prompts(spark, tables_dir))


def structured_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of every model diagnosis as columns; those that lack a field are listed in a table of their own."""
    path = run_dir(spark, "diagnoses")
    replies.structured_diagnoses(response_lines(spark, tables_dir)).write.parquet(f"{path}/all")
    found = spark.read.parquet(f"{path}/all")
    replies.incomplete(found).select("query_id").write.parquet(f"{path}/incomplete")
    return found


def diagnose(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = search_and_triage(spark, tables_dir)
    return D.diagnose(ranked, searches(spark, tables_dir), complete_prompts(spark, tables_dir))


def query_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: rows its filters allow, raw hits and hits after the gate."""
    q = searches(spark, tables_dir)
    index = search_index(spark, tables_dir)
    found = hits(spark, tables_dir, q)
    raw = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("raw_hits"))
    gated = S.relevance_gate(found, q).groupBy("query_id").agg(F.count(F.lit(1)).alias("gated_hits"))
    return (
        S.filter_attributes(index, q)
        .join(raw, "query_id", "left")
        .join(gated, "query_id", "left")
        .select(
            "query_id",
            F.col("candidate_count").alias("candidates"),
            F.coalesce(F.col("raw_hits"), F.lit(0)).alias("raw_hits"),
            F.coalesce(F.col("gated_hits"), F.lit(0)).alias("gated_hits"),
        )
    )


def unanswered_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches left without hits, and why: blank query, no candidates, or gated."""
    q = searches(spark, tables_dir)
    found = hits(spark, tables_dir, q)
    raw = found.select("query_id").distinct().withColumn("_raw", F.lit(True))
    gated = S.relevance_gate(found, q).select("query_id").distinct()
    reason = (
        F.when(F.col("query_vector").isNull(), F.lit("blank_query"))
        .when(F.col("_raw").isNull(), F.lit("no_candidates"))
        .otherwise(F.lit("gated"))
    )
    return (
        q.join(gated, "query_id", "left_anti")
        .join(raw, "query_id", "left")
        .select("query_id", "query", reason.alias("reason"))
    )


def diagnosis_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches answered by the model, by the rule report, or not diagnosed."""
    q = searches(spark, tables_dir).select("query_id")
    with_hits = search_and_triage(spark, tables_dir).select("query_id").distinct().withColumn("_hits", F.lit(True))
    answered = (
        complete_prompts(spark, tables_dir)
        .filter(F.col("response").isNotNull() & (F.col("response") != F.lit("")))
        .select("query_id")
        .withColumn("_answered", F.lit(True))
    )
    method = (
        F.when(F.col("_hits").isNull(), F.lit("none"))
        .when(F.col("_answered").isNotNull(), F.lit("model"))
        .otherwise(F.lit("rules"))
    )
    counts = (
        q.join(with_hits, "query_id", "left")
        .join(answered, "query_id", "left")
        .groupBy(method.alias("method"))
        .agg(F.count(F.lit(1)).alias("search_count"))
    )
    methods = q.sparkSession.createDataFrame([("model",), ("rules",), ("none",)], "method string")
    return methods.join(counts, "method", "left").select(
        "method", F.coalesce(F.col("search_count"), F.lit(0)).alias("search_count")
    )


def backend_outcome_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backend: calls, failures, empty replies and answers."""
    backends = read_table(spark, tables_dir, "model_backends")
    calls = read_table(spark, tables_dir, "model_replies")
    failed = F.col("error").isNotNull()
    empty = F.col("error").isNull() & (F.col("response").isNull() | (F.col("response") == F.lit("")))
    stats = calls.groupBy("backend").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(failed).alias("failures"),
        F.count_if(empty).alias("empty_replies"),
        F.count_if(F.col("error").isNull() & ~empty).alias("answers"),
    )
    return backends.join(stats, "backend", "left").select(
        "backend",
        "priority",
        "enabled",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("calls", "failures", "empty_replies", "answers")],
    )


# DuckDB statements that restate the jobs above over the same tables, used by
# the tests as an independent check. They score every (search, row) pair, which
# is fine for small test tables only.

_SEV, _SEV_RANK = severity_case_sql("message")

INDEX_CTE_SQL = """
idx AS (
  SELECT p.log_id, p.message, p.app_name, p.log_level, p.component, p.source_file, v.embedding
  FROM {logs} p JOIN message_vectors v ON v.log_id = p.log_id
  WHERE p.message IS NOT NULL AND v.embedding IS NOT NULL),
q AS (
  SELECT query_id, query, nullif(app_name, '') AS f_app, nullif(log_level, '') AS f_level,
         nullif(component, '') AS f_comp, query_vector FROM search_requests)"""

SEARCH_CTE_SQL = (
    "WITH "
    + INDEX_CTE_SQL
    + """,
scored AS (
  SELECT q.query_id, i.log_id, i.message, i.app_name, i.log_level, i.component,
         round(list_dot_product(CAST(i.embedding AS DOUBLE[]), CAST(q.query_vector AS DOUBLE[]))
               / (sqrt(list_dot_product(CAST(i.embedding AS DOUBLE[]), CAST(i.embedding AS DOUBLE[])))
                  * sqrt(list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(q.query_vector AS DOUBLE[])))), 6) AS score
  FROM q JOIN idx i
    ON (q.f_app IS NULL OR q.f_app = i.app_name)
   AND (q.f_level IS NULL OR q.f_level = i.log_level)
   AND (q.f_comp IS NULL OR q.f_comp = i.component)
  WHERE q.query_vector IS NOT NULL AND len(i.embedding) = len(q.query_vector)
    AND list_dot_product(CAST(i.embedding AS DOUBLE[]), CAST(i.embedding AS DOUBLE[])) > 0
    AND list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(q.query_vector AS DOUBLE[])) > 0),
hits AS (
  SELECT query_id, CAST(rank AS INTEGER) AS rank, score, log_id, message, app_name, log_level, component FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, log_id) AS rank FROM scored)
  WHERE rank <= 50),
words AS (
  SELECT query_id, list_transform(regexp_extract_all(coalesce(query, ''), '[\\p{L}\\p{N}_]{3,}'), lambda w: lower(w)) AS ws
  FROM search_requests),
gated AS (
  SELECT h.* FROM hits h JOIN words w USING (query_id)
  WHERE len(w.ws) = 0 OR h.query_id IN (
    SELECT h2.query_id FROM hits h2 JOIN words w2 USING (query_id)
    WHERE len(list_filter(w2.ws, lambda x: contains(lower(coalesce(h2.message, '')), x))) > 0)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY severity_rank, rank) AS INTEGER) AS position
  FROM (SELECT *, """
    + _SEV
    + " AS severity, CAST("
    + _SEV_RANK
    + """ AS INTEGER) AS severity_rank FROM gated)),
calls AS (
  SELECT query_id,
         list(struct_pack(attempt := attempt, reply_id := reply_id, error := error, response := response,
                          backend := backend) ORDER BY attempt, reply_id) AS cs
  FROM model_replies GROUP BY query_id),
completed AS (
  SELECT query_id, cs, list_position(list_transform(cs, lambda c: c.error IS NULL), true) AS win FROM calls),
completions AS (
  SELECT query_id,
         CASE WHEN win IS NOT NULL AND win > 0 THEN cs[win].response END AS response,
         CASE WHEN win IS NOT NULL AND win > 0 THEN cs[win].backend END AS backend,
         list_transform(cs[1:CASE WHEN win IS NOT NULL AND win > 0 THEN win - 1 ELSE len(cs) END], lambda c: c.error) AS errors
  FROM completed)
"""
)


def _search_sql(select: str, logs: str = "parsed_logs") -> str:
    return SEARCH_CTE_SQL.replace("{logs}", logs) + select


FILTER_ATTRIBUTES_SQL = (
    "WITH "
    + INDEX_CTE_SQL.replace("{logs}", "parsed_logs")
    + """
SELECT q.query_id, count(i.log_id) AS candidate_count FROM q LEFT JOIN idx i
  ON (q.f_app IS NULL OR q.f_app = i.app_name)
 AND (q.f_level IS NULL OR q.f_level = i.log_level)
 AND (q.f_comp IS NULL OR q.f_comp = i.component)
GROUP BY q.query_id
"""
)

SEARCH_LOGS_SQL = _search_sql("SELECT * FROM hits")

SEARCH_AFTER_DELETE_SQL = _search_sql(
    "SELECT * FROM hits",
    logs="""(SELECT * FROM parsed_logs p WHERE NOT EXISTS (SELECT 1 FROM delete_requests d
              WHERE d.app_name = p.app_name AND d.source_file = p.source_file))""",
)

RELEVANCE_GATE_SQL = _search_sql("SELECT * FROM gated")

SEARCH_AND_TRIAGE_SQL = _search_sql(
    "SELECT query_id, position, rank, score, log_id, message, app_name, log_level, component, severity, "
    "severity_rank FROM ranked"
)

RANK_BY_SEVERITY_SQL = _search_sql(
    "SELECT query_id, position, rank, log_id, severity, severity_rank FROM ranked"
)

PAGINATE_SQL = _search_sql(
    """SELECT query_id, position, log_id, page, page_count, hit_count,
       CAST((page - 1) * 10 + 1 AS INTEGER) AS first_row, CAST(least(page * 10, hit_count) AS INTEGER) AS last_row
FROM (SELECT *, CAST((position - 1) // 10 + 1 AS INTEGER) AS page,
             CAST(greatest(1, ceil(hit_count / 10)) AS INTEGER) AS page_count FROM
      (SELECT *, count(*) OVER (PARTITION BY query_id) AS hit_count FROM ranked))"""
)

SEARCH_PAGE_REPORT_SQL = _search_sql(
    """SELECT query_id, position, log_id, severity, message, hit_count,
       CAST(greatest(1, ceil(hit_count / 10)) AS INTEGER) AS page_count, CAST(least(10, hit_count) AS INTEGER) AS last_row
FROM (SELECT *, count(*) OVER (PARTITION BY query_id) AS hit_count FROM ranked) WHERE position <= 10"""
)

SEVERITY_BREAKDOWN_SQL = _search_sql(
    "SELECT query_id, severity, severity_rank, count(*) AS hit_count FROM ranked GROUP BY ALL"
)

BUILD_PROMPTS_SQL = _search_sql(
    """SELECT r.query_id, $$"""
    + D.SYSTEM_PROMPT
    + """$$ AS system_prompt,
       'User''s search: ' || coalesce(s.query, '') || chr(10) || chr(10) || 'Matching log entries:' || chr(10)
       || string_agg('[' || coalesce(r.log_level, 'N/A') || '] [' || coalesce(r.component, '') || '] '
                     || coalesce(r.message, ''), chr(10) ORDER BY r.position) AS user_prompt
FROM ranked r JOIN search_requests s USING (query_id) GROUP BY r.query_id, s.query"""
)

_INCIDENT = """(SELECT query_id, count(*) AS hit_count,
        count(*) FILTER (WHERE log_level = 'ERROR') AS error_count,
        count(*) FILTER (WHERE log_level = 'WARN') AS warn_count FROM ranked GROUP BY query_id)"""

INCIDENT_SEVERITY_SQL = _search_sql(
    f"SELECT query_id, hit_count, error_count, warn_count, {INCIDENT_GRADE_SQL} AS grade FROM {_INCIDENT}"
)

_COMPONENTS = """(SELECT query_id, coalesce(string_agg(component, ', ' ORDER BY first_pos) FILTER (WHERE n <= 5), '')
        AS components FROM (
          SELECT query_id, component, first_pos,
                 CASE WHEN component IS NULL THEN NULL
                      ELSE row_number() OVER (PARTITION BY query_id, component IS NULL ORDER BY first_pos) END AS n
          FROM (SELECT query_id, component, min(position) AS first_pos FROM ranked GROUP BY ALL))
        GROUP BY query_id)"""

AFFECTED_COMPONENTS_SQL = _search_sql(f"SELECT * FROM {_COMPONENTS}")

_PATTERNS = """(SELECT query_id, CAST(n AS INTEGER) AS pattern_no, pattern FROM (
          SELECT query_id, pattern, row_number() OVER (PARTITION BY query_id ORDER BY first_pos) AS n FROM (
            SELECT query_id, substr(message, 1, 100) AS pattern, min(position) AS first_pos FROM ranked
            WHERE position <= 10 AND message IS NOT NULL AND message <> '' GROUP BY ALL))
        WHERE n <= 3)"""

MESSAGE_PATTERNS_SQL = _search_sql(f"SELECT * FROM {_PATTERNS}")

_RULES = f"""(SELECT i.query_id, t.position, t.field, t.details
        FROM {_INCIDENT} i JOIN {_COMPONENTS} c USING (query_id) JOIN search_requests s USING (query_id),
        LATERAL (VALUES (1, 'Search Query', s.query),
                        (2, 'Matching Logs', CAST(i.hit_count AS VARCHAR) || ' entries found'),
                        (3, 'Severity', CASE WHEN error_count > 5 THEN 'CRITICAL' WHEN error_count > 0 THEN 'HIGH'
                                             WHEN warn_count > 5 THEN 'MEDIUM' ELSE 'LOW' END),
                        (4, 'Error Count', CAST(i.error_count AS VARCHAR)),
                        (5, 'Warning Count', CAST(i.warn_count AS VARCHAR)),
                        (6, 'Components', c.components)) t(position, field, details)
        UNION ALL
        SELECT query_id, CAST(pattern_no + 6 AS INTEGER), 'Pattern ' || CAST(pattern_no AS VARCHAR), pattern
        FROM {_PATTERNS})"""

RULE_REPORT_SQL = _search_sql(f"SELECT query_id, CAST(position AS INTEGER) AS position, field, details FROM {_RULES}")

COMPLETE_PROMPTS_SQL = _search_sql("SELECT query_id, response, backend, errors FROM completions")

_LINES = """(SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY pos) AS INTEGER) AS line_no, line
        FROM (SELECT query_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line FROM (
                SELECT query_id, list_transform(string_split(replace(response, '\\n', chr(10)), chr(10)),
                         lambda x: regexp_replace(x, '^[\\s\\x0B\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x0B\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')) AS parts
                FROM {src} WHERE response IS NOT NULL))
        WHERE line <> '')"""

RESPONSE_LINES_SQL = _search_sql("SELECT * FROM " + _LINES.replace("{src}", "completions"))

DIAGNOSE_SQL = _search_sql(
    """SELECT query_id, 'model' AS method, line_no AS position, CAST(NULL AS VARCHAR) AS field, line AS details
FROM """
    + _LINES.replace(
        "{src}", "(SELECT * FROM completions WHERE response <> '' AND query_id IN (SELECT query_id FROM ranked))"
    )
    + """
UNION ALL
SELECT query_id, 'rules', position, field, details FROM """
    + _RULES
    + """ r WHERE query_id NOT IN (SELECT query_id FROM completions WHERE response IS NOT NULL AND response <> '')"""
)

QUERY_HIT_SUMMARY_SQL = (
    _search_sql(
        """, cand AS (SELECT q.query_id, count(i.log_id) AS candidates FROM q LEFT JOIN idx i
  ON (q.f_app IS NULL OR q.f_app = i.app_name) AND (q.f_level IS NULL OR q.f_level = i.log_level)
 AND (q.f_comp IS NULL OR q.f_comp = i.component) GROUP BY q.query_id)
SELECT c.query_id, c.candidates,
       (SELECT count(*) FROM hits h WHERE h.query_id = c.query_id) AS raw_hits,
       (SELECT count(*) FROM gated g WHERE g.query_id = c.query_id) AS gated_hits
FROM cand c"""
    )
)

UNANSWERED_SEARCHES_SQL = _search_sql(
    """SELECT query_id, query,
       CASE WHEN query_vector IS NULL THEN 'blank_query'
            WHEN query_id NOT IN (SELECT query_id FROM hits) THEN 'no_candidates' ELSE 'gated' END AS reason
FROM search_requests WHERE query_id NOT IN (SELECT query_id FROM gated)"""
)

DIAGNOSIS_METHOD_COUNTS_SQL = _search_sql(
    """SELECT m.method, count(s.query_id) AS search_count
FROM (VALUES ('model'), ('rules'), ('none')) m(method) LEFT JOIN (
  SELECT query_id, CASE WHEN query_id NOT IN (SELECT query_id FROM ranked) THEN 'none'
                        WHEN query_id IN (SELECT query_id FROM completions WHERE response <> '') THEN 'model'
                        ELSE 'rules' END AS method
  FROM search_requests) s USING (method)
GROUP BY m.method"""
)

BACKEND_OUTCOME_STATS_SQL = """
SELECT b.backend, b.priority, b.enabled, count(r.reply_id) AS calls,
       count(r.reply_id) FILTER (WHERE r.error IS NOT NULL) AS failures,
       count(r.reply_id) FILTER (WHERE r.error IS NULL AND (r.response IS NULL OR r.response = '')) AS empty_replies,
       count(r.reply_id) FILTER (WHERE r.error IS NULL AND r.response <> '') AS answers
FROM model_backends b LEFT JOIN model_replies r ON r.backend = b.backend
GROUP BY b.backend, b.priority, b.enabled
"""


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to the shared area and read it back (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def complete_prompts_live(spark: SparkSession, tables_dir: str, registry: dict | None = None) -> DataFrame:
    """Prompt every search with gated hits through the enabled backends, in priority order.

    ``registry`` maps backend names to client factories; a backend without one
    fails every call, so with no registry every search ends with all its
    errors recorded and no response.
    """
    base = run_dir(spark, "live-completion")
    ranked = _materialise(search_and_triage(spark, tables_dir), f"{base}/ranked")
    prompts = D.build_prompts(ranked, searches(spark, tables_dir))
    chain = D.backend_chain(read_table(spark, tables_dir, "model_backends"), registry)
    return D.complete_prompts_saved(prompts, chain, f"{base}/answers")


def diagnose_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search and triage, prompts, the recorded backend calls, then the diagnosis.

    The triaged hits and the chosen completions are each written once to the
    shared area before the model and rule branches read them, so neither the
    search nor the completions are recomputed per branch.
    """
    base = run_dir(spark, "diagnose")
    q = searches(spark, tables_dir)
    ranked = _materialise(search_and_triage(spark, tables_dir), f"{base}/ranked")
    prompts = _materialise(D.build_prompts(ranked, q), f"{base}/prompts")
    calls = read_table(spark, tables_dir, "model_replies").join(prompts.select("query_id"), "query_id", "left_semi")
    completions = _materialise(D.complete_prompts(calls), f"{base}/completions")
    return D.diagnose(ranked, q, completions)

HIT_CONTEXT_SQL = _search_sql(
    """, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY app_name, source_file ORDER BY log_id) AS place FROM parsed_logs),
found AS (SELECT r.query_id, n.app_name, n.source_file, n.place FROM ranked r JOIN numbered n USING (log_id))
SELECT f.query_id, n.log_id, bool_or(n.place = f.place) AS is_hit, n.app_name, n.source_file, n.timestamp, n.log_level,
       n.component, n.message
FROM found f JOIN numbered n ON n.app_name = f.app_name AND n.source_file = f.source_file AND abs(n.place - f.place) <= 3
GROUP BY ALL"""
)
