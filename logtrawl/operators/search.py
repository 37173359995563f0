"""Search over the message index: corpus, index, filters, top-k, relevance gate.

The index is a table of store rows with their message vectors. A search table
holds many searches at once; each carries an optional exact filter on app,
level and component (null or empty means no filter) and a query vector.

Exact top-k runs as a routed block join:

* every index row is routed to cells: ``*`` (seen by searches without an app
  filter) and ``a:<app>`` (seen by searches filtered on that app);
* a per-cell count table (one row per cell) gives each cell a number of row
  buckets and search blocks, so a hot app is cut into blocks of bounded size
  and a large search table is cut the same way;
* Spark co-groups each (cell, bucket, block) pair and a numpy kernel keeps the
  best ``k`` rows per search of that block;
* the partial lists (at most ``k`` per search and block) are merged by a
  per-search window, and the message columns are joined back by ``log_id``.

No pair of search and row ever becomes a Spark row, and nothing goes through
the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrawl.functions import patterns as P
from logtrawl.functions.probe import nearest_centroids_udf
from logtrawl.functions.topk import OUT_SCHEMA, block_top_k

INDEX_COLUMNS = ("log_id", "message", "app_name", "log_level", "component", "source_file", "embedding")
HIT_COLUMNS = ("query_id", "rank", "score", "log_id", "message", "app_name", "log_level", "component")
FILTERS = ("app_name", "log_level", "component")

ROWS_PER_BLOCK = 1_000_000
NUMBERS_PER_BLOCK = 16_000_000  # in the rows' vectors
SEARCHES_PER_BLOCK = 50_000
PAIRS_PER_TASK = 40_000_000
TASKS_PER_CORE = 4
# Many more partitions than tasks with work, so that few of these share a partition.
PARTITIONS_PER_CORE = 32
# Rough bytes sent for one copy of a row, and for one copy of a search and one of its results.
ROW_BYTES, SEARCH_BYTES, RESULT_BYTES = 100, 100, 32
# Winners (query_id, log_id, score, rank: about 32 bytes each) up to this many
# rows are broadcast for the attribute join.
BROADCAST_HITS = 2_000_000
# Cell plans up to this many rows (an app name and two numbers each) are broadcast.
BROADCAST_CELLS = 200_000
HIT_BYTES = 32
# Inverted-file cells of the approximate search.
ROWS_PER_CLUSTER = 2_000
# A search is copied to each cell it probes and gets k results from each, so the cells grow with the index, not their number.
MAX_CLUSTERS = 16
MIN_ROWS_PER_BUCKET = 2_000


def search_corpus(logs: DataFrame) -> DataFrame:
    """Store rows that can be searched: those with a non-null message."""
    return logs.filter(F.col("message").isNotNull()).select(
        "log_id", "message", "app_name", "log_level", "component", "source_file"
    )


def attach_vectors(corpus: DataFrame, vectors: DataFrame) -> DataFrame:
    """Corpus rows joined to their non-null vectors; vectors of unknown rows are ignored."""
    vec = vectors.filter(F.col("embedding").isNotNull()).select("log_id", "embedding")
    return corpus.join(vec, "log_id", "inner").select(*INDEX_COLUMNS)


def filter_value(c: str) -> Column:
    """A search filter with the empty string read as 'no filter' (null)."""
    return F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c))


def normalise_searches(searches: DataFrame) -> DataFrame:
    return searches.select(
        "query_id", "query", *[filter_value(c).alias(c) for c in FILTERS], "query_vector"
    )


def filter_attributes(index: DataFrame, searches: DataFrame) -> DataFrame:
    """How many index rows each search's filters allow.

    Counts for every combination of set filters come from one ``cube`` over the
    index (pre-aggregated in every task). Each search then finds its cell with
    a null-safe equi-join on the filter values and the grouping id; no search
    ever meets index rows.
    """
    cube = index.cube(*FILTERS).agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("candidate_count"))
    s = normalise_searches(searches)
    gid = (
        F.col("app_name").isNull().cast("int") * 4
        + F.col("log_level").isNull().cast("int") * 2
        + F.col("component").isNull().cast("int")
    )
    s = s.select("query_id", *[F.col(c).alias(f"_q_{c}") for c in FILTERS], gid.alias("_qgid"))
    cond = (F.col("_qgid") == F.col("_gid")) & F.col("_q_app_name").eqNullSafe(F.col("app_name"))
    cond = cond & F.col("_q_log_level").eqNullSafe(F.col("log_level"))
    cond = cond & F.col("_q_component").eqNullSafe(F.col("component"))
    return s.join(cube, cond, "left").select(
        "query_id", F.coalesce(F.col("candidate_count"), F.lit(0)).cast("long").alias("candidate_count")
    )


def _cell_plan(row_cells: DataFrame, search_cells: DataFrame, k: int, rows_per_block: int, searches_per_block: int):
    """Buckets and search blocks per cell, from one count row per cell.

    Memory caps: a bucket holds at most ``rows_per_block`` rows or
    ``NUMBERS_PER_BLOCK`` vector numbers, and a block ``searches_per_block``
    searches. Work: a (bucket, block) task scores at most W pairs, where W is
    the larger of ``PAIRS_PER_TASK`` and the total work spread over
    ``TASKS_PER_CORE`` tasks per core. Every row is copied to each block, and
    every search, with its ``k`` results, to each bucket. So cells are cut
    both ways in the ratio that copies least: as long as the memory caps allow,
    the copies then grow in proportion to the tables, though the work grows
    with their product. Buckets never go below ``MIN_ROWS_PER_BUCKET`` rows.
    """
    rows = row_cells.groupBy("cell").agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.size("embedding")).alias("_numbers"))
    srch = search_cells.groupBy("cell").agg(F.count(F.lit(1)).alias("_searches"))
    cores = row_cells.sparkSession.sparkContext.defaultParallelism
    work = F.col("_rows").cast("double") * F.col("_searches")
    # One row per cell: a single-partition window over it is small.
    per_task = F.greatest(F.lit(float(PAIRS_PER_TASK)), F.sum(work).over(Window.partitionBy()) / (cores * TASKS_PER_CORE))
    tasks = F.ceil(work / F.col("_per_task"))
    ratio = F.col("_rows") * float(ROW_BYTES) / (F.col("_searches") * float(SEARCH_BYTES + k * RESULT_BYTES))
    by_size = F.greatest(F.ceil(F.col("_rows") / rows_per_block), F.ceil(F.col("_numbers") / NUMBERS_PER_BLOCK))
    by_work = F.least(F.round(F.sqrt(tasks * ratio)), tasks, F.ceil(F.col("_rows") / MIN_ROWS_PER_BUCKET))
    return (
        rows.join(srch, "cell")
        .withColumn("_per_task", per_task)
        .withColumn("_nb", F.greatest(F.lit(1), by_size, by_work).cast("int"))
        .withColumn("_nq", F.greatest(F.ceil(F.col("_searches") / searches_per_block), F.ceil(tasks / F.col("_nb"))).cast("int"))
        .select("cell", "_nb", "_nq")
    )


def routed_top_k(
    row_cells: DataFrame,
    search_cells: DataFrame,
    k: int = P.SEARCH_TOP_K,
    rows_per_block: int = ROWS_PER_BLOCK,
    searches_per_block: int = SEARCHES_PER_BLOCK,
    max_cells: int | None = None,
) -> DataFrame:
    """Per search, the ``k`` best rows among the cells it probes.

    ``row_cells``: cell, log_id, log_level, component, embedding (a row may sit
    in several cells). ``search_cells``: cell, query_id, log_level, component,
    query_vector (a search may probe several cells). Cells a search probes must
    not share rows. ``max_cells`` is a proven upper bound on the cells probed:
    up to ``BROADCAST_CELLS``, rows meet their cell's plan without a shuffle, so
    a cell with most rows is never gathered before it is cut into buckets.
    Returns query_id, log_id, score, rank.
    """
    plan = _cell_plan(row_cells, search_cells, k, rows_per_block, searches_per_block)
    if max_cells is not None and max_cells <= BROADCAST_CELLS:
        plan = F.broadcast(plan)
    rows = row_cells.join(plan, "cell").select(
        "cell",
        F.pmod(F.xxhash64("log_id"), F.col("_nb")).cast("int").alias("bucket"),
        F.explode(F.sequence(F.lit(0), F.col("_nq") - 1)).alias("block"),
        "log_id",
        "log_level",
        "component",
        "embedding",
    )
    searches = search_cells.join(plan, "cell").select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bucket"),
        F.pmod(F.xxhash64("query_id"), F.col("_nq")).cast("int").alias("block"),
        "query_id",
        "log_level",
        "component",
        "query_vector",
    )

    def kernel(left, right):
        return block_top_k(left, right, k)

    # A task's time grows with its pairs, not its bytes, by which Spark would merge small partitions.
    keys = ("cell", "bucket", "block")
    partitions = PARTITIONS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    partial = (
        rows.repartition(partitions, *keys)
        .groupBy(*keys)
        .cogroup(searches.repartition(partitions, *keys).groupBy(*keys))
        .applyInPandas(kernel, schema=OUT_SCHEMA)
    )
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("log_id").asc())
    return partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def exact_cells(index: DataFrame, searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Routing of the exact search: ``*`` for all rows, ``a:<app>`` per app."""
    row_cells = index.select(
        F.explode(
            F.when(F.col("app_name").isNull(), F.array(F.lit("*"))).otherwise(
                F.array(F.lit("*"), F.concat(F.lit("a:"), F.col("app_name")))
            )
        ).alias("cell"),
        "log_id",
        "log_level",
        "component",
        "embedding",
    )
    s = normalise_searches(searches).filter(F.col("query_vector").isNotNull())
    search_cells = s.select(
        F.when(F.col("app_name").isNull(), F.lit("*")).otherwise(F.concat(F.lit("a:"), F.col("app_name"))).alias("cell"),
        "query_id",
        "log_level",
        "component",
        "query_vector",
    )
    return row_cells, search_cells


def with_index_columns(top: DataFrame, index: DataFrame, max_hits: int | None = None) -> DataFrame:
    """Join the message columns back to the winning (query_id, log_id) pairs.

    ``index`` may be the index or the store itself (log_id is unique in both);
    passing the store avoids recomputing the vector join for the attributes.
    ``max_hits`` is a proven upper bound on the winners (k per search): when it
    is under ``BROADCAST_HITS`` and smaller than Spark's size estimate of the
    attribute side, the winners are broadcast and the store is scanned once
    without a shuffle; otherwise Spark plans the join (AQE broadcasts whichever
    side turns out small).
    """
    attrs = index.select("log_id", "message", "app_name", "log_level", "component")
    if max_hits is not None and max_hits <= BROADCAST_HITS:
        # Only worth it when the winners are the smaller side; a small store is
        # broadcast by AQE instead.
        estimate = int(str(attrs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        if max_hits * HIT_BYTES < estimate:
            top = F.broadcast(top)
    return attrs.join(top, "log_id", "inner").select(
        "query_id", F.col("rank").cast("int"), "score", "log_id", "message", "app_name", "log_level", "component"
    )


def search_logs(
    index: DataFrame, searches: DataFrame, k: int = P.SEARCH_TOP_K, attributes: DataFrame | None = None, **blocking
) -> DataFrame:
    """For every search, the ``k`` most similar allowed index rows (exact).

    ``attributes`` (default: the index) supplies message, app, level and
    component by ``log_id`` for the winners.
    """
    row_cells, search_cells = exact_cells(index, searches)
    asked = searches.count()
    cells = asked if asked <= BROADCAST_CELLS else search_cells.select("cell").distinct().count()
    top = routed_top_k(row_cells, search_cells, k, max_cells=cells, **blocking)
    return with_index_columns(top, index if attributes is None else attributes, max_hits=k * asked)


def query_words(query: Column) -> Column:
    """Lower-cased runs of 3+ Unicode letters, digits or '_' of a query."""
    return F.transform(F.regexp_extract_all(query, F.lit(P.QUERY_WORD_PATTERN), 0), lambda w: F.lower(w))


def relevance_gate(hits: DataFrame, searches: DataFrame, by: str = "query_id") -> DataFrame:
    """Keep all of a search's hits if any query word occurs in any hit message.

    Each hit tests the words against its own lower-cased message; a per-search
    ``bool_or`` window then keeps or drops the search's hits together. A search
    with no word of three or more characters keeps all its hits.
    """
    words = searches.select(by, query_words(F.coalesce(F.col("query"), F.lit(""))).alias("_words"))
    tagged = hits.join(words, by, "left").withColumn(
        "_hit",
        (F.size(F.coalesce(F.col("_words"), F.array())) == 0)
        | F.exists(
            F.coalesce(F.col("_words"), F.array().cast("array<string>")),
            lambda w: F.lower(F.coalesce(F.col("message"), F.lit(""))).contains(w),
        ),
    )
    keep = F.bool_or("_hit").over(Window.partitionBy(by))
    return tagged.withColumn("_keep", keep).filter(F.col("_keep")).drop("_words", "_hit", "_keep")


def _unit(c: str) -> Column:
    """An array<float> scaled to unit length (zero vectors stay zero)."""
    norm = F.sqrt(F.aggregate(F.col(c), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.transform(F.col(c), lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))


def pick_centroids(index: DataFrame, dim: int, clusters: int) -> list[list[float]]:
    """Cell seeds: the unit vectors of the ``clusters`` live rows with the
    smallest id hashes (a deterministic spread over the data, no fitting pass).

    Every row is still assigned to a cell; the seeds only decide the cells.
    Only ``clusters`` x ``dim`` numbers reach the driver.
    """
    live = index.filter((F.size("embedding") == dim) & F.exists("embedding", lambda x: x != 0))
    seeds = live.select(_unit("embedding").alias("v"), F.xxhash64("log_id").alias("h"), "log_id")
    return [list(r["v"]) for r in seeds.orderBy("h", "log_id").limit(clusters).collect()]


def approx_search_logs(
    index: DataFrame,
    searches: DataFrame,
    k: int = P.SEARCH_TOP_K,
    clusters: int | None = None,
    probes: int | None = None,
    exact_below: int = 2_000,
    **blocking,
) -> DataFrame:
    """Filtered top-k by an inverted-file index over seeded cells.

    Cells are seeded by ``clusters`` index vectors spread over the data (see
    ``pick_centroids``) and every live row goes to its nearest seed; a search
    scores only the rows of its ``probes`` nearest cells (within its app
    scope), so the work per search drops to about ``probes / clusters`` of
    the rows.
    Searches whose filters allow at most ``exact_below`` rows are answered
    exactly, since probing would save little and could miss most of their
    few candidates. Returned scores are exact; only recall is traded.

    The seed table (``clusters`` x dim floats, at most ``MAX_CLUSTERS`` rows)
    is the one structure shared with every task; its size is bounded by that
    setting, not by the data.
    """
    s = normalise_searches(searches).filter(F.col("query_vector").isNotNull())
    dims = s.groupBy(F.size("query_vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if dims is None:
        return search_logs(index, searches, k, **blocking)
    dim = int(dims["d"])
    n_rows = index.count()
    clusters = clusters or max(1, min(MAX_CLUSTERS, math.ceil(n_rows / ROWS_PER_CLUSTER)))
    probes = probes or clusters // 2 + 1
    centroids = pick_centroids(index, dim, clusters)

    live = (F.size("embedding") == dim) & F.exists("embedding", lambda x: x != 0)
    cols = ["log_id", "app_name", "log_level", "component", "embedding"]
    nearest = nearest_centroids_udf(centroids, 1)
    assigned = index.filter(live).select(*cols, F.element_at(nearest("embedding"), 1).alias("_c"))
    others = index.filter(~live).select(*cols, F.lit(None).cast("int").alias("_c"))
    scopes = F.when(F.col("app_name").isNull(), F.array(F.lit("*"))).otherwise(
        F.array(F.lit("*"), F.concat(F.lit("a:"), F.col("app_name")))
    )
    # Every row sits in its probe cell and in its scope's whole cell (for the
    # exactly answered searches); cells no search asks for are dropped by the
    # cell plan before any scoring.
    cells = F.array(F.concat("_scope", F.lit("|all")))
    cells = F.when(F.col("_c").isNull(), cells).otherwise(
        F.array_append(cells, F.concat("_scope", F.lit("|"), F.col("_c").cast("string")))
    )
    row_cells = (
        assigned.unionByName(others)
        .select(F.explode(scopes).alias("_scope"), "_c", "log_id", "log_level", "component", "embedding")
        .select(F.explode(cells).alias("cell"), "log_id", "log_level", "component", "embedding")
    )
    counts = filter_attributes(index, searches)
    scope = F.when(F.col("app_name").isNull(), F.lit("*")).otherwise(F.concat(F.lit("a:"), F.col("app_name")))
    probe = nearest_centroids_udf(centroids, probes)
    sc = s.join(counts, "query_id", "left").withColumn("_scope", scope)
    by_probe = (F.size("query_vector") == dim) & (F.col("candidate_count") > exact_below)
    exact = sc.filter(~by_probe).select(
        F.concat("_scope", F.lit("|all")).alias("cell"), "query_id", "log_level", "component", "query_vector"
    )
    probed = sc.filter(by_probe).select(
        F.explode(probe("query_vector")).alias("_c"), "_scope", "query_id", "log_level", "component", "query_vector"
    ).select(
        F.concat("_scope", F.lit("|"), F.col("_c").cast("string")).alias("cell"),
        "query_id",
        "log_level",
        "component",
        "query_vector",
    )
    max_cells = s.select("app_name").distinct().count() * (clusters + 1)
    top = routed_top_k(row_cells, exact.unionByName(probed), k, max_cells=max_cells, **blocking)
    return with_index_columns(top, index, max_hits=k * searches.count())
