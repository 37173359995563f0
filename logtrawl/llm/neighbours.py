"""Approximate nearest neighbours by Euclidean distance, from low-dimensional projections.

Vectors are projected on a few random normal directions. For a pair at
distance d, the squared projected distance over d squared then follows a
chi-square distribution, whatever the vectors. Space is cut into cells by a
kd-tree over the projections, and each cell into leaves by a kd-tree of its
own. A query takes up leaves by projected distance and computes true distances
there, until the chi-square test says that a nearer vector beyond is unlikely.
It searches its own cell first; the distance found there tells which other
cells it has to visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtrawl.llm.storage import stored

DIRECTIONS = 8
LEAF_ROWS = 256


def chi_square_bound(chance: float, degrees: int = DIRECTIONS) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with this chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))
        low, high = ((low + high) / 2, high) if below < chance else (low, (low + high) / 2)
    return high


@dataclass
class Boxes:
    """A kd-tree's leaves: the split planes in order of depth, and each leaf's bounds."""

    planes: list[tuple[int, int, float]]  # leaf to split, axis, value; the upper part becomes a new leaf
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def split(cls, points: np.ndarray, leaves: int) -> tuple[Boxes, np.ndarray]:
        """Halve the fullest leaf along its widest axis, again and again; also returns each point's leaf."""
        planes, own = [], np.zeros(len(points), np.int64)
        low, high = [np.full(points.shape[1], -np.inf)], [np.full(points.shape[1], np.inf)]
        members = [np.arange(len(points))]
        while len(members) < leaves:
            leaf = max(range(len(members)), key=lambda i: len(members[i]))
            inside = points[members[leaf]]
            if len(inside) < 2 or not (spread := np.ptp(inside, axis=0)).max() > 0:
                break
            axis = int(spread.argmax())
            value = float(np.median(inside[:, axis]))
            upper = inside[:, axis] > value
            if not upper.any():  # the upper half is all one value
                value = float(np.max(inside[inside[:, axis] < value, axis]))
                upper = inside[:, axis] > value
            planes.append((leaf, axis, value))
            low.append(low[leaf].copy())
            high.append(high[leaf].copy())
            low[-1][axis] = high[leaf][axis] = value
            members.append(members[leaf][upper])
            members[leaf] = members[leaf][~upper]
        for leaf, rows in enumerate(members):
            own[rows] = leaf
        return cls(planes, np.array(low), np.array(high)), own

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        own = np.zeros(len(points), np.int64)
        for new, (leaf, axis, value) in enumerate(self.planes, 1):
            own[(own == leaf) & (points[:, axis] > value)] = new
        return own

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point to each leaf's box."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_cell(ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray, queries: Iterator[tuple], k: int, bound: float) -> Iterator[tuple]:
    """The nearest ``k`` of these vectors for each ``(id, vector, greatest distance of interest)``."""
    projected = vectors @ directions
    tree, leaf = Boxes.split(projected, -(-len(ids) // LEAF_ROWS))
    order = np.argsort(leaf, kind="stable")
    edges = np.searchsorted(leaf[order], np.arange(len(tree.low) + 1))
    ids, vectors = ids[order], vectors[order]
    for own, vector, limit in queries:
        reach = tree.distances(vector @ directions)
        found, near = np.full(0, np.inf), np.zeros(0, np.int64)
        for at in np.argsort(reach, kind="stable"):
            if reach[at] > bound * limit * limit:
                break
            a, b = edges[at], edges[at + 1]
            distance = np.sqrt(((vectors[a:b] - vector) ** 2).sum(1))
            distance[ids[a:b] == own] = np.inf
            distance, names = np.concatenate((found, distance)), np.concatenate((near, ids[a:b]))
            best = np.lexsort((names, distance))[:k]
            best = best[np.isfinite(distance[best])]
            found, near = distance[best], names[best]
            if len(found) == k:
                limit = min(limit, found[-1])
        yield from ((own, int(i), float(d)) for i, d in zip(near, found))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, chance: float = 0.99, cell_rows: int = 50_000, sample_rows: int = 20_000
) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding``. ``score`` is the Euclidean distance
    in double precision; equal ones rank by ``vec_id``, and a vector is never
    its own neighbour. Null and zero vectors, those with null or non-finite
    components and those whose length differs from most take no part. Each
    true neighbour is found with at least the given ``chance``. The cells come from
    at most ``sample_rows`` vectors; every vector is indexed.
    """
    sized = vectors.where("vec_id is not null and embedding is not null").groupBy(F.size("embedding").alias("n")).count()
    length = sized.where("n > 0").orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 1
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = f"vec_id is not null and size(embedding) = {length} and {finite} and exists(embedding, x -> x <> 0)"
    valid, asked = (t.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) for t in (vectors, queries))
    # Of equal vectors, only the k + 1 smallest ids can be among the nearest.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = valid.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")

    directions = np.random.default_rng(11).standard_normal((length, DIRECTIONS))
    total = valid.count()
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    points = np.unique(_matrix(sample["embedding"]) @ directions, axis=0) if sample.num_rows else np.zeros((0, DIRECTIONS))
    cells, _ = Boxes.split(points, max(1, -(-total // cell_rows)))
    bound = chi_square_bound(chance)
    schema = "cell int, vec_id long, embedding array<double>"

    def place_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = cells.leaf_of(_matrix(batch.column(1)) @ directions)
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *batch.columns], names=["cell", "vec_id", "embedding"])

    index = stored(distinct.mapInArrow(place_in_cells, schema), "vector-cells")

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and wanted.num_rows:
            own = zip(wanted["vec_id"].to_pylist(), _matrix(wanted["embedding"]), wanted["reach"].to_pylist())
            found = list(search_cell(rows["vec_id"].to_numpy(), _matrix(rows["embedding"]), directions, own, k, bound))
        columns = zip(*found) if found else [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    def searched(wanted: DataFrame) -> DataFrame:
        # Many queries of one cell are searched in several tasks.
        shares = max(1, total // cell_rows // 4)
        share = F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int")
        everywhere = index.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))) if shares > 1 else index.withColumn("share", F.lit(0))
        pairs = everywhere.groupBy("cell", "share").cogroup(wanted.withColumn("share", share).groupBy("cell", "share"))
        return pairs.applyInArrow(search, "query_id long, vec_id long, score double")

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, visited = [], []
            for i, (vector, reach) in enumerate(zip(_matrix(batch.column(1)) if batch.num_rows else (), batch.column(2).to_pylist())):
                point = vector @ directions
                near = np.flatnonzero(cells.distances(point) <= bound * reach * reach)
                near = near[near != cells.leaf_of(point[None])[0]]
                rows += [i] * len(near)
                visited += near.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(visited, pa.int32()), *batch.take(pa.array(rows, pa.int64())).columns], names=["cell", "vec_id", "embedding", "reach"])

    home = asked.mapInArrow(place_in_cells, schema).withColumn("reach", F.lit(float("inf")))
    first = stored(searched(home), "neighbours-at-home")
    reach = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.max("score")).alias("reach"))
    travelling = asked.join(reach, "vec_id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    found = first.unionByName(searched(travelling.mapInArrow(other_cells, schema + ", reach double")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
