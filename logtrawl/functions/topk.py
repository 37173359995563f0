"""Block kernel of the similarity search: partial top-k of one index block.

Spark routes one block of index rows and one block of searches to a task; this
kernel finds, per search, only the ``k`` best rows of the block. Spark then
merges the partial lists per search. The kernel is a small numpy helper;
routing, blocking and merging are Spark jobs.

Rows are scored in single precision first. Once a search has ``k`` rows, only
rows that may beat the last of them are scored in double precision and kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

OUT_SCHEMA = "query_id long, log_id long, score double"

# Searches and rows scored at once; their scores stay in the processor's cache.
TILE_SEARCHES, TILE_ROWS = 256, 1_024
STACKED_ROWS = 32  # rows of a tile of which only the highest score is compared at first
MICRO = 1_000_000  # scores are kept to six places


def _vectors(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers of a column of vectors, with the start and length of each vector."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths, lengths


def _live(vectors: tuple[np.ndarray, np.ndarray, np.ndarray], dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and unit vectors of those with ``dim`` numbers that are finite and not all zero."""
    values, starts, lengths = vectors
    at = np.flatnonzero(lengths == dim)
    found = values.reshape(-1, dim) if len(at) == len(lengths) else values[starts[at][:, None] + np.arange(dim)]
    found = found.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", found, found))
    live = (norms > 0) & np.isfinite(norms)
    return at[live], found[live] / norms[live, None]


def _filters(rows: pa.Table, searches: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Searches with equal level and component filters, and which rows these allow."""
    allowed, wanted = [], []
    for c in ("log_level", "component"):
        values, asked = rows[c].cast(pa.string()), searches[c].cast(pa.string())
        known = pc.unique(values.drop_null())
        allowed.append(pc.fill_null(pc.index_in(values, known), -1).to_numpy())
        unset = pc.fill_null(pc.equal(asked, ""), True).to_numpy()
        wanted.append(np.where(unset, -3, pc.fill_null(pc.index_in(asked, known), -2).to_numpy()))
    pairs, own = np.unique(np.column_stack(wanted), axis=0, return_inverse=True)
    order = np.argsort(own.ravel(), kind="stable")
    for pair, some in zip(pairs, np.split(order, np.cumsum(np.bincount(own.ravel()))[:-1])):
        fits = np.ones(len(rows), bool)
        for code, values in zip(pair, allowed):
            if code != -3:
                fits &= values == code
        yield some, fits


def _by_used_numbers(vectors: np.ndarray) -> np.ndarray:
    """An order in which vectors that are zero in the same places, such as counts of the same words, are neighbours."""
    used = vectors != 0
    return np.arange(len(vectors)) if used.all() else np.lexsort(np.packbits(used, axis=1).T[::-1])


def _best(rows: np.ndarray, quick: np.ndarray, searches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search, row and score in millionths of the ``k`` best rows of up to ``TILE_SEARCHES`` searches.

    Of equal scores the earlier row is better. ``quick`` are the rows in single
    precision. A row is held as one number, in which the search comes first,
    then the score from high to low, then the row.
    """
    n, m, dim = len(rows), len(searches), rows.shape[1]
    error = (dim + 4) * 2.0**-23  # more than single precision can be off
    # Without negative numbers nothing cancels out: the error is a share of the score, and a score of zero is exact.
    of_score = searches.min() >= 0 and quick.min() >= 0
    quick_searches, numbers = searches.astype(np.float32), np.arange(m + 1)
    held, fresh = np.zeros(0, np.int64), []
    least, bar = np.full(m, -2 * MICRO), np.full(m, -2, np.float32)
    tile = np.empty(m * TILE_ROWS, np.float32)
    at, sorted_at = 0, 0
    while at < n:
        end = min(n, at + (TILE_ROWS if at else 256))
        scores = np.matmul(quick[at:end], quick_searches.T, out=tile[: m * (end - at)].reshape(end - at, m))
        # Most stacks of rows have nothing better for a search, which their highest score tells.
        stacks = scores.reshape(STACKED_ROWS if (end - at) % STACKED_ROWS == 0 else 1, -1, m)
        stack, search = np.divmod(np.flatnonzero(stacks.max(axis=0) >= bar), m)
        level, some = np.divmod(np.flatnonzero(stacks[:, stack, search] >= bar[search]), max(len(stack), 1))
        row, search = level * stacks.shape[1] + stack[some], search[some]
        if 8 * len(row) > scores.size:
            exact = (rows[at:end] @ searches.T)[row, search]
        else:
            exact = np.einsum("ij,ij->i", searches[search], rows[at + row])
        micro = np.rint(exact * MICRO).astype(np.int64)
        keep = micro >= least[search]
        fresh.append((search[keep] << 21 | MICRO - micro[keep]) << 32 | at + row[keep])
        at = end
        if at >= 1.5 * sorted_at or at == n:
            held, fresh, sorted_at = np.sort(np.concatenate([held, *fresh])), [], at
            first = np.searchsorted(held, numbers << 53)
            full = np.flatnonzero(np.diff(first) >= k)
            least[full] = MICRO + 1 - (held[first[full] + k - 1] >> 32 & (1 << 21) - 1)
            wanted = (least[full] - 0.5) / MICRO
            bar[full] = wanted - error * (np.abs(wanted) if of_score else 1)
            held = held[np.arange(len(held)) - first[held >> 53] < k]
    return held >> 53, held & (1 << 32) - 1, MICRO - (held >> 32 & (1 << 21) - 1)


def arrow_top_k(rows: pa.Table, searches: pa.Table, k: int) -> pa.Table:
    """Top ``k`` rows of the block per search, by rounded cosine desc, log_id asc.

    ``rows``: log_id, log_level, component, embedding.
    ``searches``: query_id, log_level, component, query_vector.
    Rows whose vector is all zeros, holds a non-finite value or has another
    length than the search's vector are not candidates, nor are rows failing a
    level or component filter.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(rows) and len(searches):
        rows = rows.sort_by("log_id")
        log_ids, query_ids = rows["log_id"].to_numpy(), searches["query_id"].to_numpy()
        vectors, asked = _vectors(rows["embedding"]), _vectors(searches["query_vector"])
        groups = list(_filters(rows, searches))
        for dim in np.setdiff1d(asked[2], [0]).tolist():
            (row_at, units), (search_at, wanted) = _live(vectors, dim), _live(asked, dim)
            quick, place = units.astype(np.float32), np.full(len(searches), -1)
            place[search_at] = np.arange(len(search_at))
            for some, fits in groups:
                some = some[place[some] >= 0]
                mine = np.flatnonzero(fits[row_at])
                if not len(some) or not len(mine):
                    continue
                every = len(mine) == len(units)
                r, q = (units, quick) if every else (units[mine], quick[mine])
                some = some[_by_used_numbers(wanted[place[some]])]
                for i in range(0, len(some), TILE_SEARCHES):
                    part = some[i : i + TILE_SEARCHES]
                    tile = wanted[place[part]]
                    used = np.flatnonzero(tile.any(axis=0))
                    if 2 * len(used) > dim:
                        search, row, micro = _best(r, q, tile, k)
                    else:
                        search, row, micro = _best(r[:, used], q[:, used], tile[:, used], k)
                    found.append((query_ids[part[search]], log_ids[row_at[mine[row]]], micro / MICRO))
    return pa.table(dict(zip(("query_id", "log_id", "score"), map(np.concatenate, zip(*found)))))


def block_top_k(rows: pd.DataFrame, searches: pd.DataFrame, k: int) -> pd.DataFrame:
    """``arrow_top_k`` for pandas tables."""
    tables = (pa.Table.from_pandas(t, preserve_index=False) for t in (rows, searches))
    return arrow_top_k(*tables, k).to_pandas()
