"""Balanced shards of a document table, cut as a minimax contiguous partition.

Documents with equal texts form atomic groups, which a shard never splits.
The groups are ordered by a hash of their text and summed into a fixed number
of runs, so the table that is cut has the same size for any corpus. The
smallest capacity with which the runs fit into the shards is found by binary
search, each try packing greedily; then the runs are cut into shards within
that capacity, each as near to the mean of what is left as it allows.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtrawl.llm.storage import stored

ROW_BYTES = 16  # added to each document's text for its other columns


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The least capacity at which groups with these running totals fit into ``shards`` runs."""

    def fits(capacity: int) -> bool:
        at, filled = 0, 0
        for _ in range(shards):
            at = bisect_right(ends, filled + capacity)
            if at == len(ends):
                return True
            filled = ends[at - 1] if at else 0
        return False

    if not ends:
        return 0
    low = max([-(-ends[-1] // shards), *(b - a for a, b in zip([0, *ends], ends))])
    high = ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_groups(sizes: list[int], shards: int) -> list[int]:
    """The shard of each ordered group; no shard exceeds the smallest feasible capacity."""
    ends = list(accumulate(sizes))
    capacity, total = smallest_capacity(ends, shards), ends[-1] if ends else 0
    # latest[s]: the running total from which shards s, s + 1, ... can still take the rest.
    latest, starts = [total], [0, *ends]
    for _ in range(shards):
        latest.append(starts[bisect_right(starts, latest[-1] - capacity - 1)])
    latest.reverse()
    # Groups above the mean fill a shard each; the mean of the others counts for the rest.
    large = [size if size * shards > total else 0 for size in sizes]
    large_bytes, large_groups, out, at, filled = sum(large), sum(map(bool, large)), [], 0, 0
    for shard in range(shards):
        target = filled + (total - filled - large_bytes) / max(1, shards - shard - large_groups)
        most = bisect_right(ends, filled + capacity)
        to = min(bisect_right(ends, target), most)
        if to < most and ends[to] - target < target - (ends[to - 1] if to else 0):
            to += 1
        while to < most and (ends[to - 1] if to else 0) < latest[shard + 1]:
            to += 1
        to = max(to, min(at + 1, len(ends))) if shard < shards - 1 else len(ends)
        out += [shard] * (to - at)
        large_bytes -= sum(large[at:to])
        large_groups -= sum(map(bool, large[at:to]))
        at, filled = to, ends[to - 1] if to else 0
    return out


def _run(text: Column, runs: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(runs)).cast("int")


def shard_documents(docs: DataFrame, shards: int, runs: int = 1 << 16, slot_rows: int = 1 << 18) -> DataFrame:
    """Deal all rows to ``shards`` shards of near equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the
    text's UTF-8 bytes plus ``ROW_BYTES``, a checksum of the text, the law
    ``bytes``, the shard, the row's place in its shard from 0 without gaps, and
    null (a new shard moves all cuts). A null text counts as an empty one.
    Rows may repeat. ``runs`` bounds the table that is cut; a place is found
    inside parts of about ``slot_rows`` rows, so no task sorts a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), _run(text, runs).alias("run")
    )
    sizes = {r.run: (r.size, r.n) for r in rows.groupBy("run").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    order = sorted(sizes)
    shard_of = dict(zip(order, cut_groups([sizes[r][0] for r in order], shards)))
    # The cuts as the last run of each shard: a row's shard is the number of cuts before its run.
    last = [max((r for r in order if shard_of[r] <= s), default=-1) for s in range(shards - 1)]
    shard = sum(((F.col("run") > cut).cast("int") for cut in last), F.lit(0))
    parts = max(1, sum(n for _, n in sizes.values()) // (slot_rows * shards))
    dealt = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(dealt.groupBy("shard", "part").count(), "shard-counts")
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (
        dealt.withColumn("place", place)
        .join(offsets, ["shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )
