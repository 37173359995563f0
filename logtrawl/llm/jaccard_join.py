"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

The join follows the adaptive prefix scheme. All documents order their
shingles in the same way, rare ones first. If two sets are similar enough, the
first n - o + l shingles of each (n its size, o the least overlap it needs)
share at least l. Each document picks its own l: a longer prefix costs more
entries to look up but demands more matches before two documents are compared,
which pays where shingles are common. How common a shingle is comes from a
table of hashed counts of fixed size.

Only links that can join groups are looked for. Documents with the same set
are one node. Nodes are first compared with a few that share their least
shingle hashes and differ little in a few parity bits, which gathers large groups of
copies with a few links for each copy. Then all pairs across the groups found
are counted by their prefixes and compared, which finds every other link. Pairs
whose sizes or parity bits prove them too different are not counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtrawl.llm.arrow_text import TextSlice, mix, split_rows, text_slices, word_hashes
from logtrawl.llm.components import connected_components
from logtrawl.llm.storage import filter_bit, filter_bits, has_bit, stored

COUNT_BITS, COUNT_PARTS = 20, 16
KEYS = 3  # least hashes of each set, which bring sets together
LEADERS, TRIED = 16, 6  # nodes that lead at a key, and how many of them a node is compared with
LEVELS = (1, 2, 4, 8, 16)
PARITY_BITS = 2048  # a power of two; few enough differing shingles share a bit in sets of some hundred
BRIEF = 8
SLICE_BYTES = 1 << 20  # text hashed at once, which takes many times as much memory


def shingle_sets(part: TextSlice, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, ascending; a row of fewer words has one shingle, of all of them."""
    words = word_hashes(part)
    salts = mix(np.arange(1, size + 1, dtype=np.uint64))
    n = max(0, len(words.hashes) - size + 1)
    joined = np.zeros(n, np.uint64)
    for i, salt in enumerate(salts):
        joined += words.hashes[i : i + n] * (salt | np.uint64(1))
    joined = mix(joined)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found = np.sort(joined[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield mix(np.add.reduce(words.hashes[a:b] * (salts[: b - a] | np.uint64(1)), keepdims=True) + np.uint64(b - a))
        else:
            yield joined[:0]


def set_node(shingles: np.ndarray) -> int:
    """A number for the set (its elements' order does not matter)."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5)), keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def parity_bits(shingles: np.ndarray) -> bytes:
    """One bit for each of ``PARITY_BITS`` hash values: whether an odd number of shingles has it.

    Shingles that two sets share cancel out, so the sets differ in at least as
    many shingles as their bits differ in.
    """
    return np.packbits(np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1).tobytes()


def folded(parity: bytes) -> np.ndarray:
    """Parity bits of fewer hash values, as ``BRIEF`` numbers of 64 bits."""
    return np.bitwise_xor.reduce(np.frombuffer(parity, np.int64).reshape(-1, BRIEF))


def needed_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap of a set of ``n`` with any similar set: ``percent`` of n, rounded up."""
    return -(-n * percent // 100)


def least_shared(both: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two similar sets share at least, given the sum of their sizes."""
    return -(-both * percent // (100 + percent))


def _summed(lines: DataFrame, key: str, value: str, kind) -> DataFrame:
    """Add up arrays (as bytes) by key."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, kind).astype(np.int64) for x in table[value].to_pylist()).astype(kind)
        return pa.table({key: table[key][:1], value: pa.array([total.tobytes()], pa.binary())})

    return lines.select(key, value).groupBy(key).applyInArrow(add, f"{key} int, {value} binary")


def _signatures(rows: DataFrame, size: int) -> DataFrame:
    """``doc_id, node, n, keys, brief, parity`` of each document and, in rows of their own, parts of the shingle counts."""
    schema = "doc_id long, node long, n long, keys array<long>, brief array<long>, parity binary, part int, counts binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for part in text_slices(batches, SLICE_BYTES):
            sets = list(shingle_sets(part, size))
            counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts)).astype(np.uint32)
            none = pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.binary())
            nodes = pa.array([set_node(s) if len(s) else None for s in sets], pa.int64())
            sizes, keys = pa.array([len(s) for s in sets], pa.int64()), pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64()))
            parity = [parity_bits(s) for s in sets]
            brief = pa.array([folded(p) for p in parity], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.keys, nodes, sizes, keys, brief, pa.array(parity, pa.binary()), *none], names=names)
        none = [*[pa.nulls(COUNT_PARTS, pa.int64())] * 3, *[pa.nulls(COUNT_PARTS, pa.list_(pa.int64()))] * 2, pa.nulls(COUNT_PARTS, pa.binary())]
        lines = pa.array([x.tobytes() for x in counts.reshape(COUNT_PARTS, -1)], pa.binary())
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(COUNT_PARTS), pa.int32()), lines], names=names)

    return rows.mapInArrow(sign, schema)


def ordered_shingles(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shingles as numbers that ascend from rare to common: a count class, then the hash."""
    common = np.minimum(np.log2(np.maximum(counts[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], 1)) * 4, 127)
    return np.sort(common.astype(np.uint64) << np.uint64(56) | mix(shingles) >> np.uint64(8))


def prefix_length(ordered: np.ndarray, percent: int) -> int:
    """Choose l by cost and return the length of the prefix, n - o + l.

    The entries behind the prefix cost one unit each; of these, a share of at
    most 1/l can reach l matches and cost a comparison of n units over 8.
    """
    n = len(ordered)
    overlap = needed_overlap(n, percent)
    behind = np.cumsum(np.exp2((ordered[: n - overlap + LEVELS[-1]] >> np.uint64(56)).astype(np.float64) / 4))
    options = [level for level in LEVELS if level <= overlap]
    costs = [behind[n - overlap + level - 1] * (1 + n / 8 / level) for level in options]
    return n - overlap + options[int(np.argmin(costs))]


_POSTINGS = "bucket int, tokens binary, rows binary, nodes binary"


def _postings(rows: DataFrame, counts: np.ndarray, buckets: int, size: int, percent: int) -> DataFrame:
    """The prefixes of all distinct sets, dealt by shingle. ``nodes`` has node, n and prefix length of each row."""
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def emit(held: list[np.ndarray], nodes: list[tuple]) -> pa.RecordBatch:
        tokens = np.concatenate(held)
        row = np.repeat(np.arange(len(held), dtype=np.uint32), [len(h) for h in held])
        bucket = (mix(tokens) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.int64), kind="stable")
        edges, table, out = np.searchsorted(bucket[order], np.arange(buckets + 1)), np.array(nodes, np.int64), []
        for b in np.flatnonzero(np.diff(edges)):
            own = order[edges[b] : edges[b + 1]]
            used, at = np.unique(row[own], return_inverse=True)
            out.append((int(b), tokens[own].tobytes(), at.astype(np.uint32).tobytes(), table[used].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*out))], names=["bucket", "tokens", "rows", "nodes"]
        )

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, nodes, total, seen = [], [], 0, set()
        for part in text_slices(batches, SLICE_BYTES):
            for shingles in shingle_sets(part, size):
                # A set of n shingles is most like one that has them all and one more.
                if 100 * len(shingles) < percent * (len(shingles) + 1) or (node := set_node(shingles)) in seen:
                    continue
                seen.add(node)
                ordered = ordered_shingles(shingles, shared.value)
                n = prefix_length(ordered, percent)
                held.append(ordered[:n])
                nodes.append((node, len(shingles), n))
                total += n
            if total > 1 << 20:
                yield emit(held, nodes)
                held, nodes, total = [], [], 0
        if held:
            yield emit(held, nodes)

    return rows.select("doc_id", "text").mapInArrow(post, _POSTINGS)


def _shared_tokens(postings: DataFrame) -> DataFrame:
    """The entries of all shingles that more than one node has in its prefix."""

    def gather(table: pa.Table) -> pa.Table:
        tokens, nodes = [], []
        for part in table.select(["tokens", "rows", "nodes"]).to_pylist():
            tokens.append(np.frombuffer(part["tokens"], np.uint64))
            nodes.append(np.frombuffer(part["nodes"], np.int64).reshape(-1, 3)[np.frombuffer(part["rows"], np.uint32)])
        token, node = np.concatenate(tokens), np.concatenate(nodes)
        order = np.argsort(token)
        token = token[order]
        same = token[1:] == token[:-1]
        kept = np.concatenate((same, [False])) | np.concatenate(([False], same))
        token, node = token[kept], node[order[kept]]
        order = np.lexsort((node[:, 0], token))
        token, node = token[order], node[order]
        new = np.concatenate(([True], (token[1:] != token[:-1]) | (node[1:, 0] != node[:-1, 0])))[: len(token)]
        token, node = token[new], node[new]
        bucket = pa.array(np.full(len(token), table["bucket"][0].as_py(), np.int32))
        return pa.table({"bucket": bucket, "token": token.view(np.int64), "node": node[:, 0], "n": node[:, 1], "prefix": node[:, 2]})

    return postings.groupBy("bucket").applyInArrow(gather, "bucket int, token long, node long, n long, prefix long")


_PAIRS = "a long, b long, shared long, least long"


def _pair_table(a: np.ndarray, b: np.ndarray, n: np.ndarray, prefix: np.ndarray, nodes: np.ndarray, percent: int) -> pa.Table:
    """Count equal pairs (numbers of entries) and the matches they need.

    Of the shingles that both sets have, those beyond the end of the shorter
    reach are not counted; there are at most as many as one set has left.
    """
    pairs, shared = np.unique(a.astype(np.int64) << 32 | b, return_counts=True)
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    least = least_shared(n[a] + n[b], percent) -np.maximum(n[a] - prefix[a], n[b] - prefix[b])
    return pa.table({"a": nodes[a], "b": nodes[b], "shared": shared, "least": np.maximum(least, 1)})


def _entries(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Runs of equal tokens, and the distinct nodes that the entries name by number."""
    column = {c: table[c].to_numpy() for c in ("node", "token", "n", "prefix")}
    order = np.lexsort((column["node"], column["token"]))
    token = column["token"][order]
    nodes, first, number = np.unique(column["node"], return_index=True, return_inverse=True)
    starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
    return number[order], starts, np.append(starts[1:], len(token)), nodes, column["n"][first], column["prefix"][first], first


def _leading_pairs(documents: DataFrame, percent: int) -> DataFrame:
    """Pair each node with the leaders at its keys that differ least from it in their brief parity bits.

    These pairs only gather groups early; which of them are missed changes no result.
    """
    each = F.struct("node", "n", "brief")
    nodes = documents.where(f"n > {KEYS - 1}").groupBy("node").agg(F.first("n").alias("n"), F.first("brief").alias("brief"), F.first("keys").alias("keys"))
    keyed = nodes.select("node", "n", "brief", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key", F.pmod(F.hash("node"), F.lit(LEADERS)).alias("turn")).agg(F.min(each).alias("leader"))
    leaders = leaders.groupBy("key").agg(F.collect_list("leader").alias("leaders"))
    pairs = keyed.join(leaders, "key").select("node", "n", "brief", F.explode("leaders").alias("other")).where("node <> other.node")
    differ = sum(F.bit_count(F.col("brief")[i].bitwiseXOR(F.col("other.brief")[i])) for i in range(BRIEF))
    both = F.col("n") + F.col("other.n")
    near = pairs.select("node", F.col("other.node").alias("other"), differ.alias("differ"), both.alias("both"))
    near = near.where(F.col("differ") <= F.col("both") * (100 - percent) / (100 + percent)).select("node", "other", "differ").distinct()
    place = F.row_number().over(Window.partitionBy("node").orderBy("differ", "other"))
    best = near.withColumn("place", place).where(F.col("place") <= TRIED)
    return best.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _crossing_tokens(tokens: DataFrame) -> DataFrame:
    """The entries of those shingles that nodes of different groups have."""

    def differing(table: pa.Table) -> pa.Table:
        token, group = table["token"].to_numpy(), table["component"].to_numpy()
        order = np.argsort(token, kind="stable")
        starts = np.flatnonzero(np.concatenate(([True], np.diff(token[order]) != 0)))
        differ = np.minimum.reduceat(group[order], starts) != np.maximum.reduceat(group[order], starts)
        return table.take(pa.array(order[np.repeat(differ, np.diff(np.append(starts, len(order))))]))

    return tokens.groupBy("bucket").applyInArrow(differing, tokens.schema)


def _crossing_pairs(tokens: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes that share a shingle, belong to different groups and may be similar by size and parity bits."""

    def cross(table: pa.Table) -> pa.Table:
        number, starts, ends, nodes, n, prefix, first = _entries(table)
        group = table["component"].to_numpy()[first]
        parity = np.frombuffer(b"".join(table["parity"].take(pa.array(first)).to_pylist()), np.uint64).reshape(len(first), -1)
        firsts, seconds = [], []
        for a, b in zip(starts.tolist(), ends.tolist()):
            run = number[a:b]
            run = run[np.argsort(n[run], kind="stable")]
            sizes, groups = n[run], group[run]
            reach = np.searchsorted(sizes, sizes * 100 // percent, "right")
            for i in range(len(run) - 1):
                others = run[i + 1 : reach[i]][groups[i + 1 : reach[i]] != groups[i]]
                both = n[run[i]] + n[others]
                differ_in = np.bitwise_count(parity[run[i]] ^ parity[others]).sum(1, dtype=np.int64)
                others = others[differ_in <= both - 2 * least_shared(both, percent)]
                firsts.append(np.minimum(run[i], others))
                seconds.append(np.maximum(run[i], others))
        if not firsts:
            return pa.table({c: np.zeros(0, np.int64) for c in ("a", "b", "shared", "least")})
        return _pair_table(np.concatenate(firsts), np.concatenate(seconds), n, prefix, nodes, percent)

    return tokens.groupBy("bucket").applyInArrow(cross, _PAIRS)


def _similar(pairs: DataFrame, rows: DataFrame, holders: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the whole sets of each pair ``a, b`` and keep the similar ones.

    Only the documents that stand for these nodes are read again. A bit string
    of fixed size, set for their ids, leaves out most others before their sets
    are made; the join with ``holders`` leaves out the rest.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = stored(holders.join(nodes, "node", "left_semi").select("node", "doc_id"), "nodes-to-compare")
    shared = rows.sparkSession.sparkContext.broadcast(filter_bits(needed, "doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = has_bit(shared.value, batch.column(2).to_numpy())
            for part in text_slices([batch.select([0, 1]).filter(pa.array(chosen))], SLICE_BYTES):
                found = [s.tobytes() for s in shingle_sets(part, size)]
                yield pa.RecordBatch.from_arrays([part.keys, pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    made = rows.select("doc_id", "text", filter_bit("doc_id").alias("bit")).mapInArrow(sets, "doc_id long, shingles binary")
    # A doc_id that occurs more than once may have several texts; each stands only for its own set.
    known = stored(needed.join(made, "doc_id").select("node", "shingles"), "sets-to-compare")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate((x, y)))
                same = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(100 * same >= percent * (len(both) - same))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    a, b = (known.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_shingles")) for c in "ab")
    return stored(pairs.select("a", "b").join(b, "b").join(a, "a").select("a", "b", "a_shingles", "b_shingles").mapInArrow(compare, "a long, b long"), "similar")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by similar shingle sets: ``doc_id, n_shingles, component_id``.

    Two documents are linked if their sets of ``size``-word shingles (letters
    A-Z in lower case) have ``percent`` percent of their union in common;
    ``component_id`` is the smallest ``doc_id`` reachable by links. A null text
    or one without words has no shingles and is linked with nothing. Every
    link counts, however large the group; shingles and sets are told apart by
    64-bit hashes. Rows without a ``doc_id`` are left out.
    """
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed = stored(_signatures(rows, size), "shingle-signatures")
    counts = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), np.uint32)
    for line in _summed(signed.where("part is not null"), "part", "counts", np.uint32).collect():  # 4 MB in all
        counts[line["part"]] = np.frombuffer(line["counts"], np.uint32)
    documents = signed.where("doc_id is not null").select("doc_id", "node", "n")
    holders = documents.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    tokens = stored(_shared_tokens(_postings(rows, counts.ravel(), buckets, size, percent)), "shared-shingles")

    links = _similar(stored(_leading_pairs(signed.where("node is not null"), percent), "leading-pairs"), rows, holders, size, percent)
    groups = connected_components(links)

    grouped = tokens.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = stored(_crossing_tokens(grouped), "crossing-shingles")
    parity = signed.join(apart.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("parity").alias("parity"))
    labelled = apart.join(parity, "node")
    crossing = _crossing_pairs(labelled, percent).groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.first("least").alias("least"))
    more = _similar(stored(crossing.where("shared >= least").select("a", "b"), "crossing-pairs"), rows, holders, size, percent)
    groups = connected_components(links.unionByName(more))

    labels = documents.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labels.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return labels.join(least, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
