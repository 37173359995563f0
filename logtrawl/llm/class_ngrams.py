"""Language-model scores from class-based bigrams.

Every word belongs to a class, and a word's probability is that of its class
after the class before it, times that of the word within its class. Classes
are formed by exchange clustering over word types: each of the most frequent
words is a type of its own, and all others are pooled by their last letters,
so the table that is clustered keeps a fixed size. Then every other word moves
to the class that its own neighbours make likeliest. All counts are taken over
the whole corpus.

Documents are kept in blocks, as places in a list of the block's distinct
words. Tasks send these words, with the classes around them, to the task that
counts them in all blocks; it answers with each word's class and count. Texts
are never shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrawl.llm.arrow_text import TextSlice, mix, text_slices, word_hashes
from logtrawl.llm.storage import stored

END = np.uint64(0x5BD1E995_1B873593)  # stands for the end of a document among the word hashes


@dataclass
class Tokens:
    """Word hashes with an end after each row, and the word pool of each."""

    hashes: np.ndarray
    pools: np.ndarray
    first: np.ndarray


def tokens_of(part: TextSlice, pools: int) -> Tokens:
    """Pool 0 is the end; a word's pool is a hash of its last two bytes and whether it is one or two bytes long."""
    words = word_hashes(part)
    first = words.first + np.arange(len(part) + 1)
    hashes, pool = np.full(first[-1], END), np.zeros(first[-1], np.int16)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    hashes[inside] = words.hashes
    last = part.data[words.ends - 1].astype(np.uint64)
    length = np.minimum(words.ends - words.starts, 3).astype(np.uint64)
    before = np.where(length > 1, part.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    pool[inside] = 1 + (mix(last | before << np.uint64(8) | length << np.uint64(16)) % np.uint64(pools)).astype(np.int16)
    return Tokens(hashes, pool, first)


def _blob(x: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(x).tobytes(), 1)


def _array(raw: bytes, kind) -> np.ndarray:
    return np.frombuffer(zlib.decompress(raw), kind)


_BLOCK = "block long, words binary, pools binary, tokens binary, sizes binary, keys binary"


def _word_blocks(rows: DataFrame, pools: int) -> DataFrame:
    """Blocks of documents as places in a list of the block's words.

    ``words`` are the distinct hashes in ascending order, ``pools`` their pools.
    ``tokens`` are the places of all documents' words, ``sizes`` tells how many
    each document has, and ``keys`` has two numbers for each: its id, and
    whether the model may learn from it.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = np.column_stack([batch.column(i).cast(pa.int64()).to_numpy() for i in (0, 2)])
            at = 0
            for part in text_slices([batch.select([0, 1])]):
                tokens = tokens_of(part, pools)
                words, place = np.unique(tokens.hashes, return_inverse=True)
                pool_of = np.zeros(len(words), np.int16)
                pool_of[place] = tokens.pools
                arrays = pool_of, place.astype(np.uint32), np.diff(tokens.first), ids[at : at + len(part)]
                yield _line(_BLOCK, task << 32 | number, words.tobytes(), *map(_blob, arrays))
                at, number = at + len(part), number + 1

    return rows.select("doc_id", "text", "learn").mapInArrow(blocks, _BLOCK)


def _line(schema: str, *values) -> pa.RecordBatch:
    """A row of numbers and bytes."""
    columns = [pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int64()) for v in values]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])


@dataclass
class Block:
    """A row of ``_word_blocks``; document ``i`` owns tokens ``first[i]`` to ``first[i + 1]``."""

    number: int
    words: np.ndarray
    pools: np.ndarray
    tokens: np.ndarray
    first: np.ndarray
    learn: np.ndarray  # for each token


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            number, words, pools, tokens, sizes, keys = (c[i].as_py() for c in batch.columns)
            sizes = _array(sizes, np.int64)
            learn = np.repeat(_array(keys, np.int64).reshape(-1, 2)[:, 1] > 0, sizes)
            first = np.concatenate(([0], np.cumsum(sizes)))
            yield Block(number, np.frombuffer(words, np.uint64), _array(pools, np.int16), _array(tokens, np.uint32), first, learn)


def _dealt(words: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """Each bucket that has some of the ascending ``words``, and the run of them that it has."""
    edges = np.searchsorted((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
    for bucket in np.flatnonzero(np.diff(edges)).tolist():
        yield bucket, int(edges[bucket]), int(edges[bucket + 1])


def _frequent_words(blocks: DataFrame, buckets: int, most: int) -> np.ndarray:
    """Hashes of the ``most`` frequent words of the documents to learn from, ascending."""
    sent = "bucket long, words binary, counts binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _read_blocks(batches):
            counts = np.bincount(b.tokens[b.learn], minlength=len(b.words))
            words, counts = b.words[counts > 0], counts[counts > 0]
            for bucket, i, j in _dealt(words, buckets):
                yield _line(sent, bucket, words[i:j].tobytes(), _blob(counts[i:j]))

    def count(table: pa.Table) -> pa.Table:
        words = np.concatenate([np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()])
        words, place = np.unique(words, return_inverse=True)
        counts = np.bincount(place, np.concatenate([_array(x, np.int64) for x in table["counts"].to_pylist()])).astype(np.int64)
        top = np.lexsort((words, -counts))[:most]
        return pa.table({"word": words[top].view(np.int64), "count": counts[top]})

    counted = blocks.mapInArrow(send, sent).groupBy("bucket").applyInArrow(count, "word long, count long")
    top = counted.orderBy(F.desc("count"), "word").limit(most).collect()
    return np.sort(np.array([w["word"] for w in top], np.int64).view(np.uint64))


def _types(words: np.ndarray, word_pools: np.ndarray, frequent: np.ndarray, pools: int) -> np.ndarray:
    """The type of each word: its pool, or its own if it is frequent."""
    if not len(frequent):
        return word_pools.astype(np.int64)
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, pools + 1 + at, word_pools)


def _type_pairs(blocks: DataFrame, frequent: np.ndarray, pools: int) -> np.ndarray:
    """How often each type follows each other one (a table of fixed size), over all documents to learn from."""
    n = pools + 1 + len(frequent)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, np.int64)
        for b in _read_blocks(batches):
            types = _types(b.words, b.pools, frequent, pools)[b.tokens]
            total += np.bincount((_before(types, b.first, 0) * n + types)[b.learn], minlength=n * n)
        lines = [_blob(x) for x in total.reshape(n, n)]
        yield pa.RecordBatch.from_arrays([pa.array(range(n), pa.int32()), pa.array(lines, pa.binary())], names=["type", "after"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(_array(x, np.int64) for x in table["after"].to_pylist())
        return pa.table({"type": table["type"][:1], "after": pa.array([_blob(total)], pa.binary())})

    schema = "type int, after binary"
    out = np.zeros((n, n), np.int64)
    for line in blocks.mapInArrow(pairs, schema).groupBy("type").applyInArrow(add, schema).collect():  # one line per type
        out[line["type"]] = _array(bytes(line["after"]), np.int64)
    return out


def _before(values: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """The value before each token; ``start`` before the first one of a document."""
    out = np.concatenate(([start], values[:-1]))
    out[first[:-1]] = start
    return out


def exchange_clusters(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Assign types to classes: move each to the class that makes the pairs likeliest, until none moves.

    The likelihood of a class bigram model is, up to a constant, the sum of
    n log n over class pairs less that over the classes on either side.
    """
    n = len(pairs)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    own = np.zeros(n, np.int64)
    own[order] = np.arange(n) % classes

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    member = np.eye(classes)[own]
    table, diagonal = member.T @ pairs @ member, np.arange(classes)
    moved = True
    while moved:
        moved = False
        for w in order:
            member[w] = 0
            after, before, both = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            c = own[w]
            table[c] -= after
            table[:, c] -= before
            table[c, c] -= both
            lines, columns = f(table + after) - f(table), f(table + before[:, None]) - f(table)
            inner = table[diagonal, diagonal]
            gain = lines.sum(1) + columns.sum(0) - lines[diagonal, diagonal] - columns[diagonal, diagonal]
            gain += f(inner + after + before + both) - f(inner)
            for side, more in ((table.sum(1), after.sum() + both), (table.sum(0), before.sum() + both)):
                gain -= f(side + more) - f(side)
            best = int(gain.argmax()) if gain.max() > gain[c] + 1e-6 else c
            moved |= best != c
            own[w], member[w, best] = best, 1
            table[best] += after
            table[:, best] += before
            table[best, best] += both
    return own


def _chances(pairs: np.ndarray) -> np.ndarray:
    """P(class | class before) from counts, smoothed by how frequent each class is."""
    single = (pairs.sum(0) + 1) / (pairs.sum() + len(pairs))
    return (pairs + len(pairs) * single) / (pairs.sum(1, keepdims=True) + len(pairs))


@dataclass
class WordClasses:
    """Types (pools, then frequent words) with their classes, and how well words fit each class."""

    pools: int
    frequent: np.ndarray  # hashes of the frequent words, ascending
    type_class: np.ndarray
    fits: np.ndarray  # (classes before, then classes after) x classes: log-likelihood that one such neighbour adds


_ANSWER = "block long, bucket long, classes binary, counts binary, totals array<struct<class: long, tokens: long, words: long>>"
_ANSWER_ARROW = pa.schema({
    "block": pa.int64(), "bucket": pa.int64(), "classes": pa.binary(), "counts": pa.binary(),
    "totals": pa.list_(pa.struct({"class": pa.int64(), "tokens": pa.int64(), "words": pa.int64()})),
})


def _assign_words(blocks: DataFrame, known: WordClasses, buckets: int) -> DataFrame:
    """Give every word its likeliest class, and answer each block with its words' classes and counts.

    The classes on either side of a word are counted over all documents to
    learn from. Frequent words and the end keep the class of their type, as do
    words that only other documents have. ``totals`` has the tokens and
    distinct words of each class.
    """
    shared, n = blocks.sparkSession.sparkContext.broadcast(known), known.fits.shape[1]
    sent = "bucket long, block long, words binary, types binary, uses binary, sides binary, times binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in _read_blocks(batches):
            types = _types(b.words, b.pools, m.frequent, m.pools)
            own, word = m.type_class[types][b.tokens], b.tokens.astype(np.int64) * 2 * n
            followed = b.learn.copy()
            followed[b.first[1:] - 1] = False
            sides = (word + _before(own, b.first, m.type_class[0]))[b.learn], (word + n + np.append(own[1:], 0))[followed]
            sides, times = np.unique(np.concatenate(sides), return_counts=True)
            word, side = np.divmod(sides, 2 * n)
            for bucket, i, j in _dealt(b.words, buckets):
                c, d = np.searchsorted(word, [i, j])
                arrays = types[i:j].astype(np.int32), np.bincount(word[c:d] - i, minlength=j - i), side[c:d].astype(np.int32), times[c:d]
                yield _line(sent, bucket, b.number, b.words[i:j].tobytes(), *map(_blob, arrays))

    def assign(table: pa.Table) -> pa.Table:
        m, parts = shared.value, table.to_pylist()
        listed = [np.frombuffer(p["words"], np.uint64) for p in parts]
        words, place = np.unique(np.concatenate(listed), return_inverse=True)
        types = np.zeros(len(words), np.int64)
        types[place] = np.concatenate([_array(p["types"], np.int32) for p in parts])
        sides = np.repeat(place * 2 * n, np.concatenate([_array(p["uses"], np.int64) for p in parts]))
        sides += np.concatenate([_array(p["sides"], np.int32) for p in parts])
        order = np.argsort(sides)
        sides, times = sides[order], np.concatenate([_array(p["times"], np.int64) for p in parts])[order]
        own, counts = m.type_class[types], np.zeros(len(words), np.int64)
        for i in range(0, len(words), 1 << 13):
            j = min(i + (1 << 13), len(words))
            c, d = np.searchsorted(sides, [i * 2 * n, j * 2 * n])
            near = np.bincount(sides[c:d] - i * 2 * n, times[c:d], minlength=(j - i) * 2 * n).reshape(-1, 2 * n)
            counts[i:j] = near[:, :n].sum(1)
            free = (counts[i:j] > 0) & (types[i:j] > 0) & (types[i:j] <= m.pools)
            own[i:j][free] = (near[free] @ m.fits).argmax(1)
        out, at = [], 0
        for p, x in zip(parts, listed):
            mine = place[at : at + len(x)]
            out.append({"block": p["block"], "bucket": p["bucket"], "classes": _blob(own[mine].astype(np.int32)), "counts": _blob(counts[mine])})
            at += len(x)
        totals = zip(np.bincount(own, counts, n).astype(int).tolist(), np.bincount(own, counts > 0, n).astype(int).tolist())
        out.append({"totals": [{"class": c, "tokens": t, "words": v} for c, (t, v) in enumerate(totals) if v]})
        return pa.Table.from_pylist(out, schema=_ANSWER_ARROW)

    return blocks.mapInArrow(send, sent).groupBy("bucket").applyInArrow(assign, _ANSWER)


_CLASSED = "keys binary, sizes binary, classes binary, count_sums binary, known binary"


def _class_blocks(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block's documents as classes of words, with the sum of log10(count + 1) and the known words of each."""

    def fill(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("bucket")  # buckets are runs of the ascending words
        classes = np.concatenate([_array(x, np.int32) for x in found["classes"].to_pylist()])
        counts = np.concatenate([_array(x, np.int64) for x in found["counts"].to_pylist()])
        keys, sizes, tokens = (block[c][0].as_py() for c in ("keys", "sizes", "tokens"))
        tokens, first = _array(tokens, np.uint32), np.cumsum(_array(sizes, np.int64)) - _array(sizes, np.int64)
        sums = np.add.reduceat(np.log10(counts + 1.0)[tokens], first), np.add.reduceat((counts > 0).astype(np.int64)[tokens], first)
        return pa.Table.from_batches([_line(_CLASSED, keys, sizes, _blob(classes[tokens]), *map(_blob, sums))])

    answers = answers.where("block is not null").select("block", "bucket", "classes", "counts")
    blocks = blocks.select("block", "tokens", "sizes", "keys")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(fill, _CLASSED)


def _read_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys, bounds, classes, count sums and known words of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            keys, sizes, classes, sums, known = (c[i].as_py() for c in batch.columns)
            first = np.concatenate(([0], np.cumsum(_array(sizes, np.int64))))
            yield _array(keys, np.int64).reshape(-1, 2), first, _array(classes, np.int32), _array(sums, np.float64), _array(known, np.int64)


def _class_pairs(classed: DataFrame, classes: int, start: int) -> np.ndarray:
    """How often each class follows each other one, over all documents to learn from."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for keys, first, own, _, _ in _read_classes(batches):
            learn = np.repeat(keys[:, 1] > 0, np.diff(first))
            total += np.bincount((_before(own, first, start) * classes + own)[learn], minlength=classes * classes)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    out = np.zeros(classes * classes)
    for line in classed.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[line["pair"]] = line["n"]
    return out.reshape(classes, classes)


def score_documents(docs: DataFrame, learn: Column, pools: int = 255, frequent: int = 512, classes: int = 64) -> DataFrame:
    """Score each whole text with a class bigram model learned where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score,
    perplexity``. Tokens are the words, letters A-Z in lower case, and an end.
    ``base_score`` is the log10 probability by single words with one added to
    each count, ``score`` that by the class model, which smooths a word within
    its class in the same way. A null text has the end only; rows without a
    ``doc_id`` are left out. Words are told apart by 64-bit hashes.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.where("doc_id is not null").select("doc_id", text, F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = stored(_word_blocks(rows, pools), "word-blocks")
    listed = _frequent_words(blocks, buckets, frequent)
    pairs = _type_pairs(blocks, listed, pools).astype(np.float64)
    own = exchange_clusters(pairs, classes)
    member = np.eye(classes)[own]
    seen = member.T @ pairs @ member
    chance = np.log(_chances(seen))
    known = WordClasses(pools, listed, own, np.vstack([chance - np.log(seen.sum(0) + 1), chance.T]))
    answers = stored(_assign_words(blocks, known, buckets), "word-classes")
    tokens, distinct = np.zeros(classes), np.zeros(classes)
    for t in answers.select(F.inline("totals")).groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect():
        tokens[t["class"]], distinct[t["class"]] = t["tokens"], t["words"]
    total, vocabulary, start = int(tokens.sum()), int(distinct.sum()), int(own[0])
    classed = stored(_class_blocks(blocks, answers), "class-blocks")
    steps = np.log10(_chances(_class_pairs(classed, classes, start))) - np.log10(tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, first, own, sums, known in _read_classes(batches):
            class_sums = np.add.reduceat(steps[_before(own, first, start), own], first[:-1])
            columns = keys[:, 0], np.diff(first), known, sums, class_sums + sums
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "n_tokens", "n_known", "count_sum", "score"])

    scored = classed.mapInArrow(score, "doc_id long, n_tokens long, n_known long, count_sum double, score double")
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("count_sum") - F.col("n_tokens") * math.log10(total + vocabulary + 1)).alias("base_score"),
        "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
