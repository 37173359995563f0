"""Benchmark decontamination: find test items in training documents.

An item's windows are its runs of ``window`` consecutive words, or the whole
item if it is shorter. Any occurrence of a window of n words in a document
covers a whole block of (n + 1) // 2 words that starts at a multiple of
n - (n + 1) // 2 + 1 words of the document. So a document needs to look up
only those blocks in the (broadcast) set of all blocks of that size in the
windows. Around each block found, the full windows are then compared, and
only exact occurrences count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Words: runs of ASCII letters and digits and of any non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Block tables up to this many rows are broadcast (about 16 bytes a row); larger ones are joined by shuffle.
BROADCAST_ROWS = 2_000_000


def words(text: Column) -> Column:
    """The words of a text, letters A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, size, gram``: each item's distinct windows as word lists."""
    own = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    sized = own.withColumn("size", F.least(F.size("w"), F.lit(window)))
    at = F.explode(F.expr("sequence(1, size(w) - size + 1)"))
    return sized.select("item_id", "size", "w", at.alias("at")).select("item_id", "size", F.expr("slice(w, at, size)").alias("gram")).distinct()


def find_items(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Where items' windows occur: ``doc_id, at, size, item_ids``, one row per place.

    ``docs`` has ``doc_id, w`` (a word list); ``at`` is the first word's number
    from 1.
    """
    windows = item_windows(items, window)
    by_gram = windows.groupBy("size", "gram").agg(F.collect_set("item_id").alias("item_ids")).withColumn("key", F.xxhash64("gram"))
    sizes = [r["size"] for r in by_gram.select("size").distinct().collect()]  # at most `window` of them
    found = []
    for size in sorted(sizes):
        block = (size + 1) // 2
        step = size - block + 1
        own = by_gram.where(F.col("size") == size)
        blocks = own.select(F.explode(F.expr(f"transform(sequence(1, {step}), i -> xxhash64(slice(gram, i, {block})))")).alias("block")).distinct()
        few = blocks.count() <= BROADCAST_ROWS
        looked_up = docs.where(F.size("w") >= size).select(
            "doc_id", "w", F.posexplode(F.expr(f"transform(sequence(1, size(w) - {block - 1}, {step}), i -> xxhash64(slice(w, i, {block})))")).alias("n", "block")
        )
        # Each block found asks for the windows that start at most step - 1 words before it.
        near = (
            looked_up.join(F.broadcast(blocks) if few else blocks, "block", "left_semi")
            .select("doc_id", "w", F.explode(F.expr(f"sequence(greatest(1, n * {step} + 2 - {step}), least(n * {step} + 1, size(w) - {size - 1}))")).alias("at"))
            .select("doc_id", "at", F.expr(f"slice(w, at, {size})").alias("gram"))
            .withColumn("key", F.xxhash64("gram"))
        )
        table = own.select("key", F.col("gram").alias("own_gram"), "item_ids")
        hit = near.join(F.broadcast(table) if few else table, "key").where("gram = own_gram")
        found.append(hit.select("doc_id", "at", F.lit(size).alias("size"), "item_ids"))
    empty = docs.where("false").select("doc_id", F.lit(1).alias("at"), F.lit(1).alias("size"), F.array(F.lit(None).cast(items.schema["item_id"].dataType)).alias("item_ids"))
    return reduce(DataFrame.unionByName, found) if found else empty


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """Judge each document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside any window found and ``n_items`` the
    items found; ``items_sha256`` digests their ids, sorted as strings and
    comma-joined. A document is contaminated if at least ``share`` of its words
    are hit. Documents without words or hits have zeros and the digest of an
    empty list. Items without words match nothing. ``doc_id`` is unique.
    """
    listed = docs.select("doc_id", words(F.col("text")).alias("w"))
    places = find_items(listed, items, window)
    # Words covered by overlapping windows count once: each window adds what lies beyond the furthest end before it.
    before = Window.partitionBy("doc_id").orderBy("at", F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("size")
    added = F.greatest(F.lit(0), end - F.greatest(F.col("at"), F.coalesce(F.max(end).over(before), F.lit(0))))
    hits = (
        places.select("doc_id", added.alias("added"), "item_ids")
        .groupBy("doc_id")
        .agg(F.sum("added").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))).cast("array<string>")).alias("ids"))
    )
    n_hit, ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("ids", F.array().cast("array<string>"))
    return (
        listed.select("doc_id", F.size("w").cast("long").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit >= F.lit(share) * F.col("n_words"))).alias("contaminated"),
        )
    )
