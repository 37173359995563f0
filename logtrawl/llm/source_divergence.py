"""How the vocabulary of each source departs from other sources of its language.

Each task folds whole documents into stripes: per language and term, how many
documents have it and how often each source uses it. Stripes leave the task
when they fill its memory allowance and are merged by term. A merged stripe
holds all counts of its term, so it gives the term's share of every divergence
at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtrawl.llm.arrow_text import ASCII_LOWER, text_slices, word_runs
from logtrawl.llm.storage import stored

SCALE_STEPS = 3  # probabilities are whole numbers of 1000 ** -3
HELD_TERMS = 1_000_000  # counts that a task holds before it sends its stripes on
BUCKET_TERMS = 20_000  # terms whose divergences are computed together
MATRIX_CELLS = 1 << 21

# Terms are runs of letters A-Z and of characters beyond ASCII; all other bytes part them.
_TERM_BYTES = ASCII_LOWER.copy()
_TERM_BYTES[[i for i in range(128) if not chr(i).isalpha()]] = 0x20
_TERM_TABLE = _TERM_BYTES.tobytes()


def _stripes(rows: DataFrame) -> DataFrame:
    """``lang, term, source, n, n_docs`` from each task; a null term marks that the source occurs."""
    names = ["lang", "term", "source", "n", "n_docs"]

    def emit(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in held.items():
            terms = [None, *(t.decode() for t in uses)]
            counts = [0, *uses.values()], [0, *(documents[t] for t in uses)]
            columns = [pa.array([lang] * len(terms)), pa.array(terms, pa.string()), pa.array([source] * len(terms))]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(c, pa.int64()) for c in counts], names=names)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter(), Counter())), 0
        for part in text_slices(batches):
            langs, sources = (c.to_pylist() for c in part.keys.flatten())
            for lang, source, text in zip(langs, sources, part.texts()):
                uses, documents = held[lang, source]
                before, seen = len(uses), set()
                for words in word_runs(text.translate(_TERM_TABLE)):
                    uses.update(words)
                    seen.update(words)
                documents.update(seen)
                size += len(uses) - before
                if size > HELD_TERMS:
                    yield from emit(held)
                    held.clear()
                    size = 0
        yield from emit(held)

    return rows.select(F.struct("lang", "source").alias("key"), "text").mapInArrow(
        fold, "lang string, term string, source string, n long, n_docs long"
    )


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * count / total), exact for totals up to 9 * 10**15."""
    share = np.zeros(np.broadcast(count, total).shape, np.int64)
    rest = np.broadcast_to(count, share.shape)
    for _ in range(SCALE_STEPS):
        whole, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + whole
    return share + 1


def departure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def pair_sums(term: np.ndarray, source: np.ndarray, count: np.ndarray, n_terms: int, totals: np.ndarray) -> np.ndarray:
    """Sum of ``departure`` over terms, for each source (row) against each other (column).

    ``term, source, count`` list the counts above zero, in the order of terms;
    ``totals`` has what each source's counts are divided by. Most counts are
    zero: all terms first count as unused on both sides, then each count above
    zero corrects its own row and column.
    """
    unused = scaled_share(np.ones(1, np.int64), totals)
    base = departure(unused[:, None], unused[None, :])
    sums, share = base * n_terms, scaled_share(count + 1, totals[source])
    step = max(1, MATRIX_CELLS // len(totals))
    starts = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1]))) if len(term) else np.zeros(0, np.int64)
    at = 0
    while at < len(term):
        # Whole terms, as many as fit.
        end = starts[np.searchsorted(starts, at + step, "right") - 1] if at + step < len(term) else len(term)
        if end <= at:
            after = np.searchsorted(starts, at, "right")
            end = starts[after] if after < len(starts) else len(term)
        own, used, p = term[at:end] - term[at], source[at:end], share[at:end]
        rows = np.unique(own, return_inverse=True)[1]
        matrix = np.repeat(unused[None, :], rows[-1] + 1, 0)
        matrix[rows, used] = p
        np.add.at(sums, used, departure(p[:, None], matrix[rows]) - base[used])
        taken = np.zeros(matrix.shape, bool)
        taken[rows, used] = True
        np.add.at(sums.T, used, np.where(taken[rows], 0, departure(unused[None, :], p[:, None]) - base.T[used]))
        at = end
    return sums


def _divergences(stripes: DataFrame, sources: DataFrame, terms_kept: int) -> DataFrame:
    """Per bucket of terms: its part of each pair's sum, and its most typical terms of each source."""

    def measure(terms: pa.Table, groups: pa.Table) -> pa.Table:
        names, uses, n_terms = groups["source"], groups["n"].to_numpy(), groups["n_terms"][0].as_py()
        lang, totals = groups["lang"][0].as_py(), uses + n_terms
        lists = terms["counts"].combine_chunks()
        term = pc.list_parent_indices(lists).to_numpy()
        used, count = (lists.flatten().field(c) for c in ("source", "n"))
        source, count = pc.index_in(used, names.combine_chunks()).to_numpy(), count.to_numpy()
        sums = pair_sums(term, source, count, terms.num_rows, np.maximum(totals, 1))
        a, b = np.nonzero(~np.eye(len(uses), dtype=bool))
        tables = [pa.table({"source": names.take(pa.array(a)), "part": pa.array(["pair"] * len(a), pa.string()), "item": names.take(pa.array(b)), "value": sums[a, b]})]
        if len(term):
            whole = np.zeros(terms.num_rows, np.int64)
            np.add.at(whole, term, count)
            p, q = scaled_share(count + 1, totals[source]), scaled_share(whole + 1, uses.sum() + n_terms)[term]
            typical = np.flatnonzero(p > q)
            place = np.empty(terms.num_rows, np.int64)
            place[pc.sort_indices(terms["term"].cast(pa.binary())).to_numpy()] = np.arange(terms.num_rows)
            value = departure(p, q)
            typical = typical[np.lexsort((place[term[typical]], -value[typical], source[typical]))]
            own = source[typical]
            typical = typical[np.arange(len(own)) - np.searchsorted(own, own) < terms_kept]
            tables.append(pa.table({
                "source": names.take(pa.array(source[typical])), "part": pa.array(["term"] * len(typical), pa.string()),
                "item": terms["term"].take(pa.array(term[typical])), "value": value[typical],
            }).cast(tables[0].schema))
        found = pa.concat_tables(tables)
        return found.add_column(0, "lang", pa.array([lang] * found.num_rows, pa.string()))

    dealt = sources.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)))
    sized = sources.select("lang", "buckets").distinct()
    bucket = F.pmod(F.xxhash64("term"), "buckets").alias("bucket")
    terms = stripes.where("term is not null").join(sized, "lang").select("lang", bucket, "term", "counts")
    found = terms.groupBy("lang", "bucket").cogroup(dealt.groupBy("lang", "bucket"))
    return found.applyInArrow(measure, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, least_docs: int = 3, terms_kept: int = 200) -> DataFrame:
    """Compare sources within each language: ``lang, source, part, item, value, rank``.

    The terms of a language are those that at least ``least_docs`` of its
    documents have. With p a term's smoothed share of a source's term uses, in
    billionths, and q its share elsewhere, it departs by (p - q)**2 / q,
    rounded down. Rows of part ``pair`` have the sum over all terms against
    each other source of the language, those of part ``term`` the
    ``terms_kept`` terms that are most typical of the source against its whole
    language. Ranks go by falling value, then by item in byte order.

    Null texts, languages and sources count as empty strings. A source without
    terms takes part with equal shares; a language without terms has pairs of
    value 0.
    """
    blank = F.lit("")
    rows = docs.select(*(F.coalesce(c, blank).alias(c) for c in ("lang", "source", "text")))
    # One exchange by term serves both groupings.
    uses = _stripes(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    stripes = uses.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    stripes = stored(stripes.where(f"term is null or n_docs >= {least_docs}"), "term-stripes")

    totals = stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = stripes.groupBy("lang").agg(F.count("term").alias("n_terms"))
    sources = totals.join(sizes, "lang").withColumn("buckets", F.expr(f"greatest(1L, n_terms div {BUCKET_TERMS})"))
    found = _divergences(stripes, stored(sources, "source-totals"), terms_kept)
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= terms_kept))
