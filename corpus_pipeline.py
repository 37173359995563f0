"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept, with all their
columns, and its result is written before the next stage starts, so a run that
loses executors goes on from files. Rows that share a ``doc_id`` share its fate;
those without one pass every filter unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrawl.llm import byte_pairs, decontaminate, jaccard_join, language_id, repeated_text
from logtrawl.llm.jobs import held_out, tokenizer_path
from logtrawl.llm.storage import stored
from logtrawl.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter.

    Text with letters stays, also where no language could be learned.
    """
    model = language_id.fit_language_model(docs.where(~held_out(4)))
    return _without(docs, language_id.predict_languages(docs, model).where("not has_letter"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, jaccard_join.near_duplicate_groups(docs).where("component_id <> doc_id"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that earlier documents have; a document with nothing left goes.

    Characters that a cut splits go as a whole, and ``n_chars``, if there is
    one, counts what is left. Rows without a ``doc_id`` have no place in the
    order of documents and stay whole.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeated_text.remove_repeats(docs, carry=others).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(whole_characters("kept"))
    values = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    cut = cut.select(*(values.get(c, F.col("carried")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
    return cut.unionByName(docs.where("doc_id is null"))


def whole_characters(column: str) -> Column:
    """UTF-8 bytes as text, without broken characters or the signs that stand for them."""
    return F.translate(F.make_valid_utf8(F.col(column).cast("string")), "\N{REPLACEMENT CHARACTER}", "")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth lies in benchmark items."""
    return _without(docs, decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark")).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document that is left."""
    return byte_pairs.encode_documents(docs, byte_pairs.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken", None)))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("contamination", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
