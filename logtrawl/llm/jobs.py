"""The corpus operators over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding). Tokenizer files come from ``tokenizer_dir`` or, without it, from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrawl.llm import (
    byte_pairs, class_ngrams, decontaminate, fingerprint_groups, jaccard_join, language_id, neighbours,
    phrases, repeated_text, sharding, source_divergence, token_files, toxicity, word_tokenizer,
)
from logtrawl.sources.tables import read_table

SHARDS = 40
END_ID = 1


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def held_out(folds: int) -> Column:
    """Documents that no model may learn from: one fold of a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2


def tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, by windows of 13 words."""
    return decontaminate.contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a lexicon learned on three of four folds."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out(4))
    lexicon = toxicity.fit_lexicon(docs, labels)
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", held_out(4).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learned on three of four folds."""
    docs = documents(spark, tables_dir)
    model = language_id.fit_language_model(docs.where(~held_out(4)))
    return language_id.predict_languages(docs, model).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    return sharding.shard_documents(documents(spark, tables_dir), SHARDS)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary, and decoded again."""
    ranks = byte_pairs.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return byte_pairs.encode_documents(documents(spark, tables_dir), ranks, keep_ids=False)


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document written to token-id files in ascending order, and read back from them."""
    with open(tokenizer_path("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        encoder = word_tokenizer.word_encoder(file.read())
    docs = documents(spark, tables_dir)
    files = token_files.write_token_files(docs, encoder, END_ID, token_files.token_folder(docs))
    return token_files.read_token_files(files)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document by a class bigram model learned on six of seven folds."""
    scores = class_ngrams.score_documents(documents(spark, tables_dir), ~held_out(7))
    return scores.withColumn("held_out", held_out(7))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return jaccard_join.near_duplicate_groups(documents(spark, tables_dir))


def repeated_text_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    cut = repeated_text.remove_repeats(documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its similarity fingerprint and its group of documents with like fingerprints."""
    return fingerprint_groups.fingerprint_groups(documents(spark, tables_dir))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.mine_phrases(documents(spark, tables_dir))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's vocabulary is from the other sources of its language, and by which terms."""
    return source_divergence.source_divergence(documents(spark, tables_dir))
