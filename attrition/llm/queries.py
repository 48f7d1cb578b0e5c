"""Corpus jobs of (spark, data_dir) over the tables ``documents``, ``embeddings`` and ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.alignment import aligned_tokens
from attrition.llm.chat import rendered_conversations
from attrition.llm.clustering import cluster_vectors
from attrition.llm.exact_dedup import exact_copies
from attrition.llm.fingerprints import as_text, likeness, with_fingerprint, with_next
from attrition.llm.jaccard_join import similar_texts
from attrition.llm.language import identify_languages, learn_languages
from attrition.llm.line_dedup import without_repeats
from attrition.llm.licences import document_licences
from attrition.llm.mixing import mixed
from attrition.llm.packing import pack_documents
from attrition.llm.token_counts import count_tokens
from attrition.llm.vector_search import top_k
from attrition.session import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 1024 tokens.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    return pack_documents(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken): words that the mix takes of each document."""
    plan = mixed(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents grouped by 90% overlap of their 3-word shingles."""
    return similar_texts(_table(spark, data_dir, "documents"), words=3, percent=90)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text, removed): texts without the passages that an earlier document has."""
    return without_repeats(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): languages learned from four fifths of the documents, predicted for all."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited ones, with their likeness.

    The edited text ends in the first half's worth of the document with the
    next smaller id.  near_edited and near_next compare a document with its
    edited text and with that next document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select("doc_id", F.xxhash64(text).alias("key"), text.alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = with_next(docs, "doc_id", ["key", "text"]).select("doc_id", "key", "text", edited.alias("edited"))
    rows = with_fingerprint(with_fingerprint(rows, "text", "own").withColumn("n_chars", F.length("text").cast("long")).drop("text"), "edited", "changed")
    # Only fingerprints are needed from here on; the key orders rows of one id as before.
    rows = materialize(rows.select("doc_id", "key", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "changed"), "fingerprints")
    return with_next(rows, "doc_id", ["key", "own"]).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next.own")).alias("near_next"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the 20 best matches of every twentieth vector among all others."""
    return top_k(_table(spark, data_dir, "embeddings"), "id % 20 = 0")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens): unigram tokens of every document, over the pieces of the 32,000-piece vocabulary."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(_table(spark, data_dir, "documents"), model)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, licences, sentences): licences that each document states, and the licence sentences found."""
    return document_licences(_table(spark, data_dir, "documents"))


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(conv_id, turns, snapshots, text): logged conversations that no longer one continues, rendered for training."""
    return rendered_conversations(_table(spark, data_dir, "conversations"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): documents whose texts are equal but for white space.

    The half with the smaller ids is the index in which the other half is looked up.
    """
    docs = _table(spark, data_dir, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    return exact_copies(docs, F.col("id") <= F.lit(middle))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256): vectors of 64 components in 16 clusters."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"))


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): how the tokens of two tokenizers correspond in every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return aligned_tokens(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir), model)
