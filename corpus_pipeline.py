"""Prepares the table ``documents`` for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame, which is written as Parquet and read back as the next
one's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.jaccard_join import similar_texts
from attrition.llm.language import UNDETERMINED, identify_languages, learn_languages
from attrition.llm.line_dedup import without_repeats
from attrition.llm.mixing import repeat_to_targets
from attrition.llm.packing import pack_documents
from attrition.session import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language (no text, or no letter in it); fill in missing language labels."""
    found = identify_languages(docs, learn_languages(docs), with_row=True)
    found = found.where(F.coalesce(F.col("lang_pred") != UNDETERMINED, F.lit(True)))
    return found.select(*[F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col(f"row.{c}") for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that are left without words go."""
    cleaned = without_repeats(docs).where(F.col("removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = similar_texts(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until each source has its target share of words."""
    return repeat_to_targets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token pieces of all documents into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_identified),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
