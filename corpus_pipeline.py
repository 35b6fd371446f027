"""Prepares a corpus for training: five stages from raw documents to token ids.

Each stage takes (spark, documents, folder of the source tables) and returns
a DataFrame that is stored and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_pairs import encode_documents, load_vocabulary
from ledgerline.llm.languages import fit_languages, language
from ledgerline.llm.near_dedup import near_duplicate_groups
from ledgerline.llm.source_mix import mixed_documents
from ledgerline.llm.tables import Workspace, read_corpus
from ledgerline.llm.toxicity import THRESHOLD, fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below its threshold."""
    model = fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model, spark) < THRESHOLD)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are close enough to a language the corpus names."""
    return docs.where(~language(F.col("text"), fit_languages(docs), spark)["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return encode_documents(docs, load_vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns in the shared folder."""
    work, docs = Workspace(spark, "corpus_pipeline"), read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
