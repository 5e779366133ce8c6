"""From raw documents to full training sequences: five stages, each over all that the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.llm.decontamination import contaminated
from plankset.llm.language import UNDETERMINED, learn_profiles, predict_languages
from plankset.llm.near_duplicates import near_duplicates
from plankset.llm.packing import VOCABULARY, packed_documents
from plankset.llm.tables import read, stored
from plankset.llm.templates import without_recurring_lines

# Below this, a text's n-grams are further from every language than shuffled text of it is.
LEAST_LANGUAGE_SCORE = 0.25


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages; a missing label is filled in."""
    languages = predict_languages(docs, learn_profiles(docs)).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).drop("score")
    return docs.join(languages, "doc_id").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contaminated(docs, read(spark, root, "benchmark", "item_id", "text"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document's tokens in sequences of one length."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", in_known_language),
    ("recurring lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
