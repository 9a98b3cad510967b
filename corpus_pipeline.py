"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes the session, the documents that the stage before kept and
the folder with the other tables, and returns the documents that go on; the last returns the
packed sequences' pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import language, quality
from keelson.llm.components import saved
from keelson.llm.mixing import mix, repeat
from keelson.llm.near_duplicates import without_near_duplicates
from keelson.llm.packing import pack, tokenized
from keelson.llm.queries import EPOCHS, GOOD, LABELLED, PER_LANGUAGE, SEQUENCE, TOKENIZER, WEIGHTS
from keelson.llm.sampling import labelled_texts, texts_by_value
from keelson.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text that the quality classifier, fitted to the labelled ones, takes for good."""
    model = quality.train(*labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality", LABELLED))
    scored = quality.with_quality(docs, model, into="_quality")
    return scored.filter(F.col("text").isNotNull() & (F.col("_quality") >= GOOD)).drop("_quality")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, with the language found in place of a missing one."""
    model = language.train(*texts_by_value(docs, "lang", PER_LANGUAGE))
    found = language.with_language(docs, model, into="_found")
    kept = found.filter((F.col("_found.lang") != language.UNDETERMINED) & ~F.col("_found.rejected"))
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    whole = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    return repeat(mix(whole, WEIGHTS, EPOCHS)).select("_row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents' pieces, and their place in sequences of fixed length."""
    pieces = tokenized(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), SEQUENCE)
    return pack(pieces, SEQUENCE)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each on what the one before wrote below the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
