"""Queries over whole tables, one for each operator of this package.

Each takes a session and the folder with the tables, applies an operator with the settings
used in production and returns its full result. Where a query learns from labels, the rows
it learns from are told apart by a checksum of their id, so that accuracy can be measured on
the others (``held_out``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import language, quality, toxicity, whitening
from keelson.llm.ball_tree import largest_products
from keelson.llm.html_text import with_main_text
from keelson.llm.mixing import mix
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.packing import pack, tokenized
from keelson.llm.token_files import read_token_files, write_token_files
from keelson.llm.urls import Rule, judge
from keelson.llm.vantage_tree import nearest_products
from keelson.llm.vector_search import usable
from keelson.session import run_folder
from keelson.sources.tables import read_table

#: Weights of the sources in order, and how often a source may be repeated.
WEIGHTS, EPOCHS = [5, 2, 1], 3
#: Labelled documents on which a classifier is fitted, in all or for each language.
LABELLED, PER_LANGUAGE = 2000, 300
#: Score from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.7, 0.5
#: Tokens in a sequence, and the tokenizer's file in the folder that TOKENIZER_DIR names.
SEQUENCE, TOKENIZER = 1024, "byte_bpe_50k.json"
#: Id after each document of a token file, and the most components of a whitened vector.
END, COMPONENTS = 0, 32
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, so that the sources meet their targets."""
    mixed = mix(read_table(spark, sf_dir, "documents"), WEIGHTS, EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 vectors with the largest inner product for every hundredth one, on whole numbers."""
    vectors = read_table(spark, sf_dir, "embeddings").filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double"))
    vectors = vectors.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = largest_products(vectors, vectors.filter("id % 100 = 0"), 10)
    return found.withColumn("score", F.col("score").cast("long"))


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page by the URL rules, or else by the reputation of its host."""
    return judge(read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = with_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    there = F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.filter(there).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_products(vectors, vectors.filter("id % 20 = 0"), 20)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens, with a checksum of its tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), SEQUENCE)
    placed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def whiten_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to 32 whitened components of every vector, on whole numbers far from 0, and how well they came out.

    ``deviation`` is the squared distance of the whole numbers from their sums' mean, times the
    squared count; it is exact, and where a long can't hold it the query fails.
    """
    vectors = read_table(spark, sf_dir, "embeddings").filter(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    vectors = vectors.select("vec_id", whole.alias("vector"))
    model = whitening.fit(vectors)
    error = whitening.identity_error(vectors, model, COMPONENTS)
    count, totals = F.lit(model.count), F.array(*[F.lit(int(x)) for x in model.total]).cast("array<long>")
    squares = F.zip_with("vector", totals, lambda x, total: (count * x - total) * (count * x - total))
    explained = F.array(*[F.lit(float(x)) for x in model.variances[:COMPONENTS] / model.trace]).cast("array<double>")
    found = whitening.with_whitened(vectors, model, COMPONENTS).withColumn("deviation", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b))
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), count.cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def store_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document lies in token files, and a checksum of its ids, read back from them."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
