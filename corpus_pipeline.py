"""A training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes the session, the documents that the stage before kept and the folder of the tables, and returns a
frame.  ``run`` stores every stage's result, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstat.llm import bpe, mixing, queries, simhash, toxicity
from haulstat.llm.line_runs import drop_repeated_lines
from haulstat.sources.session import materialize
from haulstat.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def numbered(docs: DataFrame) -> DataFrame:
    """The documents, stored with a ``row`` number that tells them apart, as ids can be missing or repeated."""
    return materialize(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the clause grammar finds toxic; null and empty texts, and repeated rows, are scored like any other."""
    docs = docs.select(*COLUMNS)
    model = toxicity.fit_toxicity(docs, queries.training_labels(spark, sf_dir, "toxic"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < queries.TOXIC_FROM).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated passages from the texts; every row stays, with a null text if it had one."""
    return drop_repeated_lines(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; missing ids come last."""
    docs = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("print"), "row")
    groups = simhash.near_duplicates(docs.select(order.alias("doc_id"), "text"), words=queries.SHINGLE_WORDS, max_bits=queries.MAX_BITS)
    return docs.join(groups.select("component_id.row").distinct(), "row", "left_semi").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources' shares of words follow their weights; texts without words stay once."""
    docs = numbered(docs)
    return mixing.take_documents(docs, mixing.mix_sources(docs, key="row"), "row").select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and whether they decode to its text (to nothing if it is null)."""
    encoded = bpe.encode_checked(docs.select("doc_id", "source", "text"), queries.vocabulary())
    return encoded.select("doc_id", "source", "tokens", F.size("tokens").alias("n_tokens"), "decodes_to_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the tokenized corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
