"""Queries over a folder of document tables, one for each training-data operator.

Models learn from the rows that a checksum of the document id doesn't hold out, so the held-out rows measure them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstat.llm import bpe, language, mixing, perplexity, quality, simhash, top_k, toxicity, whitening
from haulstat.llm.fill_in_middle import fill_in_middle, restored
from haulstat.llm.line_runs import drop_repeated_lines
from haulstat.llm.sharding import assign_shards
from haulstat.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 4, 4
SHARDS = 8
TOXIC_FROM, GOOD_FROM = 0.3, 0.7
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def fold(folds: int) -> Column:
    """Fold of a document: checksum of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def training_labels(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Labels of the documents that aren't held out, as ``doc_id`` and ``label``."""
    return read_table(spark, sf_dir, "labels").where(fold(4) != 2).select("doc_id", F.col(name).alias("label"))


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The multilingual byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: probability of a good label, and whether it passes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs, training_labels(spark, sf_dir, "quality")))
    passed = (F.col("quality") >= GOOD_FROM).cast("int")
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("quality").alias("score"), passed.alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: probability of a toxic label, and whether it is flagged."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")))
    flagged = (F.col("toxicity") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"), flagged.alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language(docs.where(fold(4) != 2))
    return language.predict_language(docs.drop("lang"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, components in 1024ths."""
    vectors = top_k.integer_vectors(read_table(spark, sf_dir, "embeddings"), "embedding", 1024)
    return top_k.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, sf_dir, "documents")
    found = simhash.near_duplicates(docs, words=SHINGLE_WORDS, max_bits=MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    shared = spark.sparkContext.broadcast(vocabulary())

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = shared.value.tokens
        names = [str(number) for number in range(len(tokens))]
        for batch in batches:
            rows = []
            for array in bpe.encode_texts(batch["text"].tolist(), shared.value):
                ids = array.tolist()
                listed = hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest()
                rows.append((len(ids), listed, hashlib.sha256(bpe.decode_ids(ids, tokens)).hexdigest()))
            found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return docs.mapInPandas(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under the context-tree model, beside that of a unigram model."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = perplexity.fit_language_model(docs.where(fold(10) != 0))
    return perplexity.score_texts(docs, model).select(
        "doc_id",
        (fold(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with later copies of repeated passages deleted."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3, 1, ... takes of every document."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents")).drop("source")


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form and cuts of every document's fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's place along the four leading components, components in 256ths, scaled to unit variance."""
    vectors = top_k.integer_vectors(read_table(spark, sf_dir, "embeddings"), "embedding", 256)
    model = whitening.fit_whitening(vectors, 4)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("number", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("number") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "number").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document in eight shards that hold equally many documents and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = assign_shards(docs, SHARDS, keys=("doc_id", "text_crc32"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
