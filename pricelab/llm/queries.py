"""Each operator applied to whole tables, one function of (spark, folder of tables) a query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, fm, ngram_lm
from .decontaminate import find_passages
from .jaccard_join import similar_groups
from .line_dedup import dedup_lines
from .nn_descent import nearest
from .quality import fit_quality, score_quality
from .storage import table
from .token_alignment import align, with_link_counts
from .toxicity import fit_toxicity, score_toxicity

#: Documents with a quality score below this are rejected.
KEEP_QUALITY = 0.7


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digest of every document's token ids, and digest of the text they decode to."""
    definition = tokenizer_definition()
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, definition), definition)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines before dropping, those dropped, and the digest of the text that stays."""
    kept = dedup_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def remainder(id: str, folds: int) -> Column:
    """The fold of a row: the checksum of its id, as text, modulo ``folds``."""
    return F.crc32(F.col(id).cast("string")) % folds


def judged(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    model = fit_toxicity(fm.sampled(docs, table(spark, tables_dir, "labels").filter(~held_out), "toxic"))
    return judged(score_toxicity(docs, model), held_out, 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out quarter."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 4) == 2
    model = fit_quality(fm.sampled(docs, table(spark, tables_dir, "labels").filter(~held_out), "quality"))
    return judged(score_quality(docs, model), held_out, KEEP_QUALITY)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document under links of 85 % common four-word shingles."""
    return similar_groups(table(spark, tables_dir, "documents").select("doc_id", "text")).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item, its similarity and its place."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of those outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 1
    model, counts = ngram_lm.fit(docs.filter(~held_out))
    scored = ngram_lm.score(docs, model, counts).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    found = nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer match in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = align(docs, tokenizer_definition("byte_bpe_50k.json"), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(found.withColumn("groups_sha256", digest).drop("text", "groups"))
