"""Clean a document table for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept
and the folder of the other tables.  ``run`` writes what a stage keeps before
the next one reads it, so a lost executor costs one stage at most.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm import bpe, fm
from pricelab.llm.decontaminate import find_passages
from pricelab.llm.jaccard_join import similar_groups
from pricelab.llm.line_dedup import dedup_lines
from pricelab.llm.quality import fit_quality, score_quality
from pricelab.llm.queries import KEEP_QUALITY, tokenizer_definition
from pricelab.llm.storage import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(fm.sampled(docs, table(spark, sf_dir, "labels"), "quality"))
    return score_quality(docs, model, score="__score").filter(F.col("__score") >= KEEP_QUALITY).drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` follows the text."""
    kept = dedup_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents with 80 % common five-word shingles, the one with the smallest id."""
    copies = similar_groups(docs, width=5, percent=80).filter("id <> component_id").select("id")
    return docs.join(copies, docs["doc_id"] == copies["id"], "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    tainted = find_passages(docs, table(spark, sf_dir, "benchmark")).select("id").distinct()
    return docs.join(tainted, docs["doc_id"] == tainted["id"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and their number."""
    return bpe.encode(docs, tokenizer_definition(), ids="token_ids").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
