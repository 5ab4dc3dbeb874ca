"""From raw documents to training tokens.

Each stage takes what its predecessor kept and returns the columns of
``documents``; the last adds the tokens.  ``run`` writes every stage's result
as Parquet to the cluster's shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard.llm import bpe, decontamination, line_quality, near_copies, personal_data
from surgeguard.llm.texts import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model, learnt from the labelled documents, calls poor."""
    model = line_quality.quality_model(spark, sf_dir)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return line_quality.score_lines(rows, model, ["row"]).where("score >= 0.5").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return near_copies.one_of_each(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.contamination(docs, read(spark, sf_dir, "benchmark"))
    bad = found.where(decontamination.is_contaminated()).select("row_key").distinct()
    return docs.join(bad, F.xxhash64(docs["doc_id"], docs["text"]) == bad["row_key"], "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = personal_data.redact(docs, personal_data.learn_spans(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids; the text becomes what they decode to."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    coded = bpe.encode_decode(rows, bpe.vocabulary_path(), ["row"])
    columns = [F.when(F.col("row.text").isNotNull(), F.col("decoded")).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "token_ids"]
    return coded.select(*columns, "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
