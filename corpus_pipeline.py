"""Turns landed documents into token ids for training: filter, deduplicate, decontaminate, mask, encode.

`STAGES` lists the steps in order. Each takes (spark, docs, source_dir) and works on what the one before kept; its
result is written before the next step reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import byte_bpe, decontamination, jaccard_join, personal_data, toxicity, words
from starload.llm.frozen import frozen
from starload.session import scratch_path


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject; empty ones stay."""
    scorer = toxicity.fit_scorer(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    score = _unused(docs, "toxicity")
    return toxicity.score_toxicity(docs, scorer, out_column=score).where(F.col(score) < 0.5).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies; texts without words belong to no group and stay.

    Rows are told apart by a number of their own, so repeated rows and ids are no special case. The numbers depend on
    how a scan splits the files, so they are written down before use.
    """
    row = _unused(docs, "row")
    numbered = frozen(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = jaccard_join.similar_groups(numbered, id_column=row)
    return numbered.join(groups.where(F.col(row) == F.col("component_id")).select(row), row, "left_semi").drop(row)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and their length brought up to date."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn_patterns(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as token ids."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_private),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the landed documents and returns the encoded ones."""
    docs, folder = words.read_documents(spark, source_dir), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
