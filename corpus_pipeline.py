"""From raw documents to a training mix, one operator after the other.

Each stage takes (spark, docs, data_dir), works on all that the one before kept, and
is written as Parquet before the next one starts. All but the last return the columns
of ``docs``; the last adds ``copies``, how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.decontaminate import drop_contaminated
from payrisk.llm.mixing import mix
from payrisk.llm.near_duplicates import keep_one_of_each
from payrisk.llm.quality import keep_good
from payrisk.llm.repeats import remove_repeats
from payrisk.llm.staging import read, stage


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the certified quality rules reject."""
    return keep_good(docs, read(spark, data_dir, "labels", "doc_id", "quality"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; a text of which nothing is left goes."""
    cut = remove_repeats(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return left.select(*[f"`{c}`" for c in docs.columns])


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark", "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose how often each document is taken, so that sources meet their weights."""
    return mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, data_dir), "corpus")
    return docs
