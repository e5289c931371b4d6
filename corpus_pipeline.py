"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, base folder). ``run`` writes what a stage returns as Parquet
into the shared checkpoint folder and reads it again for the next one, so a lost executor never costs
more than the current stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.llm.lines import remove_repeated_lines
from pagelens.llm.packing import pack_documents
from pagelens.llm.quality import fit_quality, score_quality
from pagelens.llm.queries import tokenizer_file
from pagelens.llm.shingles import keep_first_of_groups
from pagelens.llm.substrings import remove_repeats
from pagelens.session import checkpoint_dir
from pagelens.sources.tables import read_table

#: Documents that are more likely of low quality than not are dropped.
LEAST_QUALITY = 0.5


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def quality_filter(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of low quality."""
    model = fit_quality(docs, read_table(spark, base, "labels"))
    return score_quality(docs, model, score="_quality").filter(F.col("_quality") >= LEAST_QUALITY).select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop groups of lines that an earlier document holds."""
    return _as_before(remove_repeated_lines(docs), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its sequences of five words."""
    return keep_first_of_groups(docs, words_each=5, percent=80)


def passage_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once."""
    return _as_before(remove_repeats(docs, length=35), docs)


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the tokens of the remaining texts into sequences of 1024."""
    return pack_documents(docs, tokenizer_file(), capacity=1024)


STAGES = [
    ("quality_filter", quality_filter),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("passage_dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base`` and return the packed pieces."""
    docs, folder = read_table(spark, base, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
