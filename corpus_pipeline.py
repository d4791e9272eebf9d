"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and is materialized
as Parquet before the next starts. ``sf_dir`` is the directory of the ``documents`` and ``benchmark`` tables.

Every stage handles texts of any length without truncation, accepts nulls in any column, and returns empty
output for empty input. All but the last preserve their input columns, including extra ones. Duplicate rows
and rows with null or duplicate ids are evaluated individually; only the second stage deduplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from plantlake.llm.corpus import load_corpus
from plantlake.llm.decontamination import drop_contaminated
from plantlake.llm.jaccard_join import drop_near_duplicates
from plantlake.llm.quality import drop_low_quality
from plantlake.llm.queries import pack_with_checksums
from plantlake.llm.secret_scan import redact_secrets
from plantlake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the source-level check, including null and empty texts."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, load_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any rows. Null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their token ids. Null or empty text yields only the end token."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output."""
    docs = load_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
