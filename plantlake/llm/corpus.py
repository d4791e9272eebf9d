"""Corpus table schemas, loading and document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from plantlake.sources.inputs import get_input_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

_NULL_ID_SORT_KEY = 2**63 - 1


def load_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from a directory of input tables."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def document_key() -> Column:
    """Return a fixed-width document join key that sorts by ``doc_id``, nulls last.

    The key includes a hash of the text so that results join back to the correct row even when ids are
    null or duplicated. Only rows with the same id and text share a key.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SORT_KEY))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text_hash"))
