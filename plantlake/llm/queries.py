"""Predefined queries that run the corpus operators on a directory of input tables, as functions ``(spark, data_dir)``.

Each query applies one operator to a whole table and reports on every row. Intermediate files are
written to scratch space.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    regexp_extract,
    sha2,
    transform,
)

from plantlake.llm.corpus import load_corpus
from plantlake.llm.decontamination import with_benchmark_matches
from plantlake.llm.jaccard_join import cluster_near_duplicates
from plantlake.llm.licenses import scan_licenses
from plantlake.llm.packing import pack_documents
from plantlake.llm.quality import evaluate_document_quality
from plantlake.llm.secret_scan import PATTERNS, scan_secrets
from plantlake.llm.suffix_dedup import remove_repeats
from plantlake.llm.token_files import read_token_files, write_token_files
from plantlake.llm.tokenizer import ID_TYPE, get_vocabulary_path
from plantlake.llm.toxicity import score_toxicity
from plantlake.llm.url_filter import UrlRule, classify_urls, extract_path
from plantlake.operators.joins import join_dimension
from plantlake.sources.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_VOCABULARY_END_ID = 2

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Hold out 20% of the documents from toxicity model training.
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its host's verdict, and whether it is kept."""
    return evaluate_document_quality(load_corpus(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("host", "host_failure_rate", "host_verdict"),
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens and add a checksum of each chunk's token ids."""
    output_dir = new_scratch_path(documents.sparkSession, "packed")
    chunks = pack_documents(documents, get_vocabulary_path(BYTE_VOCABULARY), output_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(load_corpus(spark, data_dir, "documents")).drop("ids")


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = load_corpus(spark, data_dir, "documents")
    write_token_files(
        documents,
        get_vocabulary_path(WORD_VOCABULARY),
        output_dir,
        WORD_VOCABULARY_END_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    The number in a page's path is its document id. A page counts as bad if that document is
    labelled as toxic or low quality.
    """
    pages = load_corpus(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(extract_path(col("url")), r"/(\d+)", 1).try_cast("bigint")
    labels = load_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS bad"
    )
    url_labels = join_dimension(
        pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"]
    )
    classified_pages = classify_urls(pages, url_labels, URL_RULES)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the compression classifier without the held-out labels, and score every document."""
    train_labels = load_corpus(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return score_toxicity(
        load_corpus(spark, data_dir, "documents"), train_labels
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "n_windows",
        "n_toxic_windows",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its match count at 80% Jaccard similarity on word 5-grams."""
    clusters = cluster_near_duplicates(load_corpus(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links", "class_size")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the word-level edit distance."""
    with_matches = with_benchmark_matches(
        load_corpus(spark, data_dir, "documents"),
        load_corpus(spark, data_dir, "benchmark"),
    )
    return with_matches.select("doc_id", inline("leaks"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeats(load_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, if any, and all licenses detected in it."""
    return scan_licenses(load_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"get(licenses, 0).{field} AS {field}"
            for field in ("license", "dice", "first_word", "end_word")
        ),
        "array_join(array_sort(array_distinct(licenses.license)), ',') AS all_licenses",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the pattern-based findings."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = expr(f"filter(secrets, span -> span.rank < {len(PATTERNS)})")
    return scan_secrets(load_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind, *_ in PATTERNS
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
