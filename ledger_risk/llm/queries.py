"""Named queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)

from ledger_risk.llm.decontamination import find_contamination
from ledger_risk.llm.language_id import fit_language_model, identify_languages
from ledger_risk.llm.licenses import find_licenses
from ledger_risk.llm.line_dedup import drop_duplicate_lines
from ledger_risk.llm.near_dedup import NearDedupConfig, find_near_duplicate_groups
from ledger_risk.llm.packing import pack_pieces
from ledger_risk.llm.pii import BASE_KINDS, find_pii
from ledger_risk.llm.sharding import assign_shards, shard_for_key
from ledger_risk.llm.simhash import compute_fingerprints, with_near_counts
from ledger_risk.llm.tables import (
    read_benchmark,
    read_documents,
    read_pages,
    read_documents_repartitioned,
)
from ledger_risk.llm.tokens import tokenize_and_split
from ledger_risk.llm.warc.reader import read_archives, resolve_revisits
from ledger_risk.llm.warc.writer import PAGE_ID_HEADER, write_archives
from ledger_risk.sources.scratch import new_scratch_path, scratch_table

SHARDS = 24
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_pages(spark, data_dir), archive_dir)
    records_df = read_archives(spark, archive_dir).select(
        col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to", "url", "error"),
    )
    return resolve_revisits(records_df, "page_id", "payload_bytes").selectExpr(
        "page_id",
        "original.payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "url",
        "error",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs_df = read_documents_repartitioned(spark, data_dir).withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs_df.filter("doc_id IS NOT NULL AND NOT held_out"))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as a comma-separated list of `label:start:end`."""
    fields = (label, "start", "end")
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII spans in each document."""
    return find_pii(read_documents_repartitioned(spark, data_dir)).select(
        "doc_id",
        *(
            array_size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and count the matching items."""
    overlap_df = find_contamination(
        read_documents_repartitioned(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(array_size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, and keep one per group."""
    config = NearDedupConfig(shingle_words=3, similarity=0.85)
    return find_near_duplicate_groups(
        read_documents_repartitioned(spark, data_dir), config
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, plus its shard if one more shard were added."""
    metadata_df = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "zeroifnull(octet_length(string(text))) + 8L AS size",
        "crc32(coalesce(string(text), '')) AS text_crc32",
    )
    return assign_shards(metadata_df, SHARDS, tie_breakers=["text_crc32"]).select(
        *metadata_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and count the other documents within Hamming distance 3."""
    fingerprints_df = scratch_table(
        compute_fingerprints(read_documents(spark, data_dir))
    )
    return with_near_counts(fingerprints_df).select(
        "doc_id", "fingerprint", "n_near", "first_near_id"
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated_df = drop_duplicate_lines(
        read_documents_repartitioned(spark, data_dir)
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_removed", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences, splitting only long ones."""
    pieces_df = tokenize_and_split(
        read_documents_repartitioned(spark, data_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksums_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksums_df, SEQUENCE_TOKENS).select(
        *checksums_df.columns, "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and the spans of all its license notices."""
    licenses_df = find_licenses(read_documents_repartitioned(spark, data_dir)).select(
        "doc_id", "licenses"
    )
    best_index_expr = (
        "int(array_position(licenses.coverage, array_max(licenses.coverage))) - 1"
    )
    return licenses_df.withColumn(
        "best", expr(f"get(licenses, {best_index_expr})")
    ).select(
        "doc_id",
        "best.license",
        "best.category",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        array_size("licenses").cast("long").alias("n_notices"),
        _format_spans(col("licenses"), "license").alias("notices"),
    )
