"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve their input
columns, regardless of name. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from ledger_risk.llm.cli import main
from ledger_risk.llm.decontamination import drop_contaminated
from ledger_risk.llm.language_id import fit_language_model, filter_by_language
from ledger_risk.llm.line_dedup import drop_duplicate_lines
from ledger_risk.llm.near_dedup import drop_near_duplicates
from ledger_risk.llm.packing import pack_pieces
from ledger_risk.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS
from ledger_risk.llm.tables import read_benchmark, read_documents_repartitioned
from ledger_risk.llm.tokens import tokenize_and_split
from ledger_risk.sources.scratch import Workspace


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those in no known language.

    A document is dropped if its text is null, has no letters, or has no language with a
    probability above 0.5. A null `lang` only excludes a document from training. Duplicate rows are
    treated identically.
    """
    return filter_by_language(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first, and drop documents left empty.

    Texts that were already null or blank are unchanged, and duplicate rows are treated
    identically. The `n_chars` column, if present, is recomputed from the new text.
    """
    nested = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    became_empty = (col("n_removed") > 0) & ~col("text").rlike(r"\S")
    result = (
        drop_duplicate_lines(nested).filter(~became_empty).select("others.*", "text")
    )
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return result.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    Duplicate rows collapse to one. Null texts and texts without words never count as duplicates.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept, and duplicate rows are treated identically.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's `ids`, `sequence_id` and `offset`.

    Null text is treated as empty, and duplicate rows are each packed.
    """
    pieces = tokenize_and_split(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    packed = pack_pieces(pieces, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing intermediate Parquet to shared storage."""
    docs = read_documents_repartitioned(spark, sf_dir)
    to_release = []
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*to_release)
            to_release = [docs]
        _, last_stage = STAGES[-1]
        return workspace.keep(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    main(query=run)
