"""Readers for the input tables of the corpus operators."""

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.sources.tables import repartition_if_unsplittable


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang` if known, and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_documents_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus for CPU-heavy work, repartitioning if its files would leave cores idle."""
    return repartition_if_unsplittable(read_documents(spark, data_dir), "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not leak into training data: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
