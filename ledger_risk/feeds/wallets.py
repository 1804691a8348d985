"""Validate and normalize the manually maintained list of wallets to fetch and score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, lower, when

# Addresses are validated by prefix and length only. The hex digits are deliberately not checked.
ADDRESS_PREFIX = "0x"
ADDRESS_LENGTH = 42


def _normalize_wallet(wallet_id: Column) -> Column:
    is_valid = wallet_id.startswith(ADDRESS_PREFIX) & (
        length(wallet_id) == ADDRESS_LENGTH
    )
    return when(is_valid, lower(wallet_id)).alias("wallet")


def validate_wallet_entries(wallet_list: DataFrame) -> DataFrame:
    """Return each distinct non-blank entry with its count and, if valid, normalized `wallet`."""
    wallet_id = col("wallet_id")
    entry_counts = wallet_list.filter(wallet_id.rlike(r"\S")).groupBy(wallet_id).count()
    return entry_counts.select(
        wallet_id,
        col("count").alias("times_listed"),
        _normalize_wallet(wallet_id).isNotNull().alias("is_valid"),
        _normalize_wallet(wallet_id),
    )


def get_listed_wallets(wallet_list: DataFrame) -> DataFrame:
    """Return each valid `wallet`, lowercased, with its case-insensitive `times_listed` count."""
    wallets = wallet_list.select(_normalize_wallet(col("wallet_id"))).dropna()
    return wallets.groupBy("wallet").agg(count("*").alias("times_listed"))
