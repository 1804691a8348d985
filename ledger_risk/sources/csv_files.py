"""CSV readers and writers for the wallet list, published scores and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, regexp_extract

from ledger_risk.sources.filesystem import replacing

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches the longest file prefix in which every quoted field closes right before its delimiter.
_VALID_QUOTING_PATTERN = (
    r'\A\uFEFF?+(?:(?:"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+)?+(?:[,\r\n]|\z))*+'
)


def _validate_quotes(spark: SparkSession, path: str) -> None:
    valid_prefix = regexp_extract("value", _VALID_QUOTING_PATTERN, 0)
    line_number = regexp_count(valid_prefix, lit("\n")) + 1
    files = spark.read.text(path, wholetext=True)
    if (
        error_row := files.filter(valid_prefix != col("value"))
        .select("_metadata.file_path", line_number)
        .first()
    ):
        raise ValueError(
            "{}, line {}: a quoted field is not closed properly".format(*error_row)
        )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the leading columns of CSV files by position, ignoring the header names.

    Files are split across tasks unless a quoted field spans lines, which requires `multiLine` mode.

    Raises:
        ValueError: If a quoted field is unterminated, since it would consume the following lines.
    """
    quote_count = regexp_count("value", lit('"'))
    is_multiline = not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
    if is_multiline:
        _validate_quotes(spark, path)
    return (
        spark.read.schema(schema)
        .options(multiLine=is_multiline, **_CSV_OPTIONS)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write CSV files with a header, replacing any existing output."""
    with replacing(df.sparkSession, path) as output_path:
        df.write.options(lineSep=line_sep, **_CSV_OPTIONS).csv(output_path)


def read_wallet_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the first column of a wallet CSV as `wallet_id`, without normalizing it."""
    return read_csv(spark, path, "wallet_id string")


def write_scores(scores: DataFrame, path: str, single_file: bool = False) -> None:
    """Publish `wallet,credit_score`. Taken in name order, the part files are sorted by wallet.

    `one_file` leaves all the writing to one task, so it suits small populations only.
    """
    sorted_scores = scores.select("wallet", "credit_score").orderBy("wallet")
    write_csv(sorted_scores.coalesce(1) if single_file else sorted_scores, path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_scores`. Wallets can be empty but never null, so nulls become ""."""
    return read_csv(spark, path, "wallet string, credit_score int").fillna(
        {"wallet": ""}
    )
