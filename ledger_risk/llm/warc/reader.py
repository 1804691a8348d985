"""Read records from ZIP-packaged web archives using byte-range reads, without extracting them.

Corrupt data never fails the job and is never silently skipped: it produces a row with an `error`.
"""

import gzip
import json
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from ledger_risk.llm.batches import map_rows
from ledger_risk.llm.warc.files import open_range
from ledger_risk.llm.warc.records import (
    has_digest_mismatch,
    read_records,
    open_decompressed,
)
from ledger_risk.llm.warc.zip_directory import (
    DEFLATED,
    STORED,
    ZipMember,
    read_central_directory,
)
from ledger_risk.operators.grouped import with_group_aggregates
from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.arrow_files import list_files_at_path, open_file
from ledger_risk.sources.scratch import scratch_table

SPLIT_BYTES = 16 << 20

_ARCHIVE_PATTERN = r"\.(wacz|zip)\z"
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

# Exceptions raised by corrupt data. File system errors propagate so that Spark retries the task.
_CORRUPTION_ERRORS = (ValueError, EOFError, OverflowError, zlib.error, gzip.BadGzipFile)

_RANGE_FIELDS = {
    "archive": pa.string(),
    "member": pa.string(),
    "method": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "error": pa.string(),
}
_MEMBER_SCHEMA = pa.schema(_RANGE_FIELDS | {"size": pa.int64(), "role": pa.string()})
_LOCATION_SCHEMA = pa.schema(_RANGE_FIELDS | {"url": pa.string()})
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _read_per_archive(
    read: Callable[[pa.NativeFile, Iterator[dict]], Iterator[dict]],
    rows: Iterator[dict],
) -> Iterator[dict]:
    """Apply `read` to each group of consecutive rows from one archive, opening it once."""
    for archive, archive_rows in groupby(rows, itemgetter("archive")):
        with open_file(archive) as file:
            for result in read(file, archive_rows):
                yield result | {"archive": archive}


def _classify_member(member: ZipMember, has_index: bool) -> str:
    if member.member.endswith(_WARC_SUFFIXES):
        return "indexed" if has_index and member.method == STORED else "unindexed"
    return "index" if member.member.endswith(_INDEX_SUFFIXES) else "other"


def _read_members(file: pa.NativeFile, _: Iterator[dict]) -> Iterator[dict]:
    try:
        members = list(read_central_directory(file))
    except _CORRUPTION_ERRORS as exc:
        yield {"error": str(exc)}
        return
    has_index = any(member.member.endswith(_INDEX_SUFFIXES) for member in members)
    for member in members:
        role = _classify_member(member, has_index)
        is_supported = role == "other" or member.method in (STORED, DEFLATED)
        error = (
            None
            if is_supported
            else f"compression method {member.method} is not supported"
        )
        yield member._asdict() | {"role": role, "error": error}


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of all `.wacz` and `.zip` files under `folder`, recursively.

    Returns:
        `archive`, `member`, compression `method`, byte range (`start` and `length`), uncompressed
        `size`, `error`, and `role`: `index`, `indexed` for a ZIP-stored WARC file with an index,
        `unindexed` for a WARC file that must be read sequentially, or `other`.
    """
    paths = list_files_at_path(spark, folder).selectExpr("file_path AS archive")
    archives = paths.filter(col("archive").rlike(_ARCHIVE_PATTERN))
    archives = archives.repartition(get_shuffle_partitions(spark), "archive")
    return map_rows(archives, partial(_read_per_archive, _read_members), _MEMBER_SCHEMA)


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield index lines starting in the byte range [`first`, `end`). A null `end` means EOF."""
    offset = max(split["first"] - 1, 0)
    deflated = split["method"] == DEFLATED
    stream = open_range(
        file, split["start"] + offset, split["length"] - offset, deflated
    )
    if split["first"]:
        offset += len(stream.readline())
    for line in open_decompressed(stream):
        if split["end"] is not None and offset >= split["end"]:
            return
        offset += len(line)
        yield line


def _location(line: bytes, warcs_by_name: dict[str, ZipMember]) -> dict:
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        warc = warcs_by_name[basename(entry["filename"])]
        url = str(entry["url"])
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (ValueError, LookupError, TypeError):
        return {"error": f"unusable index line: {line[:200]!r}"}
    if offset < 0 or not 0 < length <= warc.size - offset:
        return {
            "member": warc.member,
            "error": f"the index points outside the member for {url}",
        }
    return warc._asdict() | {"start": warc.start + offset, "length": length, "url": url}


def _read_locations(file: pa.NativeFile, splits: Iterator[dict]) -> Iterator[dict]:
    warcs_by_name = {
        basename(member.member): member for member in read_central_directory(file)
    }
    for split in splits:
        try:
            for line in _read_index_lines(file, split):
                if not line.isspace() and not line.startswith(b"!"):
                    yield _location(line, warcs_by_name)
        except _CORRUPTION_ERRORS as exc:
            yield {"member": split["member"], "error": str(exc)}


def locate_records(members: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return the byte ranges that contain records. Filter the result by `url` to fetch a subset.

    Indexes provide one range per record, and uncompressed indexes are read in splits. An
    `unindexed` WARC file is a single range with a null `url`.
    """
    members = scratch_table(members)
    is_splittable = (col("method") == STORED) & ~col("member").endswith(".gz")
    max_offset = when(is_splittable, greatest(col("length") - 1, lit(0))).otherwise(0)
    splits = (
        members.filter("role = 'index' AND error IS NULL")
        .withColumn("first", explode(sequence(lit(0), max_offset, lit(split_bytes))))
        .withColumn("end", when(is_splittable, col("first") + split_bytes))
        .repartition(
            get_shuffle_partitions(members.sparkSession), "archive", "member", "first"
        )
    )
    entries = map_rows(
        splits, partial(_read_per_archive, _read_locations), _LOCATION_SCHEMA
    )
    indexed = entries.filter((col("method") == STORED) | col("error").isNotNull())
    unindexed_or_failed = members.filter(
        "role = 'unindexed' OR error IS NOT NULL"
    ).select(*_RANGE_FIELDS)
    return indexed.unionByName(unindexed_or_failed, allowMissingColumns=True)


def _group_adjacent_ranges(ranges: Iterator[dict]) -> Iterator[list[dict]]:
    """Deduplicate sorted ranges and group adjacent ones so each group needs a single request."""
    group = []
    for byte_range in ranges:
        if (
            group
            and not byte_range["error"]
            and byte_range["start"] == group[-1]["start"]
        ):
            continue
        if group and (
            byte_range["error"]
            or group[-1]["error"]
            or byte_range["split"] != group[-1]["split"]
            or byte_range["start"] != group[-1]["start"] + group[-1]["length"]
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _read_range_records(
    source: pa.NativeFile, start: int, location: dict
) -> Iterator[dict]:
    base_row = {"member": location["member"]}
    try:
        stream = open_range(
            source, start, location["length"], location["method"] == DEFLATED
        )
        for headers, payload in read_records(stream):
            error = (
                "the payload digest is wrong"
                if has_digest_mismatch(headers, payload)
                else None
            )
            yield base_row | {"headers": headers, "payload": payload, "error": error}
    except _CORRUPTION_ERRORS as exc:
        yield base_row | {"error": f"in the range at byte {location['start']}: {exc}"}


def _fetch_archive_records(
    file: pa.NativeFile, locations: Iterator[dict]
) -> Iterator[dict]:
    for first, *rest in _group_adjacent_ranges(locations):
        if first["error"]:
            yield {"member": first["member"], "error": first["error"]}
        elif not rest:
            yield from _read_range_records(file, first["start"], first)
        else:
            length = rest[-1]["start"] + rest[-1]["length"] - first["start"]
            buffer = pa.BufferReader(file.read_at(length, first["start"]))
            for location in (first, *rest):
                yield from _read_range_records(
                    buffer, location["start"] - first["start"], location
                )


def fetch_records(locations: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records in the ranges from `locate_records`, splitting large archives across tasks.

    Returns:
        `archive`, `member`, `record_type`, `record_id`, `url`, `refers_to` (for revisit records),
        `payload_digest`, all `headers` keyed by lowercase name, `payload`, and an `error` if the
        archive, index line or record is corrupt.
    """
    partitioned = (
        locations.select(
            *_RANGE_FIELDS, floor(col("start") / split_bytes).alias("split")
        )
        .repartition(get_shuffle_partitions(locations.sparkSession), "archive", "split")
        .sortWithinPartitions("archive", "start")
    )
    return map_rows(
        partitioned, partial(_read_per_archive, _fetch_archive_records), _RECORD_SCHEMA
    ).selectExpr(
        "archive",
        "member",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to",
        "headers['warc-payload-digest'] AS payload_digest",
        "headers",
        "payload",
        "error",
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all archives in `folder` into the `fetch_records` schema. Empty folders give no rows."""
    return fetch_records(
        locate_records(list_members(spark, folder), split_bytes), split_bytes
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of the record that each revisit refers to.

    Other records get their own values. `original` is null if the referenced record is not in
    `records`. The input is materialized, so drop payloads first.
    """
    original_id = coalesce("refers_to", "record_id", expr("uuid()"))
    materialized = scratch_table(records.withColumn("original_id", original_id))
    original = F.max(when(col("refers_to").isNull(), struct(*columns)))
    return with_group_aggregates(materialized, ["original_id"], original=original).drop(
        "original_id"
    )
