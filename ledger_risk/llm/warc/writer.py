"""Write pages as ZIP-packaged web archives with deduplicated payloads."""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledger_risk.llm.batches import map_rows
from ledger_risk.llm.warc.records import format_digest, format_record
from ledger_risk.operators.grouped import with_group_aggregates
from ledger_risk.sources.arrow_files import resolve_path
from ledger_risk.sources.filesystem import create_folder, qualify_path, replacing
from ledger_risk.sources.scratch import Workspace

PAGE_ID_HEADER = "WARC-Page-ID"

_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
_GZIP_LEVEL, _GZIP_FORMAT = 3, zlib.MAX_WBITS + 16

# The index is sorted in memory, so roll over to a new archive after this many records.
_RECORDS_PER_ARCHIVE = 100_000


def _make_record_id(page_id: object, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{content_hash.hex()}').urn}>"


def _index_sort_key(url: str) -> str:
    """Return the SURT-style index sort key: the lowercased URL with its host labels reversed."""
    host, path = re.match(r"(?:\w+://)?([^/?#]*)([^#]*)", url.lower()).groups()
    return f"{quote(','.join(reversed(host.split('.'))), ',:')}){path or '/'}"


def _build_record(page: dict, warc_date: str) -> tuple[bytes, dict]:
    """Build the gzipped WARC record and the index entry for a page."""
    is_revisit = page["page_id"] != page["original_id"]
    url = re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": format_digest(hashlib.sha1(page["payload"]).digest()),
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(
            page["original_id"], page["content"]
        )
    record = format_record(
        headers, _HTTP_RESPONSE_HEADER + (b"" if is_revisit else page["payload"])
    )
    entry = {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": 200,
        "digest": headers["WARC-Payload-Digest"],
    }
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT), entry


def _write_wacz(output: BinaryIO, pages: Iterator[dict], fetched_at: datetime) -> int:
    warc_date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{fetched_at:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(output, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(_WARC, "w", force_zip64=True) as warc:
            for page in pages:
                record, entry = _build_record(page, warc_date)
                entry |= {
                    "filename": _WARC.split("/")[-1],
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_index_sort_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
                )
                offset += warc.write(record)
                checksum.update(record)
        index = b"".join(sorted(index_lines))
        archive.writestr(_INDEX, index)
        files = ((_WARC, offset, checksum), (_INDEX, len(index), hashlib.sha256(index)))
        resources = [
            {
                "name": path.split("/")[-1],
                "path": path,
                "bytes": size,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for path, size, digest in files
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _write_partition(
    folder: str, fetched_at: datetime, pages: Iterator[dict]
) -> Iterator[dict]:
    """Write each archive to a temporary path and rename it, so task retries are idempotent."""
    file_system, root = resolve_path(folder)
    for archive_index, first_page in enumerate(pages):
        path = (
            f"{root}/pages-{TaskContext.get().partitionId():05}-{archive_index:03}.wacz"
        )
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as output:
            archive_pages = chain([first_page], islice(pages, _RECORDS_PER_ARCHIVE - 1))
            num_records = _write_wacz(output, archive_pages, fetched_at)
        file_system.move(temp_path, path)
        yield {"records": num_records}


def write_archives(
    pages: DataFrame, folder: str, fetched_at: datetime | None = None
) -> int:
    """Write one record per row of `page_id`, `url` and `html`, and return the record count.

    The payload is the full HTML in UTF-8, or empty if `html` is null. Among pages with identical
    payloads, the one with the largest id becomes a response record and the rest become revisit
    records. Null ids sort first, and duplicate rows produce identical records. A missing URL
    becomes `about:blank`, and whitespace in URLs is percent-encoded. Other columns are ignored,
    and empty input produces an empty folder. Existing contents of `folder` are moved aside once
    the new archives are complete.
    """
    spark = pages.sparkSession
    payloads = pages.selectExpr(
        "page_id", "string(url) AS url", "binary(coalesce(string(html), '')) AS payload"
    )
    join_key = expr("struct(page_id, unhex(sha2(payload, 256)) AS content)")
    keyed_pages = payloads.select(join_key.alias("identity"), "url", "payload")
    with Workspace(spark) as workspace, replacing(spark, folder) as target:
        keys = workspace.store(
            keyed_pages.select("identity", "identity.content").distinct()
        )
        original_ids = with_group_aggregates(
            keys, ["content"], original_id=F.max("identity.page_id")
        )
        resolved_pages = (
            keyed_pages.join(
                original_ids.drop("content").hint("shuffle_hash"), "identity"
            )
            .sortWithinPartitions("identity", "url")
            .select("identity.*", "original_id", "url", "payload")
        )
        create_folder(spark, target)
        fetched_at_utc = (fetched_at or datetime.now()).astimezone(UTC)
        write_fn = partial(
            _write_partition, qualify_path(spark, target), fetched_at_utc
        )
        record_counts = workspace.store(
            map_rows(resolved_pages, write_fn, pa.schema({"records": pa.int64()}))
        )
        return record_counts.selectExpr("zeroifnull(sum(records))").first()[0]
