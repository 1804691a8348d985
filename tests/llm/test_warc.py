"""Tests for web archive round trips, third-party archives and corruption. All pages are synthetic."""

import gzip
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from ledger_risk.llm.warc import reader
from ledger_risk.llm.warc.files import open_range
from ledger_risk.llm.warc.writer import write_archives
from ledger_risk.llm.warc.zip_directory import DEFLATED, read_central_directory
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, random_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(name):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri:\r\n urn:{name}\r\n"
    return f"{header}Content-Length: {len(name) + 4}\r\n\r\n{name}\r\n\r\n\r\n\r\n".encode()


def write_package(
    path, names, index="index.cdx", method=zipfile.ZIP_STORED, pack=gzip.compress
):
    records = [pack(make_resource_record(name)) for name in names]
    index_lines = ["!meta 0 {}"]
    offset = 0
    for name, record in zip(names, records):
        entry = {
            "url": name,
            "filename": "a.warc.gz",
            "offset": str(offset),
            "length": len(record),
        }
        index_lines.append(f"key 20240101 {json.dumps(entry)}")
        offset += len(record)
    index_bytes = "\n".join(index_lines).encode()
    with zipfile.ZipFile(path, "w", method) as package:
        package.writestr("archive/a.warc.gz", b"".join(records))
        if index:
            package.writestr(
                f"indexes/{index}",
                gzip.compress(index_bytes) if ".gz" in index else index_bytes,
            )


@pytest.mark.parametrize("zip64_limit", [5, zipfile.ZIP64_LIMIT])
def test_central_directory_locates_every_member(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {"empty": b"", "größe.txt": b"PK\x05\x06" * 9, "big": bytes(3_000_000)}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06 is in this comment, which is long enough to pass for an end"
        )
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "big" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_limit == 5)
    file = pa.BufferReader(buffer.getvalue())
    assert {
        entry.member: (
            entry.size,
            open_range(file, *entry[2:4], entry.method == DEFLATED).read(),
        )
        for entry in read_central_directory(file)
    } == {name: (len(content), content) for name, content in contents.items()}


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    long_page = random_text(1, 400_000)
    edge_case_page = "é\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (n, f"https://example.org/{n}", "hot" if n % 3 else f"own {n}")
        for n in range(90)
    ]
    pages += [
        (100, None, None),
        (101, "a b\r\nc", ""),
        (102, "", long_page),
        (None, "x", "hot"),
    ]
    pages += [(103, "x", edge_case_page)] * 2
    archive_dir = str(tmp_path / "my archives")
    assert (
        write_archives(make_documents_df(spark, pages[:1], PAGE_SCHEMA), archive_dir)
        == 1
    )
    assert write_archives(
        make_documents_df(spark, pages, PAGE_SCHEMA), archive_dir
    ) == len(pages)

    records_df = reader.read_archives(
        spark, archive_dir, split_bytes=2_000
    ).withColumns(
        {
            "page_id": expr("bigint(headers['warc-page-id'])"),
            "task": spark_partition_id(),
        }
    )
    resolved_rows = (
        reader.resolve_revisits(records_df, "page_id", "payload").toArrow().to_pylist()
    )
    latest_id_by_html = {
        html or "": page_id for page_id, _, html in pages if page_id is not None
    }
    assert Counter(
        (row["page_id"], *row["original"].values()) for row in resolved_rows
    ) == Counter(
        (page_id, latest_id_by_html[html or ""], (html or "").encode())
        for page_id, _, html in pages
    )
    for row in resolved_rows:
        is_original = row["page_id"] == row["original"]["page_id"]
        assert row["record_type"] == ("response" if is_original else "revisit")
        assert row["error"] is None and (is_original or not row["payload"])
    assert {"about:blank", "a%20b%0D%0Ac"} < {row["url"] for row in resolved_rows}
    assert len({row["task"] for row in resolved_rows}) > 1
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in tmp_path.glob("my*/*.wacz")
    )


def test_read_archives_handles_all_layouts_and_reports_corruption(spark, tmp_path):
    layouts = {
        "plain": {"pack": bytes},
        "zipped index": {"index": "index.cdx.gz"},
        "no index": {"index": None},
        "deflated": {"method": zipfile.ZIP_DEFLATED},
    }
    names_by_layout = {
        layout: [f"{layout}-{n}" for n in range(20)] for layout in layouts
    }
    for layout, options in layouts.items():
        write_package(tmp_path / f"_{layout}.wacz", names_by_layout[layout], **options)

    # These archives are intentionally corrupted.
    def compress_with_corruption(record):
        return (
            gzip.compress(record)[:-9] + bytes(9)
            if b"bad" in record
            else gzip.compress(record)
        )

    write_package(
        tmp_path / "garbled.zip",
        ["before", "bad", "after"],
        pack=compress_with_corruption,
    )
    write_package(tmp_path / "foreign.zip", ["lost"], None, zipfile.ZIP_BZIP2)
    (tmp_path / "cut.zip").write_bytes((tmp_path / "_plain.wacz").read_bytes()[:-5])
    (tmp_path / "empty.zip").touch()

    rows = collect_sorted_rows(
        reader.read_archives(spark, str(tmp_path), 150), "payload", "archive", "error"
    )
    expected_names = [*sum(names_by_layout.values(), []), "before", "after"]
    assert [payload for payload, _, error in rows if not error] == sorted(
        f"{name}\r\n\r\n".encode() for name in expected_names
    )
    failed_archives = [archive.split("/")[-1] for _, archive, error in rows if error]
    assert failed_archives == ["cut.zip", "empty.zip", "foreign.zip", "garbled.zip"]


def test_fetches_single_record_by_index_lookup(spark, tmp_path):
    write_package(tmp_path / "a.wacz", ["one", "two", "three"])
    locations_df = reader.locate_records(reader.list_members(spark, f"file:{tmp_path}"))
    records_df = reader.fetch_records(locations_df.filter("url = 'two'"))
    assert collect_sorted_rows(records_df, "record_type", "url") == [
        ("resource", "urn:two")
    ]
