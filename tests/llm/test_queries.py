"""Tests for the named corpus queries and the pipeline on sample, edge-case and empty tables."""

import base64
import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledger_risk.llm import cli, queries, sql
from tests.compare import assert_same_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, random_text, random_words
from tests.llm.test_pii import reference_spans

QUERIES = {"pipeline": corpus_pipeline.run} | cli.QUERIES

ITEM = random_text("item", 12)
ARTICLE = random_words("article", 300)


def wrap_words(words, width):
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, 300, width)
    )


# This test data gives each of the first four pipeline stages something to filter out.
CLEAN_DOCUMENTS = {
    n: f"a footer that all share\n{random_text(n, 60)}" for n in range(10, 40)
}
CLEAN_DOCUMENTS |= {40: wrap_words(ARTICLE, 30), 41: random_text("long", 30_000)}
EDGE_CASE_DOCUMENTS = [
    *CLEAN_DOCUMENTS.items(),
    *[(1, None), (2, ""), (3, "1234 ?!"), (None, None)],
    *[
        (50, CLEAN_DOCUMENTS[11]),
        (51, wrap_words(ARTICLE, 7)),
        (12, CLEAN_DOCUMENTS[12]),
    ],
    (52, f"{random_text(52, 50)} {ITEM}"),
]


def write_tables(output_dir, documents, pages, benchmark):
    def write(name, rows, **types):
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        for extra_column in (
            *CONFLICTING_COLUMN_NAMES,
            "score",
            "spans",
            "n_removed",
            "shard",
            "held_out",
        ):
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")

    int_type, string_type = pa.int64(), pa.string()
    labelled_rows = [(*row, None if row[0] == 13 else "en") for row in documents]
    write(
        "documents",
        labelled_rows,
        doc_id=int_type,
        text=string_type,
        lang=string_type,
        n_chars=int_type,
    )
    write("pages", pages, page_id=int_type, url=string_type, html=string_type)
    write("benchmark", benchmark, item_id=int_type, text=string_type)
    return str(output_dir)


@pytest.fixture(scope="module")
def result_of(spark, data_dir, tmp_path_factory):
    """Yield a function that returns a query's result on a dataset.

    The first call for a dataset submits all queries on that dataset to a thread pool.
    """
    pages = [(doc_id, None, text) for doc_id, text in EDGE_CASE_DOCUMENTS]
    dataset_dirs = {
        "sample": data_dir,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), EDGE_CASE_DOCUMENTS, pages, [(1, ITEM)]
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), [], [], []),
    }
    pool, futures = ThreadPoolExecutor(4), {}

    def run_query(name, dataset):
        return QUERIES[name](spark, dataset_dirs[dataset]).toArrow()

    def get_result(name, dataset="sample"):
        if dataset not in futures:
            futures[dataset] = {
                query_name: pool.submit(run_query, query_name, dataset)
                for query_name in QUERIES
            }
        return futures[dataset][name].result()

    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_with_same_column_types(result_of, name):
    assert result_of(name, "empty").num_rows == 0
    assert result_of(name, "empty").schema.types == result_of(name, "odd").schema.types


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {"pipeline", "document_fingerprints"})
)
def test_every_edge_case_row_has_a_result(result_of, name):
    rows = result_of(name, "odd").to_pylist()
    ids = [next(iter(row.values())) for row in rows if not row.get("piece")]
    assert Counter(ids) == Counter(doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS)


def test_pipeline_keeps_exactly_the_clean_documents(result_of):
    rows = result_of("pipeline", "odd").to_pylist()
    assert sorted(row["doc_id"] for row in rows if not row["piece"]) == list(
        CLEAN_DOCUMENTS
    )


@pytest.mark.parametrize("name", ["pipeline", "packed_pieces"])
def test_packed_sequences_are_nearly_full(result_of, name):
    sequence_lengths = result_of(name).to_pandas().groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == queries.SEQUENCE_TOKENS
    assert sequence_lengths.mean() > 0.99 * queries.SEQUENCE_TOKENS


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("benchmark_overlap", sql.BENCHMARK_OVERLAP),
        ("near_duplicates", sql.NEAR_DUPLICATES),
    ],
    ids=["benchmark_overlap", "near_duplicates"],
)
def test_query_matches_reference_sql(result_of, data_dir, name, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_table(result_of(name), connection.sql(statement).to_arrow_table())


def test_archived_pages_have_expected_sizes_and_digests(result_of):
    payloads = {page_id: (html or "").encode() for page_id, html in EDGE_CASE_DOCUMENTS}
    expected_refers_to = {None: 2, 1: 2, 11: 50}
    for row in result_of("archived_pages", "odd").to_pylist():
        payload = payloads[row["page_id"]]
        assert row["payload_bytes"] == len(payload)
        assert (
            row["payload_digest"]
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert row["refers_to"] == expected_refers_to.get(row["page_id"])


def test_held_out_language_predictions_are_accurate_and_calibrated(result_of, sample):
    predictions = result_of("document_languages").to_pandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    accuracy = (
        held_out.lang_pred == [sample[doc_id]["lang"] for doc_id in held_out.doc_id]
    ).mean()
    assert accuracy > 0.97
    assert held_out.score.mean() == pytest.approx(accuracy, abs=0.03)


def test_pii_spans_and_digests_match_reference(result_of, sample):
    for row in result_of("personal_data").to_pylist():
        spans = reference_spans(sample[row["doc_id"]]["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["spans"] == serialized_spans
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_card"] == sum(kind == "card" for kind, *_ in spans)


def test_shard_metadata_matches_documents(result_of, sample):
    for row in result_of("document_shards").to_pylist():
        text_bytes = sample[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert row["shard"] in range(24) and row["grown_shard"] in (row["shard"], 24)


def test_detects_licenses_without_false_positives(result_of, sample):
    for row in result_of("document_licenses").to_pylist():
        text = sample[row["doc_id"]]["text"].lower()
        assert (row["license"] is not None) == (
            "license" in text or "rights reserved" in text
        )


@pytest.mark.parametrize("query", [None, queries.personal_data], ids=["named", "given"])
def test_cli_writes_query_result(result_of, data_dir, tmp_path, query):
    query_args = [] if query else ["personal_data"]
    cli.main([*query_args, data_dir, str(tmp_path)], query)
    assert_same_table(pq.read_table(tmp_path / "result"), result_of("personal_data"))
