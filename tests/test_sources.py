"""Test file read/write round trips and the read isolation of batch tables."""

import csv
import json
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, spark_partition_id

from ledger_risk.functions.numbers import ledger_amount
from ledger_risk.sources import csv_files, ledger_json, scratch
from ledger_risk.sources.batch_tables import BatchTable, MergeTable, last_write_wins
from ledger_risk.sources.bucket_tables import BucketTable
from ledger_risk.sources.filesystem import REPLACED_DIR, exists
from ledger_risk.sources.json_arrays import split_json_arrays
from ledger_risk.sources.ledger_folder import (
    read_file_contents,
    list_ledger_files,
    parse_ledger_files,
)
from ledger_risk.sources.tables import SCHEMAS, read_table
from tests.builders import (
    NEW_YEAR_EPOCH,
    read_csv_lines,
    event,
    make_df,
    make_json_record,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("table", SCHEMAS)
def test_declared_schemas_match_sample_tables(spark, data_dir, table):
    stored_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    assert read_table(spark, data_dir, table).dtypes == stored_df.dtypes


def test_responses_in_single_row_group_are_parsed_in_parallel(
    spark, configure, data_dir
):
    configure("spark.sql.files.maxPartitionBytes", "16k")
    responses_df = read_table(spark, data_dir, "explorer_responses")
    num_nonempty_partitions = (
        responses_df.select(spark_partition_id()).distinct().count()
    )
    assert num_nonempty_partitions > 1 or spark.sparkContext.defaultParallelism < 4


def test_wallet_csv_is_read_by_column_position(spark, tmp_path):
    path = tmp_path / "wallets.csv"
    path.write_bytes(
        'Konto,note\r\n0xAb,x\r\n\r\n" 0x1, ""ü"" ",y\r\n#2\r\n"a\nb",z\r\n'.encode()
    )
    entries = collect_sorted_rows(
        csv_files.read_wallet_list(spark, str(path)), "wallet_id"
    )
    assert entries == [(' 0x1, "ü" ',), ("#2",), ("0xAb",), ("a\nb",)]


@pytest.mark.parametrize("later", ["0x3", '"0x3'])
def test_unclosed_quote_raises_with_line_number(spark, tmp_path, later):
    (tmp_path / "wallets.csv").write_text(f'address\n0x1 5"\n"0x2\n{later}\n0x4\n')
    with pytest.raises(ValueError, match="wallets.csv, line 3"):
        csv_files.read_wallet_list(spark, str(tmp_path / "wallets.csv"))


def test_wallet_csv_without_multiline_fields_is_read_in_parallel(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    entries = [f' 0x{number:02}, "ü"' for number in range(50)]
    with open(tmp_path / "wallets.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [entry, "note"] for entry in ["address", *entries, "address"]
        )
    wallets_df = csv_files.read_wallet_list(spark, str(tmp_path / "wallets.csv"))
    assert collect_sorted_rows(wallets_df) == [
        (entry,) for entry in [*entries, "address"]
    ]
    assert wallets_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.usefixtures("many_slices")
def test_write_scores_sorts_by_wallet_and_overwrites_previous_output(spark, tmp_path):
    path = tmp_path / "scores"
    schema = "wallet string, credit_score int"
    edge_case_rows = [("", 1), (" padded ", 2), ('a,"b"', 3)]
    csv_files.write_scores(make_df(spark, edge_case_rows, schema), str(path))
    assert (
        collect_sorted_rows(csv_files.read_scores(spark, str(path))) == edge_case_rows
    )

    sorted_rows = [(f"w{number:02}", number) for number in range(40)]
    csv_files.write_scores(make_df(spark, sorted_rows[::-1], schema), str(path))
    assert read_csv_lines(path) == [
        "wallet,credit_score",
        *(f"{w},{score}" for w, score in sorted_rows),
    ]


def test_overwrite_keeps_backup_and_failed_write_preserves_output(spark, tmp_path):
    path = str(tmp_path / "table")
    scratch.write_table(spark.range(1), path)
    with pytest.raises(PySparkException, match="halfway"):
        scratch.write_table(
            spark.range(9).filter("assert_true(id < 5, 'halfway') IS NULL"), path
        )
    rewritten_df = scratch.write_table(
        spark.read.parquet(path).selectExpr("id + 7 AS id"), path
    )
    assert collect_sorted_rows(rewritten_df) == [(7,)]
    (backup_path,) = (tmp_path / REPLACED_DIR).iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(backup_path))) == [(0,)]


def test_unexpected_json_values_do_not_affect_other_fields(spark):
    cases = [
        ({"actionData": None, "timestamp": "5"}, (None, 0)),
        ({"actionData": [1], "timestamp": 5.0}, (None, 0)),
        ({"actionData": '{"amount": "3"}', "timestamp": 2**63}, (None, 0)),
        ({"actionData": {}, "timestamp": -(2**63)}, (-(2**63), 0)),
        ({"actionData": {"amount": None}, "timestamp": None}, (None, 0)),
        ({"actionData": {"amount": 2.5e-7}, "timestamp": 0}, (0, 2.5e-7)),
        ({"actionData": {"amount": 10**77}, "timestamp": [1]}, (None, 1e77)),
        (
            {"actionData": {"amount": True}, "timestamp": 7, "extra": {"a": 1}},
            (7, None),
        ),
        ({"actionData": {"amount": [4]}, "timestamp": True}, (None, None)),
    ]
    text = json.dumps(
        [make_json_record("id", **overrides) for overrides, _ in cases], indent=2
    )
    records_df, _ = ledger_json.split_ledger_files(
        make_df(spark, [(text,)], "file_text string")
    )
    typed_df = records_df.withColumn("amount", ledger_amount(col("action_data.amount")))
    assert collect_sorted_rows(
        typed_df, "pos", "record_id", "epoch_seconds", "amount"
    ) == [(pos, "id", *expected) for pos, (_, expected) in enumerate(cases)]


def test_malformed_files_yield_no_records(spark):
    # The malformed files are synthetic test data.
    malformed_texts = [
        None,
        "",
        '[{}, {"act',
        "[{}, 1]",
        "[{}, null]",
        "[{}] [{}]",
        '{"error": "later"}',
    ]
    files_df = make_df(
        spark,
        [(text,) for text in (*malformed_texts, "[]", "[{}]")],
        "file_text string",
    )
    records_df, malformed_df = ledger_json.split_ledger_files(files_df)
    assert records_df.count() == 1
    assert Counter(text for (text,) in collect_sorted_rows(malformed_df)) == Counter(
        malformed_texts
    )


def test_splitting_large_files_does_not_change_results(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    base_records = [make_json_record(str(n), note='}, {"_id": ]') for n in range(20)]
    valid_json = json.dumps(base_records)
    valid_files = {
        "indented": json.dumps(base_records, indent=2),
        "compact": json.dumps(base_records, separators=(",", ":")),
        "ids missing": json.dumps([{}, *base_records, {"action": "last"}]),
        "id not first [100%+]": json.dumps(
            [{"action": "first", **record} for record in base_records]
        ),
        "nested ids": json.dumps(
            [
                *base_records,
                make_json_record("outer", parts=base_records[:3]),
                *base_records,
            ]
        ),
        "no records": " [ ] ",
        "no ids": json.dumps(
            [{"action": "é\\" * n + '"'} for n in range(40)], ensure_ascii=False
        ),
        "backslashes": json.dumps([{"action": "\\" * n} for n in (5_000, 1, 301, 2)]),
        "_underscore": valid_json,
        ".dot": valid_json,
    }
    # The malformed files are synthetic test data.
    malformed_files = {
        "cut off": valid_json[:-30],
        "cut at a record": valid_json[:-1] + ", {",
        "two arrays": valid_json + valid_json,
        "comma missing": valid_json.replace(']"}, {', ']"} {', 1),
        "number among records": json.dumps([*base_records, 1, *base_records]),
        "no array": valid_json[1:-1],
        "text after": valid_json + " x",
        "key after": valid_json + '"_id"',
        "quote missing": valid_json[:900] + valid_json[900:].replace('"', "", 1),
        "comma doubled": f"[{{}},{' ' * 400},{' ' * 400}{{}}]",
        "comma at the end": f"[{{}}{' ' * 400},{' ' * 400}]",
        "zero bytes": "",
    }
    for name, text in (valid_files | malformed_files | {"_SUCCESS": ""}).items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    files = list_ledger_files(spark, str(tmp_path))

    def parse_and_collect(range_bytes):
        parsed = parse_ledger_files(files, range_bytes=range_bytes)
        records_df = parsed.records.select("*", "action_data.*").drop("action_data")
        quarantine_df = read_file_contents(parsed.files.filter("NOT is_sound"))
        return (
            collect_sorted_rows(parsed.files),
            collect_sorted_rows(records_df),
            collect_sorted_rows(quarantine_df),
        )

    file_statuses, records, quarantine = unsplit_result = parse_and_collect(
        range_bytes=10**6
    )
    assert parse_and_collect(range_bytes=97) == unsplit_result
    assert {
        path.split("/")[-1] for path, _, is_valid in file_statuses if is_valid
    } == valid_files.keys()
    assert len(records) == sum(len(json.loads(text)) for text in valid_files.values())
    assert {
        path.split("/")[-1]: content.decode() for path, _, content in quarantine
    } == malformed_files


def test_malformed_files_and_files_without_ids_are_split_into_small_chunks(
    spark, tmp_path
):
    valid_json = json.dumps(
        [{"action": "deposit", "actionData": {"amount": n}} for n in range(500)]
    )
    (tmp_path / "no ids").write_text(valid_json)
    # The malformed file is synthetic test data.
    (tmp_path / "damaged").write_text(valid_json.replace("250", "oops"))
    chunks_df = split_json_arrays(list_ledger_files(spark, str(tmp_path)), 1_000)
    assert (
        max(
            end - start for start, end in collect_sorted_rows(chunks_df, "start", "end")
        )
        < 1_100
    )


def test_duplicate_json_keys_do_not_drop_records(spark):
    text = '[{"actionData": {"amount": "1", "x": 1, "x": 2, "amount": "2"}}, {"action": "a"}]'
    records_df, _ = ledger_json.split_ledger_files(
        make_df(spark, [(text,)], "file_text string")
    )
    assert collect_sorted_rows(records_df, "pos", "action_data.amount") == [
        (0, "2"),
        (1, None),
    ]


def test_json_lines_reader_tolerates_unexpected_values(spark, tmp_path):
    records = [
        make_json_record("1", amount=2.5),
        make_json_record("2", actionData=[1], timestamp="soon"),
    ]
    # The truncated line is synthetic test data.
    (tmp_path / "ledger.jsonl").write_text(
        "\n".join(['{"act', "", *map(json.dumps, records)])
    )
    ledger_df, malformed_df = ledger_json.read_ledger_lines(spark, str(tmp_path))
    assert collect_sorted_rows(malformed_df, "line") == [('{"act',)]
    actual = collect_sorted_rows(
        ledger_df, "record_id", "epoch_seconds", "action_data.amount"
    )
    assert actual == [("1", NEW_YEAR_EPOCH, "2.5"), ("2", None, None)]


def test_ledger_lines_round_trip_with_nulls(spark, tmp_path):
    rows = [event('ü"\n', amount="1e-18"), event("", None, None, None, None)]
    ledger_df = make_df(spark, rows, "ledger_events").drop("ingested_at").coalesce(1)
    assert collect_sorted_rows(
        ledger_json.write_ledger_lines(ledger_df, str(tmp_path / "out"))
    ) == collect_sorted_rows(ledger_df)
    first_record = json.loads(
        next(tmp_path.glob("out/*.json")).read_text().splitlines()[0]
    )
    assert first_record["_id"] == {"$oid": rows[0]["record_id"]}
    assert (
        first_record["actionData"]["amount"],
        first_record["actionData"]["assetPriceUSD"],
    ) == ("1e-18", None)


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.write(0, make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    table.stage(1, make_df(spark, [("never committed", 0)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert {path.name for path in tmp_path.iterdir()} == {"_commits", "batch=0"}

    table.write(1, make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    table.write(0, make_df(spark, [("offered again", 0)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]

    snapshot_df = table.read()
    table.write(5, make_df(spark, [("c", 3)], KEY_VALUE_SCHEMA), replaces=True)
    assert collect_sorted_rows(table.read()) == [("c", 3)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="must come after"):
        table.write(4, make_df(spark, [], KEY_VALUE_SCHEMA))


def test_upserts_survive_compaction(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, last_write_wins("key"), compact_after=2
    )
    expected = {}
    for batch_id, key in enumerate(["a", None, "a", "b", None]):
        table.upsert(batch_id, make_df(spark, [(key, batch_id)], KEY_VALUE_SCHEMA))
        expected[key] = batch_id
        assert dict(collect_sorted_rows(table.read())) == expected
    assert all("batch=4" in file for file in table.read().inputFiles())
    assert collect_sorted_rows(
        table.read(make_df(spark, [("a",), ("a",)], "key string"))
    ) == [("a", 2)]


def test_only_affected_buckets_are_read_and_compacted(spark, tmp_path):
    path = str(tmp_path / "table")
    bucket_expr = length("key")
    table = BucketTable(
        spark,
        path,
        KEY_VALUE_SCHEMA,
        bucket_expr,
        last_write_wins("key"),
        compact_after=2,
    )
    for batch_id, keys in enumerate(
        [["a", "idle"], ["a", "b"], [], ["a", "cc"], ["b"]]
    ):
        table.upsert(
            batch_id,
            make_df(spark, [(key, batch_id) for key in keys], KEY_VALUE_SCHEMA),
        )

    def get_partition_dirs(df):
        return {"/".join(file.split("/")[-3:-1]) for file in df.inputFiles()}

    assert dict(collect_sorted_rows(table.read())) == {
        "a": 3,
        "b": 4,
        "cc": 3,
        "idle": 0,
    }
    assert get_partition_dirs(table.read([1, 9])) == {
        "batch=3/bucket=1",
        "batch=4/bucket=1",
    }
    assert get_partition_dirs(table.read([4])) == {"batch=0/bucket=4"}


def test_workspace_deletes_intermediate_tables_but_keeps_results(spark):
    with scratch.Workspace(spark) as workspace:
        intermediate_df = workspace.store(spark.range(3))
        result_df = workspace.keep(intermediate_df)
    assert not any(exists(spark, file) for file in intermediate_df.inputFiles())
    assert result_df.count() == 3


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")
