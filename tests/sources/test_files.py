import csv
import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from millrace.errors import (
    InputError,
    MillraceError,
    MissingColumnsError,
    RoundTripError,
)
from millrace.functions.csv_text import BYTE_ORDER_MARK
from millrace.sources import csv_files, parquet_files
from millrace.sources.documents import read_documents, write_json_lines
from millrace.sources.files import reading
from millrace.sources.keyed_tables import KeyedTable
from millrace.sources.snapshots import Snapshots
from tests.support import assert_rows_equal, collect_rows, settings, read_output_texts


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        *'",\\\n\r \t#\0가',
        "\r\n",
        "NA",
        "null",
        "\N{SEEDLING}",
        BYTE_ORDER_MARK,
    ]
    texts = [
        "",
        *tokens,
        "x" * 50_000,
        *("".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(2000)),
    ]
    rows = [(text, i, text[::-1], i / 7e9) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, id long, last string, price double")
    csv_files.write_csv(df, str(tmp_path))
    assert sorted(
        collect_rows(csv_files.read_written_csv(spark, str(tmp_path), df.schema))
    ) == sorted(rows)


def test_every_csv_file_has_bom_header_and_escaped_quotes(spark, tmp_path):
    csv_files.write_csv(spark.range(9), str(tmp_path))
    csv_files.write_csv(
        spark.range(2, numPartitions=2).withColumn("name", F.lit('a "b"')),
        str(tmp_path),
    )
    assert read_output_texts(tmp_path, "*.csv") == [
        f'{BYTE_ORDER_MARK}id,name\n{id},"a ""b"""\n' for id in (0, 1)
    ]


@pytest.mark.parametrize("quoted_line_breaks", ["true", "false"])
@pytest.mark.parametrize("mark", ["", BYTE_ORDER_MARK], ids=["plain", "marked"])
def test_typed_csv_resolves_columns_by_name(spark, tmp_path, mark, quoted_line_breaks):
    lines = [
        f'{mark}"x",note,at,id',
        '1.5,"서울, ""a""",2025-03-09 02:30:00,7',
        "15d,c:\\,soon,7.5",
        "",
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {csv_files.QUOTED_LINE_BREAKS: quoted_line_breaks}):
        df = csv_files.read_csv_typed(
            spark, str(tmp_path), "id bigint, at timestamp_ntz, x double, absent int"
        )
    assert collect_rows(df) == [
        (1.5, '서울, "a"', datetime(2025, 3, 9, 2, 30), 7),
        (None, "c:\\", None, None),
    ]


def test_inferred_csv_parses_null_tokens_except_in_text_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,n,x\nNA,1,N/A\n007, ,2.5\n")
    df = csv_files.read_csv_inferred(spark, str(tmp_path), as_text=["id"])
    assert df.dtypes == [("id", "string"), ("n", "bigint"), ("x", "double")]
    assert collect_rows(df) == [("NA", 1, None), ("007", None, 2.5)]


def test_invalid_csv_inputs_raise_descriptive_errors(spark, tmp_path):
    # Synthetic files that are intentionally invalid.
    files = {
        "empty.csv": b"",
        "legacy.csv": "지역\n".encode("cp949"),
        "broken.csv.gz": b"not gzip",
        "ok.csv": b"a\n1\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected_errors = {
        "absent.csv": "not found",
        "empty.csv": "no header",
        "legacy.csv": "not UTF-8",
        "broken.csv.gz": "unreadable",
    }
    for name, message in expected_errors.items():
        with pytest.raises(InputError, match=f"{message}.*{name}"):
            csv_files.read_csv_text(spark, f"{tmp_path}/{name}")
    with pytest.raises(MissingColumnsError, match="b, c"):
        csv_files.read_csv_text(spark, f"{tmp_path}/ok.csv", ["c", "a", "b"])


def test_mismatched_csv_headers_raise_instead_of_misaligning_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(InputError, match="unreadable"), reading():
        csv_files.read_csv_text(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "last_note", ["a, b", "a\nb"], ids=["plain", "quoted line break"]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path, last_note):
    rows = [(str(i), 'say "hi"') for i in range(3000)] + [("last", last_note)]
    with (tmp_path / "a.csv").open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = csv_files.read_csv_text(spark, str(tmp_path))
        assert (df.rdd.getNumPartitions() > 1) == ("\n" not in last_note)
        assert df.columns == ["id", "note"] and sorted(collect_rows(df)) == sorted(rows)


def test_read_documents_includes_hidden_and_empty_files(spark, tmp_path):
    files = {
        "a b+가.json": "1",
        "b %.json": "",
        "_c 1.json": "3",
        ".d.json": "4",
        "_e.json": "",
    }
    for name, text in (files | {"_SUCCESS": ""}).items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(
        read_documents(spark, str(tmp_path)).select("file_name", "text"), files.items()
    )
    assert_rows_equal(
        read_documents(spark, f"{tmp_path}/_c 1.json").select("text"), [("3",)]
    )


def test_read_documents_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "a.json").write_bytes('{\r\n"가": 1}\n'.encode())
    (tmp_path / "b.json").write_text("[]")
    documents = read_documents(spark, str(tmp_path)).orderBy("file_name").collect()
    assert [(row.file_name, row.text) for row in documents] == [
        ("a.json", '{\r\n"가": 1}\n'),
        ("b.json", "[]"),
    ]
    assert documents[0].document_id != documents[1].document_id


def test_json_lines_preserve_unicode_and_are_overwritten_by_empty_input(
    spark, tmp_path
):
    df = spark.createDataFrame(
        [(1, "일시 장애\n"), (2, None), (3, "")], "id long, error string"
    ).coalesce(1)
    assert_rows_equal(write_json_lines(df, str(tmp_path)), collect_rows(df))
    (text,) = read_output_texts(tmp_path, "*.json")
    assert "일시 장애" in text and json.loads(text.splitlines()[1]) == {
        "id": 2,
        "error": None,
    }
    assert write_json_lines(df.limit(0), str(tmp_path)).isEmpty()


def test_write_and_verify_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    assert parquet_files.write_verified(spark.range(5), str(tmp_path)) == (5, 5)
    original_write = parquet_files.write_parquet
    monkeypatch.setattr(
        parquet_files,
        "write_parquet",
        lambda df, path: original_write(df.limit(4), path),
    )
    with pytest.raises(RoundTripError, match="wrote 5 rows .* read back 4"):
        parquet_files.write_verified(spark.range(5), str(tmp_path))


@pytest.mark.parametrize(
    "write", [parquet_files.write_parquet, csv_files.write_csv, write_json_lines]
)
@pytest.mark.parametrize("name", ["notes.txt", "partners.csv"])
def test_writer_does_not_overwrite_unrelated_files(spark, tmp_path, write, name):
    (tmp_path / name).write_text("mine")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(MillraceError, match=f"will not replace .*{name}"):
            write(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "mine"


def test_failed_snapshot_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    with pytest.raises(InputError):
        snapshots.latest()
    snapshots.advance(lambda _: spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        snapshots.advance(
            lambda previous_df: previous_df.filter(F.raise_error("stopped").isNull())
        )
    (tmp_path / "0000000001" / "part-left-behind.parquet").write_bytes(b"half a file")
    assert_rows_equal(snapshots.latest(), [(0,), (1,)])

    snapshots.advance(lambda previous_df: previous_df.filter("id = 1"))
    assert_rows_equal(
        snapshots.read(name_column="name"),
        [(0, "0000000000"), (1, "0000000000"), (1, "0000000001")],
    )


def test_small_upserts_do_not_rewrite_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.merge(spark.range(100).withColumn("version", F.lit(5)))
    for key, version in [(1, 6), (2, 4), (100, 1), (1, 7)]:
        table.merge(spark.range(key, key + 1).withColumn("version", F.lit(version)))
    table.merge(spark.range(3).withColumn("version", F.lit(9)), "0000000004")
    assert dict(collect_rows(table.current())) == dict.fromkeys(range(100), 5) | {
        1: 7,
        100: 1,
    }
    assert Snapshots(spark, str(tmp_path)).read().count() <= 110
