"""Test CSV uploads against Python's built-in CSV reader. The edge-case files are synthetic."""

import csv
import io
import random

import pytest

from millrace.functions.csv_text import BYTE_ORDER_MARK
from millrace.functions.text import SPREADSHEET_MISSING_TOKENS
from millrace.plans.sales.lines import LINE_COLUMNS, REQUIRED_COLUMNS, read_line_files
from millrace.plans.sales.rules import CleaningRules
from millrace.plans.sales.sql import SALES_FEED_CLEANING
from millrace.plans.uploads.loading import LOADED_COLUMNS, load_rows, read_upload_files
from millrace.plans.uploads.queries import (
    csv_header_check,
    csv_upload_rows,
    sales_upload_load,
)
from millrace.plans.uploads.store import UploadedSalesStore
from millrace.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, run_duckdb, write_table

HEADER = ",".join(REQUIRED_COLUMNS)


def generate_edge_case_files():
    rng = random.Random(9)
    tokens = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "#",
        "\n",
        "\r\n",
        "\r",
        "가",
        "NA",
        BYTE_ORDER_MARK,
    ]
    yield from [
        None,
        "",
        BYTE_ORDER_MARK,
        "\n\r\n",
        HEADER,
        f"\n{HEADER}\n\n",
        HEADER.upper(),
        f" {HEADER}\n1",
        ",",
    ]
    yield f'{HEADER}\n""\n \n,,,,\n' + '"' + 'long ""text"",\n' * 8000 + '"' + ",x" * 20_000
    for _ in range(150):
        header = rng.sample(
            [*LOADED_COLUMNS, "memo", "till", 'a,"b"\n'], rng.choice([9, 11, 11])
        )
        records = [
            ["".join(rng.choices(tokens, k=2)) for _ in range(rng.randrange(14))]
            for _ in range(6)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *records]
        )
        yield rng.choice(["", BYTE_ORDER_MARK]) + buffer.getvalue().removesuffix(
            rng.choice(["", line_ending])
        )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark, tables, tmp_path):
    if request.param == "sample":
        return tables
    write_table(
        tmp_path,
        "csv_uploads",
        [
            (upload_id, "f.csv", text)
            for upload_id, text in enumerate(generate_edge_case_files())
        ],
    )
    return str(tmp_path)


def parse_reference_uploads(data_dir):
    for upload_id, file_name, text in run_duckdb(
        data_dir, "FROM csv_uploads"
    ).fetchall():
        reader = csv.reader(
            io.StringIO((text or "").removeprefix(BYTE_ORDER_MARK), newline="")
        )
        header, *records = [record for record in reader if record] or [[]]
        yield upload_id, file_name, header, records, sorted(
            set(REQUIRED_COLUMNS) - set(header)
        )


def test_header_check(spark, data_dir):
    expected = [
        (upload_id, file_name, len(header), ", ".join(missing_cols), not missing_cols)
        for upload_id, file_name, header, _, missing_cols in parse_reference_uploads(
            data_dir
        )
    ]
    assert_rows_equal(csv_header_check(spark, data_dir), expected)


def test_rows(spark, data_dir):
    expected = []
    for upload_id, _, header, records, missing_cols in parse_reference_uploads(
        data_dir
    ):
        for row_number, record in enumerate([] if missing_cols else records, start=1):
            first_occurrences = dict(reversed(list(zip(header, record))))
            expected.append(
                (
                    upload_id,
                    row_number,
                    *(first_occurrences.get(name) or None for name in LOADED_COLUMNS),
                )
            )
    assert_rows_equal(csv_upload_rows(spark, data_dir), expected)


def test_malformed_files_do_not_block_valid_files(spark, tmp_path):
    files = {
        "good": f"{BYTE_ORDER_MARK}{HEADER}\na\n".encode(),
        "refused": b"x\n1\n",
        "binary": bytes(range(256)),
    }
    files["unclosed quote"] = f'{HEADER}\nb,"c\n'.encode()
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    assert_rows_equal(
        load_rows(read_upload_files(spark, str(tmp_path))).select("order_id"),
        [("a",), ("b",)],
    )


def test_load_summary_matches_sales_feed_cleaning(spark, tables, tmp_path):
    summaries, feed = {}, []
    for upload_id, _, header, records, missing_cols in parse_reference_uploads(tables):
        summaries[upload_id] = [upload_id, not missing_cols, 0, 0, 0, 0.0]
        for record in [] if missing_cols else records:
            fields = map(dict(reversed(list(zip(header, record)))).get, LINE_COLUMNS)
            normalized = (
                None if field in ("", *SPREADSHEET_MISSING_TOKENS) else field
                for field in fields
            )
            feed.append((len(feed), upload_id, None, *normalized))
    write_table(tmp_path, "sales_feed", feed)
    write_table(tmp_path, "sales_raw", run_duckdb(tables, "FROM sales_raw").fetchall())
    for line_id, *cleaned, net_sales, _ in run_duckdb(
        tmp_path, SALES_FEED_CLEANING
    ).fetchall():
        _, upload_id, _, *raw = feed[line_id]
        for col_idx, increment in enumerate(
            (1, raw.count(None), cleaned.count(None), net_sales or 0), 2
        ):
            summaries[upload_id][col_idx] += increment
    assert_rows_equal(sales_upload_load(spark, tables), summaries.values())


def test_store_upserts_uploads_and_applies_saved_cleaning_rules(spark, tmp_path):
    history_df = spark.createDataFrame(
        [("o", None, "r", "tea", "2", "10", "0")], SCHEMAS["sales_raw"]
    )
    CleaningRules.learn(history_df, region_fill="Elsewhere").save(f"{tmp_path}/rules")
    rules = CleaningRules.load(spark, f"{tmp_path}/rules")
    store = UploadedSalesStore(spark, str(tmp_path))
    tea_csv, jam_csv = (
        f"{HEADER},region\na,tea,2,#N/A,0.5,NA\n",
        f"{HEADER}\nb,jam,2,10,0\n",
    )
    for batch in (
        [(1, "a", tea_csv), (2, "b", "order_id\nb\n"), (3, "c", "")],
        [(1, "a", tea_csv), (2, "b", jam_csv)],
    ):
        store.load(spark.createDataFrame(batch, SCHEMAS["csv_uploads"]), rules)
    assert_rows_equal(
        store.lines().select("order_id", "region"),
        [("a", "Elsewhere"), ("b", "Elsewhere")],
    )
    assert_rows_equal(
        store.refused(),
        [(3, "c", "category, discount, order_id, quantity, unit_price")],
    )
    assert_rows_equal(store.best_categories(1), [("jam", 20.0, 1)])


def test_read_line_files_parses_missing_tokens_as_null_only_when_configured(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(f"{HEADER},region\na,tea,2,1,0,NA\n")
    regions = [
        read_line_files(spark, str(tmp_path), missing_tokens=tokens).first().region
        for tokens in ((), ["NA"])
    ]
    assert regions == ["NA", None]
