"""Run every CLI subcommand against the sample tables in typical user input formats."""

import shlex

import pytest

from millrace.cli import main
from millrace.commands import COMMANDS
from millrace.sources.csv_files import write_csv
from millrace.sources.tables import read_table
from tests.support import run_duckdb, settings

# Each case pairs a sequence of commands with a substring expected in the last command's output.
CASES = [
    (["log-report {csv}/web_logs"], "server_errors"),
    (["log-archive {csv}/web_logs --output {out}"], "2025-11-03"),
    (["event-summary {csv}/shop_events"], "refund"),
    (
        ["validate-users {csv}/pages --output {out} --directory {out}/directory"],
        "profile.score",
    ),
    (["collect {parquet}/product_requests.parquet --output {out}"], "successes"),
    (
        ["resume-collection {parquet}/product_requests.parquet --store {out}"],
        "recovered",
    ),
    (
        [
            "load-products {parquet}/product_requests.parquet --output {out} --max-in-flight 2"
        ],
        "roundtrip_count",
    ),
    (["update-catalog {parquet}/product_requests.parquet --output {out}"], "kitchen"),
    (
        [
            "catalog-gaps {csv}/shop_events --requests {parquet}/product_requests.parquet --output {out}"
        ],
        "unrequested",
    ),
    (["forecasts {csv}/forecast_replies --output {out}"], "count"),
    (["load-uploads {csv}/uploads --output {out}"], "missing_columns"),
    (
        [
            "clean-sales {csv}/sales_raw --categories {csv}/category_info --output {out} --missing-tokens",
            "load-sales-uploads {csv}/uploads --rules {out}/rules --output {out}/uploads --top 3 --no-missing-tokens",
            "apply-rules {csv}/sales_feed --rules {out}/rules --output {out}/feed",
        ],
        "after",
    ),
    (
        ["merge-deliveries {csv}/sales_feed --history {csv}/sales_raw --output {out}"],
        "lines stored",
    ),
    (
        [
            "sales-report {csv}/sales_raw --subscribers {csv}/telco_churn --output {out} --top 3"
        ],
        "average_order",
    ),
    (
        ["report-history {csv}/sales_feed --history {csv}/sales_raw --output {out}"],
        "2025-11-01",
    ),
    (["sales-summary {csv}/sales_wide"], "rows_before"),
    (
        ["sales-analysis {csv}/sales_wide --output {out} --max-rounds 2"],
        "reload_matches | true",
    ),
    (
        [
            "churn-analysis {csv}/telco_churn --output {out} --trees 3",
            "score-churn {csv}/telco_recent --model {out}/model --output {out}",
            "stream churn-scoring {csv}/telco_recent --file-format csv --model {out}/model --output {out}/stream",
        ],
        "churn_probability",
    ),
    (
        [
            "sql 'SELECT :word, count(*) * :k FROM t' --table t={csv}/category_info --param word=ok --param k=2"
        ],
        "|32",
    ),
]


@pytest.fixture(scope="module")
def text_files(spark, small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("text")
    tables = [
        "web_logs",
        "shop_events",
        "sales_raw",
        "sales_feed",
        "category_info",
        "sales_wide",
    ]
    for table in [*tables, "telco_churn", "telco_recent", "forecast_replies"]:
        write_csv(read_table(spark, small_tables, table), f"{data_dir}/{table}")
    document_queries = {
        "pages": "SELECT body FROM user_pages",
        "uploads": "SELECT csv_text FROM csv_uploads",
    }
    for name, sql in document_queries.items():
        (data_dir / name).mkdir()
        for i, (text,) in enumerate(run_duckdb(small_tables, sql).fetchall()):
            (data_dir / name / str(i)).write_bytes((text or "").encode())
    return data_dir


@pytest.fixture
def run(spark, text_files, small_tables, tmp_path, capsys):
    def run_command(line):
        exit_code = main(
            shlex.split(line.format(csv=text_files, parquet=small_tables, out=tmp_path))
        )
        return exit_code, capsys.readouterr()

    # The CLI sets its own time zone on the shared session, so restore the original afterwards.
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield run_command


@pytest.mark.slow
@pytest.mark.parametrize(
    ("lines", "expected"), CASES, ids=[lines[0].split()[0] for lines, _ in CASES]
)
def test_command_succeeds_and_prints_summary(run, lines, expected):
    for line in lines:
        exit_code, captured = run(line)
        assert exit_code == 0, captured.err
    assert expected in captured.out


def test_long_result_is_not_truncated(spark, run, tmp_path):
    _, captured = run("sql 'SELECT id FROM range(250)'")
    assert captured.out.split() == ["id", *map(str, range(250))]
    run("sql 'SELECT id FROM range(250)' --output {out}")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 250


def test_cases_cover_every_command():
    covered = {line.split()[0] for lines, _ in CASES for line in lines}
    assert covered == {command.__name__.replace("_", "-") for command in COMMANDS}


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("sales-summary {out}/absent.csv", "input not found"),
        (
            "sales-analysis {csv}/sales_raw --output {out}",
            "missing required columns: amount",
        ),
        (
            "churn-analysis {csv}/web_logs --output {out}",
            "columns: churn, contract, monthly_charges",
        ),
        (
            "sales-report {out}/bad.csv --subscribers {csv}/telco_churn --output {out}",
            "discount is outside 0 to 1",
        ),
        (
            "apply-rules {out}/bad.csv --rules {out} --output {out}",
            "missing required columns: order_date, region",
        ),
        ("stream feed-cleaning {csv}/sales_feed --output {out}", "--history"),
        ("sql 'SELECT nothing'", "nothing"),
    ],
)
def test_invalid_input_exits_with_one_line_error(run, tmp_path, line, message):
    (tmp_path / "bad.csv").write_text(
        "order_id,category,quantity,unit_price,discount\no,c,1,1,2\n"
    )
    exit_code, captured = run(line)
    assert exit_code == 1 and message in captured.err.splitlines()[-1]
