"""End-to-end tests for the churn and order analyses on small and edge-case inputs."""

import pytest

from millrace.errors import MissingColumnsError
from millrace.ml.models import BoostingSettings, ForestSettings, TabularModel
from millrace.plans.churn.analysis import run_churn_analysis
from millrace.plans.churn.model import score_subscribers
from millrace.plans.churn.subscribers import read_subscriber_files
from millrace.plans.orders.analysis import run_order_analysis
from millrace.sources.tables import read_table
from tests import awkward_tables
from tests.support import assert_rows_equal


def test_invalid_label_skips_training_but_not_significance_tests(spark, tmp_path):
    rows = [("Yes", "a", "0"), (" Yes", "a", "2"), ("0", "b", "3"), ("0", "b\xa0", "5")]
    rows += [("Y", None, "9"), ("NA", "a", "9")]
    summary_df = run_churn_analysis(
        spark.createDataFrame(rows, ["churn", "contract", "monthly_charges"]),
        str(tmp_path),
    )
    assert_rows_equal(
        summary_df.drop("t_p_value", "chi2_p_value"),
        [(2, -3 / 2**0.5, 1.0, None, None, None)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unreadable_labels"), [("y", 1), (None, 1)]
    )
    assert not TabularModel.versions(spark, f"{tmp_path}/model")


def test_extra_columns_become_features_with_types_inferred_from_all_rows(
    spark, tmp_path
):
    lines = [
        f"c{n},{n % 2},monthly,{n},{n % 2 or 'NA'},{n if n < 39 else 'none'}"
        for n in range(40)
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["CustomerID,churn,contract,monthly_charges,devices,plan", *lines])
    )
    raw_df = read_subscriber_files(spark, f"{tmp_path}/in.csv")
    summary = run_churn_analysis(raw_df, str(tmp_path), ForestSettings(trees=3)).first()
    model = TabularModel.load(spark, f"{tmp_path}/model")
    assert (summary.train_rows, summary.test_rows) == (32, 8)
    assert list(model.features.numbers) == ["monthly_charges", "devices"]
    assert list(model.features.categories) == ["contract", "plan"]

    # This row is unlabeled, and inferring types from it alone would not match the training schema.
    unlabeled_df = spark.createDataFrame(
        [("n", "monthly", "5", "many", "7")], raw_df.drop("churn").columns
    )
    (prediction,) = score_subscribers(unlabeled_df, model).collect()
    assert prediction.label is None and 0 <= prediction.churn_probability <= 1


@pytest.mark.parametrize(
    "write",
    [awkward_tables.write_odd, awkward_tables.write_empty],
    ids=["odd", "empty"],
)
def test_order_analysis_writes_all_output_tables(spark, tmp_path, write):
    write(tmp_path)
    orders_df = read_table(spark, str(tmp_path), "sales_wide")
    summary = run_order_analysis(
        orders_df, f"{tmp_path}/out", settings=BoostingSettings(max_rounds=2)
    ).first()
    assert summary.reload_matches and summary.test_rows == -(-summary.rows_after // 5)
    assert len(list(tmp_path.glob("out/*/_SUCCESS"))) == 8 and TabularModel.versions(
        spark, f"{tmp_path}/out/model"
    )


def test_analysis_fails_on_missing_columns_before_writing_output(
    spark, small_tables, tmp_path
):
    with pytest.raises(MissingColumnsError, match="churn, monthly_charges"):
        run_churn_analysis(
            read_table(spark, small_tables, "telco_churn").select("contract"),
            str(tmp_path),
        )
    with pytest.raises(MissingColumnsError, match="amount"):
        run_order_analysis(
            read_table(spark, small_tables, "sales_wide").drop("amount"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
