"""Test streaming churn scoring with a high-cardinality categorical feature."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from millrace.ml.models import ForestSettings
from millrace.plans.churn.model import score_subscribers, train_churn_model
from millrace.plans.churn.subscribers import cast_subscribers
from millrace.streaming.base import read_file_stream
from millrace.streaming.churn import ChurnScoring
from tests.support import collect_rows

SCHEMA = "customer_id string, contract string, monthly_charges string, churn string"


def test_high_cardinality_model_trains_on_bounded_partitions_and_scores_stream(
    spark, monkeypatch, tmp_path
):
    partition_sizes = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    # Synthetic subscribers; each training row has a distinct contract value.
    train_df = spark.createDataFrame(
        [(f"p{n}", f"deal {n}", str(n % 90), str(n % 2)) for n in range(16_000)], SCHEMA
    )
    new_df = spark.createDataFrame(
        [("a", "deal 7", "20", "1"), ("b", "unseen", "", "0"), ("c", None, None, None)],
        SCHEMA,
    )
    model = train_churn_model(
        cast_subscribers(train_df), ForestSettings(trees=3, depth=2)
    )
    assert (
        sum(partition_sizes) == 16_000
        and max(partition_sizes) * model.features.size < 28_000_000
    )

    job = ChurnScoring(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    new_df.write.parquet(input_dir)
    job.start(
        read_file_stream(spark, input_dir, SCHEMA), lambda: model
    ).awaitTermination()
    assert sorted(collect_rows(job.current())) == sorted(
        collect_rows(score_subscribers(new_df, model))
    )
    assert job.current().filter("churn_probability BETWEEN 0 AND 1").count() == 3
