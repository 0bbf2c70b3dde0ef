"""Streaming churn scoring for subscriber records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.ml.models import TabularModel
from millrace.plans.churn.model import score_subscribers
from millrace.sources.parquet_files import read_parquet
from millrace.streaming.base import StreamingJob


class ChurnScoring(StreamingJob):
    """Appends each incoming subscriber's churn probability to a table exactly once."""

    def start(
        self, subscribers_df: DataFrame, get_model: Callable[[], TabularModel]
    ) -> StreamingQuery:
        """Start scoring. The first run saves the model from ``get_model`` so that restarts use the same model."""
        model_path = f"{self.output}/model"
        if not TabularModel.versions(self.spark, model_path):
            get_model().save(model_path)
        return self._append(
            score_subscribers(
                subscribers_df, TabularModel.load(self.spark, model_path)
            ),
            "scores",
        )

    def current(self) -> DataFrame:
        """Return all scores written so far."""
        return read_parquet(self.spark, f"{self.output}/scores")
