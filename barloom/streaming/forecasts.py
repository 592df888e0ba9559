"""Monitor the accuracy of logged forecasts as their outcomes arrive."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.evaluation import weekly_accuracy
from barloom.streaming.feeds import StreamJob

_ACCURACY_SCHEMA = "model string, week_start date, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double"


class ModelAccuracy(StreamJob):
    """Maintains each model's weekly confusion matrix and accuracy in `table`."""

    feed_table = "forecast_log"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table(
            "weekly_accuracy", _ACCURACY_SCHEMA, ["model", "week_start"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return weekly_accuracy(feed)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, version=batch_id)
