"""The daily job: merge the update feed, refresh features, and log the stored model's predictions.

Stages communicate only through persisted outputs, and each upserts rows by key. An interrupted run
can therefore be rerun or resumed on the same feed without losing or duplicating rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.models.inputs import checkpoint_model_inputs, with_prediction
from barloom.models.logistic import LogisticModel
from barloom.operators import features
from barloom.operators.star import Star
from barloom.plans import incremental, learning
from barloom.plans.layout import Layout
from barloom.plans.progress import Progress
from barloom.schemas import (
    DAILY_PREDICTIONS,
    FACT_KEY,
    FEATURED_BARS,
    HISTORY_END_DATES,
    TARGET,
)
from barloom.session import run_concurrently
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.outputs import is_complete, read_stage, write_stage
from barloom.sources.tables import read_bars, read_table

DAILY_STAGES = ("prepare", "merge", "refresh", "forecast")


@dataclass(frozen=True)
class DailyUpdate:
    """Applies the `price_updates` in `data_dir` to the tables under `out`.

    The first run copies the history in `daily_prices`, derives its features and fits the model on
    it. Later runs reuse all three, so updates never leak into model training or feature scaling.
    """

    spark: SparkSession
    data_dir: str
    out: Layout

    @property
    def prices(self) -> KeyedTable:
        """The price history with all update feeds merged into it."""
        return incremental.price_table(self.spark, self.out.keyed_table("daily_prices"))

    @property
    def featured(self) -> KeyedTable:
        """The feature table derived from `prices`."""
        return incremental.feature_table(
            self.spark, self.out.keyed_table("featured_bars")
        )

    @property
    def calls(self) -> KeyedTable:
        """Predictions for feature rows after the history; `label` is null until the next bar."""
        return KeyedTable(
            self.spark, self.out.keyed_table("forecasts"), DAILY_PREDICTIONS, FACT_KEY
        )

    def execute(self, resume: bool = False) -> DataFrame:
        """Run the stages, skipping completed ones if `resume` is set, and return all predictions.

        If the previous run finished, every stage runs again, since the feed may be new. Raises
        `StageError` at the first stage that fails.
        """
        progress = Progress(self.spark, self.out.daily_progress, DAILY_STAGES)
        finished = progress.finished()
        skipped = finished if resume and DAILY_STAGES[-1] not in finished else []
        jobs = (self._prepare, self._merge, self._refresh, self._forecast)
        for stage, job in zip(DAILY_STAGES, jobs, strict=True):
            if stage not in skipped:
                progress.run(stage, job)
        return self.calls.read()

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _prepare(self) -> None:
        history = self._input("daily_prices")
        feature_rows = features.build_features(read_bars(self.spark, self.data_dir))
        end_dates = history.groupBy("stock_id").agg(
            F.max("trade_date").alias("last_date")
        )

        def store_features_and_model() -> None:
            self.featured.initialize(feature_rows)
            if not is_complete(self.spark, self.out.direction_model):
                learning.store_direction_model(
                    checkpoint_model_inputs(self.featured.read(before=1)), self.out
                )

        steps = [lambda: self.prices.initialize(history), store_features_and_model]
        if not is_complete(self.spark, self.out.history_ends):
            steps.append(lambda: write_stage(end_dates, self.out.history_ends))
        run_concurrently(self.spark, steps)

    def _merge(self) -> None:
        updates = self._input("price_updates")
        stocks = self._input("stocks")
        incremental.upsert_daily_prices(self.prices, updates, stocks, self.out)

    def _refresh(self) -> None:
        merged = Star(self._input("stocks"), self.prices.read())
        affected = incremental.affected_bars(merged, self._input("price_updates"))
        staged = write_stage(affected, self.out.refreshed_bars)
        self.featured.upsert(staged, remove_if=features.has_missing_features())

    def _forecast(self) -> None:
        """Score only refreshed bars, deleting predictions for those with missing features."""
        refreshed = read_stage(self.spark, self.out.refreshed_bars, FEATURED_BARS)
        end_dates = read_stage(self.spark, self.out.history_ends, HISTORY_END_DATES)
        is_new = F.isnull("last_date") | (F.col("trade_date") > F.col("last_date"))
        label = F.when(F.isnotnull("next_return"), F.col(TARGET))
        rows = (
            refreshed.join(end_dates, "stock_id", "left")
            .filter(is_new)
            .withColumn("label", label)
        )
        scored = LogisticModel.load(self.spark, self.out.direction_model).transform(
            rows
        )
        predictions = with_prediction(scored, keep=("stock_id", "close_price", "label"))
        self.calls.upsert(predictions, remove_if=F.isnull("score"))
