"""Orchestration of the eight pipeline stages, from vendor data ingestion to model evaluation.

Each stage reads upstream results from the output directory. A run stops at the first failure and
resumes from the first stage not marked as finished. Until the latest cleaned bars are loaded into
the star schema, downstream stages read them directly; only the reports require the load stage.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import MissingInputError
from barloom.functions.parsing import ISO_ONLY
from barloom.models.comparison import BASELINE
from barloom.operators.flat import Prices
from barloom.operators.ingest import DEFAULT_START
from barloom.operators.star import Star
from barloom.plans import exports, learning, preparation
from barloom.plans.layout import Layout
from barloom.plans.progress import Progress
from barloom.schemas import TARGET
from barloom.sources.landing import read_landed_bars
from barloom.sources.raw_csv import scan_raw_csv
from barloom.sources.tables import (
    read_star,
    read_table,
    read_vendor_bars,
    read_watchlist,
)

DATA_STAGES = ("ingest", "clean", "load", "charts", "reports", "summary")
ML_STAGES = ("features", "models")
ALL_STAGES = DATA_STAGES + ML_STAGES

# Auxiliary tables that a stage returns but that are excluded from its row count.
_SIDE_TABLES = ("descriptive_stats", "key_findings")

_MEAN_SCORES = {
    "logistic_score": "logistic_regression",
    "tree_score": "decision_tree",
    "forest_score": "random_forest",
}


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run that reads input tables from `data_dir` and writes its outputs under `out`.

    Attributes:
        tickers: Tickers to ingest instead of those in the watchlist table.
        start: Start date for ingestion (inclusive).
        end: End date for ingestion (exclusive).
        strict: Fail if a ticker has no bars or a file is missing required columns.
        date_formats: Accepted raw date formats, tried in order.
        skip_charts: Chart tables to skip.
        raw_from_input: Clean the `raw_bars` table in `data_dir` instead of the landing directory.
        star_from_input: Use the star schema in `data_dir` instead of the load stage's output.
    """

    spark: SparkSession
    data_dir: str
    out: Layout
    tickers: Sequence[str] | None = None
    start: datetime.date = DEFAULT_START
    end: datetime.date | None = None
    strict: bool = False
    date_formats: Sequence[str] = ISO_ONLY
    skip_charts: Sequence[str] = ()
    raw_from_input: bool = False
    star_from_input: bool = False

    def execute(
        self,
        stages: Sequence[str] = ALL_STAGES,
        skip_ingest: bool = False,
        resume: bool = False,
    ) -> dict[str, dict[str, DataFrame]]:
        """Run `stages` in pipeline order and return the output tables of each stage that ran.

        Raises `StageError` at the first stage that fails.
        """
        if unknown := set(stages) - set(ALL_STAGES):
            raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
        selected_stages = set(stages) - ({"ingest"} if skip_ingest else set())
        outputs = {}
        for stage in ALL_STAGES:
            if stage in selected_stages and not (
                resume and stage in self.finished_stages()
            ):
                outputs[stage] = self._run_stage(stage)
        return outputs

    def finished_stages(self) -> list[str]:
        """Return the stages whose outputs are complete and up to date with upstream stages."""
        return self._progress().finished()

    def _progress(self) -> Progress:
        return Progress(self.spark, self.out.progress, ALL_STAGES)

    def _run_stage(self, stage: str) -> dict[str, DataFrame]:
        jobs = {
            "ingest": self._ingest,
            "clean": self._clean,
            "load": self._load,
            "charts": self._charts,
            "reports": self._reports,
            "summary": self._summary,
            "features": self._features,
            "models": self._models,
        }
        return self._progress().run(stage, jobs[stage])

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _awaits_load(self) -> bool:
        finished = self.finished_stages()
        return (
            not self.star_from_input and "clean" in finished and "load" not in finished
        )

    def _star(self) -> Star:
        if self.star_from_input:
            return read_star(self.spark, self.data_dir)
        if self._awaits_load():
            raise MissingInputError(
                "The latest cleaned bars are not loaded; run the load stage"
            )
        return preparation.read_loaded_star(self.spark, self.out.star)

    def _prices(self) -> Prices:
        if self._awaits_load():
            return preparation.read_flat_bars(self.spark, self.out)
        return self._star()

    def _ingest(self) -> dict[str, DataFrame]:
        watchlist = read_watchlist(self.spark, self.data_dir, self.tickers)
        vendor_bars = read_vendor_bars(self.spark, self.data_dir)
        preparation.ingest_vendor_bars(
            vendor_bars, watchlist, self.out, self.start, self.end, self.strict
        )
        return {"landed_bars": read_landed_bars(self.spark, self.out.landing)}

    def _clean(self) -> dict[str, DataFrame]:
        companies = self._input("companies")
        if self.raw_from_input:
            raw_df = self._input("raw_bars")
            cleaned_df = preparation.clean_raw_bars(
                raw_df, companies, self.out, self.date_formats
            )
        else:
            scan = scan_raw_csv(self.spark, self.out.landing)
            cleaned_df = preparation.clean_raw_files(
                scan, companies, self.out, self.strict, self.date_formats
            )
        return {"cleaned_bars": cleaned_df}

    def _load(self) -> dict[str, DataFrame]:
        star = preparation.load_star_schema(
            self.spark, self._input("companies"), self.out
        )
        return {"daily_prices": star.daily_prices}

    def _charts(self) -> dict[str, DataFrame]:
        companies = self._input("companies")
        return exports.export_chart_tables(
            self._prices(), companies, self.out, self.skip_charts
        )

    def _reports(self) -> dict[str, DataFrame]:
        return exports.run_reports(self._star(), self.out)

    def _summary(self) -> dict[str, DataFrame]:
        return exports.export_summary(self._prices(), self.out)

    def _features(self) -> dict[str, DataFrame]:
        return {
            "featured_bars": learning.store_features(self._prices().bars(), self.out)
        }

    def _models(self) -> dict[str, DataFrame]:
        outputs = learning.train_and_compare_models(self.spark, self.out)
        return {"predictions": outputs["predictions"]}


def count_rows_by_stage(outputs: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Count the rows in each stage's main tables, given the result of `PipelineRun.execute`."""
    counts = [
        table.agg(
            F.lit(ALL_STAGES.index(stage) + 1).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
        )
        for stage, tables in outputs.items()
        for name, table in tables.items()
        if name not in _SIDE_TABLES
    ]
    by_stage = reduce(DataFrame.unionByName, counts).groupBy("stage_no", "stage")
    return by_stage.agg(F.sum("row_count").alias("row_count"))


def summarize_outputs_by_ticker(outputs: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Aggregate the summary, features and models outputs of `PipelineRun.execute` by ticker."""
    summary = outputs["summary"]
    model = F.col("model")
    features_df = outputs["features"]["featured_bars"]
    predictions = outputs["models"]["predictions"]
    label_counts = features_df.groupBy("ticker").agg(
        F.count("*").alias("featured_rows"), F.sum(TARGET).alias("up_days")
    )
    scores = predictions.groupBy("ticker").agg(
        F.count_if(model == BASELINE).alias("test_rows"),
        *[
            F.avg(F.when(model == m, F.col("score"))).alias(col)
            for col, m in _MEAN_SCORES.items()
        ],
    )
    return (
        summary["summary_by_stock"]
        .select("ticker", "company_name", "row_count")
        .join(
            summary["descriptive_stats"].select("ticker", "std_daily_return_pct"),
            "ticker",
        )
        .join(label_counts, "ticker", "left")
        .join(scores, "ticker", "left")
        .fillna(0, ["featured_rows", "up_days", "test_rows"])
    )
