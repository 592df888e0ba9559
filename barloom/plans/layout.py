"""Paths of job outputs under a single root directory."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Output paths under `root`. Stages share data only through these paths."""

    root: str

    @property
    def landing(self) -> str:
        """Path to the landing directory, with one raw CSV file per ticker."""
        return f"{self.root}/landing"

    @property
    def cleaned_bars(self) -> str:
        """Path to the bars that passed the hard validation rules."""
        return f"{self.root}/cleaned_bars"

    @property
    def star(self) -> str:
        """Path to the star schema directory, containing `stocks` and `daily_prices`."""
        return f"{self.root}/star"

    @property
    def featured_bars(self) -> str:
        """Path to the feature table: bars with their features and label."""
        return f"{self.root}/featured_bars"

    @property
    def progress(self) -> str:
        """Path to the text file listing completed pipeline stages."""
        return f"{self.root}/finished_stages.txt"

    @property
    def daily_progress(self) -> str:
        """Path to the text file listing completed stages of the latest daily update."""
        return f"{self.root}/finished_daily_stages.txt"

    @property
    def refreshed_bars(self) -> str:
        """Path to the bars whose features or label were recomputed by the latest daily update."""
        return f"{self.root}/refreshed_bars"

    @property
    def direction_model(self) -> str:
        """Path to the logistic model trained on the full history."""
        return self.model("direction_model")

    @property
    def history_ends(self) -> str:
        """Path to the last date per stock in the direction model's history."""
        return self.model("history_ends")

    def audit(self, name: str) -> str:
        """Return the path to a CSV data quality report."""
        return f"{self.root}/audit/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path to a Parquet table of quarantined rows."""
        return f"{self.root}/quarantine/{name}"

    def chart(self, name: str) -> str:
        """Return the path to a Parquet table of chart data."""
        return f"{self.root}/charts/{name}"

    def report(self, name: str) -> str:
        """Return the path to a CSV report on the star schema."""
        return f"{self.root}/reports/{name}"

    def summary(self, name: str) -> str:
        """Return the path to a CSV summary of the bars."""
        return f"{self.root}/summary/{name}"

    def model(self, name: str) -> str:
        """Return the path to a saved model, or to a table of predictions or metrics."""
        return f"{self.root}/models/{name}"

    def keyed_table(self, name: str) -> str:
        """Return the path to a table that incremental jobs upsert into."""
        return f"{self.root}/keyed/{name}"
