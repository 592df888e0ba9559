"""Clean raw bars incrementally, with the same results as the batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barloom.functions.dates import build_date_filter
from barloom.operators import cleaning
from barloom.operators.joins import is_broadcastable
from barloom.schemas import RAW_BARS, RAW_FIELDS, TYPED_BARS
from barloom.session import checkpoint, run_concurrently, create_small_dataframe
from barloom.streaming.feeds import StreamJob

_RAW_STRUCT_FIELD = StructField(
    "raw", StructType([RAW_BARS[name] for name in RAW_FIELDS])
)
_DEDUP_STATE_SCHEMA = StructType(
    [*(TYPED_BARS[n] for n in ("row_id", *cleaning.DEDUPE_KEY)), _RAW_STRUCT_FIELD]
)
_QUARANTINE_SCHEMA = StructType([*RAW_BARS, StructField("reject_reason", StringType())])
_FAILURE_COUNTS_SCHEMA = "check_name string, rows_failed bigint"
_SERIES_KEY = ("source_file", "ticker")


class CleanBars(StreamJob):
    """Maintains the cleaned `table`, the `quarantine` and the `failure_counts` per hard rule.

    Each batch is validated together with the stored first occurrences of its bars, reading only
    the buckets for the series in the batch. A late row with a lower `row_id` therefore turns the
    stored row into a duplicate, which is then retracted.
    """

    feed_table = "raw_bars"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.first_copies = self._table(
            "first_copies",
            _DEDUP_STATE_SCHEMA,
            ["row_id"],
            bucket_by=_SERIES_KEY,
            sort_by=["date"],
        )
        self.table = self._table("cleaned_bars", TYPED_BARS, ["row_id"])
        self.quarantine = self._table("quarantine", _QUARANTINE_SCHEMA, ["row_id"])
        self.failure_counts = self._table(
            "failure_counts", _FAILURE_COUNTS_SCHEMA, ["check_name"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return cleaning.coerce_types(feed)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        changes = self._changed_outcomes(checkpoint(batch), batch_id)
        was_stored = F.col("was_stored")
        is_rejected = F.isnotnull("reject_reason")
        dedup_state_changes = changes.filter(was_stored | F.isnull("first_row_id"))
        cleaned = changes.filter(was_stored | ~is_rejected)
        rejected = changes.filter(is_rejected)
        quarantined = rejected.select("row_id", "source_file", "raw.*", "reject_reason")
        counts = self._updated_counts(rejected, batch_id)
        writes = [
            lambda: self.first_copies.upsert(
                dedup_state_changes, remove_if=was_stored, version=batch_id
            ),
            lambda: self.table.upsert(cleaned, remove_if=was_stored, version=batch_id),
            lambda: self.quarantine.upsert(quarantined, version=batch_id),
            lambda: self.failure_counts.upsert(counts, version=batch_id),
        ]
        run_concurrently(self.spark, writes)

    def _changed_outcomes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the validated batch plus the stored rows it supersedes, flagged `was_stored`."""
        dedup_key = F.struct(*cleaning.DEDUPE_KEY).alias("copy_key")
        # Distinct dates are few enough to collect, and let the scan skip rows from other dates.
        batch_dates = [
            row.date for row in batch.select("date").dropna().distinct().collect()
        ]
        existing = (
            self.first_copies.read(before=batch_id, near=batch)
            .filter(F.isnull("date") | build_date_filter("date", batch_dates))
            .withColumn("was_stored", F.lit(True))
        )
        # For a large batch this join would shuffle full rows, while validation compares keys first.
        if is_broadcastable(keys := batch.select(*cleaning.DEDUPE_KEY)):
            broadcast_keys = F.broadcast(keys.distinct().select(dedup_key))
            matched = existing.select("*", dedup_key).join(
                broadcast_keys, "copy_key", "left_semi"
            )
            existing = checkpoint(matched.drop("copy_key"))
        incoming = batch.withColumn("was_stored", F.lit(False))
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        validated = cleaning.validate_all_bars(combined)
        return checkpoint(
            validated.filter(~F.col("was_stored") | F.isnotnull("first_row_id"))
        )

    def _updated_counts(self, rejected: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated failure counts, reclassifying superseded rows as duplicates."""
        increments = rejected.select("reject_reason", F.lit(1))
        superseded = rejected.filter("was_stored").select(
            "row_id", "source_file", "raw.*"
        )
        typed = checkpoint(cleaning.coerce_types(superseded).drop("raw"))
        decrements = typed.select(cleaning.value_reject_reason(), F.lit(-1))
        return (
            create_small_dataframe(
                self.spark,
                [(rule, 0) for rule in cleaning.HARD_RULES],
                _FAILURE_COUNTS_SCHEMA,
            )
            .union(self.failure_counts.read(before=batch_id))
            .union(increments)
            .union(decrements)
            .dropna()
            .groupBy("check_name")
            .agg(F.sum("rows_failed").alias("rows_failed"))
        )
