"""Shuffle metrics for test jobs, read from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_METRIC_NAMES = {
    "internal.metrics.shuffle.write.bytesWritten": "bytes",
    "internal.metrics.shuffle.write.recordsWritten": "rows",
}


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter of the block's shuffle write `bytes` and `rows`, populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    totals = Counter()
    listener_bus.waitUntilEmpty(60_000)
    start_offset = log_path.stat().st_size
    yield totals
    listener_bus.waitUntilEmpty(60_000)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerStageCompleted"'):
                for metric in json.loads(line)["Stage Info"]["Accumulables"]:
                    if metric.get("Name") in _METRIC_NAMES:
                        totals[_METRIC_NAMES[metric["Name"]]] += metric["Value"]
