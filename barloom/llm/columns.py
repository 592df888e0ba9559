"""Column expressions shared by the document operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    """Return `doc_id` cast to a long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def words(text: Column) -> Column:
    """Split text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex in `text`."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string or vector for use as a join or grouping key."""
    hashes = F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    return F.struct(*hashes).alias("digest")


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<long>` literal from one SQL expression, avoiding a JVM call per element."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` alongside the input, nested in a `row` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `wrap_rows` and add `result_cols`, replacing any input columns with the same name."""
    fields = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row").getField(name).alias(name) for name in fields}
    return df.select(*(columns | {name: F.col(name) for name in result_cols}).values())
