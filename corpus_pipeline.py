"""From a raw corpus to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns. Each result is written as Parquet under `spark.checkpoint.dir`
and read back, so losing an executor requires recomputing at most part of one stage.

Run it as `spark-submit corpus_pipeline.py DATA OUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.columns import WORD_PATTERN, unwrap_rows, wrap_rows
from barloom.llm.jaccard_join import keep_representatives
from barloom.llm.mixing import mix_sources, explode_copies
from barloom.llm.packing import pack_documents
from barloom.llm.quality import screen_quality
from barloom.llm.substrings import remove_repeated_passages
from barloom.session import build_session, new_scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using cutoffs calibrated on the `labels` table.

    Null and empty texts are dropped; nulls in other columns do not cause a row to be dropped.
    """
    labels_df = queries.read_corpus_table(spark, sf_dir, "labels")
    screened_df = screen_quality(wrap_rows(docs, "doc_id", "text", "lang"), labels_df)
    return unwrap_rows(screened_df.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the smallest id.

    A document with no words or a null id forms its own cluster.
    """
    return keep_representatives(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop the documents this leaves empty.

    `n_chars` is recomputed for shortened texts. All other rows are unchanged, including nulls.
    """
    deduped_df = remove_repeated_passages(wrap_rows(docs, "doc_id", "text", "n_chars"))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    remaining_df = deduped_df.filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    ).withColumn("n_chars", n_chars)
    return unwrap_rows(remaining_df, "text", "n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights, preserving its id.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    wrapped_df = wrap_rows(docs, "doc_id", "text", "source")
    mixed_df = mix_sources(wrapped_df, queries.SOURCE_WEIGHTS, queries.BUDGET_SHARE)
    return unwrap_rows(explode_copies(mixed_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document into training sequences and return the pieces with their token ids.

    Null text is treated as empty. Copies of an upsampled document have different `repeat` values.
    """
    vocabulary = queries.load_named_vocabulary(queries.PACKING_TOKENIZER)
    return pack_documents(docs, vocabulary, queries.END_ID, queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table, writing each to a new subdirectory of `out_dir`."""
    out_dir = out_dir or new_scratch_dir(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("out", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
