"""Predefined corpus queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the Parquet tables `documents`, `labels` and `embeddings`. Tokenizer files
are loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable. Each
`*_SQL` constant is a DuckDB reference implementation that the tests compare with its query.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.columns import document_text, words
from barloom.llm.frames import materialize
from barloom.llm.jaccard_join import jaccard_join
from barloom.llm.language import fit_language_identifier
from barloom.llm.mixing import mix_sources
from barloom.llm.packing import pack_documents
from barloom.llm.quality import calibrate_quality, measure_quality
from barloom.llm.range_join import embedding_near_duplicates
from barloom.llm.sharding import shard_documents
from barloom.llm.substrings import remove_repeated_passages
from barloom.llm.token_counts import count_tokens
from barloom.llm.toxicity import fit_toxicity
from barloom.llm.vocabulary import Vocabulary, load_vocabulary
from barloom.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5

NUM_SHARDS = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def load_named_vocabulary(name: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from the named tokenizer file."""
    return load_vocabulary(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Null IDs are never held out."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    vocabulary = load_named_vocabulary(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), vocabulary, END_ID, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "repeat",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine >= 0.95), connected component and `kept` flag."""
    return embedding_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON reached = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of an 80% split."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    mention_count = F.size("mentions").alias("n_mentions")
    return model.score(documents).select(
        "doc_id", held_out, "score", predicted, mention_count
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _in_fold(4, 2)
    predictions = fit_language_identifier(documents.filter(~held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a mix sized at 150% of the corpus."""
    mixed = mix_sources(
        read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, BUDGET_SHARE
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a hash of what remains."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_removed", words(document_text()).alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


PASSAGE_REMOVALS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM split
), windows AS (
    SELECT *, CASE WHEN place + 12 <= size THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) END AS content
    FROM numbered
), judged AS (
    SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_late
    FROM windows
), covered AS (
    SELECT *, bool_or(is_late) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards balanced by byte size."""
    return shard_documents(read_corpus_table(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs for its language."""
    metrics = materialize(
        measure_quality(read_corpus_table(spark, data_dir)).drop("text")
    )
    quality_filter = calibrate_quality(
        metrics, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_filter.judge(metrics).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count (word 5-gram Jaccard >= 0.8) and duplicate cluster."""
    return jaccard_join(read_corpus_table(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 4,096-token context."""
    vocabulary = load_named_vocabulary(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir), vocabulary)
    over_limit = (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")
