"""Near-duplicate detection using a Jaccard join on word shingles with Bayesian pruning.

Documents that match in a MinHash band form candidate pairs. Their signatures are compared
incrementally, and a pair is pruned once the posterior probability that it meets the similarity
threshold falls below a tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012). Text is fetched
only for the remaining candidates, which are then verified against their shingles.

Exact duplicates are collapsed first, and each pair is processed only in its first matching band.
The largest near-duplicate groups become cluster cores; remaining large buckets are split into tiles.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.columns import (
    digest,
    document_id,
    document_text,
    unwrap_rows,
    wrap_rows,
)
from barloom.llm.frames import salted_join, materialize, seeded_sample, salt_bitmask
from barloom.llm.linking import (
    NON_CORE,
    LINK_STATS_SCHEMA,
    core_link_stats,
    assign_tiles,
    deduplicate_items,
    assign_duplicate_clusters,
    map_tiles,
)
from barloom.llm.minhash import NUM_BANDS, SIGNATURE_DTYPE, MinHashSimilarity

# A tile has two parts, each limited to about this many documents or shingles, whichever is hit first.
_PART_ROWS = 2048
_PART_SHINGLES = 2**19
# Bucket members are replicated once per part. Up to this count, use smaller parts for parallelism.
_CHEAP_PARTS = 8
# Sample size and maximum text size for finding cluster centres. These affect only performance:
# documents not covered by a centre are compared pairwise.
_SAMPLE_SIZE = 512
_SAMPLED_BYTES = 2**16

_BUCKET_KEY = ["band", "bucket"]
_DOCUMENT_KEY = ["id", "digest"]
_SKETCH_SCHEMA = "id long, digest struct<high: long, low: long>, shingles long, signature binary, kind long"


def jaccard_join(
    documents_df: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    part_rows: int = _PART_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_links` (count of other similar rows), `class_id` and `kept` for each row.

    Clusters are connected components. `class_id` is the cluster's smallest ID, which is marked
    `kept`. Rows with no words or a null ID have no links. Duplicate rows link to each other, and
    texts with the same minimum ID share a cluster. `part_rows` affects only performance.
    """
    clusters_df = _find_duplicate_clusters(documents_df, similarity, part_rows)
    return clusters_df.drop("digest").withColumnRenamed("id", "doc_id")


def keep_representatives(
    documents_df: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return the rows that `jaccard_join` marks as `kept`, deduplicated by ID and text."""
    duplicates_df = (
        _find_duplicate_clusters(documents_df, similarity, _PART_ROWS)
        .filter(~F.col("kept"))
        .select(*_DOCUMENT_KEY)
    )
    wrapped_df = wrap_rows(
        documents_df, document_id().alias("id"), digest(document_text())
    )
    metadata_json = F.to_json(F.col("row").dropFields("text"))
    rank = F.row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy(F.xxhash64(metadata_json))
    )
    ranked_df = wrapped_df.join(
        materialize(duplicates_df), _DOCUMENT_KEY, "anti"
    ).withColumn("rank", rank)
    return unwrap_rows(ranked_df.filter("rank = 1"))


def _find_duplicate_clusters(
    documents_df: DataFrame, similarity: MinHashSimilarity, part_rows: int
) -> DataFrame:
    texts_df = documents_df.select(
        document_id().alias("id"), digest(document_text()), document_text()
    )
    sketch_fn = partial(similarity.sketch, _sample_centres(texts_df, similarity))
    sketches_df = materialize(texts_df.mapInArrow(sketch_fn, _SKETCH_SCHEMA))
    items_df = deduplicate_items(
        sketches_df.filter("shingles > 0"), "shingles", "signature", "kind"
    )

    assignments_df = assign_tiles(
        _bucket_members(items_df, similarity.band_rows),
        _BUCKET_KEY,
        _num_parts(part_rows),
    )
    tiles_df = assignments_df.join(items_df.select("item", "signature"), "item")
    pruned_df = map_tiles(
        tiles_df, _BUCKET_KEY, similarity.prune, tiles_df.drop("signature").schema
    )
    candidates_df = materialize(pruned_df)

    candidate_items_df = items_df.select(
        *_DOCUMENT_KEY, "item", "copies", "signature"
    ).join(candidates_df, "item", "semi")
    candidate_texts_df = (
        texts_df.join(candidate_items_df, _DOCUMENT_KEY)
        .dropDuplicates(["item"])
        .drop("digest")
    )
    verified_df = map_tiles(
        candidates_df.join(candidate_texts_df, "item"),
        _BUCKET_KEY,
        similarity.verify,
        LINK_STATS_SCHEMA,
    )
    core_stats_df = core_link_stats(
        items_df.filter(F.col("kind") != NON_CORE), ["kind"]
    )
    return assign_duplicate_clusters(
        sketches_df, items_df, verified_df.unionByName(core_stats_df)
    )


def _sample_centres(
    texts_df: DataFrame, similarity: MinHashSimilarity
) -> list[np.ndarray]:
    eligible_text = F.when(
        F.octet_length("text") <= _SAMPLED_BYTES, F.col("text")
    ).otherwise("")
    sample_df = seeded_sample(
        texts_df.select("id", eligible_text.alias("text")), _SAMPLE_SIZE, "id"
    )
    return similarity.centres(sample_df.toArrow()["text"].combine_chunks())


def _num_parts(part_rows: int) -> Column:
    parts_for_rows = F.count("*") / part_rows
    parts_for_parallelism = F.least(parts_for_rows, F.lit(1)) * _CHEAP_PARTS
    return F.greatest(
        parts_for_rows, parts_for_parallelism, F.sum("shingles") / _PART_SHINGLES
    )


def _bucket_members(items_df: DataFrame, band_rows: int) -> DataFrame:
    """Return one row per item and LSH bucket, omitting signatures and single-item buckets."""
    band_bytes = band_rows * SIGNATURE_DTYPE.itemsize
    starts = range(1, NUM_BANDS * band_bytes, band_bytes)
    band_hashes = F.array(
        *(F.xxhash64(F.substring("signature", start, band_bytes)) for start in starts)
    )
    members_df = items_df.select(
        "item", "shingles", "kind", F.posexplode(band_hashes).alias(*_BUCKET_KEY)
    )
    buckets_df = members_df.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("rows"), salt_bitmask("item")
    )
    return materialize(
        salted_join(
            members_df, buckets_df.filter("rows > 1"), _BUCKET_KEY, "item", "semi"
        )
    )
