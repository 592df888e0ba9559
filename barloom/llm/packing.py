"""Pack similar documents into training sequences using Hilbert curve ordering.

Each document's tokens are feature-hashed into a vector and randomly projected to a few dimensions.
The Hilbert curve preserves locality: consecutive indices map to adjacent cells of that space.
Documents are range-partitioned and sorted by Hilbert index, and the resulting token stream is
split into fixed-length sequences.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.columns import document_id, document_text
from barloom.llm.frames import materialize
from barloom.llm.splitters import (
    GROUP_BITS,
    uniform_split_targets,
    find_splitters,
    range_partition_id,
    sort_key,
)
from barloom.llm.vocabulary import BATCH_BYTES, Encoder, Vocabulary
from barloom.session import get_compute_partition_count

_HASHED_FEATURES = 1024
_RANGE_TOLERANCE = 0.25

_ENCODED_SCHEMA = "doc_id long, curve long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, repeat int, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, ids binary"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into fixed-length sequences.

    Returns one row per piece: `length` of a document's `doc_tokens` tokens, beginning at `start`
    and placed at `offset` in sequence `sequence_id`. `ids` holds the token IDs as little-endian
    uint32 values. Sequence IDs start at 0, and only the last sequence can be incomplete.

    A null or empty text yields only `end_id`. Hilbert index ties are broken by a hash of the
    document ID, so even heavily duplicated texts are spread across tasks. Duplicate rows, which
    source mixing creates intentionally, are all packed and numbered from 0 in `repeat`. Each range
    partition is sorted by `repeat` first to keep copies of a document apart. Without duplicate
    rows, the result is independent of partitioning.
    """
    if sequence_length < 1 or not 1 <= dimensions <= GROUP_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions 1 to {GROUP_BITS}"
        )
    # Store and shuffle token IDs in the smallest dtype that fits until they are split into pieces.
    id_type = np.min_scalar_type(max(end_id, len(vocabulary.token_bytes) - 1))
    projection = np.random.default_rng(seed).standard_normal(
        (_HASHED_FEATURES, dimensions)
    )
    encode = partial(_encode_batches, vocabulary, end_id, id_type, projection)
    texts = documents.select(document_id(), document_text())
    encoded = materialize(texts.mapInArrow(encode, _ENCODED_SCHEMA))
    keyed = encoded.select("doc_id", sort_key(F.col("curve"), F.col("doc_id")), "ids")

    num_partitions = get_compute_partition_count(documents.sparkSession)
    token_count = (F.octet_length("ids") / id_type.itemsize).cast("long")
    targets = uniform_split_targets(num_partitions, _RANGE_TOLERANCE)
    splitters = sorted(
        find_splitters(keyed.withColumn("tokens", token_count), "tokens", targets)
    )
    range_starts = [0, *(splitter.weight_below for splitter in splitters)]

    document_window = Window.partitionBy("range", "key", "doc_id").orderBy("ids")
    return (
        keyed.withColumn("range", range_partition_id(splitters))
        .repartitionById(num_partitions, "range")
        .withColumn("repeat", F.row_number().over(document_window) - 1)
        .sortWithinPartitions("repeat", "key", "doc_id")
        .mapInArrow(
            partial(_split_range, range_starts, sequence_length, id_type), _PIECE_SCHEMA
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence, with unpadded `ids`.

    `doc_ids` and `offsets` record each piece's source and start, for attention masks and provenance.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates in [0, 2^bits) (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = 2**bit - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    # The axes now hold the interleaved bits of the index's Gray code.
    index = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _compute_hilbert_keys(
    ids: np.ndarray, bounds: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return each document's Hilbert index by projecting its hashed token frequencies.

    Taking the square root of the relative frequencies gives each feature vector unit length.
    """
    num_features, dimensions = projection.shape
    token_to_feature = (
        arrays.mix64(np.arange(int(ids.max()) + 1, dtype=np.uint64)) % num_features
    )
    hashed_docs = np.split(token_to_feature.astype(np.int16)[ids], bounds[1:-1])
    points = [
        np.sqrt(np.bincount(doc, minlength=num_features) / len(doc)) @ projection
        for doc in hashed_docs
    ]
    bits = GROUP_BITS // dimensions
    return hilbert_index((np.tanh(points) + 1) / 2 * (2**bits - 1) + 0.5, bits)


def _encode_batches(
    vocabulary: Vocabulary,
    end_id: int,
    id_type: np.dtype,
    projection: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in arrays.slice_batches(batches, max_bytes=BATCH_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(id_type), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve": _compute_hilbert_keys(ids, bounds, projection),
                "ids": arrays.binary_array(ids, bounds),
            }
        )


def _split_range(
    range_starts: Sequence[int],
    sequence_length: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split one sorted range partition of the token stream at document and sequence boundaries."""
    tokens_processed = 0
    for batch in arrays.slice_batches(batches, "ids"):
        data, byte_bounds = arrays.to_byte_buffer(batch["ids"])
        ids = data.view(id_type).astype("<u4")
        bounds = byte_bounds // id_type.itemsize
        batch_start = range_starts[batch["range"][0].as_py()] + tokens_processed
        piece_bounds = np.union1d(
            bounds, np.arange(-batch_start % sequence_length, len(ids), sequence_length)
        )
        doc_indices = bounds.searchsorted(piece_bounds[:-1], side="right") - 1
        sequence_id, offset = np.divmod(
            batch_start + piece_bounds[:-1], sequence_length
        )
        tokens_processed += len(ids)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "repeat": batch["repeat"].take(doc_indices),
                "start": piece_bounds[:-1] - bounds[doc_indices],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(bounds)[doc_indices],
                "sequence_id": sequence_id,
                "offset": offset,
                "ids": arrays.binary_array(ids, piece_bounds),
            }
        )
