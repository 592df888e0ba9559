"""Substring deduplication across documents, using level-wise doubling of the window length.

A window can repeat only if all shorter windows inside it do. Each level therefore finds the
repeated windows of one length and keeps only the passages they cover; the next level searches
those passages for windows of twice that length. The search stops at the target length, or as soon
as no candidates remain. The first level, which scans every word, shuffles four bytes per window.

Within a level, passages are hash-partitioned into blocks. Each block looks up its distinct windows
with one request per hash bucket, and the bucket responds with a flag for each window. This handles
skew: a window that makes up a third of the corpus still costs only one entry per block.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.columns import document_id, document_text, unwrap_rows, wrap_rows
from barloom.llm.frames import materialize
from barloom.session import get_compute_partition_count, create_small_dataframe

# Target bytes of input text per block and per hash bucket. These bound a task's memory usage.
_BLOCK_BYTES = 4 * 2**20
_BUCKET_BYTES = 8 * 2**20

# `version` is a hash of the full text and distinguishes rows that share an id.
_DOCUMENT_KEY = ("doc_id", "version")
_PASSAGE_SCHEMA = (
    "doc_id long, version long, first_word long, first_byte long, text binary"
)
_MESSAGE_SCHEMA = "block int, bucket int, content binary"
_SPAN_SCHEMA = "doc_id long, version long, spans array<struct<start: long, end: long, words: long>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, first_length: int = 4
) -> DataFrame:
    """Remove every window of `window` words that also occurs in a document with a smaller id.

    Windows are matched on the original text. Returns the input columns with the remaining `text`,
    plus `n_removed` and `removed_spans`, which holds each span's byte range and word count. One
    trailing whitespace character is removed with each span; other whitespace and null texts are
    preserved.

    Matches within a document or between rows with the same id are ignored, so duplicate rows get
    identical results. Rows with a null id are excluded from matching. Windows are identified by a
    96-bit hash and their bucket. `first_length` affects only performance.
    """
    if min(window, first_length) < 1:
        raise ValueError("window and first_length must be at least 1")
    version = F.xxhash64(document_text()).alias("version")
    wrapped_df = wrap_rows(documents, document_id(), version, document_text())
    spans = F.coalesce("spans", F.array())
    deduped_df = wrapped_df.join(
        _find_repeated_spans(wrapped_df, window, first_length),
        list(_DOCUMENT_KEY),
        "left",
    ).select(
        "row",
        F.when(F.isnull("spans"), F.col("row.text"))
        .otherwise(_text_between_spans())
        .alias("text"),
        F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.words
        ).alias("n_removed"),
        spans.alias("removed_spans"),
    )
    return unwrap_rows(deduped_df, "text", "n_removed", "removed_spans")


def _text_between_spans() -> Column:
    def extract_retained_segments(data: Column) -> Column:
        def slice_segment(start: Column, end: Column) -> Column:
            length = F.coalesce(end, F.octet_length(data)) - start
            return F.substring(data, (start + 1).cast("int"), length.cast("int"))

        starts = F.array_prepend(F.transform("spans.end", lambda end: end + 1), 0)
        return F.zip_with(starts, F.col("spans.start"), slice_segment).cast(
            "array<string>"
        )

    # Wrap the text in an array so it is cast to binary once rather than once per segment.
    data = F.array(F.make_valid_utf8("row.text").cast("binary"))
    return F.array_join(F.transform(data, extract_retained_segments)[0], "")


def _find_repeated_spans(df: DataFrame, window: int, first_length: int) -> DataFrame:
    """Return the spans to remove, with one row per affected document."""
    spark = df.sparkSession
    zero = F.lit(0).cast("long")
    candidates_df = df.dropna(subset="doc_id").select(
        *_DOCUMENT_KEY,
        zero.alias("first_word"),
        zero.alias("first_byte"),
        F.col("text").cast("binary")
    )
    total_bytes = _total_text_bytes(candidates_df)
    length = first_length
    candidates_df = candidates_df.mapInArrow(_deduplicate_batches, _PASSAGE_SCHEMA)
    while total_bytes and length < window:
        candidates_df = materialize(
            _run_level(_PrefilterStage(length, window), candidates_df, total_bytes)
        )
        total_bytes = _total_text_bytes(candidates_df)
        length = 2 * length
    if not total_bytes:
        return create_small_dataframe(spark, [], _SPAN_SCHEMA)
    return materialize(_run_level(_FinalStage(window), candidates_df, total_bytes))


def _total_text_bytes(passages: DataFrame) -> int:
    return passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _sort_and_deduplicate(
    passages: pa.Table | pa.RecordBatch,
) -> pa.Table | pa.RecordBatch:
    """Sort passages by document and position, and drop duplicate rows."""
    keys = [
        passages[name].to_numpy() for name in ("first_word", *reversed(_DOCUMENT_KEY))
    ]
    order = np.lexsort(keys)
    return passages.take(order[arrays.run_bounds(*(key[order] for key in keys))[:-1]])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle to limit skew, as duplicates hash to one block."""
    return map(_sort_and_deduplicate, batches)


class _Block:
    """The fixed-length word windows over one block of passages."""

    def __init__(self, passages: pa.Table, length: int):
        self.passages = _sort_and_deduplicate(passages)
        self.words = arrays.Words(self.passages["text"].combine_chunks())
        self.starts = arrays.window_starts(self.words.bounds, length)
        self._length, self._word_hashes = length, self.words.hashes()
        self._passage_of = arrays.run_ids(self.words.bounds)

    def hashes(self, seed: int) -> np.ndarray:
        """Return the rolling hash of each window."""
        return arrays.rolling_hashes(self._word_hashes + np.uint64(seed), self._length)[
            self.starts
        ]

    def column(self, name: str, words: np.ndarray) -> np.ndarray:
        """Return the value of column `name` for the passage containing each word."""
        return self.passages[name].to_numpy()[self._passage_of[words]]

    def word_in_document(self, words: np.ndarray) -> np.ndarray:
        """Convert block-relative word indices to document-relative ones."""
        return (
            self.column("first_word", words)
            + words
            - self.words.bounds[self._passage_of[words]]
        )

    def byte_in_document(
        self, words: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert the start or end `byte_offsets` of `words` to document-relative offsets."""
        offsets_in_passage = (
            byte_offsets[words] - self.words.byte_bounds[self._passage_of[words]]
        )
        return self.column("first_byte", words) + offsets_in_passage


@dataclass(frozen=True)
class _WindowLookups:
    """A block's lookup entries: one per run of equal windows when sorted by `order`."""

    order: np.ndarray
    runs: np.ndarray
    buckets: np.ndarray
    entries: np.ndarray

    def per_window(self, entry_values: np.ndarray) -> np.ndarray:
        """Expand per-entry values to one value per window, in the original window order."""
        values = np.empty(len(self.order), entry_values.dtype)
        values[self.order] = entry_values.repeat(np.diff(self.runs))
        return values


@dataclass(frozen=True)
class _MatchStage(ABC):
    """The request/response steps for matching windows of one length across blocks."""

    entry: ClassVar[np.dtype]
    schema: ClassVar[str]
    length: int

    @abstractmethod
    def ask(self, block: _Block, keys: np.ndarray) -> _WindowLookups:
        """Build one entry per distinct window, sorted by key. The high 32 bits are the bucket."""

    @abstractmethod
    def answer(self, entries: np.ndarray) -> np.ndarray:
        """Return a match flag for each entry in a bucket."""

    @abstractmethod
    def conclude(
        self, block: _Block, lookups: _WindowLookups, flags: np.ndarray
    ) -> pa.Table:
        """Build the block's output rows, conforming to `schema`, from the match flags."""


@dataclass(frozen=True)
class _PrefilterStage(_MatchStage):
    """Keeps passages in which every window repeats. Hash collisions only add false positives."""

    entry = np.dtype(np.uint32)
    schema = _PASSAGE_SCHEMA
    min_words: int

    def ask(self, block: _Block, keys: np.ndarray) -> _WindowLookups:
        order = keys.argsort()
        runs = arrays.run_bounds(keys[order])
        distinct_keys = keys[order[runs[:-1]]]
        return _WindowLookups(
            order, runs, distinct_keys >> 32, distinct_keys.astype(self.entry)
        )

    def answer(self, entries: np.ndarray) -> np.ndarray:
        """Flag windows that also occur in another block."""
        order = entries.argsort()
        flags = np.empty(len(entries), bool)
        run_lengths = np.diff(arrays.run_bounds(entries[order]))
        flags[order] = (run_lengths > 1).repeat(run_lengths)
        return flags

    def conclude(
        self, block: _Block, lookups: _WindowLookups, flags: np.ndarray
    ) -> pa.Table:
        starts = block.starts[lookups.per_window(flags | (np.diff(lookups.runs) > 1))]
        passage_ids = block.words.bounds.searchsorted(starts, side="right")
        runs = arrays.run_bounds(starts - np.arange(len(starts)), passage_ids)
        first, last = starts[runs[:-1]], starts[runs[1:] - 1] + self.length - 1
        has_min_words = last - first + 1 >= self.min_words
        first, last, words = first[has_min_words], last[has_min_words], block.words
        byte_ranges = zip(
            words.starts[first].tolist(), words.ends[last].tolist(), strict=True
        )
        return pa.table(
            {
                **{name: block.column(name, first) for name in _DOCUMENT_KEY},
                "first_word": block.word_in_document(first),
                "first_byte": block.byte_in_document(first, words.starts),
                "text": pa.array(
                    [words.data[start:end].tobytes() for start, end in byte_ranges],
                    pa.binary(),
                ),
            }
        )


@dataclass(frozen=True)
class _FinalStage(_MatchStage):
    """Finds windows that also occur under a smaller document id and merges them into spans."""

    entry = np.dtype([("key", np.uint32), ("check", np.uint64), ("doc_id", np.int64)])
    schema = _SPAN_SCHEMA

    def ask(self, block: _Block, keys: np.ndarray) -> _WindowLookups:
        checksums = block.hashes(seed=1)
        # The sort is stable and the passages are in id order, so a run begins with its lowest id.
        order = np.lexsort((checksums, keys))
        runs = arrays.run_bounds(keys[order], checksums[order])
        first = order[runs[:-1]]
        fields = (
            keys[first],
            checksums[first],
            block.column("doc_id", block.starts[first]),
        )
        return _WindowLookups(
            order, runs, keys[first] >> 32, np.rec.fromarrays(fields, self.entry)
        )

    def answer(self, entries: np.ndarray) -> np.ndarray:
        """Flag windows that occur in another block under a smaller document id."""
        order = np.lexsort((entries["check"], entries["key"]))
        flags = np.empty(len(entries), bool)
        runs = arrays.run_bounds(entries["key"][order], entries["check"][order])
        doc_ids = entries["doc_id"][order]
        flags[order] = doc_ids > np.minimum.reduceat(doc_ids, runs[:-1]).repeat(
            np.diff(runs)
        )
        return flags

    def conclude(
        self, block: _Block, lookups: _WindowLookups, flags: np.ndarray
    ) -> pa.Table:
        is_local_duplicate = block.column("doc_id", block.starts) > lookups.per_window(
            lookups.entries["doc_id"]
        )
        starts = block.starts[is_local_duplicate | lookups.per_window(flags)]
        doc_keys = [block.column(name, starts) for name in _DOCUMENT_KEY]
        word_offsets = block.word_in_document(starts)
        gap_counts = np.cumsum(np.diff(word_offsets, prepend=0) > self.length)
        runs = arrays.run_bounds(gap_counts, *doc_keys)
        first, last = runs[:-1], runs[1:] - 1
        fields = {
            "start": block.byte_in_document(starts[first], block.words.starts),
            "end": block.byte_in_document(
                starts[last] + self.length - 1, block.words.ends
            ),
            "words": word_offsets[last] - word_offsets[first] + self.length,
        }
        bounds = arrays.run_bounds(*(column[first] for column in doc_keys))
        spans = pa.ListArray.from_arrays(
            bounds, pa.record_batch(fields).to_struct_array()
        )
        distinct_doc_keys = [column[first[bounds[:-1]]] for column in doc_keys]
        return pa.table([*distinct_doc_keys, spans], names=[*_DOCUMENT_KEY, "spans"])


def _run_level(level: _MatchStage, passages: DataFrame, size: int) -> DataFrame:
    """Run one request/response round. Both reads of the blocks reuse the same shuffle."""
    num_partitions = get_compute_partition_count(passages.sparkSession)
    num_blocks, num_buckets = (
        num_partitions * math.ceil(size / num_partitions / n)
        for n in (_BLOCK_BYTES, _BUCKET_BYTES)
    )

    def prepare_block(block_rows: pa.Table) -> tuple[_Block, _WindowLookups]:
        block = _Block(block_rows, level.length)
        return block, level.ask(block, block.hashes(seed=0) % (num_buckets << 32))

    def build_requests(block_rows: pa.Table) -> pa.Table:
        _, lookups = prepare_block(block_rows)
        bounds = arrays.run_bounds(lookups.buckets)
        return pa.table(
            {
                "block": pa.repeat(block_rows["block"][0], len(bounds) - 1),
                "bucket": lookups.buckets[bounds[:-1]].astype(np.int32),
                "content": arrays.binary_array(lookups.entries, bounds),
            }
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        data, bounds = arrays.to_byte_buffer(requests["content"].combine_chunks())
        flags = level.answer(data.view(level.entry))
        responses = arrays.binary_array(flags, bounds // level.entry.itemsize)
        return requests.drop_columns("content").append_column("content", responses)

    def apply_responses(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        flags = b"".join(responses.sort_by("bucket")["content"].to_pylist())
        return level.conclude(*prepare_block(block_rows), np.frombuffer(flags, bool))

    block_id = F.pmod(F.xxhash64(*_DOCUMENT_KEY), F.lit(num_blocks)).cast("int")
    partitioned_df = passages.withColumn("block", block_id).repartitionById(
        num_partitions, "block"
    )
    requests_df = (
        partitioned_df.groupBy("block")
        .applyInArrow(build_requests, _MESSAGE_SCHEMA)
        .repartitionById(num_partitions, "bucket")
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        build_responses, _MESSAGE_SCHEMA
    )
    responses_by_block = responses_df.repartitionById(num_partitions, "block").groupBy(
        "block"
    )
    return (
        partitioned_df.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(apply_responses, level.schema)
    )
