"""Exact token counts, running BPE merges only on pre-tokens that are not single tokens."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.arrays import slice_batches
from barloom.llm.columns import document_id, document_text
from barloom.llm.vocabulary import BATCH_BYTES, Encoder, Vocabulary

_TOKEN_COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long"


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_whole_tokens` (no merging needed) per row.

    Counts match the tokenizer library's for the full text, excluding BOS and EOS tokens. A null
    text counts as 0, and duplicate rows and null ids pass through. No shuffle is required.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slice_batches(batches, max_bytes=BATCH_BYTES):
            token_counts, whole_token_counts = encoder.count(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": token_counts,
                    "n_whole_tokens": whole_token_counts,
                }
            )

    return documents.select(document_id(), document_text()).mapInArrow(
        count_batch_tokens, _TOKEN_COUNT_SCHEMA
    )
