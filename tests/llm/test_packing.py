"""Tests that packing preserves all tokens, fills sequences and groups similar documents."""

from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from barloom.llm.packing import assemble_sequences, hilbert_index, pack_documents
from barloom.session import SHUFFLE_PARTITIONS
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, text

LANGUAGES = list(SYLLABLES)


def collect_in_sequence_order(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[indices.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_pieces_fill_sequences_and_reconstruct_documents(
    spark, byte_vocabulary, byte_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        text(0, 5000),
        *(text(n, 5 * n) for n in range(40)),
        *["copy"] * 30,
    ]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), byte_vocabulary, 1, 128
    )
    token_bytes, rebuilt = b"", defaultdict(list)
    for piece in collect_in_sequence_order(packed_df):
        assert (piece.sequence_id, piece.offset) == divmod(len(token_bytes) // 4, 128)
        assert 0 < piece.length == len(piece.ids) // 4 <= 128 - piece.offset
        assert piece.start == len(rebuilt[piece.doc_id, piece.doc_tokens])
        rebuilt[piece.doc_id, piece.doc_tokens] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
        token_bytes += piece.ids
    expected = ([*byte_ids(doc_text), 1] for doc_text in texts)
    assert rebuilt == {(n, len(ids)): ids for n, ids in enumerate(expected)}

    sequences = sorted(assemble_sequences(packed_df).collect())
    assert b"".join(row.ids for row in sequences) == token_bytes
    assert all(
        len(row.ids) == 4 * 128 and row.offsets[0] == 0 for row in sequences[:-1]
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, byte_vocabulary, configure
):
    rows = [(n, text(n, 300, LANGUAGES[n % 3])) for n in range(150)]
    pieces = collect_in_sequence_order(
        pack_documents(documents(spark, rows), byte_vocabulary, 1)
    )
    doc_order = [piece.doc_id for piece in pieces if piece.start == 0]
    assert np.mean([a % 3 == b % 3 for a, b in pairwise(doc_order)]) > 0.85

    configure(SHUFFLE_PARTITIONS, "13")
    assert (
        collect_in_sequence_order(
            pack_documents(documents(spark, rows, 1), byte_vocabulary, 1)
        )
        == pieces
    )


def test_document_copies_are_all_packed_but_never_adjacent(spark, byte_vocabulary):
    rows = [(n, text(n, 30)) for n in range(400)] * 2
    pieces = collect_in_sequence_order(
        pack_documents(documents(spark, rows), byte_vocabulary, 1)
    )
    starts = [(piece.doc_id, piece.repeat) for piece in pieces if piece.start == 0]
    assert sorted(starts) == list(product(range(400), (0, 1)))
    assert not any(a[0] == b[0] for a, b in pairwise(starts))
