"""Small test corpora. All text in these tests is synthetic, including any offensive language."""

import random
import re

from barloom.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing wh".split(),
    "de": "sch ei en ch ung ü keit tz ver ö pf au".split(),
    "ru": "на по ст ов ко ра ть ый же чи мо лю".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "12 345 !?",
    "  two  spaces \n\n and\ttabs ",
    "no\u00a0break\u2003em\u3000wide \u0085 next",
    "nul\x00byte ▁mark▁ <s> </s> <unk> <0x41> <|endoftext|> <|endoftext|>x",
    "Élan İstanbul ß 漢字かな 🙂👩\u200d👩\u200d👧 e\u0301 \ufffd",
    "it's we'll 'quoted' don't\r\n" * 3,
    "x" * 5000,
]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, num_words, lang="en"):
    """Generate a deterministic list of synthetic words."""
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def text(seed, num_words, lang="en"):
    return " ".join(prose(seed, num_words, lang))


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from rows of `doc_id`, `text` and optionally `lang` and `source`."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def brute_force_components(ids, is_linked):
    """Find connected components over all index pairs; return sorted (id, degree, cluster, kept)."""
    nodes = range(len(ids))
    neighbors = [[b for b in nodes if a != b and is_linked(a, b)] for a in nodes]
    labels, prev_labels = list(ids), None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min(labels[n] for n in [a, *neighbors[a]]) for a in nodes
        ]
    return sorted(
        (ids[n], len(neighbors[n]), labels[n], ids[n] == labels[n]) for n in nodes
    )
