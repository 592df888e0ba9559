"""Tests for fuzzy lexicon matching and toxicity scoring. The insults are synthetic test data."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import levenshtein
from barloom.llm.levenshtein import NO_TERM, LexiconAutomaton
from barloom.llm.toxicity import fit_toxicity
from barloom.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose, text

LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéx", max_size=8), max_size=12),
)
def test_automaton_matches_brute_force_search(lexicon, words):
    def find_nearest_term(word):
        candidates = (
            (edit_distance(word, term), n, term) for n, term in enumerate(lexicon)
        )
        return min(
            (c[:2] for c in candidates if c[0] <= lexicon[c[2]]), default=(0, NO_TERM)
        )

    terms, edits = LexiconAutomaton(list(lexicon), list(lexicon.values())).match(words)
    assert list(zip(edits, terms)) == list(map(find_nearest_term, words))


def test_wildcard_term_matches_any_suffix():
    terms, edits = LexiconAutomaton(["oaf*", "oa"], [0, 0]).match(
        ["oaf", "oafish", "oa", "loaf"]
    )
    assert terms.tolist() == [0, 0, 1, NO_TERM] and not edits.any()


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(levenshtein, "_MAX_TRANSITIONS", 0)
    automaton = LexiconAutomaton(["nitwit", "dimwit"], [1, 1])
    for _ in range(2):
        assert automaton.match(["n1twit", "dimwitt", "outwit"])[0].tolist() == [
            0,
            1,
            NO_TERM,
        ]


def test_flags_misspelled_insults_and_ignores_quotations(spark):
    abusive = [
        "You nitwit!",
        "what a N1TW!T",
        "nitwitt, go",
        "you numbscul",
        '"Hi" nitwit "bye"',
    ]
    harmless = [
        'He said "you are a nitwit" and left.',
        '"Nitwit"',
        "Le mot « nitwit » est rude",
        "The entry “numbskull” is old.",
        "I can outwit you",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, enumerate(abusive + harmless))
    model = fit_toxicity(
        docs_df,
        create_small_dataframe(spark, [], LABEL_SCHEMA),
        ["Nitwit", "numbskull"],
    )
    scored = collect_by_id(model.score(docs_df))
    assert {n for n, row in scored.items() if row.score >= 0.5} == set(
        range(len(abusive))
    )
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert scored[3].mentions[0][:4] == (4, 12, "numbskull", 2)


def test_learned_lexicon_classifies_held_out_documents(spark):
    insults = ["blockhead", "dimwit", "gasbag"]

    def make_document(n):
        rng, words = random.Random(n), prose(n, 80)
        for word in (
            rng.choices(insults, k=2) if n % 7 == 0 else ["gasbar"] * (n % 3 == 0)
        ):
            words.insert(rng.randrange(80), word)
        return n, " ".join(words)

    # Duplicate toxic documents must not cause their rare, harmless word to be learned as an insult.
    duplicate_text = f"{text(0, 30)} zeppelin {text(1, 30)} gasbag dimwit"
    duplicates = [(n, duplicate_text) for n in range(7000, 7420, 7)]
    train_docs = [*map(make_document, range(400)), *duplicates]
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 7 == 0)) for n, _ in train_docs] + [(1, None)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, train_docs), labels_df)
    high_odds_terms = {
        term
        for term, log_odds in zip(model.lexicon.terms, model.lexicon.log_odds)
        if log_odds > 5
    }
    assert high_odds_terms == set(insults)
    assert "zeppelin" not in model.lexicon.terms and "gasbar" in model.lexicon.innocent

    trailing_insults_doc = (700, f"{text(5, 300)} you blokhed and dimwitt")
    scored = model.score(
        documents(spark, [*map(make_document, range(400, 600)), trailing_insults_doc])
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 7 == 0) for row in scored)


def test_learns_stem_from_word_forms_that_each_occur_once(spark):
    forms = [
        f"oaf{suffix}" for suffix in ("s", "ish", "ery", "ing", "ed", "dom", "like")
    ]
    train_docs = [
        (n, f"{text(n, 40)} {form}") for n, form in enumerate([*forms, *[""] * 93])
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < len(forms))) for n, _ in train_docs], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, train_docs), labels_df)
    scored = collect_by_id(
        model.score(documents(spark, [(0, "such oafhood"), (1, "such a loaf")]))
    )
    assert scored[0].score > 0.5 > scored[1].score
