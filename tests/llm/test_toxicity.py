"""Tests for fuzzy matching against a reference edit distance, context windows, and accuracy. Insults are synthetic."""

import random
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, make_edge_case_rows, generate_words, table
from tests.tables import assert_rows_equal
from topicloom.llm.fuzzy_lexicon import MAX_EDITS, match_words
from topicloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

INSULTS = ["quarbix", "wuthoxer", "chyxwolly", "jaxhound"]


@cache
def edits_between(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        edits_between(a[1:], b) + 1,
        edits_between(a, b[1:]) + 1,
        edits_between(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    return min(
        costs
        + [edits_between(a[2:], b[2:]) + 1] * (len(a) > 1 and a[:2] == b[:2][::-1])
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.text("abé", max_size=9), min_size=15),
    st.dictionaries(st.text("abé", min_size=1, max_size=7), st.integers(0, MAX_EDITS)),
)
def test_match_words_finds_nearest_term_within_max_edit_distance(words, lexicon):
    def find_nearest_term(word: str) -> tuple[int, int]:
        distances = [
            (edits_between(word, term), term_index, lexicon[term])
            for term_index, term in enumerate(lexicon)
        ]
        candidates = [
            (edits, term_index)
            for edits, term_index, max_edits in distances
            if edits <= max_edits
        ]
        return min(candidates, default=(MAX_EDITS + 1, -1))

    matches = match_words(pa.array(words), list(lexicon), list(lexicon.values()))
    assert list(zip(matches.edits, matches.terms)) == list(
        map(find_nearest_term, words)
    )


def test_flags_obfuscated_abuse_but_not_quotations(spark):
    toxic_texts = [
        "What an idiot.",
        "WHAT AN IDOIT!!",
        "such a 1d1ot",
        "a w0rthlesss post",
        "stu*id,really",
        'He said "hello". Stupid man, with his "hat".',
        "It's stupid, isn't it",
        "filler " * 30_000 + "idiot",
        "You are an idiot.",
    ]
    benign_texts = [
        'He shouted "what a stupid idiot" and left.',
        "Sie rief „so ein Idiot“ und ging.",
        "The word idiot comes from Greek.",
        "She was called worthless by the critics.",
        "An idiom is hard to translate.",
    ]
    model = ToxicityModel.of_terms(["idiot", "stupid", "worthless"], innocent=["idiom"])
    rows = sorted(
        score_toxicity(documents(spark, toxic_texts + benign_texts), model).collect()
    )
    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        benign_texts
    )
    assert rows[len(toxic_texts) - 1].score > rows[0].score > rows[1].score and rows[
        1
    ].terms == ["idiot"]


def test_edge_case_rows_score_as_non_toxic(spark):
    model = ToxicityModel.of_terms(["idiot"])
    scores_df = score_toxicity(
        table(
            spark,
            "documents",
            make_edge_case_rows(),
            clashing=["score", "evidence", "terms"],
        ),
        model,
    )
    assert_rows_equal(
        scores_df.select("doc_id", "predicted"),
        [(doc_id, 0) for doc_id, _ in make_edge_case_rows()],
    )
    assert scores_df.select("score").filter("score > 0").distinct().count() == 1
    assert_rows_equal(score_toxicity(documents(spark, []), model), [])


def test_learns_lexicon_despite_heavily_duplicated_toxic_text(spark):
    def make_text(seed: int, insults: list[str]) -> str:
        return " ".join(
            generate_words(seed, 60)
            + random.Random(seed).sample(insults, 2 * (seed % 8 == 0))
        )

    seeds = [*range(400), *[0] * 200]
    rows = [
        *enumerate(make_text(seed, INSULTS) for seed in seeds),
        (600, None),
        (None, "no id"),
    ]
    docs = table(spark, "documents", rows, clashing=["toxic"])
    labels = [(doc_id, 1, int(seed % 8 == 0)) for doc_id, seed in enumerate(seeds)]
    model = train_toxicity(
        docs,
        table(
            spark,
            "labels",
            [*labels, labels[0], (600, 1, 0), (1, 1, None), (None, 1, 1)],
        ),
    )
    assert set(INSULTS) <= set(model.terms) and len(model.terms) <= len(INSULTS) + 1

    held_out = [
        make_text(seed, [insult[:3] + insult[4:] for insult in INSULTS])
        for seed in range(1000, 1200)
    ]
    scores_df = score_toxicity(documents(spark, held_out), model)
    assert_rows_equal(
        scores_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)],
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, ["idiot"])
    assert (
        score_toxicity(docs, train_toxicity(docs, table(spark, "labels", [])))
        .first()
        .predicted
        == 0
    )
