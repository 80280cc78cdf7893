"""Tests for PII tagger numerics, accuracy on unseen values, and the base regex patterns. All PII is synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, make_edge_case_rows, generate_words, table
from tests.tables import assert_rows_equal
from topicloom.llm import lstm_crf, pii
from topicloom.llm.pii_examples import generate_synthetic_value
from topicloom.llm.pii_patterns import Span, find_base_spans, is_plausible

CARD = "4111 1111 1111 1111"
FRAGMENTS = [*"a@.-+ (é07", "255", "256", "0001", "1.2.3", "b.c", "@b.c", "+4912", CARD]
PLAIN_PII_TEXT = f"Mail jo.doe@example.org or call +1 (202) 555-0143 😀 from 192.0.2.17, card {CARD}."


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [" ".join(generate_words(seed, 40)) for seed in range(200)] + [
        PLAIN_PII_TEXT,
        None,
        "",
    ]
    return pii.train_tagger(pii.label_by_patterns(documents(spark, texts)))


def spans_by_definition(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        doubled = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(extract_digits(str(list(doubled)))) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=12))
def test_base_spans_match_reference_regexes(fragments):
    assert find_base_spans("".join(fragments)) == spans_by_definition(
        "".join(fragments)
    )


def test_base_spans_scan_long_character_runs_in_linear_time():
    assert (
        find_base_spans(
            "a" * 10**6 + "@ " + "9" * 10**6 + " +" + "1" * 10**5 + ".1.1.1"
        )
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = lstm_crf.init_weights(6, 3, 2, 3, rng)
    weights = lstm_crf.Weights(
        *(param + rng.normal(0, 0.1, param.shape) for param in initial_weights)
    )
    symbols = rng.integers(0, 6, (7, 4))
    labels = rng.integers(0, 3, (7, 4))
    loss, gradient = lstm_crf.loss_and_gradient(weights, symbols, labels)
    for name, param_grad in gradient._asdict().items():
        perturbation = rng.normal(0, 1e-7, param_grad.shape)
        perturbed_weights = weights._replace(
            **{name: getattr(weights, name) + perturbation}
        )
        loss_delta = (
            lstm_crf.loss_and_gradient(perturbed_weights, symbols, labels)[0] - loss
        )
        assert loss_delta == pytest.approx((param_grad * perturbation).sum(), rel=1e-3)


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 60)) + [[1.5], [0], [0]]
    transitions = rng.normal(size=(3, 3))

    def find_best_path(emissions: np.ndarray) -> list[int]:
        paths = map(list, product(range(3), repeat=5))
        return max(
            paths,
            key=lambda path: emissions[range(5), path].sum()
            + transitions[path[:-1], path[1:]].sum(),
        )

    expected = [find_best_path(scores[:, :, window]) for window in range(60)]
    assert lstm_crf.viterbi(scores, transitions).T.tolist() == expected
    assert lstm_crf.is_all_first_label(scores, transitions).tolist() == [
        not any(path) for path in expected
    ]


def test_exact_span_precision_and_recall_on_unseen_values(tagger):
    rng, texts, expected = Random(99), [], set()
    for row in range(500):
        (kind, value), filler = generate_synthetic_value(rng, []), " ".join(
            generate_words(("lead", row), 10 + row % 60)
        )
        texts.append(f"{filler} {value} {filler}")
        if kind:
            expected.add(
                (row, Span(kind, len(filler) + 1, len(filler) + 1 + len(value)))
            )
    predicted = set(pii.tag(texts, tagger))
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_spans_are_not_split_at_window_boundaries(tagger):
    value = "maria.keller [at] example [dot] com"
    filler = " ".join(generate_words("filler", 200))
    starts = range(pii.STRIDE - 50, 2 * pii.WINDOW)
    predicted = sorted(
        pii.tag([f"{filler[: start - 1]} {value} {filler}" for start in starts], tagger)
    )
    assert predicted == [
        (row, Span("email", start, start + len(value)))
        for row, start in enumerate(starts)
    ]


@pytest.mark.parametrize(
    ("kind", "value"),
    [("card", CARD[:-1] + "2"), ("ip", "1.2.3.999"), ("phone", "01.02.2024 10")],
)
def test_plausibility_check_rejects_invalid_values(kind, value):
    assert not is_plausible(kind, value)


def test_detection_keeps_base_spans_and_adds_tagger_spans(spark, tagger):
    rows = [
        *make_edge_case_rows(),
        (20, PLAIN_PII_TEXT),
        (21, "ring me on (202) 555-0143 before 2024-05-17"),
    ]
    spans_df = pii.find_personal_data(
        table(spark, "documents", rows, clashing=["spans"]), tagger
    )
    expected = {
        20: [(*span, True) for span in spans_by_definition(PLAIN_PII_TEXT)],
        21: [("phone", 11, 25, False)],
    }
    assert {
        row.doc_id: row.spans for row in spans_df.collect() if row.spans != []
    } == expected
    assert spans_df.count() == len(rows)


def test_masking_replaces_only_pii_spans(spark, tagger):
    docs = table(
        spark,
        "documents",
        [*make_edge_case_rows(), (20, PLAIN_PII_TEXT), (21, "at root@10.0.0.1 now")],
        clashing=["spans"],
    )
    masked_df = pii.mask_personal_data(docs, tagger)
    expected_masked = [
        (20, "Mail [EMAIL] or call [PHONE] 😀 from [IP], card [CARD]."),
        (21, "at [EMAIL] now"),
    ]
    assert masked_df.columns == docs.columns
    assert_rows_equal(
        masked_df.select("doc_id", "text"), make_edge_case_rows() + expected_masked
    )


def test_training_and_detection_handle_empty_input(spark):
    empty_df = documents(spark, [])
    assert_rows_equal(
        pii.find_personal_data(
            empty_df, pii.train_tagger(pii.label_by_patterns(empty_df), steps=2)
        ),
        [],
    )
