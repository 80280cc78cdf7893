"""PII detection and masking with a character-level BiLSTM-CRF. Requires no shuffle.

Each text is run through the network in full, in overlapping windows that are decoded in batches. When a window contains
a detection, the surrounding windows are merged into one segment: their emission scores are blended, weighting each
window most where it has the most context, and a single Viterbi pass labels the segment. Spans are therefore never split
at window boundaries. Predicted spans must pass rule-based validation and are added to the base (regex) spans.
"""

import re
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from topicloom.llm import lstm_crf
from topicloom.llm.lstm_crf import Weights
from topicloom.llm.pii_examples import DELIMITER_PAIRS, generate_synthetic_value
from topicloom.llm.pii_patterns import PII_TYPES, Span, find_base_spans, is_plausible
from topicloom.llm.slabs import derive_columns, map_chunks, lengths_to_offsets
from topicloom.llm.tables import store

WINDOW, OVERLAP = 256, 32
STRIDE = WINDOW - OVERLAP
FEATURES, HIDDEN = 7, 8
EXAMPLE_CHARS = 64
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 48
# The vocabulary is lowercase ASCII. Non-ASCII characters and all letters except hex digits and those in "at" and "dot"
# map to a single symbol, so that the tagger generalises to other languages. Label 0 means outside any span.
_OTHER_LETTER, _N_SYMBOLS = 127, 128
_SYMBOLS = np.array(
    [
        ord(
            re.sub(
                r"[\s\0]",
                " ",
                re.sub("[g-np-su-z]", chr(_OTHER_LETTER), chr(code).lower()),
            )
        )
        for code in range(128)
    ],
    np.uint8,
)
_WORD_TAIL_PATTERN = re.compile(r"[\w.:@%+()\[\]-]*")
_SPANS_SCHEMA = "spans array<struct<kind:string,start:int,end:int>>"


def label_by_patterns(docs: DataFrame, max_docs: int = 2000) -> DataFrame:
    """Build regex-labelled training data for use when no hand-labelled spans are available.

    Returns the text and base spans of about ``max_docs`` rows, sampled by doc_id hash.
    """
    is_sampled = pmod(xxhash64("doc_id"), lit(max(docs.count(), 1))) < max_docs
    sample = docs.filter(is_sampled).select("text")

    def label_chunk(slab: pa.RecordBatch) -> list:
        return [
            slab["text"],
            [find_base_spans(text or "") for text in slab["text"].to_pylist()],
        ]

    # Materialise the result; otherwise each training task would need two Python workers, and both would stay alive.
    return store(
        map_chunks(sample, "text", label_chunk, f"text string, {_SPANS_SCHEMA}"),
        "labelled",
    )


def train_tagger(
    labelled: DataFrame, max_examples: int = 4000, steps: int = 400, seed: int = 0
) -> Weights:
    """Train the tagger on ``labelled`` (text, and spans with kind, start and end), which may be empty.

    Collects at most ``max_examples`` excerpts of ``EXAMPLE_CHARS`` characters: one around each span, plus one per text.
    These are augmented with synthetic values in other formats. The result is independent of partitioning.
    """
    excerpts = map_chunks(
        labelled.select("text", "spans"),
        "text",
        _extract_excerpts,
        "text string, labels binary",
    )
    sampled_rows = (
        excerpts.orderBy(xxhash64("text"), "text", "labels")
        .limit(max_examples)
        .collect()
    )
    return fit_tagger(
        [(row.text, bytes(row.labels)) for row in sampled_rows], steps, seed
    )


def fit_tagger(examples: list[tuple[str, bytes]], steps: int, seed: int) -> Weights:
    initial_weights = lstm_crf.init_weights(
        _N_SYMBOLS, len(PII_TYPES) + 1, FEATURES, HIDDEN, np.random.default_rng(seed)
    )
    return lstm_crf.train(
        initial_weights,
        _batches(list(dict.fromkeys(examples)) or [("", b"")], Random(seed)),
        steps,
    )


def find_personal_data(docs: DataFrame, tagger: Weights) -> DataFrame:
    """Detect PII, replacing the ``text`` column with ``spans`` (kind, start, end, is_base).

    Offsets are in code points, with end exclusive. Spans are ordered by ``PII_TYPES``, then start. All base spans are
    kept, even if two kinds overlap; a predicted span is added only if it overlaps none of them. Null or empty texts
    have no spans, and long texts are not truncated. Each input row produces one output row, including duplicates, and
    empty input produces an empty result. Other columns pass through, except an existing ``spans`` column.
    """
    weights = tuple(tagger)
    schema = "spans array<struct<kind:string,start:int,end:int,is_base:boolean>>"
    return derive_columns(
        docs,
        "text",
        lambda texts: [
            _detect_spans(texts.fill_null("").to_pylist(), Weights(*weights))
        ],
        schema,
    )


def mask_personal_data(docs: DataFrame, tagger: Weights) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Null texts stay null; rows and columns are preserved.
    """
    weights = tuple(tagger)

    def mask_chunk(texts: pa.Array) -> list:
        detections = _detect_spans(texts.fill_null("").to_pylist(), Weights(*weights))
        return [
            [
                _mask_spans(text, spans) if spans else text
                for text, spans in zip(texts.to_pylist(), detections, strict=True)
            ]
        ]

    return derive_columns(docs, "text", mask_chunk, "text string").select(
        *(f"`{name}`" for name in docs.columns)
    )


def tag(texts: list[str], weights: Weights) -> Iterator[tuple[int, Span]]:
    """Yield (index into ``texts``, span) for each span the tagger predicts, without validation."""
    # Pad each text with spaces to a whole number of windows, so that predictions do not depend on adjacent rows.
    n_windows = np.array([-(-max(len(text) - OVERLAP, 1) // STRIDE) for text in texts])
    padded = "".join(
        text.ljust((n + 1) * STRIDE)
        for text, n in zip(texts, n_windows.tolist(), strict=True)
    )
    symbols = _SYMBOLS.take(
        np.frombuffer(padded.encode("utf-32-le"), np.int32), mode="clip"
    )
    row_indices = np.repeat(np.arange(len(texts)), n_windows)
    windows = sliding_window_view(symbols, WINDOW)[
        (np.arange(len(row_indices)) + row_indices) * STRIDE
    ]

    has_span = np.concatenate(
        [
            ~lstm_crf.is_all_first_label(scores, weights.transitions)
            for scores in _iter_emission_scores(windows, weights)
        ]
    )
    # Extend each segment by one window on either side, since a span may cross into it.
    same_text = row_indices[1:] == row_indices[:-1]
    in_segment = (
        has_span
        | np.append(has_span[1:] & same_text, False)
        | np.append(False, has_span[:-1] & same_text)
    )
    same_segment = in_segment[1:] & in_segment[:-1] & same_text
    segment_starts = np.flatnonzero(in_segment & ~np.append(False, same_segment))
    segment_lengths = (
        np.flatnonzero(in_segment & ~np.append(same_segment, False))
        + 1
        - segment_starts
    )
    window_offsets = (
        np.arange(len(row_indices)) - lengths_to_offsets(n_windows)[row_indices]
    ) * STRIDE
    for length in np.unique(segment_lengths):
        batch_starts = segment_starts[segment_lengths == length]
        labels = lstm_crf.viterbi(
            _blend_window_scores(windows, batch_starts, length, weights),
            weights.transitions,
        )
        for first_window, segment_labels in zip(
            batch_starts.tolist(), labels.T, strict=True
        ):
            offset, text = (
                int(window_offsets[first_window]),
                texts[row_indices[first_window]],
            )
            for run in re.finditer(
                rb"([^\0])\1*", segment_labels[: len(text) - offset].tobytes()
            ):
                yield int(row_indices[first_window]), Span(
                    PII_TYPES[run[1][0] - 1], run.start() + offset, run.end() + offset
                )


def _iter_emission_scores(
    windows: np.ndarray, weights: Weights
) -> Iterator[np.ndarray]:
    for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
        yield lstm_crf.compute_emissions(
            weights, windows[start : start + _INFERENCE_BATCH_SIZE].T
        )


def _blend_window_scores(
    windows: np.ndarray, segment_starts: np.ndarray, length: int, weights: Weights
) -> np.ndarray:
    """Compute emission scores for segments of ``length`` windows, interpolating linearly where windows overlap."""
    window_indices = (np.arange(length)[:, None] + segment_starts).ravel()
    scores = np.concatenate(
        list(_iter_emission_scores(windows[window_indices], weights)), axis=2
    )
    alpha = np.linspace(0, 1, OVERLAP, dtype=np.float32)[:, None, None]
    blended = np.zeros(
        (length * STRIDE + OVERLAP, scores.shape[1], len(segment_starts)), np.float32
    )
    for i, window_scores in enumerate(np.split(scores, length, axis=2)):
        output_view = blended[i * STRIDE : i * STRIDE + WINDOW]
        if i:
            window_scores[:OVERLAP] = (
                alpha * window_scores[:OVERLAP] + (1 - alpha) * output_view[:OVERLAP]
            )
        output_view[:] = window_scores
    return blended


def _detect_spans(
    texts: list[str], weights: Weights
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_row = [[(*span, True) for span in find_base_spans(text)] for text in texts]
    coverage_masks: dict[int, np.ndarray] = {}
    for row, predicted_span in tag(texts, weights):
        if row not in coverage_masks:
            coverage_masks[row] = _spans_to_labels(texts[row], spans_by_row[row])
        span = _validate_span(texts[row], predicted_span)
        if span and not coverage_masks[row][span.start : span.end].any():
            coverage_masks[row][span.start : span.end] = 1
            spans_by_row[row].append((*span, False))
    return [
        sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span[1]))
        for spans in spans_by_row
    ]


def _validate_span(text: str, span: Span) -> Span | None:
    """Return the first valid variant of ``span``, or None. Prefer expanding to whole words, then the predicted kind."""
    start = span.start - len(
        _WORD_TAIL_PATTERN.match(text[max(span.start - OVERLAP, 0) : span.start][::-1])[
            0
        ]
    )
    value = (
        text[start : span.end]
        + _WORD_TAIL_PATTERN.match(text, span.end, span.end + OVERLAP)[0]
    ).rstrip(".:)] ")
    expanded_bounds = start + (value.startswith("(") and ")" not in value), start + len(
        value
    )
    candidates = (
        Span(kind, *bounds)
        for bounds in (expanded_bounds, span[1:])
        for kind in (span.kind, *PII_TYPES)
    )
    word_aligned = (
        s
        for s in candidates
        if not _is_inside_word(text, s.start) and not _is_inside_word(text, s.end)
    )
    return next(
        (s for s in word_aligned if is_plausible(s.kind, text[s.start : s.end])), None
    )


def _is_inside_word(text: str, offset: int) -> bool:
    adjacent_chars = text[offset - 1 : offset + 1] if offset else ""
    return (
        len(adjacent_chars) == 2
        and adjacent_chars.isascii()
        and adjacent_chars.isalnum()
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _spans_to_labels(text: str, spans: list[tuple]) -> np.ndarray:
    labels = np.zeros(len(text), np.uint8)
    for kind, start, end, *_ in spans:
        labels[start:end] = PII_TYPES.index(kind) + 1
    return labels


def _extract_excerpts(slab: pa.RecordBatch) -> list[list]:
    texts, labels = [], []
    for row in slab.to_pylist():
        text, spans = row["text"] or "", [
            (span["kind"], span["start"], span["end"]) for span in row["spans"] or []
        ]
        char_labels = _spans_to_labels(text, spans).tobytes()
        for midpoint in [
            len(text) // 2,
            *((start + end) // 2 for _, start, end in spans),
        ]:
            start = max(midpoint - EXAMPLE_CHARS // 2, 0)
            texts.append(text[start : start + EXAMPLE_CHARS])
            labels.append(char_labels[start : start + EXAMPLE_CHARS])
    return [texts, labels]


def _batches(
    examples: list[tuple[str, bytes]], rng: Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = [
        word
        for text, _ in examples
        for word in text.split()
        if word.isalpha() and len(word) < 10
    ]
    while True:
        batch = [
            _augment_example(*rng.choice(examples), rng, words)
            for _ in range(_TRAIN_BATCH_SIZE)
        ]
        texts, labels = zip(*batch, strict=True)
        symbols = _SYMBOLS.take(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.int32), mode="clip"
        )
        yield symbols.reshape(len(texts), -1).T, np.frombuffer(
            b"".join(labels), np.uint8
        ).reshape(len(texts), -1).T


def _augment_example(
    text: str, labels: bytes, rng: Random, words: list[str]
) -> tuple[str, bytes]:
    """Insert a delimited synthetic value into most examples with no span, then pad or truncate to ``EXAMPLE_CHARS``."""
    if not any(labels) and rng.random() < 0.9:
        kind, value = generate_synthetic_value(rng, words)
        left_delimiter, right_delimiter = rng.choice(DELIMITER_PAIRS)
        insert_at = rng.randint(0, max(EXAMPLE_CHARS - len(value) - 4, 0))
        prefix = text[:insert_at] + left_delimiter if insert_at else ""
        labels = bytes(len(prefix)) + bytes(
            [PII_TYPES.index(kind) + 1 if kind else 0]
        ) * len(value)
        text = (
            prefix + value + right_delimiter + text[insert_at:] * (rng.random() < 0.9)
        )
    return (
        text.ljust(EXAMPLE_CHARS)[:EXAMPLE_CHARS],
        labels.ljust(EXAMPLE_CHARS, b"\0")[:EXAMPLE_CHARS],
    )
