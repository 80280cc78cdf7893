"""Hashed per-word features for the noun tagger, extracted from batches of sentences."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Features are hashed into a fixed number of buckets, which bounds the tagger's size regardless of its training data.
FEATURE_HASH_BITS = 20
NUM_FEATURE_BUCKETS = 1 << FEATURE_HASH_BITS
# The standard Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_word_features(sentences: pa.ListArray, lexicon: pa.Table) -> np.ndarray:
    """Return hash bucket indices with one row per feature template and one column per word.

    Features cover the lowercase form, lexicon tag, suffixes, word shape and context words.
    """
    words = sentences.flatten().dictionary_encode()
    forms = pc.utf8_lower(words.dictionary)
    sentence_ids = pc.list_parent_indices(sentences).to_numpy()

    def hash_per_word(dictionary_values: pa.Array) -> np.ndarray:
        return pd.util.hash_array(np.asarray(dictionary_values), categorize=False)[
            words.indices
        ]

    def get_context_hash(offset: int) -> np.ndarray:
        indices = np.arange(len(words)) + offset
        in_sentence = (
            (indices >= 0)
            & (indices < len(words))
            & (sentence_ids.take(indices, mode="clip") == sentence_ids)
        )
        return form_hash.take(indices, mode="clip") * in_sentence

    form_hash = hash_per_word(forms)
    tag_hash = hash_per_word(
        lexicon["tag"].take(pc.index_in(forms, lexicon["word"])).fill_null("")
    )
    case_hash = hash_per_word(pc.not_equal(words.dictionary, forms))
    numeric_hash = hash_per_word(pc.match_substring_regex(forms, "^[0-9]"))
    prev2_hash = get_context_hash(-2)
    prev_hash = get_context_hash(-1)
    next_hash = get_context_hash(1)
    features = [
        [form_hash],
        [tag_hash],
        [hash_per_word(pc.utf8_slice_codeunits(forms, -2))],
        [hash_per_word(pc.utf8_slice_codeunits(forms, -3))],
        [case_hash, numeric_hash, prev_hash == 0],
        [prev_hash],
        [next_hash],
        [prev2_hash, prev_hash],
        [prev_hash, next_hash],
        [prev_hash, form_hash],
    ]
    return np.array(
        [
            _hash_features(template_id, components)
            for template_id, components in enumerate(features)
        ]
    )


def _hash_features(template_id: int, components: list[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(components[0]), template_id, np.uint64)
    for component in components:
        hashes = (hashes * _HASH_MULTIPLIER + component) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - FEATURE_HASH_BITS)).astype(np.intp)
