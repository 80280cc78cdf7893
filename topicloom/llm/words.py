"""Tokenize batches of text with Arrow compute kernels."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.slabs import lengths_to_offsets

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
# Scripts that are written without spaces.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


class Words(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The source row index of each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    values = token_lists.flatten()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    return Words(
        values.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase Unicode alphanumeric tokens. In scripts without spaces, each character is a token."""
    texts = pc.replace_substring_regex(texts.fill_null(""), _NON_ASCII_PUNCTUATION, " ")
    texts = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )
    # ASCII punctuation is too frequent to replace efficiently with a regex; byte translation preserves the offsets.
    validity, offsets, content = texts.buffers()
    content = pa.py_buffer(content.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return tokenize_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, content])
    )


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is not found."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
