"""Column expressions for tokenizing text."""

import json
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    contains,
    lit,
    lower,
    regexp_extract_all,
)

# A token is a sequence of at least four word characters: ASCII letters, digits and underscore (Java's \w) by
# default, or their Unicode equivalents.
MIN_TOKEN_LENGTH = 4
ASCII_TOKEN_PATTERN = rf"\w{{{MIN_TOKEN_LENGTH},}}"
UNICODE_TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}_]{{{MIN_TOKEN_LENGTH},}}"
# Substring shared by all Penn Treebank noun tags (NN, NNS, NNP, NNPS).
NOUN_TAG = "NN"


def lower_case(text: Column | str) -> Column:
    """Lowercase text with locale-independent Unicode rules. Plain ``lower`` uses the JVM locale (e.g. Turkish)."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def tokens(text: Column | str = "text", pattern: str = ASCII_TOKEN_PATTERN) -> Column:
    """Extract ``pattern`` matches from the lowercased text, keeping order and duplicates. Null gives an empty array."""
    return regexp_extract_all(lower_case(coalesce(text, lit(""))), lit(pattern), 0)


def is_noun_tag(tag: Column | str) -> Column:
    return contains(tag, lit(NOUN_TAG))


def sql_string_literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal. Also escapes ``{`` to prevent Spark's ``${...}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def constant_sql(value: list | dict, data_type: str) -> str:
    """Build SQL for a large constant as a JSON literal: one parser token and one analyzer node, decoded only once."""
    return f"from_json({sql_string_literal(json.dumps(value, separators=(',', ':')))}, '{data_type}')"
