"""Synthetic texts and small DataFrames for testing the training-data operators."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from topicloom.llm.tables import SCHEMAS
from topicloom.sources.tables import records_to_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO three four",
    "ÉCOLE école İstanbul no break line\x1cfield\x85next",
    "東京の寿司 Ресторан 😀😀 é \x00 end",
    "it's   we'll\n\n\n 12345 ...  ",
    "x" * 70_000,
    "again and " * 20_000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def tokenize_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate synthetic words of one to three syllables."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def table(
    spark: SparkSession, name: str, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Build a DataFrame with the named table's schema from rows that supply its leading columns.

    ``clashing`` lists extra columns, filled with a dummy value, for testing column name collisions.
    """
    columns, clashing = re.findall(r"(\w+) \w+", SCHEMAS[name]), list(clashing)
    records = [
        dict(zip(columns, row)) | dict.fromkeys(clashing, "clash") for row in rows
    ]
    schema = ", ".join([SCHEMAS[name], *(f"`{column}` string" for column in clashing)])
    return records_to_df(spark, records, schema).coalesce(2)


def documents(
    spark: SparkSession, texts: Iterable[str | None], clashing: Iterable[str] = ()
) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential ids starting at 0."""
    return table(spark, "documents", enumerate(texts), clashing)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate id with different text, and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (3, "another text"),
        (None, "no id"),
    ]
