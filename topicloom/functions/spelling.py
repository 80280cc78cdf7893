"""Spelling-based heuristics for detecting English nouns when no lexicon or part-of-speech tagger is available.

Ambiguous words are treated as nouns: a false negative can lose a topic, while a false positive only adds noise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit, right, split

# Adverb, participle, adjective and verb suffixes. Each requires a stem, so "king", "speed" and "table" do not match.
NON_NOUN_SUFFIXES = (
    r"[a-z]{3}ly",
    r"[aeiouy][a-z]*[^e]ed",
    r"[aeiouy][a-z]*ing",
    r"[a-z]{3}(?:ous|ful|less|able|ible|ish|ive|ical|ional|ier|iest|ify|ize)",
    r"(?:[cdfgkmpswxz]|[st]h|tt|[gc]ht?)y",
)
# Noun suffixes that take precedence over NON_NOUN_SUFFIXES.
NOUN_SUFFIXES = (
    r"[ae]ncy",
    r"acy",
    r"logy",
    r"omy",
    r"family",
    r"(?:morn|even|wedd|build|ceil|cloth|dress|park)ing",
)
# Common non-nouns of four or more letters that the suffix rules do not catch.
FUNCTION_WORDS = """
    about above across after again against almost along already also although always among another anyone anything
    around away because before behind below between both couldn didn doesn down each either else enough even ever every
    everyone everything from here however instead into just least less many maybe more most much never next nothing
    often once only other over perhaps quite rather same since some someone soon still such than that their them then
    there these they this those though three through together twice under until very wasn well what when where whether
    which while whole with within without wouldn your
""".split()
VERBS = """
    became become been began bought bring brought came come could does done feel felt find found gave gets give goes
    gone have keep kept knew know left like look made make must need said says seem seen sent should take taken tell
    think thought told took tried want went were will would
""".split()
ADJECTIVES = """
    best better busy cheap clean cold decent different easy excellent fair fast fine first free fresh full good great
    hard high huge large last late little long nice perfect poor quick right rude short slow small sure warm worse worst
    wrong
""".split()


def looks_like_noun(token: Column) -> Column:
    """Return whether a lowercase token is likely to be a noun."""
    is_non_noun = array_contains(
        split(lit(" ".join([*FUNCTION_WORDS, *VERBS, *ADJECTIVES])), " "), token
    )
    return ~is_non_noun & (
        ~_has_suffix(token, NON_NOUN_SUFFIXES) | _has_suffix(token, NOUN_SUFFIXES)
    )


def _has_suffix(token: Column, suffixes: tuple[str, ...]) -> Column:
    # The last 12 characters are enough for any suffix, and matching a very long token would take quadratic time.
    return right(token, lit(12)).rlike(f"(?:{'|'.join(suffixes)})$")
