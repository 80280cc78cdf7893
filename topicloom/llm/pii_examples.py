"""Synthetic training data: PII in formats that the regexes miss, and hard negatives that only resemble PII.

A tagger trained only on regex matches would just learn to reproduce the regexes. All values are randomly generated.
"""

import string
from random import Random

# Template placeholders: # is a digit, N a digit from 2 to 9, B a decimal byte, H up to four hex digits, W a word
# and T a top-level domain.
VALUE_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W_W##@W-W.T",
        "W+W@W.W.T",
        "W.##@W#.W.T",
        "W [at] W [dot] T",
        "W.W [at] W.T",
        "W(at)W(dot)T",
        "W.W (at) W (dot) T",
        "W##[at]W.T",
    ),
    "ip": ("B.B.B.B", "B.B.B.B", "2###:H:H:H:H:H:H:H", "2###:H:H::H", "fe80::H:H:H:H"),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "3### ###### #####",
        "3###-######-#####",
        "3##############",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# ### #######",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N#/#######",
        "00N# ### ######",
        "(0N#) ### ####",
    ),
    None: (
        "20##-0#-1#",
        "0#/1#/19##",
        "1#.0#.20##",
        "1#:##:##",
        "#.#.#",
        "v#.##",
        "#.#.",
        "$#,###.##",
        "###,###,###",
        "##",
        "####",
        "######",
        "#.####",
        "##%",
        "19##-20##",
        "(19##)",
        "isbn 978-#-###-#####-#",
        "HHHHHHHH",
        "W=HHHHH",
        "W-#####",
        "@W",
        "W.T",
        "https://www.W.T/W/###",
        "W::W",
        "W (W) W",
        "[W]",
        "+##",
        "W_W.W",
    ),
}
# The (left, right) delimiters placed around a value.
DELIMITER_PAIRS = [(" ", " ")] * 4 + [
    (" ", ". "),
    (": ", ", "),
    (" (", ") "),
    (" <", "> "),
    (' "', '" '),
]
_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "io",
    "de",
    "fr",
    "es",
    "co.uk",
    "info",
)


def generate_synthetic_value(rng: Random, words: list[str]) -> tuple[str | None, str]:
    """Return a random (kind, value) pair, where kind is None for a hard negative.

    Word placeholders are sampled from ``words`` half of the time.
    """
    kind = rng.choice([*VALUE_TEMPLATES, None])
    return kind, "".join(
        _fill_placeholder(char, rng, words)
        for char in rng.choice(VALUE_TEMPLATES[kind])
    )


def _fill_placeholder(char: str, rng: Random, words: list[str]) -> str:
    match char:
        case "#":
            return str(rng.randrange(10))
        case "N":
            return str(rng.randrange(2, 10))
        case "B":
            return str(rng.randrange(256))
        case "H":
            return f"{rng.randrange(1 << 16):x}"
        case "T":
            return rng.choice(_TOP_LEVEL_DOMAINS)
        case "W" if words and rng.random() < 0.5:
            return rng.choice(words)
        case "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    return char
