"""Synthetic edge-case rows for the tests. Malformed records are intentional."""

import json
from datetime import datetime, timedelta
from math import inf, nan

BASE_TIMESTAMP = datetime(2021, 3, 1)
ONE_MICROSECOND = timedelta(microseconds=1)

TEXTS = [
    None,
    "",
    " \t\n",
    "a an it",
    "They were there, about these",
    "sloppy narrow tidy",
    "Couldn't re-use Crème_2024",
    "KITTEN Kitten kitten, PUPPY!",
    "kitten " * 3000,
    "sauna\u00a0towel\trobe\r\nsauna",
    "İSTANBUL TAXİCAB \u212aitten STRAßE",
    "東京の寿司 Ресторан 😀😀😀😀",
    'a "quoted" back\\slash\x00 and \u2028 violin',
    "https://example.invalid/violin_lesson?piano=1234",
    "x" * 5000,
    "cafe\u0301teria tailor trousers sleeve tailor kiln glaze clay",
    "violin",
]

REVIEWS = [
    {
        "review_id": f"{'Rr'[variant]}-{index}",
        "business_id": [None, "shop", "Shop", "shop "][(index + variant) % 4],
        "stars": [None, 0, 1, 2, 3, 5, 6][(index + 3 * variant) % 7],
        "text": text,
        "posted_at": [
            None,
            BASE_TIMESTAMP,
            BASE_TIMESTAMP - ONE_MICROSECOND,
            datetime(2020, 12, 31, 23, 59),
        ][(index + 2 * variant) % 4],
        "loaded_at": BASE_TIMESTAMP + timedelta(days=7),
    }
    for index, text in enumerate(TEXTS)
    for variant in range(2)
]

EXPORT_LINES = [
    *(
        json.dumps({"review_id": f"R-{index}", "text": text})
        for index, text in enumerate(reversed(TEXTS))
    ),
    None,
    "",
    " \t ",
    "null",
    "17",
    '"text"',
    "{}",
    "[]",
    '[{"review_id": "in-array", "text": "violin"}]',
    '{"review_id": null, "text": "violin"}',
    '{"Review_ID": "other-case", "text": "violin"}',
    '{"owner": {"review_id": "nested", "text": "violin"}}',
    '{"review_id": "cut", "text": "viol',
    '{"review_id": "cut-late", "text": "violin", "stars": ',
    '{"review_id": "trailing", "text": "violin"} junk',
    '{"review_id": "first"}{"review_id": "second"}',
    '{"review_id": "first"}, {"review_id": "second"}',
    '{"review_id": "closed", "text": "violin"}]}',
    "{'review_id': 'single-quotes'}",
    '{review_id: "bare-key"}',
    '{"review_id": "raw-tab", "text": "a\tb"}',
    '  {"text": "padded violin", "review_id": "padded"}\t',
    '{"review_id": "", "text": "empty id"}',
    '{"review_id": "no-text"}',
    '{"reply": {"text": "inner", "review_id": "inner"}, "review_id": "outer", "tags": [{"text": 1}], "TEXT": "x"}',
    r'{"review_id": " esc\u00e9 ", "text": "\ud83d\ude00 piano\nlesson \"x\" \/"}',
    '{"review_id": "own-fields", "text": "piano", "seal": 1, "fault": "x", "items": []}',
    '{"review_id": "edited", "text": "first version"}',
    '{"review_id": "edited", "text": null}',
    '{"review_id": "twice", "text": "kennel leash"}',
    '{"review_id": "twice", "text": "kennel leash"}',
]

RUN_PARAMS = {"runid": "1", "alpha": "1.5", "beta": "1.1", "k": "2", "iterations": "3"}
PARAM_CONTENTS = [
    "",
    " \n",
    "null",
    json.dumps([{"params": [RUN_PARAMS]}]),
    json.dumps({"params": [RUN_PARAMS]}) + " junk",
    json.dumps({"params": [RUN_PARAMS]})[:-3],
    json.dumps({"Params": [RUN_PARAMS]}),
    json.dumps({"params": RUN_PARAMS}),
    json.dumps({"params": None}),
    json.dumps({"params": ""}),
    json.dumps({"params": json.dumps([RUN_PARAMS])}),
    json.dumps({"params": []}),
    json.dumps(
        {
            "note": {"params": 1},
            "params": [RUN_PARAMS, RUN_PARAMS | {"runid": 2, "K": "x"}],
        },
        indent=2,
    ),
    json.dumps(
        {"params": [RUN_PARAMS, None, 7, [RUN_PARAMS], json.dumps(RUN_PARAMS), {}]}
    ),
    json.dumps(
        {
            "params": [
                RUN_PARAMS | {"k": k}
                for k in (2, 2.0, "2.0", " 2", "+2", "02", True, [2], "2\n", 2**31, "٢")
            ]
        }
    ),
    json.dumps(
        {
            "params": [
                RUN_PARAMS | {"alpha": alpha}
                for alpha in (2, "15e-1", "1e999", "NaN", "0x2", "2d", "1,5", 1e300)
            ]
        }
    ),
    json.dumps(
        {
            "params": [
                RUN_PARAMS,
                RUN_PARAMS,
                RUN_PARAMS | {"runid": 3, "beta": 1},
                RUN_PARAMS | {"runid": -(2**31), "iterations": 0},
            ]
        }
    ),
    json.dumps(
        {
            "params": [
                RUN_PARAMS,
                RUN_PARAMS | {"runid": 2},
                RUN_PARAMS | {"runid": "02"},
                RUN_PARAMS,
            ]
        }
    ),
    '{"params": [{"runid": 1, "alpha": 1.5E0, "beta": 1.1, "k": 1e1, "iterations": 3}]}',
]

STATS_CONTENTS = [
    None,
    "",
    "runid,k\n",
    "\nrunid,k\n7,7",
    "k,alpha\n5,1.5\n",
    "runid\n40\n\n 41 \nx\n",
    " k , runid,executiontime, optimizer ,testperplexity,testloglikelihood\r\n"
    "5,1,-30, EM ,7.5,9\r\n\r\n6,1,,,NaN,9\r\n5,2",
    "runid,executiontimeinseconds,alpha,k,testperplexity\n9223372036854775807,4,1E-2,2147483648,-Infinity\n"
    "9223372036854775808,4,1,1,1\n-3,1.5,1e999,5.0,1.25e1\n2.0,1,1,1,1\n50,1,1,1,1,1\n   \n51,\t1,1d,+5,n/a",
    "optimizer,runid,trainloglikelihood,trainperplexity,vocablength,beta,iterations\nOnline,40,-1.5E8,7.25,2000,.1,0",
]

RUN_STATS = [
    (
        run_id,
        corpus,
        optimizer,
        1.5,
        0.1 + 0.2,
        k,
        iterations,
        2000,
        fit_time,
        eval_time,
        -1.5e8 * run_id,
        perplexity,
    )
    for run_id, (
        corpus,
        optimizer,
        k,
        iterations,
        fit_time,
        eval_time,
        perplexity,
    ) in enumerate(
        [
            ("1G", "EM", 3, 10, 0, None, 7.0),
            ("1G", "Online", 3, 10, -20, -5, 7.0),
            ("1G", "EM", 3, 20, 20, 4, 6.5),
            ("1G", "Online", 3, 20, -20, None, 6.5),
            ("1G", "EM", 3, 50, None, 9, 6.5),
            ("1G", "EM", 3, 50, 90, 9, 6.48),
            ("1G", "Online", 3, 50, None, None, nan),
            ("1G", "EM", 3, 100, 70_000, 1, 6.48),
            ("1G", "EM", 3, 200, 200_000, 1, 6.47),
            ("2G", "EM", 2, 10, 5, None, inf),
            ("2G", "Online", 2, 10, 6, None, -inf),
            ("2G", "Online", 2, 10, 9, None, None),
            ('a/b, "c"', "EM", 2, 10, 8, 1, 0.0),
            ('a/b, "c"', "EM", 2, 20, 4, 1, -1.0),
        ],
        start=1,
    )
]

DESCENDING_WEIGHTS = [0.1 - 0.005 * rank for rank in range(10)]
RUN_TOPICS = [
    *(
        (1, "1G", topic, list(range(5 * topic, 5 * topic + 10)), DESCENDING_WEIGHTS)
        for topic in range(3)
    ),
    (2, "1G", 1, [], []),
    (2, "1G", 2, [7, 7, -1, 99_999, 8], [0.2, 0.3, 0.0, 0.1, 0.1]),
    (2, "1G", 7, [99_999, 5, 9], [0.6, 0.4, 0.1]),
    (3, "1G", 0, [], []),
    (3, "1G", 1, [500], [1.0]),
    (3, "1G", 2, [99_999], [1.0000005]),
    (10, "2G", 0, [3, 1, 2], [0.1, 0.1, 0.1]),
    (10, "2G", 1, [1, 2, 3], [0.1, 0.1, 0.1]),
    (-5, "2G", 4, [], []),
    (900, "2G", 0, [2, 1, 3], [0.1, 0.1, -0.1]),
    (901, "9G", 0, [1], [0.5]),
]

EDGE_CASE_TABLES = {
    "reviews": REVIEWS + REVIEWS[::5] + [REVIEWS[14]] * 20,
    "review_lines": [
        (10 * index, "export.json", line) for index, line in enumerate(EXPORT_LINES)
    ],
    "documents": list(enumerate(TEXTS)),
    "param_files": [
        (f"{optimizer}/{index}.json", optimizer, content)
        for index, content in enumerate(PARAM_CONTENTS)
        for optimizer in ("EM", "Online")
    ],
    "stats_files": [
        (index, "3G", content) for index, content in enumerate(STATS_CONTENTS)
    ],
    "run_stats": RUN_STATS + RUN_STATS[::3],
    "run_topics": RUN_TOPICS + RUN_TOPICS[4::3],
    "tagged_sentences": [
        (1, [], []),
        (
            2,
            ["The", "Kitten", "couldn't", "visit", "sloppy", "."],
            ["DT", "NNP", "MD", "VB", "NN", "."],
        ),
        (3, ["Untagged", "violin"], None),
        (4, [], None),
        (5, ["They", "were", "tidy", ""], ["PRP", "VBD", "JJ", "."]),
        (-10, ["kitten\n", "Ünïcode"], ["NN", "NN"]),
    ],
}
