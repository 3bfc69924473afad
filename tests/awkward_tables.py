"""The smallest sample tables, extended with edge-case rows.

All added data is synthetic: the texts, accounts, URLs, model responses, and the deliberately
malformed JSON and CSV.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from feedsift.sources.tables import SCHEMAS, table_path
from tests.support import make_arrow_table

FRAGMENTS = [
    *"the The and of to will my les und los no a NA null nan".split(),
    *"protest RALLY generally drone missiles counterattack embassyattack leaves saw better men cities".split(),
    *"teh misile droneattack emb assy pro test sol dier ca protset tsreet rall y".split(),
    *"don't CAN'T n't 's it's we'll've a-n't x'd-y co-op -- ' rock'n'roll _ I'M".split(),
    *"RE: re: &quot; quot ququotot q-u-o-t-e more: &amp; &#39; < > <b> <> </p>".split(),
    *"http:// https://A.example/x www. www.b.example awww.nice".split(),
    *"HTTP://C.EXAMPLE https://WWW.d.example https:///".split(),
    *"@ann @Bob a@b.example /@path #One #two #TWO #été # @ 𝐁@no 𝐁's 𝐁𝐨𝐥 İstanbul ΟΔΟΣ Straße".split(),
    *'12 3.5 ٣ x² Ⅷ , " "" \\ {post} %s $1'.split(),
    *[
        "👍",
        "👍🏽",
        "🔥",
        "1️⃣",
        "#️⃣",
        "👨‍👩‍👧‍👦",
        "👨‍👩‍👧",
        "👨‍👩",
        "❤️‍🔥",
        "\N{VARIATION SELECTOR-16}",
        "🧭",
    ],
    *["e\N{COMBINING ACUTE ACCENT}", "\N{ZERO WIDTH SPACE}"],
]
SEPARATORS = [
    *" " * 12,
    "",
    "",
    "  ",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "\x1f",
    "\x85",
    "\xa0",
    "\N{LINE SEPARATOR}",
    "\N{IDEOGRAPHIC SPACE}",
]

SLOGAN = (
    "We stand with the people and their protest #One #two 🔥 https://slogan.example"
)
TIMESTAMPS = [
    "2025-03-05T23:30:00-05:00",
    "2025-03-06T00:15:00.123456+03:30",
    "2025-03-06T04:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2025-02-30T00:00:00Z",
    "2025-03-06T24:00:00Z",
    "2025-03-06T04:00:60Z",
    "2025-03-06 04:00:00Z",
    "2025-03-06T04:00:00",
    "2025-03-06T04:00:00.1234567Z",
    "2025-03-06T04:00:00Z\n",
    "",
    None,
]
START_TIME = datetime(2025, 3, 6, 3, 58, tzinfo=UTC)
FIRST_ID = 1_000_000


def generate_random_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(
            rng.choice(FRAGMENTS) + rng.choice(SEPARATORS)
            for _ in range(rng.randrange(14))
        )
        for _ in range(count)
    ]


def _make_url(number: int) -> str:
    return f"https://made-up.example/@ann/{number}"


def _generate_posts(rng: random.Random) -> list[tuple]:
    long_prefix = "the long post " * 40
    texts = [
        *generate_random_texts(600),
        None,
        None,
        " ",
        "nan",
        long_prefix + "one",
        long_prefix + "two",
        *[SLOGAN] * 300,
    ]
    texts.append(" ".join(f"#tag{i}" for i in range(9)))
    urls = [
        rng.choice([None, "", _make_url(0), _make_url(rng.randrange(1000, 1400))])
        for _ in texts
    ]
    quote_parents = {i + 1: i for i in range(20)} | {
        30: 30,
        31: 32,
        32: 33,
        33: 31,
        34: 33,
        35: 999,
        37: 36,
    }
    texts += [
        f"RE: {_make_url(parent)} the reply" for parent in quote_parents.values()
    ] + [None]
    urls += [*map(_make_url, quote_parents), _make_url(36)]
    usernames = ["ann", "ann", "Ann", "bob", "", None]
    rows = [
        (rng.choice(TIMESTAMPS), rng.choice(usernames), text, url)
        for text, url in zip(texts, urls)
    ]
    rng.shuffle(rows)
    return [(FIRST_ID + 7 * i if i else -1, *row) for i, row in enumerate(rows)]


def _generate_status(rng: random.Random, texts: list[str]) -> dict:
    status = {
        "id": rng.choice([*map(str, range(12)), 7, None]),
        "created_at": rng.choice(TIMESTAMPS),
        "content": rng.choice(
            [
                f"<p>{rng.choice(texts)}</p>",
                SLOGAN,
                "x" * 30,
                "x" * 30 + " ",
                " " * 31,
                None,
            ]
        ),
        "url": rng.choice([None, "", True, _make_url(0), _make_url(rng.randrange(30))]),
        "account": rng.choice(
            [
                {"username": "ann"},
                {"username": ""},
                {"username": [1, {"b": 2}]},
                {},
                "ann",
                [],
                None,
            ]
        ),
    }
    return {name: value for name, value in status.items() if rng.random() > 0.05}


def _generate_page_log(rng: random.Random) -> list[tuple]:
    texts = generate_random_texts(200, seed=1)
    bad_bodies = [
        None,
        "",
        "[]",
        "[ ]",
        "{}",
        '{"id": "1"}',
        '[{"id": "1"',
        "[{}, 1]",
        "[{}, null]",
        "[{}] x",
        "[{}]]",
    ]
    rows = []
    for feed in range(14):
        page_numbers = sorted(
            rng.sample(range(-2, 45), 40) if feed < 3 else rng.sample(range(9), 7)
        )
        cursor = None
        for page_no in page_numbers:
            statuses = [_generate_status(rng, texts) for _ in range(rng.randint(1, 6))]
            if feed < 2:
                statuses[-1]["id"] = (
                    f"c{page_no}"
                    if page_no != page_numbers[-1]
                    else f"c{page_numbers[10]}"
                )
            is_valid = feed == 0 or rng.random() > 0.15
            status_code = 200 if is_valid else rng.choice([200, 200, 429, None])
            body = json.dumps(statuses) if is_valid else rng.choice(bad_bodies)
            fetched_at = START_TIME + timedelta(
                seconds=rng.randrange(4) * 1800, microseconds=rng.randrange(2)
            )
            instance = f"s{feed % 5}.example"
            hashtag = ["Tag", "tag", ""][feed % 3]
            page = (
                FIRST_ID + feed,
                page_no,
                instance,
                hashtag,
                cursor,
                fetched_at,
                status_code,
                body,
            )
            rows += [page] * rng.choice([1, 1, 1, 3])
            if is_valid and statuses[-1].get("id") is not None:
                cursor = str(statuses[-1]["id"])
    rng.shuffle(rows)
    return rows


def _feeds() -> list[tuple]:
    quotas = {
        0: 60,
        1: None,
        2: 2**31 - 1,
        3: 0,
        4: -5,
        5: 1,
        6: 3,
        7: 8,
        99: 0,
        100: 5,
    }
    return [
        (FIRST_ID + feed, "s.example", "Été", quota) for feed, quota in quotas.items()
    ]


def _generate_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        milliseconds=4100 * rng.randrange(30) + 60_000 * rng.randrange(3),
        microseconds=rng.randrange(2),
    )


def _generate_stance_log(rng: random.Random, texts: list[str]) -> list[tuple]:
    responses = [
        "Pro-Iran",
        "not ANTI-IRAN but neutral",
        "neutrality 429",
        "Pro Iran",
        "anti-iran",
        None,
    ]
    errors = [None, None, None, None, "HTTP 429", "request 14290", "timeout", ""]
    calls = [
        (
            FIRST_ID + i,
            FIRST_ID + rng.choice([0, 0, 1, 2 + i % 9]),
            _generate_timestamp(rng),
            rng.choice(texts)[:500],
            rng.choice(responses),
            rng.choice(errors),
        )
        for i in range(1500)
    ]
    return calls + calls[:200]


def _generate_translation_log(rng: random.Random, texts: list[str]) -> list[tuple]:
    outcomes = [
        (SLOGAN, None),
        ("the drone", None),
        ("", None),
        ("les", None),
        (None, None),
        (None, "down"),
        ("late", ""),
    ]
    calls = [
        (
            FIRST_ID + i,
            _generate_timestamp(rng),
            rng.choice(texts),
            *rng.choice(outcomes),
        )
        for i in range(900)
    ]
    return calls + calls[:100]


def _generate_labelled_texts(rng: random.Random) -> list[tuple]:
    tokens = [
        None,
        [],
        [
            {"word": None, "tag": "NN"},
            {"word": "Hills", "tag": None},
            None,
            {"word": "ran", "tag": "VBD"},
        ],
    ]
    return [
        (
            FIRST_ID + i,
            text,
            rng.choice(["en", "zz", None]),
            rng.choice(tokens),
            i % 2 == 0,
        )
        for i, text in enumerate(
            [None, None, "", "12", "12", *generate_random_texts(40, seed=2)]
        )
    ]


def generate_random_csv_files(count: int, seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    headers = [
        "created_at,username,sentiment_text,url",
        '\N{BYTE ORDER MARK}"sentiment_text",url,lang,url',
        "\r\n\n\n\nurl,note,sentiment_text,URL",
        "username,content",
    ]
    unquoted = [
        "the post",
        "",
        "NA",
        " the ",
        "a\\",
        'a"b',
        "a\rb",
        "les",
        "é\N{LINE SEPARATOR}🔥",
    ]
    quoted = [
        '""',
        '"the, ""one"""',
        '"the\n\n\n\n\n\n\nend"',
        '"a\r\nthe"',
        '"the"tail"',
        '"\n,""\n"',
    ]

    def generate_content() -> str:
        field_counts = rng.choices(
            [0, 1, 2, 3, 4, 5], [3, 3, 3, 9, 30, 1], k=rng.randrange(8)
        )
        lines = [
            rng.choice(headers),
            *(
                ",".join(rng.choices(unquoted + quoted, k=n_fields))
                for n_fields in field_counts
            ),
        ]
        return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(
            ["", "", "\n", "\r\n\r\n", "\r", '\n"cut\noff', '\n"a""']
        )

    return [
        None,
        "",
        "\n\r\n",
        "\N{BYTE ORDER MARK}",
        '"',
        *(generate_content() for _ in range(count)),
    ]


def write_edge_case_tables(input_dir: str, output_dir: str) -> str:
    rng = random.Random(0)
    posts = _generate_posts(rng)
    texts = ["nan" if post[3] is None else post[3] for post in posts]
    edge_case_rows = {
        "posts": posts,
        "page_log": _generate_page_log(rng),
        "feeds": _feeds(),
        "stance_log": _generate_stance_log(rng, texts),
        "translation_log": _generate_translation_log(rng, texts),
        "labelled_texts": _generate_labelled_texts(rng),
        "post_files": [
            (FIRST_ID + i, "same.csv", text)
            for i, text in enumerate(generate_random_csv_files(22))
        ],
        "documents": [
            (FIRST_ID + i, text, "de", None, None)
            for i, text in enumerate([None, *texts[:50]])
        ],
        "lemma_lexicon": [
            ("saw", "v", "see"),
            ("saw", "v", "saw"),
            ("leaves", "n", "leaf"),
            ("leaves", "n", "leaf"),
        ],
    }
    for name in SCHEMAS:
        edge_case_table = make_arrow_table(name, edge_case_rows.get(name, []))
        combined_table = pa.concat_tables(
            [
                pq.read_table(table_path(input_dir, name)).cast(edge_case_table.schema),
                edge_case_table,
            ]
        )
        pq.write_table(combined_table, table_path(output_dir, name))
    return output_dir
