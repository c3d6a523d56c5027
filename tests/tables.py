"""Small test tables of edge-case rows. All names, addresses and malformed lines are synthetic."""

import math
import random
from datetime import timedelta

from refrain.queries.common import MOST_ACTIVE_USER, DEFAULT_USER, SECOND_USER
from tests.support import MARCH_1, line_rows

# These two sort one way by code point and the other way by UTF-16 code unit.
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
SCRIPT_Z = "\N{MATHEMATICAL SCRIPT SMALL Z}"

GENRES = [
    "Pop",
    "Pop",
    "Pop",
    "pop",
    " Pop",
    "Rock",
    "Ørkenrock",
    "",
    None,
    WIDE_A,
    SCRIPT_Z,
]
COUNTRIES = [
    "Norway",
    "Norway",
    "norway",
    "Norway ",
    "Zambia",
    "Åland",
    "",
    None,
    WIDE_A,
    SCRIPT_Z,
]
STAGE_NAMES = [
    "Echo",
    "Echo",
    "",
    "",
    None,
    ' "Moss" ',
    "a\tb",
    "two\nlines",
    WIDE_A,
    SCRIPT_Z,
    "Zed",
]
TITLES = [
    "Plain",
    "",
    None,
    '"Open',
    "back\\slash",
    " padded ",
    "with\ttab",
    "cut\rshort",
    "Hey, you",
]
SCORES = [0.5, 1.0, 2.5, 3.0, 4.5, 5.0, 5.0, 5.0] * 3 + [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    7.25,
]
BAD_NUMBERS = [
    "",
    " ",
    "n/a",
    "7x",
    "1e3",
    "5.",
    ".5",
    "1_0",
    "9" * 22,
    "7\t",
    "7\N{LINE SEPARATOR}",
    "٧",
]
WORD_SEPARATORS = [" "] * 12 + [
    "  ",
    "\N{NO-BREAK SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "\x1f",
    "\N{LINE SEPARATOR}",
    "\t",
]
WORDS = (
    ["na"] * 8
    + ["Na", "na,", "é", "e\N{COMBINING ACUTE ACCENT}", WIDE_A, SCRIPT_Z]
    + [f"w{i}" for i in range(60)]
)


def sparse_tables() -> dict[str, list]:
    """Return tables in which nearly every optional value is null or empty."""
    return {
        "albums": [{"album_id": 1, "num_of_sales": 0}],
        "artists": [{"artist_id": 1}],
        "tweets": [(DEFAULT_USER, None), (MOST_ACTIVE_USER, "na"), (None, None)],
        "album_lines": line_rows([""]),
        "artist_lines": line_rows([""]),
        "tweet_lines": line_rows([""]),
        "score_requests": [{"request_id": 1}],
        "recommend_requests": [{"request_id": 1}],
    }


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate edge-case tables with keys skewed toward one artist, one album and one user."""
    rng = random.Random(7)
    choice = rng.choice
    users = [
        DEFAULT_USER,
        SECOND_USER,
        "",
        "two words",
        "Twin",
        "twin",
        WIDE_A,
        SCRIPT_Z,
        None,
    ]
    users += [f"user{i}" for i in range(20)]

    def make_album():
        artist_id = choice(
            [
                1,
                2,
                rng.randrange(40),
                rng.randrange(40),
                choice([None, 5_000_000_001, 99]),
            ]
        )
        album_id = choice(
            [3, rng.randrange(120), rng.randrange(120), 2**63 - rng.randrange(1, 9)]
        )
        year = choice([1999, 2000, 2001, 2003, 98, None])
        sales = choice([0, -40, 300, 300, 2**33, None])
        scores = [choice(SCORES) for _ in range(3)]
        return (
            album_id,
            artist_id,
            choice(TITLES),
            choice(GENRES),
            year,
            choice([8, 12, None]),
            sales,
            *scores,
        )

    def make_artist():
        artist_id = choice(
            [1, rng.randrange(50), rng.randrange(50), choice([2, 5_000_000_001])]
        )
        year = choice([1950, 1985, 2003, 987, None])
        return (
            artist_id,
            "A B",
            choice(STAGE_NAMES),
            "dj",
            year,
            choice(COUNTRIES),
            None,
            "a@example.com",
            "0150",
        )

    def make_tweet():
        text = "".join(
            choice(WORDS) + choice(WORD_SEPARATORS) for _ in range(rng.randrange(7))
        )
        return choice([MOST_ACTIVE_USER, choice(users), choice(users)]), choice(
            [text[:-1]] * 8 + [text, None]
        )

    def serialize_with_noise(row, separator):
        fields = ["" if value is None else str(value) for value in row]
        index = rng.randrange(len(fields))
        mutations = [
            choice(BAD_NUMBERS),
            f" {fields[index]} ",
            f"+{fields[index]}",
            f"0{fields[index]}",
        ]
        fields[index] = choice([fields[index]] * 8 + mutations)
        return separator.join(
            choice([fields] * 12 + [fields[:index], [*fields, "surplus"]])
        )

    def make_raw_lines(make_row, separator, header):
        rows = []
        for file_index, hours in enumerate([60, 0, 23, 60, 170, 24]):
            texts = [serialize_with_noise(make_row(), separator) for _ in range(50)]
            exported_at = MARCH_1 + timedelta(hours=hours)
            rows += line_rows(
                [*texts, *texts[:3], header, ""],
                len(rows) + 1,
                f"file{file_index}",
                exported_at,
            )
        return rows

    shared_words = [f"story{i}" for i in range(20)]
    overlapping_tweets = [
        (f"relay{i}", " ".join(shared_words[start : start + 14]))
        for i, start in enumerate([0, 0, 0, 2, 4, 6])
    ]
    isolated_tweets = [
        ("no text", None),
        ("only blanks", " \N{NO-BREAK SPACE}"),
        ("hermit", "unheard"),
    ]
    request_users = [*users, MOST_ACTIVE_USER, "no text", "hermit", "nobody"]
    albums = [make_album() for _ in range(300)]
    artists = [make_artist() for _ in range(90)]
    tweets = [make_tweet() for _ in range(500)]
    recommend_requests = [
        (DEFAULT_USER, 3),
        (DEFAULT_USER, 3),
        (DEFAULT_USER, 100),
        (MOST_ACTIVE_USER, 10),
        ("", 2),
        ("nobody", 5),
    ]
    recommend_requests += [
        (None, 5),
        ("twin", None),
        ("twin", -1),
        ("twin", 0),
        ("hermit", 4),
        ("no text", 4),
    ]
    user_pairs = [(choice(request_users), choice(request_users)) for _ in range(60)] + [
        (MOST_ACTIVE_USER, MOST_ACTIVE_USER)
    ] * 2
    return {
        "albums": albums + albums[:20],
        "artists": artists + artists[:9],
        "tweets": tweets + tweets[:30] + overlapping_tweets + isolated_tweets,
        "album_lines": make_raw_lines(
            make_album, ",", "id,artist_id,title,genre,year,tracks,sales,a,b,c"
        ),
        "artist_lines": make_raw_lines(
            make_artist, ",", "id,real_name,art_name,role,year,country,city,email,zip"
        ),
        "tweet_lines": make_raw_lines(make_tweet, "\t", "no tab here"),
        "score_requests": [
            (request_id, *pair) for request_id, pair in enumerate(user_pairs)
        ],
        "recommend_requests": [
            (request_id, *request)
            for request_id, request in enumerate(recommend_requests)
        ],
    }
