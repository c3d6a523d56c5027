"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "digest",
    "shard",
    "bucket",
    "slot",
    "words",
    "ids",
    "keep",
    "count",
    "block",
    "odd.name",
]


def prose(seed, n_words=80):
    """Generate random text from synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sä", "té", "vo", "ba", "di", "an", "or"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(words)


def edge_case_rows():
    """Return rows with null and blank texts, a very long text and word, duplicate rows and IDs, and null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, prose("long", 60_000)),
        (5, "x" * 50_000),
        (6, prose("twice")),
        (6, prose("twice")),
        (7, prose("one version")),
        (7, prose("another version")),
        (None, prose("nameless")),
        (None, None),
        (
            -(2**63),
            "İstanbul ΣΊΣΥΦΟΣ 漢字 👩‍👩‍👧 é \x00 it's 12½\r\n\n<|endoftext|>  　end",
        ),
        (2**63 - 1, "word"),
    ]


def make_documents(spark, rows):
    """Create a documents DataFrame, filling omitted trailing columns with nulls."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def replace_words(text, positions):
    words = text.split()
    return " ".join(
        f"other{i}x{positions[0]}" if i in positions else word
        for i, word in enumerate(words)
    )


def assert_no_python_or_cartesian_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "InPandas", "InArrow", "CartesianProduct")
    )
