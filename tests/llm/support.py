"""Small test corpora. All text is synthetic."""

import random

from tallyweir.llm.corpus import SCHEMAS
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "spans",
    "row",
    "count",
    "label",
    "start",
    "score",
    "hash",
    "ids",
    "host",
)

LONG_TEXT = " ".join(f"w{number * 7919 % 1_000_003}" for number in range(60_000))

# (doc_id, text): nulls, empty and very long texts, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, "said twice"),
    (5, "said twice"),
    (6, "an early delivery"),
    (6, "the delivery that counts"),
    (None, "nobody can refer to this"),
    (-(2**63), "é😀\0 中文"),
    (2**63 - 1, "the greatest id"),
]
EDGE_CASE_DOCUMENTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_documents_df(spark, rows, lang="en"):
    """Build a documents DataFrame from (doc_id, text) pairs, adding columns with clashing names."""
    rows = rows.items() if isinstance(rows, dict) else rows
    df = make_df(
        spark, SCHEMAS["documents"], [(*row, lang, None, None) for row in rows]
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(
    rng: random.Random, count: int, syllables: str = "ta ne mi ro su ka le vo"
) -> list[str]:
    """Generate random words of one to four syllables. Short words repeat frequently."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, **options: str) -> str:
    return " ".join(generate_words(rng, count, **options))
