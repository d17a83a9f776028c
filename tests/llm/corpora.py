"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """key row digest spans size weight target taken times score n_tokens ids kept
    stratum content node component count start block n_words n_shingles toxic quality""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\v\f",
    "one",
    "  blanks  around\r\n and\u00a0within\u2003 \x1c\x85 ",
    "ÉCOLE école e\u0301cole \u0301 ΣΑΣ İ ß 漢字 😀😀 \x00 \ufeff",
    "it's I'LL we'd <|endoftext|> <|ENDOFTEXT|>x<|startoftext|> 12,345.67 a, b. c,, d.,",
    "z" * 5000,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 15) -> str:
    """Generate text from random words. Texts with different seeds share almost no n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aehilnorst", k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text on a single line, with `n_edits` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, plus colliding columns."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    extra_columns = {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES}
    return (
        create_df(spark, DOCUMENT_COLUMNS, full_rows)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with unusual and very long texts, duplicate texts, rows and IDs, and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        generate_text(2, 70),
        generate_text(2, 70),
    ]
    duplicates = [
        (100, generate_text(3, 70)),
        (100, generate_text(3, 70)),
        (101, "a b"),
        (101, "z " + generate_text(4, 70)),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, generate_text(5, 70)),
        (102, generate_text(6, 70), None, None),
    ]


def get_text_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null ID to the text that cross-document operators use: the last in sort order."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))
