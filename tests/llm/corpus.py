"""Small synthetic corpora for testing the text operators."""

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import functions as F

from tests.helpers import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "key",
    "doc",
    "row",
    "hash",
    "size",
    "block",
    "kept",
    "score",
    "dropped",
    "stays",
    "excerpt",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def generate_text(seed, num_words, syllables="ta re on mi lus ka the en"):
    """Generate random words of one to four syllables, so that short words repeat frequently."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    Doc(-1, None, None, None),
    Doc(-2, ""),
    Doc(-3, " \t\n\x0b\x0c\r "),
    Doc(-4, "One"),
    Doc(
        -5,
        "ÉTÉ été\N{NO-BREAK SPACE}İstanbul \x1c \x00 \x01 😀 漢字\N{LINE SEPARATOR}x",
        "fr",
        "é",
    ),
    Doc(-6, "x" * 5000 + " " + "y" * 33 + " " + "y" * 32),
    Doc(-7, generate_text("long", 30_000)),
    Doc(-8, generate_text("repeated", 30)),
    Doc(-8, generate_text("repeated", 30)),
    Doc(-8, generate_text("same id", 30), source=None),
    Doc(None, generate_text("no id", 30)),
    Doc(None, None),
    Doc(2**63 - 1, "a b\n\nA B\n"),
]


def documents(spark, docs, partitions=3):
    """Create a DataFrame from `docs` with an extra column for each name in `CONFLICTING_COLUMNS`."""
    docs_df = create_df(spark, docs, SCHEMA).coalesce(partitions)
    return docs_df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_document_rows(docs):
    """Convert `docs` to tuples matching the rows that `documents` produces."""
    return [(*doc, *(f"own {name}" for name in CONFLICTING_COLUMNS)) for doc in docs]


def uses_python_worker(df):
    return re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
