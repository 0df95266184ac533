"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "so", "va", "ni"],
    "bb": ["zsch", "pf", "ück", "ör", "ach", "heit", "tz", "ge"],
    "cc": ["eau", "qué", "ço", "ière", "oux", "ê", "ail", "gne"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "One",
    "one",
    "İß𝒳 é\u00a0é\x00x",
    "x" * 3_000,
    "a b " * 400,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "Row_Key _row_key judgement hits more unit copies rank node score label size count kept a.b "
    "rules spans matches page host canonical block salt verdict"
).split()


def words(seed: object, n_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    return " ".join(words(seed, n_words, language))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` to ``df``, using the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
