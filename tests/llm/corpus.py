"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SCHEMA = "doc_id bigint, text string, source string"


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vo be du"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Nulls in every column, empty and very long texts, duplicate rows, a duplicate ID, and special characters.
EDGE_CASE_ROWS = [
    (900, None, "web"),
    (901, "", None),
    (902, " \t\n\r\v\f ", "web"),
    (903, "one", "books"),
    (
        904,
        "Zwölf  ÄPFEL und 東京 🙂 é İΣ\r\nsecond\x00line\x1c <s> <|endoftext|> ▁ it's 42 ",
        "books",
    ),
    (905, generate_text(905, 30_000), "web"),
    (906, "x" * 20_000, "web"),
    (907, generate_text(907, 40), "web"),
    (907, generate_text(907, 40), "web"),
    (907, generate_text(908, 40), "web"),
    (None, generate_text(909, 40), None),
    (None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, SCHEMA, rows)


def make_doc_rows(texts: Iterable[str | None], source: str = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


# Names of the operators' output and intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key row doc pos rank size label score kept contaminated spans position n_words n_rows n_tokens".split(),
    *(
        "removed_lines",
        "_measures",
        "_key",
        "_cuts",
        "_digest",
        "_known",
        "_salt",
        "odd.`name",
    ),
)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
