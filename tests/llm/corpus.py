"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.sql import create_small_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for their own columns and lambda variables.
CLASHING_NAMES = (
    "block body bucket carried cell col count first id join_salt kept line lines n node numbers"
    " piece places pos root row_key shape size slot text_key text_group words"
).split()


def prose(seed: int, n_words: int, per_line: int = 0) -> str:
    """Generate words of three to eight random letters, making accidental repetition unlikely."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    step = per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def document(
    doc_id: int | None, text: str | None, lang: str | None = "en", source="web"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, ties and duplicates."""
    return [
        document(900, None),
        document(901, ""),
        document(902, " \t\r\n\v\f "),
        document(903, "One"),
        document(904, "ÄÖÜ İstanbul\u00a0naïve 日本語 😀\u2028x\x1fy\x00z", None, None),
        document(905, prose(905, 150_000, per_line=9)),
        document(906, "x" * 200_000),
        document(907, prose(907, 80)),
        document(907, prose(907, 80)),
        document(907, prose(908, 80)),
        document(None, prose(909, 80)),
        document(None, None, None, None),
    ]


def documents(spark, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENTS).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [f"'mine' AS {name}" for name in CLASHING_NAMES]
    return rows.selectExpr("*", *extra_columns, "map('a', 1) AS `odd.name`")
