"""Small inputs for the training-data operators."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir


def words(text: str | None) -> list[str]:
    """Words as the operators see them: split at space and controls 9-13, A-Z lower-cased."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, blanks, repeated rows and ids, a long text, extra columns."""
    long = " ".join(f"w{i}" for i in range(40_000))
    rows = [
        (1, "one two three four five six seven eight nine ten", "en", "a", 48, 1),
        (1, "one two three four five six seven eight nine ten", "en", "a", 48, 1),
        (2, None, None, None, None, 2),
        (3, "", "en", "b", 0, 3),
        (4, " \t\n ", "en", "b", 4, 4),
        (None, "one two three four five six seven eight nine ten", "en", None, 48, 5),
        (None, None, None, "a", None, 6),
        (5, "short text", "en", "c", 10, 7),
        (6, "Short  TEXT", "en", "c", 11, 8),
        (7, long, "en", "c", len(long), 9),
        (8, long + " tail", "en", "c", len(long) + 5, 10),
        (9, "é" * 300 + " \U0001f600 naïve", "fr", "é", 308, 11),
        (9, "same id, other text", "fr", "é", 19, 12),
    ]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint"
    ).repartition(3)
