"""Small document tables, made up for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import pytest
from made_up_texts import SCHEMA, prose

@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    long_text = prose(3, 9_000)
    return [
        None, "", "  \n\t ", "word", "two words", prose(1, 120), prose(1, 120), prose(2, 300), long_text, "é" * 3_000,
        "a\x1cb c\x85d  e\n\nf <|endoftext|> g", "!!! $$$ ### " * 60, "line one here\nline one here\n \n\nend 漢字 word",
        "same five words again now " * 30,
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts above with null languages and sources, and columns whose names operators use themselves."""
    from pyspark.sql import functions as F

    rows = [(3 * i, text, (None, "en", "xx")[i % 3], (None, "web")[i % 2], 0) for i, text in enumerate(odd_texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    return table.withColumns({name: F.lit("mine") for name in ("id", "words", "fingerprint", "weight", "topic", "document", "score")})


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
