"""Small test corpora. All text, names and numbers are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(count)
    ]


def prose(seed: int, count: int) -> str:
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's temporary columns."""
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in (*names, "_salt", "_lane", "_carried_0", "a.b")
        }
    )


def assert_conflicting_columns_preserved(row: dict, *names: str) -> None:
    assert all(
        row[name] == f"own {name}"
        for name in (*names, "_salt", "_lane", "_carried_0", "a.b")
    )
