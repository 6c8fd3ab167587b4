"""Builders for small test document tables. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    component_id decoded disclosing file fingerprint folder group hashes host ids key lane left
    length ngrams offset own part piece positions repeats root rule score sequence_id spans start
    terms text_key toxic verdict version words
""".split()


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def random_text(seed: int, num_words: int) -> str:
    """Generate text from random syllables, including non-ASCII ones."""
    rng = random.Random(seed)
    syllables = "an be ché da el fü go hi jo ka lu mé no ño pa ri so tu vi wa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Two  WORDS\n"),
    (
        6,
        "İstanbul ΣΊΣΥΦΟΣ ﬁn e\u0301 \u00a0 \u2003x\u3000 日本語 🙂🙂 \x00 \x1c\x85 it's I'LL",
    ),
    (7, random_text(7, 300)),
    (7, random_text(7, 300)),
    (8, random_text(7, 300)),
    (-9, random_text(9, 120)),
    (None, random_text(9, 120)),
    (None, None),
    (10, "x" * 3_000),
    (2**62, random_text(11, 40_000)),
]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
