"""Synthetic documents for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "É é ß 👍\x00 \x1c İ",
    "x" * 70_000,
    "\n\nsame\nsame\n \n \nsame",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    parts, starts_sentence = [], True
    for _ in range(n_words):
        word = invented_word(int(vocabulary ** rng.random()))
        separator = rng.choice([" "] * 16 + [", ", ". ", ".\n"])
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def invented_word(number: int) -> str:
    """Encode a number as a unique alphabetic word."""
    return "".join(
        ("ka", "lo", "mi", "ne", "pu", "ré", "so", "ti", "vu", "ze")[int(digit)]
        for digit in str(number)
    )


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    data = (text or "").encode()
    return re.findall(r"[^ \t-\r]+", (data.lower() if lower else data).decode())


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, clashing: str = ""
) -> DataFrame:
    """Build a `doc_id`, `text` DataFrame, with a dummy column per name in `clashing` to test name collisions."""
    df = spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id BIGINT, text STRING"
    ).coalesce(3)
    return df.withColumns({name: F.lit("in the way") for name in clashing.split()})


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}
