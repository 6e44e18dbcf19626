"""Small test corpora. All text is synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "digest",
    "first",
    "size",
    "count",
    "new",
    "words",
    "component",
    "repeats",
    "a.b",
)

_VOCABULARY = [
    "".join(parts)
    for parts in product(
        ("ba", "de", "ki", "lo", "mu", "ré", "ßa", "ñu", "to"), repeat=4
    )
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, words_per_line: int = 0) -> str:
    """Generate sentences of random words. Different seeds give unrelated texts."""
    rng, parts = random.Random(str(seed)), []
    for position in range(1, n_words + 1):
        ends_line = words_per_line and position % words_per_line == 0
        punctuation = (
            "." if ends_line or position == n_words or rng.random() < 0.1 else ""
        )
        parts += [rng.choice(_VOCABULARY), punctuation, "\n" if ends_line else " "]
    return "".join(parts[:-1])


def replace_random_words(text: str, seed: object, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(words)), n_changes):
        words[position] = f"x{seed}x{position}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, blank, tiny and very long texts, duplicate rows and conflicting ids."""
    duplicate_text = generate_text("twice", 80, 10)
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\r\n", "b"),
        (9004, "Word", "b"),
        (9005, "word\n", "a"),
        (9006, "nul\0byte \u00a0 😀 İ two\u2028words", "é"),
        (9007, generate_text("long", 60_000, 40), "a"),
        (9008, "x" * 300_000, "B"),
        (9009, duplicate_text, "a"),
        (9009, duplicate_text, "a"),
        (9010, generate_text("one of two", 70, 10), "b"),
        (9010, generate_text("other of two", 70, 10), "b"),
        (None, generate_text("no id", 70, 10), None),
        (None, duplicate_text, "a"),
        (None, None, None),
    ]


def table(spark, schema: pa.Schema, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with several partitions. Trailing values omitted from a row are null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def documents(spark, rows: list[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names could conflict with internal ones, each holding its own name as a literal."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def cut(text: str | None, removed_spans: list[dict]) -> str | None:
    """Return the text with the given spans removed."""
    for span in reversed(removed_spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text
