"""Synthetic documents and reference implementations of word splitting and shingling."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import functions as F

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "_key",
        "text_hash",
        "count",
        "size",
        "draw",
        "keep",
        "version",
        "start",
        "place",
        "words",
        "tokens",
    ),
    *(
        "seed",
        "item_id",
        "node",
        "digest",
        "key",
        "value",
        "run",
        "weight",
        "family",
        "quality",
        "kept",
        "a.b",
    ),
)


class TextGenerator(random.Random):
    """Generate random texts from a vocabulary large enough to avoid accidental phrase overlap."""

    def words(self, count, vocabulary=50_000):
        return [f"w{self.randrange(vocabulary)}" for _ in range(count)]

    def text(self, count, vocabulary=50_000):
        return " ".join(self.words(count, vocabulary))

    def edited(self, text, num_edits):
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"x{self.randrange(10**9)}"
        return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples; plain texts use their index as ID."""
    rows = [
        (*row, "en", "web")[: len(row) + 2] if isinstance(row, tuple) else (n, row)
        for n, row in enumerate(rows)
    ]
    rows = [
        (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA)
    )


def with_conflicting_columns(docs):
    return docs.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def make_edge_case_rows():
    """Return rows covering nulls, empty and long texts, duplicate rows, and duplicate, negative or very large IDs."""
    generator = TextGenerator(0)
    duplicate_text = generator.text(80)
    long_text = generator.text(400_000)
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\n", "en", None),
        (4, "Één", None, "a"),
        (5, duplicate_text, "en", "b"),
        (5, duplicate_text, "en", "b"),
        (5, generator.text(70), "de", "b"),
        (None, duplicate_text, "en", "c"),
        (None, generator.text(60), "en", "c"),
        (None, None, "en", "c"),
        (-7, "𝒜 ß İ 漢字\u00a0x \x00 <|endoftext|> e\u0301", "fr", "é"),
        (2**62, duplicate_text, "en", "a"),
        (8, long_text, "en", "a"),
        (9, "x" * 5_000, "en", "b"),
        (10, "again " * 3_000, "en", "b"),
    ]


def words_of(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def get_shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
