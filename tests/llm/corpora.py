"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.struct(
    {"doc_id": pa.int64(), **dict.fromkeys(["text", "lang", "source"], pa.utf8())}
)

SYLLABLES = {
    "en": "th er on an ing tion he wh ou ly".split(),
    "de": "sch ein ung keit ach pf ü ge lich tz".split(),
    "es": "ción ado ñ que ll ez mente ja ue rr".split(),
}

# Input column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    base bits copies counts digest document found group kept key lang_pred line member node rank row
    Score size spans token_ids vector word
""".split() + ["a.b"]


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    parts, capitalize_next = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if capitalize_next else word) + separator)
        capitalize_next = "." in separator
    return "".join(parts).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, ties, and duplicate IDs and rows."""
    duplicate_row = (7, generate_prose(7, 70), "en", "web")
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n\x0b\x0c\r", "de", None),
        (4, generate_prose(4, 30_000), "en", "books"),
        (5, "x" * 40_000, None, "web"),
        (6, "😀 É é \x00   12", "es", ""),
        duplicate_row,
        duplicate_row,
        (8, duplicate_row[1], "en", "web"),
        (9, generate_prose(9, 60, "de"), "de", "web"),
        (9, generate_prose(10, 60, "de"), "de", "web"),
        (None, generate_prose(11, 80, "es"), "es", "web"),
        (None, duplicate_row[1], "en", "books"),
        (-(2**63), "two words", "en", "web"),
    ]


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with conflicting extra columns. Rows may omit language and source."""
    padded_rows = [row + ("en", "web")[len(row) - 2 :] for row in rows]
    docs_df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(padded_rows, DOCUMENT_SCHEMA))
    ).coalesce(2)
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_corpus_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a corpus using each text's list index as its document ID."""
    return make_corpus(spark, list(enumerate(texts)))


def words_of(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0
