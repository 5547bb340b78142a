"""Small test corpora. All texts, keys and personal data are synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an er in on th re st ed ing tion ou ly ble ha ñé ßü".split()
# Column names the operators use internally, included to test for name collisions.
CLASHING_NAMES = (
    "_salt _range row key count size shard slot place fingerprint root text_key stratum kept n_words spans words "
    "ids score block trains hash component_id payload sha1 refers_to __marked a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "ÉCOLE İstanbul no break\x85here \x1cfs \x00nul",
    "\U0001f600\U0001f600 東京 ▁ ﻿<s> </s> <0x41> <unk>",
    "\n\nline\nline\n \n \nline\r\nline\n",
    "x" * 5000,
    " " * 77 + "indented" + " " * 33,
    "again and " * 400,
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate sentences and lines of random pseudo-words with a skewed frequency distribution."""

    def generate_word() -> str:
        word = "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        return word.capitalize() if rng.random() < 0.08 else word

    return "".join(
        generate_word() + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0]
        for _ in range(num_words)
    ).strip()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(
    texts: list, lang: str | None = "en", source: str | None = "web", first: int = 0
) -> list[tuple]:
    return [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in enumerate(texts, first)
    ]


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Return `rows` plus edge-case texts, a very long text, nulls in each column, a duplicate row and a duplicate ID."""
    rng = Random(99)
    duplicate_row = (9000, generate_text(rng, 60), "en", "web", 1)
    return [
        *rows,
        *make_document_rows([*EDGE_CASE_TEXTS, generate_text(rng, 30_000)], first=8000),
        duplicate_row,
        duplicate_row,
        (9000, generate_text(rng, 70), "en", "web", 1),
        (None, generate_text(rng, 50), "en", "web", 1),
        (None, None, None, None, None),
        (-7, generate_text(rng, 45), None, None, None),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CLASHING_NAMES
        if name not in schema.names
    )
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_columns)
