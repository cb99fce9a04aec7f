"""Synthetic text and DataFrame builders for the corpus operator tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = (
    "an be cor da el fi gur ho in ja kel lo mi nor o pa qui ra so tu ün vé".split()
)

# Disable broadcast joins so that small test tables use the join strategies meant for large ones.
NO_BROADCAST_CONF = {
    "spark.stintwise.maxBroadcastKeys": 0,
    "spark.stintwise.maxBroadcastRows": 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces   and a tail  ",
    "line\nbreaks\r\n\n\tand\x0btabs\x1c\x85\xa0\u2028\u3000wide",
    "I'll say it's WE'RE 'd 12345 3.14 ½",
    "naïve café e\u0301 \u0301 ΣΑΣ İ ﬁ",
    "日本語のテキスト 한국어 🙂👩\u200d👩\u200d👧 \U0010ffff",
    "\ufeffnul\x00byte ▁marker▁▁ <s> </s> <unk> <0x41> a<|endoftext|>b <|ENDOFTEXT|>",
    "a" * 3001,
    " " * 700 + "x" + "-=" * 400 + "\n" * 50,
]


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null ids and texts, unusual and very long texts, and duplicate rows and ids."""
    texts = [None, *EDGE_CASE_TEXTS, generate_prose(1, 60_000)]
    duplicate_row = (90, generate_prose(2, 30))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (90, generate_prose(3, 30)),
        (None, generate_prose(4, 30)),
        (None, None),
    ]


def sort_null_safe(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)
