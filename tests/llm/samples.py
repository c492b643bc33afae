"""Small sample corpora. All texts, hosts and pages in these tests are synthetic."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key node size before text_hash host path digest score taken sections count _row _tie a.b".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "İstanbul ß ÉCOLE\u00a0x\u2003 y\u0085 z ×, ÷.",
    "日本語のテキスト 📞📞 done",
    "it's  a\n\n\ntest 'll ... 12.5% <|endoftext|>, \x00 end \n",
    "x" * 20_000,
)


def make_df(spark: SparkSession, schema: str, rows=()) -> DataFrame:
    """Create a DataFrame from tuples in ``schema`` order, filling missing trailing values with null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zu", "an", "ör", "is")
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (20, 2, 2, 1))[0] for word in words
    ).rstrip()


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids
