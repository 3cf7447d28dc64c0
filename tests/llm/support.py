"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_arrow_table, create_df

COLUMNS = {"doc_id": "bigint", "text": "string"}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """spans matches n_words kept digest node label count row start end length document found verdict it task
    bucket seed score counted passages own cut_text cut_id its_id quality good item_id""".split()
SYLLABLES = "ba do ki lu me no pa ri su te ön é".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of one to four syllables, so that short words repeat but long n-grams do not."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, step: int, start: int = 0, prefix: str = "x") -> str:
    """Replace every ``step``-th word, beginning at ``start``, with ``prefix`` followed by the word's index."""
    words = text.split(" ")
    words[start::step] = [
        f"{prefix}{index}" for index in range(start, len(words), step)
    ]
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "Éa İß \u00a0 😀\u2003x\x00y\x1c z"),
    (905, generate_text(905, 60)),
    (905, generate_text(905, 60)),
    (906, generate_text(906, 60)),
    (906, generate_text(907, 60)),
    (None, generate_text(908, 60)),
    (None, None),
    (-(2**63), "one"),
    (909, generate_text(909, 200_000)),
    (910, "w" * 30_000),
]


def create_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return (
        create_df(spark, COLUMNS, rows)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def collect_filtered_rows(df: DataFrame) -> list[tuple]:
    """Collect the ids and texts from a filter's output, asserting that the other columns are unchanged."""
    assert df.columns == [*COLUMNS, *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:2] for row in rows]


def write_corpus(
    folder: Path,
    documents: list[tuple],
    labels: list[tuple] = (),
    benchmark: list[tuple] = (),
) -> str:
    """Write the documents, labels and benchmark tables to ``folder`` as Parquet and return its path."""
    document_rows = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in documents
    ]
    columns = {**COLUMNS, "lang": "string", "source": "string", "n_chars": "bigint"}
    pq.write_table(
        create_arrow_table(columns, document_rows), folder / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table({"doc_id": "bigint", "quality": "int"}, labels),
        folder / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table({"item_id": "bigint", "text": "string"}, benchmark),
        folder / "benchmark.parquet",
    )
    return str(folder)


def read_rows(folder: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as tuples."""
    return [
        tuple(row.values())[:2]
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    """Split text into words with a regex, as a pure-Python reference implementation."""
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


def reference_token_ids(text: str | None) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and return its token ids."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
