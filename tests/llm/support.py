"""Helpers for building small test corpora from synthetic text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.runtime import create_small_df

SYLLABLES = {
    "aa": ["ka", "ri", "to", "ma", "su", "ne", "ho", "yu"],
    "bb": ["sch", "ung", "ei", "ber", "ö", "keit", "ach", "zt"],
    "cc": ["да", "но", "ст", "ель", "ов", "ки", "при", "ж"],
}
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "no id"),
    (None, None),
    (904, "é𝄞"),
    (904, "é𝄞"),
    (904, "x"),
]

# Column names that the operators use internally, plus some that are awkward to reference.
COLLIDING_COLUMNS = [
    "key",
    "row_key",
    "_row_key",
    "results",
    "Fields",
    "count",
    "rank",
    "others",
    "start",
    "_salt",
    "a.b`c",
]


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns that test for name collisions."""
    return create_small_df(spark, rows, schema).withColumns(
        {name: F.lit("mine") for name in COLLIDING_COLUMNS}
    )


def collect_records(df: DataFrame, keeps_columns: bool = True) -> list[dict]:
    """Collect rows as dictionaries and, if ``keeps_columns``, assert that ``COLLIDING_COLUMNS`` were preserved."""
    result = df.toArrow().to_pylist()
    assert not keeps_columns or all(
        row[name] == "mine" for row in result for name in COLLIDING_COLUMNS
    )
    return result


def read_sample_table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
