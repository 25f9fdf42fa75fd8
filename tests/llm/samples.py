"""Builders for small document DataFrames. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "_computed _finding _lines _gone _copy _cutoffs doc_key text_hash label count fold stratum "
    "first line number size start language a.b"
).split()


def random_text(seed: int, num_words: int = 80) -> str:
    """Generate a text of random words. Texts with different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprst", k=6)) for _ in range(num_words)
    )


LONG_TEXT = "\n".join(random_text(seed, 50) for seed in range(10_000, 18_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "One"),
    (5, "naïve 😀 日本語   x\x00y\r\n<|endoftext|> it's 12,345.\n\n  end "),
    (6, random_text(6)),
    (6, random_text(6)),
    (6, random_text(7)),
    (None, random_text(8)),
    (None, None),
    (-9, LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a three-partition documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    ids, texts, langs = list(zip(*((*row, None)[:3] for row in rows))) or [[], [], []]
    columns = {
        "doc_id": (ids, "int64"),
        "text": (texts, "string"),
        "lang": (langs, "string"),
    }
    table = pa.table(
        {name: pa.array(*array_args) for name, array_args in columns.items()}
    )
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    extra_columns |= dict.fromkeys(CONFLICTING_COLUMNS * clashing, F.lit("mine"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and huge texts, duplicate rows and IDs, and conflicting columns."""
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a labels DataFrame from (doc_id, quality, toxic) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that the conflicting columns from `edge_case_documents` are unchanged."""
    values = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert values == [("mine",) * len(CONFLICTING_COLUMNS)]


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of `text`."""
    return hashlib.sha256(text.encode()).hexdigest()
