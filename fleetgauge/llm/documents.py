"""Document keys and helpers for joining findings back to documents.

Operators that compare documents shuffle only keys and digests. The text is shuffled at most once,
when the findings are joined back.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ("doc_key", "text_hash")

_NULL_ID_SENTINEL = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def key_values() -> list[Column]:
    """Return the two non-null expressions of the composite document key, which sorts by id."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)),
        F.xxhash64("text"),
    ]


def key_columns() -> list[Column]:
    """Return `key_values` aliased to the names in `DOC_KEY_COLUMNS`."""
    return [value.alias(name) for name, value in zip(DOC_KEY_COLUMNS, key_values())]


def doc_id_from_key() -> Column:
    """Recover `doc_id` from the document key, mapping the sentinel back to null."""
    return F.nullif(F.col("doc_key"), F.lit(_NULL_ID_SENTINEL)).alias("doc_id")


def assign_fold(salt: str, num_folds: int) -> Column:
    """Assign each document a deterministic fold. Different salts give independent splits."""
    return F.pmod(
        F.xxhash64(F.lit(salt), F.col("doc_id").cast("long")), F.lit(num_folds)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `findings` to `docs` and add the columns returned by `build_columns`.

    `findings` must have at most one row per document key. `build_columns` receives that row as a
    struct, which is null for unmatched documents.
    """
    struct_name = unique_column_name(docs, "finding")
    return (
        _join_on_doc_key(docs, findings, struct_name, "left")
        .withColumns(build_columns(F.col(struct_name)))
        .drop(struct_name)
    )


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in `findings`."""
    return _join_on_doc_key(
        docs,
        findings.select(*DOC_KEY_COLUMNS),
        unique_column_name(docs, "finding"),
        "left_anti",
    )


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean `label` per doc_id, dropping null labels, null ids and conflicts."""
    label = F.col(column).cast("boolean")
    label_ranges = labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("other")
    )
    return label_ranges.filter("doc_id IS NOT NULL AND label = other").drop("other")


def _join_on_doc_key(
    docs: DataFrame, findings: DataFrame, struct_name: str, how: str
) -> DataFrame:
    join_conditions = [
        value == F.col(struct_name)[field]
        for field, value in zip(DOC_KEY_COLUMNS, key_values())
    ]
    return docs.join(
        findings.select(F.struct("*").alias(struct_name)), join_conditions, how
    )
