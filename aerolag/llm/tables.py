"""Corpus table definitions and helpers for the document ID and text columns that operators read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from aerolag.operators.columns import require_columns
from aerolag.sources.tables import Table

DOCUMENTS = Table(
    "documents", StructType().add("doc_id", LongType()).add("text", StringType())
)
BENCHMARK = Table(
    "benchmark", StructType().add("item_id", LongType()).add("text", StringType())
)
PAGES = Table(
    "pages",
    StructType()
    .add("page_id", LongType())
    .add("url", StringType())
    .add("html", StringType()),
)
EMBEDDINGS = Table(
    "embeddings",
    StructType().add("vec_id", LongType()).add("embedding", ArrayType(DoubleType())),
)

MAX_ID = 2**63 - 1
DOC_KEY_COLUMNS = ["place", "version"]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the ID and text columns, replacing null text with an empty string.

    Other columns are dropped to avoid name collisions with intermediate columns.
    """
    require_columns(docs, [id_column, "text"], "The table of texts")
    return docs.select(col(id_column).cast("long"), text_or_empty().alias("text"))


def doc_key_exprs() -> list[Column]:
    """Return a composite key that orders and identifies documents even when IDs are null or duplicated.

    ``place`` is the ID, with nulls sorted last. ``version`` is a hash of the text, so rows with the
    same ID and text count as one document.
    """
    sort_key = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return [sort_key.alias("place"), F.hash(text_or_empty()).alias("version")]
