"""Pipeline that turns raw documents into a packing plan for training sequences. Part of ``aerolag.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages but the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aerolag.llm.decontamination import drop_contaminated
from aerolag.llm.language_id import filter_by_language_score, train_language_model
from aerolag.llm.line_dedup import drop_repeated_lines
from aerolag.llm.near_dedup import drop_near_duplicates
from aerolag.llm.queries import build_packing_plan
from aerolag.llm.scratch import ScratchDir, materialize
from aerolag.llm.tables import BENCHMARK, DOCUMENTS
from aerolag.runtime import repartition_small_input


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, and drop texts that match none of its languages.

    This drops null texts, texts without letters and texts in an unknown language. Unlabelled documents are
    scored like any other. If no document has a label, all are kept.
    """
    docs = repartition_small_input(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents that become empty and recompute ``n_chars``."""
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group, the one with the lowest id. Documents without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that overlap the benchmark. If the benchmark is empty, all are kept."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and offset. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = DOCUMENTS.load(spark, sf_dir)
    with ScratchDir(spark, "corpus-stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
