"""CLI for the corpus operators. Each command reads one Parquet table and writes another, so they can be chained."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aerolag.errors import JobError
from aerolag.llm.decontamination import drop_contaminated
from aerolag.llm.embedding_dedup import VectorSimilarityRule, embedding_groups
from aerolag.llm.html_extraction import extract_main_text
from aerolag.llm.language_id import identify_languages, train_language_model
from aerolag.llm.line_dedup import drop_repeated_lines
from aerolag.llm.lm_scoring import score_documents, train_masked_model
from aerolag.llm.near_dedup import drop_near_duplicates
from aerolag.llm.packing import assemble_sequences, pack_pieces
from aerolag.llm.queries import SEQUENCE_TOKENS
from aerolag.llm.sharding import DEFAULT_SHARD_BYTES, write_shards
from aerolag.llm.substring_dedup import remove_repeated_substrings
from aerolag.llm.tokenizing import tokenize_into_pieces
from aerolag.operators.columns import require_columns
from aerolag.runtime import build_session, repartition_small_input
from aerolag.sources.filesystem import hadoop_path
from aerolag.sources.output import store

log = logging.getLogger(__name__)

_DOCUMENT_COLUMNS = ("doc_id", "text")


def _extract(pages: DataFrame, args: Arguments) -> None:
    """Extract the main text of each web page and rename page_id to doc_id."""
    store(
        extract_main_text(pages.drop("doc_id")).withColumnRenamed("page_id", "doc_id"),
        args.output,
    )


def _identify(docs: DataFrame, args: Arguments) -> None:
    """Add each document's language, with a score and labelled spans."""
    model = train_language_model(_select_training_rows(docs, args, ["text", "lang"]))
    store(identify_languages(docs, model), args.output)


def _score(docs: DataFrame, args: Arguments) -> None:
    """Add each document's pseudo-likelihood and pseudo-perplexity."""
    store(
        score_documents(
            docs, train_masked_model(_select_training_rows(docs, args, ["text"]))
        ),
        args.output,
    )


def _dedupe_lines(docs: DataFrame, args: Arguments) -> None:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left empty."""
    store(drop_repeated_lines(docs), args.output)


def _dedupe_documents(docs: DataFrame, args: Arguments) -> None:
    """Keep the first of each group of near-duplicate documents."""
    store(drop_near_duplicates(docs), args.output)


def _dedupe_passages(docs: DataFrame, args: Arguments) -> None:
    """Deduplicate long passages, keeping the first occurrence, and write doc_id and text."""
    deduped_df = remove_repeated_substrings(docs, args.min_bytes, whole_characters=True)
    store(deduped_df.selectExpr("doc_id", "string(kept) AS text"), args.output)


def _group_embeddings(vectors: DataFrame, args: Arguments) -> None:
    """Assign each vector to a near-duplicate group and flag the one to keep."""
    store(embedding_groups(vectors, VectorSimilarityRule(args.cosine)), args.output)


def _decontaminate(docs: DataFrame, args: Arguments) -> None:
    """Drop the documents that overlap a benchmark."""
    store(
        drop_contaminated(docs, docs.sparkSession.read.parquet(args.benchmark)),
        args.output,
    )


def _pack(docs: DataFrame, args: Arguments) -> None:
    """Tokenize the documents and write them as packed training sequences."""
    pieces = tokenize_into_pieces(docs, args.tokenizer, args.tokens, args.end_id)
    store(assemble_sequences(pack_pieces(pieces, args.tokens)), args.output)


def _shard(docs: DataFrame, args: Arguments) -> None:
    """Write the documents as shards of bounded size."""
    write_shards(docs, args.output, args.max_bytes)


def _select_training_rows(
    docs: DataFrame, args: Arguments, columns: Sequence[str]
) -> DataFrame:
    training_df = (
        repartition_small_input(docs.sparkSession.read.parquet(args.learn_from))
        if args.learn_from
        else docs
    )
    require_columns(training_df, columns, "The table to learn from")
    return training_df


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aerolag.llm", description="Prepare text corpora on Spark, table to table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, columns: Sequence[str] = _DOCUMENT_COLUMNS
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, columns=columns)
        subparser.add_argument("input", help=f"Parquet table with {', '.join(columns)}")
        subparser.add_argument("output")
        return subparser

    add_command("extract", _extract, ("page_id", "html"))
    for subparser in (add_command("identify", _identify), add_command("score", _score)):
        subparser.add_argument(
            "--learn-from",
            metavar="TABLE",
            help="train on this table instead of the input",
        )
    add_command("dedupe-lines", _dedupe_lines)
    add_command("dedupe-documents", _dedupe_documents)
    passages = add_command("dedupe-passages", _dedupe_passages)
    passages.add_argument(
        "--min-bytes", type=int, default=100, help="shortest passage that counts"
    )
    embeddings = add_command(
        "group-embeddings", _group_embeddings, ("vec_id", "embedding")
    )
    embeddings.add_argument(
        "--cosine",
        type=float,
        default=VectorSimilarityRule.threshold,
        help="least cosine of a link",
    )
    decontaminate = add_command("decontaminate", _decontaminate)
    decontaminate.add_argument(
        "--benchmark", required=True, help="Parquet table with item_id, text"
    )
    pack = add_command("pack", _pack)
    pack.add_argument(
        "--tokenizer", required=True, help="JSON file for the tokenizers library"
    )
    pack.add_argument(
        "--end-id", type=int, required=True, help="token id that follows each document"
    )
    pack.add_argument(
        "--tokens", type=int, default=SEQUENCE_TOKENS, help="most tokens in a sequence"
    )
    shard = add_command("shard", _shard)
    shard.add_argument(
        "--max-bytes",
        type=int,
        default=DEFAULT_SHARD_BYTES,
        help="most bytes of text in a file",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    input_paths = filter(
        None, map(vars(args).get, ("input", "learn_from", "benchmark"))
    )
    if any(
        _qualify_path(spark, path).startswith(_qualify_path(spark, args.output))
        for path in input_paths
    ):
        parser.error("the output would replace a table that the command reads")
    try:
        input_df = spark.read.parquet(args.input)
        require_columns(input_df, args.columns, args.input)
        args.action(repartition_small_input(input_df), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, location = hadoop_path(spark, path)
    return f"{file_system.makeQualified(location).toString()}/"
