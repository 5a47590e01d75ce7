"""Document scoring by masked pseudo-likelihood, using a network trained on the corpus itself.

Each token is predicted from its left and right context, and a document's score is the sum of those
conditional log-probabilities; see Salazar et al., "Masked Language Model Scoring" (ACL 2020). A token
is a lowercased run of letters and digits, or of other non-whitespace characters.

Token counts and training cover all documents. Training runs in stages, each on a subset of them: every
task runs Adagrad over its partition from the broadcast parameters, and Spark averages the results.

The network's inputs and outputs are token classes. Each frequent token has its own class, and rare tokens
are bucketed by count into one class per power of two. A token's probability is its class probability times
its relative frequency within the class. The full token counts stay in a table and are joined to each text
as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from aerolag.llm.arrays import parent_indices
from aerolag.llm.scratch import ScratchDir, materialize
from aerolag.llm.tables import text_or_empty
from aerolag.llm.tasks import Batches, map_batches, map_slices, iter_text_slices
from aerolag.llm.window_network import BOUNDARY_ID, NetworkShape, WindowNetwork
from aerolag.llm.words import WordSplitter
from aerolag.operators.lookup import lookup_join

UNKNOWN_ID = BOUNDARY_ID + 1

_TOKEN_SPLITTER = WordSplitter((r"[\p{L}\p{M}\p{N}]", r"\S"))
# Reserves probability mass for out-of-vocabulary tokens, with a count below that of any corpus token.
_UNKNOWN_PSEUDOCOUNT = 0.5
_COUNT_SLICE_BYTES = 1_800_000
_PARAMETERS_PER_BLOCK = 512
_FIRST_BATCH = 128
_BATCH_GROWTH = 32
_LARGEST_BATCH = 2048
_INPUT_EXPRESSIONS = (
    "coalesce(string(row.text), '') AS text",
    "rare_tokens",
    "rare_counts",
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each epoch reads every document once, split into ``stages`` subsets.

    ``vocabulary`` is the number of network ids. It does not limit distinct tokens, because rare tokens share ids.
    """

    vocabulary: int = 2**16
    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    stages: int = 3
    learning_rate: float = 0.08
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-id mapping: ``UNKNOWN_ID``, then the rare-token classes, then the frequent ``tokens`` (hashes).

    ``floors`` holds the lower count bound of each rare-token class, and ``counts`` the occurrences of each id.
    """

    tokens: pd.Index
    floors: np.ndarray
    counts: np.ndarray

    def encode(self, batch: pa.RecordBatch, radius: int) -> tuple[np.ndarray, ...]:
        """Return the token ids, each token's probability within its class, and the number of tokens per text.

        Each text is padded with ``radius`` boundary ids on both sides.
        """
        words = _TOKEN_SPLITTER.split(batch["text"])
        hashes = words.hashes.view(np.int64)
        ids = np.full(len(hashes) + radius * (len(batch) + 1), BOUNDARY_ID)
        positions = np.arange(len(hashes)) + radius * (words.owners + 1)
        ranks = self.tokens.get_indexer(hashes)
        ids[positions] = ranks + UNKNOWN_ID + len(self.floors) + 1

        rare_idx = np.flatnonzero(ranks < 0)
        rare_counts = _lookup_rare_counts(batch, hashes[rare_idx])
        in_class_probs = np.ones(len(ids))
        class_ids = UNKNOWN_ID + np.searchsorted(self.floors, rare_counts, "right")
        ids[positions[rare_idx]], in_class_probs[positions[rare_idx]] = (
            class_ids,
            rare_counts / self.counts[class_ids],
        )
        return ids, in_class_probs, words.counts


@dataclass(frozen=True)
class Predictor:
    """The part of a model that is broadcast to every task."""

    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``token_counts`` has one (``token``, ``n``) row per distinct token in the corpus."""

    predictor: Predictor
    token_counts: DataFrame


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train on the ``text`` column. Null and empty texts contribute nothing, and duplicate rows each count.

    Update order depends on partitioning, so repartitioning the same rows gives slightly different weights.
    """
    token_counts = materialize(_count_tokens(docs), "token-counts")
    vocabulary = _build_vocabulary(token_counts, config.vocabulary)
    with ScratchDir(docs.sparkSession, "rare-counts") as scratch:
        docs_with_counts = _with_rare_counts(
            docs, vocabulary, token_counts, scratch.store
        )
        return MaskedModel(
            _train_predictor(docs_with_counts, vocabulary, config), token_counts
        )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``, replacing existing columns with those names.

    The log-likelihood is in nats, and 0 for a null or empty text. Lower perplexity means a more typical text;
    it is null for a text with no tokens. Identical texts get identical scores.
    """
    return _with_scores(
        _with_rare_counts(docs, model.predictor.vocabulary, model.token_counts),
        model.predictor,
    )


def train_and_score(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on ``docs`` and score them as ``score_documents`` does, joining the token counts only once."""
    with ScratchDir(docs.sparkSession, "token-counts") as scratch:
        token_counts = scratch.store(_count_tokens(docs))
        vocabulary = _build_vocabulary(token_counts, config.vocabulary)
        docs_with_counts = _with_rare_counts(docs, vocabulary, token_counts)
    return _with_scores(
        docs_with_counts, _train_predictor(docs_with_counts, vocabulary, config)
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, counts = np.unique(
            _TOKEN_SPLITTER.split(batch["text"]).hashes.view(np.int64),
            return_counts=True,
        )
        return pa.record_batch({"token": tokens, "n": counts})

    partial_counts = map_slices(
        docs.select(text_or_empty().alias("text")),
        count_slice,
        "token long, n long",
        _COUNT_SLICE_BYTES,
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _build_vocabulary(token_counts: DataFrame, size: int) -> Vocabulary:
    """Bucket all tokens into classes by count, then assign the remaining ids to the most frequent tokens."""
    floor = expr("shiftleft(1L, length(bin(n)) - 1)").alias("floor")
    classes = (
        token_counts.groupBy(floor)
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("floor")
    )
    floors = classes["floor"].to_numpy()
    totals = classes["n"].to_numpy().copy()
    frequent = (
        token_counts.orderBy(desc("n"), "token")
        .limit(max(size - UNKNOWN_ID - len(floors) - 1, 0))
        .toArrow()
    )
    frequent_counts = frequent["n"].to_numpy()
    np.subtract.at(
        totals, np.searchsorted(floors, frequent_counts, "right") - 1, frequent_counts
    )
    counts_by_id = np.concatenate(
        ([0, _UNKNOWN_PSEUDOCOUNT], totals[totals > 0], frequent_counts)
    )
    return Vocabulary(
        pd.Index(frequent["token"].to_numpy()), floors[totals > 0], counts_by_id
    )


def _with_rare_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    token_counts: DataFrame,
    store: Callable[[DataFrame], DataFrame] = lambda df: materialize(df, "rare-counts"),
) -> DataFrame:
    """Return each ``row`` with a join ``key`` and its text's ``rare_tokens`` and ``rare_counts``.

    Both arrays are null if the text has no rare token that occurs in the corpus.
    The key is a hash of the text. Collisions are harmless: the texts just receive some unused counts.
    Both lookup tables grow with the corpus, so neither is broadcast.
    """
    frequent_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def extract_rare_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _TOKEN_SPLITTER.split(batch["text"])
        hashes = words.hashes.view(np.int64)
        rare_idx = np.flatnonzero(frequent_bc.value.get_indexer(hashes) < 0)
        return pa.record_batch(
            {
                "key": batch["key"].take(words.owners[rare_idx]),
                "token": hashes[rare_idx],
            }
        )

    key = xxhash64(text_or_empty()).alias("key")
    with ScratchDir(docs.sparkSession, "rare-tokens") as scratch:
        texts = docs.select(key, text_or_empty().alias("text"))
        rare_tokens = scratch.store(
            map_slices(texts, extract_rare_tokens, "key long, token long")
        )
        matched = lookup_join(
            rare_tokens, token_counts, ["token"], how="inner", small=False
        ).distinct()
        # Each join task sees few tokens of any one text, so partial aggregation before the shuffle does not pay off.
        grouped = (
            matched.repartition("key")
            .groupBy("key")
            .agg(collect_list(struct("token", "n")).alias("rare"))
        )
        counts_by_text = store(
            grouped.selectExpr(
                "key", "rare.token AS rare_tokens", "rare.n AS rare_counts"
            )
        )
    frequent_bc.unpersist()
    return lookup_join(
        docs.select(struct("*").alias("row"), key), counts_by_text, ["key"], small=False
    )


def _lookup_rare_counts(batch: pa.RecordBatch, hashes: np.ndarray) -> np.ndarray:
    """Return the corpus count of each rare token in ``hashes``, or the pseudocount if the token is unknown."""
    tokens, first_idx = np.unique(
        batch["rare_tokens"].flatten().to_numpy(), return_index=True
    )
    counts = np.append(
        batch["rare_counts"].flatten().to_numpy()[first_idx], _UNKNOWN_PSEUDOCOUNT
    )
    return counts[pd.Index(tokens).get_indexer(hashes)]


def _train_predictor(
    docs_with_counts: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> Predictor:
    network = WindowNetwork(vocabulary.counts, config.shape)
    parameters = network.initial_parameters(config.seed)
    grad_sq_sums = np.full_like(parameters, 1e-6)
    for epoch in range(config.epochs):
        stage_id = pmod(xxhash64(lit(config.seed + epoch), "key"), config.stages)
        for stage in range(config.stages):
            predictor = Predictor(vocabulary, network, parameters)
            stage_texts = docs_with_counts.where(stage_id == stage).selectExpr(
                *_INPUT_EXPRESSIONS
            )
            parameters, grad_sq_sums = _train_stage(
                stage_texts, predictor, grad_sq_sums, config.learning_rate
            )
    return Predictor(vocabulary, network, parameters)


def _train_stage(
    texts: DataFrame, predictor: Predictor, grad_sq_sums: np.ndarray, lr: float
) -> tuple[np.ndarray, ...]:
    """Run Adagrad per partition and return the token-weighted mean of the parameters and squared-gradient sums."""
    state_bc = texts.sparkSession.sparkContext.broadcast((predictor, grad_sq_sums))

    def train_partition(batches: Batches) -> Batches:
        initial_model, initial_sq_sums = state_bc.value
        state = np.stack((initial_model.parameters, initial_sq_sums))
        n_tokens = 0
        radius = initial_model.network.shape.radius
        # Start with small batches so a small partition gets enough updates; large batches are cheaper per token.
        batch_sizes = (
            min(size, _LARGEST_BATCH) for size in count(_FIRST_BATCH, _BATCH_GROWTH)
        )
        for batch in iter_text_slices(batches):
            ids, _, lengths = initial_model.vocabulary.encode(batch, radius)
            n_tokens += lengths.sum()
            for batch_ids in _iter_context_batches(ids, radius, batch_sizes):
                gradient = initial_model.network.gradient(state[0], batch_ids)
                state[1] += gradient * gradient
                state[0] -= lr * gradient / np.sqrt(state[1])
        if n_tokens:
            blocks = np.array_split(
                state.ravel().astype(float), state.size // _PARAMETERS_PER_BLOCK + 1
            )
            weights = np.full(len(blocks), float(n_tokens))
            yield pa.record_batch(
                {
                    "block": np.arange(len(blocks)),
                    "weight": weights,
                    "state": pa.array(blocks),
                }
            )

    mean = Summarizer.mean(array_to_vector("state"), col("weight"))
    task_states = map_batches(
        texts, train_partition, "block long, weight double, state array<double>"
    )
    averaged = (
        task_states.groupBy("block")
        .agg(vector_to_array(mean, "float32").alias("state"))
        .toArrow()
        .sort_by("block")
    )
    state_bc.unpersist()
    if not len(averaged):
        return predictor.parameters, grad_sq_sums
    return tuple(averaged["state"].combine_chunks().flatten().to_numpy().reshape(2, -1))


def _iter_context_batches(
    ids: np.ndarray, radius: int, batch_sizes: Iterator[int]
) -> Iterator[np.ndarray]:
    """Yield consecutive batches of token ids, each with ``radius`` ids of context on both sides."""
    start = 0
    while start < len(ids) - 2 * radius:
        size = next(batch_sizes)
        yield ids[start : start + size + 2 * radius]
        start += size


def _with_scores(docs_with_counts: DataFrame, predictor: Predictor) -> DataFrame:
    predictor_bc = docs_with_counts.sparkSession.sparkContext.broadcast(predictor)

    def score_texts(
        texts: pa.Array, rare_tokens: pa.Array, rare_counts: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "rare_tokens": rare_tokens, "rare_counts": rare_counts}
        )
        return pa.concat_arrays(
            [
                _score_batch(chunk, predictor_bc.value)
                for chunk in iter_text_slices([batch])
            ]
        )

    score = arrow_udf(score_texts, "struct<n_tokens long, log_likelihood double>")(
        *map(expr, _INPUT_EXPRESSIONS)
    )
    row = col("row")
    for name in ("n_tokens", "log_likelihood"):
        row = row.withField(name, col("score")[name])
    scored = (
        docs_with_counts.select("row", score.alias("score"))
        .select(row.alias("row"))
        .select("row.*")
    )
    return scored.withColumn(
        "pseudo_perplexity", expr("exp(try_divide(-log_likelihood, n_tokens))")
    )


def _score_batch(batch: pa.RecordBatch, predictor: Predictor) -> pa.Array:
    radius = predictor.network.shape.radius
    ids, in_class_probs, lengths = predictor.vocabulary.encode(batch, radius)
    log_probs = np.log(in_class_probs)
    for start, batch_ids in zip(
        count(radius, _LARGEST_BATCH),
        _iter_context_batches(ids, radius, repeat(_LARGEST_BATCH)),
    ):
        log_probs[
            start : start + len(batch_ids) - 2 * radius
        ] += predictor.network.log_probabilities(predictor.parameters, batch_ids)
    log_likelihoods = np.bincount(
        parent_indices(lengths + radius), log_probs[radius:], len(batch)
    )
    return pa.StructArray.from_arrays(
        [lengths, log_likelihoods], ["n_tokens", "log_likelihood"]
    )
