"""Language identification for texts that may mix languages.

A word is a run of letters in a single script, and its candidates are the languages written in that
script. Each candidate gets a naive Bayes score from the word, its letters and its character trigrams.
Viterbi decoding then finds the best label sequence for the text, penalizing each language switch.

Training counts features in a single pass over the labelled text. Inference is a single pass with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from aerolag.errors import InputError
from aerolag.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from aerolag.llm.tables import text_or_empty
from aerolag.llm.tasks import (
    Batches,
    map_batches,
    run_bounds,
    apply_text_udf,
    iter_text_slices,
)
from aerolag.llm.words import WordSplitter, WordBatch

UNDETERMINED = "und"

# Unicode scripts that the model distinguishes. Letters from any other script share one fallback class.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()

# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02

_SCRIPT_SPLITTER = WordSplitter(
    (*(rf"[\p{{L}}&&\p{{Script={script}}}]" for script in SCRIPTS), r"\p{L}")
)
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_N_COUNTS = _N_FEATURES + len(_SCRIPT_SPLITTER.kinds)
_SMOOTHING_WEIGHT = 0.01

# Decoding is vectorized across the texts in a slice, so it benefits from larger slices than training does.
_SLICE_BYTES = 900_000

# Cap on the evidence, in nats, from one word, or from every _WORD_LETTERS letters in scripts without spaces.
_WORD_EVIDENCE, _WORD_LETTERS = 8.0, 12


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` by descending training volume, with ``log_shares[language, feature]`` and ``uses[language, script]``."""

    languages: Sequence[str]
    log_shares: np.ndarray
    uses: np.ndarray


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null. Rows are not deduplicated.

    The model takes half a megabyte per language regardless of corpus size, so ``max_languages`` bounds
    the data collected and broadcast. Raises ``InputError`` if there are more distinct labels than that.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise InputError(f"The column lang has more than {max_languages} values")
    partial_counts = map_batches(
        labelled_df, _count_features, "lang string, feature int, n double"
    )
    by_language = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            collect_list(struct("feature", "n")).alias("counts"),
            F.sum("n").alias("total"),
        )
        .toArrow()
        .sort_by([("total", "descending"), ("lang", "ascending")])
    )
    counts = np.zeros((len(by_language), _N_COUNTS))
    for row, sparse_counts in zip(counts, by_language["counts"]):
        features, n = sparse_counts.values.flatten()
        row[features.to_numpy()] = n.to_numpy()
    features, scripts = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_N_FEATURES])
    )
    log_probs = np.log(features + _SMOOTHING_WEIGHT / _N_FEATURES).astype(np.float32)
    return LanguageModel(
        by_language["lang"].to_pylist(), log_probs, scripts >= MIN_SCRIPT_SHARE
    )


def predict_language(
    text: Column, model: LanguageModel, switch_penalty: float = 10.0
) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``spans``, computed over each full text.

    ``spans`` lists ``(start, end, lang)`` as zero-based, end-exclusive code point offsets; words in a
    script that no language uses are labelled ``und``. ``lang_pred`` is the trained language covering
    the most letters, with ties going to the one with more training data. ``score`` is the fraction of
    letters it covers times its probability on those letters. The result is ``und`` with a score of 0
    if the text is null or has no letters, or if the model has no languages.
    """
    model_broadcast = SparkSession.active().sparkContext.broadcast(model)
    result_type = "struct<lang_pred string, score double, spans array<struct<start long, end long, lang string>>>"
    slice_bytes = _SLICE_BYTES // max(1, len(model.languages) // 16)
    return apply_text_udf(
        text,
        lambda texts: _identify_batch(texts, model_broadcast.value, switch_penalty),
        result_type,
        slice_bytes,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add the three fields of ``predict_language`` as columns, overwriting existing columns of the same name."""
    prediction = predict_language(col("text"), model, switch_penalty)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Keep the rows whose ``score`` is at least ``min_score``, or all rows if the model has no languages."""
    return (
        docs.filter(predict_language(col("text"), model)["score"] >= min_score)
        if model.languages
        else docs
    )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi label of each word, given ``scores[label, word]`` for concatenated texts of ``word_counts`` words.

    Decoding is vectorized across texts by packing the words in position order, longest text first.
    """
    ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    positions = concat_ranges(0, word_counts)
    step_starts = lengths_to_offsets(np.bincount(positions))
    packed_indices = step_starts[positions] + np.repeat(ranks, word_counts)
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    steps = list(pairwise(pairwise(step_starts.tolist())))

    for (prev_start, _), (start, end) in steps:
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )

    labels = path_scores.argmax(axis=0)
    column_indices = np.arange(len(packed_indices))
    is_within_penalty = path_scores >= path_scores.max(axis=0) - switch_penalty
    ambiguous_cumsum = lengths_to_offsets(is_within_penalty.sum(axis=0) > 1)
    for (prev_start, _), (start, end) in reversed(steps):
        prev_slice = slice(prev_start, prev_start + end - start)
        if ambiguous_cumsum[prev_slice.stop] > ambiguous_cumsum[prev_start]:
            next_labels = labels[start:end]
            np.copyto(
                labels[prev_slice],
                next_labels,
                where=is_within_penalty[next_labels, column_indices[prev_slice]],
            )
    return labels[packed_indices]


def _factorize_words(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning the index of one occurrence per distinct word and every word's code."""
    encoded = pa.array(words.hashes).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes


def _extract_word_features(
    words: WordBatch, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed word, letter and character trigram features of the words at ``indices``."""
    lengths = words.ends[indices] - words.starts[indices]
    letters = words.characters.take(
        concat_ranges(words.starts[indices], lengths)
    ).astype(np.uint64)
    offsets = lengths_to_offsets(lengths)
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[offsets[:-1]] = next_letters[offsets[1:] - 1] = ord(" ")
    keys = (
        words.hashes[indices],
        letters,
        (prev_letters * GOLDEN_GAMMA + letters) * GOLDEN_GAMMA + next_letters,
    )
    return tuple(
        (key * GOLDEN_GAMMA >> (64 - _FEATURE_BITS)).view(np.int64) for key in keys
    )


def _count_features(batches: Batches) -> Batches:
    """Yield one task's partial counts per language: the feature counts, followed by letter counts per script."""
    totals = defaultdict(lambda: np.zeros(_N_COUNTS))
    for batch in batches:
        for language in batch["lang"].unique():
            for rows in iter_text_slices(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = _SCRIPT_SPLITTER.split(rows["text"])
                unique_indices, codes = _factorize_words(words)
                word_freqs = np.bincount(codes)
                lengths = words.ends[unique_indices] - words.starts[unique_indices]
                letter_freqs = np.repeat(word_freqs, lengths)
                scripts = words.kinds[unique_indices].astype(np.int64) + _N_FEATURES
                weighted_keys = zip(
                    (*_extract_word_features(words, unique_indices), scripts),
                    (word_freqs, letter_freqs, letter_freqs, word_freqs * lengths),
                )
                totals[language.as_py()] += sum(
                    np.bincount(keys, weights, _N_COUNTS)
                    for keys, weights in weighted_keys
                )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )


def _score_words(
    words: WordBatch, model: LanguageModel, candidates: np.ndarray
) -> np.ndarray:
    """Return ``scores[candidate, word]``, with 0 for the best language and -inf for those ruled out by script."""
    unique_indices, codes = _factorize_words(words)
    lengths = words.ends[unique_indices] - words.starts[unique_indices]
    word_features, letters, trigrams = _extract_word_features(words, unique_indices)
    word_offsets = lengths_to_offsets(lengths)[:-1]
    scores = np.empty((len(candidates), len(unique_indices)), np.float32)
    for row, log_probs in zip(
        scores, (model.log_shares[language] for language in candidates)
    ):
        row[:] = (
            log_probs.take(word_features)
            + np.add.reduceat(
                log_probs.take(letters) + log_probs.take(trigrams), word_offsets
            )
            / 2
        )
    is_script_allowed = (model.uses | ~model.uses.any(axis=0))[candidates][
        :, words.kinds[unique_indices]
    ]
    scores -= np.where(is_script_allowed, scores, -np.inf).max(axis=0)
    min_scores = -_WORD_EVIDENCE * np.maximum(
        lengths / _WORD_LETTERS, 1, dtype=np.float32
    )
    return np.where(is_script_allowed, np.maximum(scores, min_scores), -np.inf).take(
        codes, axis=1
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    words = _SCRIPT_SPLITTER.split(texts)
    n_texts = len(texts)
    row_indices = words.owners
    lengths = words.ends - words.starts
    # Always include the language with the most training data, as the fallback for text in unknown scripts.
    is_candidate = model.uses[:, np.flatnonzero(np.bincount(words.kinds))].any(axis=1)
    is_candidate[:1] = True
    candidates = np.flatnonzero(is_candidate)
    und_label = len(candidates)
    label_names = pa.array(
        [*(model.languages[language] for language in candidates), UNDETERMINED]
    )
    labels = np.full(len(row_indices), und_label)
    predictions = np.full(n_texts, und_label)
    confidence = np.zeros(n_texts)

    if und_label and len(row_indices):
        scores = _score_words(words, model, candidates)
        is_known_script = model.uses.any(axis=0)[words.kinds]
        labels = np.where(
            is_known_script,
            viterbi_decode(scores, words.counts, switch_penalty),
            und_label,
        )
        letter_counts = np.bincount(
            row_indices * len(label_names) + labels, lengths, n_texts * len(label_names)
        ).reshape(n_texts, -1)
        predictions = np.where(
            words.counts > 0, letter_counts[:, :-1].argmax(axis=1), und_label
        )
        matching_words = np.flatnonzero(labels == predictions[row_indices])
        log_likelihoods = np.array(
            [
                np.bincount(row_indices[matching_words], row[matching_words], n_texts)
                for row in scores
            ]
        )
        probability = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(
            axis=0
        )
        confidence = (
            probability
            * letter_counts[:, :-1].max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1)
        )

    bounds = run_bounds(row_indices * len(label_names) + labels)
    first_words = bounds[:-1]
    last_words = bounds[1:] - 1
    text_offsets = words.text_starts[row_indices[first_words]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words] - text_offsets,
            words.ends[last_words] - text_offsets,
            label_names.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(predictions),
            confidence,
            list_array(spans, np.bincount(row_indices[first_words], minlength=n_texts)),
        ],
        ["lang_pred", "score", "spans"],
    )
