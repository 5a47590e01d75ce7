import itertools
import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aerolag.errors import InputError
from aerolag.llm import language_id
from aerolag.llm.language_id import (
    viterbi_decode,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from aerolag.llm.queries import predict_languages
from aerolag.runtime import create_local_dataframe
from tests.llm.corpora import documents

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na",
    "lo": "lor lem mor sel ven na",
    "ру": "да ни ро ве ст",
}


def generate_language_text(language: str, n: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            generate_language_text(language, 400 if language == "lo" else 200, 9),
            language,
        )
        for language in SYLLABLES
    ]
    return create_local_dataframe(
        spark,
        [*rows, (None, "ka"), ("123", "digits"), ("zzz", None)],
        "text string, lang string",
    )


def test_viterbi_score_matches_brute_force():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 7, 40)
    scores = rng.normal(size=(3, counts.sum()))
    scores[2, ::4] = -np.inf
    labels = viterbi_decode(scores, counts, 0.8)
    for doc_scores, decoded in zip(
        np.split(scores, counts.cumsum(), axis=1), np.split(labels, counts.cumsum())
    ):
        paths = np.array(
            [decoded, *itertools.product(range(3), repeat=len(decoded))], int
        )
        totals = doc_scores[paths, np.arange(len(decoded))].sum(axis=1) - 0.8 * (
            paths[:, 1:] != paths[:, :-1]
        ).sum(axis=1)
        assert totals[0] == pytest.approx(totals.max())


def test_identifies_spans_in_mixed_language_and_edge_case_texts(spark, labelled):
    ka = generate_language_text("ka", 8)
    lo = generate_language_text("lo", 20)
    ru = generate_language_text("ру", 1)
    texts = [
        f"\U0001f6eb {ka}, {lo} {ru}",
        f"{lo} {generate_language_text('ka', 1)} {lo}",
        ka.upper(),
        generate_language_text("ka", 20_000),
        "中文",
    ]
    texts += [None, "", "12 + 3"]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "'old' AS lang_pred")
    model = train_language_model(labelled)
    mixed, loan_word, uppercase, long_doc, unknown_lang, *no_letters = sorted(
        identify_languages(docs, model).collect()
    )

    assert [(texts[0][start:end], lang) for start, end, lang in mixed.spans] == [
        (ka, "ka"),
        (lo, "lo"),
        (ru, "ру"),
    ]
    assert mixed.lang_pred == "lo" and 0.6 < mixed.score < 0.9
    assert loan_word.spans == [(0, len(texts[1]), "lo")]
    assert (
        (uppercase.lang_pred, uppercase.score)
        == (long_doc.lang_pred, long_doc.score)
        == ("ka", pytest.approx(1))
    )
    assert unknown_lang[-3:] == ("lo", 0, [(0, 2, "und")])
    assert [row[-3:] for row in no_letters] == [("und", 0, [])] * 3
    assert sorted(
        row.doc_id
        for row in filter_by_language_score(docs.union(docs), model).collect()
    ) == [0, 0, 1, 1, 2, 2, 3, 3]


def test_model_without_labels_predicts_undetermined_and_keeps_all_rows(spark, labelled):
    model = train_language_model(labelled.where("lang IS NULL"))
    docs = documents(spark, [(None, "words")])
    assert identify_languages(docs, model).first()[-3:] == ("und", 0, [(0, 5, "und")])
    assert filter_by_language_score(docs, model).count() == 1


def test_rejects_too_many_languages(labelled):
    with pytest.raises(InputError, match="more than 2"):
        train_language_model(labelled, max_languages=2)


def test_held_out_accuracy(spark, medium_dir):
    result = (
        predict_languages(spark, medium_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
    assert len(result) == 1_000 and result.score.between(0, 1).all()


def test_feature_counting_uses_bounded_memory_on_large_batch():
    def count_features(n_texts: int) -> np.ndarray:
        batch = pa.record_batch(
            {
                "lang": ["ka"] * n_texts,
                "text": [generate_language_text("ka", 300)] * n_texts,
            }
        )
        return next(language_id._count_features([batch]))["n"].to_numpy()

    single_counts = count_features(1)
    tracemalloc.start()
    try:
        batch_counts = count_features(2_000)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40e6 and (batch_counts == 2_000 * single_counts).all()
