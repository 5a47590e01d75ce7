import itertools
import random

import numpy as np
import pytest

from aerolag.llm.near_dedup import (
    DocumentSimilarityRule,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_similarity_sketches,
)
from tests.llm.corpora import (
    documents,
    meets_jaccard_threshold,
    find_connected_components,
    generate_text,
    read_texts,
    replace_words,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


@pytest.mark.parametrize("size", [3, 30, 3_000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**64, size=(200, size * 4 // 3), dtype=np.uint64
    )
    parts = elements[:, :size], elements[:, -size:]
    left, right = (
        compute_similarity_sketches(part.ravel(), np.full(200, size), 128)
        for part in parts
    )
    estimates = (left == right).mean(axis=1)
    assert left.max() < 2**64 - 1
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.01)
        and estimates.std() < 1.15 * (0.25 / 128) ** 0.5
    )


def test_sketch_is_independent_of_batch_and_element_order():
    elements = np.random.default_rng(0).integers(2**64, size=505, dtype=np.uint64)
    batch_sketches = compute_similarity_sketches(elements, np.array([500, 0, 5]), 64)
    np.testing.assert_array_equal(
        batch_sketches[2],
        compute_similarity_sketches(elements[:-6:-1], np.array([5]), 64)[0],
    )


def test_lsh_banding_has_low_false_negative_rate_at_threshold():
    banding = DocumentSimilarityRule().banding
    assert (1 - 0.75**banding.rows) ** banding.bands < 0.0001


def test_groups_match_brute_force(spark, small_dir):
    rng = random.Random(0)
    base_text = generate_text(1, 120)
    shared_prefix = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    texts = [None, "", " \t\n", " \t\n", "One two", "one\x0bTWO ", "one two three"]
    texts += ["É", "é", "a\xa0b", "a b", "a " * 99]
    texts += [
        replace_words(base_text, *rng.sample(range(120), rng.randint(0, 5)))
        for _ in range(120)
    ] + [base_text] * 50
    texts += [f"{shared_prefix} {generate_text(seed, 25)}" for seed in range(10, 70)]
    texts += [
        " ".join(words(4, 400)[start : start + 74]) for start in range(0, 200, 10)
    ]
    texts += [
        generate_text(5, 104),
        generate_text(5, 79),
        generate_text(6, 104),
        generate_text(6, 78),
        long_text,
        replace_words(long_text, 29_990),
    ]
    rows = [*enumerate(texts, start=1_000), *read_texts(small_dir)]
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = (
        pair
        for pair in itertools.combinations(shingle_sets, 2)
        if meets_jaccard_threshold(*map(shingle_sets.get, pair), 75)
    )
    components = find_connected_components(shingle_sets, edges)
    expected = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]
    assert sorted(near_duplicate_groups(documents(spark, rows)).collect()) == expected


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    base_text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, base_text),
        (5, base_text),
        (5, other_text),
        (None, base_text),
        (9, replace_words(base_text, 50)),
        (None, "alone"),
        (7, None),
    ]
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted((row[:2] for row in deduped.collect()), key=repr) == sorted(
        [*rows[1:3], *rows[5:]], key=repr
    )
