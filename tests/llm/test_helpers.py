import random

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolag.llm.banding import find_candidates, find_verified_components
from aerolag.llm.components import connected_components
from aerolag.llm.line_dedup import LineSimilarityRule
from aerolag.llm.scratch import ScratchDir
from aerolag.llm.tasks import map_groups
from aerolag.llm.words import WordSplitter
from aerolag.runtime import create_local_dataframe
from aerolag.sources import filesystem
from tests.llm.corpora import find_connected_components


@given(st.lists(st.text("abAÉé1 .\n\0中\U0001f6eb\U0010ffff"), min_size=1, max_size=6))
@settings(deadline=None, database=None, derandomize=True)
def test_word_splitter_matches_regex_and_hashes_consistently(texts):
    words = WordSplitter((r"\p{L}", r"\p{N}")).split(pa.array(["before", *texts])[1:])
    expected = [regex.findall(r"\p{L}+|\p{N}+", text.lower()) for text in texts]
    pairs = set(zip((word for matches in expected for word in matches), words.hashes))
    assert words.counts.tolist() == list(map(len, expected))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(words.hashes))


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def count_group_sizes(groups):
        yield pa.record_batch({"size": groups["key"].value_counts().field("counts")})

    df = spark.range(200).selectExpr("id % 10 AS key")
    assert (
        map_groups(df, "key", count_group_sizes, "size long").collect() == [(20,)] * 10
    )


def test_connected_components_with_long_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchDir(spark, "test") as scratch:
        actual = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), scratch
        )
        assert dict(actual.collect()) == {
            node: component for node, component in expected.items() if node != component
        }
        scratch_file = actual.inputFiles()[0]
    assert not filesystem.exists(spark, scratch_file)


def test_finds_edges_in_hot_bucket_when_hub_matches_no_member(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("aerolag.llm.banding._TILE_MEMBERS", 16)
    nodes = spark.range(200).toDF("node")
    sketches = nodes.selectExpr(
        "node",
        "if(node = 0, 9L, 1L) AS copies",
        "array(7L) AS buckets",
        "array(0L) AS digest",
    )
    texts = nodes.selectExpr("node", "if(node = 0, 'hub', string(node % 3)) AS text")
    with ScratchDir(spark, "test") as scratch:
        actual = find_verified_components(
            find_candidates(sketches, scratch), texts, LineSimilarityRule(), scratch
        )
        assert dict(actual.collect()) == {node: node % 3 or 3 for node in range(4, 200)}
