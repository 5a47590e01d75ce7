from collections import Counter

from pyspark.sql.functions import xxhash64

from aerolag.llm.queries import shard_documents
from aerolag.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, generate_text, read_texts

SHARD_SIZE_LIMIT = 2_000
ROWS = [
    *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(1_000)),
    (1_000, "é" * SHARD_SIZE_LIMIT),
    (None, None),
]


def size(text: str | None) -> int:
    return len((text or "").encode())


def compute_expected_shards(rows: list, prefix: str = "") -> dict:
    if len(rows) <= 1 or sum(size(row.text) for row in rows) <= SHARD_SIZE_LIMIT:
        return {row.doc_id: int(f"1{prefix}", 2) for row in rows}
    zeros, ones = (
        [row for row in rows if f"{row.key % 2**64:064b}"[len(prefix)] == bit]
        for bit in "01"
    )
    return compute_expected_shards(zeros, prefix + "0") | compute_expected_shards(
        ones, prefix + "1"
    )


def test_shards_match_recursive_reference_and_only_split_as_corpus_grows(spark):
    docs = documents(spark, ROWS)
    expected = compute_expected_shards(
        docs.select("doc_id", "text", xxhash64("doc_id").alias("key")).collect()
    )
    assert (
        dict(
            assign_shards(docs, SHARD_SIZE_LIMIT).select("doc_id", "shard_id").collect()
        )
        == expected
    )
    subset_shards = assign_shards(
        docs.filter("doc_id < 800"), SHARD_SIZE_LIMIT
    ).collect()
    assert all(
        bin(expected[row.doc_id]).startswith(bin(row.shard_id)) for row in subset_shards
    )


def test_write_shards_preserves_rows_and_respects_size_limit_with_hot_key(
    spark, tmp_path, as_if_huge
):
    docs = documents(
        spark,
        ROWS[:100] + [(7_000, generate_text(1, 30))] * 60 + [(7_001, "twice")] * 2,
    )
    shards = write_shards(
        docs.selectExpr("*", "'old' AS shard_id"),
        f"{tmp_path}/shards",
        SHARD_SIZE_LIMIT,
    ).collect()
    sizes = sum((Counter({row.shard_id: size(row.text)}) for row in shards), Counter())
    assert sorted(row[:-1] for row in shards) == sorted(docs.collect())
    assert max(sizes.values()) <= SHARD_SIZE_LIMIT
    assert len({row.shard_id for row in shards if row.doc_id == 7_001}) == 1
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(
        {row.shard_id for row in shards}
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/shards").isEmpty()


def test_small_corpus_produces_single_shard(spark, small_dir):
    expected = [
        (doc_id, 1, "", size(text)) for doc_id, text in sorted(read_texts(small_dir))
    ]
    assert sorted(shard_documents(spark, small_dir).collect()) == expected
