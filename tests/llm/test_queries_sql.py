import pyarrow as pa
import pyarrow.parquet as pq

from aerolag.llm import queries, queries_sql
from tests.comparison import assert_matches_sql


def test_near_duplicate_groups_match_sql(spark, medium_dir):
    assert_matches_sql(
        queries.group_near_duplicates(spark, medium_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        medium_dir,
    )


def test_embedding_groups_match_sql_with_linear_combinations(
    spark, small_dir, tmp_path
):
    embeddings = pq.read_table(f"{small_dir}/embeddings.parquet")[
        "embedding"
    ].to_numpy()
    vectors = [*embeddings, *(embeddings[1:] + 0.48 * embeddings[:-1]), None]
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    groups = queries.group_similar_embeddings(spark, str(tmp_path))
    assert_matches_sql(groups, queries_sql.EMBEDDING_GROUPS, str(tmp_path))
    assert groups.filter("NOT kept").count() > len(embeddings) / 4
