"""DuckDB reference queries that compute near-duplicate groups by all-pairs comparison, for small tables."""

_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
split AS (SELECT id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM lowered),
words AS (SELECT id, len(list) AS n, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
           AS shingle
    FROM words WINDOW w AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)),
nodes AS MATERIALIZED (SELECT id, count(shingle) AS n FROM lowered LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.id, other FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
{_COMPONENTS_SQL}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id != b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END),
{_COMPONENTS_SQL}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""
