"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame operations.

Each distinct line gets a MinHash signature of its character shingles. Lines that share an LSH band
are verified against their full shingle sets, union-find merges the verified pairs into connected
components, and the earliest line of each component is kept. Lines and shingles are identified by
64-bit hashes, so a line's text is shuffled only if the line is a candidate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    lit,
    ltrim,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from aerolag.llm.banding import (
    COORDINATES_PER_WORD,
    Banding,
    find_candidates,
    find_verified_components,
)
from aerolag.llm.scratch import ScratchDir, materialize
from aerolag.llm.tables import DOC_KEY_COLUMNS, doc_key_exprs, select_id_and_text
from aerolag.operators.lookup import lookup_join

_SHINGLES_PER_ROW = 16

# 2**64 / golden ratio. Its multiples are evenly spread, so a short line's coordinates pick different shingles.
_MASK_STEP = 0x9E3779B97F4A7C15

# UTF-32 is fixed-width, so a shingle can be sliced by offset; UTF-8 would need a scan from the start.
_CHARACTER_BYTES = 4


@dataclass(frozen=True)
class RingBanding(Banding):
    """Overlapping LSH bands over a circular signature, with one band starting at each coordinate.

    Each coordinate costs one comparison per character of the corpus. The offsets in ``marks`` have
    distinct pairwise distances, so two bands share at most one coordinate and miss almost independently.
    This matches the recall of disjoint bands with half the coordinates.
    """

    marks: tuple[int, ...] = (0, 1, 4, 6, 15, 25)

    @property
    def coordinates(self) -> int:
        return self.bands

    def band(self, start: int) -> list[int]:
        return [
            (start + offset) % self.coordinates for offset in self.marks[: self.rows]
        ]


@dataclass(frozen=True)
class LineSimilarityRule:
    """Match lines whose sets of ``shingle_chars``-character shingles meet the Jaccard threshold in ``banding``.

    A shorter line is a single shingle. Matching is case- and whitespace-sensitive. The default bands
    have 99.2% recall for pairs at exactly 80% similarity, and 99.98% at 90%.
    """

    shingle_chars: int = 7
    banding: RingBanding = RingBanding(percent=80, bands=17, rows=4)

    def shingle_hashes(self, texts: DataFrame) -> DataFrame:
        return texts.selectExpr(
            "node", f"array_distinct({_shingles_sql('text', self)}) AS shingles"
        )

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return pairs that meet the threshold. Array lengths bound the set sizes, which often avoids the union."""
        percent = self.banding.percent
        left_sql = _shingles_sql("text", self)
        right_sql = _shingles_sql("other_text", self)
        shingled = pairs.selectExpr(
            "node", "other", f"{left_sql} AS ours", f"{right_sql} AS theirs"
        )
        meets_threshold = f"""
            CASE WHEN 100L * common >= {percent}L * (size(ours) + size(theirs) - common) THEN true
                 WHEN 100L * common < {percent}L * size(array_distinct(ours)) THEN false
                 ELSE 100L * common >= {percent}L * size(array_union(ours, theirs)) END"""
        with_overlap = shingled.withColumn(
            "common", _pushdown_barrier(size(array_intersect("ours", "theirs")))
        )
        return with_overlap.filter(meets_threshold).select("node", "other")


def dedupe_lines(
    docs: DataFrame, rule: LineSimilarityRule = LineSimilarityRule()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``removed`` line numbers.

    Lines are split on ``\\n`` and numbered from 0. Each connected component of similar lines keeps the
    line with the lowest ``doc_id``, then the lowest line number; null ids sort last. Blank lines are always
    kept, and a null text stays null and has no lines. Rows with the same id and text are treated as one
    document and get the same result. Other columns are ignored.
    """
    return _with_deduplicated_text(docs.select("doc_id", "text"), rule).selectExpr(
        "row.doc_id",
        "text",
        "coalesce(array_size(lines), 0) AS n_lines",
        "coalesce(removed, array()) AS removed",
    )


def drop_repeated_lines(
    docs: DataFrame, rule: LineSimilarityRule = LineSimilarityRule()
) -> DataFrame:
    """Apply ``dedupe_lines`` to ``text``, keeping all columns. Documents that become blank are dropped."""
    deduped = _with_deduplicated_text(docs, rule).withColumn(
        "text", _pushdown_barrier(col("text"))
    )
    deduped = deduped.filter(col("removed").isNull() | _is_non_blank())
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(docs: DataFrame, rule: LineSimilarityRule) -> DataFrame:
    keyed_docs = docs.select(struct("*").alias("row"), *doc_key_exprs())
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return (
        lookup_join(keyed_docs, _find_duplicate_lines(docs, rule), DOC_KEY_COLUMNS)
        .withColumn("lines", split("row.text", "\n"))
        .withColumn(
            "text", coalesce(array_join(expr(kept_lines_sql), "\n"), "row.text")
        )
    )


def _find_duplicate_lines(docs: DataFrame, rule: LineSimilarityRule) -> DataFrame:
    """Return the line numbers to remove for each document that has duplicate lines."""
    lines = (
        select_id_and_text(docs)
        .select(*doc_key_exprs(), "text")
        .select(
            *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "text")
        )
        .filter(_is_non_blank())
        .withColumn("node", xxhash64("text"))
    )
    with ScratchDir(docs.sparkSession, "line-dedup") as scratch:
        sketches = scratch.store(_compute_minhash_sketches(lines, rule))
        candidates = find_candidates(sketches, scratch)
        # A second scan locates exact duplicates and LSH candidates, keeping the text only for candidates.
        flags = candidates.nodes.selectExpr("node", "true AS is_candidate")
        lookup = scratch.store(
            flags.join(
                sketches.filter("copies > 1").select("node", "copies"), "node", "full"
            )
        )
        matched = lookup_join(
            lines,
            lookup.fillna(1, "copies"),
            ["node"],
            how="inner",
            fact_counts="copies",
        )
        matched = scratch.store(
            matched.drop("copies").withColumn(
                "text", when(col("is_candidate"), col("text"))
            )
        )
        components = find_verified_components(
            candidates, matched.filter("is_candidate"), rule, scratch
        )

        labelled = matched.join(components, "node", "left")
        position = struct(*DOC_KEY_COLUMNS, "number").alias("position")
        labelled = scratch.store(
            labelled.select(coalesce("component", "node").alias("component"), position)
        )
        earliest = labelled.groupBy("component").agg(
            F.min("position").alias("first"), count("*").alias("size")
        )
        earliest = scratch.store(earliest.filter("size > 1").drop("size"))
        duplicates = (
            labelled.join(earliest, "component")
            .filter("position != first")
            .select("position.*")
        )
        removed = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
            sort_array(collect_set("number")).alias("removed")
        )
        return materialize(removed, "removed-lines")


def _compute_minhash_sketches(lines: DataFrame, rule: LineSimilarityRule) -> DataFrame:
    """Sketch each distinct line. Coordinate ``j`` is the minimum of its shingle hashes, each XORed with mask ``j``.

    Higher-order functions would be interpreted. Exploding into rows of a few shingles and aggregating
    uses codegen instead, and the partial aggregate also merges identical lines before the shuffle.
    """
    banding = rule.banding
    shingle_bytes = rule.shingle_chars * _CHARACTER_BYTES
    hash_exprs, min_exprs = {}, {}
    for offset in range(_SHINGLES_PER_ROW):
        shingle = f"substring(characters, least(start + {offset * _CHARACTER_BYTES}, last), {shingle_bytes})"
        hash_exprs[f"shingle_{offset}"] = f"xxhash64({shingle})"
    for coordinate in range(banding.coordinates):
        mask = (coordinate + 1) * _MASK_STEP % 2**64 - 2**63
        min_exprs[f"min_{coordinate}"] = (
            f"min(least({', '.join(f'{name} ^ {mask}L' for name in hash_exprs)}))"
        )
    min_cols = list(min_exprs)
    buckets = ", ".join(
        f"xxhash64({', '.join(min_cols[i] for i in banding.band(j))})"
        for j in range(banding.bands)
    )
    digest = ", ".join(
        " | ".join(
            f"shiftleft({name} & 3, {2 * slot})" for slot, name in enumerate(word_cols)
        )
        for word_cols in batched(min_cols, COORDINATES_PER_WORD)
    )
    return (
        lines.selectExpr(
            "node", f"coalesce({_encode_utf32_sql('text')}, X'') AS characters"
        )
        .selectExpr("*", f"{_last_shingle_start_sql('characters', rule)} AS last")
        .selectExpr(
            "*",
            f"explode(sequence(1, last, {_SHINGLES_PER_ROW * _CHARACTER_BYTES})) AS start",
        )
        .selectExpr(
            "node", "start", *(f"{sql} AS {name}" for name, sql in hash_exprs.items())
        )
        .groupBy("node")
        .agg(
            expr("count_if(start = 1) AS copies"),
            *(expr(sql).alias(name) for name, sql in min_exprs.items()),
        )
        .selectExpr(
            "node",
            "copies",
            f"array({buckets}) AS buckets",
            f"array({digest}) AS digest",
        )
    )


def _pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in an explode to block predicate pushdown, which would evaluate the expression again."""
    return explode_outer(array(column))


def _is_non_blank() -> Column:
    return ltrim("text", lit(" \t\n\v\f\r")) != ""


def _shingles_sql(text_col: str, rule: LineSimilarityRule) -> str:
    """Build the SQL for a line's shingle hashes.

    The one-element ``transform`` binds the encoded line once; Spark would otherwise copy it for every shingle.
    """
    starts = f"sequence(1, {_last_shingle_start_sql('line', rule)}, {_CHARACTER_BYTES})"
    shingles = f"transform({starts}, at -> xxhash64(substring(line, at, {rule.shingle_chars * _CHARACTER_BYTES})))"
    return f"transform(array({_encode_utf32_sql(text_col)}), line -> {shingles})[0]"


def _encode_utf32_sql(text_col: str) -> str:
    return f"encode({text_col}, 'UTF-32')"


def _last_shingle_start_sql(encoded_col: str, rule: LineSimilarityRule) -> str:
    return f"greatest(length({encoded_col}) - {rule.shingle_chars * _CHARACTER_BYTES - 1}, 1)"
