"""Builders for small test corpora. All generated words are synthetic."""

import random
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq

from aerolag.runtime import create_local_dataframe

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "row place version node bucket component first count hash start number lines removed depth slot".split()


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(n)
    ]


def generate_text(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(spark, rows: Iterable[tuple], id_column: str = "doc_id"):
    """Build a three-partition DataFrame of ``(id, text)`` rows, with extra columns to expose name collisions."""
    df = create_local_dataframe(
        spark, rows, f"{id_column} long, text string"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]),
    )


def read_texts(data_dir: str, table_name: str = "documents") -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using a simple union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def meets_jaccard_threshold(left: set, right: set, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )
