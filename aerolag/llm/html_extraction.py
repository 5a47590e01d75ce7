"""Extract the main text of web pages using minimum-cut labelling.

A linear classifier scores each text block with the log-odds of being content, which become the
capacity of its source or sink edge. Blocks that are adjacent, or close in the element tree, are
connected by edges whose capacity is the penalty for labelling them differently. The minimum cut is
then the lowest-cost labelling of the whole page: a standalone link inside an article is kept, while
a long line inside a menu is dropped. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aerolag.llm.html_blocks import HEADING_TAGS, Block, Element, parse_page
from aerolag.llm.min_cut import min_cut_source_side
from aerolag.llm.tasks import Batches, map_batches, apply_text_udf

# Tags that hold article text but are never the article container.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

_LONG_BLOCK_CHARS = 400
_CAPACITY_PER_NAT = 1000


class BlockFeatures(NamedTuple):
    """Classifier features of a block, each in [0, 1]. Also used to hold the classifier's weights."""

    bias: float
    length: float
    link_share: float
    in_furniture: float
    in_article: float
    in_content_markup: float
    beside_marked_article: float
    is_paragraph: float
    is_title: float


@dataclass(frozen=True)
class ExtractionCosts:
    """Classifier weights and penalties for labelling related blocks differently, all in nats.

    The defaults are hand-tuned for use without training data; ``fit_costs`` learns the weights from labelled pages.
    """

    weights: BlockFeatures = BlockFeatures(
        bias=-2.5,
        length=1.5,
        link_share=-5.0,
        in_furniture=-12.0,
        in_article=4.5,
        in_content_markup=0.5,
        beside_marked_article=-1.5,
        is_paragraph=0.8,
        is_title=5.0,
    )
    adjacent: float = 0.4
    siblings: float = 0.8
    cousins: float = 0.2


def extract_main_text(
    pages: DataFrame, costs: ExtractionCosts = ExtractionCosts()
) -> DataFrame:
    """Replace the ``html`` column with ``text``: the article's blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Pages that are null,
    empty or have no content produce an empty string. Rows are processed independently, without
    truncation or deduplication. Other columns pass through; an existing ``text`` column is overwritten.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        decoded = (
            html.decode(errors="replace")
            for html in documents.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [extract_page_text(html, costs) for html in decoded], pa.string()
        )

    return pages.withColumn(
        "text", apply_text_udf(col("html"), extract_batch, "string")
    ).drop("html")


def fit_costs(labelled_df: DataFrame, reg_param: float = 1e-3) -> ExtractionCosts:
    """Fit the classifier by logistic regression on all blocks, using each page's ``text`` as ground truth."""

    def build_examples(batches: Batches) -> Batches:
        for page in (page for batch in batches for page in batch.to_pylist()):
            elements, blocks = parse_page(page["html"])
            if blocks:
                article_lines = set(page["text"].split("\n"))
                features = [
                    list(map(float, values))
                    for values in _extract_block_features(elements, blocks)
                ]
                yield pa.record_batch(
                    {
                        "label": [int(block.text in article_lines) for block in blocks],
                        "features": features,
                    }
                )

    training_df = map_batches(
        labelled_df.select("html", "text").dropna(),
        build_examples,
        "label long, features array<double>",
    )
    classifier = LogisticRegression(
        regParam=reg_param, standardization=False, family="binomial"
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    return ExtractionCosts(
        BlockFeatures(model.intercept, *model.coefficients.toArray()[1:].tolist())
    )


def extract_page_text(html: str, costs: ExtractionCosts = ExtractionCosts()) -> str:
    elements, blocks = parse_page(html)
    log_odds = (
        sum(map(operator.mul, costs.weights, features))
        for features in _extract_block_features(elements, blocks)
    )
    content_indices = min_cut_source_side(
        list(map(_nats_to_capacity, log_odds)), _smoothness_edges(blocks, costs)
    )
    return "\n".join(blocks[index].text for index in sorted(content_indices))


def _nats_to_capacity(nats: float) -> int:
    return round(nats * _CAPACITY_PER_NAT)


def _smoothness_edges(
    blocks: Sequence[Block], costs: ExtractionCosts
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous one, and to the last with the same parent (or else grandparent)."""
    adjacent_capacity, sibling_capacity, cousin_capacity = map(
        _nats_to_capacity, (costs.adjacent, costs.siblings, costs.cousins)
    )
    last_child, last_grandchild = {}, {}
    for index, block in enumerate(blocks):
        parent = block.box.parent
        if index:
            yield index - 1, index, adjacent_capacity
        if parent in last_child:
            yield last_child[parent], index, sibling_capacity
        elif parent.parent in last_grandchild:
            yield last_grandchild[parent.parent], index, cousin_capacity
        last_child[parent] = last_grandchild[parent.parent] = index


def _extract_block_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> Iterator[BlockFeatures]:
    boilerplate = _with_descendants(elements, _find_boilerplate(elements, blocks))
    content_markup = (
        _with_descendants(
            elements, {element for element in elements if element.looks_like_content}
        )
        - boilerplate
    )
    container = _find_article_container(
        elements,
        [block for block in blocks if block.box not in boilerplate],
        content_markup,
    )
    article = _with_descendants(elements, {container})
    has_title = any(element.tag == "h1" for element in article)
    is_article_marked = has_title or container in content_markup
    for block in blocks:
        element = block.box
        is_headline = (
            element.tag == "h1" and element in article and container in content_markup
        )
        yield BlockFeatures(
            bias=1,
            length=min(len(block.text) / _LONG_BLOCK_CHARS, 1),
            link_share=block.link_share,
            in_furniture=not is_headline
            and (element in boilerplate or block.furniture_share > 0.8),
            in_article=element in article,
            in_content_markup=element in content_markup,
            beside_marked_article=is_article_marked and element not in article,
            is_paragraph=element.tag == "p",
            is_title=element.tag == "h1" and (element in article or not has_title),
        )


def _find_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Return the elements marked as boilerplate, excluding page wrappers such as ``<div class="with-sidebar">``."""
    text_lengths = Counter()
    landmarks = {element for element in elements if element.tag in ("h1", "main")}
    for block in blocks:
        if block.box.tag not in HEADING_TAGS:
            text_lengths[block.box] += _non_link_text_length(block)
    for element in elements[:0:-1]:
        text_lengths[element.parent] += text_lengths[element]
        if element in landmarks:
            landmarks.add(element.parent)
    wrappers = {
        element
        for element in landmarks
        if element.tag == "article"
        or text_lengths[element] > text_lengths[elements[0]] / 2
    }
    return {
        element
        for element in elements
        if element.looks_like_furniture
        and (element.tag in ("header", "nav") or element not in wrappers)
    }


def _find_article_container(
    elements: Sequence[Element], blocks: Sequence[Block], content_markup: set[Element]
) -> Element:
    """Return the element with the most non-link text of its own, boosting text after a title or in content markup.

    The result expands to the enclosing ``<article>``, or to the parent if it is one of several similar sections.
    """
    text_lengths, titled_containers = Counter(), set()
    for prev_block, block in zip([None, *blocks], blocks):
        container = block.box
        while container.tag in TEXT_TAGS:
            container = container.parent
        text_lengths[container] += _non_link_text_length(block)
        if prev_block and prev_block.box.tag == "h1" and block.link_share < 0.5:
            titled_containers.add(container)
    best = max(
        text_lengths,
        key=lambda el: text_lengths[el]
        * 8 ** ((el in titled_containers) + (el in content_markup)),
        default=elements[0],
    )
    ancestor = best
    while ancestor is not elements[0]:
        if ancestor.tag == "article":
            return ancestor
        ancestor = ancestor.parent
    similar_sections = [
        el
        for el in text_lengths
        if (el.parent, el.tag, el.names) == (best.parent, best.tag, best.names)
    ]
    has_title = any(
        block.box.tag == "h1" and block.box.parent is best for block in blocks
    )
    return best.parent if len(similar_sections) > 1 and not has_title else best


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _with_descendants(elements: Sequence[Element], roots: set[Element]) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result
