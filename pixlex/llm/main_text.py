"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Article paragraphs share a tag path with high text and punctuation density, while menus, teasers and notices have
low-density paths. Pages are processed independently, so there is no shuffle and no skew from large hosts.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from pixlex.llm.page_blocks import (
    BOILERPLATE_TAGS,
    BOILERPLATE_NAME_PATTERN,
    HEADING_TAGS,
    PROSE_TAGS,
    TextBlock,
    PageParser,
    TagPath,
)
from pixlex.llm.tables import text_or_empty

PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# Smoothing weight for a parent or child container. Paths in the same container get full weight.
NEIGHBOUR_WEIGHT = 0.4
# Score multiplier for paths marked up as the article, applied again if the headline is in the same container.
ARTICLE_MARKUP_WEIGHT = 3.0
MAX_LINK_DENSITY = 0.6


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace ``html`` with the article's ``text`` and ``n_chars``, overwriting existing columns with those names.

    A path is content if its smoothed score is at least ``threshold`` times the page's highest. Content blocks are joined
    with spaces in page order, with character references decoded and whitespace collapsed. Every input row, including
    duplicates, yields one output row. Null, empty and boilerplate-only pages yield empty text. Pages are never truncated.
    """

    @arrow_udf("string")
    def extract_article(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (main_text(html.as_py(), threshold) for html in batch),
                pa.string(),
                size=len(batch),
            )

    extracted = pages.withColumn("text", extract_article(text_or_empty("html")))
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    page = PageParser(html)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[block.path].append(block)
    weights = _compute_path_weights(page.paths, blocks_by_path)
    containers = _find_containers(page.paths)
    headline_containers = {
        containers[path] for path in blocks_by_path if path.tag == "h1"
    }
    scores = {
        path: score
        * (ARTICLE_MARKUP_WEIGHT if containers[path] in headline_containers else 1)
        for path, blocks in blocks_by_path.items()
        if weights[path]
        and (score := weights[path] * _content_density_score(path, blocks))
    }
    smoothed = _smooth_scores(scores, containers)
    min_score = threshold * max(smoothed.values(), default=0)
    return " ".join(
        block.text for block in page.blocks if smoothed.get(block.path, -1) >= min_score
    )


def _content_density_score(path: TagPath, blocks: list[TextBlock]) -> float:
    """Return the geometric mean of four ratios: non-link text and punctuation, each per block and per parent element.

    The per-parent ratios distinguish one multi-paragraph article from many single-paragraph teasers.
    """
    text_length = sum(len(block.text) for block in blocks)
    link_length = sum(block.linked for block in blocks)
    if link_length > MAX_LINK_DENSITY * text_length and path.tag != "h1":
        return 0.0
    punctuation_count = sum(len(PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        (text_length - link_length + 1)
        * (punctuation_count + 1)
        / (len(blocks) * (path.parent or path).elements)
    ) ** 0.5


def _smooth_scores(
    scores: dict[TagPath, float], containers: dict[TagPath, TagPath]
) -> dict[TagPath, float]:
    """Smooth scores across nearby paths in the tree, which boosts an article's headings and lists."""
    container_scores = defaultdict(float)
    for path, score in scores.items():
        container_scores[containers[path]] += score
    smoothed = dict(container_scores)
    for container, score in container_scores.items():
        if (parent_container := containers.get(container.parent)) in container_scores:
            smoothed[container] += NEIGHBOUR_WEIGHT * container_scores[parent_container]
            smoothed[parent_container] += NEIGHBOUR_WEIGHT * score
    if not smoothed:
        return {}

    # An article occupies one part of the tree, so decay scores farther from the best container than its siblings.
    ancestors = [max(smoothed, key=smoothed.get)]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    distances = {path: distance for distance, path in enumerate(ancestors)}
    for path in containers:
        distances.setdefault(path, distances.get(path.parent, 0) + 1)
    decayed = {
        node: score * NEIGHBOUR_WEIGHT ** max(0, distances[node] - 2)
        for node, score in smoothed.items()
    }
    result = {path: decayed[containers[path]] for path in scores}
    # The headline is often several levels above the article body.
    headlines = {containers[path]: path for path in scores if path.tag == "h1"}
    if headline := next(
        (headlines[ancestor] for ancestor in ancestors[:-1] if ancestor in headlines),
        None,
    ):
        result[headline] = smoothed[ancestors[0]]
    return result


def _find_containers(paths: list[TagPath]) -> dict[TagPath, TagPath]:
    """Map each path to the layout element that contains its text. Table cells with child blocks count as layout."""
    parent_paths = {path.parent for path in paths}
    containers = {paths[0]: paths[0]}
    for path in paths[1:]:
        is_prose = path.tag in PROSE_TAGS and not (
            path.tag == "td" and path in parent_paths
        )
        is_section = path.tag in ("header", "section") or (
            path.tag == "div" and not path.names
        )
        is_article_section = is_section and containers[path.parent].tag == "article"
        containers[path] = (
            containers[path.parent] if is_prose or is_article_section else path
        )
    return containers


def _compute_path_weights(
    paths: list[TagPath], blocks_by_path: dict[TagPath, list[TextBlock]]
) -> dict[TagPath, float]:
    """Weight each path by the tags and names along it: 0 for boilerplate, above 1 for explicit article markup."""
    subtree_chars = {
        path: sum(len(block.text) for block in blocks_by_path.get(path, ()))
        for path in paths
    }
    main_content_paths = {path for path in paths if path.tag in ("h1", "main")}
    for path in reversed(paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
        if path in main_content_paths:
            main_content_paths.add(path.parent)
    weights = {paths[0]: 1.0}
    for path in paths[1:]:
        parent = path.parent
        # A form or "with-sidebar" element containing the headline and most of the text is a wrapper, not boilerplate.
        is_wrapper = (
            path in main_content_paths
            and 2 * subtree_chars[path] > subtree_chars[paths[0]]
            and path.tag not in BOILERPLATE_TAGS - {"form"}
        )
        if (
            path.tag in HEADING_TAGS
            and parent.tag == "header"
            and parent.parent.tag == "article"
        ):
            weights[path] = weights[parent.parent]
        elif (
            path.tag in BOILERPLATE_TAGS or BOILERPLATE_NAME_PATTERN.search(path.names)
        ) and not is_wrapper:
            weights[path] = 0.0
        else:
            weights[path] = (
                ARTICLE_MARKUP_WEIGHT
                if weights[parent] and path.tag in ("article", "main")
                else weights[parent]
            )
    return weights
