"""Extract the main text of web pages using composite text density (Sun, Song and Liao, "DOM Based Content Extraction
via Text Density", 2011).

A node's density is its characters per tag, penalized for links. Its density sum is the total density of its children,
so it peaks where many dense paragraphs are siblings. The subtree with the highest sum is the core content. The lowest
density on the path from the core to the body is the threshold for including additional content.

Density alone cannot distinguish a long notice or comment from the article, so elements whose markup identifies them
as boilerplate are counted as link text and never selected.
"""

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.html_tree import BLOCK_TAGS, TEXT_NODE_TAG, Node, parse_html
from tickloom.llm.workers import text_udf

# Elements that are never content, and keywords in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply respond responses search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_KEYWORDS = frozenset(["head", "header"])

# Elements that contain paragraphs, as opposed to paragraphs and lists themselves.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LINK_CONTAINER_TAGS = frozenset("div ol section table ul".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A subtree marked up as the article needs only this fraction of the highest density sum to become the core content,
# taking priority over denser unlabelled text.
_MIN_ARTICLE_RATIO = 0.1
# A container within the content is dropped if more than this fraction of its characters are link text.
_LINK_DENSITY_THRESHOLD = 0.7


@dataclass(slots=True)
class DensityStats:
    """Statistics for a subtree. ``densest`` indexes its container with the highest ``total``, which may be its root."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    composite: float = 0.0
    total: float = 0.0
    densest: int | None = None
    is_furniture: bool = False


def extract_main_text(
    pages: DataFrame, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add each page's main ``text``, with one block per line in document order and whitespace collapsed.

    The text is empty if the HTML is null or has no content. Density ties go to the outer subtree, then the earlier one.
    Pages are processed independently, in linear time and without a shuffle.
    """

    def extract_batch(column: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page or "") for page in column.to_pylist()], pa.string()
        )

    return pages.withColumn(
        text, text_udf(extract_batch, "string")(pages[html].cast("string"))
    )


def html_to_main_text(html: str) -> str:
    nodes = parse_html(html)
    densities = measure(nodes)
    return "\n".join(
        block
        for root in _find_content_roots(nodes, densities)
        for block in _extract_text_blocks(nodes, densities, root)
    )


def composite_density(stats: DensityStats, body_stats: DensityStats) -> float:
    """Return characters per tag, scaled by a log factor that falls as link density rises. Zero counts are treated as 1."""
    if not stats.chars:
        return 0.0
    tags = stats.tags or 1
    non_link_chars = stats.chars - stats.link_chars or 1
    link_penalty = (
        stats.chars / non_link_chars * stats.link_chars
        + (body_stats.link_chars or 1) / body_stats.chars * stats.chars
    )
    text_to_link_ratio = (
        max(stats.chars, 2) / (stats.link_chars or 1) * tags / (stats.link_tags or 1)
    )
    return (
        stats.chars
        / tags
        * math.log(max(text_to_link_ratio, 1), math.log(link_penalty + math.e))
    )


def measure(nodes: list[Node]) -> list[DensityStats]:
    """Compute density statistics for every node. Children follow their parents, so one reverse pass sums the counts."""
    densities = [
        DensityStats(is_furniture=is_boilerplate)
        for is_boilerplate in _flag_boilerplate(nodes)
    ]
    for node, stats in zip(nodes[:0:-1], densities[:0:-1]):
        if node.tag == TEXT_NODE_TAG:
            stats.chars = len(node.text.strip())
        elif node.tag == "a" or stats.is_furniture:
            stats.link_chars = stats.chars
        parent = densities[node.parent]
        parent.chars += stats.chars
        parent.link_chars += stats.link_chars
        parent.tags += stats.tags + (node.tag != TEXT_NODE_TAG)
        parent.link_tags += stats.link_tags + (node.tag == "a")

    for node, stats in zip(reversed(nodes), reversed(densities)):
        if stats.is_furniture or not stats.chars:
            continue
        stats.composite = composite_density(stats, densities[0])
        child_stats = [densities[child] for child in node.children]
        stats.total = sum(child.composite for child in child_stats)
        candidates = [node.number] * (node.tag in _CONTAINER_TAGS) + [
            child.densest for child in child_stats if child.densest
        ]
        stats.densest = max(
            candidates, key=lambda index: densities[index].total, default=None
        )
    return densities


def _flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Flag nodes with boilerplate markup and their descendants. Content landmarks and their ancestors are exempt."""
    exempt = set()
    for index in _find_content_landmarks(nodes):
        while index >= 0 and index not in exempt:
            exempt.add(index)
            index = nodes[index].parent

    is_boilerplate = [False] * len(nodes)
    in_article = [False] * len(nodes)
    for node in nodes[1:]:
        in_article[node.number] = in_article[node.parent] or node.tag in (
            "article",
            "main",
        )
        is_boilerplate[node.number] = is_boilerplate[node.parent] or (
            node.number not in exempt
            and _has_boilerplate_markup(node, in_article[node.number])
        )
    return is_boilerplate


def _find_content_landmarks(nodes: list[Node]) -> list[int]:
    """Return the indices of known content nodes: ``main`` elements and containers of a headline and its paragraphs."""
    containers = {nodes[node.parent] for node in nodes if node.tag == "h1"}
    containers |= {
        nodes[node.parent]
        for node in containers
        if node.tag == "header" and nodes[node.parent].tag == "article"
    }
    articles = [
        node
        for node in containers
        if node.tag == "article" or sum(nodes[c].tag == "p" for c in node.children) > 1
    ]
    main_nodes = [node for node in nodes if node.tag == "main"]
    return [node.number for node in main_nodes + articles if node.tag != "header"]


def _has_boilerplate_markup(node: Node, in_article: bool) -> bool:
    """Check the tag and attributes for boilerplate markers. Headers in an article are exempt, as they hold its headline."""
    if node.tag in _BOILERPLATE_TAGS or node.tag == "header" and not in_article:
        return True
    if not node.attributes:
        return False
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(node.attributes)
    }
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return True
    if node.tag not in BLOCK_TAGS and node.tag != "ins":
        return False
    names = _STATE_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    words = {word.lower() for word in _NAME_PART_PATTERN.findall(names)}
    return bool(
        words & _BOILERPLATE_KEYWORDS or words & _HEADER_KEYWORDS and not in_article
    )


def _find_content_roots(nodes: list[Node], densities: list[DensityStats]) -> list[Node]:
    """Return the core subtree and all others that meet its density threshold, in document order and non-overlapping."""
    if densities[0].densest is None or not (
        max_density_sum := densities[densities[0].densest].total
    ):
        return []
    candidates = [
        densities[index].densest
        for index in _find_content_landmarks(nodes)
        if densities[index].densest is not None
    ]
    candidates = [
        index
        for index in sorted(candidates)
        if densities[index].total >= _MIN_ARTICLE_RATIO * max_density_sum
    ]
    path = [
        nodes[
            max(
                candidates,
                key=lambda index: densities[index].total,
                default=densities[0].densest,
            )
        ]
    ]
    while path[-1].parent >= 0:
        path.append(nodes[path[-1].parent])
    core = path[0]
    threshold = min(densities[node.number].composite for node in path)

    def matches_core_markup(node: Node) -> bool:
        is_distinctive = bool(node.attributes) or node.tag == "section"
        return is_distinctive and (node.parent, node.tag, node.attributes) == (
            core.parent,
            core.tag,
            core.attributes,
        )

    def meets_threshold(node: Node) -> bool:
        composite = densities[node.number].composite
        return composite > 0 and composite >= threshold

    article = next((node for node in path if node.tag == "article"), None)
    selected = {
        article or core,
        *_find_headline(nodes, densities, path),
        *filter(matches_core_markup, nodes),
    }
    siblings = [
        node
        for node in nodes
        if node.parent == core.parent and node.tag in BLOCK_TAGS and not article
    ]
    selected.update(node for node in siblings if meets_threshold(node))
    stack = [article or nodes[0]]
    while stack:
        node = stack.pop()
        stats = densities[node.number]
        if stats.densest is not None and stats.composite >= threshold:
            if densities[stats.densest].total:
                selected.add(nodes[stats.densest])
            stack += [nodes[child] for child in node.children]

    roots = []
    for node in sorted(selected, key=lambda node: node.number):
        if not roots or node.number >= roots[-1].end:
            roots.append(node)
    return roots


def _find_headline(
    nodes: list[Node], densities: list[DensityStats], path: list[Node]
) -> list[Node]:
    """Return the last ``h1`` in or just before the core content, if any. Headlines are too short to pass on density."""
    core = path[0]
    parent = path[min(1, len(path) - 1)]
    headlines = [node for node in nodes[parent.number : core.end] if node.tag == "h1"]
    return [node for node in headlines if densities[node.number].composite][-1:]


def _extract_text_blocks(
    nodes: list[Node], densities: list[DensityStats], root: Node
) -> list[str]:
    """Return the text under ``root``, split at block boundaries and line breaks."""
    blocks = [[]]
    boundaries = set()
    index = root.number
    while index < root.end:
        node, stats = nodes[index], densities[index]
        if node.tag in BLOCK_TAGS or node.tag == "br":
            boundaries.update((index, node.end))
        if index in boundaries:
            blocks.append([])
        is_link_heavy = (
            node is not root
            and node.tag in _LINK_CONTAINER_TAGS
            and _is_link_heavy_container(node, densities)
        )
        blocks[-1].append(node.text)
        index = node.end if stats.is_furniture or is_link_heavy else index + 1
    return [
        block for fragments in blocks if (block := " ".join("".join(fragments).split()))
    ]


def _is_link_heavy_container(node: Node, densities: list[DensityStats]) -> bool:
    stats = densities[node.number]
    contains_densest = node.number <= densities[0].densest < node.end
    return (
        stats.link_tags > 1
        and stats.link_chars > _LINK_DENSITY_THRESHOLD * stats.chars
        and not contains_densest
    )
