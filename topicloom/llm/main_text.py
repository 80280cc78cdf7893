"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011), without a shuffle.

Each node's density is its characters per tag, weighted up for non-link text and down for link text. The node with the
highest sum of child densities is the content root. The minimum density on the path from the body to the content root
is the threshold that other parts of the page must reach to be included in the article.

Density cannot distinguish text-heavy ads or user comments from article text, so elements whose markup identifies them
as boilerplate are removed first.
"""

import math
import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from topicloom.llm.dom import HEADING_TAGS, Node, parse
from topicloom.llm.slabs import derive_columns

# Tags, ARIA roles and class/ID keywords that identify boilerplate around the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element's context rather than its role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without|tag|category)[_-]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class SubtreeStats:
    """Statistics for a node's subtree. Inline formatting tags are not counted, so they do not reduce text density."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``, containing the article's blocks in document order, one per line.

    Character references are decoded, and whitespace within a block (including ``<br>``) is collapsed to one space.
    Null pages, empty pages and pages without an article produce an empty string. There is no limit on page length or
    nesting depth, and ties for the content root go to the first node. Each input row, including duplicates, produces
    one output row, so empty input gives an empty result. Other columns pass through, except an existing ``text``.
    """
    return derive_columns(
        pages,
        "html",
        lambda htmls: [[html_to_main_text(html or "") for html in htmls.to_pylist()]],
        "text string",
    )


def html_to_main_text(html: str) -> str:
    nodes = _remove_boilerplate(parse(html))
    content_ids = _select_content_nodes(nodes, compute_subtree_stats(nodes))
    text_nodes = (
        node for node_id, node in nodes.items() if node.text and node_id in content_ids
    )
    lines = (
        "".join(node.text for node in line).split()
        for _, line in groupby(text_nodes, lambda node: node.line)
    )
    return "\n".join(" ".join(words) for words in lines if words)


def compute_subtree_stats(nodes: dict[int, Node]) -> dict[int, SubtreeStats]:
    """Compute the subtree counts, density and sum of child densities for every node."""
    stats = {
        node_id: SubtreeStats(chars=len(node.text.strip()))
        for node_id, node in nodes.items()
    }
    for node_id, node in reversed(nodes.items()):
        node_stats = stats[node_id]
        is_link = node.tag == "a" and "href" in node.attributes
        if is_link:
            node_stats.link_chars = node_stats.chars
        if node_id:
            parent_stats = stats[node.parent]
            parent_stats.chars += node_stats.chars
            parent_stats.link_chars += node_stats.link_chars
            parent_stats.tags += node_stats.tags + (is_link or node.is_block)
            parent_stats.links += node_stats.links + is_link
    for node_id, node in nodes.items():
        stats[node_id].density = composite_density(stats[node_id], stats[0])
        if node_id:
            stats[node.parent].density_sum += stats[node_id].density
    return stats


def composite_density(node: SubtreeStats, body: SubtreeStats) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links. Zero denominators are treated as 1."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    weighted_link_chars = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    )
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    # Add 1 to the paper's log base, which otherwise tends to 1 (and the density to infinity) on pages with few links.
    base = 1 + math.log(weighted_link_chars + expected_link_chars + math.e)
    return (
        node.chars
        / tags
        * math.log(
            node.chars / max(node.link_chars, 1) * tags / max(node.links, 1), base
        )
    )


def _select_content_nodes(
    nodes: dict[int, Node], stats: dict[int, SubtreeStats]
) -> set[int]:
    """Return the article's node IDs: the content root's subtree and sufficiently dense subtrees of its ancestors."""
    container_ids = {
        node.parent for node_id, node in nodes.items() if node_id and node.is_block
    } | {0}
    path = [max(sorted(container_ids), key=lambda node_id: stats[node_id].density_sum)]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(stats[node_id].density for node_id in path)
    # If an <article> encloses the content root, include even its short blocks and exclude everything outside it.
    article_id = next(
        (node_id for node_id in path if nodes[node_id].tag == "article"), None
    )
    content_ids = {path[0] if article_id is None else article_id}
    main_id = next((node_id for node_id in path if _is_main(nodes[node_id])), 0)
    ancestor_ids = {
        node_id for node_id in path[1:] if node_id >= main_id and article_id is None
    }
    for node_id, node in nodes.items():
        node_stats = stats[node_id]
        is_mostly_links = 2 * node_stats.link_chars > node_stats.chars
        if node.parent in content_ids:
            is_link_list = (
                node.is_block
                and node.tag != "p"
                and node_stats.links > 1
                and is_mostly_links
            )
            if not (is_link_list and node_stats.density <= threshold):
                content_ids.add(node_id)
        elif (
            node.parent in ancestor_ids
            and node_id not in ancestor_ids
            and not is_mostly_links
        ):
            is_title = (
                node.tag in HEADING_TAGS
                and node_id < path[0]
                and (node.tag == "h1" or node.parent == path[1])
            )
            if (
                node_stats.density >= threshold
                or is_title
                or (node.tag == "p" and node.parent == path[1] != 0)
            ):
                content_ids.add(node_id)
    return content_ids if stats[0].chars > stats[0].link_chars else set()


def _remove_boilerplate(nodes: list[Node]) -> dict[int, Node]:
    """Remove boilerplate, hidden and non-content subtrees, and return the remaining nodes keyed by ID."""
    char_counts = [len(node.text.strip()) for node in nodes]
    has_title = [node.tag == "h1" for node in nodes]
    has_main = list(map(_is_main, nodes))
    has_paragraph = [node.tag == "p" for node in nodes]
    for node_id in range(len(nodes) - 1, 0, -1):
        if nodes[node_id].is_read:
            parent_id = nodes[node_id].parent
            char_counts[parent_id] += char_counts[node_id]
            has_title[parent_id] |= has_title[node_id]
            has_main[parent_id] |= has_main[node_id]
            has_paragraph[parent_id] |= has_paragraph[node_id]

    retained_nodes = {0: nodes[0]}
    article_node_ids = set()
    article_header_ids = set()
    for node_id, node in enumerate(nodes):
        if node.parent not in retained_nodes or not node.is_read or _is_hidden(node):
            continue
        # Some sites wrap the whole page in a form, or name a page wrapper after a sidebar it also contains.
        wraps_page = has_main[node_id] or (
            has_title[node_id]
            and has_paragraph[node_id]
            and 2 * char_counts[node_id] > char_counts[0]
        )
        is_titled_article = node.tag == "article" and has_title[node_id]
        if node.parent in article_header_ids or (
            _is_boilerplate(node) and not wraps_page and not is_titled_article
        ):
            # Keep only the title from an article's own header.
            if not (node.parent in article_node_ids and has_title[node_id]):
                continue
            if node.tag != "h1":
                article_header_ids.add(node_id)
        if node.tag == "article" or _is_main(node) or node.parent in article_node_ids:
            article_node_ids.add(node_id)
        retained_nodes[node_id] = node
    return retained_nodes


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _is_hidden(node: Node) -> bool:
    attributes = node.attributes
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )


def _is_boilerplate(node: Node) -> bool:
    if node.tag in BOILERPLATE_TAGS or node.attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if not node.attributes or not node.is_block:
        return False
    # Ignore a heading's id attribute, which is generated from its text and does not indicate its role.
    names = [
        node.attributes.get(name) or ""
        for name in (("class",) if node.tag in HEADING_TAGS else ("class", "id"))
    ]
    return any(
        word.lower() in BOILERPLATE_KEYWORDS
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_PATTERN.sub("", " ".join(names))
        )
    )
