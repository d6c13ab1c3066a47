"""Extract the article of a web page by composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised by its proportion of links. The element whose
children have the highest total density is the article's main container. The minimum density on the path
from that container to the body is the threshold for including other content.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import map_texts
from riskframe.llm.page_tree import (
    BLOCK_TAGS,
    HEADINGS,
    PROSE_TAGS,
    Element,
    parse_page,
)

# Another container continues the article if it reaches this fraction of the main one's density and density sum.
CONTINUATION_RATIO = 0.5
# Minimum number of comments that form a thread.
MIN_THREAD_COMMENTS = 3
# Maximum length of a comment's byline (author and timestamp).
MAX_BYLINE_CHARS = 80


@dataclass(slots=True)
class ElementStats:
    """Counts over an element's subtree and the densities derived from them."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    headline_chars: int = 0
    has_landmark: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined with newlines in document order; a ``br`` tag ends a block. Within a block, character
    references are decoded and whitespace is collapsed. Null html, or a page with only navigation and
    boilerplate, produces an empty string. Density ties go to the first subtree.
    """

    def extract(html: bytes) -> tuple[str]:
        return (extract_article_text(html.decode(errors="replace")),)

    texts = map_texts(
        pages, extract, "text string", keep=["page_id", "url"], source="html"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single page."""
    body = parse_page(html)
    _remove_boilerplate(body)
    _remove_comment_threads(body)
    page_stats = compute_element_stats(body)
    container = _find_main_container(page_stats)
    threshold = min(page_stats[element].density for element in container.path_to_body())
    parts = _collect_article_parts(container, threshold, page_stats)
    blocks = (
        " ".join(block.split())
        for part in parts
        for block in _blocks(part, threshold, page_stats)
    )
    return "\n".join(filter(None, blocks))


def compute_element_stats(body: Element) -> dict[Element, ElementStats]:
    """Compute the counts, composite density and density sum of every element, in document order."""
    page_stats = _counts(body)
    page_link_ratio = page_stats[body].link_chars / max(page_stats[body].chars, 1)
    for element, stats in reversed(page_stats.items()):
        stats.density = composite_density(stats, page_link_ratio)
        children = [page_stats[child] for child in element.children]
        # Text directly inside an element counts as an additional child.
        direct_text = ElementStats(
            chars=stats.chars - sum(child.chars for child in children)
        )
        stats.density_sum = sum(
            child.density for child in children
        ) + composite_density(direct_text, page_link_ratio)
    return page_stats


def composite_density(stats: ElementStats, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that penalises link text and link tags."""
    if stats.chars == stats.link_chars:
        return 0.0
    tags = max(stats.tags, 1)
    link_weight = (
        stats.chars / (stats.chars - stats.link_chars) * stats.link_chars
        + page_link_ratio * stats.chars
    )
    inverse_link_ratio = (
        stats.chars / max(stats.link_chars, 1) * tags / max(stats.link_tags, 1)
    )
    # Count at least one link character to keep the logarithm's base above 1 on a page without links.
    return (
        stats.chars
        / tags
        * math.log(inverse_link_ratio, math.log(max(link_weight, 1) + math.e))
    )


def _counts(body: Element) -> dict[Element, ElementStats]:
    elements, link_elements = body.subtree(), set()
    for element in elements:
        if element.tag == "a" or element.parent in link_elements:
            link_elements.add(element)
    page_stats = {element: ElementStats() for element in elements}
    for element, stats in reversed(page_stats.items()):
        stats.chars += sum(
            len(node.strip()) for node in element.content if isinstance(node, str)
        )
        stats.link_chars = stats.chars if element in link_elements else stats.link_chars
        stats.headline_chars = (
            stats.chars if element.tag == "h1" else stats.headline_chars
        )
        stats.has_landmark |= element.tag in ("article", "h1", "main")
        if element.parent:
            parent_stats = page_stats[element.parent]
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_tags += stats.link_tags + (element.tag == "a")
            parent_stats.headline_chars += stats.headline_chars
            parent_stats.has_landmark |= stats.has_landmark
    return page_stats


def _remove_boilerplate(body: Element) -> None:
    """Clear elements marked as boilerplate, keeping article headlines and wrappers around most of the page."""
    page_stats = _counts(body)
    article_elements = set()
    for element, stats in page_stats.items():
        if element.tag == "article" or element.parent in article_elements:
            article_elements.add(element)
        if element.is_furniture and not (
            stats.has_landmark and 2 * stats.chars > page_stats[body].chars
        ):
            heading_tags = HEADINGS if element.tag == "header" else {"h1"}
            headlines = [
                child for child in element.children if child.tag in heading_tags
            ]
            element.content = headlines if element in article_elements else []


def _remove_comment_threads(body: Element) -> None:
    """Clear unmarked reader comments, detected as sibling elements with bylines after the article container.

    That container holds the first headline and the paragraph after it. Entries inside it, as in a live
    blog or forum, are preserved.
    """
    elements = iter(body.subtree())
    headline = next((element for element in elements if element.tag == "h1"), None)
    paragraph = next((element for element in elements if element.tag == "p"), None)
    if paragraph is None:
        return
    headline_path = set(headline.path_to_body())
    ancestors = [
        element for element in paragraph.path_to_body() if element in headline_path
    ]
    article_elements = set(
        next(
            (element for element in ancestors if element.tag == "article"), ancestors[0]
        ).subtree()
    )
    for element in elements:
        comments = (
            []
            if element in article_elements
            else list(filter(_is_comment_with_byline, element.children))
        )
        if len(comments) >= MIN_THREAD_COMMENTS:
            for comment in comments:
                comment.content = []


def _is_comment_with_byline(element: Element) -> bool:
    """Return whether the element starts with a short byline (link, citation or time) followed by a block."""
    nodes = [
        node for node in element.content if not isinstance(node, str) or node.strip()
    ]
    if len(nodes) < 2 or isinstance(nodes[0], str) or nodes[0].tag in HEADINGS:
        return False
    byline = [nodes[0], *nodes[0].children]
    n_chars = sum(
        len(node.strip())
        for part in byline
        for node in part.content
        if isinstance(node, str)
    )
    has_byline = n_chars <= MAX_BYLINE_CHARS and any(
        part.tag in ("a", "cite", "time") for part in byline
    )
    return has_byline and any(
        child.tag in ("div", "p") for child in element.children[1:]
    )


def _is_container(element: Element) -> bool:
    """Return whether the element is a block container rather than a paragraph, list or inline element."""
    return element.tag not in PROSE_TAGS and (
        element.tag in BLOCK_TAGS
        or any(child.tag in BLOCK_TAGS for child in element.children)
    )


def _find_main_container(page_stats: dict[Element, ElementStats]) -> Element:
    """Return the article's main container, normally the one with the highest density sum.

    Many short comments can outscore an article, so a headline's container is preferred if it is denser
    and has a comparable density sum.
    """
    densest = _find_densest_container(_find_semantic_region(page_stats), page_stats)
    best_stats = page_stats[densest]
    for headline_parent in (
        element.parent for element in page_stats if element.tag == "h1"
    ):
        stats = page_stats[headline_parent]
        if (
            stats.density > best_stats.density
            and stats.density_sum >= CONTINUATION_RATIO * best_stats.density_sum
        ):
            return headline_parent
    return densest


def _find_semantic_region(page_stats: dict[Element, ElementStats]) -> Element:
    """Return the longest ``article`` with a headline, falling back to ``main`` and then to the body."""
    with_headline = [
        element
        for element, stats in page_stats.items()
        if 0 < stats.headline_chars < stats.chars
    ]
    articles = [element for element in with_headline if element.tag == "article"]
    main_elements = [
        element
        for element, stats in page_stats.items()
        if element.tag == "main" and stats.density
    ]
    return max(
        articles or main_elements or page_stats,
        key=lambda element: page_stats[element].chars,
    )


def _find_densest_container(
    root: Element, page_stats: dict[Element, ElementStats]
) -> Element:
    """Return the container with the highest density sum in a subtree, or ``root`` if there is none."""
    containers = filter(_is_container, root.subtree())
    return max(
        containers, key=lambda element: page_stats[element].density_sum, default=root
    )


def _collect_article_parts(
    main: Element, threshold: float, page_stats: dict[Element, ElementStats]
) -> list[Element]:
    """Return the enclosing ``article``, or the main container plus dense siblings along its path to the body."""
    path = list(main.path_to_body())
    for element in path:
        if element.tag == "article":
            return [element]

    def is_content(element: Element) -> bool:
        stats = page_stats[_find_densest_container(element, page_stats)]
        main_stats = page_stats[main]
        is_long = stats.density_sum >= CONTINUATION_RATIO * main_stats.density_sum
        is_dense = (
            stats.density >= CONTINUATION_RATIO * main_stats.density
            and page_stats[element].density >= threshold
        )
        return is_long and is_dense

    parts, in_prose = {main}, True
    for node in path[:-1]:
        if node.tag == "main":
            break
        siblings = [
            child
            for child in node.parent.children
            if child is not node and page_stats[child].chars
        ]
        included = [
            child
            for child in siblings
            if (in_prose and _is_article_continuation(child, node)) or is_content(child)
        ]
        parts.update(included)
        # Once a sibling is excluded, paragraphs higher in the tree no longer count as part of the article.
        in_prose &= len(included) == len(siblings)
    return [element for element in page_stats if element in parts]


def _is_article_continuation(sibling: Element, part: Element) -> bool:
    """Return whether an article part's sibling is prose, or a prose section with the same tag and classes."""
    has_same_markup = (sibling.tag, sibling.classes) == (part.tag, part.classes)
    is_section = (
        bool(part.classes or part.tag == "section") and part.parent.tag != "body"
    )
    has_prose = any(child.tag in PROSE_TAGS for child in sibling.children)
    return sibling.tag in PROSE_TAGS or (has_same_markup and is_section and has_prose)


def _blocks(
    root: Element, threshold: float, page_stats: dict[Element, ElementStats]
) -> Iterator[str]:
    """Yield the raw text of each block under ``root``, skipping link lists."""
    fragments: list[str] = []
    stack: list[Element | str | None] = [None, root]
    while stack:
        node = stack.pop()
        if node is None:
            yield "".join(fragments)
            fragments = []
        elif isinstance(node, str):
            fragments.append(node)
        elif node.tag in BLOCK_TAGS or node.tag == "br":
            content = [] if _is_link_list(node, threshold, page_stats) else node.content
            stack += [None, *reversed(content), None]
        else:
            stack += reversed(node.content)


def _is_link_list(
    element: Element, threshold: float, page_stats: dict[Element, ElementStats]
) -> bool:
    """Return whether a list or container is mostly links, no denser than ``threshold``, and has no prose block."""
    stats = page_stats[element]
    if (
        element.tag in HEADINGS
        or element.tag in ("p", "li", "td", "th")
        or 2 * stats.link_chars <= stats.chars
    ):
        return False
    block_stats = (
        page_stats[child]
        for child in element.children
        if child.tag == "p" or _is_container(child)
    )
    return stats.density <= threshold and not any(
        2 * block.link_chars < block.chars for block in block_stats
    )
