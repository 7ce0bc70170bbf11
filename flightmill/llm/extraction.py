"""Main text extraction from web pages, using the text and punctuation ratios of tag paths.

An article's paragraphs share one root-to-leaf tag path, which contains long, punctuated text.
Text length and punctuation are therefore aggregated per path and combined into one score.
Smoothing over the path tree propagates that score to neighbouring headings, lists and quotes.
Blocks are then selected with a threshold relative to the page's highest-scoring path.
"""

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from flightmill.llm.markup import HEADINGS, Element, Page
from flightmill.llm.tasks import Columns, with_batch_columns

THRESHOLD = 0.4

# Sentence punctuation in Latin, Chinese and Japanese, Arabic and Indic scripts.
PUNCTUATION = ".,;:!?。，、；：！？،؟।"

# Elements that structure body text. All others are treated as layout containers.
FLOW_TAGS = HEADINGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)

# Article elements that are often wrapped in their own container for scrolling or styling.
_EMBEDDED_TAGS = {"blockquote", "figure", "pre", "table"}

# Boilerplate markers that some site builders put on a wrapper around the whole page.
_WRAPPER_MARKERS = {"aria-hidden", "form", "widget"}

# Markers that may describe a page layout (e.g. "sidebar-left") if no title or article is outside.
_LAYOUT_MARKERS = {"side", "sidebar"}

# Boilerplate markers and class names found on the container of an article's title.
_TITLE_CONTAINER_MARKERS = {"banner", "header", "masthead", "widget"}
_ARTICLE_HEADER = re.compile(r"(article|entry|post|story)[-_]*header", re.IGNORECASE)

# Fraction of a score that propagates across a container boundary, outside and inside an article.
_PAGE_CONTAINER_DECAY = 0.3
_ARTICLE_CONTAINER_DECAY = 0.8

# Score multipliers for a path inside an element marked as an article, inside an article with both
# a title and text, and far from any title.
_ARTICLE_WEIGHT = 100.0
_TITLED_ARTICLE_WEIGHT = 1e6
_UNTITLED_WEIGHT = 0.15


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with the article extracted from each full page, one block per line.

    A path is kept if its smoothed score exceeds ``threshold`` times the page's best score. Pages
    that are null, empty or only boilerplate and links yield an empty string. All rows are kept,
    including duplicates. Pages are processed independently, so even large sites need no shuffle.
    """

    def extract_batch(sources: pa.Array) -> Columns:
        texts = [
            extract_page_text(source or "", threshold) for source in sources.to_pylist()
        ]
        return {"text": pa.array(texts, pa.string())}

    return with_batch_columns(pages, extract_batch, [html_col], "text string")


@dataclass(eq=False, slots=True)
class TagPath:
    """The elements of a page that share the same tag path from the root."""

    tag: str
    parent: "TagPath | None"
    weight: float = 1.0
    in_header: bool = False
    elements: list[Element] = field(default_factory=list)
    blocks: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0

    @property
    def in_article(self) -> bool:
        return self.weight > 1

    def extended(self, element: Element, is_header: bool) -> "TagPath":
        """Return the child path that extends this one to ``element``."""
        weight = self.weight
        if element.is_article:
            is_titled = element.holds_title and element.block_count > 1
            weight = max(
                weight, _TITLED_ARTICLE_WEIGHT if is_titled else _ARTICLE_WEIGHT
            )
        in_header = (is_header or self.in_header) and element.tag not in HEADINGS
        return TagPath(element.tag, self, weight, in_header)

    def fused_ratios(self) -> float:
        """Combine total and per-block text length and punctuation into one score.

        Paths spread over many containers are penalised: an article's paragraphs share one, while
        comments and teasers each have their own. High link density is also penalised, as it
        suggests a menu or footer.
        """
        text_length = self.length - self.link_length
        punct_count = self.punctuation
        total_score = text_length * (1 + punct_count)
        block_score = text_length / self.blocks * (1 + punct_count / self.blocks)
        containers = set(map(_find_multi_block_ancestor, self.elements))
        link_density = sum(c.link_length for c in containers) / sum(
            c.length for c in containers
        )
        return (
            total_score**0.75
            * block_score**0.25
            * (1 - link_density) ** 3
            / len(containers) ** 1.25
        )

    def passage(self) -> tuple[float, float]:
        """Return the score decay factors from this path up to its parent, and back down."""
        if not _is_container(self.elements[0]) or self._fills_parent():
            return 1.0, 1.0
        decay = (
            _ARTICLE_CONTAINER_DECAY
            if self.parent.in_article
            else _PAGE_CONTAINER_DECAY
        )
        if self.in_header or all(map(_is_embedded, self.elements)):
            return decay, 1.0
        if len(self.elements) == 1 or self.tag == "section":
            # A container with both the title and body text is the article's outer boundary.
            is_full_article = (
                self.elements[0].holds_title and self.elements[0].block_count > 2
            )
            up_decay = _PAGE_CONTAINER_DECAY if is_full_article else decay
            return up_decay, _PAGE_CONTAINER_DECAY if self.blocks else decay
        are_paragraphs = all(element.block_count == 1 for element in self.elements)
        return 1.0 if are_paragraphs else decay, _PAGE_CONTAINER_DECAY

    def _fills_parent(self) -> bool:
        """Check whether the parent containers only wrap these; such nesting is one boundary."""
        inner, outer = self.elements, self.parent.elements
        if len(inner) != len(outer) or not _is_container(outer[0]):
            return False
        return all(a.length == b.length for a, b in zip(inner, outer))


def extract_page_text(source: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single HTML page."""
    page = Page(source)
    path_by_element = _build_tag_paths(page, _WRAPPER_MARKERS)
    if not any(
        path.in_article or path.tag == "h1" for path in path_by_element.values()
    ):
        path_by_element = _build_tag_paths(page, _WRAPPER_MARKERS | _LAYOUT_MARKERS)
    blocks = [
        (block, path_by_element[block.element])
        for block in page.blocks
        if block.element in path_by_element
    ]
    for block, path in blocks:
        path.blocks += 1
        path.length += len(block.text)
        path.link_length += block.link_length
        path.punctuation += sum(map(block.text.count, PUNCTUATION))

    paths = list(dict.fromkeys(path_by_element.values()))
    leaves = [path for path in paths if path.blocks]
    decay_factors = {path: path.passage() for path in paths[1:]}
    title_proximity = _smooth_scores(
        {path: float(path.tag == "h1") for path in paths}, decay_factors
    )
    scores = dict.fromkeys(paths, 0.0)
    for path in leaves:
        prior = _UNTITLED_WEIGHT + min(
            title_proximity[
                path_by_element[_find_multi_block_ancestor(path.elements[0])]
            ],
            1,
        )
        # Square the score so that many mediocre paths do not add up to an article's score.
        scores[path] = (path.weight * prior * path.fused_ratios()) ** 2

    smoothed = _smooth_scores(scores, decay_factors)
    for path in leaves:
        # A title is often one container away from its text, and may link to its own page.
        smoothed[path] *= 2 if path.tag == "h1" else 1 - path.link_length / path.length
    cutoff = threshold * max(
        (smoothed[path] for path in leaves if path.tag != "h1"), default=0
    )
    return "\n".join(block.text for block, path in blocks if smoothed[path] > cutoff)


def _build_tag_paths(page: Page, wrapper_markers: set[str]) -> dict[Element, TagPath]:
    """Map each non-boilerplate element that contains text to its tag path, parents first."""
    root = page.elements[0]
    path_by_element = {root: TagPath(root.tag, None, elements=[root])}
    path_by_key = {}
    for element in page.elements[1:]:
        parent = path_by_element.get(element.parent)
        if parent is None or not element.length:
            continue
        is_boilerplate = bool(element.furniture) and not _is_page_wrapper(
            element, root, wrapper_markers
        )
        if _is_excluded(element, parent, is_boilerplate):
            continue
        if element.is_inline:
            path_by_element[element] = parent
            continue
        # Table columns differ only by position, and other unnamed containers by their first child.
        is_column = element.tag == "td" and _is_container(element)
        segment = element.tag, element.name or element.opens_with, is_boilerplate
        key = element if is_column else (parent, segment)
        if key not in path_by_key:
            path_by_key[key] = parent.extended(element, is_header=is_boilerplate)
        path_by_element[element] = path_by_key[key]
        path_by_key[key].elements.append(element)
    return path_by_element


def _is_excluded(element: Element, parent: TagPath, is_boilerplate: bool) -> bool:
    """Check whether to drop an element as boilerplate. Headings in an article's header are kept."""
    if is_boilerplate:
        in_article = parent.in_article or _ARTICLE_HEADER.search(element.name)
        has_title = (
            element.holds_heading
            if element.furniture == {"header"}
            else element.holds_title
        )
        return not (
            in_article and has_title and element.furniture <= _TITLE_CONTAINER_MARKERS
        )
    return parent.in_header and not element.holds_heading and not element.is_inline


def _is_page_wrapper(
    element: Element, root: Element, wrapper_markers: set[str]
) -> bool:
    """Check whether an element spans too much of the page to be boilerplate despite its markers."""
    if element.holds_title:
        return element.tag != "header" and 2 * element.length > root.length
    has_paragraphs = (
        element.block_count > 2 and element.length > 100 * element.block_count
    )
    is_wrapper = (
        element.furniture <= wrapper_markers and 4 * element.length > 3 * root.length
    )
    return is_wrapper and has_paragraphs


def _is_embedded(box: Element) -> bool:
    return box.opens_with in _EMBEDDED_TAGS and not box.holds_heading


def _find_multi_block_ancestor(element: Element) -> Element:
    """Return the nearest ancestor-or-self with multiple blocks, falling back to the root."""
    ancestor = element
    while ancestor.parent and ancestor.block_count == 1:
        ancestor = ancestor.parent
    return ancestor


def _is_container(element: Element) -> bool:
    return element.tag not in FLOW_TAGS or (
        element.tag == "td" and element.block_count > 1
    )


def _smooth_scores(
    scores: dict[TagPath, float], decay_factors: dict[TagPath, tuple[float, float]]
) -> dict[TagPath, float]:
    """For each path, sum all paths' scores, each decayed along the tree edges between the two."""
    totals = dict(scores)
    for path, (up_decay, _) in reversed(decay_factors.items()):
        totals[path.parent] += up_decay * totals[path]
    for path, (up_decay, down_decay) in decay_factors.items():
        totals[path] += down_decay * (totals[path.parent] - up_decay * totals[path])
    return totals
