"""Main content extraction from web pages using tag-path ratios.

An article's paragraphs share a few tag paths with high text and punctuation density, while menus, notices and comments
use other paths. Text length and punctuation are aggregated per path and combined into one score. Scores are smoothed
across related paths, so that headings and lists inherit from their article, and then filtered by a threshold.
Priors derived from the markup (`page_layout`) weight the scores.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gustline.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    parse_blocks,
)
from gustline.llm.page_layout import NAMED, Layout, detect_layout
from gustline.llm.text import map_rows, sanitize_utf8

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？]")

_MAX_LINK_DENSITY = 0.6
# Damping factors for scores that propagate out of a container, propagate into one, or are outside the article.
_OUTWARD = 0.1
_INWARD = 0.7
_OUTSIDE_ARTICLE = 0.2
# Multiplier for the continuation score of a section that has a heading.
_HEADING_BOOST = 1.2

# Heading, display and list tags used within articles, and names that mark a container as part of an article.
_DISPLAY_TAGS = HEADING_TAGS | frozenset("blockquote figure pre table".split())
_LIST_TAGS = frozenset("dl ol ul".split())
_ARTICLE_PART_NAMES = frozenset(
    "abstract admonition callout caption info intro lead note paragraph quote standfirst summary tip warning".split()
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each row of `pages` (`page_id`, `url`, `html`).

    The text has one line per block, in document order, with character references decoded. It is empty for null and
    boilerplate-only pages. Malformed HTML is parsed leniently, much as in a browser. Time and memory are linear in
    page length, regardless of nesting depth.
    """
    html = sanitize_utf8("html")
    return map_rows(
        pages,
        ["page_id", "url"],
        [html],
        lambda page: (extract_page_text(page, threshold),),
        "text string",
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract blocks whose path scores at least `threshold` times the top score, plus headings directly above them."""
    elements, blocks = parse_blocks(html)
    layout = detect_layout(elements, blocks)
    path_by_element = _build_tag_paths(elements, layout)
    for block in blocks:
        path_by_element[block.element].add(block)
    title = path_by_element.get(layout.title)
    paths = list(dict.fromkeys(path_by_element.values()))
    if title and title.in_article and _is_heading_only(paths):
        for path in paths:
            path.in_article = False
    scores = _smooth_scores(_score_paths(paths, title))
    # One unpenalized letter scores 1, so even on a boilerplate-only page a block needs real prose to be selected.
    min_score = threshold * max(1, *scores.values())

    selected, precedes_content = [], False
    for index, block in reversed(list(enumerate(blocks))):
        path = path_by_element[block.element]
        if path.is_furniture and scores[path] < min_score:
            continue
        is_content_heading = (
            path.tag in HEADING_TAGS and precedes_content and not path.is_beside(title)
        )
        is_link_heavy = (
            path.link_share > _MAX_LINK_DENSITY and block.link_share > _MAX_LINK_DENSITY
        )
        precedes_content = is_content_heading or (
            scores[path] >= min_score > 0 and (not is_link_heavy or path is title)
        )
        if precedes_content:
            selected.append(index)
    return "\n".join(
        blocks[index].text
        for index in _drop_trailing_headings(selected[::-1], elements, blocks)
    )


@dataclass(eq=False)
class _Path:
    """A tag path from the root, with aggregate statistics for the blocks at that path.

    `own_weight` is the prior of the last element, and `weight` is the product of the priors along the path.
    """

    tag: str
    parent: "_Path | None" = field(repr=False)
    classes: str = ""
    is_set_apart: bool = False
    own_weight: float = 1.0
    weight: float = 1.0
    is_furniture: bool = False
    in_article: bool = False
    has_heading: bool = False
    blocks: int = 0
    length: int = 0
    squared_lengths: int = 0
    plain_length: float = 0.0
    punctuation: int = 0
    containers: set[Element | None] = field(default_factory=set)

    def step(self, element: Element, weight: float) -> "_Path":
        """Return the child path for `element`. Labels mark it as separate content unless they name an article part."""
        base = _Path("body", None) if element.tag == "main" else self
        is_separate = bool(element.labels) and _ARTICLE_PART_NAMES.isdisjoint(
            element.names
        )
        flags = (
            base.is_furniture or weight <= NAMED,
            self.in_article or element.tag == "article",
        )
        return _Path(
            element.tag,
            self,
            element.classes,
            is_separate,
            weight,
            base.weight * weight,
            *flags,
        )

    def add(self, block: Block) -> None:
        if self.tag in HEADING_TAGS:
            self.parent.has_heading = True
        self.blocks += 1
        self.length += len(block.text)
        self.squared_lengths += len(block.text) ** 2
        self.plain_length += block.plain_length
        self.punctuation += len(_PUNCTUATION.findall(block.text))
        self.containers.add(block.element.parent)

    @property
    def link_share(self) -> float:
        return 1 - self.plain_length / self.length

    @property
    def text_per_block(self) -> float:
        return self.plain_length / self.blocks

    def is_beside(self, title: "_Path | None") -> bool:
        """Return whether the title is inside an article and this path is not."""
        return title is not None and title.in_article and not self.in_article

    def fused_ratios(self) -> float:
        """Combine text per block, text per container and punctuation per container into one score.

        An article has all its paragraphs in one container, while each comment or teaser has its own.
        """
        if not self.blocks or self.link_share > _MAX_LINK_DENSITY:
            return 0.0
        text = self.plain_length / len(self.containers)
        punctuation = 1 + self.punctuation / len(self.containers)
        return self.weight * (self.text_per_block * text * punctuation) ** 0.5


def _build_tag_paths(elements: list[Element], layout: Layout) -> dict[Element, _Path]:
    """Map each element to its tag path. Elements with the same tags and labels up to the root share a path.

    The title's branch gets its own path; otherwise a page of unlabeled divs or table cells would collapse into one.
    """
    path_by_element = {elements[0]: _Path("body", None)}
    path_cache = {}
    for element in elements[1:]:
        parent = path_by_element[element.parent]
        weight = layout.weights.get(element, 1.0)
        key = (
            parent,
            element.tag,
            element.labels,
            weight,
            layout.goes_with_title(element),
        )
        if key not in path_cache:
            path_cache[key] = parent.step(element, weight)
        path_by_element[element] = path_cache[key]
    return path_by_element


def _is_heading_only(paths: list[_Path]) -> bool:
    """Return whether the article has no prose, or only a lead paragraph with the body text outside it."""
    prose = [
        path
        for path in paths
        if not path.is_furniture
        and path.tag not in HEADING_TAGS
        and path.fused_ratios()
    ]
    runs = (
        path
        for path in prose
        if path.tag == "p"
        and path.weight == 1
        and path.blocks > 2 * len(path.containers)
    )
    return sum(path.blocks for path in prose if path.in_article) <= any(runs)


def _score_paths(paths: list[_Path], title: _Path | None) -> dict[_Path, float]:
    """Compute unsmoothed path scores. If an article or the title's container has prose, penalize the other paths."""
    scores = {
        path: 0.0 if path.is_beside(title) else path.fused_ratios() for path in paths
    }
    article = _expand_to_descendants({title.parent} if title else set(), paths) | {
        path for path in paths if path.in_article
    }
    if any(
        scores[path] and not path.is_furniture and path.tag not in HEADING_TAGS
        for path in article
    ):
        scores = {
            path: score if path in article else score * _OUTSIDE_ARTICLE
            for path, score in scores.items()
        }

    best = max(scores, key=scores.get)
    nearby = (
        article
        if best in article and paths[0] not in article
        else _expand_to_descendants({best.parent}, paths)
    )
    for path in nearby.intersection(scores):
        if scores[path] and not path.is_furniture and path.tag in ("div", "p"):
            scores[path] = max(
                scores[path],
                scores[best]
                * _continuation_score(path, best, is_in_story=paths[0] not in nearby),
            )
    return scores


def _expand_to_descendants(roots: set[_Path | None], paths: list[_Path]) -> set[_Path]:
    for path in paths:
        if path.parent in roots:
            roots.add(path)
    return roots


def _continuation_score(path: _Path, best: _Path, is_in_story: bool) -> float:
    """Score how well a path with few blocks (a section, a lead or the text after an ad) continues the best path.

    Its blocks must be about as long as the best path's, or nearly half as long for a section with a heading.
    """
    ratio = min(1.0, path.text_per_block * best.length / best.squared_lengths)
    section = path.parent
    if (
        path.tag == "p"
        and section.has_heading
        and (is_in_story or section.tag == "section")
    ):
        is_similar_sibling = best.parent and (section.parent, section.classes) == (
            best.parent.parent,
            best.parent.classes,
        )
        if is_similar_sibling and section.tag == best.parent.tag == "section":
            return 1.0
        if len(path.containers) == 1 or section.tag == "section":
            return min(1.0, _HEADING_BOOST * ratio)
    return (
        min(1.0, path.weight / best.weight) * ratio**3
        if is_in_story and len(path.containers) == 1
        else 0.0
    )


def _smooth_scores(scores: dict[_Path, float]) -> dict[_Path, float]:
    """Propagate scores through the path tree, undamped within prose and damped across containers.

    A separately labeled container with its own prose inherits nothing, so ads and comments rely on their own scores.
    """
    non_root, with_prose = list(scores)[1:], set()
    for path in reversed(non_root):
        is_undamped = path.tag in PROSE_TAGS or path.parent.in_article
        scores[path.parent] = max(
            scores[path.parent], scores[path] * (1 if is_undamped else _OUTWARD)
        )
        is_display = path.tag in _DISPLAY_TAGS or (
            path.tag in _LIST_TAGS and path.parent.tag == "section"
        )
        if not is_display and (path.blocks or path in with_prose):
            with_prose |= {path, path.parent}
    display_paths = _expand_to_descendants(
        {path for path in non_root if path.in_article and path.tag in _DISPLAY_TAGS},
        non_root,
    )
    for path in non_root:
        if path.own_weight <= NAMED:
            factor = path.own_weight
        elif (
            path.tag in PROSE_TAGS
            or path in display_paths
            or (path.parent.in_article and path not in with_prose)
        ):
            factor = 1.0
        elif (
            path.is_set_apart
            and path in with_prose
            and path.tag != "td"
            and path.parent.tag not in PROSE_TAGS
        ):
            factor = 0.0
        else:
            factor = 1.0 if path.parent.in_article and path.tag != "div" else _INWARD
        scores[path] = max(scores[path], scores[path.parent] * factor)
    return scores


def _drop_trailing_headings(
    selected: list[int], elements: list[Element], blocks: list[Block]
) -> list[int]:
    """Drop trailing headings whose content was filtered out, such as the heading of a comments section."""
    last_block = dict.fromkeys(elements, -1) | {
        block.element: index for index, block in enumerate(blocks)
    }
    for element in reversed(elements[1:]):
        last_block[element.parent] = max(
            last_block[element.parent], last_block[element]
        )
    while (
        len(selected) > 1
        and (last := blocks[selected[-1]].element).tag in HEADING_TAGS
        and last_block[last.parent] > selected[-1]
    ):
        selected.pop()
    return selected
