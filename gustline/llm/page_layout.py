"""Page layout detection: derive prior weights for elements and identify the title from the markup."""

from collections import Counter
from typing import NamedTuple

from gustline.llm.html_blocks import HEADING_TAGS, AD_AND_CONSENT_NAMES, Block, Element

# Semantic HTML tags for boilerplate, and class, id or role tokens that suggest it.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = AD_AND_CONSENT_NAMES | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs byline comment comments complementary contentinfo copyright "
    "dialog disclaimer footer gdpr header login logo masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup recommended related replies reply respond share sharing sidebar signup social subscribe "
    "toolbar topbar trending widget".split()
)
# Tokens that distinguish an article header from a site header.
_ARTICLE_NAMES = frozenset("article entry post story".split())
# Tokens for text content, and generic tokens that only describe an element's position or structure.
_TEXT_NAMES = frozenset("body content text".split())
_LAYOUT_NAMES = (
    _ARTICLE_NAMES
    | _TEXT_NAMES
    | frozenset(
        "area articles bar block bottom box button buttons col column container form global icons inner item items left "
        "link links list main outer page panel posts primary reader right secondary section side site slot stories this "
        "thread top unit user wrap wrapper".split()
    )
)

# Weights for explicit boilerplate labels, like `share-buttons`, and for labels that only contain a boilerplate token,
# like `market-share`. Even explicit boilerplate is selected if its text scores high enough to offset the penalty.
NAMED, HINTED = 0.005, 0.3

_SENTENCE_LENGTH = 80


class Layout(NamedTuple):
    """A page's priors and title. `weights` holds only weights below 1, which also apply to an element's descendants.

    `towards_title` maps each ancestor of `title` to its child on the path to the title.
    """

    weights: dict[Element, float]
    title: Element | None
    towards_title: dict[Element, Element]

    def goes_with_title(self, element: Element) -> bool:
        """Return whether `element` is on the title's branch, or is a sibling section with the same tag and classes."""
        title_branch = self.towards_title.get(element.parent)
        if title_branch is None or (element.tag, element.classes) != (
            title_branch.tag,
            title_branch.classes,
        ):
            return False
        return (
            element is title_branch or element.tag == "section" or bool(element.classes)
        )


def detect_layout(elements: list[Element], blocks: list[Block]) -> Layout:
    """Detect the layout. The title is the non-boilerplate `h1` with the most prose in its article, then in siblings."""
    article_of: dict[Element, Element | None] = {elements[0]: None}
    for element in elements[1:]:
        article_of[element] = (
            element if element.tag == "article" else article_of[element.parent]
        )
    weights = _compute_element_weights(elements, blocks)
    boilerplate = _find_boilerplate(elements, weights)

    length_by_article = Counter()
    length_by_parent = Counter()
    for block in blocks:
        if block.element not in boilerplate and block.element.tag not in HEADING_TAGS:
            length_by_article[article_of[block.element]] += block.plain_length
            length_by_parent[block.element.parent] += block.plain_length
    del length_by_article[None]
    headlines = (
        block.element
        for block in blocks
        if block.element.tag == "h1" and block.element not in boilerplate
    )
    title = max(
        headlines,
        key=lambda el: (length_by_article[article_of[el]], length_by_parent[el.parent]),
        default=None,
    )
    if title is None:
        return Layout(weights, None, {})

    title_ancestors, node = {}, title
    while node.parent:
        title_ancestors[node.parent], node = node, node.parent

    # Comments and teasers are marked up as separate articles, inside or next to the one that contains the title.
    other_articles = [
        el for el in elements if el.tag == "article" and el not in title_ancestors
    ]
    if not length_by_article[article_of[title]]:
        sibling_counts = Counter(el.parent for el in other_articles)
        other_articles = [
            el
            for el in other_articles
            if length_by_parent[title.parent] and sibling_counts[el.parent] > 1
        ]
    return Layout(weights | dict.fromkeys(other_articles, 0.0), title, title_ancestors)


def _compute_element_weights(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Compute prior weights from tags and labels, exempting elements that wrap the main content.

    If there is an article outside the boilerplate, `NAMED` is squared so that long comment threads cannot outscore it.
    """
    weights, content_elements = {}, set()
    for element in elements[1:]:
        if element.tag in ("article", "main") or element.parent in content_elements:
            content_elements.add(element)
        if (weight := _get_element_weight(element, element in content_elements)) < 1:
            weights[element] = weight

    boilerplate = _find_boilerplate(elements, weights)
    content_blocks = [block for block in blocks if block.element not in boilerplate]
    prose_lengths = [
        block.plain_length
        for block in content_blocks
        if block.element.tag not in HEADING_TAGS
    ]
    has_main_content = (
        len(prose_lengths) < len(content_blocks)
        and sum(prose_lengths) >= _SENTENCE_LENGTH
    )
    wrappers = _find_content_wrappers(
        elements,
        blocks,
        {"h1", "main"} if has_main_content else {"main", *HEADING_TAGS},
    )
    overrides = {NAMED: NAMED**2} if has_main_content else {}
    return {
        element: overrides.get(weight, weight)
        for element, weight in weights.items()
        if element not in wrappers
    }


def _get_element_weight(element: Element, in_main_content: bool) -> float:
    tags, names = _BOILERPLATE_TAGS, _BOILERPLATE_NAMES
    if not element.labels and element.tag not in tags:
        return NAMED if element.tag == "form" else 1.0
    if in_main_content or (element.names | element.parent.names) & _ARTICLE_NAMES:
        tags, names = tags - {"header"}, names - {"header"}
    if element.tag in tags:
        return 0.0
    matches = {label for label in element.labels if label & names}
    if element.tag == "main" or any(
        label & _ARTICLE_NAMES and label & _TEXT_NAMES
        for label in element.labels - matches
    ):
        return 1.0
    if element.tag == "form" or any(
        label - names <= _LAYOUT_NAMES for label in matches
    ):
        return NAMED
    return HINTED if matches else 1.0


def _find_boilerplate(
    elements: list[Element], weights: dict[Element, float]
) -> set[Element]:
    """Find explicit boilerplate and its descendants, except `main`, which is only nested there by an unclosed tag."""
    boilerplate = set()
    for element in elements:
        if element.tag != "main" and (
            element.parent in boilerplate or weights.get(element, 1) <= NAMED
        ):
            boilerplate.add(element)
    return boilerplate


def _find_content_wrappers(
    elements: list[Element], blocks: list[Block], headline_tags: set[str]
) -> set[Element]:
    """Find elements exempt from penalties: articles with a headline, and containers with one and most of the text."""
    lengths = dict.fromkeys(elements, 0.0)
    for block in blocks:
        lengths[block.element] += block.plain_length
    with_headline = set()
    for element in reversed(elements[1:]):
        lengths[element.parent] += lengths[element] * (
            element.tag not in _BOILERPLATE_TAGS
        )
        if element.tag in headline_tags or element in with_headline:
            with_headline.add(element.parent)
    wrappers = {
        el
        for el in with_headline
        if el.tag in ("div", "form", "section")
        and lengths[el] > lengths[elements[0]] / 2
    }
    return wrappers | {el for el in with_headline if el.tag == "article"}
