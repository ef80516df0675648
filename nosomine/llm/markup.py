"""Tokenize possibly malformed HTML into tags and text, with context features for scoring."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import dropwhile
from typing import NamedTuple

# Page zones, used only as features and not as filters. MAIN is the element marked up as the
# article, and MARGIN is everything outside it. FURNITURE is anything else with a boilerplate cue.
# If the page declares no article, CORE is the first large prose container from the headline onward,
# and the rest is PLAIN.
MAIN, MARGIN, FURNITURE, CORE, PLAIN = "main", "margin", "furniture", "core", "plain"

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|noframes)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CAMEL_CASE_BOUNDARY_RE = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_NAMING_ATTRIBUTE_RE = re.compile(
    r"""(?i)(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\shidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none"""
)

# Block-level elements, void elements, and elements implicitly closed by a sibling of the same tag.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Elements that group text blocks rather than forming one themselves.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)

# Tags, and words in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " disclaimer discussion footer gdpr masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing sidebar social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)

# Class name prefixes and suffixes that describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_STATE_SUFFIXES = ("-open", "-closed", "-enabled", "-disabled")

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose id is often just an anchor generated from the heading, such as "related-work".
_ANCHOR_TARGET_TAGS = _HEADING_TAGS | {"section"}

# Article markers: tags with their priority, and class names, ids or roles that must match in full.
_ARTICLE_TAGS = {"article": 3, "main": 2}
_ARTICLE_NAMES = frozenset(
    "article article-body articlebody content entry main main-content post story".split()
)


class Token(NamedTuple):
    """An HTML tag (with empty ``text``) or the decoded text between two tags.

    For a tag, ``kind`` is its name in angle brackets, or ``<span>`` for any non-link inline tag.
    For text, it is ``a`` inside a link and the enclosing block's name otherwise. ``breaks`` is true
    for tags that separate blocks. ``cue`` is the tag or word that suggests the token is inside
    boilerplate, prefixed with ``#`` if it comes from an anchor. ``bare_zone`` is the zone ignoring
    article declarations and cues, and ``is_declared`` is true inside the declared article element.
    """

    zone: str
    cue: str
    kind: str
    text: str
    n_words: int
    breaks: bool
    bare_zone: str
    is_declared: bool


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    text_kind: str
    attributes: str = ""
    cue: str = ""
    is_header: bool = False
    claim: int = 0
    n_words: int = 0
    n_prose: int = 0
    has_headline: bool = False
    n_linked: int = 0
    is_declared: bool = False
    bare_zone: str = PLAIN


def tokenize(html: str) -> list[Token]:
    """Return a page's tokens in document order, skipping comments, scripts, styles and the title."""
    root = current = _Element("body", None, "body")
    elements, raw_tokens, n_open, position = [], [], Counter(), 0

    def close_element(name: str) -> _Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            n_open[closed.name] -= 1
            if closed.name == name:
                return closed

    def add_text(raw: str) -> None:
        text = unescape(raw)
        words = text.split()
        # For writing systems without spaces, estimate one word per ten characters.
        n_words = max(len(words), len(words[0]) // 10) if words else 0
        current.n_words += n_words
        current.n_linked += n_words * (current.text_kind == "a")
        current.n_prose += n_words * (current.text_kind not in ("a", "h1"))
        raw_tokens.append((current, current.text_kind, text, n_words, False))

    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, name, attributes = match.groups()
        if not name:
            continue
        name, element = name.lower(), current
        is_block = name in _BLOCK_TAGS
        if closing_slash:
            element = close_element(name) if n_open[name] else current
        elif name not in _VOID_TAGS:
            if is_block and n_open["p"]:
                close_element("p")
            if (
                name == current.name
                and name in _IMPLICITLY_CLOSED_TAGS
                or name == "a"
                and n_open[name]
            ):
                close_element(name)
            kind = (
                name
                if (is_block or name == "a") and not n_open["a"]
                else current.text_kind
            )
            element = _Element(name, current, kind, attributes)
            _parse_element_cues(element)
            elements.append(element)
            if is_block or name == "a" or not attributes.endswith("/"):
                current = element
                n_open[name] += 1
        tag = name if is_block or name == "a" else "span"
        raw_tokens.append((element, f"<{tag}>", "", 0, is_block))
    if position < len(html):
        add_text(html[position:])

    _mark_comments(elements)
    has_article = _mark_article(root, elements)
    _mark_core([root, *elements])

    def get_zone(element: _Element) -> str:
        if has_article and not element.is_declared:
            return MARGIN
        return FURNITURE if element.cue else MAIN if has_article else element.bare_zone

    return [
        Token(get_zone(elem), elem.cue, *fields, elem.bare_zone, elem.is_declared)
        for elem, *fields in raw_tokens
    ]


def _parse_element_cues(element: _Element) -> None:
    name = element.name
    attributes = element.attributes
    element.cue, element.is_header = (
        f"<{name}>" * (name in _BOILERPLATE_TAGS),
        name == "header",
    )
    element.claim, element.has_headline = _ARTICLE_TAGS.get(name, 0), name == "h1"
    if not attributes or name in ("html", "body", "main"):
        return
    cues = [
        element.cue,
        "hidden" * bool(_HIDDEN_ATTRIBUTE_RE.search(attributes.lower())),
    ]
    # Skip <pre> content, since syntax highlighters use class names such as "comment".
    for attribute, value in (
        _NAMING_ATTRIBUTE_RE.findall(attributes) if element.text_kind != "pre" else ()
    ):
        anchor_prefix = "#" * (
            attribute.lower() == "id" and name in _ANCHOR_TARGET_TAGS
        )
        for label in (
            _CAMEL_CASE_BOUNDARY_RE.sub("-", value.strip("\"'")).lower().split()
        ):
            is_modifier = label.startswith(_MODIFIER_PREFIXES) or label.endswith(
                _STATE_SUFFIXES
            )
            words = set() if is_modifier else set(re.findall("[a-z]+", label))
            cues += (anchor_prefix + word for word in words & _BOILERPLATE_WORDS)
            element.is_header |= "header" in words and words.isdisjoint(_ARTICLE_NAMES)
            element.claim = max(element.claim, label in _ARTICLE_NAMES)
    element.cue = max(cues)


def _mark_comments(elements: list[_Element]) -> None:
    """Flag likely user comments: articles that have no heading and are nested in a longer one."""
    article_by_element, n_words = {}, Counter()
    for element in elements:
        if article := (
            element
            if element.name == "article"
            else article_by_element.get(element.parent)
        ):
            article_by_element[element] = article
            n_words[article] += element.n_words
    titled_articles = {
        article
        for element, article in article_by_element.items()
        if element.name in _HEADING_TAGS
    }
    for article in n_words.keys() - titled_articles:
        if n_words[article] < n_words[article_by_element.get(article.parent)]:
            article.cue = article.cue or "<article>"


def _mark_article(root: _Element, elements: list[_Element]) -> bool:
    """Propagate cues and mark the declared article, if any. Parents must precede their children."""
    n_page_words = root.n_words + sum(element.n_words for element in elements)
    for element in reversed(elements):
        # An element with the headline and most of the words wraps the article, so ignore its cues.
        if element.has_headline and 2 * element.n_words > n_page_words:
            element.cue, element.is_header = "", False
        if 4 * element.n_linked > element.n_words:
            element.cue = element.cue.removeprefix("#")
        if not element.cue or element.cue.startswith("#") and element.parent.claim:
            element.parent.n_words += element.n_words
            element.parent.n_linked += element.n_linked
            element.parent.has_headline |= element.has_headline

    candidates = []
    for element in elements:
        parent_cue = element.parent.cue
        element.cue = (
            element.cue or parent_cue
            if parent_cue.startswith("#")
            else parent_cue or element.cue
        )
        is_large_article = element.claim > 1 and 3 * element.n_words > root.n_words
        if (
            element.claim
            and (is_large_article or element.has_headline)
            and not element.cue
        ):
            candidates.append(element)
    article = max(
        candidates, key=lambda elem: (elem.claim, elem.has_headline), default=None
    )
    declared = {article}
    # If the article has no headline, look for one outside it, in an enclosing candidate.
    if article and not article.has_headline:
        titled_candidate = next(
            (elem for elem in candidates if elem.has_headline), None
        )
        remaining_elements = dropwhile(
            lambda elem: elem is not titled_candidate, elements
        )
        declared.add(
            next(
                (
                    elem
                    for elem in remaining_elements
                    if elem.name == "h1" and not elem.cue
                ),
                None,
            )
        )
    for element in elements:
        element.is_declared = element in declared or element.parent.is_declared
        element.is_header |= element.parent.is_header
        if element.is_header and not element.is_declared:
            element.cue = element.cue or "<header>"
    return article is not None


def _mark_core(elements: list[_Element]) -> None:
    """Mark the main prose container, and any others with matching markup, as the CORE zone."""
    content_elements = [elem for elem in elements if not elem.cue]
    for element in reversed(content_elements):
        if element.name not in _CONTAINER_TAGS:
            element.parent.n_prose += element.n_prose
    containers = [
        elem
        for elem in content_elements
        if elem.name in _CONTAINER_TAGS and elem.n_prose
    ]
    if not containers:
        return
    from_headline = set(dropwhile(lambda elem: elem.name != "h1", content_elements))
    candidates = [
        elem
        for elem in containers
        if elem in from_headline or from_headline and elem.has_headline
    ]
    largest = max(candidates or containers, key=lambda elem: elem.n_prose)
    core = next(
        (elem for elem in candidates if 3 * elem.n_prose >= largest.n_prose), largest
    )

    n_cells = Counter(elem.parent for elem in content_elements if elem.name == "td")

    def get_markup_signature(elem: _Element) -> tuple:
        is_only_cell = elem.name == "td" and n_cells[elem.parent] == 1
        return elem.name, elem.attributes.lower() or (
            elem.parent.parent if is_only_cell else elem.parent
        )

    core_signature = get_markup_signature(core)
    for container in containers:
        if get_markup_signature(container) == core_signature:
            container.bare_zone = CORE
    for element in content_elements:
        if element.name not in _CONTAINER_TAGS:
            element.bare_zone = element.parent.bare_zone
