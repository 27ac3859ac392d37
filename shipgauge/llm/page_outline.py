"""Lenient parsing of an HTML page into an element tree and its text blocks."""

from __future__ import annotations

import functools
import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
_CONTAINERS = _name_set("article center div form main section td")
_BLOCKS = _CONTAINERS | _name_set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 "
    "h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th "
    "thead tr ul"
)
_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT = _name_set("iframe noembed noframes noscript script style textarea title")
_DOCUMENT_TAGS = _name_set("body head html")
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_ENDS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer menu nav object select svg template video"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsense adslot advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer gdpr masthead menu menubar modal "
    "nav navbar navigation newsletter notice notices overlay pager pagination popup promo "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget"
)
# Subsets of the above: keywords for user comments, and keywords that may also be section topics.
_COMMENT_WORDS = _name_set("comment commentlist comments disqus replies reply respond")
_TOPIC_WORDS = _name_set(
    "alert consent copyright dialog discussion foot modal navigation recommended related search "
    "sharing social"
)
_ARTICLE_WORDS = _name_set("article entry post story")
_CONTENT_WORDS = _ARTICLE_WORDS | _name_set("content main")
_MENU_TAGS = _name_set("center div dl ol section table ul")
_LIST_TAGS = _name_set("dl ol ul")
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(
    "(has|no|with|is|tag|category)[-_]|[a-z]+[-_](open|closed|enabled|disabled|allowed)$"
)
_LAYOUT_NAME = re.compile("(content|main)[-_]((and|with)[-_])?sidebar")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d\d+")
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

_MENU_SHARE = 0.7
_PARENT_SHARE = 0.5
_ARTICLE_BONUS = 2.5
_NAME_BONUS = 1.25
_HEADLINE_BONUS = 5.0
_BODY_CHARS = 250
_MAX_SUSPECT_SCORE = 150
_PROSE_LINK_SHARE = 0.3


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


class HostConsensus(NamedTuple):
    """A host's usually selected paths, usually rejected paths and recurring link lists."""

    winners: Collection[int] = ()
    losers: Collection[int] = ()
    menus: Collection[int] = ()


@dataclass(frozen=True)
class _Tag:
    """A parsed start tag. ``step`` is its name and classes, with page-specific parts normalized.

    ``id_words`` holds the boilerplate keywords in its id, if nothing else flags it as boilerplate.
    """

    name: str
    classes: str = ""
    step: str = ""
    bonus: float = 1.0
    is_furniture: bool = False
    is_suspect: bool = False
    is_comment: bool = False
    may_be_layout: bool = False
    id_words: frozenset[str] = frozenset()
    is_header: bool = False
    is_article: bool = False


def _split_label_words(*labels: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD.findall(" ".join(labels)))


@functools.lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> _Tag:
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        token
        for token in attrs.get("class", "").split()
        if not _STATE_CLASS.match(token)
    ]
    words = _split_label_words(
        *classes, attrs.get("role", ""), attrs.get("itemprop", "")
    )
    has_boilerplate_role = name == "form" or bool(words & _BOILERPLATE_WORDS)
    if name not in _HEADINGS and name not in ("span", "a"):
        # Heading and anchor ids are derived from their text, so they do not indicate a role.
        words |= _split_label_words(attrs.get("id", ""))
    boilerplate_words = words & _BOILERPLATE_WORDS
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(_INVISIBLE.search(attrs.get("style", "")))
    name_bonus = _NAME_BONUS if name == "main" or words & _CONTENT_WORDS else 1.0
    return _Tag(
        name=name,
        classes=attrs.get("class", ""),
        step=".".join(
            [name, *sorted({_SERIAL_NUMBER.sub("#", token) for token in classes})]
        ),
        bonus=_ARTICLE_BONUS if name == "article" else name_bonus,
        is_furniture=is_hidden or name in _BOILERPLATE_TAGS,
        is_suspect=has_boilerplate_role or bool(boilerplate_words),
        is_comment=bool(words & _COMMENT_WORDS),
        may_be_layout=name == "form" or bool(_LAYOUT_NAME.search(attributes)),
        id_words=frozenset() if has_boilerplate_role else boilerplate_words,
        is_header=name == "header" or "header" in words,
        is_article=name in ("article", "main") or bool(words & _ARTICLE_WORDS),
    )


@dataclass(eq=False, slots=True)
class _Element:
    tag: _Tag
    parent: _Element | None = None
    path: int = 0
    block_depth: int = 0
    in_link: bool = False
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    holds_lead: bool = False
    holds_main: bool = False
    holds_article: bool = False
    holds_heading: bool = False
    holds_prose: bool = False
    holds_list: bool = False
    follows_prose: bool = False
    leads_away: bool = False
    is_aside: bool = False
    is_dropped: bool = False
    is_link_list: bool = False
    doubts: int = 0
    prose: float = 0.0
    has_headline: bool = False

    @property
    def score(self) -> float:
        """Content score, capped at that of a short paragraph inside suspected boilerplate."""
        score = (
            self.prose * self.tag.bonus * (_HEADLINE_BONUS if self.has_headline else 1)
        )
        if self.doubts and score > 0:
            return score / (1 + score / _MAX_SUSPECT_SCORE) / self.doubts**2
        return score


@dataclass(slots=True)
class _Block:
    owner: _Element
    pieces: list[tuple[_Element, str]] = field(default_factory=list)


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, name, attributes)`` for each text run and the tag after it."""
    pos = 0
    while markup := _MARKUP.search(page, pos):
        slash, name, attributes = markup.groups("")
        yield page[pos : markup.start()], bool(slash), (
            name := name.lower()
        ), attributes
        pos = markup.end()
        if name in _RAW_TEXT and not slash and not attributes.endswith("/"):
            pos = _RAW_END[name].search(page, pos).start()
    yield page[pos:], False, "", ""


class Outline:
    """A page's text grouped by container, built in linear time and memory at any nesting depth."""

    def __init__(self, page: str):
        self._open = [_Element(_Tag("body", step="body"))]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._elements = list(self._open)
        self._blocks = [_Block(self._open[0])]
        for text, is_end_tag, name, attributes in _tokenize_html(page):
            if text:
                self._add_text(text)
            if name == "br":
                self._add_text(" ")
            elif name and name not in _DOCUMENT_TAGS and name not in _RAW_TEXT:
                self._end(name) if is_end_tag else self._start(name, attributes)
        self._sum_up()
        self._set_furniture_aside()
        self._weigh()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self._blocks[-1].pieces.append((self._open[-1], text))
        self._open[-1].chars += len(text.strip())

    def _begin_block(self) -> None:
        if not self._blocks[-1].pieces:
            self._blocks.pop()
        self._blocks.append(_Block(self._open[self._open[-1].block_depth]))

    def _innermost(self, names: Sequence[str]) -> int:
        return max((self._depths[name][-1] for name in names), default=0)

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag.name].pop()

    def _start(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCKS
        if is_block:
            self._close(self._depths["p"][-1])
        if name in _IMPLIED_ENDS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_ENDS[name])
            if close_depth > (scope_depth if is_block else self._open[-1].block_depth):
                self._close(close_depth)
        if name not in _VOID and (
            is_block or name == "a" or not attributes.endswith("/")
        ):
            tag = _parse_tag(name, attributes)
            parent = self._open[-1]
            depth = len(self._open)
            element = _Element(
                tag,
                parent,
                path=_hash(tag.step, parent.path) if is_block else parent.path,
                block_depth=depth if is_block else parent.block_depth,
                in_link=parent.in_link
                or (name == "a" and "href" in attributes.lower()),
                in_article=parent.in_article or tag.is_article,
                holds_lead=name in ("h1", "main"),
                holds_main=name == "main",
                holds_article=name in ("article", "main"),
                holds_heading=name in _HEADINGS,
                holds_list=name in _LIST_TAGS,
                leads_away=name == "a" and "//" in attributes,
            )
            self._depths[name].append(depth)
            self._open.append(element)
            self._elements.append(element)
        if is_block:
            self._begin_block()

    def _end(self, name: str) -> None:
        depth = self._depths[name][-1]
        block_depth = self._open[-1].block_depth
        if name in _BLOCKS or name in _BOILERPLATE_TAGS or depth > block_depth:
            self._close(depth)
        if name in _BLOCKS or self._open[-1].block_depth != block_depth:
            self._begin_block()

    def _sum_up(self) -> None:
        for element in reversed(self._elements[1:]):
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += (
                element.chars if element.in_link else element.link_chars
            )
            is_prose = (
                element.tag.name == "p" and element.chars > 2 * element.link_chars
            )
            element.holds_prose |= is_prose and not element.in_link
            parent.holds_prose |= element.holds_prose
            parent.holds_lead |= element.holds_lead
            parent.holds_main |= element.holds_main
            parent.holds_article |= element.holds_article and not element.tag.is_comment
            parent.holds_heading |= element.holds_heading
            parent.holds_list |= element.holds_list
            parent.leads_away |= element.leads_away

    def _set_furniture_aside(self) -> None:
        """Flag boilerplate elements so they are excluded from their ancestors' text.

        An element flagged only by name may still be or contain the article, with a score penalty.
        """
        has_article = self._elements[0].holds_article
        prose_parents = set()
        for element in self._elements[1:]:
            tag, parent = element.tag, element.parent
            element.follows_prose = parent.is_link_list or parent in prose_parents
            if element.holds_prose:
                prose_parents.add(parent)
            is_link_dense = (
                tag.name in _MENU_TAGS
                and element.link_chars > _MENU_SHARE * element.chars
            )
            is_link_dense = (
                is_link_dense and not element.holds_lead and not element.holds_prose
            )
            may_be_references = element.follows_prose and (
                element.in_article or element.leads_away
            )
            element.is_link_list = (
                is_link_dense and element.holds_list and may_be_references
            )
            is_banner = tag.is_header and not (
                element.holds_heading and element.in_article
            )
            element.is_dropped = (
                parent.is_dropped
                or tag.is_furniture
                or (is_link_dense and not element.is_link_list)
                or (is_banner and tag.name == "header")
                or (tag.is_comment and not element.holds_lead)
            )
            is_penalized = is_banner or (
                tag.is_suspect and not _is_boilerplate_exempt(element, has_article)
            )
            is_penalized = is_penalized and not element.holds_main
            element.doubts = parent.doubts + is_penalized
            element.is_aside = element.is_dropped or is_penalized

    def _weigh(self) -> None:
        """Score elements by text length minus a link penalty, halved per enclosing container."""
        for block in self._blocks:
            owner = block.owner
            block.pieces = [
                fragment
                for fragment in block.pieces
                if not fragment[0].is_dropped and fragment[0].doubts == owner.doubts
            ]
            for element, text in block.pieces:
                owner.prose += len(text.strip()) * (-0.5 if element.in_link else 1)
                owner.has_headline = owner.tag.name == "h1"
        for element in reversed(self._elements[1:]):
            if element.is_aside or element.is_link_list:
                continue
            is_container = element.tag.name in _CONTAINERS
            is_subsection = is_container and element.chars < element.parent.chars
            element.parent.prose += element.prose * (
                _PARENT_SHARE if is_subsection else 1
            )
            # Propagate the headline flag up to the first container that also has body text.
            if not is_container or element.prose < _BODY_CHARS:
                element.parent.has_headline |= element.has_headline

    @functools.cached_property
    def _contenders(self) -> list[_Element]:
        """Containers with prose, by descending score. Penalized ones must resemble an article."""
        root, *elements = self._elements
        containers = [
            element for element in elements if element.tag.name in _CONTAINERS
        ]
        articles = (
            element for element in containers if element.tag.name in ("article", "main")
        )
        has_article = any(
            not (article.doubts or article.is_dropped) for article in articles
        )

        def is_candidate(element: _Element) -> bool:
            has_content = element.holds_heading or element.prose >= _BODY_CHARS
            has_article_markup = element.holds_article or element.has_headline
            return not element.doubts or (
                has_content and (has_article_markup or not has_article)
            )

        candidates = (
            elem
            for elem in (*containers, root)
            if elem.prose > 0 and is_candidate(elem)
        )
        return sorted(candidates, key=lambda element: -element.score)

    def paths(self) -> list[int]:
        """Return the distinct tag/class path hashes of containers with prose, best score first."""
        return list(dict.fromkeys(element.path for element in self._contenders))

    def link_lists(self) -> dict[_Element, int]:
        """Return a text hash for each link list that may be an article's references."""
        list_roots, blocks_by_list = {}, defaultdict(list)
        for element in self._elements:
            if element.is_link_list or element.parent in list_roots:
                list_roots[element] = list_roots.get(element.parent, element)
        for block in self._blocks if list_roots else ():
            if block.owner in list_roots:
                blocks_by_list[list_roots[block.owner]].append(block)
        return {
            element: _hash(_join_block_text(blocks))
            for element, blocks in blocks_by_list.items()
        }

    def _chosen(self, consensus: HostConsensus) -> _Element:
        """Select the top-scoring container, unless the host consensus prefers another candidate.

        A top container that the consensus has not rejected may belong to a rare layout, so it is
        overridden only by one that contains an article rather than a teaser.
        """
        best = self._contenders[0]
        preferred = next(
            (elem for elem in self._contenders if elem.path in consensus.winners), best
        )
        is_article = preferred.has_headline or (
            preferred.prose >= _BODY_CHARS and not best.holds_heading
        )
        return preferred if is_article or best.path in consensus.losers else best

    def text(self, consensus: HostConsensus = HostConsensus()) -> str:
        """Return the text of the selected container, excluding boilerplate.

        If the container has a content-like name and no headline, matching siblings are included.
        """
        if not self._contenders:
            return ""
        selected = self._chosen(consensus)
        list_hashes = self.link_lists() if consensus.menus else {}
        included = {selected}
        merge_siblings = selected.tag.bonus == _NAME_BONUS and not selected.holds_lead
        for element in self._elements[1:]:
            if element.parent in included:
                if (
                    not element.is_aside
                    and list_hashes.get(element) not in consensus.menus
                ):
                    included.add(element)
            elif (
                merge_siblings
                and element.parent is selected.parent
                and element.tag == selected.tag
            ):
                included.add(element)
        return _join_block_text(
            block for block in self._blocks if block.owner in included
        )


def _is_boilerplate_exempt(element: _Element, page_has_article: bool) -> bool:
    """Return whether a boilerplate-like name denotes an article wrapper or a section topic."""
    tag = element.tag
    if tag.may_be_layout and (element.holds_lead or element.holds_article):
        return True
    is_prose = (
        element.holds_prose and element.link_chars < _PROSE_LINK_SHARE * element.chars
    )
    is_topic = tag.id_words <= _TOPIC_WORDS or (
        tag.name == "section" and element.holds_heading
    )
    is_section = element.parent.in_article or (
        element.holds_heading and not page_has_article
    )
    return bool(tag.id_words) and is_prose and is_topic and is_section


def _join_block_text(blocks: Iterable[_Block]) -> str:
    lines = ("".join(text for _, text in block.pieces).split() for block in blocks)
    return "\n".join(" ".join(words) for words in lines if words)
