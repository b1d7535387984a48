"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags: prose elements, and containers that group other blocks.
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address hgroup summary".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
CONTAINER_TAGS = TABLE_TAGS | frozenset(
    "article main section div center details fieldset".split()
)

# Tags, ARIA landmark roles and class name keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog form button select label".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disclaimer footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
ARTICLE_WORDS = frozenset(
    "article articlebody content entry lead main post story".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_UNWRAPPED_TAGS = frozenset(("html", "head", "body"))
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Deeper elements are flattened into their ancestor at this depth. Their text is preserved.
_MAX_DEPTH = 64

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r"(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id\s*=|role|hidden|style", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Role(Enum):
    """An element's role as inferred from its markup. ``FURNITURE`` means boilerplate."""

    NONE = "none"
    ARTICLE = "article"
    FURNITURE = "furniture"


class Label(NamedTuple):
    """Key for matching nodes across trees. ``names`` holds the id and classes, without digits."""

    tag: str
    names: str = ""
    role: Role = Role.NONE


# Leaf labels: a regular text block, and a block that is mostly link text.
TEXT = Label("#text")
LINKS = Label("#links")


@dataclass(slots=True)
class Node:
    """An element, or a leaf with text block indices in ``blocks``. May represent several nodes."""

    label: Label
    children: list["Node"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    repeats: int = 1


class Page:
    """A parsed page: ``title``, ordered text ``blocks``, indices of ``headings``, and the tree."""

    def __init__(self, html: str):
        self.title = ""
        self.blocks: list[str] = []
        self.headings: list[int] = []
        self.root = Node(Label("body"))
        self._open = [self.root]
        self._too_deep: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

        parts = iter(_MARKUP.split(html.removeprefix("\ufeff")))
        self._pieces.append(next(parts))
        for raw_tag, raw_text, tag, attributes, text in zip(*[parts] * 5):
            if tag and tag[0] == "/":
                self._end_tag(tag[1:].lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or _plain(raw_text)
            if text:
                self._pieces.append(text)
                self._link_chars += self._in_link * len(text.strip())
        self._end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _UNWRAPPED_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        self._in_link |= tag == "a" and "href" in attributes.lower()
        label = _build_label(
            tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if not is_block and label.role is not Role.FURNITURE:
            return
        self._end_block()
        if self._open[-1].label.tag == "p" and (is_block or tag in BOILERPLATE_TAGS):
            self._open.pop()
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if len(self._open) < _MAX_DEPTH:
            node = Node(label)
            self._open[-1].children.append(node)
            self._open.append(node)
        elif tag != "p" and tag not in _IMPLIED_ENDS:
            self._too_deep[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
        if self._too_deep.get(tag):
            self._too_deep[tag] -= 1
        else:
            self._close((tag,), ())

    def _close(self, tags, boundary_tags) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].label.tag
            if tag in tags:
                self._end_block()
                self._in_link = False
                del self._open[depth:]
            if tag in tags or tag in boundary_tags:
                return

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := _plain("".join(self._pieces)):
            label = LINKS if self._link_chars > 0.7 * len(text) else TEXT
            self._open[-1].children.append(Node(label, blocks=[len(self.blocks)]))
            if self._open[-1].label.tag in HEADINGS:
                self.headings.append(len(self.blocks))
            self.blocks.append(text)
        self._pieces, self._link_chars = [], 0


def _plain(text: str) -> str:
    if "&" in text:
        # Truncate numeric character references, which could exceed Python's int conversion limit.
        text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
    return " ".join(text.split())


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> Label:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('id', '')} {attrs.get('class', '')}".split()
    # A name such as "has-sidebar" or "tag-menu" describes the page, not the element.
    own_names = [
        name for name in names if not re.match("(has|with|no|tag|category)[-_]", name)
    ]
    role_hints = " ".join(
        [*own_names, attrs.get("role", ""), attrs.get("itemprop", "")]
    )
    words = {
        word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(role_hints)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    # Ignore boilerplate keywords on headings, whose ids are usually generated from their text.
    if (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or (words & BOILERPLATE_WORDS and tag not in HEADINGS)
    ):
        role = Role.FURNITURE
    else:
        role = (
            Role.ARTICLE
            if tag in ("article", "main") or words & ARTICLE_WORDS
            else Role.NONE
        )
    return Label(tag, re.sub(r"\d", "", " ".join(sorted(names))), role)
