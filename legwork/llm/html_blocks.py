"""Parse an HTML page into text blocks, each with its path of block-level tags from the root.

The parser makes a single linear-time pass over the markup. Missing, unmatched and misnested end tags
are handled much as a browser would handle them.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level elements, and void elements (which have no content).
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open block elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Elements whose content is never extracted, and elements that mark boilerplate around an article.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that indicate boilerplate, and those that indicate main content.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion foot footer gdpr header legal masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply search share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-cookies describe the element's content, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises an error when parsing integers with thousands of digits. Eight already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class TagPath:
    """A path shared by all elements with the same chain of tags and keywords. Always created after its parent."""

    parent: "TagPath | None" = field(repr=False)
    tag: str
    words: frozenset[str]

    @property
    def is_furniture(self) -> bool:
        """Whether the last element's tag or keywords mark it as boilerplate, such as a menu, footer or ad."""
        return self.tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            self.words
        )


class TextBlock(NamedTuple):
    """A run of text between block-level tags, with entities decoded and whitespace collapsed."""

    path: TagPath
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    in_link: bool
    is_unread: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return the page's tag paths (parents first) and its text blocks in document order."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return list(parser.paths.values()), parser.blocks


class _PageParser:
    def __init__(self):
        root = TagPath(None, "body", frozenset())
        self.paths: dict[tuple, TagPath] = {(): root}
        self.blocks: list[TextBlock] = []
        self._open = [_Element(root.tag, root, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if not self._open[-1].is_unread:
            text = (
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._parts.append(text)
            self._link_chars += (
                len(" ".join(text.split())) if self._open[-1].in_link else 0
            )

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                block_tag := self._open[-1].path.tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block_depth)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.end(tag)
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in IGNORED_TAGS and attributes.endswith("/"))
        ):
            return

        _, path, block_depth, in_link, is_ignored = self._open[-1]
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        if is_block:
            path = self.paths.setdefault(
                (path, tag, keywords), TagPath(path, tag, keywords)
            )
            block_depth = len(self._open)
        self._depths[tag].append(len(self._open))
        is_ignored = is_ignored or is_hidden or tag in IGNORED_TAGS
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(_Element(tag, path, block_depth, in_link, is_ignored))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        depths = self._depths[tag]
        if depths and (
            tag in BLOCK_TAGS
            or tag in IGNORED_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close(depths[-1])

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(self._open[-1].path, text, self._link_chars)
                )
            self._parts, self._link_chars = [], 0

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id, role and itemprop, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    keywords = frozenset(
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", identifiers))
    )
    style = values.get("style", "")
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(style)
    )
    return keywords, bool(is_hidden)
