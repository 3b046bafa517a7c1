"""Parse an HTML page into text blocks, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Elements whose content is never rendered as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that do not start a new text block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Elements present in every page, even when their tags are omitted.
IMPLIED_TAGS = frozenset(["body", "head", "html"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure text within an article. All other block elements are layout containers.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
# The innermost open elements that each start tag implicitly closes. Any block also closes a <p>.
IMPLICIT_CLOSE_RULES = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names like "has-sidebar" or "tag-cookies" do not describe the element itself.
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(\d{9,})")


@dataclass(eq=False)
class TagPath:
    """A path from the root, shared by elements with the same tags and classes at every level.

    Layout containers without a class are distinguished by position. ``names`` holds the tokens of
    the class, id and role attributes, and ``elements`` counts the elements matching the path.
    """

    parent: "TagPath | None"
    tag: str
    names: frozenset[str]
    elements: int = 0
    children: dict = field(default_factory=dict)


class TextBlock(NamedTuple):
    """A run of text between block boundaries, with the number of characters inside links."""

    path: TagPath
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths, parents first, and its text blocks in document order."""
    # Python rejects very long integers, and any nine-digit code point is outside Unicode anyway.
    html = _OVERLONG_CHARREF_PATTERN.sub(
        lambda match: f"&#{match[1].lstrip('0')[:9] or 0}", html
    )
    # Drop unterminated markup: it is not text, and the parser would repeatedly scan for its end.
    markup_end = html.rfind(">") + 1
    trailing_text = re.split(r"<[a-zA-Z/!?]", html[markup_end:], maxsplit=1)[0]
    parser = _BlockParser()
    # The parser buffers trailing text until more markup follows, so append a comment to flush it.
    parser.feed(f"{html[:markup_end]}{trailing_text}<!-- -->")
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = [TagPath(None, "body", frozenset(), elements=1)]
        self.blocks: list[TextBlock] = []
        # Stack of open elements as (tag, path); the path is None if the element is not rendered.
        self._open: list[tuple[str, TagPath | None]] = [("body", self.paths[0])]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in VOID_TAGS or tag in IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_inline = tag in INLINE_TAGS or tag in NON_CONTENT_TAGS
        while not is_inline and self._open[-1][0] in (
            "p",
            *IMPLICIT_CLOSE_RULES.get(tag, ()),
        ):
            self._close_innermost()
        parent = self._open[-1][1]
        if parent is None or tag in NON_CONTENT_TAGS or _is_hidden(attributes):
            self._push(tag, None)
        elif tag == "a":
            self._in_link = "href" in attributes
        elif not is_inline:
            self.end_block()
            self._push(tag, self._path_below(parent, tag, attributes))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in HEADING_TAGS and self._open[-1][0] in HEADING_TAGS:
            tag = self._open[-1][0]
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; the inherited method may raise."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            path = next(path for _, path in reversed(self._open) if path)
            self.blocks.append(TextBlock(path, text, self._link_chars))
        self._parts, self._link_chars = [], 0

    def _push(self, tag: str, path: TagPath | None) -> None:
        self._open.append((tag, path))
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        tag, path = self._open[-1]
        if path:
            self.end_block()
            self._in_link = False
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _path_below(self, parent: TagPath, tag: str, attributes: dict) -> TagPath:
        raw_names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        names = frozenset(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", raw_names)),
            )
        )
        position = None if tag in TEXT_TAGS else len(parent.children)
        child_key = tag, names, attributes.get("class") or position
        if child_key not in parent.children:
            parent.children[child_key] = TagPath(parent, tag, names)
            self.paths.append(parent.children[child_key])
        parent.children[child_key].elements += 1
        return parent.children[child_key]


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
