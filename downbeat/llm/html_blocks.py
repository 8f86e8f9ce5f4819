"""Lenient HTML parser that builds a tree of block elements and text runs, even from malformed markup."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

TEXT = "#text"
# Blocks nested deeper than this become siblings, as in a browser.
MAX_DEPTH = 100

# Block-level tags by role: prose, containers of other blocks, and boilerplate that is never part of an article.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article center details div hgroup main section table tbody td tfoot th thead tr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
# Elements whose content is never rendered as text, and void elements, which have no end tag.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tokens in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Matches words and numbers, excluding numeric IDs such as the one in "post-1234".
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|(?<=[A-Za-z])\d+|(?<!\d)\d\d?(?!\d)")
# Modifier classes like "has-comments" or "tag-social" describe an element without identifying its role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*", re.I
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True)
class Block:
    """A block element with its `children`, or a run of `text`. `name` holds its role, class and id tokens."""

    tag: str
    name: tuple[str, ...] = ()
    children: list[Block] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    @property
    def is_article(self) -> bool:
        return self.tag in ("article", "main") or "role=main" in self.name

    @property
    def is_named_furniture(self) -> bool:
        return not BOILERPLATE_WORDS.isdisjoint(self.name)


def parse_blocks(page: str) -> Block:
    """Parse a page and return its root block, decoding character references and collapsing whitespace."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        attributes = markup[3]
        if is_end_tag:
            parser.close(tag)
        elif tag:
            name, is_hidden = _parse_attributes(attributes)
            is_inline_boilerplate = tag in (
                "a",
                "ins",
                "span",
            ) and not BOILERPLATE_WORDS.isdisjoint(name)
            if (
                tag in HIDDEN_TAGS or is_hidden or is_inline_boilerplate
            ) and tag not in ("html", "body"):
                position = (
                    position
                    if tag in VOID_TAGS or attributes.endswith("/")
                    else _find_element_end(tag, page, position)
                )
            else:
                parser.open(tag, name)
    parser.add_text(page[position:])
    parser.end_run()
    return parser.open_blocks[0]


class _BlockParser:
    def __init__(self) -> None:
        self.open_blocks = [Block("html")]
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if text:
            self._run.append(html.unescape(text))
            self._link_chars += len(self._run[-1]) * self._in_link

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.open_blocks[-1].children.append(
                Block(TEXT, text=text, link_chars=min(self._link_chars, len(text)))
            )
        self._run, self._link_chars = [], 0

    def open(self, tag: str, name: tuple[str, ...]) -> None:
        if tag == "a":
            self._in_link = True
        elif tag in ("br", "hr"):
            self.end_run()
        elif _is_block(tag):
            self.end_run()
            while (
                self.open_blocks[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ()))
                or len(self.open_blocks) > MAX_DEPTH
            ):
                self.open_blocks.pop()
            self.open_blocks.append(Block(tag, name))
            self.open_blocks[-2].children.append(self.open_blocks[-1])

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif _is_block(tag):
            self.end_run()
            self._in_link = False
            for depth in range(len(self.open_blocks) - 1, 0, -1):
                if self.open_blocks[depth].tag == tag:
                    del self.open_blocks[depth:]
                    break


def _is_block(tag: str) -> bool:
    return tag in PROSE_TAGS or tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's role, class and id tokens, and whether it is hidden."""
    if not attributes:
        return (), False
    values = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    tokens = _NAME_WORD.findall(
        _MODIFIER_CLASS.sub(
            "", " ".join(values.get(key, "") for key in ("role", "class", "id"))
        )
    )
    name = tuple(dict.fromkeys(map(str.lower, tokens))) + ("role=main",) * (
        values.get("role") == "main"
    )
    return name, "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))


def _find_element_end(tag: str, page: str, position: int) -> int:
    """Return the end offset of the element that is open at `position`.

    An unclosed script or style extends to the end of the page. Any other unclosed element ends at `position`.
    """
    is_raw_text, depth = tag in ("script", "style"), 1
    tag_pattern = re.compile(
        rf"<({'/' if is_raw_text else '/?'}){re.escape(tag)}(?![^\s/>])[^>]*+>", re.I
    )
    for markup in tag_pattern.finditer(page, position):
        depth += -1 if markup[1] else 1
        if not depth:
            return markup.end()
    return len(page) if is_raw_text else position
