"""Parse a web page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML elements grouped by role: prose structure, page layout, void elements, and elements whose content is never
# extracted as text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
PROSE_TAGS = (
    HEADING_TAGS
    | TABLE_TAGS
    | set(
        "hgroup p pre blockquote ul ol li dl dt dd figure figcaption details summary".split()
    )
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog search".split())
LAYOUT_TAGS = BOILERPLATE_TAGS | set(
    "main article section div center address fieldset".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe object video audio button select textarea".split()
)
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
TAGS_CLOSED_BY_BLOCK = HEADING_TAGS | {"p"}

# Keywords in class, id and role attributes that indicate boilerplate around an article.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(ad|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumb|pagination|header"
    r"|masthead|footer|contentinfo|copyright|sidebar|aside|complementary|widget|related|share|social|newsletter"
    r"|subscribe|cookie|consent|notice|alert|popup|modal|dialog|comment|reply|replies|discussion)s?(?![a-z])"
)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|\d+")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of tags and class names from the root, shared by all matching block elements of a page."""

    tag: str = ""
    names: str = ""
    parent: "TagPath | None" = field(default=None, repr=False)
    elements: int = 0


@dataclass(slots=True)
class TextBlock:
    """Text between two block boundaries, with whitespace collapsed, and its number of link characters."""

    path: TagPath
    text: str
    linked: int


class PageParser(HTMLParser):
    """Parses possibly malformed HTML into ``blocks`` in document order and ``paths`` with parents first."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.paths = [TagPath(elements=1)]
        self._known: dict[tuple, TagPath] = {}
        self._path = self.paths[0]
        self._unread = False
        self._stack: list[tuple[str, TagPath, bool]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        # Python's parser rejects unknown marked sections; browsers treat them as comments.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if (
            tag in VOID
            or tag in ("html", "head", "body")
            or (tag == "a" and "href" not in attributes)
        ):
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        names, is_hidden = _parse_attributes(attributes) if attrs else ("", False)
        if tag in BLOCK_TAGS:
            while (
                self._path.tag in TAGS_CLOSED_BY_BLOCK
                or self._path.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._path.tag)
            self._end_block()
        self._stack.append((tag, self._path, self._unread))
        self._open[tag] += 1
        self._unread |= is_hidden or tag in IGNORED_TAGS
        if tag in BLOCK_TAGS:
            if (path_key := (tag, names, self._path)) not in self._known:
                self._known[path_key] = TagPath(*path_key)
                self.paths.append(self._known[path_key])
            self._path = self._known[path_key]
            self._path.elements += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if (
                tag not in BLOCK_TAGS
                and tag not in IGNORED_TAGS
                and tag != "a"
                and self._stack[-1][0] in BLOCK_TAGS
            ):
                return
            closed_tag, parent_path, self._unread = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            self._path = parent_path

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._path, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[str, bool]:
    """Return an element's normalised class, id and role names, and whether it is hidden.

    Digits are stripped so that ``post-1`` and ``post-2`` share a path.
    """
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return WORD_BOUNDARY.sub(" ", names).lower(), is_hidden or bool(
        HIDDEN_STYLE.search(attributes.get("style") or "")
    )
