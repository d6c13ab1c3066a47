"""Parse possibly malformed HTML into a tree and flag elements whose markup identifies them as boilerplate."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Prose elements and page layout elements. Both start a new block.
PROSE_TAGS = HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table ul".split()
)
LAYOUT_TAGS = set(
    """address article aside body center details dialog div fieldset footer form header hgroup hr main menu
    nav section summary tbody td tfoot th thead tr""".split()
)
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS

# Elements without an end tag, and elements that never contain readable text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Map each start tag to the open elements it implicitly closes and the elements that limit that scope.
_CELLS = ("td", "th")
_ROW_GROUPS = ("tbody", "tfoot", "thead")
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(_CELLS, (_CELLS, ("table",))),
    "tr": ((*_CELLS, "tr"), ("table",)),
    **dict.fromkeys(_ROW_GROUPS, ((*_CELLS, "tr", *_ROW_GROUPS), ("table",))),
}

# Tags, ARIA roles, and class or id keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_COMMENT_WORDS = {"comment", "commentlist", "comments", "replies", "reply", "respond"}
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe the content rather than the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """An HTML tree node. ``content`` holds its text nodes and child elements in document order."""

    __slots__ = ("classes", "content", "is_furniture", "is_unread", "parent", "tag")

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.classes = attributes.get("class")
        self.parent = parent
        self.content: list[Element | str] = []
        self.is_unread = tag in _IGNORED_TAGS
        self.is_furniture = tag in _BOILERPLATE_TAGS
        if attributes:
            # Avoid false positives: heading ids repeat the heading text, and syntax highlighters use a comment class.
            should_check_names = tag not in HEADINGS and parent.tag not in (
                "code",
                "pre",
            )
            names = (
                f"{attributes.get('class', '')} {attributes.get('id', '')}"
                if should_check_names
                else ""
            )
            words = {
                word.lower()
                for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
            }
            self.is_unread |= _is_hidden(attributes) or bool(words & _COMMENT_WORDS)
            self.is_furniture |= attributes.get("role") in _BOILERPLATE_ROLES or bool(
                words & _BOILERPLATE_WORDS
            )

    @property
    def children(self) -> list["Element"]:
        return [node for node in self.content if not isinstance(node, str)]

    def subtree(self) -> list["Element"]:
        """Return this element and its descendants in document order, without recursion."""
        elements, stack = [], [self]
        while stack:
            elements.append(stack.pop())
            stack += reversed(elements[-1].children)
        return elements

    def path_to_body(self) -> Iterator["Element"]:
        """Yield this element and its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


def parse_page(html: str) -> Element:
    """Return the parsed page body, excluding scripts, styles, controls, hidden elements and user comments."""
    builder = _TreeBuilder()
    # HTMLParser rejects some marked sections and oversized character references; handle both as browsers do.
    normalised_html = _OVERSIZED_CHAR_REFERENCE.sub(r"&#\1", html).replace(
        "<![", "<!-["
    )
    builder.feed(normalised_html.removeprefix("\N{BYTE ORDER MARK}"))
    # Flush trailing text with an empty comment. close() would rescan unfinished markup in quadratic time.
    builder.feed("<!---->")
    return builder.open_elements[0]


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _TreeBuilder(HTMLParser):
    """Builds the element tree, inferring optional end tags and ignoring unmatched ones."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open_elements = [Element("body", {}, None)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for tag_to_close in tags_to_close:
            if self._depth(tag_to_close) > max(map(self._depth, scope_tags), default=0):
                self._close(tag_to_close)
        parent = self.open_elements[-1]
        element = Element(tag, {name: value or "" for name, value in attrs}, parent)
        if not element.is_unread:
            parent.content.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self.open_elements))
            self.open_elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self._depth(tag):
            self.handle_starttag(tag, [])
        self._close(max(HEADINGS, key=self._depth) if tag in HEADINGS else tag)

    def handle_data(self, data: str) -> None:
        self.open_elements[-1].content.append(data)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        return self._depths[tag][-1] if self._depths[tag] else 0

    def _close(self, tag: str) -> None:
        depth = self._depth(tag)
        while depth and len(self.open_elements) > depth:
            self._depths[self.open_elements.pop().tag].pop()
