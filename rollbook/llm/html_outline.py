"""Parse an HTML page into block elements, each with a subtree hash and its associated text runs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html import unescape

import xxhash

# HTML elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Block elements that hold prose or table cell text, as opposed to layout containers.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu nav navbar navigation newsletter notice pagination popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Prefixes of class names that describe a wrapper's state or topic, such as "has-sidebar".
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Element:
    """A block element or an inline boilerplate element.

    ``furniture`` flags boilerplate. ``digest`` is the subtree hash, set on close if the element contains text.
    """

    __slots__ = (
        "tag",
        "parent",
        "furniture",
        "scope",
        "digest",
        "content",
        "link_balance",
    )

    def __init__(
        self,
        tag: str,
        parent: Element | None,
        is_boilerplate: bool = False,
        scope: int = 0,
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.furniture = is_boilerplate
        # 2 inside an article, 1 inside the main region, 0 elsewhere.
        self.scope = max(scope, parent.scope) if parent else scope
        self.digest: int | None = None
        self.content = [tag]
        # Positive if the link density of the element's own text exceeds 80%.
        self.link_balance = 0

    @property
    def is_prose(self) -> bool:
        """Whether this is likely article content, which should only be removed on strong evidence."""
        return self.scope > 0 or self.tag in _PROSE_TAGS


class Outline:
    """A single-pass HTML parser that, like a browser, tolerates unclosed, unmatched and truncated tags.

    A subtree's hash covers its block tags and text. Attributes are excluded because they can mark the active
    menu item or carry session ids. The hash is seeded with ``host``, so identical subtrees on different hosts
    hash differently.
    """

    def __init__(self, html: str, host: int) -> None:
        self.elements = [Element("", None)]
        self._runs: list[tuple[Element, str]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._in_link = False
        self._seed = host % 2**64
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            _, is_end, tag, attributes = markup.groups()
            if is_end:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._text(html[position:])
        while self._current.parent:
            self._close()

    def main_text(self, template_hashes: Container[int] = ()) -> str:
        """Extract the page text, removing boilerplate and subtrees whose hash is in ``template_hashes``.

        If an article remains, only its text is returned, falling back to the main region. If neither
        remains, blocks with high link density are also removed.
        """
        removed = set()
        for element in self.elements:
            if (
                element.digest in template_hashes
                or element.furniture
                or element.parent in removed
            ):
                removed.add(element)
        runs = [(owner, text) for owner, text in self._runs if owner not in removed]
        scope = max((owner.scope for owner, text in runs if text.strip()), default=0)
        fragments = (
            text if owner.scope == scope and (scope or owner.link_balance <= 0) else " "
            for owner, text in runs
        )
        return " ".join("".join(fragments).split())

    def _text(self, raw: str) -> None:
        text = unescape(raw)
        self._runs.append((self._current, text))
        if stripped := text.strip():
            self._current.content.append(stripped)
            self._current.link_balance += (
                len(stripped) if self._in_link else -4 * len(stripped)
            )

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._runs.append((self.elements[0], " "))
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        if tag in _BLOCK_TAGS:
            self._end_tag("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        self._in_link |= tag == "a"
        is_boilerplate, scope = _classify_start_tag(tag, attributes)
        if tag in _BLOCK_TAGS or is_boilerplate or self._open[tag]:
            self._current = Element(tag, self._current, is_boilerplate, scope)
            self.elements.append(self._current)
            self._open[tag] += 1
            if tag == "main" or (
                tag == "h1" and self._current.scope and not self._open["aside"]
            ):
                self._clear_furniture_marks()

    def _clear_furniture_marks(self) -> None:
        """Clear the boilerplate flag on the current element and its ancestors.

        An element that contains the main region or its headline is not boilerplate, regardless of its markup.
        """
        element = self._current
        while element:
            element.furniture, element = False, element.parent

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            self._close()

    def _close(self) -> None:
        element, self._current = self._current, self._current.parent
        self._open[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self._runs.append((self.elements[0], " "))
        if len(element.content) > 1:
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\0".join(element.content).encode(), self._seed
                )
                >> 1
            )
            self._current.content.append(str(element.digest))


def _classify_start_tag(tag: str, attributes: str) -> tuple[bool, int]:
    """Return whether a start tag marks boilerplate, and the scope that it opens."""
    attrs = (
        {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    role = attrs.get("role")
    is_boilerplate = tag in _BOILERPLATE_TAGS
    if attrs and tag not in ("html", "body"):
        names = f"{attrs.get('class', '')} {'' if tag in _PROSE_TAGS else attrs.get('id', '')}".split()
        words = {
            word
            for name in names
            if not name.startswith(_MODIFIER_PREFIXES)
            for word in re.split("[^a-z]+", name)
        }
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = (
            is_boilerplate
            or is_hidden
            or role in _BOILERPLATE_ROLES
            or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        )
    if "article" in (tag, role) or attrs.get("itemprop") == "articlebody":
        return is_boilerplate, 2
    return is_boilerplate, int("main" in (tag, role))
