"""Split a web page into text blocks and hash the element subtrees that contain them.

Parsing is lenient, as in a browser: missing or unmatched end tags are tolerated, and malformed markup never raises.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import xxhash

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ANY_BLOCK = "any block"
# Maps a start tag to the open elements it implicitly closes and the containers that limit the scope of that rule.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Boilerplate is detected by tag name or by a keyword in the element's class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# A name with one of these prefixes describes the element's state or topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category has is no tag with without".split())

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<hidden>{"|".join(_NON_RENDERED_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=hidden)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Eight digits are enough to range-check a character reference, and Python rejects integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """The text between block-level tags, with flags for boilerplate (``is_furniture``) and article content."""

    text: str
    is_furniture: bool
    in_article: bool


class Subtree(NamedTuple):
    """A block-level element with text: a hash of its tags and text, and the range of blocks it contains.

    ``in_article`` is true for ``article`` and ``main`` elements and their descendants. ``in_article_tag`` is true
    only for ``article`` elements and their descendants.
    """

    digest: int
    first_block: int
    end_block: int
    in_article: bool
    in_article_tag: bool


class _Element(NamedTuple):
    tag: str
    first_block: int
    is_furniture: bool
    in_article: bool
    # The element's texts and child subtree hashes. An inline element shares its parent's list.
    content: list[bytes]


class Page:
    """A parsed page, with ``blocks`` in document order and ``subtrees`` in post-order."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", 0, False, False, [])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []

        position = int(html.startswith("\ufeff"))
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["slash"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._begin(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()
        self._close_down_to(1)

    def main_blocks(self) -> list[str | None]:
        """Return each block's text, or ``None`` if it is boilerplate or outside the page's articles (if any)."""
        has_article = any(
            block.in_article and not block.is_furniture for block in self.blocks
        )
        return [
            (
                None
                if block.is_furniture or block.in_article != has_article
                else block.text
            )
            for block in self.blocks
        ]

    def _add_text(self, text: str) -> None:
        if (
            text
            and self._open[-1].is_furniture
            == self._open[self._depth(_ANY_BLOCK)].is_furniture
        ):
            self._text.append(
                unescape(_DECIMAL_REFERENCE.sub(r"\1", text)) if "&" in text else text
            )

    def _begin(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            if tag != "br" and self._depth("p"):
                self._close_down_to(self._depth("p"))
            siblings, containers = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if siblings and (depth := max(map(self._depth, siblings))) > max(
                map(self._depth, containers)
            ):
                self._close_down_to(depth)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and not is_block)
        ):
            return
        parent = self._open[-1]
        is_article = tag in ("article", "main")
        # The main element is content even inside a wrapper with a name like "content-and-sidebar".
        is_boilerplate = tag != "main" and (
            parent.is_furniture or _is_boilerplate(tag, attributes, parent.in_article)
        )
        self._depths[tag].append(len(self._open))
        if is_block:
            self._depths[_ANY_BLOCK].append(len(self._open))
        content = [] if is_block else parent.content
        self._open.append(
            _Element(
                tag,
                len(self.blocks),
                is_boilerplate,
                parent.in_article or is_article,
                content,
            )
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag does not close a block element that was opened inside it.
        if self._depth(tag) > (0 if tag in _BLOCK_TAGS else self._depth(_ANY_BLOCK)):
            self._close_down_to(self._depth(tag))

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            container = self._open[self._depth(_ANY_BLOCK)]
            self.blocks.append(
                Block(text, container.is_furniture, container.in_article)
            )
            container.content.append(text.encode())
        self._text.clear()

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag not in _BLOCK_TAGS:
                continue
            self._depths[_ANY_BLOCK].pop()
            if element.content:
                digest = xxhash.xxh3_64_digest(
                    b"\n".join([element.tag.encode(), *element.content])
                )
                self._open[-1].content.append(digest)
                block_range = element.first_block, len(self.blocks)
                article_flags = (
                    element.in_article,
                    element.tag == "article" or self._depth("article") > 0,
                )
                self.subtrees.append(
                    Subtree(
                        int.from_bytes(digest, signed=True),
                        *block_range,
                        *article_flags,
                    )
                )


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Return whether an element's own tag or attributes mark it as hidden or boilerplate."""
    # Keep headers inside an article, since they contain the headline.
    exempt = {"header"} if in_article else set()
    if tag in _BOILERPLATE_TAGS and tag not in exempt:
        return True
    for name, *value_groups in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(value_groups)
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        # Skip heading ids: they are anchors generated from the heading text, as in "related-work".
        if name in ("class", "role") or (name == "id" and tag not in _HEADING_TAGS):
            names = (re.split("[-_]+", token) for token in value.split())
            if any(
                words[0] not in _QUALIFIERS
                and _BOILERPLATE_WORDS.intersection(words) - exempt
                for words in names
            ):
                return True
    return False
