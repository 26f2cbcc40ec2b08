"""Lenient HTML parser that approximates browser tree construction, including implied tags."""

import re
from collections import Counter
from collections.abc import Container
from html import unescape

# Tag names, grouped by how the HTML standard treats them.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li listing main nav p plaintext pre search section summary table xmp""".split()
    )
)
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "colgroup", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_SPECIAL_TAGS = BLOCK_TAGS | _SCOPE_TAGS | _TABLE_PART_TAGS
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - {"address", "div", "p"}
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _SPECIAL_TAGS),
    "dd": ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "optgroup": ({"optgroup"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}

# As in browsers, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 128

# Unterminated comments and tags match through to the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
          | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
          | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_RAW_TEXT_END["plaintext"] = re.compile(r"\Z")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class Element:
    """An HTML element whose ``children`` are text nodes and nested elements."""

    def __init__(self, name: str, attributes: dict[str, str] | None = None):
        self.name = name
        self.attributes = attributes or {}
        self.children: list[str | Element] = []


def parse(html: str) -> Element:
    """Parse an HTML page and return its body element. Accepts any string and runs in linear time."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(_decode_char_references(html[position : markup.start()]))
        position = markup.end()
        name = (markup[2] or "").lower()
        if markup[1]:
            builder.end(name)
        elif name in RAW_TEXT_TAGS and not builder.closes_itself(name, markup[3]):
            end_tag = _RAW_TEXT_END[name].search(html, position)
            content = html[position : end_tag.start()]
            position = end_tag.end()
            builder.start(name, markup[3])
            builder.add_text(
                _decode_char_references(content) if name == "textarea" else content
            )
            builder.end(name)
        elif name:
            builder.start(name, markup[3])
    builder.add_text(_decode_char_references(html[position:]))
    return builder.body


def _decode_char_references(text: str) -> str:
    """Decode character references.

    Python rejects very long integers, so they are truncated to eight significant digits, already beyond Unicode's range.
    """
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    return {
        name.lower(): _decode_char_references("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Builds an element tree rooted at ``body``.

    No ``head`` element is needed: valid head content is invisible anywhere, and any other content closes the head.
    """

    def __init__(self):
        self.body = Element("body")
        self._open = [self.body]
        self._open_names = Counter()

    def add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].name in _TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._open[-1].children.append(text)

    def closes_itself(self, name: str, attributes: str) -> bool:
        """Return whether a tag is void or self-closing. A trailing slash only applies in SVG and MathML."""
        in_foreign_content = (
            name in ("math", "svg")
            or self._open_names["math"]
            or self._open_names["svg"]
        )
        return (
            name in VOID_TAGS or bool(in_foreign_content) and attributes.endswith("/")
        )

    def start(self, name: str, attributes: str) -> None:
        if name in ("html", "body"):
            self.body.attributes = _parse_attributes(attributes) | self.body.attributes
        elif name != "head" and (
            name not in _TABLE_PART_TAGS or self._open_names["table"]
        ):
            self._imply_tags(name)
            self._push(
                Element(name, _parse_attributes(attributes) if attributes else None)
            )
            if self.closes_itself(name, attributes):
                self._pop()

    def end(self, name: str) -> None:
        if name in _TABLE_PART_TAGS or name == "table":
            self._close({name}, {"table", "template"})
        elif name in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        elif name == "template":
            self._close({name}, ())
        elif name == "br" or (name == "p" and not self._close({name}, _SCOPE_TAGS)):
            self._open[-1].children.append(Element(name))
        elif name in _SPECIAL_TAGS and name != "p":
            self._close(
                {name}, _SCOPE_TAGS | LIST_TAGS if name == "li" else _SCOPE_TAGS
            )
        elif name != "p" and not self._close({name}, _SPECIAL_TAGS):
            self._close_across_blocks(name)

    def _imply_tags(self, name: str) -> None:
        if name in _TABLE_PART_TAGS:
            parents = (
                _TABLE_STRUCTURE_TAGS
                if name in CELL_TAGS
                else _TABLE_STRUCTURE_TAGS - {"tr"} if name == "tr" else {"table"}
            )
            while (
                self._open[-1].name not in parents and self._open[-1].name != "template"
            ):
                self._pop()
            if name in CELL_TAGS and self._open[-1].name != "tr":
                self._push(Element("tr"))
            return
        if name in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[name])
        if name in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if name in HEADING_TAGS and self._open[-1].name in HEADING_TAGS:
            self._pop()
        if name == "table" and self._open[-1].name in _TABLE_STRUCTURE_TAGS:
            self._close({"table"}, ())

    def _find(self, names: set[str], scope_tags: Container[str]) -> int:
        """Return the depth of the innermost open element in ``names``, or 0 if there is none in scope."""
        if any(self._open_names[name] for name in names):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].name in names:
                    return depth
                if self._open[depth].name in scope_tags:
                    break
        return 0

    def _close(self, names: set[str], scope_tags: Container[str]) -> bool:
        depth = self._find(names, scope_tags)
        while len(self._open) > depth > 0:
            self._pop()
        return depth > 0

    def _close_across_blocks(self, name: str) -> None:
        """Close a misnested inline element.

        In ``<b><p>one</b>two``, the paragraph moves out of the inline element, which then applies only to "one".
        """
        if depth := self._find({name}, _SCOPE_TAGS):
            inline = self._open.pop(depth)
            self._open_names[name] -= 1
            self._open[depth - 1].children.append(inline.children.pop())
            if inline.attributes.keys() & {"hidden", "style"}:
                for element in self._open[depth:]:
                    n_closed = len(element.children) - (element is not self._open[-1])
                    clone = Element(name, inline.attributes)
                    clone.children, element.children[:n_closed] = element.children[
                        :n_closed
                    ], [clone]

    def _push(self, element: Element) -> None:
        if len(self._open) > MAX_DEPTH:
            self._pop()
        self._open[-1].children.append(element)
        self._open.append(element)
        self._open_names[element.name] += 1

    def _pop(self) -> None:
        self._open_names[self._open.pop().name] -= 1
