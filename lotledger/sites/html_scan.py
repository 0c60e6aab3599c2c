"""Parse listing pages into the text fragments used by the extraction rules.

This is the only per-row Python in the library, because Spark expressions cannot resolve element
nesting. The fragments are interpreted in :mod:`html_fields`. This module imports only the
standard library so that it can be serialized with the UDF and run on the executors.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

FRAGMENTS_TYPE = """struct<
    scripts: array<string>, meta_title: string, labels: array<struct<label: string, text: string>>,
    details: array<string>, country: string, availability: string, bid_row: string, seller_item: string,
    has_date_tag: boolean, end_timestamp: string>"""

# Element selectors, as (role, tag name or None for any tag, required CSS classes).
_ROLES = (
    ("country", "span", {"show-country-name"}),
    ("availability", None, {"listing-available-info"}),
    ("date", "span", {"date", "date-localize"}),
    ("date", "span", {"info-value", "noborder-tiny", "date-localize"}),
    ("label", "strong", {"group-title-label"}),
    ("group button", "button", {"group-title"}),
    ("group link", "a", {"group-link"}),
    ("item", "div", {"item"}),
    *((name, name, set()) for name in ("strong", "ul", "li", "tr", "meta", "script")),
)
# HTML void elements, plus script and style, whose content and end tag are matched with the start tag.
_CHILDLESS_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split(),
    "script",
    "style",
}

_MARKUP = re.compile(
    r"""<(?:
        ( (?: /[a-zA-Z] | (?=[sS]) ((?i:script|style)) (?=[\s/>]) | [a-zA-Z] )     # a tag,
          [^>=]*+ (?: = (?: \s*"[^"]*" | \s*'[^']*' )? [^>=]*+ )*+ ) >             # with any '>' in quoted values,
        (?(2) (?: (?<=/>)                                                          # and unless it closes itself,
                | ( [^<]*+ (?: <(?!/(?i:\2)\s*>) [^<]*+ )*+ ) (?:<[^>]*>)? ))      # all of a script or style;
      | !--.*?(?:-->|\Z)                                                           # or a comment;
      | [!?/a-zA-Z][^>]*>?                                                         # or a declaration or cut tag
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"(/?)([^\s/]+)(.*)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_OPENS, _CLOSES, _STANDS_ALONE = range(3)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, treating numeric references beyond Python's integer digit limit as out of range."""
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


class _TagReader(dict):
    """Cache mapping raw tag text to (tag type, name, roles, attributes), since most tags recur on every page."""

    def __missing__(self, raw_tag: str) -> tuple[int, str, set[str], dict[str, str]]:
        slash, name, attr_text = _TAG.match(raw_tag).groups()
        name = name.lower()
        attr_matches = _ATTRIBUTE.findall(attr_text)
        attributes = {
            key.lower(): _decode_entities("".join(value))
            for key, *value in attr_matches
        }
        classes = set(attributes.get("class", "").split())
        roles = {
            role
            for role, tag, required_classes in _ROLES
            if tag in (None, name) and required_classes <= classes
        }
        is_self_closing = attr_text.endswith("/") and not (
            attr_matches and attr_matches[-1][3].endswith("/")
        )
        tag_type = (
            _CLOSES
            if slash
            else _STANDS_ALONE if is_self_closing or name in _CHILDLESS_TAGS else _OPENS
        )
        self[raw_tag] = (tag_type, name, roles, attributes)
        return self[raw_tag]


class _Page:
    """A tokenized HTML page. Elements are identified by their start tag's index; text node i follows tag i."""

    def __init__(self, html: str, tag_cache: _TagReader):
        parts = _MARKUP.split(html)
        self._tags = tag_cache
        self._sources = parts[1::4]
        self.scripts = parts[3::4]
        self._raw_texts = parts[4::4]
        self._lead, *self.texts = [
            (_decode_entities(text) if "&" in text else text).strip()
            for text in parts[::4]
        ]
        self.ends = ends = [len(self._sources)] * len(self._sources)
        self.elements: dict[str, list[int]] = defaultdict(list)
        stack: list[tuple[str, int]] = []
        open_count: dict[str, int] = defaultdict(int)
        for tag_index, raw_tag in enumerate(self._sources):
            if raw_tag is None:
                continue
            tag_type, name, roles, _ = tag_cache[raw_tag]
            if tag_type == _CLOSES:
                closed_name = None
                while open_count[name] and closed_name != name:
                    closed_name, element = stack.pop()
                    open_count[closed_name] -= 1
                    ends[element] = tag_index
                continue
            for role in roles:
                self.elements[role].append(tag_index)
            if tag_type == _OPENS:
                stack.append((name, tag_index))
                open_count[name] += 1
            else:
                ends[tag_index] = tag_index

    def first(self, role: str) -> int | None:
        return next(iter(self.elements[role]), None)

    def having(self, role: str, attribute: str, value: str) -> list[int]:
        return [
            element
            for element in self.elements[role]
            if self.attribute(element, attribute) == value
        ]

    def inside(self, ancestor: int | None, role: str) -> list[int]:
        return (
            []
            if ancestor is None
            else [i for i in self.elements[role] if ancestor < i < self.ends[ancestor]]
        )

    def around(self, position: int, role: str) -> int | None:
        elements = self.elements[role]
        for i in range(bisect(elements, position) - 1, -1, -1):
            if position < self.ends[elements[i]]:
                return elements[i]
        return None

    def around_phrase(self, phrase: str, role: str) -> int | None:
        """Find the first text node containing ``phrase`` and return its closest ancestor with the given role."""
        for position, text in enumerate([self._lead, *self.texts], -1):
            if phrase in text:
                return self.around(position, role)
        return None

    def holds_one_text(self, element: int) -> bool:
        """Return whether an element contains only one text node and its wrapper elements. Whitespace counts as text."""
        text_positions = [
            position
            for position in range(element, self.ends[element])
            if self._raw_texts[position]
        ]
        return len(text_positions) == 1 and all(
            raw_tag is not None
            and (
                self._tags[raw_tag][0] == _CLOSES
                or i <= text_positions[0] < self.ends[i]
            )
            for i, raw_tag in enumerate(
                self._sources[element : self.ends[element]], element
            )
        )

    def attribute(self, element: int | None, name: str) -> str | None:
        return (
            None if element is None else self._tags[self._sources[element]][3].get(name)
        )

    def text(self, element: int | None) -> str | None:
        return (
            None
            if element is None
            else " ".join(filter(None, self.texts[element : self.ends[element]]))
        )


def _extract_labels(page: _Page) -> list[dict]:
    labels = []
    for label in page.elements["label"]:
        button = page.around(label, "group button")
        group = page.around(label, "group link") if button is None else button
        labels.append({"label": page.text(label), "text": page.text(group)})
    return labels


def _extract_detail_lines(page: _Page) -> list[str]:
    for heading in page.elements["strong"]:
        if "Listing Details" in page.text(heading) and page.holds_one_text(heading):
            lists = page.inside(page.around(heading, "item"), "ul")
            return (
                [page.text(item) for item in page.inside(lists[0], "li")]
                if lists
                else []
            )
    return []


def _extract_fragments(page: _Page) -> dict:
    titles = page.having("meta", "name", "parsely-title")
    return {
        "scripts": [
            page.scripts[script]
            for script in page.having("script", "type", "application/ld+json")
        ],
        "meta_title": page.attribute(titles[0], "content") if titles else None,
        "labels": _extract_labels(page),
        "details": _extract_detail_lines(page),
        "country": page.text(page.first("country")) or None,
        "availability": page.text(page.first("availability")),
        "bid_row": page.text(page.around_phrase("Winning Bid", "tr")),
        "seller_item": page.text(page.around_phrase("Private Party or Dealer", "item")),
        "has_date_tag": page.first("date") is not None,
        "end_timestamp": page.attribute(page.first("date"), "data-timestamp"),
    }


def scan_pages(pages: Iterable[str | None]) -> list[dict | None]:
    """Extract each page's fragments in the FRAGMENTS_TYPE schema. Malformed HTML never raises an error."""
    tag_cache = _TagReader()
    return [
        None if html is None else _extract_fragments(_Page(html, tag_cache))
        for html in pages
    ]
