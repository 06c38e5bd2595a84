"""Per-page helper: parse one stored page into raw strings and arrays.

The page is tokenized once by a regular expression into a light element tree; a single document-order pass then picks out the handful of
elements the catalog needs. Nothing is cleaned here: ids, names, years, ratings
and durations are derived afterwards by native Spark expressions.
"""

from __future__ import annotations

import re
from html import unescape

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
# An element whose end tag may be left out: what it closes when it begins, and where looking for that stops.
_CELLS = ({"td", "th"}, {"tr", "table"})
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "td": _CELLS, "th": _CELLS, "tr": ({"tr"}, {"table"})}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "ordered")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.ordered = None

    def cls(self) -> str:
        return self.attrs.get("class") or ""

    def has_class(self, name: str) -> bool:
        return name in self.cls().split()

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(out)

    def elements(self):
        """Descendant elements in document order."""
        if getattr(self, "ordered", None) is not None:
            return iter(self.ordered)
        return self._walk()

    def _walk(self):
        stack = list(reversed([c for c in self.children if not isinstance(c, str)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if not isinstance(c, str)]))

    def ancestor_with_class(self, name: str) -> bool:
        p = self.parent
        while p is not None:
            if p.has_class(name):
                return True
            p = p.parent
        return False


# One regex pass over the markup: comments, declarations and processing
# instructions are skipped; a tag captures its name and raw attribute text,
# where quoted values may contain ">". Possessive quantifiers keep the time linear,
# also in tags that never end.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([A-Za-z][^\s/>]*+)"
    r"((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*'|(?=[^\"'])|[\"']))*+)>",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


def _attrs(raw: str) -> dict:
    out: dict = {}
    for m in _ATTR.finditer(raw):
        name = m.group(1).lower()
        if name in out:
            continue
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4)
        out[name] = unescape(value) if value else ""
    return out


def parse_tree(html: str) -> Node:
    """A light element tree: void elements never open, an end tag closes the
    nearest open element of its name (stray end tags are ignored), and the text
    of script and style elements is kept out of element text."""
    root = Node("#document", {}, None)
    ordered: list[Node] = []
    root.children = []
    stack = [root]
    pos = 0
    n = len(html)
    search = _TOKEN.search
    while pos < n:
        m = search(html, pos)
        if m is None:
            stack[-1].children.append(unescape(html[pos:]))
            break
        start = m.start()
        if start > pos:
            text = html[pos:start]
            stack[-1].children.append(unescape(text) if "&" in text else text)
        pos = m.end()
        closing, name, raw = m.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if tag in CLOSES:
            siblings, limits = CLOSES[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in siblings:
                    del stack[i:]
                    break
                if stack[i].tag in limits:
                    break
        parent = stack[-1]
        node = Node(tag, _attrs(raw) if raw else {}, parent)
        parent.children.append(node)
        ordered.append(node)
        if tag in RAW_TEXT:
            close = re.compile(rf"</{tag}\s*>", re.I).search(html, pos)
            end = close.start() if close else n
            node.children.append(html[pos:end])
            pos = close.end() if close else n
        elif tag not in VOID and not raw.rstrip().endswith("/"):
            stack.append(node)
    root.ordered = ordered
    return root


def _tag(node: Node | None) -> str | None:
    return node.tag if node is not None else None


def _is_artist_link(a: Node, release: bool) -> bool:
    """``#profile_title > span > (span | spanitemprop) > a``; on master pages also ``#profile_title > span > a``."""
    p = a.parent
    if p is None or p.tag not in ("span", "spanitemprop"):
        return False
    g = p.parent
    if g is None:
        return False
    if not release and p.tag == "span" and g.attrs.get("id") == "profile_title":
        return True
    return g.tag == "span" and g.parent is not None and g.parent.attrs.get("id") == "profile_title"


def _is_card_link(a: Node) -> bool:
    """``.cards > .card > h4 > a``."""
    h4 = a.parent
    if _tag(h4) != "h4":
        return False
    card = h4.parent
    return card is not None and card.has_class("card") and card.parent is not None and card.parent.has_class("cards")


def _is_version_link(a: Node) -> bool:
    """``table > tr[class*=release] > td[class=title] > a``."""
    td = a.parent
    if _tag(td) != "td" or td.cls() != "title":
        return False
    tr = td.parent
    return _tag(tr) == "tr" and "release" in tr.cls() and _tag(tr.parent) == "table"


def _credit_items(root: Node) -> list:
    """``#credits > div[class^=section_content] > ul > li``: (role text, [(href, text)])."""
    out = []
    for li in root.elements():
        if li.tag != "li":
            continue
        ul = li.parent
        div = ul.parent if _tag(ul) == "ul" else None
        if _tag(div) != "div" or not div.cls().startswith("section_content"):
            continue
        if div.parent is None or div.parent.attrs.get("id") != "credits":
            continue
        role = None
        links = []
        for el in li.elements():
            if el.tag == "span" and role is None:
                role = el.text()
            elif el.tag == "a":
                links.append({"href": el.attrs.get("href"), "text": el.text()})
        out.append({"role": role, "links": links})
    return out


FIELDS = [
    "title", "year_text", "rating_text", "artist_found", "artist_href", "artist_text", "next_href",
    "card_hrefs", "track_hrefs", "track_titles", "track_durations", "genres", "styles", "roles",
    "version_hrefs", "credits", "parse_error",
]


def page_fields(html: str | None, kind: str | None) -> dict:
    """Raw fields of one page. Master and release pages differ only in where year and rating come from."""
    rec = {f: None for f in FIELDS}
    for f in ("card_hrefs", "track_hrefs", "track_titles", "track_durations", "genres", "styles", "roles",
              "version_hrefs", "credits"):
        rec[f] = []
    rec["artist_found"] = False
    if html is None:
        return rec
    try:
        root = parse_tree(html)
    except Exception as exc:  # a page that cannot be tokenized is quarantined, not fatal
        rec["parse_error"] = f"{type(exc).__name__}: {exc}"
        return rec
    listing = kind == "listing"
    release = kind == "release"
    paged = False
    for el in root.elements():
        tag, attrs = el.tag, el.attrs
        if listing:
            if not paged and el.has_class("pagination_next"):
                paged = True
                rec["next_href"] = attrs.get("href")
            if tag == "a" and _is_card_link(el):
                rec["card_hrefs"].append(attrs.get("href"))
            continue
        if tag == "title" and rec["title"] is None:
            rec["title"] = el.text()
        if release:
            if tag == "span" and rec["rating_text"] is None and attrs.get("class") == "rating_value":
                rec["rating_text"] = el.text()
            if el.has_class("role"):
                rec["roles"].append(el.text())
        elif rec["rating_text"] is None and el.has_class("rating_value"):
            rec["rating_text"] = el.text()
        if tag == "a":
            href = attrs.get("href")
            if rec["year_text"] is None and href is not None:
                if (release and "year=" in href) or (not release and "year" in href and el.ancestor_with_class("profile")):
                    rec["year_text"] = el.text()
            if not rec["artist_found"] and _is_artist_link(el, release):
                rec["artist_found"] = True
                rec["artist_href"] = href if href is not None else ""
                rec["artist_text"] = el.text()
            parent = el.parent
            if _tag(parent) == "td" and "tracklist_track_title" in parent.cls():
                rec["track_hrefs"].append(href)
            if href is not None and (href.startswith("/genre/") or href.startswith("/style/")):
                if el.ancestor_with_class("profile"):
                    rec["genres" if href.startswith("/genre/") else "styles"].append(el.text())
            if not release and _is_version_link(el):
                rec["version_hrefs"].append(href)
        elif tag == "span":
            if "tracklist_track_title" in el.cls():
                rec["track_titles"].append(el.text())
            parent = el.parent
            if _tag(parent) == "td" and "tracklist_track_duration" in parent.cls():
                rec["track_durations"].append(el.text())
    if release:
        rec["credits"] = _credit_items(root)
    for el in root.elements():
        el.parent = None  # without links back, the tree is freed at once and does not wait for the garbage collector
    return rec
