"""Leniently parse HTML into a tree of layout elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import compress

import xxhash

# Layout elements. Each becomes a node in the tree.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol search section table td ul".split()
)
# Elements that split text into blocks. Only non-heading elements with a class become nodes.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption hgroup hr legend li p pre summary th tr".split()
)
# Elements with no readable text, and void elements (those without an end tag).
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Tags, ARIA roles and class name keywords that mark the boilerplate around an article.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer menu menubar nav "
    "navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer form header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1[^>]*+>?|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !-- .*? (?:-->|\Z)
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|id\b|role|style|hidden")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_PATTERN = re.compile(r"(?<![a-z0-9])[a-z]++(?![0-9]++[a-z])")


@dataclass(slots=True)
class Node:
    """A layout element. ``key`` is a hash of its DOM path and is stable across a site's pages.

    ``style`` lists the labels of its direct children. ``roles`` holds its tag and ARIA role, and
    ``hints`` holds the boilerplate keywords found in its tag, classes and id.
    """

    key: int
    parent: int
    roles: frozenset[str] = frozenset()
    hints: frozenset[str] = frozenset()
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class Page:
    """A parsed page: its ``nodes``, parents first, and its ``blocks`` as (node index, text)."""

    def __init__(self, source: str, site: str = ""):
        self.nodes = [Node(xxhash.xxh64_intdigest(site), parent=-1)]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open elements as (tag, index of the node receiving the text); None discards it.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pending: list[str] = []
        self._in_link = False

        parts = _MARKUP_PATTERN.split(source)
        self._add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for slash, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6)), strict=True
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes.lower())
            if text:
                self._add_text(text)
        self._end_block()

    def core(self) -> list[bool]:
        """Flag nodes that contain an ``h1`` or are in the smallest subtree with most of the text."""
        subtree_chars = self._over_branches([node.chars for node in self.nodes])
        core_root = max(
            (i for i, n in enumerate(subtree_chars) if 2 * n > subtree_chars[0]),
            default=0,
        )
        in_core = [core_root == 0]
        for idx, node in enumerate(self.nodes[1:], 1):
            in_core.append(idx == core_root or in_core[node.parent])
        return [
            is_core or "h1" in node.style for is_core, node in zip(in_core, self.nodes)
        ]

    def furniture(self) -> tuple[list[bool], int | None]:
        """Return a markup-based boilerplate mask and the index of the article body node, if any.

        Keyword hints, such as a class name or a form tag, are ignored on a wrapper that contains
        the headline and most of the text. If an explicitly marked article contains the headline or
        over a third of the unflagged text, everything outside it is boilerplate. Otherwise, nodes
        with a high link density are flagged.
        """
        subtree_chars = self._over_branches([node.chars for node in self.nodes])
        headline_counts = self._over_branches(
            ["h1" in n.style or "main" in n.roles for n in self.nodes]
        )
        is_boilerplate, in_article = [False], [False]
        for idx, node in enumerate(self.nodes[1:], 1):
            hints = node.hints - {"header"} if in_article[node.parent] else node.hints
            is_wrapper = (
                headline_counts[idx]
                and 2 * subtree_chars[idx] > subtree_chars[0]
                and "header" not in hints
            )
            has_marker = bool(
                node.roles & _BOILERPLATE_ROLES or hints and not is_wrapper
            )
            is_boilerplate.append(is_boilerplate[node.parent] or has_marker)
            in_article.append(
                in_article[node.parent] or bool(node.roles & {"article", "main"})
            )

        text_indices = [
            i
            for i, node in enumerate(self.nodes)
            if node.chars and not is_boilerplate[i]
        ]
        article_indices = [i for i in text_indices if in_article[i]]
        article_chars, total_chars = (
            sum(self.nodes[i].chars for i in indices)
            for indices in (article_indices, text_indices)
        )
        if article_indices and (
            any(compress(headline_counts, in_article))
            or 3 * article_chars > total_chars
        ):
            mask = [
                flagged or not inside
                for flagged, inside in zip(is_boilerplate, in_article)
            ]
            return mask, max(article_indices, key=lambda i: self.nodes[i].chars)
        for i in text_indices:
            is_boilerplate[i] = 3 * self.nodes[i].link_chars > 2 * self.nodes[i].chars
        return is_boilerplate, None

    def _over_branches(self, values: list[int]) -> list[int]:
        """Accumulate per-node ``values`` into subtree sums, in place, and return them."""
        for idx in range(len(self.nodes) - 1, 0, -1):
            values[self.nodes[idx].parent] += values[idx]
        return values

    def _start(self, tag: str, source: str) -> None:
        attributes = (
            _parse_attributes(source)
            if source and _RELEVANT_ATTRIBUTE_PATTERN.search(source)
            else {}
        )
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            self._end_block()
        if tag in _VOID_TAGS:
            self._add_text(" " if tag == "br" else "")
        elif self._open[-1][1] is None or self._is_unread(tag, attributes, is_block):
            if not source.endswith("/"):
                self._enter(tag, None)
        elif is_block:
            self._enter(tag, self._place_for(tag, attributes))
        elif tag == "a":
            self._in_link = "href" in source

    def _is_unread(self, tag: str, attributes: dict[str, str], is_block: bool) -> bool:
        if not attributes or tag in ("html", "body"):
            return tag in _SKIPPED_TAGS
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if is_hidden or tag in _SKIPPED_TAGS:
            return True
        # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate markers.
        in_prose = not is_block and not self._open_tags["pre"]
        return in_prose and not _BOILERPLATE_KEYWORDS.isdisjoint(
            attributes.get("class", "").split()
        )

    def _place_for(self, tag: str, attributes: dict[str, str]) -> int:
        """Return the index of the node receiving this element's text: a new node or the parent."""
        parent = self._open[-1][1]
        if tag in _HEADING_TAGS or tag in _PARAGRAPH_TAGS and "class" not in attributes:
            self.nodes[parent].style.append(tag)
            return parent
        class_words, id_words = (
            _WORD_PATTERN.findall(attributes.get(name, "")) for name in ("class", "id")
        )
        label = " ".join([tag, *class_words, *id_words])
        self.nodes[parent].style.append(label)
        # Sibling paragraphs with the same class share one key, however many a page has.
        self._siblings[parent, label] += tag in _CONTAINER_TAGS
        path_segment = f"{label} {self._siblings[parent, label]}"
        # A section id is often a slug of its title, so its words could match keywords by accident.
        words = [
            tag,
            *class_words,
            *(["".join(id_words)] if tag == "section" else id_words),
        ]
        self.nodes.append(
            Node(
                key=xxhash.xxh64_intdigest(path_segment, self.nodes[parent].key),
                parent=parent,
                roles=frozenset((tag, attributes.get("role", tag))),
                hints=_BOILERPLATE_KEYWORDS.intersection(words),
            )
        )
        return len(self.nodes) - 1

    def _enter(self, tag: str, node_idx: int | None) -> None:
        self._open.append((tag, node_idx))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()

    def _close(self) -> str:
        self._end_block()
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _add_text(self, text: str) -> None:
        if (node_idx := self._open[-1][1]) is not None:
            self._pending.append(
                text := _decode_entities(text) if "&" in text else text
            )
            if self._in_link:
                self.nodes[node_idx].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending and (node_idx := self._open[-1][1]) is not None:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((node_idx, text))
                self.nodes[node_idx].chars += len(text)
            self._pending.clear()


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name: value.strip("\"'") for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }


def _decode_entities(text: str) -> str:
    """Decode HTML entities, returning the text unchanged if one has too many digits to parse."""
    try:
        return html.unescape(text)
    except ValueError:
        return text
