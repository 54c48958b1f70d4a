"""Parse HTML into blocks of visible text and a token stream of words and block-level tags."""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import xxhash
import zstandard

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
_IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Patterns in an element's class, id or role that mark it as boilerplate or as article content.
_BOILERPLATE_NAMES = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent
    |contentinfo|cookies?|footer|masthead|menu|modal|nav(bar|igation)?|newsletter|notice|pagination|popup|promo|related
    |replies|reply|search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])""",
    re.VERBOSE,
)
_ARTICLE_NAMES = re.compile(r"(?:article|entry|post|story)[-_]?(?:body|content|text)")
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
# Classes that describe the layout or the topic, such as "has-sidebar" or "category-social".
_DESCRIPTIVE_NAMES = re.compile(r"(?<!\S)(?:has|with|no|category|tag)-\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Outside an article, a block with at least this link density is treated as a menu.
_MENU_LINK_DENSITY = 2 / 3
# Pages per batch: enough to amortise NumPy call overhead, but few enough to fit in the CPU cache.
_HASH_BATCH_SIZE = 16


class Zone(IntEnum):
    """Page region inferred from the markup, ordered from least to most likely to be article content."""

    UNSEEN = 0
    FURNITURE = 1
    ARTICLE_IN_FURNITURE = 2
    PLAIN = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """A block of whitespace-normalised text, with its zone and its span in the page's tokens."""

    text: str
    zone: Zone
    start: int
    end: int


class Page(NamedTuple):
    """A parsed page: its blocks in document order, and non-negative token hashes that are stable across processes.

    ``around_titles`` holds the token spans of the elements that contain a main heading.
    """

    blocks: list[Block]
    tokens: np.ndarray
    around_titles: list[range]


def parse_page(html: str) -> Page:
    """Parse any text as HTML, decoding character references and tolerating unclosed or stray tags."""
    reader = _parse_html(html)
    return Page(
        reader.blocks,
        _hash_lines(_encode_lines(reader.tokens))[0],
        reader.around_titles,
    )


def pack_html(html: str) -> tuple[bytes, bytes]:
    """Return a token digest and the page serialised as compressed lines: token count, spans, then each token."""
    reader = _parse_html(html)
    title_spans = [(span.start, span.stop) for span in reader.around_titles]
    bounds = [bound for block in reader.blocks for bound in (block.start, block.end)]
    # Delta-encode the block boundaries: the deltas are small and repetitive, so they compress far better.
    deltas = [bound - previous for previous, bound in pairwise([0, *bounds])]
    spans_json = json.dumps(
        [[block.zone for block in reader.blocks], deltas, title_spans],
        separators=(",", ":"),
    )
    lines = _encode_lines(reader.tokens)
    return xxhash.xxh3_128_digest(lines), zstandard.compress(
        _encode_lines([str(len(reader.tokens)), spans_json]) + lines
    )


def unpack_pages(packed: Iterable[bytes]) -> list[Page]:
    """Deserialise pages packed by :func:`pack_html`. Each result matches the output of :func:`parse_page`."""
    pages, zones = [], list(Zone)
    for spans_json, lines, tokens, batch_offsets in _unpack(packed):
        block_zones, deltas, title_spans = json.loads(spans_json)
        bounds, words, offsets = (
            list(accumulate(deltas)),
            lines.replace(b"\n", b" "),
            memoryview(batch_offsets - batch_offsets[0]),
        )
        spans = zip(block_zones, bounds[::2], bounds[1::2])
        blocks = [
            Block(
                words[offsets[start] : offsets[end] - 1].decode(),
                zones[zone],
                start,
                end,
            )
            for zone, start, end in spans
        ]
        pages.append(Page(blocks, tokens, [range(*span) for span in title_spans]))
    return pages


def unpack_tokens(packed: Iterable[bytes]) -> list[np.ndarray]:
    """Like :func:`unpack_pages`, but return only the token hashes of each page."""
    return [tokens for _, _, tokens, _ in _unpack(packed)]


def word_token_mask(blocks: list[Block], n_tokens: int) -> np.ndarray:
    """Return a boolean mask over a page's tokens that selects the words in ``blocks``."""
    mask = np.zeros(n_tokens, bool)
    for block in blocks:
        mask[block.start : block.end] = True
    return mask


def _parse_html(html: str) -> "_BlockReader":
    reader = _BlockReader()
    reader.feed(_repair_truncated_html(html))
    reader.close()
    return reader


def _encode_lines(items: list[str]) -> bytes:
    return "\n".join([*items, ""]).encode()


def _unpack(
    packed: Iterable[bytes],
) -> Iterator[tuple[bytes, bytes, np.ndarray, np.ndarray]]:
    """Yield each page's span JSON, token lines, and slice of the batch hashes and offsets from :func:`_hash_lines`."""
    parts = (zstandard.decompress(page).split(b"\n", 2) for page in packed)
    while batch := list(islice(parts, _HASH_BATCH_SIZE)):
        (hashes, offsets), end = (
            _hash_lines(b"".join(lines for _, _, lines in batch)),
            0,
        )
        for n_tokens, spans_json, lines in batch:
            start, end = end, end + int(n_tokens)
            yield spans_json, lines, hashes[start:end], offsets[start : end + 1]


def _hash_lines(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 63-bit hash of each line and the byte offsets of the line boundaries.

    Each line, including its newline, is split into 8-byte chunks, which are mixed with their positions and summed.
    """
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")) + 1
    )
    n_chunks = (np.diff(offsets) + 7) // 8
    first_chunk_idx = np.cumsum(n_chunks) - n_chunks
    line_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    positions = np.arange(len(line_idx)) - first_chunk_idx[line_idx]
    starts = offsets[line_idx] + 8 * positions
    chunks = np.ndarray(len(lines), "<u8", lines + bytes(8), strides=1)[starts]
    excess_bits = 8 * np.maximum(starts + 8 - offsets[1:][line_idx], 0).view(np.uint64)
    mixed = _splitmix64_mix(
        _splitmix64_mix(chunks << excess_bits >> excess_bits)
        + positions.view(np.uint64)
    )
    return np.add.reduceat(mixed, first_chunk_idx).view(np.int64) & (2**63 - 1), offsets


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _repair_truncated_html(html: str) -> str:
    """Repair truncated HTML as browsers do: drop an incomplete trailing tag and close an unterminated comment.

    The parser would otherwise emit both as text, in quadratic time. Overlong numeric character references are also
    replaced, because the parser fails on those with thousands of digits.
    """
    body, bracket, tail = html.removeprefix("\N{BOM}").rpartition(">")
    repaired = (
        body + bracket + re.split("<[A-Za-z/!?]", tail, maxsplit=1)[0] + "<!---->"
    )
    return re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", repaired)


class _Element(NamedTuple):
    tag: str
    zone: Zone
    block_depth: int
    start: int


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self.tokens = []
        self.around_titles = []
        self._open = [_Element("", Zone.PLAIN, 0, 0)]
        self._depths = defaultdict(list)
        self._pieces = []
        self._zone = Zone.PLAIN
        self._link_chars = 0
        self._last_title = -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].zone != Zone.UNSEEN:
            self._end_block()
            self.tokens.append(f"<{tag} >")
        if tag in _VOID_TAGS:
            return
        enclosing = self._open[self._open[-1].block_depth].tag
        if tag in _BLOCK_TAGS and (
            enclosing == "p" or enclosing == tag and tag in _OPTIONAL_END_TAGS
        ):
            self.handle_endtag(enclosing)
        parent, depth = self._open[-1], len(self._open)
        self._depths[tag].append(depth)
        block_depth = depth if tag in _BLOCK_TAGS else parent.block_depth
        self._open.append(
            _Element(
                tag,
                _classify_zone(tag, attrs, parent.zone),
                block_depth,
                len(self.tokens),
            )
        )
        if tag == "h1" and self._open[-1].zone > Zone.FURNITURE:
            self._last_title = len(self.tokens)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if (
            not depths
            or tag not in _BLOCK_TAGS
            and tag not in _IGNORED_TAGS
            and depths[-1] < self._open[-1].block_depth
        ):
            return
        depth = depths[-1]
        if tag in _BLOCK_TAGS and self._open[depth].zone != Zone.UNSEEN:
            self._end_block()
            self.tokens.append(f"</{tag} >")
        while len(self._open) > depth:
            closed = self._open.pop()
            self._depths[closed.tag].pop()
            if closed.start < self._last_title:
                self.around_titles.append(range(closed.start, len(self.tokens)))

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        # Exclude hidden text and inline boilerplate, such as a share link, from the enclosing block.
        if element.zone == Zone.UNSEEN or element.zone < min(
            self._open[element.block_depth].zone, Zone.PLAIN
        ):
            return
        self._pieces.append(data)
        if not data.isspace():
            self._zone = element.zone
            self._link_chars += len(data.strip()) if self._depths["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do; the base class fails on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line and column tracking, which is unused here."""
        return j

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            is_menu = (
                self._link_chars >= _MENU_LINK_DENSITY * len(text)
                and self._zone != Zone.ARTICLE
            )
            zone = Zone.FURNITURE if is_menu else self._zone
            self.blocks.append(
                Block(text, zone, len(self.tokens), len(self.tokens) + len(words))
            )
            self.tokens += words
        self._pieces, self._link_chars = [], 0


def _classify_zone(
    tag: str, attrs: list[tuple[str, str | None]], parent_zone: Zone
) -> Zone:
    names = " ".join(
        [
            value
            for name, value in attrs
            if value and name in ("class", "id", "role", "itemprop")
        ]
    ).lower()
    names = names and _DESCRIPTIVE_NAMES.sub("", names)
    is_hidden = attrs and any(
        name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or "")
        for name, value in attrs
    )
    if (
        parent_zone == Zone.UNSEEN
        or tag in _IGNORED_TAGS
        or is_hidden
        and tag != "body"
    ):
        return Zone.UNSEEN
    if tag == "main" or ("role", "main") in attrs:
        return max(parent_zone, Zone.MAIN)
    if tag in ("html", "body"):
        return parent_zone
    # A header inside an article contains its title, so it is not boilerplate.
    is_site_header = parent_zone == Zone.PLAIN and (
        tag == "header" or names and _HEADER_NAME.search(names)
    )
    if (
        tag in _BOILERPLATE_TAGS
        or is_site_header
        or names
        and _BOILERPLATE_NAMES.search(names)
    ):
        return Zone.FURNITURE
    if tag == "article" or names and _ARTICLE_NAMES.search(names):
        return Zone.ARTICLE if parent_zone >= Zone.PLAIN else Zone.ARTICLE_IN_FURNITURE
    return parent_zone
