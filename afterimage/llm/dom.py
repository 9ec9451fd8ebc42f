"""Parse an HTML page into a tree of blocks and extract features for each node."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"

# Block-level elements, void elements that end a text block, and elements whose content is skipped.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th "
    "tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_INVISIBLE_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# For elements with an optional end tag: maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names and class, id or role tokens that usually indicate article content or boilerplate.
_ARTICLE_WORDS = re.compile(r"article|body|content|entry|main|post|prose|story|text")
_BOILERPLATE_WORDS = re.compile(
    r"ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright"
    r"|dialog|discussion|foot(er)?|form|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo\w*|recommended|related|repl(y|ies)|responses?|search|shar(e|ing)|side(bar)?|signup"
    r"|social|sponsor\w*|subscribe|tags|toolbar|topbar|widget"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COPYRIGHT_PREFIXES = ("©", "(c)", "Copyright")
_FURNITURE_DISCOUNT, _HEADLINE_BONUS = 0.01, 5


@dataclass(slots=True)
class Node:
    """A block element, or a text block if `tag` is `TEXT`. `parent` is the index of an earlier node."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0
    hidden: bool = False


def parse(html: str | None) -> list[Node]:
    """Return the root and all blocks in document order. Accepts any input and omits non-visible content."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, whereas HTMLParser raises on unknown ones.
    builder.feed((html or "").replace("<![", "<!_["))
    builder.close()
    return builder.nodes


def extract_features(nodes: list[Node]) -> list[list[str]]:
    """Return each node's features: markup, subtree text, and position relative to the headline and main content."""
    chars = [len(node.text) for node in nodes]
    links = [node.link_chars for node in nodes]
    sizes = [1] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        for totals in (chars, links, sizes):
            totals[nodes[idx].parent] += totals[idx]
    hints = [_content_hint(node) for node in nodes]
    content_idx = _find_densest_text_node(nodes, hints, chars)
    headlines = [
        idx for idx in range(content_idx + sizes[content_idx]) if nodes[idx].tag == "h1"
    ]
    headline_idx = next(
        (idx for idx in headlines if idx >= content_idx),
        headlines[-1] if headlines else None,
    )

    def get_relative_position(anchor_idx: int | None, idx: int) -> str:
        if anchor_idx is None:
            return "none"
        if idx <= anchor_idx:
            return (
                "is"
                if idx == anchor_idx
                else "around" if anchor_idx < idx + sizes[idx] else "before"
            )
        return "inside" if idx < anchor_idx + sizes[anchor_idx] else "after"

    node_features, sections = [], {-1: "none"}
    for idx, node in enumerate(nodes):
        kind = f"text in {nodes[node.parent].tag}" if node.tag == TEXT else node.tag
        position = get_relative_position(content_idx, idx)
        link_density = 4 * links[idx] // max(chars[idx], 1)
        node_type = "text" if node.tag == TEXT else "element"
        # Inherit the outermost hint below the main content node or its ancestors, whose own names are a weak signal.
        inherited_hint = (
            hints[idx]
            if sections[node.parent] in ("none", "article")
            else sections[node.parent]
        )
        sections[idx] = "none" if position in ("is", "around") else inherited_hint
        features = [
            f"tag {kind}",
            f"tag {kind}, {position} prose",
            f"{node_type} {position} prose",
            f"{node_type} {position} prose, {get_relative_position(headline_idx, idx)} headline",
            f"{node_type} links {link_density}",
            f"{node_type} size {min(chars[idx].bit_length() // 2, 5)}",
            f"{node_type} hint {hints[idx]}",
            f"{node_type} hint {hints[idx]}, {position} prose",
            f"{node_type} in section {sections[idx]}",
            f"{node_type} legal {node.text.startswith(_COPYRIGHT_PREFIXES)}",
        ]
        node_features.append(features + [f"name {name}" for name in node.names])
    return node_features


def _content_hint(node: Node) -> str:
    words = node.names if node.tag in (TEXT, "body") else (node.tag, *node.names)
    has_article_word = any(_ARTICLE_WORDS.fullmatch(word) for word in words)
    if any(_BOILERPLATE_WORDS.fullmatch(word) for word in words):
        return "both" if has_article_word else "furniture"
    return "article" if has_article_word else "none"


def _find_densest_text_node(
    nodes: list[Node], hints: list[str], chars: list[int]
) -> int:
    """Find the element directly containing the most non-link text, with a boilerplate penalty and headline bonus."""
    weights = [1.0] * len(nodes)
    scores = [0.0] * len(nodes)
    containers = [0] * len(nodes)
    for idx, node in enumerate(nodes[1:], 1):
        weights[idx] = weights[node.parent] * (
            _FURNITURE_DISCOUNT if hints[idx] in ("furniture", "both") else 1
        )
        parent_is_wrapper = (
            chars[node.parent] == chars[idx] and hints[node.parent] != "article"
        )
        containers[idx] = containers[node.parent] if parent_is_wrapper else node.parent
        scores[containers[idx]] += (len(node.text) - node.link_chars) * weights[idx]
    h1_containers = {
        containers[idx] for idx, node in enumerate(nodes) if node.tag == "h1"
    }
    return max(
        range(len(nodes)),
        key=lambda idx: scores[idx] * (_HEADLINE_BONUS if idx in h1_containers else 1),
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "html")]
        self._open, self._open_tags = [0], Counter()
        self._text = []
        self._link_chars = 0
        self._in_link = False
        self._unseen_tag, self._unseen_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag
        elif tag in _INVISIBLE_TAGS or (tag == "span" and _is_hidden(attrs)):
            self._unseen_tag, self._unseen_depth = tag, 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _BREAK_TAGS:
            self._end_text()
        elif tag in _BLOCK_TAGS:
            self._end_text()
            while (
                innermost := self.nodes[self._open[-1]].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            hidden = self.nodes[self._open[-1]].hidden or (
                tag != "body" and _is_hidden(attrs)
            )
            self.nodes.append(
                Node(self._open[-1], tag, _attribute_tokens(attrs), hidden=hidden)
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_depth:
            self._unseen_depth -= tag == self._unseen_tag
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_text()
            while self._open_tags[tag] and self._close_innermost() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._text.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def close(self) -> None:
        super().close()
        self._end_text()

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        text = " ".join("".join(self._text).split())
        if text and not self.nodes[self._open[-1]].hidden:
            self.nodes.append(
                Node(self._open[-1], TEXT, (), text, min(self._link_chars, len(text)))
            )
        self._text, self._link_chars = [], 0


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or "")
        for name, value in attrs
    )


def _attribute_tokens(attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """Tokenize an element's class, id and role attributes, splitting camel case."""
    values = " ".join(
        value for name, value in attrs if value and name in ("class", "id", "role")
    )
    return tuple(
        sorted(
            {
                word.lower()
                for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", values)
            }
        )
    )
