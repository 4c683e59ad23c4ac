"""Parse an HTML page into containers and text blocks, and score each container as a main-content candidate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by role.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
LIST_TAGS = frozenset("dl ol ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
OTHER_BLOCK_TAGS = frozenset(
    "address blockquote caption details fieldset figcaption figure hr p pre summary table".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS | LIST_TAGS | HEADING_TAGS | SIBLING_CLOSED_TAGS | OTHER_BLOCK_TAGS
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role that indicate boilerplate, and classes that describe the page, not the element.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    widget""".split()
)
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag)-\S*|with(?:out)?-\S*"
)
NUMBER_PATTERN = re.compile(r"\d+")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

MAX_PATH_DEPTH = 6
# A container's base score is its non-link text length, plus this fraction of each child container's base score.
INHERITED_SHARE = 0.8
# Score multipliers for an article tag, for containing the title, and for each enclosing boilerplate element.
ARTICLE_FACTOR = 2.0
TITLE_FACTOR = 2.0
FURNITURE_FACTOR = 0.01
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8


@dataclass(eq=False)
class Container:
    """An element that groups text blocks. ``path`` holds its tag and classes, and those of its nearest ancestors."""

    parent: Container | None
    path: str = ""
    factor: float = 1.0
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    has_title: bool = False
    links: int = 0
    link_chars: int = 0
    prose: float = 0.0
    spellings: dict[str, dict[frozenset[str], int]] = field(default_factory=dict)

    def path_to(self, tag: str, names: frozenset[str]) -> str:
        """Build the path of a new child, stripping digits from ``names`` because they often vary between pages.

        Siblings that differ only in digits, such as ``col-8`` and ``col-4``, are distinguished by an ordinal suffix.
        """
        selector = ".".join(
            [tag, *sorted({NUMBER_PATTERN.sub("", name) for name in names} - {""})]
        )
        variants = self.spellings.setdefault(selector, {})
        ordinal = variants.setdefault(names, len(variants) + 1)
        return " ".join(
            [
                *self.path.split()[1 - MAX_PATH_DEPTH :],
                selector if ordinal == 1 else f"{selector}:{ordinal}",
            ]
        )

    def score(self) -> float:
        """Return the main-content score. Inside boilerplate, it is 0 unless there is a title or an article tag."""
        if self.factor < 1 and not (self.has_title or self.is_article):
            return 0.0
        return (
            self.prose
            * self.factor
            * ARTICLE_FACTOR**self.is_article
            * TITLE_FACTOR**self.has_title
        )

    def is_menu(self) -> bool:
        """Return whether the link count and link density indicate a menu."""
        return self.links >= MENU_LINKS and self.link_chars > MENU_LINK_SHARE * (
            self.link_chars + self.prose
        )


@dataclass
class _OpenElement:
    tag: str
    block_tag: str
    container: Container
    unread: bool
    cells: int = 0


class Outline(HTMLParser):
    """A page's ``containers`` and text ``blocks``, in document order. Tolerates unclosed and unmatched tags."""

    def __init__(self, html: str):
        super().__init__()
        self.containers = [Container(None)]
        self.blocks: list[tuple[Container, str, str]] = []
        self._open = [_OpenElement("", "", self.containers[0], False)]
        self._depth = Counter()
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        for container in reversed(self.containers[1:]):
            if not container.is_furniture:
                container.parent.prose += INHERITED_SHARE * container.prose

    def best_path(self) -> str | None:
        """Return the first top-scoring container's path, or ``None`` if the page has only links and boilerplate."""
        best = max(self.containers, key=Container.score)
        return best.path if best.score() else None

    def paths(self) -> set[str]:
        """Return the paths of all containers with non-link text."""
        return {container.path for container in self.containers if container.prose}

    def text_under(self, path: str | None) -> str:
        """Return the text of all containers at ``path``, without menus or boilerplate. Headings in headers are kept."""
        matched = {
            container
            for container in self.containers
            if container.path == path and container.prose
        }
        included = {
            container for container in matched if not container.is_menu()
        } or matched
        for container in self.containers:
            if container.parent in included and not (
                container.is_furniture or container.is_menu()
            ):
                included.add(container)
        return "\n".join(
            text
            for container, tag, text in self.blocks
            if container in included
            or (
                container.is_header
                and tag in HEADING_TAGS
                and container.parent in included
            )
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in BLOCK_TAGS:
            self._close("p")
            if tag in SIBLING_CLOSED_TAGS and self._open[-1].block_tag == tag:
                self._close(tag)
        if tag in VOID_TAGS:
            return
        parent_element = self._open[-1]
        attributes = dict(attrs)
        parent_element.cells += tag == "td"
        container = (
            self._container_for(tag, attributes, parent_element)
            if tag in BLOCK_TAGS
            else parent_element.container
        )
        is_ignored = (
            parent_element.unread
            or tag in IGNORED_TAGS
            or (bool(attrs) and _is_hidden(attributes))
        )
        self._open.append(
            _OpenElement(
                tag,
                tag if tag in BLOCK_TAGS else parent_element.block_tag,
                container,
                is_ignored,
            )
        )
        self._depth[tag] += 1
        container.links += tag == "a"
        container.has_title |= tag == "h1"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unread:
            return
        self._text.append(data)
        if self._depth["a"]:
            element.container.link_chars += len(data.strip())
        else:
            element.container.prose += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do, because the base class can raise on it."""
        return self.parse_bogus_comment(i, report)

    def _container_for(
        self, tag: str, attributes: dict[str, str | None], parent_element: _OpenElement
    ) -> Container:
        parent = parent_element.container
        if not attributes and tag not in CONTAINER_TAGS and tag not in LIST_TAGS:
            return parent
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if tag != "body"
            else ""
        )
        keywords = BOILERPLATE_KEYWORDS.intersection(
            word.lower()
            for word in NAME_TOKEN_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", names)
            )
        )
        if not keywords and tag not in CONTAINER_TAGS and tag not in LIST_TAGS:
            return parent
        is_boilerplate = bool(keywords) or tag in BOILERPLATE_TAGS
        # Some sites wrap the whole page in a form or an element with a boilerplate-like class, so only penalise those.
        factor = (
            0.0
            if tag in BOILERPLATE_TAGS - {"form"}
            else FURNITURE_FACTOR**is_boilerplate
        )
        container = Container(
            parent,
            parent.path_to(
                tag,
                keywords.union(
                    _get_selector_names(tag, attributes, parent_element.cells)
                ),
            ),
            parent.factor * factor,
            is_boilerplate,
            is_header=tag == "header" or keywords == {"header"},
            is_article=tag == "article",
        )
        self.containers.append(container)
        return container

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._depth[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append(
                (self._open[-1].container, self._open[-1].block_tag, text)
            )
        self._text.clear()


def _get_selector_names(
    tag: str, attributes: dict[str, str | None], column: int
) -> list[str]:
    """Return an element's non-modifier classes. A ``div`` or ``td`` falls back to its id, then a ``td`` to its column."""
    classes = MODIFIER_CLASS_PATTERN.sub("", attributes.get("class") or "").split()
    if classes or tag not in ("div", "td"):
        return classes
    return [f"#{name}" for name in (attributes.get("id") or "").split()] or (
        [str(column)] if tag == "td" else []
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
