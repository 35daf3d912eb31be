"""Training examples for the block labeller, built from a crawl sample without manual labels.

Pages with an `article` or `main` element are weakly labelled from their markup. These examples do
not cover pages that lack such markup, so the sample's words are also used to generate synthetic
pages in many layouts: with semantic tags, with semantic class/id names only, or with neither.
Their labels are known by construction.
"""

import random
from collections.abc import Sequence
from typing import NamedTuple

from shoptide.llm.html.blocks import Block, Element

LabelledPage = list[tuple[Block, bool]]


class _BoilerplateType(NamedTuple):
    """A type of boilerplate: its typical markup and the parameters for generating its blocks."""

    tag: str
    names: str
    leaves: str
    most_blocks: int
    most_words: int
    link_chance: float
    wording: str


_MENU = _BoilerplateType(
    "nav",
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip",
    "li li div",
    9,
    3,
    0.97,
    "home about contact news login search next previous",
)
_HEADER = _BoilerplateType(
    "header",
    "header masthead topbar branding logo banner",
    "div p h1 h2",
    3,
    8,
    0.5,
    "welcome to our site daily news sign in",
)
_FOOTER = _BoilerplateType(
    "footer",
    "footer foot copyright legal colophon contentinfo disclaimer",
    "p div li",
    4,
    30,
    0.3,
    "© copyright all rights reserved privacy policy terms imprint",
)
_SIDEBAR = _BoilerplateType(
    "aside",
    "sidebar side aside widget related recommended popular trending complementary rail",
    "li p h3 div",
    6,
    40,
    0.5,
    "related most read more you may also like",
)
_NOTICE = _BoilerplateType(
    "dialog",
    "cookie cookies consent gdpr notice alert popup modal dialog overlay paywall",
    "p div button",
    3,
    40,
    0.1,
    "we use cookies to improve your experience accept settings",
)
_ADVERT = _BoilerplateType(
    "aside",
    "ad ads advert advertisement advertising sponsor sponsored promo promotion",
    "p div",
    2,
    40,
    0.3,
    "advertisement sponsored buy now offer sale",
)
_FORM = _BoilerplateType(
    "form",
    "form newsletter subscribe signup login search share sharing social tags",
    "label button option p",
    4,
    14,
    0.2,
    "subscribe to our newsletter email submit share",
)
_COMMENTS = _BoilerplateType(
    "aside",
    "comment comments discussion replies reply respond responses disqus",
    "p p div h3",
    8,
    70,
    0.1,
    "reply says comments posted ago great thanks",
)
_BOILERPLATE_TYPES = (
    _MENU,
    _HEADER,
    _FOOTER,
    _SIDEBAR,
    _NOTICE,
    _ADVERT,
    _FORM,
    _COMMENTS,
)
_IN_ARTICLE_BOILERPLATE = (_ADVERT, _SIDEBAR, _FORM, _NOTICE, _MENU)
_BOILERPLATE_MARKERS = frozenset(
    ["button", "label", "select", *(kind.tag for kind in _BOILERPLATE_TYPES)]
    + [f".{name}" for kind in _BOILERPLATE_TYPES for name in kind.names.split()]
)

# Common class/id names for articles and generic wrappers, and the leaf tags used in articles.
_ARTICLE_NAMES = "article content post entry story main body text".split()
_NEUTRAL_NAMES = (
    "container wrapper page row col inner site box content main body text".split()
)
_ARTICLE_LEAF_TAGS = (
    "p p p p p p p p h2 h3 h4 li blockquote pre td th dd figcaption div".split()
)
_PARENT_TAGS = {
    "li": ["ul"],
    "td": ["table", "tr"],
    "th": ["table", "tr"],
    "dd": ["dl"],
    "figcaption": ["figure"],
    "option": ["select"],
}


def self_labelled(blocks: Sequence[Block]) -> LabelledPage:
    """Label the blocks from their markup; return an empty list if none is marked as content."""

    def is_content(element: Element) -> bool:
        tokens = set(element.path) - (
            {"header", ".header"} if element.tag == "h1" else set()
        )
        return not tokens.isdisjoint(("article", "main")) and tokens.isdisjoint(
            _BOILERPLATE_MARKERS
        )

    labelled_blocks = [(block, is_content(block.element)) for block in blocks]
    return labelled_blocks if any(label for _, label in labelled_blocks) else []


class SyntheticPageGenerator:
    """Generates labelled pages with random layouts, filled with spans of the given `words`."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = words or _NEUTRAL_NAMES
        self._random = random.Random(seed)

    def page(self) -> LabelledPage:
        """Generate one page, typically an article with boilerplate before, inside and after it."""
        style = self._random.choices(["tags", "names", "mixed", "bare"], [3, 3, 3, 1])[
            0
        ]
        page = self._boxed(Element("body"))
        column = self._boxed(page)
        if style in ("tags", "mixed") and self._chance(0.4):
            column = Element("main", column)
        if self._chance(0.05):
            return self._article(column, "bare")[-self._up_to(5) :]
        return [
            *self._some_of(
                [_NOTICE, _HEADER, _MENU, _ADVERT, _SIDEBAR], 0.5, page, style
            ),
            *self._some_of([_MENU, _ADVERT], 0.15, column, style),
            *(
                self._article(column, style)
                if style == "bare" or self._chance(0.95)
                else []
            ),
            *self._some_of([_FORM, _SIDEBAR, _COMMENTS], 0.3, column, style),
            *self._some_of([_ADVERT, _SIDEBAR, _FORM, _NOTICE], 0.2, page, style),
            *self._some_of([_FOOTER], 0.8, page, style),
        ]

    def _article(self, column: Element, style: str) -> LabelledPage:
        if column.tag == "main" and self._chance(0.4):
            article = column
        elif style == "bare":
            article = Element("div", column) if self._chance(0.7) else column
        elif self._has_tag(style):
            article = Element("article", column)
        else:
            names = self._random.sample(_ARTICLE_NAMES, self._random.randint(1, 2))
            article = Element(
                self._random.choice(["div", "div", "section", "td"]), column, names
            )
        labelled_blocks, body = [], self._boxed(article)
        if self._chance(0.85):
            has_header = article.tag == "article" and self._chance(0.3)
            title_parent = Element("header", article) if has_header else article
            labelled_blocks.append(
                (
                    self._block(
                        title_parent, self._random.choice(["h1", "h1", "h2"]), 14
                    ),
                    True,
                )
            )
        leaf_tags = self._random.choice(
            [_ARTICLE_LEAF_TAGS, _ARTICLE_LEAF_TAGS, ["p"], ["p"], ["div"]]
        )
        for _ in range(self._up_to(30)):
            leaf_tag = self._random.choice(leaf_tags)
            leaf_parent = self._holder(body, leaf_tag)
            for _ in range(self._up_to(5) if leaf_tag in _PARENT_TAGS else 1):
                max_words = 150 if leaf_tag in ("p", "div", "blockquote") else 14
                link_density = self._random.random() ** 2 if self._chance(0.2) else 0
                labelled_blocks.append(
                    (self._block(leaf_parent, leaf_tag, max_words, link_density), True)
                )
            if style != "bare":
                labelled_blocks += self._some_of(
                    _IN_ARTICLE_BOILERPLATE, 0.02, body, style
                )
        if style != "bare":
            labelled_blocks += self._some_of(
                [_FORM, _FOOTER, _COMMENTS], 0.15, article, style
            )
        return labelled_blocks

    def _some_of(
        self,
        kinds: Sequence[_BoilerplateType],
        probability: float,
        parent: Element,
        style: str,
    ) -> LabelledPage:
        sampled_kinds = [kind for kind in kinds if self._chance(probability)]
        self._random.shuffle(sampled_kinds)
        return [
            (block, False)
            for kind in sampled_kinds
            for block in self._furniture(kind, parent, style)
        ]

    def _furniture(
        self, kind: _BoilerplateType, parent: Element, style: str
    ) -> list[Block]:
        is_outside_article = not any(
            token.lstrip(".") in _ARTICLE_NAMES for token in parent.path
        )
        if style == "bare" or (is_outside_article and self._chance(0.15)):
            container = Element(self._random.choice(["div", "div", "section"]), parent)
        elif kind not in (_ADVERT, _COMMENTS) and self._has_tag(style):
            container = Element(kind.tag, parent)
        else:
            names = [self._random.choice(kind.names.split())]
            names += self._random.sample(
                _NEUTRAL_NAMES + _ARTICLE_NAMES, self._chance(0.3)
            )
            container = Element(
                self._random.choice(["div", "div", "section", "p"]), parent, names
            )
        if (
            kind is _COMMENTS
            and container.path[-1].startswith(".")
            and self._chance(0.3)
        ):
            container = Element("article", container)
        container, leaf_tags = self._boxed(container), [*kind.leaves.split(), None]
        keywords = (
            kind.wording.split()
            if self._chance(0.8 if style == "bare" else 0.3)
            else []
        )
        return [
            self._block(
                self._holder(container, leaf_tag),
                leaf_tag,
                kind.most_words,
                is_link,
                keywords,
            )
            for leaf_tag in self._random.choices(
                leaf_tags, k=self._up_to(kind.most_blocks)
            )
            for is_link in [self._chance(kind.link_chance)]
        ]

    def _block(
        self,
        parent: Element,
        leaf_tag: str | None,
        max_words: int,
        link_density: float = 0,
        keywords: Sequence[str] = (),
    ) -> Block:
        start = self._random.randrange(len(self._words))
        length = self._up_to(max_words)
        words = [
            self._random.choice(keywords) if keywords and self._chance(0.6) else word
            for word in self._words[start : start + length]
        ]
        text = " ".join(words) + "." * self._chance(0.8 if max_words > 14 else 0.2)
        return Block(
            text,
            Element(leaf_tag, parent) if leaf_tag else parent,
            round(link_density * len(text)),
        )

    def _holder(self, parent: Element, leaf_tag: str | None) -> Element:
        for tag in _PARENT_TAGS.get(leaf_tag, []):
            parent = Element(tag, parent)
        return parent

    def _boxed(self, parent: Element) -> Element:
        while self._chance(0.3):
            names = self._random.sample(_NEUTRAL_NAMES, self._chance(0.6))
            parent = Element(
                self._random.choice(["div", "div", "section"]), parent, names
            )
        return parent

    def _has_tag(self, style: str) -> bool:
        return style == "tags" or (style == "mixed" and self._chance(0.5))

    def _up_to(self, max_value: int) -> int:
        return int((max_value + 1) ** self._random.random() ** 0.7)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
