"""Generate training labels for page blocks without manual annotation.

Many pages identify their article and boilerplate with tags and class names, from which
`labels_from_markup` derives labels. `generate_synthetic_page` puts real paragraphs into a random
layout, often without such hints, so that a model also learns to recognise the article by its
shape, words and context.
"""

from __future__ import annotations

import html
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import replace
from random import Random

from panelcast.llm.html_blocks import Element, Page, parse_page

ARTICLE, FURNITURE = "article", "furniture"

# Tags, and tokens in class names, ids and roles, that commonly identify page sections.
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_NAMES = frozenset({"article", "content", "entry", "main", "post", "story"})
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disclaimer foot footer "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sidebar signup social sponsor "
    "sponsored subscribe topbar widget".split()
)
SECTION_NAMES = _ARTICLE_NAMES | _BOILERPLATE_NAMES
_NON_WRAPPER_NAMES = frozenset(
    "aside comment comments cookie cookies footer nav replies".split()
)
_MAX_LINK_SHARE = 0.9
# The inside-to-outside prose ratio a wrapper must exceed, and the extra weight of prose marked as article.
_WRAPPER_RATIO, _DECLARED_WEIGHT = 3, 4


def parse_and_unmark_wrappers(markup: str) -> Page:
    """Parse a page and remove boilerplate markers from elements that actually wrap its article.

    A form around the whole page is one example. A boilerplate element is treated as a wrapper if
    no article is marked up outside the boilerplate, and there is far less prose there than inside it.
    """
    page = parse_page(markup)
    root = page.elements[0]
    section_by_element = {root: root}
    subsections = defaultdict(list)
    article_elements = set()
    for element in page.elements[1:]:
        section = section_by_element[element] = (
            element if _is_boilerplate(element) else section_by_element[element.parent]
        )
        if section is element:
            subsections[section_by_element[element.parent]].append(element)
        if (
            _is_article(element)
            or section is not element
            and element.parent in article_elements
        ):
            article_elements.add(element)

    prose_chars, article_chars = Counter(), Counter()
    for block in page.blocks:
        section, length = section_by_element[block.element], len(block.text) * (
            1 - block.link_share
        )
        prose_chars[section] += length
        article_chars[section] += length * (block.element in article_elements)
    max_scores = Counter()
    for section in reversed(dict.fromkeys(section_by_element.values())):
        score = prose_chars[section] + _DECLARED_WEIGHT * article_chars[section]
        max_scores[section] = max([score, *map(max_scores.get, subsections[section])])

    section, outside_chars = root, 0
    while subsections[section] and not article_chars[section]:
        outside_chars, section = outside_chars + prose_chars[section], max(
            subsections[section], key=max_scores.get
        )
        if max_scores[section] <= _WRAPPER_RATIO * outside_chars or not _can_be_wrapper(
            section
        ):
            break
        section.tag = "div" if section.tag in _BOILERPLATE_TAGS else section.tag
        section.names = tuple(
            name for name in section.names if name not in _BOILERPLATE_NAMES
        )
    return page


def page_title(page: Page, roles: dict[Element, str | None]) -> Element | None:
    """Return the non-boilerplate h1 (or, failing that, h2) that is followed by the most prose."""
    blocks = [block for block in page.blocks if roles[block.element] != FURNITURE]
    for tag in ("h1", "h2"):
        heading, prose_by_heading = None, Counter()
        for block in blocks:
            heading = block.element if block.element.tag == tag else heading
            prose_by_heading[heading] += len(block.text) * (1 - block.link_share)
        if heading:
            return max(filter(None, prose_by_heading), key=prose_by_heading.get)
    return None


def infer_element_roles(page: Page) -> dict[Element, str | None]:
    """Classify each element as article, boilerplate (`FURNITURE`) or neither, based on its markup.

    Boilerplate nested in an article is boilerplate, and so is an article nested in boilerplate,
    such as a comment. An article's title belongs to the article even when it is inside a header.
    """
    roles, article_headers = {None: None}, set()
    for element in page.elements:
        role = roles[element.parent]
        if _is_boilerplate(element):
            if role == ARTICLE and _matches_tags_or_names(
                element, {"header"}, {"header"}
            ):
                article_headers.add(element)
            role = FURNITURE
        elif element.tag in ("h1", "h2") and element.parent in article_headers:
            role = ARTICLE
        elif _is_article(element):
            role = role or ARTICLE
        roles[element] = role
    return roles


def labels_from_markup(page: Page) -> list[bool] | None:
    """Return whether each block is main text, or None if the page has no usable article element."""
    roles = infer_element_roles(page)
    articles = [
        element
        for element in page.elements
        if element.tag == "article" and roles[element] == ARTICLE
    ]
    max_prose = max((article.prose for article in articles), default=0)
    if not max_prose:
        return None
    # Exclude articles much shorter than the main one, as they are teasers.
    main_elements = page.inside(
        {article for article in articles if article.prose > max_prose / 2}
    )
    return [
        block.element in main_elements
        and roles[block.element] == ARTICLE
        and (block.link_share < _MAX_LINK_SHARE or block.element.tag == "h1")
        for block in page.blocks
    ]


def shuffle_block_texts(page: Page, rng: Random) -> Page:
    """Resample the page's block texts, so the model learns to trust clear markup over odd wording."""
    text_pool = rng.choices(
        [block.text for block in page.blocks], k=rng.choice((1, 2, 4, 16))
    )
    texts = rng.choices(text_pool, k=len(page.blocks))
    return Page(
        page.elements,
        [replace(block, text=text) for block, text in zip(page.blocks, texts)],
    )


def _matches_tags_or_names(
    element: Element, tags: frozenset[str], names: frozenset[str]
) -> bool:
    can_be_section = element.tag not in ("html", "body")
    return can_be_section and (
        element.tag in tags or not names.isdisjoint(element.names)
    )


def _is_article(element: Element) -> bool:
    return _matches_tags_or_names(element, _ARTICLE_TAGS, _ARTICLE_NAMES)


def _is_boilerplate(element: Element) -> bool:
    return _matches_tags_or_names(element, _BOILERPLATE_TAGS, _BOILERPLATE_NAMES)


def _can_be_wrapper(element: Element) -> bool:
    """Check whether an element may be a wrapper. Comments and footers never are, even on an otherwise empty page."""
    return element.n_blocks > 1 and not _matches_tags_or_names(
        element, _NON_WRAPPER_NAMES, _NON_WRAPPER_NAMES
    )


# Common tags and class names for each type of page section.
_SECTION_MARKUP = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu navbar breadcrumb"),
    "notice": ("", "cookie-notice consent banner notice"),
    "advert": ("", "ad advert sponsored promo"),
    "form": ("form", "newsletter search subscribe login"),
    "sidebar": ("aside", "sidebar related widget share"),
    "comments": ("", "comments discussion replies"),
    "footer": ("footer", "footer site-footer legal"),
    "article": (
        "article article main",
        "post entry-content article-body story content",
    ),
    "column": ("main", "main content container wrapper page"),
}
# Synthetic phrases typical of each boilerplate section.
_BOILERPLATE_PHRASES = {
    "header": ("Sign in or register", "News and opinion since 1999", "Skip to content"),
    "notice": (
        "We use cookies to improve your experience.",
        "By using this site you accept",
    ),
    "advert": (
        "Advertisement",
        "Sponsored: buy now and save",
        "Click here for a free offer",
    ),
    "form": ("Subscribe to our newsletter", "Your email address", "Search this site"),
    "sidebar": ("Related articles", "Most popular", "Share this", "You may also like"),
    "comments": ("Comments", "3 replies", "Leave a reply", "What readers say"),
    "footer": ("© All rights reserved.", "Privacy policy · Terms of use", "Copyright"),
}
_PARAGRAPH_TEMPLATES = (
    *["<p>{}</p>"] * 4,
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br>",
)
# A private-use character that marks article blocks and is stripped after parsing.
_LABEL_MARKER = "\ue000"


def generate_synthetic_page(
    paragraphs: Sequence[str], rng: Random
) -> tuple[Page, list[bool]]:
    """Build a randomly laid out page from `paragraphs` and return it with its per-block labels."""
    page = parse_and_unmark_wrappers(_SyntheticPageBuilder(paragraphs, rng).page())
    labels = [_LABEL_MARKER in block.text for block in page.blocks]
    blocks = [
        replace(block, text=block.text.replace(_LABEL_MARKER, ""))
        for block in page.blocks
    ]
    return Page(page.elements, blocks), labels


class _SyntheticPageBuilder:
    """Builds the HTML for one page, marking all, some or none of its sections with tags or class names."""

    def __init__(self, paragraphs: Sequence[str], rng: Random) -> None:
        self._paragraphs, self._random = paragraphs, rng
        self._style = rng.choice(("tags", "tags", "names", "names", "bare", "cells"))
        self._unmarked_share = rng.choice((0.0, 0.4, 0.7))
        self._paragraph = rng.choice(_PARAGRAPH_TEMPLATES).format

    def page(self) -> str:
        main_column = self._article() + self._some(
            "advert", "sidebar", "comments", "form"
        )
        if self._chance(0.6):
            main_column = self._part("column", main_column)
        columns = "".join(
            self._random.sample([main_column, self._some("sidebar", "menu")], 2)
        )
        header = self._some("header", "menu", "menu", "notice", "advert")
        comments = self._some("comments") if self._chance(0.3) else ""
        footer = self._some("footer", "footer", "notice")
        body = self._wrapped(header + self._wrapped(columns) + comments + footer)
        return f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        fragments = [
            self._article_piece()
            for _ in range(self._random.choice((1, 2, 3, 5, 8, 14)))
        ]
        if self._style in ("tags", "names") and self._chance(0.4):
            section_type = self._random.choice(("advert", "sidebar", "form"))
            boilerplate = self._marked(section_type, self._furniture(section_type))
            fragments.insert(self._random.randrange(len(fragments) + 1), boilerplate)
        body = "".join(fragments)
        title = self._heading(_LABEL_MARKER + self._words(10), "h1", "h1", "h2")
        title = self._wrapped(title) if self._chance(0.8) else ""
        if self._chance(0.25):
            return title + (body if self._chance(0.5) else self._part("article", body))
        return self._part("article", title + self._wrapped(body))

    def _article_piece(self) -> str:
        def build_elements(tag: str, max_count: int, max_words: int) -> str:
            count = self._random.randint(1, max_count)
            return "".join(
                f"<{tag}>{_LABEL_MARKER}{self._words(max_words)}</{tag}>"
                for _ in range(count)
            )

        def build_paragraph() -> str:
            text = html.escape(self._random.choice(self._paragraphs))
            text = self._words(4) if self._chance(0.1) else text
            link = f" {self._link(3)} {self._words(30)}" if self._chance(0.2) else ""
            return self._paragraph(_LABEL_MARKER + text + link)

        if self._chance(0.75):
            return build_paragraph()
        return self._random.choice(
            (
                build_elements("h2", 1, 6) + build_paragraph(),
                f"<section>{build_elements('h3', 1, 6)}{build_paragraph()}{build_paragraph()}</section>",
                f"<ul>{build_elements('li', 4, 25)}</ul>",
                f"<blockquote>{build_elements('p', 1, 60)}</blockquote>",
                f"<table><tr>{build_elements('td', 4, 8)}</tr></table>",
                build_elements(self._random.choice(("pre", "blockquote")), 1, 60),
            )
        )

    def _some(self, *section_types: str) -> str:
        selected_types = [
            section_type for section_type in section_types if self._chance(0.5)
        ]
        self._random.shuffle(selected_types)
        return "".join(
            self._part(section_type, self._furniture(section_type))
            for section_type in selected_types
        )

    def _furniture(self, section_type: str) -> str:
        if section_type == "menu":
            return self._links(2)
        phrase = (
            self._random.choice(_BOILERPLATE_PHRASES[section_type])
            if self._chance(0.5)
            else self._words(4)
        )
        heading = (
            self._heading(phrase, "h1", "h2", *["h3"] * 4) if self._chance(0.5) else ""
        )
        if section_type == "sidebar":
            links = self._links(8)
            description = f"<p>{self._words(40)}</p>"
            return heading + self._random.choice(
                (links, links, links + description, self._words(40))
            )
        if section_type == "header" and self._chance(0.3):
            return f"<h1>{self._words(3)}</h1>{self._links(2)}"
        if section_type == "comments":
            return heading + self._comments()
        text = f"{phrase} {self._words(25)} {self._link(2) * self._chance(0.4)}"
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "li", "article" if self._style == "tags" else "div")
        )
        has_author = self._chance(0.5)
        has_reply_link = self._chance(0.3)
        comments = []
        for _ in range(self._random.randint(1, 5)):
            author = has_author * self._words(3)
            reply_link = has_reply_link * self._link(1)
            comments.append(
                f"<{tag}>{author}<p>{self._words(90)}</p>{reply_link}</{tag}>"
            )
        return "".join(comments)

    def _part(self, section_type: str, inner_html: str) -> str:
        if self._style == "cells":
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        if self._style == "bare" or self._chance(self._unmarked_share):
            return f"<div>{inner_html}</div>"
        return self._marked(section_type, inner_html)

    def _marked(self, section_type: str, inner_html: str) -> str:
        tags, class_names = map(str.split, _SECTION_MARKUP[section_type])
        if self._style == "tags" and tags:
            tag = self._random.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{self._random.choice(class_names)}">{inner_html}</div>'

    def _heading(self, text: str, *tags: str) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{text}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._chance(0.3) else inner_html

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._random.choice((" ", " ", "<br>")).join(links)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._paragraphs).split()
        return html.escape(" ".join(words[: self._random.randint(1, max_words)]))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
