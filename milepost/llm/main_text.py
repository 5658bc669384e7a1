"""Extract the main text of a page, given its site's template.

Frequency counts identify template blocks that repeat verbatim. Ads and comments differ on every
page, however, and a host may have too few pages for counts to work. That boilerplate is detected by
its markup, its link density, or its position outside the article.
"""

import re
from collections.abc import Container

from milepost.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, Page

# Tags, ARIA roles, and keywords in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form head menu nav object search select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright crumbs discussion disqus foot
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply responses share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)

# A header counts as the site header unless it is in an article or has one of these keywords.
_ARTICLE_WORDS = frozenset("article entry post story".split())

_LANDMARK_TAGS = frozenset("aside footer header nav".split())
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
_BODY_TEXT_TAGS = _PARAGRAPH_TAGS | {"blockquote", "dd", "dl", "dt", "li", "ol", "ul"}
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")

# A container with a higher fraction of link text is treated as navigation.
_MAX_LINK_DENSITY = 2 / 3


def _is_article(element: Element) -> bool:
    return (
        element.tag in ("article", "main")
        or element.attributes.get("role") in ("article", "main")
        or element.attributes.get("itemprop") == "articleBody"
    )


def _is_boilerplate(element: Element, in_article: bool, in_paragraph: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    attributes = element.attributes
    if not attributes:
        return element.tag == "header" and not in_article
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    if (
        attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    if in_paragraph or element.tag in ("html", "body"):
        return False
    # Ignore heading ids, which are usually generated from the heading text.
    element_id = "" if element.tag in HEADING_TAGS else attributes.get("id", "")
    labels = _MODIFIER.sub("", f"{attributes.get('class', '')} {element_id}")
    words = {element.tag, *map(str.lower, _WORD.findall(labels))}
    is_site_header = (
        "header" in words and not in_article and words.isdisjoint(_ARTICLE_WORDS)
    )
    return is_site_header or not words.isdisjoint(_BOILERPLATE_WORDS)


class PageText:
    """A parsed page from which boilerplate subtrees are removed incrementally."""

    def __init__(self, source: str):
        page = Page(source)
        self.elements = page.elements
        self.runs = page.runs
        self.deleted = [False] * len(self.elements)
        self.in_article = self._inside(_is_article)
        self.in_link = self._inside(lambda element: "href" in element.attributes)

    def subtrees(self) -> set[int]:
        """Return the digests of the remaining block elements that contain text."""
        return {element.digest for element in self._left() if element.tag in BLOCK_TAGS}

    def delete_template(
        self, frequent_digests: Container[int], constant_digests: Container[int]
    ) -> None:
        """Delete the blocks whose digest is in the site's ``frequent_digests``.

        Articles quote one another, so body text and anything inside or containing an element marked
        up as an article must also be in ``constant_digests``. Individual list and table items inside
        an article are never deleted.
        """
        article_ancestors = self._around(filter(_is_article, self._left()))
        for element in self._left():
            if element.tag not in BLOCK_TAGS or element.digest not in frequent_digests:
                continue
            in_article = self.in_article[element.number]
            if in_article and element.tag in _ITEM_TAGS:
                continue
            is_content = (
                in_article
                or element.tag in _BODY_TEXT_TAGS
                or element.number in article_ancestors
            )
            if not is_content or element.digest in constant_digests:
                self._delete(element)

    def text(self) -> str:
        """Return the article text, one block per line, after removing boilerplate and link lists."""
        self._delete_furniture()
        prose_chars, link_chars = self._sizes()
        article = self._article(prose_chars)
        dropped = self.deleted.copy()
        for element in self.elements[article.number + 1 : article.last + 1]:
            idx = element.number
            is_container = (
                element.tag in BLOCK_TAGS and element.tag not in _PARAGRAPH_TAGS
            )
            is_item = element.tag in _ITEM_TAGS and self.in_article[idx]
            is_link_dense = link_chars[idx] > _MAX_LINK_DENSITY * (
                link_chars[idx] + prose_chars[idx]
            )
            dropped[idx] |= (
                dropped[element.parent.number]
                or is_container
                and is_link_dense
                and not is_item
            )
        blocks: dict[int, list[str]] = {}
        for run in self.runs:
            if article.holds(run.parent) and not dropped[run.parent.number]:
                blocks.setdefault(run.block, []).append(run.text)
        return "\n".join(
            filter(
                None, (" ".join("".join(parts).split()) for parts in blocks.values())
            )
        )

    def _left(self):
        return (
            e
            for e in self.elements
            if e.digest is not None and not self.deleted[e.number]
        )

    def _headlines(self) -> list[Element]:
        """Return the remaining ``h1`` elements, falling back to ``h2`` if there are none."""
        headings = [element for element in self._left() if element.tag in ("h1", "h2")]
        return [heading for heading in headings if heading.tag == "h1"] or headings

    def _delete(self, element: Element) -> None:
        size = element.last + 1 - element.number
        self.deleted[element.number : element.last + 1] = [True] * size

    def _inside(self, predicate) -> list[bool]:
        """Return, for each element, whether it or one of its ancestors satisfies ``predicate``."""
        matches = [False]
        for element in self.elements[1:]:
            matches.append(matches[element.parent.number] or predicate(element))
        return matches

    @staticmethod
    def _around(elements) -> set[int]:
        """Return the indices of the given elements and their ancestors."""
        indices = set()
        for element in elements:
            while element and element.number not in indices:
                indices.add(element.number)
                element = element.parent
        return indices

    def _delete_furniture(self) -> None:
        # Protect wrappers: a form or a "sidebar-layout" element may contain the main content.
        wrappers = self._around(
            element
            for element in self._left()
            if element.tag == "main"
            or element.tag == "h1"
            and self.in_article[element.number]
        )
        prose_chars, _ = self._sizes()
        for idx in self._around(self._headlines()[:1]):
            if (
                2 * prose_chars[idx] > prose_chars[0]
                and self.elements[idx].tag not in _LANDMARK_TAGS
            ):
                wrappers.add(idx)
        in_paragraph = self._inside(lambda element: element.tag in _PARAGRAPH_TAGS)
        for element in self._left():
            if element.parent and element.number not in wrappers:
                parent_idx = element.parent.number
                if _is_boilerplate(
                    element, self.in_article[parent_idx], in_paragraph[parent_idx]
                ):
                    self._delete(element)

    def _sizes(self) -> tuple[list[int], list[int]]:
        """Count the remaining non-link and link characters in each element's subtree."""
        prose_chars = [0] * len(self.elements)
        link_chars = [0] * len(self.elements)
        for run in self.runs:
            idx = run.parent.number
            if not self.deleted[idx]:
                (link_chars if self.in_link[idx] else prose_chars)[idx] += len(
                    run.text.strip()
                )
        for element in self.elements[:0:-1]:
            prose_chars[element.parent.number] += prose_chars[element.number]
            link_chars[element.parent.number] += link_chars[element.number]
        return prose_chars, link_chars

    def _article(self, prose_chars: list[int]) -> Element:
        articles = [element for element in self._left() if _is_article(element)]
        container = (
            self._marked_article(articles, prose_chars)
            if articles
            else self._unmarked_article(prose_chars)
        )
        return self._with_its_like(container, prose_chars)

    def _marked_article(
        self, articles: list[Element], prose_chars: list[int]
    ) -> Element:
        """Select the longest article element, preferring those that contain an ``h1``.

        If it has exactly one ``h1``, return the innermost article element containing that heading.
        """
        titles = [element for element in self._left() if element.tag == "h1"]
        title_ancestors = self._around(titles)
        outer = max(
            articles,
            key=lambda element: (
                element.number in title_ancestors,
                prose_chars[element.number],
            ),
        )
        if sum(map(outer.holds, titles)) != 1:
            return outer
        return [
            inner
            for inner in articles
            if outer.holds(inner) and inner.number in title_ancestors
        ][-1]

    def _unmarked_article(self, prose_chars: list[int]) -> Element:
        """Return the container with the most text in child paragraphs, if it also has a headline.

        Otherwise return the innermost container that has those paragraphs, a headline and more than
        half of the page's non-link text.
        """
        paragraph_chars = [0] * len(self.elements)
        for element in self._left():
            if element.tag in _PARAGRAPH_TAGS:
                paragraph_chars[element.parent.number] += prose_chars[element.number]
        node, title_ancestors = self.elements[
            paragraph_chars.index(max(paragraph_chars))
        ], self._around(self._headlines())
        if any(headline.parent is node for headline in self._headlines()):
            if any(
                element.parent is node and element.tag == "p"
                for element in self._left()
            ):
                return node
        while node.parent and (
            node.number not in title_ancestors
            or 2 * prose_chars[node.number] <= prose_chars[0]
        ):
            node = node.parent
        return node

    def _with_its_like(self, container: Element, prose_chars: list[int]) -> Element:
        """Return the container, or its parent if a sibling of the same tag and class has prose."""
        tag_and_class = container.tag, container.attributes.get("class")
        for other in self._left():
            if (
                other.parent is container.parent
                and other is not container
                and prose_chars[other.number]
            ):
                if (other.tag, other.attributes.get("class")) == tag_and_class:
                    return container.parent
        return container
