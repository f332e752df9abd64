"""Extract features for each leaf block from its ancestors, its text and its position relative to the main content."""

from __future__ import annotations

import re
from dataclasses import dataclass

from crescendo.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags and class, id and role keywords that mark an element as boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments complementary"
    " consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header login masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " respond responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Phrases that are typical of notices, adverts and comment sections.
_BOILERPLATE_PATTERN = re.compile(
    r"©|rights reserved|cookies|privacy|subscribe|newsletter|sign (?:in|up)|log ?in|advertis|sponsored"
    r"|read more|comments?\b|\breply\b|says:|wrote:"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Elements that define text structure rather than page layout. Their blocks belong to the enclosing container.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_NOTABLE_ANCESTORS = (
    BOILERPLATE_TAGS
    | CONTENT_TAGS
    | frozenset("blockquote figure li pre table".split())
)


@dataclass(frozen=True)
class _ElementContext:
    """Context that blocks inherit from their enclosing element and its ancestors.

    ``container`` is the index of the nearest layout (non-text) element. ``box`` is the index of the nearest
    container that has a class, an id or a content tag.
    """

    ancestors: frozenset[str] = frozenset()
    container: int = 0
    box: int = 0
    in_chrome: bool = False
    in_named_content: bool = False


def label_blocks_by_markup(page: Page) -> list[bool]:
    """Label the non-boilerplate blocks inside ``article`` as content, falling back to ``main`` if there are none."""
    contexts = _build_element_contexts(page)
    block_contexts = [contexts[block.element] for block in page.blocks]
    tag = (
        "article"
        if any(
            "article" in context.ancestors and not context.in_chrome
            for context in block_contexts
        )
        else "main"
    )
    return [
        tag in context.ancestors and not context.in_chrome for context in block_contexts
    ]


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the names of the active features for each block."""
    contexts = _build_element_contexts(page)
    prose_chars = [0.0] * len(page.elements)
    link_chars = [0.0] * len(page.elements)
    candidates = [
        index
        for index, block in enumerate(page.blocks)
        if not contexts[block.element].in_chrome
    ]
    for index in candidates:
        block = page.blocks[index]
        prose_chars[contexts[block.element].container] += len(block.text) * (
            1 - block.link_share
        )
        link_chars[contexts[block.element].container] += (
            len(block.text) * block.link_share
        )
    densest_index = max(range(len(prose_chars)), key=prose_chars.__getitem__)
    headline_index = next(
        (index for index in candidates if _is_headline(page, page.blocks[index])), None
    )
    in_densest_subtree = _descendant_mask(page, densest_index)
    in_headline_subtree = _descendant_mask(
        page,
        (
            -1
            if headline_index is None
            else contexts[page.blocks[headline_index].element].container
        ),
    )
    declared_tags = CONTENT_TAGS & frozenset().union(
        *(contexts[page.blocks[index].element].ancestors for index in candidates)
    )

    block_features, previous_box = [], None
    for index, block in enumerate(page.blocks):
        context, tag = contexts[block.element], page.elements[block.element].tag
        ancestor_features = [
            f"under {ancestor}" for ancestor in sorted(context.ancestors)
        ]
        if context.in_chrome:
            # Comments and teasers resemble article text, so content features are uninformative inside boilerplate.
            block_features.append(
                ["chrome", *(f"chrome {feature}" for feature in ancestor_features)]
            )
            continue
        container = page.elements[context.container]
        densest_container = page.elements[densest_index]
        in_declared_content = bool(declared_tags) and declared_tags <= context.ancestors
        flags = {
            "named content": context.in_named_content,
            "declared": in_declared_content,
            "resumes after chrome": previous_box == context.box
            and block_features[-1][0] == "chrome",
            "outside declared": not declared_tags <= context.ancestors,
            "in densest": context.container == densest_index,
            "below densest": in_densest_subtree[block.element],
            "like densest": container == densest_container
            and densest_container.tag != "td",
            "in densest box": context.box == contexts[densest_index].box,
            "among links": link_chars[context.container]
            > prose_chars[context.container],
            "headline": index == headline_index,
            "before headline": headline_index is not None
            and index < headline_index
            and not in_declared_content,
            "with headline": in_headline_subtree[block.element],
            "chrome phrase": len(block.text) < 300
            and bool(_BOILERPLATE_PATTERN.search(block.text.lower())),
            "sentence end": block.text[-1] in '.!?…。"”',
            "only block": len(candidates) == 1,
        }
        previous_box = context.box
        block_features.append(
            [
                f"tag {'heading' if tag in HEADING_TAGS else tag if tag in _TEXT_TAGS else 'other'}",
                f"length {min(len(block.text).bit_length(), 10)}",
                f"links {round(block.link_share * 3)}",
                *ancestor_features,
                *(name for name, is_active in flags.items() if is_active),
            ]
        )
    return block_features


def _build_element_contexts(page: Page) -> list[_ElementContext]:
    is_wrapper = _find_content_wrappers(page)
    parent_indices = {element.parent for element in page.elements}
    contexts = [_ElementContext()]
    for index, element in enumerate(page.elements[1:], 1):
        parent_context = contexts[element.parent]
        tokens = _tokenize_attributes(element)
        is_boilerplate = (
            element.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_WORDS.isdisjoint(tokens)
            or _is_hidden(element)
        )
        in_boilerplate = (
            parent_context.in_chrome or is_boilerplate and not is_wrapper[index]
        )
        parent = page.elements[element.parent]
        if (
            element.tag == "h1"
            and parent.tag == "header"
            and "article" in parent_context.ancestors
        ):
            in_boilerplate = contexts[parent.parent].in_chrome
        is_notable = element.tag in _NOTABLE_ANCESTORS and not (
            element.tag in BOILERPLATE_TAGS and is_wrapper[index]
        )
        has_class_or_id = "class" in element.attributes or "id" in element.attributes
        is_text = (
            element.tag in _TEXT_TAGS
            or element.tag == "div"
            and not has_class_or_id
            and index not in parent_indices
        )
        is_named_container = (
            element.tag in CONTENT_TAGS or has_class_or_id and not is_text
        )
        contexts.append(
            _ElementContext(
                (
                    parent_context.ancestors | {element.tag}
                    if is_notable
                    else parent_context.ancestors
                ),
                parent_context.container if is_text else index,
                index if is_named_container else parent_context.box,
                in_boilerplate,
                parent_context.in_named_content or not CONTENT_WORDS.isdisjoint(tokens),
            )
        )
    return contexts


def _find_content_wrappers(page: Page) -> list[bool]:
    """Flag elements that wrap the main content regardless of their tag or attributes, such as a page-wide form."""
    paragraph_chars = [0] * len(page.elements)
    for block in page.blocks:
        paragraph_chars[block.element] += len(block.text) * (
            page.elements[block.element].tag == "p"
        )
    has_main = [element.tag == "main" for element in page.elements]
    has_headline = [element.tag == "h1" for element in page.elements]
    for index in range(len(page.elements) - 1, 0, -1):
        parent = page.elements[index].parent
        paragraph_chars[parent] += paragraph_chars[index]
        has_main[parent] |= has_main[index]
        has_headline[parent] |= has_headline[index]
    return [
        main or headline and 2 * n_chars > paragraph_chars[0]
        for main, headline, n_chars in zip(has_main, has_headline, paragraph_chars)
    ]


def _tokenize_attributes(element: Element) -> list[str]:
    if not element.attributes or element.tag in ("html", "body"):
        return []
    # Ignore heading ids, which are usually slugs of the heading text.
    names = (
        ("class", "role")
        if element.tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    return [
        token.lower()
        for name in names
        for token in _NAME_TOKEN_PATTERN.findall(element.attributes.get(name) or "")
    ]


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    style = attributes.get("style")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )


def _is_headline(page: Page, block: Block) -> bool:
    tag = page.elements[block.element].tag
    matches_title = block.text in page.title and 2 * len(block.text) >= len(page.title)
    return block.link_share < 0.5 and (
        tag == "h1" or tag in HEADING_TAGS and matches_title
    )


def _descendant_mask(page: Page, ancestor: int) -> list[bool]:
    mask = [False] * len(page.elements)
    for index, element in enumerate(page.elements):
        mask[index] = index == ancestor or mask[element.parent]
    return mask
