"""Feature extraction for text blocks: tag path, hashed word counts and layout features."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from filmfold.llm.common.arrays import run_indices
from filmfold.llm.common.texts import word_hashes
from filmfold.llm.extraction.blocks import HEADING_TAGS, INLINE_TAGS, Page

# Tags encoded in the path features. Tags joined by "|" share one bit.
PATH_TAGS = """
    article main section div p h1 h2|h3|h4|h5|h6 ul|ol|dl li|dt|dd table td|th blockquote pre
    figure nav|menu header footer|address aside dialog form button|label|legend a span|small|time
""".split()
# Keywords in class names, IDs and roles that indicate the purpose of a page section.
ROLE_WORDS = {
    "content": "article content entry main post story text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar "
    "skip",
    "header": "header masthead topbar logo branding",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "sidebar side aside widget widgets complementary rail",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored "
    "promo banner",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog disclaimer",
    "form": "newsletter subscribe signup login search",
    "related": "related recommended popular trending teaser share sharing social tags",
    "byline": "byline meta dateline",
    "comments": "comment comments reply replies respond responses discussion",
    "hidden": "hidden",
}
_PATH_NAME_GROUPS = [
    *(group.split("|") for group in PATH_TAGS),
    *map(str.split, ROLE_WORDS.values()),
]
TAG_BITS = {
    tag: 1 << bit
    for bit, tags in enumerate(_PATH_NAME_GROUPS[: len(PATH_TAGS)])
    for tag in tags
}
ROLE_BITS = {
    word: 1 << bit
    for bit, words in enumerate(_PATH_NAME_GROUPS)
    for word in words
    if bit >= len(PATH_TAGS)
}
PATH_SIZE = len(_PATH_NAME_GROUPS)
TAG_MASK = (1 << len(PATH_TAGS)) - 1
# Bits for boilerplate sections, whose text does not help locate the article.
BOILERPLATE_MASK = sum(
    {TAG_BITS[tag] for tag in ("nav", "footer", "aside", "dialog", "form")}
    | set(ROLE_BITS.values()) - {ROLE_BITS["content"]}
)
ARTICLE_MASK = TAG_BITS["article"] | ROLE_BITS["content"]
# Elements that hold part of an article rather than acting as its container.
TEXT_CONTENT_TAGS = INLINE_TAGS | {
    *HEADING_TAGS,
    *"p ul ol dl li dt dd blockquote pre figure figcaption".split(),
}
WORD_BUCKETS = 128
LAYOUT_SIZE = 20
N_FEATURES = 3 * PATH_SIZE + LAYOUT_SIZE + WORD_BUCKETS
BLOCKS_AT_ONCE = 4_096

ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without|tag|category|layout)[-_]"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a matrix with N_FEATURES columns and one row per block, in page order."""
    texts = [block.text for page in pages for block in page.blocks]
    rows = (row for page in pages for row in _PageTextStats(page).rows())
    features = np.empty((len(texts), N_FEATURES), np.float32)
    for start in range(0, len(texts), BLOCKS_AT_ONCE):
        batch = slice(start, start + BLOCKS_AT_ONCE)
        features[batch] = _build_feature_matrix(
            list(islice(rows, BLOCKS_AT_ONCE)), texts[batch]
        )
    return features


def _build_feature_matrix(rows: list[tuple], texts: list[str]) -> np.ndarray:
    paths = np.array([row[:3] for row in rows], "<u8").reshape(-1, 3, 1)
    bits = np.unpackbits(
        paths.view(np.uint8), axis=2, count=PATH_SIZE, bitorder="little"
    )
    layout = np.array([row[3:] for row in rows], np.float32).reshape(
        -1, LAYOUT_SIZE - 1
    )

    hashes, n_words = word_hashes(pa.array(texts, pa.large_string()))
    flat_indices = run_indices(n_words) * WORD_BUCKETS + (hashes % WORD_BUCKETS).view(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(rows) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    feature_groups = (
        bits.reshape(-1, 3 * PATH_SIZE),
        layout,
        np.minimum(np.log1p(n_words) / 4, 1.5)[:, None],
        counts.astype(np.float32) / (n_words[:, None] + 3).astype(np.float32),
    )
    return np.hstack(feature_groups, dtype=np.float32)


@lru_cache(maxsize=4_096)
def _get_element_bits(tag: str, attributes: str) -> int:
    """Return the tag and role bits that an element adds to the paths in its subtree."""
    bits = TAG_BITS.get(tag, 0)
    for name, value in (
        ATTRIBUTE.findall(attributes) if tag not in ("html", "body") else ()
    ):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role", "itemprop") and tag not in HEADING_TAGS:
            for token in value.split():
                for word in (
                    ()
                    if MODIFIER_CLASS_PATTERN.search(token)
                    else NAME_WORD.findall(token)
                ):
                    bits |= ROLE_BITS.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value)
        ):
            bits |= ROLE_BITS["hidden"]
    return bits


class _PageTextStats:
    """Statistics on the distribution of a page's text. Each list is indexed by element."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self._own = [0]
        self._paths = [0]
        self._depths = [0]
        # Each element's nearest enclosing container and boilerplate section, which may be itself.
        self._containers, self._surrounders = [0], [0]
        n_titles = self._with_descendants(
            [element.tag == "h1" for element in page.elements]
        )
        for index, (tag, attributes, parent) in enumerate(page.elements[1:], 1):
            bits = _get_element_bits(tag, attributes)
            is_text_content = tag in TEXT_CONTENT_TAGS
            # Treat ambiguous names such as "content-sidebar" as content if they contain the title.
            if (
                n_titles[index]
                and bits & ARTICLE_MASK
                and not bits & ROLE_BITS["header"]
            ):
                bits &= TAG_MASK | ARTICLE_MASK
            # Some sites wrap the whole page in a form.
            if n_titles[index] and tag == "form":
                bits = 0
            # Ancestors of <main> are not menus or sidebars, so do not inherit their role bits.
            inherited = (
                self._paths[parent] & TAG_MASK if tag == "main" else self._paths[parent]
            )
            self._own.append(bits)
            self._paths.append(bits | inherited)
            self._depths.append(self._depths[parent] + (not is_text_content))
            self._containers.append(
                self._containers[parent] if is_text_content else index
            )
            self._surrounders.append(
                index if bits & BOILERPLATE_MASK else self._surrounders[parent]
            )

    def rows(self) -> Iterator[tuple]:
        """Yield each block's path, element and container bitmasks, then its layout features."""
        blocks = self._page.blocks
        elements = self._page.elements
        paths = self._paths
        containers = [self._containers[block.element] for block in blocks]
        non_link_lengths = [
            len(block.text) * (1 - block.link_share) for block in blocks
        ]
        weighted_lengths = [
            length * (0.02 if paths[block.element] & BOILERPLATE_MASK else 1.0)
            for block, length in zip(blocks, non_link_lengths)
        ]
        titles = [
            block.element for block in blocks if paths[block.element] & TAG_BITS["h1"]
        ]

        block_elements = [block.element for block in blocks]
        direct_shares = self._shares(containers, weighted_lengths)
        direct_counts = self._sums(containers, [1] * len(blocks))
        subtree_shares = self._with_descendants(direct_shares)
        subtree_counts = self._with_descendants(direct_counts)
        subtree_non_link_shares = self._with_descendants(
            self._shares(block_elements, non_link_lengths)
        )
        contains_title = self._with_descendants(self._sums(titles[-1:], [1]))
        # A block's group is its innermost container that also contains another block.
        groups = [0] * len(elements)
        for index in range(1, len(elements)):
            groups[index] = (
                index if subtree_counts[index] > 1 else groups[elements[index].parent]
            )
        group_shares = self._shares(
            [groups[container] for container in containers], weighted_lengths
        )
        in_title_container = self._within(
            self._containers[titles[-1]] if titles else None
        )
        in_top_container = self._within(direct_shares.index(max(direct_shares)))

        ancestor_depths = [
            self._depths[self._page.common_ancestor(*pair)]
            for pair in pairwise(containers)
        ]
        signatures = [
            (groups[container], self._depths[container], elements[container][:2])
            for container in containers
        ]
        same_signature = [
            False,
            *(left == right for left, right in pairwise(signatures)),
            False,
        ]
        for position, (depth_before, depth_after) in enumerate(
            pairwise([0, *ancestor_depths, 0]) if blocks else ()
        ):
            (text, element, link_share), container = (
                blocks[position],
                containers[position],
            )
            boilerplate_root, depth = (
                self._surrounders[element],
                self._depths[container],
            )
            yield (
                paths[element],
                self._own[element],
                self._own[container],
                link_share,
                text[-1] in ".!?",
                direct_shares[container],
                subtree_shares[container],
                subtree_shares[elements[container].parent],
                group_shares[groups[container]],
                1 / direct_counts[container],
                boilerplate_root and subtree_non_link_shares[boilerplate_root],
                boilerplate_root and contains_title[boilerplate_root],
                in_title_container[container],
                contains_title[groups[container]],
                in_top_container[container],
                bool(titles) and element >= titles[-1],
                *(
                    depth > ancestor_depth + margin
                    for ancestor_depth in (depth_before, depth_after)
                    for margin in (0, 1)
                ),
                *same_signature[position : position + 2],
            )

    def _sums(
        self, element_indices: Sequence[int], values: Sequence[float]
    ) -> list[float]:
        sums = [0.0] * len(self._own)
        for index, value in zip(element_indices, values):
            sums[index] += value
        return sums

    def _shares(
        self, element_indices: Sequence[int], values: Sequence[float]
    ) -> list[float]:
        total = sum(values) or 1.0
        return self._sums(element_indices, [value / total for value in values])

    def _with_descendants(self, values: list[float]) -> list[float]:
        totals = values.copy()
        for index in range(len(totals) - 1, 0, -1):
            totals[self._page.elements[index].parent] += totals[index]
        return totals

    def _within(self, ancestor: int | None) -> list[bool]:
        in_subtree = [ancestor == 0]
        for index, element in enumerate(self._page.elements[1:], 1):
            in_subtree.append(index == ancestor or in_subtree[element.parent])
        return in_subtree
