"""Wrapper induction: learn a site's template from sample pages and extract their articles.

Each page's DOM tree is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched
nodes are inserted (Zhai and Liu, "Web Data Extraction Based on Partial Tree Alignment", 2005).
A slot whose text is constant across pages is part of the template. Ads and comments vary as well as
the article, so the variable container with the most body text is selected as the article.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from axlehouse.llm.dom import (
    HEADINGS,
    LINKS,
    PROSE_TAGS,
    TABLE_TAGS,
    TEXT,
    Label,
    Node,
    Page,
    Role,
)

# Above this count, siblings with the same label are treated as a list and share one slot.
_LIST_LENGTH = 8
# Above this count, children with the same tag share a slot, which bounds the cost of matching.
_MAX_CHILDREN = 48
# Number of ancestors included in each container path when comparing layouts.
_PATH_LENGTH = 3
# Minimum paragraph length; a shorter block may be a date or a byline.
_PARAGRAPH_CHARS = 80

_FLOW_TAGS = PROSE_TAGS | {TEXT.tag, LINKS.tag}


@dataclass(eq=False, slots=True)
class Slot:
    """A position in the wrapper tree, holding the aligned DOM node from each page."""

    label: Label
    parent: "Slot | None" = None
    children: list["Slot"] = field(default_factory=list)
    nodes: dict[int, Node] = field(default_factory=dict)
    template: frozenset[str] = frozenset()

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def lineage(self) -> list["Slot"]:
        """Return this slot and its ancestors, nearest first."""
        return [self, *self.parent.lineage()] if self.parent else [self]


def extract_articles(pages: Sequence[Page]) -> list[str]:
    """Extract the main text from each of a site's ``pages``, inducing one wrapper per layout."""
    articles = {}
    for page_indices in _group_by_layout(pages):
        wrapper = Wrapper([pages[page_idx] for page_idx in page_indices])
        articles |= {
            page_idx: wrapper.article(i) for i, page_idx in enumerate(page_indices)
        }
    return [articles[page_idx] for page_idx in range(len(pages))]


class Wrapper:
    """The merged DOM tree of a set of pages, with text classified as template or content."""

    def __init__(self, pages: Sequence[Page]):
        self.pages = pages
        self.root = Slot(Label("body"))
        for page_idx, page in enumerate(pages):
            _merge(self.root, _collapse_nodes([page.root]), page_idx)
        self._witnesses = _deduplicate_articles(pages)
        for slot in self.root.walk():
            if slot.label in (TEXT, LINKS):
                slot.template = self._template_of(slot)
        self._headlines = [slot for slot in self.root.walk() if self._is_headline(slot)]
        self._scores = scores = {slot: self._score(slot) for slot in self.root.walk()}
        self._cores = sorted(filter(scores.get, scores), key=scores.get, reverse=True)
        self._content: dict[Slot, set[Slot]] = {}
        self._copied: dict[Slot, bool] = {}

    def article(self, page_idx: int) -> str:
        """Extract a page's text from the content slots around its highest-scoring container."""
        main_slot = next((slot for slot in self._cores if page_idx in slot.nodes), None)
        if main_slot is None:
            return ""
        if main_slot not in self._content:
            self._content[main_slot] = {
                leaf
                for slot in self._region(main_slot)
                for leaf in self._content_leaves(slot)
            }
        texts = self.pages[page_idx].blocks
        blocks = sorted(
            (block, texts[block] in leaf.template)
            for leaf in self._content[main_slot]
            if page_idx in leaf.nodes
            for block in leaf.nodes[page_idx].blocks
        )
        if not self._is_copied(main_slot):
            blocks = [
                (block, is_template) for block, is_template in blocks if not is_template
            ]
        return " ".join(texts[block] for block, _ in blocks)

    def _texts(self, leaf: Slot, page_idx: int) -> list[str]:
        node = leaf.nodes.get(page_idx)
        return (
            [self.pages[page_idx].blocks[block] for block in node.blocks]
            if node
            else []
        )

    def _template_of(self, leaf: Slot) -> frozenset[str]:
        """Return a slot's template texts: those on nearly all its pages, or a small rotating set."""
        page_indices = self._witnesses.intersection(leaf.nodes)
        counts = Counter(
            text for i in page_indices for text in set(self._texts(leaf, i))
        )
        recurring = {text: count for text, count in counts.items() if count > 1}
        if len(page_indices) < len(self._witnesses) / 4:
            return frozenset()
        is_rotating = (
            2 * len(counts) <= len(page_indices)
            and sum(recurring.values()) >= 0.9 * counts.total()
        )
        if is_rotating and leaf.parent.label.tag not in HEADINGS:
            return frozenset(recurring)
        return frozenset(
            text
            for text, count in recurring.items()
            if count >= 0.9 * len(page_indices)
        )

    def _is_headline(self, slot: Slot) -> bool:
        if slot.label.tag not in HEADINGS:
            return False
        in_title = [
            text in self.pages[page_idx].title
            for leaf in slot.children
            for page_idx in leaf.nodes
            for text in self._texts(leaf, page_idx)
            if text not in leaf.template
        ]
        return bool(in_title) and (
            slot.label.tag == "h1" or 2 * sum(in_title) > len(slot.nodes)
        )

    def _flow(self, slot: Slot) -> Counter[int]:
        """Return the weighted body text length per page, skipping nested structured containers."""
        char_counts: Counter[int] = Counter()
        if slot.label == TEXT:
            for page_idx in slot.nodes:
                for text in self._texts(slot, page_idx):
                    char_counts[page_idx] += len(text) * (
                        0.05 if text in slot.template else 1
                    )
        for child in slot.children:
            is_flow = child.label.tag in _FLOW_TAGS
            if child.label.role is not Role.FURNITURE and (
                is_flow or _is_text_only(child)
            ):
                for page_idx, length in self._flow(child).items():
                    char_counts[page_idx] += length if is_flow else 0.7 * length
        return char_counts

    def _score(self, slot: Slot) -> float:
        """Score a candidate article container. Square roots keep one long page from dominating."""
        if slot.label.tag in _FLOW_TAGS:
            return 0.0
        char_counts = self._flow(slot)
        score = sum(
            math.sqrt(length / slot.nodes[i].repeats)
            for i, length in char_counts.items()
        )
        score /= math.sqrt(len(slot.nodes))
        lineage = slot.lineage()
        for ancestor in lineage:
            if ancestor.label.role is Role.FURNITURE:
                score *= 0.4 if self._wraps_page(ancestor) else 0.0
        if any(ancestor.label.role is Role.ARTICLE for ancestor in lineage[:2]):
            score *= 2 if slot.label.role is Role.ARTICLE else 1.5
        distances = [
            distance
            for headline in self._headlines
            for distance, ancestor in enumerate(lineage[:2])
            if ancestor in headline.lineage()[:3] and ancestor is not self.root
        ]
        return score * (1 if not distances else 2 if min(distances) == 0 else 1.5)

    def _wraps_page(self, slot: Slot) -> bool:
        """Check whether a form or a container labeled as boilerplate encloses the article."""
        return slot.label.tag in ("form", "div", "main", "article") and any(
            s.label.tag == "main" or s in self._headlines for s in slot.walk()
        )

    def _region(self, main_slot: Slot) -> list[Slot]:
        """Return ``main_slot``, similar sections, an enclosing article's prose and the headline."""
        lineage = main_slot.lineage()
        region = [main_slot]
        if main_slot.parent and (
            main_slot.label.tag == "section" or main_slot.label.names
        ):
            matching_siblings = [
                s for s in main_slot.parent.children if s.label == main_slot.label
            ]
            region += matching_siblings
            if len(matching_siblings) > 1 and main_slot.parent is not self.root:
                region += [
                    s for s in main_slot.parent.children if s.label.tag in HEADINGS
                ]
        for ancestor in lineage[1:]:
            if ancestor.label.tag == "article":
                region += [
                    child
                    for child in ancestor.children
                    if child.label.tag in PROSE_TAGS
                ]

        order = {slot: position for position, slot in enumerate(self.root.walk())}
        if not any(main_slot in headline.lineage() for headline in self._headlines):
            headlines = [s for s in self._headlines if order[s] < order[main_slot]]
        else:
            headlines = [s for s in self._headlines if main_slot in s.lineage()][:1]
        for headline in headlines[-1:]:
            branch = [s for s in headline.lineage() if s not in lineage]
            # Accept a headline in the article's header, but not one in the page header.
            in_article_header = branch[-1].parent is not self.root
            if in_article_header or all(
                s.label.role is not Role.FURNITURE for s in branch
            ):
                region.append(headline)
        if main_slot.parent and main_slot.parent is not self.root:
            has_sibling_headline = any(
                main_slot.parent in s.lineage() and main_slot not in s.lineage()
                for s in headlines
            )
            if has_sibling_headline or main_slot.parent.label.tag == "article":
                region += [
                    s
                    for s in main_slot.parent.children
                    if self._continues(s, main_slot)
                ]
        return [
            s for s in region if s is main_slot or s.label.role is not Role.FURNITURE
        ]

    def _continues(self, sibling: Slot, main_slot: Slot) -> bool:
        """Check whether a sibling under the same headline continues the article in ``main_slot``."""
        has_paragraphs = any(child.label.tag == "p" for child in sibling.children)
        meets_min_score = self._scores[sibling] >= self._scores[main_slot] / 3
        return has_paragraphs and meets_min_score and not self._is_widget(sibling)

    def _content_leaves(self, slot: Slot) -> Iterator[Slot]:
        if slot.label == TEXT or (
            slot.label == LINKS and not self._is_link_list(slot.parent)
        ):
            yield slot
        for child in slot.children:
            if child.label.role is not Role.FURNITURE and not self._is_widget(child):
                yield from self._content_leaves(child)

    def _is_link_list(self, slot: Slot) -> bool:
        counts = Counter()
        for leaf in slot.children:
            counts[leaf.label] += sum(len(node.blocks) for node in leaf.nodes.values())
        return (
            counts[LINKS] > counts[TEXT] and slot.label.tag not in HEADINGS | TABLE_TAGS
        )

    def _is_widget(self, slot: Slot) -> bool:
        """Check whether a container among the article's paragraphs is a site widget.

        A widget has a fixed caption, contains a list of records, or is a named text-only container
        that appears on multiple pages.
        """
        if slot.label.tag not in ("div", "section") or slot.label.role is Role.ARTICLE:
            return False
        if any(s.template for s in slot.walk()) and not self._is_copied(slot.parent):
            return True
        record_counts = Counter()
        for child in slot.children:
            if child.label.tag in ("div", "article"):
                record_counts[child.label] += max(
                    node.repeats for node in child.nodes.values()
                )
        has_p_sibling = any(
            sibling.label.tag == "p" for sibling in slot.parent.children
        )
        is_recurring = (
            _is_text_only(slot) and bool(slot.label.names) and len(slot.nodes) > 1
        )
        return has_p_sibling and (
            is_recurring or max(record_counts.values(), default=0) > 1
        )

    def _is_copied(self, container: Slot) -> bool:
        """Check whether pages share nearly all of a container's text, implying a duplicate article."""
        if container not in self._copied:
            char_counts = Counter()
            for leaf in container.walk():
                for page_idx in leaf.nodes if leaf.label == TEXT else ():
                    for text in self._texts(leaf, page_idx):
                        char_counts[text in leaf.template] += len(text)
            self._copied[container] = char_counts[True] > 4 * char_counts[False]
        return self._copied[container]


def _is_text_only(slot: Slot) -> bool:
    return all(child.label in (TEXT, LINKS) for child in slot.children)


def _group_by_layout(pages: Sequence[Page]) -> list[list[int]]:
    """Cluster pages by Jaccard similarity of container paths, ignoring names unique to one page."""

    def iter_paths(
        node: Node, ancestors: tuple[Label, ...]
    ) -> Iterator[tuple[Label, ...]]:
        for child in node.children:
            if child.label.tag not in _FLOW_TAGS:
                yield (path := (*ancestors, child.label))
                yield from iter_paths(child, path[-_PATH_LENGTH:])

    all_paths = [set(iter_paths(page.root, ())) for page in pages]
    counts = Counter(
        names for paths in all_paths for names in {path[-1].names for path in paths}
    )
    layouts: dict[frozenset, list[int]] = {}
    for page_idx, paths in enumerate(all_paths):
        key = frozenset(
            tuple(
                (label.tag, label.names * (counts[label.names] > 1)) for label in path
            )
            for path in paths
        )
        jaccard = {
            other: len(key & other) / max(len(key | other), 1) for other in layouts
        }
        nearest = max(jaccard, key=jaccard.get, default=key)
        layouts.setdefault(
            nearest if jaccard.get(nearest, 0) >= 0.5 else key, []
        ).append(page_idx)
    return list(layouts.values())


def _deduplicate_articles(pages: Sequence[Page]) -> set[int]:
    """Return one page index per article, so duplicated articles are not mistaken for template text.

    The deduplication key is the title plus the paragraph under the heading that repeats the title.
    If there is no such paragraph, use the page's longest block that does not appear on every page.
    """
    counts = Counter(text for page in pages for text in set(page.blocks))
    articles = {}
    for page_idx, page in enumerate(pages):
        headlines = [
            block for block in page.headings if page.blocks[block] in page.title
        ]
        following = (
            text for i in headlines[-1:] for text in page.blocks[i + 1 : i + 4]
        )
        fallbacks = (text for text in page.blocks if counts[text] < len(pages))
        lead = next((text for text in following if len(text) >= _PARAGRAPH_CHARS), None)
        articles.setdefault(
            (page.title, lead or max(fallbacks, key=len, default="")), page_idx
        )
    return set(articles.values())


def _collapse_nodes(nodes: list[Node]) -> Node:
    """Merge ``nodes`` into one, collapsing same-label paragraphs and list items into one child."""
    label = nodes[0].label
    children = [child for node in nodes for child in node.children]
    if not children:
        return Node(
            label, [], [block for node in nodes for block in node.blocks], len(nodes)
        )
    counts = Counter(child.label for child in children)
    groups: dict[object, list[Node]] = {}
    for position, child in enumerate(children):
        is_list_item = len(nodes) > 1 or counts[child.label] > _LIST_LENGTH
        shares_slot = is_list_item or child.label.tag in _FLOW_TAGS
        groups.setdefault(child.label if shares_slot else position, []).append(child)
    if len(groups) > _MAX_CHILDREN:
        groups = {}
        for child in children:
            is_boilerplate = child.label.role is Role.FURNITURE
            group_key = None if is_boilerplate else (child.label.tag, child.label.role)
            groups.setdefault(group_key, []).append(child)
    return Node(
        label, [_collapse_nodes(group) for group in groups.values()], [], len(nodes)
    )


def match_children(left: Slot | Node, right: Node) -> tuple[int, list[tuple[int, int]]]:
    """Find the best order-preserving alignment of two nodes' children by simple tree matching.

    Returns the total weight and the matched index pairs. A pair weighs 1, or 3 for equal labels,
    plus the weight of its own children. Elements with different names can match only if neither
    has an exact label match on the other side.
    """
    common_labels = {c.label for c in left.children} & {c.label for c in right.children}

    def match_weight(a: Slot | Node, b: Node) -> int:
        if a.label == b.label:
            return 3 + match_children(a, b)[0]
        same_tag_and_role = (a.label.tag, a.label.role) == (b.label.tag, b.label.role)
        if (
            same_tag_and_role
            and a.label not in common_labels
            and b.label not in common_labels
        ):
            return 1 + match_children(a, b)[0]
        return 0

    dp = [[0] * (len(right.children) + 1) for _ in range(len(left.children) + 1)]
    for i in reversed(range(len(left.children))):
        for j in reversed(range(len(right.children))):
            paired_weight = dp[i + 1][j + 1] + match_weight(
                left.children[i], right.children[j]
            )
            dp[i][j] = max(paired_weight, dp[i + 1][j], dp[i][j + 1])

    pairs, i, j = [], 0, 0
    while dp[i][j]:
        if dp[i][j] == dp[i + 1][j]:
            i += 1
        elif dp[i][j] == dp[i][j + 1]:
            j += 1
        else:
            pairs.append((i, j))
            i, j = i + 1, j + 1
    return dp[0][0], pairs


def _merge(slot: Slot, node: Node, page_idx: int) -> None:
    """Recursively merge a page's ``node`` into ``slot``, inserting slots for unmatched children."""
    slot.nodes[page_idx] = node
    labels = [child.label for child in node.children]
    if labels == [child.label for child in slot.children] and len(set(labels)) == len(
        labels
    ):
        matched_slots = dict(enumerate(slot.children))
    else:
        matched_slots = {j: slot.children[i] for i, j in match_children(slot, node)[1]}
    insert_idx = 0
    for j, child in enumerate(node.children):
        if j not in matched_slots:
            matched_slots[j] = Slot(child.label, slot)
            slot.children.insert(insert_idx, matched_slots[j])
        insert_idx = slot.children.index(matched_slots[j], insert_idx) + 1
        _merge(matched_slots[j], child, page_idx)
