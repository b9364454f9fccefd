"""Extract a web page's main text by two-pass block classification, after Pomikálek (2011).

The first pass classifies each block independently by link density, length and stop-word density.
The second assigns each undecided block the label of its nearest classified neighbour.

Between the passes, markup hints are checked against the first-pass labels. An element marked as
boilerplate is treated as a wrapper if it contains the page's prose, and an element marked as the
article is trusted only if it contains enough of the text.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from driftline.llm.batches import byte_slices
from driftline.llm.documents import null_to_empty
from driftline.llm.page_blocks import (
    HEADING_TAGS,
    Block,
    BoilerplateSignal,
    Mark,
    ContentZone,
    extract_blocks,
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his i in is it its not of on or
    she that the their they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach
    nicht sich sie sind und von werden wird zu
    à au aux avec ce dans de du elle en est et il la le les ne nous par pas plus pour que qui se sur
    un une vous
    al como con del el ha las lo los más no para pero por su sus una y
    """.split())

# Stop-word density is used only if blocks with enough stop words hold this share of the body text.
_KNOWN_LANGUAGE_SHARE = 0.25

# Score factors for locating the article: text is boosted if it is under the title or in an article
# element, and penalised once for each enclosing element that is marked as boilerplate.
_TITLE_PRIOR = 10
_ARTICLE_PRIOR = 4
_FURNITURE_PRIOR = 2

# An element with at least this share of link blocks is a link list, even if it also contains prose.
_LINK_LIST_SHARE = 0.25

_SENTENCE_ENDS = tuple('.!?:"”。')


class BlockLabel(Enum):
    """A block's classification. ``NEAR_GOOD`` and ``SHORT`` are resolved from its neighbours."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


_PROSE_LABELS = (BlockLabel.GOOD, BlockLabel.NEAR_GOOD)


@dataclass(frozen=True, kw_only=True)
class BlockRules:
    """Thresholds for the first classification pass.

    Blocks that the markup identifies as the article are trusted if they contain the page's title or
    ``min_article_share`` of its text.
    """

    max_link_density: float = 0.5
    short_chars: int = 70
    long_chars: int = 200
    min_stop_density: float = 0.05
    good_stop_density: float = 0.2
    min_article_share: float = 0.25
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Return the content blocks of the whole page, in page order, joined by newlines.

    Every row yields a string, regardless of its other columns. The string is empty if the page is
    null, empty or has no article. Unclosed elements end with their parent, or with the page.
    """

    @arrow_udf("string")
    def extract_article(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for row_slice in byte_slices(pages):
                block_texts = (
                    select_content_blocks(extract_blocks(page), rules)
                    for page in pages[row_slice].to_pylist()
                )
                yield pa.array(map("\n".join, block_texts), pa.string())

    return extract_article(make_valid_utf8(null_to_empty(html)))


def select_content_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[str]:
    """Return the texts of blocks accepted by both passes, ignoring boilerplate as neighbours."""
    # Page boundaries act as BAD neighbours, at the depth of the element that contains all blocks.
    root_depth = min((block.shared_depth for block in blocks[1:]), default=0)
    labels, depths = classify_blocks(blocks, rules), [
        block.shared_depth for block in blocks
    ]
    boilerplate_marks = _find_boilerplate_marks(blocks, labels, rules)
    is_content = [block.mark not in boilerplate_marks for block in blocks]
    blocks, labels, depths = _filter_blocks(is_content, blocks, labels, depths)
    article_indices = _find_article(blocks, depths, root_depth, rules)
    if not article_indices and HEADING_TAGS.isdisjoint(block.tag for block in blocks):
        article_indices = _find_enclosing_range(labels, depths, root_depth)
    if article_indices:
        labels = [
            (
                _relabel_inside_article(block, label, rules)
                if i in article_indices
                else _relabel_outside_article(block)
            )
            for i, (block, label) in enumerate(zip(blocks, labels, strict=True))
        ]
        blocks, labels, depths = _filter_blocks(
            list(map(bool, labels)), blocks, labels, depths
        )
    candidates = [i for i, label in enumerate(labels) if label is not BlockLabel.BAD]
    if candidates and BlockLabel.GOOD not in labels:
        labels[max(candidates, key=lambda i: len(blocks[i].text))] = BlockLabel.GOOD

    left_neighbours = _find_nearest_classified(labels, [root_depth, *depths[1:]])
    right_neighbours = _find_nearest_classified(
        labels[::-1], [root_depth, *depths[:0:-1]]
    )[::-1]
    content_texts = []
    for block, label, left, right in zip(
        blocks, labels, left_neighbours, right_neighbours, strict=True
    ):
        if label in (BlockLabel.NEAR_GOOD, BlockLabel.SHORT):
            is_title = block.tag in HEADING_TAGS and right[1]
            prefer_good = (
                label is BlockLabel.NEAR_GOOD or is_title or bool(article_indices)
            )
            label = (
                BlockLabel.GOOD
                if _resolve_from_neighbours(left, right, prefer_good)
                else BlockLabel.BAD
            )
        if label is BlockLabel.GOOD:
            content_texts.append(block.text)
    return content_texts


def classify_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[BlockLabel]:
    """Run the first pass. Pages with few known stop words use only length and link density."""

    def compute_stop_density(block: Block) -> float | None:
        if (
            block.link_density > rules.max_link_density
            or len(block.text) < rules.short_chars
        ):
            return None
        words = block.text.lower().split()
        return sum(map(rules.stop_words.__contains__, words)) / len(words)

    densities = list(map(compute_stop_density, blocks))
    body_stats = [
        (len(block.text), density)
        for block, density in zip(blocks, densities, strict=True)
        if density is not None and not (block.mark and block.mark.is_firm)
    ]
    n_known_chars = sum(
        size for size, density in body_stats if density >= rules.min_stop_density
    )
    is_unknown_language = n_known_chars < _KNOWN_LANGUAGE_SHARE * sum(
        size for size, _ in body_stats
    )

    def classify_block(block: Block, density: float | None) -> BlockLabel:
        if density is None:
            return (
                BlockLabel.BAD
                if block.link_density > rules.max_link_density
                else BlockLabel.SHORT
            )
        is_long = len(block.text) >= rules.long_chars
        if density < rules.min_stop_density and not is_unknown_language:
            # A sentence or two may lack stop words by chance.
            return BlockLabel.BAD if is_long else BlockLabel.SHORT
        is_good = is_long and (
            density >= rules.good_stop_density or is_unknown_language
        )
        return BlockLabel.GOOD if is_good else BlockLabel.NEAR_GOOD

    return list(map(classify_block, blocks, densities))


def _find_boilerplate_marks(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], rules: BlockRules
) -> set[Mark]:
    """Return the marks whose blocks are boilerplate.

    A mark is cleared only if the first-pass labels override it and every enclosing mark. Marks
    around the highest-scoring text are cleared as wrappers. A loose mark is also cleared if it
    contains enough prose of its own.
    """
    blocks_by_mark = defaultdict(list)
    for block, label in zip(blocks, labels, strict=True):
        blocks_by_mark[block.mark].append((block, label))

    def has_prose(mark: Mark, min_chars: int) -> bool:
        return (
            sum(
                len(block.text)
                for block, label in blocks_by_mark[mark]
                if label in _PROSE_LABELS
            )
            >= min_chars
        )

    def score_content(mark: Mark | None) -> float:
        has_title = any(block.tag == "h1" for block, _ in blocks_by_mark[mark])
        if (
            mark
            and mark.is_firm
            and not (has_title and has_prose(mark, rules.long_chars))
        ):
            return 0
        weighted_chars = sum(
            len(block.text) * _ARTICLE_PRIOR ** (block.zone is ContentZone.ARTICLE)
            for block, label in blocks_by_mark[mark]
            if label is not BlockLabel.BAD and block.tag not in HEADING_TAGS
        )
        return (
            weighted_chars
            * _TITLE_PRIOR**has_title
            * _FURNITURE_PRIOR ** -(mark.depth if mark else 0)
        )

    def is_body_text(mark: Mark) -> bool:
        n_link_blocks = sum(
            block.link_density > rules.max_link_density
            for block, _ in blocks_by_mark[mark]
        )
        return has_prose(
            mark, rules.short_chars
        ) and n_link_blocks < _LINK_LIST_SHARE * len(blocks_by_mark[mark])

    scores = {mark: score_content(mark) for mark in blocks_by_mark}
    content_marks = {None}
    wrapper = max(filter(scores.get, scores), key=scores.get, default=None)
    while wrapper:
        content_marks.add(wrapper)
        wrapper = wrapper.outer
    for mark in sorted(
        blocks_by_mark.keys() - content_marks, key=lambda mark: mark.depth
    ):
        if (
            mark.claim is BoilerplateSignal.LOOSE
            and mark.outer in content_marks
            and is_body_text(mark)
        ):
            content_marks.add(mark)
    return blocks_by_mark.keys() - content_marks


def _relabel_inside_article(
    block: Block, label: BlockLabel, rules: BlockRules
) -> BlockLabel | None:
    """Relabel an article block one level more leniently. Return None to drop a link-only block."""
    if block.tag == "h1" or label in _PROSE_LABELS:
        return BlockLabel.GOOD
    if block.link_density > rules.max_link_density:
        is_text = block.tag in HEADING_TAGS or block.tag == "p" and block.n_links == 1
        return (
            BlockLabel.SHORT if is_text or block.text.endswith(_SENTENCE_ENDS) else None
        )
    return (
        BlockLabel.SHORT
        if len(block.text) < rules.short_chars
        else BlockLabel.NEAR_GOOD
    )


def _relabel_outside_article(block: Block) -> BlockLabel:
    return BlockLabel.SHORT if block.tag == "h1" else BlockLabel.BAD


def _filter_blocks(
    mask: Sequence[bool],
    blocks: Sequence[Block],
    labels: Sequence[BlockLabel],
    depths: Sequence[int],
) -> tuple[list[Block], list[BlockLabel], list[int]]:
    """Filter blocks and labels by ``mask``, recomputing the depth shared with each predecessor."""
    shared_depths, min_depth = [], math.inf
    for is_selected, depth in zip(mask, depths, strict=True):
        min_depth = min(min_depth, depth)
        if is_selected:
            shared_depths.append(min_depth)
            min_depth = math.inf
    return list(compress(blocks, mask)), list(compress(labels, mask)), shared_depths


def _find_article(
    blocks: Sequence[Block], depths: Sequence[int], root_depth: int, rules: BlockRules
) -> set[int]:
    """Return the indices of the blocks that the markup identifies as the article, if any.

    If no element is marked as the article, fall back to the smallest one that contains the top
    heading and most of the text, unless that is the whole page.
    """
    sizes = [len(block.text) * (1 - block.link_density) for block in blocks]
    title_indices = [i for i, block in enumerate(blocks) if block.tag == "h1"]
    total_size = sum(sizes)
    for zone in (ContentZone.ARTICLE, ContentZone.MAIN):
        zone_indices = {i for i, block in enumerate(blocks) if block.zone >= zone}
        is_large = (
            sum(sizes[i] for i in zone_indices) > rules.min_article_share * total_size
        )
        if is_large or zone_indices.intersection(title_indices):
            return zone_indices
    headings = [
        (block.tag, i) for i, block in enumerate(blocks) if block.tag in HEADING_TAGS
    ]
    if not headings or len(blocks) < 2:
        return set()
    _, title_idx = min(headings)
    before, after = (
        accumulate(side, min)
        for side in (depths[title_idx:0:-1], depths[title_idx + 1 :])
    )
    shared_depths = [*reversed(list(before)), math.inf, *after]
    nearest_first = sorted(
        range(len(blocks)), key=shared_depths.__getitem__, reverse=True
    )
    cumulative_sizes = list(accumulate(sizes[i] for i in nearest_first))
    depth = shared_depths[
        nearest_first[bisect_left(cumulative_sizes, total_size / 2, lo=1)]
    ]
    return {i for i in nearest_first if shared_depths[i] >= depth > root_depth}


def _find_enclosing_range(
    labels: Sequence[BlockLabel], depths: Sequence[int], root_depth: int
) -> range:
    """Return the index range of the smallest element containing all GOOD blocks.

    The range is empty if there are none, or if that element is the whole page.
    """
    good_indices = [i for i, label in enumerate(labels) if label is BlockLabel.GOOD]
    if not good_indices:
        return range(0)
    start = good_indices[0]
    stop = good_indices[-1] + 1
    boundary_depths = [root_depth, *depths[1:], root_depth]
    depth = min(
        boundary_depths[start + 1 : stop],
        default=max(boundary_depths[start], boundary_depths[stop]),
    )
    while boundary_depths[start] >= depth > root_depth:
        start -= 1
    while boundary_depths[stop] >= depth > root_depth:
        stop += 1
    return range(start, stop) if depth > root_depth else range(0)


def _find_nearest_classified(
    labels: Sequence[BlockLabel], depths: Sequence[int]
) -> list[tuple[int, bool]]:
    """Return ``(shared_depth, is_good)`` for each block's nearest preceding GOOD or BAD block."""
    neighbours = []
    shared_depth = math.inf
    is_good = False
    for label, depth in zip(labels, depths, strict=False):
        shared_depth = min(shared_depth, depth)
        neighbours.append((shared_depth, is_good))
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            shared_depth = math.inf
            is_good = label is BlockLabel.GOOD
    return neighbours


def _resolve_from_neighbours(
    left: tuple[int, bool], right: tuple[int, bool], prefer_good: bool
) -> bool:
    """Return whether the neighbour that is closer in the DOM tree is good.

    On a tie, both neighbours must be good, or at least one if ``prefer_good`` is set.
    """
    if left[0] != right[0]:
        return max(left, right)[1]
    return left[1] or right[1] if prefer_good else left[1] and right[1]
