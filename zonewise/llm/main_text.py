"""Main text extraction from web pages using two-pass, rule-based block classification (Pomikálek, 2011).

The context-free pass classifies each block by its link density, length, stop-word density and markup,
leaving short and ambiguous blocks undecided. The context-sensitive pass labels those from their nearest
classified neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonewise.llm.corpus import flat_map_documents, to_utf8_bytes
from zonewise.llm.html_blocks import HEADING_TAGS, Block, split_blocks

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset("""
    a all an and are as at be been but by can for from had has have he her his i if in is it its not of on or our
    she so than that the their there they this to was we were when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im ist mit nach
    nicht oder sich sie sind und von war wie wir wird zu zum
    à au avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sont
    sur un une vous
    al como con del el este ha las lo los más no o para pero por su sus una y
    ao aos com da do dos e é ela ele em foi já mas na não nas nos os pela pelo são seu sua um uma
    """.split())

_MAX_LINK_DENSITY = 0.5
_MAX_SHORT_BLOCK_LINK_DENSITY = 0.25
_SHORT_CHARACTERS, _LONG_CHARACTERS = 70, 200
_FEW_STOP_WORDS, _MANY_STOP_WORDS = 0.08, 0.15
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Comment section headings, in the same languages as STOP_WORDS.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"leave a (comment|reply)|\d+ (replies|responses)"
    r"|(\d+ |readers?'? )?(comments?|kommentare?|commentaires?|coment[aá]rios?)( ?\(\d+\))?:?",
    re.IGNORECASE,
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?](?!\w)|[。！？।؟]")
_NON_LATIN_PATTERN = re.compile(r"[^\W\u0000-\u024f]")

# True for main text, False for boilerplate, and None while a block is undecided.
Label = bool | None


def extract_main_text(
    pages: DataFrame, *, stop_words: Set[str] = STOP_WORDS
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each input row of ``page_id, url, html``.

    The text is the page's article without menus, headers, footers, sidebars, notices, ads, forms,
    scripts, styles and comments. Character references are decoded, whitespace within a block is collapsed
    to a single space, and blocks are joined with newlines.

    Rows are processed independently, including duplicates and rows with a null id or URL. There is no limit
    on page length or nesting depth. Null pages and pages without main text yield an empty string. Other
    columns are ignored, and empty input produces empty output.
    """

    def extract_row(
        page_id: int | None, url: str | None, html: bytes
    ) -> Iterator[tuple]:
        text = extract_page_text(html.decode(errors="replace"), stop_words)
        yield page_id, url, text, len(text)

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        to_utf8_bytes("html").alias("html"),
    )
    return flat_map_documents(
        input_df, extract_row, "page_id long, url string, text string, n_chars long"
    )


def extract_page_text(html: str, stop_words: Set[str] = STOP_WORDS) -> str:
    """Extract the main text of a single page."""
    blocks = split_blocks(html)
    densities = _stop_word_densities(blocks, stop_words)
    blocks = _unmark_article_wrappers(_classify_ambiguous_elements(blocks, densities))
    labels = list(map(_classify_context_free, blocks, densities))
    # Finish the first pass with the exclusion rules that need the whole page.
    for find_excluded in (
        _find_blocks_outside_article,
        _find_blocks_above_headline,
        _find_comment_blocks,
    ):
        for index in list(find_excluded(blocks, labels)):
            labels[index] = False
    labels = _seed_labels(blocks, labels)
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, _classify_in_context(blocks, labels))
        if is_content
    )


def _stop_word_densities(blocks: list[Block], stop_words: Set[str]) -> list[float]:
    """Return the stop-word density of each block, or zero if it is too short or link-heavy to measure.

    A low density is uninformative for languages that ``stop_words`` does not cover. Non-Latin text is therefore
    treated as high-density, as are blocks containing sentences on a page with very few stop words overall.
    """
    densities, weighted_margins = {}, []
    for index, block in enumerate(blocks):
        if (
            len(block.text) >= _SHORT_CHARACTERS
            and block.link_density <= _MAX_LINK_DENSITY
        ):
            words = block.text.lower().replace(",", " ").replace(".", " ").split()
            densities[index] = sum(map(stop_words.__contains__, words)) / max(
                1, len(words)
            )
            if not block.furniture:
                weighted_margins.append(
                    len(block.text) * (densities[index] - _FEW_STOP_WORDS)
                )
    is_unknown_language = sum(weighted_margins) < 0
    for index in [
        index for index, density in densities.items() if density < _MANY_STOP_WORDS
    ]:
        text = blocks[index].text
        if (is_unknown_language and _SENTENCE_END_PATTERN.search(text)) or 2 * len(
            _NON_LATIN_PATTERN.findall(text)
        ) > len(text):
            densities[index] = _MANY_STOP_WORDS
    return [densities.get(index, 0.0) for index in range(len(blocks))]


def _classify_ambiguous_elements(
    blocks: list[Block], densities: list[float]
) -> list[Block]:
    """Mark ambiguously named elements as boilerplate, unless they are inside the article and contain enough prose.

    If the markup does not identify the article, the element containing the headline is used instead.
    """
    prose_lengths: dict[int, int] = {}
    headline_depth = 0
    for block, density in zip(blocks, densities):
        if block.tag == "h1" and not _is_boilerplate(block):
            headline_depth = block.depth - 1
        elif block.shared_depth < headline_depth:
            headline_depth = 0
        if (
            block.suspect
            and not block.furniture
            and (block.in_article or headline_depth)
        ):
            # If the element starts with a heading, a single prose paragraph of any length meets the threshold.
            prose_lengths.setdefault(
                block.suspect, _LONG_CHARACTERS - 1 if block.tag in HEADING_TAGS else 0
            )
            prose_lengths[block.suspect] += (
                len(block.text) if density >= _FEW_STOP_WORDS else 0
            )
    return [
        (
            replace(block, furniture=block.suspect)
            if block.suspect > block.furniture
            and prose_lengths.get(block.suspect, 0) < _LONG_CHARACTERS
            else block
        )
        for block in blocks
    ]


def _is_boilerplate(block: Block) -> bool:
    """Return whether the markup identifies a block as boilerplate, exempting the headline and lead in an article header."""
    if block.furniture or not (block.in_header and block.in_article):
        return bool(block.furniture) or block.in_header
    return not (
        block.tag in HEADING_TAGS
        or len(block.text) >= _SHORT_CHARACTERS
        or _SENTENCE_END_PATTERN.match(block.text[-1])
    )


def _unmark_article_wrappers(blocks: list[Block]) -> list[Block]:
    """Unmark an element that is named like furniture but holds the article, such as a form around the page.

    It has a headline where the rest of the page has none, and more text than lies outside all furniture.
    """
    headlines = [
        block
        for block in blocks
        if block.tag == "h1" and block.link_density <= _MAX_LINK_DENSITY
    ]
    if not headlines or not all(map(_is_boilerplate, headlines)):
        return blocks
    chars_by_element: Counter[int] = Counter()
    for block in blocks:
        if (
            block.link_density <= _MAX_LINK_DENSITY
            and block.tag not in HEADING_TAGS
            and not block.in_header
        ):
            chars_by_element[block.furniture] += len(block.text)
    headline = max(headlines, key=lambda block: chars_by_element[block.furniture])
    wrapper_id = headline.furniture
    if chars_by_element[wrapper_id] <= max(
        chars_by_element[0], 0 if headline.in_article else _LONG_CHARACTERS
    ):
        return blocks
    return [
        replace(block, furniture=0) if block.furniture == wrapper_id else block
        for block in blocks
    ]


def _classify_context_free(block: Block, density: float) -> Label:
    if _is_boilerplate(block) or block.link_density > _MAX_LINK_DENSITY:
        return False
    if (
        "©" in block.text
        and not block.in_article
        and len(block.text) < _LONG_CHARACTERS
    ):
        return False
    is_prose = block.in_article or block.tag in _PROSE_TAGS
    if len(block.text) < _SHORT_CHARACTERS:
        return (
            None
            if is_prose or block.link_density <= _MAX_SHORT_BLOCK_LINK_DENSITY
            else False
        )
    if density >= _MANY_STOP_WORDS and len(block.text) >= _LONG_CHARACTERS:
        return True
    return None if is_prose or density >= _FEW_STOP_WORDS else False


def _find_blocks_outside_article(
    blocks: list[Block], labels: list[Label]
) -> Iterable[int]:
    """Return the indices of blocks outside the article elements that have both a headline and a body.

    If there are no such elements, fall back to the blocks outside all article and main elements, provided
    those elements contain a headline or a content block.
    """
    candidates = [
        (block, label) for block, label in zip(blocks, labels) if label is not False
    ]
    ids_with_headline = {
        block.story for block, _ in candidates if block.story and block.tag == "h1"
    }
    if article_ids := ids_with_headline & {
        block.story for block, _ in candidates if block.tag not in HEADING_TAGS
    }:
        return (
            index
            for index, block in enumerate(blocks)
            if block.story not in article_ids
        )
    if any(
        block.in_article and (label or block.tag == "h1") for block, label in candidates
    ):
        return (index for index, block in enumerate(blocks) if not block.in_article)
    return ()


def _find_blocks_above_headline(
    blocks: list[Block], labels: list[Label]
) -> Iterable[int]:
    """Return the indices of blocks before the element with the headline and first text, absent article markup."""
    candidates = [index for index, label in enumerate(labels) if label is not False]
    headline_index = next(
        (index for index in candidates if blocks[index].tag == "h1"), len(blocks)
    )
    body_index = next(
        (
            index
            for index in candidates
            if index > headline_index and blocks[index].tag not in HEADING_TAGS
        ),
        None,
    )
    if body_index is None or blocks[headline_index].in_article:
        return ()
    depth = min(
        block.shared_depth for block in blocks[headline_index + 1 : body_index + 1]
    )
    return range(
        next(
            (
                index
                for index in range(headline_index, 0, -1)
                if blocks[index].shared_depth < depth
            ),
            0,
        )
    )


def _find_comment_blocks(blocks: list[Block], labels: list[Label]) -> Iterable[int]:
    """Return the indices of blocks from a comment section heading onwards, if a paragraph precedes it.

    Comments come last, so a matching heading followed by a sibling section of the same level is treated as
    part of the article.
    """
    start, seen_body = None, False
    for index, (block, label) in enumerate(zip(blocks, labels)):
        if start is not None and block.shared_depth < blocks[start].depth - 1:
            break
        if label is False:
            continue
        if block.tag not in HEADING_TAGS:
            seen_body = seen_body or bool(label) or block.tag == "p"
        elif _COMMENTS_HEADING_PATTERN.fullmatch(block.text):
            start = index if seen_body and start is None else start
        elif (
            start is not None
            and block.tag == blocks[start].tag
            and not _precedes_link_list(blocks, index)
        ):
            start = None
    return () if start is None else range(start, len(blocks))


def _seed_labels(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Label the longest undecided paragraph as content if the page has no content block yet, as in a brief note."""
    if not any(labels):
        candidates = [
            index
            for index, block in enumerate(blocks)
            if labels[index] is None
            and (
                block.in_article
                or block.tag in _PROSE_TAGS
                or len(block.text) >= _SHORT_CHARACTERS
            )
        ]
        if candidates:
            labels[
                max(
                    candidates,
                    key=lambda index: (
                        blocks[index].in_article,
                        len(blocks[index].text),
                    ),
                )
            ] = True
    return labels


def _classify_in_context(blocks: list[Block], labels: list[Label]) -> Iterator[bool]:
    """Yield final labels. An undecided block is content if it is between content blocks or next to a related one."""
    indices = range(len(blocks))
    preceding = list(_nearest_content_blocks(blocks, labels, indices))
    following = list(_nearest_content_blocks(blocks, labels, reversed(indices)))[::-1]
    for index, (block, label) in enumerate(zip(blocks, labels)):
        content_neighbours = [
            neighbour for neighbour in (preceding[index], following[index]) if neighbour
        ]
        if label is not None:
            yield label
        elif block.tag == "h1":
            yield block.in_article or bool(content_neighbours)
        elif block.tag in HEADING_TAGS and _precedes_link_list(blocks, index):
            yield False
        else:
            yield len(content_neighbours) == 2 or any(
                _belongs_with(block, *neighbour) for neighbour in content_neighbours
            )


def _nearest_content_blocks(
    blocks: list[Block], labels: list[Label], indices: Iterable[int]
) -> Iterator[tuple[Block, int] | None]:
    """For each index, yield the last classified block and their shared depth if that block is content, else None.

    Blocks that the markup identifies as boilerplate are skipped, so an ad does not separate two paragraphs.
    """
    content_block = None
    shared_depth = 0
    prev_index = 0
    for index in indices:
        shared_depth = min(shared_depth, blocks[max(index, prev_index)].shared_depth)
        yield (content_block, shared_depth) if content_block else None
        if labels[index] is not None and not _is_boilerplate(blocks[index]):
            content_block = blocks[index] if labels[index] else None
            shared_depth = blocks[index].depth
        prev_index = index


def _belongs_with(block: Block, neighbour: Block, shared_depth: int) -> bool:
    if block.in_article and neighbour.in_article:
        return True
    return shared_depth >= neighbour.depth - 1 and (
        block.tag in _PROSE_TAGS or block.tag == neighbour.tag
    )


def _precedes_link_list(blocks: list[Block], index: int) -> bool:
    following = blocks[index + 1 : index + 2]
    return any(
        block.link_density > _MAX_LINK_DENSITY and not block.furniture
        for block in following
    )
