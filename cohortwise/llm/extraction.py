"""Extract the main text of web pages by classifying blocks with a conditional random field.

A page is a sequence of leaf blocks. Each block's features come from its tag, its ancestors' tags
and its text, and Viterbi decoding labels it as main text or boilerplate. This keeps a short
paragraph between long ones while dropping a long comment below the article.

The model is trained on labeled pages. If none are available, `label_by_markup` derives labels from
the corpus pages that identify their article with semantic markup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, translate

from cohortwise.llm.batches import map_texts
from cohortwise.llm.blocks import Block, Page, parse_page
from cohortwise.llm.columns import bounded_sample
from cohortwise.llm.crf import CrfModel, SequenceItem, fit_crf
from cohortwise.llm.layouts import generate_synthetic_pages
from cohortwise.operators.validation import require_columns
from cohortwise.workspace import pickle_module_by_value

MAX_TRAINING_PAGES = 300
MAX_TRAINING_BLOCKS = 500
NUM_SYNTHETIC_PAGES = 600

_EXAMPLE_TYPE = "array<struct<features: array<string>, link: int, is_main: boolean>>"
_SENTENCE_ENDS = (".", "!", "?", "。", '"', "”")


def _is_marked_main(block: Block) -> bool:
    """Return whether a block is only in the article region. An ``h1`` may also be in a header."""
    allowed = {"article", "header"} if block.place.block_tag == "h1" else {"article"}
    return "article" in block.place.regions and block.place.regions <= allowed


def extract_block_features(page: Page) -> list[SequenceItem]:
    """Return each block's features and whether it shares a container with the previous block."""
    prose_chars = Counter()
    for text, link_density, element in page.blocks:
        if element.regions <= {"article"}:
            prose_chars[element.container] += len(text) * (1 - link_density)
    max_prose_chars = max(prose_chars.values(), default=0) or 1
    has_article = any(map(_is_marked_main, page.blocks))
    items, prev_container = [], None
    for block in page.blocks:
        text, link_density, element = block
        features = [
            "any",
            f"tag={element.block_tag}",
            f"length={min(len(text).bit_length(), 10)}",
            f"links={round(4 * link_density)}",
            f"sentence={text.endswith(_SENTENCE_ENDS)}",
            f"container_prose={int(4 * prose_chars[element.container] / max_prose_chars)}",
            *(f"inside={tag}" for tag in sorted(element.ancestors)),
            *(f"region={region}" for region in sorted(element.regions)),
        ]
        if has_article:
            features.append(f"only_in_the_article={_is_marked_main(block)}")
        if not element.regions <= {"article"}:
            features.append("in_a_side_region")
        if element.block_tag in ("h1", "h2") and 2 * len(text) >= len(page.title) > 0:
            features.append(f"repeats_title={text in page.title}")
        if "©" in text:
            features.append("copyright")
        items.append(SequenceItem(features, int(element.container == prev_container)))
        prev_container = element.container
    return items


def _label_blocks(blocks: Sequence[Block], main_text: str) -> list[bool]:
    """Label each block by whether it matches a line of ``main_text``.

    If the same text occurs in more blocks than lines, prefer the blocks marked as main content,
    then those with the lowest link density.
    """
    remaining_counts = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    labels = [False] * len(blocks)
    sort_keys = [(not _is_marked_main(block), block.link_share) for block in blocks]
    for index in sorted(range(len(blocks)), key=sort_keys.__getitem__):
        labels[index] = remaining_counts[blocks[index].text] > 0
        remaining_counts[blocks[index].text] -= 1
    return labels


def _build_training_example(html: str, main_text: str) -> list[tuple]:
    page = parse_page(html)
    return [
        (*item, label)
        for item, label in zip(
            extract_block_features(page), _label_blocks(page.blocks, main_text)
        )
    ]


def _extract_marked_text(html: str) -> str | None:
    blocks = parse_page(html).blocks
    article_blocks = (
        block for block in blocks if block.place.ancestors & {"article", "main"}
    )
    return (
        "\n".join(block.text for block in article_blocks if _is_marked_main(block))
        or None
    )


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Sample up to ``max_pages`` pages and return their ``html`` and markup-derived ``main_text``.

    Only pages with main text in an ``<article>`` or ``<main>`` are returned. Menus, ads and other
    boilerplate nested inside those elements are excluded.
    """
    require_columns(pages, ["html"])
    sample = bounded_sample(pages.select("html"), max_pages)
    return sample.withColumn(
        "main_text", map_texts("html", _extract_marked_text, "string")
    ).dropna()


def train_extractor(
    labeled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    num_synthetic_pages: int = NUM_SYNTHETIC_PAGES,
) -> CrfModel:
    """Train the CRF on pages with ``html`` and ``main_text`` (one block per line).

    Drops pages with a null in either column, samples up to ``max_pages`` by hash, and skips those
    with more than ``max_blocks`` blocks. The sample is augmented with ``num_synthetic_pages``
    examples of other layouts, which are the only training data if ``labeled_pages`` is empty.
    """
    require_columns(labeled_pages, ["html", "main_text"])
    sample = bounded_sample(
        labeled_pages.select("html", "main_text").dropna(), max_pages
    )
    # NULs are stripped from the main text, so the first NUL is always the delimiter.
    text_and_html = concat_ws("\0", translate("main_text", "\0", ""), "html")
    example = map_texts(
        text_and_html,
        lambda value: _build_training_example(*value.split("\0", 1)[::-1]),
        _EXAMPLE_TYPE,
    )
    featurized = sample.select(example.alias("blocks")).filter(
        f"size(blocks) <= {max_blocks}"
    )
    examples = [row.blocks for row in featurized.collect()]
    examples += [
        _build_training_example(*page)
        for page in generate_synthetic_pages(num_synthetic_pages)
    ]
    sequences = [
        [SequenceItem(features, link) for features, link, _ in blocks]
        for blocks in examples
    ]
    return fit_crf(
        sequences, [[is_main for *_, is_main in blocks] for blocks in examples]
    )


def extract(html: str, model: CrfModel) -> str:
    page = parse_page(html)
    labels = model.viterbi(extract_block_features(page))
    return "\n".join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def main_text(html: Column | str, model: CrfModel) -> Column:
    """Extract a page's main text blocks in document order, joined by ``\\n``.

    Accepts any string, including malformed HTML. Returns an empty string for a page that is null,
    is empty or has no main text.
    """
    return map_texts(html, lambda page: extract(page, model), "string")


pickle_module_by_value(__name__)
