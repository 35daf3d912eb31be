"""Train the block labeller on a bounded sample and apply it to all pages in a single pass."""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, length, xxhash64

from shoptide.llm.html.blocks import extract_leaf_blocks
from shoptide.llm.html.lessons import SyntheticPageGenerator, self_labelled
from shoptide.llm.html.network import BlockLabeller, Page, train
from shoptide.llm.tasks import map_texts
from shoptide.workspace import materialize, scratch_space

_MAX_SAMPLED_PAGE_LENGTH = 200_000
_MAX_EXAMPLE_BLOCKS = 200


def learn_block_labeller(
    pages: DataFrame,
    sample_size: int = 200,
    layouts: int = 2400,
    steps: int = 400,
    seed: int = 0,
) -> BlockLabeller:
    """Train on at most `sample_size` `pages` (`page_id`, `html`), sampled by a hash of their id.

    Pages longer than 200,000 characters are excluded. See `train_labeller` for the other arguments.
    """
    sampled_ids = (
        pages.select("page_id").orderBy(xxhash64("page_id")).limit(sample_size)
    )
    with scratch_space(pages.sparkSession):
        sample = (
            pages.join(broadcast(materialize(sampled_ids)), "page_id", "left_semi")
            .where(length("html") <= _MAX_SAMPLED_PAGE_LENGTH)
            .select("html")
            .orderBy("html")
            .limit(sample_size)
            .collect()
        )
    return train_labeller([row.html for row in sample], layouts, steps, seed)


def train_labeller(
    html_pages: Sequence[str], layouts: int, steps: int, seed: int
) -> BlockLabeller:
    """Train for `steps` on weakly labelled pages and `layouts` synthetic pages using their words."""
    parsed_pages = [extract_leaf_blocks(html) for html in html_pages]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    ]
    generator = SyntheticPageGenerator(words, seed)
    examples = [
        *map(self_labelled, parsed_pages),
        *(generator.page() for _ in range(layouts)),
    ]
    valid_examples = (
        zip(*example, strict=True)
        for example in examples
        if 0 < len(example) <= _MAX_EXAMPLE_BLOCKS
    )
    return train(
        [(Page.of(blocks), np.array(labels)) for blocks, labels in valid_examples],
        steps,
        seed,
    )


def extract_main_texts(
    html_pages: Sequence[str], labeller: BlockLabeller
) -> Iterator[str]:
    """Yield each page's main text: blocks with content probability >= 0.5, one per line."""
    parsed_pages = [extract_leaf_blocks(html) for html in html_pages]
    probabilities = iter(
        labeller.probabilities([Page.of(blocks) for blocks in parsed_pages if blocks])
    )
    for blocks in parsed_pages:
        content_blocks = compress(blocks, next(probabilities) >= 0.5) if blocks else ()
        yield "\n".join(block.text for block in content_blocks)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Replace `html` with the article `text`, removing boilerplate such as menus, ads and comments.

    Every block in the page is classified. The text is empty if the HTML is null, empty or has no
    main content. Rows are processed independently, including duplicates. Other columns pass
    through, except that an existing `text` column is overwritten.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)
    return map_texts(
        pages,
        lambda batch: zip(extract_main_texts(batch, broadcast_labeller.value)),
        "text string",
        column="html",
    )
