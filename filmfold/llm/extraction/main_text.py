"""Classify each text block as main text or boilerplate, using the whole page as context.

The model follows Leonhardt, Anand and Khosla (2020). It has a fixed size of about 200 KB, and
inference is a single projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.llm.common.columns import sanitize_utf8
from filmfold.llm.common.texts import map_slices
from filmfold.llm.extraction import lstm
from filmfold.llm.extraction.blocks import Page
from filmfold.llm.extraction.features import extract_block_features
from filmfold.llm.extraction.layouts import SyntheticPageGenerator
from filmfold.scale.workers import distribute_library

TRAINING_PAGES = 4_000
PAGES_PER_BATCH = 200


@dataclass(frozen=True)
class BlockLabeller:
    """A trained bidirectional LSTM that classifies the text blocks of a page."""

    weights: lstm.Weights

    def main_texts(self, htmls: pa.Array) -> pa.StringArray:
        """Return each page's predicted main text blocks, joined by newlines."""
        pages = [Page(html or "") for html in htmls.to_pylist()]
        lengths = np.array([len(page.blocks) for page in pages], np.int64)
        is_main_text = iter(
            (
                lstm.compute_logits(
                    self.weights, extract_block_features(pages), lengths
                )
                > 0
            ).tolist()
        )
        main_blocks = (
            compress(page.blocks, islice(is_main_text, len(page.blocks)))
            for page in pages
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Extract the article from ``html`` into ``text``, dropping menus, adverts, comments, etc.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines in document order. Pages are parsed in full regardless of length or nesting depth,
    and malformed markup is handled much as in a browser. Null HTML or a page without an article
    yields an empty string. Rows are processed independently. An existing ``text`` column is
    overwritten, and all other columns are preserved.
    """
    distribute_library(pages.sparkSession)
    labeller = labeller or general_labeller()

    @F.arrow_udf("string")
    def label_blocks(htmls: pa.Array) -> pa.Array:
        return map_slices(labeller.main_texts, htmls)

    return pages.withColumn("text", label_blocks(sanitize_utf8("html")))


def fit_labeller(
    labelled_df: DataFrame, sample_pages: int = TRAINING_PAGES
) -> BlockLabeller:
    """Train on at most ``sample_pages`` (html, text) rows; text has one main block per line."""
    sample_df = (
        labelled_df.select("html", "text").dropna().orderBy(F.xxhash64("html", "text"))
    )
    return _train(sample_df.limit(sample_pages).collect())


@cache
def general_labeller() -> BlockLabeller:
    """Return the site-agnostic labeller, trained on synthetic pages on first use and cached."""
    generator = SyntheticPageGenerator()
    return _train(generator.page() for _ in range(TRAINING_PAGES))


def _train(examples: Iterable[tuple[str, str]]) -> BlockLabeller:
    features, lengths, labels = [], [], []
    parsed = ((Page(html), set(text.split("\n"))) for html, text in examples)
    while batch := list(islice(parsed, PAGES_PER_BATCH)):
        features.append(
            extract_block_features([page for page, _ in batch]).astype(np.float16)
        )
        lengths += [len(page.blocks) for page, _ in batch]
        labels += [
            block.text in main_lines
            for page, main_lines in batch
            for block in page.blocks
        ]
    if not labels:
        raise ValueError("There is no page with a block of text to learn from.")
    return BlockLabeller(
        lstm.train(np.vstack(features), np.array(lengths), np.array(labels))
    )
