"""Main text extraction: a decision tree classifies HTML text blocks as content or boilerplate."""

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from crowdlens.functions.columns import ColumnOrName, or_blank
from crowdlens.llm.batches import sizes_to_offsets, apply_text_udf
from crowdlens.llm.decision_tree import Split, fit_tree, predict
from crowdlens.llm.example_pages import generate_example_pages
from crowdlens.llm.html_blocks import FEATURES, page_blocks


def extract_labelled_blocks(
    pages: Iterable[tuple[str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for all blocks in the given (html, main text) pairs.

    A block is labelled True if it matches a line of its page's main text.
    """
    features = [np.zeros((0, len(FEATURES)))]
    labels = []
    for html, text in pages:
        blocks, block_features = page_blocks(html)
        lines = set(text.split("\n"))
        features.append(block_features)
        labels += [block in lines for block in blocks]
    return np.vstack(features), np.array(labels, bool)


def fit_block_classifier(
    labelled_df: DataFrame | None = None,
    max_pages: int = 500,
    max_depth: int = 8,
    min_gain: float = 3e-4,
) -> Split | bool:
    """Fit a decision tree on labelled pages (`html`, and its main `text` with one block per line).

    Samples the `max_pages` pages with the lowest hashes, treating nulls as empty strings. A split
    must reduce impurity by `min_gain` per training block. If there are no blocks, the tree rejects
    everything. The training data defaults to `generate_example_pages()`.
    """
    if labelled_df is None:
        pages = generate_example_pages()
    else:
        pages_df = labelled_df.select(
            or_blank("html").alias("html"), or_blank("text").alias("text")
        )
        pages = pages_df.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    features, labels = extract_labelled_blocks(pages)
    return fit_tree(features, labels, max_depth, min_gain * len(labels))


def extract_main_text(classifier: Split | bool, html: ColumnOrName = "html") -> Column:
    """Return the blocks of a full page that are classified as content, in order, one per line.

    Each page is processed independently, so no shuffle is needed. Unclosed and unmatched tags are
    tolerated. Returns '' for a page that is null, empty or entirely boilerplate.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.Array:
        html_docs = (
            data.decode("utf-8-sig", "replace") for data in batch["text"].to_pylist()
        )
        pages, features = zip(*map(page_blocks, html_docs))
        predictions = predict(classifier, np.vstack(features))
        content_masks = np.split(
            predictions, sizes_to_offsets([len(blocks) for blocks in pages])[1:-1]
        )
        return pa.array(
            ["\n".join(compress(*page)) for page in zip(pages, content_masks)],
            pa.string(),
        )

    return apply_text_udf(extract_batch, "string", html)
