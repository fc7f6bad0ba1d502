"""Extract the main text of web pages with a tree-structured graphical model over DOM nodes.

The model is trained on pages labelled with their main text. A text block is kept if its marginal
probability of being content, given the whole page, is at least 0.5.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from opslake.errors import NotFoundError
from opslake.llm import batches
from opslake.llm.html_features import PageFeaturizer
from opslake.llm.html_tree import TEXT_TAG, Node, parse_page
from opslake.llm.tree_model import (
    BOILERPLATE,
    CONTENT,
    FRAME,
    TreeModel,
    fit_tree_model,
)

TRAINING_BYTES = 32 * 1024 * 1024
_PAGES_PER_STEP = 20
_SLICE_BYTES = 512 * 1024


def label_nodes(nodes: Sequence[Node], main_text: str) -> np.ndarray:
    """Derive node labels from a page's ground-truth main text, given as one block per line."""
    leaves = [index for index, node in enumerate(nodes) if node.tag == TEXT_TAG]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [nodes[leaf].text for leaf in leaves], lines, autojunk=False
    )
    content_counts = np.zeros(len(nodes), int)
    for start, _, size in matcher.get_matching_blocks():
        content_counts[leaves[start : start + size]] = 1
    for index in range(len(nodes) - 1, 0, -1):
        content_counts[nodes[index].parent] += content_counts[index]
    labels = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    # The deepest node containing all the content is the article; label its ancestors as FRAME.
    labels[
        np.flatnonzero((content_counts == content_counts[0]) & (content_counts > 0))[
            :-1
        ]
    ] = FRAME
    return labels


def fit_pages(pages: Sequence[tuple[str, str]]) -> TreeModel:
    """Fit a model on (HTML, main text) pairs."""
    featurizer, minibatches = PageFeaturizer(), []
    for start in range(0, len(pages), _PAGES_PER_STEP):
        parsed = [
            (parse_page(page), text)
            for page, text in pages[start : start + _PAGES_PER_STEP]
        ]
        labels = np.concatenate([label_nodes(nodes, text) for nodes, text in parsed])
        minibatches.append((featurizer.forest([nodes for nodes, _ in parsed]), labels))
    return fit_tree_model(minibatches)


def train_extractor(
    labelled_pages: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    training_bytes: int = TRAINING_BYTES,
) -> TreeModel:
    """Train on labelled pages, downsampling larger inputs by hash to about `training_bytes`.

    `main_text` holds one content block per line. Rows with a null in either column are dropped.
    Raises `NotFoundError` if no training rows remain.
    """
    valid_pages = (
        labelled_pages.select(html, main_text).dropna().toDF("html", "main_text")
    )
    total_bytes = valid_pages.agg(
        F.sum(octet_length("html") + octet_length("main_text"))
    ).first()[0]
    sample_key = pmod(xxhash64("html"), 2**53) / 2**53
    sampled_pages = (
        valid_pages.filter(sample_key * (total_bytes or 0) < training_bytes)
        .distinct()
        .withColumn("draw", sample_key)
    )
    sample = sorted(sampled_pages.collect(), key=lambda row: (row.draw, row.main_text))
    if not sample:
        raise NotFoundError("there is no labelled page to learn from")
    return fit_pages([(row.html, row.main_text) for row in sample])


class Extractor:
    """Extracts the main text from HTML pages using a trained model."""

    def __init__(self, weights: np.ndarray, couplings: np.ndarray):
        self._model = TreeModel(weights, couplings)
        self._describer = PageFeaturizer()

    def extract(self, pages: Sequence[str]) -> list[dict]:
        """Return each page's main `text` and the mean `confidence` of its block predictions."""
        trees = [parse_page(page) for page in pages]
        marginals, _ = self._model.marginals(self._describer.forest(trees))
        content_probs = iter(marginals[CONTENT].tolist())
        results = []
        for nodes in trees:
            blocks = [
                (node.text, prob)
                for node, prob in zip(nodes, content_probs)
                if node.text
            ]
            uncertainty = sum(min(prob, 1 - prob) for _, prob in blocks) / max(
                len(blocks), 1
            )
            text = "\n".join(block for block, prob in blocks if prob >= 0.5)
            results.append({"text": text, "confidence": 1 - uncertainty})
        return results


def with_main_text(pages: DataFrame, model: TreeModel, html: str = "html") -> DataFrame:
    """Add `text` (all content blocks of the page, joined by newlines) and `confidence` columns.

    Accepts HTML of any length or depth, including malformed markup. Null or empty pages produce
    empty text. No shuffle is needed, duplicates are preserved, and empty input produces empty
    output. Existing `text` and `confidence` columns are overwritten; all others are unchanged.
    """
    get_extractor = batches.cache_per_worker(
        pages.sparkSession, Extractor, model.weights, model.couplings
    )
    extracted = batches.sliced_udf(
        lambda batch: pa.array(get_extractor().extract(batch.to_pylist())),
        "text string, confidence double",
        _SLICE_BYTES,
    )(batches.sanitize_text(html))
    return pages.withColumns({name: extracted[name] for name in ("text", "confidence")})
