"""Extract the main text of web pages using a conditional random field (CRF) over their block trees.

A node is labelled as content if it contains any article text. Message passing between parents and
children helps reject well-written paragraphs in a comment section and retain one-word lines in an article.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.llm.corpus import bounded_sample
from afterimage.llm.dom import TEXT, Node, extract_features, parse
from afterimage.llm.tree_crf import Forest, TreeModel, fit
from afterimage.llm.words import slice_bounds

MAX_TRAINING_PAGES = 1000

_N_FEATURES = 1 << 16
_NODE_TYPE = pa.struct(
    {
        "parent": pa.int64(),
        "depth": pa.int64(),
        "kind": pa.int64(),
        "features": pa.list_(pa.int64()),
    }
)
_TREE_SCHEMA = (
    "array<struct<parent: long, depth: long, kind: long, features: array<long>>>"
)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Train a model on pages with `html` and `main_text` (one block per line) columns.

    Uses a hash-based sample of at most `max_pages` pages. Rows with a null in either column are
    dropped. A model trained on no pages keeps all visible text.
    """
    pages = labelled_pages.select(
        F.col("html").cast("string"), F.col("main_text").cast("string")
    ).dropna()
    sample = bounded_sample(pages, max_pages, "html", "main_text")
    trees = sample.mapInArrow(
        _label_trees, f"tree {_TREE_SCHEMA}, labels array<long>"
    ).toArrow()
    labels = pc.list_flatten(trees["labels"]).to_numpy()
    return fit(_build_forest(trees["tree"].combine_chunks()), labels, _N_FEATURES)


def main_text(html: Column | str, model: TreeModel, threshold: float = 0.5) -> Column:
    """Extract the blocks of each full page with a content probability of at least `threshold`, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Malformed HTML is
    parsed on a best-effort basis. Null or empty pages, and pages with no qualifying blocks, return an
    empty string. Pages are scored independently, so duplicate rows produce the same text.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for start, end in slice_bounds(pages):
            trees = [parse(page) for page in pages[start:end].to_pylist()]
            content_probs, _ = model.marginals(_build_forest(_tree_column(trees)))
            content_mask = iter((content_probs.round(9) >= threshold).tolist())
            for nodes in trees:
                texts.append(
                    "\n".join(
                        node.text
                        for node, keep in zip(nodes, content_mask)
                        if keep and node.text
                    )
                )
        return pa.array(texts, pa.string())

    return extract((F.col(html) if isinstance(html, str) else html).cast("string"))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Replace `html` with the extracted `text` and its length `n_chars`, overwriting those columns if present."""
    texts = pages.withColumn("text", main_text("html", model)).drop("html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _tree_column(trees: Sequence[list[Node]]) -> pa.ListArray:
    def encode_nodes(nodes: list[Node]) -> Iterator[tuple]:
        depths = {-1: -1}
        for idx, (node, features) in enumerate(zip(nodes, extract_features(nodes))):
            depths[idx] = depths[node.parent] + 1
            hashed_features = [
                zlib.crc32(feature.encode()) % _N_FEATURES for feature in features
            ]
            yield node.parent, depths[idx], int(node.tag == TEXT), hashed_features

    return pa.array(
        [list(encode_nodes(nodes)) for nodes in trees], pa.list_(_NODE_TYPE)
    )


def _build_forest(trees: pa.ListArray) -> Forest:
    parents, depths, kinds, features = trees.flatten().flatten()
    parents = parents.to_numpy()
    roots = trees.offsets.to_numpy()[pc.list_parent_indices(trees).to_numpy()]
    return Forest(
        parents=np.where(parents < 0, -1, parents + roots),
        depths=depths.to_numpy(),
        kinds=kinds.to_numpy(),
        feature_nodes=pc.list_parent_indices(features).to_numpy(),
        features=features.flatten().to_numpy(),
    )


def _label_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [parse(page) for page in batch["html"].to_pylist()]
        labels = [
            _label_nodes(nodes, text)
            for nodes, text in zip(trees, batch["main_text"].to_pylist())
        ]
        yield pa.record_batch(
            {
                "tree": _tree_column(trees),
                "labels": pa.array(labels, pa.list_(pa.int64())),
            }
        )


def _label_nodes(nodes: list[Node], text: str) -> list[int]:
    blocks = {" ".join(line.split()) for line in text.split("\n")}
    labels = [int(node.tag == TEXT and node.text in blocks) for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        labels[nodes[idx].parent] |= labels[idx]
    return labels
