"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. `shingle_sets` orders each set by corpus frequency and generates token-combination signatures.
2. Documents with identical sets are deduplicated to one representative.
3. Representatives are partitioned into bounded-size cells, with similar sets mostly co-located. The index
   maps signatures to cells, not documents, so a set is shuffled once per candidate cell, not once per pair.
4. Each cell verifies its candidates in bounded-size tiles and emits a spanning forest and link
   counts. No step materializes all pairs within a group.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.llm.arrays import run_ids, run_lengths
from afterimage.llm.corpus import CheckpointFn, deduplicate_by_id, scratch, settle
from afterimage.llm.shingle_sets import build_ordered_shingle_sets
from afterimage.operators.graphs import connected_components
from afterimage.operators.joins import lookup

TILE_TOKENS = 1 << 19

# Fixed overhead added to each set's token count. It bounds the number of sets in a tile.
_SET_WEIGHT = 1024
_COLUMNS_PER_BATCH = 4096


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Link documents whose similarity is at least `threshold` and group them into connected components.

    Returns each document's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and,
    with `count_links`, `n_links`. Counting requires comparing every linked pair of distinct texts.
    Without it, already connected documents are not compared, so the cost for a group of
    near-duplicates is roughly linear in its size. The components are the same either way.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 60-bit hashes.
    A text shorter than `shingle_words` yields one shingle. Null or blank text has no shingles and no
    links. Ids are handled by `deduplicate_by_id`, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with scratch(docs.sparkSession) as save:
        sets = save(
            build_ordered_shingle_sets(
                deduplicate_by_id(docs, "text"), shingle_words, exact_threshold
            )
        )
        members = save(_with_representatives(sets))
        index = _SignatureIndex(sets, members, exact_threshold, tile_tokens, save)
        groups = index.groups_and_links() if count_links else index.groups()
        joined = lookup(
            members,
            groups.withColumnRenamed("doc_id", "representative"),
            ["representative"],
            "left",
        )
        columns = [
            "doc_id",
            "n_shingles",
            F.coalesce("component", "representative").alias("component_id"),
        ]
        if count_links:
            columns.append(
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
            )
        return settle(joined.select(*columns))


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Return each document with its `representative` (minimum id with the same set) and that set's `copies` count."""
    duplicate_sets = (
        sets.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    set_metadata = sets.select(
        "digest", "doc_id", "n_shingles", "min_hash", F.size("tokens").alias("n_tokens")
    )
    return (
        lookup(set_metadata, duplicate_sets, ["digest"], "left")
        .withColumn("representative", F.coalesce("representative", "doc_id"))
        .fillna({"copies": 1})
        .drop("digest")
    )


class _SignatureIndex:
    """An inverted index of signatures and cell assignments for the distinct sets that may have a link."""

    def __init__(
        self,
        sets: DataFrame,
        members: DataFrame,
        threshold: Fraction,
        tile_tokens: int,
        save: CheckpointFn,
    ):
        self._threshold = threshold
        self._tile_tokens = tile_tokens
        self._save = save
        candidates = members.filter(
            (F.col("doc_id") == F.col("representative")) & (F.col("n_tokens") > 0)
        )
        candidates = candidates.withColumn("weight", F.col("n_tokens") + _SET_WEIGHT)
        buckets = candidates.groupBy("min_hash").agg(
            F.count("*").alias("size"), self._parts("weight").alias("parts")
        )
        cell_hash = F.xxhash64("min_hash", F.pmod(F.xxhash64("doc_id"), "parts"))
        # Sets are shuffled to the higher cell id, so the high bits give larger MinHash buckets higher ids.
        home_cell = F.shiftleft(F.ceil(F.log2("size")), 56) + F.shiftrightunsigned(
            cell_hash, 8
        )
        assignments = lookup(candidates, buckets, ["min_hash"]).select(
            *candidates.columns, home_cell.alias("home")
        )
        self._sets = save(
            sets.select("doc_id", "tokens", "signatures").join(assignments, "doc_id")
        )
        self._postings = save(self._promising_postings())

    def groups_and_links(self) -> DataFrame:
        """Verify each candidate pair once and return `doc_id`, `component` and `n_links`."""
        cells = self._postings.groupBy(
            "signature", F.col("home").alias("other")
        ).count()
        candidates = lookup(self._postings, cells, ["signature"]).filter(
            "other != home OR count > 1"
        )
        links = self._verify(candidates, F.array(F.greatest("home", "other")))
        counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        return counts.join(
            _assign_components(links.select("doc_id", "root")), "doc_id", "left"
        )

    def groups(self) -> DataFrame:
        """Return `doc_id` and `component` by probing one cell per signature, then only pairs not yet connected."""
        max_cells = self._postings.groupBy("signature").agg(
            F.max("home").alias("top"), F.count("*").alias("count")
        )
        candidates = lookup(
            self._postings, max_cells.filter("count > 1"), ["signature"]
        )
        components = _assign_components(
            self._verify(candidates, F.array("home", "top")).select("doc_id", "root")
        )

        postings = lookup(
            self._postings, self._save(self._ranks(components)), ["doc_id"]
        )
        rank_bounds = postings.groupBy("signature").agg(
            F.min("rank").alias("lowest"), F.max("rank").alias("highest")
        )
        unresolved = self._save(
            lookup(postings, rank_bounds.filter("lowest < highest"), ["signature"])
        )
        cells = unresolved.groupBy("signature", F.col("home").alias("other")).agg(
            F.max("rank").alias("other_rank")
        )
        probe_rows = lookup(
            unresolved.filter("rank < highest"), cells, ["signature"]
        ).filter("rank < other_rank")
        resident_rows = unresolved.withColumn("other", F.col("home"))
        links = self._verify(
            resident_rows.unionByName(probe_rows.drop("other_rank")), F.array("other")
        )
        return _assign_components(components.union(links.select("doc_id", "root")))

    def _promising_postings(self) -> DataFrame:
        """Return shared signatures' postings, pruning sets with too many unique tokens to match the smallest set."""
        postings = self._sets.withColumn("signature", F.explode("signatures"))
        stats = postings.groupBy("signature").agg(
            F.count("*").alias("count"), F.min("n_shingles").alias("smallest")
        )
        union = F.col("n_shingles") + F.col("smallest") - F.col("n_tokens")
        can_match = (
            F.col("n_tokens").cast("long") * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        shared_postings = lookup(postings, stats.filter("count > 1"), ["signature"])
        return shared_postings.filter(can_match).select(
            "signature", "doc_id", "home", "weight"
        )

    def _ranks(self, components: DataFrame) -> DataFrame:
        """Rank each set by component size, so that larger components are never shuffled to smaller ones."""
        sets = self._sets.select("doc_id").join(components, "doc_id", "left")
        sets = sets.withColumn("component", F.coalesce("component", "doc_id"))
        with_sizes = lookup(
            sets, components.groupBy("component").count(), ["component"], "left"
        ).fillna({"count": 0})
        return with_sizes.select("doc_id", F.struct("count", "component").alias("rank"))

    def _verify(self, candidates: DataFrame, cells: Column) -> DataFrame:
        """Shuffle each candidate to its `cells` and compare it with their residents (sets whose `home` is the cell)."""
        routes = candidates.select(
            "doc_id", "weight", "home", F.explode(cells).alias("cell")
        )
        routes = self._save(
            routes.withColumn("resident", F.col("cell") == F.col("home"))
            .drop("home")
            .distinct()
        )
        probe_weight = F.when(F.col("resident"), 1).otherwise(F.col("weight"))
        cell_stats = routes.groupBy("cell").agg(
            self._parts(probe_weight).alias("tiles"), F.count("*").alias("count")
        )
        all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
        hashed_tile = F.array(F.pmod(F.xxhash64("doc_id", "cell"), "tiles"))
        tile = F.explode(
            F.when(F.col("resident"), all_tiles).otherwise(hashed_tile)
        ).alias("tile")
        assignments = lookup(routes, cell_stats.filter("count > 1"), ["cell"]).select(
            "doc_id", "resident", "cell", tile
        )
        threshold = self._threshold

        def compare(sets: pa.Table) -> pa.Table:
            return _find_tile_links(sets.sort_by("doc_id"), threshold)

        tiled = lookup(
            assignments,
            self._sets.select("doc_id", "n_shingles", "copies", "tokens"),
            ["doc_id"],
        )
        return self._save(
            tiled.groupBy("cell", "tile").applyInArrow(
                compare, "doc_id long, root long, n_links long"
            )
        )

    def _parts(self, weight: Column | str) -> Column:
        return F.ceil(F.sum(weight) / self._tile_tokens)


def _assign_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _find_tile_links(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's component root (minimum id) and link count within the tile."""
    ids, sizes, copies, is_resident = (
        sets[name].to_numpy() for name in ("doc_id", "n_shingles", "copies", "resident")
    )
    resident_indices = np.flatnonzero(is_resident)
    intersection = _intersection_sizes(
        sets["tokens"].combine_chunks(), resident_indices
    )
    union = sizes[:, None] + sizes[resident_indices] - intersection
    left, column = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    right = resident_indices[column]
    # Resident sets are replicated to every tile of their cell, so count pairs of them only in tile 0.
    is_unique_pair = ~is_resident[left] | (
        (left < right) & (sets["tile"][0].as_py() == 0)
    )
    left = left[is_unique_pair]
    right = right[is_unique_pair]
    n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    links = pa.table(
        {
            "doc_id": ids,
            "root": ids[_component_roots(len(ids), left, right)],
            "n_links": n_links.astype(np.int64),
        }
    )
    return links.filter(n_links > 0)


def _intersection_sizes(sets: pa.ListArray, resident_indices: np.ndarray) -> np.ndarray:
    """Count the tokens each set shares with each resident set by multiplying incidence matrices."""
    tokens = sets.flatten().to_numpy()
    set_indices = pc.list_parent_indices(sets).to_numpy()
    order = np.argsort(tokens)
    doc_freqs = run_lengths(tokens[order])
    rows = set_indices[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = run_ids(doc_freqs[doc_freqs > 1])
    n_columns = np.count_nonzero(doc_freqs > 1)
    intersection = np.zeros((len(sets), len(resident_indices)), np.int64)
    for offset in range(0, n_columns, _COLUMNS_PER_BATCH):
        start, end = np.searchsorted(columns, [offset, offset + _COLUMNS_PER_BATCH])
        incidence = np.zeros(
            (len(sets), min(n_columns - offset, _COLUMNS_PER_BATCH)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - offset] = 1
        intersection += (incidence @ incidence[resident_indices].T).astype(np.int64)
    return intersection


def _component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum node index in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
