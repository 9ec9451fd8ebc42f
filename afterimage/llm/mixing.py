"""Mix sources to target weights using balanced sampling.

A source with a sampling rate of 1.3 contributes every document once, plus a second copy with
probability 0.3. Independent Bernoulli draws would miss the target due to sampling variance. The cube
method (Deville and Tillé, "Efficient Balanced Sampling", 2004) instead runs a random walk on the inclusion
probabilities that preserves the expected word and document counts, until nearly all are 0 or 1.

The flight phase needs only three documents at a time, so each source is split into chunks that are
processed independently. The few documents left undecided in each chunk are pooled for another round.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.llm.corpus import CheckpointFn, deduplicate_by_id, scratch, settle
from afterimage.operators.joins import lookup
from afterimage.storage import observe_counts

CHUNK_DOCUMENTS = 4096
LANDING_DOCUMENTS = 12

_EPSILON = 1e-9
# In the landing phase, an error of one document costs as much as a word error of this fraction of the mean document size.
_DOCUMENT_WEIGHT = 0.02
# Maximum attempts at a source's final flight phase, and the error tolerance as a fraction of the mean document size.
_LAST_FLIGHTS, _CLOSE_ENOUGH = 16, 0.1
_UNIT_COLUMNS = ["doc_id", "source", "size", "chunks", "chance"]


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count, 0 for null text). Ids are handled as in `deduplicate_by_id`."""
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    deduplicated = deduplicate_by_id(docs, "text", "source")
    return settle(
        deduplicated.select(
            "doc_id", F.col("source").cast("string"), word_count.alias("size")
        )
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with null last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", weights[source_index % len(cycle)])
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate `share` times the corpus size by weight, returning `source`, `n_documents`, `source_size` and `target`.

    Targets are capped at `max_repeats` times the source size, and the excess is redistributed by weight
    (water-filling). Sources saturate in order of capacity per weight. Assuming the wrong prefix of
    sources is saturated underestimates the level for the rest, so the true level is the maximum.
    """
    totals = sizes.groupBy(_source_key()).agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = totals.join(source_weights, "key", "left").withColumn(
        "room", F.col("source_size") * float(max_repeats)
    )
    saturation_order = Window.orderBy(
        (F.col("room") / F.col("weight")).asc_nulls_last(), "key"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = share * F.sum("source_size").over(all_rows) - F.coalesce(
        F.sum("room").over(preceding_rows), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(all_rows) - F.coalesce(
        F.sum("weight").over(preceding_rows), F.lit(0)
    )
    levels = sources.withColumn(
        "level",
        F.when(F.isnotnull("weight"), F.try_divide(remaining_words, remaining_weight)),
    )
    target = F.least(
        "room", F.coalesce(F.col("weight") * F.max("level").over(all_rows), F.lit(0.0))
    )
    return levels.select(
        "key.source", "n_documents", "source_size", target.alias("target")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    chunk_documents: int = CHUNK_DOCUMENTS,
) -> DataFrame:
    """Compute how many copies of each document in `document_sizes` to sample, given a `weight` per `source`.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` (size times
    copies). Documents are never split, and copy counts within a source differ by at most one.
    The result is deterministic for a given seed, regardless of row order or partitioning. Null is treated
    as a regular source. Sources with no words or no positive weight get zero copies. Empty documents
    are sampled like any other. Empty input produces an empty result.
    """
    if chunk_documents < 2 * LANDING_DOCUMENTS:
        raise ValueError(f"a chunk needs room for {2 * LANDING_DOCUMENTS} documents")
    with scratch(sizes.sparkSession) as checkpoint:
        targets = checkpoint(source_targets(sizes, weights, share, max_repeats))
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        source_plans = targets.select(
            _source_key(),
            "source_size",
            "target",
            F.floor(sampling_rate).alias("certain"),
            (sampling_rate - F.floor(sampling_rate)).alias("chance"),
            F.ceil(F.col("n_documents") / chunk_documents).alias("chunks"),
        )
        doc_plans = lookup(
            sizes.select(_source_key(), "doc_id", "source", "size"),
            source_plans,
            ["key"],
        )
        sampled_ids = _draw_balanced_sample(
            doc_plans.filter("chance > 0").select(*_UNIT_COLUMNS),
            seed,
            chunk_documents,
            checkpoint,
        )
        copies = F.col("certain") + F.coalesce("extra", F.lit(0))
        mixed = doc_plans.join(
            sampled_ids.withColumn("extra", F.lit(1)), "doc_id", "left"
        )
        columns = ["doc_id", "source", "size", "source_size", "target"]
        return settle(
            mixed.select(
                *columns,
                copies.alias("copies"),
                (copies * F.col("size")).alias("taken"),
            )
        )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most `leave` (which must be at least 2) remain fractional.

    Preserves the word and document totals and each expected value. Each pass is vectorized over all triples.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > leave:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - leave)
        ].reshape(-1, 3)
        # The cross product is orthogonal to both constraints. With equal sizes they coincide, so any swap is valid.
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = 1, -1, 0
        max_forward = _max_step(probs[triples], direction)
        max_backward = _max_step(probs[triples], -direction)
        step = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = probs[triples] + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - np.rint(updated)) < _EPSILON, np.rint(updated), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, using exhaustive search to minimize the change in the totals."""
    probs = probs.copy()
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    word_errors = deltas @ sizes[undecided] / max(sizes.mean(), 1)
    probs[undecided] = roundings[
        np.argmin(np.hypot(word_errors, _DOCUMENT_WEIGHT * deltas.sum(axis=1)))
    ]
    return probs


def _max_step(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each triple's largest step along `direction` that keeps its probabilities within [0, 1]."""
    distance = np.where(direction > 0, 1 - probs, probs)
    steps = np.divide(
        distance,
        np.abs(direction),
        out=np.full(probs.shape, np.inf),
        where=direction != 0,
    )
    return steps.min(axis=1)


def _source_key() -> Column:
    """Return `source` as a null-safe join key."""
    return F.struct("source").alias("key")


def _draw_balanced_sample(
    units: DataFrame, seed: int, chunk_documents: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the ids of a balanced sample, recursing on the small fraction of units left undecided by each round."""
    shuffled = units.withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
    chunked = shuffled.withColumn("chunk", F.pmod("order", "chunks")).groupBy(
        "source", "chunk"
    )
    updated = chunked.applyInArrow(
        _run_chunk_flight_phase,
        "doc_id long, source string, size long, chunks long, chance double",
    )
    updated, counts = observe_counts(
        updated.filter("chance > 0"), undecided=F.col("chance") < 1
    )
    updated = checkpoint(updated)
    sampled_ids = updated.filter("chance = 1").select("doc_id")
    if not counts.get["undecided"]:
        return sampled_ids
    next_chunk_count = F.ceil(F.col("chunks") / (chunk_documents // LANDING_DOCUMENTS))
    undecided = updated.filter("chance < 1").withColumn("chunks", next_chunk_count)
    return sampled_ids.union(
        _draw_balanced_sample(undecided, seed + 1, chunk_documents, checkpoint)
    )


def _run_chunk_flight_phase(units: pa.Table) -> pa.Table:
    units = units.sort_by("order")
    sizes = units["size"].to_numpy()
    rng = np.random.default_rng(units["order"][0].as_py() % (1 << 64))
    probs = units["chance"].to_numpy()
    if units["chunks"][0].as_py() == 1:
        probs = _run_cube_method(probs, sizes, rng)
    else:
        probs = run_flight_phase(probs, sizes, rng, LANDING_DOCUMENTS)
    return units.select(_UNIT_COLUMNS[:-1]).append_column("chance", pa.array(probs))


def _run_cube_method(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run both phases, retrying when the flight phase leaves a document too long for the landing phase to balance."""
    best_sample, min_error = probs, np.inf
    for _ in range(_LAST_FLIGHTS):
        sample = run_landing_phase(
            run_flight_phase(probs, sizes, rng, LANDING_DOCUMENTS), sizes
        )
        if (error := abs((sample - probs) @ sizes)) < min_error:
            best_sample, min_error = sample, error
        if min_error <= _CLOSE_ENOUGH * sizes.mean():
            break
    return best_sample
