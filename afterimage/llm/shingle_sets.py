"""Build each document's shingle set, ordered by corpus-wide document frequency.

Documents are hash-partitioned into blocks and shingles into shards. Each block sends its distinct
shingles and their counts to the shards, which respond with frequency classes. Even a shingle found in
every document costs only one entry per block, and no task processes more than a block or a shard.

A shingle unique to one document cannot be in an intersection, so it is dropped. Documents with too
few remaining shingles get an empty set, which lets later stages skip most of the corpus.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.llm import prefixes
from afterimage.llm.arrays import is_run_start, list_array, mix64, run_lengths
from afterimage.llm.corpus import choose_num_partitions
from afterimage.llm.words import NON_SPACE, Words

BLOCK_BYTES = 2 << 20

_BLOCKS_PER_SHARD = 3
# Shingles are counted in hash slots, 2**30 per shard. Collisions are rare and only overestimate frequency.
_SLOT_BITS = 30
_ADDRESS_SCHEMA = "shard long, asker long"


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, the set's `digest`, `tokens`, `signatures` and `min_hash`.

    `tokens` is empty if the document cannot reach the similarity threshold with any other. Among identical
    sets, at least the one with the lowest id retains its tokens. Similar sets usually share a `min_hash`.
    """
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
    n_blocks = choose_num_partitions(docs.sparkSession, total_bytes, BLOCK_BYTES)
    n_shards = math.ceil(n_blocks / _BLOCKS_PER_SHARD)

    def build_requests(block: pa.Table) -> pa.Table:
        return _Block.of(block, shingle_words, n_shards).questions(
            block["block"][0].as_py()
        )

    def build_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        classes = pc.list_flatten(responses.sort_by("shard")["classes"]).to_numpy()
        return _Block.of(block, shingle_words, n_shards).sets(classes, threshold)

    def assign_blocks() -> DataFrame:
        return docs.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"),
            "doc_id",
            "text",
        )

    requests = (
        assign_blocks()
        .groupBy("block")
        .applyInArrow(
            build_requests, f"{_ADDRESS_SCHEMA}, slots array<int>, counts array<int>"
        )
    )
    responses = requests.groupBy("shard").applyInArrow(
        _lookup_slot_classes, f"{_ADDRESS_SCHEMA}, classes array<tinyint>"
    )
    schema = "doc_id long, n_shingles long, digest binary, tokens array<long>, signatures array<long>, min_hash long"
    return (
        assign_blocks()
        .groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(build_sets, schema)
    )


@dataclass(frozen=True)
class _Block:
    """The distinct (shingle, document) pairs in a block, sorted by shingle."""

    doc_ids: pa.Array
    owners: np.ndarray
    shingles: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, shingle_words: int, n_shards: int) -> "_Block":
        docs = docs.sort_by("doc_id")
        doc_indices, shingles = Words.of(
            docs["text"].combine_chunks(), NON_SPACE
        ).shingles(shingle_words)
        order = np.argsort(shingles, kind="stable")
        doc_indices = doc_indices[order]
        shingles = shingles[order]
        distinct = is_run_start(shingles, doc_indices)
        slots = shingles[distinct] // ((1 << (64 - _SLOT_BITS)) // n_shards + 1)
        return cls(
            docs["doc_id"].combine_chunks(),
            doc_indices[distinct],
            shingles[distinct],
            slots.view(np.int64),
        )

    def questions(self, block_id: int) -> pa.Table:
        slots = self.slots[is_run_start(self.slots)]
        counts = run_lengths(self.slots)
        shard_ids = slots >> _SLOT_BITS
        slots_per_shard = run_lengths(shard_ids)
        return pa.table(
            {
                "shard": shard_ids[is_run_start(shard_ids)],
                "asker": np.full(len(slots_per_shard), block_id),
                "slots": list_array(
                    (slots % (1 << _SLOT_BITS)).astype(np.int32), slots_per_shard
                ),
                "counts": list_array(counts.astype(np.int32), slots_per_shard),
            }
        )

    def sets(self, slot_classes: np.ndarray, threshold: Fraction) -> pa.Table:
        n_docs = len(self.doc_ids)
        classes = np.repeat(slot_classes, run_lengths(self.slots))
        set_sizes = np.bincount(self.owners, minlength=n_docs)
        digests = self._digests()
        n_shared = np.bincount(self.owners[classes > 0], minlength=n_docs)
        is_first_occurrence = np.isin(
            np.arange(n_docs), np.unique(digests, axis=0, return_index=True)[1]
        )
        lengths = n_shared * (
            is_first_occurrence
            & (n_shared >= prefixes.min_overlap(set_sizes, threshold))
        )

        keep_mask = (classes > 0) & (lengths[self.owners] > 0)
        doc_indices = self.owners[keep_mask]
        tokens = prefixes.encode_tokens(self.shingles[keep_mask], classes[keep_mask])
        min_hashes = np.full(n_docs, np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, doc_indices, self.shingles[keep_mask].view(np.int64))
        tokens = tokens[np.lexsort((tokens, doc_indices))]
        signatures, n_signatures = prefixes.compute_signatures(
            tokens, lengths, set_sizes, threshold
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_shingles": set_sizes,
                "digest": pa.array(
                    [digest.tobytes() for digest in digests], pa.binary()
                ),
                "tokens": list_array(tokens.view(np.int64), lengths),
                "signatures": list_array(signatures.view(np.int64), n_signatures),
                "min_hash": min_hashes,
            }
        )

    def _digests(self) -> np.ndarray:
        hash_sums = np.zeros((2, len(self.doc_ids)), np.uint64)
        np.add.at(hash_sums[0], self.owners, self.shingles)
        np.add.at(hash_sums[1], self.owners, mix64(self.shingles))
        return hash_sums.T


def _lookup_slot_classes(questions: pa.Table) -> pa.Table:
    """Return the frequency classes of the slots each block requested from this shard, in request order."""
    slots, counts = (
        pc.list_flatten(questions[name]).to_numpy() for name in ("slots", "counts")
    )
    slot_indices = np.unique(slots, return_inverse=True)[1]
    classes = prefixes.frequency_classes(np.bincount(slot_indices, counts)).astype(
        np.int8
    )[slot_indices]
    responses = list_array(classes, pc.list_value_length(questions["slots"]).to_numpy())
    return questions.select(["shard", "asker"]).append_column("classes", responses)
