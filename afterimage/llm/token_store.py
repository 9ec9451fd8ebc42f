"""Store a corpus as a single stream of token IDs in independently decodable, entropy-coded blocks.

Directory layout:

    blocks/        one file per shard, one record per block: document IDs, document lengths and tokens
                   encoded with `rans`. Parquet is only the container format and applies no compression.
    manifest.json  the frequency table shared by all blocks, and the token count of each shard

The manifest is written last, so a store without one is incomplete.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.llm import rans
from afterimage.llm.arrays import binary_array, list_array, run_offsets, run_lengths
from afterimage.llm.corpus import choose_num_partitions, scratch, broadcast_model
from afterimage.llm.tokenizing import TextEncoder
from afterimage.llm.words import concat_texts, slice_bounds, text_slices
from afterimage.storage import Folder

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 25

_BLOCKS, _MANIFEST = "blocks", "manifest.json"
_BLOCK_SCHEMA = (
    "shard long, offset long, n_tokens long, first_id long, last_id long, "
    "doc_ids array<long>, lengths array<long>, payload binary"
)
# Small row groups let multiple tasks read one shard and limit reader memory usage.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_TEXT_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read the blocks of a token store."""

    end_id: int
    frequencies: list[int]
    shard_tokens: list[int]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> Manifest:
    """Tokenize each text, append `end_id`, and write the result to a new store ordered by `doc_id`.

    Documents are never split, so a block can exceed `block_tokens` by less than one document. A null or
    empty text is encoded as just `end_id`. Rows with duplicate IDs are all written, ordered by their
    tokens, because a data mix repeats documents intentionally. Rows with a null ID are dropped. Empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_file)
    vocab_size = max(encoder.n_ids, end_id + 1)
    token_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).filter(F.isnotnull("doc_id"))
    folder = Folder(spark, path)
    with scratch(spark) as checkpoint:
        tokenized_docs = checkpoint(
            _tokenize_texts(texts, encoder, end_id, token_dtype)
        )
        counts = _count_token_ids(tokenized_docs, vocab_size, token_dtype)
        frequencies = rans.scale_frequencies(counts)
        n_shards = choose_num_partitions(spark, counts.sum(), shard_tokens)
        sorted_docs = tokenized_docs.repartitionByRange(
            n_shards, "doc_id"
        ).sortWithinPartitions("doc_id", "tokens")
        _encode_blocks(
            sorted_docs, frequencies, token_dtype, block_tokens
        ).write.options(**_PARQUET_WRITE_OPTIONS).parquet(folder.child(_BLOCKS))
    shard_sizes = dict(
        _read_blocks(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    manifest = Manifest(
        end_id,
        frequencies.tolist(),
        [
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=-1) + 1)
        ],
    )
    folder.write_text(_MANIFEST, json.dumps(asdict(manifest)))
    return manifest


def read_token_store(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read documents as `doc_id`, `start` (global token offset), `n_tokens` and `tokens`, including the end ID.

    `id_range` is an inclusive range of document IDs; blocks and segments outside it are not decoded.
    With `as_bytes`, tokens are packed as little-endian unsigned 32-bit integers instead of an array.
    A corrupt block fails its task, and a store with missing blocks raises `ValueError`.
    """
    folder = Folder(spark, path)
    manifest = Manifest(**json.loads(folder.read_text(_MANIFEST)))
    frequencies = np.array(manifest.frequencies, np.int32)
    shard_starts = run_offsets(manifest.shard_tokens)
    blocks = _read_blocks(spark, folder)
    if (blocks.agg(F.sum("n_tokens")).first()[0] or 0) != shard_starts[-1]:
        raise ValueError(f"the blocks in {path} do not add up to its manifest")
    min_id, max_id = id_range or (np.iinfo(np.int64).min, np.iinfo(np.int64).max)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies)
        for block in (
            record for batch in batches for record in batch.to_struct_array()
        ):
            doc_ids = block["doc_ids"].values.to_numpy()
            lengths = block["lengths"].values.to_numpy()
            start = np.searchsorted(doc_ids, min_id)
            end = np.searchsorted(doc_ids, max_id, "right")
            offsets = run_offsets(lengths)
            lengths = lengths[start:end]
            tokens = coder.decode(
                block["payload"].as_py(), offsets[start], offsets[end]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": shard_starts[block["shard"].as_py()]
                    + block["offset"].as_py()
                    + offsets[start:end],
                    "n_tokens": lengths,
                    "tokens": (
                        binary_array(tokens, lengths)
                        if as_bytes
                        else list_array(tokens.view("<i4"), lengths)
                    ),
                }
            )

    schema = f"doc_id long, start long, n_tokens long, tokens {'binary' if as_bytes else 'array<int>'}"
    return blocks.filter(
        (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
    ).mapInArrow(decode, schema)


def _read_blocks(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(folder.child(_BLOCKS))


def _tokenize_texts(
    texts: DataFrame, encoder: TextEncoder, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast_model(texts.sparkSession, encoder)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _TEXT_BYTES_PER_BATCH):
            ids, lengths = broadcast_encoder.value.encode(batch["text"])
            terminated_ids = np.insert(
                ids.astype(token_dtype), np.cumsum(lengths), end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tokens": binary_array(terminated_ids, lengths + 1),
                }
            )

    return texts.mapInArrow(tokenize, "doc_id long, tokens binary")


def _count_token_ids(
    tokenized_docs: DataFrame, vocab_size: int, token_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token ID across the corpus."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for start, end in slice_bounds(batch["tokens"]):
                data, _ = concat_texts(batch["tokens"][start:end])
                partition_counts += np.bincount(
                    np.frombuffer(data, token_dtype), minlength=vocab_size
                )
        yield pa.record_batch(
            {
                "token": np.flatnonzero(partition_counts),
                "count": partition_counts[partition_counts > 0],
            }
        )

    partial_counts = tokenized_docs.select("tokens").mapInArrow(
        count_tokens, "token long, count long"
    )
    tokens, totals = partial_counts.groupBy("token").sum("count").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[tokens.to_numpy()] = totals.to_numpy()
    return counts


def _encode_blocks(
    sorted_docs: DataFrame,
    frequencies: np.ndarray,
    token_dtype: np.dtype,
    block_tokens: int,
) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, offset = rans.RansCoder(frequencies), 0
        for _, parts in groupby(
            _split_by_block(batches, block_tokens * token_dtype.itemsize), itemgetter(0)
        ):
            docs = pa.concat_batches([part for _, part in parts])
            doc_ids, (data, bounds) = docs["doc_id"].to_numpy(), concat_texts(
                docs["tokens"]
            )
            tokens = np.frombuffer(data, token_dtype)
            block = {
                "shard": docs["shard"][0].as_py(),
                "offset": offset,
                "n_tokens": len(tokens),
                "first_id": doc_ids[0],
                "last_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "lengths": np.diff(bounds) // token_dtype.itemsize,
                "payload": coder.encode(tokens),
            }
            offset += len(tokens)
            yield pa.RecordBatch.from_pylist([block])

    sharded_docs = sorted_docs.withColumns(
        {"shard": F.spark_partition_id(), "size": F.octet_length("tokens")}
    )
    return sharded_docs.mapInArrow(encode, _BLOCK_SCHEMA)


def _split_by_block(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a shard's batches by the block each document starts in, yielding (block index, batch slice) pairs."""
    base_offset = 0
    for batch in batches:
        offsets = base_offset + run_offsets(batch["size"].to_numpy())
        block_indices = offsets[:-1] // block_bytes
        base_offset = offsets[-1]
        for start, end in pairwise(run_offsets(run_lengths(block_indices))):
            yield block_indices[start], batch[start:end]
