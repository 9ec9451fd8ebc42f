"""Named queries that run the corpus operators on a data directory with `documents`, `labels` and `benchmark` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.llm import mixing
from afterimage.llm.decontamination import find_contamination
from afterimage.llm.exact_dedup import ExactDeduplicator
from afterimage.llm.jaccard_join import jaccard_join
from afterimage.llm.language_id import identify_language, train_profiles
from afterimage.llm.quality import classify_quality, get_trusted_ids
from afterimage.llm.substring_dedup import remove_repeated_passages
from afterimage.llm.token_store import read_token_store, write_token_store
from afterimage.storage import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Build a mix the same size as the corpus, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    sizes = mixing.document_sizes(docs)
    return mixing.mix_sources(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )


def stored_token_index(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store (to scratch space by default) and read it back to get each document's offset and checksum."""
    path = path or scratch_folder(docs.sparkSession)
    write_token_store(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    stored_tokens = read_token_store(docs.sparkSession, path, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        shingle_words=4,
        threshold=0.85,
        count_links=False,
    )


def document_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `similar_documents` plus per-document link counts, which costs more for large near-duplicate clusters."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the corpus's compressed token stream."""
    return stored_token_index(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix takes from each document."""
    mix = weighted_mix(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_columns = [
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
    ]
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    trusted_ids = get_trusted_ids(read_table(spark, data_dir, "labels"))
    return classify_quality(read_table(spark, data_dir, "documents"), trusted_ids)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    prediction = identify_language("text", train_profiles(docs.filter(~is_held_out)))
    classified = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return classified.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    deduplicator = ExactDeduplicator(spark, scratch_folder(spark))
    deduplicator.start(f"{data_dir}/documents.parquet").awaitTermination()
    return deduplicator.groups().select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
