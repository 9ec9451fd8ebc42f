"""Build a token store from raw documents: filter by quality, drop near-duplicates, decontaminate, mix, tokenize.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
`labels` and `benchmark`. All but the last return documents. Up to the mixing stage, documents are
deduplicated with `deduplicate_by_id`. Extra columns are dropped, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.llm.corpus import deduplicate_by_id, scratch
from afterimage.llm.decontamination import find_contamination
from afterimage.llm.jaccard_join import jaccard_join
from afterimage.llm.quality import classify_quality, get_trusted_ids
from afterimage.llm.queries import read_table, stored_token_index, weighted_mix
from afterimage.operators.joins import broadcast_if_small
from afterimage.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are perplexity outliers for their language or have null or blank text."""
    classified = classify_quality(
        docs, get_trusted_ids(read_table(spark, sf_dir, "labels"))
    )
    return _exclude_documents(docs, classified.filter(~F.col("keep")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates.

    Documents match at a Jaccard threshold of 0.8 over five-word shingles. Documents with no words are all kept.
    """
    components = jaccard_join(docs, shingle_words=5, threshold=0.8, count_links=False)
    return _exclude_documents(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the weighted mix. Copies keep the original id, and null counts as its own source."""
    copy_counts = (
        weighted_mix(docs).filter(F.col("copies") > 0).select("doc_id", "copies")
    )
    sampled = _deduplicate_documents(docs).join(
        broadcast_if_small(copy_counts), "doc_id"
    )
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *DOCUMENT_COLUMNS
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Tokenize every row with an id, including duplicates, into a token store and return its index.

    Null text is treated as an empty string.
    """
    return stored_token_index(docs, store)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing tokens to `store` (a scratch directory by default)."""
    *document_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize:
        for _, stage in document_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir, store)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, *DOCUMENT_COLUMNS[1:])


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return _deduplicate_documents(docs).join(
        broadcast_if_small(excluded.select("doc_id")), "doc_id", "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--store", required=True, help="new folder for the token store")
    options = parser.parse_args()
    index = run(build_session(), options.data_dir, options.store)
    index.agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
