"""Synthetic corpora and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Mapping
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "word",
    "WORD\v",
    "é É",
    "a b",
    "\x00",
    "\U0001f600 漢字",
    "x" * 3000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block chunk copies count digest end fold gram key keep length n_words place row score seed shard size start "
    "target taken tokens weight"
).split()


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None] | Mapping[int, str | None],
    **column_values: str,
) -> DataFrame:
    """Build a documents DataFrame. Ids start at 0 unless `texts` is a mapping from id to text."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            {"doc_id": doc_id, "text": text, **column_values}
            for doc_id, text in id_text_pairs
        ],
    )


def make_dirty_documents(docs: DataFrame) -> DataFrame:
    """Duplicate every row, add rows with null ids, repartition, and add columns that clash with internal names."""
    null_id_docs = docs.withColumn("doc_id", docs.doc_id + None)
    return (
        docs.union(docs)
        .union(null_id_docs)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, docs.n_chars))
    )


def collect_by_id(result: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by `doc_id`, asserting that ids are unique."""
    rows = result.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def split_words(
    text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    """Split text into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").encode().lower())


def random_words(rng: random.Random, count: int, vocabulary: int = 10**9) -> list[str]:
    """Sample words uniformly from a vocabulary. The default size makes repeats very unlikely."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = random_words(rng, num_added)
    return words


def brute_force_duplicate_positions(
    words: list, source: list, min_words: int = 50, max_edits: int = 10
) -> set[int]:
    """Find, by brute force, the word positions covered by spans that approximately match a span of `source`.

    A span must have at least `min_words` words, be within edit distance `max_edits` of the source span,
    and share its first two and last two words.
    """
    positions = set()
    for start, source_start in product(
        range(len(words) - min_words + 1), range(len(source) - 1)
    ):
        if words[start : start + 2] != source[source_start : source_start + 2]:
            continue
        suffix, source_suffix = words[start + 2 :], source[source_start + 2 :]
        row = list(range(len(source_suffix) + 1))
        for i, word in enumerate(suffix[:-1]):
            candidate_ends = [
                j for j, distance in enumerate(row) if distance <= max_edits
            ]
            if not candidate_ends:
                break
            if i + 4 >= min_words and any(
                suffix[i : i + 2] == source_suffix[j : j + 2] for j in candidate_ends
            ):
                positions.update(range(start, start + i + 4))
            previous_row, row = row, [i + 1]
            for j, source_word in enumerate(source_suffix):
                row.append(
                    min(
                        previous_row[j] + (word != source_word),
                        previous_row[j + 1] + 1,
                        row[-1] + 1,
                    )
                )
    return positions


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the `documents` and `benchmark` tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()
