"""Tests for rank-order n-gram language identification against a reference implementation and held-out documents."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from afterimage.llm import queries
from afterimage.llm.__main__ import main
from afterimage.llm.language_id import (
    MAX_NGRAM_LENGTH,
    identify_language,
    train_profiles,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    make_dirty_documents,
)
from tests.support import make_df, sorted_tuples

SAMPLES = {
    "en": "The weather is nice and the children are playing in the garden with their other friends, then there.",
    "de": "Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten über der Straße.",
    "el": "Ο καιρός είναι ωραίος και τα παιδιά παίζουν.",
}


def build_ngram_profile(text: str | None, size: int) -> dict[bytes, int]:
    counts = Counter()
    for word in regex.findall(r"[\pL\pM]+", (text or "").lower()):
        padded = f" {word} ".encode()
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            counts.update(
                padded[start : start + length]
                for start in range(len(padded) - length + 1)
            )
    del counts[b" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def predict_languages(docs, profiles, doc_profile_size: int = 400) -> list[tuple]:
    return sorted_tuples(
        docs.select("doc_id", identify_language("text", profiles, doc_profile_size))
    )


def test_scores_match_reference_out_of_place_measure(spark):
    rows = [
        {"doc_id": 0, "lang": lang, "text": text}
        for lang, text in [*SAMPLES.items(), (None, "zz"), ("xx", "1")]
    ]
    profiles = train_profiles(
        make_dirty_documents(make_df(spark, DOCUMENTS_SCHEMA, rows)), size=120
    )
    texts = [
        "THE other garden",
        "die Straße 7",
        "τα παιδιά",
        "und " * 300_000,
        *SAMPLES.values(),
    ]
    assert sorted(profiles.languages) == sorted(SAMPLES)
    for text, (_, prediction) in zip(
        texts,
        predict_languages(make_documents(spark, texts), profiles, 30),
        strict=True,
    ):
        doc_profile, scores = build_ngram_profile(text, 30), {}
        for lang, sample in SAMPLES.items():
            lang_profile = build_ngram_profile(sample, 120)
            distance = sum(
                abs(lang_profile[ngram] - rank) if ngram in lang_profile else 120
                for ngram, rank in doc_profile.items()
            )
            scores[lang] = 1 - distance / (120 * len(doc_profile))
        assert prediction == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )


def test_only_texts_without_letters_are_undetermined_and_training_size_breaks_ties(
    spark,
):
    profiles = train_profiles(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [{"lang": "a", "text": "q"}, {"lang": "b", "text": "q q"}],
        )
    )
    texts = [*EDGE_CASE_TEXTS, "123 !", "́", "q"]
    expected = ["b" if regex.search(r"\pL", text or "") else "und" for text in texts]
    actual = [
        prediction
        for _, prediction in predict_languages(make_documents(spark, texts), profiles)
    ]
    assert actual == [(lang, float(text == "q")) for lang, text in zip(expected, texts)]


def test_empty_tables(spark):
    profiles = train_profiles(make_documents(spark, []))
    assert predict_languages(make_documents(spark, ["word"]), profiles) == [
        (0, ("und", 0.0))
    ]
    assert predict_languages(make_documents(spark, []), profiles) == []


def test_cli_identifies_languages_of_held_out_documents(spark, data_dir, tmp_path):
    main(
        [
            "document-languages",
            f"--data-dir={data_dir}",
            f"--output={tmp_path}/languages",
        ]
    )
    docs = queries.read_table(spark, data_dir, "documents")
    held_out = (
        spark.read.parquet(f"{tmp_path}/languages")
        .filter("held_out")
        .join(docs, "doc_id")
    )
    count, accuracy = held_out.agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert 0.2 < count / docs.count() < 0.3 and accuracy > 0.98
