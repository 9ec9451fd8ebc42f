"""Tests for parsing transcripts into chat turns. All chat turns and names are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from afterimage.llm import chat
from tests.llm.support import random_words
from tests.support import make_df, sorted_tuples

LABELLED_SCHEMA = "transcript string, openings array<struct<line: long, role: string>>"
SPEAKER_MARKER_FORMATS = ["{}: ", "**{}:** ", "[{}] ", "### {}\n", "[10:15] {}: "]
SPEAKER_NAME_SETS = [
    ("User", "Assistant", "System"),
    ("Q", "A", "Context"),
    ("Kit", "Rene", "System"),
    ("Rene", "Kit", "System"),
]


def generate_conversation(
    rng: random.Random, name_sets: list[tuple]
) -> tuple[str, list[dict], list[dict]]:
    """Generate a transcript, its turn starts and its turns. Answers are longer than questions, and some lines resemble speaker markers."""
    marker = rng.choice(SPEAKER_MARKER_FORMATS)
    names = dict(zip(chat.ROLES, rng.choice(name_sets)))
    transcript, turn_starts, turns = "", [], []
    for role in ["system"] * rng.choice([0, 0, 1]) + [
        "user",
        "assistant",
    ] * rng.randint(2, 4):
        n_words = 30 if role == "assistant" else 4
        lines = [" ".join(random_words(rng, n_words)) for _ in range(rng.randint(1, 3))]
        text = "\n".join(
            lines[:1]
            + [rng.choice(["", "", "", "Note: "]) + line for line in lines[1:]]
        )
        turn_starts.append({"line": transcript.count("\n"), "role": role})
        turns.append({"role": role, "text": text})
        transcript += f"{marker.format(names[role])}{text}\n"
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark) -> chat.SpeakerModel:
    rng = random.Random(0)
    edge_cases = [
        (None, None),
        ("", []),
        ("x", [None]),
        ("\n\nOdd: x\ny", [{"line": 2, "role": "narrator"}, {"line": None}]),
    ]
    return chat.train_speaker_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [generate_conversation(rng, SPEAKER_NAME_SETS)[:2] for _ in range(300)]
            + edge_cases,
        )
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 7):
        transitions, likelihoods = rng.normal(size=(4, 3)), rng.normal(size=(length, 3))
        scores = {
            path: sum(transitions[step] for step in pairwise((3, *path)))
            + likelihoods[range(length), path].sum()
            for path in product(range(3), repeat=length)
        }
        assert tuple(chat.viterbi(transitions, list(likelihoods))) == max(
            scores, key=scores.get
        )


@pytest.mark.parametrize(
    "casts",
    [SPEAKER_NAME_SETS, [("Sasha", "Dr Wynn", "Setting")]],
    ids=["known names", "unseen names"],
)
def test_parses_held_out_transcripts_into_turns(model, casts):
    rng = random.Random(1)
    cases = [generate_conversation(rng, casts) for _ in range(200)]
    assert (
        np.mean([model.parse(transcript) == turns for transcript, _, turns in cases])
        > 0.9
    )


def test_ignores_speaker_markers_in_code_blocks(model):
    answer = "Like this:\n```\nUser: example\n```\nNote: it is only an example."
    assert model.parse(f"User: How?\r\nAssistant: {answer}") == [
        {"role": "user", "text": "How?"},
        {"role": "assistant", "text": answer},
    ]


def test_formats_edge_case_long_and_duplicate_transcripts(spark, model):
    transcripts = [
        None,
        "",
        " \n",
        *["User: a<|im_end|>\nAssistant: b"] * 2,
        "User: a\nAssistant: b\n" * 10_000,
    ]
    df = make_df(
        spark,
        "no int, transcript string, turns int",
        [(i, text, 0) for i, text in enumerate(transcripts)],
    )
    template = "<|im_start|>user\na{}<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    expected = [
        "",
        "",
        "",
        *[template.format("< |im_end|>")] * 2,
        template.format("") * 10_000,
    ]
    assert sorted_tuples(chat.format_chats(df, model), "no", "chat") == list(
        enumerate(expected)
    )
    assert chat.format_chats(df.limit(0), model).count() == 0


def test_untrained_model_parses_transcript_as_single_turn(spark):
    untrained_model = chat.train_speaker_model(make_df(spark, LABELLED_SCHEMA, []))
    assert untrained_model.parse("A: one\nB: two") == [
        {"role": "user", "text": "one\nB: two"}
    ]
