"""Parse plain-text transcripts into canonical chat turns.

Transcripts mark their speakers in many ways ("User:", "[bot]", "### Answer", a person's name), and
lines inside a turn can look like markers ("Note: ..."), so pattern matching alone is not enough. A
hidden Markov model has two states per role: one for the first line of a turn and one for continuation
lines. Each line emits marker and shape features, and Viterbi decoding recovers the turns.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from afterimage.llm.corpus import scratch

ROLES = ("user", "assistant", "system", "tool")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_N_STATES = 2 * len(ROLES)
_START_STATE = _N_STATES
_TRANSITION_FEATURE = "follows"
_SMOOTHING = 0.1
# These features are weak signals. They are interpolated with their marginal distribution over all states,
# so that an unusually short answer cannot outweigh its speaker marker.
_HINTS = ("length", "ending", "returns")
_HINT_BLEND = 0.2

_NAME = r"([^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,19}){0,2})"
_TIME = r"(?:[\[(]\d[\d:./ -]{2,22}[\])] ?)?"
_MARKER_PATTERNS = [
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"\[{_NAME}\]:?",
    rf"<\|?{_NAME}\|?>",
    rf"#{{1,4}} {_NAME}(?::|$)",
    rf"{_NAME}:",
]
_SPEAKER_MARKER = re.compile(rf"{_TIME}(?:{'|'.join(_MARKER_PATTERNS)})(?: |$)")
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


class _Line(NamedTuple):
    text: str
    after_marker: str
    features: dict[str, str]


@dataclass(frozen=True)
class SpeakerModel:
    """HMM log probabilities: state transitions (including from the start state) and per-state feature emissions."""

    transitions: np.ndarray
    emissions: dict[tuple[str, str], np.ndarray]

    def parse(self, transcript: str | None) -> list[dict[str, str]]:
        """Split a transcript into turns, stripping speaker markers and surrounding whitespace."""
        lines, turns = _featurize_lines(transcript), []
        for line, state in zip(
            lines,
            viterbi(self.transitions, [self._likelihoods(line) for line in lines]),
        ):
            if state % 2 == 0:
                turns.append((ROLES[state // 2], [line.after_marker]))
            else:
                turns[-1][1].append(line.text)
        return [
            {"role": role, "text": "\n".join(texts).strip()} for role, texts in turns
        ]

    def _likelihoods(self, line: _Line) -> np.ndarray:
        log_probs = [
            self.emissions[feature]
            for feature in line.features.items()
            if feature in self.emissions
        ]
        return sum(log_probs, np.zeros(_N_STATES))


def train_speaker_model(
    labelled: DataFrame, max_values: int = 20_000, min_count: int = 5
) -> SpeakerModel:
    """Fit the model on each `transcript` and its `openings`: the zero-based start `line` and `role` of each turn.

    Keeps up to `max_values` feature values seen at least `min_count` times. Other values, such as rare
    names, do not affect a line's score. Turns with a role outside `ROLES` are ignored. A model trained
    without any labels parses every transcript as a single user turn.
    """
    partial_counts = labelled.select(
        F.col("transcript").cast("string"), "openings"
    ).mapInArrow(_count_events, "feature string, value string, state long, count long")
    per_state = F.array(
        *[
            F.sum(F.col("count") * (F.col("state") == n).cast("long"))
            for n in range(_N_STATES)
        ]
    )
    with scratch(labelled.sparkSession) as checkpoint:
        by_value = partial_counts.groupBy("feature", "value")
        counts = checkpoint(
            by_value.agg(per_state.alias("counts"), F.sum("count").alias("n"))
        )
        transition_rows = counts.filter(
            F.col("feature") == _TRANSITION_FEATURE
        ).collect()
        frequent_values = counts.filter(
            (F.col("feature") != _TRANSITION_FEATURE) & (F.col("n") >= min_count)
        )
        emission_rows = (
            frequent_values.orderBy(F.desc("n"), "feature", "value")
            .limit(max_values)
            .collect()
        )

    transitions = np.full((_N_STATES + 1, _N_STATES), _SMOOTHING)
    for row in transition_rows:
        transitions[int(row.value)] += row.counts
    from_state, to_state = np.indices(transitions.shape)
    is_continuation = to_state % 2 == 1
    # A continuation must keep the same role. Extra smoothing favours continuing the turn when evidence is scarce.
    transitions[is_continuation] = (
        (transitions + _SMOOTHING) * (from_state // 2 == to_state // 2)
    )[is_continuation]
    with np.errstate(divide="ignore"):
        return SpeakerModel(
            np.log(transitions / transitions.sum(axis=1, keepdims=True)),
            _estimate_emissions(emission_rows),
        )


def parse_turns(transcript: Column | str, model: SpeakerModel) -> Column:
    """Parse each full transcript into an array of `role` and `text` structs, empty for null or blank input."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def parse(transcripts: pa.Array) -> pa.Array:
        return pa.array(
            [model.parse(text.as_py()) for text in transcripts], _TURNS_TYPE
        )

    return parse(
        (F.col(transcript) if isinstance(transcript, str) else transcript).cast(
            "string"
        )
    )


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML, or an empty string if there are none. Control tokens in the text are escaped."""

    def render(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(?=im_(?:start|end)\|>)", "< |")
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.array_join(F.transform(turns, render), "")


def format_chats(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Add `turns`, parsed from `transcript`, and `chat`, their ChatML rendering. Rows are not deduplicated.

    Existing columns with these names are replaced.
    """
    return transcripts.withColumn("turns", parse_turns("transcript", model)).withColumn(
        "chat", render_turns("turns")
    )


def viterbi(transitions: np.ndarray, likelihoods: list[np.ndarray]) -> list[int]:
    """Decode the most likely states from log probabilities. `transitions[-1]` is the initial distribution."""
    if not likelihoods:
        return []
    best_scores = transitions[-1] + likelihoods[0]
    backpointers = []
    for likelihood in likelihoods[1:]:
        path_scores = best_scores[:, None] + transitions[:-1]
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + likelihood
    states = [int(best_scores.argmax())]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def _estimate_emissions(rows: list[Row]) -> dict[tuple[str, str], np.ndarray]:
    emissions = {}
    for feature in {row.feature for row in rows}:
        feature_rows = [row for row in rows if row.feature == feature]
        counts = np.array([row.counts for row in feature_rows]) + _SMOOTHING
        blend = _HINT_BLEND if feature in _HINTS else 0
        probs = (1 - blend) * counts / counts.sum(axis=0) + blend * counts.sum(
            axis=1, keepdims=True
        ) / counts.sum()
        emissions.update(
            zip([(feature, row.value) for row in feature_rows], np.log(probs))
        )
    return emissions


def _featurize_lines(transcript: str | None) -> list[_Line]:
    """Extract features for each line, starting at the first non-blank one, using the whole transcript as context."""
    texts = (
        re.split(r"\r?\n", transcript.strip())
        if transcript and not transcript.isspace()
        else []
    )
    fences = [line_no for line_no, text in enumerate(texts) if text.count("```") % 2]
    code_lines = {
        line_no
        for start, end in zip(fences[::2], fences[1::2])
        for line_no in range(start + 1, end + 1)
    }
    markers = [
        None if line_no in code_lines else _SPEAKER_MARKER.match(text)
        for line_no, text in enumerate(texts)
    ]
    speaker_counts = Counter(_speaker_name(marker) for marker in markers if marker)
    ranks = {speaker: rank for rank, speaker in enumerate(speaker_counts)}
    first_style = next((_marker_style(marker) for marker in markers if marker), None)

    lines, previous = [], None
    for text, marker in zip(texts, markers):
        content = text[marker.end() :] if marker else text
        if marker and _marker_style(marker) == first_style:
            speaker = _speaker_name(marker)
            features = {
                "marker": "usual",
                "speaker": speaker,
                "entrance": str(min(ranks[speaker], 3)),
                "returns": str(speaker_counts[speaker] > 1),
            }
        elif first_style:
            features = {"marker": "unusual" if marker else "none"}
        else:
            features = {
                "paragraph": (
                    "blank" if not text.strip() else "goes on" if previous else "begins"
                )
            }
        last_char = content.rstrip()[-1:]
        features |= {
            "length": str(len(content).bit_length()),
            "ending": "word" if last_char.isalnum() else last_char,
        }
        lines.append(_Line(text, content, features))
        previous = text.strip()
    return lines


def _speaker_name(marker: re.Match) -> str:
    return marker[marker.lastindex].lower()


def _marker_style(marker: re.Match) -> str:
    return re.sub(
        r"\d", "", marker[0].replace(marker[marker.lastindex], "name", 1)
    ).rstrip()


def _count_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        events = Counter()
        for transcript, openings in zip(
            batch["transcript"].to_pylist(), batch["openings"].to_pylist()
        ):
            lines = _featurize_lines(transcript)
            states = (
                _label_states(transcript, len(lines), openings or []) if lines else []
            )
            for line, (prev_state, state) in zip(
                lines, pairwise([_START_STATE, *states])
            ):
                if prev_state is not None and state is not None:
                    events.update(
                        (*feature, state)
                        for feature in [
                            *line.features.items(),
                            (_TRANSITION_FEATURE, str(prev_state)),
                        ]
                    )
        if events:
            columns = zip(*((*event, count) for event, count in events.items()))
            yield pa.record_batch(
                list(map(list, columns)), names=["feature", "value", "state", "count"]
            )


def _label_states(
    transcript: str, n_lines: int, openings: list[dict]
) -> list[int | None]:
    """Return the state of each line from `_featurize_lines`, or None where the labels give no known role."""
    role_by_line = {opening["line"]: opening["role"] for opening in openings if opening}
    first_line = transcript[: len(transcript) - len(transcript.lstrip())].count("\n")
    states, role = [], None
    for line_no in range(first_line, first_line + n_lines):
        role = role_by_line.get(line_no, role)
        states.append(
            2 * ROLES.index(role) + (line_no not in role_by_line)
            if role in ROLES
            else None
        )
    return states
