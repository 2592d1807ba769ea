"""Convert raw transcripts to a canonical chat format with a line-level hidden Markov model (HMM).

A line's hidden state is its role and whether it starts or continues a turn. Its observations are an optional
speaker marker and a few line features. Viterbi decoding finds the most likely states for the whole transcript,
so it can assign roles to unseen speakers and ignore text that only looks like a marker, such as `Note: ...`.

Features, training counts and rendering are DataFrame expressions. Each transcript is one row, so parsing
needs no shuffle, and the model has a fixed size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.llm.documents import with_column_in_steps, unique_column_name
from rillwork.llm.words import counts_to_offsets
from rillwork.paths import PathLike, SharedPath

ROLES = ("user", "assistant", "system")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Speaker markers: `Ann:`, `**Ann:**`, `[Ann]`, `<Ann>`, `<|Ann|>` or `### Ann`, optionally preceded by a timestamp.
NAME = r"\p{L}[\p{L}\p{N}_.'-]{0,23}(?: [\p{L}\p{N}][\p{L}\p{N}_.'-]{0,23})?"
SPEAKER_MARKER_PATTERN = (
    r"^[ \t]*+(?:[\[(]?\d{1,2}:\d{2}(?::\d{2})?[\])]? )?"
    rf"(?:{NAME}:(?=\s|$)|\*\*{NAME}(?::\*\*|\*\*:)|\[{NAME}\]:?|<\|?{NAME}\|?>|#{{1,6}} {NAME}(?::|$)) ?"
)

NUM_FEATURES = 5
# Feature values are hashed to this many symbols. One extra symbol is reserved for "not applicable".
NUM_SYMBOLS = 4096
SMOOTHING = 0.5


@dataclass(frozen=True)
class TranscriptModel:
    """An HMM in log space, where state `2 * r` starts a turn of `roles[r]` and state `2 * r + 1` continues it.

    The last row of `transitions` is the initial state distribution. `emissions` has one row per feature and
    symbol, holding the ratio P(symbol | state) / P(symbol) for each state. The ratio is 1 for unseen symbols.
    """

    roles: Sequence[str]
    transitions: np.ndarray
    emissions: np.ndarray

    @staticmethod
    def fit(labelled_df: DataFrame, roles: Sequence[str] = ROLES) -> TranscriptModel:
        """Fit on all of `labelled_df`, whose `turns` are arrays of `role` and raw `text`, including any marker.

        Null turns, blank turns and turns with other roles are not counted. With no training data, the model
        parses each transcript as a single turn of the first role.
        """
        num_states = 2 * len(roles)
        lines = _extract_labelled_lines(labelled_df, roles)
        # Count transitions as an extra feature whose symbol is the previous state.
        events = lines.select(
            "state", F.posexplode(F.array_append("symbols", F.col("previous")))
        ).dropna()
        state, feature, symbol, count = (
            events.groupBy(events.columns).count().toArrow().columns
        )
        counts = np.zeros((NUM_FEATURES + 1, NUM_SYMBOLS + 1, num_states))
        counts[feature.to_numpy(), symbol.to_numpy(), state.to_numpy()] = (
            count.to_numpy()
        )
        return TranscriptModel(
            tuple(roles),
            _estimate_transitions(counts[-1, : num_states + 1]),
            _estimate_emissions(counts[:-1]),
        )

    @staticmethod
    def load(spark: SparkSession, path: PathLike) -> TranscriptModel:
        roles, transitions, emissions = json.loads(SharedPath(spark, path).read_text())
        return TranscriptModel(tuple(roles), np.array(transitions), np.array(emissions))

    def save(self, spark: SparkSession, path: PathLike) -> None:
        SharedPath(spark, path).write_text(
            json.dumps([self.roles, self.transitions.tolist(), self.emissions.tolist()])
        )

    def parse(self, transcripts: DataFrame) -> DataFrame:
        """Add a `turns` column with the `role` and `content` of each turn in `text`. Null or blank text has no turns.

        Removes only the marker on each turn's first line, carriage returns before line feeds and whitespace
        around a turn. Ties between equally likely parses go to the earlier role.
        """

        @F.arrow_udf("array<int>")
        def viterbi(symbols: pa.Array) -> pa.Array:
            offsets = counts_to_offsets(symbols.value_lengths().to_numpy())
            observations = (
                symbols.flatten().flatten().to_numpy().reshape(-1, NUM_FEATURES)
            )
            return pa.ListArray.from_arrays(
                offsets, self.best_states(observations, offsets)
            )

        lines_col = unique_column_name(transcripts, "_lines")
        tmp_col = unique_column_name(transcripts, "_work")
        obs_df = _add_observations(
            with_column_in_steps(transcripts, lines_col, _split_lines(F.col("text"))),
            lines_col,
            tmp_col,
        )
        decoded = F.arrays_zip(
            F.col(tmp_col)["number"], viterbi(F.col(tmp_col)["symbols"])
        )
        turn_starts = F.filter(tmp_col, lambda line: line["state"] % 2 == 0)
        starts_df = with_column_in_steps(
            obs_df,
            tmp_col,
            decoded.cast("array<struct<number: int, state: int>>"),
            turn_starts,
        )
        return starts_df.withColumn(
            "turns", self._turns(F.col(lines_col), F.col(tmp_col))
        ).drop(lines_col, tmp_col)

    def best_states(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on concatenated transcripts, vectorised across transcripts at each line position."""
        scores = sum(table[column] for table, column in zip(self.emissions, symbols.T))
        length_order = np.argsort(-np.diff(offsets))
        starts = offsets[length_order]
        lengths = np.diff(offsets)[length_order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        starts = starts[lengths > 0]
        lengths = lengths[lengths > 0]

        backpointers = np.zeros(scores.shape, np.int32)
        scores[starts] += self.transitions[-1]
        for step in range(1, len(active_counts)):
            line_indices = starts[: active_counts[step]] + step
            path_scores = scores[line_indices - 1, :, None] + self.transitions[:-1]
            backpointers[line_indices] = path_scores.argmax(axis=1)
            scores[line_indices] += path_scores.max(axis=1)

        states = scores.argmax(axis=1).astype(np.int32)
        for step in reversed(range(1, len(active_counts))):
            line_indices = starts[: active_counts[step]] + step
            states[line_indices - 1] = backpointers[line_indices, states[line_indices]]
        return states

    def _turns(self, lines: Column, turn_starts: Column) -> Column:
        def build_turn(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(turn_starts, i + 1)["number"], F.size(lines))
            turn_lines = F.transform(
                F.sequence(start["number"], end - 1),
                lambda line_no: F.get(lines, line_no),
            )
            content_lines = F.transform(
                turn_lines,
                lambda line, n: F.when(n == 0, _strip_speaker_marker(line)).otherwise(
                    line
                ),
            )
            role = F.get(F.lit(list(self.roles)), F.shiftright(start["state"], 1))
            return F.struct(
                role.alias("role"),
                _trim_whitespace(F.array_join(content_lines, "\n")).alias("content"),
            )

        return F.transform(turn_starts, build_turn)


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the content so that it cannot inject turns."""

    def render_turn(turn: Column) -> Column:
        content = F.coalesce(turn["content"], F.lit(""))
        for delimiter in (TURN_START, TURN_END):
            content = F.replace(
                content, F.lit(delimiter), F.lit(delimiter.replace("<|", "< |"))
            )
        return F.concat_ws(
            "",
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\r?\n")


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def _strip_speaker_marker(line: Column) -> Column:
    return F.regexp_replace(line, SPEAKER_MARKER_PATTERN, "")


def _non_blank_line_numbers(lines: Column) -> Column:
    """Return the indices of non-blank lines. Blank lines have no HMM state."""
    return F.array_compact(
        F.transform(
            lines, lambda line, line_no: F.when(_trim_whitespace(line) != "", line_no)
        )
    )


def _add_observations(
    transcripts: DataFrame, lines_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the line `number` and `symbols` (one per feature) of each non-blank line."""

    def extract_marker(line_no: Column) -> Column:
        return F.struct(
            line_no.alias("number"),
            F.regexp_extract(
                F.get(lines_col, line_no), SPEAKER_MARKER_PATTERN, 0
            ).alias("marker"),
        )

    def parse_marker(line: Column) -> Column:
        return F.struct(
            line["number"].alias("number"),
            F.lower(F.regexp_extract(line["marker"], NAME, 0)).alias("speaker"),
            F.regexp_replace(line["marker"], rf"{NAME}|[\d\s]", "").alias("style"),
            _trim_whitespace(
                F.substr(F.get(lines_col, line["number"]), F.length(line["marker"]) + 1)
            ).alias("body"),
        )

    def to_symbols(line: Column, i: Column) -> Column:
        first_line = F.get(output_col, 0)
        has_marker = line["style"] != ""
        follows_blank = F.get(output_col, i - 1)["number"] < line["number"] - 1
        features = [
            F.hash(line["style"], line["style"] == first_line["style"], follows_blank),
            F.when(has_marker, F.hash(line["speaker"])),
            F.when(
                has_marker & (i > 0), F.hash(line["speaker"] == first_line["speaker"])
            ),
            F.hash(F.floor(F.log2(F.length(line["body"]) + 1))),
            F.hash(F.regexp_extract(F.right(line["body"], F.lit(1)), r"\p{Punct}", 0)),
        ]
        symbols = (
            F.coalesce(F.pmod(feature, F.lit(NUM_SYMBOLS)), F.lit(NUM_SYMBOLS))
            for feature in features
        )
        return F.struct(
            line["number"].alias("number"), F.array(*symbols).alias("symbols")
        )

    parsed_lines = F.transform(
        F.transform(_non_blank_line_numbers(F.col(lines_col)), extract_marker),
        parse_marker,
    )
    return with_column_in_steps(
        transcripts, output_col, parsed_lines, F.transform(output_col, to_symbols)
    )


def _extract_labelled_lines(labelled_df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Return one row per non-blank line with its `symbols`, `state` and `previous` state."""

    def get_turn_states(turn: Column) -> Column:
        role_index = F.array_position(F.lit(list(roles)), turn["role"]).cast("int") - 1
        line_numbers = _non_blank_line_numbers(_split_lines(turn["text"]))
        return F.transform(
            line_numbers,
            lambda _, i: F.when(role_index >= 0, 2 * role_index + F.least(i, F.lit(1))),
        )

    def label_line(line: Column, i: Column) -> Column:
        prev_state = (
            F.when(i == 0, 2 * len(roles))
            .otherwise(F.get("states", i - 1))
            .alias("previous")
        )
        return F.struct(
            line["symbols"].alias("symbols"),
            F.get("states", i).alias("state"),
            prev_state,
        )

    states_df = with_column_in_steps(
        labelled_df.select("turns"),
        "states",
        F.flatten(F.transform("turns", get_turn_states)),
    )
    lines_df = with_column_in_steps(
        states_df, "lines", _split_lines(F.array_join("turns.text", "\n"))
    )
    return _add_observations(lines_df, "lines", "observed").select(
        F.inline(F.transform("observed", label_line))
    )


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed log transition probabilities.

    A turn can start after any state, but a continuation can only follow a state of the same role.
    """
    from_state, to_state = np.indices(counts.shape)
    prior = np.where(to_state % 2 == 0, 1, 2 * (from_state // 2 == to_state // 2))
    smoothed = counts + SMOOTHING * prior
    with np.errstate(divide="ignore"):
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _estimate_emissions(counts: np.ndarray) -> np.ndarray:
    """Estimate log emission ratios from P(state | symbol) using Bayes' rule.

    Each symbol's state distribution is smoothed towards the prior over all lines that have the feature.
    """
    counts = counts * (np.arange(NUM_SYMBOLS + 1) < NUM_SYMBOLS)[:, None]
    prior = counts.sum(axis=1, keepdims=True) + SMOOTHING
    prior /= prior.sum(axis=2, keepdims=True)
    return np.log(
        (counts / prior + SMOOTHING) / (counts.sum(axis=2, keepdims=True) + SMOOTHING)
    )
