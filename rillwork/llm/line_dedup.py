"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. Hash every line. Each line starts a window, the shortest run long enough to be removed, and the line
   with the minimum hash in that window is a fingerprint. Identical windows select the same line, so
   all occurrences of a qualifying run share a fingerprint.
2. Join positions with the fingerprints that occur more than once, filtering out the rest of the corpus.
3. Expand each match backwards and forwards into every qualifying run of up to `min_lines` lines.
   Candidate runs are grouped by hash instead of compared pairwise, so a line shared by a third of
   all documents costs no more per occurrence than any other.
4. Remove all but the first occurrence of each candidate. Overlapping candidates form the maximal repeated runs.

Only DataFrame functions are used. Until the last step, only hashes are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.documents import document_key, let, with_findings
from rillwork.operators.basics import join_skew_aware
from rillwork.scratch import materialize

WHITESPACE_CHARS = " \t\x0b\x0c\r"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for removing a repeated run: at least `min_lines` lines or at least `min_words` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError(
                f"a run needs at least one line and one word, unlike in {self}"
            )

    def is_long_enough(self, run: Sequence[Column]) -> Column:
        """Return whether consecutive lines meet either threshold, or null if any line is null (out of bounds)."""
        return sum(line["words"] for line in run) >= (
            self.min_words if len(run) < self.min_lines else 0
        )


DEFAULT_RULE = RunRule()


def remove_repeated_lines(
    docs: DataFrame, rule: RunRule = DEFAULT_RULE, runs_column: str | None = "runs"
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text`, recording them in `runs_column` if it is set.

    All other lines are unchanged. Null text stays null, and text that is a single repeated run becomes empty.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        text = F.when(findings.isNull(), F.col("text")).otherwise(
            _remove_runs(F.col("text"), findings["runs"])
        )
        return {"text": text} | (
            {runs_column: F.coalesce(findings["runs"], F.array())}
            if runs_column
            else {}
        )

    return with_findings(docs, find_repeated_runs(docs, rule), build_output_columns)


def find_repeated_runs(docs: DataFrame, rule: RunRule = DEFAULT_RULE) -> DataFrame:
    """Return the `key` and `runs` (zero-based `first` and `last` line) of each document with repeated runs.

    A line is in a run if it belongs to a long enough sequence of lines that also starts earlier, in the
    same document or a preceding one. The first occurrence of a line is therefore always kept. Lines are
    split on line feeds, trimmed and compared by 64-bit hash. Blank lines neither count towards a
    sequence nor interrupt it.
    """
    hashed_docs = materialize(_fingerprint_documents(docs, rule), "line-hashes")
    fingerprints = hashed_docs.select("key", F.inline("fingerprints"))
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    matches = join_skew_aware(fingerprints, duplicate_hashes, ["hash"], "left_semi")
    matched_docs = hashed_docs.join(
        matches.groupBy("key").agg(F.collect_list("place").alias("places")), "key"
    )

    candidate_runs = materialize(
        matched_docs.select(
            "key",
            F.inline(_expand_candidate_runs(F.col("lines"), F.col("places"), rule)),
        ),
        "runs",
    )
    occurrence = F.struct("key", "first")
    first_occurrences = candidate_runs.groupBy("hash").agg(
        F.min(occurrence).alias("original")
    )
    duplicate_runs = join_skew_aware(candidate_runs, first_occurrences, ["hash"]).where(
        occurrence > F.col("original")
    )
    line_numbers = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))
    )
    return duplicate_runs.groupBy("key").agg(
        let(line_numbers, _collapse_to_runs).alias("runs")
    )


def _fingerprint_documents(docs: DataFrame, rule: RunRule) -> DataFrame:
    """Return each document's non-blank `lines` (`number`, `hash`, `words`) and its `fingerprints`."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        # Cap the word count at `min_words`, since only reaching the threshold matters.
        word_count = F.size(
            F.split(line, f"[{WHITESPACE_CHARS}]+", rule.min_words)
        ).alias("words")
        return F.when(
            line != "",
            F.struct(
                line_number.alias("number"), F.xxhash64(line).alias("hash"), word_count
            ),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE_CHARS))
    )
    lines = F.array_compact(F.transform(trimmed, build_line_struct))
    hashed_docs = docs.select(
        document_key().alias("key"), lines.alias("lines")
    ).distinct()
    return hashed_docs.withColumn("fingerprints", _winnow(F.col("lines"), rule))


def _winnow(lines: Column, rule: RunRule) -> Column:
    """Return the `hash` and index (`place`) of each window's minimum-hash line, taking the first on a tie."""

    def select_window_min(_: Column, start: Column) -> Column:
        run = [F.get(lines, start + i) for i in range(rule.min_lines)]
        candidates = [
            F.struct(line["hash"].alias("hash"), (start + i).alias("place"))
            for i, line in enumerate(run)
        ]
        lengths = range(1, rule.min_lines + 1)
        return F.coalesce(
            *(
                F.when(
                    rule.is_long_enough(run[:n]), F.array_min(F.array(*candidates[:n]))
                )
                for n in lengths
            )
        )

    # Windows that select the same line are consecutive, so comparing adjacent entries removes all duplicates.
    def deduplicate_adjacent(selected: Column) -> Column:
        return F.filter(
            selected,
            lambda entry, i: ~entry["place"].eqNullSafe(
                F.get(selected, i - 1)["place"]
            ),
        )

    return let(
        F.array_compact(F.transform(lines, select_window_min)), deduplicate_adjacent
    )


def _expand_candidate_runs(lines: Column, positions: Column, rule: RunRule) -> Column:
    """Return the `hash`, `first` and `last` line of each qualifying run that contains one of the `positions`."""

    def build_candidate(
        position: Column, lines_before: int, lines_after: int
    ) -> Column:
        run = [
            F.get(lines, position + offset)
            for offset in range(-lines_before, lines_after + 1)
        ]
        run_hash = F.xxhash64(*(line["hash"] for line in run))
        candidate = F.struct(
            run_hash.alias("hash"),
            run[0]["number"].alias("first"),
            run[-1]["number"].alias("last"),
        )
        return F.when(rule.is_long_enough(run), candidate)

    # Always allow two-line runs, so that blank lines between repeated lines are covered.
    max_length = max(rule.min_lines, 2)
    extents = [
        (before, after)
        for before in range(max_length)
        for after in range(max_length - before)
    ]
    candidates = F.transform(
        positions,
        lambda pos: F.array(*(build_candidate(pos, *extent) for extent in extents)),
    )
    return F.array_compact(F.flatten(candidates))


def _collapse_to_runs(numbers: Column) -> Column:
    run_starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    run_ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        removed_indices = F.flatten(
            F.transform(runs, lambda run: F.sequence(run["first"], run["last"]))
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.transform(retained_indices, lambda i: F.get(lines, i))

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
