"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Names that collide with the operators' temporary columns, plus some that need escaping.
CLASHING_COLUMNS = [
    "key",
    "_key",
    "_KEY_",
    "_right__key__",
    "_found",
    "_record",
    "_place",
    "_mark",
    "_lines",
    "a.b",
    "c`d",
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate text from a skewed vocabulary in which a few words are common and most are rare."""
    rng = random.Random(str(seed))
    return " ".join(f"w{int(5000 ** rng.random())}" for _ in range(num_words))


def edge_case_docs() -> list[Doc]:
    """Return documents with null, empty, very long or non-ASCII text, duplicate rows and IDs, and extreme IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n \n"),
        (
            -4,
            "\n".join(generate_text(("long", line_no), 12) for line_no in range(6000)),
        ),
        (-5, "x" * 50_000),
        (-6, "Ünï çödé 😀 K İ 漢字\x00▁ no break"),
        (-7, generate_text("twice", 70)),
        (-7, generate_text("twice", 70)),
        (-8, generate_text("one text", 60)),
        (-8, generate_text("another text", 60)),
        (None, generate_text("no id", 60)),
        (None, generate_text("twice", 70)),
        (None, None),
        (2**63 - 1, "one"),
    ]


def frame(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return spark.createDataFrame(list(docs), "doc_id bigint, text string").coalesce(3)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows of `df` unchanged, but fail each task's first attempt after it has emitted its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS}).withColumn(
        "tags", F.expr("map('k', 1)")
    )


def assert_clashing_columns_preserved(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual_counts = Counter(map(_format_value, actual))
    expected_counts = Counter(map(_format_value, expected))
    assert (
        [row[:300] for row in actual_counts - expected_counts]
        == [row[:300] for row in expected_counts - actual_counts]
        == []
    )


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the physical plan of `df` whose schema includes `column`."""

    def count_shuffles(node) -> int:
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        return shuffles_column + sum(
            count_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_shuffles(df._jdf.queryExecution().executedPlan().initialPlan())


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _format_value(value: object) -> str:
    return (
        f"[{', '.join(map(_format_value, value))}]"
        if isinstance(value, list | tuple)
        else repr(value)
    )
