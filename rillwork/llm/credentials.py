"""Finding secrets in texts, and linking the parts of credentials that give access only together.

Some patterns are telling enough to be reported wherever they occur. Others, such as a user name, a short
password or a URL, are *weak*: they are reported only near a complementary part in the same scope. A secret
complements an identifier or an endpoint, and the other way round.

Only DataFrame functions are used. Texts are read once, and only the positions of matches are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.documents import document_key
from rillwork.operators.basics import join_skew_aware, with_columns_no_pushdown
from rillwork.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
DEFAULT_LINK_DISTANCE = 256
# A scope ends at a blank line or before a section heading such as `[production]`.
DEFAULT_SCOPE_BREAK = r"\n[\x20\t\r]*+(?=\n|\[[\w\x20.-]{1,64}\][\x20\t\r]*+\n)"

_MARK, _MARK_STAND_IN = "\x00", "\x01"


@dataclass(frozen=True)
class DetectionRule:
    """The leftmost non-overlapping matches of a Java `pattern`, which must not match the empty string.

    A match is `strong` if its `group` has at least `min_length` characters; otherwise it is a weak one
    named `weak`. Either name may be None, which drops those matches. Texts that contain none of the
    `hints` are not searched, so every match must contain one.
    """

    role: str
    pattern: str
    strong: str | None = None
    weak: str | None = None
    group: int = 0
    min_length: int = 0
    hints: Sequence[str] = ("",)

    def name_of(self, match: Column) -> Column:
        if self.strong and self.min_length:
            is_long = (
                F.length(F.regexp_extract(match, self.pattern, self.group))
                >= self.min_length
            )
            return F.when(is_long, F.lit(self.strong)).otherwise(F.lit(self.weak))
        return F.lit(self.strong or self.weak).cast("string")


def _assignment_pattern(names: str, value: str = r"[A-Za-z0-9+/_.=-]+") -> str:
    return rf"""(?i)({names})["']?\x20*[:=]\x20*["']?({value})"""


# How secrets, access identifiers and endpoints look in configuration files and code.
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_LOOSE_SECRET_NAMES = r"(?<![a-z])(?:pwd|pass|passphrase|pin|key|auth)"
_IDENTIFIER_NAMES = r"(?<![a-z])(?:user(?:_?name)?|login|uid|account(?:_?s?id)?|(?:client|app|tenant|key)_?id)"
_HOST_NAMES = r"(?<![a-z])(?:host(?:_?name)?|server|endpoint)"
_URL_PATTERN = r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]{1,15}+://[^\s"'<>]+"""
_URL_LOGIN_PATTERN = r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"
_MIXED_CASE_KEY_PATTERN = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{30})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]++=*"
_ASSIGNMENT_OPERATORS = (":", "=")

DEFAULT_DETECTION_RULES = (
    DetectionRule(
        SECRET,
        _assignment_pattern(_SECRET_NAMES),
        "assign",
        "short_assign",
        group=2,
        min_length=8,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(IDENTIFIER, "AKIA[A-Z0-9]{12,}", "access", hints=["AKIA"]),
    DetectionRule(SECRET, "[0-9a-f]{32,}", "hex"),
    DetectionRule(
        SECRET,
        _assignment_pattern(_LOOSE_SECRET_NAMES),
        weak="loose_assign",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(SECRET, _MIXED_CASE_KEY_PATTERN, weak="key"),
    DetectionRule(SECRET, _URL_LOGIN_PATTERN, weak="url_login", hints=["://"]),
    DetectionRule(
        IDENTIFIER, "ASIA[A-Z0-9]{16}", weak="temporary_access", hints=["ASIA"]
    ),
    DetectionRule(
        IDENTIFIER,
        _assignment_pattern(_IDENTIFIER_NAMES, r"[\w.@+-]+"),
        weak="identifier",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        ENDPOINT,
        _assignment_pattern(_HOST_NAMES, r"[\w.-]++(?!://)(?::[0-9]+)?"),
        weak="host",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(ENDPOINT, _URL_PATTERN, weak="url", hints=["://"]),
)


def find_secrets(
    docs: DataFrame,
    kinds: Sequence[DetectionRule] = DEFAULT_DETECTION_RULES,
    reach: int = DEFAULT_LINK_DISTANCE,
    scope_break: str = DEFAULT_SCOPE_BREAK,
) -> DataFrame:
    """Per row only `doc_id` and `spans`, which is empty if nothing was found.

    A span has its `kind`, `start` and exclusive `end` in code points, `role`, `strong`, and `linked`: whether
    a complementary part of the same scope lies within `reach` characters. Weak spans are always linked.
    Spans are ordered by start, then as `kinds` lists them; those of different kinds may overlap.
    """
    if reach < 1:
        raise ValueError(f"the reach must be positive, not {reach}")
    # Marking a match needs a character that the text does not hold.
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(_MARK), F.lit(_MARK_STAND_IN))
    texts = with_columns_no_pushdown(
        docs.select(document_key().alias("key"), "text"), text=text
    )
    matched = with_columns_no_pushdown(
        texts,
        matches=F.concat(
            *(_split_by_matches(kind, no) for no, kind in enumerate(kinds))
        ),
    )
    breaks = _split_by_matches(DetectionRule("break", scope_break), len(kinds))
    with_breaks = F.when(F.size("matches") > 1, F.concat("matches", breaks)).otherwise(
        F.col("matches")
    )
    scanned = materialize(
        matched.select("key", with_breaks.alias("matches")), "secret-matches"
    )

    parts = materialize(
        _locate_matches(scanned.where(F.size("matches") > 0).distinct(), kinds),
        "secret-parts",
    )
    reported = _link_nearby_matches(parts, reach).where(
        F.col("strong") | F.col("linked")
    )
    span = F.struct("kind", "start", "end", "role", "strong", "linked").alias("span")
    ordered = F.sort_array(F.collect_list(F.struct("start", "kind_no", span)))
    found = reported.groupBy("key").agg(ordered["span"].alias("spans"))
    per_row = join_skew_aware(scanned.select("key"), found, ["key"], "left")
    return per_row.select(
        F.col("key.id").alias("doc_id"), F.coalesce("spans", F.array()).alias("spans")
    )


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _split_by_matches(kind: DetectionRule, kind_no: int) -> Column:
    """The pieces into which a kind's matches cut `text`, as `length` and, for a match, `kind`; none without a match.

    No function returns the positions of all matches, but they are running sums of these lengths.
    """

    def describe(piece: Column, place: Column) -> Column:
        name = F.when(place % 2 == 1, kind.name_of(piece))
        fields = {
            "kind_no": F.lit(kind_no),
            "place": place,
            "length": F.length(piece),
            "kind": name,
        }
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    pieces = F.split(F.regexp_replace("text", kind.pattern, f"{_MARK}$0{_MARK}"), _MARK)
    is_hinted = F.array_contains(
        F.array(*(F.col("text").contains(hint) for hint in kind.hints)), True
    )
    return F.when(
        is_hinted & F.col("text").rlike(kind.pattern), F.transform(pieces, describe)
    ).otherwise(F.array())


def _locate_matches(scanned: DataFrame, kinds: Sequence[DetectionRule]) -> DataFrame:
    """A row per match, with its `start`, `end`, `scope`, `role` and whether it is `strong`."""
    pieces = scanned.select("key", F.inline("matches")).repartition("key")
    end = F.sum("length").over(Window.partitionBy("key", "kind_no").orderBy("place"))
    matches = pieces.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    breaks_before = F.count_if(F.col("kind_no") == len(kinds)).over(
        Window.partitionBy("key").orderBy("start")
    )
    scoped = (
        matches.where(F.col("place") % 2 == 1)
        .withColumn("scope", breaks_before)
        .where(F.isnotnull("kind"))
    )
    role = F.get(F.lit([kind.role for kind in kinds]), "kind_no")
    strong = F.col("kind").isin([kind.strong for kind in kinds if kind.strong])
    return scoped.withColumns({"role": role, "strong": strong}).drop("place", "length")


def _link_nearby_matches(parts: DataFrame, reach: int) -> DataFrame:
    """Add `linked` by an interval join of each part, widened by `reach`, with the complementary parts of its scope.

    Intervals meet in bins of `reach` characters. A widened part covers an end of every bin that it enters, so
    the hull of a bin's parts tells whether it meets one of them. Each bin therefore joins as a single row.
    """

    def in_bins(first: Column, last: Column) -> DataFrame:
        return parts.withColumn(
            "bin", F.explode(F.sequence(F.floor(first / reach), F.floor(last / reach)))
        )

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    cell = ["key", "scope", "bin", "of_secrets"]
    offers = in_bins(start, end).withColumn("of_secrets", is_secret)
    hulls = offers.groupBy(*cell).agg(
        F.min("start").alias("hull_start"), F.max("end").alias("hull_end")
    )
    wants = in_bins(start - reach, end + reach).withColumn("of_secrets", ~is_secret)
    meets = (F.col("hull_start") <= end + reach) & (F.col("hull_end") >= start - reach)
    return (
        wants.join(hulls, cell, "left")
        .groupBy(*parts.columns)
        .agg((F.count_if(meets) > 0).alias("linked"))
    )
