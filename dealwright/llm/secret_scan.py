"""Detect and redact credentials by correlating their parts, using only DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Some patterns are
specific enough to be reported on their own. The others are weak: a user name, a host or a
random-looking string is usually harmless, and is reported only if another match corroborates it. A
secret corroborates an identifier or an endpoint, and vice versa, if both are in the same scope (a
paragraph) and at most ``reach`` characters apart.

Matches are correlated once per distinct text, and only their positions are shuffled.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.bloom import bloom_left_join
from dealwright.llm.spans import replace_spans, merge_spans, unpack_with_text
from dealwright.llm.tables import (
    fingerprint,
    materialize_compressed,
    stored_alone,
    row_as_struct,
)
from dealwright.primitives.frames import attach

MAX_MATCH_DISTANCE = 256
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """A Java regex, matched left to right without overlap. It must never match an empty string.

    ``role`` is ``identifier``, ``secret`` or ``endpoint``. A match whose ``group`` has fewer than
    ``min_length`` characters is dropped, but still consumes its input.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", "[0-9a-f]{24,}"),
    CredentialPattern(
        "random_key",
        "secret",
        rf"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{32}})(?={_KEY_CHAR_PATTERN}*[0-9])"
        rf"(?={_KEY_CHAR_PATTERN}*[a-z])(?={_KEY_CHAR_PATTERN}*[A-Z]){_KEY_CHAR_PATTERN}+={{0,2}}",
        weak=True,
    ),
    CredentialPattern(
        "passphrase",
        "secret",
        rf"""(?i)p(?<![a-z]p)(?:wd|assphrase|ass){_ASSIGNMENT_PATTERN}[^\s"';,]{{4,}}""",
        weak=True,
    ),
    CredentialPattern(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|client_?id|account_?(?:sid|name))"
        rf"{_ASSIGNMENT_PATTERN}[a-z0-9_.@-]{{3,}}",
        weak=True,
    ),
    CredentialPattern("session_access", "identifier", "ASIA[A-Z0-9]{16,}", weak=True),
    CredentialPattern(
        "endpoint",
        "endpoint",
        r"(?i)(?<![a-z])(?:(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|s3)://"
        rf"""|https?://api\.|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})[^\s"';,]{{3,}}""",
        weak=True,
    ),
)

# A blank line ends a scope.
_SCOPE_END = CredentialPattern("scope_end", "scope_end", r"\n[\x20\t\r]*\n")


def scan_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_MATCH_DISTANCE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``weak``) per input row.

    A span covers a full match, in zero-based code point offsets with an exclusive end. Spans are
    sorted by start, then by order in ``parts``. Null or empty text has no spans. Each row's result
    depends only on its own text, even if its id is null or duplicated.
    """
    keyed = docs.select("doc_id", fingerprint("text").alias("key"))
    with_spans = attach(keyed, _find_secret_spans(docs, parts, reach), "key")
    return with_spans.select("doc_id", *alias_columns(spans="coalesce(spans, array())"))


def redact_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_MATCH_DISTANCE,
) -> DataFrame:
    """Merge the detected spans and replace each with a placeholder, keeping all rows and columns."""
    keyed = docs.select(row_as_struct(), fingerprint("text").alias("key"))
    with_spans = bloom_left_join(keyed, _find_secret_spans(docs, parts, reach), "key")
    # UTF-32 uses four bytes per code point, so slicing need not scan the preceding characters.
    utf32_text = F.encode("row.text", "UTF-32")
    replacement = PLACEHOLDER.encode("utf-32-be")
    redacted_bytes = replace_spans(
        utf32_text, merge_spans(F.col("spans")), replacement, unit=4
    )
    # Decoding strips one byte order mark, so prepend one to preserve any the text starts with.
    redacted = F.decode(F.concat(F.lit(BOM_UTF32_BE), redacted_bytes), "UTF-32")
    return unpack_with_text(
        with_spans, F.when(F.isnull("spans"), F.col("row.text")).otherwise(redacted)
    )


@stored_alone
def _find_secret_spans(
    docs: DataFrame, parts: Sequence[CredentialPattern], reach: int
) -> DataFrame:
    """Return ``key`` and ``spans`` for each text with at least one reported match."""
    if reach < 1:
        raise ValueError("The reach must be at least one character")
    candidates = materialize_compressed(_locate_candidates(docs, parts))
    reported = candidates.filter("NOT weak").unionByName(
        _find_corroborated_matches(candidates, reach)
    )
    sorted_matches = "sort_array(collect_list(struct(start, rank, end, kind, weak)))"
    spans = f"transform({sorted_matches}, s -> struct(s.kind, s.start, s.end, s.weak))"
    return reported.groupBy("key").agg(*alias_columns(spans=spans))


def _locate_candidates(
    docs: DataFrame, parts: Sequence[CredentialPattern]
) -> DataFrame:
    """Return every candidate match with its offsets and scope index."""
    # Weak identifiers and endpoints require a secret, so only the other patterns scan every text.
    prefilters = [
        F.col("text").rlike(p.pattern)
        for p in parts
        if p.role == "secret" or not p.weak
    ]
    matches = [
        _extract_matches(rank, part) for rank, part in enumerate([*parts, _SCOPE_END])
    ]
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    pattern_window = (
        Window.partitionBy("key", "rank").orderBy("number").rowsBetween(*running_frame)
    )
    text_window = (
        Window.partitionBy("key").orderBy("start", "rank").rowsBetween(*running_frame)
    )
    return (
        docs.select("text")
        .filter(reduce(or_, prefilters, F.lit(False)))
        .select(fingerprint("text").alias("key"), F.concat(*matches).alias("matches"))
        .select("key", F.inline_outer("matches"))
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(pattern_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope", F.count_if(F.col("role") == _SCOPE_END.role).over(text_window)
        )
        .filter(F.col("accepted") & (F.col("role") != _SCOPE_END.role))
        .select("key", "scope", "rank", "kind", "role", "weak", "start", "end")
    )


def _extract_matches(rank: int, part: CredentialPattern) -> Column:
    """Extract matches with their preceding gaps; a running sum of gap and length gives offsets."""
    pattern = F.lit(part.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    entries = F.arrays_zip(
        matches.alias("match"),
        (
            F.regexp_extract_all("text", pattern, part.group) if part.group else matches
        ).alias("value"),
        F.split("text", pattern).alias("gap"),
    )

    def build_match_struct(entry: Column, index: Column) -> Column:
        fields = alias_columns(
            rank=F.lit(rank),
            kind=F.lit(part.kind),
            role=F.lit(part.role),
            weak=F.lit(part.weak),
            number=index,
            gap=F.length(entry["gap"]),
            length=F.length(entry["match"]),
            accepted=F.length(entry["value"]) >= part.min_length,
        )
        return F.struct(*fields)

    return F.transform(
        F.filter(entries, lambda entry: entry["match"].isNotNull()), build_match_struct
    )


def _find_corroborated_matches(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches corroborated within ``reach``, using a binned range join.

    Matches of one kind do not overlap, so the number of matches per bin is bounded.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = f"sequence((start - {margin}) DIV {reach}, (end + {margin}) DIV {reach})"
        return df.withColumn("bin", F.explode(F.expr(bins)))

    join_condition = F.expr(
        "own.key = other.key AND own.scope = other.scope AND own.bin = other.bin"
        " AND (own.role = 'secret') != (other.role = 'secret')"
        f" AND greatest(other.start - own.end, own.start - other.end) BETWEEN 0 AND {reach}"
    )
    weak = explode_bins(candidates.filter("weak"), reach).alias("own")
    return (
        weak.join(explode_bins(candidates, 0).alias("other"), join_condition, "semi")
        .drop("bin")
        .distinct()
    )
