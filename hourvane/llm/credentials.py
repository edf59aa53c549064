"""Credential scanning based on the co-occurrence of related credential parts.

On its own, a short password, random-looking token, username or server address is just noise. These
weak candidates are reported only if a complementary part occurs anywhere in the same scope: a
secret requires an identifier or an endpoint, and vice versa. A scope is a paragraph or a section of
a configuration file. Everything runs in Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, length, regexp_extract

from hourvane.functions.columns import all_of
from hourvane.llm.spans import (
    SpanPattern,
    collect_spans,
    kind_index,
    exclude_base_overlaps,
    find_spans,
)

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"

# Key names used for each credential part in configuration files and connection strings.
_SECRET_NAMES = (
    r"pass(?:word|wd|phrase)?|pwd|pin|secret|token|auth|(?:access|account|private)?key"
)
_IDENTIFIER_NAMES = (
    r"user(?:_?name|_?id)?|uid|login|(?:account|app|client|key|tenant)[_-]?s?id"
)
_ENDPOINT_NAMES = r"host(?:_?name)?|server|endpoint|data\x20source"


def _build_setting_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"(?i)(?<![a-z0-9])(?:{key_pattern}){_ASSIGNMENT_OPERATOR}{value_pattern}"


def _has_mixed_case_and_digit(token: Column) -> Column:
    return all_of(token.rlike(char_class) for char_class in ("[a-z]", "[A-Z]", "[0-9]"))


def _is_service_url(url: Column) -> Column:
    """Check whether a URL has a non-HTTP(S) scheme, userinfo, a port or a service hostname."""
    return url.rlike(
        r"(?i)^(?!https?:)|://[^/]*[@:]|://(?:[^/]*[.-])?(?:api|auth|db|s3|vault)[.-]"
    )


_SECRET_KINDS = ("assign", "hex", "phrase", "random", "userinfo")
_SPAN_PATTERNS = (
    SpanPattern(
        "assign",
        _ASSIGNMENT,
        lambda match: length(regexp_extract(match, _ASSIGNMENT, 2)) >= 6,
        strict=True,
        clues=":=",
    ),
    SpanPattern("access", r"AKIA[A-Z0-9]{16,}", strict=True, clues=["AKIA"]),
    SpanPattern("hex", r"[0-9a-f]{24,}", strict=True),
    SpanPattern(
        "phrase",
        _build_setting_pattern(_SECRET_NAMES, r"""[^\s"',;&<{$*][^\s"',;&]{2,}"""),
        clues=":=",
    ),
    SpanPattern(
        "random",
        r"(?<![\w+/.-])[A-Za-z0-9][\w+/-]{19,}+={0,2}",
        _has_mixed_case_and_digit,
    ),
    SpanPattern("userinfo", r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)", clues=["://"]),
    SpanPattern(
        "identifier",
        _build_setting_pattern(_IDENTIFIER_NAMES, r"[\w@.+-]{2,}"),
        clues=":=",
    ),
    SpanPattern("identifier", r"ASIA[A-Z0-9]{16,}", clues=["ASIA"]),
    SpanPattern(
        "endpoint",
        _build_setting_pattern(_ENDPOINT_NAMES, r"[\w.-]{2,}+(?!://)(?::[0-9]+)?"),
        clues=":=",
    ),
    SpanPattern(
        "endpoint",
        r"""(?<![\w+])[\w+]++://[^\s"'<>]+""",
        _is_service_url,
        clues=["://"],
    ),
)
_BOUNDARY = SpanPattern(
    "boundary", r"\n[\t\r\x20]*+(?:\[[^\]\n]++\]|---)?[\t\r\x20]*+(?=\n)"
)

KINDS = tuple(dict.fromkeys(pattern.kind for pattern in _SPAN_PATTERNS))
BASE_KINDS = tuple(pattern.kind for pattern in _SPAN_PATTERNS if pattern.strict)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`, `base`) for each input row.

    Base spans are assignments of six or more characters to a sensitive key, cloud access key ids
    and long hex strings. Weak candidates are included if they overlap no base span and have a
    complementary part anywhere in their scope. Spans are sorted by start, then kind. Null and empty
    texts have no spans.
    """
    rows, matches = find_spans(docs, [*_SPAN_PATTERNS, _BOUNDARY])
    is_boundary = col("kind") == _BOUNDARY.kind
    scope = count_if(is_boundary).over(Window.partitionBy("row").orderBy("start"))
    candidates = (
        matches.filter("valid")
        .select("row", "kind", "start", "end", "base")
        .withColumn("scope", scope)
        .filter(~is_boundary)
        .withColumn("secret", col("kind").isin(*_SECRET_KINDS))
    )
    complements = candidates.select("row", "scope", (~col("secret")).alias("secret"))
    confirmed = exclude_base_overlaps(candidates).join(
        complements, ["row", "scope", "secret"], "semi"
    )
    findings = candidates.filter("base").unionByName(confirmed).drop("scope", "secret")
    return collect_spans(rows, findings, ["start", kind_index(KINDS)])
