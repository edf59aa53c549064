"""Regex span extraction and overlap handling in pure Spark SQL.

A span has the `row` of its document, a `start` and an exclusive `end`, counted in code points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hourvane.functions.columns import any_of, let
from hourvane.llm.corpus import sanitized_text
from hourvane.sources.scratch import materialize


@dataclass(frozen=True)
class SpanPattern:
    """The regex and validation check for one kind of span.

    Matches of a `strict` pattern that pass its `check` are base findings, which need no further
    evidence. `clues` is a substring prefilter: every match contains one of them, so texts
    containing none are skipped.

    Patterns must run in linear time and constant stack space: use possessive quantifiers on
    repeated groups, and guard a leading run with a lookbehind so that it is tried only from its
    first character.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = isnotnull
    strict: bool = False
    clues: Sequence[str] = ("",)


def find_spans(
    docs: DataFrame, patterns: Sequence[SpanPattern], context_chars: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return all (`row`, `doc_id`) pairs and each pattern's leftmost non-overlapping matches.

    A match is a span with `kind`, `match`, `valid`, `base`, and the context `before` and `after`
    it, truncated at the pattern's adjacent matches. The texts are read once and never shuffled.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    extracted = array(
        *(_extract_matches(col("text"), p, context_chars) for p in patterns)
    )
    rows = materialize(
        texts.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            extracted.alias("found"),
        ),
        "matches",
    )
    # Spark returns matches and gaps but no offsets, so derive those from a running sum of lengths.
    running_window = Window.partitionBy("row", "shape").orderBy("number")
    matches = (
        rows.select("row", posexplode("found").alias("shape", "found"))
        .select("row", "shape", posexplode("found").alias("number", "found"))
        .select("row", "shape", "number", "found.*")
        .withColumn("end", F.sum(col("gap") + length("match")).over(running_window))
        .withColumn("start", col("end") - length("match"))
        .drop("shape", "number", "gap")
    )
    return rows.select("row", "doc_id"), materialize(matches, "spans")


def exclude_base_overlaps(spans: DataFrame) -> DataFrame:
    """Drop `base` findings and any spans that overlap them."""
    asc_window = Window.partitionBy("row").orderBy("start")
    desc_window = Window.partitionBy("row").orderBy(desc("start"))
    prev_base_end = F.max(when(col("base"), col("end"))).over(asc_window)
    next_base_start = F.min(when(col("base"), col("start"))).over(desc_window)
    overlaps_base = (prev_base_end > col("start")) | (next_base_start < col("end"))
    return (
        spans.withColumn("free", ~overlaps_base.eqNullSafe(True))
        .filter("free")
        .drop("free")
    )


def collect_spans(
    rows: DataFrame, spans: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each row's `doc_id` and `spans`, an array sorted by `order_by`.

    Each element is a struct of all span columns except `row`.
    """
    span = struct(*(name for name in spans.columns if name != "row"))
    sorted_spans = sort_array(
        collect_list(struct(struct(*order_by), span.alias("span")))
    )
    spans_by_row = spans.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    return rows.join(spans_by_row, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def kind_index(kinds: Sequence[str]) -> Column:
    """Return the zero-based index of a span's `kind` in `kinds`."""
    return array_position(lit(list(kinds)), col("kind")).cast("int") - 1


def _extract_matches(
    text: Column, span_pattern: SpanPattern, context_chars: int
) -> Column:
    def build_struct(match: Column, before: Column, after: Column) -> Column:
        return struct(
            lit(span_pattern.kind).alias("kind"),
            match.alias("match"),
            span_pattern.check(match).alias("valid"),
            (lit(span_pattern.strict) & span_pattern.check(match)).alias("base"),
            length(before).alias("gap"),
            right(before, lit(context_chars)).alias("before"),
            left(after, lit(context_chars)).alias("after"),
        )

    def add_context(matches: Column) -> Column:
        def zip_with_gaps(gaps: Column) -> Column:
            return transform(
                matches, lambda match, i: build_struct(match, gaps[i], gaps[i + 1])
            )

        return when(
            size(matches) > 0, let(split(text, span_pattern.pattern), zip_with_gaps)
        )

    passes_prefilter = any_of(
        text.contains(substring) for substring in span_pattern.clues
    )
    matches = regexp_extract_all(text, lit(span_pattern.pattern), 0)
    return when(passes_prefilter, let(matches, add_context))
