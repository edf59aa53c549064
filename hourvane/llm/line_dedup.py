"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Lines are compared as word sequences, and are ordered by document id and then by position. Exact
duplicates are found by digest. The first occurrence of each line goes to the deletion-neighbourhood
join, unless blocking rules it out: k edits leave one of k + 1 long word segments intact, so a line
that shares no such blocking key with a different line has no neighbour and needs no deletion
variants. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from hourvane.functions.columns import let
from hourvane.llm.corpus import document_key, sanitized_text
from hourvane.llm.deletion_join import find_earliest_neighbours
from hourvane.operators.key_filter import split_by_bloom_filter
from hourvane.operators.ordering import deduplicate_by_id, first_per_key
from hourvane.sources.scratch import materialize

MAX_EDITS = 1
# One word can be most of a short line: "Yes." is a single edit from "No." but is not a duplicate.
SHORT_LINE_WORDS = 4
SHORT_LINE_EDIT_SHARE = 0.25

_LINE_KEY = ["document", "line"]


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int | None = None
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus.

    For each input row, returns `doc_id`, the remaining `text`, `n_lines` and the zero-based numbers
    of the removed lines. `exact_lines` have the same words as an earlier line. `near_lines` are
    within `max_edits` word edits of an earlier line, whether or not that line is kept.

    Lines of every length are compared, but in a line of up to `SHORT_LINE_WORDS` words, the edited
    words may account for at most `SHORT_LINE_EDIT_SHARE` of the word characters. If `min_words` is
    given, both lines must have at least that many words instead.

    Blank lines are always kept, and a null text becomes an empty string. Duplicate rows count as
    one document and get the same result. Different texts with the same id are ordered by hash.
    """
    long_line_words = SHORT_LINE_WORDS + 1 if min_words is None else min_words
    if not 0 <= max_edits < long_line_words:
        raise ValueError(
            f"max_edits must be at least 0 and less than {long_line_words}"
        )
    texts = docs.select(
        document_key(sanitized_text()).alias("document"), sanitized_text().alias("text")
    )
    lines = materialize(
        texts.select("document", posexplode(split(_collapse_whitespace("text"), "\n")))
        .select("document", col("pos").alias("line"), trim("col").alias("words"))
        .filter(col("words") != "")
        .select(
            *_LINE_KEY,
            unhex(md5("words")).alias("digest"),
            _blocking_keys(col("words"), max_edits, min_words or 1).alias("anchors"),
        ),
        "lines",
    )
    exact_duplicates = materialize(
        _find_exact_duplicate_lines(lines), "repeats"
    ).withColumn("exact", lit(True))
    near_duplicates = _find_near_duplicate_lines(
        texts, _find_candidate_lines(lines), max_edits, long_line_words
    )
    near_duplicates = materialize(near_duplicates, "near-repeats").withColumn(
        "exact", lit(False)
    )
    return _remove_lines(texts, exact_duplicates.unionByName(near_duplicates))


def _collapse_whitespace(text: Column | str) -> Column:
    return regexp_replace(text, r"[\x20\t\x0B\f\r](?:[\x20\t\x0B\f\r]+|(?<!\x20))", " ")


def _blocking_keys(line: Column, max_edits: int, min_words: int) -> Column:
    """Hash word segments so that any two long enough lines within `max_edits` share a hash.

    Each line yields `max_edits` segments from the start and one from the end. The j-th segment may
    be shifted by up to j words. Segment length is a power of two that depends on the shorter line,
    so every length a matching line could use is tried. Lines with too few words to segment use each
    word as a segment.
    """

    def take_last_words(text: Column, count: Column) -> Column:
        return call_function("substring_index", text, lit(" "), -count)

    def hash_segments(length: Column) -> Column:
        prefixes = [
            call_function(
                "substring_index", line, lit(" "), (index + 1) * length + shift
            )
            for index in range(max_edits)
            for shift in range(-index, index + 1)
        ]
        return array(
            *(xxhash64(take_last_words(text, length)) for text in (*prefixes, line))
        )

    def segment_length(num_words: Column) -> Column:
        max_length = greatest(floor(num_words / (max_edits + 1)), lit(1))
        return call_function("shiftleft", lit(1), F.length(F.bin(max_length)) - 1)

    def build_keys(num_words: Column) -> Column:
        neighbour_sizes = sequence(
            greatest(num_words - max_edits, lit(min_words)), num_words
        )
        lengths = array_distinct(transform(neighbour_sizes, segment_length))
        return when(num_words >= min_words, flatten(transform(lengths, hash_segments)))

    return let(
        octet_length(line) - octet_length(replace(line, lit(" "))) + 1, build_keys
    )


def _find_exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the keys of lines that exactly duplicate an earlier line."""
    line_key = struct(*_LINE_KEY)
    duplicate_digests = materialize(
        lines.groupBy("digest")
        .agg(F.min(line_key).alias("first"), F.count("*").alias("times"))
        .filter(col("times") > 1),
        "repeated-lines",
    )
    return (
        lines.join(duplicate_digests, "digest")
        .filter(line_key != col("first"))
        .select(*_LINE_KEY)
    )


def _find_candidate_lines(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each line that shares a blocking key with a different line.

    Each gets an `id` that increases in corpus order.
    """
    exploded = lines.select(*_LINE_KEY, "digest", explode("anchors").alias("anchor"))
    line_hash = xxhash64("digest")
    is_shared = (F.min(line_hash) < F.max(line_hash)).alias("shared")
    shared_keys = materialize(
        exploded.groupBy("anchor").agg(is_shared).filter("shared"), "anchors"
    )
    first_occurrences = first_per_key(
        exploded.join(shared_keys, "anchor", "semi"), ["digest"], _LINE_KEY
    )
    sorted_lines = first_occurrences.select(*_LINE_KEY).orderBy(*_LINE_KEY)
    return materialize(
        sorted_lines.withColumn("id", monotonically_increasing_id()), "candidates"
    )


def _max_edit_chars(words: Column, long_line_words: int) -> Column:
    """Return the maximum total number of characters allowed in a line's edited words."""
    max_fraction = when(size(words) < long_line_words, SHORT_LINE_EDIT_SHARE).otherwise(
        1.0
    )
    return floor(max_fraction * F.length(array_join(words, "")))


def _find_near_duplicate_lines(
    texts: DataFrame, candidates: DataFrame, max_edits: int, long_line_words: int
) -> DataFrame:
    """Return the keys of candidate lines within `max_edits` of an earlier candidate."""

    def extract_candidates(all_lines: Column) -> Column:
        def tokenize_line(candidate: Column) -> Column:
            words = split(trim(_collapse_whitespace(all_lines[candidate["line"]])), " ")
            return struct(candidate["id"].alias("id"), words.alias("words"))

        return transform("wanted", tokenize_line)

    # Most texts contain no candidate lines, and a Bloom filter keeps them out of the shuffle.
    key = xxhash64("document")
    _, candidate_texts = split_by_bloom_filter(
        texts, key, candidates.select(key.alias("key")).distinct()
    )
    candidate_lines = collect_list(struct("id", "line")).alias("wanted")
    by_document = candidates.groupBy("document").agg(candidate_lines)
    matched_texts = deduplicate_by_id(candidate_texts, "document").join(
        by_document, "document"
    )
    sequences = materialize(
        matched_texts.select(inline(let(split("text", "\n"), extract_candidates))),
        "sequences",
    )
    max_edit_chars = _max_edit_chars(col("words"), long_line_words)
    neighbours = find_earliest_neighbours(sequences, max_edits, max_edit_chars)
    return candidates.join(neighbours, "id").select(*_LINE_KEY)


def _remove_lines(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Rebuild each text without the lines listed in `duplicates`."""
    is_exact, line = col("exact"), col("line")
    duplicate_cols = {
        "exact_lines": when(is_exact, line),
        "near_lines": when(~is_exact, line),
    }
    by_document = duplicates.groupBy("document").agg(
        *(
            sort_array(collect_set(line_numbers)).alias(name)
            for name, line_numbers in duplicate_cols.items()
        )
    )
    lines = col("lines")
    empty_array = array().cast("array<int>")
    retained_indexes = array_except(
        sequence(lit(0), size(lines) - 1), concat(*duplicate_cols)
    )
    return (
        texts.join(by_document, "document", "left")
        .withColumns({name: coalesce(name, empty_array) for name in duplicate_cols})
        .withColumn("lines", split("text", "\n"))
        .select(
            "document.doc_id",
            array_join(
                transform(retained_indexes, lambda index: lines[index]), "\n"
            ).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            *duplicate_cols,
        )
    )
