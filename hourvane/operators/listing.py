"""Batch path lookups against an object store listing.

Prefix and substring matches are rewritten as equi-joins by exploding each object key into the
substrings that a request could match. This avoids a cross join of requests and objects per bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count,
    count_if,
    element_at,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from hourvane.operators.skew import skew_join
from hourvane.sources.datasets import SUCCESS_MARKER

SCHEME = "store://"

_URL_PATTERN = rf"(?s)\A{SCHEME}([^/]+)/(.*)\z"
_MARKER_SUFFIX = f"/{SUCCESS_MARKER}"
_PREFIX_KEY = ["bucket_name", "prefix"]
_FOLDER_KEY = ["bucket_name", "folder"]
_DIRECT_MATCH_THRESHOLD = 32


def committed_datasets(objects: DataFrame) -> DataFrame:
    """Return each folder that has a success marker, with the count and size of its data files.

    Files at any depth are included unless their name starts with '_' or '.'. `n_newer` counts the
    files modified after the marker was written.
    """
    key = col("object_key")
    markers = objects.filter(key.endswith(_MARKER_SUFFIX)).select(
        "bucket_name",
        _parent_folder(key).alias("folder"),
        col("modified_at").alias("marked_at"),
    )
    is_data_file = ~substring(substring_index(key, "/", -1), 1, 1).isin("", "_", ".")
    files = _explode_ancestor_folders(objects.filter(is_data_file))
    dataset_entries = files.join(markers, _FOLDER_KEY).unionByName(
        markers, allowMissingColumns=True
    )
    totals = dataset_entries.groupBy(*_FOLDER_KEY).agg(
        count("size_bytes").alias("n_files"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
        count_if(col("modified_at") > col("marked_at")).alias("n_newer"),
    )
    return totals.withColumn("folder", left("folder", length("folder") - 1))


def build_inventory(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Report whether each URL is a file or committed dataset, with object totals for its prefix."""
    parsed = requests.select(
        "request_id",
        _extract_url_part(1, "bucket_name"),
        _extract_url_part(2, "prefix"),
    )
    key, prefix = col("object_key"), col("prefix")
    prefix_stats = (
        _explode_candidate_prefixes(objects, parsed)
        .groupBy(*_PREFIX_KEY)
        .agg(
            F.max(when(key == prefix, col("size_bytes"))).alias("file_size"),
            bool_or(key == concat(prefix, lit(_MARKER_SUFFIX))).alias("dataset_exists"),
            count("*").alias("n_objects"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    return skew_join(parsed, prefix_stats, _PREFIX_KEY, "left").select(
        "request_id",
        col("file_size").isNotNull().alias("file_exists"),
        col("file_size").alias("size_bytes"),
        coalesce("dataset_exists", lit(False)).alias("dataset_exists"),
        coalesce("n_objects", lit(0)).alias("n_objects"),
        coalesce("total_bytes", lit(0)).alias("total_bytes"),
    )


def resolve_wildcards(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve each URL with a '*' to its first matching object, or to '' if there is none.

    An object matches if its key starts with the segments before the first '*', and contains both
    the id after the last '*-' and the URL's last segment. A URL without '*' resolves to itself.
    """
    is_pattern = coalesce(col("url").contains("*"), lit(False))
    segments = split("key", "/")
    id_segment = try_element_at(F.filter(segments, lambda s: s.contains("*-")), lit(-1))
    parsed = requests.filter(is_pattern).select(
        "request_id", _extract_url_part(1, "bucket_name"), _extract_url_part(2, "key")
    )
    patterns = parsed.select(
        "request_id",
        "bucket_name",
        regexp_replace("key", r"(?s)(\A|/)[^/*]*\*.*", "").alias("prefix"),
        coalesce(substr(id_segment, lit(3)), lit("")).alias("fragment"),
        element_at(segments, -1).alias("file_name"),
    )
    matches = _explode_candidate_prefixes(
        objects.select("bucket_name", "object_key"), patterns
    )
    matches = _match_substrings(matches, patterns, _PREFIX_KEY, "fragment")
    matches = _match_substrings(
        matches, patterns, [*_PREFIX_KEY, "fragment"], "file_name"
    )
    join_key = [*_PREFIX_KEY, "fragment", "file_name"]
    first_matches = matches.groupBy(*join_key).agg(
        F.min("object_key").alias("object_key")
    )
    url = concat(lit(SCHEME), "bucket_name", lit("/"), "object_key")
    resolved = skew_join(patterns, first_matches, join_key, "left").select(
        "request_id", coalesce(url, lit("")).alias("resolved_url")
    )
    return resolved.union(requests.filter(~is_pattern).select("request_id", "url"))


def _explode_candidate_prefixes(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Explode each object into one row per `prefix` of its key that could match a request.

    Each ancestor folder is joined to the lengths of the requested prefixes that end directly in it.
    That set is bounded by the length of a path segment and is empty for most folders.
    """
    prefix_lengths = requests.groupBy(
        "bucket_name", _parent_folder(col("prefix")).alias("folder")
    ).agg(collect_set(length("prefix")).alias("lengths"))
    return (
        skew_join(_explode_ancestor_folders(objects), prefix_lengths, _FOLDER_KEY)
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("object_key"))
        .withColumn("prefix", left("object_key", "length"))
        .filter(~substr("prefix", length("folder") + 1).contains("/"))
        .select(*objects.columns, "prefix")
    )


def _match_substrings(
    objects: DataFrame, patterns: DataFrame, group_key: list[str], term_column: str
) -> DataFrame:
    """Join each object to the search terms in its group's patterns that its key contains.

    If a group has few terms of a given length, each is checked against the key directly. If it has
    many, the key is exploded into all its substrings of that length instead. Either way, the work
    per object is bounded regardless of the number of patterns.
    """
    join_key = [*group_key, term_column]
    terms = patterns.select(*join_key).distinct()
    length_window = Window.partitionBy(*group_key, "length").orderBy(term_column)
    terms_by_length = (
        terms.withColumn("length", length(term_column))
        .withColumn("rank", row_number().over(length_window))
        .filter(col("rank") <= _DIRECT_MATCH_THRESHOLD + 1)
        .groupBy(*group_key, "length")
        .agg(collect_list(term_column).alias("texts"))
    )
    starts = sequence(lit(1), length("object_key"))
    substrings = transform(starts, lambda start: substr("object_key", start, "length"))
    candidate_terms = when(
        size("texts") <= _DIRECT_MATCH_THRESHOLD, col("texts")
    ).otherwise(substrings)
    candidates = (
        skew_join(objects, terms_by_length, group_key)
        .select(*objects.columns, explode(candidate_terms).alias(term_column))
        .filter(contains("object_key", term_column))
    )
    return skew_join(candidates, terms, join_key, "left_semi")


def _extract_url_part(group: int, name: str) -> Column:
    return when(
        col("url").rlike(_URL_PATTERN), regexp_extract("url", _URL_PATTERN, group)
    ).alias(name)


def _parent_folder(key: Column) -> Column:
    """Return the key up to and including its last slash, or '' at the bucket root."""
    return regexp_extract(key, r"(?s)\A.*/", 0)


def _explode_ancestor_folders(objects: DataFrame) -> DataFrame:
    """Explode each object into one row per ancestor `folder`, including the bucket root ('')."""
    max_depth = size(split("object_key", "/")) - 1
    path = call_function("substring_index", "object_key", lit("/"), "depth")
    folder = when(col("depth") == 0, "").otherwise(concat(path, lit("/")))
    exploded = objects.withColumn("depth", explode(sequence(lit(0), max_depth)))
    return exploded.withColumn("folder", folder).drop("depth")
