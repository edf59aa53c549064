"""Mix sources to target weights using Pareto order sampling.

A source whose target is 2.3 times its size contributes two guaranteed copies of each document, plus
a sample for the remaining 0.3. Every document has its own inclusion probability. Documents are
ranked by random odds divided by inclusion odds, and a fixed quota of the lowest ranks is selected
(Rosén, "On sampling with probability proportional to size", 1997).

Targets are in words and document lengths are long-tailed, so sampling is stratified by length. Each
stratum's quota is a whole number of documents, and its rounding error in words carries over to the
next shorter stratum.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hourvane.llm.corpus import WORD_PATTERN, group_key, document_key, sanitized_text
from hourvane.operators.ordering import deduplicate_by_id, with_row_number
from hourvane.operators.skew import skew_join
from hourvane.sources.scratch import materialize

MAX_COPIES = 3

_STRATUM_KEY = ["group", "length_class"]
_CLASSES_PER_DOUBLING = 4
_RANK_BINS = 1 << 14


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = materialize(
        sources.withColumn("place", monotonically_increasing_id()), "sources"
    )
    weight = lit(list(cycle))[(col("number") % len(cycle)).cast("int")]
    return with_row_number(indexed, [], ["place"], "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Callable[[Column], Column] = log1p,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    For each input row, returns `doc_id`, `size`, `source_size`, `target`, `chance`, `copies` and
    `taken`.

    Sizes are in words. The budget, `budget_share` of all words, is split across sources by
    `weights` (`source`, `weight`). Each target is capped at `max_copies` times the source's size,
    and the excess is redistributed to the other sources. Sources without a weight and texts without
    words contribute nothing.

    Within a source, the inclusion probability `chance` increases with `priority(size)`, which must
    be non-negative; the default favours full documents over fragments. The random draw depends only
    on `seed` and the row.
    """
    _, sample = _sample(docs, weights, budget_share, max_copies, priority, seed)
    copies = col("certain") + col("drawn").cast("long")
    return sample.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "chance",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Callable[[Column], Column] = log1p,
    seed: int = 0,
) -> DataFrame:
    """Return each full input row as many times as `plan_mix` specifies for the same arguments.

    The sample reduces to one cutoff per source and length class: the lowest rejected rank. Each row
    recomputes its rank and compares it to the cutoff, so the texts are joined with one row per
    source instead of one per document. Spark broadcasts that table if it is small enough, which
    avoids shuffling the texts.
    """
    sources, sample = _sample(docs, weights, budget_share, max_copies, priority, seed)
    is_eligible = col("rank").isNotNull()
    sort_key = struct("rank", "key")
    rejected = sample.filter(is_eligible & ~col("drawn"))
    cutoffs = materialize(
        rejected.groupBy(*_STRATUM_KEY).agg(F.min(sort_key).alias("limit")), "limits"
    )
    cutoff_map = map_from_entries(collect_list(struct("length_class", "limit")))
    source_cutoffs = cutoffs.groupBy("group").agg(cutoff_map.alias("limits"))
    sampling_rules = materialize(sources.join(source_cutoffs, "group", "left"), "rules")

    rows = docs.select(struct("*").alias("row"), *_sampling_columns())
    is_below_cutoff = coalesce(
        sort_key < try_element_at("limits", "length_class"), lit(True)
    )
    copies = col("certain").cast("int") + (is_eligible & is_below_cutoff).cast("int")
    mixed = _with_ranks(rows, sampling_rules, priority, seed).select(
        inline(array_repeat("row", copies))
    )

    # Exact duplicate rows have the same rank, so a cutoff can fall within a group of ties.
    tied_keys = sample.filter("drawn").join(
        cutoffs.select("limit.key"), "key", "left_semi"
    )
    tied_keys = materialize(tied_keys.select("key"), "ties")
    if tied_keys.isEmpty():
        return mixed
    tied_docs = deduplicate_by_id(rows.join(tied_keys, "key", "left_semi"), "key")
    return mixed.union(skew_join(tied_keys, tied_docs, ["key"]).select("row.*"))


def _sampling_columns() -> list[Column]:
    return [
        document_key(group_key("source"), sanitized_text()).alias("key"),
        group_key("source").alias("group"),
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
    ]


def _sample(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    priority: Callable[[Column], Column],
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the per-source targets, and the per-row sampling columns with a `drawn` flag."""
    doc_sizes = materialize(docs.select(*_sampling_columns()), "sizes")
    prioritised = doc_sizes.withColumn("priority", priority(col("size")))
    sources = _compute_source_targets(prioritised, weights, budget_share, max_copies)
    ranked = materialize(_with_ranks(doc_sizes, sources, priority, seed), "ranks")
    return sources, _mark_sampled_rows(ranked, _compute_stratum_quotas(ranked))


def _with_ranks(
    docs: DataFrame, sources: DataFrame, priority: Callable[[Column], Column], seed: int
) -> DataFrame:
    """Add `certain` (guaranteed copies), `chance`, `rank` and `length_class` to each row."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rate = when(col("size") > 0, rate).otherwise(0.0)
    return (
        docs.join(sources, "group")
        .withColumn("priority", priority(col("size")))
        .withColumns(
            {"certain": floor(rate), "chance": _inclusion_probability(rate % 1)}
        )
        .withColumn("rank", _pareto_rank(seed))
        .withColumn(
            "length_class", floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING)
        )
        .drop("priority", "mean_priority", "top_priority")
    )


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    mean_priority = try_divide(F.sum(col("priority") * col("size")), F.sum("size"))
    source_stats = docs.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        mean_priority.alias("mean_priority"),
        F.max("priority").alias("top_priority"),
    )
    source_weights = weights.groupBy(group_key("source").alias("group")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(source_stats.join(source_weights, "group", "left"), "sources")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = (col("source_size") * max_copies).cast("double")

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _inclusion_probability(fraction: Column) -> Column:
    """Return inclusion probabilities that sample `fraction` of a source's words in expectation.

    They are proportional to priority, or flattened just enough to cap the highest at one.
    """
    mean = col("mean_priority")
    slope = least(
        try_divide(fraction, mean),
        try_divide(1 - fraction, F.abs(col("top_priority") - mean)),
    )
    probability = fraction + coalesce(slope * (col("priority") - mean), lit(0.0))
    # The mean's last digits depend on summation order, so round to keep the sample deterministic.
    return F.round(probability, 9)


def _pareto_rank(seed: int) -> Column:
    """Return the ratio q of random odds to inclusion odds, mapped to [0, 1] as q / (1 + q)."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2**52
    q_numerator = uniform * (1 - col("chance"))
    q_denominator = (1 - uniform) * col("chance")
    return when(col("chance") > 0, q_numerator / (q_numerator + q_denominator))


def _compute_stratum_quotas(ranked: DataFrame) -> DataFrame:
    """Compute each stratum's document `quota`, which is independent of the random draws."""
    strata = (
        ranked.filter(col("chance") > 0)
        .groupBy(*_STRATUM_KEY)
        .agg(
            count("*").alias("members"),
            F.sum("chance").alias("documents"),
            F.sum(col("chance") * col("size")).alias("words"),
        )
    )

    def allocate_quota(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["words"]
        mean_size = stratum["words"] / stratum["documents"]
        rounded_count = F.round(F.round(target_words / mean_size, 6)).cast("long")
        quota = least(stratum["members"], greatest(rounded_count, lit(0)))
        entry = struct(
            stratum["length_class"].alias("length_class"), quota.alias("quota")
        )
        quotas = array_append(acc["quotas"], entry)
        return struct(
            (target_words - quota * mean_size).alias("owed"), quotas.alias("quotas")
        )

    empty_quotas = array().cast("array<struct<length_class: long, quota: long>>")
    length_classes = collect_list(
        struct("length_class", "members", "documents", "words")
    )
    initial_state = struct(lit(0.0).alias("owed"), empty_quotas.alias("quotas"))
    by_source = strata.groupBy("group").agg(
        sort_array(length_classes, asc=False).alias("classes")
    )
    return by_source.select(
        "group", inline(aggregate("classes", initial_state, allocate_quota)["quotas"])
    )


def _mark_sampled_rows(ranked: DataFrame, quotas: DataFrame) -> DataFrame:
    """Mark the `quota` lowest-ranked rows in each stratum as `drawn`.

    A histogram of ranks locates the bin where the quota is reached, so only that bin is sorted.
    """
    binned = ranked.withColumn("bin", floor(col("rank") * _RANK_BINS))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("bin")
    ) - col("count")
    boundary_bins = materialize(
        binned.filter(col("bin").isNotNull())
        .groupBy(*_STRATUM_KEY, "bin")
        .count()
        .join(quotas, _STRATUM_KEY)
        .withColumn("open", col("quota") - preceding_count)
        .filter(col("open").between(1, col("count")))
        .select(*_STRATUM_KEY, col("bin").alias("last_bin"), "open"),
        "cuts",
    )
    non_boundary_rows = (
        binned.join(boundary_bins, _STRATUM_KEY, "left")
        .filter(~(col("bin") == col("last_bin")).eqNullSafe(True))
        .withColumn("drawn", (col("bin") < col("last_bin")).eqNullSafe(True))
    )
    boundary_rows = binned.join(
        boundary_bins.withColumn("bin", col("last_bin")), [*_STRATUM_KEY, "bin"]
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_STRATUM_KEY, "bin").orderBy("rank", "key")
    )
    return non_boundary_rows.unionByName(
        boundary_rows.withColumn("drawn", row_number <= col("open"))
    )
