"""Small-batch writes with atomic commits and idempotency tokens."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    isnull,
    last,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hourvane.functions.numbers import floor_div
from hourvane.operators.bundles import BUNDLE_COLUMN, Step, id_bundle, apply_by_bundle
from hourvane.operators.landing import has_valid_key
from hourvane.operators.normalize import (
    ARRIVAL_ORDER,
    unpack_responses,
    filter_valid_rows,
)
from hourvane.operators.ordering import BLOCK_SIZE, first_per_key, with_row_number
from hourvane.operators.readings import with_time_labels
from hourvane.operators.skew import skew_join
from hourvane.schemas import LONG, SITE_KEY, TEXT, ZONE
from hourvane.session import run_concurrently
from hourvane.sources.datasets import publish
from hourvane.sources.keyed_table import KeyedTable
from hourvane.sources.scratch import materialize

BATCH_ROWS = 25

TOKEN_LEDGER_SCHEMA = {"token": TEXT, "load_id": LONG, "digest": LONG}

# Columns that must match row by row for one batch to count as a replay of another.
BATCH_CONTENT_COLUMNS = (ZONE, *SITE_KEY, "dt", "temp")

# Identifies one load attempt, whose readings are batched together.
_ATTEMPT_KEY = ["load_id", "job_id"]

# A response holds about 24 hourly rows, so this many responses fill a default-sized block.
_RESPONSES_PER_BLOCK = BLOCK_SIZE // 24


def assign_batches(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    batch_rows: int = BATCH_ROWS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Split each key's ordered rows into consecutive batches with a zero-based `batch_index`."""
    numbered = with_row_number(rows, key, order, "batch_index", block_size)
    return numbered.withColumn(
        "batch_index", expr(f"int(batch_index div {batch_rows})")
    )


def _assign_bundled_batches(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], batch_rows: int
) -> DataFrame:
    """Assign batches like `assign_batches` without a shuffle; no key may span several bundles."""
    row_index = (
        row_number().over(Window.partitionBy(BUNDLE_COLUMN, *key).orderBy(*order)) - 1
    )
    return rows.withColumn("batch_index", floor_div(row_index, batch_rows).cast("int"))


def land_atomically(
    responses: DataFrame,
    table: KeyedTable,
    cancelled_path: str,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Write each run's rows in successive atomic batches and return the batch outcomes.

    Rows of committed batches are appended to the table; all others are written to `cancelled_path`
    with their batch's outcome as `reason`.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        return first_per_key(
            rows,
            [BUNDLE_COLUMN, "run_id", *SITE_KEY, ZONE, "dt", "temp"],
            ARRIVAL_ORDER,
        )

    def batch_regular_runs(rows: DataFrame) -> DataFrame:
        return _assign_bundled_batches(
            deduplicate(rows), ["run_id"], ARRIVAL_ORDER, batch_rows
        )

    def batch_skewed_runs(rows: DataFrame) -> DataFrame:
        deduped = materialize(deduplicate(rows), "distinct")
        return assign_batches(
            deduped, ["run_id"], ARRIVAL_ORDER, batch_rows, _RESPONSES_PER_BLOCK
        )

    elements = materialize(
        filter_valid_rows(unpack_responses(responses, ["run_id"])), "elements"
    )
    batched = apply_by_bundle(
        elements.dropna(subset="run_id"),
        xxhash64("run_id"),
        batch_regular_runs,
        batch_skewed_runs,
    )
    rows = materialize(with_time_labels(batched), "batched")
    batch_key = ["run_id", "batch_index"]
    outcomes = resolve_batch_outcomes(
        rows, batch_key, table.key, table.read_periods_of(rows)
    )
    reasons = outcomes.select(*batch_key, col("outcome").alias("reason"))
    resolved_rows = materialize(rows.join(reasons, batch_key), "decided")
    is_committed = col("reason") == "committed"
    run_concurrently(
        table.spark,
        lambda: table.append(resolved_rows.filter(is_committed)),
        lambda: publish(resolved_rows.filter(~is_committed), cancelled_path),
    )
    return outcomes


def resolve_batch_outcomes(
    rows: DataFrame, batch_key: Sequence[str], key: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Return each batch's `n_rows` and `outcome`, as if applied sequentially in `batch_key` order.

    The outcome is the first that applies of 'bad_key', 'repeated_key', 'conflict' (with an existing
    key or an earlier committed batch) and 'committed'. A cancelled batch does not block later ones,
    so outcomes depend on each other. They are resolved in parallel passes, most of them in the
    first. Each later pass reads only the pending batches and resolves at least the first two in
    every dependency chain.
    """
    batched = rows.withColumn("batch", struct(*batch_key))
    conflicts = (
        batched.join(existing, list(key), "left_semi").select("batch").distinct()
    )
    keys = collect_list(struct(*key))
    outcome = when(~bool_and(has_valid_key(rows, key)), "bad_key").when(
        size(array_distinct(keys)) < count("*"), "repeated_key"
    )
    batches = (
        batched.groupBy("batch")
        .agg(keys.alias("keys"), outcome.alias("outcome"))
        .join(conflicts.withColumn("blocked", lit("conflict")), "batch", "left")
        .select("batch", "keys", coalesce("outcome", "blocked").alias("outcome"))
    )
    resolved_dfs = []
    while True:
        batches = materialize(batches, "batches")
        resolved_dfs.append(batches.filter(col("outcome").isNotNull()))
        pending = batches.filter(col("outcome").isNull()).drop("outcome")
        if pending.isEmpty():
            break
        batches = _commit_unblocked_batches(pending)
    all_batches = reduce(DataFrame.unionByName, resolved_dfs)
    return all_batches.select("batch.*", size("keys").alias("n_rows"), "outcome")


def _commit_unblocked_batches(pending: DataFrame) -> DataFrame:
    """Commit each batch that is the earliest for all its keys, and cancel conflicting batches."""
    pending_keys = pending.select(
        "batch", size("keys").alias("n_keys"), explode("keys").alias("key")
    )
    earliest_per_key = pending_keys.groupBy("key").agg(
        F.min(struct("batch", "n_keys")).alias("first")
    )
    committed_keys = (
        earliest_per_key.groupBy("first")
        .agg(collect_list("key").alias("keys"))
        .filter(size("keys") == col("first.n_keys"))
        .select(col("first.batch").alias("winner"), explode("keys").alias("key"))
    )
    is_committed = bool_or(col("batch") == col("winner"))
    outcome = when(is_committed, "committed").when(~is_committed, "conflict")
    by_batch = pending_keys.join(committed_keys, "key", "left").groupBy("batch")
    return by_batch.agg(collect_list("key").alias("keys"), outcome.alias("outcome"))


def load_with_tokens(
    readings: DataFrame,
    table: KeyedTable,
    ledger: KeyedTable,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Apply each batch token `<job id>_<batch index>` once, and return every batch's `outcome`.

    A token is owned by the load recorded in the ledger, or otherwise by the earliest load that
    contains it. That batch is 'applied'. Another batch with the token is 'replayed' if its content
    matches and a 'mismatch' if not, which indicates a reused job id; neither has any effect. Rows
    are written before their tokens, so a rerun recovers from a failure between the two writes.

    The load's token and reading id ranges are pushed down to the two scans for file skipping.
    """
    # xxhash64 skips nulls, so hash the null flags as well to capture their positions.
    content_hash = xxhash64(
        *BATCH_CONTENT_COLUMNS, *[isnull(name) for name in BATCH_CONTENT_COLUMNS]
    )
    hashed = readings.select(
        "reading_id", "load_id", "job_id", content_hash.alias("content")
    )

    def make_digest_step(batch_fn: Callable[..., DataFrame]) -> Step:
        return lambda rows: _compute_batch_digests(
            batch_fn(rows.distinct(), _ATTEMPT_KEY, ["reading_id"], batch_rows)
        )

    digests = apply_by_bundle(
        hashed.dropna(subset=_ATTEMPT_KEY),
        xxhash64(*_ATTEMPT_KEY),
        make_digest_step(_assign_bundled_batches),
        make_digest_step(assign_batches),
    )
    batches = materialize(digests, "batches")
    last_id = F.max("last_reading_id")
    bounds = batches.agg(
        F.min("token"), F.max("token"), F.min("first_reading_id"), last_id
    ).first()
    existing_tokens = ledger.read().filter(col("token").between(*bounds[:2]))
    existing_readings = table.read().filter(col("reading_id").between(*bounds[2:]))
    candidates = batches.select(
        *TOKEN_LEDGER_SCHEMA, lit(1).alias("seniority")
    ).unionByName(
        existing_tokens.join(batches, "token", "left_semi").withColumn(
            "seniority", lit(0)
        )
    )
    token_owners = first_per_key(
        candidates, ["token"], ["seniority", "load_id"]
    ).select("token", struct("load_id", "digest").alias("holder"))
    outcome = (
        when(col("digest") != col("holder.digest"), "mismatch")
        .when(col("load_id") == col("holder.load_id"), "applied")
        .otherwise("replayed")
    )
    resolved = skew_join(batches, token_owners, ["token"]).withColumn(
        "outcome", outcome
    )
    outcomes = materialize(resolved.select(*batches.columns, "outcome"), "tokens")

    table.append(_get_applied_readings(readings, outcomes, existing_readings))
    ledger.append(
        outcomes.filter(col("outcome") == "applied").join(
            existing_tokens, "token", "left_anti"
        )
    )
    return outcomes.drop("digest", "job_id", "last_reading_id", "bundles")


def _compute_batch_digests(rows: DataFrame) -> DataFrame:
    """Return each batch's reading id range, id bundles and 64-bit digest of its ordered content."""
    sorted_members = sort_array(collect_list(struct("reading_id", "content")))
    return (
        rows.groupBy(BUNDLE_COLUMN, *_ATTEMPT_KEY, "batch_index")
        .agg(sorted_members.alias("members"))
        .select(
            BUNDLE_COLUMN,
            *_ATTEMPT_KEY,
            concat_ws("_", "job_id", "batch_index").alias("token"),
            "batch_index",
            size("members").alias("n_rows"),
            col("members")[0]["reading_id"].alias("first_reading_id"),
            array_max("members.reading_id").alias("last_reading_id"),
            array_distinct(transform("members.reading_id", id_bundle)).alias("bundles"),
            xxhash64("members.content").alias("digest"),
        )
    )


def _get_applied_readings(
    readings: DataFrame, outcomes: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return deduplicated readings of applied batches with their `token`, excluding `existing`.

    Each batch emits one header row per id bundle that it spans. When sorted by id, an attempt's
    readings follow their batch's header, so its token can be forward-filled.
    """
    token = when(col("outcome") == "applied", col("token")).alias("token")
    headers = outcomes.select(
        *_ATTEMPT_KEY,
        col("first_reading_id").alias("reading_id"),
        struct(token).alias("header"),
        explode("bundles").alias(BUNDLE_COLUMN),
    )
    existing_ids = existing.select("reading_id", lit(True).alias("is_stored"))
    combined = (
        readings.unionByName(existing_ids, allowMissingColumns=True)
        .withColumn(BUNDLE_COLUMN, id_bundle("reading_id"))
        .unionByName(headers, allowMissingColumns=True)
        .withColumn("is_reading", col("header").isNull())
    )

    def assign_tokens(rows: DataFrame) -> DataFrame:
        order = ["reading_id", "is_reading"]
        deduped = first_per_key(rows, [BUNDLE_COLUMN, *order], [desc("is_stored")])
        window = Window.partitionBy(BUNDLE_COLUMN, *_ATTEMPT_KEY).orderBy(*order)
        header = last("header", True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        new_rows = deduped.filter(col("is_stored").isNull()).withColumn(
            "token", header["token"]
        )
        return new_rows.filter(col("is_reading") & col("token").isNotNull())

    return apply_by_bundle(combined, col(BUNDLE_COLUMN), assign_tokens)
