"""Running balances in which a step is refused if it would take the balance below zero.

Up to an account's first refusal its balance is a plain running sum, so window functions compute
those steps, which for most accounts means all of them. After that, each refusal depends on the
earlier ones, and only those steps are processed sequentially in Python.

A hot account, with too many steps for one task, is split into slices. Running sums again give the
opening balances up to the slice containing its first refusal. The later slices are simulated in
parallel from estimated opening balances. Each simulation also reports how far its opening balance
could vary without changing any decision. Scanning the results in order then validates most
estimates and refines the rest for another iteration. The first unvalidated slice always gets its
exact opening balance, so the loop converges to exactly the sequential result. An estimation error
propagates one slice per iteration, until refusals cancel it out.
"""

import logging
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DecimalType

from tillbook.functions.money import TOTAL_TYPE
from tillbook.operators.joins import is_in_ids, skew_join
from tillbook.operators.slicing import SLICE_COLUMN, split_hot_groups
from tillbook.sources.workspace import materialize

log = logging.getLogger(__name__)

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CENTS_TYPE = DecimalType(36, 0)
_SLICE_KEYS = ["account_id", SLICE_COLUMN]
_INTERNAL_COLUMNS = ["opening", "change", "guarded", SLICE_COLUMN]

# Number of steps applied at once when none is refused. Their sum always fits in 64 bits.
_SEGMENT_SIZE = 32

_PACKED_SLICE_SCHEMA = f"account_id long, {SLICE_COLUMN} int, opening decimal(36), changes binary, guards binary"

# The same steps are refused for any opening balance at most ``slack`` below, or less than
# ``shortfall`` above, the simulated one (``tried``). Null means unbounded.
_SIMULATION_SCHEMA = pa.schema(
    [("account_id", pa.int64()), (SLICE_COLUMN, pa.int32()), ("proven", pa.bool_())]
    + [
        (name, pa.decimal128(_CENTS_TYPE.precision))
        for name in ("opening", "tried", "closing", "net_change", "slack", "shortfall")
    ]
)


def compute_guarded_balances(
    steps: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Apply each account's steps in ``seq`` order and add ``refused`` and ``balance_after``.

    ``steps`` has ``account_id``, a unique ``seq`` and three columns dropped from the output: the
    account's ``opening`` balance, the step's signed ``change``, and whether it is ``guarded``. A
    guarded step that would leave a negative balance is refused and has no effect. A null balance
    or change never causes a refusal and leaves the balance null. Other columns pass through.
    """
    steps = steps.withColumns(
        {
            "opening": (col("opening") * 100).cast(_CENTS_TYPE),
            "change": (col("change") * 100).cast("long"),
            "guarded": col("guarded").eqNullSafe(True),
        }
    )
    regular_df, hot_df = split_hot_groups(steps, ["account_id"], ["seq"], census)
    runs = regular_df.withColumn(SLICE_COLUMN, lit(0))
    if hot_df is not None:
        runs = runs.unionByName(
            _join_opening_balances(hot_df, _compute_slice_openings(hot_df))
        )

    # The first overdraft is always refused. A null balance stays null regardless of earlier steps.
    is_overdraft = expr("guarded AND (opening + moved < 0) <=> true")
    running_df = _add_running_change(runs).withColumn("refused", is_overdraft)
    prior_overdrafts = count_if("refused").over(_running_window()) - col(
        "refused"
    ).cast("int")
    flagged_df = materialize(
        running_df.withColumn("overdrafts_before", prior_overdrafts)
    )
    needs_replay = expr("(refused OR overdrafts_before > 0) AND moved IS NOT NULL")
    sorted_df = (
        flagged_df.where(needs_replay)
        .repartition(*_SLICE_KEYS)
        .sortWithinPartitions(*_SLICE_KEYS, "seq")
    )
    return (
        flagged_df.where(~needs_replay)
        .union(sorted_df.mapInArrow(_apply_overdraft_guard, flagged_df.schema))
        .withColumn(
            "balance_after",
            expr("(opening + moved)::decimal(36) * 0.01").cast(TOTAL_TYPE),
        )
        .drop(*_INTERNAL_COLUMNS, "moved", "overdrafts_before")
    )


def _running_window() -> WindowSpec:
    return (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _add_running_change(runs: DataFrame) -> DataFrame:
    """Add ``moved``, each slice's running sum ignoring refusals; null from the first null change."""
    has_no_nulls = bool_and(isnotnull("change")).over(_running_window())
    running_change = F.sum(col("change").cast(DecimalType(18, 0))).over(
        _running_window()
    )
    return runs.withColumn("moved", when(has_no_nulls, running_change))


def _join_opening_balances(slices_df: DataFrame, openings_df: DataFrame) -> DataFrame:
    """Inner join slices to ``openings_df``, replacing their opening balances."""
    lookup_df = openings_df.select(*_SLICE_KEYS, "opening")
    return skew_join(
        slices_df.drop("opening"), lookup_df, _SLICE_KEYS, match_nulls=True
    )


def _compute_slice_openings(hot_df: DataFrame) -> DataFrame:
    """Compute the exact opening balance of every slice of the hot accounts.

    Each slice to simulate is first sorted and packed into one row, so that iterations don't
    shuffle individual steps.
    """
    num_partitions = (hot_df.agg(F.max(SLICE_COLUMN)).first()[0] or 0) + 1
    steps = hot_df.select("account_id", "seq", *_INTERNAL_COLUMNS)
    estimates_df = materialize(
        _estimate_slice_openings(steps.repartition(num_partitions, *_SLICE_KEYS))
    )
    pending_df, validated_df = estimates_df.where("contested"), None
    pending_steps_df = _join_opening_balances(steps, pending_df).repartition(
        num_partitions, *_SLICE_KEYS
    )
    packed_df = materialize(
        pending_steps_df.groupBy(*_SLICE_KEYS).applyInArrow(
            _pack_slice, _PACKED_SLICE_SCHEMA
        )
    )
    while pending_ids := [
        slice_id for (slice_id,) in pending_df.select(SLICE_COLUMN).distinct().collect()
    ]:
        inputs_df = _join_opening_balances(
            packed_df.where(is_in_ids(SLICE_COLUMN, pending_ids)), pending_df
        )
        results_df = inputs_df.mapInArrow(
            _simulate_slices, from_arrow_schema(_SIMULATION_SCHEMA)
        )
        if validated_df is not None:
            results_df = results_df.unionByName(validated_df)
        log.info(
            "trying opening balances for %d slices of hot accounts", len(pending_ids)
        )
        propagated_df = materialize(
            results_df.groupBy("account_id").applyInArrow(
                _propagate_balance, results_df.schema
            )
        )
        pending_df, validated_df = propagated_df.where(
            "NOT proven"
        ), propagated_df.where("proven")
    exact_df = estimates_df.where("NOT contested").drop("contested")
    return (
        exact_df
        if validated_df is None
        else exact_df.union(validated_df.select(exact_df.columns))
    )


def _estimate_slice_openings(steps: DataFrame) -> DataFrame:
    """Return each slice's ``opening``, which is an estimate from the first ``contested`` slice on."""
    account_window = Window.partitionBy("account_id").orderBy(SLICE_COLUMN)
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    has_no_nulls = count_if("has_null").over(preceding_window) == 0
    running_opening = col("opening") + zeroifnull(
        F.sum("net_change").over(preceding_window)
    )
    overdraft_opening = when(col("opening") + col("dip") < 0, col("opening"))
    first_overdraft_opening = first(overdraft_opening, ignorenulls=True).over(
        account_window
    )
    return (
        _add_running_change(steps)
        .groupBy(*_SLICE_KEYS, "opening")
        .agg(
            max_by("moved", "seq").alias("net_change"),
            bool_or(isnull("change")).alias("has_null"),
            expr("min(moved) FILTER (WHERE guarded)").alias("dip"),
        )
        .withColumn("opening", when(has_no_nulls, running_opening).cast(_CENTS_TYPE))
        .select(
            *_SLICE_KEYS,
            coalesce(first_overdraft_opening, "opening").alias("opening"),
            first_overdraft_opening.isNotNull().alias("contested"),
        )
    )


def _pack_slice(steps: pa.Table) -> pa.Table:
    """Serialize a slice's sorted steps into one row.

    If any change is null the closing balance is null too, so the steps are omitted.
    """
    sorted_steps = steps.sort_by("seq")
    packed = sorted_steps.select([*_SLICE_KEYS, "opening"]).slice(0, 1)
    for source_col, packed_col in (("change", "changes"), ("guarded", "guards")):
        values = (
            None
            if sorted_steps["change"].null_count
            else sorted_steps[source_col].to_numpy().tobytes()
        )
        packed = packed.append_column(packed_col, pa.array([values], pa.binary()))
    return packed


def _simulate_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [row | _simulate_slice(row) for row in batch.to_pylist()],
            _SIMULATION_SCHEMA,
        )


def _simulate_slice(packed: dict) -> dict:
    """Simulate one packed slice from its estimated opening balance."""
    if packed["opening"] is None or packed["changes"] is None:
        return {"tried": packed["opening"]}
    changes = np.frombuffer(packed["changes"], np.int64)
    guards = np.frombuffer(packed["guards"], bool)
    bounds = np.append(np.arange(0, len(changes), _SEGMENT_SIZE), len(changes))
    refused, balances = _refusals(changes, guards, bounds, {0: int(packed["opening"])})
    attempted_change = _segmented_cumsum(changes * ~refused, bounds) + changes * refused
    attempted_balances = (
        np.repeat(np.array(balances[:-1], object), np.diff(bounds)) + attempted_change
    )
    return {
        "tried": packed["opening"],
        "closing": balances[-1],
        "net_change": sum(np.add.reduceat(changes, bounds[:-1]).tolist()),
        "slack": min(attempted_balances[guards & ~refused], default=None),
        "shortfall": min(-attempted_balances[refused], default=None),
    }


def _propagate_balance(table: pa.Table) -> pa.Table:
    """Propagate one account's balance across its slices and flag the simulations valid for it."""
    results = table.sort_by(SLICE_COLUMN).to_pylist()
    balance = results[0]["tried"]
    for result in results:
        result.update(opening=balance, proven=True)
        closing = result["closing"]
        slack = result["slack"]
        shortfall = result["shortfall"]
        if balance is None or closing is None:
            balance = None
            continue
        delta = balance - result["tried"]
        if (slack is None or delta >= -slack) and (
            shortfall is None or delta < shortfall
        ):
            balance = closing + delta
            continue
        # From here on the balance is an estimate: if a slice exhausts its funds, assume it closes
        # independently of its opening balance; otherwise it accepts every step.
        result["proven"] = False
        depleted_closing = closing - slack if shortfall is None else closing
        balance = max(depleted_closing, balance + result["net_change"])
    return pa.Table.from_pylist(results, _SIMULATION_SCHEMA)


def _apply_overdraft_guard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Recompute ``refused``, ``opening`` and ``moved`` for sorted steps from the first overdraft on.

    The current balance is the only state kept between batches.
    """
    balance = None
    for batch in batches:
        changes, guards = (
            batch[name].to_numpy(False) for name in ("change", "guarded")
        )
        start_indices = np.flatnonzero(batch["overdrafts_before"].to_numpy() == 0)
        start_values = (
            batch[name].take(start_indices).to_pylist()
            for name in ("opening", "moved", "change")
        )
        start_balances = (
            int(opening) + int(moved) - change
            for opening, moved, change in zip(*start_values)
        )
        bounds = np.union1d(
            start_indices, [*range(0, len(batch), _SEGMENT_SIZE), len(batch)]
        )
        openings = {0: balance} | dict(zip(start_indices.tolist(), start_balances))
        refused, (*balances, balance) = _refusals(changes, guards, bounds, openings)
        segment_ids = np.repeat(np.arange(len(balances)), np.diff(bounds))
        updated_columns = {
            "refused": pa.array(refused),
            "opening": pa.array(balances, batch["opening"].type).take(segment_ids),
            "moved": pa.array(_segmented_cumsum(changes * ~refused, bounds)).cast(
                batch["moved"].type
            ),
        }
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | updated_columns
        )


def _refusals(
    changes: np.ndarray,
    guards: np.ndarray,
    bounds: np.ndarray,
    openings: dict[int, int],
) -> tuple[np.ndarray, list[int]]:
    """Return a mask of refused steps, and the balance before each segment and after the last.

    ``openings`` maps each index where an account starts to its balance. A segment in which no
    guarded step overdraws is applied at once; only the others are processed step by step.
    """
    running_change = _segmented_cumsum(changes, bounds)
    segment_mins = np.minimum.reduceat(
        np.where(guards, running_change, np.iinfo(np.int64).max), bounds[:-1]
    )
    refused = np.zeros(len(changes), bool)
    balances = []
    balance = 0
    amounts = changes.data
    is_guarded = guards.data
    is_refused = refused.data
    for (start, end), segment_min in zip(
        pairwise(bounds.tolist()), segment_mins.tolist()
    ):
        balance = openings.get(start, balance)
        balances.append(balance)
        if balance + segment_min >= 0:
            balance += int(running_change[end - 1])
            continue
        for i in range(start, end):
            if is_guarded[i] and balance + amounts[i] < 0:
                is_refused[i] = True
            else:
                balance += amounts[i]
    return refused, [*balances, balance]


def _segmented_cumsum(changes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return cumulative sums that restart at each segment; overflow in the total cancels out."""
    totals = np.cumsum(changes)
    return totals - np.repeat((totals - changes)[bounds[:-1]], np.diff(bounds))
