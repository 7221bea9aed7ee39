"""Test the generic operators against reference implementations, including sliced hot groups."""

from decimal import Decimal
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    lag,
    lit,
    rank,
    spark_partition_id,
)

from tests import serial
from tests.made_up import MAX_AMOUNT
from tests.support import (
    get_final_plan,
    collect_rows,
    collect_sorted_rows,
    session_settings,
)
from tillbook.operators import guarded, joins
from tillbook.operators.allocation import find_rejected_requests
from tillbook.operators.changes import apply_diff, diff_tables, update_matched
from tillbook.operators.components import connected_components
from tillbook.operators.constraints import repeat_rows
from tillbook.operators.feeds import apply_defaults
from tillbook.operators.joins import MAX_LISTED_IDS, prune_tables_by_keys, skew_join
from tillbook.operators.ordered import (
    assign_ids,
    add_lag_values,
    rank_descending,
    add_running_sums,
)
from tillbook.operators.slicing import SLICE_COLUMN, split_hot_groups
from tillbook.sources.workspace import materialize

STEPS_SCHEMA = "seq long, account_id long, opening decimal(38,2), change decimal(15,2), guarded boolean"
CLAIMS_SCHEMA = "seq long, product_id long, quantity long, stock long"

property_test_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 7 and the null key each have about a third of the rows."""
    rng = Random(3)
    rows = [
        (
            rng.choice([7, None, rng.randrange(50)]),
            seq,
            rng.choice([None, rng.randrange(-9, 60)]),
        )
        for seq in rng.sample(range(-(2**62), 2**62 - 1), 600)
    ]
    return spark.createDataFrame(rows, "key long, seq long, value long")


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.usefixtures("small_slices")
class TestOrderedScans:
    def test_slices_only_hot_groups_and_preserves_order(self, skewed):
        regular_df, hot_df = split_hot_groups(skewed, ["key"], ["seq"])
        assert collect_sorted_rows(
            regular_df.unionByName(hot_df.drop(SLICE_COLUMN))
        ) == collect_sorted_rows(skewed)
        assert collect_sorted_rows(hot_df.select("key").distinct()) == [(None,), (7,)]
        slice_ids = [
            slice_id
            for *_, slice_id in collect_sorted_rows(hot_df, "key", "seq", SLICE_COLUMN)
        ]
        assert slice_ids == sorted(slice_ids)
        assert max(slice_ids.count(slice_id) for slice_id in slice_ids) <= 60

    def test_preserves_rows_when_hot_groups_exceed_max_slices(
        self, skewed, monkeypatch
    ):
        monkeypatch.setattr("tillbook.operators.slicing.MAX_SLICES", 1)
        regular_df, hot_df = split_hot_groups(skewed, ["key"], ["seq"])
        assert collect_sorted_rows(
            regular_df.unionByName(hot_df.drop(SLICE_COLUMN))
        ) == collect_sorted_rows(skewed)
        assert (
            max(size for _, size in collect_rows(regular_df.groupBy("key").count()))
            <= hot_df.count()
        )

    @pytest.mark.parametrize("keys", [["key"], []])
    def test_running_sums_match_window_function(self, skewed, keys):
        expected_df = skewed.withColumn(
            "sum", F.sum("value").over(Window.partitionBy(*keys).orderBy("seq"))
        )
        assert collect_sorted_rows(
            add_running_sums(skewed, keys, ["seq"], {"sum": col("value")})
        ) == collect_sorted_rows(expected_df)

    def test_lag_values_match_window_function(self, skewed):
        lag_col = lag("value").over(Window.partitionBy("key").orderBy("seq"))
        actual_df = add_lag_values(skewed, ["key"], "seq", {"before": col("value")})
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            skewed.withColumn("before", lag_col)
        )

    @pytest.mark.parametrize("keys", [["key"], []])
    def test_ranks_match_window_function(self, skewed, keys):
        rank_col = rank().over(
            Window.partitionBy(*keys).orderBy(desc_nulls_first("value"))
        )
        actual_df = rank_descending(skewed, "rank", "value", keys)
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            skewed.withColumn("rank", rank_col)
        )

    def test_ids_are_consecutive_and_null_for_skipped_rows(self, skewed):
        with_ids_df = assign_ids(
            skewed, "id", "seq", after=2**40, where=col("value") > 0
        )
        rows = collect_sorted_rows(with_ids_df, "seq", "value", "id")
        ids = [row_id for _, value, row_id in rows if value is not None and value > 0]
        assert ids == list(range(2**40 + 1, 2**40 + 1 + len(ids)))
        assert sum(row_id is None for *_, row_id in rows) == 600 - len(ids)

    def test_repeat_rows_spreads_large_counts_across_partitions(self, spark):
        counts_df = spark.createDataFrame(
            [("a", 1001), ("b", 1), ("c", 0)], "name string, times long"
        )
        repeated_df = repeat_rows(counts_df, "times")
        assert collect_sorted_rows(repeated_df.groupBy("name").count()) == [
            ("a", 1001),
            ("b", 1),
        ]
        assert max(get_partition_sizes(repeated_df)) < 1001


@pytest.mark.usefixtures("small_slices")
class TestGuardedBalances:
    @staticmethod
    def check(spark, steps):
        actual_df = guarded.compute_guarded_balances(
            spark.createDataFrame(steps, STEPS_SCHEMA)
        )
        outcomes = {
            seq: tuple(rest)
            for seq, *rest in collect_rows(actual_df, "seq", "refused", "balance_after")
        }
        assert outcomes == serial.fold_balances(steps)

    @staticmethod
    def steps(account_id, opening_balance, changes, first_seq=0):
        return [
            (
                first_seq + offset,
                account_id,
                opening_balance and Decimal(opening_balance),
                Decimal(change),
                change < 0,
            )
            for offset, change in enumerate(changes)
        ]

    def test_hot_accounts_with_varied_balance_patterns_match_reference(self, spark):
        rng = Random(5)
        mixed_changes = [rng.randrange(-60, 50) for _ in range(200)]
        debit_heavy_changes = [rng.randrange(-60, 20) for _ in range(200)]
        steps = [
            *self.steps(1, 10, mixed_changes),
            *self.steps(2, 1500, debit_heavy_changes, 1000),
            *self.steps(3, -700, [-change for change in debit_heavy_changes], 2000),
            *self.steps(None, None, mixed_changes, 3000),
            *self.steps(4, 5, mixed_changes[:90], 4000),
            (4090, 4, Decimal(5), None, True),
            *self.steps(4, 5, mixed_changes[91:], 4091),
            *self.steps(5, 100, [-80, -50, -20], 5000),
        ]
        self.check(spark, steps)

    @pytest.mark.parametrize(
        ("opening", "changes", "most_passes"),
        [
            (1, [-5, 10_000] + [-7, 5] * 400, 2),
            (1, Random(6).choices([-3, -2, -1, 1, 2], k=2400), 8),
        ],
        ids=["clear after a refusal", "running dry over 60 slices"],
    )
    def test_hot_account_converges_in_fewer_passes_than_slices(
        self, spark, caplog, opening, changes, most_passes
    ):
        with caplog.at_level("INFO", guarded.log.name):
            self.check(spark, self.steps(1, opening, changes))
        assert 1 <= caplog.text.count("trying opening balances") <= most_passes

    def test_steps_before_first_rejection_skip_sequential_fold(
        self, spark, caplog, monkeypatch
    ):
        def fail_if_called(*_):
            raise AssertionError("reached the fold")

        monkeypatch.setattr(guarded, "_refusals", fail_if_called)
        accepted_steps = [
            *self.steps(1, 10_000, [-7, 5] * 400),
            *self.steps(2, 5, [-5, 3, -3], 1000),
        ]
        with caplog.at_level("INFO", guarded.log.name):
            self.check(
                spark, [*accepted_steps, *self.steps(None, None, [-1] * 99, 2000)]
            )
        assert "trying opening balances" not in caplog.text
        with pytest.raises(Exception, match="reached the fold"):
            self.check(spark, self.steps(2, 5, [-6]))

    def test_fold_carries_balance_across_arrow_batches(self, spark):
        rng = Random(7)
        steps = [
            step
            for account_id in range(30)
            for step in self.steps(
                account_id, 20, rng.choices([-9, -4, 5], k=account_id), 100 * account_id
            )
        ]
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
        ):
            self.check(spark, steps)

    def test_balances_beyond_int64_cents_stay_exact(self, spark):
        self.check(spark, self.steps(1, 2**63 // 100, [MAX_AMOUNT, -1, MAX_AMOUNT]))
        self.check(spark, self.steps(1, 10**20, [MAX_AMOUNT, -1] * 30))
        self.check(spark, self.steps(1, -(10**20), [MAX_AMOUNT, -1] * 30))

    @property_test_settings
    @given(
        st.lists(
            st.tuples(st.integers(-5, 5), st.booleans()), min_size=45, max_size=100
        )
    )
    def test_arbitrary_sequences_match_reference(self, spark, changes):
        steps = [
            (seq, 1, Decimal(2), Decimal(amount), is_guarded)
            for seq, (amount, is_guarded) in enumerate(changes)
        ]
        self.check(spark, steps)


@pytest.mark.usefixtures("small_slices")
class TestAllocation:
    @staticmethod
    def check(spark, claims):
        actual = collect_sorted_rows(
            find_rejected_requests(spark.createDataFrame(claims, CLAIMS_SCHEMA))
        )
        expected = serial.allocate(claims)
        assert [seq for seq, _ in actual] == sorted(expected)
        assert all(product_id in expected[seq] for seq, product_id in actual)

    def test_contended_requests_match_reference(self, spark):
        rng = Random(8)
        stock = [150, -1, 0, *(rng.randrange(40) for _ in range(20))]
        claims = [
            (seq, product_id, rng.randrange(6), stock[product_id])
            for seq in range(150)
            for product_id in {0, *rng.sample(range(len(stock)), 2)}
        ]
        self.check(spark, claims)

    def test_chain_of_dependent_requests_matches_reference(self, spark):
        self.check(
            spark, [(seq, seq + offset, 1, 1) for seq in range(70) for offset in (0, 1)]
        )

    def test_requests_exceeding_slice_size_match_reference(self, spark):
        self.check(
            spark,
            [(seq, product_id, 2, 3) for seq in range(3) for product_id in range(50)],
        )


class TestComponents:
    def test_chains_stars_and_pairs_match_reference(self, spark, small_slices):
        rng = Random(2)
        chain = rng.sample(range(1000), 400)
        edges = [
            *zip(chain, chain[1:]),
            *((2**62, leaf) for leaf in range(2000, 2300)),
            *((node, node + 1) for node in range(-40, -2, 2)),
        ]
        actual_df = connected_components(
            spark.createDataFrame(edges, "node long, neighbour long")
        )
        assert {
            node: tuple(rest) for node, *rest in collect_rows(actual_df)
        } == serial.find_connected_components(edges)


class TestJoins:
    @pytest.mark.parametrize("ids", [0, 30, 2 * MAX_LISTED_IDS])
    def test_key_pruning_pushes_filter_down_to_scan(self, spark, ids):
        table_df = materialize(spark.range(-10, 20 * MAX_LISTED_IDS))
        batch_df = spark.range(-1, ids).selectExpr("IF(id < 0, NULL, 3 * id - 6) AS id")
        (pruned_df,) = prune_tables_by_keys(batch_df.union(batch_df), "id", table_df)
        assert collect_sorted_rows(pruned_df) == [(3 * i - 6,) for i in range(ids)]
        assert "PushedFilters: []" not in get_final_plan(pruned_df)
        assert ("Join" in get_final_plan(pruned_df)) == (ids > MAX_LISTED_IDS)

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_skew_join_matches_regular_join(self, skewed, how):
        counts_df = skewed.filter("key IS NULL OR key < 25").groupBy("key").count()
        assert collect_sorted_rows(
            skew_join(skewed, counts_df, "key", how)
        ) == collect_sorted_rows(skewed.join(counts_df, "key", how))

    def test_skew_join_splits_hot_key_when_joining_an_aggregate(self, spark):
        df = spark.range(0, 200_000, numPartitions=8).selectExpr(
            "IF(id % 10 < 8, 1, id) key", "id"
        )
        joined_df = skew_join(df, df.groupBy("key").count(), "key").agg(
            F.sum("id"), F.max("count")
        )
        small_partition_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
        with session_settings(spark, small_partition_conf):
            assert "skew=true" in get_final_plan(joined_df)


class TestChanges:
    tables = st.dictionaries(st.integers(0, 6), st.sampled_from([None, "", "a"]))

    @property_test_settings
    @given(tables, tables)
    def test_applying_diff_reproduces_new_table(self, spark, old_rows, new_rows):
        old_df, new_df = (
            spark.createDataFrame(rows.items(), "id long, v string")
            for rows in (old_rows, new_rows)
        )
        diff_df = diff_tables(old_df, new_df, "id")
        assert dict(collect_rows(apply_diff(old_df, diff_df, "id"))) == new_rows
        assert {key for (key,) in collect_rows(diff_df, "id")} == dict(
            old_rows.items() ^ new_rows.items()
        ).keys()

    def test_update_matched_can_set_null_and_never_inserts(self, spark):
        table_df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
        updates_df = spark.createDataFrame(
            [(1, None), (3, "c"), (None, "d")], "id long, v string"
        )
        assert collect_sorted_rows(update_matched(table_df, updates_df, "id")) == [
            (1, None),
            (2, "b"),
        ]

    @pytest.mark.parametrize("words", [1, joins.MAX_FILTER_WORDS])
    def test_candidate_split_preserves_rows_at_any_filter_saturation(
        self, spark, monkeypatch, words
    ):
        monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
        batch_ids = [*range(-500, 500, 5), 5, 2**63 - 1]
        table_df, batch_df = (
            spark.createDataFrame(zip([None, *ids]), "id long")
            for ids in ([*range(-500, 500), *batch_ids], batch_ids)
        )
        candidates_df, unmatched_df = joins.split_by_candidate_keys(
            table_df, batch_df, "id"
        )
        assert collect_sorted_rows(
            candidates_df.union(unmatched_df)
        ) == collect_sorted_rows(table_df)
        assert not set(collect_rows(unmatched_df)) & set(zip(batch_ids))

    def test_candidates_are_materialized_only_when_filter_is_not_saturated(
        self, spark, monkeypatch
    ):
        table_df = spark.range(1000)
        batch_df = spark.range(0, 1000, 10)
        assert joins.split_by_candidate_keys(table_df, batch_df, "id", shared=True)[
            0
        ].inputFiles()
        monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 2)
        assert not joins.split_by_candidate_keys(table_df, batch_df, "id", shared=True)[
            0
        ].inputFiles()

    def test_defaults_fill_missing_columns_but_keep_explicit_nulls(self, spark):
        requests_df = spark.createDataFrame([(None,)], "given int")
        assert collect_rows(
            apply_defaults(requests_df, {"given": lit(1), "absent": lit(2)})
        ) == [(None, 2)]
