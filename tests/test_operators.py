"""Compare the skew-resistant operators with equivalent standard windows, joins or Python loops."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators.asof import join_as_of_day, join_nearest_positions
from smeltery.operators.distinct import distinct_subtotals, distinct_anti_join
from smeltery.operators.graphs import connected_components, page_rank
from smeltery.operators.joins import join_dimension
from smeltery.operators.latest import latest_by_key
from smeltery.operators.ranking import (
    filter_top_ranks,
    with_dense_rank,
    with_running_totals_desc,
)
from smeltery.operators.search import with_count_below
from smeltery.operators.sequences import (
    get_chain_continuations,
    with_lag_columns,
    with_row_number,
)
from smeltery.operators.skew import HotKeys, repartition_by_key
from smeltery.operators.spans import merge_intervals
from smeltery.validation import MissingColumnsError
from tests.support import create_dataframe, plan_of, rows, settings

SKEWED_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Half of the rows have key 0, a tenth have a null key, and the rest are spread evenly over many keys."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 1001
    )
    return spark.range(SKEWED_ROWS).withColumn("key", key)


def largest_task_share(df) -> float:
    sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


class TestLatestByKey:
    VALUES = [
        (1, None, "old"),
        (1, 1, "mid"),
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 2, None),
        (2, None, "only"),
    ]
    VALUES += [(None, 1, "x"), (None, 2, "y"), (None, 2, "y")]

    @pytest.mark.parametrize("partitions", [1, 5])
    def test_result_does_not_depend_on_partitioning(self, spark, partitions):
        df = create_dataframe(
            spark, "key int, time int, value string", self.VALUES
        ).repartition(partitions)
        assert rows(latest_by_key(df, ["key"], ["time"])) == rows(
            [(1, 2, "b"), (2, None, "only"), (None, 2, "y")]
        )

    def test_applies_window_group_limit_before_shuffle(self, skewed):
        before_shuffle = plan_of(latest_by_key(skewed, ["key"], ["id"])).split(
            "Exchange"
        )[1]
        assert "WindowGroupLimit" in before_shuffle

    def test_error_lists_missing_columns(self, skewed):
        with pytest.raises(MissingColumnsError, match=r"\['a', 'z'\]"):
            latest_by_key(skewed, ["z"], ["id", "a"])


class TestJoinDimension:
    @pytest.fixture
    def dimension(self, spark):
        values = [(key, f"v{key}") for key in range(0, 1001, 3)] + [
            (0, "second"),
            (None, "null"),
        ]
        return create_dataframe(spark, "key int, value string", values)

    @pytest.mark.usefixtures("no_broadcast")
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, skewed, dimension, how):
        salted = join_dimension(skewed, dimension, ["key"], how)
        assert "_salt" in plan_of(salted)
        assert rows(salted) == rows(skewed.join(dimension, "key", how))

    @pytest.mark.usefixtures("no_broadcast")
    def test_spreads_hot_and_null_keys_across_partitions(self, skewed, dimension):
        assert largest_task_share(skewed.join(dimension, "key", "left")) > 0.5
        assert (
            largest_task_share(join_dimension(skewed, dimension, ["key"], "left"))
            < 0.25
        )

    @pytest.mark.usefixtures("no_broadcast")
    def test_preserves_rows_with_many_hot_keys_and_shuffle_partitions(
        self, spark, skewed, dimension
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
            assert len(HotKeys.of(skewed, ["key"]).pieces) > 100
            salted = join_dimension(skewed, dimension, ["key"])
        assert rows(salted) == rows(skewed.join(dimension, "key"))

    @pytest.mark.usefixtures("no_broadcast")
    def test_salted_join_matches_int_keys_to_bigint_keys(self, spark, skewed):
        int_df = skewed.withColumn("key", F.col("key").cast("int"))
        bigint_df = create_dataframe(spark, "key bigint", [(0,), (2**40,)])
        assert (
            rows(join_dimension(int_df, bigint_df, ["key"]))
            == rows(int_df.join(bigint_df, "key"))
            != rows([])
        )

    def test_small_dimension_needs_no_shuffle(self, skewed, dimension):
        assert "hashpartitioning" not in plan_of(
            join_dimension(skewed, dimension, ["key"])
        )

    def test_uniform_keys_are_not_salted(self, spark):
        assert HotKeys.of(spark.range(SKEWED_ROWS), ["id"]).pieces == {}

    def test_rejects_full_outer_join(self, skewed, dimension):
        with pytest.raises(ValueError, match="full"):
            join_dimension(skewed, dimension, ["key"], "full")


@pytest.mark.usefixtures("no_broadcast")
class TestRepartitionByKey:
    @staticmethod
    def last_of_each_weekday(df):
        return latest_by_key(df, ["key", "weekday"], ["id"])

    def test_reduces_only_hot_keys_and_balances_partitions(self, skewed):
        df = skewed.withColumn("weekday", F.col("id") % 7)
        repartitioned = repartition_by_key(df, "key", self.last_of_each_weekday)
        _, non_hot_df = HotKeys.of(df, ["key"]).split(df)
        assert (
            rows(non_hot_df) < rows(repartitioned)
            and non_hot_df.count() > 0.95 * df.filter("key > 0").count()
        )
        assert repartitioned.filter("key = 0 OR key IS NULL").count() == 2 * 7
        assert largest_task_share(repartitioned) < 0.25
        assert rows(self.last_of_each_weekday(repartitioned)) == rows(
            self.last_of_each_weekday(df)
        )

    def test_uniform_keys_are_scanned_and_shuffled_once_across_steps(self, spark):
        df = spark.range(SKEWED_ROWS).selectExpr(
            "id", "id DIV 10 AS key", "id % 7 AS weekday"
        )
        key_counts = (
            self.last_of_each_weekday(
                repartition_by_key(df, "key", self.last_of_each_weekday)
            )
            .groupBy("key")
            .count()
        )
        assert (
            plan_of(key_counts).count("Exchange")
            == plan_of(key_counts).count("Range (")
            == 1
        )


@pytest.mark.parametrize(
    "data_type", ["bigint", "int", "tinyint", "string", "decimal(22,2)"]
)
def test_distinct_subtotals_sum_to_distinct_count(spark, data_type):
    numbers = [
        *range(-130, 130),
        *range(0, 200, 3),
        -(2**63),
        2**63 - 1,
        2**31 - 1,
        2**32,
        None,
    ]
    df = create_dataframe(
        spark,
        "part int, value bigint",
        [*[(n % 2, value) for n, value in enumerate(numbers)], (None, None)],
    )
    df = df.withColumn("value", F.col("value").try_cast(data_type))
    subtotals = distinct_subtotals(df, "value", ["part"], F.count("*").alias("size"))
    expected = df.groupBy("part").agg(F.count_distinct("value"), F.count("*"))
    assert rows(
        subtotals.groupBy("part").agg(F.sum("distinct_count"), F.sum("size"))
    ) == rows(expected)


def test_distinct_anti_join_matches_subtract(skewed):
    df = skewed.select("key", (F.col("id") % 3).alias("rest"))
    existing_df = skewed.selectExpr("key", "0L AS rest")
    assert rows(distinct_anti_join(df, existing_df)) == rows(df.subtract(existing_df))


class TestRanking:
    @pytest.fixture
    def amounts(self, spark):
        rng = random.Random(1)
        cents = [rng.randint(-300, 300) for _ in range(500)] + [
            10**6 + rng.randrange(500) for _ in range(500)
        ]
        cents += [0] * 500 + [10**21 + 1, 10**21, -(10**21)]
        values = [Decimal(cent) / 100 for cent in cents] + [None] * 5
        return create_dataframe(
            spark, "id int, amount decimal(22,2)", enumerate(values)
        )

    @pytest.mark.usefixtures("no_broadcast")
    def test_dense_rank_matches_unpartitioned_window(self, amounts):
        expected = amounts.withColumn(
            "rank", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("amount")))
        )
        assert rows(with_dense_rank(amounts, "amount")) == rows(expected)
        assert rows(filter_top_ranks(amounts, "amount", 7)) == rows(
            expected.filter("rank <= 7")
        )

    def test_running_totals_are_computed_per_group(self, amounts):
        df = amounts.withColumn("series", F.col("id") % 2)
        window = Window.partitionBy("series")
        expected = df.select(
            "*",
            F.sum("id").over(window.orderBy(F.desc("amount"))),
            F.sum("id").over(window),
        )
        assert rows(
            with_running_totals_desc(df, "amount", {"ids": F.sum("id")}, by=["series"])
        ) == rows(expected)


@pytest.mark.usefixtures("no_broadcast")
class TestSequences:
    @pytest.fixture
    def events(self, skewed):
        """Most of the hot key's rows have the same time, so partitioning by time alone cannot split them."""
        return skewed.dropna().withColumn(
            "time", F.when(F.col("id") % 7 == 0, F.hash("id") % 50).otherwise(0)
        )

    def test_lag_columns_match_window_lag(self, events):
        expected = events.withColumn(
            "previous_id",
            F.lag("id").over(Window.partitionBy("key").orderBy("time", "id")),
        )
        assert rows(with_lag_columns(events, ["key"], ["time", "id"], ["id"])) == rows(
            expected
        )

    def test_spreads_hot_key_across_partitions(self, events):
        lagged = with_lag_columns(events, ["key"], ["time", "id"], ["id"])
        assert largest_task_share(lagged.filter("previous_id IS NOT NULL")) < 0.25

    def test_chains_continue_across_partition_boundaries(self, events):
        continues_chain = (F.col("id") % 19_997 != 0) & (
            F.col("time") == F.col("previous_time")
        )
        window = Window.partitionBy("key").orderBy("time", "id")
        expected = (
            events.withColumn("previous_time", F.lag("time").over(window))
            .withColumn("follows", continues_chain.eqNullSafe(True))
            .withColumn(
                "start",
                F.last(F.when(~F.col("follows"), F.col("id")), True).over(window),
            )
            .filter("follows")
            .drop("previous_time", "follows")
        )
        assert rows(
            get_chain_continuations(
                events, ["key"], ["time", "id"], continues_chain, "id"
            )
        ) == rows(expected)

    def test_row_numbers_match_unpartitioned_window(self, events):
        expected = events.withColumn(
            "number", F.row_number().over(Window.orderBy("time", "id"))
        )
        assert rows(with_row_number(events, ["time", "id"], "number")) == rows(expected)


@pytest.mark.parametrize("or_equal", [False, True])
def test_binary_search_count_matches_linear_scan(spark, or_equal):
    cases = [
        (sorted([1, 3, 3, 5, 7, 7, 7, 9][:size]), value)
        for size in range(9)
        for value in range(11)
    ]
    df = create_dataframe(
        spark, "items array<int>, value int", [*cases, (None, 1), ([1], None)]
    )
    for items, value, actual in with_count_below(
        df, "found", "items", "value", 8, or_equal
    ).collect():
        expected = (
            0 if value is None else sum(item < value + or_equal for item in items or [])
        )
        assert actual == expected


def test_as_of_join_uses_latest_state_even_if_null(spark):
    first, second = date(2026, 1, 5), date(2026, 1, 9)
    states = create_dataframe(
        spark, "key int, since date, price int", [(1, first, 10), (1, second, None)]
    )
    facts = [
        (1, date(2026, 1, 4)),
        (1, first),
        (1, date(2026, 1, 8)),
        (1, second),
        (1, None),
        (2, second),
    ]
    joined = join_as_of_day(
        create_dataframe(spark, "key int, day date", facts),
        states,
        "key",
        F.col("day"),
        "since",
        2,
    )
    expected_states = [
        (None, None),
        (first, 10),
        (first, 10),
        (second, None),
        (None, None),
        (None, None),
    ]
    assert rows(joined) == rows(
        fact + state for fact, state in zip(facts, expected_states)
    )


def test_joins_nearest_positions_within_each_key(spark):
    positions = create_dataframe(
        spark,
        "key int, at int",
        [(1, 10), (1, 10), (1, 20), (1, None), (2, 15), (None, 15)],
    )
    facts = [(1, 5), (1, 10), (1, 15), (1, 15), (1, 25), (3, 15), (None, 15)]
    expected_positions = [
        (None, 10),
        (10, 10),
        (10, 20),
        (10, 20),
        (20, None),
        (None, None),
        (None, None),
    ]
    joined = join_nearest_positions(
        create_dataframe(spark, "key int, at int", facts), positions, "key", "at"
    )
    assert rows(joined) == rows(
        fact + pair for fact, pair in zip(facts, expected_positions)
    )


def test_merge_intervals_handles_nested_intervals(spark):
    def timestamp_at(minutes: float) -> datetime:
        return datetime(2026, 1, 1) + timedelta(minutes=minutes)

    intervals = [
        (1, timestamp_at(start), timestamp_at(end), 1)
        for start, end in [(0, 100), (20, 21), (110, 110), (120.001, 121)]
    ]
    df = create_dataframe(
        spark, "key int, start timestamp_ntz, end timestamp_ntz, size int", intervals
    )
    merged = merge_intervals(
        df, "key", "start", "end", timedelta(minutes=10), [F.sum("size").alias("size")]
    )
    assert rows(merged) == rows(
        [
            (1, timestamp_at(0), timestamp_at(110), 3),
            (1, timestamp_at(120.001), timestamp_at(121), 1),
        ]
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, node) for node in range(1001, 1300)]
    cycles = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (7000, 7000)]
    labels = connected_components(
        create_dataframe(spark, "a bigint, b bigint", chain + star + cycles)
    )
    components = (
        labels.groupBy("label")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("label")
    )
    assert rows(components) == rows([(0, 200, 201), (1000, 1299, 300), (-3, -1, 3)])


@pytest.mark.usefixtures("no_broadcast")
def test_page_rank_matches_reference_implementation(spark):
    edges = [(0, node, node % 3 + 1) for node in range(1, 900)] + [
        (node, node // 2, 1) for node in range(1, 300)
    ]
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in range(900)
    }
    scores = dict.fromkeys(out_weights, 1 / 900)
    for _ in range(3):
        contributions = dict.fromkeys(
            scores, sum(scores[node] for node in scores if not out_weights[node]) / 900
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.2 / 900 + 0.8 * contribution
            for node, contribution in contributions.items()
        }
    ranked = page_rank(
        create_dataframe(spark, "source bigint, target bigint, weight bigint", edges),
        3,
        0.8,
    )
    assert dict(ranked.collect()) == pytest.approx(scores, rel=1e-12)
