import functools
import itertools
import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from oddwood.operators import sequences
from oddwood.operators.overdrafts import decline_overdrafts
from oddwood.operators.sequences import FoldDirection, FoldRule
from oddwood.queries.ledgers import sequence_fold_custom
from tests.comparison import assert_rows_equal
from tests.plans import count_jobs, get_final_plan


def create_ledger_df(spark, ledgers):
    """Return a DataFrame of ledger entries in random order, with every fifth entry duplicated."""
    rows = [
        (key, seq_no, value)
        for key, entries in ledgers.items()
        for seq_no, value in entries
    ]
    rows += rows[::5]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "key STRING, at BIGINT, value BIGINT")


def generate_random_ledgers(amounts):
    rng = random.Random(1)
    lengths = {"hot": 6000, None: 1500, "warm": 900} | {
        f"k{n}": 1 + n % 7 for n in range(60)
    }
    return {
        key: [
            (seq_no, rng.choice(amounts))
            for seq_no in sorted(rng.sample(range(-(10**12), 10**12), n))
        ]
        for key, n in lengths.items()
    }


@pytest.fixture(scope="module")
def ledgers():
    return generate_random_ledgers([None, *range(-500, 500)])


@pytest.fixture(scope="module")
def table(spark, ledgers):
    return create_ledger_df(spark, ledgers)


def test_totals_do_not_overflow_int32(spark):
    df = spark.range(1, 100_001).selectExpr(
        "0 AS key", "id", "int(id) AS value", "1D AS factor"
    )
    totals_df = sequences.totals(df, "key", "id", "value", "factor")
    assert_rows_equal(totals_df, [(0, 100_000, 5_000_050_000, 1.0)])


def test_product_handles_null_non_finite_and_extreme_factors(spark):
    cases = [
        ([1.0, 2.0, 3.0, 4.0, 5.0], 120.0),
        ([None], 1.0),
        ([inf, nan, 0.0], 0.0),
        ([-2.0, inf], -inf),
        ([2.0, nan], nan),
        ([1e300] * 20 + [-1e-300] * 19, -1e300),
        ([1e-300] * 20 + [inf], inf),
    ]
    rows = [
        (key, *entry)
        for key, (factors, _) in enumerate(cases)
        for entry in enumerate(factors)
    ]
    df = spark.createDataFrame(rows, "key INT, at INT, x DOUBLE").withColumn(
        "n", F.lit(1)
    )
    products_df = sequences.totals(df, "key", "at", "n", "x").select("key", "product")
    assert_rows_equal(
        products_df, [(key, product) for key, (_, product) in enumerate(cases)]
    )


@pytest.mark.parametrize(("first", "last"), [(3, 1), (-1, 0), (1000, 700)])
def test_trim(table, ledgers, first, last):
    expected = [
        (key, *entry, position)
        for key, entries in ledgers.items()
        for position, entry in enumerate(
            entries[max(first, 0) : max(len(entries) - last, 0)], 1
        )
    ]
    assert_rows_equal(sequences.trim(table, "key", "at", first, last), expected)


def test_drop_while(table, ledgers):
    expected = [
        (key, *entry)
        for key, entries in ledgers.items()
        for entry in itertools.dropwhile(
            lambda e: e[1] is not None and e[1] < 499, entries
        )
    ]
    assert_rows_equal(
        sequences.drop_while(table, "key", "at", F.col("value") < 499), expected
    )


def test_check_order(table, ledgers):
    expected = []
    for key, entries in ledgers.items():
        pairs = itertools.pairwise(entries)
        violations = [
            seq_no for (_, a), (seq_no, b) in pairs if a is None or b is None or a >= b
        ]
        expected.append(
            (
                key,
                len(entries),
                len(violations),
                min(violations, default=None),
                not violations,
            )
        )
    assert_rows_equal(
        sequences.check_order(table, "key", "at", "value", lambda a, b: a < b), expected
    )


def test_floored_balances(table, ledgers):
    def get_balance(entries):
        return functools.reduce(
            lambda total, entry: max(0, total + (entry[1] or 0)), entries, 0
        )

    expected = [
        (key, get_balance(entries), get_balance(entries[::-1]))
        for key, entries in ledgers.items()
    ]
    assert_rows_equal(sequences.floored_balances(table, "key", "at", "value"), expected)


@pytest.mark.parametrize("reverse", [False, True])
def test_sequential_fold_carries_state_across_blocks(table, ledgers, reverse):
    def step(state, row):
        return F.pmod(state * 10 + F.coalesce(row["value"], F.lit(0)), 1_000_003)

    def fold_locally(entries):
        return functools.reduce(
            lambda state, e: (state * 10 + (e[1] or 0)) % 1_000_003, entries, 0
        )

    initial_state = F.lit(0).cast("bigint")
    result_df = sequences.fold_sequential(
        table, "key", "at", initial_state, step, reverse, block_rows=1500
    )
    direction = -1 if reverse else 1
    assert_rows_equal(
        result_df,
        [(key, fold_locally(rows[::direction])) for key, rows in ledgers.items()],
    )


def test_associative_fold_preserves_order_across_blocks_and_segments(table, ledgers):
    def serialize(entries):
        return ">" + "".join(f"{value or 0};" for _, value in entries)

    def format_row(row):
        return F.format_string("%d;", F.coalesce(row["value"], F.lit(0)))

    rule = FoldRule(format_row, F.concat, F.concat)
    directions = {"forward": FoldDirection.FORWARD, "reverse": FoldDirection.REVERSE}
    result_df = sequences.fold_associative(
        table, "key", "at", F.lit(">"), rule, directions, block_rows=50
    )
    assert_rows_equal(
        result_df,
        [
            (key, serialize(rows), serialize(rows[::-1]))
            for key, rows in ledgers.items()
        ],
    )


def test_custom_fold_revalues_short_and_hot_key_ledgers(spark, tmp_path):
    rng = random.Random(2)
    hot_steps = [(rng.uniform(0.9, 1.1), rng.randint(1, 500)) for _ in range(20_000)]
    steps = {
        1: [(2.0, 100), (0.5, 10), (3.0, -20)],
        2: [(nan, 5), (None, None), (-inf, 1)],
        3: hot_steps,
    }
    rows = [
        (key, seq_no, *step)
        for key, ledger in steps.items()
        for seq_no, step in enumerate(ledger)
    ]
    schema = "account_id BIGINT, seq_no BIGINT, growth DOUBLE, amount_cents BIGINT"
    spark.createDataFrame(rows + rows[::3], schema).write.parquet(
        f"{tmp_path}/postings.parquet"
    )

    def fold_locally(ledger):
        return functools.reduce(
            lambda balance, step: balance * step[0] + step[1], ledger, 0.0
        )

    expected = [
        (1, 160.0, 100.0),
        (2, 6.0, 6.0),
        (3, fold_locally(hot_steps), fold_locally(hot_steps[::-1])),
    ]
    assert_rows_equal(sequence_fold_custom(spark, str(tmp_path)), expected)


def replay_in_python(ledgers):
    for key, entries in ledgers.items():
        balance = 0
        for seq_no, amount in entries:
            declined = balance + (amount or 0) < 0
            balance += 0 if declined else amount or 0
            yield key, seq_no, amount, declined, balance


@pytest.mark.parametrize(
    "amounts",
    [range(-5, 50), [None, *range(-60, 50)], [-(2**40), *range(-100, 101)], [-1, 1]],
    ids=["well funded", "always short", "rare huge debits", "often exactly zero"],
)
def test_decline_overdrafts_matches_python_replay(spark, amounts):
    ledgers = generate_random_ledgers(amounts)
    result_df = decline_overdrafts(
        create_ledger_df(spark, ledgers), "key", "at", "value", piece_rows=800
    )
    assert_rows_equal(result_df, replay_in_python(ledgers))


def count_replay_jobs(spark, amounts, piece_rows):
    ledgers = {"hot": list(enumerate(amounts))}
    df = create_ledger_df(spark, ledgers)

    def replay_and_verify():
        result_df = decline_overdrafts(df, "key", "at", "value", piece_rows)
        assert_rows_equal(result_df, replay_in_python(ledgers))

    return count_jobs(spark, replay_and_verify)


def test_job_count_does_not_grow_with_underfunded_ledger_size(spark):
    amounts = random.Random(3).choices(range(-60, 20), k=100_000)
    assert (
        count_replay_jobs(spark, amounts, 1000)
        <= count_replay_jobs(spark, amounts[:10_000], 1000) + 2
    )


def test_job_count_is_bounded_when_all_chunks_depend_on_opening_balance(spark):
    # All later amounts are multiples of 100, so the initial cent affects every subsequent balance.
    amounts = [1, *random.Random(4).choices(range(-600_000, 200_000, 100), k=2000)]
    assert count_replay_jobs(spark, amounts, piece_rows=10) < 100


def test_balance_carries_over_between_blocks(spark, monkeypatch):
    monkeypatch.setattr("oddwood.functions.lists._SCAN_BLOCK", 2)
    df = create_ledger_df(spark, {"a": list(enumerate([5, -6, 1, -6, -1]))})
    result_df = decline_overdrafts(df, "key", "at", "value").select(
        "at", "declined", "balance"
    )
    assert_rows_equal(
        result_df,
        [(0, False, 5), (1, True, 5), (2, False, 6), (3, False, 0), (4, True, 0)],
    )
    assert "Arrow" not in get_final_plan(result_df)
