"""Ledger queries over each account's postings, deduplicated and ordered by `seq_no`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.functions.isolation import expected_depth, integer_expected_depth
from oddwood.functions.lists import record
from oddwood.functions.numbers import is_finite
from oddwood.operators import sequences
from oddwood.operators.overdrafts import decline_overdrafts
from oddwood.operators.sequences import FoldDirection, FoldRule
from oddwood.queries import sql_fragments as sql
from oddwood.sources.tables import read_table

_POSTING_KEY = ("account_id", "seq_no")


def _read_postings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "postings").select(*_POSTING_KEY, *columns)


def iforest_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the integer and real expected isolation depths for each account's posting count."""
    posting_counts = (
        _read_postings(spark, folder).distinct().groupBy("account_id").count()
    )
    return posting_counts.select(
        "account_id",
        F.col("count").alias("n_rows"),
        integer_expected_depth(F.col("count")).alias("cost_whole"),
        expected_depth(F.col("count")).alias("cost_real"),
    )


EXPECTED_DEPTHS_SQL = f"""
    SELECT account_id, count(DISTINCT seq_no) AS n_rows,
           {sql.whole_expected_depth("n_rows")} AS cost_whole,
           {sql.expected_depth("n_rows")} AS cost_real
    FROM postings GROUP BY account_id
"""


def sequence_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's posting count, total amount and product of growth factors."""
    postings = read_table(spark, folder, "postings")
    totals = sequences.totals(
        postings, *_POSTING_KEY, addend="amount_cents", factor="growth"
    )
    return totals.toDF("account_id", "n_postings", "total_cents", "growth_product")


LEDGER_TOTALS_SQL = f"""
    SELECT account_id, count(*) AS n_postings,
           coalesce(sum(amount_cents), 0)::BIGINT AS total_cents,
           if(bool_or(growth = 0), 0, coalesce(product(growth), 1)) AS growth_product
    FROM {sql.DISTINCT_POSTINGS} GROUP BY account_id
"""


def sequence_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute final account balances in forward and reverse order, flooring each step at zero."""
    postings = read_table(spark, folder, "postings")
    balances = sequences.floored_balances(postings, *_POSTING_KEY, "amount_cents")
    return balances.toDF("account_id", "forward_cents", "reverse_cents")


FLOORED_BALANCES_SQL = f"""
    SELECT account_id,
           list_reduce(amounts, lambda b, a: greatest(0, b + a), 0::BIGINT) AS forward_cents,
           list_reduce(list_reverse(amounts), lambda b, a: greatest(0, b + a), 0::BIGINT)
               AS reverse_cents
    FROM (
        SELECT account_id, list(coalesce(amount_cents, 0) ORDER BY seq_no) AS amounts
        FROM {sql.DISTINCT_POSTINGS} GROUP BY account_id
    )
"""


def sequence_fold_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Fold each account's postings as `balance * growth + amount`, in forward and reverse order.

    A null amount defaults to 0, and a null or non-finite growth factor defaults to 1.
    """

    def to_step(posting: Column) -> Column:
        growth = F.when(is_finite(posting["growth"]), posting["growth"]).otherwise(1.0)
        return record(
            growth=growth, amount=F.coalesce(posting["amount_cents"], F.lit(0.0))
        )

    def apply_step(balance: Column, step: Column) -> Column:
        return _zero_safe_multiply(balance, step["growth"]) + step["amount"]

    def compose_steps(first: Column, second: Column) -> Column:
        growth = _zero_safe_multiply(first["growth"], second["growth"])
        return record(growth=growth, amount=apply_step(first["amount"], second))

    postings = _read_postings(spark, folder, "amount_cents", "growth")
    directions = {
        "forward_balance": FoldDirection.FORWARD,
        "reverse_balance": FoldDirection.REVERSE,
    }
    rule = FoldRule(to_step, apply_step, compose_steps)
    return sequences.fold_associative(
        postings, *_POSTING_KEY, F.lit(0.0), rule, directions
    )


def _zero_safe_multiply(left: Column, right: Column) -> Column:
    """Multiply two columns, returning zero if either is zero even if the other has overflowed."""
    return F.when((left == 0) | (right == 0), 0.0).otherwise(left * right)


REVALUED_BALANCES_SQL = f"""
    SELECT account_id,
           list_reduce(steps, lambda b, s: [1, b[2] * s[1] + s[2]])[2] AS forward_balance,
           list_reduce(list_reverse(steps), lambda b, s: [1, b[2] * s[1] + s[2]])[2]
               AS reverse_balance
    FROM (
        SELECT account_id,
               list([if(isfinite(growth), growth, 1), coalesce(amount_cents, 0)] ORDER BY seq_no)
                   AS steps
        FROM {sql.DISTINCT_POSTINGS} GROUP BY account_id
    )
"""


def sequence_running_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running balance after each posting, declining debits that would overdraw."""
    balances = decline_overdrafts(
        read_table(spark, folder, "postings"), *_POSTING_KEY, "amount_cents"
    )
    return balances.withColumnRenamed("balance", "balance_cents")


DECLINED_OVERDRAFTS_SQL = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq_no) AS place
        FROM {sql.DISTINCT_POSTINGS}
    ),
    replay AS (
        SELECT DISTINCT account_id, 0::BIGINT AS place, false AS declined, 0::BIGINT AS balance
        FROM postings
        UNION ALL
        SELECT n.account_id, n.place, balance + coalesce(amount_cents, 0) < 0,
               if(balance + amount_cents >= 0, balance + amount_cents, balance)
        FROM replay r JOIN numbered n ON n.account_id = r.account_id AND n.place = r.place + 1
    )
    SELECT account_id, seq_no, amount_cents, declined, balance AS balance_cents
    FROM numbered JOIN replay USING (account_id, place)
"""


def sequence_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the first three postings and the last posting of each account."""
    return sequences.trim(
        _read_postings(spark, folder, "amount_cents"), *_POSTING_KEY, first=3, last=1
    )


TRIMMED_LEDGERS_SQL = f"""
    SELECT account_id, seq_no, amount_cents,
           row_number() OVER (PARTITION BY account_id ORDER BY seq_no) - 3 AS place
    FROM {sql.DISTINCT_POSTINGS}
    QUALIFY place >= 1 AND seq_no < max(seq_no) OVER (PARTITION BY account_id)
"""


def sequence_drop_while(spark: SparkSession, folder: str) -> DataFrame:
    """Drop each account's leading postings until an amount is null or at least 5 cents."""
    postings = _read_postings(spark, folder, "amount_cents")
    return sequences.drop_while(postings, *_POSTING_KEY, F.col("amount_cents") < 5)


LEDGERS_FROM_FIRST_CREDIT_SQL = f"""
    SELECT account_id, seq_no, amount_cents FROM {sql.DISTINCT_POSTINGS}
    QUALIFY seq_no >= min(seq_no) FILTER (amount_cents >= 5 OR amount_cents IS NULL)
        OVER (PARTITION BY account_id)
"""


def sequence_is_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each account's posting times strictly increase and report the first violation."""
    postings = read_table(spark, folder, "postings")
    order_checks = sequences.check_order(
        postings, *_POSTING_KEY, "posted_at", lambda a, b: a < b
    )
    return order_checks.toDF(
        "account_id", "n_postings", "n_breaks", "first_break_seq_no", "is_sorted"
    )


TIME_ORDER_BREAKS_SQL = f"""
    SELECT account_id, count(*) AS n_postings, count(*) FILTER (is_break) AS n_breaks,
           min(seq_no) FILTER (is_break) AS first_break_seq_no, n_breaks = 0 AS is_sorted
    FROM (
        SELECT *, row_number() OVER ledger > 1
                  AND NOT coalesce(lag(posted_at) OVER ledger < posted_at, false) AS is_break
        FROM {sql.DISTINCT_POSTINGS}
        WINDOW ledger AS (PARTITION BY account_id ORDER BY seq_no)
    )
    GROUP BY account_id
"""
