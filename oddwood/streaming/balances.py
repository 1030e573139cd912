"""Streaming account balances, floored at zero, over late, duplicate or out-of-order postings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oddwood.operators.sequences import merge_runs
from oddwood.plans.scratch import Workspace
from oddwood.sources.stored import KeyedTable
from oddwood.streaming.job import StreamJob

# A page spans 2^10 sequence numbers, and a page group (the `chapter` column) spans 2^14 pages.
# The remaining 40 bits are merged in three levels.
_PAGE_BITS = 10
_PAGE_GROUP_BITS = 14
_MERGE_SHIFTS = (0, 14, 28)

_RUN_SCHEMA = "length BIGINT, last BIGINT, total BIGINT, lowest BIGINT, highest BIGINT"
_PAGE_GROUP_KEY = ["account_id", "chapter"]


class BalancesJob(StreamJob):
    """Maintains each account's posting count, last sequence number and balance.

    A late posting affects every later balance, so postings must be retained. They are held in
    streaming state keyed by page, which bounds state row size regardless of ledger length. Each
    micro-batch summarises the changed pages, recomputes their page groups from page summaries,
    and then their accounts from page group summaries. Only the affected buckets are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pages = KeyedTable(
            spark,
            f"{folder}/pages",
            f"account_id BIGINT, chapter BIGINT, page BIGINT, {_RUN_SCHEMA}",
            key=[*_PAGE_GROUP_KEY, "page"],
            version=["length"],
            bucket_by=_PAGE_GROUP_KEY,
        )
        self._chapters = KeyedTable(
            spark,
            f"{folder}/chapters",
            f"account_id BIGINT, chapter BIGINT, {_RUN_SCHEMA}",
            key=_PAGE_GROUP_KEY,
            version=["length"],
            bucket_by=["account_id"],
        )
        self._balances = KeyedTable(
            spark,
            f"{folder}/balances",
            "account_id BIGINT, n_postings BIGINT, last_seq_no BIGINT, balance_cents BIGINT",
            key=["account_id"],
            version=["n_postings"],
        )

    def read(self) -> DataFrame:
        return self._balances.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        posting = F.struct(
            "seq_no", F.coalesce("amount_cents", F.lit(0)).alias("amount")
        )
        page = F.shiftright("seq_no", _PAGE_BITS).alias("page")
        pages = stream.groupBy("account_id", page).agg(
            F.collect_set(posting).alias("postings")
        )
        summaries = pages.select(
            "account_id",
            F.shiftright("page", _PAGE_GROUP_BITS).alias("chapter"),
            "page",
            F.size("postings").cast("long").alias("length"),
            F.array_max("postings.seq_no").alias("last"),
            _running_sum_extremes(F.sort_array("postings")["amount"]).alias("run"),
        )
        writer = (
            summaries.select("*", "run.*").drop("run").writeStream.outputMode("update")
        )
        return {"balances": writer.foreachBatch(self._update)}

    def _update(self, changed_pages: DataFrame, _: int) -> None:
        with Workspace(self._spark) as workspace:
            changed_pages = workspace.stage(changed_pages)
            self._pages.upsert(changed_pages)
            pages = self._pages.read(matching=changed_pages.select(*_PAGE_GROUP_KEY))
            self._chapters.upsert(
                merge_runs(pages, _PAGE_GROUP_KEY, ["page"]).drop("forward", "reverse")
            )
            page_groups = self._chapters.read(
                matching=changed_pages.select("account_id")
            )
            levels = {
                f"range_{bits}": F.shiftright("chapter", bits) for bits in _MERGE_SHIFTS
            }
            accounts = merge_runs(
                page_groups.withColumns(levels), ["account_id"], list(levels)
            )
            balances = accounts.select(
                "account_id",
                F.col("length").alias("n_postings"),
                F.col("last").alias("last_seq_no"),
                F.col("forward").alias("balance_cents"),
            )
            self._balances.upsert(balances)


def _running_sum_extremes(amounts: Column) -> Column:
    """Return `struct(total, lowest, highest)` for the running sum of an array, starting at 0."""

    def accumulate(acc: Column, amount: Column) -> Column:
        total = acc["total"] + amount
        return F.struct(
            total.alias("total"),
            F.least(acc["lowest"], total).alias("lowest"),
            F.greatest(acc["highest"], total).alias("highest"),
        )

    return F.aggregate(
        amounts, F.expr("struct(0L AS total, 0L AS lowest, 0L AS highest)"), accumulate
    )
