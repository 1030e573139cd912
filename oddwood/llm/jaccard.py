"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

1. The `shingles` module deduplicates identical sets and prunes those with too many unique shingles.
2. The remaining sets are sorted by two MinHashes and split into shards of bounded size, which
   co-locates most similar sets. Each shard searches its own inverted lists using `divide_skip`.
3. A set is routed to another shard as a query if their short lists overlap (prefix filtering). Two
   similar sets always share some of their rarest shingles, so no similar pair is missed.

A large cluster of near duplicates spans many shards, and its sets must not query all of them. When
only connected components are needed, one representative per shard-local group is routed first,
which merges most of the cluster. After that, only smaller components query larger ones, and a
search skips the rest of a component after its first match.

Shingles and sets are identified by 64-bit hashes. Nothing else is approximate, and nothing is
capped: sharding and the choice of representatives affect the cost, never the result.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.functions.lists import record
from oddwood.llm.batches import Batches, rebatch_by_cost, from_lists
from oddwood.llm.components import connected_components, relabel
from oddwood.llm.divide_skip import InvertedLists
from oddwood.llm.expressions import ROW, pack_row, unpack_row
from oddwood.llm.shingles import min_required_overlap, row_key, build_candidate_sets
from oddwood.plans.bounded import HotKeys, prepare_lookup_table
from oddwood.plans.scratch import Workspace, stage
from oddwood.plans.segments import SEGMENT_COLUMN, compute_segments

SHARD_SHINGLES = 2**19

# Fixed cost added to each set's shingle count, so the shard size limit also bounds the set count.
_SET_OVERHEAD = 128
_VISITORS_PER_COPY = 2048
# Short-list matches required to route a set to a shard. A single match could be a coincidence.
_SHORT_LIST_MATCHES = 3

_INDEX_SCHEMA = (
    "set_id BIGINT, size BIGINT, shingles ARRAY<BIGINT>, shard BIGINT, group BIGINT"
)
_MATCH_COLUMNS = ("group", "other_group", "overlap", "union")


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: the shingle `width` in words and the inclusive Jaccard `threshold`.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `width` words
    has one shingle. A null text, or one without words, has no shingles and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "need a width of at least 1 and a threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of small integers, for exact comparison at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)` for every row of `docs`.

    `component_id` is the smallest id in the row's connected component, including its own.
    Duplicate rows are preserved. A row with a null id is matched like any other, and its
    `component_id` is null only if all ids in the component are null. Empty input returns no rows.
    Other columns are ignored.
    """
    with Workspace(docs.sparkSession) as workspace:
        rows = _with_representatives(docs, similarity, shard_shingles, workspace)
        size = F.col("size").alias("n_shingles")
        representative_id = F.col("leader.doc_id")
        return stage(
            rows.select("doc_id", size, representative_id.alias("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, and then by the remaining
    columns. Rows without words are always kept.
    """
    with Workspace(docs.sparkSession) as workspace:
        rows = _with_representatives(
            docs, similarity, shard_shingles, workspace
        ).filter(F.col("size") > 0)
        is_representative = (F.col("row_key") == F.col("leader.row_key")).alias("leads")
        key_counts = rows.groupBy("row_key", is_representative).count()
        duplicate_keys = prepare_lookup_table(
            key_counts.filter("NOT leads OR count > 1").drop("count")
        )

    flagged = pack_row(docs, row_key=row_key()).join(duplicate_keys, "row_key", "left")
    deduplicated = (
        flagged.filter("leads")
        .groupBy("row_key")
        .agg(F.min_by(ROW, F.xxhash64(F.col(ROW).cast("string"))).alias(ROW))
    )
    result = (
        flagged.filter(F.col("leads").isNull())
        .select(ROW)
        .union(deduplicated.select(ROW))
    )
    return unpack_row(result, {})


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    shard_shingles: int = SHARD_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from rows to sets.

    Each pair appears once as `(set_id, other_set_id, jaccard)`. The mapping is `(doc_id, set_id)`,
    with a null `set_id` for a text without words. Rows that share a `set_id` are also similar.
    """
    with Workspace(docs.sparkSession) as workspace:
        members, sets = build_candidate_sets(
            docs, similarity.width, similarity.fraction, workspace
        )
        index = _assign_shards(sets, similarity.fraction, shard_shingles, workspace)
        index = index.withColumns({"group": F.col("set_id"), "rank": F.col("set_id")})
        visits = _route_to_higher_ranks(index, similarity.fraction, workspace)
        matches = _visit(index, visits, similarity.fraction, shard_shingles, workspace)
        pairs = matches.filter(F.col("group") < F.col("other_group")).select(
            F.col("group").alias("set_id"),
            F.col("other_group").alias("other_set_id"),
            (F.col("overlap") / F.col("union")).alias("jaccard"),
        )
        return stage(pairs), stage(members.select("doc_id", "set_id"))


def _with_representatives(
    docs: DataFrame, similarity: Similarity, shard_shingles: int, workspace: Workspace
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `size` and component representative (`leader`)."""
    threshold = similarity.fraction
    members, sets = build_candidate_sets(docs, similarity.width, threshold, workspace)
    index = _assign_shards(sets, threshold, shard_shingles, workspace)
    num_rows = members.count()

    def join_salted(
        df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        return HotKeys(df, [key], workspace, num_rows).join(df, lookup, how)

    def merge_groups(index: DataFrame, visits: DataFrame) -> DataFrame:
        matches = _visit(index, visits, threshold, shard_shingles, workspace)
        labels = connected_components(matches.select("group", "other_group"), workspace)
        return relabel(
            index.select("set_id", "group"), "group", labels, workspace, num_rows
        )

    groups = merge_groups(index, _route_by_min_hash(index, workspace))
    ranks = join_salted(
        groups, workspace.stage(groups.groupBy("group").count()), "group"
    )
    ranks = workspace.stage(ranks.select("*", F.struct("count", "group").alias("rank")))
    index = index.drop("group").join(ranks.drop("count"), "set_id")
    visits = _route_to_higher_ranks(index, threshold, workspace).filter("shard != home")
    groups = merge_groups(index, visits)

    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "row_key"
    )
    first_rows = workspace.stage(
        members.filter(F.col("size") > 0)
        .groupBy("set_id")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .join(groups, "set_id", "left")
        .filter((F.col("copies") > 1) | F.col("group").isNotNull())
        .withColumn("group", F.coalesce("group", "set_id"))
    )
    representatives = workspace.stage(
        first_rows.groupBy("group").agg(F.min("first").alias("leader"))
    )
    set_representatives = join_salted(first_rows, representatives, "group").select(
        "set_id", "leader"
    )
    joined = join_salted(members, set_representatives, "set_id", "left")
    return joined.withColumn("leader", F.coalesce("leader", sort_key))


def _set_cost(sets: pa.RecordBatch) -> np.ndarray:
    return sets["shingles"].value_lengths().to_numpy().astype(np.int64) + _SET_OVERHEAD


def _min_hashes() -> list[Column]:
    return [F.array_min("shingles"), F.array_max("shingles")]


def _assign_shards(
    sets: DataFrame, threshold: Fraction, shard_shingles: int, workspace: Workspace
) -> DataFrame:
    """Add each set's `shard` and `group`, the set id that labels its shard-local component."""

    def cluster_within_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_cost(
            batches, shard_shingles, _set_cost, key=SEGMENT_COLUMN
        ):
            # Sets with the highest fraction of shared shingles go first: they match most often.
            shared_ratio = (
                batch["shingles"].value_lengths().to_numpy() / batch["size"].to_numpy()
            )
            shard = batch.drop_columns(SEGMENT_COLUMN).take(
                np.argsort(-shared_ratio, kind="stable")
            )
            set_ids = shard["set_id"].to_numpy()
            sizes = shard["size"].to_numpy()
            shingles, offsets = from_lists(shard["shingles"])
            inverted_lists = InvertedLists(sizes, shingles, offsets, threshold)

            groups = set_ids.copy()
            processed = np.zeros(len(shard), bool)
            for i, query in enumerate(np.split(shingles, offsets[1:-1])):
                for match_idx, _ in list(
                    inverted_lists.search(sizes[i], query, processed, groups)
                ):
                    groups[groups == groups[match_idx]] = groups[i]
                processed[i] = True
            with_shard_id = shard.append_column(
                "shard", pa.array(np.full(len(shard), set_ids[0]))
            )
            yield with_shard_id.append_column("group", pa.array(groups))

    sets = workspace.stage(sets.withColumns(dict(zip(("low", "high"), _min_hashes()))))
    num_sets, mean_size = sets.agg(F.count("*"), F.zeroifnull(F.avg("size"))).first()
    # Separating similar sets causes cross-shard queries, so no segment is smaller than a shard.
    sort_cols = ["low", "high", "set_id"]
    sets_per_shard = shard_shingles / (mean_size + _SET_OVERHEAD)
    segments = compute_segments(
        sets, (), sort_cols, math.ceil(sets_per_shard), num_sets
    )
    sorted_sets = (
        segments.assign(sets)
        .repartition(SEGMENT_COLUMN)
        .sortWithinPartitions(SEGMENT_COLUMN, *sort_cols)
    )
    shards = sorted_sets.drop("low", "high").mapInArrow(
        cluster_within_shards, _INDEX_SCHEMA
    )
    return workspace.stage(shards)


def _route_by_min_hash(index: DataFrame, workspace: Workspace) -> DataFrame:
    """Route one representative per group and MinHash to that MinHash's target shard.

    Among the sets with that MinHash, the one with the highest fraction of shared shingles
    determines the target.
    """
    shared_ratio = (F.size("shingles") / F.col("size")).alias("typicality")
    representatives = workspace.stage(
        index.withColumn("min_hash", F.explode(F.array(*_min_hashes())))
        .groupBy("min_hash", "group")
        .agg(F.max(F.struct(shared_ratio, "set_id", "shard")).alias("scout"))
    )
    targets = representatives.groupBy("min_hash").agg(
        F.max("scout")["shard"].alias("shard")
    )
    cross_shard = representatives.join(workspace.stage(targets), "min_hash").filter(
        "shard != scout.shard"
    )
    return cross_shard.select("scout.set_id", "shard").distinct()


def _route_to_higher_ranks(
    index: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return `(set_id, home, shard)` for each shard that may hold a similar set of higher `rank`.

    Prefix filter: if two sets share at least T shingles, the m rarest of those are followed by at
    least T - m others in both, so they lie in each set's first `size - T + m` shingles (its short
    lists). Positional filter: the later a shingle appears in that prefix, the fewer follow it, and
    the lower the upper bound on the size of a set it can match.
    """
    min_overlap = min_required_overlap(threshold)
    overlap_ratio = threshold / (1 + threshold)
    max_overlap = F.size("shingles").cast("long") + _SHORT_LIST_MATCHES - 1
    prefix = F.slice("shingles", 1, (max_overlap - min_overlap + 1).cast("int"))
    max_size_sum = F.expr(
        f"(most_overlap - place) * {overlap_ratio.denominator} div {overlap_ratio.numerator}"
    )
    postings = workspace.stage(
        index.select(
            "set_id",
            "rank",
            "size",
            F.col("shard").alias("home"),
            F.least(min_overlap, F.lit(_SHORT_LIST_MATCHES)).alias("needed"),
            max_overlap.alias("most_overlap"),
            F.posexplode(prefix).alias("place", "shingle"),
        )
        .withColumn("max_partner", max_size_sum - F.col("size"))
        .drop("most_overlap", "place")
    )

    def compute_bounds(*keys: Column | str) -> DataFrame:
        bounds = record(
            rank=F.max("rank"), size=F.min("size"), max_partner=F.max("max_partner")
        )
        return workspace.stage(postings.groupBy(*keys).agg(bounds.alias("best")))

    in_bounds = (
        "rank < best.rank AND max_partner >= best.size AND size <= best.max_partner"
    )
    # Filter on global bounds first, to avoid joining a large component against every shard.
    candidates = (
        postings.join(compute_bounds("shingle"), "shingle")
        .filter(in_bounds)
        .drop("best")
    )
    return (
        workspace.stage(candidates)
        .join(compute_bounds("shingle", F.col("home").alias("shard")), "shingle")
        .filter(in_bounds)
        .groupBy("set_id", "home", "needed", "shard")
        .count()
        .filter("count >= needed")
    )


def _visit(
    index: DataFrame,
    visits: DataFrame,
    threshold: Fraction,
    shard_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Run each `(set_id, shard)` query in `visits`, returning at most one match per other group.

    A shard with many queries is replicated, and its queries are distributed across the replicas.
    """

    def search_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_cost(batches, shard_shingles, _set_cost, key="party"):
            groups = batch["group"].to_numpy()
            sizes = batch["size"].to_numpy()
            shingles, offsets = from_lists(batch["shingles"])
            if not batch["is_visitor"][0].as_py():
                inverted_lists = InvertedLists(sizes, shingles, offsets, threshold)
                indexed_groups, indexed_sizes = groups, sizes
                continue
            for group, size, query in zip(
                groups, sizes, np.split(shingles, offsets[1:-1])
            ):
                hits = inverted_lists.search(
                    size, query, indexed_groups != group, indexed_groups
                )
                matches = [
                    (
                        group,
                        indexed_groups[i],
                        overlap,
                        size + indexed_sizes[i] - overlap,
                    )
                    for i, overlap in hits
                ]
                if matches:
                    yield pa.record_batch(list(np.array(matches).T), _MATCH_COLUMNS)

    visits = workspace.stage(visits.select("set_id", "shard"))
    num_replicas = F.ceil(F.count("*") / _VISITORS_PER_COPY).alias("copies")
    replica_counts = prepare_lookup_table(
        visits.groupBy("shard").agg(num_replicas), workspace
    )
    replicated_index = index.join(replica_counts, "shard").withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    )
    salted = visits.join(replica_counts, "shard").withColumn(
        "copy", F.pmod("set_id", "copies")
    )
    queries = salted.join(index.drop("shard"), "set_id")

    def with_partition_keys(sets: DataFrame, is_query: bool) -> DataFrame:
        partition_key = F.xxhash64("shard", "copy")
        query_flag = F.lit(is_query)
        keys = {
            "place": partition_key,
            "is_visitor": query_flag,
            "party": F.xxhash64(partition_key, query_flag),
        }
        return sets.withColumns(keys).select(*keys, "group", "size", "shingles")

    return (
        with_partition_keys(replicated_index, False)
        .union(with_partition_keys(queries, True))
        .repartition("place")
        .sortWithinPartitions(
            "place", "is_visitor", F.desc(F.size("shingles") / F.col("size"))
        )
        .mapInArrow(
            search_shards, ", ".join(f"`{name}` BIGINT" for name in _MATCH_COLUMNS)
        )
    )
