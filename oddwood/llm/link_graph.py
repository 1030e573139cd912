"""The graph of links between hosts, and personalised PageRank on it, with built-in functions."""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.plans.bounded import HotKeys, prepare_lookup_table
from oddwood.plans.scratch import Workspace

# The host in an anchor's absolute or scheme-relative address. Other links stay on their own host.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)

_NODE_KEY = ["signal", "host"]


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased, and no other letter."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_links(pages: DataFrame) -> DataFrame:
    """The distinct `(host, target)` where the `html` of a page of `host` links to another host.

    One link counts like a thousand, so a host gains nothing by repeating it on every page.
    """
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select("host", F.explode(targets).alias("target"))
    links = links.withColumn("target", lower_ascii(F.col("target")))
    return links.filter(
        (F.col("host") != "") & (F.col("host") != F.col("target"))
    ).distinct()


def personalised_page_rank(
    edges: DataFrame,
    seeds: DataFrame,
    workspace: Workspace,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    independent_seeds: bool = False,
) -> DataFrame:
    """`(signal, host, score)` for the hosts that each signal reaches from its seeds.

    `edges` is `(signal, host, target)` and `seeds` is `(signal, host, mass)`, so that several
    rankings share their passes. A walker follows a random edge with probability `damping`, and
    otherwise, or at a dead end, starts again at a seed. A signal's scores add up to its seeds'
    mass. With `independent_seeds` a walker starts again at its own seed, so that a score depends
    only on the seeds that reach the host, and keeps its meaning as the graph grows.

    The mass spreads as a wave, one edge per pass, and a score is the sum of all waves, rescaled.
    Passes end when all further waves together could add at most `tolerance`. That is an absolute
    mass, so a heavy signal or seed never cuts a light one short. A hub, which may have most of the
    edges, is salted in every pass.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("need a damping from 0 to below 1, and a positive tolerance")
    mass = F.col("mass")
    degrees, num_edges = workspace.stage_and_sum(
        edges.groupBy(*_NODE_KEY).count(), F.col("count")
    )
    hubs = HotKeys(edges, _NODE_KEY, workspace, num_edges)
    shares = hubs.join(edges, degrees).withColumn("share", damping / F.col("count"))
    shares = workspace.stage(shares.drop("count"))
    seeds = workspace.stage(seeds)
    # Each wave holds at most `damping` of the one before it.
    negligible = tolerance * (1 - damping)

    if independent_seeds:
        # Waves against the edges give the steps that a walk from each host is expected to make.
        # They are averages of the wave before, so it is enough that each host's is negligible.
        against = shares.withColumns({"host": F.col("target"), "target": F.col("host")})
        targets = HotKeys(against, _NODE_KEY, workspace, num_edges)
        first = degrees.select(*_NODE_KEY, F.lit(damping).alias("mass"))
        notable = F.when(mass > negligible, mass)
        steps = _propagate_until_converged(
            first, against, targets, notable, negligible, workspace
        )
        walks = seeds.join(steps.withColumnRenamed("mass", "steps"), _NODE_KEY, "left")
        starts = walks.select(
            *_NODE_KEY, (mass / (1 + F.zeroifnull("steps"))).alias("mass")
        )
        sums = _propagate_until_converged(
            workspace.stage(starts), shares, hubs, mass, negligible, workspace
        )
        return sums.withColumnRenamed("mass", "score")

    sums = _propagate_until_converged(seeds, shares, hubs, mass, negligible, workspace)
    given = seeds.groupBy("signal").agg(F.sum(mass).alias("given"))
    spread = sums.groupBy("signal").agg(F.sum(mass).alias("spread"))
    scaled = sums.join(
        prepare_lookup_table(given.join(spread, "signal"), workspace), "signal"
    )
    return scaled.select(
        *_NODE_KEY, (mass * F.col("given") / F.col("spread")).alias("score")
    )


def _propagate_until_converged(
    wave: DataFrame,
    shares: DataFrame,
    hubs: HotKeys,
    amount: Column,
    negligible: float,
    workspace: Workspace,
) -> DataFrame:
    """Add up `wave` and those that follow it, until the total `amount` of one is `negligible`."""
    reached, total = wave, math.inf
    while total > negligible:
        arriving = hubs.join(shares, wave).groupBy(
            "signal", F.col("target").alias("host")
        )
        wave, total = workspace.stage_and_sum(
            arriving.agg(F.sum(F.col("mass") * F.col("share")).alias("mass")), amount
        )
        reached = reached.unionByName(wave)
    return workspace.stage(reached.groupBy(*_NODE_KEY).agg(F.sum("mass").alias("mass")))
