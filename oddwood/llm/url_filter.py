"""Classify URLs with allow and block rules, falling back to link-based host reputation.

The rules also seed the link graph. Trust propagates from allowed hosts along their outgoing links
(TrustRank; Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates backwards from blocked
hosts to the hosts that link to them (Anti-TrustRank; Krishnan and Raj, 2006).

Only built-in functions are used. Pages are reduced to hosts before any shuffle, and host-level
data is broadcast-joined to the pages if it is small. Otherwise, hosts with many pages are salted.
Each host stores the rules of its domains in a short array. Rules for a large domain, such as a
video site with a million blocked URLs, are instead matched by a join on path prefixes.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.functions.lists import record
from oddwood.llm.link_graph import host_links, lower_ascii, personalised_page_rank
from oddwood.plans.bounded import join_lookup
from oddwood.plans.scratch import Workspace

ALLOW, BLOCK = "allow", "block"

# A domain with more rules than this is large (`crowded`). This affects the plan, never a verdict.
MAX_LISTED_RULES = 64

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SIGNALS = ("trust", "distrust")
_SCORE_DIGITS = 9


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for score propagation. A host whose pages are all blocked seeds a distrust of 1."""

    min_distrust: float = 0.05
    """A host is blocked if its distrust is at least this threshold and exceeds its trust."""
    min_blocked_share: float = 0.5
    """A host seeds distrust if rules block more than this fraction of its pages."""
    damping: float = 0.85
    tolerance: float = 1e-3
    """Maximum residual mass across the whole graph, as a fraction of `min_distrust`."""


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few `(host, path, verdict)` rules. Read long lists from a file."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<host: string, path: string, verdict: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Classify pages `(page_id, url, html)` using rules `(host, path, verdict)`.

    Returns each page's `page_id`, `host`, `path`, matching `rule` or null, `verdict`, and the
    `trust` and `distrust` of its host. The host runs from the first `://` up to `/`, `?` or `#`,
    with A-Z lower-cased, and the path follows it up to `?` or `#`. A rule matches URLs on its host
    and all subdomains by path prefix. The longest rule takes precedence, and block rules win ties.

    A URL that is null or has no `://` has an empty host and path, and is allowed. Null HTML has no
    links. Duplicate pages are preserved, and empty input produces no rows. A rule with a null path
    matches every path. Rules without a host or a valid verdict are ignored, as are other columns.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_pages = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        "html",
    )
    with Workspace(pages.sparkSession) as workspace:
        rule_index = _RuleIndex(rules, workspace)
        host_rules = workspace.stage(rule_index.listed_per_host(parsed_pages))
        urls = rule_index.with_crowded_match(parsed_pages.drop("html"))
        urls_with_rules = join_lookup(urls, host_rules, "host", "left", workspace)
        seeds = _compute_seed_scores(urls_with_rules, propagation.min_blocked_share)
        scores = _propagate_host_scores(
            workspace.stage(host_links(parsed_pages)), seeds, propagation, workspace
        )
        hosts = (
            host_rules.unionByName(scores, allowMissingColumns=True)
            .groupBy("host")
            .agg(*(F.max(name).alias(name) for name in ("rules", *_SIGNALS)))
        )
        enriched_urls = join_lookup(urls, hosts, "host", "left").withColumn(
            "decider", _best_matching_rule()
        )

    trust, distrust = (F.coalesce(signal, F.lit(0.0)) for signal in _SIGNALS)
    is_distrusted = (distrust >= propagation.min_distrust) & (distrust > trust)
    fallback_verdict = F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    return enriched_urls.select(
        "page_id",
        "host",
        "path",
        F.concat("decider.host", "decider.path").alias("rule"),
        F.coalesce("decider.verdict", fallback_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


class _RuleIndex:
    """Valid rules, deduplicated by domain and path `prefix`, with lookups by host and by prefix."""

    def __init__(self, rules: DataFrame, workspace: Workspace):
        domain = lower_ascii(F.col("host"))
        path = F.coalesce("path", F.lit(""))
        length = F.length(domain) + F.length(path)
        rule = record(length=length, verdict=F.col("verdict"), host=domain, path=path)
        self._workspace = workspace
        self._rules = workspace.stage(
            rules.filter((domain != "") & F.col("verdict").isin(ALLOW, BLOCK))
            .select(domain.alias("domain"), path.alias("prefix"), rule.alias("rule"))
            .groupBy("domain", "prefix")
            .agg(F.max("rule").alias("rule"))
        )
        # The set stays small: paths totalling n characters have at most ~sqrt(2n) distinct lengths.
        domains = self._rules.groupBy("domain").agg(
            (F.count("*") > MAX_LISTED_RULES).alias("crowded"),
            F.collect_set(F.length("prefix")).alias("lengths"),
        )
        num_labels = F.size(F.split("domain", r"\."))
        self._max_labels, self._any_crowded = domains.agg(
            F.max(num_labels), F.max("crowded")
        ).first()
        self._crowded = domains.filter("crowded").drop("crowded")

    def listed_per_host(self, urls: DataFrame) -> DataFrame:
        """Return `(host, rules)` for the hosts in `urls`, excluding the rules of large domains."""
        small_domain_rules = self._rules
        if self._any_crowded:
            flagged = join_lookup(
                small_domain_rules, self._crowded, "domain", "left", self._workspace
            )
            small_domain_rules = flagged.filter(F.col("lengths").isNull())
        rule_lists = small_domain_rules.groupBy("domain").agg(
            F.collect_list("rule").alias("rules")
        )
        matches = self._join_domains(urls.select("host").distinct(), rule_lists)
        return matches.groupBy("host").agg(
            F.flatten(F.collect_list("rules")).alias("rules")
        )

    def with_crowded_match(self, urls: DataFrame) -> DataFrame:
        """Add a `matched` column with the longest matching rule from a large domain, or null."""
        if not self._any_crowded:
            return urls.withColumn(
                "matched", F.lit(None).cast(self._rules.schema["rule"].dataType)
            )
        join_keys, path = ["host", "path"], F.col("path")
        prefix_lengths = F.filter("lengths", lambda length: length <= F.length(path))
        prefixes = F.explode(
            F.transform(prefix_lengths, lambda length: F.left(path, length))
        )
        candidates = self._join_domains(
            urls.select(*join_keys), self._crowded
        ).distinct()
        candidates = candidates.select(*join_keys, "domain", prefixes.alias("prefix"))
        matches = join_lookup(
            candidates, self._rules, ["domain", "prefix"], workspace=self._workspace
        )
        longest_matches = matches.groupBy(*join_keys).agg(
            F.max("rule").alias("matched")
        )
        return join_lookup(urls, longest_matches, join_keys, "left")

    def _join_domains(self, df: DataFrame, domains: DataFrame) -> DataFrame:
        """Join each row to the `domains` that match its host or one of its parent domains."""
        suffixes = (
            F.substring_index("host", ".", -n - 1) for n in range(self._max_labels or 1)
        )
        exploded = df.withColumn(
            "domain", F.explode(F.array_distinct(F.array(*suffixes)))
        )
        return join_lookup(exploded, domains, "domain", workspace=self._workspace)


def _best_matching_rule() -> Column:
    matching_rules = F.filter(
        "rules", lambda rule: F.col("path").startswith(rule["path"])
    )
    return F.greatest(F.array_max(matching_rules), "matched")


def _compute_seed_scores(urls: DataFrame, min_blocked_share: float) -> DataFrame:
    """Seed each host's trust and distrust from the fractions of its pages allowed and blocked."""
    allowed_share, blocked_share = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    )
    distrust_seed = F.when(blocked_share > min_blocked_share, blocked_share)
    masses = F.map_from_arrays(
        F.array(*map(F.lit, _SIGNALS)), F.array(allowed_share, distrust_seed)
    )
    return (
        urls.withColumn("verdict", _best_matching_rule()["verdict"])
        .groupBy("host")
        .agg(masses.alias("masses"))
        .select("host", F.explode("masses").alias("signal", "mass"))
        .filter(F.col("mass") > 0)
    )


def _propagate_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per host and signal that reaches it, with the score in the signal's column."""
    directions = zip(_SIGNALS, (("host", "target"), ("target", "host")))
    forward_edges, reverse_edges = (
        links.select(F.lit(signal), *endpoints).toDF("signal", "host", "target")
        for signal, endpoints in directions
    )
    edges = forward_edges.union(reverse_edges)
    tolerance = propagation.tolerance * max(
        propagation.min_distrust, 10**-_SCORE_DIGITS
    )
    scores = personalised_page_rank(
        edges, seeds, workspace, propagation.damping, tolerance, independent_seeds=True
    )
    # Round so that floating-point summation order cannot break a tie between trust and distrust.
    score = F.round("score", _SCORE_DIGITS)
    columns = (
        F.when(F.col("signal") == signal, score).alias(signal) for signal in _SIGNALS
    )
    return scores.select("host", *columns)
