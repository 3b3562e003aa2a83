"""Allow or block pages based on URL rules and the host link graph, using only built-in functions.

A matching rule determines a URL's verdict. The rules also mark hosts as trusted or blocked seeds.
Personalised PageRank propagates trust from its seeds along the links between hosts, and distrust
in reverse, to the hosts that link to blocked ones. The net score classifies a host's other pages.

Distrust is divided among all hosts that link to a target, so a high in-degree dilutes it. Each
host is therefore also scored by its exposure: the fraction of its outlinks leading to blocked hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from featuretide.functions.columns import evaluate_once, explode_records, record
from featuretide.functions.numbers import or_zero
from featuretide.operators.lookup import Lookup
from featuretide.session import stored

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)"""
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule must {ALLOW} or {BLOCK} a host")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = _lower_ascii(lit(f".{self.host}"))
        return concat(lit("."), host).endswith(host_suffix) & path.startswith(self.path)


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for reputation propagation and the blocking threshold.

    Each seed starts with a score of 1, and a host propagates the fraction ``damping`` of its
    incoming score to its neighbours. A host is blocked when either its distrust minus its trust
    or its exposure reaches ``threshold``.
    """

    damping: float = 0.85
    iterations: int = 20
    threshold: float = 0.1


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages`` must have ``page_id``, ``url`` and ``html``. The longest matching rule applies, with
    ties resolved in favour of blocking. A host is a seed if the rules give most of its pages the
    same verdict; ``seeds`` can supply any number of additional ``host`` and ``verdict`` rows.

    A URL that is null or lacks ``://`` gets an empty host and path, and is allowed. HTML is scanned
    in full regardless of length, and null HTML has no links. Each input row yields one output row,
    even with null ids or duplicates. Other columns are ignored. Empty input yields empty output.
    """
    parsed = pages.select("page_id", evaluate_once(_parse_url(col("url"))).alias("at"))
    rule_match = evaluate_once(
        _match_rule(rules, col("at.host"), col("at.path"))
    ).alias("ruling")
    with_rules = parsed.select("page_id", "at.*", rule_match).select(
        "page_id", "host", "path", "ruling.*"
    )

    majority_verdicts = [
        when(2 * count_if(col("verdict") == verdict) > count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    seed_hosts = with_rules.groupBy("host").agg(
        coalesce(*majority_verdicts).alias("verdict")
    )
    if seeds is not None:
        seed_hosts = seed_hosts.union(
            seeds.select(_lower_ascii(col("host")), "verdict")
        )
    links = stored(host_links(pages), "links")
    seed_hosts = stored(seed_hosts.dropna(), "seeds")
    reputation = stored(
        compute_host_reputation(links, seed_hosts, settings), "reputation"
    )
    exposure = compute_host_exposure(links, seed_hosts, reputation, settings)
    host_scores = stored(reputation.join(exposure, "host", "left"), "standing")

    trust = or_zero(col("trust"))
    distrust = or_zero(col("distrust"))
    risk_score = greatest(distrust - trust, col("exposure"))
    link_verdict = when(F.round(risk_score, 9) >= settings.threshold, BLOCK).otherwise(
        ALLOW
    )
    scored_pages = Lookup(host_scores, ["host"]).attach(with_rules)
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", link_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct links from ``source`` to ``target`` hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(LINKED_HOST_PATTERN), 1))
    source = _parse_url(col("url"))["host"].alias("source")
    links = pages.select(source, explode(targets).alias("target"))
    links = links.withColumn("target", _lower_ascii(col("target")))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    Both are personalised PageRank scores, computed by summing the mass received at each hop. They
    are propagated together, keyed by the seed's verdict. Mass sent to a high in-degree host is
    pre-aggregated before the shuffle, and hosts with many links are salted.
    """
    forward_edge = record(verdict=lit(ALLOW), host="source", neighbour="target")
    reverse_edge = record(verdict=lit(BLOCK), host="target", neighbour="source")
    edges = stored(
        links.select(explode_records(forward_edge, reverse_edge)), "host-links"
    )
    keys = ["verdict", "host"]
    degrees = stored(edges.groupBy(*keys).agg(count("*").alias("degree")), "degrees")

    initial_mass = seeds.select(*keys).dropna().distinct().withColumn("mass", lit(1.0))
    mass_by_hop = [stored(initial_mass, "wave")]
    for _ in range(settings.iterations):
        share = (settings.damping * col("mass") / col("degree")).alias("share")
        host_shares = stored(
            mass_by_hop[-1].join(degrees, keys).select(*keys, share), "shares"
        )
        if host_shares.isEmpty():
            break
        contributions = (
            Lookup(host_shares, keys).attach(edges).filter(col("share").isNotNull())
        )
        by_neighbour = contributions.groupBy("verdict", col("neighbour").alias("host"))
        mass_by_hop.append(
            stored(by_neighbour.agg(F.sum("share").alias("mass")), "wave")
        )

    totals = [
        or_zero(F.sum(when(col("verdict") == verdict, col("mass")))).alias(name)
        for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
    ]
    return reduce(DataFrame.unionByName, mass_by_hop).groupBy("host").agg(*totals)


def compute_host_exposure(
    links: DataFrame,
    seeds: DataFrame,
    reputation: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return every ``host`` with a positive ``exposure``, excluding blocked seeds.

    Blocked seeds have an exposure of 1. For any other host it is ``damping`` times the mean
    exposure of its link targets, minus its own trust, regardless of the targets' in-degree.
    A host whose trust fully offsets its exposure propagates none.
    """
    blocked = seeds.filter(col("verdict") == BLOCK).select(
        "host", lit(1.0).alias("exposure")
    )
    exposed = blocked.limit(0)
    if links.isEmpty():
        return exposed
    blocked = stored(blocked.distinct(), "blocked")
    degrees = links.groupBy(col("source").alias("host")).agg(count("*").alias("degree"))
    source_hosts = degrees.join(blocked, "host", "anti").join(
        reputation, "host", "left"
    )
    source_hosts = stored(source_hosts.select("host", "degree", "trust"), "linkers")
    edges = links.select("source", col("target").alias("host"))

    exposure = settings.damping * col("reached") / col("degree") - or_zero(col("trust"))
    exact_sum = F.sum(col("exposure").cast("decimal(20, 12)"))
    total = None
    for _ in range(settings.iterations):
        exposed_edges = (
            Lookup(blocked.union(exposed), ["host"])
            .attach(edges)
            .dropna(subset="exposure")
        )
        sums = exposed_edges.groupBy(col("source").alias("host")).agg(
            F.sum("exposure").alias("reached")
        )
        scored = sums.join(source_hosts, "host").select(
            "host", exposure.alias("exposure")
        )
        exposed = stored(scored.filter(col("exposure") > 0), "exposure")
        # Exposure never decreases, so an unchanged sum means that every host has converged.
        previous_total = total
        total = exposed.agg(exact_sum).first()[0]
        if total == previous_total:
            break
    return exposed


def _parse_url(url: Column) -> Column:
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    return record(host=_lower_ascii(host), path=path)


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the highest-priority matching ``rule`` and its ``verdict``, or null if none match."""
    by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(
            rule.fits(host, path),
            record(rule=lit(rule.name), verdict=lit(rule.verdict)),
        )
        for rule in by_priority
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
