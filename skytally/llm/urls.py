"""Filter URLs by rules and empirical Bayes host reputation, using only DataFrame operations.

Most hosts have few or no labelled pages, so the model is hierarchical. A host's bad-page rate has a
beta prior centred on its registered domain's estimate, the domain's prior on its public suffix's
estimate, and the suffix's prior on the corpus-wide rate. Each level's prior strength is estimated
from the data: the less overdispersion among siblings, the more they shrink towards their parent.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.amounts import wilson_lower_bound
from skytally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "site")

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

# Words that mark a page as gambling, pharmacy or adult spam.
SPAM_TERMS = ("adult", "bets", "casino", "jackpot", "pills", "porn", "spam", "viagra")

# Prior strength as a pseudo-count of pages: fallback for insufficient data, minimum and maximum.
DEFAULT_STRENGTH = 10.0
WEAKEST = 1.0
STRONGEST = 1000.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Reputation:
    """Beta posteriors of the bad-page rate, parameterised by ``mean`` and ``weight`` (in pages).

    For each of ``LEVELS``, ``posteriors`` holds a DataFrame and ``strengths`` the prior strength.
    """

    overall: float
    posteriors: dict[str, DataFrame]
    strengths: dict[str, float]
    suffixes: Sequence[str]


def label_pages(pages: DataFrame, spam_terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Label an unlabelled crawl heuristically, returning each ``url`` with a ``bad`` flag.

    A page is bad if its ``html`` is truncated or contains a spam term. Null HTML gets a null label.
    """
    pattern = "|".join(map(re.escape, spam_terms))
    is_spam = (
        F.col("html").rlike(rf"(?i)\b(?:{pattern})\b") if pattern else F.lit(False)
    )
    return pages.select(
        "url", (~F.col("html").rlike("(?i)</html>") | is_spam).alias("bad")
    )


def fit_reputation(
    labels: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> Reputation:
    """Fit host reputation from ``url`` and ``bad``, ignoring rows with no label or host.

    Rows are not deduplicated. Page counts are pre-aggregated per host before the shuffle.
    """
    host_counts = (
        labels.groupBy(_host().alias("host"))
        .agg(
            F.count("bad").alias("pages"),
            F.count_if(F.col("bad").cast("boolean")).alias("bad"),
        )
        .filter((F.col("pages") > 0) & (F.col("host") != ""))
    )
    counts = materialize(host_counts.select(*_host_hierarchy(suffixes), "pages", "bad"))
    sum_exprs = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    n_pages, n_bad = counts.agg(*sum_exprs).first()
    base_rate = ((n_bad or 0) + 0.5) / ((n_pages or 0) + 1)

    posteriors, strengths = {}, {}
    for parent, level in zip((None, *LEVELS), LEVELS):
        if parent is None:
            children = (
                counts.groupBy(level)
                .agg(*sum_exprs)
                .withColumn("prior", F.lit(base_rate))
            )
        else:
            priors = posteriors[parent].select(parent, F.col("mean").alias("prior"))
            children = (
                counts.groupBy(parent, level).agg(*sum_exprs).join(priors, parent)
            )
        strength = strengths[level] = _estimate_prior_strength(children)
        weight = F.col("pages") + strength
        mean = (F.col("bad") + strength * F.col("prior")) / weight
        posteriors[level] = materialize(
            children.select(level, mean.alias("mean"), weight.alias("weight"))
        )
    return Reputation(base_rate, posteriors, strengths, suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns for each ``url``.

    The longest matching rule applies, with ties going to the first listed. If none matches, a page
    is blocked when its host's ``bad_share`` exceeds ``max_bad_share`` at the given ``confidence``,
    i.e. when the posterior lower bound ``bad_share_at_least`` exceeds it. A host with no labelled
    pages falls back to the estimate for its domain or suffix.

    A URL that is null or lacks ``://`` gets an empty host and path and the corpus-wide reputation.
    Duplicate rows get the same verdict. Input columns are kept unless an added one has their name.
    """
    parsed = pages.withColumns({"host": _host(), "path": _url_part(2)})
    host_scores = materialize(
        _score_hosts(parsed.select("host").distinct(), reputation, confidence)
    )
    rule = _longest_matching_rule(rules)
    fallback_verdict = F.when(
        F.col("bad_share_at_least") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return (
        parsed.drop("bad_share", "bad_share_at_least")
        .join(host_scores, "host", "left")
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": F.coalesce(rule["verdict"], fallback_verdict),
            }
        )
    )


def _url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)", group
    )


def _host() -> Column:
    return F.translate(
        _url_part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def _host_hierarchy(suffixes: Sequence[str]) -> list[Column]:
    """Derive the ``LEVELS`` columns from ``host``.

    The site excludes user info, port and trailing dot. IP addresses have an empty suffix.
    """
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])\z")
    n_labels = F.lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = F.substring_index(site, ".", -length).isin(*suffixes)
        n_labels = F.when(is_public_suffix, length).otherwise(n_labels)

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return [
        F.when(is_ip_address, "").otherwise(get_last_labels(n_labels)).alias("suffix"),
        F.when(is_ip_address, site)
        .otherwise(get_last_labels(n_labels + 1))
        .alias("domain"),
        site.alias("site"),
    ]


def _estimate_prior_strength(children: DataFrame) -> float:
    """Estimate the beta-binomial concentration by the method of moments.

    Given an intraclass correlation r among a child's pages, its squared standardised residual has
    mean 1 + (pages - 1) r, and the concentration is 1 / r - 1. Children are weighted by the
    information they carry about r, which saturates so that one very large host cannot dominate.
    """
    pages, prior = F.col("pages"), F.col("prior")
    squared_residual = (F.col("bad") - pages * prior) ** 2 / (
        pages * prior * (1 - prior)
    )
    weight = 1 / (pages + DEFAULT_STRENGTH)
    n_children, excess_var, max_excess_var = (
        children.filter(pages > 1)
        .agg(
            F.count("*"),
            F.sum(weight * (squared_residual - 1)),
            F.sum(weight * (pages - 1)),
        )
        .first()
    )
    if n_children < 2:
        return DEFAULT_STRENGTH
    return (
        STRONGEST
        if excess_var <= 0
        else round(min(max(max_excess_var / excess_var - 1, WEAKEST), STRONGEST), 6)
    )


def _score_hosts(
    hosts: DataFrame, reputation: Reputation, confidence: float
) -> DataFrame:
    join_keys = [
        F.when(F.col("host") != "", F.col(level)).alias(level) for level in LEVELS
    ]
    scored = hosts.select("host", *_host_hierarchy(reputation.suffixes)).select(
        "host", *join_keys
    )
    for level in LEVELS:
        posterior = reputation.posteriors[level].toDF(
            level, f"{level}_mean", f"{level}_weight"
        )
        scored = scored.join(posterior, level, "left")
    mean = F.coalesce(
        "site_mean", "domain_mean", "suffix_mean", F.lit(reputation.overall)
    )
    weight = F.coalesce("site_weight", F.lit(reputation.strengths["site"]))
    # A beta distribution has the same variance as a sample proportion with n = weight + 1.
    lower_bound = wilson_lower_bound(mean, weight + 1, NormalDist().inv_cdf(confidence))
    return scored.select(
        "host", mean.alias("bad_share"), lower_bound.alias("bad_share_at_least")
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
