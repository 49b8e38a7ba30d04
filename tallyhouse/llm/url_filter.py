"""Allow or block pages using explicit URL rules, falling back to host reputation.

Reputation is a hierarchical beta-binomial model. Page labels are aggregated from host to registered
domain to public suffix, and each level's posterior is the prior mean for the level below. A host
with many labelled pages is scored mostly on its own data; one with few or none is shrunk towards
its domain, and the domain towards its suffix. Each level's prior strength is fitted from the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import shrinkage
from tallyhouse.llm.quality_rules import apply_rules
from tallyhouse.llm.rows import join_lookup, pack, unpack
from tallyhouse.runtime import materialize

# Common multi-label public suffixes. Top-level domains are always treated as suffixes.
COMMON_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "blogspot.com",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
    ),
    *(
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
        "com.co",
        "com.mx",
        "com.tr",
        "github.io",
    ),
    *("gov.uk", "ne.jp", "net.au", "org.au", "org.uk"),
)

_LEVELS = ("suffix", "domain", "site")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class ReputationPolicy:
    """Policy that blocks a host if the lower bound of its bad-page rate exceeds ``max_bad_rate``.

    The lower bound is the posterior mean minus ``deviations`` standard deviations.
    """

    max_bad_rate: float = 0.5
    deviations: float = 1.645
    suffixes: Sequence[str] = COMMON_SUFFIXES


DEFAULT_POLICY = ReputationPolicy()


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def label_by_content(pages: DataFrame) -> DataFrame:
    """Generate labels for an unlabelled crawl: a page is bad if its text fails the quality rules.

    Pages with null ``html`` are skipped.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    )
    fetched = pages.filter(F.col("html").isNotNull())
    texts = fetched.select(
        "url", F.regexp_replace("html", markup_pattern, " ").alias("text")
    )
    return apply_rules(texts).selectExpr("url", "rule_failed AS is_bad")


def host_reputation(
    urls: DataFrame, labels: DataFrame, policy: ReputationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the posterior ``bad_rate`` and ``bad_rate_low`` for each ``site`` in either input.

    Both inputs need a ``url`` column, and ``labels`` also needs a nullable ``is_bad``. A site is a
    host stripped of userinfo, port and trailing dot. An IP address is treated as its own domain,
    with an empty suffix.
    """
    observations = labels.select("url", "is_bad").unionByName(
        urls.select("url"), allowMissingColumns=True
    )
    site_counts = (
        observations.select(
            _normalise_host(url_host(F.col("url"))).alias("site"), "is_bad"
        )
        .groupBy("site")
        .agg(F.count("is_bad").alias("trials"), F.count_if("is_bad").alias("failures"))
        .filter("site != ''")
    )
    groups = materialize(
        site_counts.withColumns(_parent_domains(F.col("site"), policy.suffixes))
    )

    level_stats = []
    for depth in reversed(range(len(_LEVELS))):
        parent_cols = _LEVELS[:depth]
        strength = shrinkage.fit_prior_strength(groups, parent_cols)
        level_stats.insert(0, (groups, strength))
        if parent_cols:
            groups = materialize(
                shrinkage.pool_sibling_counts(groups, strength, parent_cols)
            )

    (groups, strength), *child_stats = level_stats
    prior = shrinkage.overall_rate(groups, strength)
    scored = groups.withColumn("bad_rate", shrinkage.posterior_mean(prior, strength))
    for parent, level, (groups, strength) in zip(
        _LEVELS, _LEVELS[1:], child_stats, strict=False
    ):
        priors = scored.selectExpr(parent, "bad_rate AS prior")
        rate = shrinkage.posterior_mean(F.col("prior"), strength)
        scored = join_lookup(groups, priors, parent, F.col(level)).withColumn(
            "bad_rate", rate
        )
        scored = materialize(scored.drop("prior"))

    rate = F.col("bad_rate")
    stddev = F.sqrt(rate * (1 - rate) / (F.col("trials") + strength + 1))
    lower_bound = F.greatest(rate - policy.deviations * stddev, F.lit(0.0))
    return scored.withColumn("bad_rate_low", lower_bound)


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low``.

    The longest matching rule sets the verdict to ``allow`` or ``block``, with ``block`` taking
    precedence on ties. If no rule matches, ``rule`` is null and host reputation is used. A URL that
    is null or lacks ``://`` has an empty host and path, has no reputation, and is allowed. Labels
    are not deduplicated, and if there are no labels, no host is blocked by reputation.
    """
    reputation = host_reputation(pages, labels, policy).select(
        "site", "bad_rate", "bad_rate_low"
    )
    url = F.col("url")
    parsed = pack(
        pages, host=url_host(url), path=url_path(url), spread=F.xxhash64("page_id", url)
    )
    scored = join_lookup(
        parsed.withColumn("site", _normalise_host(F.col("host"))),
        reputation,
        "site",
        F.col("spread"),
    )
    host_verdict = F.when(
        F.col("bad_rate_low") > policy.max_bad_rate, "block"
    ).otherwise("allow")
    rule_match = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    classified = scored.withColumns(
        {
            "rule": rule_match.rule,
            "verdict": F.coalesce(rule_match.verdict, host_verdict),
        }
    )
    return unpack(
        classified, ["host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"]
    )


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))


def _normalise_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _parent_domains(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Return a site's longest public suffix and registered domain (the suffix plus one label)."""
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for num_labels in sorted({name.count(".") + 1 for name in suffixes}):
        candidate = F.substring_index(site, ".", -num_labels)
        is_public = candidate.isin(
            *(name for name in suffixes if name.count(".") + 1 == num_labels)
        )
        suffix = F.when(is_public, candidate).otherwise(suffix)
        domain = F.when(
            is_public, F.substring_index(site, ".", -num_labels - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"^([\d.]+|\[.*\])$")
    return {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, site).otherwise(domain),
    }


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    match_exprs = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
