"""Filtering urls by list rules and by the reputation of their host.

Labelled pages say how often a host's pages were good. A host with few labels tells little, so its
rate is shrunk towards that of its registered domain, the domain's towards that of its suffix, and the
suffix's towards the rate of all. Each level is a beta prior for the one below, with the weight that
fits how much the rates of that level differ. A host without labels has the rate that its domain and
suffix suggest, with their uncertainty added to its own. A page is blocked if its host's rate of good
pages is below the threshold with high probability.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import stored

#: A host and the start of a path, and what to do with urls there and on the host's subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Suffixes of several labels under which sites register their domains.
SUFFIXES = frozenset(
    f"{label}.{country}"
    for country, labels in {
        "ar": "com edu gob net org", "at": "ac co gv or", "au": "asn com edu gov id net org", "bd": "com edu gov net org",
        "bo": "com edu gob org", "br": "com edu gov net org", "cn": "ac com edu gov net org", "co": "com edu gov net org",
        "cy": "ac com gov org", "ec": "com edu gob org", "eg": "com edu gov org", "gr": "com edu gov org", "hk": "com edu gov net org",
        "hu": "co org", "id": "ac co go or sch web", "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net org res",
        "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go or", "kr": "ac co go ne or pe re", "lk": "ac com gov org",
        "mx": "com edu gob net org", "my": "com edu gov net org", "ng": "com edu gov org", "np": "com edu gov org",
        "nz": "ac co geek gen govt iwi maori net org school", "pe": "com edu gob org", "ph": "com edu gov net org",
        "pk": "com edu gov net org", "pl": "com edu gov net org", "py": "com edu gov org", "ru": "com msk net org spb",
        "sa": "com edu gov org", "sg": "com edu gov net org", "th": "ac co go in net or", "tr": "com edu gov net org",
        "tw": "com edu gov idv net org", "ua": "com edu gov kiev net org", "ug": "ac co go or",
        "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub org", "ve": "com edu gob org",
        "vn": "com edu gov net org", "za": "ac co gov net org web",
    }.items()
    for label in labels.split()
)
LEAST_GOOD_RATE = 0.5
#: Standard deviations between the posterior mean and the bound that is compared.
BOUND = 1.645


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def server_of(host: Column) -> Column:
    """The host without user name and port, which pages of one server may or may not have."""
    return F.regexp_extract(host, r"(?s)^(?:.*@)?(\[[^\]]*\]|[^:]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, start = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _levels(host: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """The host's registered domain and its suffix: the longest of ``suffixes`` that fits, or its last label.

    An IP address isn't part of a domain, so it stands for both.
    """
    labels = F.lit(1)
    for count in sorted({s.count(".") + 1 for s in suffixes}):
        fits = F.substring_index(host, ".", -count).isin([s for s in suffixes if s.count(".") + 1 == count])
        labels = F.when(fits, count).otherwise(labels)
    parts = F.split(host, r"\.")
    address = host.rlike(r"^\[|^\d+\.\d+\.\d+\.\d+$")
    last = lambda n: F.when(address, host).otherwise(F.array_join(F.slice(parts, -F.least(n, F.size(parts)), n), "."))
    return {"domain": last(labels + 1), "suffix": last(labels)}


def _with_weight(level: DataFrame) -> DataFrame:
    """Add the weight of the column ``prior`` that fits how much a level's rates differ from it (by moments).

    A few members can't show how much others differ, so a usual share counts as one more member.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    square = (F.col("good") - F.col("n") * F.col("prior")) ** 2
    # The expected square is n * spread * (1 + (n - 1) * share); the weight is 1 / share - 1.
    share = F.try_divide(F.sum(square - F.col("n") * spread), F.sum(F.col("n") * (F.col("n") - 1) * spread))
    fitted, members = level.agg(share, F.count_if(F.col("n") > 1)).first()
    fitted = 0.1 if fitted is None else (min(max(fitted, 0.001), 0.5) * members + 0.1) / (members + 1)
    return level.withColumn("weight", F.lit(1 / fitted - 1))


def _posterior(n: Column, good: Column, weight: Column, prior: Column, doubt: Column) -> tuple[Column, Column]:
    """Mean and variance of a rate after ``good`` of ``n`` pages; ``doubt`` is the variance of ``prior`` itself."""
    mean = (good + weight * prior) / (n + weight)
    passed_on = (weight / (n + weight)) ** 2 * doubt
    return mean, (mean * (1 - mean) + (n + weight) * passed_on) / (n + weight + 1)


def _below(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """The children with their prior and its variance: the parent's posterior without the child's own pages."""
    above = parents.select(on, *(F.col(c).alias(f"_{c}_") for c in ("n", "good", "weight", "prior", "doubt")))
    others = F.col("_n_") - F.col("n"), F.col("_good_") - F.col("good")
    prior, doubt = _posterior(*others, F.col("_weight_"), F.col("_prior_"), F.col("_doubt_"))
    joined = children.join(above, on).withColumns({"prior": prior, "doubt": doubt})
    return _with_weight(joined.drop("_n_", "_good_", "_weight_", "_prior_", "_doubt_"))


def host_reputation(outcomes: DataFrame, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """Per host: labelled and good pages, mean and standard deviation of its posterior rate of good pages.

    ``outcomes`` has ``host`` and ``good`` (boolean), which is null for a page without a label. Rows with
    an empty host are left out. ``suffixes`` are those of several labels; any last label is one too.
    """
    rows = outcomes.where("host <> ''")
    good = F.coalesce(F.sum(F.col("good").cast("bigint")), F.lit(0))
    counts = rows.groupBy("host").agg(F.count("good").alias("n"), good.alias("good"))
    counts = stored(counts.withColumns(_levels(F.col("host"), suffixes)), "hosts")
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]

    n, good = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    everywhere = (good + 1) / (n + 2)
    top = {"prior": F.lit(everywhere), "doubt": F.lit(everywhere * (1 - everywhere) / (n + 3))}
    endings = counts.groupBy("suffix").agg(*sums).withColumns(top)
    domains = _below(counts.groupBy("suffix", "domain").agg(*sums), _with_weight(endings), "suffix")
    hosts = _below(counts, domains.drop("suffix"), "domain")
    rate, variance = _posterior(*(F.col(c) for c in ("n", "good", "weight", "prior", "doubt")))
    return hosts.select("host", "n", "good", rate.alias("rate"), F.sqrt(variance).alias("deviation"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, key: str = "page_id", url: str = "url", rules: dict[str, str] | None = None,
    suffixes: Collection[str] = SUFFIXES,
) -> DataFrame:
    """Per page: id, host, path, rule, good_rate (null for an empty host) and verdict.

    ``outcomes`` has ``url`` and ``good`` for labelled pages. A rule decides where one fits. Otherwise a
    page is blocked if the upper bound of its host's rate of good pages is below the threshold; for a
    host without labels, the labels of its domain and suffix say so. A null url, or one without ``://``,
    has an empty host and path and is allowed. Every row of ``pages`` gives one row. ``suffixes`` are
    those of several labels under which domains are registered. Pages on all ports of a host share its reputation.
    """
    rules = RULES if rules is None else rules
    labelled = outcomes.select(server_of(host_of(F.col("url"))).alias("host"), "good")
    unlabelled = pages.select(server_of(host_of(F.col(url))).alias("host"), F.lit(None).cast("boolean").alias("good"))
    reputation = host_reputation(labelled.unionByName(unlabelled), suffixes)
    parts = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = reputation.select(F.col("host").alias("_server_"), "rate", "deviation")
    judged = parts.join(known, server_of(F.col("host")) == F.col("_server_"), "left")
    bad = F.coalesce(F.col("rate") + BOUND * F.col("deviation") < LEAST_GOOD_RATE, F.lit(False))
    verdict = F.when(bad, "block").otherwise("allow")
    for action in ("allow", "block"):
        verdict = F.when(F.col("rule").isin([r for r, a in rules.items() if a == action]), action).otherwise(verdict)
    return judged.select(key, "host", "path", "rule", F.col("rate").alias("good_rate"), verdict.alias("verdict"))
