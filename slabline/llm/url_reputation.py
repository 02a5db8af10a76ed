"""URL filtering by rules and by the reputation of hosts.

Rules decide where one fits. Elsewhere a host is judged by the outcomes of
its labelled pages. Few pages say little, so a host's rate of good pages is
drawn towards that of its registered domain, which is drawn towards that of
its suffix, which is drawn towards the overall rate. How strongly is learned
from how much the rates differ at each level (beta-binomial model). A host
is blocked if its rate is below the limit with high probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabline.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and the paths under ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The host in lower case; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (name, verdict), or null."""
    ordered = sorted(rules, key=lambda r: -len(r.name))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    found = [F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<name:string,verdict:string>")


def suffix_of(host: Column, long_suffixes: Sequence[str]) -> Column:
    """The part of a host under which domains are registered: its last label,
    or the last two where they are listed."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column, long_suffixes: Sequence[str]) -> Column:
    """The registered domain: the suffix and one label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), F.substring_index(host, ".", -3)).otherwise(two)


def _prior_strength(level: DataFrame) -> float:
    """How many pages the prior of a level weighs, by the method of moments
    from its rows' page counts n and good pages k."""
    s = level.agg(
        F.count("*").alias("rows"), F.sum("n").alias("n"), F.sum("k").alias("k"),
        F.sum(F.col("k") * F.col("k") / F.col("n")).alias("kk"), F.sum(F.col("n").cast("double") * F.col("n")).alias("nn"),
    ).first()
    if not s["n"] or s["k"] in (0, s["n"]) or s["rows"] < 2:
        return 10.0  # the rates can't be seen to differ
    p = s["k"] / s["n"]
    spread = s["kk"] - s["n"] * p * p - p * (1 - p) * (s["rows"] - 1)
    share = spread / (p * (1 - p) * (s["n"] - s["nn"] / s["n"] - (s["rows"] - 1)) or 1)
    share = min(max(share, 1e-3), 0.9)
    return (1 - share) / share


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = ("co.uk", "com.au", "co.jp", "com.br")) -> DataFrame:
    """(host, rate, upper): the expected share of good pages of each host and
    a bound that it stays below with a probability of about 0.975, from
    labelled pages (host, good). Null labels are left out."""
    good = F.col("good").cast("boolean")
    # Every level and its prior read these counts, so pages are labelled once.
    counts = stored(
        outcomes.where(good.isNotNull()).groupBy("host").agg(F.count("*").alias("n"), F.count_if(good).alias("k")), "host-outcomes")
    hosts = counts.select(
        "*", domain_of(F.col("host"), long_suffixes).alias("domain"), suffix_of(F.col("host"), long_suffixes).alias("suffix"))
    sums = [F.sum("n").alias("n"), F.sum("k").alias("k")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = hosts.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    overall = ((total["k"] or 0) + 1) / ((total["n"] or 0) + 2)

    def shrunk(prior, strength: float) -> Column:
        return (F.col("k") + prior * strength) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", shrunk(F.lit(overall), _prior_strength(suffixes)).alias("suffix_rate"))
    by_domain = domains.join(by_suffix, "suffix").select(
        "domain", shrunk(F.col("suffix_rate"), _prior_strength(domains)).alias("domain_rate"))
    strength = _prior_strength(hosts)
    rate = shrunk(F.col("domain_rate"), strength)
    # score interval of the posterior: wide where few pages are known
    weight, p, zz = F.col("n") + strength, F.col("rate"), 1.96**2
    upper = (p + zz / (2 * weight) + 1.96 * F.sqrt(p * (1 - p) / weight + zz / (4 * weight * weight))) / (1 + zz / weight)
    return hosts.join(by_domain, "domain").withColumn("rate", rate).select("host", "rate", upper.alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
               url_col: str = "url", least_good: float = 0.5) -> DataFrame:
    """Per page its id, host, path, rule and verdict (allow or block).

    Without a rule, a host is blocked if fewer than ``least_good`` of its
    pages are good with high probability; hosts without labelled pages are
    allowed. Null urls and such without ``://`` have an empty host and path.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    bad = host_reputation(outcomes).where(F.col("upper") < least_good).select("host", F.lit("block").alias("reputation"))
    return ruled.join(bad, "host", "left").select(
        id_col, "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", "reputation", F.lit("allow")).alias("verdict"))


def wordy(html: Column, least_words: int = 20, most_marks: float = 0.25) -> Column:
    """Whether a page is good by its own text: it has words outside its
    markup, and few of them carry runs of symbols."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    words = F.regexp_count(text, F.lit(r"\p{L}+"))
    return (words >= least_words) & (F.regexp_count(text, F.lit(r"[#$%*&]{3}")) <= words * most_marks)
