"""Judge URLs by rules and by the reputation of their hosts, with SQL functions only.

A rule allows or blocks a host, with its subdomains, below a path.  Where no
rule fits, pages with a known outcome speak for their host.  A host with few of
them borrows from its registered domain, that from its public suffix, and that
from all pages: each level's share of bad pages is the mean of a beta prior for
the level below, and the prior's strength is learned from how much the shares
below differ from it.  A host is blocked once even the low end of its posterior
is clearly worse than the share of all pages, so one without a record of its
own is seldom blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.text import WORD, ascii_lower, read_text_table, stored


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Public suffixes of more than one label; any other host's suffix is its last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.nz", "co.jp", "com.br", "co.in", "co.za")
#: A host is blocked if the odds that a page of it is bad exceed those of all pages so many times,
#: with the confidence of ``DEVIATIONS``.  At 1, half of all large hosts would go.
TIMES_WORSE = 2.0
DEVIATIONS = 1.645
WEAKEST, STRONGEST = 1.0, 1000.0
#: The pages of one host are spread over so many parts when they meet its record.
HOST_PARTS = 32
#: A page is junk if runs of symbols break up more than this share of its words.
JUNK_SHARE = 0.3
#: Words in a URL that speak for spam, gambling, adult content or advertising.
UNWANTED = r"(?i)(?:^|[^a-z])(?:ads|adult|bets|betting|casinos?|escorts?|pills|poker|porn|spam|viagra|warez|xxx)(?:[^a-z]|$)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return ascii_lower(F.coalesce(host, F.lit(""))), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host."""
    long = "|".join(s.replace(".", r"\.") for s in LONG_SUFFIXES)
    suffix = F.regexp_extract(host, rf"(?:^|\.)({long}|[^.]*)$", 1)
    domain = F.regexp_extract(host, rf"([^.]*\.(?:{long}|[^.]*))$", 1)
    return F.when(domain == "", host).otherwise(domain), suffix


def _prior_strength(children: DataFrame) -> float:
    """Pages that a parent's share counts for, by moments over ``children`` (pages, bad, parent_share).

    For a beta-binomial the squared deviation of a child's share from its
    parent's is p(1-p) * (1/n + (1 - 1/n) / (strength + 1)) on average.
    """
    p, n = F.col("parent_share"), F.col("pages")
    spread = p * (1 - p)
    found = children.where((n > 1) & (spread > 0)).agg(
        F.sum(n * F.pow(F.col("bad") / n - p, 2)).alias("seen"),
        F.sum(spread).alias("by_chance"),
        F.sum(spread * (n - 1)).alias("by_child"),
    ).first()
    if not found["by_child"]:
        return WEAKEST
    correlation = (found["seen"] - found["by_chance"]) / found["by_child"]
    return min(STRONGEST, max(WEAKEST, 1 / correlation - 1 if correlation > 0 else STRONGEST))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages for each host of ``outcomes`` (host, bad).

    ``bad`` is true, false, or null for a page without a known outcome.
    Returns (host, pages, share, low, overall): known outcomes, mean and low
    end, and the share of bad pages among all.
    """
    known = F.col("bad").isNotNull()
    hosts = outcomes.groupBy("host").agg(
        F.sum(known.cast("long")).alias("pages"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad"))
    domain, suffix = registered_domain(F.col("host"))
    hosts = stored(hosts.withColumn("domain", domain).withColumn("suffix", suffix))
    add = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("domain", "suffix").agg(*add)
    suffixes = domains.groupBy("suffix").agg(*add)
    total = suffixes.agg(*add).first()
    overall = ((total["bad"] or 0) + 1.0) / ((total["pages"] or 0) + 2.0)

    def shrunk(children: DataFrame) -> DataFrame:
        strength = _prior_strength(children)
        bad, all_pages = F.col("bad") + strength * F.col("parent_share"), F.col("pages") + strength
        return children.withColumn("share", bad / all_pages).withColumn("weight", all_pages)

    parent = lambda df, key: df.select(key, F.col("share").alias("parent_share"))
    suffixes = shrunk(suffixes.withColumn("parent_share", F.lit(overall)))
    domains = shrunk(domains.join(parent(suffixes, "suffix"), "suffix"))
    hosts = shrunk(hosts.join(parent(domains, "domain"), "domain"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return hosts.select("host", "pages", "share", (F.col("share") - DEVIATIONS * deviation).alias("low"),
                        F.lit(overall).alias("overall"))


def is_junk(html: Column) -> Column:
    """Whether symbols break up the text of a page; null for a page without text."""
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")
    return F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]{2,}")) / F.nullif(
        F.regexp_count(text, F.lit(WORD)), F.lit(0)) > JUNK_SHARE


def is_bad(url: Column, html: Column) -> Column:
    """Whether a page is junk or its URL has an unwanted word; null if neither its URL nor its text tells."""
    return F.when(url.rlike(UNWANTED), True).otherwise(is_junk(html))


def judge_urls(pages: DataFrame, url_col: str, outcome_col: str, rules: tuple[Rule, ...] = RULES,
               times_worse: float = TIMES_WORSE) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``), replacing columns of these names.

    ``outcome_col`` names a boolean column: true for pages known to be bad,
    null for those not known.  Null or malformed URLs share the empty host.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    record = host_reputation(rows.select("host", F.col("page")[outcome_col].alias("bad")))
    low, overall = F.col("low"), F.col("overall")
    blocked = record.where(low * (1 - overall) > times_worse * overall * (1 - low)).select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part"), F.lit("block").alias("judged"))
    new = ("host", "path", "rule", "verdict")
    rows = rows.withColumn("part", F.pmod(F.hash(F.col("page")[url_col]), F.lit(HOST_PARTS)))
    return rows.join(blocked, ["host", "part"], "left").select(
        *[F.col("page")[c].alias(c) for c in pages.columns if c not in new],
        "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "judged", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page: host, path, the rule that decides it, if any, and whether it is allowed.

    Pages that no rule decides follow how many bad pages their host is known to serve.
    """
    pages = read_text_table(spark, tables_dir, "pages").select("page_id", "url", is_bad(F.col("url"), F.col("html")).alias("bad"))
    return judge_urls(pages, "url", "bad").drop("url", "bad")
