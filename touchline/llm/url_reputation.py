"""URL filtering by written rules and by the reputation of hosts.

A host's share of good pages is estimated by empirical Bayes. Few pages say
little about a host, so its counts are added to a beta prior around the
estimate of its registered domain, which is itself drawn towards its suffix,
and that towards all pages. How strongly each level pulls is read from the
data: the more the members of a level differ beyond chance, the weaker the
prior. A URL is blocked only if even at the upper end of its host's posterior
interval, the odds of a good page are clearly lower than among all pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored

# Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "com.br", "co.in", "co.jp", "co.nz", "co.za")
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def url_host(url: Column) -> Column:
    """Host of a URL, ASCII letters in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three below a two-label suffix."""
    pair = F.substring_index(host, ".", -2)
    return F.when(pair.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(pair)


def public_suffix(domain: Column) -> Column:
    """What follows the first label of a registered domain; all of it if
    there is only one."""
    rest = F.regexp_extract(domain, r"(?s)^[^.]*\.(.+)$", 1)
    return F.when(rest == "", domain).otherwise(rest)


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], give: int) -> Column:
    """The longest written rule (``give`` 0) that fits, or its verdict (1).

    A rule ``host/path`` fits the host and its subdomains where the path
    starts with its own. The list is written by hand and short."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule[0].partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest),
                           F.lit(rule[give])))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _strength(rows: DataFrame, mean: str) -> float:
    """Weight, in pages, of the prior that the parents' ``mean`` gives: from
    how far shares differ beyond binomial chance, pooled over all rows."""
    chance = F.col(mean) * (1 - F.col(mean))
    share = F.col("good") / F.col("n")
    found = rows.filter("n > 0").agg(
        F.sum(F.col("n") * (share - F.col(mean)) ** 2 - chance).alias("beyond"),
        F.sum((F.col("n") - 1) * chance).alias("most")).first()
    if not found["most"]:
        return 1.0
    alike = min(max(found["beyond"] / found["most"], 1e-4), 1 / 3)
    return 1 / alike - 1


def host_reputation(pages: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages for every host in either table.

    ``pages`` has ``host``; ``outcomes`` has ``host`` and the boolean ``good``
    (rows where it is null are unlabelled). Returns host, share, lowest and
    highest (a two-sided interval of ``z`` standard deviations), and overall,
    the share of good pages on all hosts. Hosts without outcomes get what
    their domain and suffix suggest.
    """
    labelled = outcomes.filter("good is not null").select("host", F.lit(1).alias("n"), F.col("good").cast("int").alias("good"))
    seen = pages.select("host", F.lit(0).alias("n"), F.lit(0).alias("good"))
    hosts = stored(labelled.union(seen).groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                   .withColumn("domain", registered_domain(F.col("host")))
                   .withColumn("suffix", public_suffix(F.col("domain"))))

    def level(rows, key, *parents):
        return rows.groupBy(key, *parents).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    domains = level(hosts, "domain", "suffix")
    suffixes = level(domains, "suffix")
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)

    def shrunk(rows, prior):
        weight = _strength(rows, prior)
        return weight, (F.col("good") + weight * F.col(prior)) / (F.col("n") + weight)

    suffixes = suffixes.withColumn("all_share", F.lit(overall))
    suffixes = suffixes.select("suffix", shrunk(suffixes, "all_share")[1].alias("suffix_share"))
    domains = domains.join(suffixes, "suffix")
    domains = stored(domains.select("domain", shrunk(domains, "suffix_share")[1].alias("domain_share")))
    hosts = hosts.join(domains, "domain")
    weight, share = shrunk(hosts, "domain_share")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1)) * z
    return hosts.select("host", "n", share.alias("share")).select(
        "host", "share", F.greatest(F.col("share") - spread, F.lit(0.0)).alias("lowest"),
        F.least(F.col("share") + spread, F.lit(1.0)).alias("highest"), F.lit(overall).alias("overall"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               accepted: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, verdict (``allow`` or ``block``) and the
    host's highest plausible share of good pages.

    ``outcomes`` has ``url`` and ``good``. Written rules decide where they fit,
    the host's reputation elsewhere: it blocks hosts whose odds of a good page
    are below ``accepted`` times those of all pages. Null URLs and those without ``://`` share
    the empty host; repeated rows are judged alike; columns already named like
    the new ones are replaced.
    """
    named = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    known = host_reputation(named, outcomes.select(url_host(F.col("url")).alias("host"), "good"))
    host, path = F.col("host"), F.col("path")
    usual = F.col("overall")
    least = accepted * usual / (accepted * usual + 1 - usual)
    known = known.select("host", "highest", F.when(F.col("highest") < least, "block").otherwise("allow").alias("verdict"))
    judged = named.drop("rule", "verdict", "highest").join(known, "host", "left")
    return judged.withColumns({"rule": first_rule(host, path, rules, 0),
                               "verdict": F.coalesce(first_rule(host, path, rules, 1), F.col("verdict"))})


def page_outcomes(pages: DataFrame, marks: float = 0.15) -> DataFrame:
    """Outcome of every page from its own text: url, and ``good`` if less than
    a share ``marks`` of its visible characters are neither letters, digits
    nor space. Pages without visible text have no outcome."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    rows = pages.select("url", F.regexp_replace(visible, r"\s+", "").alias("seen"))
    odd = F.length(F.regexp_replace("seen", r"[\p{L}\p{N}]+", ""))
    return rows.select("url", F.when(F.length("seen") > 0, odd < marks * F.length("seen")).alias("good"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_texts(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url"), page_outcomes(pages)).select(
        "page_id", "host", "path", "rule", "verdict", "highest")
