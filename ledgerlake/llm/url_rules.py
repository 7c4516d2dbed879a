"""URL filter: fixed host and path rules, then association rules from labels.

FP-growth finds the combinations of URL tokens that are frequent among
labelled URLs.  A combination that mostly comes with a bad label, and more often than
chance explains, becomes a blocking rule.  Rules are kept in an inverted index under their rarest token,
so a URL is only compared with rules that share that token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import settled

# Share of labelled URLs that a mined combination must appear in together with
# a bad label, and share of bad labels among the URLs that have it.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6
# Bad URLs that a rule needs at least, however few are labelled.
MIN_BAD = 10
# Many combinations are tried, so a rule's confidence must lie above the share
# of bad labels overall by this many standard errors (Wilson's lower bound).
CERTAINTY = 4.0
BAD = "label=bad"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(found, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def url_tokens(url: Column) -> Column:
    """The different tokens of a URL, each with the part it comes from; digits
    are one token."""

    def words(part: Column, label: str) -> Column:
        plain = F.regexp_replace(F.translate(part, _UPPER, _LOWER), "[0-9]+", "0")
        return F.transform(F.array_remove(F.split(plain, "[^a-z0-9]+"), ""), lambda t: F.concat(F.lit(label), t))

    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(.*)$", 1)
    parts = (words(host_of(url), "host="), words(path_of(url), "path="), words(rest, "query="))
    return F.array_distinct(F.concat(*parts))


def _lower_bound(share: Column, n: Column) -> Column:
    """The least true share that ``share`` of ``n`` cases is compatible with."""
    z2 = CERTAINTY**2
    spread = CERTAINTY * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))
    return (share + z2 / (2 * n) - spread) / (1 + z2 / n)


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Blocking rules from ``labelled`` (columns ``url`` and boolean ``bad``):
    ``token`` (the rule's rarest), ``tokens``, ``confidence`` and ``support``.

    Few labels, or labels that don't depend on the URLs, give no rules."""
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = settled(labelled.where("url IS NOT NULL").select(F.concat(url_tokens(F.col("url")), label).alias("items")))
    n, n_bad = baskets.agg(F.count(F.lit(1)), F.count_if(F.array_contains("items", BAD))).first()
    # Half a URL less, as the share is rounded up to a count again.
    support = min(1.0, max(min_support, (MIN_BAD - 0.5) / max(n, 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    bad = F.round(F.col("support") * n)
    rules = (
        model.associationRules.where(F.col("consequent")[0] == BAD)
        .where((bad >= MIN_BAD) & (_lower_bound(F.col("confidence"), bad / F.col("confidence")) > n_bad / max(n, 1)))
        .select(F.sort_array("antecedent").alias("tokens"), "confidence", "support")
    )
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        rules.select("*", F.explode("tokens").alias("token"))
        .join(counts, "token")
        .groupBy("tokens", "confidence", "support")
        .agg(F.min(F.struct("freq", "token")).alias("least"))
    )
    return rarest.select(F.col("least.token").alias("token"), "tokens", "confidence", "support")


def judged_urls(pages: DataFrame, rules: list[UrlRule], mined: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest fixed rule that
    fits, else NULL), ``verdict`` (that rule's, else ``block`` when a mined
    rule matches and ``allow`` when none does) and ``confidence`` (of the best
    mined rule).

    URLs that are NULL or have no ``://`` have an empty host and path and are
    allowed.  Every row comes back once, repeated ones too; columns with the
    names of the new ones are replaced.
    """
    index = mined.select("token", F.col("tokens").alias("wanted"), F.col("confidence").alias("sure"))
    urls = pages.where(F.col(url_col).isNotNull()).select(F.col(url_col).alias("_url")).distinct()
    matched = (
        urls.select("_url", url_tokens(F.col("_url")).alias("have"))
        .select("_url", "have", F.explode("have").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("wanted", "have")) == 0)
        .groupBy("_url")
        .agg(F.max("sure").alias("_confidence"))
    )
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "confidence")]
    rows = pages.select(*own, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rows = rows.join(matched, F.col(url_col) == F.col("_url"), "left")
    fixed, verdict = F.lit(None).cast("string"), F.when(F.col("_confidence").isNotNull(), "block").otherwise("allow")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the longest is asked first
        host = F.col("host")
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        fixed = F.when(fits, rule.text).otherwise(fixed)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return rows.select(
        *own,
        "host",
        "path",
        fixed.alias("rule"),
        verdict.alias("verdict"),
        F.col("_confidence").alias("confidence"),
    )
