"""Block pages by rules on host and path and by a list of URLs.

The canonical URLs of the list become a blocked Bloom filter that is sent to
all tasks, so most pages are cleared where they are read. Only possible hits
are joined with the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.llm.bloom import with_possible
from rasflow.llm.tables import stored

#: Host and path of each rule, and its verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
TRACKING = r"(^|&)(utm_[^=&]*|gclid|fbclid|ref)(=[^&]*)?(?=&|$)"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page: no scheme, ``www.``, fragment, tracking parameters or closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), TRACKING, "")
    query = F.regexp_replace(query, "^&+|&+$", "")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule fits its host with all subdomains and paths that begin with its own."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        own = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(own & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Whether to allow or block every row of ``pages``.

    Returns ``page_id, host, path, rule, verdict, listed``. The longest rule
    decides; without one, a page is blocked if its canonical URL is that of a
    row of ``listed`` (column ``url``). A null URL, or one without ``://``, has
    an empty host and path and is allowed.
    """
    rules = RULES if rules is None else rules
    canonical = listed.select(canonical_url(F.col("url")).alias("canonical"))
    entries = stored(canonical.filter("canonical != ''").distinct(), "listed-urls")
    judged = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("canonical"),
    )
    probed = with_possible(judged, "canonical", entries)
    columns = ["page_id", "host", "path", "canonical"]
    hits = probed.filter("possible").select(*columns).join(entries.withColumn("listed", F.lit(True)), "canonical", "left")
    clear = probed.filter("NOT possible").select(*columns, F.lit(False).alias("listed"))
    both = hits.select(*columns, F.coalesce("listed", F.lit(False)).alias("listed")).union(clear)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    ruled = F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]) if rules else F.lit(None).cast("string")
    own = F.when(F.col("listed"), "block").otherwise("allow")
    return both.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, own).alias("verdict"), "listed"
    )
