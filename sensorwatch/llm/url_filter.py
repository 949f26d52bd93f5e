"""URL filters: rules for hosts, their subdomains and paths, and lists of single URLs.

A listed URL is looked up whole, in canonical form. A rule is looked up by its host and the start
of its path, cut to a power of two of characters, so a URL has few keys for every domain above it,
whatever the rules. In both cases a blocked Bloom filter of the listed keys lets only possible hits
pass, and an exact hash join removes the false ones, so the cost of a long list falls on the few
URLs that it concerns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm import bloom

#: Lists of up to so many rows are broadcast for the exact join.
MAX_BROADCAST_ROWS = 1_000_000
UNLISTED = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def canonical_url(url: Column) -> Column:
    """One form for all ways to write an address: without scheme, fragment, default port and closing slashes.

    The host is lower-cased (A-Z), and the query is kept. Null and texts without ``://`` give null.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1)
    whole = F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.regexp_replace(path, "/+$", ""), query)
    return F.when(F.instr(url, "://") > 0, whole)


def _key(*parts: str) -> Column:
    return F.xxhash64(*parts)


def _sized(table: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(table) if n_rows <= MAX_BROADCAST_ROWS else table


def _listed_hits(spark: SparkSession, parsed: DataFrame, listed: DataFrame) -> DataFrame:
    """page_id, url and verdict of the pages whose address is in ``listed`` (url, verdict)."""
    addresses = listed.select(canonical_url(F.col("url")).alias("address"), "verdict").where("address is not null and verdict is not null")
    addresses = addresses.groupBy("address").agg(F.max("verdict").alias("verdict")).cache()
    n_listed = addresses.count()
    blocks = bloom.build(addresses.select(_key("address")), n_listed)
    pages = parsed.select("page_id", "url", canonical_url(F.col("url")).alias("address"))
    possible = pages.where(F.col("address").isNotNull() & bloom.may_contain(spark, _key("address"), blocks))
    return possible.join(_sized(addresses, n_listed), "address").select("page_id", "url", "verdict")


def _rule_hits(spark: SparkSession, parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, url, rule and verdict for every rule that fits a page."""
    usable = rules.where("host is not null and path is not null and verdict is not null")
    longest = usable.agg(F.max(F.length("path"))).first()[0] or 0
    lengths = [0, *[1 << i for i in range(longest.bit_length())]]
    cut = F.array_max(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")))
    usable = usable.groupBy(F.col("host").alias("rule_host"), "path").agg(F.max("verdict").alias("verdict"))
    usable = usable.select("rule_host", F.substring("path", F.lit(1), cut).alias("start"), F.col("path").alias("rule_path"), "verdict").cache()
    n_rules = usable.count()
    blocks = bloom.build(usable.select(_key("rule_host", "start")).distinct(), n_rules)

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths]))
    keys = (
        parsed.select("page_id", "url", "path", F.explode(domains).alias("rule_host"), starts.alias("starts"))
        .select("page_id", "url", "path", "rule_host", F.explode("starts").alias("start"))
        .where(bloom.may_contain(spark, _key("rule_host", "start"), blocks))
    )
    fitting = keys.join(_sized(usable, n_rules), ["rule_host", "start"]).where(F.startswith("path", "rule_path"))
    return fitting.select("page_id", "url", F.concat("rule_host", "rule_path").alias("rule"), "verdict")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict for each page of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all subdomains
    if the URL's path starts with the rule's; of several, the longest counts, and of rules that
    are listed twice, block. URLs that no rule fits have a null rule and the verdict of their
    address in ``listed`` (url, verdict), or else are allowed. Rules and listed URLs with a null
    are ignored. Rows equal in page_id and url give one row.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path")).distinct()
    hits = _rule_hits(spark, parsed, rules)
    if listed is not None:
        hits = hits.unionByName(_listed_hits(spark, parsed, listed), allowMissingColumns=True)
    # A listed address has no rule, so its length is below that of any rule.
    length = F.coalesce(F.length("rule"), F.lit(-1)).alias("length")
    best = hits.groupBy("page_id", "url").agg(F.max(F.struct(length, "rule", "verdict")).alias("best"))
    same = parsed["page_id"].eqNullSafe(F.col("hit_id")) & parsed["url"].eqNullSafe(F.col("hit_url"))
    return parsed.join(best.toDF("hit_id", "hit_url", "best"), same, "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(UNLISTED)).alias("verdict")
    )
