"""URL filters: rules on hosts and paths, and a long list of blocked URLs.

The list is looked up in two steps.  A blocked Bloom filter, a table of bit blocks small enough to
broadcast, passes the URLs that may be on it; an exact join confirms these.  Only they are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import cut

# Query parameters that say where a visitor came from, not which page it is.
TRACKING = ("fbclid", "gclid", "ref", r"utm_\w*")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORDS = 4  # 64-bit words of a block; each URL sets one bit in every word


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for a null URL or one without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column | str) -> Column:
    """One spelling of a page's URL: no scheme, ``www.``, fragment, tracking parameters or closing slash.  Null stays null."""
    url = F.col(url) if isinstance(url, str) else url
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(rf"^({'|'.join(TRACKING)})(=|$)"))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")
    return F.when(url.isNotNull(), F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""), query))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the ``(verdict, host, path)`` rules that fits, as ``struct(rule, verdict)``, else null.

    A rule fits its host and all subdomains where the path starts as the rule's does.  Of
    equally long rules that with the longer host wins.
    """
    fits = []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r)):
        inside = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        fits.append(F.when(inside, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), key), F.lit(blocks))


def _bits_of(key: Column) -> list[Column]:
    """One bit for each word of the URL's block."""
    places = F.xxhash64(F.lit(1), key)
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(places, 6 * k).bitwiseAND(63).cast("int")) for k in range(_WORDS)]


def bloom_blocks(keys: DataFrame, key: str, most_blocks: int) -> tuple[DataFrame, int]:
    """The filter's blocks (``block, w0, w1, ...``) and their number: about 20 URLs a block, but at most ``most_blocks``."""
    blocks = min(most_blocks, max(1, math.ceil(keys.count() / 20)))
    bits = [bit.alias(f"w{k}") for k, bit in enumerate(_bits_of(F.col(key)))]
    marked = keys.select(_block_of(F.col(key), blocks).alias("block"), *bits)
    return marked.groupBy("block").agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(_WORDS)]), blocks


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], listed: DataFrame, most_blocks: int = 1 << 19) -> DataFrame:
    """Judge every page by its URL: ``page_id, url, host, path, rule, verdict``.

    The longest fitting rule decides (see ``matching_rule``).  Without one, pages whose canonical URL
    stands in ``listed`` (column ``url``, any spelling) are blocked and others allowed.

    The broadcast filter has at most ``most_blocks`` blocks of 32 bytes; a list too long for it
    only lets more URLs through to the exact join.  Null URLs have an empty host and path and are
    allowed; null and repeated URLs of the list change nothing.  Repeated pages stay; other columns are ignored.
    """
    host, path = host_and_path("url")
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "_rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    columns = ["page_id", "url", "host", "path", "_rule.rule"]
    ruled = judged.where("_rule is not null").select(*columns, "_rule.verdict")
    keys = cut(listed.select(canonical_url("url").alias("_key")).where("_key is not null").distinct())
    blocks, number = bloom_blocks(keys, "_key", most_blocks)
    open_ = judged.where("_rule is null").withColumn("_key", canonical_url("url")).withColumn("block", _block_of(F.col("_key"), number))
    probed = open_.join(F.broadcast(blocks), "block", "left")
    hit = F.lit(True)
    for k, bit in enumerate(_bits_of(F.col("_key"))):
        hit = hit & (F.col(f"w{k}").bitwiseAND(bit) != 0)
    possible = F.coalesce(hit & F.col("_key").isNotNull(), F.lit(False))
    free = probed.where(~possible).select(*columns, F.lit("allow").alias("verdict"))
    checked = probed.where(possible).join(keys.withColumn("_listed", F.lit(True)), "_key", "left")
    confirmed = checked.select(*columns, F.when(F.col("_listed"), "block").otherwise("allow").alias("verdict"))
    return ruled.union(free).union(confirmed)
