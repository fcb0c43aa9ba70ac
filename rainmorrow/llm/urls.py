"""Judging URLs by site rules and by a blocklist, with DataFrame functions alone.

Both lists are looked up the same way. A blocked Bloom filter (Putze, Sanders and Singler, 2007)
turns away nearly all unlisted keys where they are read. It takes about three bytes per entry, so
it can be broadcast long after the list cannot. Only possible hits go on to an exact hash join.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from rainmorrow.llm.texts import named
from rainmorrow.operators.lookup import Lookup

# A block is one cache line, and a key sets one bit in each of its words.
BLOCK_WORDS = 8
BITS_PER_KEY = 16

HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that say where a visitor came from, not which page is meant.
TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|\z)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lowered."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page, or null if there is no host.

    It has no scheme, user, ``www.``, default port, repeated or final slash, tracking parameter or
    fragment, and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = rtrim(regexp_replace(url_path(url), "//+", "/"), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda each: (each != "") & ~each.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def _extract_url_part(url: Column, number: int) -> Column:
    return coalesce(regexp_extract(url, HOST_PATH_QUERY, number), lit(""))


@dataclass(frozen=True)
class ScreenedList:
    """A table with one row per ``key``, behind a Bloom filter with one row per block."""

    entries: Lookup
    filter: Lookup
    blocks: int

    @classmethod
    def build(
        cls, entries: DataFrame, bits_per_key: float = BITS_PER_KEY
    ) -> "ScreenedList":
        """At 16 bits per key, about one unlisted key in a thousand passes the filter."""
        stored = Lookup.store(entries, ["key"])
        blocks = int(stored.table.count() * bits_per_key / (64 * BLOCK_WORDS)) + 1
        words = [bit_or(bit) for bit in _bloom_bit_masks()]
        bloom = stored.table.groupBy(_bloom_block(blocks)).agg(
            array(*words).alias("words")
        )
        return cls(stored, Lookup.store(bloom, ["block"]), blocks)

    def possible_hits(self, probes: DataFrame) -> DataFrame:
        """All probes whose ``key`` is listed, and a few others."""
        beside_block = self.filter.join(
            probes.select("*", _bloom_block(self.blocks)), "inner"
        )
        for word, bit in enumerate(_bloom_bit_masks()):
            beside_block = beside_block.filter(col("words")[word].bitwiseAND(bit) != 0)
        return beside_block.drop("block", "words")

    def hits(self, probes: DataFrame) -> DataFrame:
        """Exactly the probes whose ``key`` is listed, with the columns of their entry."""
        return self.entries.join(self.possible_hits(probes), "inner")


def _bloom_block(blocks: int) -> Column:
    return pmod(xxhash64("key"), lit(blocks)).alias("block")


def _bloom_bit_masks() -> list[Column]:
    return [
        expr(f"shiftleft(1L, int(shiftright(xxhash64(1, key), {6 * word}) & 63))")
        for word in range(BLOCK_WORDS)
    ]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    id_column: str = "page_id",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains if the page's path starts with its own. The longest fitting rule decides, and among
    equally long ones a block. Where none fits, a page is blocked if it is ``listed``: if its
    ``url`` and one in ``blocklist`` have the same ``canonical_url``.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Rules without
    a host or a valid verdict are ignored, as are listed URLs without a host. A rule's null path is
    empty. Repeated pages and null ids each keep their row. Other columns are left out.
    """
    url = col("url").cast("string")
    parsed = pages.select(
        struct(named(id_column).alias("id"), url.alias("url")).alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    found = (
        _match_rules(parsed, rules, bits_per_key)
        .unionByName(
            _find_blocklisted_pages(parsed, blocklist, bits_per_key),
            allowMissingColumns=True,
        )
        .groupBy("page")
        .agg(F.max("fit").alias("fit"), F.max("listed").alias("listed"))
    )
    marked = Lookup.store(found, ["page"]).join(parsed)
    return marked.select(
        col("page.id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        expr("coalesce(fit.verdict, if(listed, 'block', 'allow')) AS verdict"),
        expr("coalesce(listed, false) AS listed"),
    )


def _find_blocklisted_pages(
    parsed: DataFrame, blocklist: DataFrame, bits_per_key: float
) -> DataFrame:
    entries = (
        blocklist.select(canonical_url(col("url")).alias("key")).dropna().distinct()
    )
    # As a plain column, the key would be computed anew in each filter and join condition on it.
    key = explode(array(canonical_url(col("page.url"))))
    probes = parsed.select("page", key.alias("key"))
    hits = ScreenedList.build(entries, bits_per_key).hits(probes)
    return hits.select("page", lit(True).alias("listed"))


def _match_rules(parsed: DataFrame, rules: DataFrame, bits_per_key: float) -> DataFrame:
    """A page is cut down to each shape that a rule has: so many labels, so long a path."""
    entries = (
        rules.filter("host != '' AND verdict IN ('allow', 'block')")
        .select(
            translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
                "site"
            ),
            coalesce("path", lit("")).alias("prefix"),
            "verdict",
        )
        .groupBy("site", "prefix")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", expr("concat(site, '#', prefix)"))
    )
    screened = ScreenedList.build(entries, bits_per_key)
    shape = "struct(size(split(site, '[.]')) AS labels, length(prefix) AS letters)"
    shapes = screened.entries.table.selectExpr(f"collect_set({shape})").scalar()
    key = "concat(substring_index(host, '.', -labels), '#', left(path, letters))"
    probes = (
        parsed.withColumn("shapes", shapes)
        .select("page", "host", "path", inline("shapes"))
        .filter("letters <= length(path)")
        .selectExpr("page", f"{key} AS key")
    )
    fit = "struct(length(key) AS length, verdict, concat(site, prefix) AS rule) AS fit"
    return screened.hits(probes).selectExpr("page", fit)
