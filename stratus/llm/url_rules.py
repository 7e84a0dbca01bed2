"""Verdicts on URLs from lists of host and path rules, looked up in a cascade of Bloom filters.

A rule names a host and the beginning of a path.  It fits that host with all its subdomains, and
the longest rule that fits a URL decides.  The rules a URL could meet follow from the URL itself:
they are its host cut to so many labels, with so many first characters of its path.

Whether such a key is listed is asked of a filter cascade.  The first filter holds the listed keys.
The second holds those other keys of the corpus that the first takes for listed, the third those
listed keys that the second takes for others, and so on until a filter is wrong about none.  As the
keys of all URLs of the corpus took part, the answers are exact, and judging a URL needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import run_folder
from stratus.sources.tables import stored

MAX_FILTER_BYTES = 64 << 20
ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_MASK_BITS = 4  # bits that a key sets in its word; each takes six bits of the key's hash


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class _Filter:
    """A Bloom filter of ``size`` 64-bit words, kept as a JSON array; each key uses one word."""

    level: int  # every level hashes keys in its own way
    size: int
    words: str

    @staticmethod
    def place(key: Column, level: int, size: int) -> tuple[Column, Column]:
        """The word of a key and the bits it sets there."""
        spread = F.xxhash64(F.lit(level), key)
        mask = F.lit(0).cast("long")
        for i in range(_MASK_BITS):
            bit = F.shiftright(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        return F.pmod(F.shiftrightunsigned(spread, 6 * _MASK_BITS), F.lit(size)), mask

    def holds(self, key: Column) -> Column:
        word, mask = self.place(key, self.level, self.size)
        words = F.from_json(F.lit(self.words), "array<bigint>")  # folded into a constant
        return F.element_at(words, (word + 1).cast("int")).bitwiseAND(mask) == mask


@dataclass(frozen=True)
class FilterCascade:
    filters: tuple[_Filter, ...]

    def holds(self, key: Column) -> Column:
        """Whether a key is listed; exact for every key the cascade was built with."""
        found = F.lit(False)
        for level in reversed(self.filters):
            found = level.holds(key) & ~found
        return found


def build_cascade(listed: DataFrame, others: DataFrame, folder: str,
                  max_bytes: int = MAX_FILTER_BYTES) -> FilterCascade | None:
    """Filters that tell the keys of ``listed`` from those of ``others``.

    Both tables have one column ``key`` of distinct strings and no key in common.  A filter grows
    with the keys it holds, and spends more bits on each the more keys it must tell apart from
    them.  Returns None if one would exceed ``max_bytes``.
    """
    spark = listed.sparkSession
    inside, outside = stored(spark, listed, f"{folder}/listed"), stored(spark, others, f"{folder}/others")
    n_inside, n_outside = inside.count(), outside.count()
    filters: list[_Filter] = []
    while n_inside:
        level = len(filters)
        bits = min(64.0, 8 + 3 * math.log2(max(1.0, n_outside / n_inside)))
        size = math.ceil(n_inside * bits / 64)
        if size * 8 > max_bytes:
            return None
        word, mask = _Filter.place(F.col("key"), level, size)
        filled = inside.groupBy(word.alias("id")).agg(F.bit_or(mask).alias("mask"))
        words = (spark.range(size).join(filled, "id", "left")
                 .select(F.struct("id", F.coalesce("mask", F.lit(0)).alias("mask")).alias("word"))
                 .agg(F.to_json(F.sort_array(F.collect_list("word"))["mask"])).first()[0])
        filters.append(_Filter(level, size, words))
        wrong = stored(spark, outside.where(filters[-1].holds(F.col("key"))), f"{folder}/{level}")
        inside, outside, n_inside, n_outside = wrong, inside, wrong.count(), n_inside
    return FilterCascade(tuple(filters))


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Every rule of one of the ``shapes`` that would fit a URL."""
    keys = [F.when(F.length(path) >= size,
                   F.concat(F.substring_index(host, ".", -labels), F.left(path, F.lit(size))))
            for labels, size in shapes]
    return F.array_compact(F.array_distinct(F.array(*keys).cast("array<string>")))


def _longest(keys: Column) -> Column:
    """The longest rule of an array; of equally long ones that with the longer host."""
    return F.array_max(F.transform(keys, lambda k: F.struct(
        F.length(k).alias("size"), F.instr(k, "/").alias("host"), k.alias("key"))))["key"]


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = ALLOW, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Find the longest rule that fits each URL, and what it says.

    ``rules`` has the columns ``host``, ``path`` (beginning with ``/``) and ``verdict``, ``allow``
    or ``block``.  Hosts ignore the case of A-Z.  A rule given with both verdicts blocks; rules with
    a null or a path without its slash are left out.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (host and path together) and
    ``verdict``.  Without a fitting rule, ``rule`` is null and the verdict is ``default``.  A null URL
    and one without ``://`` have an empty host and path, which no rule fits; neither does any rule
    fit a URL whose host is not followed by a path.  Ids may be null or repeat, and other columns
    are not looked at.

    The filters travel with every task.  Should the list be so long that one would exceed
    ``max_filter_bytes``, the keys of all URLs are joined with the rules instead.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "url-rules")
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumns({c: F.coalesce(c, F.lit("")) for c in ("host", "path")})
    given = (rules.where("startswith(path, '/') and host is not null and verdict is not null")
             .select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))  # block is the larger
    given = stored(spark, given.select(F.concat("host", "path").alias("key"), "verdict",
                                       F.size(F.split("host", r"\.")).alias("labels"),
                                       F.length("path").alias("size")), f"{folder}/rules")
    # There are at most as many shapes as hosts can have labels times lengths of paths.
    shapes = [tuple(r) for r in given.select("labels", "size").distinct().orderBy("labels", "size").collect()]
    keyed = urls.withColumn("keys", _keys(F.col("host"), F.col("path"), shapes))
    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    listed = build_cascade(given.select("key"), universe.join(given, "key", "left_anti"),
                           f"{folder}/listed", max_filter_bytes)
    if listed is None:
        return _judge_by_join(keyed, given, id_col, default)
    blocked, allowed = (given.where(F.col("verdict") == v).select("key") for v in (BLOCK, ALLOW))
    blocks = build_cascade(blocked, allowed, f"{folder}/blocked", max_filter_bytes)
    found = keyed.withColumn("rule", _longest(F.filter("keys", listed.holds)))
    return found.select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.when(F.col("rule").isNull(), default).when(blocks.holds(F.col("rule")), BLOCK)
        .otherwise(ALLOW).alias("verdict"))


def _judge_by_join(keyed: DataFrame, given: DataFrame, id_col: str, default: str) -> DataFrame:
    """The same verdicts by joining the URLs' distinct keys with the rules, for very long lists."""
    asked = keyed.select("host", "path", "keys").distinct()
    met = (asked.select("host", "path", F.explode("keys").alias("key")).join(given, "key")
           .groupBy("host", "path")
           .agg(F.max(F.struct(F.length("key").alias("size"), F.instr("key", "/").alias("at"),
                               "key", "verdict")).alias("best")))
    return keyed.join(met, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
