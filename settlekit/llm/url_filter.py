"""Allow or block pages by their address: rules first, then an exact membership test in a list of hosts.

The list is encoded as a cascade of Bloom filters over all hosts of the pages. The first
filter holds the listed hosts. The second holds the other hosts that pass the first by chance, the
third the listed hosts that pass the second, and so on until none is left. A host is listed if the
first filter that it fails, or would come next, has an even number. So the test is exact for every host of the pages, and
pages need no join: a filter is one array that each task gets.

The first filter's error rate is chosen from the number of listed and other hosts, the later ones err
in half of all cases. Together they take a few bytes per listed host, however many others there are.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from settlekit.llm.tables import stored

#: Largest filter that is sent to every task.
MAX_FILTER_BYTES = 256 * 1024 * 1024
#: Labels of a host name that are looked up as its parent domains; names have 127 at most.
MAX_LABELS = 127
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.concat(F.lit(" "), url), "://", 1)).otherwise(F.lit(None))
    rest = F.coalesce(F.substring(url, F.length(rest) + F.lit(3), F.length(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class _Level(NamedTuple):
    words: DataFrame  # one row with the filter's bits as an array of 64-bit words
    bits: int
    hashes: int
    number: int

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        words, found = self.words.scalar(), F.lit(True)
        for place in self.places(key):
            word = F.get(words, F.floor(place / 64).cast("int"))
            found = found & (F.call_function("shiftright", word, (place % 64).cast("int")).bitwiseAND(F.lit(1)) == 1)
        return found


def _encode(keys: DataFrame, count: int, error: float, number: int) -> _Level:
    """A Bloom filter of the ``count`` keys in column ``key``."""
    bits = 64 * math.ceil(max(64, count * math.log2(1 / error) / math.log(2)) / 64)
    if bits > 8 * MAX_FILTER_BYTES:
        raise ValueError(f"{count} listed keys need a filter of {bits // 8} bytes; split the list and judge by each part")
    level = _Level(keys, bits, max(1, round(math.log2(1 / error))), number)
    places = keys.select(F.explode(F.array(*level.places(F.col("key")))).alias("p"))
    bit = F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))")
    set_words = places.groupBy(F.floor(F.col("p") / 64).alias("id")).agg(bit.alias("w"))
    words = keys.sparkSession.range(bits // 64).join(set_words, "id", "left")
    row = words.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("w", F.lit(0)).alias("w")))).alias("all"))
    return level._replace(words=stored(row.select(F.col("all.w").alias("words")), "url-filter"))


def listed_keys(keys: DataFrame) -> list[_Level]:
    """The cascade that tells the keys with ``listed`` from the others; ``keys`` has ``key`` and ``listed``, each key once."""
    encode, test = keys.where("listed").select("key"), keys.where("not listed").select("key")
    levels, count, others = [], encode.count(), test.count()
    error = min(0.5, count / (math.sqrt(2) * max(1, others)))
    while count:
        levels.append(_encode(encode, count, error, len(levels) + 1))
        passed = stored(test.where(levels[-1].passes(F.col("key"))), "url-keys")
        encode, test, count, error = passed, encode, passed.count(), 0.5
    return levels


def is_listed(levels: list[_Level], key: Column) -> Column:
    """Whether ``key``, one of the keys the cascade was built over, is listed."""
    found = F.lit(False)
    for level in reversed(levels):
        found = level.passes(key) & ~found
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_hosts: DataFrame) -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    Of the rules that fit, the one with the longest host and path wins. Pages without one are blocked when
    ``blocked_hosts`` (column ``host``) holds their host or a parent domain of it.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one) and ``verdict``. A null address or one without ``://`` has
    an empty host and path, fits no rule and is allowed. Null entries of the list are ignored.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))

    labels = F.split("key", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(MAX_LABELS))), lambda i: F.array_join(F.slice(labels, -i, i), "."))
    hosts = parts.select(F.col("host").alias("key")).distinct()
    names = hosts.select("key", F.explode(names).alias("name"))
    blocked = blocked_hosts.select(F.translate("host", _UPPER, _LOWER).alias("name"))
    listed = names.join(blocked, "name", "left_semi").select("key", F.lit(True).alias("listed")).distinct()
    keys = stored(hosts.join(listed, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "url-keys")

    verdict = F.when(is_listed(listed_keys(keys), F.col("host")), "block").otherwise("allow")
    rule = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith("." + r.host) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
