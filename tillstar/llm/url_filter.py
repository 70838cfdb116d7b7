"""Judging URLs against a list of host and path rules with a blocked Bloom filter and an exact join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import computed_once as kept

FILTER_BYTES = 64 << 20
BITS_PER_RULE = 16
WORDS_PER_BLOCK = 8  # 64-bit words, so a block is one cache line


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The canonical host (A to Z lower-cased) and the path of a URL; both empty for null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return host, path


def _bits(key: Column) -> tuple[Column, list[Column]]:
    """A key's hash for choosing its block, and one bit to set in each word of the block."""
    second = F.xxhash64(F.lit(1), key)
    return F.xxhash64(key), [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(second, 6 * i).bitwiseAND(63).cast("int")) for i in range(WORDS_PER_BLOCK)]


def build_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the rules' keys as a table: one row of words for each block that has a bit set."""
    place, bits = _bits(F.col("rule"))
    marked = rules.select(F.pmod(place, F.lit(blocks)).alias("_block"), *(b.alias(f"_w{i}") for i, b in enumerate(bits)))
    return marked.groupBy("_block").agg(*(F.bit_or(f"_w{i}").alias(f"_w{i}") for i in range(WORDS_PER_BLOCK)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages`` by its ``url``.

    ``rules`` has ``rule`` (a host and the start of a path, like ``example.org/news/``) and ``verdict``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's. The longest fitting rule wins, by host and then
    by path; without one ``rule`` is null and the verdict is ``default``. Of repeated rules the verdict that sorts last
    counts; null rules and rules without a slash fit nothing.

    Each URL is looked up under every host suffix and every path start as long as some rule's. A blocked Bloom filter
    of the rules drops most of these keys; an exact join settles the rest. A filter over 64 MB isn't sent to all
    tasks: then the exact join does all the work. Columns of ``pages`` with the new names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    listed = kept(rules.where(F.instr("rule", "/") > 0).groupBy("rule").agg(F.max("verdict").alias("_verdict")))
    lengths = sorted(r[0] for r in listed.select(F.length("rule") - F.instr("rule", "/") + 1).distinct().collect())
    count = listed.count()
    blocks = max(1, math.ceil(count * BITS_PER_RULE / (64 * WORDS_PER_BLOCK)))

    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    names = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("_path"))
    keys = (
        parsed.select(F.col("host").alias("_host"), F.col("path").alias("_path")).distinct()
        .select("_host", "_path", F.explode(suffixes).alias("_suffix"))
        .select("_host", "_path", "_suffix", F.explode(starts).alias("_n"))
        .select("_host", "_path", F.concat("_suffix", F.substring(F.col("_path"), F.lit(1), F.col("_n"))).alias("_key"), F.struct(F.length("_suffix").alias("host"), F.col("_n").alias("path")).alias("_length"))
    )
    if blocks * 8 * (WORDS_PER_BLOCK + 2) <= FILTER_BYTES:
        place, bits = _bits(F.col("_key"))
        hit = F.lit(True)
        for i, bit in enumerate(bits):
            hit = hit & (F.col(f"_w{i}").bitwiseAND(bit) != 0)
        keys = keys.withColumn("_block", F.pmod(place, F.lit(blocks))).join(F.broadcast(build_filter(listed, blocks)), "_block").where(hit)
    best = (
        keys.join(listed, F.col("_key") == F.col("rule"))
        .groupBy("_host", "_path").agg(F.max_by(F.struct("rule", "_verdict"), "_length").alias("_best"))
    )
    fits = (parsed["host"] == best["_host"]) & (parsed["path"] == best["_path"])
    return parsed.join(best, fits, "left").select(
        *(parsed[c] for c in parsed.columns), best["_best"]["rule"].alias("rule"), F.coalesce(best["_best"]["_verdict"], F.lit(default)).alias("verdict")
    )
