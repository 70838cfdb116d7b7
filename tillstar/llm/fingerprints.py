"""Document fingerprints that tell which paragraphs differ between two versions of a text.

A text's paragraphs are hashed to digests, and the digests are added up in an invertible Bloom lookup table: every
digest lies in one cell of each of three parts, and a cell holds the number of its digests, their XOR and the XOR of a
checksum. Subtracting the tables of two texts leaves the digests that only one of them has. A cell with one digest left
gives it away; once it is taken out of its other cells too, these may give away the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import computed_once as kept
from tillstar.operators.joins import lookup_join

# A paragraph ends at a line break. One of over 60 characters is cut after the next end of a sentence, or after 100 more characters.
PARAGRAPH = r"[^\n]{1,60}[^\n.!?]{0,100}[\n.!?]*|\n+"
PARTS = 3
STORED = 4  # cells in a part of a fingerprint's table
SWEEPS = 4  # times that each part is searched for single digests
FOUND = -1  # the part that holds digests already recovered


def digests(text: Column) -> Column:
    """The distinct hashes of a text's paragraphs; a null text has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _cell(digest: Column, part: int, cells: Column) -> Column:
    """Where a digest lies in a part of ``cells`` cells."""
    return F.pmod(F.xxhash64(F.lit(part), digest), cells)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def fingerprint(text_hash: Column, found: Column) -> Column:
    """The hash of a text and its table with few cells, as text; ``found`` holds its ``digests``. Equal texts have equal fingerprints."""

    def cell(part: int, at: int) -> Column:
        own = F.filter(found, lambda d: _cell(d, part, F.lit(STORED)) == at)
        digest, check = (F.aggregate(own, F.lit(0).cast("long"), lambda total, d: total.bitwiseXOR(f(d))) for f in (lambda d: d, _check))
        return F.lower(F.concat_ws(".", F.hex(F.size(own)), F.hex(digest), F.hex(check)))

    cells = [cell(part, at) for part in range(PARTS) for at in range(STORED)]
    return F.concat_ws("-", F.lower(F.hex(text_hash)), *cells)


def _entry(part: Column, cell: Column, count: Column, digest: Column, check: Column) -> Column:
    return F.struct(*(c.cast("long").alias(n) for c, n in ((part, "part"), (cell, "cell"), (count, "count"), (digest, "digest"), (check, "check"))))


def _added_up(entries: DataFrame, keys: list[str]) -> DataFrame:
    cells = entries.groupBy(*keys, "part", "cell").agg(F.sum("count").alias("count"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
    return cells.where("count <> 0 or digest <> 0")


def tables(sets: DataFrame, keys: list[str]) -> DataFrame:
    """The cells of ``sets``: rows with ``sign`` (1, or -1 to subtract), ``digests`` and ``cells``, the size of a part."""
    digest = F.col("digest")
    entries = F.array(*(_entry(F.lit(p), _cell(digest, p, F.col("cells")), F.col("sign"), digest, _check(digest)) for p in range(PARTS)))
    each = sets.select(*keys, "cells", "sign", F.explode("digests").alias("digest"))
    return _added_up(each.select(*keys, "cells", F.inline(entries)), [*keys, "cells"])


def peel(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Take single digests out of subtracted tables, part by part; recovered ones move to the part ``FOUND``.

    Within a part every digest has one cell, so none is taken out twice.
    """
    part, cell, count, digest, check = map(F.col, ("part", "cell", "count", "digest", "check"))
    for now in [*range(PARTS)] * SWEEPS:
        single = (part == now) & (F.abs(count) == 1) & (check == _check(digest))
        taken = [_entry(F.lit(p), _cell(digest, p, F.col("cells")), -count, digest, check) for p in range(PARTS) if p != now]
        entries = F.when(single, F.array(_entry(F.lit(FOUND), digest, count, digest, check), *taken)).otherwise(F.array(_entry(part, cell, count, digest, check)))
        cells = _added_up(cells.select(*keys, "cells", F.inline(entries)), [*keys, "cells"])
    return cells


def differences(pairs: DataFrame, keys: list[str], gather: Callable[[Column], Column] = F.collect_list, tasks: int | None = None) -> DataFrame:
    """How the digest sets ``a`` and ``b`` of each pair differ: ``keys, removed, added`` (digests that only a, only b has).

    ``keys`` name a pair and are not null; pairs with equal sets are absent. ``gather=F.count`` gives the numbers of digests
    alone. Tables start with room for all digests of both sets. Pairs whose digests don't all come out are tried again with
    tables twice as large, until none is left; only their digests are shuffled again. Pairs are dealt over ``tasks`` by the
    first of ``keys`` (all but the last, if there are several), so that single cells need no shuffle.
    """
    sets = F.array(*(F.struct(F.lit(sign).alias("sign"), F.col(c).alias("digests")) for sign, c in ((1, "a"), (-1, "b"))))
    found, count = F.col("part") == FOUND, F.col("count")
    left, out = pairs.withColumn("cells", F.ceil((F.size("a") + F.size("b")) * 0.6 + 4)), None
    while True:
        dealt = left.repartition(*([tasks] if tasks else []), *(keys[:-1] or keys))
        peeled = kept(peel(tables(dealt.select(*keys, "cells", F.inline(sets)), keys), keys).groupBy(*keys, "cells").agg(
            gather(F.when(found & (count > 0), F.col("digest"))).alias("removed"),
            gather(F.when(found & (count < 0), F.col("digest"))).alias("added"),
            F.count_if(~found).alias("_stuck"),
        ))
        done = peeled.where("_stuck = 0").select(*keys, "removed", "added")
        out = done if out is None else out.unionByName(done)
        again = peeled.where("_stuck > 0").select(*keys, (F.col("cells") * 2).alias("cells"))
        if again.isEmpty():
            return out
        left = lookup_join(pairs.drop("cells"), again, keys, "inner")


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """The share of paragraphs that two digest sets have in common, from 0 to 1, by the number of those that differ; 1 if both are empty."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing))
