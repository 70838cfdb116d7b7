"""Joins of a large fact to a lookup table, safe against hot keys.

A lookup whose counted rows fit under a limit is broadcast, so the fact is never
shuffled.  A larger lookup is joined by one shuffle on the key and a salt: the
fact's rows of one key are dealt over several tasks, and the lookup's rows are
repeated for each of them.  Rows whose key is null match nothing and are dealt
over all tasks.  The fact is read once either way and is never counted, so it
may also be a stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import checkpoint_root

# Largest lookup, in rows, that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Estimated bytes of the largest broadcast lookup, at 64 bytes a text and 8 for any other value.
BROADCAST_BYTES = 256 << 20
# Tasks that share the rows of one key when a lookup isn't broadcast.
SALTS = 16
NULL_SALTS = 1 << 20

_CONF_BROADCAST_ROWS = "tillstar.broadcast.maxRows"


def broadcast_limit(df: DataFrame, default: int = DEFAULT_BROADCAST_ROWS) -> int:
    """The broadcast row limit: session setting ``tillstar.broadcast.maxRows`` or ``default``."""
    value = df.sparkSession.conf.get(_CONF_BROADCAST_ROWS, None)
    return int(value) if value is not None else default


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder, its lineage cut.

    For small intermediate sets (hot keys, repeated keys) that a plan uses more
    than once: later uses read the stored rows instead of recomputing them from
    the fact.  Uses the session's checkpoint folder, setting it from
    ``spark.checkpoint.dir`` only where the context has none.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/rdd")
    return df.checkpoint(eager=True)


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows.

    A plain count: every task sends one partial count.  (A ``limit(rows + 1)``
    would gather up to ``rows`` rows from every partition into a single task.)
    """
    if rows < 0:
        return False
    return df.count() <= rows


def _key_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
                   null_safe: bool) -> Column:
    def eq(lk: str, rk: str) -> Column:
        return left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]

    return reduce(lambda a, b: a & b, [eq(lk, rk) for lk, rk in pairs])


def keyed_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", *,
               null_safe: bool = False, broadcast_right: bool = False) -> DataFrame:
    """Equi-join on same-named keys, keeping the left's key columns only.

    With ``null_safe`` a null key matches a null key (as grouping does).
    """
    if not null_safe:
        r = F.broadcast(right) if broadcast_right else right
        return left.join(r, on, how)
    renamed = {k: f"__r_{k}" for k in on}
    r = right.withColumnsRenamed(renamed)
    if broadcast_right:
        r = F.broadcast(r)
    cond = _key_condition(left, r, [(k, renamed[k]) for k in on], True)
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())


def lookup_join(fact: DataFrame, lookup: DataFrame, on: list[str], how: str = "left", *,
                null_safe: bool = False, max_broadcast_rows: int | None = None, salts: int = SALTS) -> DataFrame:
    """Join a large ``fact``, or a stream, to ``lookup`` on ``on``.

    ``how`` is inner, left, left_semi or left_anti.  The result has the same
    rows as ``fact.join(lookup, on, how)``; only the physical strategy differs:
    broadcast when the lookup is proven small, otherwise one salted shuffle, for
    which every row of ``lookup`` is repeated ``salts`` times: 1 is enough where
    no key has many rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"lookup_join does not support {how} joins")
    limit = broadcast_limit(fact) if max_broadcast_rows is None else max_broadcast_rows
    width = sum(64 if f.dataType.typeName() == "string" else 8 for f in lookup.schema)
    if has_at_most(lookup, min(limit, BROADCAST_BYTES // width)):
        return keyed_join(fact, lookup, on, how, null_safe=null_safe, broadcast_right=True)

    row = F.xxhash64(*fact.columns)
    salt = F.pmod(row, F.lit(salts).cast("long"))
    if not null_safe:
        no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in on])
        salt = F.when(no_key, F.pmod(row, F.lit(NULL_SALTS))).otherwise(salt)
    salted = fact.withColumn("__salt", salt)
    repeated = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return keyed_join(salted, repeated, [*on, "__salt"], how, null_safe=null_safe).drop("__salt")


def small_join(fact: DataFrame, dim: DataFrame, on: list[str], how: str = "inner", *,
               max_rows: int | None = None, null_safe: bool = False) -> DataFrame:
    """Join to a dimension expected to stay small (outlets, depots, calendar days).

    The dimension is broadcast after its size is checked; if it ever outgrows the
    limit the join falls back to ``lookup_join``'s shuffle path.
    """
    limit = broadcast_limit(fact) if max_rows is None else max_rows
    if has_at_most(dim, limit):
        return keyed_join(fact, dim, on, how, null_safe=null_safe, broadcast_right=True)
    return lookup_join(fact, dim, on, how, null_safe=null_safe, max_broadcast_rows=limit)
