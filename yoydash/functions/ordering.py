"""Pick one row per key by a preference order, with partial aggregation.

``max`` over a struct compares fields left to right, and Spark ranks a null
field below any value. A preference list is turned into such a struct so
that the most preferred row is the maximum; the aggregate combines map-side,
so a key holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reversed(col: Column, dtype: T.DataType) -> Column:
    """An order-reversing image of ``col`` that cannot overflow."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.bitwise_not(col.cast("long"))
    if isinstance(dtype, T.DateType):
        return F.bitwise_not(F.unix_date(col).cast("long"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.bitwise_not(F.unix_micros(col.cast("timestamp")))
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return -col
    if isinstance(dtype, T.StringType):
        raise TypeError("ascending preference on strings is not supported")
    raise TypeError(f"unsupported type {dtype}")


def preference_key(df: DataFrame, order: Sequence[tuple[str, str]]) -> Column:
    """Struct whose maximum is the preferred row.

    ``order`` lists ``(column, 'desc' | 'asc')``; nulls rank lowest throughout,
    so under ``desc`` a null is the least preferred and under ``asc`` the most.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        col = F.col(name)
        if direction == "desc":
            fields.append(col.alias(f"k{i}"))
        elif direction == "asc":
            fields.append(col.isNull().alias(f"n{i}"))
            fields.append(_reversed(col, types[name]).alias(f"k{i}"))
        else:
            raise ValueError(direction)
    return F.struct(*fields)


#: Bits that mark repeated keys, 64 to a row: at most two million rows to broadcast, whatever the number of keys.
MARKS = 1 << 27


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key surely occurs once, and all others.

    Only the keys are shuffled to find those that repeat. Each of them sets one
    bit, chosen by its hash; a key that occurs once but shares its bit goes to
    the second part too, and does no harm there.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(MARKS))
    marks = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select(slot.alias("_slot"))
             .groupBy(F.expr("_slot div 64").alias("_word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 AS int))")).alias("_bits")))
    marked = (df.withColumn("_slot", slot).withColumn("_word", F.expr("_slot div 64"))
              .join(F.broadcast(marks), "_word", "left"))
    repeats = F.expr("coalesce(getbit(_bits, cast(_slot % 64 AS int)) = 1, false)")
    return marked.where(~repeats).select(*df.columns), marked.where(repeats).select(*df.columns)


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per ``keys``: the row that wins ``order``; remaining ties go to the largest row.

    Rows whose key occurs once stay where they are; only the others are compared.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(preference_key(df, order).alias("_pref"),
                          F.struct(*[F.col(c) for c in payload]).alias("_row")))
    single, repeated = split_repeated(df, keys)
    picked = repeated.groupBy(*keys).agg(best.alias("_best"))
    columns = [*keys, *payload]
    return single.select(*columns).union(picked.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload]))


def least_key(df: DataFrame, order: Sequence[tuple[str, str]]) -> Column:
    """Struct whose minimum is the row that wins ``order``, in which ascending strings are allowed.

    Nulls rank as in :func:`preference_key`.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        if direction == "desc":
            fields += [F.col(name).isNull().alias(f"n{i}"), _reversed(F.col(name), types[name]).alias(f"k{i}")]
        else:
            fields.append(F.col(name).alias(f"k{i}"))
    return F.struct(*fields)
