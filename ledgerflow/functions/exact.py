"""Sums of doubles that come out the same, to the last bit, however rows are ordered or divided.

Adding doubles rounds at each step, so two runs of one aggregate can differ.  Here each
value is first cut into whole numbers, each standing for 32 binary places.  These add up
without rounding in any order, also when values are taken back again, and the result is
rounded once at the end.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship the code of this module's function with the task; executors then need only pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Type of a sum before it is rounded: whole numbers by place, and the sum of infinite and NaN values.
PARTS = "struct<places:array<struct<place:int,digits:decimal(38,0)>>,special:double>"


def _cut(value: Column) -> Column:
    """A finite double as up to four ``(place, digits)``: their sum of digits * 2 ** (32 * place) is the value."""
    top = F.greatest(F.lit(-31), F.least(F.lit(31), F.floor(F.log2(F.abs(value)) / 32))).cast("int")
    scaled = F.when(value == 0, F.lit(0.0)).otherwise(value * F.pow(F.lit(2.0), F.coalesce(top, F.lit(0)) * -32))
    # Each step keeps what the whole number left over, moved up by 32 binary places.
    start = F.struct(scaled.alias("rest"), F.array().cast("array<struct<place:int,digits:bigint>>").alias("found"))

    def next_place(state: Column, i: Column) -> Column:
        digits = state["rest"].cast("bigint")
        return F.struct(
            ((state["rest"] - digits) * F.lit(2.0**32)).alias("rest"),
            F.array_append(state["found"], F.struct((F.coalesce(top, F.lit(0)) - i).alias("place"), digits.alias("digits"))).alias("found"),
        )

    return F.filter(F.aggregate(F.sequence(F.lit(0), F.lit(3)), start, next_place)["found"], lambda p: p["digits"] != 0)


def exact_parts(
    df: DataFrame, keys: list[str], measure: Column, name: str = "parts", counts: dict[str, Column] | None = None, digests: dict[str, Column] | None = None
) -> DataFrame:
    """``keys``, ``counts`` (sums of whole numbers), ``digests`` (joined by exclusive or) and the unrounded sum of ``measure`` per group; NULLs are skipped.

    The sum is NULL for a group without a value.  Two of these can be added with
    :func:`added`.  Rows are summed within each task first, so a hot key is no burden.
    """
    counts, digests = counts or {}, digests or {}
    value = measure.cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    rows = df.select(
        *keys, *[c.alias(n) for n, c in (counts | digests).items()], F.when(~finite, value).alias("_special"),
        value.isNotNull().cast("int").alias("_values"), F.when(finite, _cut(value)).alias("_cut"),
    )
    # The row's own figures stand beside its first place only.
    places = rows.select(*keys, *counts, *digests, "_special", "_values", F.posexplode_outer("_cut").alias("_i", "_p"))
    first = F.coalesce(F.col("_i") == 0, F.lit(True))
    by_place = places.groupBy(*keys, F.col("_p.place").alias("_place")).agg(
        F.sum(F.col("_p.digits").cast("decimal(20,0)")).cast("decimal(38,0)").alias("_digits"),
        *[F.sum(F.when(first, F.col(c))).alias(c) for c in ("_special", "_values", *counts)],
        *[F.bit_xor(F.when(first, F.col(c))).alias(c) for c in digests],
    )
    found = F.struct(
        F.filter(F.collect_list(F.struct(F.col("_place").alias("place"), F.col("_digits").alias("digits"))), lambda p: p["place"].isNotNull()).alias("places"),
        F.sum("_special").alias("special"),
    ).cast(PARTS)
    own = [*[F.sum(c).alias(c) for c in counts], *[F.bit_xor(c).alias(c) for c in digests]]
    return by_place.groupBy(*keys).agg(*own, F.when(F.sum("_values") > 0, found).alias(name))


def added(parts: Column) -> Column:
    """One sum from an array of sums; NULL elements are skipped and an array without others gives NULL."""
    some = F.filter(parts, lambda p: p.isNotNull())
    special = F.filter(F.transform(some, lambda p: p["special"]), lambda s: s.isNotNull())
    total = F.when(F.size(special) > 0, F.aggregate(special, F.lit(0.0), lambda a, s: a + s))
    return F.when(F.size(some) > 0, F.struct(F.flatten(F.transform(some, lambda p: p["places"])).alias("places"), total.alias("special")).cast(PARTS))


def compact(parts: Column) -> Column:
    """The same sum with each place named once, for sums that are added to again and again."""
    places = F.array_distinct(F.transform(parts["places"], lambda p: p["place"]))

    def at(place: Column) -> Column:
        own = F.filter(parts["places"], lambda p: p["place"] == place)
        digits = F.aggregate(own, F.lit(0).cast("decimal(38,0)"), lambda a, p: (a + p["digits"]).cast("decimal(38,0)"))
        return F.struct(place.alias("place"), digits.alias("digits"))

    return F.when(parts.isNotNull(), F.struct(F.transform(places, at).alias("places"), parts["special"].alias("special")).cast(PARTS))


@F.arrow_udf(DoubleType())
def rounded(sums: pa.Array) -> pa.Array:
    """The double nearest to a sum."""

    def one(found: dict | None) -> float | None:
        if found is None or found["special"] is not None:
            return found and found["special"]
        digits: dict[int, int] = defaultdict(int)
        for p in found["places"]:
            digits[p["place"]] += int(p["digits"])
        low = min(digits, default=0)
        total = sum(d << 32 * (place - low) for place, d in digits.items())
        try:
            return float(total << 32 * low) if low >= 0 else total / (1 << -32 * low)
        except OverflowError:
            return float("inf") if total > 0 else float("-inf")

    return pa.array([one(s) for s in sums.to_pylist()], pa.float64())


def exact_total(df: DataFrame, keys: list[str], measure: str | Column, name: str = "total") -> DataFrame:
    """``measure`` summed per group and rounded once: the same bits for any order and division of the rows."""
    parts = exact_parts(df, keys, F.col(measure) if isinstance(measure, str) else measure, "_sum")
    return parts.select(*keys, rounded("_sum").alias(name))
