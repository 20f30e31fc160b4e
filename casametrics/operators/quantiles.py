"""Exact, linearly interpolated quantiles that never hold a large group in one task.

Spark's ``percentile`` / ``median`` keep one map of a group's distinct values and
merge it in a single task. That is the cheapest way for groups of up to
``GROUP_ROWS`` rows, each of which crosses the network once. A hot group, or a
global quantile over the whole table, would land on one executor, so larger groups
are narrowed down instead:

1. a quantile sketch of the group gives values just below and above each wanted one;
2. one aggregation, combined within each task, counts the values between these;
3. of the part that holds a wanted order statistic the values themselves are counted.
   While it holds too many for that, it is cut into ``BINS`` equal ranges instead.

Only counts are sent for large groups, whatever the number of their rows. The sketch
merely chooses where to cut, so the quantiles are exact however far off it is.

Several columns are kept side by side: ``wide_quantiles`` and ``column_quantiles`` send
a row once, not once per column.
``approx_quantiles`` is the bounded-memory alternative for very large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casametrics.session import materialize

#: Groups of more rows than this are never gathered in one task.
GROUP_ROWS = 100_000
BINS = 1024
#: The first cuts lie this share of a group's rows below and above a wanted quantile, beyond the sketch's error.
_CUT_MARGIN = 0.004
_CUT_ACCURACY = 1000

VALUE = "value"
FIELD = "field"


def _names(prefix: str, probs: Sequence[float]) -> list[str]:
    return [f"{prefix}{i}" for i in range(len(probs))]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    weight: str | None = None,
    output_names: Sequence[str] | None = None,
    count_name: str = "n",
    precounted: bool = False,
    sum_name: str | None = None,
    store: bool = True,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``.

    Returns one row per group holding at least one non-null value: the keys,
    ``count_name`` (number of non-null values, weighted when ``weight`` is a
    count column), the sum of the values as ``sum_name`` when one is given, and
    one column per probability, interpolated linearly between the order
    statistics around position ``p * (n - 1)``.

    Rows with a null key belong to no group and are ignored, as in every
    grouped report here.

    With ``precounted`` the input already holds one row per ``(keys, value)``
    with its multiplicity in ``weight``, e.g. a stored pre-aggregation shared with
    other metrics, and is used as is.

    The rows are read several times and therefore stored first, unless they are
    precounted or ``store`` is false: rows that far outnumber those they are made
    from, such as pairs, are better made again.
    """
    keys = list(keys)
    out_names = list(output_names) if output_names else _names("q", probs)
    present = df.where(F.col(value).isNotNull())
    for key in keys:
        present = present.where(F.col(key).isNotNull())
    count = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rows = present.select(*keys, F.col(value).alias("__value"), count.alias("__cnt")).where(F.col("__cnt") > 0)
    if store and not precounted:
        rows = materialize(rows)
    small, large = _by_size(rows, keys)
    wanted = F.percentile(F.col("__value"), [float(p) for p in probs], F.col("__cnt"))
    found = small.groupBy(*keys).agg(
        F.sum("__cnt").alias("__n"), F.sum(F.col("__value") * F.col("__cnt")).alias("__sum"), wanted.alias("__found"))
    if large is not None:
        found = found.unionByName(_narrowed_quantiles(large, keys, probs))
    # A global quantile (no keys) aggregates to one row even without values.
    extra = [F.col("__sum").alias(sum_name)] if sum_name else []
    return found.where(F.col("__n").isNotNull()).select(
        *keys, F.col("__n").alias(count_name), *extra, *[F.col("__found")[i].alias(name) for i, name in enumerate(out_names)]
    )


def _by_size(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that one task can hold, and those of larger groups (None without any)."""
    # Groups are told apart by a hash here: where two share one, both count as large, which is as exact.
    rows = rows.withColumn("__hash", F.xxhash64(*keys) if keys else F.lit(0).cast("long"))
    large = materialize(rows.groupBy("__hash").agg(F.count("*").alias("__rows")).where(F.col("__rows") > GROUP_ROWS).select("__hash"))
    if large.isEmpty():
        return rows, None
    return rows.join(F.broadcast(large), "__hash", "left_anti"), rows.join(F.broadcast(large), "__hash", "left_semi")


def _narrowed_quantiles(rows: DataFrame, keys: list[str], probs: Sequence[float]) -> DataFrame:
    """The quantiles of few large groups of ``rows`` (keys, __value, __cnt), by counting values in ever smaller ranges."""
    near = sorted({min(max(p + side * _CUT_MARGIN, 0.0), 1.0) for p in map(float, probs) for side in (-1, 1)})
    totals = materialize(rows.groupBy(*keys).agg(
        F.sum("__cnt").alias("__n"), F.sum(F.col("__value") * F.col("__cnt")).alias("__sum"),
        F.min("__value").alias("__low"), F.max("__value").alias("__high"),
        F.percentile_approx("__value", near, _CUT_ACCURACY).alias("__cuts")))
    places = [F.lit(float(p)) * (F.col("__n") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[f(x).cast("long") for x in places for f in (F.floor, F.ceil)]))
    # For each wanted rank the range that holds it, and how many values of the group lie below that range.
    state = totals.select(
        *keys, "__low", "__high", F.lit(0).cast("long").alias("__below"), F.col("__n").alias("__held"), "__cuts", F.explode(ranks).alias("__rank"))
    done = []
    while True:
        state = materialize(state)
        done.append(state.where("__low = __high").select(*keys, "__low", "__rank"))
        pending = state.where("__low <> __high")
        if pending.isEmpty():
            break
        ranges = pending.drop("__rank").distinct()
        inside = _on_keys(rows, ranges, keys).where("__value between __low and __high")
        # The ends have parts of their own, so every round narrows the range; halves keep differences finite.
        share = (F.col("__value") / 2 - F.col("__low") / 2) / (F.col("__high") / 2 - F.col("__low") / 2)
        part = (F.when(F.col("__value") == F.col("__low"), -1).when(F.col("__value") == F.col("__high"), BINS)
                .otherwise(F.least(F.floor(share * BINS), F.lit(BINS - 1))))
        few = F.col("__held") <= GROUP_ROWS
        if "__cuts" in state.columns:
            part = reduce(Column.__add__, [(F.col("__value") > F.col("__cuts")[i]).cast("long") for i in range(len(near))])
        counted = inside.groupBy(*keys, "__below", F.when(~few, part).alias("__part"), F.when(few, F.col("__value")).alias("__single")).agg(
            F.sum("__cnt").alias("__held"), F.min("__value").alias("__low"), F.max("__value").alias("__high"))
        earlier = Window.partitionBy(*keys, "__below").orderBy("__part", "__single").rowsBetween(Window.unboundedPreceding, -1)
        parts = counted.withColumn("__from", F.col("__below") + F.coalesce(F.sum("__held").over(earlier), F.lit(0)))
        asked = pending.select(*keys, "__below", "__rank")
        state = (parts.join(F.broadcast(asked), [*keys, "__below"])
                 .where((F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__from") + F.col("__held")))
                 .select(*keys, "__low", "__high", F.col("__from").alias("__below"), "__held", "__rank"))
    ranked = reduce(DataFrame.unionByName, done).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("__rank", F.col("__low").cast("double")))).alias("__at"))
    found = []
    for place in places:
        low, high = (F.col("__at")[f(place).cast("long")] for f in (F.floor, F.ceil))
        found.append(low + (high - low) * (place - F.floor(place)))
    return _on_keys(totals.select(*keys, "__n", "__sum"), ranked, keys).select(*keys, "__n", "__sum", F.array(*found).alias("__found"))


def _on_keys(rows: DataFrame, few: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``few`` for their group."""
    return rows.join(F.broadcast(few), keys) if keys else rows.crossJoin(F.broadcast(few))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    output_names: Sequence[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group from Spark's bounded-size quantile sketch.

    With the default accuracy the rank error is at most 1/10000 of the group size.
    """
    keys = list(keys)
    out_names = list(output_names) if output_names else _names("q", probs)
    sketch = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(sketch.alias("__q"))
    return agg.select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(out_names)])


def approx_median(value: str, accuracy: int = 10000) -> Column:
    """Approximate median as an aggregate: the mean of the sketch's values at and just above one half.

    In a group of an even size these are the two middle values, so small groups
    (up to about ``accuracy`` values) get their exact interpolated median.
    """
    middle = F.percentile_approx(F.col(value).cast("double"), [0.5, 0.5 + 1e-9], accuracy)
    return (middle[0] + middle[1]) / 2


SKETCH_SIZE = 2048
_SKETCH_RANKS = 1024


def quantile_sketch(value: str) -> Column:
    """A KLL sketch as an aggregate: exact up to ``SKETCH_SIZE`` values, of bounded size and mergeable beyond."""
    return F.expr(f"kll_sketch_agg_double(`{value}`, {SKETCH_SIZE})")


def sketch_quantiles(sketch: str, count: str, probs: Sequence[float]) -> list[Column]:
    """Quantiles from a sketch of ``count`` values, interpolated between neighbouring ones as the exact quantiles are.

    Spark reads a sketch at constant ranks only. These lie so close together that one
    falls on each value of a small group; in larger ones the rank is off by a
    thousandth at most, beside the sketch's own error of about as much.
    """
    ranks = ", ".join(f"{i / _SKETCH_RANKS}D" for i in range(_SKETCH_RANKS + 1))
    values = f"kll_sketch_get_quantile_double({sketch}, array({ranks}))"

    def at(place: str) -> str:
        return f"v[cast(round(({place} + 0.5D) / {count} * {_SKETCH_RANKS}) as int)]"

    found = []
    for p in probs:
        place = f"{float(p)}D * ({count} - 1)"
        low, high = at(f"floor({place})"), at(f"ceil({place})")
        found.append(f"{low} + ({high} - {low}) * ({place} - floor({place}))")
    every = F.expr(f"CASE WHEN {count} > 0 THEN transform(array({values}), v -> array({', '.join(found)}))[0] END")
    return [every[i] for i in range(len(probs))]


def long_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot measure columns into ``(keys..., field, value)`` rows of doubles."""
    return df.select(*keys, *[F.col(f"`{c}`").cast("double").alias(c) for c in columns]).unpivot(
        list(keys), list(columns), FIELD, VALUE
    )


def wide_quantiles(df: DataFrame, keys: Sequence[str], columns: Sequence[str], probs: Sequence[float], store: bool = True) -> DataFrame:
    """Exact quantiles of several columns, one row per group of ``keys`` that holds any value.

    Each column becomes a struct of ``n`` (its non-null values), ``total`` (their sum) and
    ``found`` (one quantile per probability); it may be null in a group without values of it.
    The rows are read several times and stored first, unless ``store`` is false because they are already.
    """
    keys = list(keys)
    rows = df.select(*keys, *[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    rows = rows.dropna(subset=keys) if keys else rows
    small, large = _by_size(materialize(rows) if store else rows, keys)
    wanted = [float(p) for p in probs]
    found = small.groupBy(*keys).agg(*[
        F.struct(F.count(c).alias("n"), F.sum(c).alias("total"), F.percentile(c, wanted).alias("found")).alias(c) for c in columns])
    found = found.where(reduce(Column.__or__, [F.col(c)["n"] > 0 for c in columns]))
    if large is None:
        return found
    long = long_values(large, keys, columns).where(F.col(VALUE).isNotNull())
    long = long.select(*keys, FIELD, F.col(VALUE).alias("__value"), F.lit(1).cast("long").alias("__cnt"))
    narrowed = _narrowed_quantiles(long, [*keys, FIELD], probs)
    stats = F.struct(F.col("__n").alias("n"), F.col("__sum").alias("total"), F.col("__found").alias("found"))
    return found.unionByName(narrowed.groupBy(*keys).pivot(FIELD, list(columns)).agg(F.first(stats)))


def column_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probs: Sequence[float],
    output_names: Sequence[str] | None = None,
    approximate: bool = False,
    sum_name: str | None = None,
    store: bool = True,
) -> DataFrame:
    """Quantiles of several measure columns per group, in one pass: one row per group and field."""
    if approximate:
        return approx_quantiles(long_values(df, keys, columns), [*keys, FIELD], VALUE, probs, output_names)
    names = list(output_names) if output_names else _names("q", probs)
    long = wide_quantiles(df, keys, columns, probs, store).unpivot(list(keys), list(columns), FIELD, "__stats")
    extra = [F.col("__stats.total").alias(sum_name)] if sum_name else []
    return long.where(F.col("__stats.n") > 0).select(
        *keys, FIELD, F.col("__stats.n").alias("n"), *extra, *[F.col("__stats.found")[i].alias(name) for i, name in enumerate(names)])
