"""Ordered scans that never put a whole group, or a whole batch, in one task.

Several steps need the previous or next row of an ordering that spans a very
large group (a trip reporting every second) or the whole batch (arrival
order).  A plain ``Window.partitionBy(group)`` sends such a group to one task,
and an unpartitioned window sends everything to one task.

Here the caller also names a *piece*: columns computed from each row that are
non-decreasing along the ordering (for example ``ingest_seq div N`` or the
15-minute slot of a timestamp).  The rows are windowed per ``(group, piece)``,
so a task holds at most one bounded piece, and this is the only pass that
shuffles and sorts the rows.  Each piece's edge values (its first and last
row, its first and last non-null value, its size) come from a plain grouped
aggregate over the same input, which combines on the map side; a window over
that small table hands every piece what it needs from its neighbours, and it
is joined back on ``(group, piece)``.

The order columns must make rows unique within a group, and a piece must not
mix null and non-null order values (put nulls in a piece of their own).

When nothing bounds the rows that share a time slot or a number range,
:func:`in_ranges` makes the piece: it sorts the rows across the cluster and cuts
the order into ranges of about equal row counts, wherever its rows crowd.

The table of pieces grows with the data, about four orders of magnitude
slower than the rows.  When it has no group it would be windowed in one task,
so callers of a batch-wide scan also name ``coarse``: columns computed from the
piece columns that are non-decreasing along the piece order (for example the
day of a minute piece).  The piece table is then windowed per coarse range,
and a second table of one row per coarse range carries values across range
edges, the same step one level up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcrumbs.session import staged

_PAY = "__pay"
COARSE_PIECES = 4096  # pieces per coarse range of a numbered piece column
HOUR_MICROS = 3_600_000_000
GROUP_ROWS = 1 << 17  # larger groups are cut into ranges


def coarse_range(piece: str, width: int = COARSE_PIECES) -> Column:
    """Ranges of ``width`` consecutive values of an integral piece column."""
    return F.floor(F.col(piece) / F.lit(width))


def hour_range(ts: str) -> Column:
    """The epoch hour of a timestamp piece column, whatever the session time zone."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR_MICROS))


def in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None, out: str = "range_no") -> DataFrame:
    """The rows cut along ``order`` into ranges of about equal row counts, numbered in ``out``.

    Unlike a slot of time, such a range stays bounded when very many rows share a group and an
    instant, as long as ``order`` tells them apart.  There are ``ranges`` of them, or as many as the session
    shuffles into.  The rows are written once: range bounds come from a sample, so a second run
    of the same plan could cut elsewhere.  ``df`` is read twice; give a written table if it is costly.
    """
    cut = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return staged(cut.withColumn(out, F.spark_partition_id()), "ranges")


def _edge_window(group: list[str], piece: list[str]) -> Window:
    return Window.partitionBy(*group).orderBy(*piece) if group else Window.orderBy(*piece)


def _with_coarse(pieces: DataFrame, coarse: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"__coarse{i}" for i in range(len(coarse))]
    return pieces.select("*", *[c.alias(n) for c, n in zip(coarse, names)]), names


def with_neighbours(df: DataFrame, group: Sequence[str], piece: Sequence[str],
                    order: Sequence[str], values: Sequence[str],
                    prev_prefix: str = "prev_", next_prefix: str = "next_",
                    coarse: Sequence[Column] = ()) -> DataFrame:
    """Add the previous and next row's ``values`` in the order of ``group`` rows.

    The total order within a group is ``(piece, order)``.  Adds
    ``<prev_prefix><v>`` and ``<next_prefix><v>`` for each value, plus booleans
    ``has_prev`` and ``has_next`` (a neighbour exists in the same group).
    ``coarse`` ranges the table of pieces (see the module notes).
    """
    group, piece, order = list(group), list(piece), list(order)
    keys = group + piece
    pay = F.struct(*[F.col(v) for v in values])
    key = F.struct(*[F.col(c) for c in order])

    edges = df.groupBy(*keys).agg(F.min_by(pay, key).alias("__head"), F.max_by(pay, key).alias("__tail"))
    if coarse:
        # A piece's head and tail are never null, so a missing neighbour inside
        # a coarse range means the range starts or ends there.
        edges, cs = _with_coarse(edges, coarse)
        pkey = F.struct(*[F.col(c) for c in piece])
        wl = Window.partitionBy(*group, *cs).orderBy(*piece)
        tops = edges.groupBy(*group, *cs).agg(F.min_by("__head", pkey).alias("__ch"),
                                              F.max_by("__tail", pkey).alias("__ct"))
        wc = _edge_window(group, cs)
        tops = tops.select(*group, *cs, F.lag("__ct").over(wc).alias("__cp"),
                           F.lead("__ch").over(wc).alias("__cn"))
        edges = (edges.select(*keys, *cs, F.lag("__tail").over(wl).alias("__lp"),
                              F.lead("__head").over(wl).alias("__ln"))
                 .join(tops, on=group + cs, how="left")
                 .select(*keys, F.coalesce("__lp", "__cp").alias("__carry_prev"),
                         F.coalesce("__ln", "__cn").alias("__carry_next")))
    else:
        ws = _edge_window(group, piece)
        edges = edges.select(*keys,
                             F.lag("__tail").over(ws).alias("__carry_prev"),
                             F.lead("__head").over(ws).alias("__carry_next"))

    w = Window.partitionBy(*keys).orderBy(*order)
    rows = (df.withColumn(_PAY, pay)
            .withColumn("__prev", F.lag(_PAY).over(w))
            .withColumn("__next", F.lead(_PAY).over(w))
            .withColumn("__first", F.row_number().over(w) == 1)
            .withColumn("__last", F.lead(F.lit(1)).over(w).isNull()))
    joined = rows.join(edges, on=keys, how="left")
    prev = F.when(F.col("__first"), F.col("__carry_prev")).otherwise(F.col("__prev"))
    nxt = F.when(F.col("__last"), F.col("__carry_next")).otherwise(F.col("__next"))
    return _unpacked(joined.withColumn("__p", prev).withColumn("__n", nxt), df.columns, values, prev_prefix, next_prefix)


def _unpacked(out: DataFrame, columns: Sequence[str], values: Sequence[str], prev_prefix: str = "prev_",
              next_prefix: str = "next_") -> DataFrame:
    """The ``columns`` and, from the neighbouring rows ``__p`` and ``__n``, their ``values`` and whether they exist."""
    extra = []
    for v in values:
        extra.append(F.col("__p")[v].alias(prev_prefix + v))
        extra.append(F.col("__n")[v].alias(next_prefix + v))
    extra.append(F.col("__p").isNotNull().alias("has_prev"))
    extra.append(F.col("__n").isNotNull().alias("has_next"))
    return out.select(*columns, *extra)


def with_group_neighbours(df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str],
                          ranges: int | None = None, group_rows: int = GROUP_ROWS) -> DataFrame:
    """:func:`with_neighbours` for groups that are mostly small.

    Groups of up to ``group_rows`` rows are windowed whole, so their rows are shuffled once and never written.
    Only the larger ones are cut into ranges of equal row counts; with ``ranges`` given, all groups are cut
    into so many.  The group columns must not be null.
    """
    group, order = list(group), list(order)

    def cut(rows: DataFrame) -> DataFrame:
        return with_neighbours(in_ranges(rows, group + order, ranges), group, ["range_no"], order, values).drop("range_no")

    if ranges:
        return cut(df)
    large = staged(df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > group_rows)
                   .select(*group), "large-groups")
    some_large = not large.isEmpty()
    w = Window.partitionBy(*group).orderBy(*order)
    pay = F.struct(*[F.col(v) for v in values])
    small = df.join(F.broadcast(large), on=group, how="left_anti") if some_large else df
    whole = _unpacked(small.select("*", F.lag(pay).over(w).alias("__p"), F.lead(pay).over(w).alias("__n")), df.columns, values)
    return whole.unionByName(cut(df.join(F.broadcast(large), on=group, how="left_semi"))) if some_large else whole


def with_forward_fill(df: DataFrame, group: Sequence[str], piece: Sequence[str],
                      order: Sequence[str], value: str, out: str,
                      backfill_with_first: bool = True,
                      coarse: Sequence[Column] = ()) -> DataFrame:
    """Add ``out``: ``value``, or the nearest earlier non-null ``value`` in order.

    With ``backfill_with_first``, rows before the group's first non-null value
    take that first value; a group with no value at all stays null.
    ``coarse`` ranges the table of pieces (see the module notes).
    """
    group, piece, order = list(group), list(piece), list(order)
    keys = group + piece
    key = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))

    pieces = df.groupBy(*keys).agg(F.max_by(F.col(value), key).alias("__tail"),
                                   F.min_by(F.col(value), key).alias("__head"))
    if coarse:
        pieces, cs = _with_coarse(pieces, coarse)
        pkey = F.struct(*[F.col(c) for c in piece])
        local = Window.partitionBy(*group, *cs).orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
        tops = pieces.groupBy(*group, *cs).agg(
            F.max_by("__tail", F.when(F.col("__tail").isNotNull(), pkey)).alias("__ct"),
            F.min_by("__head", F.when(F.col("__head").isNotNull(), pkey)).alias("__ch"))
        wc = _edge_window(group, cs)
        tops = tops.select(
            *group, *cs,
            F.last("__ct", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("__cp"),
            F.first("__ch", ignorenulls=True)
            .over(wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__group_first"))
        pieces = (pieces.select(*keys, *cs, F.last("__tail", ignorenulls=True).over(local).alias("__lp"))
                  .join(tops, on=group + cs, how="left")
                  .select(*keys, F.coalesce("__lp", "__cp").alias("__carry"), "__group_first"))
    else:
        ws = _edge_window(group, piece)
        before = ws.rowsBetween(Window.unboundedPreceding, -1)
        whole = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        pieces = pieces.select(*keys,
                               F.last("__tail", ignorenulls=True).over(before).alias("__carry"),
                               F.first("__head", ignorenulls=True).over(whole).alias("__group_first"))

    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    rows = df.withColumn("__fill", F.last(value, ignorenulls=True).over(upto))
    filled = F.coalesce(F.col("__fill"), F.col("__carry"))
    if backfill_with_first:
        filled = F.coalesce(filled, F.col("__group_first"))
    return (rows.join(pieces, on=keys, how="left")
            .select(*df.columns, filled.alias(out)))


def with_row_number(df: DataFrame, piece: Sequence[str], order: Sequence[str],
                    out: str, start: int = 1, group: Sequence[str] = (),
                    coarse: Sequence[Column] = ()) -> DataFrame:
    """Add ``out``: the row's position in the total order ``(piece, order)``, from ``start``.

    Rows are numbered within each piece; each piece's offset is the running
    count of the earlier pieces of its ``group`` (of the whole frame when no
    group is given), taken from a table of one row per piece, ranged by
    ``coarse`` (see the module notes).
    """
    group, piece, order = list(group), list(piece), list(order)
    keys = group + piece
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    if coarse:
        sizes, cs = _with_coarse(sizes, coarse)
        local = Window.partitionBy(*group, *cs).orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
        tops = sizes.groupBy(*group, *cs).agg(F.sum("__n").alias("__cn"))
        wc = _edge_window(group, cs).rowsBetween(Window.unboundedPreceding, -1)
        tops = tops.select(*group, *cs, F.coalesce(F.sum("__cn").over(wc), F.lit(0)).alias("__co"))
        offsets = (sizes.select(*keys, *cs, F.coalesce(F.sum("__n").over(local), F.lit(0)).alias("__lo"))
                   .join(tops, on=group + cs, how="left")
                   .select(*keys, (F.col("__lo") + F.col("__co")).alias("__offset")))
    else:
        before = _edge_window(group, piece).rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    rows = df.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (rows.join(offsets, on=keys, how="left")
            .select(*df.columns,
                    (F.col("__offset") + F.col("__rn") + F.lit(start - 1)).cast("bigint").alias(out)))


def with_running(df: DataFrame, group: Sequence[str], piece: Sequence[str], order: Sequence[str],
                 values: Mapping[str, Column], aggregate: Callable[[Column], Column] = F.sum,
                 merge: Callable[[Column, Column], Column] = lambda a, b: a + b) -> DataFrame:
    """Add each of ``values`` aggregated over its group's rows up to this one, in the order ``(piece, order)``.

    ``merge`` joins the aggregates of two stretches into that of both, as ``+`` does for sums.
    """
    group, piece, order = list(group), list(piece), list(order)
    keys = group + piece
    rows = df.select("*", *[c.alias(f"__{out}") for out, c in values.items()])
    before = _edge_window(group, piece).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (rows.groupBy(*keys).agg(*[aggregate(F.col(f"__{out}")).alias(f"__{out}") for out in values])
               .select(*keys, *[aggregate(F.col(f"__{out}")).over(before).alias(f"__carry_{out}") for out in values]))
    local = rows.select(*df.columns, *[aggregate(F.col(f"__{out}")).over(upto).alias(f"__{out}") for out in values])

    def total(out: str) -> Column:
        here, carry = F.col(f"__{out}"), F.col(f"__carry_{out}")
        return F.coalesce(merge(carry, here), here, carry).alias(out)

    return local.join(carried, on=keys, how="left").select(*df.columns, *[total(out) for out in values])
