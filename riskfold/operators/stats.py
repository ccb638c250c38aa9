"""Whole-column statistics, computed with one aggregate per pass over all columns.

Every function here returns small results (one value per column) to the
driver; rows never leave the executors.

* ``missing_counts``  null-or-NaN counts and the row count, one job.
* ``column_means``    means of non-missing values, one job.
* ``column_modes``    most frequent text value per column, ties to the smallest
                      in code-point order.  Runs as a distributed count of
                      ``(column, value)`` pairs, so no task ever holds a whole
                      column's distinct values.
* ``exact_medians``   exact medians (mean of the two middle values for even
                      counts) by iterative bracketing: an approximate quantile
                      narrows each column to an interval around its middle
                      ranks, exact counts verify it, and only once an interval
                      holds few values are they gathered.  Each pass is one
                      job over all columns; a pass shrinks the candidates by
                      about the sketch accuracy, so even 10^12 values need
                      three or four passes and no task holds a column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import col, missing_sql, quote, sql_string


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and null-or-NaN count per column, in one aggregate."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    row = df.selectExpr(
        "count(1) AS __rows", *[f"count_if({missing_sql(f.name, f.dataType)}) AS m{i}" for i, f in enumerate(fields)]
    ).first()
    return int(row["__rows"]), {f.name: int(row[f"m{i}"]) for i, f in enumerate(fields)}


def missing_shares(df: DataFrame, columns: list[str] | None = None) -> dict[str, float]:
    rows, missing = missing_counts(df, columns)
    return {c: (m / rows if rows else 0.0) for c, m in missing.items()}


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of the non-missing values of each column (null when it has none)."""
    if not columns:
        return {}
    row = df.selectExpr(*[
        f"avg(nanvl(CAST({quote(c)} AS DOUBLE), CAST(NULL AS DOUBLE))) AS a{i}" for i, c in enumerate(columns)
    ]).first()
    return {c: (None if row[f"a{i}"] is None else float(row[f"a{i}"])) for i, c in enumerate(columns)}


def value_counts_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, rows)`` for each non-missing text value of each column.

    One shuffle of distinct pairs; map-side partial counts absorb hot values.
    """
    pairs = ", ".join(
        f"named_struct('column_name', {sql_string(c)}, 'value', CAST({quote(c)} AS STRING))" for c in columns
    )
    long = df.selectExpr(f"explode(array({pairs})) AS kv").select("kv.column_name", "kv.value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-missing value per text column; ties go to the smallest value."""
    if not columns:
        return {}
    counts = value_counts_long(df, columns)
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("rows")).alias("neg_rows"), F.col("value"))).alias("mode")
    )
    found = {r["column_name"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


# ---------------------------------------------------------------------------
# Exact medians


@dataclass
class _Bracket:
    """Candidate interval of one column and the ranks still to be found in it."""

    n: int
    targets: list[int]
    lo: float | None = None
    lo_incl: bool = True
    hi: float | None = None
    hi_incl: bool = True
    below: int = 0  # values strictly before the interval
    size: int = 0  # values inside the interval
    accuracy: int = 10000
    found: dict[int, float] = field(default_factory=dict)

    def inside(self, v: Column) -> Column:
        cond = v.isNotNull() & ~F.isnan(v)
        if self.lo is not None:
            cond = cond & ((v > F.lit(self.lo)) | ((v == F.lit(self.lo)) if self.lo_incl else F.lit(False)))
        if self.hi is not None:
            cond = cond & ((v < F.lit(self.hi)) | ((v == F.lit(self.hi)) if self.hi_incl else F.lit(False)))
        return cond

    def open_targets(self) -> list[int]:
        return [k for k in self.targets if k not in self.found]


def exact_medians(
    df: DataFrame,
    columns: list[str],
    collect_limit: int = 200_000,
    accuracy: int = 10_000,
    max_passes: int = 40,
    present: dict[str, int] | None = None,
) -> dict[str, float | None]:
    """Exact median of each numeric column over its non-missing values.

    For ``n`` values the middle ranks are ``(n-1)//2`` and ``n//2`` (0-based);
    the median is their mean.  ``present`` may give the non-missing counts
    when a caller already knows them, saving one pass.  See the module
    docstring for the method.
    """
    if not columns:
        return {}
    names = [f"v{i}" for i in range(len(columns))]
    data = df.select([col(c).cast("double").alias(n) for c, n in zip(columns, names)])
    if present is not None and all(c in present for c in columns):
        counts = {n: present[c] for c, n in zip(columns, names)}
    else:
        counts = data.agg(*[F.count_if(F.col(n).isNotNull() & ~F.isnan(F.col(n))).alias(n) for n in names]).first()
    state: dict[str, _Bracket] = {}
    for n in names:
        total = int(counts[n])
        if total:
            state[n] = _Bracket(n=total, targets=sorted({(total - 1) // 2, total // 2}),
                                size=total, accuracy=accuracy)

    for _ in range(max_passes):
        active = {n: b for n, b in state.items() if b.open_targets()}
        if not active:
            break
        small = {n: b for n, b in active.items() if b.size <= collect_limit}
        large = {n: b for n, b in active.items() if b.size > collect_limit}
        aggs = []
        for n, b in small.items():
            ranks = b.open_targets()
            ordered = F.sort_array(F.collect_list(F.when(b.inside(F.col(n)), F.col(n))))
            aggs.append(F.slice(ordered, ranks[0] - b.below + 1, len(ranks)).alias(f"s_{n}"))
        fractions = {}
        for n, b in large.items():
            ranks = b.open_targets()
            fa = max(0.0, (min(ranks) - b.below) / b.size - 2.0 / b.accuracy)
            fb = min(1.0, (max(ranks) - b.below + 1) / b.size + 2.0 / b.accuracy)
            fractions[n] = (fa, fb)
            aggs.append(
                F.percentile_approx(F.when(b.inside(F.col(n)), F.col(n)), [fa, fb], b.accuracy).alias(f"q_{n}")
            )
        row = data.agg(*aggs).first()
        for n, b in small.items():
            values = row[f"s_{n}"]
            for k, value in zip(b.open_targets(), values):
                b.found[k] = float(value)
        if not large:
            continue
        split = {}
        count_aggs = []
        for n, b in large.items():
            qa, qb = (float(x) for x in row[f"q_{n}"])
            split[n] = (qa, qb)
            v = F.col(n)
            inside = b.inside(v)
            count_aggs += [
                F.count_if(inside & (v < F.lit(qa))).alias(f"x_{n}"),
                F.count_if(inside & (v == F.lit(qa))).alias(f"ea_{n}"),
                F.count_if(inside & (v > F.lit(qa)) & (v < F.lit(qb))).alias(f"y_{n}"),
                F.count_if(inside & (v == F.lit(qb)) & F.lit(qb > qa)).alias(f"eb_{n}"),
            ]
        crow = data.agg(*count_aggs).first()
        for n, b in large.items():
            qa, qb = split[n]
            x, ea, y, eb = (int(crow[f"{p}_{n}"]) for p in ("x", "ea", "y", "eb"))
            regions = set()
            for k in b.open_targets():
                r = k - b.below
                if r < x:
                    regions.add(0)
                elif r < x + ea:
                    b.found[k] = qa
                elif r < x + ea + y:
                    regions.add(1)
                elif r < x + ea + y + eb:
                    b.found[k] = qb
                else:
                    regions.add(2)
            if not regions:
                continue
            if 0 in regions or 2 in regions:
                # The sketch missed; widen the interval and sharpen the sketch.
                b.accuracy = min(b.accuracy * 10, 10_000_000)
            start, end = min(regions), max(regions)
            pieces = [x, ea, y, eb, b.size - (x + ea + y + eb)]
            # Piece index of each region: 0 -> [lo, qa), 1 -> (qa, qb), 2 -> (qb, hi].
            first_piece, last_piece = {0: 0, 1: 2, 2: 4}[start], {0: 0, 1: 2, 2: 4}[end]
            below_shift = sum(pieces[:first_piece])
            new_size = sum(pieces[first_piece:last_piece + 1])
            if start == 1:
                b.lo, b.lo_incl = qa, False
            elif start == 2:
                b.lo, b.lo_incl = qb, False
            if end == 0:
                b.hi, b.hi_incl = qa, False
            elif end == 1:
                b.hi, b.hi_incl = qb, False
            b.below += below_shift
            b.size = new_size
    else:
        raise RuntimeError("exact median did not converge")

    out: dict[str, float | None] = {}
    for c, n in zip(columns, names):
        b = state.get(n)
        out[c] = None if b is None else (b.found[b.targets[0]] + b.found[b.targets[-1]]) / 2.0
    return out


def approx_quantiles(df: DataFrame, columns: list[str], probabilities: list[float],
                     accuracy: int = 10_000) -> dict[str, list[float] | None]:
    """Sketch quantiles per column, rank error at most ``1/accuracy`` of the count."""
    if not columns:
        return {}
    row = df.agg(
        *[F.percentile_approx(col(c).cast("double"), probabilities, accuracy).alias(f"q{i}")
          for i, c in enumerate(columns)]
    ).first()
    return {c: (None if row[f"q{i}"] is None else [float(v) for v in row[f"q{i}"]])
            for i, c in enumerate(columns)}
