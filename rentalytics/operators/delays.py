"""Delay analytics and the minimum-gap policy between consecutive rentals.

Inputs are current rentals (see :mod:`rentalytics.operators.current`) carrying
``segment``, the checkout delay and the planned gap after the previous rental.

Definitions used throughout:

* late: delay strictly positive; a null delay counts as on time and stays in
  the denominators;
* consecutive: the gap is known;
* conflict: consecutive, late, and the rental's own delay exceeds the gap
  before it (this compares a rental's own delay with the gap preceding it,
  which is how the published metric is defined);
* blocked at threshold t: consecutive with gap < t;
* solved at t: a conflict with gap < t (whether t covers the delay is not
  tested).

All policy figures of one request come from a single aggregation with one
conditional count per threshold, so a sweep costs one scan and one tiny
exchange regardless of the number of thresholds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (DELAY, GAP, count_where, is_conflict, is_consecutive,
                                 is_late, normalized_text, pct, segment, utc_date)
from .current import dealt_by

# Thresholds (minutes) of the published sweep.
PUBLISHED_THRESHOLDS = (0, 30, 60, 120, 180, 240, 360, 480, 720)
# Every threshold the policy simulator offers: 0 to 720 minutes in steps of 30.
SIMULATOR_THRESHOLDS = tuple(range(0, 721, 30))
SCOPES = ("all", "connect", "mobile")

RENTAL_COLUMNS = ("rental_id", "car_id", "segment", DELAY, GAP)


def _rows(df: DataFrame) -> DataFrame:
    return df.select(*RENTAL_COLUMNS)


# ---------------------------------------------------------------- filters

def filter_segments(df: DataFrame, segments: Sequence[str | None]) -> DataFrame:
    """Keep rentals whose segment is listed; an empty list keeps every rental.

    Listed values are normalised like the segment itself; a rental without a
    segment is kept only when ``None`` is listed.
    """
    values = list(segments)
    if not values:
        return df
    wanted = sorted({v.strip().lower() for v in values if v is not None and v.strip()})
    keep_null = any(v is None or not v.strip() for v in values)
    cond = F.col("segment").isin(wanted) if wanted else F.lit(False)
    if keep_null:
        cond = cond | F.col("segment").isNull()
    return df.where(cond)


def apply_scope(df: DataFrame, scope: str = "all") -> DataFrame:
    """'all' keeps every rental; 'connect' or 'mobile' keeps that segment."""
    if scope == "all":
        return df
    return df.where(F.col("segment") == F.lit(scope.strip().lower()))


def late_rentals(df: DataFrame) -> DataFrame:
    return _rows(df.where(is_late()))


def consecutive_rentals(df: DataFrame) -> DataFrame:
    return _rows(df.where(is_consecutive()))


def flag_conflicts(df: DataFrame) -> DataFrame:
    return (df.where(is_consecutive())
              .select(*RENTAL_COLUMNS, is_conflict().alias("is_problematic")))


def blocked_rentals(df: DataFrame, t: float = 30) -> DataFrame:
    return _rows(df.where(is_consecutive() & (F.col(GAP) < F.lit(t))))


def solved_conflicts(df: DataFrame, t: float = 30) -> DataFrame:
    return _rows(df.where(is_conflict() & (F.col(GAP) < F.lit(t))))


# ---------------------------------------------------------------- headline figures

def delay_overview(df: DataFrame) -> DataFrame:
    """Totals, late share, mean/median of late delays and the worst delay."""
    late = is_late()
    late_delay = F.when(late, F.col(DELAY))
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rentals"),
        count_where(late).alias("late_rentals"),
        F.avg(late_delay).alias("mean_late_delay_min"),
        F.median(late_delay).alias("median_late_delay_min"),
        F.max(DELAY).cast("double").alias("max_delay_min"),
    )
    total, n_late = F.col("total_rentals"), F.col("late_rentals")
    return agg.select(
        "total_rentals", "late_rentals",
        (total - n_late).alias("on_time_rentals"),
        pct(n_late, total).alias("late_pct"),
        pct(total - n_late, total).alias("on_time_pct"),
        "mean_late_delay_min", "median_late_delay_min", "max_delay_min",
        (F.col("mean_late_delay_min") / 60).alias("mean_late_delay_h"),
        (F.col("median_late_delay_min") / 60).alias("median_late_delay_h"),
        (F.col("max_delay_min") / 60).alias("max_delay_h"),
    )


def delay_by_segment(df: DataFrame, by: str = "segment") -> DataFrame:
    """Per segment: rentals, mean and median of all recorded delays."""
    return (df.where(F.col(by).isNotNull())
              .groupBy(by)
              .agg(F.count(F.lit(1)).alias("rentals"),
                   F.avg(DELAY).alias("mean_delay_min"),
                   F.median(DELAY).alias("median_delay_min")))


def lateness_by_segment(df: DataFrame, by: str = "segment") -> DataFrame:
    """Per non-null group: total, late, late percent and late-delay mean/median
    (0 for a group without late rentals)."""
    late_delay = F.when(is_late(), F.col(DELAY))
    return (df.where(F.col(by).isNotNull())
              .groupBy(by)
              .agg(F.count(F.lit(1)).alias("total"),
                   count_where(is_late()).alias("late"),
                   F.coalesce(F.avg(late_delay), F.lit(0.0)).alias("mean_late_delay_min"),
                   F.coalesce(F.median(late_delay), F.lit(0.0)).alias("median_late_delay_min"))
              .select(by, "total", "late", pct(F.col("late"), F.col("total")).alias("late_pct"),
                      "mean_late_delay_min", "median_late_delay_min"))


def worst_segment(stats: DataFrame, by: str = "segment") -> DataFrame:
    """The group with the highest late percent; ties go to the smaller key."""
    return (stats.orderBy(F.col("late_pct").desc(), F.col(by).asc())
                 .limit(1)
                 .select(by, "total", "late", "late_pct"))


def consecutive_share(df: DataFrame) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("total_rentals"),
                 count_where(is_consecutive()).alias("consecutive_rentals"))
    return agg.select("total_rentals", "consecutive_rentals",
                      pct(F.col("consecutive_rentals"), F.col("total_rentals"))
                      .alias("consecutive_pct"))


def conflict_summary(df: DataFrame) -> DataFrame:
    agg = df.agg(count_where(is_consecutive()).alias("consecutive_rentals"),
                 count_where(is_conflict()).alias("conflicts"))
    return agg.select("consecutive_rentals", "conflicts",
                      pct(F.col("conflicts"), F.col("consecutive_rentals"))
                      .alias("conflict_pct"))


# ---------------------------------------------------------------- minimum-gap policy

def _policy_aggregates(thresholds: Sequence[int]) -> list:
    consec, conflict = is_consecutive(), is_conflict()
    gap = F.col(GAP)
    aggs = [count_where(consec).alias("n_consecutive"), count_where(conflict).alias("n_conflicts")]
    for i, t in enumerate(thresholds):
        aggs.append(count_where(consec & (gap < F.lit(t))).alias(f"_blocked_{i}"))
        aggs.append(count_where(conflict & (gap < F.lit(t))).alias(f"_solved_{i}"))
    return aggs


def _explode_thresholds(agg: DataFrame, thresholds: Sequence[int], keep: Sequence[str]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(int(t)).alias("threshold_min"),
                 F.col(f"_blocked_{i}").alias("blocked"),
                 F.col(f"_solved_{i}").alias("solved"))
        for i, t in enumerate(thresholds)])
    long = agg.select(*keep, "n_consecutive", "n_conflicts", F.inline(entries))
    return long.select(
        *keep, "threshold_min",
        (F.col("threshold_min") / F.lit(60.0)).alias("threshold_h"),
        "blocked", pct(F.col("blocked"), F.col("n_consecutive")).alias("blocked_pct"),
        "solved", pct(F.col("solved"), F.col("n_conflicts")).alias("solved_pct"),
        "n_consecutive", "n_conflicts")


def with_ratio(sweep: DataFrame) -> DataFrame:
    """Trade-off ratio ``solved_pct / (blocked_pct + 1)``; the 1 is one percentage point."""
    return sweep.withColumn("ratio", F.col("solved_pct") / (F.col("blocked_pct") + F.lit(1.0)))


def policy_sweep(df: DataFrame, thresholds: Sequence[int] = PUBLISHED_THRESHOLDS,
                 scope: str = "all") -> DataFrame:
    """Blocked and solved figures at each threshold for one scope, with the
    in-scope denominators. An empty scope yields rows of zeros."""
    agg = apply_scope(df, scope).agg(*_policy_aggregates(thresholds))
    return with_ratio(_explode_thresholds(agg, thresholds, []))


def threshold_sweep(df: DataFrame, thresholds: Sequence[int] = PUBLISHED_THRESHOLDS,
                    scope: str = "all") -> DataFrame:
    return policy_sweep(df, thresholds, scope).select(
        "threshold_min", "threshold_h", "blocked", "blocked_pct", "solved", "solved_pct")


def threshold_tradeoff(df: DataFrame, thresholds: Sequence[int] = PUBLISHED_THRESHOLDS,
                       scope: str = "all") -> DataFrame:
    return policy_sweep(df, thresholds, scope).select(
        "threshold_min", "threshold_h", "blocked", "blocked_pct", "solved", "solved_pct", "ratio")


def best_threshold(tradeoff: DataFrame) -> DataFrame:
    """The threshold with the highest ratio; ties go to the smaller threshold."""
    return tradeoff.orderBy(F.col("ratio").desc(), F.col("threshold_min").asc()).limit(1)


def mark_best(tradeoff: DataFrame) -> DataFrame:
    """Add ``is_best``, true on exactly one row. The input is one row per
    threshold, so the unpartitioned window only sees that handful of rows."""
    w = Window.orderBy(F.col("ratio").desc(), F.col("threshold_min").asc())
    return tradeoff.withColumn("is_best", F.row_number().over(w) == 1)


def threshold_impact(df: DataFrame, t: int = 120, scope: str = "all") -> DataFrame:
    """One threshold in one scope; revenue impact is the blocked share, negated
    (a share of consecutive rentals only; no prices are involved)."""
    row = policy_sweep(df, [t], scope)
    return row.select(
        F.lit(scope).alias("scope"), "threshold_min",
        F.col("n_consecutive").alias("consecutive_in_scope"),
        "blocked", "blocked_pct",
        F.col("n_conflicts").alias("conflicts_in_scope"),
        "solved", "solved_pct",
        (-F.col("blocked_pct")).alias("revenue_impact_pct"))


def threshold_sweep_by_scope(df: DataFrame, thresholds: Sequence[int] = PUBLISHED_THRESHOLDS,
                             scopes: Iterable[str] = SCOPES) -> DataFrame:
    """The sweep for several scopes from one pass: counts per segment with a
    grand-total row from ``rollup``, then one row per scope and threshold."""
    spark = df.sparkSession
    rolled = (df.rollup("segment")
                .agg(*_policy_aggregates(thresholds), F.grouping("segment").alias("_total"))
                .select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("segment"))
                        .alias("scope"), "*")
                .drop("segment", "_total"))
    scopes = list(scopes)
    # At most one row per requested scope survives, so the broadcast side is
    # bounded by the length of ``scopes``.
    rolled = rolled.where(F.col("scope").isin(scopes))
    wanted = spark.createDataFrame([(s,) for s in scopes], "scope string")
    zero_filled = wanted.join(F.broadcast(rolled), "scope", "left").na.fill(0)
    long = _explode_thresholds(zero_filled, thresholds, ["scope"])
    return with_ratio(long).select(
        "scope", "threshold_min", "blocked", "blocked_pct", "solved", "solved_pct", "ratio")


# ---------------------------------------------------------------- raw-table views

def checkin_type_values(raw: DataFrame) -> DataFrame:
    """Distinct raw ``checkin_type`` values (null included) with their segment."""
    return (raw.groupBy("checkin_type").agg(F.count(F.lit(1)).alias("n_rows"))
               .select("checkin_type", segment("checkin_type").alias("segment"), "n_rows"))


def rental_load_audit(raw: DataFrame) -> DataFrame:
    """Per export file: rows, rentals, exact repeats, revisions of earlier loads
    and rentals superseded by later loads.

    The rows are dealt out by rental once, which serves the collapse of repeats, the
    window with the first and last load of each rental, and the counts per
    rental and file. Only counts per file are shuffled after that.
    """
    versions = (dealt_by(raw, "rental_id").groupBy("source_file", "rental_id", "loaded_at")
                   .agg(F.count(F.lit(1)).alias("copies")))
    by_rental = Window.partitionBy("rental_id")
    versions = versions.select(
        "*", F.min("loaded_at").over(by_rental).alias("first_load"),
        F.max("loaded_at").over(by_rental).alias("last_load"))
    per_rental = (versions.groupBy("source_file", "rental_id")
                          .agg(F.sum("copies").alias("copies"),
                               F.count(F.lit(1)).alias("loads"),
                               F.min("loaded_at").alias("file_first"),
                               F.max("loaded_at").alias("file_last"),
                               F.min("first_load").alias("first_load"),
                               F.max("last_load").alias("last_load")))
    return (per_rental.groupBy("source_file")
                      .agg(F.sum("copies").cast("long").alias("n_rows"),
                           F.count(F.lit(1)).alias("n_rentals"),
                           (F.sum("copies") - F.sum("loads")).cast("long").alias("n_repeats"),
                           count_where(F.col("first_load") < F.col("file_last")).alias("n_revisions"),
                           count_where(F.col("last_load") > F.col("file_first")).alias("n_superseded"),
                           F.min("file_first").alias("first_loaded_at"),
                           F.max("file_last").alias("last_loaded_at")))


def previous_rental_conflicts(current: DataFrame) -> DataFrame:
    """For each rental with a previous rental id: did that previous rental come
    back later than the planned gap allowed?

    A self-lookup without a join: every current rental emits one row under
    its own id (carrying its delay) and, when it names a previous rental, one
    row under that id (carrying its gap). One window per id then hands the
    delay to the rows that asked for it. Current rentals are computed once:
    one scan, the version shuffle on ``rental_id`` and one shuffle on the
    looked-up id (each rental is normally the previous one of at most a few).
    """
    entries = F.array(
        F.struct(F.col("rental_id").alias("_key"), F.lit(True).alias("_self"),
                 F.col("rental_id").alias("rental_id"),
                 F.col("previous_ended_rental_id").alias("previous_ended_rental_id"),
                 F.col(DELAY).alias("_delay"), F.col(GAP).alias("gap")),
        F.struct(F.col("previous_ended_rental_id").alias("_key"), F.lit(False).alias("_self"),
                 F.col("rental_id").alias("rental_id"),
                 F.col("previous_ended_rental_id").alias("previous_ended_rental_id"),
                 F.lit(None).cast("double").alias("_delay"), F.col(GAP).alias("gap")))
    rows = (current.select(F.inline(entries))
                   .where(F.col("_key").isNotNull()))
    by_key = Window.partitionBy("_key")
    looked_up = rows.select(
        "*", F.max(F.when(F.col("_self"), F.col("_delay"))).over(by_key).alias("previous_delay"),
        F.max(F.col("_self").cast("int")).over(by_key).alias("_found"))
    return (looked_up.where(~F.col("_self"))
                     .select("rental_id", "previous_ended_rental_id", "gap", "previous_delay",
                             (F.col("_found") == 1).alias("previous_found"),
                             F.coalesce((F.col("previous_delay") > 0)
                                        & (F.col("previous_delay") > F.col("gap")),
                                        F.lit(False)).alias("impacted")))


__all__ = [
    "PUBLISHED_THRESHOLDS", "SIMULATOR_THRESHOLDS", "SCOPES", "normalized_text",
    "filter_segments", "apply_scope", "late_rentals", "consecutive_rentals", "flag_conflicts",
    "blocked_rentals", "solved_conflicts", "delay_overview", "delay_by_segment",
    "lateness_by_segment", "worst_segment", "consecutive_share", "conflict_summary",
    "policy_sweep", "threshold_sweep", "threshold_tradeoff", "best_threshold", "mark_best",
    "threshold_impact", "threshold_sweep_by_scope", "checkin_type_values",
    "rental_load_audit", "previous_rental_conflicts", "with_ratio",
]


def lateness_by_week(df: DataFrame, ts: str = "loaded_at") -> DataFrame:
    """Per UTC week (Monday start) of ``ts``: rentals, late rentals and late percent,
    consecutive rentals and conflicts, to see whether lateness drifts."""
    week = F.date_trunc("week", utc_date(ts)).alias("week_start")
    return (df.groupBy(week)
              .agg(F.count(F.lit(1)).alias("rentals"), count_where(is_late()).alias("late"),
                   count_where(is_consecutive()).alias("consecutive"),
                   count_where(is_conflict()).alias("conflicts"))
              .select("week_start", "rentals", "late", pct(F.col("late"), F.col("rentals")).alias("late_pct"),
                      "consecutive", "conflicts"))


def first_and_latest(raw: DataFrame, key: str = "rental_id", version: str = "loaded_at") -> DataFrame:
    """Per key, the first-seen and the latest row side by side as two structs
    ``first`` and ``latest`` (one shuffle on the key; values of a rental are
    a handful of versions)."""
    values = [c for c in raw.columns if c != key]
    row = F.struct(*values)
    return raw.groupBy(key).agg(F.min_by(row, F.col(version)).alias("first"),
                                F.max_by(row, F.col(version)).alias("latest"))


def revision_impact(raw: DataFrame) -> DataFrame:
    """How later loads change the headline figures: each figure over the
    first-seen version of every rental against the latest version, with the
    number of rentals whose delay or gap was revised."""
    pairs = first_and_latest(raw.select("rental_id", DELAY, GAP, "loaded_at"))

    def figures(side: str) -> list:
        d, g = F.col(f"{side}.{DELAY}"), F.col(f"{side}.{GAP}")
        late = is_late(d)
        return [count_where(late).alias(f"{side}_late"),
                F.avg(F.when(late, d)).alias(f"{side}_mean_late"),
                count_where(is_consecutive(g)).alias(f"{side}_consecutive"),
                count_where(is_conflict(d, g)).alias(f"{side}_conflicts")]

    changed = ~F.col(f"first.{DELAY}").eqNullSafe(F.col(f"latest.{DELAY}")) | \
        ~F.col(f"first.{GAP}").eqNullSafe(F.col(f"latest.{GAP}"))
    agg = pairs.agg(F.count(F.lit(1)).alias("rentals"), count_where(changed).alias("revised"),
                    *figures("first"), *figures("latest"))
    metrics = [("late_rentals", "late"), ("mean_late_delay_min", "mean_late"),
               ("consecutive_rentals", "consecutive"), ("conflicts", "conflicts")]
    rows = F.array(*[F.struct(F.lit(name).alias("metric"),
                              F.col(f"first_{k}").cast("double").alias("first_seen"),
                              F.col(f"latest_{k}").cast("double").alias("latest"))
                     for name, k in metrics])
    return agg.select("rentals", "revised", F.inline(rows)).select(
        "metric", "first_seen", "latest", (F.col("latest") - F.col("first_seen")).alias("change"),
        "rentals", "revised")


def policy_backtest(df: DataFrame, thresholds: Sequence[int] = PUBLISHED_THRESHOLDS, month: str = "month") -> DataFrame:
    """Per month but the first: the threshold that was best over all earlier months, what
    it blocks and solves in this month, and the one that would have been best.

    Rentals are counted once, by month and threshold. Choosing and comparing then takes one
    row per month. Ties go to the smaller threshold.
    """
    monthly = df.groupBy(month).agg(*_policy_aggregates(thresholds))
    before = Window.orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    counts = monthly.select("*", *[F.sum(c).over(before).alias(f"earlier_{c}") for c in monthly.columns if c != month])

    def best(period: str) -> Column:
        """Place of the threshold with the highest trade-off ratio."""
        blocked, solved = ([pct(F.col(f"{period}{kind}_{i}"), F.col(f"{period}{total}")) for i in range(len(thresholds))]
                           for kind, total in (("_blocked", "n_consecutive"), ("_solved", "n_conflicts")))
        return -F.array_max(F.array(*[F.struct((s / (b + 1.0)).alias("ratio"), F.lit(-i).alias("i"))
                                      for i, (b, s) in enumerate(zip(blocked, solved))]))["i"]

    def at(values: list[Column], place: str) -> Column:
        return F.get(F.array(*values), F.col(place))

    chosen = counts.where(F.col("earlier_n_consecutive").isNotNull()).select(
        "*", best("earlier_").alias("chosen"), best("").alias("hindsight")).select(
        "*", *[at([F.col(f"_{kind}_{i}") for i in range(len(thresholds))], "chosen").alias(kind) for kind in ("blocked", "solved")])
    minutes = [F.lit(int(t)) for t in thresholds]
    return chosen.select(month, at(minutes, "chosen").alias("chosen_min"),
                         "blocked", pct(F.col("blocked"), F.col("n_consecutive")).alias("blocked_pct"),
                         "solved", pct(F.col("solved"), F.col("n_conflicts")).alias("solved_pct"),
                         at(minutes, "hindsight").alias("hindsight_min"))
