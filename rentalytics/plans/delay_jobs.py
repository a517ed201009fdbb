"""Delay analytics jobs over the rentals export table.

Every job takes ``(spark, tables_dir)``: the folder holding ``rentals.parquet``.
Each job reduces the export rows to current rentals (latest load per rental)
and then runs one operator. Reference SQL (DuckDB dialect, over a view named
``rentals``) sits beside the jobs it describes; the test-suite compares the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators import delays as D
from ..operators import late_risk
from ..operators.chains import conflict_chains
from ..operators.current import current_rentals, rental_view
from ..session import stored
from ..sources.tables import read_rentals

DELAY_COLS = ["rental_id", "car_id", "checkin_type", "delay_at_checkout_in_minutes",
              "time_delta_with_previous_rental_in_minutes", "loaded_at"]


def current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rentals with segment, delay and gap; only the needed columns are scanned."""
    raw = read_rentals(spark, tables_dir).select(*DELAY_COLS)
    return rental_view(current_rentals(raw))


# Current rentals and their segment, shared by the reference SQL below.
CURRENT_RENTALS_SQL = """
WITH cur AS (
  SELECT * FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT rental_id, car_id, NULLIF(lower(trim(checkin_type)), '') AS segment,
         delay_at_checkout_in_minutes AS delay,
         time_delta_with_previous_rental_in_minutes AS gap
  FROM cur
)
"""


def delay_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.delay_overview(current_view(spark, tables_dir))


DELAY_OVERVIEW_SQL = CURRENT_RENTALS_SQL + """
, a AS (
  SELECT count(*) AS total_rentals,
         count(*) FILTER (WHERE delay > 0) AS late_rentals,
         avg(delay) FILTER (WHERE delay > 0) AS mean_late,
         median(delay) FILTER (WHERE delay > 0) AS median_late,
         max(delay) AS max_delay
  FROM r
)
SELECT total_rentals, late_rentals, total_rentals - late_rentals AS on_time_rentals,
       CASE WHEN total_rentals = 0 THEN 0.0 ELSE 100.0::DOUBLE * late_rentals / total_rentals END AS late_pct,
       CASE WHEN total_rentals = 0 THEN 0.0 ELSE 100.0::DOUBLE * (total_rentals - late_rentals) / total_rentals END AS on_time_pct,
       mean_late AS mean_late_delay_min, median_late AS median_late_delay_min, max_delay AS max_delay_min,
       mean_late / 60 AS mean_late_delay_h, median_late / 60 AS median_late_delay_h, max_delay / 60 AS max_delay_h
FROM a
"""


def delay_by_checkin_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.delay_by_segment(current_view(spark, tables_dir))


DELAY_BY_CHECKIN_TYPE_SQL = CURRENT_RENTALS_SQL + """
SELECT segment, count(*) AS rentals, avg(delay) AS mean_delay_min, median(delay) AS median_delay_min
FROM r WHERE segment IS NOT NULL GROUP BY segment
"""


def lateness_by_checkin_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.lateness_by_segment(current_view(spark, tables_dir))


LATENESS_BY_CHECKIN_TYPE_SQL = CURRENT_RENTALS_SQL + """
SELECT segment, count(*) AS total, count(*) FILTER (WHERE delay > 0) AS late,
       100.0::DOUBLE * count(*) FILTER (WHERE delay > 0) / count(*) AS late_pct,
       coalesce(avg(delay) FILTER (WHERE delay > 0), 0.0) AS mean_late_delay_min,
       coalesce(median(delay) FILTER (WHERE delay > 0), 0.0) AS median_late_delay_min
FROM r WHERE segment IS NOT NULL GROUP BY segment
"""


def worst_checkin_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.worst_segment(D.lateness_by_segment(current_view(spark, tables_dir)))


WORST_CHECKIN_TYPE_SQL = CURRENT_RENTALS_SQL + """
SELECT segment, count(*) AS total, count(*) FILTER (WHERE delay > 0) AS late,
       100.0::DOUBLE * count(*) FILTER (WHERE delay > 0) / count(*) AS late_pct
FROM r WHERE segment IS NOT NULL GROUP BY segment
ORDER BY late_pct DESC, segment ASC LIMIT 1
"""


def lateness_by_car(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate and late-delay statistics per car. A fleet car may hold a large
    share of all rentals: counts and sums combine map-side, and the exact
    median keeps one counter per distinct delay value of the car."""
    return D.lateness_by_segment(current_view(spark, tables_dir), by="car_id")


LATENESS_BY_CAR_SQL = CURRENT_RENTALS_SQL + """
SELECT car_id, count(*) AS total, count(*) FILTER (WHERE delay > 0) AS late,
       100.0::DOUBLE * count(*) FILTER (WHERE delay > 0) / count(*) AS late_pct,
       coalesce(avg(delay) FILTER (WHERE delay > 0), 0.0) AS mean_late_delay_min,
       coalesce(median(delay) FILTER (WHERE delay > 0), 0.0) AS median_late_delay_min
FROM r GROUP BY car_id
"""


def consecutive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.consecutive_share(current_view(spark, tables_dir))


CONSECUTIVE_SHARE_SQL = CURRENT_RENTALS_SQL + """
SELECT count(*) AS total_rentals, count(gap) AS consecutive_rentals,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0::DOUBLE * count(gap) / count(*) END AS consecutive_pct
FROM r
"""


def conflict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.conflict_summary(current_view(spark, tables_dir))


CONFLICT_SUMMARY_SQL = CURRENT_RENTALS_SQL + """
, a AS (SELECT count(gap) AS c, count(*) FILTER (WHERE gap IS NOT NULL AND delay > 0 AND delay > gap) AS k FROM r)
SELECT c AS consecutive_rentals, k AS conflicts,
       CASE WHEN c = 0 THEN 0.0 ELSE 100.0::DOUBLE * k / c END AS conflict_pct FROM a
"""


def _sweep_sql(thresholds: Sequence[int], scope_filter: str = "TRUE") -> str:
    values = ", ".join(f"({t})" for t in thresholds)
    return CURRENT_RENTALS_SQL + f"""
, s AS (SELECT * FROM r WHERE {scope_filter})
, d AS (SELECT count(gap) AS c,
               count(*) FILTER (WHERE gap IS NOT NULL AND delay > 0 AND delay > gap) AS k FROM s)
, t(threshold_min) AS (VALUES {values})
, x AS (
  SELECT t.threshold_min,
         (SELECT count(*) FROM s WHERE gap < t.threshold_min) AS blocked,
         (SELECT count(*) FROM s WHERE gap < t.threshold_min AND delay > 0 AND delay > gap) AS solved
  FROM t
)
, y AS (
  SELECT CAST(threshold_min AS INTEGER) AS threshold_min, CAST(threshold_min AS DOUBLE) / 60 AS threshold_h,
         blocked, CASE WHEN c = 0 THEN 0.0 ELSE 100.0::DOUBLE * blocked / c END AS blocked_pct,
         solved, CASE WHEN k = 0 THEN 0.0 ELSE 100.0::DOUBLE * solved / k END AS solved_pct
  FROM x, d
)
"""


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.threshold_sweep(current_view(spark, tables_dir))


THRESHOLD_SWEEP_SQL = _sweep_sql(D.PUBLISHED_THRESHOLDS) + "SELECT * FROM y"


def threshold_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.threshold_tradeoff(current_view(spark, tables_dir))


THRESHOLD_TRADEOFF_SQL = (_sweep_sql(D.PUBLISHED_THRESHOLDS)
                          + "SELECT *, solved_pct / (blocked_pct + 1) AS ratio FROM y")


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.best_threshold(D.threshold_tradeoff(current_view(spark, tables_dir)))


BEST_THRESHOLD_SQL = (_sweep_sql(D.PUBLISHED_THRESHOLDS)
                      + "SELECT *, solved_pct / (blocked_pct + 1) AS ratio FROM y "
                        "ORDER BY ratio DESC, threshold_min ASC LIMIT 1")


def threshold_grid_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    sweep = D.threshold_tradeoff(current_view(spark, tables_dir), D.SIMULATOR_THRESHOLDS)
    return D.mark_best(sweep).select("threshold_min", "blocked", "blocked_pct", "solved",
                                     "solved_pct", "ratio", "is_best")


THRESHOLD_GRID_FULL_SQL = _sweep_sql(D.SIMULATOR_THRESHOLDS) + """
, z AS (SELECT *, solved_pct / (blocked_pct + 1) AS ratio FROM y)
SELECT threshold_min, blocked, blocked_pct, solved, solved_pct, ratio,
       row_number() OVER (ORDER BY ratio DESC, threshold_min ASC) = 1 AS is_best
FROM z
"""


def threshold_impact(spark: SparkSession, tables_dir: str, t: int = 120,
                     scope: str = "all") -> DataFrame:
    return D.threshold_impact(current_view(spark, tables_dir), t, scope)


THRESHOLD_IMPACT_SQL = _sweep_sql([120]) + """
SELECT 'all' AS scope, y.threshold_min, d.c AS consecutive_in_scope, blocked, blocked_pct,
       d.k AS conflicts_in_scope, solved, solved_pct, -blocked_pct AS revenue_impact_pct
FROM y, d
"""


def threshold_sweep_by_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.threshold_sweep_by_scope(current_view(spark, tables_dir))


THRESHOLD_SWEEP_BY_SCOPE_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_sweep_sql(D.PUBLISHED_THRESHOLDS, cond)} "
    f"SELECT '{name}' AS scope, threshold_min, blocked, blocked_pct, solved, solved_pct, "
    f"solved_pct / (blocked_pct + 1) AS ratio FROM y)"
    for name, cond in [("all", "TRUE"), ("connect", "segment = 'connect'"),
                       ("mobile", "segment = 'mobile'")])


def filtered_threshold_impact(spark: SparkSession, tables_dir: str,
                              segments: Sequence[str | None] = (), scope: str = "all",
                              t: int = 60) -> DataFrame:
    """Dashboard flow: segment filter first, then the policy scope, then one threshold."""
    view = D.filter_segments(current_view(spark, tables_dir), segments)
    return D.threshold_impact(view, t, scope).select(
        "blocked", "blocked_pct", "solved", "solved_pct", "revenue_impact_pct")


FILTERED_THRESHOLD_IMPACT_SQL = _sweep_sql([60]) + """
SELECT blocked, blocked_pct, solved, solved_pct, -blocked_pct AS revenue_impact_pct FROM y
"""

# ---------------------------------------------------------------- row filters

_ROW_SELECT = ("SELECT rental_id, car_id, segment, delay AS delay_at_checkout_in_minutes, "
               "gap AS time_delta_with_previous_rental_in_minutes FROM r ")


def segment_filter(spark: SparkSession, tables_dir: str,
                   segments: Sequence[str | None] = ("connect",)) -> DataFrame:
    return D.filter_segments(current_view(spark, tables_dir), segments).select(*D.RENTAL_COLUMNS)


SEGMENT_FILTER_SQL = CURRENT_RENTALS_SQL + _ROW_SELECT + "WHERE segment IN ('connect')"


def scope_filter(spark: SparkSession, tables_dir: str, scope: str = "mobile") -> DataFrame:
    return D.apply_scope(current_view(spark, tables_dir), scope).select(*D.RENTAL_COLUMNS)


SCOPE_FILTER_SQL = CURRENT_RENTALS_SQL + _ROW_SELECT + "WHERE segment = 'mobile'"


def late_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.late_rentals(current_view(spark, tables_dir))


LATE_RENTALS_SQL = CURRENT_RENTALS_SQL + _ROW_SELECT + "WHERE delay > 0"


def consecutive_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.consecutive_rentals(current_view(spark, tables_dir))


CONSECUTIVE_RENTALS_SQL = CURRENT_RENTALS_SQL + _ROW_SELECT + "WHERE gap IS NOT NULL"


def conflict_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flag_conflicts(current_view(spark, tables_dir))


CONFLICT_FLAGS_SQL = CURRENT_RENTALS_SQL + """
SELECT rental_id, car_id, segment, delay AS delay_at_checkout_in_minutes,
       gap AS time_delta_with_previous_rental_in_minutes,
       coalesce(delay > 0 AND delay > gap, false) AS is_problematic
FROM r WHERE gap IS NOT NULL
"""


def blocked_rentals(spark: SparkSession, tables_dir: str, t: int = 30) -> DataFrame:
    return D.blocked_rentals(current_view(spark, tables_dir), t)


BLOCKED_RENTALS_SQL = CURRENT_RENTALS_SQL + _ROW_SELECT + "WHERE gap < 30"


def solved_conflicts(spark: SparkSession, tables_dir: str, t: int = 30) -> DataFrame:
    return D.solved_conflicts(current_view(spark, tables_dir), t)


SOLVED_CONFLICTS_SQL = CURRENT_RENTALS_SQL + _ROW_SELECT + \
    "WHERE gap < 30 AND delay > 0 AND delay > gap"


def rental_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n current rentals with the smallest ids, all columns as read (a top-n
    report: the limit is the feature)."""
    current = current_rentals(read_rentals(spark, tables_dir))
    return current.orderBy("rental_id").limit(n)


RENTAL_PREVIEW_SQL = """
SELECT * FROM rentals
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
ORDER BY rental_id LIMIT 10
"""


def checkin_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.checkin_type_values(read_rentals(spark, tables_dir).select("checkin_type"))


CHECKIN_TYPE_VALUES_SQL = """
SELECT checkin_type, NULLIF(lower(trim(checkin_type)), '') AS segment, count(*) AS n_rows
FROM rentals GROUP BY checkin_type
"""


def rental_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_rentals(spark, tables_dir).select("source_file", "rental_id", "loaded_at")
    return D.rental_load_audit(raw)


RENTAL_LOAD_AUDIT_SQL = """
WITH g AS (SELECT rental_id, min(loaded_at) AS gmin, max(loaded_at) AS gmax FROM rentals GROUP BY rental_id),
f AS (
  SELECT source_file, rental_id, count(*) AS n, count(DISTINCT loaded_at) AS nl,
         min(loaded_at) AS fmin, max(loaded_at) AS fmax
  FROM rentals GROUP BY source_file, rental_id
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_rentals,
       CAST(sum(n) - sum(nl) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE g.gmin < f.fmax) AS n_revisions,
       count(*) FILTER (WHERE g.gmax > f.fmin) AS n_superseded,
       min(fmin) AS first_loaded_at, max(fmax) AS last_loaded_at
FROM f JOIN g USING (rental_id) GROUP BY source_file
"""


def previous_rental_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_rentals(spark, tables_dir).select(
        "rental_id", "previous_ended_rental_id", "delay_at_checkout_in_minutes",
        "time_delta_with_previous_rental_in_minutes", "loaded_at")
    return D.previous_rental_conflicts(current_rentals(raw))


PREVIOUS_RENTAL_CONFLICTS_SQL = """
WITH cur AS (
  SELECT * FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
)
SELECT a.rental_id, a.previous_ended_rental_id, a.time_delta_with_previous_rental_in_minutes AS gap,
       b.delay_at_checkout_in_minutes AS previous_delay, b.rental_id IS NOT NULL AS previous_found,
       coalesce(b.delay_at_checkout_in_minutes > 0
                AND b.delay_at_checkout_in_minutes > a.time_delta_with_previous_rental_in_minutes,
                false) AS impacted
FROM cur a LEFT JOIN cur b ON a.previous_ended_rental_id = b.rental_id
WHERE a.previous_ended_rental_id IS NOT NULL
"""


# ---------------------------------------------------------------- reports written as files

SWEEP_CSV_SCHEMA = ("threshold_min int, threshold_h double, blocked bigint, blocked_pct double, "
                    "solved bigint, solved_pct double, ratio double")
REPORT_CSV_SCHEMA = SWEEP_CSV_SCHEMA + ", is_best boolean"


def _write_and_read_back(spark: SparkSession, df: DataFrame, folder: str, schema: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    from ..sources.csv_io import read_csv, write_csv
    write_csv(df, folder)
    return read_csv(spark, folder, _parse_datatype_string(schema))


def sweep_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sweep with its ratio as one CSV file (header, no index) and
    return the rows read back with the declared schema."""
    from ..session import new_run_dir
    out_dir = out_dir or new_run_dir(spark, "sweep_csv_export")
    sweep = D.threshold_tradeoff(current_view(spark, tables_dir)).orderBy("threshold_min")
    return _write_and_read_back(spark, sweep, f"{out_dir}/sweep", SWEEP_CSV_SCHEMA)


SWEEP_CSV_EXPORT_SQL = THRESHOLD_TRADEOFF_SQL


def delay_policy_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole delay job: export rows to current rentals, the sweep with its
    trade-off ratio and the recommended threshold (``is_best``), written as a
    CSV report and returned as read back."""
    from ..session import new_run_dir
    out_dir = out_dir or new_run_dir(spark, "delay_policy_report")
    report = D.mark_best(D.threshold_tradeoff(current_view(spark, tables_dir))).orderBy("threshold_min")
    return _write_and_read_back(spark, report, f"{out_dir}/report", REPORT_CSV_SCHEMA)


DELAY_POLICY_REPORT_SQL = _sweep_sql(D.PUBLISHED_THRESHOLDS) + """
, z AS (SELECT *, solved_pct / (blocked_pct + 1) AS ratio FROM y)
SELECT *, row_number() OVER (ORDER BY ratio DESC, threshold_min ASC) = 1 AS is_best FROM z
"""


def dashboard_figures(view: DataFrame, segments: Sequence[str | None] = (), scope: str = "all",
                      t: int = 120, bins: int = 50) -> DataFrame:
    """Every delay dashboard figure as one long table
    ``(section, item, metric, value)``: headline, per-segment lateness,
    delay histogram, one threshold in one scope, and the sweep with the best
    threshold. ``view`` is shared by all sections; persist or checkpoint it
    when it is expensive."""
    from ..operators.profiling import histogram

    filtered = D.filter_segments(view, segments)

    def long(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in metrics])
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         F.inline(entries))

    headline = D.delay_overview(filtered).crossJoin(D.consecutive_share(filtered).drop("total_rentals")) \
                                         .crossJoin(D.conflict_summary(filtered).drop("consecutive_rentals"))
    parts = [
        long(headline, "headline", F.lit(None), [c for c in headline.columns]),
        long(D.lateness_by_segment(filtered), "segments", F.col("segment"),
             ["total", "late", "late_pct", "mean_late_delay_min", "median_late_delay_min"]),
        long(histogram(filtered, F.col(DELAY_COL), bins), "histogram", F.col("bin"),
             ["bin_low", "bin_high", "n"]),
        long(D.threshold_impact(filtered, t, scope), "threshold", F.col("threshold_min"),
             ["consecutive_in_scope", "blocked", "blocked_pct", "conflicts_in_scope", "solved",
              "solved_pct", "revenue_impact_pct"]),
        long(D.mark_best(D.threshold_tradeoff(filtered, scope=scope)), "sweep", F.col("threshold_min"),
             ["threshold_h", "blocked", "blocked_pct", "solved", "solved_pct", "ratio", "is_best"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DELAY_COL = "delay_at_checkout_in_minutes"


def delay_dashboard_refresh(spark: SparkSession, tables_dir: str,
                            segments: Sequence[str | None] = (), scope: str = "all",
                            t: int = 120) -> DataFrame:
    """Recompute the dashboard: current rentals are reduced and written once, and every
    section reads them."""
    view = stored(current_view(spark, tables_dir), "delay_dashboard_refresh")
    return dashboard_figures(view, segments, scope, t)


# ---------------------------------------------------------------- further delay views

def late_rate_by_load_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly late rate, consecutive rentals and conflicts of current rentals by
    the week of their latest load."""
    raw = read_rentals(spark, tables_dir).select(*DELAY_COLS)
    current = current_rentals(raw)
    return D.lateness_by_week(current)


LATE_RATE_BY_LOAD_WEEK_SQL = """
WITH cur AS (
  SELECT * FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
), r AS (SELECT date_trunc('week', loaded_at) AS week_start, delay_at_checkout_in_minutes AS delay,
                time_delta_with_previous_rental_in_minutes AS gap FROM cur)
SELECT week_start, count(*) AS rentals, count(*) FILTER (WHERE delay > 0) AS late,
       100.0::DOUBLE * count(*) FILTER (WHERE delay > 0) / count(*) AS late_pct,
       count(gap) AS consecutive,
       count(*) FILTER (WHERE gap IS NOT NULL AND delay > 0 AND delay > gap) AS conflicts
FROM r GROUP BY week_start
"""


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over first-seen versions against latest versions."""
    return D.revision_impact(read_rentals(spark, tables_dir))


REVISION_IMPACT_SQL = """
WITH v AS (
  SELECT rental_id,
         arg_min({'d': delay_at_checkout_in_minutes, 'g': time_delta_with_previous_rental_in_minutes}, loaded_at) AS f,
         arg_max({'d': delay_at_checkout_in_minutes, 'g': time_delta_with_previous_rental_in_minutes}, loaded_at) AS l
  FROM rentals GROUP BY rental_id
), p AS (SELECT rental_id, f.d AS fd, f.g AS fg, l.d AS ld, l.g AS lg FROM v
), a AS (
  SELECT count(*) AS rentals,
         count(*) FILTER (WHERE fd IS DISTINCT FROM ld OR fg IS DISTINCT FROM lg) AS revised,
         count(*) FILTER (WHERE fd > 0) AS f_late, avg(fd) FILTER (WHERE fd > 0) AS f_mean,
         count(fg) AS f_cons, count(*) FILTER (WHERE fg IS NOT NULL AND fd > 0 AND fd > fg) AS f_conf,
         count(*) FILTER (WHERE ld > 0) AS l_late, avg(ld) FILTER (WHERE ld > 0) AS l_mean,
         count(lg) AS l_cons, count(*) FILTER (WHERE lg IS NOT NULL AND ld > 0 AND ld > lg) AS l_conf
  FROM p
)
SELECT 'late_rentals' AS metric, f_late::DOUBLE AS first_seen, l_late::DOUBLE AS latest, (l_late - f_late)::DOUBLE AS change, rentals, revised FROM a
UNION ALL SELECT 'mean_late_delay_min', f_mean, l_mean, l_mean - f_mean, rentals, revised FROM a
UNION ALL SELECT 'consecutive_rentals', f_cons::DOUBLE, l_cons::DOUBLE, (l_cons - f_cons)::DOUBLE, rentals, revised FROM a
UNION ALL SELECT 'conflicts', f_conf::DOUBLE, l_conf::DOUBLE, (l_conf - f_conf)::DOUBLE, rentals, revised FROM a
"""


# ---------------------------------------------------------------- chains, risk and the policy over time

def car_conflict_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of conflicts of a car, each caused by the rental before it."""
    raw = read_rentals(spark, tables_dir).select(*DELAY_COLS, "previous_ended_rental_id")
    return conflict_chains(current_rentals(raw))


CAR_CONFLICT_CHAINS_SQL = """
WITH RECURSIVE cur AS (
  SELECT * FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
), c AS (
  SELECT rental_id, car_id, previous_ended_rental_id AS prev, delay_at_checkout_in_minutes AS delay,
         time_delta_with_previous_rental_in_minutes AS gap
  FROM cur WHERE delay > 0 AND delay > gap
), one_way AS (SELECT a.rental_id AS x, b.rental_id AS y FROM c a JOIN c b ON a.prev = b.rental_id AND a.car_id = b.car_id),
links AS (SELECT x, y FROM one_way UNION SELECT y, x FROM one_way),
reach(x, y) AS (SELECT rental_id, rental_id FROM c UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x),
label AS (SELECT x AS rental_id, min(y) AS first_rental_id FROM reach GROUP BY x)
SELECT any_value(car_id) AS car_id, first_rental_id, max(rental_id) AS last_rental_id, count(*) AS rentals,
       sum(delay) AS total_delay_min, max(delay - gap) AS max_overrun_min
FROM c JOIN label USING (rental_id) GROUP BY first_rental_id
"""


def policy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommended gap, chosen on earlier months and measured on the next."""
    current = current_rentals(read_rentals(spark, tables_dir).select(*DELAY_COLS))
    return D.policy_backtest(current.withColumn("month", F.trunc(utc_date("loaded_at"), "month")))


POLICY_BACKTEST_SQL = f"""
WITH cur AS (
  SELECT * FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, time_delta_with_previous_rental_in_minutes AS gap,
         coalesce(delay_at_checkout_in_minutes > 0 AND delay_at_checkout_in_minutes > gap, false) AS conflict
  FROM cur
), counts AS (
  SELECT month, t, count(gap) AS n, count(*) FILTER (WHERE conflict) AS c, count(*) FILTER (WHERE gap < t) AS b,
         count(*) FILTER (WHERE conflict AND gap < t) AS s
  FROM r CROSS JOIN (SELECT unnest({list(D.PUBLISHED_THRESHOLDS)}) AS t) GROUP BY month, t
), earlier AS (
  SELECT *, sum(n) OVER w AS en, sum(c) OVER w AS ec, sum(b) OVER w AS eb, sum(s) OVER w AS es FROM counts
  WINDOW w AS (PARTITION BY t ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), pcts AS (
  SELECT *, CASE WHEN n = 0 THEN 0 ELSE 100.0::DOUBLE * b / n END AS bp, CASE WHEN c = 0 THEN 0 ELSE 100.0::DOUBLE * s / c END AS sp,
         CASE WHEN en = 0 THEN 0 ELSE 100.0::DOUBLE * eb / en END AS ebp, CASE WHEN ec = 0 THEN 0 ELSE 100.0::DOUBLE * es / ec END AS esp
  FROM earlier WHERE en IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY esp / (ebp + 1) DESC, t) AS chosen,
         first_value(t) OVER (PARTITION BY month ORDER BY sp / (bp + 1) DESC, t) AS hindsight
  FROM pcts
)
SELECT month, CAST(t AS INTEGER) AS chosen_min, b AS blocked, bp AS blocked_pct, s AS solved, sp AS solved_pct,
       CAST(hindsight AS INTEGER) AS hindsight_min
FROM ranked WHERE chosen = 1
"""


def late_return_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of a late return for every held-out rental."""
    raw = read_rentals(spark, tables_dir).select(*DELAY_COLS, "previous_ended_rental_id")
    return late_risk.late_return_risk(current_rentals(raw))
