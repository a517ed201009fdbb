"""What raw bookings say about late returns and minimum gaps between rentals.

A rental is a booking whose state is ``ended``. Rentals of a car do not overlap as
planned, and a planned end lies after its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DELAY, GAP, normalized_text, pct
from .delays import PUBLISHED_THRESHOLDS

MAX_GAP_MIN = 720  # the largest gap that a policy can ask for


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000


def with_previous_rental(bookings: DataFrame, within_min: int = MAX_GAP_MIN) -> DataFrame:
    """Each booking as ``b`` with the car's rental before it as ``previous``, and their ``gap`` in minutes.

    That is the rental with the latest planned end at or before the booking's planned
    start (ties: the larger id). Both are null if it ended more than ``within_min`` before.

    Time is cut into slices of that length. A rental is looked up in the slice it ends in and the
    next, so no task needs the whole history of a car, however often it is booked.
    """
    columns, slice_of = bookings.columns, lambda at: F.floor(F.unix_micros(at) / (within_min * 60_000_000))
    rental = F.struct("booking_id", "planned_end", "returned_at")
    ends = bookings.where("state = 'ended'").select(
        "listing_row_id", F.col("planned_end").alias("at"), rental.alias("previous"), F.lit(None).alias("b"),
        F.explode(F.array(slice_of("planned_end"), slice_of("planned_end") + 1)).alias("slice"))
    starts = bookings.select("listing_row_id", F.col("planned_start").alias("at"), F.lit(None).alias("previous"),
                             F.struct(*columns).alias("b"), slice_of("planned_start").alias("slice"))
    so_far = (Window.partitionBy("listing_row_id", "slice").orderBy("at", F.col("b").isNotNull(), "previous.booking_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    gap = minutes_between("previous.planned_end", "b.planned_start")
    return (ends.unionByName(starts).withColumn("previous", F.last("previous", ignorenulls=True).over(so_far))
            .where("b IS NOT NULL").select("b", F.when(gap <= within_min, F.col("previous")).alias("previous"),
                                           F.when(gap <= within_min, gap).alias("gap")))


def delay_export(bookings: DataFrame) -> DataFrame:
    """One row per booking in the layout of the delay export, without its load columns."""
    rows = with_previous_rental(bookings.select("booking_id", "listing_row_id", "checkin_type", "state",
                                                "planned_start", "planned_end", "returned_at"))
    return rows.select(
        F.col("b.booking_id").alias("rental_id"), F.col("b.listing_row_id").alias("car_id"),
        normalized_text("b.checkin_type").alias("checkin_type"), "b.state",
        F.when(F.col("b.state") == "ended", minutes_between("b.planned_end", "b.returned_at")).alias(DELAY),
        F.col("previous.booking_id").alias("previous_ended_rental_id"), F.col("gap").alias(GAP))


def next_customer_impact(bookings: DataFrame) -> DataFrame:
    """Cancellations and waits of customers by how late the car was for them.

    Bookings count if the car's previous rental ended shortly before them and its return
    is known. ``overrun_from_min`` is -1 where the car was back in time.
    """
    rows = with_previous_rental(bookings.select("booking_id", "listing_row_id", "state", "planned_start", "planned_end",
                                                "picked_up_at", "returned_at")).where("previous.returned_at IS NOT NULL")
    overrun = minutes_between("b.planned_start", "previous.returned_at")
    step = F.when(overrun <= 0, F.lit(-1)).otherwise(
        F.array_max(F.filter(F.lit(list(PUBLISHED_THRESHOLDS)), lambda start: start <= overrun)))
    wait = F.greatest(minutes_between("b.planned_start", "b.picked_up_at"), F.lit(0.0))
    canceled = F.count_if(F.col("b.state") == "canceled")
    return (rows.groupBy(step.cast("int").alias("overrun_from_min"))
            .agg(F.count(F.lit(1)).alias("next_bookings"), canceled.alias("canceled"),
                 # greatest() skips nulls, so an unknown pick-up must be left out here
                 F.avg(F.when((F.col("b.state") == "ended") & F.col("b.picked_up_at").isNotNull(), wait)).alias("mean_wait_min"))
            .select("overrun_from_min", "next_bookings", "canceled",
                    pct(F.col("canceled"), F.col("next_bookings")).alias("canceled_pct"), "mean_wait_min"))


def _decided(rentals: Column, gap: Column) -> Column:
    """Rentals in the order of booking, each with ``ok``: no accepted one before it is closer than ``gap``."""
    def decide(done: Column, r: Column) -> Column:
        blocked = F.exists(done, lambda d: d["ok"] & (d["r"]["planned_start"] < r["planned_end"] + gap)
                           & (r["planned_start"] < d["r"]["planned_end"] + gap))
        return F.concat(done, F.array(F.struct(r.alias("r"), (~blocked).alias("ok"))))

    nothing = F.transform(F.slice(rentals, 1, 0), lambda r: F.struct(r.alias("r"), F.lit(True).alias("ok")))
    return F.aggregate(rentals, nothing, decide)


def minimum_gap_replay(bookings: DataFrame, thresholds: Sequence[int] = PUBLISHED_THRESHOLDS) -> DataFrame:
    """Accept or refuse all rentals again, in the order of booking, under each minimum gap.

    A rental is refused if an accepted one of the car is closer than the gap; refused
    ones block nobody. ``late_handovers`` are accepted rentals that start while an earlier one
    is not back yet. Only rentals within reach of each other can matter to each other, so a
    car's rentals are decided by session: until no gap or late return reaches the next.
    """
    spark = bookings.sparkSession
    micros = [F.unix_micros(c).alias(c) for c in ("booked_at", "planned_start", "planned_end", "returned_at")]
    days = (F.unix_micros("planned_end") - F.unix_micros("planned_start")) / 86_400_000_000
    rental = F.struct(micros[0], "booking_id", *micros[1:], (F.col("daily_price") * days).alias("revenue"))
    reach = F.greatest(minutes_between("planned_start", "planned_end") + max(thresholds),
                       minutes_between("planned_start", "returned_at"))
    session = F.session_window("planned_start", F.make_interval(mins=F.ceil(reach).cast("int")))
    sessions = (bookings.where("state = 'ended'").groupBy("listing_row_id", session)
                .agg(F.array_sort(F.collect_list(rental)).alias("rentals"))
                .select("rentals", F.explode(F.lit(list(thresholds))).alias("threshold_min")))
    gap = F.col("threshold_min").cast("long") * 60_000_000
    decided = sessions.select("threshold_min", _decided(F.col("rentals"), gap).alias("decided"))

    def late(x: Column) -> Column:
        return F.exists("decided", lambda o: o["ok"] & (o["r"]["planned_end"] <= x["r"]["planned_start"])
                        & (x["r"]["planned_start"] < o["r"]["returned_at"]))

    rows = decided.select("threshold_min", F.inline(F.transform("decided", lambda x: F.struct(
        x["ok"].alias("ok"), x["r"]["revenue"].alias("revenue"), (x["ok"] & F.coalesce(late(x), F.lit(False))).alias("late")))))
    sums = rows.groupBy("threshold_min").agg(
        F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("refused"), F.count_if("late").alias("late_handovers"),
        F.sum(F.when(~F.col("ok"), F.col("revenue"))).alias("lost"), F.sum("revenue").alias("revenue"))
    none = F.lit(0).cast("long")
    return (spark.createDataFrame([(t,) for t in thresholds], "threshold_min int").join(sums, "threshold_min", "left")
            .select("threshold_min", F.coalesce("accepted", none).alias("accepted"), F.coalesce("refused", none).alias("refused"),
                    F.coalesce("lost", F.lit(0.0)).alias("lost_revenue"),
                    pct(F.coalesce("lost", F.lit(0.0)), F.col("revenue")).alias("lost_revenue_pct"),
                    F.coalesce("late_handovers", none).alias("late_handovers")))
