"""Official monthly figures: cause shares, contributions and the official punctuality rule."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctum import presets
from punctum.config import reliable_checkpoint
from punctum.plans import inputs
from punctum.sources import read_table

log = logging.getLogger("punctum.official")


def cause_shares_of(regularity: DataFrame, year: int,
                    causes=presets.DELAY_CAUSES) -> DataFrame:
    """Per month and cause: share weighted by trains run, with the month's totals.

    run = planned - cancelled.  A null share adds nothing to the numerator but
    its run still counts in the denominator; repeated route-months count each
    time.
    """
    rows = regularity.filter(F.year("month_start") == year).withColumn(
        "run", F.col("planned_trains") - F.col("cancelled_trains"))
    long = rows.select(F.month("month_start").alias("month"), "run", "late_arrivals",
                       F.explode(F.array(*[F.struct(F.lit(c).alias("cause"),
                                                    F.col(f"share_{c}").alias("s"))
                                           for c in causes])).alias("c"))
    per_cause = long.groupBy("month", "c.cause").agg(
        F.try_divide(F.coalesce(F.sum(F.col("c.s") * F.col("run")), F.lit(0.0)),
                     F.sum("run")).alias("share"))
    per_month = rows.groupBy(F.month("month_start").alias("month")).agg(
        F.sum("late_arrivals").alias("late_arrivals"), F.sum("run").alias("trains_run"))
    totals = per_cause.groupBy("month").agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("share_total"))
    out = per_cause.join(per_month, "month").join(totals, "month")
    return out.select("month", "cause", "share", "late_arrivals", "trains_run", "share_total")


def cause_shares(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Monthly delay-cause shares of one year from the official route figures."""
    return cause_shares_of(read_table(spark, data_dir, "regularity"), year).orderBy("month", "cause")


def cause_contributions(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Each cause's contribution to the monthly late-arrival rate, in percentage points."""
    shares = cause_shares_of(read_table(spark, data_dir, "regularity"), year)
    contribution = F.try_divide(F.col("share") * F.col("late_arrivals"), F.col("trains_run"))
    return shares.select("month", "cause", contribution.alias("contribution")).orderBy("month", "cause")


def official_threshold(thresholds: Mapping[str, int] = presets.OFFICIAL_THRESHOLDS):
    """Lateness threshold of a trip from its duration class, null for an unknown class."""
    expr = None
    for label, minutes in thresholds.items():
        cond = F.col("duration_class") == label
        expr = F.when(cond, F.lit(float(minutes))) if expr is None else expr.when(cond, F.lit(float(minutes)))
    return expr


def punctuality_by(trips: DataFrame, by) -> DataFrame:
    """Trips, punctual trips and their share under the official rule, per group."""
    rated = trips.withColumn("_thr", official_threshold()).filter(
        F.col("_thr").isNotNull() & F.col("arr_delay").isNotNull())
    punctual = F.count_if(F.col("arr_delay") < F.col("_thr"))
    return rated.groupBy(*by).agg(F.count(F.lit(1)).alias("trips"), punctual.alias("punctual")).withColumn(
        "punctuality", F.col("punctual") / F.col("trips"))


def official_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly punctuality per operator under the duration-dependent official rule."""
    trips = inputs.clean_trips(spark, data_dir).dropna(subset=["operator_name"])
    return punctuality_by(trips, ["year", "month", "operator_name"]).select(
        "year", "month", "operator_name", "trips", "punctual", "punctuality").orderBy(
        "year", "month", "operator_name")


def official_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed monthly route punctuality beside the published official figures.

    Routes are matched on upper-cased, trimmed station names and the month of
    the service date.  When a route-month was published more than once, the
    version with the most planned trains is compared and the number of
    versions is reported.  Routes found on only one side are kept.
    """
    trips = inputs.clean_trips(spark, data_dir).withColumns({
        "month_start": F.trunc("service_date", "month"),
        "departure_station": F.upper(F.trim("origin_name")),
        "arrival_station": F.upper(F.trim("dest_name")),
    })
    computed = punctuality_by(trips, ["month_start", "departure_station", "arrival_station"])
    computed = computed.select("month_start", "departure_station", "arrival_station",
                               F.col("trips").alias("computed_trips"),
                               (F.col("trips") - F.col("punctual")).alias("computed_late"),
                               F.col("punctuality").alias("computed_punctuality"))
    reg = read_table(spark, data_dir, "regularity").withColumns({
        "departure_station": F.upper(F.trim("departure_station")),
        "arrival_station": F.upper(F.trim("arrival_station")),
        "service_kind": F.initcap(F.trim("service_kind")),
    })
    published = reg.groupBy("month_start", "departure_station", "arrival_station").agg(
        F.count(F.lit(1)).alias("published_versions"),
        F.max(F.struct("planned_trains", "late_arrivals", "cancelled_trains", "service_kind")).alias("p"))
    published = published.select(
        "month_start", "departure_station", "arrival_station", "published_versions",
        F.col("p.service_kind").alias("service_kind"),
        F.col("p.planned_trains").alias("published_planned"),
        (F.col("p.planned_trains") - F.col("p.cancelled_trains")).alias("published_run"),
        F.col("p.late_arrivals").alias("published_late"))
    published = published.withColumn(
        "published_punctuality",
        F.try_divide(F.col("published_run") - F.col("published_late"), F.col("published_run")))
    out = computed.join(published, ["month_start", "departure_station", "arrival_station"], "full")
    return out.withColumn("punctuality_gap",
                          F.col("computed_punctuality") - F.col("published_punctuality")).orderBy(
        "month_start", "departure_station", "arrival_station")


def official_rule_by_route(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Monthly punctuality per route beside the published figure, and whether they agree.

    All published rows of a route-month are summed, except those that don't say how many trains were
    cancelled.  ``status`` is ``within`` or ``outside`` the tolerance, or names the side that is known.
    Logs the number of route-months per status.
    """
    route = [F.upper(F.trim("origin_name")).alias("origin"), F.upper(F.trim("dest_name")).alias("destination")]
    trips = inputs.clean_trips(spark, data_dir).select(
        F.trunc("service_date", "month").alias("month"), *route, "duration_class", "arr_delay")
    computed = punctuality_by(trips, ["month", "origin", "destination"]).drop("punctuality")
    published = read_table(spark, data_dir, "regularity").dropna(subset=["cancelled_trains"]).select(
        F.trunc("month_start", "month").alias("month"), F.upper(F.trim("departure_station")).alias("origin"),
        F.upper(F.trim("arrival_station")).alias("destination"),
        (F.col("planned_trains") - F.col("cancelled_trains")).alias("run"), F.col("late_arrivals").alias("late"))
    both = computed.unionByName(published, allowMissingColumns=True).groupBy("month", "origin", "destination").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
          for c, name in (("trips", "trips"), ("punctual", "punctual"), ("run", "published_run"))],
        F.sum("late").alias("late"))
    rated = both.withColumn("punctuality", F.try_divide("punctual", "trips")) \
        .withColumn("published_punctuality", 1 - F.try_divide("late", "published_run")) \
        .withColumn("difference", F.col("punctuality") - F.col("published_punctuality"))
    status = (F.when(F.round(F.abs("difference"), 6) <= tolerance, "within")
              .when(F.col("difference").isNotNull(), "outside")
              .when(F.col("punctuality").isNotNull(), "trips only")
              .when(F.col("published_punctuality").isNotNull(), "published only").otherwise("neither"))
    out = reliable_checkpoint(rated.select(
        "month", "origin", "destination", "trips", "punctual", "punctuality", "published_run",
        "published_punctuality", "difference", status.alias("status")))
    for found, months in out.groupBy("status").count().collect():
        log.info("route-months %s: %d", found, months)
    return out
