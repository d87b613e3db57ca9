"""Webhook registry reconciliation, host health, alerts and the daily digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.sources.tables import global_position

# Webhooks the shop must have registered.
REQUIRED_WEBHOOKS = ["order-products-to-crm", "order-tags-to-crm", "subscription-up", "subscription-down",
                     "subscriber-tag", "payment-date-shift", "audience-sync"]
# Alert severities, most urgent first.
SEVERITY_RANK = {"critical": 1, "high": 2, "medium": 3, "low": 4}


def _day_before(as_of) -> Column:
    return F.timestamp_add("HOUR", F.lit(-24), F.lit(as_of).cast("timestamp_ntz"))


def health_status(monitor_type: Column, cpu: Column, mem: Column, http_status: Column) -> Column:
    """vm: critical above 90 % CPU or memory, warning above 75 % CPU or 80 % memory.

    app and api: unreachable without an answer, unhealthy from HTTP 500. The
    worst status wins; a missing metric never exceeds.
    """
    def over(c: Column, limit: float) -> Column:
        return F.coalesce(c > limit, F.lit(False))

    vm = (F.when(over(cpu, 90) | over(mem, 90), "critical")
           .when(over(cpu, 75) | over(mem, 80), "warning").otherwise("healthy"))
    web = (F.when(http_status.isNull(), "unreachable").when(http_status >= 500, "unhealthy")
            .otherwise("healthy"))
    return F.when(monitor_type == "vm", vm).otherwise(web)


def classify_health(samples: DataFrame) -> DataFrame:
    return samples.select("sample_id", "monitor_type", "hostname", "sampled_at",
                          health_status(F.col("monitor_type"), F.col("cpu_pct"), F.col("mem_pct"),
                                        F.col("http_status")).alias("status"))


def latest_time(df: DataFrame, col: str) -> str | None:
    """Newest timestamp of a column as ``yyyy-MM-dd HH:mm:ss[.f]`` text.

    Text keeps the wall-clock value exact whatever the time zones of the
    Python process and the session.
    """
    return df.agg(F.max(col).cast("string")).first()[0]


def required_frame(spark: SparkSession, required: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in required], "name string")


def reconcile_webhooks(checks: DataFrame, required: list[str], as_of) -> DataFrame:
    """Latest and previous registry status per required name, and the action.

    ``already_active`` when active, ``reactivate`` for any other status,
    ``missing`` when the name was never seen (webhook id 0).
    """
    seen = checks.filter((F.col("checked_at") <= F.lit(as_of).cast("timestamp_ntz")) & F.col("name").isin(required))
    w = Window.partitionBy("name").orderBy(F.col("checked_at").desc(), F.col("check_id").desc())
    top2 = seen.withColumn("_rn", F.row_number().over(w)).filter("_rn <= 2")
    per_name = top2.groupBy("name").agg(
        F.max_by(F.struct("webhook_id", "status"), F.when(F.col("_rn") == 1, 1)).alias("cur"),
        F.max_by("status", F.when(F.col("_rn") == 2, 1)).alias("previous_status"),
        F.count(F.lit(1)).alias("_n"))
    req = required_frame(checks.sparkSession, required)
    j = req.join(per_name, "name", "left")
    never = F.col("_n").isNull()
    current = F.when(never, F.lit("missing")).otherwise(F.col("cur.status"))
    action = (F.when(never, "missing").when(F.col("cur.status") == "active", "already_active")
               .otherwise("reactivate"))
    return j.select(
        "name", F.when(never, F.lit(0).cast("bigint")).otherwise(F.col("cur.webhook_id")).alias("webhook_id"),
        current.alias("current_status"), F.col("previous_status"),
        F.coalesce(F.col("cur.status") != F.col("previous_status"), F.lit(False)).alias("status_changed"),
        action.alias("action"))


def missing_webhooks(checks: DataFrame, required: list[str], as_of) -> DataFrame:
    """Required names with no check in (as_of - 24 h, as_of]."""
    recent = checks.filter((F.col("checked_at") > _day_before(as_of))
                           & (F.col("checked_at") <= F.lit(as_of).cast("timestamp_ntz")))
    return required_frame(checks.sparkSession, required).join(recent.select("name"), "name", "left_anti")


def sample_alerts(samples: DataFrame) -> DataFrame:
    h = classify_health(samples)
    t, s = F.col("monitor_type"), F.col("status")
    alert = (F.when((t == "vm") & (s == "critical"), "vm_critical")
              .when((t == "app") & s.isin("unhealthy", "unreachable"), "app_error")
              .when((t == "api") & (s != "healthy"), "api_failure"))
    return h.select(alert.alias("alert_type"), F.lit("high").alias("severity"), F.col("hostname").alias("source"),
                    F.col("sampled_at").alias("triggered_at")).filter(F.col("alert_type").isNotNull())


def webhook_alerts(reconciled: DataFrame, as_of) -> DataFrame:
    """Medium alert per webhook to reactivate; one high alert naming all missing ones."""
    at = F.lit(as_of).cast("timestamp_ntz")
    down = reconciled.filter(F.col("action") == "reactivate").select(
        F.lit("webhook_down").alias("alert_type"), F.lit("medium").alias("severity"),
        F.col("name").alias("source"), at.alias("triggered_at"))
    missing = (reconciled.filter(F.col("action") == "missing")
               .agg(F.array_join(F.array_sort(F.collect_list("name")), ",").alias("source"),
                    F.count(F.lit(1)).alias("_n"))
               .filter("_n > 0")
               .select(F.lit("webhook_down").alias("alert_type"), F.lit("high").alias("severity"), "source",
                       at.alias("triggered_at")))
    return down.unionByName(missing)


def derive_alerts(samples: DataFrame, checks: DataFrame, required: list[str], as_of) -> DataFrame:
    return sample_alerts(samples).unionByName(webhook_alerts(reconcile_webhooks(checks, required, as_of), as_of))


def in_last_day(col: str, as_of) -> Column:
    return (F.col(col) > _day_before(as_of)) & (F.col(col) <= F.lit(as_of).cast("timestamp_ntz"))


def webhook_stats(checks: DataFrame, as_of) -> DataFrame:
    """Per webhook over the last 24 hours: checks, status changes, reactivations, errors.

    A status change compares a check with the previous check of the same name.
    Only the last day is ordered; the check before the day comes from an
    aggregate over older checks, so the full history is never sorted per name.
    """
    lo = _day_before(as_of)
    older = (checks.filter(F.col("checked_at") <= lo)
             .groupBy("name").agg(F.max_by(F.struct("status"), F.struct("checked_at", "check_id")).alias("_before")))
    recent = checks.filter(in_last_day("checked_at", as_of))
    w = Window.partitionBy("name").orderBy("checked_at", "check_id")
    recent = recent.withColumn("_rn", F.row_number().over(w)).withColumn("_prev", F.lag("status").over(w))
    j = recent.join(older, "name", "left")
    changed = (F.when(F.col("_rn") > 1, ~F.col("status").eqNullSafe(F.col("_prev")))
                .when(F.col("_before").isNotNull(), ~F.col("status").eqNullSafe(F.col("_before.status")))
                .otherwise(F.lit(False)))
    return j.groupBy("webhook_id", "name").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(changed).alias("status_changes"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != "active")).alias("reactivations"),
        F.count_if(F.col("error").isNotNull()).alias("errors"))


def system_stats(samples: DataFrame, as_of) -> DataFrame:
    """Per monitor type over the last 24 hours: true means and critical samples."""
    recent = samples.filter(in_last_day("sampled_at", as_of)).withColumn(
        "status", health_status(F.col("monitor_type"), F.col("cpu_pct"), F.col("mem_pct"), F.col("http_status")))
    return recent.groupBy("monitor_type").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("cpu_pct").alias("avg_cpu"), F.avg("mem_pct").alias("avg_mem"),
        F.avg(F.col("response_ms").cast("double")).alias("avg_response_ms"),
        F.count_if(F.col("status") == "critical").alias("critical"))


def open_alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("alert_type", "severity").agg(F.count(F.lit(1)).alias("count"))


def severity_rank(c: Column) -> Column:
    out = F.lit(99)
    for sev, rank in SEVERITY_RANK.items():
        out = F.when(c == sev, F.lit(rank)).otherwise(out)
    return out


def open_alerts_view(alerts: DataFrame) -> DataFrame:
    """Alerts numbered by severity rank, newest first, then type and source."""
    ranked = alerts.withColumn("_rank", severity_rank(F.col("severity")))
    order = [F.col("_rank"), F.col("triggered_at").desc(), F.col("alert_type"), F.col("source")]
    return global_position(ranked, order).select("position", "alert_type", "severity", "source", "triggered_at")


def latest_checks(checks: DataFrame, k: int = 50) -> DataFrame:
    top = checks.orderBy(F.col("checked_at").desc(), F.col("check_id").desc()).limit(k)
    w = Window.orderBy(F.col("checked_at").desc(), F.col("check_id").desc())
    return top.select("check_id", "checked_at", "name", "status", F.row_number().over(w).alias("rank"))


def health_digest(alerts: DataFrame, wstats: DataFrame, sstats: DataFrame, as_of) -> DataFrame:
    """One report row: open alerts, reactivations, critical events, notify flag."""
    parts = (alerts.select(F.lit("open_alerts").alias("k"), F.lit(1).cast("bigint").alias("v"))
             .unionByName(wstats.select(F.lit("reactivations").alias("k"), F.col("reactivations").cast("bigint").alias("v")))
             .unionByName(sstats.select(F.lit("critical_events").alias("k"), F.col("critical").cast("bigint").alias("v"))))

    def total(key: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("k") == key, F.col("v"))), F.lit(0)).cast("bigint").alias(key)

    row = parts.agg(total("open_alerts"), total("reactivations"), total("critical_events"))
    return row.select(F.lit(as_of).cast("timestamp_ntz").cast("date").alias("report_date"), "open_alerts",
                      "reactivations", "critical_events",
                      ((F.col("open_alerts") > 0) | (F.col("reactivations") > 0) | (F.col("critical_events") > 0))
                      .alias("notify"))


def health_series(samples: DataFrame, hostname: str | None = None) -> DataFrame:
    """Classified probe samples, newest first, optionally of one host."""
    rows = samples if hostname is None else samples.filter(F.col("hostname") == hostname)
    status = health_status(F.col("monitor_type"), F.col("cpu_pct"), F.col("mem_pct"), F.col("http_status"))
    return (rows.select("sample_id", "sampled_at", "hostname", "monitor_type", status.alias("status"), "cpu_pct",
                        "mem_pct", "response_ms")
            .orderBy(F.col("sampled_at").desc(), F.col("sample_id").desc()))
