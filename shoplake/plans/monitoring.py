"""Monitoring jobs over webhook registry checks and host probe samples.

``as_of`` defaults to the newest time in the data, so a replay of old logs
reports as of its last poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import monitoring as mon
from shoplake.session import scratch_path, store
from shoplake.sources.sinks import append_new
from shoplake.sources.tables import read_table


def _checks(spark, base):
    return read_table(spark, base, "webhook_checks")


def _samples(spark, base):
    return read_table(spark, base, "host_samples")


def _as_of_checks(checks: DataFrame, as_of):
    return as_of if as_of is not None else mon.latest_time(checks, "checked_at")


def _as_of_both(checks: DataFrame, samples: DataFrame, as_of):
    if as_of is not None:
        return as_of
    return max(t for t in (mon.latest_time(checks, "checked_at"), mon.latest_time(samples, "sampled_at"))
               if t is not None)


def _logged(rows: DataFrame, log: str | None, name: str, keys: list[str], **more: Column) -> DataFrame:
    """Append rows, with the columns ``more``, to the log unless it has their keys already; returns the rows."""
    rows = store(rows, name)
    append_new(rows.withColumns(more), log or scratch_path(rows.sparkSession, f"{name}-log"), keys)
    return rows


def reconcile_webhooks(spark: SparkSession, base: str, required: list[str] | None = None, as_of=None,
                       log: str | None = None) -> DataFrame:
    """Latest and previous registry status per required webhook and the monitor's action.

    Each row also goes to the monitoring log with the time it was judged at.
    """
    checks = _checks(spark, base)
    at = _as_of_checks(checks, as_of)
    return _logged(mon.reconcile_webhooks(checks, required or mon.REQUIRED_WEBHOOKS, at), log, "monitoring",
                   ["name", "monitored_at"], monitored_at=F.lit(at).cast("timestamp_ntz"))


def missing_webhooks(spark: SparkSession, base: str, required: list[str] | None = None, as_of=None) -> DataFrame:
    """Required webhooks without a registry check in the last 24 hours."""
    checks = _checks(spark, base)
    return mon.missing_webhooks(checks, required or mon.REQUIRED_WEBHOOKS, _as_of_checks(checks, as_of))


def classify_health(spark: SparkSession, base: str) -> DataFrame:
    """Health status of every host and endpoint probe sample."""
    return mon.classify_health(_samples(spark, base)).select("sample_id", "monitor_type", "status")


def _alerts(spark: SparkSession, base: str, required: list[str] | None = None, as_of=None) -> DataFrame:
    checks = _checks(spark, base)
    return mon.derive_alerts(_samples(spark, base), checks, required or mon.REQUIRED_WEBHOOKS,
                             _as_of_checks(checks, as_of))


def derive_alerts(spark: SparkSession, base: str, required: list[str] | None = None, as_of=None,
                  log: str | None = None) -> DataFrame:
    """Alerts from unhealthy samples and from webhooks to reactivate or missing.

    New ones are appended to the alert log as unresolved.
    """
    alerts = _alerts(spark, base, required, as_of)
    return _logged(alerts, log, "alerts", alerts.columns, resolved=F.lit(False))


def webhook_stats(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Per webhook over the last 24 hours: checks, status changes, reactivations, errors."""
    checks = _checks(spark, base)
    return mon.webhook_stats(checks, _as_of_checks(checks, as_of))


def system_stats(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Per monitor type over the last 24 hours: mean load and response time, critical samples."""
    samples = _samples(spark, base)
    return mon.system_stats(samples, as_of if as_of is not None else mon.latest_time(samples, "sampled_at"))


def open_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Open alerts counted by type and severity."""
    return mon.open_alert_counts(_alerts(spark, base))


def open_alerts_view(spark: SparkSession, base: str) -> DataFrame:
    """Open alerts numbered by severity, newest first."""
    return mon.open_alerts_view(_alerts(spark, base))


def latest_webhook_checks(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The latest registry checks, newest first."""
    return mon.latest_checks(_checks(spark, base), k)


def host_health_series(spark: SparkSession, base: str, hostname: str | None = None) -> DataFrame:
    """Classified probe samples, newest first, of one host or of all hosts."""
    return mon.health_series(_samples(spark, base), hostname)


def health_digest(spark: SparkSession, base: str, as_of=None, log: str | None = None) -> DataFrame:
    """One daily report row: open alerts, reactivation needs, critical samples and whether to notify.

    The row is written to the report table that the e-mail step reads, once per date and outcome.
    """
    checks, samples = _checks(spark, base), _samples(spark, base)
    at = _as_of_both(checks, samples, as_of)
    alerts = mon.derive_alerts(samples, checks, mon.REQUIRED_WEBHOOKS, at)
    digest = mon.health_digest(alerts, mon.webhook_stats(checks, at), mon.system_stats(samples, at), at)
    return _logged(digest, log, "digest", digest.columns)


# Reference SQL (DuckDB) for the jobs above; as_of is the newest time in the table.
CLASSIFY_HEALTH_SQL = """
SELECT sample_id, monitor_type,
       CASE WHEN monitor_type = 'vm' THEN
              CASE WHEN coalesce(cpu_pct > 90, false) OR coalesce(mem_pct > 90, false) THEN 'critical'
                   WHEN coalesce(cpu_pct > 75, false) OR coalesce(mem_pct > 80, false) THEN 'warning'
                   ELSE 'healthy' END
            WHEN http_status IS NULL THEN 'unreachable' WHEN http_status >= 500 THEN 'unhealthy'
            ELSE 'healthy' END AS status
FROM host_samples
"""

SYSTEM_STATS_SQL = """
WITH t AS (SELECT max(sampled_at) AS as_of FROM host_samples),
w AS (SELECT h.* FROM host_samples h, t
      WHERE h.sampled_at > t.as_of - INTERVAL 24 HOURS AND h.sampled_at <= t.as_of)
SELECT monitor_type, count(*) AS samples, avg(cpu_pct) AS avg_cpu, avg(mem_pct) AS avg_mem,
       avg(CAST(response_ms AS DOUBLE)) AS avg_response_ms,
       count(*) FILTER (WHERE monitor_type = 'vm' AND (coalesce(cpu_pct > 90, false)
                                                      OR coalesce(mem_pct > 90, false))) AS critical
FROM w GROUP BY monitor_type
"""

WEBHOOK_STATS_SQL = """
WITH t AS (SELECT max(checked_at) AS as_of FROM webhook_checks),
c AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY checked_at, check_id) AS rn,
             lag(status) OVER (PARTITION BY name ORDER BY checked_at, check_id) AS prev FROM webhook_checks)
SELECT webhook_id, name, count(*) AS checks,
       count(*) FILTER (WHERE rn > 1 AND status IS DISTINCT FROM prev) AS status_changes,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'active') AS reactivations,
       count(*) FILTER (WHERE error IS NOT NULL) AS errors
FROM c, t WHERE checked_at > t.as_of - INTERVAL 24 HOURS AND checked_at <= t.as_of
GROUP BY webhook_id, name
"""

LATEST_WEBHOOK_CHECKS_SQL = """
SELECT check_id, checked_at, name, status,
       CAST(row_number() OVER (ORDER BY checked_at DESC, check_id DESC) AS INTEGER) AS rank
FROM webhook_checks ORDER BY checked_at DESC, check_id DESC LIMIT 50
"""

REQUIRED_WEBHOOKS_SQL = ("(VALUES ('order-products-to-crm'), ('order-tags-to-crm'), ('subscription-up'), "
                         "('subscription-down'), ('subscriber-tag'), ('payment-date-shift'), ('audience-sync')) "
                         "AS r(name)")

MISSING_WEBHOOKS_SQL = f"""
WITH t AS (SELECT max(checked_at) AS as_of FROM webhook_checks)
SELECT r.name FROM {REQUIRED_WEBHOOKS_SQL}
WHERE r.name NOT IN (SELECT c.name FROM webhook_checks c, t
                     WHERE c.checked_at > t.as_of - INTERVAL 24 HOURS AND c.checked_at <= t.as_of)
"""

RECONCILE_WEBHOOKS_SQL = f"""
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY checked_at DESC, check_id DESC) AS rn
                FROM webhook_checks),
cur AS (SELECT * FROM ranked WHERE rn = 1), prev AS (SELECT * FROM ranked WHERE rn = 2)
SELECT r.name, coalesce(cur.webhook_id, 0) AS webhook_id,
       CASE WHEN cur.name IS NULL THEN 'missing' ELSE cur.status END AS current_status,
       prev.status AS previous_status,
       coalesce(cur.status <> prev.status, false) AS status_changed,
       CASE WHEN cur.name IS NULL THEN 'missing' WHEN cur.status = 'active' THEN 'already_active'
            ELSE 'reactivate' END AS action
FROM {REQUIRED_WEBHOOKS_SQL} LEFT JOIN cur ON cur.name = r.name LEFT JOIN prev ON prev.name = r.name
"""

# Alerts at as_of = the newest check: one per unhealthy sample, one medium per
# webhook to reactivate, one high for all missing webhooks together.
DERIVE_ALERTS_SQL = f"""
WITH t AS (SELECT max(checked_at) AS as_of FROM webhook_checks),
h AS ({CLASSIFY_HEALTH_SQL.replace("SELECT sample_id, monitor_type,", "SELECT sample_id, monitor_type, hostname, sampled_at,")}),
a AS (SELECT CASE WHEN monitor_type = 'vm' AND status = 'critical' THEN 'vm_critical'
                  WHEN monitor_type = 'app' AND status IN ('unhealthy', 'unreachable') THEN 'app_error'
                  WHEN monitor_type = 'api' AND status <> 'healthy' THEN 'api_failure' END AS alert_type,
             'high' AS severity, hostname AS source, sampled_at AS triggered_at FROM h),
r AS ({RECONCILE_WEBHOOKS_SQL})
SELECT * FROM a WHERE alert_type IS NOT NULL
UNION ALL
SELECT 'webhook_down', 'medium', r.name, t.as_of FROM r, t WHERE r.action = 'reactivate'
UNION ALL
SELECT 'webhook_down', 'high', string_agg(r.name, ',' ORDER BY r.name), any_value(t.as_of) FROM r, t
WHERE r.action = 'missing' HAVING count(*) > 0
"""

OPEN_ALERT_COUNTS_SQL = f"""
SELECT alert_type, severity, count(*) AS count FROM ({DERIVE_ALERTS_SQL}) GROUP BY alert_type, severity
"""

OPEN_ALERTS_VIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3
                                   WHEN 'low' THEN 4 ELSE 99 END, triggered_at DESC, alert_type, source) AS position,
       alert_type, severity, source, triggered_at
FROM ({DERIVE_ALERTS_SQL})
"""

# The digest's as_of is the newest time of both tables; the alerts use it too.
HEALTH_DIGEST_SQL = f"""
WITH t AS (SELECT greatest((SELECT max(checked_at) FROM webhook_checks), (SELECT max(sampled_at) FROM host_samples))
                  AS as_of),
h AS ({CLASSIFY_HEALTH_SQL.replace("SELECT sample_id, monitor_type,", "SELECT sample_id, monitor_type, hostname, sampled_at,")}),
a AS (SELECT count(*) AS n FROM h WHERE (monitor_type = 'vm' AND status = 'critical')
                                     OR (monitor_type = 'app' AND status IN ('unhealthy', 'unreachable'))
                                     OR (monitor_type = 'api' AND status <> 'healthy')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY checked_at DESC, check_id DESC) AS rn
           FROM webhook_checks, t WHERE checked_at <= t.as_of),
r AS (SELECT req.name, cur.status, cur.name IS NULL AS never
      FROM {REQUIRED_WEBHOOKS_SQL.replace("AS r(name)", "AS req(name)")}
      LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) cur ON cur.name = req.name),
wa AS (SELECT count(*) FILTER (WHERE NOT never AND coalesce(status, '') <> 'active') +
              CASE WHEN count(*) FILTER (WHERE never) > 0 THEN 1 ELSE 0 END AS n FROM r),
re AS (SELECT count(*) AS n FROM webhook_checks, t
       WHERE checked_at > t.as_of - INTERVAL 24 HOURS AND checked_at <= t.as_of
         AND status IS NOT NULL AND status <> 'active'),
cr AS (SELECT count(*) AS n FROM host_samples, t
       WHERE sampled_at > t.as_of - INTERVAL 24 HOURS AND sampled_at <= t.as_of AND monitor_type = 'vm'
         AND (coalesce(cpu_pct > 90, false) OR coalesce(mem_pct > 90, false)))
SELECT CAST(t.as_of AS DATE) AS report_date, a.n + wa.n AS open_alerts, re.n AS reactivations,
       cr.n AS critical_events, (a.n + wa.n > 0 OR re.n > 0 OR cr.n > 0) AS notify
FROM t, a, wa, re, cr
"""

HOST_HEALTH_SERIES_SQL = f"""
SELECT h.sample_id, s.sampled_at, s.hostname, s.monitor_type, h.status, s.cpu_pct, s.mem_pct, s.response_ms
FROM ({CLASSIFY_HEALTH_SQL}) h JOIN host_samples s ON s.sample_id = h.sample_id
ORDER BY s.sampled_at DESC, h.sample_id DESC
"""
