"""Reference SQL (DuckDB dialect) stating what the feed jobs return.

Each constant is a complete query over tables registered as views under their
own names.  The tests run them in DuckDB and compare with the Spark jobs, so
they are written independently of the Spark plans: the headline figures and the
annotated series use real joins where the Spark jobs use one aggregate or one
projection over the scored days, and threshold tests use integer arithmetic.
"""

from __future__ import annotations

from fractions import Fraction

# The UTC instant of the raw timestamp text: values with an offset are converted,
# values without one are read as UTC wall-clock time; unreadable text is NULL.
TS = """CASE WHEN regexp_matches(trim(transaction_timestamp),
      '[0-9]:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
  THEN timezone('UTC', TRY_CAST(trim(transaction_timestamp) AS TIMESTAMPTZ))
  ELSE TRY_CAST(trim(transaction_timestamp) AS TIMESTAMP) END"""

EV = f"""ev AS (
  SELECT txn_id, revision, orderservice, ({TS}) AS transaction_timestamp, workshop_id, vehicle_id,
         service_code, item_description, quantity, amount, payment_method, channel, status,
         timezone('UTC', ingested_at) AS ingested_at, CAST(({TS}) AS DATE) AS transaction_date
  FROM service_txns)"""

ANOMALY_COLS = "{k}, transaction_date, txn_count, mean_count, std_count, days_observed, z_score"


def _reach(z: float) -> str:
    """``|dev / sqrt(v)| >= z`` in integers: ``den^2 * dev^2 >= num^2 * v``."""
    f = Fraction(z).limit_denominator(1000)
    return f"v > 0 AND {f.denominator ** 2} * dev * dev >= {f.numerator ** 2} * v"


def _scored(daily: str, key: str = "orderservice") -> str:
    """CTEs ``mom`` and ``sc``: exact moments and scores over CTE ``daily``."""
    return f"""mom AS (
  SELECT *, COUNT(*) OVER w AS n, SUM(txn_count) OVER w AS s,
         SUM(CAST(txn_count AS HUGEINT) * txn_count) OVER w AS q
  FROM {daily} WINDOW w AS (PARTITION BY {key})),
sc AS (
  SELECT {key}, transaction_date, CAST(txn_count AS BIGINT) AS txn_count,
         CAST(s AS DOUBLE) / n AS mean_count,
         sqrt(CAST(n * q - s * s AS DOUBLE)) / n AS std_count,
         CAST(n AS BIGINT) AS days_observed,
         CASE WHEN n * q - s * s = 0 THEN 0.0
              ELSE CAST(n * txn_count - s AS DOUBLE) / sqrt(CAST(n * q - s * s AS DOUBLE)) END AS z_score,
         CAST(n * q - s * s AS HUGEINT) AS v, CAST(n * txn_count - s AS HUGEINT) AS dev
  FROM mom)"""


def _detector(where: str = "transaction_date IS NOT NULL", z: float = 3.0, min_days: int = 10,
              min_count: int = 1, key: str = "orderservice", source: str = "ev") -> str:
    return f"""WITH {EV},
daily AS (SELECT {key}, transaction_date, COUNT(*) AS txn_count FROM {source} WHERE {where} GROUP BY ALL),
{_scored("daily", key)}
SELECT {ANOMALY_COLS.format(k=key)} FROM sc
WHERE days_observed >= {min_days} AND txn_count >= {min_count} AND {_reach(z)}"""


SELECTED = ", ".join(["'OS-FLEET-0001'"] + [f"'OS-000-{i:07d}'" for i in range(1, 41)])

NORMALISED_ROWS = f"WITH {EV} SELECT * FROM ev"

MALFORMED_ROWS = f"""SELECT txn_id, revision, orderservice, transaction_timestamp AS raw_timestamp,
  timezone('UTC', ingested_at) AS ingested_at
FROM service_txns WHERE transaction_timestamp IS NOT NULL AND ({TS}) IS NULL"""

LEGACY_ROWS = """SELECT legacy_id, orderservice, make_timestamp(transaction_timestamp * 1000000) AS transaction_timestamp,
  CAST(make_timestamp(transaction_timestamp * 1000000) AS DATE) AS transaction_date, workshop_id, amount
FROM legacy_service_txns"""

FEED_AS_STORED = """SELECT txn_id, revision, orderservice, transaction_timestamp, workshop_id, vehicle_id,
  service_code, item_description, quantity, amount, payment_method, channel, status,
  timezone('UTC', ingested_at) AS ingested_at FROM service_txns"""

SOURCE_TABLE_CHECK = """WITH names(position, table_name) AS (
  VALUES (1, 'no_such_table'), (2, 'service_orders'), (3, 'service_txns'), (4, 'legacy_service_txns')),
t AS (SELECT DISTINCT table_name FROM information_schema.tables),
c AS (SELECT table_name,
             bool_or(column_name = 'transaction_timestamp') AS has_ts,
             bool_or(column_name = 'orderservice') AS has_os
      FROM information_schema.columns GROUP BY table_name),
r AS (SELECT n.position, n.table_name, t.table_name IS NOT NULL AS found,
             coalesce(c.has_ts, false) AS has_timestamp, coalesce(c.has_os, false) AS has_orderservice
      FROM names n LEFT JOIN t USING (table_name) LEFT JOIN c USING (table_name))
SELECT CAST(position AS INTEGER) AS position, table_name, found, has_timestamp, has_orderservice,
       found AND position = (SELECT min(position) FROM r WHERE found) AS chosen
FROM r ORDER BY position"""

DATE_BOUNDS = f"WITH {EV} SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date FROM ev"

MARCH_ROWS = f"""WITH {EV} SELECT * FROM ev
WHERE transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"""

CHOSEN_ORDER_ROWS = f"""WITH {EV} SELECT * FROM ev
WHERE transaction_date IS NOT NULL AND orderservice IN ('OS-FLEET-0001', 'OS-000-0000001', 'OS-000-0000002')"""

DISTINCT_ORDERS = f"WITH {EV} SELECT DISTINCT orderservice FROM ev WHERE transaction_date IS NOT NULL"

ORDER_PICKLIST = f"""WITH {EV}, d AS (SELECT DISTINCT orderservice FROM ev WHERE transaction_date IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY orderservice ASC NULLS FIRST) AS INTEGER) AS position, orderservice
FROM d ORDER BY orderservice ASC NULLS FIRST LIMIT 5000"""

DAILY_COUNTS = f"""WITH {EV} SELECT orderservice, transaction_date, COUNT(*) AS txn_count
FROM ev WHERE transaction_date IS NOT NULL GROUP BY ALL"""

DAILY_SCORES = f"""WITH {EV},
daily AS (SELECT orderservice, transaction_date, COUNT(*) AS txn_count FROM ev
          WHERE transaction_date IS NOT NULL GROUP BY ALL),
{_scored("daily")}
SELECT {ANOMALY_COLS.format(k="orderservice")} FROM sc"""

ORDER_BASELINES = f"""WITH {EV},
daily AS (SELECT orderservice, transaction_date, COUNT(*) AS c FROM ev WHERE transaction_date IS NOT NULL GROUP BY ALL),
b AS (SELECT orderservice, COUNT(*) AS n, SUM(c) AS s, SUM(CAST(c AS HUGEINT) * c) AS q FROM daily GROUP BY ALL)
SELECT orderservice, CAST(n AS BIGINT) AS days_observed, CAST(s AS BIGINT) AS total_count,
       CAST(s AS DOUBLE) / n AS mean_count, sqrt(CAST(n * q - s * s AS DOUBLE)) / n AS std_count
FROM b"""

UNDATED_DAY_ANOMALIES = _detector(where="true")
ANOMALIES = _detector()
ANOMALIES_Z2 = _detector(z=2.0)
ANOMALIES_MIN_COUNT_5 = _detector(min_count=5)
ANOMALIES_MARCH_APRIL = _detector(where="transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'")
ANOMALIES_SELECTED = _detector(where=f"transaction_date IS NOT NULL AND orderservice IN ({SELECTED})")
DIPS = f"SELECT * FROM ({_detector(z=2.0)}) WHERE z_score < 0"
ANOMALIES_LONG_HISTORY = _detector(z=3.5, min_days=60)
FLAGGED_DAYS = f"SELECT orderservice, transaction_date FROM ({ANOMALIES})"

FLAGGED_ROWS = f"""WITH {EV}, f AS ({ANOMALIES})
SELECT ev.* FROM ev JOIN f ON ev.orderservice = f.orderservice AND ev.transaction_date = f.transaction_date"""

# The squared z-score as a whole number of 1e-20, from whole-number moments, so that equal scores tie.
EXTREMITY = """(CAST(round(days_observed * txn_count - mean_count * days_observed) AS HUGEINT)
  * CAST(round(days_observed * txn_count - mean_count * days_observed) AS HUGEINT) * 100000000000000000000::HUGEINT
  // CAST(round(pow(std_count * days_observed, 2)) AS HUGEINT))"""

TOP_ANOMALIES = f"""SELECT CAST(row_number() OVER (ORDER BY {EXTREMITY} DESC, orderservice ASC NULLS FIRST,
  transaction_date ASC) AS INTEGER) AS rank, * FROM ({ANOMALIES})
ORDER BY rank LIMIT 1000"""


def _headline(where: str) -> str:
    return f"""WITH {EV}, scope AS (SELECT * FROM ev WHERE {where}),
daily AS (SELECT orderservice, transaction_date, COUNT(*) AS txn_count FROM scope GROUP BY ALL),
{_scored("daily")},
flag AS (SELECT orderservice, transaction_date FROM sc WHERE days_observed >= 10 AND txn_count >= 1 AND {_reach(3.0)}),
t AS (SELECT COUNT(*) AS total_txns FROM scope),
fd AS (SELECT COUNT(*) AS flagged_days FROM flag),
ft AS (SELECT COUNT(*) AS flagged_txns FROM scope s JOIN flag f
       ON s.orderservice = f.orderservice AND s.transaction_date = f.transaction_date)
SELECT CAST(total_txns AS BIGINT) AS total_txns, CAST(flagged_days AS BIGINT) AS flagged_days,
       CAST(flagged_txns AS BIGINT) AS flagged_txns,
       CASE WHEN total_txns = 0 THEN 0.0 ELSE CAST(flagged_txns AS DOUBLE) / total_txns END AS flagged_share
FROM t, fd, ft"""


HEADLINE = _headline("transaction_date IS NOT NULL")
HEADLINE_FILTERED = _headline(
    f"transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND orderservice IN ({SELECTED})"
)

ANNOTATED_SERIES = f"""WITH {EV},
daily AS (SELECT orderservice, transaction_date, COUNT(*) AS txn_count FROM ev
          WHERE transaction_date IS NOT NULL GROUP BY ALL),
{_scored("daily")},
a AS (SELECT * FROM sc WHERE days_observed >= 10 AND txn_count >= 1 AND {_reach(3.0)})
SELECT d.orderservice, d.transaction_date, d.txn_count, a.z_score, a.mean_count, a.std_count,
       a.z_score IS NOT NULL AS is_anomaly
FROM daily d LEFT JOIN a ON d.orderservice = a.orderservice AND d.transaction_date = a.transaction_date"""

CAPPED_SERIES = f"""SELECT * FROM ({ANNOTATED_SERIES})
ORDER BY orderservice ASC NULLS FIRST, transaction_date ASC LIMIT 5000"""

FLEET_SERIES = f"""SELECT * FROM ({ANNOTATED_SERIES}) WHERE orderservice = 'OS-FLEET-0001'
ORDER BY transaction_date"""

ANOMALY_HISTORY = f"""SELECT orderservice, COUNT(*) AS flagged_days, max(abs(z_score)) AS max_abs_z,
  min(transaction_date) AS first_flagged, max(transaction_date) AS last_flagged, max(days_observed) AS days_observed
FROM ({ANOMALIES}) GROUP BY orderservice"""

FLAG_CALENDAR = f"""WITH {EV},
daily AS (SELECT orderservice, transaction_date, COUNT(*) AS txn_count FROM ev
          WHERE transaction_date IS NOT NULL GROUP BY ALL),
{_scored("daily")},
a AS (SELECT * FROM sc WHERE days_observed >= 10 AND txn_count >= 1 AND {_reach(3.0)}),
rows_on AS (SELECT e.transaction_date, COUNT(*) AS c FROM ev e JOIN a
            ON e.orderservice = a.orderservice AND e.transaction_date = a.transaction_date GROUP BY ALL)
SELECT d.transaction_date, COUNT(DISTINCT coalesce(d.orderservice, chr(0))) AS active_orderservices,
       CAST((SELECT COUNT(*) FROM a WHERE a.transaction_date = d.transaction_date) AS BIGINT) AS flagged_orderservices,
       CAST(SUM(d.txn_count) AS BIGINT) AS txns,
       CAST(coalesce(max(r.c), 0) AS BIGINT) AS flagged_txns
FROM daily d LEFT JOIN rows_on r ON r.transaction_date = d.transaction_date
GROUP BY d.transaction_date"""

ENRICHED = f"""SELECT a.*, o.workshop_id, o.service_category, o.customer_segment, w.workshop_name, w.state_code
FROM ({ANOMALIES}) a LEFT JOIN service_orders o ON a.orderservice = o.orderservice
LEFT JOIN workshops w ON o.workshop_id = w.workshop_id"""

WORKSHOP_SUMMARY = f"""SELECT workshop_id, any_value(workshop_name) AS workshop_name, COUNT(*) AS flagged_days,
  COUNT(DISTINCT orderservice) AS flagged_orderservices, max(abs(z_score)) AS max_abs_z
FROM ({ENRICHED}) GROUP BY workshop_id"""

REVIEW_QUEUE = f"""SELECT row_number() OVER (ORDER BY {EXTREMITY} DESC, orderservice ASC NULLS FIRST,
  transaction_date ASC) AS rank, * FROM ({ANOMALIES}) a
WHERE NOT EXISTS (SELECT 1 FROM case_reviews r
                  WHERE r.orderservice = a.orderservice AND r.service_date = a.transaction_date)"""

WORKSHOP_ANOMALIES = _detector(key="workshop_id")
SERVICE_CODE_ANOMALIES = _detector(key="service_code")
VEHICLE_ANOMALIES = _detector(key="vehicle_id")

SEGMENT_ANOMALIES = f"""WITH {EV},
seg AS (SELECT o.customer_segment, e.transaction_date FROM ev e
        LEFT JOIN service_orders o ON e.orderservice = o.orderservice
        WHERE e.transaction_date IS NOT NULL),
daily AS (SELECT customer_segment, transaction_date, COUNT(*) AS txn_count FROM seg GROUP BY ALL),
{_scored("daily", "customer_segment")}
SELECT {ANOMALY_COLS.format(k="customer_segment")} FROM sc
WHERE days_observed >= 10 AND txn_count >= 1 AND {_reach(3.0)}"""

LEGACY_ANOMALIES = _detector(source=f"({LEGACY_ROWS})")

COMBINED_ANOMALIES = _detector(
    source=f"(SELECT orderservice, transaction_date FROM ev UNION ALL "
    f"SELECT orderservice, transaction_date FROM ({LEGACY_ROWS}))"
)

AMOUNT_ANOMALIES = f"""WITH {EV},
daily AS (SELECT orderservice, transaction_date, coalesce(SUM(amount), 0.0) AS daily_amount FROM ev
          WHERE transaction_date IS NOT NULL GROUP BY ALL),
st AS (SELECT *, avg(daily_amount) OVER w AS mean_amount, stddev_pop(daily_amount) OVER w AS std_amount,
              COUNT(*) OVER w AS days_observed FROM daily WINDOW w AS (PARTITION BY orderservice)),
z AS (SELECT *, CASE WHEN std_amount = 0 THEN 0.0 ELSE (daily_amount - mean_amount) / std_amount END AS z_score FROM st)
SELECT orderservice, transaction_date, daily_amount, mean_amount, std_amount, days_observed, z_score
FROM z WHERE days_observed >= 10 AND abs(z_score) >= 3.0"""

LOCAL_DAY_ANOMALIES = _detector(
    source="""(SELECT e.orderservice,
         CAST(timezone(coalesce(w.time_zone, 'UTC'), timezone('UTC', e.transaction_timestamp)) AS DATE)
           AS transaction_date
       FROM ev e LEFT JOIN workshops w ON e.workshop_id = w.workshop_id)"""
)

CANONICAL_ANOMALIES = _detector(
    source="""(SELECT nullif(upper(replace(regexp_replace(orderservice, '^\\s+|\\s+$', '', 'g'), '‐', '-')), '')
         AS orderservice, transaction_date FROM ev)"""
)

LATEST_VERSIONS = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY revision DESC) AS rn FROM ({FEED_AS_STORED}))
WHERE rn = 1"""

DEDUPLICATED_ANOMALIES = _detector(
    source=f"""(SELECT orderservice, CAST(({TS}) AS DATE) AS transaction_date FROM ({LATEST_VERSIONS}))"""
)

TRAILING_ANOMALIES = f"""WITH {EV},
daily AS (SELECT orderservice, transaction_date, COUNT(*) AS c FROM ev WHERE transaction_date IS NOT NULL GROUP BY ALL),
win AS (SELECT d.orderservice, d.transaction_date, d.c,
               COUNT(p.c) AS n, coalesce(SUM(p.c), 0) AS s, coalesce(SUM(CAST(p.c AS HUGEINT) * p.c), 0) AS q
        FROM daily d LEFT JOIN daily p
          ON p.orderservice IS NOT DISTINCT FROM d.orderservice
         AND p.transaction_date BETWEEN d.transaction_date - 28 AND d.transaction_date - 1
        GROUP BY d.orderservice, d.transaction_date, d.c),
sc AS (SELECT *, CAST(n * q - s * s AS HUGEINT) AS v, CAST(n * c - s AS HUGEINT) AS dev FROM win)
SELECT orderservice, transaction_date, CAST(c AS BIGINT) AS txn_count, CAST(s AS DOUBLE) / n AS mean_count,
       sqrt(CAST(v AS DOUBLE)) / n AS std_count, CAST(n AS BIGINT) AS days_observed,
       CASE WHEN v = 0 THEN 0.0 ELSE CAST(dev AS DOUBLE) / sqrt(CAST(v AS DOUBLE)) END AS z_score
FROM sc WHERE n >= 10 AND {_reach(3.0)}"""

ROBUST_ANOMALIES = f"""WITH {EV},
daily AS (SELECT orderservice, transaction_date, COUNT(*) AS txn_count FROM ev
          WHERE transaction_date IS NOT NULL GROUP BY ALL),
m AS (SELECT orderservice, median(txn_count) AS median_count, COUNT(*) AS days_observed FROM daily GROUP BY ALL),
dm AS (SELECT d.*, m.median_count, m.days_observed FROM daily d
       JOIN m ON d.orderservice IS NOT DISTINCT FROM m.orderservice),
mad AS (SELECT orderservice, median(abs(txn_count - median_count)) AS mad_count FROM dm GROUP BY ALL),
z AS (SELECT dm.*, mad.mad_count,
             CASE WHEN mad.mad_count = 0 THEN 0.0
                  ELSE (txn_count - median_count) / (1.4826 * mad.mad_count) END AS robust_z
      FROM dm JOIN mad ON dm.orderservice IS NOT DISTINCT FROM mad.orderservice)
SELECT orderservice, transaction_date, txn_count, CAST(median_count AS DOUBLE) AS median_count,
       CAST(mad_count AS DOUBLE) AS mad_count, days_observed, robust_z
FROM z WHERE days_observed >= 10 AND abs(robust_z) >= 3.5"""

LATEST_REVIEW_LABELS = """WITH r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY orderservice, service_date) AS reviews,
         row_number() OVER (PARTITION BY orderservice, service_date
                            ORDER BY (verdict IS NOT NULL) DESC, reviewed_at DESC, review_id DESC) AS rn
  FROM case_reviews)
SELECT orderservice, service_date, verdict, timezone('UTC', reviewed_at) AS reviewed_at, review_id, reviews
FROM r WHERE rn = 1 AND verdict IS NOT NULL"""

UNKNOWN_ORDERS = """SELECT orderservice, COUNT(*) AS txn_rows, min(timezone('UTC', ingested_at)) AS first_ingested,
  max(timezone('UTC', ingested_at)) AS last_ingested
FROM service_txns t WHERE orderservice IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM service_orders o WHERE o.orderservice = t.orderservice)
GROUP BY orderservice"""

REDELIVERY = """WITH t AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS ingested_date,
       row_number() OVER (PARTITION BY txn_id, revision ORDER BY ingested_at) AS rn FROM service_txns)
SELECT ingested_date, COUNT(*) AS txn_rows, CAST(count_if(rn > 1) AS BIGINT) AS extra_copies
FROM t GROUP BY ingested_date"""

LATE_PROFILE = f"""WITH {EV},
l AS (SELECT transaction_date,
             CAST(floor((epoch_us(ingested_at) - epoch_us(transaction_timestamp)) / 1000000.0) AS BIGINT) AS lag
      FROM ev WHERE transaction_date IS NOT NULL)
SELECT transaction_date, COUNT(*) AS txn_rows, CAST(count_if(lag > 172800) AS BIGINT) AS late_rows,
       max(lag) AS max_lag_seconds
FROM l GROUP BY transaction_date"""

ANOMALIES_AS_OF = _detector(where="transaction_date IS NOT NULL AND ingested_at <= TIMESTAMP '2025-04-01 00:00:00'")

RESTATEMENTS = f"""WITH {EV},
dt AS (SELECT orderservice, transaction_date, COUNT(*) AS c FROM ev
       WHERE transaction_date IS NOT NULL AND ingested_at <= TIMESTAMP '2025-04-01 00:00:00' GROUP BY ALL),
dn AS (SELECT orderservice, transaction_date, COUNT(*) AS c FROM ev WHERE transaction_date IS NOT NULL GROUP BY ALL),
ft AS ({ANOMALIES_AS_OF}),
fn AS ({ANOMALIES}),
ch AS (SELECT orderservice, transaction_date, 'withdrawn' AS change FROM
         (SELECT orderservice, transaction_date FROM ft EXCEPT SELECT orderservice, transaction_date FROM fn)
       UNION ALL
       SELECT orderservice, transaction_date, 'added' AS change FROM
         (SELECT orderservice, transaction_date FROM fn EXCEPT SELECT orderservice, transaction_date FROM ft))
SELECT ch.orderservice, ch.transaction_date, ch.change,
       CAST(coalesce(dt.c, 0) AS BIGINT) AS txn_count_then, CAST(coalesce(dn.c, 0) AS BIGINT) AS txn_count_now
FROM ch
LEFT JOIN dt ON dt.orderservice IS NOT DISTINCT FROM ch.orderservice AND dt.transaction_date = ch.transaction_date
LEFT JOIN dn ON dn.orderservice IS NOT DISTINCT FROM ch.orderservice AND dn.transaction_date = ch.transaction_date
WHERE ch.transaction_date < DATE '2025-04-01'"""

_SWEEP_SCORED = f"""WITH {EV},
daily0 AS (SELECT orderservice, transaction_date, COUNT(*) AS txn_count FROM ev
           WHERE transaction_date IS NOT NULL GROUP BY ALL),
daily AS (SELECT d.*, s.setting_id, s.z_threshold, s.min_days, s.min_count FROM daily0 d JOIN detector_settings s
          ON (s.start_date IS NULL OR d.transaction_date >= s.start_date)
         AND (s.end_date IS NULL OR d.transaction_date <= s.end_date)
         AND (s.orderservices IS NULL OR len(s.orderservices) = 0 OR list_contains(s.orderservices, d.orderservice))),
mom AS (SELECT *, COUNT(*) OVER w AS n, SUM(txn_count) OVER w AS s,
               SUM(CAST(txn_count AS HUGEINT) * txn_count) OVER w AS q
        FROM daily WINDOW w AS (PARTITION BY setting_id, orderservice)),
sc AS (SELECT setting_id, orderservice, transaction_date, CAST(txn_count AS BIGINT) AS txn_count,
              CAST(s AS DOUBLE) / n AS mean_count, sqrt(CAST(n * q - s * s AS DOUBLE)) / n AS std_count,
              CAST(n AS BIGINT) AS days_observed,
              CASE WHEN n * q - s * s = 0 THEN 0.0
                   ELSE CAST(n * txn_count - s AS DOUBLE) / sqrt(CAST(n * q - s * s AS DOUBLE)) END AS z_score,
              n * txn_count - s AS dev, n * q - s * s AS v, z_threshold, min_days, min_count
       FROM mom),
fl AS (SELECT *, (days_observed >= min_days AND txn_count >= min_count AND v > 0
                  AND CAST(dev * dev AS DOUBLE) >= z_threshold * z_threshold * CAST(v AS DOUBLE)) AS flagged
       FROM sc)"""

SETTINGS_SWEEP = f"""{_SWEEP_SCORED}
SELECT setting_id, orderservice, transaction_date, txn_count, mean_count, std_count, days_observed, z_score
FROM fl WHERE flagged"""

SETTINGS_METRICS = f"""{_SWEEP_SCORED},
per AS (SELECT setting_id, SUM(txn_count) AS total, count_if(flagged) AS days,
               SUM(CASE WHEN flagged AND orderservice IS NOT NULL THEN txn_count ELSE 0 END) AS ftx
        FROM fl GROUP BY setting_id)
SELECT s.setting_id, CAST(coalesce(total, 0) AS BIGINT) AS total_txns, CAST(coalesce(days, 0) AS BIGINT) AS flagged_days,
       CAST(coalesce(ftx, 0) AS BIGINT) AS flagged_txns,
       CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(ftx AS DOUBLE) / total END AS flagged_share
FROM detector_settings s LEFT JOIN per USING (setting_id)"""

REVIEW_AGREEMENT = f"""{_SWEEP_SCORED},
lab AS (SELECT orderservice, service_date, CASE WHEN verdict = 'fraud' THEN 1 ELSE 0 END AS label
        FROM ({LATEST_REVIEW_LABELS}) WHERE verdict IN ('fraud', 'legitimate')),
pairs AS (SELECT s.setting_id, l.label,
                 EXISTS (SELECT 1 FROM fl WHERE fl.flagged AND fl.setting_id = s.setting_id
                         AND fl.orderservice = l.orderservice AND fl.transaction_date = l.service_date) AS predicted
          FROM detector_settings s, lab l),
cm AS (SELECT setting_id, count_if(predicted AND label = 1) AS tp, count_if(predicted AND label = 0) AS fp,
              count_if(NOT predicted AND label = 1) AS fn, count_if(NOT predicted AND label = 0) AS tn
       FROM pairs GROUP BY setting_id)
SELECT s.setting_id, CAST(coalesce(tp, 0) AS BIGINT) AS tp, CAST(coalesce(fp, 0) AS BIGINT) AS fp,
       CAST(coalesce(fn, 0) AS BIGINT) AS fn, CAST(coalesce(tn, 0) AS BIGINT) AS tn,
       CASE WHEN coalesce(tp, 0) + coalesce(fp, 0) = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN coalesce(tp, 0) + coalesce(fn, 0) = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
FROM detector_settings s LEFT JOIN cm USING (setting_id)"""

CURATED_ROWS = f"WITH {EV} SELECT * FROM ev WHERE transaction_date IS NOT NULL"


DASHBOARD_RUN = _detector(where="transaction_date BETWEEN DATE '2025-02-01' AND DATE '2025-05-31'", z=2.5, min_days=15, min_count=3)

AUDIT_LOG = f"""WITH {EV}, arrived AS (SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS month FROM ev),
runs AS (SELECT month AS run_month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM arrived)),
daily AS (SELECT run_month, orderservice, transaction_date, COUNT(*) AS txn_count
          FROM runs JOIN arrived ON month <= run_month WHERE transaction_date IS NOT NULL GROUP BY ALL),
{_scored("daily", "run_month, orderservice")},
told AS (SELECT *, days_observed >= 10 AND {_reach(3.0)} AS flagged FROM sc)
SELECT n.run_month, n.orderservice, n.transaction_date, CASE WHEN n.flagged THEN 'raised' ELSE 'withdrawn' END AS action,
       n.txn_count, n.mean_count, n.z_score
FROM told n JOIN runs r USING (run_month) LEFT JOIN told b
  ON b.run_month = r.before AND b.orderservice IS NOT DISTINCT FROM n.orderservice AND b.transaction_date = n.transaction_date
WHERE n.flagged <> coalesce(b.flagged, false)"""

WEEKDAY_ANOMALIES = f"""WITH {EV},
daily AS (SELECT orderservice, dayofweek(transaction_date) AS weekday, transaction_date, COUNT(*) AS txn_count
          FROM ev WHERE transaction_date IS NOT NULL GROUP BY ALL),
{_scored("daily", "orderservice, weekday")}
SELECT {ANOMALY_COLS.format(k="orderservice")} FROM sc WHERE days_observed >= 10 AND {_reach(3.0)}"""

CHANNEL_PAYMENT_ANOMALIES = f"""WITH {EV},
daily AS (SELECT 'channel' AS dimension, orderservice, channel AS value, transaction_date, COUNT(*) AS txn_count
          FROM ev WHERE transaction_date IS NOT NULL GROUP BY ALL
          UNION ALL SELECT 'payment_method', orderservice, payment_method, transaction_date, COUNT(*)
          FROM ev WHERE transaction_date IS NOT NULL GROUP BY ALL),
{_scored("daily", "dimension, orderservice, value")}
SELECT {ANOMALY_COLS.format(k="dimension, orderservice, value")} FROM sc WHERE days_observed >= 10 AND {_reach(3.0)}"""

REPAIRED_ROWS = """SELECT txn_id, revision, orderservice, t AS transaction_timestamp, workshop_id, vehicle_id, service_code,
  item_description, quantity, amount, payment_method, channel, status, timezone('UTC', ingested_at) AS ingested_at,
  CAST(t AS DATE) AS transaction_date
FROM (SELECT *, try_strptime(regexp_extract(transaction_timestamp, '^\\s*([0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2})\\s*$', 1), '%d/%m/%Y %H:%M') AS t
      FROM service_txns) WHERE t IS NOT NULL"""

EXPLANATIONS = f"""WITH flagged AS ({ANOMALIES}), {EV},
long AS (SELECT orderservice, transaction_date, 'service_code' AS dimension, service_code AS value FROM ev WHERE transaction_date IS NOT NULL
         UNION ALL SELECT orderservice, transaction_date, 'workshop_id', CAST(workshop_id AS VARCHAR) FROM ev WHERE transaction_date IS NOT NULL),
total AS (SELECT orderservice, dimension, value, COUNT(*) AS total FROM long GROUP BY ALL),
day AS (SELECT orderservice, transaction_date, dimension, value, COUNT(*) AS c FROM long GROUP BY ALL),
told AS (SELECT f.orderservice, f.transaction_date, t.dimension, t.value, coalesce(d.c, 0) AS c, t.total, f.days_observed AS n, f.z_score
  FROM flagged f JOIN total t ON t.orderservice IS NOT DISTINCT FROM f.orderservice
  LEFT JOIN day d ON d.orderservice IS NOT DISTINCT FROM f.orderservice AND d.transaction_date = f.transaction_date
    AND d.dimension = t.dimension AND d.value IS NOT DISTINCT FROM t.value)
SELECT orderservice, transaction_date, dimension, value, CAST(c AS BIGINT) AS day_txns, total / n AS mean_txns, c - total / n AS excess_txns
FROM told WHERE sign(c * n - total) = sign(z_score)"""

_BILLS = f"""SELECT *, CAST(({TS}) AS DATE) AS transaction_date FROM ({LATEST_VERSIONS}) WHERE status NOT IN ('cancelled', 'reversed')"""

REPEAT_BILLING = f"""WITH b AS (SELECT * FROM ({_BILLS}) WHERE coalesce(amount, 0) >= 0 AND vehicle_id IS NOT NULL
  AND service_code IS NOT NULL AND workshop_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT a.txn_id, a.orderservice, a.vehicle_id, a.service_code, a.workshop_id, a.transaction_date, a.amount,
       COUNT(*) AS other_billings, max(o.transaction_date) AS latest_other_date
FROM b a JOIN b o ON o.vehicle_id = a.vehicle_id AND o.service_code = a.service_code AND o.workshop_id <> a.workshop_id
  AND o.transaction_date BETWEEN a.transaction_date - 30 AND a.transaction_date GROUP BY ALL"""

OVERPRICED = f"""WITH b AS (SELECT *, amount / quantity AS unit_price FROM ({LATEST_VERSIONS}) WHERE status NOT IN ('cancelled', 'reversed')
  AND service_code IS NOT NULL AND quantity >= 1 AND amount > 0 AND isfinite(amount)),
s AS (SELECT *, avg(unit_price) OVER w AS mean_price, stddev_pop(unit_price) OVER w AS std_price, COUNT(*) OVER w AS bills_observed
      FROM b WINDOW w AS (PARTITION BY service_code))
SELECT txn_id, orderservice, workshop_id, service_code, unit_price, mean_price, std_price, bills_observed,
       (unit_price - mean_price) / std_price AS z_score
FROM s WHERE bills_observed >= 10 AND std_price > 0 AND (unit_price - mean_price) / std_price >= 3"""


def _shared(table: str, key: str, ts: str, z: float = 3.0) -> str:
    return f"""WITH daily AS (
  SELECT {key}, CAST({ts} AS DATE) AS transaction_date, COUNT(*) AS txn_count FROM {table}
  WHERE {ts} IS NOT NULL GROUP BY ALL),
{_scored("daily", key)}
SELECT {ANOMALY_COLS.format(k=key)} FROM sc
WHERE days_observed >= 10 AND txn_count >= 1 AND {_reach(z)}"""


SUPPLIER_SHIPMENT_ANOMALIES = _shared("lineitem", "l_suppkey", "l_shipdate")
CUSTOMER_ORDER_ANOMALIES = _shared("orders", "o_custkey", "o_orderdate")
EVENT_TYPE_ANOMALIES = _shared("events", "event_type", "ts", z=2.0)
USER_EVENT_ANOMALIES = _shared("events", "user_id", "ts")

_SUPPLIER_DAYS = """daily AS (
  SELECT l_suppkey, CAST(l_shipdate AS DATE) AS transaction_date, COUNT(*) AS txn_count FROM lineitem
  WHERE l_shipdate IS NOT NULL GROUP BY ALL)"""

SUPPLIER_TOP_ANOMALIES = f"""WITH {_SUPPLIER_DAYS},
{_scored("daily", "l_suppkey")},
f AS (SELECT {ANOMALY_COLS.format(k="l_suppkey")} FROM sc WHERE days_observed >= 10 AND txn_count >= 1 AND {_reach(2.0)})
SELECT CAST(row_number() OVER (ORDER BY {EXTREMITY} DESC, l_suppkey ASC NULLS FIRST, transaction_date ASC) AS INTEGER)
       AS rank, * FROM f
ORDER BY rank LIMIT 1000"""

SUPPLIER_CAPPED_SERIES = f"""WITH {_SUPPLIER_DAYS},
{_scored("daily", "l_suppkey")},
a AS (SELECT * FROM sc WHERE days_observed >= 10 AND txn_count >= 1 AND {_reach(3.0)})
SELECT d.l_suppkey, d.transaction_date, d.txn_count, a.z_score, a.mean_count, a.std_count,
       a.z_score IS NOT NULL AS is_anomaly
FROM daily d LEFT JOIN a ON d.l_suppkey = a.l_suppkey AND d.transaction_date = a.transaction_date
ORDER BY d.l_suppkey ASC NULLS FIRST, d.transaction_date ASC LIMIT 5000"""

# Iterative trimming as a recursive query: each step rescores, over its unflagged
# days, only the orders that gained a flag in the previous step; an order's last
# step holds its final flags, and statistics use its final unflagged days.
TRIMMED_ANOMALIES = f"""WITH RECURSIVE {EV},
daily AS (SELECT orderservice, transaction_date, COUNT(*) AS txn_count FROM ev
          WHERE transaction_date IS NOT NULL GROUP BY ALL),
trim(step, orderservice, transaction_date, txn_count, rnd) AS (
  SELECT 0, orderservice, transaction_date, txn_count, CAST(NULL AS INTEGER) FROM daily
  UNION ALL
  SELECT step + 1, orderservice, transaction_date, txn_count, new_rnd FROM (
    SELECT *, bool_or(new_rnd IS NOT NULL AND rnd IS NULL) OVER (PARTITION BY orderservice) AS moved FROM (
      SELECT *, CASE WHEN rnd IS NULL AND n >= 10 AND txn_count >= 1 AND n * q - s * s > 0
                      AND (n * txn_count - s) * (n * txn_count - s) >= 9 * (n * q - s * s)
                     THEN step ELSE rnd END AS new_rnd
      FROM (SELECT *, SUM(CASE WHEN rnd IS NULL THEN 1 ELSE 0 END) OVER w AS n,
                      SUM(CASE WHEN rnd IS NULL THEN txn_count ELSE 0 END) OVER w AS s,
                      SUM(CASE WHEN rnd IS NULL THEN CAST(txn_count AS HUGEINT) * txn_count ELSE 0 END) OVER w AS q
            FROM trim WINDOW w AS (PARTITION BY orderservice))))
  WHERE moved),
last AS (SELECT * FROM trim QUALIFY step = max(step) OVER (PARTITION BY orderservice)),
fin AS (SELECT *, SUM(CASE WHEN rnd IS NULL THEN 1 ELSE 0 END) OVER w AS n,
               SUM(CASE WHEN rnd IS NULL THEN txn_count ELSE 0 END) OVER w AS s,
               SUM(CASE WHEN rnd IS NULL THEN CAST(txn_count AS HUGEINT) * txn_count ELSE 0 END) OVER w AS q
        FROM last WINDOW w AS (PARTITION BY orderservice))
SELECT orderservice, transaction_date, CAST(txn_count AS BIGINT) AS txn_count,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS mean_count,
       CASE WHEN n > 0 THEN sqrt(CAST(n * q - s * s AS DOUBLE)) / n END AS std_count,
       CAST(n AS BIGINT) AS days_observed,
       CASE WHEN n > 0 THEN (CASE WHEN n * q - s * s = 0 THEN 0.0
            ELSE CAST(n * txn_count - s AS DOUBLE) / sqrt(CAST(n * q - s * s AS DOUBLE)) END) END AS z_score,
       CAST(rnd AS INTEGER) AS round
FROM fin WHERE rnd IS NOT NULL"""
