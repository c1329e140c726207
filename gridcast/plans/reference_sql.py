"""Reference SQL of the jobs whose result is fully determined by their inputs.

Each constant is a DuckDB query over the tables registered as views under
their own names (readings, scalers, drift, networks, notes, upload_lines).
They are written independently of the Spark jobs -- plain set logic,
``generate_series`` grids and ``IGNORE NULLS`` windows -- and the tests run
both and compare.  Shared steps are common table expressions built below.
"""

from __future__ import annotations

_CLEAN = """
clean AS (
  SELECT entity_id, "timestamp",
    CASE WHEN isnan(activepower) THEN NULL ELSE activepower END AS activepower,
    CASE WHEN isnan(totalpowerfactor) THEN NULL ELSE totalpowerfactor END AS totalpowerfactor,
    CASE WHEN isnan(voltaje_promedio) THEN NULL ELSE voltaje_promedio END AS voltaje_promedio,
    CASE WHEN isnan(activeenergyimport_absoluto) THEN NULL ELSE activeenergyimport_absoluto END
      AS activeenergyimport_absoluto,
    received_at
  FROM readings
)"""

_DISTINCT = """
dist AS (
  SELECT entity_id, "timestamp", activepower, totalpowerfactor, voltaje_promedio,
         activeenergyimport_absoluto, min(received_at) AS received_at
  FROM clean
  GROUP BY entity_id, "timestamp", activepower, totalpowerfactor, voltaje_promedio, activeenergyimport_absoluto
)"""

_PROFILE = """
firsts AS (
  SELECT entity_id, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
         count(*) AS dist_rows, count(DISTINCT "timestamp") AS dist_ts
  FROM dist GROUP BY entity_id
),
regular AS (
  SELECT f.entity_id, f.start_ts, f.end_ts,
         (epoch_us(f.end_ts) - epoch_us(f.start_ts)) // 600000000 + 1 AS n
  FROM firsts f
  WHERE f.dist_rows = f.dist_ts
    AND NOT EXISTS (
      SELECT 1 FROM dist d
      WHERE d.entity_id = f.entity_id
        AND (epoch_us(d."timestamp") - epoch_us(f.start_ts)) % 600000000 <> 0)
)"""

_GRID = """
steps AS (
  SELECT r.entity_id, r.n, unnest(generate_series(r.start_ts, r.end_ts, INTERVAL 10 MINUTE)) AS "timestamp"
  FROM regular r
),
grid AS (
  SELECT s.entity_id, s."timestamp", d.activepower, d.totalpowerfactor, d.voltaje_promedio,
         d.activeenergyimport_absoluto,
         CAST((epoch_us(s."timestamp") - epoch_us(r.start_ts)) // 600000000 AS BIGINT) AS idx,
         s.n, d.entity_id IS NOT NULL AS observed
  FROM steps s JOIN regular r USING (entity_id)
  LEFT JOIN dist d ON d.entity_id = s.entity_id AND d."timestamp" = s."timestamp"
)"""

_SPLIT = """
split AS (
  SELECT *, CAST(floor(0.15 * n) AS BIGINT) AS n_test, n - CAST(floor(0.15 * n) AS BIGINT) AS n_train,
         CASE WHEN idx < n - CAST(floor(0.15 * n) AS BIGINT) THEN 'train' ELSE 'test' END AS segment,
         CASE WHEN idx < n - CAST(floor(0.15 * n) AS BIGINT) THEN NULL
              ELSE idx - (n - CAST(floor(0.15 * n) AS BIGINT)) + 1 END AS step
  FROM grid
)"""


def _fill(source: str, name: str, part: str) -> str:
    """CTE ``name``: gauges of ``source`` filled linearly within ``part``."""
    cols = []
    for g in ("activepower", "totalpowerfactor", "voltaje_promedio"):
        w_prev = f"OVER (PARTITION BY {part} ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        w_next = f"OVER (PARTITION BY {part} ORDER BY idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
        cols.append(
            f"last_value({g} IGNORE NULLS) {w_prev} AS pv_{g}, "
            f"last_value(CASE WHEN {g} IS NOT NULL THEN idx END IGNORE NULLS) {w_prev} AS pi_{g}, "
            f"first_value({g} IGNORE NULLS) {w_next} AS nv_{g}, "
            f"first_value(CASE WHEN {g} IS NOT NULL THEN idx END IGNORE NULLS) {w_next} AS ni_{g}"
        )
    filled = []
    for g in ("activepower", "totalpowerfactor", "voltaje_promedio"):
        filled.append(
            f"coalesce({g}, CASE WHEN pi_{g} IS NOT NULL AND ni_{g} IS NOT NULL AND ni_{g} > pi_{g} "
            f"THEN pv_{g} + (nv_{g} - pv_{g}) * (idx - pi_{g}) / (ni_{g} - pi_{g}) END, pv_{g}, nv_{g}) AS {g}"
        )
    return f"""
{name}_w AS (SELECT *, {', '.join(cols)} FROM {source}),
{name} AS (
  SELECT * EXCLUDE (activepower, totalpowerfactor, voltaje_promedio,
    {', '.join(f'pv_{g}, pi_{g}, nv_{g}, ni_{g}' for g in ('activepower', 'totalpowerfactor', 'voltaje_promedio'))}),
    {', '.join(filled)}
  FROM {name}_w
)"""


_TARGETS = """
sc AS (
  SELECT entity_id, kind, variable, min(struct_pack(shift := shift, span := span)) AS p
  FROM scalers GROUP BY ALL
),
targets AS (
  SELECT entity_id,
    max(CASE WHEN variable = 'activepower' THEN p.shift END) AS shift_activepower,
    max(CASE WHEN variable = 'activepower' THEN p.span END) AS span_activepower,
    max(CASE WHEN variable = 'totalpowerfactor' THEN p.shift END) AS shift_totalpowerfactor,
    max(CASE WHEN variable = 'totalpowerfactor' THEN p.span END) AS span_totalpowerfactor,
    max(CASE WHEN variable = 'voltaje_promedio' THEN p.shift END) AS shift_voltaje_promedio,
    max(CASE WHEN variable = 'voltaje_promedio' THEN p.span END) AS span_voltaje_promedio
  FROM sc WHERE kind = 'target' AND variable IN ('activepower', 'totalpowerfactor', 'voltaje_promedio')
  GROUP BY entity_id HAVING count(DISTINCT variable) = 3
),
covs AS (
  SELECT entity_id,
    max(CASE WHEN variable = 'hour' THEN p.shift END) AS shift_hour,
    max(CASE WHEN variable = 'hour' THEN p.span END) AS span_hour,
    max(CASE WHEN variable = 'weekday' THEN p.shift END) AS shift_weekday,
    max(CASE WHEN variable = 'weekday' THEN p.span END) AS span_weekday,
    count(DISTINCT CASE WHEN variable IN ('hour', 'weekday') THEN variable END) AS calendar_rows
  FROM sc WHERE kind = 'covariate' GROUP BY entity_id
)"""

_STATUS = """
ids AS (
  SELECT entity_id FROM readings UNION SELECT entity_id FROM scalers
  UNION SELECT entity_id FROM networks UNION SELECT entity_id FROM drift
),
bundle AS (
  SELECT i.entity_id,
    t.entity_id IS NOT NULL AND nw.entity_id IS NOT NULL AND dr.entity_id IS NOT NULL
      AND ((nw.n_inputs = 5 AND c.calendar_rows = 2) OR (nw.n_inputs = 3 AND c.entity_id IS NULL)) AS usable,
    nw.input_len
  FROM ids i
  LEFT JOIN targets t USING (entity_id)
  LEFT JOIN networks nw USING (entity_id)
  LEFT JOIN drift dr USING (entity_id)
  LEFT JOIN covs c USING (entity_id)
),
counter_seen AS (
  SELECT entity_id, count(activeenergyimport_absoluto) AS counter_values FROM dist GROUP BY entity_id
),
status_rows AS (
  SELECT m.mode, i.entity_id,
    CASE WHEN starts_with(i.entity_id, 'SmartMeter_SM_') THEN substr(i.entity_id, 15) ELSE i.entity_id END AS block,
    CASE
      WHEN f.entity_id IS NULL THEN 'no_data'
      WHEN NOT coalesce(b.usable, false) THEN 'no_model'
      WHEN r.entity_id IS NULL THEN 'bad_timestamps'
      WHEN m.mode = 'backtest' AND (r.n < 960 OR r.n - floor(0.15 * r.n) < b.input_len) THEN 'too_short'
      WHEN m.mode = 'future' AND r.n < b.input_len THEN 'too_short'
      WHEN m.mode = 'future' AND coalesce(cs.counter_values, 0) = 0 THEN 'all_missing'
      ELSE 'ok' END AS status,
    r.n AS grid_rows
  FROM ids i CROSS JOIN (VALUES ('backtest'), ('future')) m(mode)
  LEFT JOIN firsts f USING (entity_id)
  LEFT JOIN regular r USING (entity_id)
  LEFT JOIN bundle b USING (entity_id)
  LEFT JOIN counter_seen cs USING (entity_id)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_BASE = (_CLEAN, _DISTINCT)
_GRIDDED = _BASE + (_PROFILE, _GRID)

SCAN_READINGS_SQL = _with(_CLEAN) + "SELECT * FROM clean"

DEDUPED_READINGS_SQL = _with(*_BASE) + "SELECT * FROM dist"

MEASURES_LONG_SQL = _with(*_BASE) + """
SELECT entity_id, "timestamp", v.variable, v.value FROM dist,
  (VALUES ('activepower'), ('totalpowerfactor'), ('voltaje_promedio'), ('activeenergyimport_absoluto')) v0(variable),
  LATERAL (SELECT v0.variable AS variable,
    CASE v0.variable WHEN 'activepower' THEN activepower WHEN 'totalpowerfactor' THEN totalpowerfactor
      WHEN 'voltaje_promedio' THEN voltaje_promedio ELSE activeenergyimport_absoluto END AS value) v
"""

CONFLICTING_READINGS_SQL = _with(*_BASE) + """
SELECT d.*, CAST(c.versions AS INTEGER) AS versions FROM dist d
JOIN (SELECT entity_id, "timestamp", count(*) AS versions FROM dist GROUP BY ALL HAVING count(*) >= 2) c
  USING (entity_id, "timestamp")
"""

OFF_GRID_READINGS_SQL = """
WITH ts AS (SELECT DISTINCT entity_id, "timestamp" FROM readings),
f AS (SELECT entity_id, min("timestamp") AS first_ts FROM ts GROUP BY entity_id)
SELECT entity_id, "timestamp",
  CAST(((epoch_us("timestamp") - epoch_us(first_ts)) % 600000000) // 1000000 AS INTEGER) AS offset_seconds
FROM ts JOIN f USING (entity_id)
WHERE (epoch_us("timestamp") - epoch_us(first_ts)) % 600000000 <> 0
"""

READINGS_QUALITY_SQL = _with(*_BASE) + """,
raw_distinct AS (
  SELECT entity_id, count(*) AS n FROM (SELECT DISTINCT * FROM readings) GROUP BY entity_id
),
conf AS (
  SELECT entity_id, count(*) AS conflicts FROM (
    SELECT entity_id, "timestamp" FROM dist GROUP BY ALL HAVING count(*) >= 2) GROUP BY entity_id
),
fts AS (SELECT entity_id, min("timestamp") AS first_ts FROM dist GROUP BY entity_id),
offg AS (
  SELECT entity_id, count(*) AS off_grid FROM (SELECT DISTINCT entity_id, "timestamp" FROM dist)
  JOIN fts USING (entity_id)
  WHERE (epoch_us("timestamp") - epoch_us(first_ts)) % 600000000 <> 0 GROUP BY entity_id
)
SELECT r.entity_id, count(*) AS rows, count(*) - any_value(rd.n) AS exact_repeats,
  coalesce(any_value(c.conflicts), 0) AS conflicts, coalesce(any_value(o.off_grid), 0) AS off_grid,
  count_if(activepower IS NULL OR isnan(activepower)) AS missing_activepower,
  count_if(totalpowerfactor IS NULL OR isnan(totalpowerfactor)) AS missing_totalpowerfactor,
  count_if(voltaje_promedio IS NULL OR isnan(voltaje_promedio)) AS missing_voltaje_promedio,
  count_if(activeenergyimport_absoluto IS NULL OR isnan(activeenergyimport_absoluto))
    AS missing_activeenergyimport_absoluto,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
  count_if("timestamp" < TIMESTAMP '2026-02-10 00:00:00' OR "timestamp" >= TIMESTAMP '2026-06-01 00:00:00')
    AS outside_period
FROM readings r
JOIN raw_distinct rd USING (entity_id)
LEFT JOIN conf c USING (entity_id)
LEFT JOIN offg o USING (entity_id)
GROUP BY r.entity_id
"""

REGULAR_GRID_SQL = _with(*_GRIDDED) + """
SELECT entity_id, "timestamp", activepower, totalpowerfactor, voltaje_promedio, activeenergyimport_absoluto, idx
FROM grid
"""

ORDER_SERIES_SQL = _with(*_GRIDDED) + """
SELECT entity_id, "timestamp", idx, row_number() OVER (PARTITION BY entity_id ORDER BY idx) - 1 AS seq
FROM grid WHERE observed
"""

SERIES_EXTENT_SQL = _with(*_GRIDDED) + """
SELECT entity_id, any_value(n) AS n, min("timestamp") AS start, max("timestamp") AS "end",
  count_if(observed) AS observed, max("timestamp") + INTERVAL 10 MINUTE AS forecast_start
FROM grid GROUP BY entity_id
"""

HOLDOUT_SPLIT_SQL = _with(*_GRIDDED, _SPLIT) + """
SELECT entity_id, "timestamp", activepower, totalpowerfactor, voltaje_promedio, activeenergyimport_absoluto,
  idx, segment, step FROM split
"""

SPLIT_SUMMARY_SQL = _with(*_GRIDDED, _SPLIT) + """
SELECT entity_id, any_value(n) AS n, any_value(n_train) AS n_train, any_value(n_test) AS n_test,
  max(CASE WHEN segment = 'train' THEN "timestamp" END) AS train_end,
  min(CASE WHEN segment = 'test' THEN "timestamp" END) AS test_start,
  least(144, any_value(n_test)) AS scored, any_value(n) >= 960 AS backtestable
FROM split GROUP BY entity_id
"""

FUTURE_INDEX_SQL = _with(*_GRIDDED) + """
SELECT entity_id, CAST(s AS INTEGER) AS step, end_ts + s * INTERVAL 10 MINUTE AS "timestamp"
FROM regular, range(1, 145) t(s)
"""

GAP_RUNS_SQL = _with(*_GRIDDED) + """,
miss AS (
  SELECT entity_id, "timestamp", idx - row_number() OVER (PARTITION BY entity_id ORDER BY idx) AS run
  FROM grid WHERE NOT observed
)
SELECT entity_id, min("timestamp") AS gap_start, max("timestamp") AS gap_end, count(*) AS steps
FROM miss GROUP BY entity_id, run
"""

COUNTER_RESETS_SQL = _with(*_GRIDDED) + """
SELECT entity_id, "timestamp", idx, previous, value, previous - value AS "drop" FROM (
  SELECT entity_id, "timestamp", idx, activeenergyimport_absoluto AS value,
    lag(activeenergyimport_absoluto) OVER (PARTITION BY entity_id ORDER BY idx) AS previous
  FROM grid WHERE activeenergyimport_absoluto IS NOT NULL
) WHERE value < previous
"""

INTERPOLATE_HISTORY_SQL = _with(*_GRIDDED, _fill("grid", "filled", "entity_id")) + """
SELECT entity_id, "timestamp", idx, activepower, totalpowerfactor, voltaje_promedio FROM filled
"""

INTERPOLATE_SPLIT_SQL = _with(*_GRIDDED, _SPLIT, _fill("split", "filled", "entity_id, segment")) + """
SELECT entity_id, "timestamp", idx, segment, activepower, totalpowerfactor, voltaje_promedio FROM filled
"""

HORIZON_HEAD_SQL = _with(*_GRIDDED, _SPLIT, _fill("split", "filled", "entity_id, segment")) + """
SELECT entity_id, CAST(step AS INTEGER) AS step, "timestamp", activepower, totalpowerfactor, voltaje_promedio,
  activeenergyimport_absoluto
FROM filled WHERE segment = 'test' AND step <= 144
"""


def _context(mode: str) -> str:
    cond = (
        "segment = 'train' AND idx >= n_train - 1008" if mode == "backtest" else "idx >= n - 1008"
    )
    return _with(*_GRIDDED, _SPLIT) + f"""
SELECT entity_id, "timestamp", v.variable, v.value FROM split,
  (VALUES ('activepower'), ('totalpowerfactor'), ('voltaje_promedio'), ('activeenergyimport_absoluto')) v0(variable),
  LATERAL (SELECT v0.variable AS variable,
    CASE v0.variable WHEN 'activepower' THEN activepower WHEN 'totalpowerfactor' THEN totalpowerfactor
      WHEN 'voltaje_promedio' THEN voltaje_promedio ELSE activeenergyimport_absoluto END AS value) v
WHERE {cond}
"""


CONTEXT_TAIL_FUTURE_SQL = _context("future")
CONTEXT_TAIL_BACKTEST_SQL = _context("backtest")

CALENDAR_FEATURES_SQL = _with(*_GRIDDED) + """
SELECT entity_id, "timestamp", CAST(hour("timestamp") AS INTEGER) AS hour,
  CAST(isodow("timestamp") - 1 AS INTEGER) AS weekday FROM grid
"""

SCALE_HISTORY_SQL = _with(*_GRIDDED, _fill("grid", "filled", "entity_id"), _TARGETS) + """
SELECT entity_id, "timestamp", idx,
  CASE WHEN span_activepower <> 0 THEN (activepower - shift_activepower) / span_activepower END AS activepower,
  CASE WHEN span_totalpowerfactor <> 0 THEN (totalpowerfactor - shift_totalpowerfactor) / span_totalpowerfactor END
    AS totalpowerfactor,
  CASE WHEN span_voltaje_promedio <> 0 THEN (voltaje_promedio - shift_voltaje_promedio) / span_voltaje_promedio END
    AS voltaje_promedio
FROM filled JOIN targets USING (entity_id)
"""

ATTACH_MODEL_SQL = _with(*_GRIDDED, _TARGETS) + """
SELECT g.entity_id, g."timestamp", g.idx, t.shift_activepower, t.span_activepower, t.shift_totalpowerfactor,
  t.span_totalpowerfactor, t.shift_voltaje_promedio, t.span_voltaje_promedio, d.anchor, d.slope
FROM grid g JOIN targets t USING (entity_id) JOIN drift d USING (entity_id)
"""

ATTACH_COVARIATES_SQL = _with(*_GRIDDED, _TARGETS) + """
SELECT g.entity_id, g."timestamp", c.entity_id IS NOT NULL AS uses_covariates,
  CASE WHEN c.span_hour <> 0 THEN (hour(g."timestamp") - c.shift_hour) / c.span_hour END AS hour_scaled,
  CASE WHEN c.span_weekday <> 0 THEN (isodow(g."timestamp") - 1 - c.shift_weekday) / c.span_weekday END
    AS weekday_scaled
FROM grid g LEFT JOIN covs c USING (entity_id)
"""

EXTEND_COVARIATES_SQL = _with(*_GRIDDED, _TARGETS) + """,
allts AS (
  SELECT entity_id, "timestamp", false AS future FROM grid
  UNION ALL
  SELECT entity_id, end_ts + s * INTERVAL 10 MINUTE, true FROM regular, range(1, 145) t(s)
)
SELECT a.entity_id, a."timestamp", a.future,
  CASE WHEN c.span_hour <> 0 THEN (hour(a."timestamp") - c.shift_hour) / c.span_hour END AS hour_scaled,
  CASE WHEN c.span_weekday <> 0 THEN (isodow(a."timestamp") - 1 - c.shift_weekday) / c.span_weekday END
    AS weekday_scaled
FROM allts a JOIN covs c USING (entity_id)
"""

MODEL_BUNDLE_SQL = _with(_TARGETS) + """,
ids AS (SELECT entity_id FROM scalers UNION SELECT entity_id FROM networks UNION SELECT entity_id FROM drift),
tg AS (
  SELECT entity_id,
    max(CASE WHEN variable = 'activepower' THEN p.shift END) AS shift_activepower,
    max(CASE WHEN variable = 'activepower' THEN p.span END) AS span_activepower,
    max(CASE WHEN variable = 'totalpowerfactor' THEN p.shift END) AS shift_totalpowerfactor,
    max(CASE WHEN variable = 'totalpowerfactor' THEN p.span END) AS span_totalpowerfactor,
    max(CASE WHEN variable = 'voltaje_promedio' THEN p.shift END) AS shift_voltaje_promedio,
    max(CASE WHEN variable = 'voltaje_promedio' THEN p.span END) AS span_voltaje_promedio,
    count(DISTINCT CASE WHEN variable IN ('activepower', 'totalpowerfactor', 'voltaje_promedio') THEN variable END)
      AS targets
  FROM sc WHERE kind = 'target' GROUP BY entity_id
)
SELECT i.entity_id, tg.shift_activepower, tg.span_activepower, tg.shift_totalpowerfactor, tg.span_totalpowerfactor,
  tg.shift_voltaje_promedio, tg.span_voltaje_promedio, c.entity_id IS NOT NULL AS has_covariates,
  d.anchor, d.slope, nw.input_len, nw.output_len, nw.hidden, nw.n_inputs,
  coalesce(tg.targets, 0) = 3 AND d.entity_id IS NOT NULL AND nw.entity_id IS NOT NULL AS complete
FROM ids i LEFT JOIN tg USING (entity_id) LEFT JOIN covs c USING (entity_id)
LEFT JOIN drift d USING (entity_id) LEFT JOIN networks nw USING (entity_id)
"""

MODEL_CATALOG_SQL = """
WITH ids AS (SELECT entity_id FROM scalers UNION SELECT entity_id FROM networks UNION SELECT entity_id FROM drift),
b AS (
  SELECT CASE WHEN starts_with(entity_id, 'SmartMeter_SM_') THEN substr(entity_id, 15) ELSE entity_id END AS block,
    bool_or(entity_id IN (SELECT entity_id FROM readings)) AS has_readings
  FROM ids GROUP BY 1
)
SELECT block, CAST(row_number() OVER (ORDER BY block COLLATE "binary") AS INTEGER) AS position, has_readings FROM b
"""

MODEL_RECONCILIATION_SQL = """
WITH ids AS (
  SELECT entity_id FROM readings UNION SELECT entity_id FROM scalers
  UNION SELECT entity_id FROM networks UNION SELECT entity_id FROM drift
)
SELECT entity_id,
  entity_id IN (SELECT entity_id FROM readings) AS in_readings,
  entity_id IN (SELECT entity_id FROM scalers) AS in_scalers,
  entity_id IN (SELECT entity_id FROM networks) AS in_networks,
  entity_id IN (SELECT entity_id FROM drift) AS in_drift
FROM ids
"""

METER_STATUS_SQL = _with(*_GRIDDED, _TARGETS, _STATUS) + "SELECT * FROM status_rows"

_TRAIN_FIT = """
trainfit AS (
  SELECT entity_id,
    arg_max(activeenergyimport_absoluto, idx) FILTER (WHERE activeenergyimport_absoluto IS NOT NULL) AS v_last,
    max(idx) FILTER (WHERE activeenergyimport_absoluto IS NOT NULL) AS i_last,
    arg_min(activeenergyimport_absoluto, idx) FILTER (WHERE activeenergyimport_absoluto IS NOT NULL) AS v_first,
    min(idx) FILTER (WHERE activeenergyimport_absoluto IS NOT NULL) AS i_first,
    arg_max("timestamp", idx) AS train_end
  FROM split WHERE segment = 'train' GROUP BY entity_id
)"""

DRIFT_ANCHOR_CHECK_SQL = _with(*_GRIDDED, _SPLIT, _TRAIN_FIT) + """
SELECT d.entity_id, d.anchor AS stored, t.v_last AS fitted, d.anchor - t.v_last AS difference, t.train_end
FROM drift d JOIN trainfit t USING (entity_id)
"""

FIT_DRIFT_SQL = _with(*_GRIDDED, _SPLIT, _TRAIN_FIT) + """
SELECT entity_id, v_last AS anchor,
  CASE WHEN i_last > i_first THEN (v_last - v_first) / (i_last - i_first) END AS slope
FROM trainfit
"""

FIT_SCALERS_SQL = _with(*_GRIDDED, _SPLIT) + """,
lv AS (
  SELECT entity_id, v.variable, v.x FROM split,
    (VALUES ('activepower'), ('totalpowerfactor'), ('voltaje_promedio')) v0(variable),
    LATERAL (SELECT v0.variable AS variable, CASE v0.variable WHEN 'activepower' THEN activepower
      WHEN 'totalpowerfactor' THEN totalpowerfactor ELSE voltaje_promedio END AS x) v
  WHERE segment = 'train'
)
SELECT entity_id, 'target' AS kind, variable, min(x) AS shift,
  CASE WHEN max(x) > min(x) THEN max(x) - min(x) WHEN max(x) IS NOT NULL THEN 1.0 END AS span
FROM lv GROUP BY entity_id, variable
"""

SCALER_COVERAGE_SQL = _with(*_GRIDDED, _SPLIT, _TARGETS) + """,
lv AS (
  SELECT entity_id, v.variable, v.x FROM split,
    (VALUES ('activepower'), ('totalpowerfactor'), ('voltaje_promedio')) v0(variable),
    LATERAL (SELECT v0.variable AS variable, CASE v0.variable WHEN 'activepower' THEN activepower
      WHEN 'totalpowerfactor' THEN totalpowerfactor ELSE voltaje_promedio END AS x) v
  WHERE segment = 'train'
),
tl AS (
  SELECT entity_id, 'activepower' AS variable, shift_activepower AS shift, span_activepower AS span FROM targets
  UNION ALL SELECT entity_id, 'totalpowerfactor', shift_totalpowerfactor, span_totalpowerfactor FROM targets
  UNION ALL SELECT entity_id, 'voltaje_promedio', shift_voltaje_promedio, span_voltaje_promedio FROM targets
)
SELECT tl.entity_id, tl.variable, count(lv.x) AS "values",
  count_if(lv.x IS NOT NULL AND (tl.span = 0 OR (lv.x - tl.shift) / tl.span < 0 OR (lv.x - tl.shift) / tl.span > 1))
    AS outside,
  CASE WHEN count(lv.x) > 0 THEN count_if(lv.x IS NOT NULL AND (tl.span = 0 OR (lv.x - tl.shift) / tl.span < 0
    OR (lv.x - tl.shift) / tl.span > 1)) / count(lv.x) END AS share
FROM tl JOIN regular USING (entity_id) LEFT JOIN lv USING (entity_id, variable)
GROUP BY tl.entity_id, tl.variable
"""

LAST_OBSERVED_SQL = _with(*_GRIDDED) + """
SELECT entity_id,
  max("timestamp") FILTER (WHERE activeenergyimport_absoluto IS NOT NULL) AS "timestamp",
  arg_max(activeenergyimport_absoluto, idx) FILTER (WHERE activeenergyimport_absoluto IS NOT NULL) AS value,
  any_value(n) - 1 - max(idx) FILTER (WHERE activeenergyimport_absoluto IS NOT NULL) AS steps_after
FROM grid GROUP BY entity_id
"""

DRIFT_STORED_SQL = _with(*_GRIDDED, _SPLIT, _TARGETS, _STATUS) + """
SELECT s.entity_id, CAST(s.step AS INTEGER) AS step, s."timestamp", d.anchor + d.slope * s.step AS value
FROM split s JOIN drift d USING (entity_id)
JOIN status_rows st ON st.entity_id = s.entity_id AND st.mode = 'backtest' AND st.status = 'ok'
WHERE s.segment = 'test' AND s.step <= 144
"""

DRIFT_LATEST_SQL = _with(*_GRIDDED, _TARGETS, _STATUS) + """,
lastv AS (
  SELECT entity_id,
    arg_max(activeenergyimport_absoluto, idx) FILTER (WHERE activeenergyimport_absoluto IS NOT NULL) AS last
  FROM grid GROUP BY entity_id
)
SELECT r.entity_id, CAST(s AS INTEGER) AS step, r.end_ts + s * INTERVAL 10 MINUTE AS "timestamp",
  l.last + d.slope * s AS value
FROM regular r JOIN lastv l USING (entity_id) JOIN drift d USING (entity_id)
JOIN status_rows st ON st.entity_id = r.entity_id AND st.mode = 'future' AND st.status = 'ok',
  range(1, 145) t(s)
"""

ANNOTATE_NOTES_SQL = _with(*_GRIDDED, _TARGETS, _STATUS) + """
SELECT st.entity_id, st.block, n.note FROM status_rows st LEFT JOIN notes n ON n.block = st.block
WHERE st.mode = 'backtest'
"""


def _energy_mape(fraction: float) -> str:
    split = _SPLIT.replace("0.15", repr(float(fraction))).replace("split AS", "fsplit AS")
    fit = _TRAIN_FIT.replace("FROM split", "FROM fsplit").replace("trainfit AS", "ftrain AS")
    return _with(*_GRIDDED, split, fit) + """,
pairs AS (
  SELECT s.entity_id, s.n, s.n_test, s.activeenergyimport_absoluto AS actual,
    f.v_last + CASE WHEN f.i_last > f.i_first THEN (f.v_last - f.v_first) / (f.i_last - f.i_first) END * s.step
      AS predicted
  FROM fsplit s LEFT JOIN ftrain f USING (entity_id)
  WHERE s.segment = 'test' AND s.step <= 144
),
scored AS (
  SELECT entity_id, any_value(n) AS n, any_value(n_test) AS n_test,
    count_if(actual IS NOT NULL AND abs(actual) > 1e-9) AS kept,
    count_if(actual IS NOT NULL AND abs(actual) > 1e-9 AND predicted IS NULL) AS bad,
    avg(CASE WHEN actual IS NOT NULL AND abs(actual) > 1e-9 THEN abs(actual - predicted) / abs(actual) END) AS m,
    count(actual) AS actuals
  FROM pairs GROUP BY entity_id
)
"""


ENERGY_HOLDOUT_MAPE_SQL = _energy_mape(0.15) + """
SELECT entity_id, CASE WHEN kept > 0 AND bad = 0 THEN 100 * m END AS mape, CAST(actuals AS INTEGER) AS actuals
FROM scored WHERE n >= 960
"""

ENERGY_MAPE_BY_FRACTION_SQL = " UNION ALL ".join(
    "(" + _energy_mape(f) + f"""
SELECT r.entity_id, {f!r} AS fraction, CAST(floor({f!r} * r.n) AS BIGINT) AS n_test,
  CASE WHEN floor({f!r} * r.n) >= 144 AND s.kept > 0 AND s.bad = 0 THEN 100 * s.m END AS mape
FROM regular r LEFT JOIN scored s USING (entity_id))"""
    for f in (0.05, 0.1, 0.15)
)

DAILY_COVERAGE_SQL = _with(_CLEAN) + """
SELECT entity_id, CAST("timestamp" AS DATE) AS day, count(*) AS timestamps, sum(p) AS with_power
FROM (SELECT entity_id, "timestamp", max(CASE WHEN activepower IS NOT NULL THEN 1 ELSE 0 END) AS p
      FROM clean GROUP BY ALL)
GROUP BY ALL
"""

FLEET_REPORTING_COUNTS_SQL = """
WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-02-10 00:00:00', TIMESTAMP '2026-05-31 23:50:00',
    INTERVAL 10 MINUTE)) AS slot
),
r AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp", TIMESTAMP '2026-02-10 00:00:00') AS slot, entity_id
  FROM readings
  WHERE "timestamp" >= TIMESTAMP '2026-02-10 00:00:00' AND "timestamp" < TIMESTAMP '2026-06-01 00:00:00'
)
SELECT s.slot, count(DISTINCT r.entity_id) AS meters, count(r.entity_id) AS rows
FROM slots s LEFT JOIN r USING (slot) GROUP BY s.slot
"""

LATE_READINGS_SUMMARY_SQL = """
SELECT entity_id, count(*) AS rows,
  count_if(epoch_us(received_at) - epoch_us("timestamp") > 3600000000) AS late_rows,
  CAST(trunc(max(epoch_us(received_at) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS max_delay_seconds,
  count_if(epoch_us(received_at) - epoch_us("timestamp") > 3600000000) / count(*) AS late_share
FROM readings GROUP BY entity_id
"""

LAST_OBSERVED_STREAM_SQL = """
SELECT entity_id, max("timestamp") AS "timestamp",
  max(activeenergyimport_absoluto) FILTER (WHERE "timestamp" = mx) AS value
FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY entity_id) AS mx FROM readings
  WHERE activeenergyimport_absoluto IS NOT NULL AND NOT isnan(activeenergyimport_absoluto)
) GROUP BY entity_id
"""

DISTINCT_RAW_READINGS_SQL = "SELECT DISTINCT * FROM readings"

_UPLOAD_PARSE = r"""
WITH lines AS (
  SELECT file_name, file_time, line_no, line, regexp_replace(line, '\r$', '') AS t FROM upload_lines
),
heads AS (
  SELECT file_name, list_transform(string_split(t, ','), lambda x: trim(x)) AS h FROM lines WHERE line_no = 1
),
hinfo AS (
  SELECT file_name, len(h) AS n_fields,
    list_position(h, 'entity_id') AS p_e, list_position(h, 'timestamp') AS p_t,
    list_position(h, 'activepower') AS p_a, list_position(h, 'totalpowerfactor') AS p_p,
    list_position(h, 'voltaje_promedio') AS p_v, list_position(h, 'activeenergyimport_absoluto') AS p_c,
    len(list_filter(h, lambda x: x = 'entity_id')) = 1 AND len(list_filter(h, lambda x: x = 'timestamp')) = 1
    AND len(list_filter(h, lambda x: x = 'activepower')) = 1 AND len(list_filter(h, lambda x: x = 'totalpowerfactor')) = 1
    AND len(list_filter(h, lambda x: x = 'voltaje_promedio')) = 1
    AND len(list_filter(h, lambda x: x = 'activeenergyimport_absoluto')) = 1 AS header_ok
  FROM heads
),
data AS (
  SELECT l.*, string_split(l.t, ',') AS f, hi.* EXCLUDE (file_name)
  FROM lines l LEFT JOIN hinfo hi USING (file_name)
  WHERE l.line_no > 1 AND l.t <> ''
),
vals AS (
  SELECT *, f[p_e] AS e, trim(f[p_t]) AS ts,
    trim(f[p_a]) AS a, trim(f[p_p]) AS p, trim(f[p_v]) AS v, trim(f[p_c]) AS c
  FROM data
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(replace(ts, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS tsv,
    list_bool_and([x IN ('', 'NaN', 'nan', 'NULL', 'null', 'N/A', 'NA')
      OR regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') FOR x IN [a, p, v, c]]) AS nums_ok
  FROM vals
),
parsed AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(header_ok, false) THEN 'bad_header'
      WHEN len(f) <> n_fields THEN 'field_count'
      WHEN coalesce(e, '') = '' THEN 'no_entity'
      WHEN tsv IS NULL THEN 'bad_timestamp'
      WHEN NOT nums_ok THEN 'bad_number'
    END AS reason
  FROM typed
),
good AS (
  SELECT e AS entity_id, CAST(tsv AS TIMESTAMP) AS "timestamp",
    CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(a AS DOUBLE) END
      AS activepower,
    CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(p AS DOUBLE) END
      AS totalpowerfactor,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE) END
      AS voltaje_promedio,
    CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(c AS DOUBLE) END
      AS activeenergyimport_absoluto,
    file_name, file_time, CAST(line_no AS INTEGER) AS line_no
  FROM parsed WHERE reason IS NULL
)
"""

INGEST_UPLOAD_FILES_SQL = _UPLOAD_PARSE + "SELECT * FROM good"

UPLOAD_QUARANTINE_SQL = _UPLOAD_PARSE + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

MERGE_UPLOADS_SQL = _UPLOAD_PARSE + """,
win AS (
  SELECT entity_id, "timestamp",
    arg_max(struct_pack(a := activepower, p := totalpowerfactor, v := voltaje_promedio,
      c := activeenergyimport_absoluto, ft := file_time), struct_pack(ft := file_time, fn := file_name, ln := line_no))
      AS w
  FROM good GROUP BY entity_id, "timestamp"
)
SELECT r.* FROM readings r ANTI JOIN win USING (entity_id, "timestamp")
UNION ALL
SELECT entity_id, "timestamp", w.a, w.p, w.v, w.c, w.ft FROM win
"""

READINGS_HISTORY_SQL = _UPLOAD_PARSE + """,
arrivals AS (
  SELECT entity_id, "timestamp", file_time AS valid_from, file_name, line_no,
    [activepower, totalpowerfactor, voltaje_promedio, activeenergyimport_absoluto] AS m FROM good
  UNION ALL
  SELECT entity_id, "timestamp", received_at, NULL, NULL,
    list_transform([activepower, totalpowerfactor, voltaje_promedio, activeenergyimport_absoluto],
      lambda x: CASE WHEN NOT isnan(x) THEN x END) FROM readings
),
counting AS (
  SELECT * FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY entity_id, "timestamp", valid_from
    ORDER BY file_name DESC NULLS LAST, line_no DESC NULLS LAST, m[1] DESC NULLS LAST, m[2] DESC NULLS LAST,
      m[3] DESC NULLS LAST, m[4] DESC NULLS LAST) = 1
),
versions AS (
  SELECT * FROM counting
  QUALIFY lag(m) OVER (PARTITION BY entity_id, "timestamp" ORDER BY valid_from) IS DISTINCT FROM m
)
SELECT entity_id, "timestamp", m[1] AS activepower, m[2] AS totalpowerfactor, m[3] AS voltaje_promedio,
  m[4] AS activeenergyimport_absoluto, valid_from,
  lead(valid_from) OVER (PARTITION BY entity_id, "timestamp" ORDER BY valid_from) AS valid_to
FROM versions
"""

_SLOTS = """
slots AS (
  SELECT entity_id, time_bucket(INTERVAL 10 MINUTE, "timestamp") AS slot,
    """ + ",\n    ".join(f"""(list({m} ORDER BY "timestamp" DESC, received_at DESC, {m} DESC) FILTER ({m} IS NOT NULL))[1] AS {m}""" for m in (
    "activepower", "totalpowerfactor", "voltaje_promedio", "activeenergyimport_absoluto")) + """
  FROM clean
  WHERE "timestamp" >= TIMESTAMP '2026-02-10 00:00:00' AND "timestamp" < TIMESTAMP '2026-06-01 00:00:00'
  GROUP BY ALL
)"""

CLEAN_READINGS_SQL = _with(_CLEAN, _SLOTS) + """
SELECT entity_id, slot AS "timestamp", activepower, totalpowerfactor, voltaje_promedio, activeenergyimport_absoluto FROM slots
"""

DAILY_ENERGY_SQL = _with(_CLEAN, _SLOTS) + """,
used AS (
  SELECT entity_id, lag(slot) OVER w AS since, slot AS until,
    greatest(activeenergyimport_absoluto - lag(activeenergyimport_absoluto) OVER w, 0) AS kwh
  FROM slots WHERE activeenergyimport_absoluto IS NOT NULL
  WINDOW w AS (PARTITION BY entity_id ORDER BY slot)
),
days AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-10', TIMESTAMP '2026-05-31', INTERVAL 1 DAY)) AS d)
SELECT entity_id, CAST(d AS DATE) AS day,
  sum(kwh * (epoch(least(until, d + INTERVAL 1 DAY)) - epoch(greatest(since, d))) / (epoch(until) - epoch(since))) AS energy_kwh
FROM used JOIN days ON since < d + INTERVAL 1 DAY AND until > d
GROUP BY ALL
"""

ATYPICAL_DAYS_SQL = _with(_CLEAN, _SLOTS) + """,
load AS (SELECT entity_id, slot, CAST(slot AS DATE) AS day, activepower AS power FROM slots WHERE activepower IS NOT NULL),
compared AS (
  SELECT a.entity_id, a.day, a.power, median(b.power) AS usual
  FROM load a JOIN load b ON a.entity_id = b.entity_id AND a.day <> b.day
    AND (epoch(a.slot) - epoch(b.slot)) % (7 * 86400) = 0
  GROUP BY a.entity_id, a.slot, a.day, a.power
)
SELECT entity_id, day, count(*) AS steps, avg(power) AS power, avg(usual) AS usual,
  CASE WHEN sum(abs(usual)) > 0 THEN 100 * sum(abs(power - usual)) / sum(abs(usual)) END AS deviation
FROM compared GROUP BY ALL
"""

DRIFT_SINCE_RESTART_SQL = _with(*_GRIDDED, _SPLIT) + """,
seen AS (
  SELECT entity_id, "timestamp", idx, n, activeenergyimport_absoluto AS v,
    lag(activeenergyimport_absoluto) OVER (PARTITION BY entity_id ORDER BY idx) AS before
  FROM split WHERE segment = 'train' AND activeenergyimport_absoluto IS NOT NULL
),
restarts AS (SELECT entity_id, count(*) AS restarts, max(idx) AS last_restart FROM seen WHERE v < before GROUP BY entity_id),
fit AS (
  SELECT entity_id, min("timestamp") AS run_start, arg_max(v, idx) AS anchor,
    CASE WHEN count(*) > 1 THEN (arg_max(v, idx) - arg_min(v, idx)) / (max(idx) - min(idx)) END AS slope
  FROM seen LEFT JOIN restarts USING (entity_id) WHERE idx >= coalesce(last_restart, 0) GROUP BY entity_id
),
errors AS (
  SELECT entity_id, avg(abs(s.activeenergyimport_absoluto - anchor - slope * step) / abs(s.activeenergyimport_absoluto)) AS m,
    bool_or(slope IS NULL) AS bad
  FROM split s LEFT JOIN fit USING (entity_id)
  WHERE segment = 'test' AND step <= 144 AND abs(s.activeenergyimport_absoluto) > 1e-9 GROUP BY entity_id
)
SELECT r.entity_id, coalesce(restarts, 0) AS restarts, run_start, anchor, slope,
  CASE WHEN r.n >= 960 AND NOT bad THEN 100 * m END AS mape
FROM regular r LEFT JOIN restarts USING (entity_id) LEFT JOIN fit USING (entity_id) LEFT JOIN errors USING (entity_id)
"""
