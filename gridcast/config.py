"""Names and constants shared by every job.

The measure names, the meter id prefix, the 10-minute step, the 24-hour
horizon, the 15 percent holdout, the seven-day context, the near-zero
threshold of the percentage error and the confidence bands are the values the
forecasting application is defined with; results only agree when they do.
"""

from __future__ import annotations

# The three instantaneous measures (gauges), in model input order.
GAUGES = ("activepower", "totalpowerfactor", "voltaje_promedio")
# The cumulative energy counter.
COUNTER = "activeenergyimport_absoluto"
MEASURES = GAUGES + (COUNTER,)

KEY = "entity_id"
TS = "timestamp"
RECEIVED = "received_at"
READING_COLUMNS = (KEY, TS) + MEASURES + (RECEIVED,)

# Meter ids are this prefix followed by the building's short name (block).
ENTITY_PREFIX = "SmartMeter_SM_"

# Grid step: 10 minutes, in microseconds and minutes.
STEP_MINUTES = 10
STEP_MICROS = STEP_MINUTES * 60 * 1_000_000
# 144 steps of 10 minutes = 24 hours.
HORIZON = 144
# Share of each series held out for the backtest.
TEST_FRACTION = 0.15
# Seven days of history shown before a forecast.
CONTEXT_STEPS = 7 * 144
# A backtest pairs 144 forecast steps with the test segment: n_test >= 144.
MIN_BACKTEST_ROWS = 960
# Actuals at or below this magnitude are left out of the percentage error.
MAPE_EPS = 1e-9

# Confidence words for the active-power WAPE: at most 25 -> Alta,
# at most 45 -> Media, above -> Limitada, missing -> Sin dato.
CONFIDENCE_HIGH_MAX = 25.0
CONFIDENCE_MEDIUM_MAX = 45.0
LABEL_HIGH = "Alta"
LABEL_MEDIUM = "Media"
LABEL_LIMITED = "Limitada"
LABEL_NO_DATA = "Sin dato"

# Stated study period of the campus feed: [start, end).
PERIOD_START = "2026-02-10 00:00:00"
PERIOD_END = "2026-06-01 00:00:00"

# Calendar covariate names, in model input order after the gauges.
CALENDAR = ("hour", "weekday")

# Statuses of a meter in a fleet run; the first that applies wins.
STATUS_OK = "ok"
STATUS_NO_DATA = "no_data"
STATUS_NO_MODEL = "no_model"
STATUS_BAD_TIMESTAMPS = "bad_timestamps"
STATUS_TOO_SHORT = "too_short"
STATUS_ALL_MISSING = "all_missing"

MODE_BACKTEST = "backtest"
MODE_FUTURE = "future"
