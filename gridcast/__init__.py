"""gridcast: fleet-wide smart-meter forecasting and backtesting on Spark.

Readings from many meters are put on a regular 10-minute grid, gaps are
interpolated, a chronological holdout is split off, each meter's stored
scalers, drift and recurrent network are applied, and the next 24 hours are
forecast and scored -- for every meter in one Spark job.
"""

__version__ = "0.1.0"
