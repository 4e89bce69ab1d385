"""gridcast: keyed hourly time-series preparation and forecasting on Spark.

The library turns landed electricity load and generation readings (CSV-like
rows or XML market documents) into hourly master tables, completes and fills
the hourly grid, reshapes between long and wide layouts, builds calendar, lag
and rolling features, fits one lasso autoregression per series in parallel and
ranks countries by their green-energy surplus in each hour.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; only the per-series lasso solve runs in Python (on Arrow batches).
"""

__version__ = "0.1.0"
