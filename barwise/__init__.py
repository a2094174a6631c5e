"""barwise: Spark-native cleaning, indicators and forecasting backtests for intraday price bars.

Every operator is a ``DataFrame -> DataFrame`` transformation that works on any number of
assets at once. Jobs in :mod:`barwise.plans` read the bar tables from a folder, run one
stage of the research pipeline and return its result as a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
