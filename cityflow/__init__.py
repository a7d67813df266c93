"""cityflow: mobility analytics for a one-city taxi platform on Spark.

The library turns raw taxi message logs, trip tracks, metered trips, weather
and a road graph into curated tables, live supply/demand measures, dispatch
outcomes, weekly KPIs, routes, fares and demand forecasts. Every operator is a
function from DataFrames to a DataFrame; jobs in ``cityflow.plans`` compose
them over a folder of Parquet tables, and ``cityflow.streaming`` runs the live
jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers run them even where it is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
