"""peakwatch: peak-day early warning on hourly grid-load series, as Spark jobs.

The library turns versioned demand feeds and raw weather-station readings into
hourly, daily and seasonal tables, derives leakage-free features, backtests
alarm rules and classifiers for each summer's highest peaks, estimates
extreme-peak risk and puts a value on acting on alarms.  Every operator is a
DataFrame-in, DataFrame-out function keyed by the series columns
(``respondent``, ``zone`` by default) so one call handles many regions.
"""

DEFAULT_KEYS = ("respondent", "zone")


def _ship_by_value() -> None:
    """Send the library's own functions to Python tasks by value.

    Grouped pandas tasks then run on executors that do not have the package
    installed; numpy and pandas are all they need.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
