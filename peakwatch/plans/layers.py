"""The warehouse layers as DataFrames built from the landed tables.

``Layers`` memoises each layer's DataFrame so a plan that needs a layer
twice builds it once.  All layers stay lazy but one: the demand side of the
daily mart, which labels, features and rules all start from, is checkpointed
to the shared folder when first used, with its temperatures if those are needed too.  Temperatures are joined only where a
plan uses them, so all others never read the weather tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.operators import demand, features, marts, thresholds, versions, weather
from peakwatch.session import cut_lineage
from peakwatch.sources.tables import GridTables


class Layers:
    """Staging, mart and feature tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, keys=DEFAULT_KEYS,
                 as_of: dt.date = marts.DEFAULT_AS_OF, grid_runs: DataFrame | None = None,
                 grid_landed: DataFrame | None = None, reading_store: DataFrame | None = None):
        self.spark = spark
        self.tables = GridTables(spark, data_dir)
        self.keys = tuple(keys)
        self.as_of = as_of
        self._grid_runs = grid_runs
        self._grid_landed = grid_landed
        self._reading_store = reading_store

    # landed tables -------------------------------------------------------
    @property
    def grid_runs(self) -> DataFrame:
        return self._grid_runs if self._grid_runs is not None else self.tables.grid_runs

    @property
    def grid_landed(self) -> DataFrame:
        return self._grid_landed if self._grid_landed is not None else self.tables.grid_landed

    # demand staging --------------------------------------------------------
    @cached_property
    def current_versions(self) -> DataFrame:
        return versions.latest_version(self.grid_landed, self.grid_runs, self.keys)

    def classified_values(self, *columns: str) -> DataFrame:
        """Classified current versions with no landed columns but the value and ``columns``, as wide rows are costly to sort and shuffle."""
        return demand.classify_current(versions.latest_version(self.grid_landed, self.grid_runs, self.keys, ("value", *columns)))

    @cached_property
    def demand_values(self) -> DataFrame:
        """The valid long series without its lineage."""
        return self.classified_values().where(F.col("reason").isNull()).select(*self.keys, "series_type", "ts_utc", "value_mw")

    @cached_property
    def classified_demand(self) -> DataFrame:
        return demand.classify_current(self.current_versions)

    @cached_property
    def demand_quarantine(self) -> DataFrame:
        return demand.quarantine_rows(self.classified_demand, self.keys)

    @cached_property
    def demand_long(self) -> DataFrame:
        return demand.valid_rows(self.classified_demand, self.keys)

    @cached_property
    def demand_hourly(self) -> DataFrame:
        return demand.hourly_demand(self.demand_values, self.keys)

    # weather staging -------------------------------------------------------
    @cached_property
    def classified_readings(self) -> DataFrame:
        return weather.classify_readings(self.tables.weather_readings, self.tables.weather_stations)

    @cached_property
    def loaded_weather_runs(self) -> DataFrame:
        return weather.loaded_weather_runs(self.tables.weather_runs, self.keys)

    @cached_property
    def loaded_readings(self) -> DataFrame:
        return weather.loaded_readings(self.classified_readings, self.loaded_weather_runs, self.keys)

    @cached_property
    def reading_store(self) -> DataFrame:
        if self._reading_store is not None:
            return self._reading_store
        return weather.reading_store(self.loaded_readings)

    @cached_property
    def station_hourly(self) -> DataFrame:
        return weather.nearest_hour(self.reading_store)

    @cached_property
    def weather_hourly(self) -> DataFrame:
        return weather.weighted_composite(self.station_hourly, self.tables.weather_stations, self.keys)

    # marts -----------------------------------------------------------------
    @cached_property
    def hourly(self) -> DataFrame:
        """The hourly mart, left lazy so that plans without temperatures never read the weather tables."""
        return marts.hourly_mart(self.demand_hourly, self.weather_hourly, self.keys)

    @cached_property
    def daily(self) -> DataFrame:
        """The daily mart with its temperatures."""
        return marts.daily_mart(self.hourly, self.keys)

    @cached_property
    def stored_daily(self) -> DataFrame:
        """The daily mart with its temperatures, materialised."""
        return cut_lineage(self.daily)

    @cached_property
    def daily_demand(self) -> DataFrame:
        """The daily mart without temperatures, materialised; taken from the stored whole one where a plan has that."""
        if "stored_daily" in self.__dict__:
            return self.stored_daily.drop("temp_max_c", "temp_mean_c")
        return cut_lineage(self.daily.drop("temp_max_c", "temp_mean_c"))

    @cached_property
    def labels(self) -> DataFrame:
        return marts.summer_labels(self.daily_demand, self.keys, self.as_of)

    @cached_property
    def features(self) -> DataFrame:
        return features.asof_features(self.daily, self.keys)

    @cached_property
    def labelled(self) -> DataFrame:
        """Labelled days with all features; features and labels start from one stored daily mart."""
        known = features.asof_features(self.stored_daily, self.keys)
        return features.labelled_days(known, self.labels, self.keys)

    @cached_property
    def labelled_demand(self) -> DataFrame:
        """Labelled days without the temperature feature, for rules that don't use it."""
        days = self.daily_demand.withColumn("temp_max_c", F.lit(None).cast("double"))
        known = features.asof_features(days, self.keys).drop("temp_fc_max")
        return features.labelled_days(known, self.labels, self.keys)

    @cached_property
    def floors(self) -> DataFrame:
        return thresholds.forecast_floor(self.labelled_demand, self.keys)
