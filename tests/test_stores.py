import tempfile

import pytest

from peakwatch.sources.outputs import OUTPUT_DIR_SETTING, read_current, read_partitioned, write_table
from peakwatch.streaming import common
from peakwatch.streaming.common import read_touched, store_batch

# All-digit station ids with leading zeros, plus one id that is not a number.
STATIONS = ["0123", "00123", "123", "W0007"]


def _store(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/readings"
    rows = [(s, z, float(i)) for i, (s, z) in enumerate(
        [(s, z) for s in STATIONS for z in ("01", "1")])]
    store_batch(spark.createDataFrame(rows, "station_id string, zone string, temp_c double"), 0, path,
                ("station_id", "zone"))
    store_batch(spark.createDataFrame([("0123", "01", 99.0)], "station_id string, zone string, temp_c double"),
                1, path, ("station_id", "zone"))
    return path


def test_partition_keys_stay_text(spark):
    df = read_partitioned(spark, _store(spark), ["station_id", "zone"])
    assert dict(df.dtypes)["station_id"] == "string"
    assert dict(df.dtypes)["zone"] == "string"
    assert dict(df.dtypes)["batch_id"] == "int"
    assert sorted({r.station_id for r in df.collect()}) == sorted(STATIONS)
    assert df.where("station_id = '0123' AND zone = '01'").count() == 2


def test_touched_rows_match_all_parts_of_the_key(spark):
    touched = spark.createDataFrame([("0123", "01"), ("123", "1"), ("0123", "01"), ("999", "01"), (None, "01")],
                                    "station_id string, zone string")
    rows = sorted((r.station_id, r.zone) for r in read_touched(spark, _store(spark), touched, ["station_id", "zone"]).collect())
    assert rows == [("0123", "01"), ("0123", "01"), ("123", "1")]


def test_a_null_key_is_found_again(spark, tmp_path):
    rows = spark.createDataFrame([("a", None, 1.0), ("a", "01", 2.0), (None, "01", 3.0)], "station_id string, zone string, temp_c double")
    common.store_batch(rows, 0, str(tmp_path / "store"), ("station_id", "zone"))
    touched = spark.createDataFrame([("a", None)], "station_id string, zone string")
    found = read_touched(spark, str(tmp_path / "store"), touched, ["station_id", "zone"]).collect()
    assert [r.temp_c for r in found] == [1.0]


def test_earlier_versions_stay_readable_and_a_stopped_write_changes_nothing(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_SETTING, str(tmp_path))
    try:
        with pytest.raises(FileNotFoundError):
            read_current(spark, "t")
        first = write_table(spark.range(3), "t")
        second = write_table(spark.range(5).selectExpr("id", "'007' AS run"), "t", ["run"])
        with pytest.raises(Exception, match="stopped"):
            write_table(spark.range(9).selectExpr("IF(id > 7, raise_error('stopped'), id) AS id"), "t")
        assert (first.count(), second.count(), read_current(spark, "t", ["run"]).count()) == (3, 5, 5)
        assert {r.run for r in read_current(spark, "t", ["run"]).collect()} == {"007"}
        for k in range(9):
            write_table(spark.range(k), "t")
        assert read_current(spark, "t").count() == 8
    finally:
        spark.conf.unset(OUTPUT_DIR_SETTING)
