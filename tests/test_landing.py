"""File rules on pages and station files that the tests build (all contents are made up)."""

import hashlib
import json

from peakwatch.operators import demand, raw_files, versions
from peakwatch.plans import landing
from peakwatch.sources.outputs import read_current

from .conftest import data_root

TIME = "2024-07-03T20:00:00-04:00"


def entry(hour, series="D", **changes):
    return {"period": f"2024-07-01T{hour:02d}", "respondent": "R1", "subba": "Z1", "type": series, "value": "30000",
            "type-name": "Demand", **changes}


def page_file(series, number, total, data, when=TIME):
    content = json.dumps({"response": {"total": total, "data": data}})
    return f"RUN/{series}/page_{number:03d}_offset_{number:06d}.json", when, content


def write_pages(spark, folder, rows):
    frame = spark.createDataFrame(rows, "path string, retrieved_at string, content string")
    frame.write.parquet(f"{folder}/grid_page_files.parquet")
    return str(folder)


def test_page_envelope_rules(spark, tmp_path):
    folder = write_pages(spark, tmp_path, [
        page_file("good", 1, "3", [entry(1), entry(0)]), page_file("good", 2, 3, [entry(2)]), page_file("good", 3, 3, []),
        page_file("changed", 1, 2, [entry(0)]), page_file("changed", 2, 3, [entry(1)]),
        page_file("early", 1, 1, []), page_file("early", 2, 1, [entry(0)]),
        page_file("short", 1, 5, [entry(0, period="")]),
        page_file("nototal", 1, None, [entry(0)]), page_file("nolist", 1, 1, "x"),
        ("RUN/cut/page_001_offset_000000.json", TIME, '{"response": {"total": 1, "da'),
        ("RUN/null/page_001_offset_000000.json", TIME, None)])
    got = {r.series_type: r for r in landing.check_pages(spark, folder).collect()}
    assert {k: r.violation for k, r in got.items()} == {
        "good": None, "changed": "total_changed", "early": "empty_page", "short": "incomplete",
        "nototal": "bad_envelope", "nolist": "bad_envelope", "cut": "bad_envelope", "null": "bad_envelope"}
    good = got["good"]
    assert (good.page_count, good.n_rows, good.server_total) == (3, 3, 3)
    assert (good.first_period, good.last_period) == ("2024-07-01T00", "2024-07-01T02")
    assert got["short"].first_period is None and got["cut"].server_total is None


def test_one_bad_entry_refuses_its_series_only(spark, tmp_path):
    renamed = entry(1, **{"typeName": "Other"})
    del renamed["type-name"]
    folder = write_pages(spark, tmp_path, [
        page_file("D", 1, 3, [entry(0, value=None), renamed, entry(2, **{"type-name": None, "typeName": "unused"})]),
        page_file("type", 1, 2, [entry(0, "type"), entry(1, "D")]), page_file("text", 1, 2, [entry(0, "text"), "x"]),
        page_file("who", 1, 2, [entry(0, "who"), entry(1, "who", respondent=None)]),
        page_file("gap", 1, 1, [entry(0, "gap", period=None)]),
        page_file("twice", 1, 2, [entry(0, "twice"), entry(0, "twice", value="1")]),
        page_file("time", 1, 1, [entry(0, "time")], when="2024-07-03 20:00")])
    rows = sorted(landing.land_page_files(spark, folder).collect(), key=lambda r: r.period)
    assert [(r.series_type, r.value, r.series_name) for r in rows] == [("D", None, "Demand"), ("D", "30000", "Other"), ("D", "30000", None)]
    assert str(rows[0].retrieved_at_utc) == "2024-07-04 00:00:00"
    refused = read_current(spark, "refused_page_series")
    assert {r.series_type: r.reason for r in refused.collect()} == {
        "type": "wrong_series", "text": "wrong_series", "who": "mixed_respondents", "gap": "missing_period",
        "twice": "repeated_period", "time": "bad_retrieval_time"}
    landing.land_page_files(spark, folder)
    stored = landing.stored_page_rows(spark, folder)
    assert stored.count() == 3 and json.loads(stored.first().raw_row)["subba"] == "Z1"


def test_fingerprints_count_bytes(spark):
    files = spark.createDataFrame([("weather", "a", "﻿é\r\n"), ("weather", "b", "")], "feed string, path string, content string")
    got = {r.path: r for r in raw_files.file_fingerprints(files).collect()}
    content = "﻿é\r\n".encode()
    assert (got["a"].size_bytes, got["a"].sha256) == (len(content), hashlib.sha256(content).hexdigest())
    assert got["b"].size_bytes == 0


def test_new_downloads_report_changed_values_only(spark):
    keys = "respondent string, zone string, series_type string, period string, value string, run_id string, raw_row string, source_file string"
    old = spark.createDataFrame([("R1", "Z1", "D", f"2024-07-01T{h:02d}", v, "run9", "", "f") for h, v in enumerate(
        ["30000", "30001", "30002", "bad", "30004"])], keys)
    new = spark.createDataFrame([("R1", "Z1", "D", f"2024-07-01T{h:02d}", v, run, "", "g") for h, v, run in [
        (0, "30000.0", "run1"), (1, "31000", "run1"), (1, "32000", "run2"), (2, None, "run1"), (3, "30003", "run1"), (7, "30007", "run1"),
        (8, "bad", "run1")]], keys)
    updated = demand.classify_current(versions.with_newer(old, new))
    assert {r.ts_utc.hour: (r.old_mw, r.new_mw, r.change) for r in demand.value_changes(updated).collect()} == {
        1: (30001, 32000, "revised"), 2: (30002, None, "withdrawn"), 3: (None, 30003, "added"), 7: (None, 30007, "added")}
    assert {r.ts_utc.hour: r.value_mw for r in updated.where("reason is null").collect()} == {0: 30000, 1: 32000, 3: 30003, 4: 30004, 7: 30007}


def test_applying_downloads_twice_gives_the_same_rows(spark):
    folder = str(data_root() / "sf0.001")
    first = landing.apply_new_downloads(spark, folder).toPandas()
    hourly = read_current(spark, "demand_hourly").count()
    again = landing.apply_new_downloads(spark, folder).toPandas()
    order = ["zone", "series_type", "ts_utc"]
    assert len(first) and first.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    assert read_current(spark, "demand_hourly").count() == hourly
