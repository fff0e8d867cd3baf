"""File readers on small files written by the tests (all values are made up for the tests)."""

import json
import os
import tempfile

from peakwatch.sources import pages


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _page(total, rows):
    return json.dumps({"response": {"total": total, "data": rows}})


def _row(period, camel=False):
    names = ("respondentName", "typeName", "valueUnits") if camel else ("respondent-name", "type-name", "value-units")
    return {"period": period, "respondent": "R1", names[0]: "Region 1", "subba": "Z1", "type": "D",
            names[1]: "Demand", "value": "30000", names[2]: "megawatthours"}


def test_scan_pages_lineage_and_spellings(spark):
    root = tempfile.mkdtemp(prefix="peakwatch-pages-")
    _write(root, "20240701T120000Z/D/page_001_offset_000000.json", _page("3", [_row("2024-07-01T00"), _row("2024-07-01T01", True)]))
    _write(root, "20240701T120000Z/D/page_002_offset_000002.json", _page("3", [_row("2024-07-01T02")]))
    rows = {r.period: r for r in pages.scan_json_pages(spark, f"{root}/*/*/*.json").collect()}
    assert len(rows) == 3
    r1 = rows["2024-07-01T01"]
    assert (r1.respondent_name, r1.series_name, r1.value_units) == ("Region 1", "Demand", "megawatthours")
    assert r1.source_file == "20240701T120000Z/D/page_001_offset_000000.json" and r1.source_page == 1
    assert rows["2024-07-01T02"].source_offset == 2 and rows["2024-07-01T02"].run_id == "20240701T120000Z"
    keys = list(json.loads(r1.raw_row))
    assert keys == sorted(keys)


def test_csv_extract_round_trip_with_na(spark):
    import datetime as dt

    from peakwatch.sources.outputs import OUTPUT_DIR_SETTING, extract_location, read_csv_extract, write_csv_extract

    spark.conf.set(OUTPUT_DIR_SETTING, tempfile.mkdtemp(prefix="peakwatch-out-"))
    schema = "zone string, date_local date, daily_peak_mw double, is_top5 boolean, hour_of_peak bigint"
    rows = [("Z1", dt.date(2024, 7, 1), 50000.5, True, 17), ("Z1", dt.date(2024, 7, 2), None, False, None)]
    df = spark.createDataFrame(rows, schema)
    path = write_csv_extract(df, "days", ["zone", "date_local"])
    text = "".join(open(os.path.join(path.replace("file:", ""), f)).read()
                   for f in sorted(os.listdir(path.replace("file:", ""))) if f.endswith(".csv"))
    assert "NA" in text and text.splitlines()[0] == "zone,date_local,daily_peak_mw,is_top5,hour_of_peak"
    back = read_csv_extract(spark, "days", schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert extract_location(spark, "days") == path
