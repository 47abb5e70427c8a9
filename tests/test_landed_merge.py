"""Landed CSV parsing and the resend merge rules."""

from __future__ import annotations

from datetime import datetime

from meterflow.operators import merge as merge_ops
from meterflow.sources import landed


def test_landed_file_parsing(spark):
    # made-up export lines for the test: padded header, quoted date with a
    # comma, null tokens, a short line, a carriage return and an empty line
    name = "landing/KV-101/7300000000001/export_202301_00000.csv"
    header = " Date ,day of week,WeekStatus,NSM,Load.Type, Usage kWh ,CO2(tCO2),operator_comment\r"
    lines = [
        (name, 1, header),
        (name, 2, '"2023-01-02 10:00:00",Monday,Weekday,36000,Light_Load,1.5e1,NA,"a, b"\r'),
        (name, 3, "2023-01-02 10:15:00,Monday,Weekday,36900.0,N/A,-999,0.001,"),
        (name, 4, "2023-01-02 10:30:00,Monday,Weekday"),
        (name, 5, ""),
        (name, 2, '"2023-01-02 10:00:00",Monday,Weekday,36000,Light_Load,1.5e1,NA,"a, b"\r'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rows, bad, counts = landed.parse_landed(df)
    got = {r.line_no: r for r in rows.collect()}
    assert set(got) == {2, 3}
    assert got[2].date == "2023-01-02 10:00:00" and got[2].usage_kwh == 15.0 and got[2].co2_tco2 is None
    assert got[2].meter_id == 7300000000001 and got[2].nsm == 36000
    assert got[3].load_type is None and got[3].usage_kwh == -999.0 and got[3].nsm == 36900
    assert got[3].lagging_current_reactive_power_kvarh is None
    assert [r.line_no for r in bad.collect()] == [4]
    c = counts.first()
    assert (c.header_fields, c.data_lines, c.good_rows, c.quarantined) == (8, 3, 2, 1)
    names = {r.position: r.clean_name for r in landed.header_names(landed.distinct_lines(df)).collect()}
    assert names[1] == "Date" and names[6] == "Usage_kWh" and names[7] == "CO2tCO2"


def _versions(spark, rows):
    schema = ("meter_id bigint, record_datetime timestamp_ntz, load_type string, usage_kwh double, "
              "lagging_current_reactive_power_kvarh double, leading_current_reactive_power_kvarh double, "
              "co2_tco2 double, lagging_current_power_factor double, leading_current_power_factor double, "
              "source string, version_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_latest_version_rules(spark):
    t = datetime(2023, 1, 1)
    v1, v2 = datetime(2023, 1, 2), datetime(2023, 1, 3)
    rows = [
        (1, t, "A", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, "reading", v2),
        (1, t, "A", 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, "resend", v1),
        (2, t, "A", None, 0.0, 0.0, 0.0, 0.0, 0.0, "reading", v1),
        (2, t, "A", 3.0, 0.0, 0.0, 0.0, 0.0, 0.0, "reading", v1),
    ]
    got = {r.meter_id: r for r in merge_ops.latest_versions(_versions(spark, rows)).collect()}
    assert got[1].source == "resend" and got[1].usage_kwh == 2.0
    assert got[2].usage_kwh == 3.0
    again = merge_ops.latest_versions(_versions(spark, rows).unionByName(merge_ops.latest_versions(_versions(spark, rows))))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.values()))


def test_latest_versions_by_day_move_once_and_are_the_same(spark):
    day = lambda i: datetime(2023, 1, 1 + i % 4, i % 24)
    rows = [
        (i % 7, None if i % 50 == 0 else day(i), "A", float(i), 0.0, 0.0, 0.0, 0.0, 0.0, "resend" if i % 9 == 0 else "reading", day(i // 5))
        for i in range(900)
    ]
    versions = _versions(spark, rows)
    by_day = merge_ops.latest_versions_by_day(versions)
    assert by_day._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    wanted = merge_ops.latest_versions(versions).selectExpr("*", "to_date(record_datetime) AS day")
    assert sorted(map(tuple, by_day.select(*wanted.columns).collect())) == sorted(map(tuple, wanted.collect()))
