import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions.timeparse import parse_instant, parse_wall_clock
from gridlens.sources import catalog, payloads


def test_parse_instant_accepts_iso_offsets_and_plain_utc(spark):
    vals = ["2026-03-02T10:15:23.412Z", "2026-03-28T12:39:56.988+01:00", "2026-03-02 10:15:23",
            "2026-02-30T10:00:00Z", "31.02.2026 25:61", "NaT", "", None, "2026-03-02T10:15:23.1234567Z"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_instant("s")).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 10, 15, 23, 412000)
    assert got[1] == dt.datetime(2026, 3, 28, 11, 39, 56, 988000)
    assert got[2] == dt.datetime(2026, 3, 2, 10, 15, 23)
    assert got[3:8] == [None] * 5
    assert got[8] == dt.datetime(2026, 3, 2, 10, 15, 23, 123456)


def test_wall_clock_drops_the_offset(spark):
    df = spark.createDataFrame([("2026-03-29T03:00:00+02:00",), ("2026-03-02 10:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_wall_clock("s")).collect()]
    assert got == [dt.datetime(2026, 3, 29, 3, 0), None]


def test_minute_payloads_skip_error_and_truncated_bodies(spark):
    schema = "request_id bigint, meter_id string, kind string, window_start timestamp, window_end timestamp, " \
             "fetched_at timestamp, http_status int, body string"
    t = dt.datetime(2026, 4, 11)
    bodies = [
        (1, "m1", "minute", t, t, t, 200, '[{"time":"2026-04-11T00:00:01.000Z","a":5,"i1":null},{"time":"x"}]'),
        (2, "m1", "minute", t, t, t, 503, '{"message":"unavailable"}'),
        (3, "m1", "minute", t, t, t, 200, '[{"time":"2026-04-11T00:01:01.000Z","a":'),
        (4, "m1", "hourly", t, t, t, 200, '[]'),
    ]
    df = spark.createDataFrame(bodies, schema)
    out = payloads.parse_minute_payloads(df).orderBy("record_index").collect()
    assert [(r.request_id, r.record_index, r.a, r.i1) for r in out] == [(1, 0, 5.0, None), (1, 1, None, None)]
    assert out[1].timestamp_utc is None
    bad = {r.http_status: r.unusable_requests for r in payloads.payload_body_report(df, "minute").collect()}
    assert bad == {503: 1, 200: 1}


def test_catalog_reads_latin1_and_quoted_names(spark):
    # A made-up catalog file: title, header, units line, then units (CRLF, Latin-1).
    text = ("Eksport enheter\r\nunit_id,Name,Energy,Cost\r\n,,kWh,NOK\r\n"
            'u1,"Kafé, Sørmo ",https://x/e1,\r\nu2,Lager,,https://x/c2\r\nu3,Ås,https://x/e3,\r\n')
    files = spark.createDataFrame([("cat.csv", bytearray(text.encode("latin-1")))], "path string, content binary")
    got = [(r.line_number, r.unit_id, r.name, r.api_endpoint)
           for r in catalog.read_unit_catalog(files).orderBy("line_number").collect()]
    assert got == [(3, "u1", "Kafé, Sørmo ", "https://x/e1"), (5, "u3", "Ås", "https://x/e3")]
    cost = catalog.read_unit_catalog(files, "Cost").collect()
    assert [(r.unit_id, r.api_endpoint) for r in cost] == [("u2", "https://x/c2")]


def test_energy_series_keeps_window_and_latest_fetch(spark):
    schema = "request_id bigint, data_href string, date_from string, date_to string, fetched_at timestamp, " \
             "http_status int, body string"
    t1, t2 = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2)
    rows = [
        (1, "h", "2026-03-02", "2026-03-03", t1,
         '[{"Start":"2026-03-02T00:00:00+01:00","Value":1.0},{"Start":"2026-03-03T00:00:00+01:00","Value":9.0}]'),
        (2, "h", "2026-03-02", "2026-03-03", t2, '[{"Start":"2026-03-02T00:00:00+01:00","Value":2.0},'
                                                 '{"Start":"bad","Value":3.0}]'),
        (3, "h", "2026-03-03", "2026-03-04", t1, '{"message":"Internal error"}'),
    ]
    df = spark.createDataFrame([(a, b, c, d, e, 200, f) for a, b, c, d, e, f in rows], schema)
    out = payloads.parse_energy_series(df).collect()
    assert [(r.start_utc, r.start_local, r.value, r.request_id) for r in out] == [
        (dt.datetime(2026, 3, 1, 23, 0), dt.datetime(2026, 3, 2, 0, 0), 2.0, 2)]
    rep = payloads.energy_body_report(df).first()
    assert (rep.skipped_bodies, rep.dropped_timestamps) == (1, 1)
