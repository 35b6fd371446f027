"""Conversion grammars, checked value by value against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions.conversions import (
    normalize_label, to_boolean, to_decimal, to_integer, to_timestamp_utc, utc_date, utc_text,
)
from ledgerline.functions.json_text import first_scalar, scalar_elements
from ledgerline.sources.tables import read_source

WS = "".join(chr(c) for c in range(0x3000 + 1) if chr(c).isspace() and chr(c) not in "\x1c\x1d\x1e\x1f")


def py_strip(s):
    return s.strip(WS)


def py_decimal(s):
    s = py_strip(s)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
        return None
    d = Decimal(s).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 29 else None


def py_integer(s):
    s = py_strip(s)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def py_boolean(s):
    s = py_strip(s).lower()
    return {"true": True, "false": False}.get(s)


def py_timestamp(s):
    s = py_strip(s)
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?", s)
    if not m:
        return None
    day, clock, frac, zone = m.groups()
    try:
        t = dt.datetime.fromisoformat(f"{day}T{clock or '00:00:00'}")
    except ValueError:
        return None
    if frac:
        t = t.replace(microsecond=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        t = t - sign * dt.timedelta(hours=hours, minutes=minutes)
    return t


def test_conversions_match_python_on_every_odd_value(spark, tables):
    raw = read_source(spark, tables["odd"], "raw_deals")
    pairs = [("createdAt", to_timestamp_utc, py_timestamp), ("properties_closedate", to_timestamp_utc, py_timestamp),
             ("properties_amount", to_decimal, py_decimal), ("properties_hs_deal_stage_probability", to_decimal, py_decimal),
             ("properties_num_associated_contacts", to_integer, py_integer), ("archived", to_boolean, py_boolean),
             ("properties_hs_is_closed", to_boolean, py_boolean)]
    for column, spark_fn, py_fn in pairs:
        got = raw.select(F.col(column).alias("raw"), spark_fn(column).alias("typed")).distinct().collect()
        assert got
        for r in got:
            if r.raw is None:
                assert r.typed is None
                continue
            typed = r.typed.replace(tzinfo=None) if isinstance(r.typed, dt.datetime) else r.typed
            assert typed == py_fn(r.raw), (column, r.raw, r.typed)


def test_hand_made_values(spark):
    df = spark.createDataFrame([(s,) for s in [
        "4.0100E+03", " 12 ", "1.5", ".5", "5.", "n/a", "12,500.00", "$4000", "", " 7 ", "2.0", "40%",
        "2026-03-05T10:22:31.123Z", "2026-03-05 10:22:31+00:00", "2024-05-27T23:53:36-05:00", "2024-11-30",
        "1585955372822", "0000-00-00", "not set", "2026-02-30", "TRUE", "yes", "0", "False"]], "s string")
    rows = {r.s: r for r in df.select("s", to_decimal("s").alias("d"), to_integer("s").alias("i"),
                                      to_boolean("s").alias("b"), to_timestamp_utc("s").alias("t")).collect()}
    assert rows["4.0100E+03"].d == Decimal("4010") and rows[" 12 "].i == 12 and rows[" 7 "].i == 7
    assert rows["1.5"].i is None and rows["2.0"].i is None and rows[".5"].d is None and rows["5."].d is None
    assert all(rows[k].d is None for k in ["n/a", "12,500.00", "$4000", "", "40%"])
    assert rows["2024-05-27T23:53:36-05:00"].t.replace(tzinfo=None) == dt.datetime(2024, 5, 28, 4, 53, 36)
    assert rows["2024-11-30"].t.replace(tzinfo=None) == dt.datetime(2024, 11, 30)
    assert all(rows[k].t is None for k in ["1585955372822", "0000-00-00", "not set", "2026-02-30"])
    assert rows["TRUE"].b is True and rows["False"].b is False and rows["yes"].b is None and rows["0"].b is None


def test_json_scalars(spark):
    df = spark.createDataFrame([(s,) for s in ['[101]', '["a"]', '[]', '[null]', '[{"a":1}]', 'bad', None,
                                                '["1", 2, null, {"id": 3}, 2.0, true]']], "s string")
    got = {r.s: (r.f, r.e) for r in df.select("s", first_scalar("s").alias("f"), scalar_elements("s").alias("e")).collect()}
    assert got['[101]'] == ("101", ["101"]) and got['["a"]'] == ("a", ["a"])
    assert got['[]'] == (None, []) and got['[null]'] == (None, []) and got['[{"a":1}]'] == (None, [])
    assert got['bad'] == (None, None) and got[None] == (None, None)
    assert got['["1", 2, null, {"id": 3}, 2.0, true]'] == ("1", ["1", "2", "2.0"])


def test_utc_helpers_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(utc_date("t").alias("d"), utc_text("t").alias("x"), normalize_label(F.lit("  Pet Supplies\t")).alias("l")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.d == dt.date(2024, 1, 31) and r.x == "2024-01-31 23:30:00.000000" and r.l == "pet supplies"
