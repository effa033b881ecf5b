"""Column helpers at their boundaries; the inputs are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import int32_or_null, is_int32_text, is_null_or_int32_text, utc_date


def test_strict_int32_text(spark):
    cases = [
        ("0", 0), ("-0", 0), ("007", 7), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        ("2147483648", None), ("-2147483649", None), ("+5", None), (" 5", None), ("5 ", None),
        ("92.5", None), ("no", None), ("", None), ("\\N", None), ("-", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want int")
    got = df.select("s", "want", int32_or_null("s").alias("v"), is_int32_text("s").alias("ok"),
                    is_null_or_int32_text("s").alias("ok_or_null")).collect()
    for r in got:
        assert r.v == r.want, r.s
        assert r.ok == (r.want is not None), r.s
        assert r.ok_or_null == (r.want is not None or r.s == "\\N"), r.s


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = df.select(utc_date("ts").alias("d"), F.unix_seconds("ts").alias("s")).first()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = spark.createDataFrame([(utc.s,)], "s long").select(utc_date(F.timestamp_seconds("s")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc.d == dt.date(2026, 1, 1)
    assert tokyo.d == dt.date(2026, 1, 1)


def test_broadcast_limit_follows_session_setting(spark):
    from marquee.operators.join import session_broadcast_limit

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for text, want in [("10485760", 10485760), ("10MB", 10 << 20), ("64m", 64 << 20), ("2g", 2 << 30), ("-1", 0)]:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
            assert session_broadcast_limit(spark) == want, text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_table_profile_names_types_and_counts(spark):
    from marquee.operators.profile import table_profile

    df = spark.createDataFrame(
        [(1, 2.5, "x", True, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 5))] * 3,
        "a bigint, b double, c string, d boolean, e date, f timestamp",
    )
    rows = [tuple(r) for r in table_profile(df).orderBy("ordinal").collect()]
    assert rows == [
        (1, "a", "bigint", 6, 3), (2, "b", "double", 6, 3), (3, "c", "string", 6, 3),
        (4, "d", "boolean", 6, 3), (5, "e", "date", 6, 3), (6, "f", "timestamp", 6, 3),
    ]
    counted = spark.createDataFrame([(7,)], "n_rows bigint")
    assert {r.n_rows for r in table_profile(df, counted=counted).collect()} == {7}
