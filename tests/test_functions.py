import datetime as dt

from strata.functions import epoch_ms_to_date, manufacturer_key, platform_key, serial_key


def test_event_date_truncates_toward_zero(spark):
    cases = [
        (1704067199999, dt.date(2023, 12, 31)),
        (1704067200000, dt.date(2024, 1, 1)),
        (1709164800000, dt.date(2024, 2, 29)),
        (-1, dt.date(1970, 1, 1)),
        (-999, dt.date(1970, 1, 1)),
        (-1000, dt.date(1969, 12, 31)),
        (-86400001, dt.date(1969, 12, 31)),
        (-86401000, dt.date(1969, 12, 30)),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ms bigint")
    got = [r[0] for r in df.select(epoch_ms_to_date("ms")).collect()]
    assert got == [e for _, e in cases]


def test_event_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704067200000,)], "ms bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(epoch_ms_to_date("ms")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_platform_and_serial_keys(spark):
    df = spark.createDataFrame(
        [(" Smart-TV ", " ab12 "), ("smart_tv", "AB12"), ("\tIOS ", None)], "p string, s string"
    )
    got = df.select(platform_key("p"), serial_key("s")).collect()
    assert [tuple(r) for r in got] == [("smart_tv", "AB12"), ("smart_tv", "AB12"), ("ios", None)]


def test_manufacturer_key_folds_case_space_and_accent_form(spark):
    composed = "Ésterlund"
    decomposed = "Ésterlund"
    df = spark.createDataFrame(
        [(composed,), (decomposed,), ("  éSTERLUND ",), ("Øresund",), ("Oresund",), (None,)],
        "m string",
    )
    keys = [r[0] for r in df.select(manufacturer_key("m")).collect()]
    assert keys[0] == keys[1] == keys[2] == "ésterlund"
    assert keys[3] == "øresund" and keys[4] == "oresund"
    assert keys[5] is None


def test_recommended_settings_scale_with_input():
    from strata.session import MiB, recommended_settings

    small = recommended_settings(10 * MiB)
    big = recommended_settings(100 * (1 << 40))  # 100 TiB of input
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 3 * 100 * (1 << 40) // (256 * MiB)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_settings_respects_explicit_choices(spark):
    from strata.session import apply_settings

    applied = apply_settings(spark, {"spark.sql.shuffle.partitions": "999",
                                     "spark.sql.adaptive.skewJoin.enabled": "true"})
    # The test session sets shuffle partitions explicitly, so only the other setting applies.
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_event_dates_beyond_the_calendar_are_null(spark):
    from strata.functions.dates import epoch_ms_to_date

    rows = spark.createDataFrame([(3 * 10**17,), (2**63 - 1,), (-(2**63),), (-1,), (None,)], "ms bigint")
    dates = rows.select(epoch_ms_to_date("ms").cast("string")).collect()
    assert [r[0] for r in dates] == [None, None, None, "1970-01-01", None]
