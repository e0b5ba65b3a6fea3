"""Edge cases of the column functions, on small rows built here."""

from pyspark.sql import functions as F

from lienspark.functions import (
    bucket_borrowers,
    decode_prediction,
    month_key,
    normalize_freddie_borrowers,
    read_double,
    read_int,
    recode,
    replace_spaces,
    sentinels_to_null,
    sentinels_to_unknown,
    slice_text,
    uniform,
    year_from_month,
)


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_read_int_is_lenient_and_truncates(spark):
    values = ["80", "80.5", "U", "", " ", "01", " 4", "1e3", "-2.7", "250,000", "4,25", "abc ",
              "2147483647", "2147483648", "+7", ".5", None]
    got = [r[0] for r in one_column(spark, values).select(read_int("v")).collect()]
    assert got == [80, 80, None, None, None, 1, 4, 1000, -2, None, None, None,
                   2147483647, None, 7, 0, None]


def test_read_double(spark):
    got = [r[0] for r in one_column(spark, ["6.125", "6.12500", " 7 ", "x", "1e400", None])
           .select(read_double("v")).collect()]
    assert got == [6.125, 6.125, 7.0, None, None, None]


def test_month_formats(spark):
    slash = [r[0] for r in one_column(spark, ["03/2007", "13/2007", "3/2007", " 03/2007", None])
             .select(year_from_month("v", "MM/yyyy")).collect()]
    compact = [r[0] for r in one_column(spark, ["200703", "20070301", "U", "200700"])
               .select(year_from_month("v", "yyyyMM")).collect()]
    period = [r[0] for r in one_column(spark, ["03/01/2007", "200703"])
              .select(month_key("v", "MM/01/yyyy")).collect()]
    assert slash == [2007, None, None, None, None]
    assert compact == [2007, None, None, None]
    assert period == [200703, None]


def test_recode_passes_unlisted_values(spark):
    df = one_column(spark, ["T", "9", "R", "t", " T", None])
    once = df.select(recode("v", {"T": "U", "9": "U"}).alias("v"))
    twice = once.select(recode("v", {"T": "U", "9": "U"}).alias("v"))
    assert [r[0] for r in once.collect()] == ["U", "U", "R", "t", " T", None]
    assert once.collect() == twice.collect()


def test_sentinels(spark):
    df = one_column(spark, ["9", "99", "09", " 9", "999", None])
    assert [r[0] for r in df.select(sentinels_to_unknown("v")).collect()] == ["U", "U", "09", " 9", "999", None]
    df = one_column(spark, ["999", "9999", "99", "000", None])
    assert [r[0] for r in df.select(sentinels_to_null("v", ["999", "9999"])).collect()] == [None, None, "99", "000", None]


def test_borrower_codings(spark):
    fannie = [r[0] for r in one_column(spark, ["1", "2", "5", None, "x"]).select(bucket_borrowers("v")).collect()]
    freddie = [r[0] for r in one_column(spark, ["01", "02", "03", "99", None])
               .select(normalize_freddie_borrowers(sentinels_to_unknown("v"))).collect()]
    assert fannie == ["1", "2", "2", "1", "1"]
    assert freddie == ["1", "2", "03", "1", None]


def test_text_helpers(spark):
    df = one_column(spark, ["F107Q1000123", "F1", None])
    assert [tuple(r) for r in df.select(slice_text("v", 3, 2), slice_text("v", 5, 2)).collect()] == \
        [("07", "Q1"), ("", ""), (None, None)]
    spaced = one_column(spark, ["A B  C", "a\tb", None]).select(replace_spaces("v"))
    assert [r[0] for r in spaced.collect()] == ["A_B__C", "a\tb", None]


def test_decode_prediction(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (0.5,), (None,)], "p double")
    assert [r[0] for r in df.select(decode_prediction("p")).collect()] == ["DEFAULT", "NO DEFAULT", None, None]


def test_uniform_is_repeatable_and_spread(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = df.select(uniform("split", 0, "k").alias("u"))
    b = df.repartition(7).select(uniform("split", 0, "k").alias("u"))
    assert sorted(r.u for r in a.collect()) == sorted(r.u for r in b.collect())
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.02
    other = df.select(uniform("fold", 0, "k").alias("u"))
    assert a.collect() != other.collect()
