"""The default rule, the defaulted set and labelling, on small rows built here."""

from lienspark.operators.harmonize import cast_columns, harmonize_fannie, harmonize_freddie, union_common
from lienspark.operators.labels import attach_labels, defaulted_loans, performance_events


def perf(spark, rows):
    return spark.createDataFrame(rows, "agency_name string, loan_seq_no string, cur_delinquency string, "
                                       "zero_balance_code string")


def test_event_rule(spark):
    rows = [("fannie", f"L{i}", d, z) for i, (d, z) in enumerate([
        ("3", None), ("03", None), ("10", None), ("R", None), (" 4", None),
        ("0", None), ("2", None), ("X", None), ("XX", None), (" ", None), (None, None),
        (None, "02"), (None, "03"), (None, "09"), (None, "15"), (None, "16"),
        ("0", "01"), ("0", "06"), ("0", "2"), ("r", None),
    ])]
    events = {r.loan_seq_no for r in performance_events(perf(spark, rows)).collect()}
    assert events == {f"L{i}" for i in (0, 1, 2, 3, 4, 11, 12, 13, 14, 15)}


def test_old_rule_omits_reperforming_sale(spark):
    df = perf(spark, [("fannie", "A", None, "16"), ("fannie", "B", None, "15")])
    old = defaulted_loans(df, codes=("02", "03", "09", "15"))
    assert {r.loan_seq_no for r in old.collect()} == {"B"}


def test_defaulted_is_distinct_per_agency(spark):
    df = perf(spark, [("fannie", "A", "3", None), ("fannie", "A", "4", None), ("fannie", "A", "0", None),
                      ("freddie", "A", "0", None)])
    got = defaulted_loans(df).collect()
    assert [(r.agency_name, r.loan_seq_no, r.serious_delinquency) for r in got] == [("fannie", "A", "Y")]


def test_attach_labels_left_and_full(spark):
    loans = spark.createDataFrame([("fannie", "A", "700"), ("fannie", "A", "700"), ("fannie", "B", "650"),
                                   ("freddie", "A", "720")],
                                  "agency_name string, loan_seq_no string, credit_score string")
    defaulted = defaulted_loans(perf(spark, [("fannie", "A", "5", None), ("fannie", "Z", "R", None)]))
    left = attach_labels(loans, defaulted).collect()
    assert sorted((r.agency_name, r.loan_seq_no, r.serious_delinquency) for r in left) == \
        [("fannie", "A", "Y"), ("fannie", "A", "Y"), ("fannie", "B", "N"), ("freddie", "A", "N")]
    full = attach_labels(loans, defaulted, how="full").collect()
    orphan = [r for r in full if not r.in_loan_feed]
    assert [(r.loan_seq_no, r.credit_score, r.serious_delinquency) for r in orphan] == [("Z", None, "Y")]
    assert len(full) == 5


def test_harmonisers(spark):
    fannie = spark.createDataFrame([("1", "02/1999"), ("2", "13/1999"), ("5", "3/2007"), (None, None)],
                                   "number_of_borrowers string, first_payment_date string")
    got = harmonize_fannie(fannie).collect()
    assert [(r.number_of_borrowers, r.originate_year, r.agency_name) for r in got] == \
        [("1", 1999, "fannie"), ("2", None, "fannie"), ("2", None, "fannie"), ("1", None, "fannie")]
    cols = "channel string, loan_purpose string, number_of_borrowers string, original_ltv string, " \
           "original_dti string, credit_score string, mip string, first_payment_date string"
    freddie = spark.createDataFrame([
        ("T", "N", "01", "99", "9", "9999", "000", "200703"),
        ("9", "P", "02", "999", "999", "720", "999", "20070301"),
        ("R", "9", "99", "80", "30", "999", "25", "200713"),
        ("C", "C", "03", None, None, None, None, None),
    ], cols)
    typed = cast_columns(harmonize_freddie(freddie)).collect()
    assert [(r.channel, r.loan_purpose, r.number_of_borrowers, r.original_ltv, r.original_dti, r.credit_score,
             r.mip, r.originate_year) for r in typed] == [
        ("U", "R", 1, 99, 9, None, None, 2007),
        ("U", "P", 2, None, None, 720, None, None),
        ("R", "U", 1, 80, 30, None, 25, None),
        ("C", "C", 3, None, None, None, None, None),
    ]
    everywhere = cast_columns(harmonize_freddie(freddie, sentinel_scope="all")).collect()
    assert (everywhere[0].original_ltv, everywhere[0].original_dti) == (None, None)


def test_union_common_keeps_left_order_and_repeats(spark):
    a = spark.createDataFrame([("1", "2", "3"), ("1", "2", "3")], "a string, b string, c string")
    b = spark.createDataFrame([("3", "1", "9")], "c string, a string, d string")
    out = union_common(a, b)
    assert out.columns == ["a", "c"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "3"), ("1", "3"), ("1", "3")]
