"""Company names against comparing all pairs; the names are made up."""

import random

import pytest
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators.names import common_names
from lienspark.plans import export
from lienspark.plans.companies import match_company_names
from lienspark.plans.export import export_rows, train_from_export
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.integrate import integrate


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_common_names_equal_comparing_all_pairs(spark):
    rng = random.Random(7)
    names = {"Río Bank": 3, "RÍO  BANK ": 3, "rio bank": 1, "...": 1, "": 2, "銀行 1": 1}
    for base in ("COPPER RIVER BANK", "Harborlight Loan Servicing, LLC", "First Tidewater", "ab cdefghij", "N" * 3 + "orth west regional savings association of the plains"):
        for _ in range(14):
            name = list(base if rng.random() < 0.5 else base.lower())
            for _ in range(rng.randrange(5)):
                at = rng.randrange(len(name))
                name[at : at + rng.randrange(2)] = rng.choice(["", "x", " ", "é", "."])
            names["".join(name)] = rng.randrange(1, 5)
    forms = {n: "".join(c for c in n.lower() if c.isalnum()) for n in names}
    company = {n: n for n in names}
    for _ in names:
        before = company.copy()
        for a in names:
            for b in names:
                if company[a] != company[b] and distance(forms[a], forms[b]) <= max(len(forms[a]), len(forms[b])) // 10:
                    company[a] = company[b] = min(company[a], company[b])
        if company == before:
            break
    best = {c: min((n for n in names if company[n] == c), key=lambda n: (-names[n], n)) for c in company.values()}
    got = common_names(spark.createDataFrame(list(names.items()), "name string, rows long")).collect()
    assert len(set(best.values())) > 5
    assert {r.name: (r.common_name, r.rows) for r in got} == {n: (best[company[n]], names[n]) for n in names}


def test_every_name_of_the_feeds_is_counted(spark, sf0001):
    got = match_company_names(spark, sf0001)
    feeds = LoanFeeds.from_tables(spark, sf0001)
    later = spark.read.parquet(f"{sf0001}/fannie_performance_update.parquet")
    named = sum(df.filter(F.col(c).isNotNull()).count() for df, c in (
        (feeds.fannie_acquisition, "seller_name"), (feeds.freddie_origination, "seller_name"), (feeds.freddie_origination, "servicer_name"),
        (feeds.fannie_performance, "servicer_name"), (later, "servicer_name")))
    assert got.agg(F.sum("rows")).first()[0] == named
    assert got.select("common_name").distinct().count() < got.count() == got.select("name").distinct().count()


def test_exports_without_loan_ids_can_be_trained_on(spark, sf0001, tmp_path):
    rows = export_rows(integrate(LoanFeeds.from_tables(spark, sf0001)))
    rows.select(*[c for c in L.EXPORT_COLUMNS if c != "loan_seq_no"]).write.csv(str(tmp_path / "old"))
    quality = train_from_export(spark, str(tmp_path / "old")).first()
    complete = rows.dropna(subset=[c for c in L.EXPORT_COLUMNS if c not in ("loan_seq_no", "originate_year")]).count()
    assert 0.15 * complete < quality.test_rows < 0.45 * complete
    assert quality.area_under_roc == pytest.approx(0.5, abs=0.5)


def test_held_out_rows_of_an_export_are_parsed_once(spark, sf0001, tmp_path, monkeypatch):
    plans, quality = [], export.model_quality
    monkeypatch.setattr(export, "model_quality", lambda df, score: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), quality(df, score))[1])
    export_rows(integrate(LoanFeeds.from_tables(spark, sf0001))).select(*L.EXPORT_COLUMNS).write.csv(str(tmp_path / "export"))
    train_from_export(spark, str(tmp_path / "export"))
    assert len(plans) == 1 and "InMemoryRelation" in plans[0]
