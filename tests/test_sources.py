"""Round trips of the file, database and ingest connectors in fresh temporary folders."""

import os

import pytest
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.sources import storage
from lienspark.sources.csv_files import (
    read_applicants_csv,
    read_training_csv,
    write_applicants_csv,
    write_training_csv,
)
from lienspark.sources.ingest import ingest_new_files


def write_lines(path, name, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_versioned_table_ignores_uncommitted_versions(spark, tmp_path):
    base = str(tmp_path / "table")
    storage.write_versioned(spark.range(3), base)
    os.makedirs(os.path.join(base, "v=999999999999999-partial"))
    assert storage.read_versioned(spark, base).count() == 3
    storage.write_versioned(spark.range(5), base)
    assert storage.read_versioned(spark, base).count() == 5


def test_training_export_both_forms(spark, tmp_path):
    types = "loan_seq_no string, loan_purpose string, channel string, original_ltv int, occupancy_status string, " \
            "original_dti int, original_upb int, number_of_borrowers int, first_time_homebuyer_flag string, " \
            "originate_year int, mip int, property_state string, number_of_units int, agency_name string, " \
            "original_interest_rate double, credit_score int, property_type string, serious_delinquency string"
    rows = [("L1", "P", "R", 80, "P", 30, 200000, 2, "N", 2001, 0, "CA", 1, "fannie", 6.5, 700, "SF", "Y"),
            ("L2", "C", "B", None, "S", 40, 100000, 1, "Y", 2002, 25, "TX", 2, "freddie", 7.0, 650, "CO", "N")]
    path = str(tmp_path / "export")
    write_training_csv(spark.createDataFrame(rows, types), path)
    with pytest.raises(Exception):
        write_training_csv(spark.createDataFrame(rows, types), path)
    back = sorted(read_training_csv(spark, path).collect())
    assert back[0].loan_seq_no == "L1" and back[0].original_interest_rate == "6.5"
    assert back[1].original_ltv is None and back[1].serious_delinquency == "N"
    old = str(tmp_path / "old")
    write_lines(old, "part.csv", ["P,R,80,P,30,200000,2,N,2001,0,CA,1,fannie,6.5,700,SF,Y"])
    row = read_training_csv(spark, old).first()
    assert row.loan_seq_no is None and row.loan_purpose == "P" and row.serious_delinquency == "Y"


def test_applicant_csv_keeps_values(spark, tmp_path):
    # Made-up applicants for the test, with commas, quotes, padding, accents, empty and NULL fields.
    rows = [("AP1", " Zoë ", 'O"Neil', "250,000", ""), ("AP2", None, "Ørn", "85.5", "abc ")]
    df = spark.createDataFrame(rows, "applicant_id string, first_name string, last_name string, upb string, "
                                     "credit_score string")
    path = str(tmp_path / "apps")
    write_applicants_csv(df, path)
    assert sorted(read_applicants_csv(spark, path).collect()) == sorted(df.collect())


def test_ingest_resumes_without_duplicates(spark, tmp_path):
    layout = L.FREDDIE_PERFORMANCE_COLUMNS
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))

    def deliver(name, n):
        lines = ["|".join([f"{name}-{i}"] + ["x"] * (len(layout) - 1)) for i in range(n)]
        write_lines(landing, name, lines)

    deliver("y2007.txt", 3)
    deliver("y2008.txt", 2)
    first = ingest_new_files(spark, landing, table, checkpoint, "freddie_performance")
    assert first.count() == 5
    again = ingest_new_files(spark, landing, table, checkpoint, "freddie_performance")
    assert again.count() == 5
    deliver("y2009.txt", 4)
    final = ingest_new_files(spark, landing, table, checkpoint, "freddie_performance")
    files = {r.source_file: r["count"] for r in final.groupBy("source_file").count().collect()}
    assert files == {"y2007.txt": 3, "y2008.txt": 2, "y2009.txt": 4}
    assert final.select(F.countDistinct("loan_seq_no")).first()[0] == 9
