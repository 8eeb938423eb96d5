import csv
import glob

import pandas as pd
from pyspark.sql import functions as F

import bruteforce
from starload.sources.csv_lines import bind_header, csv_records
from starload.sources.files import csv_scan, csv_sink

# Landed CSV lines made up for the test: a byte-order mark, \r endings, quoted
# commas, doubled quotes, a field spanning two lines, a header-only file, a
# short users row and amounts that cannot be typed.
LINES = [
    ("landing/users/a.csv", 1, "﻿first_name,last_name,country,email\r"),
    ("landing/users/a.csv", 2, 'Ana,"Lima, Jr.",Peru,a@x\r'),
    ("landing/users/a.csv", 3, '"Bo ""B""",Sato,"Ja'),
    ("landing/users/a.csv", 4, 'pan",b@x'),
    ("landing/users/a.csv", 5, "Cy,Otieno,Kenya"),
    ("landing/users/a.csv", 6, '"  Dee  ",,Åland Islands,'),
    ("landing/users/b.csv", 1, "email,country,last_name,first_name"),
    ("landing/users/b.csv", 2, "e@x,Chile,Ruiz,Eva"),
    ("landing/users/c.csv", 1, "first_name,last_name,country,email"),
    ("landing/amounts/x.csv", 1, "order_id,amount"),
    ("landing/amounts/x.csv", 2, "1,10"),
    ("landing/amounts/x.csv", 3, "2,"),
    ("landing/amounts/x.csv", 4, "3,N/A"),
    ("landing/amounts/x.csv", 5, "4,1.5"),
    ("landing/amounts/x.csv", 6, '5,"1,234"'),
    ("landing/amounts/x.csv", 7, "6,-7"),
    ("landing/amounts/x.csv", 8, "7, 8 "),
    ("landing/amounts/x.csv", 9, "8,99999999999999999999"),
    ("landing/amounts/x.csv", 10, "1,10"),
    ("landing/amounts/x.csv", 11, "9,1,2"),
    ("landing/amounts/x.csv", 12, "x9,1"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_records_match_python_csv(spark):
    got = sorted((r.file_name, r.line_no, tuple(r.fields), r.raw) for r in csv_records(_lines(spark)).collect())
    pdf = pd.DataFrame(LINES, columns=["file_name", "line_no", "line"])
    exp = sorted((f, n, tuple(fields), raw) for f, n, fields, raw in bruteforce.parse_landed_csv(pdf, "landing/"))
    assert got == exp


def test_records_do_not_depend_on_chunk_size(spark):
    whole = sorted(tuple(r) for r in csv_records(_lines(spark)).select("file_name", "line_no", "raw").collect())
    for chunk in (1, 2, 3):
        small = csv_records(_lines(spark), chunk_lines=chunk).select("file_name", "line_no", "raw").collect()
        assert sorted(tuple(r) for r in small) == whole


def test_header_binding_by_name(spark):
    recs = csv_records(_lines(spark).where(F.col("file_name").startswith("landing/users/")))
    got = {(r.file_name, r.line_no): (r.first_name, r.last_name, r.country, r.email)
           for r in bind_header(recs, ["first_name", "last_name", "country", "email"]).collect()}
    assert got == {
        ("landing/users/a.csv", 2): ("Ana", "Lima, Jr.", "Peru", "a@x"),
        ("landing/users/a.csv", 3): ('Bo "B"', "Sato", "Ja\npan", "b@x"),
        ("landing/users/a.csv", 5): ("Cy", "Otieno", "Kenya", None),
        ("landing/users/a.csv", 6): ("  Dee  ", "", "Åland Islands", ""),
        ("landing/users/b.csv", 2): ("Eva", "Ruiz", "Chile", "e@x"),
    }


def test_amount_validation(spark, tmp_path):
    from starload.plans import user_jobs
    src = tmp_path / "src"
    _lines(spark).write.parquet(str(src / "csv_landing.parquet"))
    good = sorted(tuple(r)[1:] for r in user_jobs.csv_scan_amounts(spark, str(src)).collect())
    assert good == [(2, 1, 10), (7, 6, -7), (8, 7, 8), (10, 1, 10)]
    bad = {r.line_no: r.reason for r in user_jobs.amount_csv_rejects(spark, str(src)).collect()}
    assert bad == {3: "bad_amount", 4: "bad_amount", 5: "bad_amount", 6: "bad_amount", 9: "bad_amount",
                   11: "field_count", 12: "bad_order_id"}
    summary = user_jobs.amount_csv_summary(spark, str(src)).collect()[0]
    assert (summary.status, summary.total) == ("error", None)


def test_csv_sink_round_trip_keeps_quotes_spaces_and_unicode(spark, tmp_path):
    rows = [("Ana", "Lima, Jr.", "Perú", ""), (' Bo "B" ', "Sato", "日本", "b@x"), ("Cy", "Line\nBreak", "Kenya", "c@x")]
    df = spark.createDataFrame(rows, "first_name string, last_name string, country string, email string")
    out = str(tmp_path / "users")
    csv_sink(df, out, ["first_name", "last_name", "country", "email"])
    read = []
    for part in glob.glob(f"{out}/part-*.csv"):
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["first_name", "last_name", "country", "email"]
            read += [tuple(r) for r in reader]
    assert sorted(read) == sorted(rows)
    back = csv_scan(spark, out, df.schema)
    assert sorted(tuple("" if v is None else v for v in r) for r in back.collect()) == sorted(rows)


def test_users_json_to_csv_writes_what_it_returns_and_replaces(spark, small_dir, tmp_path):
    from starload.plans.user_jobs import USER_FIELDS, users_json_to_csv_to
    out = str(tmp_path / "users")
    for _ in range(2):
        rows = users_json_to_csv_to(spark, small_dir, out)
    expected = sorted(tuple(r[c] for c in USER_FIELDS) for r in rows.collect())
    read = []
    for part in glob.glob(f"{out}/users_csv/part-*.csv"):
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            assert next(reader) == USER_FIELDS
            read += [tuple(r) for r in reader]
    assert sorted(read) == expected
    quarantined = spark.read.parquet(f"{out}/user_quarantine")
    assert quarantined.where(" AND ".join(f"{c} IS NOT NULL" for c in USER_FIELDS)).count() == 0
