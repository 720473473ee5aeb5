import pytest
from pyspark.sql import functions as F

from loanlens.plans import uploads
from loanlens.sources import csv
from loanlens.sources.tables import read_table, tables_version


def test_csv_round_trip_with_missing_tokens(spark, data_dir, tmp_path):
    app = read_table(spark, data_dir, "application_test")
    out = str(tmp_path / "test_csv")
    # write the table back as delivered: key header misnamed, missing numbers as NA
    delivered = app.withColumnRenamed("SK_ID_CURR", "tSK_ID_CURR")
    delivered.select(*[F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(c) if dict(delivered.dtypes)[c] != "string"
                       else F.col(c) for c in delivered.columns]).write.option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    back = csv.read_csv_table(spark, out, "application_test")
    assert back.columns == app.columns
    diff = back.exceptAll(app)
    assert diff.count() == 0, diff.limit(1).collect()
    assert app.exceptAll(back).count() == 0


def test_latin1_file_and_xna_kept(spark, tmp_path):
    path = tmp_path / "bureau_balance.csv"
    # made-up rows for the test, one with a Latin-1 byte
    path.write_bytes("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,0,X\n2,-1,NA\n3,-2,C\xe9\n".encode("latin-1"))
    df = csv.read_csv_table(spark, str(path), "bureau_balance")
    rows = {r.SK_ID_BUREAU: r.STATUS for r in df.collect()}
    assert rows == {1: "X", 2: None, 3: "Cé"}
    assert dict(df.dtypes)["STATUS"] == "string"


def test_each_file_is_read_by_its_own_needs(spark, tmp_path, caplog):
    # made-up rows in files of two encodings, with another order of columns, a quoted line break and a bad number
    folder = tmp_path / "bureau balance.csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,0,café\n".encode())
    (folder / "b.csv").write_bytes("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n2,0,café\n".encode("latin-1"))
    (folder / "c.csv").write_text('STATUS,SK_ID_BUREAU,MONTHS_BALANCE\n"two\nlines",3,x7\n"say ""so""",4,n/a\n')
    rows = {r.SK_ID_BUREAU: (r.STATUS, r.MONTHS_BALANCE, r.bad) for r in
            csv.read_csv_table(spark, str(folder), "bureau_balance", unreadable="bad").collect()}
    assert rows == {1: ("café", 0, []), 2: ("café", 0, []), 3: ("two\nlines", None, ["MONTHS_BALANCE"]), 4: ('say "so"', None, [])}
    assert sorted((encoding, breaks, len(files)) for files, encoding, breaks in csv.reading_plan(spark, str(folder))) == \
        [("ISO-8859-1", False, 1), ("UTF-8", False, 1), ("UTF-8", True, 1)]


def test_plain_csv_file_is_split_over_tasks(spark, tmp_path):
    path = tmp_path / "bureau_balance.csv"
    path.write_text("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n" + "".join(f"{i},{-i},C\n" for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        table = csv.read_csv_table(spark, str(path), "bureau_balance")
        assert table.select(F.spark_partition_id()).distinct().count() > 3
        assert table.agg(F.count("*"), F.sum("SK_ID_BUREAU")).first() == (50_000, sum(range(50_000)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tables_version_follows_the_files(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/a.parquet")
    spark.range(5).write.parquet(f"{tmp_path}/b.parquet")
    first = tables_version(spark, str(tmp_path), ["a", "b"])
    assert tables_version(spark, str(tmp_path), ["a", "b"]) == first
    spark.range(5).write.mode("append").parquet(f"{tmp_path}/b.parquet")
    assert tables_version(spark, str(tmp_path), ["a", "b"]) != first


def test_upload_absent_or_empty(spark, tmp_path):
    assert csv.read_upload(spark, str(tmp_path), "bureau") is None
    (tmp_path / "bureau.csv").write_text("SK_ID_CURR,SK_ID_BUREAU\n")
    assert csv.read_upload(spark, str(tmp_path), "bureau") is None
    (tmp_path / "bureau_balance.csv").write_text("")
    assert csv.read_upload(spark, str(tmp_path), "bureau_balance") is None


def test_upload_falls_back_to_parquet(spark, data_dir):
    assert csv.read_upload(spark, data_dir, "application_test").columns[0] == "SK_ID_CURR"


def test_upload_report_by_hand(spark, tmp_path):
    from loanlens.plans.uploads import ingest_csv

    # made-up uploads with texts that are awkward in CSV
    (tmp_path / "application_test.csv").write_text(
        'tSK_ID_CURR,CODE_GENDER,AMT_CREDIT,DAYS_BIRTH\n1," NA ",0.0,-5.0\n2,"a ""b"",\n\\ c",-0.0,-6\n2,NA,n/a,-6\n3,XNA,0.1,\n4,F,x7,-8\n')
    (tmp_path / "bureau_balance.csv").write_bytes("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,0,é\n".encode("latin-1"))
    rows = {(r.table, r.column_name): (r.rows, r.missing, r.distinct_values) for r in ingest_csv(spark, str(tmp_path)).collect()}
    app = {c: rows["application_test", c] for c in ("SK_ID_CURR", "CODE_GENDER", "AMT_CREDIT", "DAYS_BIRTH", "AMT_ANNUITY")}
    assert app == {"SK_ID_CURR": (5, 0, 4), "CODE_GENDER": (5, 1, 4), "AMT_CREDIT": (5, 1, 2), "DAYS_BIRTH": (5, 1, 3),
                   "AMT_ANNUITY": (5, 5, 0)}
    assert {t for t, _ in rows} == {"application_test", "bureau_balance"}


def test_upload_without_applications_fails(spark, tmp_path):
    from loanlens.plans.uploads import ingest_csv

    (tmp_path / "application_test.csv").write_text("tSK_ID_CURR\n")
    with pytest.raises(ValueError):
        ingest_csv(spark, str(tmp_path))


def test_mixed_imputation_values(spark, data_dir, con):
    from loanlens.plans.profiling import mixed_imputation_values

    got = {r.column_name: r for r in mixed_imputation_values(spark, data_dir).collect()}
    assert got["AMT_CREDIT"].method == "mean"
    mean = con.sql("SELECT avg(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) FROM application_train"
                   ).fetchall()[0][0]
    assert float(got["AMT_CREDIT"].fill_value) == pytest.approx(mean, rel=1e-12)
    mode = con.sql("SELECT NAME_INCOME_TYPE, count(*) c FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL "
                   "GROUP BY 1 ORDER BY c DESC, 1 LIMIT 1").fetchall()[0][0]
    assert got["NAME_INCOME_TYPE"].fill_value == mode and got["NAME_INCOME_TYPE"].method == "mode"
    heavy = [r for r in got.values() if r.method == "constant"]
    assert all(r.fill_value == "Unknown" and r.missing_share > 0.5 for r in heavy)


def test_column_report_counts_numbers_as_numbers(spark):
    rows = [(2**53, 0.0, "a"), (2**53 + 1, -0.0, "a"), (None, None, "b"), (None, 0.5, None)]
    report = uploads.column_report(spark.createDataFrame(rows, "id long, amount double, name string"))
    assert sorted(map(tuple, report.collect())) == [("amount", 4, 1, 2), ("id", 4, 2, 2), ("name", 4, 1, 2)]
    assert "as string" not in report._jdf.queryExecution().optimizedPlan().toString()
