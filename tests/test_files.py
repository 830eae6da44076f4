"""Report pipelines over small delimited files, byte for byte, and their edge cases.

All sample rows below are made up for these tests.
"""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline.functions.labels import classify_by_content
from tallyline.functions.parsing import parse_int_or_default
from tallyline.operators.joins import audit_join_keys
from tallyline.operators.relational import sum_by
from tallyline.plans import files
from tallyline.plans.common import VIOLENT, series_side, unemployment_side
from tallyline.sources.text import project_fields, scan_lines, split_fields
from tallyline.sources.writers import write_report

VIOLENT_CSV = "year,value,target\n2021,3.1,\n2022,3.0,\n2023,2.7,\n2024,,\n2025,,2.5\n"
NON_VIOLENT_CSV = "year,value,target\n2021,21.0,\n2022,20.4,\n2023,19.8,\n2024,,\n2025,,18.0\n"
POVERTY_CSV = "year,value,target\n2020,11.5%,\n2021,11.0%,\n2022,10.6%,\n2025,,9.0%\n"
INDICATOR_LINES = [
    "period,population,income,unemployment_rate,workforce_share,enrollment,tax,debt",
    'Calendar Year-2020,"990,000","$50,100.00 ",8.00%,1.60%,"150,200",,',
    'Calendar Year-2021,"998,000","$51,250.00 ",3.90%,1.50%,"151,000",,',
    'Calendar Year-2022,"1,004,000","$52,700.00 ",3.50%,1.50%,"152,300",,',
    'Calendar Year-2023,"1,011,000","$54,020.00 ",3.60%,1.40%,"153,900",,',
    'Fiscal Year-2021,,,,,,"$3,100 ",$450 ',
    'Fiscal Year-2022,,,,,,"$3,240 ","$1,020 "',
]
NAMES_CSV = (
    "year,c1,ethnicity,name\n2021,x,HISPANIC,INES\n2021,x,HISPANIC,INES\n2022,x,HISPANIC,Ines\n"
    "2022,x,HISPANIC,IZAN\n2022,x,hispanic,IZAN\n2021,x,WHITE NON HISPANIC,INES\n"
    "2021,x,WHITE NON HISPANIC,Otto\n2023,x,WHITE NON HISPANIC,Otto\n"
)
PRODUCTS_CSV = (
    "c0,c1,c2,family,c4,class_name\nx,x,x,Live animals,x,Reptiles\nx,x,x,Live animals,x,Reptiles\n"
    'x,"a, b",x,Live animals,x,Amphibians\nx,x,x,Live Animals,x,Reptiles\nx,x,x,Hand tools,x,Saws\n'
)
INCIDENTS_CSV = (
    "c0,year,c2,c3,c4,c5,c6,c7,incidents\nx,2021,x,x,x,x,x,x,2\nx,2021,x,x,x,x,x,x,007\n"
    "x,2021,x,x,x,x,x,x, 5\nx,2022,x,x,x,x,x,x,+4\nx,2022,x,x,x,x,x,x,-3\nx,2023,x,x,x,x,x,x,n/a\n"
    "x,2024,x,x,x,x,x,x,0\n"
)


@pytest.fixture(scope="module")
def inputs():
    d = tempfile.mkdtemp(prefix="file-inputs-")
    def put(name, text, newline="\n"):
        with open(os.path.join(d, name), "w", newline="") as fh:
            fh.write(text.replace("\n", newline))
        return os.path.join(d, name)
    paths = {
        "violent": put("violent.csv", VIOLENT_CSV),
        "non_violent": put("non_violent.csv", NON_VIOLENT_CSV),
        "poverty": put("poverty.csv", POVERTY_CSV),
        "indicators": put("indicators.csv", "\n".join(INDICATOR_LINES) + "\n", "\r\n"),
        "indicators_semicolon": put(
            "indicators_semicolon.csv",
            "\n".join(";".join(fields) for fields in csv.reader(INDICATOR_LINES)) + "\n",
        ),
        "names": put("names.csv", NAMES_CSV),
        "products": put("products.csv", PRODUCTS_CSV),
        "incidents": put("incidents.csv", INCIDENTS_CSV),
    }
    return paths


def _report(df, keys, value):
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    write_report(df, keys, value, out, single_file=True)
    return "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))


def test_name_frequency_report_bytes(spark, inputs):
    df = files.name_frequency_from_file(spark, inputs["names"])
    assert _report(df, ["first_name"], F.col("n").cast("string")) == "INES\t2\nIZAN\t1\nInes\t1\n"


def test_class_count_report_bytes(spark, inputs):
    df = files.class_counts_from_file(spark, inputs["products"])
    assert _report(df, ["class_name"], F.col("n").cast("string")) == "Amphibians\t1\nReptiles\t2\n"


def test_violent_unemployment_report_bytes(spark, inputs):
    df = files.violent_unemployment_from_files(spark, inputs["violent"], inputs["indicators"], ["2021", "2022", "2023"])
    assert _report(df, ["year"], files.FILE_REPORT_TEXT["violent_unemployment"]()) == (
        "2021\tViolent crimes rate: 3.1% Unemployment rate: 3.90%\n"
        "2022\tViolent crimes rate: 3.0% Unemployment rate: 3.50%\n"
        "2023\tViolent crimes rate: 2.7% Unemployment rate: 3.60%\n"
    )
    assert sorted(df.collect())[0]["violent_rate"] == "3.1"


def test_crime_unemployment_report_bytes(spark, inputs):
    df = files.crime_unemployment_from_files(
        spark, inputs["violent"], inputs["non_violent"], inputs["indicators"], ["2021", "2022", "2023"]
    )
    assert _report(df, ["year"], files.FILE_REPORT_TEXT["crime_unemployment"]()) == (
        "2021\tUnemployment rate: 3.90% Non violent crimes rate: 21.0% Violent crimes rate: 3.1%\n"
        "2022\tUnemployment rate: 3.50% Non violent crimes rate: 20.4% Violent crimes rate: 3.0%\n"
        "2023\tUnemployment rate: 3.60% Non violent crimes rate: 19.8% Violent crimes rate: 2.7%\n"
    )


def test_crime_poverty_report_bytes(spark, inputs):
    years = ["2019", "2020", "2021", "2022", "2023"]
    df = files.crime_poverty_from_files(spark, inputs["violent"], inputs["poverty"], years)
    assert _report(df, ["year"], files.FILE_REPORT_TEXT["crime_poverty"]()) == (
        "2020\tnull 11.5%\n2021\t3.1 11.0%\n2022\t3.0 10.6%\n2023\t2.7 null\n"
    )
    # Row order and partitioning do not change the report.
    shuffled = files.crime_poverty_from_files(spark, inputs["violent"], inputs["poverty"], years[::-1]).repartition(5)
    assert _report(shuffled, ["year"], files.FILE_REPORT_TEXT["crime_poverty"]()) == _report(
        df, ["year"], files.FILE_REPORT_TEXT["crime_poverty"]()
    )
    only_two = files.crime_poverty_from_files(spark, inputs["violent"], inputs["poverty"], ["2019", "2020"])
    assert [tuple(r) for r in only_two.collect()] == [("2020", None, "11.5%")]


def test_incidents_births_report_bytes(spark, inputs):
    df = files.incidents_births_from_files(spark, inputs["incidents"], inputs["names"])
    assert _report(df, ["year"], files.FILE_REPORT_TEXT["incidents_births"]()) == (
        "2021\t9 WHITE NON HISPANIC\n2022\t4 null\n2023\tnull WHITE NON HISPANIC\n"
    )
    assert {r["year"]: r["name_rows"] for r in df.collect()} == {"2021": 2, "2022": None, "2023": 1}


def test_quoted_commas_shift_positional_tokens(spark, inputs):
    lines = split_fields(scan_lines(spark, inputs["indicators"]), "value", ",", 1, "keep")
    cal_2021 = lines.where(F.col("value").startswith("Calendar Year-2021"))
    assert cal_2021.select(F.get("fields", 6)).first()[0] == "1.50%"
    ind = files.read_indicators_file(spark, inputs["indicators"])
    assert ind.where(F.col("period") == "Calendar Year-2021").first()["unemployment_rate"] == "3.90%"


def test_both_indicator_dialects_read_the_same(spark, inputs):
    a = files.read_indicators_file(spark, inputs["indicators"]).collect()
    b = files.read_indicators_file(spark, inputs["indicators_semicolon"], ";").collect()
    assert sorted(a) == sorted(b)


def test_strict_join_raises_and_audit_names_the_key(spark, inputs):
    years = ["2020", "2021", "2022", "2023"]
    with pytest.raises(Exception, match="exactly one row"):
        files.violent_unemployment_from_files(spark, inputs["violent"], inputs["indicators"], years).collect()
    series = files.read_series_file(spark, inputs["violent"], VIOLENT)
    ind = files.read_indicators_file(spark, inputs["indicators"])
    audit = audit_join_keys(
        {"violent": series_side(series, VIOLENT, years, "v"), "unemployment": unemployment_side(ind, years)},
        ["area", "year"],
    )
    bad = [(r["year"], r["source"], r["status"]) for r in audit.where(F.col("status") != "ok").collect()]
    assert bad == [("2020", "violent", "missing")]
    loose = files.violent_unemployment_from_files(spark, inputs["violent"], inputs["indicators"], years, strict="drop")
    assert loose.count() == 3


def test_strict_join_flags_duplicates(spark, inputs):
    d = tempfile.mkdtemp(prefix="dup-")
    path = os.path.join(d, "violent.csv")
    with open(path, "w") as fh:
        fh.write(VIOLENT_CSV + "2021,3.1,\n")
    with pytest.raises(Exception, match="exactly one row"):
        files.violent_unemployment_from_files(spark, path, inputs["indicators"], ["2021", "2022", "2023"]).collect()
    series = files.read_series_file(spark, path, VIOLENT)
    ind = files.read_indicators_file(spark, inputs["indicators"])
    audit = audit_join_keys(
        {"violent": series_side(series, VIOLENT, ["2021"], "v"), "unemployment": unemployment_side(ind, ["2021"])},
        ["area", "year"],
    )
    assert [(r["source"], r["status"]) for r in audit.where(F.col("status") != "ok").collect()] == [("violent", "duplicate")]


def test_short_rows(spark):
    d = tempfile.mkdtemp(prefix="short-")
    path = os.path.join(d, "lines.txt")
    with open(path, "w") as fh:
        fh.write("a,b,c\nd,,\ne\n\n")
    lines = scan_lines(spark, path)
    with pytest.raises(Exception, match="fewer than 3"):
        split_fields(lines, "value", ",", 3, "fail").collect()
    assert split_fields(lines, "value", ",", 3, "drop").count() == 2
    kept = split_fields(lines, "value", ",", 3, "keep")
    assert kept.count() == 4
    picked = project_fields(kept, {"first": 0, "third": 2}).collect()
    assert sorted((r["first"], r["third"]) for r in picked) == sorted([("a", "c"), ("d", ""), ("e", None), ("", None)])


def test_null_name_is_written_as_empty_key(spark):
    d = tempfile.mkdtemp(prefix="nullname-")
    path = os.path.join(d, "names.csv")
    with open(path, "w") as fh:
        fh.write("year,c1,ethnicity,name\n2021,x,HISPANIC,\n")
    df = files.name_frequency_from_file(spark, path)
    assert _report(df, ["first_name"], F.col("n").cast("string")) == "\t1\n"


def test_integer_parsing_defaults(spark):
    # Made-up count texts covering the accepted and rejected forms.
    texts = ["007", "+4", "-3", "5.0", "n/a", "2147483648", " 5", "", None, "5\n", "٥"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_or_default("t", 0)).collect()]
    assert got == [7, 4, -3, 0, 0, 0, 0, 0, 0, 0, 0]


def test_sums_do_not_wrap(spark):
    df = spark.createDataFrame([("k", 2147483647), ("k", 2147483647)], "k string, v int")
    assert sum_by(df, "k", "v").first()["total"] == 4294967294


def test_classification_is_first_match_and_case_sensitive(spark):
    df = spark.createDataFrame([("Non violent crimes",), ("Violent crimes",), ("",)], "label string")
    rules = [("Violent crimes", "violent"), ("Non violent crimes", "non_violent")]
    got = [r[0] for r in df.select(classify_by_content("label", rules, "other")).collect()]
    assert got == ["non_violent", "violent", "other"]


def test_report_text_is_unchanged(spark):
    # Made-up values with a quote, empty text and a trailing space.
    df = spark.createDataFrame([("1", 'a"b'), ("2", ""), ("3", "x ")], "k string, v string")
    assert _report(df, ["k"], F.col("v")) == '1\ta"b\n2\t\n3\tx \n'


def test_report_refuses_existing_path(spark):
    out = tempfile.mkdtemp(prefix="exists-")
    marker = os.path.join(out, "keep.txt")
    with open(marker, "w") as fh:
        fh.write("keep")
    df = spark.createDataFrame([("1", "a")], "k string, v string")
    with pytest.raises(Exception):
        write_report(df, ["k"], F.col("v"), out)
    assert open(marker).read() == "keep"


def test_header_only_inputs_give_empty_results(spark):
    d = tempfile.mkdtemp(prefix="empty-")
    names = os.path.join(d, "names.csv")
    with open(names, "w") as fh:
        fh.write("year,c1,ethnicity,name\n")
    df = files.name_frequency_from_file(spark, names)
    assert df.count() == 0 and df.columns == ["first_name", "n"]


def test_scan_sources_reads_each_input_with_its_own_shape(spark, inputs):
    from tallyline.sources.tables import scan_csv, scan_sources

    series = files.SERIES_FILE
    got = scan_sources(
        spark,
        {
            "violent": (inputs["violent"], series, {"fmt": "csv"}, lambda df: df.where(F.col("value").isNotNull())),
            "poverty": (inputs["poverty"], series, {"fmt": "csv"}, None),
            "indicators": (inputs["indicators_semicolon"], files.INDICATORS_FILE, {"fmt": "csv", "sep": ";"}, None),
        },
    )
    assert got["violent"].count() == 3
    assert got["poverty"].count() == 4
    assert got["indicators"].where(F.col("period") == "Fiscal Year-2021").first()["debt"] == "$450 "
    assert scan_csv(spark, inputs["names"], files.NAMES_FILE).count() == 8
