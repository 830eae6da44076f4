"""The command line writes reports and job outputs."""

from __future__ import annotations

import glob
import os
import tempfile

from tallyline.cli import main


def test_report_and_run(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    assert main(["report", "crime_poverty", "--tables", small_dir, "--out", out]) == 0
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/part-*")))
    lines = text.splitlines()
    assert lines and all(len(line.split("\t")) == 3 for line in lines)
    assert lines == sorted(lines, key=lambda x: tuple(x.split("\t")[:2]))
    job_out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["run", "top_names_by_year_ethnicity", "--tables", small_dir, "--out", job_out, "--param", "k=3"]) == 0
    assert spark.read.parquet(job_out).agg({"rank_no": "max"}).first()[0] == 3


def test_load_replaces_output(spark, small_dir):
    d = tempfile.mkdtemp(prefix="cli-load-")
    args = ["load", "name_counts", "--tables", small_dir, "--out", f"{d}/names", "--quarantine", f"{d}/bad"]
    assert main(args) == 0
    first = spark.read.parquet(f"{d}/names").count()
    assert main(args) == 0
    assert spark.read.parquet(f"{d}/names").count() == first
    total = spark.read.parquet(f"{small_dir}/name_counts.parquet").count()
    bad = spark.read.parquet(f"{d}/bad").count()
    distinct_valid = first
    repeats = total - bad - distinct_valid
    assert repeats >= 0


def test_load_refuses_a_folder_that_is_not_a_table(spark, small_dir):
    import pytest

    d = tempfile.mkdtemp(prefix="cli-refuse-")
    with open(os.path.join(d, "notes.txt"), "w") as fh:
        fh.write("keep")
    with pytest.raises(Exception):
        main(["load", "catalog_entries", "--tables", small_dir, "--out", d])
    assert open(os.path.join(d, "notes.txt")).read() == "keep"


def test_files_stream_and_increment_commands(spark, small_dir):
    d = tempfile.mkdtemp(prefix="cli-files-")
    # Invented series and indicator files.
    with open(f"{d}/violent.csv", "w") as fh:
        fh.write("year,value,target\n2011,7.1,\n2012,9.3,\n2013,8.8,\n")
    with open(f"{d}/indicators.csv", "w", newline="") as fh:
        fh.write(
            "period,population,income,unemployment_rate,workforce_share,enrollment,tax,debt\r\n"
            'Calendar Year-2011,"1,234,000","$21,500.00 ",7.70%,1.10%,"222,333",,\r\n'
            'Calendar Year-2012,"1,245,000","$22,600.00 ",8.80%,1.30%,"223,444",,\r\n'
            'Calendar Year-2013,"1,256,000","$23,700.00 ",9.90%,1.50%,"224,555",,\r\n'
        )
    out = f"{d}/report"
    assert main(["files", "violent_unemployment", f"{d}/violent.csv", f"{d}/indicators.csv", out, "--single-file"]) == 0
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert text.splitlines()[0] == "2011\tViolent crimes rate: 7.1% Unemployment rate: 7.70%"
    assert main(["stream", "stream_incident_totals", "--tables", small_dir, "--state", f"{d}/state"]) == 0
    assert spark.read.parquet(f"{d}/state/result").count() > 0
    assert main(["increment", "--tables", small_dir, "--store", f"{d}/store", "--cutoff", "2014-01-01T00:00:00"]) == 0
    assert main(["increment", "--tables", small_dir, "--store", f"{d}/store"]) == 0
    from tallyline.plans.reports import name_frequency_report
    from tallyline.streaming.incremental import read_name_frequency_store

    got = sorted((tuple(r) for r in read_name_frequency_store(spark, f"{d}/store").collect()), key=str)
    assert got == sorted((tuple(r) for r in name_frequency_report(spark, small_dir).collect()), key=str)
