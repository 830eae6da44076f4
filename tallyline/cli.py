"""Command line: run a job, write a text report, load a table, or run a stream.

Examples::

    tallyline run top_names_by_year_ethnicity --tables DIR --out OUT --param k=5
    tallyline report name_frequency --tables DIR --out OUT --param ethnicity=HISPANIC
    tallyline files violent_unemployment VIOLENT.csv INDICATORS.csv OUT
    tallyline load name_counts --tables DIR --out OUT --quarantine QDIR
    tallyline stream stream_name_frequency --tables DIR --state STATE
    tallyline increment --tables DIR --store STORE --cutoff 2016-01-01T00:00:00

Outputs of ``run`` are Parquet and replace earlier output; reports refuse an
output folder that already exists.  The Spark session comes from the
environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from tallyline.session import build_session


def _params(items: list[str]) -> dict:
    """Job parameters from ``name=value`` texts: a list for ``years``, a date for ``as_of``, else by their form."""
    out: dict = {}
    for item in items or []:
        key, _, value = item.partition("=")
        if key == "as_of":
            out[key] = dt.datetime.fromisoformat(value)
        elif key == "separator":
            out[key] = value
        elif "," in value or key == "years":
            out[key] = tuple(value.split(","))
        elif value.isdigit():
            out[key] = int(value)
        else:
            out[key] = value
    return out


def _report(spark, args) -> None:
    from tallyline.plans import reports

    p = _params(args.param)
    writers = {
        "name_frequency": lambda: reports.write_name_frequency_report(spark, args.tables, args.out, **p),
        "class_count": lambda: reports.write_class_count_report(spark, args.tables, args.out, **p),
        "violent_unemployment": lambda: reports.write_violent_unemployment_report(
            spark, args.tables, args.out, args.audit or args.out.rstrip("/") + "_audit", **p
        ),
        "crime_unemployment": lambda: reports.write_crime_unemployment_report(spark, args.tables, args.out, **p),
        "crime_poverty": lambda: reports.write_crime_poverty_report(spark, args.tables, args.out, **p),
        "poverty_unemployment": lambda: reports.write_poverty_unemployment_report(spark, args.tables, args.out, **p),
        "incidents_births": lambda: reports.write_incidents_births_report(spark, args.tables, args.out, **p),
    }
    writers[args.kind]()


def _files(spark, args) -> None:
    from pyspark.sql import functions as F

    from tallyline.plans import files
    from tallyline.sources.writers import write_report

    *inputs, out = args.paths
    kind = args.kind
    if kind == "name_frequency":
        df = files.name_frequency_from_file(spark, *inputs)
        write_report(df, ["first_name"], F.col("n").cast("string"), out, args.single_file)
    elif kind == "class_counts":
        df = files.class_counts_from_file(spark, *inputs)
        write_report(df, ["class_name"], F.col("n").cast("string"), out, args.single_file)
    else:
        builders = {
            "violent_unemployment": files.violent_unemployment_from_files,
            "crime_unemployment": files.crime_unemployment_from_files,
            "crime_poverty": files.crime_poverty_from_files,
            "incidents_births": files.incidents_births_from_files,
        }
        df = builders[kind](spark, *inputs)
        files.write_year_report(df, files.FILE_REPORT_TEXT[kind](), out, args.single_file)


def _load(spark, args) -> None:
    from tallyline.plans import catalog, incidents, landing, names

    quarantine = args.quarantine or args.out.rstrip("/") + "_quarantine"
    if args.table == "name_counts":
        names.write_name_counts(spark, args.tables, args.out, quarantine)
    elif args.table == "incident_counts":
        incidents.write_incident_counts(spark, args.tables, args.out, quarantine)
    elif args.table == "catalog_entries":
        catalog.write_catalog_entries(spark, args.tables, args.out)
    elif args.table == "source_lines":
        landing.write_landed_files(
            spark, args.tables, f"{args.out}/yearly_series", f"{args.out}/indicators", quarantine
        )
    else:
        raise SystemExit(f"no loader for {args.table}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--param", action="append")
    run.add_argument("--show", type=int, default=0)

    rep = sub.add_parser("report", help="write a sorted tab-separated report")
    rep.add_argument("kind")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--audit")
    rep.add_argument("--param", action="append")

    fil = sub.add_parser("files", help="report from delimited files: inputs..., then the output folder")
    fil.add_argument("kind")
    fil.add_argument("paths", nargs="+")
    fil.add_argument("--single-file", action="store_true")

    load = sub.add_parser("load", help="validate and write a typed table")
    load.add_argument("table")
    load.add_argument("--tables", required=True)
    load.add_argument("--out", required=True)
    load.add_argument("--quarantine", help="rejected rows (default: <out>_quarantine)")

    st = sub.add_parser("stream", help="run a streaming job over the available input")
    st.add_argument("job")
    st.add_argument("--tables", required=True)
    st.add_argument("--state", required=True)
    st.add_argument("--param", action="append")

    inc = sub.add_parser("increment", help="add name rows published up to a cut-off to stored counts")
    inc.add_argument("--tables", required=True)
    inc.add_argument("--store", required=True)
    inc.add_argument("--cutoff")
    inc.add_argument("--ethnicity", default="HISPANIC")

    args = parser.parse_args(argv)
    spark = build_session("tallyline-" + args.command)

    if args.command == "run":
        from tallyline.jobs import JOBS

        df = JOBS[args.job](spark, args.tables, **_params(args.param))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        if args.show:
            df.show(args.show, truncate=False)
    elif args.command == "report":
        _report(spark, args)
    elif args.command == "files":
        _files(spark, args)
    elif args.command == "load":
        _load(spark, args)
    elif args.command == "stream":
        from tallyline.streaming import jobs

        getattr(jobs, args.job)(spark, args.tables, state_dir=args.state, **_params(args.param))
    elif args.command == "increment":
        from tallyline.streaming.incremental import run_name_frequency_increment

        cutoff = dt.datetime.fromisoformat(args.cutoff) if args.cutoff else None
        mark = run_name_frequency_increment(spark, args.tables, args.store, cutoff, args.ethnicity)
        print(f"high-water mark: {mark}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
