"""Command line: run a screening job and write its result table.

    python -m cohortrisk run compare_all_arms DATA_DIR OUT_DIR [--tables TABLES_DIR]
    python -m cohortrisk compare DATA_DIR OUT_DIR --reference Placebo --stratum AEDECOD
    python -m cohortrisk compare DATA_DIR OUT_DIR --settings runs.json
    python -m cohortrisk merge DELIVERY OUT_DIR [--curated CURATED_DIR]
    python -m cohortrisk list

``run`` writes any job of :mod:`cohortrisk.plans.jobs` (or a streaming job of
:mod:`cohortrisk.streaming.jobs`) as Parquet; for example
``unknown_subject_events`` writes the quarantine table and
``compare_all_arms`` the comparison table. Jobs that write further tables put
them under ``--tables``, by default beside the result. ``compare`` takes the
columns, arms, stratum and measure from the caller, for one comparison or a JSON
list of them; it writes ``OUT_DIR/comparisons`` and the event records behind each
comparison's signals to ``OUT_DIR/signal_events/<name>``. ``merge`` merges one event
delivery into a curated table and writes the new curated table; merging a
delivery twice changes nothing. Under ``spark-submit`` the cluster's session
settings apply.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from pathlib import Path

from pyspark.sql import SparkSession

from cohortrisk.operators.curation import curate, merge_delivery
from cohortrisk.plans import jobs, review_jobs
from cohortrisk.plans.saved import SavedComparison, load_settings, run_saved
from cohortrisk.sources.schemas import ADVERSE_EVENTS_SCHEMA
from cohortrisk.sources.sinks import write_table
from cohortrisk.sources.tables import read_adverse_events, read_declared, read_subjects
from cohortrisk.streaming import jobs as stream_jobs


# Options of ``compare`` and the settings that they stand for.
SETTING_OPTIONS = {
    "name": "name",
    "reference": "reference",
    "comparison": "comparison",
    "stratum": "strata_col",
    "measure": "measure",
    "id-column": "id_col",
    "arm-column": "arm_col",
}


def available_jobs() -> dict:
    """Job name -> function of (spark, data_dir) and perhaps tables_dir, from the job modules."""
    found = {}
    for module in (jobs, review_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params in (["spark", "data_dir"], ["spark", "data_dir", "tables_dir"]):
                    found[name.removesuffix("_job")] = fn
    return found


def session() -> SparkSession:
    return SparkSession.builder.appName("cohortrisk").config("spark.sql.adaptive.enabled", "true").getOrCreate()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cohortrisk", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--tables", default=None, help="folder for a job's further tables (default: OUT-tables)")
    compare = sub.add_parser("compare", help="compare arms with settings of your own")
    compare.add_argument("data_dir")
    compare.add_argument("out")
    compare.add_argument("--settings", default=None, help="JSON file with a list of comparisons, instead of the options below")
    own = {f.name: f.default for f in dataclasses.fields(SavedComparison)} | {"name": "comparison"}
    for option, setting in SETTING_OPTIONS.items():
        compare.add_argument(f"--{option}", dest=setting, default=own[setting], help=f"default: {own[setting]}")
    merge = sub.add_parser("merge", help="merge an event delivery into a curated table")
    merge.add_argument("delivery")
    merge.add_argument("out")
    merge.add_argument("--curated", default=None, help="current curated table, if any")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = session()
    if args.command == "run":
        table = available_jobs()
        if args.job not in table:
            parser.error(f"unknown job {args.job!r}; see `list`")
        job = table[args.job]
        more = {"tables_dir": args.tables or f"{args.out.rstrip('/')}-tables"} if "tables_dir" in inspect.signature(job).parameters else {}
        write_table(job(spark, args.data_dir, **more), args.out)
    elif args.command == "compare":
        if args.settings:
            runs = load_settings(Path(args.settings).read_text())
        else:
            runs = [SavedComparison(**{setting: getattr(args, setting) for setting in SETTING_OPTIONS.values()})]
        subjects, events = read_subjects(spark, args.data_dir), read_adverse_events(spark, args.data_dir)
        write_table(run_saved(subjects, events, runs, f"{args.out.rstrip('/')}/signal_events"), f"{args.out.rstrip('/')}/comparisons")
    elif args.command == "merge":
        delivery = read_declared(spark, args.delivery, ADVERSE_EVENTS_SCHEMA)
        if args.curated:
            curated = read_declared(spark, args.curated, ADVERSE_EVENTS_SCHEMA)
            merged = merge_delivery(curated, delivery)
        else:
            merged = curate(delivery)
        write_table(merged, args.out)


if __name__ == "__main__":
    main()
