"""Validate, analyse and model a coded survey on Spark."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from cohortwise.errors import CohortwiseError, InvalidParameterError
from cohortwise.operators.quality import Snapshot
from cohortwise.operators.sampling import DEFAULT_SEED
from cohortwise.plans import catalog
from cohortwise.plans.exports.run_all import STEPS, run_all_exports
from cohortwise.plans.exports.study import VALIDATION, ExportOptions
from cohortwise.session import build_session
from cohortwise.sources.releases import Release
from cohortwise.storage import Storage


def _export(arguments: argparse.Namespace) -> None:
    """Regenerate the survey's tables, reports and models from its raw responses."""
    spark, expected_snapshot = build_session(), None
    if arguments.expect:
        baseline = Release.open(spark, f"{arguments.expect}/{VALIDATION}", "the export")
        expected_snapshot = Snapshot(**baseline.manifest["snapshot"])
    summary_df = run_all_exports(
        spark,
        arguments.source,
        arguments.output_dir,
        arguments.steps,
        ExportOptions(arguments.strict, expected_snapshot, arguments.seed),
        arguments.csv,
        arguments.loose_names,
    )
    summary_df.show(truncate=24)


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job over a data folder, and show or save its result."""
    job = catalog.jobs().get(arguments.job)
    if job is None:
        raise InvalidParameterError(
            f"There is no job {arguments.job!r}; see `cohortwise jobs`."
        )
    if arguments.output_dir and not catalog.publishes_outputs(job):
        raise InvalidParameterError(
            f"{arguments.job} only returns a table; keep it with --save."
        )
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if catalog.publishes_outputs(job) and not options:
        print(
            "cohortwise: without --output-dir, published files are scratch.",
            file=sys.stderr,
        )
    for name, value in arguments.settings:
        if name not in catalog.settings(job):
            known = ", ".join(catalog.settings(job)) or "none"
            raise InvalidParameterError(
                f"{arguments.job} has no setting {name!r}; it has {known}."
            )
        options[name] = catalog.coerce_setting(job, name, value)
    spark = build_session()
    if arguments.save and Storage(spark, arguments.save).exists(arguments.save):
        raise InvalidParameterError(f"{arguments.save} already exists.")
    result_df = job(spark, arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=32)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs and what each is for."""
    for name, job in catalog.jobs().items():
        print(f"{name}: {catalog.get_job_summary(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    export = add_command("export", _export)
    export.add_argument(
        "source", help="a data folder, or with --csv a CSV file or folder"
    )
    export.add_argument(
        "output_dir", help="where the steps publish; a rerun resumes there"
    )
    export.add_argument("--steps", nargs="+", choices=list(STEPS), default=list(STEPS))
    export.add_argument(
        "--csv", action="store_true", help="read CSV files instead of tables"
    )
    export.add_argument(
        "--loose-names",
        action="store_true",
        help="ignore case and underscores in CSV headers",
    )
    export.add_argument(
        "--strict", action="store_true", help="stop at any invalid response"
    )
    export.add_argument(
        "--expect",
        metavar="OUTPUT_DIR",
        help="stop unless the input has the counts that this earlier run recorded",
    )
    export.add_argument("--seed", type=int, default=DEFAULT_SEED)

    run = add_command("run", _run_job)
    run.add_argument("job", help="a name from `cohortwise jobs`")
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument(
        "--output-dir", help="where the job publishes; a stream resumes there"
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    run.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is JSON or plain text",
    )
    run.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --save"
    )

    add_command("jobs", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except CohortwiseError as error:
        print(f"cohortwise: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
