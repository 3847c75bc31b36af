"""The command line: list the jobs, run one, or rebuild the whole study."""

import argparse
import inspect
import itertools
import logging
import sys
from collections.abc import Iterator, Sequence
from datetime import datetime

from anchorline.catalog import get_all_jobs
from anchorline.functions.times import DAY, HOUR
from anchorline.plans.releases import ReleaseError, ReleaseStore
from anchorline.plans.stages import STAGES, StaleStageError, StoredStudy, study_rebuild
from anchorline.plans.study import HORIZON, LOOKBACK, MIN_AGE, NONINVASIVE, Study
from anchorline.session import cluster_session
from anchorline.sources.dated import partition_by_date
from anchorline.sources.formats import write_options
from anchorline.sources.lab_extract import load_lab_extract
from anchorline.sources.separate_inputs import import_separate_inputs
from anchorline.sources.tables import SourceError, SourceFolder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="anchorline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument("source", help="folder of the source tables")
    run_parser.add_argument(
        "--target", help="folder for the tables that the job keeps, if it keeps any"
    )
    run_parser.add_argument(
        "--output",
        help="new folder to write the result to, instead of showing its first rows",
    )
    run_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )

    rebuild_parser = subparsers.add_parser(
        "rebuild",
        help="store events, cohort, labels and feature matrix, or resume doing so",
    )
    rebuild_parser.add_argument("source", help="folder of the source tables")
    rebuild_parser.add_argument("target", help="folder of the four study tables")
    rebuild_parser.add_argument("--lookback-hours", type=float, default=LOOKBACK / HOUR)
    rebuild_parser.add_argument("--min-age", type=float, default=MIN_AGE)
    rebuild_parser.add_argument("--horizon-days", type=float, default=HORIZON / DAY)
    rebuild_parser.add_argument(
        "--support",
        nargs="+",
        default=[NONINVASIVE],
        help="statuses of non-invasive support",
    )
    rebuild_parser.add_argument(
        "--only",
        choices=STAGES,
        help="run just this stage, from the stored stages before it",
    )
    rebuild_parser.add_argument(
        "--force", action="store_true", help="rebuild stages that are up to date too"
    )

    release_parser = subparsers.add_parser(
        "release", help="publish the study as of a data freeze as a numbered release"
    )
    release_parser.add_argument("source", help="folder of the source tables")
    release_parser.add_argument("target", help="folder of all releases")
    release_parser.add_argument(
        "number", type=int, help="the number of this release, from 1"
    )
    release_parser.add_argument(
        "--freeze",
        type=datetime.fromisoformat,
        help="use only the rows recorded before this time",
    )
    release_parser.add_argument(
        "--namespace", help="where the catalog names the tables"
    )

    partition_parser = subparsers.add_parser(
        "partition", help="copy the source tables, the large ones with a folder per day"
    )
    partition_parser.add_argument("source", help="folder of the source tables")
    partition_parser.add_argument("dated", help="new folder for the copy")

    load_labs_parser = subparsers.add_parser(
        "load-labs", help="land a CSV extract of laboratory results"
    )
    load_labs_parser.add_argument("extract", help="folder of the CSV files")
    load_labs_parser.add_argument(
        "target", help="folder for the panels and the quarantine"
    )

    import_parser = subparsers.add_parser(
        "import", help="make the twelve source tables from one table per measurement"
    )
    import_parser.add_argument("inputs", help="folder of the 37 separate tables")
    import_parser.add_argument("source", help="new folder for the source tables")
    import_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv"]
    )
    return parser


def _format_job_list() -> Iterator[str]:
    for module, jobs in itertools.groupby(
        get_all_jobs().values(), lambda job: job.__module__
    ):
        yield module
        for job in jobs:
            yield f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}"


def _run_command(args: argparse.Namespace) -> None:
    spark = cluster_session()
    if args.command == "import":
        import_separate_inputs(spark, args.inputs, args.source, args.format)
    elif args.command == "partition":
        partition_by_date(
            SourceFolder(spark, args.source), SourceFolder(spark, args.dated)
        )
    elif args.command == "release":
        release_store = ReleaseStore(spark, args.target, args.namespace)
        release_store.publish(args.number, args.source, args.freeze)
        release_store.describe([args.number]).show()
    elif args.command == "load-labs":
        load_lab_extract(spark, args.extract, args.target).show(truncate=False)
    elif args.command == "rebuild":
        lookback = args.lookback_hours * HOUR
        horizon = args.horizon_days * DAY
        study = Study(lookback, args.min_age, horizon, tuple(args.support))
        if args.only:
            StoredStudy(
                spark, SourceFolder(spark, args.source), args.target, study
            ).run_stage(args.only)
        else:
            study_rebuild(spark, args.source, args.target, study, args.force).orderBy(
                "stage"
            ).show()
    else:
        job_kwargs = {"target": args.target} if args.target else {}
        result = get_all_jobs()[args.job](spark, args.source, **job_kwargs)
        if args.output:
            result.write.save(args.output, args.format, **write_options(args.format))
        else:
            result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write("".join(f"{line}\n" for line in _format_job_list()))
        return 0
    if args.command == "run" and args.target:
        if "target" not in inspect.signature(get_all_jobs()[args.job]).parameters:
            parser.error(f"{args.job} keeps no tables; use --output to save its result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("anchorline").setLevel(logging.INFO)
    try:
        _run_command(args)
    except (ReleaseError, SourceError, StaleStageError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0
