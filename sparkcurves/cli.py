"""Command-line interface to compare models or smooth curves on a table, or run a built-in job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sparkcurves import plans
from sparkcurves.errors import CurveError
from sparkcurves.functions.kernel import KERNELS
from sparkcurves.operators.local import LOCAL_METHODS
from sparkcurves.operators.resampling import SEED
from sparkcurves.plans.studies import REPETITIONS, run_study
from sparkcurves.plans.units import CURVE_POINTS, run_curves
from sparkcurves.session import create_session_builder
from sparkcurves.sources.catalog import Destination
from sparkcurves.streaming import jobs as streaming_jobs

_MAX_DISPLAY_ROWS = 40


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``plans`` and ``streaming.jobs``, keyed by name.

    A job is a public function whose second parameter is named ``data_dir`` or ``inbox``.
    """
    module_names = [
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in [*map(importlib.import_module, module_names), streaming_jobs]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[1:2]
        in (["data_dir"], ["inbox"])
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkcurves", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    study = subparsers.add_parser(
        "study", help="tune and compare all models on one pair of columns"
    )
    study.add_argument("source", help="a table's name, or the path of a Parquet table")
    study.add_argument(
        "--output", required=True, help="the folder for the result tables"
    )
    study.add_argument("--predictor", default="horsepower")
    study.add_argument("--response", default="mpg")
    study.add_argument(
        "--row-id", default="car_id", help="a column that tells the rows apart"
    )
    study.add_argument("--seed", type=int, default=SEED)
    study.add_argument("--repetitions", type=int, default=REPETITIONS)
    study.add_argument(
        "--fallback", help="a table or CSV exports, for an unreadable source"
    )
    study.add_argument(
        "--schema", help="the exports' columns, as in 'id bigint, t double'"
    )
    study.add_argument(
        "--redelivered", action="store_true", help="count a repeated row once"
    )
    study.add_argument(
        "--local-method",
        choices=LOCAL_METHODS,
        default="exact",
        help="choose 'approximate' for a predictor with very many distinct values",
    )

    curves = subparsers.add_parser(
        "curves", help="estimate unit curves and their mean from samples"
    )
    curves.add_argument("source", help="a table's name, or the path of a Parquet table")
    curves.add_argument(
        "--output", required=True, help="the folder for the result table"
    )
    curves.add_argument(
        "--bandwidth", type=float, required=True, help="that of a unit's curve"
    )
    curves.add_argument(
        "--pooled-bandwidth", type=float, help="that of the mean function"
    )
    curves.add_argument("--kernel", choices=KERNELS, default="gaussian")
    curves.add_argument("--unit", default="unit_id")
    curves.add_argument("--time", default="t")
    curves.add_argument("--value", default="reading")
    curves.add_argument(
        "--row-id", default="sample_id", help="a column that tells samples apart"
    )
    curves.add_argument(
        "--points", type=int, default=CURVE_POINTS, help="the size of the grid"
    )

    run = subparsers.add_parser("run", help="run one ready-made job")
    run.add_argument("job", choices=available_jobs(), metavar="job")
    run.add_argument(
        "data", help="the folder that holds the tables, or the CSV exports"
    )
    run.add_argument(
        "--output", help="the folder for what the job stores, and for its result"
    )
    run.add_argument(
        "--interval", help="keep a streaming job running, as in '1 minute'"
    )
    run.add_argument(
        "--kernel", choices=KERNELS, help="the kernel of a job on curve samples"
    )
    for subparser in (study, curves, run):
        subparser.add_argument(
            "--database", help="a database that is to list the result tables"
        )
    return parser


def _run_job(args: argparse.Namespace) -> DataFrame:
    spark = create_session_builder().getOrCreate()
    if args.command == "study":
        return run_study(
            spark,
            args.source,
            predictor=args.predictor,
            response=args.response,
            seed=args.seed,
            repetitions=args.repetitions,
            output_dir=args.output,
            fallback=args.fallback,
            row_id=args.row_id,
            schema=args.schema,
            redelivered=args.redelivered,
            local_method=args.local_method,
            database=args.database,
        )
    if args.command == "curves":
        return run_curves(
            spark,
            args.source,
            args.bandwidth,
            args.pooled_bandwidth,
            KERNELS[args.kernel],
            unit=args.unit,
            time=args.time,
            value=args.value,
            row_id=args.row_id,
            n_points=args.points,
            output_dir=args.output,
            database=args.database,
        )
    job = available_jobs()[args.job]
    cli_kwargs = vars(args) | {"output_dir": args.output}
    if args.kernel:
        cli_kwargs |= {
            "kernel": KERNELS[args.kernel],
            "kernels": [KERNELS[args.kernel]],
        }
    job_kwargs = {
        name: cli_kwargs[name]
        for name in inspect.signature(job).parameters
        if cli_kwargs.get(name)
    }
    result = job(spark, args.data, **job_kwargs)
    # Streaming jobs already persist their result, so don't write it again.
    if args.output and job.__module__ != streaming_jobs.__name__:
        return Destination(args.output, args.database).publish(result, "result")
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in available_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("sparkcurves").setLevel(logging.INFO)
    try:
        _run_job(args).show(_MAX_DISPLAY_ROWS, truncate=False)
    except CurveError as error:
        raise SystemExit(f"sparkcurves: {error}") from error
