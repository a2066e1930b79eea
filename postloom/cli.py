"""Run any job from the command line: `python -m postloom JOB INPUT OUTPUT`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from numbers import Number

from pyspark.sql import DataFrame, SparkSession

from postloom.plans.audit import cost_centers, invoices, lines, mappings
from postloom.plans.fleet import costs, estimates, leases
from postloom.plans.ledger import (
    accruals,
    close,
    consolidation,
    quarantine,
    reclassification,
    resends,
    units,
)
from postloom.plans.models import anomalies, coding, forecast, profiles
from postloom.plans.posting import backfill, charges, checks, exports, feeds, monthly
from postloom.plans.sites import completion, ingest, inspection, report, run
from postloom.session import build_session
from postloom.sinks.editions import RunOvertaken, new_edition
from postloom.streaming import inbox

log = logging.getLogger("postloom")

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(run, report, ingest, inspection, completion),
    *(monthly, feeds, checks, exports, backfill, charges),
    *(invoices, cost_centers, mappings, lines),
    *(resends, consolidation, quarantine, reclassification, units, close, accruals),
    *(leases, costs, estimates),
    *(coding, forecast, profiles, anomalies),
    inbox,
)


def jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function taking `spark` and `input_dir` first."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 for rejected input and 3 for a concurrent run conflict."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    try:
        _run_job(build_session(spark_conf), **options)
    except checks.RunRefused as rejection:
        rejection.write_to(log)
        return 1
    except RunOvertaken as conflict:
        log.error("%s", conflict)
        return 3
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postloom", description="Post and audit lease invoices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_dir", help="the folder with the input tables or workbooks"
        )
        subparser.add_argument("output_dir", help="the folder to publish the result in")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Expose a job's run date, snapshots, boolean flag or numeric parameter as a CLI option."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name == "strict":
        subparser.set_defaults(strict=True)
    elif parameter.name == "run_date":
        subparser.add_argument(
            flag, type=date.fromisoformat, help="post as of this day (YYYY-MM-DD)"
        )
    elif parameter.name == "snapshots":
        subparser.add_argument(flag, nargs="+", metavar="NAME")
    elif default is False:
        subparser.add_argument(flag, action="store_true")
    elif isinstance(default, Number):
        subparser.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )


def _run_job(
    spark: SparkSession, job: Job, input_dir: str, output_dir: str, **options
) -> None:
    """Run a job. If it takes no `output_dir`, publish its result as a table named after it."""
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, input_dir, output_dir, **options)
        return
    with new_edition(spark, output_dir) as edition:
        edition.write(job.__name__, job(spark, input_dir, **options))
