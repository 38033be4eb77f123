"""Run any job from the command line. A job's keyword arguments become its options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from zonewise import plans, streaming
from zonewise.session import build_session
from zonewise.sources.tables import NAMESPACE_CONF_KEY

_HELP = {
    "output": "folder for the job's stored tables; default: a new one under spark.checkpoint.dir",
    "archive_folder": "folder of zipped shapefiles to read instead of the delivered archives",
    "split_bytes": "size above which many tasks unpack an archive; default: 16 MB for files, none for deliveries",
    "publish_to": "catalog namespace in which the results become plain tables",
    "year": "the year to report on; default: that of the run date",
    "run_date": "the last day to report on, as YYYY-MM-DD or 'today'; default: %(default)s",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the functions under ``plans`` and ``streaming`` that take ``(spark, source)``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _argument_options(type_hint: Any) -> dict[str, Any]:
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type = next(iter(get_args(type_hint)), type_hint)
    return {
        "type": _day if value_type is date else value_type,
        "nargs": "+" if get_origin(type_hint) is Sequence else None,
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zonewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job, views=None)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of source tables, or catalog:<namespace>",
        )
        subparser.add_argument(
            "--save",
            help="a new Parquet folder for the returned rows; otherwise a few are shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        type_hints = get_type_hints(job)
        if "namespace" not in type_hints:
            help_text = (
                "an existing catalog namespace in which stored tables get a view"
            )
            subparser.add_argument(
                "--namespace", dest="views", metavar="NAMESPACE", help=help_text
            )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help=_HELP.get(parameter.name, "default: %(default)s"),
                **_argument_options(type_hints[parameter.name]),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job, master, save_path, namespace = (
        options.pop(name) for name in ("job", "master", "save", "views")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonewise").setLevel(logging.INFO)
    result_df = job(
        build_session(master, {NAMESPACE_CONF_KEY: namespace} if namespace else None),
        **options,
    )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
