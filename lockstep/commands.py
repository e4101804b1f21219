"""Build a CLI from a class: each public method is a subcommand, and its parameters are the options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# A command's report and success flag.
CommandResult = tuple[dict, bool]


def run_command(
    commands_cls: type,
    argv: Sequence[str] | None,
    error_cls: type[Exception],
    spark_defaults: Mapping[str, str],
) -> int:
    """Run one method of ``commands_cls(spark)``, print its report as JSON and return the exit status.

    The status is 0 on success, 1 on failure, and 2 if the method raises ``error_cls`` or a path is
    missing or already exists. ``spark_defaults`` apply only to a new session, for keys not already configured.
    """
    module = inspect.getmodule(commands_cls)
    options = vars(
        _build_parser(commands_cls, module.__package__, module.__doc__).parse_args(argv)
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or _create_spark_session(
        module.__package__, spark_defaults
    )
    try:
        report, succeeded = options.pop("method")(commands_cls(spark), **options)
    except (error_cls, AnalysisException, OSError) as error:
        print(json.dumps({"refused": type(error).__name__, "reason": str(error)}))
        return 2
    print(json.dumps(report))
    return 0 if succeeded else 1


def _build_parser(
    commands_cls: type, program: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(commands_cls).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for param in list(inspect.signature(method, eval_str=True).parameters.values())[
            1:
        ]:
            option_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=param.annotation,
                **option_kwargs,
            )
    return parser


def _create_spark_session(
    app_name: str, spark_defaults: Mapping[str, str]
) -> SparkSession:
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in spark_defaults.items():
        spark.conf.set(key, spark.sparkContext.getConf().get(key, value))
    return spark
