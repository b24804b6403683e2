"""Run one folio job from the command line and store its result.

    python -m folio.cli JOB ROOT OUTPUT [--format parquet] [--param name=value ...]
    python -m folio.cli --list

On a cluster, ship the package with ``spark-submit --py-files folio.zip
folio/cli.py JOB ROOT OUTPUT ...``.

JOB is the name of any job in ``folio.plans`` (``top_words_in_subject``,
``similarity_edges``, ``stream_harvest_upsert``, ...), ROOT the folder that
holds the tables as ``<name>.parquet`` and OUTPUT where the result is
written (replacing what is there).  ``--param`` sets a job parameter such as
``subject=math``, ``k=50`` or ``threshold=0.7``; values are converted to the
parameter's declared type.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from folio.plans import communities, graphs, landing, loading, questions, streams

PLAN_MODULES = (questions, graphs, communities, landing, loading, streams)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job of ``folio.plans``: functions taking ``(spark, root, ...)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _convert(fn: Callable, name: str, value: str):
    hints = typing.get_type_hints(fn)
    target = hints.get(name)
    if target is int or target == (int | None):
        return int(value)
    if target is float or target == (float | None):
        return float(value)
    if target is bool:
        return value.lower() in ("1", "true", "yes")
    return value


def run(spark: SparkSession, job: str, root: str, output: str, fmt: str = "parquet",
        params: dict[str, str] | None = None) -> None:
    """Run ``job`` over the tables in ``root`` and write its result to ``output``."""
    fn = jobs()[job]
    kwargs = {k: _convert(fn, k, v) for k, v in (params or {}).items()}
    fn(spark, root, **kwargs).write.mode("overwrite").format(fmt).save(output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not (args.job and args.root and args.output):
        parser.error("JOB, ROOT and OUTPUT are required")
    if args.job not in jobs():
        parser.error(f"unknown job {args.job!r}; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"folio {args.job}").getOrCreate()
    run(spark, args.job, args.root, args.output, args.format, params)
    return 0


if __name__ == "__main__":
    sys.exit(main())
