"""Run one job from the command line.

    python -m ordermill category_revenue /data/shop
    python -m ordermill loyal_customers /data/shop --arg min_orders=5 --show 50
    python -m ordermill validate_shop_tables /data/shop --target /data/validated
    python -m ordermill generate_shop_dataset /data/new --arg scale=0.1
    python -m ordermill category_revenue /data/shop --output /data/reports/category_revenue

Jobs are the functions of ``ordermill.plans``; ``--arg name=value`` passes a
number or text parameter, ``--output`` writes the result as Parquet instead of
showing it. ``integrity_gate`` shows every count, then fails if any is above zero.
"""

from __future__ import annotations

import argparse
import inspect

from ordermill.operators.integrity import enforce
from ordermill.plans import basics, generation, insights, integrity, reports, storage, streams
from ordermill.session import build_session

MODULES = [reports, insights, basics, integrity, generation, storage, streams]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] in (["spark", "root"], ["spark", "target"]):
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    catalogue = jobs()
    parser = argparse.ArgumentParser(prog="python -m ordermill", description="Run an order-analytics job.")
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("root", help="folder holding one <table>.parquet per shop table, or to hold the generated ones")
    parser.add_argument("--target", help="folder for jobs that write tables")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    fn = catalogue[args.job]
    kwargs = dict(pair.split("=", 1) for pair in args.arg)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.target:
        kwargs["target"] = args.target
    spark = build_session(args.master, f"ordermill-{args.job}")
    result = fn(spark, args.root, **kwargs)
    if isinstance(result, tuple):  # rows, then the seconds of each phase
        result = result[0]
    if fn is integrity.integrity_gate:
        counts = result.collect()  # one row for each rule
        result = spark.createDataFrame(counts, result.schema)
        args.show = len(counts)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if fn is integrity.integrity_gate:
        enforce(result)


if __name__ == "__main__":
    main()
