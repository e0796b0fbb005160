"""Run one analysis from the command line.

    python -m sparkfolio delivery.kpi_monthly_profit /data/folder --show 20
    python -m sparkfolio retail.retail_price_tiers /data/folder --out /results/price_tiers
    python -m sparkfolio streaming.delivery.delivery_monthly_active_stream /data/folder

The first argument names a function taking ``(spark, data_dir)`` in
``sparkfolio.plans`` (``<domain>.<function>``) or ``sparkfolio.streaming``
(``streaming.<domain>.<function>``).  Results are shown, or written as Parquet
with ``--out`` (replacing an earlier result).
"""

from __future__ import annotations

import argparse
import importlib

from sparkfolio.session import build_session


def resolve(name: str):
    parts = name.split(".")
    if parts[0] == "streaming":
        module, func = "sparkfolio.streaming." + ".".join(parts[1:-1]), parts[-1]
    else:
        module, func = "sparkfolio.plans." + ".".join(parts[:-1]), parts[-1]
    return getattr(importlib.import_module(module), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkfolio", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", help="for example delivery.kpi_monthly_profit")
    parser.add_argument("data_dir", help="folder holding <table>.parquet sources")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for stored tables, used only if the cluster names none")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    df = resolve(args.analysis)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
