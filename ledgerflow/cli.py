"""Command line for the billing runs (also usable with ``spark-submit``).

    python -m ledgerflow.cli drinks --tables IN --runs OUT --run-date 2024-12-06 [--dry-run]
    python -m ledgerflow.cli guest-play --tables IN --runs OUT [--first-run]
    python -m ledgerflow.cli combined --tables IN --runs OUT [--with-new-guests]
    python -m ledgerflow.cli onboard --tables IN --runs OUT [--dry-run]
    python -m ledgerflow.cli migrate-members --tables IN --runs OUT
    python -m ledgerflow.cli import-ledgers --tables IN --runs OUT
    python -m ledgerflow.cli export-ledger --tables IN --out FILE_SET

``--tables`` is a folder with one file per table (``drink_bookings.parquet``
and so on; ``--ext .csv`` for the booking system's CSV files, ``--snapshot-ext
.json`` for JSON lines from the accounting service).  ``--runs`` is
the folder of committed runs.  After ``import-ledgers`` the ledgers lie in that
folder, and runs take ``--ledgers-in-runs`` instead of reading ledger files.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from ledgerflow.config import BillingConfig
from ledgerflow.session import build_session
from ledgerflow.sources.tables import InputTables


def _date(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="ledgerflow")
    p.add_argument("command", choices=[
        "drinks", "guest-play", "combined", "onboard", "migrate-members", "import-ledgers", "export-ledger",
    ])
    p.add_argument("--tables", required=True)
    p.add_argument("--ext", default=".parquet")
    p.add_argument("--snapshot-ext", default=".parquet")
    p.add_argument("--runs")
    p.add_argument("--out")
    p.add_argument("--run-date", type=_date, default=dt.date.today())
    p.add_argument("--completion-date", type=_date)
    p.add_argument("--dry-run", action="store_true")
    p.add_argument("--first-run", action="store_true")
    p.add_argument("--with-new-guests", action="store_true")
    p.add_argument("--ledgers-in-runs", action="store_true")
    a = p.parse_args(argv)
    if not a.runs and a.command != "export-ledger" and not (a.command == "onboard" and a.dry_run):
        p.error(f"{a.command} needs --runs, the folder of committed runs")

    spark = build_session("ledgerflow-" + a.command)
    tables = InputTables.in_folder(a.tables, a.ext, a.snapshot_ext)
    if a.ledgers_in_runs:
        tables = tables.without_ledgers()
    cfg = BillingConfig().with_dates(a.run_date, a.completion_date)
    if a.command == "drinks":
        from ledgerflow.plans.drinks import run_drinks_billing

        res = run_drinks_billing(spark, tables, a.runs, cfg, a.dry_run, a.first_run)
    elif a.command == "guest-play":
        from ledgerflow.plans.guest_play import run_guest_play_billing

        res = run_guest_play_billing(spark, tables, a.runs, cfg, a.dry_run, a.first_run)
    elif a.command == "combined":
        from ledgerflow.plans.combined import run_combined_billing

        res = run_combined_billing(spark, tables, a.runs, cfg, a.first_run, a.with_new_guests)
    elif a.command == "migrate-members":
        from ledgerflow.plans.migration import run_member_migration

        res = run_member_migration(spark, tables, a.runs, cfg)
    elif a.command == "import-ledgers":
        from ledgerflow.plans import drinks, guest_play
        from ledgerflow.plans.ledger import import_ledger

        for name, path in ((drinks.LEDGER, tables.billed_ledger), (guest_play.LEDGER, tables.court_ledger)):
            import_ledger(spark, path, a.runs, name, cfg, tables.fmt)
        res = {"imported": a.runs}
    elif a.command == "onboard":
        from ledgerflow.plans.onboarding import onboard_guests

        res = {"new_guests": onboard_guests(spark, tables, a.runs, cfg, a.dry_run).count()}
    else:
        from ledgerflow.sources import csv_export, exports

        csv_export.write_drink_ledger_csv(exports.read_drink_export(spark, tables.billed_ledger, tables.fmt), a.out)
        res = {"written": a.out}
    if "preview" in res:
        res["preview"] = [r.asDict() for r in res["preview"]]
    print(json.dumps(res, default=str))


if __name__ == "__main__":
    main()
