"""Locations of a billing run's input tables."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class InputTables:
    """Paths of the exports and snapshots one run reads.

    ``fmt`` is ``None`` to decide by file extension (``.csv`` for the booking
    system's CSV files, anything else Parquet).  A ledger that is ``None`` is kept
    in the run folder alone (see :mod:`ledgerflow.plans.ledger`).
    """

    drink_bookings: str
    billed_ledger: str | None
    court_bookings: str
    court_ledger: str | None
    roster: str
    contacts: str
    contact_groups: str
    issued_invoices: str
    fmt: str | None = None

    @classmethod
    def in_folder(cls, folder: str, ext: str = ".parquet", snapshot_ext: str = ".parquet") -> "InputTables":
        """All tables as ``<folder>/<table name><ext>``; the accounting service's
        snapshots have an extension of their own."""
        exports = ["drink_bookings", "billed_ledger", "court_bookings", "court_ledger", "roster"]
        snapshots = ["contacts", "contact_groups", "issued_invoices"]
        named = {n: n + ext for n in exports} | {n: n + snapshot_ext for n in snapshots}
        return cls(**{n: os.path.join(folder, file) for n, file in named.items()})

    def without_ledgers(self) -> "InputTables":
        """The same tables for runs whose ledgers lie in the run folder."""
        return replace(self, billed_ledger=None, court_ledger=None)
