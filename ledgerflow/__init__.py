"""ledgerflow: billing and reconciliation of a sports club's bookings on Spark.

The package reads the booking system's exports (drinks and court bookings,
roster) and the accounting service's snapshots (contacts, groups, issued
invoices), drops whatever the ledgers show as already billed, rolls the rest
up per payer and day, matches each payer to exactly one contact, and produces
consecutively numbered invoices, ledger rows, rejects and new guest contacts.

Layout: ``functions`` (column expressions), ``sources`` (readers, run store,
CSV export), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (whole
runs), ``streaming`` (incremental intake) and ``jobs`` (one function per
report over a folder of tables).
"""

__version__ = "0.1.0"
