"""Run parameters and the club's fixed texts, in one place.

Every job takes a :class:`BillingConfig`; nothing below is read from the
environment.  The German texts are what the booking system exports and what the
accounting service shows on the invoice PDF, so they are data, not code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Status text the booking system writes for a purchase put on account.
UNPAID_STATUS = "Nicht gezahlt"

# Labels given to contacts by their group: member and guest.
MEMBER_LABEL = "Mitglied"
GUEST_LABEL = "Gast"

# Roles of the accounting service's contact groups that billing cares about.
ROLE_MEMBER = "member"
ROLE_GUEST = "guest"
ROLE_COMPANY = "company"

# Gender value of the roster that gives the salutation "Herr"; every other
# value, null included, gives "Frau".
MALE_GENDER = "Männlich"
SALUTATION_MALE = "Herr"
SALUTATION_OTHER = "Frau"

# Item note when the purchase day is the completion day of the drinks list.
SETTLEMENT_NOTE = (
    "Abrechnung laut ausliegender Getränkeliste - Buchungstag als Abrechnungstag gesetzt"
)
# Item note for every other day, pointing to the club's price list.
PRICE_NOTE = "Preise siehe Preisliste"
# Item note of a guest-fee invoice line.
GUEST_NOTE = "Informationen zur Gästenutzung siehe Gästeordnung des Vereins"

# Payment information of an invoice by the contact's method of payment:
# 1 direct debit, 2 bank transfer; every other code gives "other".
PAYMENT_INFORMATION = {1: "debit", 2: "account"}
PAYMENT_INFORMATION_OTHER = "other"

# Header columns of the booking system's CSV exports, German header first.
DRINK_HEADERS = {
    "Vorname": "first_name",
    "Nachname": "last_name",
    "Kaufdatum": "purchased_at",
    "Getränk": "product",
    "Anzahl": "quantity",
    "Preis": "amount",
    "Gezahlt": "paid_status",
    "Bemerkung": "note",
}
COURT_HEADERS = {
    "Datum": "play_date",
    "Von": "start_time",
    "Bis": "end_time",
    "Spieler": "players",
    "Dauer": "duration",
    "Preis": "amount",
    "Gezahlt": "paid_status",
    "Platz": "court",
}
ROSTER_HEADERS = {
    "Vorname": "first_name",
    "Nachname": "last_name",
    "Geschlecht": "gender",
    "PLZ": "postcode",
    "Telefonnummer": "phone",
    "Handynummer": "mobile",
    "E-Mail": "email",
    "Straße": "street",
    "Ort": "city",
    "Zahlungsart": "payment_type",
    "IBAN": "iban",
    "BIC": "bic",
    "Mandatsreferenz": "mandate",
}

DEFAULT_RUN_DATE = dt.date(2024, 12, 6)


# Columns in which a drinks booking must equal a ledger row to count as billed.
WHOLE_ROW = (
    "first_name", "last_name", "purchased_at", "product",
    "quantity", "amount", "paid_status", "note",
)
# A narrower choice: whatever the payer had at that minute counts as billed.
PAYER_AND_TIME = ("first_name", "last_name", "purchased_at")


@dataclass(frozen=True)
class BillingConfig:
    """Parameters of one billing run.

    ``run_date`` fixes the invoice year and date; ``completion_date`` is the day
    the drinks list was closed (its items get the settlement note).  The
    account ids and URL prefixes are examples; a club sets its own.
    """

    run_date: dt.date = DEFAULT_RUN_DATE
    completion_date: dt.date = DEFAULT_RUN_DATE
    unpaid_status: str = UNPAID_STATUS
    settlement_note: str = SETTLEMENT_NOTE
    price_note: str = PRICE_NOTE
    guest_note: str = GUEST_NOTE
    drinks_account: str = "https://accounts.example.org/api/v2.0/billing-account/1001"
    guest_account: str = "https://accounts.example.org/api/v2.0/billing-account/1002"
    contact_url_prefix: str = "https://accounts.example.org/api/v2.0/contact-details/"
    selection_account: int | None = 1003
    # Regular expression whose first group is the sequence of a number of the
    # run year; ``None`` means ``^<run year>-(\d+)``.
    sequence_pattern: str | None = None
    # Match of drinks bookings with the ledger: WHOLE_ROW or PAYER_AND_TIME.
    ledger_match: tuple[str, ...] = WHOLE_ROW
    # Payment method of new guest contacts: (roster payment type, method id)
    # pairs and the id for every other type.  No pairs: every guest gets the
    # default.  A rule once considered for the roster was
    # (("Lastschrift", 1), ("Rechnung", 2)) with 4 for the rest.
    payment_methods: tuple[tuple[str, int], ...] = ()
    payment_method_default: int = 2

    @property
    def run_year(self) -> int:
        return self.run_date.year

    def with_dates(self, run_date: dt.date, completion_date: dt.date | None = None):
        return replace(
            self,
            run_date=run_date,
            completion_date=completion_date if completion_date else run_date,
        )
