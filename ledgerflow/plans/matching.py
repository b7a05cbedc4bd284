"""The payer match shared by the drinks and the guest-fee runs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import matching
from ledgerflow.session import materialise


@dataclass
class PayerMatch:
    """Lazy tables that match payers (exact name pairs) to contacts.

    ``payers`` has one row per payer; ``roster`` is the cleaned roster and
    ``contacts`` the whole contacts snapshot.
    """

    payers: DataFrame
    roster: DataFrame
    contacts: DataFrame
    groups: matching.GroupIds
    # Write the outcomes once, for several uses.
    reuse: bool = False

    @cached_property
    def person_contacts(self) -> DataFrame:
        return matching.labelled_person_contacts(self.contacts, self.groups)

    @cached_property
    def with_roster(self) -> DataFrame:
        return matching.payers_with_roster(self.payers, self.roster)

    @cached_property
    def matches(self) -> DataFrame:
        return matching.payers_with_contacts(self.with_roster, self.person_contacts)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per payer: match_rows, outcome, contact_id, label, method_of_payment."""
        outcomes = matching.match_outcomes(self.payers, self.roster, self.person_contacts)
        return materialise(outcomes, "payer-outcomes") if self.reuse else outcomes

    @cached_property
    def ambiguous(self) -> DataFrame:
        """Payers whose match is not unique, with roster rows and contact ids."""
        return matching.ambiguous(self.outcomes, self.roster, self.person_contacts)

    @cached_property
    def billable(self) -> DataFrame:
        return matching.billable(self.outcomes)

    def payer_rejects(self) -> DataFrame:
        """Rejected payers as rows of the rejects table."""
        o = self.outcomes.where(F.col("outcome") != matching.OUTCOME_INVOICED)
        detail = (
            F.when(F.col("outcome") == matching.REASON_AMBIGUOUS,
                   F.format_string("%d matching roster/contact rows", F.col("match_rows")))
            .when(F.col("outcome") == matching.REASON_NO_CONTACT,
                  F.lit("no person contact with these names and the roster postcode"))
            .otherwise(F.format_string("contact %d is neither member nor guest", F.col("contact_id")))
        )
        return o.select(
            F.lit("payer").alias("stage"),
            F.col("outcome").alias("reason"),
            *schemas.PAYER,
            detail.alias("detail"),
        )
