"""Carry member data over from the booking system to the accounting service.

The roster is compared with all contacts, companies included.  A member without any
contact of the same names becomes a new contact; a contact whose data differ from the
roster's gets the roster's values.  Names that either side has more than once, or only
in another spelling, are left for a person to resolve.  Once the service has made the
changes, payers match their contacts again and the job finds no update.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.config import BillingConfig
from ledgerflow.functions.cleaning import blank
from ledgerflow.functions.folding import fold_names
from ledgerflow.operators import matching, members
from ledgerflow.sources import exports
from ledgerflow.sources.runs import RunStore, commit_with_retries
from ledgerflow.sources.tables import InputTables

RUN_KIND = "member_data"
VALUES = ("primary_email", "street", "city", "zip", "iban")
NAMES = list(schemas.PAYER)


@dataclass
class MemberMigration:
    """Contacts to create and to update, from the cleaned roster."""

    roster: DataFrame
    contacts: DataFrame
    groups: matching.GroupIds
    cfg: BillingConfig
    # Contact records that earlier runs committed; they are not created again.
    known_records: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: InputTables, cfg: BillingConfig | None = None,
                    store: RunStore | None = None) -> MemberMigration:
        return cls(
            matching.clean_roster(exports.read_roster(spark, tables.roster, tables.fmt)),
            exports.read_contacts(spark, tables.contacts),
            matching.group_ids(exports.read_contact_groups(spark, tables.contact_groups)),
            cfg or BillingConfig(),
            store.read("contact_outbox", schemas.CONTACT_OUTBOX) if store else None,
        )

    @cached_property
    def by_name(self) -> DataFrame:
        return members.by_name(self.roster, self.contacts).where("roster_rows > 0")

    @cached_property
    def missing(self) -> DataFrame:
        """Names of one roster row and no contact, with ``spelled_differently``:
        whether a contact has them in folded form."""
        alone = self.by_name.where("roster_rows = 1 and contact_rows = 0").select(*NAMES)
        folded = self.contacts.select(fold_names("first_name").alias("f1"), fold_names("family_name").alias("f2")).distinct()
        found = alone.withColumns({"f1": fold_names("first_name"), "f2": fold_names("last_name")})
        found = found.join(folded.withColumn("there", F.lit(True)), ["f1", "f2"], "left")
        return found.select(*NAMES, F.col("there").isNotNull().alias("spelled_differently"))

    @cached_property
    def creates(self) -> DataFrame:
        """Whole records of new contacts."""
        rows = self.roster.distinct().join(self.missing.where("not spelled_differently").select(*NAMES), NAMES, "left_semi")
        records = matching.guest_contact_records(rows, self.groups, self.cfg.payment_methods, self.cfg.payment_method_default)
        if self.known_records is None:
            return records
        keys = ["first_name", "family_name", "zip"]
        return records.join(self.known_records.select(*keys), keys, "left_anti").select(*records.columns)

    @cached_property
    def updates(self) -> DataFrame:
        """Contacts with new values, and the old ones in ``old_<field>``."""
        pairs = self.by_name.where("roster_rows = 1 and contact_rows = 1")
        fields = [(theirs, F.nullif(F.col(f"member.{ours}"), F.lit("")), F.col(f"contact.{theirs}")) for _, ours, theirs in members.FIELDS]
        differs = F.lit(False)
        for _, new, old in fields:
            differs = differs | (new.isNotNull() & (new != blank(old)))
        return pairs.where(differs).select(
            F.col("contact.id").alias("contact_id"), "first_name", F.col("last_name").alias("family_name"),
            *[F.coalesce(new, old).alias(name) for name, new, old in fields], F.col("contact.groups").alias("groups"),
            *[old.alias(f"old_{name}") for name, _, old in fields],
        )

    @cached_property
    def left_alone(self) -> DataFrame:
        """Names that a person has to resolve, with the reason."""
        several = self.by_name.where("roster_rows > 1 or contact_rows > 1").select(*NAMES, F.lit("ambiguous").alias("reason"))
        return several.unionByName(self.missing.where("spelled_differently").select(*NAMES, F.lit("spelled_differently").alias("reason")))

    @cached_property
    def changes(self) -> DataFrame:
        """All contacts to create and to update, one row each."""
        columns = ["action", "contact_id", "first_name", "family_name", *VALUES, "groups"]
        new = self.creates.withColumns({"action": F.lit("create"), "contact_id": F.lit(None).cast("bigint")})
        return new.select(*columns).unionByName(self.updates.withColumn("action", F.lit("update")).select(*columns))


def run_member_migration(spark: SparkSession, tables: InputTables, runs_root: str, cfg: BillingConfig | None = None) -> dict:
    """Write the new records, the updates with their old values and the names left
    alone, and commit them together."""
    cfg = cfg or BillingConfig()

    def attempt(store: RunStore) -> dict:
        run = MemberMigration.from_tables(spark, tables, cfg, store)
        pending = store.begin(RUN_KIND, cfg.run_date)
        written = {"contact_outbox": run.creates, "contact_updates": run.updates, "left_alone": run.left_alone}
        for table, rows in written.items():
            store.write(pending, table, rows)
        store.commit(pending, cfg.run_date, written)
        return {"run_id": pending.run_id, "path": pending.path}

    return commit_with_retries(RunStore(spark, runs_root), attempt)
