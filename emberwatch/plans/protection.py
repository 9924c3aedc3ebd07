"""An event store that encrypts identifying fields and supports key rotation."""

from __future__ import annotations

import logging
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from emberwatch.operators.joins import LookupTable
from emberwatch.operators.protection import (
    PROTECTED_COLUMNS,
    PSEUDONYM_COLUMNS,
    Secret,
    decrypt_events,
    encrypt_events,
    with_pseudonyms,
)
from emberwatch.session import session_defaults
from emberwatch.sources.store import Table, publish
from emberwatch.sources.tables import read_table
from emberwatch.sources.versions import list_superseded_folders
from emberwatch.workspace import output_folder, release, stage

logger = logging.getLogger(__name__)

# Environment variables used for secrets that are not passed as arguments.
SECRET_VARIABLES = (
    "EMBERWATCH_KEY",
    "EMBERWATCH_NEW_KEY",
    "EMBERWATCH_PSEUDONYM_SECRET",
)

# Ciphertexts do not compress, but their lengths and the long, recurring pseudonyms do.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 16 * 2**20,
}
# Shuffle files are as large as the batch itself, so clean them up as soon as it is written.
LOAD_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class ProtectedStore:
    """Deduplicated, date-partitioned events. ``events.read()`` needs no key and returns pseudonyms and ciphertexts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = Table(
            spark,
            f"{folder}/events",
            partition_by="event_date",
            options=PARQUET_OPTIONS,
        )

    def is_under(self, key: Secret) -> bool:
        return self.events.has(key.fingerprint)

    def add(self, batch: DataFrame, key: Secret, pseudonym_secret: Secret) -> None:
        """Append new events, including those with a null timestamp. ``key`` must match the store's key, if any."""
        new_events = batch.selectExpr("*", "date(ts) AS event_date")
        if self.events.entry().number:
            self._insist_on(key)
            new_events = new_events.join(
                self.events.read(partitions_of=new_events).select("event_id"),
                "event_id",
                "left_anti",
            )

        def encrypt(events: DataFrame) -> DataFrame:
            return encrypt_events(with_pseudonyms(events, pseudonym_secret), key)

        with session_defaults(batch.sparkSession, LOAD_SETTINGS):
            duplicate_ids = LookupTable(
                stage(
                    batch.groupBy("event_id")
                    .count()
                    .filter("count > 1")
                    .select("event_id")
                )
            )
            # Deduplicate after encrypting so the initial load shuffles no plaintext.
            # When few events have duplicates, the unique ones skip that shuffle.
            if duplicate_ids.is_small:
                unique, duplicates = (
                    duplicate_ids.join_to(new_events, ["event_id"], how, spread_by=())
                    for how in ("anti", "semi")
                )
                deduplicated = encrypt(unique).unionByName(
                    encrypt(duplicates).dropDuplicates(["event_id"])
                )
            else:
                deduplicated = encrypt(new_events).dropDuplicates(["event_id"])
            self.events.write(deduplicated, label=key.fingerprint)
        release(duplicate_ids.table)

    def reveal(self, key: Secret) -> DataFrame:
        """Return the decrypted events."""
        self._insist_on(key)
        return decrypt_events(self.events.read(), key)

    def change_key(self, old_key: Secret, new_key: Secret) -> None:
        """Re-encrypt the store without reading any other data. The old key stays active until rotation completes."""
        if not self.is_under(new_key):
            # The rows are already partitioned by date, so no repartition is needed.
            replace(self.events, gather=False).replace(
                encrypt_events(self.reveal(old_key), new_key), label=new_key.fingerprint
            )

    def old_key_folders(self) -> list[str]:
        """List superseded folders that a previous key may still decrypt, so their owner can delete them."""
        return list_superseded_folders(self.events.spark, self.events.path)

    def _insist_on(self, key: Secret) -> None:
        if not self.is_under(key):
            raise ValueError(f"Wrong key: {self.events.path} is not encrypted with it.")


def protected_event_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str | None = None,
    new_key: str | None = None,
    pseudonym_secret: str | None = None,
) -> DataFrame:
    """Write encrypted events, rotate the key, and return the pseudonyms and the values decrypted with the new key.

    Secrets that are not passed are read from ``SECRET_VARIABLES``. Only a trial run, with no secrets and no output
    folder, falls back to publicly known defaults. ``old_key_folders`` lists the folders the old key can still decrypt.
    """
    secrets = [
        value or os.environ.get(name)
        for value, name in zip((key, new_key, pseudonym_secret), SECRET_VARIABLES)
    ]
    if not (output_dir or any(secrets)):
        logger.warning("No secrets are set, so this trial run protects nothing.")
        secrets = [f"trial value of {name}" for name in SECRET_VARIABLES]
    if not all(secrets) or len(set(secrets)) < len(secrets):
        raise ValueError(
            f"Give three different secrets, as arguments or in {', '.join(SECRET_VARIABLES)}."
        )
    initial_key, rotated_key, pseudonym_key = map(Secret, secrets)

    store = ProtectedStore(spark, folder := output_folder(spark, output_dir))
    events = read_table(spark, data_dir, "security_events")
    store.add(
        events,
        rotated_key if store.is_under(rotated_key) else initial_key,
        pseudonym_key,
    )
    store.change_key(initial_key, rotated_key)
    stale_folders = spark.createDataFrame(
        [(path,) for path in store.old_key_folders()], "folder STRING"
    )
    publish(stale_folders.coalesce(1), f"{folder}/old_key_folders")
    return store.reveal(rotated_key).select(
        "event_id",
        "source_name",
        "ts",
        "action",
        *PSEUDONYM_COLUMNS,
        *PROTECTED_COLUMNS,
    )
