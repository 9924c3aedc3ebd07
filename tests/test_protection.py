"""Tests for the encrypted event store. All secrets are dummy test values."""

from __future__ import annotations

import hmac
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from emberwatch.operators.protection import (
    PROTECTED_COLUMNS,
    Secret,
    decrypt_events,
    encrypt_events,
    find_undecryptable_events,
    with_pseudonyms,
)
from emberwatch.plans.protection import ProtectedStore, protected_event_store
from emberwatch.sources.store import Table
from tests.support import (
    assert_same_rows,
    make_event_rows,
    make_df,
    collect_records,
    run_sql,
    stop_before_writing,
    values,
)

SECRET_TEXTS = "made-up first key", "made-up second key", "made-up pseudonym secret"
OLD, NEW, FOR_PSEUDONYMS = map(Secret, SECRET_TEXTS)


def test_events_decrypt_with_rotated_key_and_pseudonyms_are_hmacs(
    spark, awkward_data, tmp_path
):
    def compute_token(column: str, value: str | None) -> str | None:
        return (
            None
            if value is None
            else hmac.digest(
                FOR_PSEUDONYMS.key_for(column), value.encode(), "sha256"
            ).hex()
        )

    columns = f"event_id, source_name, ts, action, NULL AS ip_token, NULL AS user_token, {', '.join(PROTECTED_COLUMNS)}"
    expected = [
        row
        | {
            "ip_token": compute_token("ip_token", row["source_ip"]),
            "user_token": compute_token("user_token", row["user_name"]),
        }
        for row in run_sql(
            awkward_data, f"SELECT DISTINCT {columns} FROM security_events"
        )
    ]
    for _ in range(2):
        assert_same_rows(
            collect_records(
                protected_event_store(spark, awkward_data, str(tmp_path), *SECRET_TEXTS)
            ),
            expected,
        )

    store = ProtectedStore(spark, str(tmp_path))
    assert store.events.read().select("source_ip").distinct().count() == len(expected)
    assert find_undecryptable_events(store.events.read(), OLD).count() == len(
        PROTECTED_COLUMNS
    ) * len(expected)
    with pytest.raises(ValueError, match="Wrong key"):
        store.reveal(OLD)
    old_key_folder = min(
        values(Table(spark, f"{tmp_path}/old_key_folders").read(), "folder")
    )
    assert find_undecryptable_events(spark.read.parquet(old_key_folder), OLD).isEmpty()
    stored_bytes = b"".join(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    )
    assert (
        b"made-up" not in stored_bytes and NEW.key_for("encryption") not in stored_bytes
    )


def test_altered_nulled_and_swapped_ciphertexts_are_reported_and_rejected(spark):
    user_names = ["", " ", "ann. ", ".", "森" * 40, None]
    encrypted_df = encrypt_events(
        make_df(
            spark,
            "security_events",
            make_event_rows({"user_name": name} for name in user_names),
        ),
        OLD,
    )
    assert values(decrypt_events(encrypted_df, OLD), "event_id", "user_name") == list(
        enumerate(user_names)
    )

    # Simulate tampering: append a byte, null the value, or substitute another column's ciphertext.
    tamper_expr = "CASE event_id WHEN 0 THEN concat(path, X'00') WHEN 1 THEN NULL WHEN 2 THEN hostname ELSE path END"
    tampered_df = encrypted_df.withColumn("path", expr(tamper_expr))
    assert values(
        find_undecryptable_events(tampered_df, OLD), "event_id", "column"
    ) == [(0, "path"), (1, "path"), (2, "path")]
    with pytest.raises(Exception, match="altered ciphertext in path of event 1"):
        decrypt_events(tampered_df.filter("event_id = 1"), OLD).collect()


def test_interrupted_key_rotation_keeps_old_key_and_can_be_retried(spark, tmp_path):
    store = ProtectedStore(spark, str(tmp_path))
    store.add(
        make_df(spark, "security_events", make_event_rows([{"user_name": "ann"}]) * 2),
        OLD,
        FOR_PSEUDONYMS,
    )
    with stop_before_writing("events"):
        store.change_key(OLD, NEW)
    rows_before = values(store.reveal(OLD), "user_name", "user_token")
    for _ in range(2):
        store.change_key(OLD, NEW)
        assert (
            values(store.reveal(NEW), "user_name", "user_token") == rows_before
            and len(rows_before) == 1
        )
    assert [Path(folder).is_dir() for folder in store.old_key_folders()] == [True]


def test_event_columns_share_one_nonce_tag_and_padding(spark):
    rows = make_event_rows(
        [
            {},
            {"user_name": "ann", "hostname": "edge-1.corp.test"},
            {"path": "1,2,,", "description": ""},
        ]
    )
    events_df = make_df(spark, "security_events", rows)
    sizes = values(
        encrypt_events(events_df, OLD),
        " + ".join(f"length({column})" for column in PROTECTED_COLUMNS),
    )
    assert len(set(sizes)) == 1 and sizes[0] < 128
    assert_same_rows(
        collect_records(decrypt_events(encrypt_events(events_df, OLD), OLD)),
        collect_records(events_df),
    )


def test_ciphertext_does_not_decrypt_with_different_event_id(spark):
    tampered_df = encrypt_events(
        make_df(spark, "security_events", make_event_rows([{}])), OLD
    ).withColumn("event_id", expr("7L"))
    assert values(find_undecryptable_events(tampered_df, OLD), "column") == sorted(
        PROTECTED_COLUMNS
    )


def test_decrypts_legacy_per_column_ciphertexts(spark):
    events_df = make_df(
        spark, "security_events", make_event_rows([{"user_name": "ann. ", "path": ""}])
    )
    aes_args = f"X'{OLD.key_for('encryption').hex()}', 'GCM', 'DEFAULT', ''"
    padded_exprs = {
        column: f"rpad(coalesce(concat({column}, '.'), ''), 64)"
        for column in PROTECTED_COLUMNS
    }
    encrypted_df = events_df.withColumns(
        {
            name: expr(f"aes_encrypt({padded_exprs[name]}, {aes_args}, '{name}:0')")
            for name in padded_exprs
        }
    )
    assert (
        collect_records(decrypt_events(encrypted_df, OLD)) == collect_records(events_df)
        and find_undecryptable_events(encrypted_df, OLD).isEmpty()
    )


def test_deduplicates_events_when_ids_exceed_broadcast_threshold(
    spark_without_broadcasts, tmp_path
):
    store = ProtectedStore(spark_without_broadcasts, str(tmp_path))
    rows = make_event_rows([{}, {"user_name": "ann"}])
    store.add(
        make_df(spark_without_broadcasts, "security_events", [*rows, rows[1]]),
        OLD,
        FOR_PSEUDONYMS,
    )
    assert values(store.reveal(OLD), "event_id", "user_name") == [(0, None), (1, "ann")]


def test_query_plans_do_not_leak_encryption_key(spark, capsys):
    events_df = make_df(spark, "security_events", make_event_rows([{}])).repartition(1)
    encrypted_df = encrypt_events(with_pseudonyms(events_df, FOR_PSEUDONYMS), OLD)
    encrypted_df.collect()
    encrypted_df.explain("extended")
    assert OLD.key_for("encryption").hex()[:16] not in capsys.readouterr().out.lower()


@pytest.mark.parametrize(
    "secrets", [(), (SECRET_TEXTS[0],) * 3, ("short", *SECRET_TEXTS[1:])]
)
def test_persistent_store_requires_three_valid_secrets(
    spark, empty_data, tmp_path, secrets
):
    with pytest.raises(ValueError, match="secret"):
        protected_event_store(spark, empty_data, str(tmp_path), *secrets)
