"""Encrypting the identifying fields of events, and giving analysts stable pseudonyms to work on instead.

An event's values are sealed together with AES-256-GCM under a fresh random nonce and bound to the event, so equal
values look unrelated and none can be altered, blanked or moved unnoticed. Nonce, tag and padding outweigh a short
value and do not compress, which is why the values share them. The ciphertext is cut into one piece for each protected
column, with a checksum that only serves to say which piece is damaged. Pseudonyms are HMAC-SHA-256 under a separate
secret. All of it runs in built-in functions. Secrets reach them as data, not as literals, so no plan shows them.
"""

from __future__ import annotations

import hmac
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

PROTECTED_COLUMNS = ("source_ip", "user_name", "hostname", "path", "description")
PSEUDONYM_COLUMNS = {"ip_token": "source_ip", "user_token": "user_name"}

# An event's values are filled up to a multiple of this many bytes, so that their lengths tell little.
PADDED_BYTES = 64
CHECKSUM_BYTES = 3
MIN_SECRET_LENGTH = 16


@dataclass(frozen=True)
class Secret:
    """A long random text, from which a separate key is derived for each purpose."""

    text: str = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.text) < MIN_SECRET_LENGTH:
            raise ValueError(f"A secret has at least {MIN_SECRET_LENGTH} characters.")

    def key_for(self, purpose: str) -> bytes:
        return hmac.digest(self.text.encode(), purpose.encode(), "sha256")

    @property
    def fingerprint(self) -> str:
        """A name by which the secret can be recognised but not recovered."""
        return self.key_for("fingerprint")[:8].hex()


def with_pseudonyms(events: DataFrame, secret: Secret) -> DataFrame:
    """Add the ``PSEUDONYMS``, each equal exactly where the originals are, and null where they are null."""
    for token, column in PSEUDONYM_COLUMNS.items():
        block = secret.key_for(token).ljust(64, b"\0")
        pads = {
            "_inner": block.translate(hmac.trans_36),
            "_outer": block.translate(hmac.trans_5C),
        }
        digest = f"sha2(concat(_outer, unhex(sha2(concat(_inner, binary({column})), 256))), 256)"
        events = _with_keys(events, pads).withColumn(token, expr(digest)).drop(*pads)
    return events


def encrypt_events(events: DataFrame, key: Secret) -> DataFrame:
    """The events with ciphertexts in place of the ``PROTECTED`` columns. Nulls are encrypted too."""
    # The message has each value's size and a comma, with no size for null, and then the values.
    sizes = (f"string(octet_length({column})), ','" for column in PROTECTED_COLUMNS)
    framed = _with_column_evaluated_once(
        _with_cipher_key(events, key),
        "_message",
        f"concat_ws('', {', '.join([*sizes, *PROTECTED_COLUMNS])})",
    )
    padded = f"concat(_message, space(pmod(-octet_length(_message), {PADDED_BYTES})))"
    sealed = _with_column_evaluated_once(
        framed,
        "_sealed",
        f"aes_encrypt({padded}, _key, 'GCM', 'DEFAULT', '', {_associated_data_expr('event')})",
    )

    def checked_piece(place: int, column: str) -> str:
        start, end = (
            f"int(length(_sealed) * {cut}L DIV {len(PROTECTED_COLUMNS)})"
            for cut in (place, place + 1)
        )
        return _with_checksum(
            f"substring(_sealed, {start} + 1, {end} - {start})", column
        )

    pieces = {
        column: expr(checked_piece(place, column))
        for place, column in enumerate(PROTECTED_COLUMNS)
    }
    return sealed.withColumns(pieces).drop("_key", "_message", "_sealed")


def decrypt_events(events: DataFrame, key: Secret) -> DataFrame:
    """The reverse of ``encrypted``. Reading a value fails, naming its event, if the key is wrong or a piece altered."""
    refusal = "raise_error(concat('Wrong key or altered ciphertext in ', _faults, ' of event ', event_id))"
    opened = _with_column_evaluated_once(
        _try_decrypt(events, key),
        "_header",
        f"substring_index(string(_message), ',', {len(PROTECTED_COLUMNS)})",
    )
    sized = _with_column_evaluated_once(opened, "_sizes", "split(_header, ',')")
    originals, start = {}, "length(_header) + 2"
    for place, column in enumerate(PROTECTED_COLUMNS):
        size = f"int(concat('0', _sizes[{place}]))"
        framed = f"rtrim(string(coalesce({_decrypt_legacy_column(column)}, {refusal})))"
        alone = f"transform(array({framed}), text -> IF(text = '', NULL, left(text, length(text) - 1)))[0]"
        originals[column] = expr(
            f"""CASE WHEN _message IS NULL THEN {alone}
                     WHEN _sizes[{place}] != '' THEN string(substring(_message, {start}, {size})) END"""
        )
        start += f" + {size}"
    return sized.withColumns(originals).drop(*set(sized.columns) - set(events.columns))


def find_undecryptable_events(events: DataFrame, key: Secret) -> DataFrame:
    """The ``event_id`` of every event that the key does not open, with each damaged ``column``, or else with all."""
    return _try_decrypt(events, key).selectExpr(
        "event_id", "explode(array_remove(split(_faults, ', '), '')) AS column"
    )


def _try_decrypt(events: DataFrame, key: Secret) -> DataFrame:
    """Add the ``_key``, and either the event's ``_message`` or the columns to blame as ``_faults``."""
    pieces = {
        column: f"substring({column}, {CHECKSUM_BYTES + 1})"
        for column in PROTECTED_COLUMNS
    }
    intact = {
        column: f"coalesce({column} = {_with_checksum(pieces[column], column)}, false)"
        for column in PROTECTED_COLUMNS
    }
    attempt = f"try_aes_decrypt(concat({', '.join(pieces.values())}), _key, 'GCM', 'DEFAULT', {_associated_data_expr('event')})"
    faults = ", ".join(
        f"IF((_intact OR NOT {intact[column]}) AND {_decrypt_legacy_column(column)} IS NULL, '{column}', NULL)"
        for column in PROTECTED_COLUMNS
    )
    checked = _with_column_evaluated_once(
        _with_cipher_key(events, key), "_intact", " AND ".join(intact.values())
    )
    tried = _with_column_evaluated_once(
        checked, "_message", f"IF(_intact, {attempt}, NULL)"
    )
    return _with_column_evaluated_once(
        tried, "_faults", f"IF(_message IS NULL, concat_ws(', ', {faults}), '')"
    )


def _decrypt_legacy_column(column: str) -> str:
    """Older stores have a message for each value, which ends in a dot and spaces. A key change converts them."""
    return f"try_aes_decrypt({column}, _key, 'GCM', 'DEFAULT', {_associated_data_expr(column)})"


def _associated_data_expr(part: str) -> str:
    return f"concat('{part}:', event_id)"


def _with_checksum(piece: str, column: str) -> str:
    digits = 2 * CHECKSUM_BYTES
    checksum = f"pmod(xxhash64('{column}', {piece}), {16**digits})"
    return f"concat(unhex(lpad(hex({checksum}), {digits}, '0')), {piece})"


def _with_cipher_key(rows: DataFrame, key: Secret) -> DataFrame:
    return _with_keys(rows, {"_key": key.key_for("encryption")})


def _with_keys(rows: DataFrame, keys: Mapping[str, bytes]) -> DataFrame:
    table = rows.sparkSession.createDataFrame(
        pa.table({name: [key] for name, key in keys.items()})
    )
    return rows.withColumns({name: table.select(name).scalar() for name in keys})


def _with_column_evaluated_once(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Add a column through a generator, which the optimizer never copies. A second encryption has another nonce."""
    return rows.selectExpr("*", f"explode(array({value})) AS {name}")
