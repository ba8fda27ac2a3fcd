"""Topic archives with credentials removed so that they are safe to retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from ballotry.functions.documents import decode_document, get_typed_field
from ballotry.functions.redaction import count_credentials, redact
from ballotry.ingest.signups import MESSAGE_METADATA_COLUMNS, message_text
from ballotry.schemas import (
    CREDENTIAL_FIELDS,
    INFO_SCHEMA,
    ORIGIN_SCHEMA,
    PERSON_SCHEMA,
    TIME,
    leaves,
    build_schema,
)
from ballotry.storage.catalog import CatalogTable
from ballotry.storage.store import ParquetStore

_ARCHIVED_PATHS = [
    path
    for path in leaves(PERSON_SCHEMA)
    if path.removeprefix("login.") not in CREDENTIAL_FIELDS
]

ARCHIVED_PERSON = build_schema(
    ORIGIN_SCHEMA,
    msg_time=TIME,
    **{path.replace(".", "_"): leaves(PERSON_SCHEMA)[path] for path in _ARCHIVED_PATHS},
    **{f"info_{path}": data_type for path, data_type in leaves(INFO_SCHEMA).items()},
)


def get_archive_table(store: ParquetStore) -> CatalogTable:
    """Return the ``archive`` table, which holds :func:`flat_archive` rows partitioned by message date."""
    return store.derived_table(
        "archive", ARCHIVED_PERSON, by_date=("msg_date", "msg_time")
    )


def flat_archive(messages: DataFrame) -> DataFrame:
    """Flatten messages to one typed row per person of any age, with columns named after the archived field paths."""
    document = decode_document(message_text(), _ARCHIVED_PATHS, with_info=True)
    documents = messages.select(*MESSAGE_METADATA_COLUMNS, document.alias("document"))
    # With a non-outer explode, Spark would infer a filter that parses each document again.
    persons = documents.select(
        *MESSAGE_METADATA_COLUMNS,
        "document.info",
        posexplode_outer("document.results").alias("person_index", "person"),
    ).where(col("person_index").isNotNull())
    return persons.select(
        *ORIGIN_SCHEMA.names,
        "msg_time",
        *[
            get_typed_field(col("person"), path).alias(path.replace(".", "_"))
            for path in _ARCHIVED_PATHS
        ],
        *[
            get_typed_field(col("info"), path, INFO_SCHEMA).alias(f"info_{path}")
            for path in leaves(INFO_SCHEMA)
        ],
    )


def redacted_messages(messages: DataFrame) -> DataFrame:
    """Redact and count the credentials in each message, preserving the envelope for replay."""
    return messages.withColumns(
        {
            "redactions": count_credentials(message_text()),
            "msg_value": redact(message_text()).cast("binary"),
        }
    )
