"""Explicit schemas for documents, messages and tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def walk_schema(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of every field, including nested structs and their fields."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from walk_schema(field.dataType, f"{prefix}{field.name}.")


def leaves(schema: StructType) -> dict[str, DataType]:
    """Map the dotted path of every non-struct field to its type."""
    return {
        path: data_type
        for path, data_type in walk_schema(schema)
        if not isinstance(data_type, StructType)
    }


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Return ``schema`` pruned to the given dotted paths."""
    split_paths = [path.partition(".") for path in paths]
    selected_fields = {}
    for field in schema:
        subpaths = [rest for head, _, rest in split_paths if head == field.name]
        if subpaths:
            selected_fields[field.name] = (
                field.dataType
                if "" in subpaths
                else prune_schema(field.dataType, subpaths)
            )
    return build_schema(**selected_fields)


# Field order matches the JSON documents returned by the person service.
PERSON_SCHEMA = build_schema(
    gender=TEXT,
    name=build_schema(title=TEXT, first=TEXT, last=TEXT),
    location=build_schema(
        street=build_schema(number=INT, name=TEXT),
        city=TEXT,
        state=TEXT,
        country=TEXT,
        postcode=INT,
        coordinates=build_schema(latitude=TEXT, longitude=TEXT),
        timezone=build_schema(offset=TEXT, description=TEXT),
    ),
    email=TEXT,
    login=build_schema(
        uuid=TEXT,
        username=TEXT,
        password=TEXT,
        salt=TEXT,
        md5=TEXT,
        sha1=TEXT,
        sha256=TEXT,
    ),
    dob=build_schema(date=TEXT, age=INT),
    registered=build_schema(date=TEXT, age=INT),
    phone=TEXT,
    cell=TEXT,
    id=build_schema(name=TEXT, value=TEXT),
    picture=build_schema(large=TEXT, medium=TEXT, thumbnail=TEXT),
    nat=TEXT,
)
INFO_SCHEMA = build_schema(seed=TEXT, results=INT, page=INT, version=TEXT)
DOCUMENT_SCHEMA = build_schema(results=ArrayType(PERSON_SCHEMA), info=INFO_SCHEMA)

# The login fields that must never be stored.
CREDENTIAL_FIELDS = ("password", "salt", "md5", "sha1", "sha256")

REPLY_SCHEMA = build_schema(
    reply_id=LONG, run_date=DATE, fetched_at=TIME, status=INT, elapsed_ms=INT, body=TEXT
)
MESSAGE_SCHEMA = build_schema(
    partition_id=LONG,
    msg_offset=LONG,
    topic=TEXT,
    msg_key=BYTES,
    msg_value=BYTES,
    msg_time=TIME,
    time_type=INT,
)
MESSAGE_KEY = ["partition_id", "msg_offset"]
RECEIPT_SCHEMA = build_schema(
    logged_at=TIME, topic=TEXT, partition_id=LONG, msg_offset=LONG, error_text=TEXT
)
CONSUMER_OFFSET_SCHEMA = build_schema(
    batch_id=LONG,
    partition_id=LONG,
    next_offset=LONG,
    planned_at=TIME,
    committed_at=TIME,
)

# Lineage columns that locate a person record in the source topic.
ORIGIN_SCHEMA = build_schema(partition_id=LONG, msg_offset=LONG, person_index=INT)

# Schemas of the store's three tables. ``national_id`` is a nationality code, not an identifier.
VOTER_SCHEMA = build_schema(
    id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    full_name=TEXT,
    date_of_birth=TEXT,
    gender=TEXT,
    age=INT,
    email=TEXT,
    phone_number=TEXT,
    street=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    national_id=TEXT,
)
CANDIDATE_SCHEMA = build_schema(VOTER_SCHEMA, picture_url=TEXT)
VOTE_SCHEMA = build_schema(voter_id=TEXT, candidate_id=TEXT, voting_time=TIME)


@dataclass(frozen=True)
class StoreTable:
    """Definition of a store table. The sort key orders rows but does not enforce uniqueness.

    ``by_date`` names the date partition column used by Parquet stores and the timestamp column it is derived from.
    """

    name: str
    schema: StructType
    sort_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    by_date: tuple[str, str] | None = None


CANDIDATES = StoreTable(
    "candidates",
    CANDIDATE_SCHEMA,
    sort_key=("id",),
    required=("id", "first_name", "last_name"),
)
VOTERS = StoreTable(
    "voters", VOTER_SCHEMA, sort_key=("id",), required=("id", "first_name", "last_name")
)
VOTES = StoreTable(
    "votes",
    VOTE_SCHEMA,
    sort_key=("voter_id", "candidate_id"),
    by_date=("vote_date", "voting_time"),
)
STORE_TABLES = (CANDIDATES, VOTERS, VOTES)
