"""Column expressions that map person records to voters and candidates and check their eligibility."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from ballotry.functions.documents import get_typed_field, get_raw_field
from ballotry.functions.json_text import as_label, as_number
from ballotry.functions.times import leading_date
from ballotry.schemas import PERSON_SCHEMA, VOTER_SCHEMA, VOTERS, prune_schema

MIN_VOTER_AGE = 19
MIN_CANDIDATE_AGE = 22

# Maps each voter column to its field path in a person record. ``full_name`` is derived from first and last name.
VOTER_PATHS = {
    "id": "login.uuid",
    "first_name": "name.first",
    "last_name": "name.last",
    "date_of_birth": "dob.date",
    "gender": "gender",
    "age": "dob.age",
    "email": "email",
    "phone_number": "phone",
    "street": "location.street.name",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "national_id": "nat",
}
CANDIDATE_PATHS = (*VOTER_PATHS.values(), "location.street.number", "picture.large")
CANDIDATE_ELIGIBILITY_PATHS = (
    "login.uuid",
    "name.first",
    "name.last",
    "dob.date",
    "dob.age",
)

# Columns needed to check voter eligibility.
ELIGIBILITY_COLUMNS = (*VOTERS.required, "age")

# Timestamp format used by the person service, e.g. 1990-05-17T08:30:00.123Z.
_UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}Z\z"


def is_of_voting_age(age: Column) -> Column:
    """Return whether ``age`` is over 18, or null if the age is null."""
    return age >= MIN_VOTER_AGE


def has_required_columns() -> Column:
    """Return whether all required voter columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in VOTERS.required))


def voter_paths(columns: Iterable[str]) -> list[str]:
    """Return the field paths to decode for the given voter columns and the eligibility check."""
    return [
        path
        for name, path in VOTER_PATHS.items()
        if name in {*columns, *ELIGIBILITY_COLUMNS}
    ]


def voter_columns(
    person: Column, columns: Iterable[str] = VOTER_SCHEMA.names
) -> dict[str, Column]:
    """Map a decoded person struct to the requested voter columns, keyed by name."""

    def build_column(name: str) -> Column:
        if name == "full_name":
            return concat(
                build_column("first_name"), lit(" "), build_column("last_name")
            )
        value = get_typed_field(person, VOTER_PATHS[name])
        return coalesce(value, lit("")) if name == "street" else value

    return {name: build_column(name) for name in columns}


def candidate_columns(person: Column) -> dict[str, Column]:
    """Map a decoded person struct to the candidate columns, in schema order."""
    street_number = as_label(get_raw_field(person, "location.street.number"))
    return {
        **voter_columns(person),
        "date_of_birth": leading_date(get_typed_field(person, "dob.date")).cast(
            "string"
        ),
        "age": as_number(get_raw_field(person, "dob.age")).try_cast("int"),
        "street": concat(
            street_number, lit(" "), get_typed_field(person, "location.street.name")
        ),
        "picture_url": get_typed_field(person, "picture.large"),
    }


def candidate_eligibility(person: Column) -> Column:
    """Return ``eligible`` if a decoded person qualifies as a candidate, otherwise the first rejection reason."""
    age = as_number(get_raw_field(person, "dob.age"))
    birth_date = get_typed_field(person, "dob.date")
    required_values = concat(*voter_columns(person, VOTERS.required).values())
    return (
        when(person.isNull(), "no_person")
        .when(age.isNull(), "bad_age")
        .when(age < MIN_CANDIDATE_AGE, "too_young")
        .when(required_values.isNull(), "missing_required")
        .when(
            birth_date.rlike(_UTC_TIMESTAMP_PATTERN)
            & leading_date(birth_date).isNotNull(),
            "eligible",
        )
        .otherwise("bad_birth_date")
    )


def voter_to_json() -> Column:
    """Serialize a voter row as a JSON document containing a single person."""
    columns_by_path = {path: col(name) for name, path in VOTER_PATHS.items()}
    person = _build_nested_struct(
        prune_schema(PERSON_SCHEMA, columns_by_path), columns_by_path
    )
    return to_json(struct(array(person).alias("results")))


def _build_nested_struct(
    schema: StructType, columns_by_path: Mapping[str, Column], prefix: str = ""
) -> Column:
    fields = []
    for field in schema:
        path = prefix + field.name
        value = (
            columns_by_path[path]
            if path in columns_by_path
            else _build_nested_struct(field.dataType, columns_by_path, f"{path}.")
        )
        fields.append(value.alias(field.name))
    return struct(*fields)
