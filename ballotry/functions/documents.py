"""Decoding of the person service's JSON documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    exists,
    from_json,
    schema_of_variant,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from ballotry.functions.json_text import (
    as_integer,
    is_well_formed,
    may_have_reformatted_number,
    parse_strict,
    quote_numeric_fields,
)
from ballotry.schemas import (
    INFO_SCHEMA,
    INT,
    PERSON_SCHEMA,
    TEXT,
    leaves,
    prune_schema,
    build_schema,
)


def decode_document(
    text: Column, paths: Iterable[str], with_info: bool = False
) -> Column:
    """Parse a JSON document into a struct with a ``results`` array of persons and, optionally, ``info``.

    ``results`` is null unless ``text`` is a well-formed JSON object with a results array. Only the
    person fields named in ``paths`` are decoded, because Spark does not prune a JSON schema inside
    an array. Read them with :func:`get_typed_field`. Numbers in string fields keep their original formatting.

    A document that matches the schema is parsed once. Other documents fall back to parsing each person
    separately, so that one malformed record does not affect the rest.
    """
    person_schema = _with_variant_integers(prune_schema(PERSON_SCHEMA, paths))
    metadata_schema = (
        _with_variant_integers(build_schema(info=INFO_SCHEMA))
        if with_info
        else build_schema()
    )
    person_text_paths = _text_paths(person_schema)
    metadata_text_paths = _text_paths(metadata_schema)

    def needs_fallback(document: Column) -> Column:
        def may_be_reformatted(struct: Column, text_paths: list[str]) -> Column:
            return may_have_reformatted_number(
                [get_raw_field(struct, path) for path in text_paths], text
            )

        any_person_affected = exists(
            document["results"],
            lambda person: may_be_reformatted(person, person_text_paths),
        ).eqNullSafe(True)
        return any_person_affected | may_be_reformatted(document, metadata_text_paths)

    strict_result = parse_strict(
        text,
        build_schema(metadata_schema, results=ArrayType(person_schema)),
        needs_fallback,
    )
    quoted = quote_numeric_fields(
        text,
        sorted(
            {
                path.rpartition(".")[2]
                for path in person_text_paths + metadata_text_paths
            }
        ),
    )
    fallback_result = F.struct(
        *[
            from_json(quoted, metadata_schema)[name].alias(name)
            for name in metadata_schema.names
        ],
        _decode_each_person(quoted, person_schema).alias("results"),
    )
    return coalesce(strict_result, when(is_well_formed(text), fallback_result))


def get_typed_field(
    decoded: Column, path: str, schema: StructType = PERSON_SCHEMA
) -> Column:
    """Return the field at a dotted ``path`` of a decoded struct as its declared type; null if missing or mistyped."""
    value = get_raw_field(decoded, path)
    return as_integer(value) if leaves(schema)[path] == INT else value


def get_raw_field(decoded: Column, path: str) -> Column:
    """Return the field at a dotted ``path`` without casting: a string, or a variant for declared integer fields."""
    for name in path.split("."):
        decoded = decoded[name]
    return decoded


def _text_paths(schema: StructType) -> list[str]:
    return [path for path, data_type in leaves(schema).items() if data_type == TEXT]


def _with_variant_integers(data_type: DataType) -> DataType:
    """Replace integer types with variants, which preserve the JSON type and never cause a parse error."""
    if isinstance(data_type, StructType):
        return build_schema(
            **{
                field.name: _with_variant_integers(field.dataType)
                for field in data_type
            }
        )
    return VariantType() if data_type == INT else data_type


def _decode_each_person(text: Column, person_schema: StructType) -> Column:
    def parse_results(element_type: DataType) -> Column:
        return from_json(text, build_schema(results=ArrayType(element_type)))["results"]

    def decode_person(element_text: Column, element_variant: Column) -> Column:
        # A non-null element that is not an object yields all-null fields, even a string containing a JSON object.
        is_object = element_text.startswith("{") & ~schema_of_variant(
            element_variant
        ).eqNullSafe("STRING")
        return from_json(
            when(is_object, element_text).when(element_text.isNotNull(), "{}"),
            person_schema,
        )

    return zip_with(
        parse_results(TEXT),
        coalesce(parse_results(VariantType()), array()),
        decode_person,
    )
