"""Column expressions for decoding JSON text exactly, on the JVM.

``from_json`` is lenient: it accepts single quotes, ``NaN``, numbers in string fields and trailing
text. Strict decoding instead parses once into a VARIANT (``try_parse_json``) and inspects the
type of each member, so a wrong type can be told apart from an absent member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Variant type names of JSON numbers (integers, decimals and doubles).
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def body_text(body: Column) -> Column:
    """UTF-8 text of a binary body; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def parse(text: Column) -> Column:
    """VARIANT of ``text``, or NULL when it is not one well-formed JSON value."""
    return F.try_parse_json(text)


def with_variant(df: DataFrame, text: Column, name: str = "_v") -> DataFrame:
    """Add the VARIANT of ``text`` (see :func:`parse`).

    Of members with the same name the last one counts. That is a setting of the session, which is
    made here; without it, such objects do not parse.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(name, parse(text))


def is_single(variant: Column, text: Column) -> Column:
    """True when ``text`` is one JSON value and nothing else.

    The parser stops after the first value and would let trailing text through, so the text must
    also parse as the only element of an array and as the member of an object.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & (
        F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    )
    return F.coalesce(variant.isNotNull() & alone, F.lit(False))


def is_object(variant: Column, text: Column) -> Column:
    """True when ``text`` is a single JSON object: one value that starts with ``{`` (after JSON
    white space)."""
    starts = F.ltrim(text, F.lit(" \t\n\r")).startswith("{")
    return F.coalesce(starts, F.lit(False)) & is_single(variant, text)


def member_type(variant: Column, path: str) -> Column:
    """Variant type name of the member at ``path``: ``STRING``, ``VOID`` for JSON null,
    ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``OBJECT<...>``, ``ARRAY<...>``; NULL if absent."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def text_member(variant: Column, path: str) -> Column:
    """The member as text: strings as they are, other scalars in their JSON spelling."""
    return F.try_variant_get(variant, path, "string")


def evaluate_once(df: DataFrame, keep: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """Select ``keep`` and the aliased ``fields``, evaluated once per row.

    The fields come out of a one-row generator, which the optimizer does not see through: a later
    filter on a field stays above it instead of being rewritten into the field's expression (and
    so into the JSON parse), which would evaluate the decoding again per filter and can grow the
    generated code past the JVM's method size limit.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def is_number_type(type_name: Column) -> Column:
    """True when a variant type name (from :func:`member_type`) is a JSON number."""
    return F.coalesce(
        type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL("), F.lit(False)
    )


def with_member_types(
    df: DataFrame, variant: str, text: str, members: dict[str, str]
) -> DataFrame:
    """Add ``_obj`` (the text is one JSON object) and ``_t_<name>`` (the variant type name of
    each member path), each computed once per row so later expressions only compare names."""
    v = F.col(variant)
    return df.select(
        "*",
        is_object(v, F.col(text)).alias("_obj"),
        *[member_type(v, path).alias(f"_t_{name}") for name, path in members.items()],
    )
