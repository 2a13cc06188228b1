"""Strict parsing of JSON bodies: fields of the wrong type become null instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightmiles.functions.arrays import let


def parse_object(body: Column) -> Column:
    """Parse ``body`` to a variant, or null unless it is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array with its own digest as a final sentinel, which no body can contain. The
    sentinel is the second element only if nothing follows the object.
    """
    sentinel = F.sha2(body, 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    )

    def unwrap(pair: Column) -> Column:
        is_single_value = F.try_variant_get(pair, "$[1]", "string") == sentinel
        return F.when(is_single_value, F.try_variant_get(pair, "$[0]", "variant"))

    return F.when(body.rlike(r"\A\s*\{"), let(wrapped, unwrap))


def _typed_field(parent: Column, name: str, json_types: str, spark_type: str) -> Column:
    value = F.try_variant_get(parent, f"$.{name}", "variant")
    has_type = F.schema_of_variant(value).rlike(rf"\A(?:{json_types})")
    return F.when(has_type, value.try_cast(spark_type))


def text_field(parent: Column, name: str) -> Column:
    """Extract a JSON string with its escape sequences decoded."""
    return _typed_field(parent, name, "STRING", "string")


def integer_field(parent: Column, name: str) -> Column:
    """Extract a JSON number written without a fraction or exponent."""
    return _typed_field(parent, name, "BIGINT", "bigint")


def number_field(parent: Column, name: str) -> Column:
    """Extract any JSON number as a double."""
    return _typed_field(parent, name, "BIGINT|DECIMAL|DOUBLE", "double")


def list_field(parent: Column, name: str) -> Column:
    """Extract a JSON array as an array of variants."""
    return F.try_variant_get(parent, f"$.{name}", "array<variant>")
