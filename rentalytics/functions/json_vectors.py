"""Validation of JSON scoring bodies ``{"input": [[f0, ..., fn], ...]}``.

Bodies are parsed once into Spark's VARIANT type; type checks use
``schema_of_variant`` on each vector, so everything stays in the JVM.

Reject reasons, first match wins:

* ``malformed_json``: the body is not a JSON object (unparsable, truncated,
  or another JSON value);
* ``missing_input``: no ``input`` array;
* ``empty_input``: the array is empty;
* ``non_numeric``: some element of ``input`` is not an array of JSON numbers
  (strings, booleans, nulls and nested values are not numbers);
* ``wrong_width``: some vector's length differs from the expected width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant of an array whose elements are all JSON numbers (VOID for
# the empty array, whose emptiness is a width problem, not a type problem).
NUMERIC_ARRAY = r"^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|VOID)>$"


def parsed(body: str | Column = "body") -> Column:
    """The body as a variant; null unless it is exactly one JSON value.

    The parser stops after the first value and ignores what comes behind it. The
    body is therefore put into an array before a hash of itself, which no body can
    hold, and must be all that stands before it.
    """
    text = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), mark, F.lit('"]')))
    # As an element of an array, the pair is parsed once for both of its uses.
    return F.get(F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "string") == mark, F.try_variant_get(p, "$[0]", "variant"))), F.lit(0))


def input_vectors(v: Column) -> Column:
    """The ``input`` member as an array of variants, null when absent or not an array."""
    return F.try_variant_get(v, "$.input", "array<variant>")


def is_numeric_vector(e: Column) -> Column:
    elements = F.try_variant_get(e, "$", "array<variant>")
    return F.coalesce(
        elements.isNotNull()
        & F.schema_of_variant(e).rlike(NUMERIC_ARRAY)
        & ~F.exists(elements, lambda x: F.is_variant_null(x)),
        F.lit(False))


def reject_reason(v: Column, width: int | Column | None,
                  model_available: bool | None = None) -> Column:
    """The first failing check, or null. ``model_available=False`` rejects
    every call that passes the body checks with ``model_unavailable``."""
    inp = input_vectors(v)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    w = F.lit(width) if isinstance(width, int) else width
    reason = (F.when(v.isNull() | ~is_object, F.lit("malformed_json"))
               .when(inp.isNull(), F.lit("missing_input"))
               .when(F.size(inp) == 0, F.lit("empty_input"))
               .when(F.exists(inp, lambda e: ~is_numeric_vector(e)), F.lit("non_numeric")))
    if model_available is False or w is None:
        return reason.when(F.lit(True), F.lit("model_unavailable"))
    return reason.when(F.exists(inp, lambda e: F.size(F.try_variant_get(e, "$", "array<variant>")) != w),
                       F.lit("wrong_width"))


def n_vectors(v: Column) -> Column:
    return F.size(input_vectors(v)).cast("int")


def vectors_as_doubles(v: Column) -> Column:
    return F.try_variant_get(v, "$.input", "array<array<double>>")
