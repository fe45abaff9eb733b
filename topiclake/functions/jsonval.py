"""Strict JSON column functions built on Spark's VARIANT type.

Spark's JSON readers stop after the first value and ignore what follows, so
``{"a":1} x`` would parse.  To accept a text only when it holds exactly one
JSON value, it is wrapped as ``[text, "<sentinel>"]``: the wrapped array has
exactly two elements, the second being the sentinel, only when the text is
one complete value with nothing before or after it but white space. The
sentinel is a hash of the text, so a text cannot hold its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(binary: Column | str) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    s = _c(binary).cast("string")
    return F.when(_is_valid(s), s)


def _is_valid(s: Column) -> Column:
    return F.call_function("is_valid_utf8", s)


def is_valid_utf8(binary: Column | str) -> Column:
    return _is_valid(_c(binary).cast("string"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst does not share repeated sub-expressions inside conditionals, so a
    parse referenced several times would otherwise run several times.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def json_value(text: Column | str) -> Column:
    """VARIANT of the single JSON value held by ``text``; null otherwise."""
    t = _c(text)
    sentinel = F.hex(F.xxhash64(t))
    wrapped = F.call_function("try_parse_json", F.concat(F.lit("["), t, F.lit(',"'), sentinel, F.lit('"]')))
    elems = F.call_function("try_variant_get", wrapped, F.lit("$"), F.lit("array<variant>"))

    def pick(e: Column) -> Column:
        ok = (F.size(e) == 2) & (
            F.call_function("try_variant_get", e[1], F.lit("$"), F.lit("string")) == sentinel)
        return F.when(ok, e[0])
    return F.when(t.isNotNull(), let(elems, pick))


def variant_type(v: Column) -> Column:
    """Type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID, ..."""
    return F.call_function("schema_of_variant", v)


def is_object(v: Column) -> Column:
    return variant_type(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return variant_type(v).startswith("ARRAY")


def json_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null."""
    return let(json_value(text), lambda v: F.when(is_object(v), v))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def member(v: Column, name: str) -> Column:
    """The member ``name`` of an object VARIANT as a VARIANT (null if missing)."""
    return F.call_function("try_variant_get", v, F.lit(_path(name)))


def member_type(v: Column, name: str) -> Column:
    return variant_type(member(v, name))


def member_string(v: Column, name: str) -> Column:
    """The member when it is a JSON string, else null."""
    m = member(v, name)
    return F.when(variant_type(m) == "STRING",
                  F.call_function("try_variant_get", m, F.lit("$"), F.lit("string")))


def member_integer(v: Column, name: str) -> Column:
    """The member when it is a JSON integer that fits a BIGINT, else null."""
    m = member(v, name)
    return F.when(variant_type(m).isin(*INTEGER_TYPES),
                  F.call_function("try_variant_get", m, F.lit("$"), F.lit("bigint")))


def member_number(v: Column, name: str) -> Column:
    """The member when it is any JSON number, as a double, else null."""
    m = member(v, name)
    t = variant_type(m)
    return F.when(t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"),
                  F.call_function("try_variant_get", m, F.lit("$"), F.lit("double")))


def member_text(v: Column, name: str) -> Column:
    """The member as text: a string as is, a JSON number by its plain decimal text.

    Neither an exponent nor zeros at the end of a fraction are shown: 2.0 is '2' and 1e2 is '100'.
    A number of more than 38 digits is shown with an exponent.
    """
    m = member(v, name)
    t = variant_type(m)
    plain = F.regexp_replace(F.call_function("try_variant_get", m, F.lit("$"), F.lit("decimal(38,18)")).cast("string"), r"\.?0*$", "")
    return (F.when(t == "STRING", F.call_function("try_variant_get", m, F.lit("$"), F.lit("string")))
            .when(t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL"), F.call_function("to_json", m))
            .when(t == "DOUBLE", F.coalesce(plain, F.call_function("to_json", m))))


def type_matches(v: Column, name: str, json_type: str, text: Column) -> Column:
    """True when the member of ``text``'s object ``v`` is missing, JSON null, or of ``json_type``.

    Integers may have any size; beyond 64 bits their spelling decides.
    """
    t = member_type(v, name)
    if json_type == "string":
        good = t == "STRING"
    elif json_type == "integer":
        good = t.isin(*INTEGER_TYPES) | ((t.startswith("DECIMAL") | (t == "DOUBLE"))
                                         & F.coalesce(F.get_json_object(text, _path(name)).rlike("^-?[0-9]+$"), F.lit(False)))
    else:
        raise ValueError(f"unknown JSON type {json_type!r}")
    return t.isNull() | (t == "VOID") | good


def error_class(value: Column | str, schema: dict[str, str] | None, obj: Column | None = None) -> Column:
    """Error class of a record value against a payload schema.

    'null_value', 'invalid_utf8', 'malformed_json' (not exactly one JSON
    object), 'schema_mismatch' (a schema member of another JSON type; JSON
    null is allowed) or null for a good record.
    """
    b = _c(value)
    text = b.cast("string")
    obj = json_object(text) if obj is None else obj
    mismatch = F.lit(False)
    for name, jt in (schema or {}).items():
        mismatch = mismatch | ~type_matches(obj, name, jt, text)
    return (F.when(b.isNull(), F.lit("null_value"))
            .when(~_is_valid(text), F.lit("invalid_utf8"))
            .when(obj.isNull(), F.lit("malformed_json"))
            .when(mismatch, F.lit("schema_mismatch")))


def encode_json(*cols: Column | str) -> Column:
    """Compact UTF-8 JSON object of the given columns; nulls written as null."""
    return F.to_json(F.struct(*[_c(c) for c in cols]), {"ignoreNullFields": "false"}).cast("binary")


def compact_json(v: Column) -> Column:
    """Compact JSON text of a VARIANT, whose members are in order of name."""
    return F.call_function("to_json", v)


def _members(text: Column) -> Column:
    """How many members all objects in a JSON text have: its colons outside strings."""
    bare = F.regexp_replace(F.regexp_replace(text, r"\\.", ""), '"[^"]*+"', "")
    return F.length(F.regexp_replace(bare, "[^:]+", ""))


def ordered_json(text: Column, v: Column) -> Column:
    """Compact text of a JSON object or array with all members in their own order.

    ``v`` is the VARIANT of ``text``. A repeated member keeps its first place and its last
    value; only there, values nested below the outermost object are in order of name.
    """
    own = F.get_json_object(text, "$")
    values = F.call_function("try_variant_get", v, F.lit("$"), F.lit("map<string,variant>"))
    once = F.transform(F.array_distinct(F.json_object_keys(text)), lambda k: F.concat(
        compact_json(k.cast("variant")), F.lit(":"), F.coalesce(compact_json(F.element_at(values, k)), F.lit("null"))))
    return (F.when(_members(own) == _members(compact_json(v)), own)
            .when(is_object(v), F.concat(F.lit("{"), F.array_join(once, ","), F.lit("}")))
            .otherwise(compact_json(v)))
