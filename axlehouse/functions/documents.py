"""JSON parsing: a fast path for known schemas, and variant parsing for arbitrary documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, when, xxhash64

from axlehouse.functions.sql_text import literal

# Spark stops parsing after the first value and would accept "{} junk". Parse [text, hash of text]
# instead: the hash is a sentinel that lands at index 1 only after exactly one complete value.
IS_WELL_FORMED = "(try_variant_get(_parsed, '$[1]', 'bigint') <=> _seal)"

# Spark's parsers reject valid JSON that exceeds fixed size limits. These values stay within them.
MAX_STRING_CHARS = 8_000_000
MAX_KEY_CHARS = 25_000
MAX_DIGITS = 330
MAX_DEPTH = 998

_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_DIGITS = rf"\d{{{MAX_DIGITS}}}"


def truncate_to_limits(text: str) -> str:
    """Build SQL that truncates oversized keys, strings and digit sequences in ``text``.

    Only valid tokens are truncated, so the result is valid JSON if and only if ``text`` is.
    """
    key_pattern, string_pattern = (
        f'("{_CHARACTER}{{0,{limit}}}+){_CHARACTER}*+(")'
        for limit in (MAX_KEY_CHARS, MAX_STRING_CHARS)
    )
    pattern = (
        rf'(?s){key_pattern}(?=\s*+:)|{string_pattern}|({_LONG_DIGITS})\d++|(".*+)'
    )
    return f"""
        CASE WHEN octet_length({text}) <= {3 * MAX_DIGITS} THEN {text}
             WHEN octet_length({text}) > {2 * MAX_KEY_CHARS} OR {text} RLIKE {literal(_LONG_DIGITS)}
             THEN regexp_replace({text}, {literal(pattern)}, '$1$2$3$4$5$6')
             ELSE {text} END
    """


def may_be_truncated(value: str) -> str:
    """Build a SQL predicate for whether ``value`` reached a :func:`truncate_to_limits` limit."""
    return f"(length({value}) >= {MAX_STRING_CHARS} OR {value} RLIKE {literal(_LONG_DIGITS)})"


def is_too_deep(text: str) -> str:
    """Build a SQL predicate for JSON nested beyond ``MAX_DEPTH``, which Spark cannot validate."""
    non_bracket_pattern = literal(r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++')
    return f"""(octet_length({text}) > {2 * MAX_DEPTH} AND aggregate(
        split(regexp_replace({text}, {non_bracket_pattern}, ''), ''), 0,
        (depth, bracket) -> depth + if(depth > {MAX_DEPTH}, 0, if(bracket IN ('[', '{{'), 1, -1))
    ) > {MAX_DEPTH})"""


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Parse the string expression ``text`` once, for ``IS_WELL_FORMED`` and :func:`json_value`.

    Duplicate object keys resolve to their last value. Spark only supports this through a session
    config that it reads at execution time, so the config is enabled here and left enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.selectExpr(
        "*", f"{text} AS _text", "xxhash64(_text) AS _seal"
    ).selectExpr("*", "try_parse_json(concat('[', _text, ',', _seal, ']')) AS _parsed")


def with_plain_object(df: DataFrame, text: str, fields: Mapping[str, str]) -> DataFrame:
    """Parse ``text`` into the struct ``_plain``, null unless it is one object matching ``fields``.

    Fields may be missing, and extra keys are ignored. This is twice as fast as variant parsing and
    uses the same hash sentinel to detect trailing content.

    ``_partial`` keeps the fields that parse even if others fail. String fields accept any value.
    """
    fields_ddl = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    parsed = from_json(
        concat(
            lit('{"_sealed":['), text, lit(',{"_seal":'), xxhash64(text), lit("}]}")
        ),
        f"_sealed array<struct<{fields_ddl}, _seal bigint>>, _error string",
        {
            "columnNameOfCorruptRecord": "_error",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    is_valid = (
        f"_plain._error IS NULL AND get(_plain._sealed, 1)._seal = xxhash64({text})"
    )
    payload = expr("get(_plain._sealed, 0)")
    return df.withColumn("_plain", parsed).withColumns(
        {"_plain": when(expr(is_valid), payload), "_partial": payload}
    )


def json_value(path: str = "", kind: str = "variant") -> str:
    """Build SQL to extract ``path`` (e.g. ``gps.lat``) as ``kind``; null if missing or invalid."""
    json_path = f"$[0].{path}" if path else "$[0]"
    return f"try_variant_get(_parsed, '{json_path}', '{kind}')"


def json_type(variant_col: str) -> Column:
    """Return the JSON type name of ``variant_col``, or null if the column is SQL NULL."""
    return expr(f"""
        CASE WHEN {variant_col} IS NOT NULL THEN coalesce(try_element_at(
            map('OBJE', 'object', 'ARRA', 'array', 'STRI', 'string', 'BOOL', 'boolean',
                'VOID', 'null'),
            left(schema_of_variant({variant_col}), 4)), 'number')
        END
    """)
