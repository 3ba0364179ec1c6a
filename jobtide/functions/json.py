"""Strict JSON parsing that returns null for malformed input instead of raising an error.

Spark's parsers ignore content after the first value. To detect it, the input is wrapped in an array
with its own checksum as the second element. Trailing content displaces the checksum, which the input
cannot forge.

Each `json_expr` argument is a column name or SQL expression. The parsers are written in SQL because
building their nested lambdas with the Column API would take hundreds of JVM calls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode_outer,
    expr,
    lit,
    schema_of_variant,
    str_to_map,
    substring,
    try_element_at,
)

from jobtide.functions.text import sql_string

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unfit')"
_HIGH_PRECISION_NUMBER_PATTERN = r"\d(?:[\d.]{16}|[eE][+-]?\d++[\s,\]}])"
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)([\d.eE+-]++)'
)


def parse_json(json_expr: str, schema: str) -> Column:
    """Parse `json_expr` into the struct `schema`, nulling only the fields with a type mismatch.

    `from_json` is twice as fast as variant parsing but cannot distinguish malformed JSON from a type
    mismatch, so the few records it flags as corrupt are reparsed as variants.
    """
    wrapped = f"""concat('{{"values":[', {json_expr}, ',{{"_seal":', {_checksum_sql(json_expr)}, '}}]}}')"""
    schema_with_checksum = schema.removesuffix(">") + ",_seal:string>"
    parsed = f"from_json({wrapped}, 'values array<{schema_with_checksum}>, unfit string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"_attempt.unfit is null and get(_attempt.values, 1)._seal = {_checksum_sql(json_expr)}"
    return expr(
        _let_binding_sql(
            "_attempt",
            parsed,
            f"if({is_valid}, _attempt.values[0], {_variant_sql(json_expr, schema_with_checksum)})",
        )
    )


def parse_variant(
    json_expr: str, schema: str = "variant", field: str | None = None
) -> Column:
    """Parse `json_expr` as a variant, optionally extracting a top-level `field` and casting to `schema`."""
    return expr(_variant_sql(json_expr, schema, field))


def array_elements_sql(json_expr: str, field: str, all_objects_expr: str) -> str:
    """Build SQL that losslessly extracts the elements of a valid object's array `field` as JSON strings.

    Reading elements as strings preserves object key order but unquotes string elements, so those are
    requoted unless `all_objects_expr` is true. It also parses decimals as doubles, so if any decimal
    could lose precision, all decimals in that record are escaped as marked strings during parsing.
    """
    start_marker = f"""concat('"', {_checksum_sql(json_expr)}, '<')"""
    end_marker = f"""concat('>', {_checksum_sql(json_expr)}, '"')"""
    escaped = f"regexp_replace({json_expr}, {sql_string(_NEXT_DECIMAL_PATTERN)}, concat('$1', {start_marker}, '$2', {end_marker}))"
    raw_elements = f"from_json(_source, '{field} array<string>').{field}"
    requote = "(_part, _value) -> if(schema_of_variant(_value) in ('STRING', 'VOID'), to_json(_value), _part)"
    elements = f"if({all_objects_expr}, {raw_elements}, zip_with({raw_elements}, {_variant_sql('_source', 'array<variant>', field)}, {requote}))"
    unescape = f"_part -> if(_marked, replace(replace(_part, {start_marker}), {end_marker}), _part)"
    extracted = _let_binding_sql(
        "_source", f"if(_marked, {escaped}, {json_expr})", elements
    )
    return _let_binding_sql(
        "_marked",
        f"{json_expr} rlike {sql_string(_HIGH_PRECISION_NUMBER_PATTERN)}",
        f"transform({extracted}, {unescape})",
    )


def _variant_sql(json_expr: str, schema: str, field: str | None = None) -> str:
    value = (
        f"try_variant_get(_parsed, '$[0]{f'.{field}' if field else ''}', '{schema}')"
    )
    validated = f"if(try_variant_get(_parsed, '$[1]', 'string') = {_checksum_sql(json_expr)}, {value}, null)"
    return _let_binding_sql(
        "_parsed",
        f"try_parse_json(concat('[', {json_expr}, ',', {_checksum_sql(json_expr)}, ']'))",
        validated,
    )


def _let_binding_sql(name: str, value: str, expression: str) -> str:
    """Build SQL that binds an expensive `value` to `name` in `expression`, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _checksum_sql(json_expr: str) -> str:
    return f"string(xxhash64({json_expr}))"


def parse_json_fields(json_expr: str) -> Column:
    """Parse the top-level fields into a map of variants, or null if the input is not a JSON object."""
    return parse_variant(json_expr, "map<string,variant>")


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_map = str_to_map(lit("VOI:null,BOO:boolean,STR:string,ARR:array,OBJ:object"))
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(type_map, type_prefix), lit("number"))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of recomputing it."""
    return explode_outer(array(value))
