"""Strict JSON parsing with Spark's built-in parsers.

A *record* is a string containing exactly one valid JSON object. A *field* is the value at a case-sensitive
dotted path, as a string: strings are unescaped, numbers and booleans kept verbatim, objects and arrays kept as JSON.

By default, Spark's parsers stop after the first value and ignore trailing content, so two records concatenated
by a broken upload would be accepted as one. Each input is therefore parsed inside a wrapper: an array in which
an end sentinel must follow exactly one value.
"""

import re
import secrets
import sys
from collections.abc import Collection, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from logwharf.functions.evaluation import let, with_pushdown_barrier
from logwharf.functions.sql_text import (
    Projections,
    apply_projections,
    sql_let,
    sql_name,
    sql_text,
)

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NO_LIMIT = str(2**31 - 1)
# Spark cannot serialize values nested deeper than this back to JSON.
_MAX_SERIALIZATION_DEPTH = 1000
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
    "columnNameOfCorruptRecord": "unfit",
}

# Randomly generated per process so that input data cannot forge the end sentinel.
_WRAPPER_KEY = f"frame_{secrets.token_hex(8)}"
_END_SENTINEL = f'{{"{_WRAPPER_KEY}":""}}'
# Prepended to strings to distinguish them from other JSON values, which never start with this prefix.
_STRING_PREFIX = "s"

# Matches a float that Spark reserialized when reading it as a string: 5.10 comes back as 5.1.
_RESERIALIZED_FLOAT = r'^(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
# In valid JSON, matches a key's closing quote followed by an unquoted number with a fraction or exponent.
_KEY_AND_FLOAT = r'([^\s\\{\[,:]"\s*:\s*)(-?\d+[.eE][-+eE\d]*)'

# In valid JSON, matches all keys and punctuation up to the next string or number, then that value.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UP_TO_VALUE = rf'\G((?:[^"\d-]++|"{_STRING_BODY}"(?=\s*:))*+)(?:(?<quote>"){_STRING_BODY}"|[-\d][-+.eE\d]*)'

# In valid JSON, these match up to the next bracket, or the next bracket or comma, outside string literals.
_UP_TO_BRACKET = re.compile(rf'(?:[^"\[\]{{}}]++|"{_STRING_BODY}")*+(.)')
_UP_TO_BRACKET_OR_COMMA = re.compile(rf'(?:[^"\[\]{{}},]++|"{_STRING_BODY}")*+(.)')

# Maps variant type name prefixes to JSON types; all other types are numbers.
_JSON_TYPES = {
    "ARR": "array",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "STR": "string",
}


def _wrap_json_sql(text: str) -> str:
    return f"""concat('{{"{_WRAPPER_KEY}":[', {text}, ',{_END_SENTINEL}]}}')"""


def _parse_json_sql(text: str, schema: str) -> str:
    options = ", ".join(
        sql_text(part) for option in _STRICT_JSON_OPTIONS.items() for part in option
    )
    return f"from_json({_wrap_json_sql(text)}, {sql_text(f'{_WRAPPER_KEY} array<{schema}>, unfit string')}, map({options}))"


def _is_json_sql(text: str) -> str:
    # A field missing from the schema is only validated and skipped, which works at any nesting depth.
    as_array = _parse_json_sql(
        f"""concat('{{"value":[', {text}, '],"{_WRAPPER_KEY}":""}}')""",
        f"struct<{_WRAPPER_KEY}: string>",
    )
    as_member = _parse_json_sql(
        f"""concat('{{"value":', {text}, ',"{_WRAPPER_KEY}":""}}')""",
        f"struct<{_WRAPPER_KEY}: string>",
    )
    is_valid = f"_frame.unfit IS NULL AND get(_frame.{_WRAPPER_KEY}, 0).{_WRAPPER_KEY} IS NOT NULL"
    # Only a single value is valid both as the contents of an array and as the value of an object member.
    return f"({sql_let('_frame', as_array, is_valid)} AND {sql_let('_frame', as_member, is_valid)})"


def is_json(text_column: str) -> Column:
    """Check whether the column contains exactly one valid JSON value of any type. Never returns null."""
    return expr(_is_json_sql(sql_name(text_column)))


def _stringify_nested_json(valid_json: str, depth: int) -> str:
    """Build SQL that encodes each object or array nested inside ``depth`` others as a JSON string."""
    is_opening = "right(_part, 1) IN ('[', '{')"
    end_offset = "_at.end + length(_part)"
    merge_expr = f"""named_struct(
        'depth', _at.depth + if({is_opening}, 1, -1),
        'end', {end_offset},
        'cuts', CASE
            WHEN _at.depth = {depth} AND {is_opening} THEN _at.cuts || array({end_offset} - 1)
            WHEN _at.depth = {depth + 1} AND NOT {is_opening} THEN _at.cuts || array({end_offset})
            ELSE _at.cuts END)"""
    parts = f"regexp_extract_all({valid_json}, {sql_text(_UP_TO_BRACKET.pattern)}, 0)"
    split_offsets = f"aggregate({parts}, named_struct('depth', 0, 'end', 0, 'cuts', array(0)), (_at, _part) -> {merge_expr}).cuts"
    segment = f"substr({valid_json}, _cut + 1, coalesce(get(_cuts, _no + 1) - _cut, {_NO_LIMIT}))"
    quoted = f"transform(_cuts, (_cut, _no) -> if(_no % 2 = 0, {segment}, btrim(to_json(array({segment})), '[]')))"
    return sql_let("_cuts", split_offsets, f"array_join({quoted}, '')")


def _parse_record_sql(text: str, schema: str, depth: int) -> str:
    """Build SQL that parses ``text`` with ``schema``, yielding null if it is not a record.

    ``schema`` must be ``depth`` levels deep and able to hold the end sentinel.
    """
    is_single_value = f"get(_parsed.{_WRAPPER_KEY}, 1)['{_WRAPPER_KEY}'] IS NOT NULL"
    # Spark flags syntax errors, type mismatches and values too deep to serialize alike; revalidate to tell them apart.
    record_expr = f"""CASE
        WHEN {is_single_value} AND _parsed.unfit IS NULL THEN _parsed.{_WRAPPER_KEY}[0]
        WHEN {text} IS NULL OR NOT ({text} RLIKE '^\\\\s*[{{]' AND {_is_json_sql(text)}) THEN NULL
        WHEN {is_single_value} AND length({text}) < {2 * _MAX_SERIALIZATION_DEPTH} THEN _parsed.{_WRAPPER_KEY}[0]
        ELSE get({_parse_json_sql(_stringify_nested_json(text, depth), schema)}.{_WRAPPER_KEY}, 0) END"""
    return sql_let("_parsed", _parse_json_sql(text, schema), record_expr)


def _is_reserialized_float(value: str) -> str:
    # Prefilter with cheap byte comparisons so that nearly all values skip the regex.
    is_candidate = (
        f"""{value} < ':' AND (contains({value}, '.') OR startswith({value}, '"'))"""
    )
    return f"{is_candidate} AND {value} RLIKE {sql_text(_RESERIALIZED_FLOAT)}"


def _quote_floats(text: str) -> str:
    return f"""regexp_replace({text}, {sql_text(_KEY_AND_FLOAT)}, '$1"$2"')"""


def _prefix_string_values(text: str, keys: Iterable[str]) -> str:
    """Build SQL that prepends ``_STRING_PREFIX`` to the string values of ``keys``, including Unicode-escaped keys."""
    key_patterns = (
        "".join(rf"(?:\x{{{ord(c):x}}}|\\u(?i:{ord(c):04x}))" for c in key)
        for key in keys
    )
    pattern = rf'"(?:{"|".join(key_patterns)})"\s*:\s*"'
    return f"regexp_replace({text}, {sql_text(pattern)}, '$0{_STRING_PREFIX}')"


def _build_struct_schema(paths: Iterable[str]) -> str:
    """Build a nested struct schema with a string field at each dotted path."""
    subpaths_by_key = {}
    for key, _, subpath in (path.partition(".") for path in paths):
        subpaths_by_key.setdefault(key, []).append(subpath)
    fields = (
        f"{sql_name(key)}: {_build_struct_schema(subpaths) if all(subpaths) else 'string'}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"struct<{', '.join(fields)}>"


def build_field_projections(
    text_column: str,
    paths: Mapping[str, str],
    flag: str = "is_record",
    strings_only: Collection[str] = (),
) -> Projections:
    """Build the SQL projections that implement ``with_fields``."""
    text = sql_name(text_column)
    prefixed_text = (
        _prefix_string_values(
            text, (paths[name].rpartition(".")[2] for name in strings_only)
        )
        if strings_only
        else text
    )

    def build_field_expr(name: str, index: int) -> str:
        value = f"_fields[{index}]"
        return (
            f"if(startswith({value}, '{_STRING_PREFIX}'), substr({value}, 2), NULL)"
            if name in strings_only
            else value
        )

    values = ", ".join(
        ".".join(["_record", *map(sql_name, path.split("."))])
        for path in paths.values()
    )
    json_paths = ", ".join(sql_text(f"$.{path}") for path in paths.values())
    reparsed_value = f"get_json_object({_quote_floats(text)}, _path)"
    original_value = f"if({_is_reserialized_float('_value')}, coalesce({reparsed_value}, _value), _value)"
    fields = f"zip_with(array({values}), array({json_paths}), (_value, _path) -> {original_value})"
    record = _parse_record_sql(
        prefixed_text,
        _build_struct_schema([*paths.values(), _WRAPPER_KEY]),
        1 + max(path.count(".") for path in paths.values()),
    )
    parsed = sql_let("_record", record, f"if(_record IS NULL, NULL, {fields})")
    aliased_fields = [
        f"{build_field_expr(name, index)} AS {name}" for index, name in enumerate(paths)
    ]
    return [
        ["*", f"explode(array({parsed})) AS _fields"],
        ["* EXCEPT (_fields)", f"_fields IS NOT NULL AS {flag}", *aliased_fields],
    ]


def with_fields(
    df: DataFrame,
    text_column: str,
    paths: Mapping[str, str],
    *,
    flag: str = "is_record",
    strings_only: Collection[str] = (),
) -> DataFrame:
    """Add a string column for each entry of ``paths`` (column name to path), parsing each input once.

    The boolean column ``flag`` indicates whether the input is a record; if it is not, all fields are null.
    Columns named in ``strings_only`` are null unless their JSON value is a string.
    """
    return apply_projections(
        df, build_field_projections(text_column, paths, flag, strings_only)
    )


def with_members(df: DataFrame, text_column: str) -> DataFrame:
    """Add a ``members`` map of top-level keys to field values and an ``is_record`` flag."""
    text = sql_name(text_column)
    schema = "map<string, string>"
    original_value = f"if({_is_reserialized_float('_value')}, {_parse_record_sql(_quote_floats(text), schema, 1)}[_key], _value)"
    members = expr(
        f"transform_values({_parse_record_sql(text, schema, 1)}, (_key, _value) -> {original_value})"
    )
    return df.withColumn("members", with_pushdown_barrier(members)).withColumn(
        "is_record", col("members").isNotNull()
    )


def with_variant(df: DataFrame, text_column: str, output_column: str) -> DataFrame:
    """Parse ``text_column`` into a variant column, for logic that depends on JSON value types.

    The result is null unless the input is exactly one valid JSON value within Spark's variant limits.
    """
    # Duplicate keys are valid JSON, but the variant parser only accepts them with this session config.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def unwrap(wrapper: Column) -> Column:
        is_single_value = try_variant_get(
            wrapper, f"$.{_WRAPPER_KEY}[1].{_WRAPPER_KEY}", "string"
        ).isNotNull()
        return when(
            is_single_value, try_variant_get(wrapper, f"$.{_WRAPPER_KEY}[0]", "variant")
        )

    return df.withColumn(
        output_column,
        with_pushdown_barrier(
            let(try_parse_json(expr(_wrap_json_sql(sql_name(text_column)))), unwrap)
        ),
    )


def _iter_array_elements(valid_array: str) -> Iterator[str]:
    depth = 1
    start = pos = valid_array.index("[") + 1
    while depth:
        match = (_UP_TO_BRACKET_OR_COMMA if depth == 1 else _UP_TO_BRACKET).match(
            valid_array, pos
        )
        delimiter, pos = match[1], match.end()
        depth += (delimiter in "[{") - (delimiter in "]}")
        if (delimiter == "," or not depth) and (
            element := valid_array[start : pos - 1].strip()
        ):
            yield element
            start = pos


def split_json_array(text_column: str) -> Column:
    """Split a single valid JSON array into its verbatim elements; return null for any other input.

    Spark's parsers would reserialize each element, turning an id like ``1.50`` into ``1.5``.
    """

    @arrow_udf("array<string>")
    def split(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                json_array and list(_iter_array_elements(json_array))
                for json_array in arrays.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    text = col(text_column)
    return split(when(text.rlike(r"^\s*\[") & is_json(text_column), text))


def mask_json_values(valid_json: Column) -> Column:
    """Replace each JSON string value with ``"0"`` and each number with ``0``, preserving keys and types.

    Millions of records share only a few structures, so group by this column before analysing their schemas.
    """
    return regexp_replace(valid_json, _UP_TO_VALUE, "$1${quote}0${quote}")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``array``, ``boolean``, ``null``, ``number``, ``object`` or ``string``."""
    type_map = create_map(
        *[lit(text) for entry in _JSON_TYPES.items() for text in entry]
    )
    type_name = try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def object_members(value: Column) -> Column:
    """Convert a variant object to a map; return null if the variant is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")
