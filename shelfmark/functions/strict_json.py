"""Strict JSON reading that keeps numbers as written, in built-in expressions only.

On its own, `from_json` ignores text after the first value, rewrites `1.50` as `1.5` and cannot
tell `"1"` from `1` in a map of strings. So one regular expression first turns every string and
number into a tagged string of the form `"<number>:<string>"`, with one half empty, and an
untagged end mark is put behind the document. No document can forge that mark, so finding it in
its place proves that the whole text was one valid value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from shelfmark.functions.evaluation import bind_once

_STRING_BODY = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR = rf'"({_STRING_BODY})"|(?<=[:,\[\s])({_NUMBER})(?=\s*+[,\]}}])'
_TAGGED_SCALAR = rf'"([^:"]++):"|("):({_STRING_BODY}")'

# Nearly all metadata nests no more than once. That much a pattern can validate, and much faster.
_WHITESPACE = r"[ \t\r\n]*+"
_VALID_STRING = r'"(?:(?>[^"\\\x00-\x1F]+)|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_PRIMITIVE_VALUE = f"(?:{_VALID_STRING}|{_NUMBER}|true|false|null)"
_KEY = f"{_VALID_STRING}{_WHITESPACE}:{_WHITESPACE}"
_ITEMS_TEMPLATE = (
    rf"{_WHITESPACE}(?:%s{_WHITESPACE}(?:,{_WHITESPACE}(?![\]}}])|(?=[\]}}])))*+"
)
_SHALLOW_VALUE = rf"(?:{_PRIMITIVE_VALUE}|\[{_ITEMS_TEMPLATE % _PRIMITIVE_VALUE}\]|\{{{_ITEMS_TEMPLATE % (_KEY + _PRIMITIVE_VALUE)}\}})"
_SHALLOW_OBJECT = (
    rf"^{_WHITESPACE}\{{{_ITEMS_TEMPLATE % (_KEY + _SHALLOW_VALUE)}\}}{_WHITESPACE}\z"
)

_END_SENTINEL = "end"
_ENTRIES_SCHEMA = "array<struct<key: string, tagged: string>>"
_MEMBERS_SCHEMA = MapType(StringType(), StringType())
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object(text: Column | str) -> Column:
    """Whether the text is exactly one valid JSON object."""
    shallow = F.coalesce(F.rlike(text, F.lit(_SHALLOW_OBJECT)), F.lit(False))
    return shallow | _parse_tagged(text, _MEMBERS_SCHEMA).isNotNull()


def object_keys(text: Column | str, normalize: Callable[[Column], Column]) -> Column:
    """The distinct normalized top-level keys; null unless the text is a JSON object."""
    return F.array_distinct(
        _normalized_keys(_parse_tagged(text, _MEMBERS_SCHEMA), normalize)
    )


def object_entries(
    text: Column | str, normalize: Callable[[Column], Column] = lambda key: key
) -> Column:
    """The top-level entries as structs of `key` and `tagged`; null unless the text is an object.

    Among keys that are equal once normalized, the last in the text wins. Read `tagged` with
    `value_text` and `value_type`, best after exploding, where they run as generated code.
    """

    def entries(members: Column, keys: Column) -> Column:
        pairs = F.arrays_zip(keys, F.map_values(members)).cast(_ENTRIES_SCHEMA)
        repeats = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(repeats, _deduplicate_keys(pairs)).otherwise(pairs)

    return bind_once(
        _parse_tagged(text, _MEMBERS_SCHEMA),
        lambda members: bind_once(
            _normalized_keys(members, normalize), lambda keys: entries(members, keys)
        ),
    )


def value_type(tagged: Column) -> Column:
    """`string`, `number`, `boolean`, `null`, `array` or `object`."""
    return (
        F.when(tagged.startswith(":"), "string")
        .when(tagged.endswith(":"), "number")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .when(tagged.isNull(), "null")
        .otherwise("boolean")
    )


def value_text(tagged: Column) -> Column:
    """A string's content, null for JSON null, and otherwise compact JSON text."""
    return (
        F.when(tagged.startswith(":"), _strip_tag(tagged))
        .when(tagged.endswith(":"), F.substring_index(tagged, ":", 1))
        .otherwise(
            F.regexp_replace(_unescape_surrogates(tagged), _TAGGED_SCALAR, "$1$2$3")
        )
    )


def extract_records(
    text: Column | str, path: Sequence[str], fields: Sequence[str]
) -> Column:
    """The list of objects under `path`, as structs of `fields`; null if there is no such list.

    Each field is a struct of one `value`, or null if the object lacks the field. That keeps an
    absent field apart from an explicit null. An element that is no object lacks every field.
    """
    kind: DataType = ArrayType(StringType())
    for step in reversed(path):
        kind = StructType().add(f":{step}", kind)
    records = _parse_tagged(text, kind.add(_END_SENTINEL, StringType()))
    for step in path:
        records = records[f":{step}"]

    def member(record: Column, name: str) -> Column:
        from_end = F.array_position(F.reverse(F.map_keys(record)), f":{name}").cast(
            "int"
        )
        last_value = bind_once(
            F.element_at(F.map_values(record), -from_end), value_text
        )
        return F.when(from_end > 0, F.struct(last_value.alias("value"))).alias(name)

    def read(record: Column) -> Column:
        return F.struct(*[member(record, name) for name in fields])

    def members(element: Column) -> Column:
        return F.when(element.startswith("{"), F.from_json(element, _MEMBERS_SCHEMA))

    return F.transform(F.transform(records, members) if fields else records, read)


def _parse_tagged(text: Column | str, kind: DataType) -> Column:
    """The document with its scalars tagged; null unless it is valid and of the given shape."""
    tagged = F.regexp_replace(text, _SCALAR, '"$2:$1"')
    marked = F.concat(F.lit("["), tagged, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    return bind_once(
        F.from_json(marked, ArrayType(kind), _STRICT_JSON_OPTIONS),
        lambda pair: F.when(F.get(pair, 1)[_END_SENTINEL].isNotNull(), F.get(pair, 0)),
    )


def _strip_tag(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(2))


def _normalized_keys(members: Column, normalize: Callable[[Column], Column]) -> Column:
    return F.transform(F.map_keys(members), lambda key: normalize(_strip_tag(key)))


def _deduplicate_keys(entries: Column) -> Column:
    """Sort by key and place, and keep each entry that the next one doesn't repeat."""
    placed = F.transform(
        entries,
        lambda entry, at: F.struct(entry["key"].alias("key"), at, entry.alias("entry")),
    )
    return bind_once(
        F.sort_array(placed),
        lambda ordered: F.filter(
            ordered,
            lambda this, index: ~this["key"].eqNullSafe(
                F.get(ordered, index + 1)["key"]
            ),
        ),
    )["entry"]


def _unescape_surrogates(nested: Column) -> Column:
    """Spell out characters beyond U+FFFF, which alone come back escaped in nested JSON text.

    The text is quoted as a JSON string that protects every other escape, and decoded again.
    """
    protected = F.regexp_replace(nested, r'(\\)\\|"|\\(?!uD)', r"\\$1$0")
    quoted = F.concat(F.lit('["'), protected, F.lit('"]'))
    return F.when(nested.contains(r"\uD"), F.get_json_object(quoted, "$[0]")).otherwise(
        nested
    )
