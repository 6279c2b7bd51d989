"""Parse one page of a YAML or JSON list into entries. Runs inside Spark tasks.

Both parsers return a JSON string per entry, and None for an invalid entry or page.
"""

import json
import re
from collections.abc import Mapping

_NULL = "tag:yaml.org,2002:null"
_BOOLEAN = "tag:yaml.org,2002:bool"
_ELEMENT_SEPARATOR = re.compile(r"\s*[\[,]\s*")
_STRING_OR_DELIMITER = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{},]', re.DOTALL)
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}


def json_elements(page: str | None) -> list[str] | None:
    """Return the raw text of each element, or None if ``page`` is not exactly one JSON array."""
    # Keep numbers as strings. int() rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    try:
        values = decoder.decode(page)
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(values, list):
        return None
    elements, end = [], 0
    for _ in values:
        start = _ELEMENT_SEPARATOR.match(page, end).end()
        end = decoder.raw_decode(page, start)[1]
        elements.append(page[start:end])
    return elements


def first_list_comma(chunk: str, in_string: bool, depth: int) -> int | None:
    """Return the offset of the first top-level comma in a JSON array chunk, or None.

    ``in_string`` and ``depth`` give the parser state at the start of the chunk.
    """
    for token in _STRING_OR_DELIMITER.finditer('"' * in_string + chunk):
        if token[0] == "," and depth == 1:
            return token.start() - in_string
        depth += _DEPTH_DELTAS.get(token[0], 0)
    return None


def yaml_entries(
    page: str | None,
    shape: Mapping,
    never_null: tuple[str, ...],
    renames: Mapping[str, str],
) -> list[str | None] | None:
    """Parse YAML list entries against the schema ``shape``, listing unknown keys in ``extra_keys``.

    A schema is ``str`` for any scalar (kept verbatim), ``bool`` for a boolean, a list of one
    schema, or a mapping of keys to schemas. Keys in ``never_null`` may be absent but not null.
    """
    import yaml

    def get_fields(node: yaml.Node) -> dict[str, yaml.Node]:
        if not isinstance(node, yaml.MappingNode):
            raise TypeError("not a mapping")
        yaml.constructor.SafeConstructor().flatten_mapping(node)
        return {renames.get(key.value, key.value): value for key, value in node.value}

    def parse_node(node: yaml.Node | None, schema):
        if node is None or node.tag == _NULL:
            return None
        if isinstance(schema, Mapping):
            fields = get_fields(node)
            return {
                key: parse_node(fields.get(key), subschema)
                for key, subschema in schema.items()
            }
        if isinstance(schema, list) and isinstance(node, yaml.SequenceNode):
            return [parse_node(item, *schema) for item in node.value]
        if schema is bool and node.tag == _BOOLEAN:
            return node.value.lower() in ("true", "yes", "on")
        if schema is str and isinstance(node, yaml.ScalarNode):
            return node.value
        raise TypeError("wrong shape")

    def parse_entry(node: yaml.Node) -> str | None:
        try:
            fields = get_fields(node)
            parsed = parse_node(node, shape)
        except (TypeError, yaml.YAMLError):
            return None
        if any(key in fields and parsed[key] is None for key in never_null):
            return None
        return json.dumps(
            {**parsed, "extra_keys": sorted(fields.keys() - parsed.keys())}
        )

    try:
        root = yaml.compose(page or "", yaml.SafeLoader)
    except (yaml.YAMLError, RecursionError):
        return None
    return (
        list(map(parse_entry, root.value))
        if isinstance(root, yaml.SequenceNode)
        else None
    )
