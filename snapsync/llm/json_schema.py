"""Validation of JSON values against JSON Schemas, as one Spark expression over two variant columns.

Schemas are column values, so each row can have its own. The supported keywords are those used in tool definitions:
`type`, `enum`, `minimum`, `maximum`, `properties`, `required`, `additionalProperties` and `items`, plus the boolean
schemas `true` and `false`. Other keywords are ignored, as the specification prescribes for unknown keywords.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _get_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(node["rule"], f"$.{name}", data_type)


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    """Build a validation node from a path, a value and its schema (`rule`), adding the value's JSON type (`kind`)."""
    first_char = F.left(F.to_json(value), F.lit(1))
    json_types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_by_first_char = F.create_map(
        *(F.lit(text) for pair in json_types.items() for text in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(type_by_first_char, first_char), F.lit("number")
    )
    return F.struct(
        path.alias("path"),
        value.alias("value"),
        schema.alias("rule"),
        json_type.alias("kind"),
    )


def _cast_if_kind(node: Column, json_type: str, data_type: str) -> Column:
    return F.when(node["kind"] == json_type, node["value"].try_cast(data_type))


def _get_children(node: Column) -> Column:
    """Return child nodes for the object properties or array elements that have a subschema."""
    property_schemas = _get_keyword(node, "properties", "map<string,variant>")

    def make_property_node(entry: Column) -> Column:
        schema = F.coalesce(
            F.try_element_at(property_schemas, entry["key"]),
            _get_keyword(node, "additionalProperties"),
        )
        return _make_node(
            F.concat(node["path"], F.lit("."), entry["key"]), entry["value"], schema
        )

    def make_element_node(value: Column, index: Column) -> Column:
        return _make_node(
            F.concat(node["path"], F.lit("["), index, F.lit("]")),
            value,
            _get_keyword(node, "items"),
        )

    properties = F.transform(
        F.map_entries(_cast_if_kind(node, "object", "map<string,variant>")),
        make_property_node,
    )
    elements = F.transform(
        _cast_if_kind(node, "array", "array<variant>"), make_element_node
    )
    return F.filter(
        F.coalesce(properties, elements, F.array()),
        lambda child: child["rule"].isNotNull(),
    )


def _validate_node(node: Column) -> Column:
    """Return the schema violations of a single node, without validating its children."""
    number = _cast_if_kind(node, "number", "double")
    types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    is_integer = F.coalesce(number == F.rint(number), F.lit(False))
    enum_values = F.transform(
        _get_keyword(node, "enum", "array<variant>"), lambda value: F.to_json(value)
    )
    checks = {
        "not_allowed": _get_keyword(node, "type").isNull()
        & (F.to_json(node["rule"]) == "false"),
        "wrong_type": ~(
            F.array_contains(types, node["kind"])
            | (F.array_contains(types, "integer") & is_integer)
        ),
        "not_in_enum": ~F.array_contains(enum_values, F.to_json(node["value"])),
        "out_of_range": (number < _get_keyword(node, "minimum", "double"))
        | (number > _get_keyword(node, "maximum", "double")),
    }
    violations = F.array(
        *(
            F.when(failed, F.concat(F.lit(f"{name}:"), node["path"]))
            for name, failed in checks.items()
        )
    )
    keys = F.map_keys(_cast_if_kind(node, "object", "map<string,variant>"))
    missing_keys = F.coalesce(
        F.array_except(_get_keyword(node, "required", "array<string>"), keys), F.array()
    )
    required_violations = F.transform(
        missing_keys,
        lambda key: F.concat(F.lit("missing:"), node["path"], F.lit("."), key),
    )
    return F.filter(
        F.concat(violations, required_violations),
        lambda violation: violation.isNotNull(),
    )


def schema_depth(schema: Column) -> Column:
    """Return an upper bound on the nesting depth of a schema given as a JSON string."""
    return F.regexp_count(schema, F.lit(r'"(?:properties|additionalProperties|items)"'))


def find_violations(value: Column, schema: Column, depth: Column) -> Column:
    """Validate a variant value against a variant schema and return sorted `<violation>:<path>` strings.

    The value is traversed breadth-first, down to the schema's `depth`. A valid value yields an empty array.
    """

    def validate_level(acc: Column, _: Column) -> Column:
        violations = F.concat(
            acc["found"], F.flatten(F.transform(acc["due"], _validate_node))
        )
        return F.struct(
            F.flatten(F.transform(acc["due"], _get_children)).alias("due"),
            violations.alias("found"),
        )

    initial = F.struct(
        F.array(_make_node(F.lit("$"), value, schema)).alias("due"),
        F.array().alias("found"),
    )
    acc_type = "struct<due:array<struct<path:string,value:variant,rule:variant,kind:string>>,found:array<string>>"
    levels = F.sequence(F.lit(0), depth)
    return F.aggregate(
        levels,
        initial.cast(acc_type),
        validate_level,
        lambda acc: F.sort_array(acc["found"]),
    )
