"""Pure-Python rules for document bodies stored as relaxed extended JSON.

Everything here works on one body at a time and is called from Arrow-batched
pandas UDFs, so Spark partitions and shuffles the work while these helpers
only decide what a single document means.

A body is *valid* when it is RFC 8259 JSON (white space around the value is
allowed, repeated keys are not an error, the last value wins).  Numbers keep
the text they were written with, so callers can tell ``1`` from ``1.0`` and
can show numbers exactly as stored.

Extended-JSON wrappers are objects whose only key is one of ``$oid``,
``$date``, ``$numberDecimal`` or ``$numberLong``; each is a value kind of its
own.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import sys
from decimal import Context, Decimal, InvalidOperation, ROUND_HALF_UP

# Keys that make a one-key object an extended-JSON wrapper, with the kind
# each one stands for.
WRAPPER_KINDS = {
    "$oid": "oid",
    "$date": "date",
    "$numberDecimal": "decimal",
    "$numberLong": "long",
}

# Inferred Spark type, in short form, of each non-null value kind.
KIND_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "number": "double",
    "string": "string",
    "oid": "string",
    "date": "timestamp",
    "decimal": "decimal(38,18)",
    "long": "bigint",
    "object": "struct",
    "array": "array",
}

NUMERIC_TYPES = {"bigint", "double", "decimal(38,18)"}

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
_DIGITS = re.compile(r"[0-9]+\Z")
_HALF = re.compile("[\ud800-\udfff]")
_MOMENT = re.compile(r"\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:[Zz]|[+-]\d\d(?::?\d\d)?)\Z")
_JSON_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\Z")
_NUMERIC_TEXT = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")


class Number(str):
    """A JSON number, kept as the exact text it was written with."""

    __slots__ = ()

    @property
    def is_integer(self) -> bool:
        return not any(c in self for c in ".eE")


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


_NUMBERS = {"parse_float": Number, "parse_int": Number, "parse_constant": _reject_constant}

# The standard library's fast scanner has a fixed limit of depth; its scanner in
# Python only that of the interpreter.
_deep = json.JSONDecoder(**_NUMBERS)
_deep.scan_once = json.scanner.py_make_scanner(_deep)


def _parse_deep(text: str):
    usual = sys.getrecursionlimit()
    sys.setrecursionlimit(usual + 4 * (text.count("[") + text.count("{")))
    try:
        return _deep.decode(text)
    finally:
        sys.setrecursionlimit(usual)


def parse(text):
    """Parse a body, however deep it nests; returns ``(status, value)``.

    status is ``"object"`` for a JSON object, ``"not_object"`` for any other
    valid JSON value and ``"unparseable"`` for text that is not JSON.
    """
    if text is None:
        return "unparseable", None
    try:
        try:
            value = json.loads(text, **_NUMBERS)
        except RecursionError:
            value = _parse_deep(text)
    except ValueError:
        return "unparseable", None
    if isinstance(value, dict):
        return "object", value
    return "not_object", value


def whole(text) -> int:
    """An integer from its digits. Python refuses thousands of digits; any
    number longer than that stands for one beyond every column type."""
    sign, digits = ("-" if text.startswith("-") else ""), text.lstrip("+-").lstrip("0")
    return int(text) if len(digits) <= 1000 and len(text) <= 4000 else int(sign + "1" + "0" * 1000) if digits else 0


def json_text(value: str) -> str:
    """A string as JSON; half surrogates, which no encoding holds, stay escaped."""
    text = json.dumps(value, ensure_ascii=False)
    return _HALF.sub(lambda c: f"\\u{ord(c.group()):04x}", text)


def wrapper_kind(value):
    """The wrapper kind of an object, or None when it is a plain object."""
    if isinstance(value, dict) and len(value) == 1:
        (key,) = value
        return WRAPPER_KINDS.get(key)
    return None


def kind(value) -> str:
    """The JSON kind of a parsed value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, Number):
        return "integer" if value.is_integer else "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return wrapper_kind(value) or "object"


def inferred_type(value):
    """Short Spark type name for one value, or None for JSON null.

    Integers beyond 64 bits count as doubles.  Objects and arrays give the
    markers ``struct`` and ``array``; their members are typed separately.
    """
    k = kind(value)
    if k == "null":
        return None
    if k == "integer" and not _LONG_MIN <= whole(value) <= _LONG_MAX:
        return "double"
    return KIND_TYPES[k]


# -- compact JSON text -------------------------------------------------------


def _scalar(value) -> str:
    if isinstance(value, Number):
        return str.__str__(value)
    if isinstance(value, str):
        return json_text(value)
    return json.dumps(value)


class _Raw(str):
    """Text that is already JSON."""


def compact(value) -> str:
    """Compact JSON text of a parsed value, numbers exactly as written."""
    out, left = [], [value]
    while left:
        value = left.pop()
        if isinstance(value, _Raw):
            out.append(value)
        elif isinstance(value, (list, dict)):
            named = isinstance(value, dict)
            out.append("{" if named else "[")
            left.append(_Raw("}" if named else "]"))
            parts = [[_Raw(","), _Raw(json_text(k) + ":"), v] for k, v in value.items()] if named else [[_Raw(","), v] for v in value]
            if parts:
                del parts[0][0]
            left += [x for part in reversed(parts) for x in reversed(part)]
        else:
            out.append(_scalar(value))
    return "".join(out)


# -- dates -------------------------------------------------------------------


def date_value(inner):
    """The instant of a ``$date`` wrapper's content, or None when unusable.

    The content is ISO-8601 text or a ``$numberLong`` wrapper of epoch
    milliseconds.
    """
    if isinstance(inner, dict) and wrapper_kind(inner) == "long":
        inner = inner["$numberLong"]
        try:
            return _EPOCH + _dt.timedelta(milliseconds=int(str(inner)))
        except (ValueError, OverflowError):
            return None
    if isinstance(inner, Number):
        try:
            return _EPOCH + _dt.timedelta(milliseconds=int(Decimal(inner)))
        except (ValueError, OverflowError, InvalidOperation):
            return None
    if isinstance(inner, str):
        try:
            moment = _dt.datetime.fromisoformat(inner)
        except ValueError:
            return None
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=_dt.timezone.utc)
        return moment.astimezone(_dt.timezone.utc)
    return None


def iso_millis(moment) -> str:
    """ISO-8601 UTC text of an instant, cut to milliseconds."""
    return moment.strftime("%Y-%m-%dT%H:%M:%S.") + f"{moment.microsecond // 1000:03d}Z"


def iso_micros(moment) -> str:
    """ISO-8601 UTC text of an instant with microseconds."""
    return moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


# -- leaf text ---------------------------------------------------------------


def value_text(value):
    """Text of a value: strings and wrapper contents as they are, dates as
    ISO-8601 UTC with milliseconds, numbers as written, else compact JSON.
    JSON null gives None."""
    k = kind(value)
    if k == "null":
        return None
    if k == "string":
        return _HALF.sub("\ufffd", value)
    if k in ("oid", "decimal", "long"):
        inner = next(iter(value.values()))
        return _HALF.sub("\ufffd", inner) if isinstance(inner, str) else compact(inner)
    if k == "date":
        moment = date_value(value["$date"])
        return None if moment is None else iso_millis(moment)
    return compact(value)


def path_step(key: str) -> str:
    """One step of a dotted path; keys holding a dot are back-quoted."""
    return f"`{key}`" if "." in key else key


def leaves(doc):
    """``(path, kind, text)`` for every leaf of a document object.

    Leaves are values that are not objects, empty objects and wrappers;
    arrays are leaves and are not descended.
    """
    out, left = [], [(None, doc)]
    while left:
        path, value = left.pop()
        k = kind(value)
        if path is None or (k == "object" and value):
            prefix = "" if path is None else path + "."
            left += [(prefix + path_step(key), member) for key, member in reversed(value.items())]
        else:
            out.append((path, k, value_text(value)))
    return out


# -- schema inference ---------------------------------------------------------
#
# What is known of a field's type is a node: the short type names of its values
# and, by key, the nodes of what they hold. An array's elements share one node,
# under the key None. Nodes of many documents merge into one, whose size follows
# the variety of the documents. As text, a node is the flat list of its parts
# with their depth.


def type_node():
    return set(), {}


def note_types(node, value) -> None:
    """Add the types of a value and of everything inside it to a node."""
    left = [(node, value)]
    while left:
        (types, below), value = left.pop()
        t = inferred_type(value)
        if t is not None:
            types.add(t)
        if t == "struct":
            left += [(below.setdefault(key, type_node()), member) for key, member in value.items()]
        elif t == "array":
            left += [(below.setdefault(None, type_node()), element) for element in value]


def node_text(node) -> str:
    """A node as text, the same for equal nodes."""
    out, left = [], [(0, None, node)]
    while left:
        depth, key, (types, below) = left.pop()
        out.append([depth, key, sorted(types)])
        left += [(depth + 1, k, below[k]) for k in sorted(below, key=lambda k: (k is not None, k or ""), reverse=True)]
    return json.dumps(out, separators=(",", ":"))


def merged_nodes(texts):
    """One node from the texts of several."""
    root = type_node()
    for text in texts:
        path = []
        for depth, key, types in json.loads(text):
            del path[depth:]
            path.append(path[-1][1].setdefault(key, type_node()) if path else root)
            path[-1][0].update(types)
    return root


def merge_types(types) -> str | None:
    """Merge the types seen at one place (None if there are none)."""
    if not types:
        return None
    if len(types) == 1:
        return next(iter(types))
    if types <= NUMERIC_TYPES:
        return "double" if "double" in types else "decimal(38,18)"
    return "string"


def members(node) -> list:
    """The named nodes of a struct, sorted by name."""
    return sorted((item for item in node[1].items() if item[0] is not None), key=lambda item: item[0])


def type_text(node) -> str:
    """Spark's short form of a node's type, e.g. ``struct<a:bigint,b:array<string>>``.
    What has no typed value is a string."""
    out, left = [], [node]
    while left:
        node = left.pop()
        if isinstance(node, str):
            out.append(node)
            continue
        t = merge_types(node[0]) or "string"
        if t == "struct":
            parts = [x for name, member in members(node) for x in (",", name + ":", member)]
            left += [">", *reversed(parts[1:]), "struct<"]
        elif t == "array":
            left += [">", node[1].get(None, "string"), "array<"]
        else:
            out.append(t)
    return "".join(out)


# -- conversion to a target type ---------------------------------------------
#
# Targets are described by small tuples so that they can be shipped to
# executors cheaply:  ("string",), ("bigint",), ("int",), ("double",),
# ("boolean",), ("timestamp",), ("date",), ("decimal", precision, scale),
# ("struct", ((name, target), ...)), ("array", element_target).


def _decimal_text(text, precision, scale):
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    if not number.is_finite() or number.adjusted() >= precision - scale:
        return None
    # Python's default context holds 28 digits, Spark's decimals up to 38.
    number = number.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP, context=Context(prec=precision + scale + 1))
    digits = len(number.as_tuple().digits)
    integer_digits = max(digits - scale, 0) if number != 0 else 0
    if integer_digits > precision - scale:
        return None
    return format(number, "f")


def _integer(value, low, high):
    k = kind(value)
    if k == "integer":
        number = whole(value)
    elif k == "long":
        try:
            number = whole(str(value["$numberLong"]))
        except ValueError:
            return None
    else:
        return None
    return number if low <= number <= high else None


def convert_inferred(value, target):
    """Convert a value for an inferred column: wrappers are decoded, and a
    value in a string column that is not a string becomes its compact text.
    Returns a value that serialises to JSON text Spark's parser reads back
    into the target type (None when the value does not fit)."""
    if value is None:
        return None
    name = target[0]
    k = kind(value)
    if name == "string":
        if k in ("string", "oid", "decimal", "long", "date"):
            return value_text(value) if k != "date" else _date_or_none(value)
        return compact(value)
    if name in ("bigint", "int"):
        bits = 63 if name == "bigint" else 31
        return _integer(value, -(2**bits), 2**bits - 1)
    if name == "double":
        return _double(value)
    if name == "decimal":
        if k in ("integer", "number"):
            text = _decimal_text(str.__str__(value), target[1], target[2])
        elif k in ("decimal", "long"):
            text = _decimal_text(str(next(iter(value.values()))), target[1], target[2])
        else:
            return None
        return None if text is None else Number(text)
    if name == "boolean":
        return value if k == "boolean" else None
    if name == "timestamp":
        if k != "date":
            return None
        moment = date_value(value["$date"])
        return None if moment is None else iso_micros(moment)
    if name == "struct":
        if k != "object":
            return None
        return {field: convert_inferred(value.get(field), sub) for field, sub in target[1]}
    if name == "array":
        if k != "array":
            return None
        return [convert_inferred(element, target[1]) for element in value]
    return None


def _date_or_none(value):
    moment = date_value(value["$date"])
    return None if moment is None else iso_millis(moment)


def convert_declared(value, target):
    """Convert a value for a declared column, nulling values that don't fit.

    string: strings as they are, an ``$oid``'s hex digits, other values as
    compact JSON text.  bigint/int: integers in range or ``$numberLong``.
    decimal: numbers, ``$numberDecimal`` and numeric strings, rounded half-up.
    double: numbers and numeric wrappers.  timestamp: ``$date``.
    boolean: JSON true and false.  date: ISO dates as text or ``$date``.
    struct and array: member by member and element by element, so a value that
    doesn't fit leaves its neighbours.
    """
    if value is None:
        return None
    name = target[0]
    k = kind(value)
    if name == "string":
        if k == "string":
            return value
        if k == "oid":
            return value_text(value)
        return compact(value)
    if name in ("bigint", "int"):
        bits = 63 if name == "bigint" else 31
        return _integer(value, -(2**bits), 2**bits - 1)
    if name == "decimal":
        if k in ("integer", "number"):
            text = str.__str__(value)
        elif k in ("decimal", "long"):
            text = str(next(iter(value.values())))
        elif k == "string" and _NUMERIC_TEXT.match(value):
            text = value
        else:
            return None
        text = _decimal_text(text, target[1], target[2])
        return None if text is None else Number(text)
    if name == "double":
        return _double(value)
    if name == "boolean":
        return value if k == "boolean" else None
    if name == "timestamp":
        if k != "date":
            return None
        moment = date_value(value["$date"])
        return None if moment is None else iso_micros(moment)
    if name == "date":
        if k == "date":
            moment = date_value(value["$date"])
            return None if moment is None else moment.date().isoformat()
        if k == "string":
            try:
                return _dt.date.fromisoformat(value).isoformat()
            except ValueError:
                return None
        return None
    if name == "struct":
        return {field: convert_declared(value.get(field), sub) for field, sub in target[1]} if k == "object" else None
    if name == "array":
        return [convert_declared(element, target[1]) for element in value] if k == "array" else None
    return None


def _double(value):
    """A finite double from a number or a numeric wrapper, else None."""
    if kind(value) not in ("integer", "number", "decimal", "long"):
        return None
    text = value if isinstance(value, Number) else next(iter(value.values()))
    if not isinstance(text, str) or not _NUMERIC_TEXT.match(text) or abs(float(text)) == float("inf"):
        return None
    return Number(repr(float(text)))


def number_text(value):
    """The text of a number, of a numeric wrapper's content or of a string that
    holds a JSON number, white space around it allowed; else None."""
    k = kind(value)
    if k in ("decimal", "long"):
        value = next(iter(value.values()))
    elif k not in ("integer", "number", "string"):
        return None
    value = value.strip() if isinstance(value, str) else ""
    return str(value) if _JSON_NUMBER.match(value) else None


def rounded(text, precision: int, scale: int):
    """A number's text rounded half-up to ``scale`` decimals; None if there is
    none or if it takes more than ``precision`` digits."""
    return None if text is None else _decimal_text(text, precision, scale)


def integer_text(value):
    """An integer from a JSON integer or a string of ASCII digits, else None."""
    k = kind(value)
    if k == "integer" or (k == "string" and _DIGITS.match(value)):
        number = whole(value)
    else:
        return None
    return number if _LONG_MIN <= number <= _LONG_MAX else None


def number_value(value):
    """A float from a JSON number, else None."""
    if kind(value) in ("integer", "number"):
        return float(value)
    return None


def same(one, other) -> bool:
    """Whether two parsed values are equal as JSON: numbers by value, objects
    whatever the order of their keys."""
    left = [(one, other)]
    while left:
        a, b = left.pop()
        if isinstance(a, dict) and isinstance(b, dict):
            if a.keys() != b.keys():
                return False
            left += [(a[k], b[k]) for k in a]
        elif isinstance(a, list) and isinstance(b, list):
            if len(a) != len(b):
                return False
            left += zip(a, b)
        elif isinstance(a, Number) and isinstance(b, Number):
            if str.__ne__(a, b) and Decimal(a) != Decimal(b):
                return False
        elif type(a) is not type(b) or a != b:
            return False
    return True


def instant(value):
    """The moment that a value stands for: a ``$date``, ISO-8601 text with date,
    time and offset, or whole milliseconds since 1970; else None."""
    k = kind(value)
    if k == "date":
        return date_value(value["$date"])
    if k in ("integer", "long"):
        return date_value({"$numberLong": value if k == "integer" else value["$numberLong"]})
    if k == "string" and _MOMENT.match(value):
        return date_value(value)
    return None


def table_rows(doc) -> list:
    """A document as rows of flat tables: ``(path, position, cells)``.

    The document itself is the row of the path ``""``. Each array, at any depth,
    is a table whose path holds the keys that lead to it, and each element a row
    with its places in the arrays. Cells are the row's leaves by their path from
    the row on; an element that is a leaf itself has the one cell ``value``."""
    out, left = [], [("", (), doc)]
    while left:
        table, position, row = left.pop()
        arrays, cells = [], {}
        if isinstance(row, list):
            arrays.append((f"{table}.[]" if table else "[]", row))
        elif table and (kind(row) != "object" or not row):
            cells["value"] = value_text(row)
        else:
            below = [("", row)]
            while below:
                path, value = below.pop()
                if isinstance(value, list):
                    arrays.append((f"{table}.{path}" if table else path, value))
                elif value is row or (kind(value) == "object" and value):
                    below += [(f"{path}.{path_step(k)}" if path else path_step(k), v) for k, v in value.items()]
                else:
                    cells[path] = value_text(value)
        out.append((table, list(position), cells))
        left += [(path, (*position, k), element) for path, elements in arrays for k, element in enumerate(elements)]
    return out
