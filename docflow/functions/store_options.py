"""What a document store's read options ask of its documents.

``filter`` holds conditions as a JSON object, such as
``{"total": {"$gte": 500}, "status": {"$nin": ["CANCELLED"]}}``; a document must
meet all of them. ``projection`` names the fields to keep; ``_id`` always stays.
Other options tune the connection and change no documents.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from decimal import Decimal

from docflow.errors import ConfigError
from docflow.functions import jsondoc

ORDER = {"$gt": operator.gt, "$gte": operator.ge, "$lt": operator.lt, "$lte": operator.le}


def _plain(value):
    """A value to compare with: numbers of every kind by their value."""
    if jsondoc.kind(value) in ("integer", "number", "decimal", "long"):
        text = jsondoc.number_text(value)
        return None if text is None else Decimal(text)
    return value


def _equal(value, wanted) -> bool:
    a, b = _plain(value), _plain(wanted)
    return a == b if isinstance(a, Decimal) and isinstance(b, Decimal) else jsondoc.same(value, wanted)


def _meets(value, name: str, wanted) -> bool:
    if name in ("$eq", "$ne"):
        return _equal(value, wanted) == (name == "$eq")
    if name in ("$in", "$nin"):
        return any(_equal(value, w) for w in wanted) == (name == "$in")
    a, b = _plain(value), _plain(wanted)
    return type(a) is type(b) and isinstance(a, (Decimal, str)) and ORDER[name](a, b)


def conditions(options: dict) -> list[tuple]:
    """The filter's conditions as (field, operator, value)."""
    if not options.get("filter"):
        return []
    status, wanted = jsondoc.parse(options["filter"])
    if status != "object":
        raise ConfigError("the read option filter must be a JSON object")
    out = []
    for field, value in wanted.items():
        several = isinstance(value, dict) and value and all(k.startswith("$") for k in value) and not jsondoc.wrapper_kind(value)
        out += [(field, *item) for item in (value.items() if several else [("$eq", value)])]
    for _, name, value in out:
        if name not in ("$eq", "$ne", "$in", "$nin", *ORDER) or (name in ("$in", "$nin") and not isinstance(value, list)):
            raise ConfigError(f"the read option filter has an unusable condition {name}")
    return out


def meeting(options: dict) -> Callable[[dict], bool] | None:
    """A test of documents by the filter; None if there is nothing to test."""
    wanted = conditions(options)
    return (lambda doc: all(_meets(doc.get(f), name, v) for f, name, v in wanted)) if wanted else None


def projected(options: dict) -> set | None:
    """The fields that a projection keeps; None if there is none."""
    if not options.get("projection"):
        return None
    status, wanted = jsondoc.parse(options["projection"])
    if status != "object" or not all(v is True or v == "1" for v in wanted.values()):
        raise ConfigError("the read option projection must name the fields to keep, each with 1")
    return {"_id", *wanted}
