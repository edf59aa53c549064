"""Walks over one JSON document of unknown shape and depth, which no column expression can do.

These run inside tasks. They use explicit stacks, so deep nesting cannot exhaust Python's.
"""

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from functools import wraps

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_STRING_OR_INFINITY = re.compile(r'("(?:\\.|[^"\\])*")|Infinity')
_STRING_OR_BRACKET = re.compile(r'("(?:\\.|[^"\\])*+"?|[\[\]{}])')


def _without_int_digit_limit(function: Callable) -> Callable:
    @wraps(function)
    def unlimited(argument: object) -> object:
        limit = sys.get_int_max_str_digits()
        sys.set_int_max_str_digits(0)
        try:
            return function(argument)
        finally:
            sys.set_int_max_str_digits(limit)

    return unlimited


@_without_int_digit_limit
def parse_object(text: str | None) -> dict | None:
    """The object that the text spells, or None if it is anything else or not valid JSON.

    Neither the length of a number nor the depth of nesting is limited.
    """
    try:
        try:
            document = _load_with_placeholders(text or "", [])
        except RecursionError:
            document = _load_bottom_up(text)
    except ValueError:
        return None
    return document if type(document) is dict else None


def _load_with_placeholders(text: str, inner: list) -> object:
    """Read JSON in which each NaN stands for the next of `inner`. One NaN more is an error."""
    pending = inner[::-1]

    def next_inner(name: str) -> object:
        if not pending:
            raise ValueError(f"{name} is not JSON")
        return pending.pop()

    return json.loads(text, parse_constant=next_inner)


def _load_bottom_up(text: str) -> object:
    """Read one container at a time, each with its inner ones already read."""
    levels = [([], [])]
    for part in _STRING_OR_BRACKET.split(text):
        if part in ("[", "{"):
            levels.append(([], []))
        levels[-1][0].append(part)
        if part in ("]", "}") and len(levels) > 1:
            parts, inner = levels.pop()
            levels[-1][0].append(" NaN ")
            levels[-1][1].append(_load_with_placeholders("".join(parts), inner))
    parts, inner = levels.pop()
    return _load_with_placeholders("".join(parts), inner)


@_without_int_digit_limit
def dump(value: dict | list) -> str:
    """Compact JSON text. A number too large for a double stays such a number."""
    try:
        text = json.dumps(value, separators=(",", ":"), check_circular=False)
    except RecursionError:
        text = "".join(_iter_json_chunks(value))
    if "Infinity" in text:
        return _STRING_OR_INFINITY.sub(lambda match: match[1] or "1e999", text)
    return text


def _iter_json_chunks(value: dict | list) -> Iterator[str]:
    nothing = object()
    pending = [("", value)]
    while pending:
        prefix, value = pending.pop()
        yield prefix
        if type(value) is dict:
            members = [
                (f"{json.dumps(name)}:", member) for name, member in value.items()
            ]
        elif type(value) is list:
            members = [("", entry) for entry in value]
        else:
            yield "" if value is nothing else json.dumps(value)
            continue
        opening, closing = "{}" if type(value) is dict else "[]"
        yield opening
        separated = [
            ("," * bool(n) + label, member) for n, (label, member) in enumerate(members)
        ]
        pending += [(closing, nothing), *reversed(separated)]


def extract_hourly_objects(document: dict) -> dict[int, dict]:
    """The entries of a response's `hourly` array that are objects, by position."""
    hourly = document.get("hourly")
    entries = hourly if type(hourly) is list else []
    return {
        position: entry for position, entry in enumerate(entries) if type(entry) is dict
    }


def count_paths(objects: Collection[dict]) -> Counter[tuple[str, str]]:
    """How often each (path, JSON type) occurs inside the objects, as in `weather[].id`."""
    counts = Counter()
    pending = list(_group_values_by_name(objects).items())
    while pending:
        path, values = pending.pop()
        kinds = Counter(map(type, values))
        for kind, n in kinds.items():
            counts[path, JSON_TYPES[kind]] += n
        if dict in kinds:
            inner = _group_values_by_name(
                [value for value in values if type(value) is dict]
            )
            pending += [(f"{path}.{name}", found) for name, found in inner.items()]
        if list in kinds:
            entries = [
                entry for value in values if type(value) is list for entry in value
            ]
            pending.append((f"{path}[]", entries))
    return counts


def _group_values_by_name(objects: Collection[dict]) -> dict[str, list]:
    values = defaultdict(list)
    for item in objects:
        for name, value in item.items():
            values[name].append(value)
    return values


def split_leaves(element: dict, exclude: Collection[str]) -> tuple[dict, dict]:
    """An object's scalar members, and the leaves of its other members, both by name.

    Leaves are named as in `nested.leaf_columns`. A later leaf overwrites an earlier one of the
    same name, even with null. Empty and excluded keys are skipped at every depth.
    """
    scalars, leaves, pending = {}, {}, []
    for name, value in element.items():
        if name and name not in exclude:
            if type(value) in (dict, list):
                pending.append((name, value))
            else:
                scalars[name] = value
    # The stack yields the leaves last to first, so the first one seen of a name is the winner.
    while pending:
        name, value = pending.pop()
        if type(value) is dict:
            pending += [
                (f"{name}{k}_", v) for k, v in value.items() if k and k not in exclude
            ]
        elif type(value) is list:
            pending += [(f"{name}_", entry) for entry in value]
        else:
            leaves.setdefault(name[:-1], value)
    return scalars, leaves


def collect_containers(document: dict) -> list[dict | list]:
    """The document and every object and array inside it, outer ones first."""
    containers = [document]
    for container in containers:
        values = container.values() if type(container) is dict else container
        containers += [value for value in values if type(value) in (dict, list)]
    return containers


def count_scalars(containers: list[dict | list]) -> int:
    """The scalar values, nulls included, in the result of `containers_of`."""
    return sum(map(len, containers)) - (len(containers) - 1)


def prune_in_place(containers: list[dict | list]) -> None:
    """Remove null, false, zero, '' and empty containers from the result of `containers_of`."""
    # Going from the inside out, a container is already emptied when its parent is looked at.
    for container in reversed(containers):
        if type(container) is list:
            container[:] = filter(None, container)
        elif not all(container.values()):
            for name in [name for name, value in container.items() if not value]:
                del container[name]
