"""Merging partial JSON objects into whole ones, as text.

Only the members that a patch names are replaced; all other text, long numbers
and their digits included, stays as it was written.

Patches to one document can be merged into one *recipe* first, in any number
of steps.  A recipe is an object that holds for each member ``0`` if it goes,
``[value]`` if it is replaced, or a recipe for the object that it holds.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versadoc.functions.json_text import _TOKEN, _strip

# As in json_text, workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def members(text: str) -> dict[str, str]:
    """The top-level members of a valid object, each value as it is written."""
    found, depth, name, start = {}, 0, None, None
    for token in _TOKEN.finditer(text):
        mark, string, _ = token.groups()
        if depth == 1 and mark == ":":
            start = token.end()
        elif depth == 1 and start is None and string:
            name = json.loads(string)
        elif depth == 1 and mark in (",", "}") and start is not None:
            found[name], start = text[start : token.start(1)].strip(), None
        depth += (mark in ("{", "[")) - (mark in ("}", "]"))
    return found


def _object(values: dict[str, str]) -> str:
    return "{" + ",".join(f"{json.dumps(name)}:{value}" for name, value in values.items()) + "}"


def as_recipe(patch: str) -> str:
    """The recipe for one patch: null removes a member, an object is merged, any other value replaces."""
    step = lambda value: "0" if value == "null" else as_recipe(value) if value.startswith("{") else f"[{value}]"
    return _object({name: step(value) for name, value in members(patch).items()})


def applied(text: str, recipe: str) -> str:
    """The object ``text`` after ``recipe``."""
    values = members(text)
    for name, step in members(recipe).items():
        if step == "0":
            values.pop(name, None)
        elif step.startswith("["):
            values[name] = step[1:-1]
        else:
            old = values.get(name, "")
            values[name] = applied(old if old.startswith("{") else "{}", step)
    return _object(values)


def joined(first: str, second: str) -> str:
    """One recipe that does what ``first`` and then ``second`` do."""
    steps = members(first)
    for name, step in members(second).items():
        before = steps.get(name)
        if not step.startswith("{") or before is None:
            steps[name] = step
        elif before.startswith("{"):
            steps[name] = joined(before, step)
        else:
            steps[name] = f"[{applied(before[1:-1] if before.startswith('[{') else '{}', step)}]"
    return _object(steps)


def _deep(function):
    """``function`` with room for any nesting; plain Python calls use no stack of the machine."""

    def call(*args):
        limit = sys.getrecursionlimit()
        sys.setrecursionlimit(1_000_000)
        try:
            return function(*args)
        finally:
            sys.setrecursionlimit(limit)

    return call


def _join_all(recipes: list[str]) -> str:
    whole = "{}"
    for recipe in recipes:
        whole = joined(whole, recipe)
    return whole


@F.pandas_udf(T.StringType())
def patch_recipe(patches: pd.Series) -> pd.Series:
    """:func:`as_recipe` for valid objects."""
    return pd.Series([_deep(as_recipe)(_strip(p)) for p in patches], index=patches.index, dtype=object)


@F.pandas_udf(T.StringType())
def join_recipes(recipes: pd.Series) -> pd.Series:
    """One recipe for each array of recipes, taken in order."""
    return pd.Series([_deep(_join_all)(list(r)) for r in recipes], index=recipes.index, dtype=object)


@F.pandas_udf(T.StringType())
def apply_recipe(texts: pd.Series, recipes: pd.Series) -> pd.Series:
    """:func:`applied` for valid objects."""
    return pd.Series([_deep(applied)(_strip(t), r) for t, r in zip(texts, recipes, strict=True)], index=texts.index, dtype=object)


@F.pandas_udf(T.IntegerType())
def member_count(texts: pd.Series) -> pd.Series:
    """Top-level members of each valid object."""
    return pd.Series([len(members(_strip(t))) for t in texts], index=texts.index, dtype="int32")
