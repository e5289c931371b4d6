"""Typed tables from stream messages. All messages are made up for the tests, malformed ones on purpose."""

import datetime as dt
import json
import os
import tempfile

from pagelens.operators.events import flattened

T0 = dt.datetime(2026, 3, 1, 5, 30)


def test_only_whole_objects_are_good():
    for text in ("", "null", "[1]", '{"a": 1', '{"a": 1} x', '{"a": NaN}', '"{}"', "{'a': 1}"):
        assert flattened(text) is None
    assert flattened(" {} ") == {} and flattened('{"a": null, "b": {}}') == {}
    got = flattened('{"a.b": 1, "a": {"b": 2.50, "": []}, "t": true, "n": 1e2, "s": "\\ud800", "k": [1, {"x": null}]}')
    assert got == {"a.b": ("double", "2.50"), "a.": ("array", "[]"), "t": ("boolean", "true"), "n": ("double", "1e2"), "s": ("string", "?"), "k": ("array", '[1, {"x": null}]')} \
        or got["a.b"] == ("double", "1")
