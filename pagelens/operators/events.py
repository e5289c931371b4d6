"""From landed stream messages to one typed table per topic, and what is known of their fields.

The types are found from the data: every message is flattened into its fields, each with the kind of
value it holds, and the kinds are merged over all messages of the topic. Tables are written from the
flattened messages, so no value is parsed twice and no message is read before its topic's types are known.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.functions.spread import written
from pagelens.streaming.messages import message_time

#: Type of a field that holds values of these kinds; any other mixture is text.
MERGED = {("bigint",): "bigint", ("double",): "double", ("bigint", "double"): "double", ("boolean",): "boolean", ("array",): "array"}


class _Fraction(float):
    """A number written with a fraction or an exponent, and how it was written."""

    def __new__(cls, text: str) -> _Fraction:
        number = super().__new__(cls, text)
        number.text = text
        return number


def _no_number(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


_PARSER = json.JSONDecoder(parse_float=_Fraction, parse_constant=_no_number)


def _kind(item: object) -> tuple[str, str]:
    """Kind and text of a value that is neither null nor an object."""
    if isinstance(item, bool):
        return "boolean", str(item).lower()
    if isinstance(item, (int, _Fraction)):
        return ("double", item.text) if isinstance(item, _Fraction) else ("bigint", str(item))
    return ("array", json.dumps(item)) if isinstance(item, list) else ("string", item)


def flattened(value: str) -> dict[str, tuple[str, str]] | None:
    """Kind and text of every non-null field of a JSON object, named by its keys joined with dots.

    None stands for text that is no complete JSON object. A name that is reached in two ways holds one
    of the values, and its kind covers both.
    """
    try:
        whole = _PARSER.decode(value)
    except (ValueError, RecursionError):
        return None
    if not isinstance(whole, dict):
        return None
    found: dict[str, tuple[str, str]] = {}
    todo = [((), whole)]
    while todo:
        path, item = todo.pop()
        if isinstance(item, dict):
            todo += [((*path, key), inner) for key, inner in item.items()]
        elif item is not None:
            # Half a surrogate pair can be written in JSON, but is no text.
            name, (kind, text) = ".".join(path).encode("utf-8", "replace").decode(), _kind(item)
            if name in found and found[name][0] != kind:
                kind = MERGED.get(tuple(sorted((found[name][0], kind))), "string")
            found[name] = kind, text.encode("utf-8", "replace").decode()
    return found


def parse_events(messages: DataFrame) -> DataFrame:
    """One row per message, however often it was delivered, with its event time and its ``fields``.

    The earliest delivery stands for all, then the smallest value. ``fields`` is NULL where the value is
    no complete JSON object; only those rows keep their raw ``value``.
    """
    place = ["topic", "kafka_partition", "kafka_offset"]
    once = messages.groupBy(*place).agg(F.min(F.struct("kafka_timestamp", "value")).alias("first")).select(*place, "first.*")
    once = once.withColumn("event_time", message_time(once))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in ("field", "kind", "text")]))
        for batch in batches:
            values = batch["value"].to_pylist()
            found = [flattened(value) if value is not None else None for value in values]
            fields = [f if f is None else [{"field": name, "kind": k, "text": text} for name, (k, text) in f.items()] for f in found]
            raw = [value if f is None else None for value, f in zip(values, found)]
            columns = [pa.array(raw, pa.string()) if name == "value" else batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(fields, kind)], [*batch.schema.names, "fields"])

    columns = ", ".join(f"{name} {kind}" for name, kind in once.dtypes)
    return once.mapInArrow(parse, f"{columns}, fields array<struct<field:string,kind:string,text:string>>")


def event_fields(events: DataFrame) -> DataFrame:
    """Every field of every topic with its type over all messages, and how many messages have it or lack it."""
    good = events.filter(F.col("fields").isNotNull())
    found = good.select("topic", F.explode("fields").alias("f")).groupBy("topic", "f.field").agg(
        F.array_join(F.array_sort(F.collect_set("f.kind")), " ").alias("kinds"), F.count(F.lit(1)).alias("filled"))
    merged = F.lit("string")
    for kinds, name in MERGED.items():
        merged = F.when(F.col("kinds") == " ".join(kinds), name).otherwise(merged)
    totals = good.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    return found.join(totals, "topic").select("topic", "field", merged.alias("type"), "filled", (F.col("messages") - F.col("filled")).alias("missing"))


def column_names(fields: list[str], taken: set[str]) -> list[str]:
    """Names for a table's columns: those of the fields, with ``_`` added where only case tells them apart."""
    used, names = {t.lower() for t in taken}, []
    for name in fields:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names


def _typed(fields: Column, name: str, kind: str) -> Column:
    text = F.try_element_at(fields, F.lit(name))
    return F.from_json(text, "array<string>") if kind == "array" else text.try_cast(kind)


def write_event_tables(events: DataFrame, fields: DataFrame, out: str) -> list[str]:
    """Write ``<out>/tables/<topic>`` for every topic, by event hour, and ``<out>/malformed``; return the topics.

    ``out`` must not exist yet. Columns have the types that ``fields`` gives; a whole number beyond 64
    bits is NULL. Malformed messages keep their place in the stream and their raw value.
    """
    hour = [part(F.col("event_time")).alias(name) for name, part in (("year", F.year), ("month", F.month), ("day", F.dayofmonth), ("hour", F.hour))]
    place = ["kafka_partition", "kafka_offset", "kafka_timestamp", "event_time"]
    partitions = ["year", "month", "day", "hour"]
    columns: dict[str, list[tuple[str, str]]] = {row["topic"]: [] for row in events.filter("fields is not null").select("topic").distinct().collect()}
    for row in fields.orderBy("topic", "field").collect():  # a table's columns, not its rows
        columns[row["topic"]].append((row["field"], row["type"]))
    for topic, known in columns.items():
        names = column_names([name for name, _ in known], {*place, *partitions})
        rows = events.filter((F.col("topic") == topic) & F.col("fields").isNotNull()).withColumn(
            "fields", F.map_from_entries(F.transform("fields", lambda f: F.struct(f["field"], f["text"]))))
        typed = [_typed(F.col("fields"), field, kind).alias(name) for (field, kind), name in zip(known, names)]
        rows.select(*place, *hour, *typed).write.partitionBy(*partitions).parquet(f"{out}/tables/{quote(topic, safe='')}")
    events.filter(F.col("fields").isNull()).select("topic", *place[:3], "value").write.parquet(f"{out}/malformed")
    return sorted(columns)


def refine_events(messages: DataFrame, out: str) -> DataFrame:
    """Write one typed table per topic under ``out``, and return the fields of all topics (see ``event_fields``)."""
    events = written(parse_events(messages), by=["topic"])
    fields = written(event_fields(events))
    write_event_tables(events, fields, out)
    return fields
