"""Parse RSS documents.

Spark's XML reader either needs the element names up front or infers types and drops empty text,
but feed content must be preserved as received. This step therefore runs in Python on Arrow batches.
"""

from __future__ import annotations

import json
import sys
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedloom.functions.json_text import (
    PARSER_LIMIT,
    RECORD_TEXTS_TYPE,
    make_page_splitter,
    to_spaced_json,
)
from feedloom.functions.slices import map_rows
from feedloom.functions.walking import Trampoline, run_trampoline

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each element can add two JSON nesting levels. Subtrees at this depth become JSON strings to fit Spark's parser limit.
MAX_OBJECT_DEPTH = PARSER_LIMIT // 2 - 5

ELEMENTS_TYPE = (
    "array<struct<record_index:int,field_name:string,occurrence:int,text_value:string,"
    "attributes:array<string>,child_count:int>>"
)


def _reject_entity(*_: object) -> None:
    raise expat.ExpatError("entities are never expanded or fetched")


def _parse_channel(document: str) -> Element | None:
    """Return the first RSS channel with element names preserved, or None if the XML is not RSS."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.EntityDeclHandler = parser.SkippedEntityHandler = _reject_entity
    parser.Parse(document, True)
    root = builder.close()
    return root.find("channel") if root.tag == "rss" else None


def _get_attributes(element: Element) -> list[tuple[str, str]]:
    return [
        (name, value)
        for name, value in element.items()
        if name.partition(":")[0] != "xmlns"
    ]


def _children_to_dict(parent: Element, depth: int) -> Trampoline:
    by_tag: dict[str, list[object]] = {}
    for child in parent:
        is_text_only = not len(child) and not child.attrib
        by_tag.setdefault(child.tag, []).append(
            child.text or "" if is_text_only else (yield _value(child, depth + 1))
        )
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in by_tag.items()
    }


def _value(element: Element, depth: int) -> Trampoline:
    text = element.text or ""
    fields = {f"@{name}": value for name, value in _get_attributes(element)} | (
        yield _children_to_dict(element, depth)
    )
    if fields and text.strip():
        fields["#text"] = text
    return (
        to_spaced_json(fields)
        if fields and depth == MAX_OBJECT_DEPTH
        else fields or text
    )


def _rss_to_json(document: str | None) -> str | None:
    if document is None:
        return None
    try:
        channel = _parse_channel(document)
        if channel is None:
            return "{}"
        items = [
            run_trampoline(_children_to_dict(item, 0))
            for item in channel.findall("item")
        ]
        return json.dumps(
            {
                "jobs": items,
                "title": channel.findtext("title"),
                "ttl": channel.findtext("ttl"),
            }
        )
    except expat.ExpatError:
        return None


def _elements_to_json(document: str | None) -> str | None:
    try:
        channel = _parse_channel(document or "")
    except expat.ExpatError:
        return None
    if channel is None:
        return None
    rows = []
    for record_index, item in enumerate(channel.findall("item")):
        occurrences: dict[str, int] = {}
        for child in item:
            occurrences[child.tag] = occurrences.get(child.tag, -1) + 1
            rows.append(
                {
                    "record_index": record_index,
                    "field_name": child.tag,
                    "occurrence": occurrences[child.tag],
                    "text_value": child.text or "",
                    "attributes": sorted(
                        f"{name}={value}" for name, value in _get_attributes(child)
                    ),
                    "child_count": len(child),
                }
            )
    return json.dumps(rows)


def rss_as_json(document: Column) -> Column:
    """Convert an RSS document to a JSON page with its items under "jobs", plus the channel's title and ttl.

    Repeated elements become arrays. An element with attributes or children becomes an object with
    "@attribute", child and "#text" keys. Returns {} for non-RSS XML and null for malformed XML.
    """

    @F.arrow_udf("string")
    def convert_rss(documents: pa.Array) -> pa.Array:
        return map_rows(_rss_to_json, pa.string(), documents)

    return convert_rss(document)


def parse_body_records(body: Column, is_rss: Column, path: Column) -> Column:
    """Parse a response body into `rss_json` (RSS only) and the `record_texts` of the converted or original JSON.

    Conversion and splitting share one UDF to avoid keeping two Python workers alive per task.
    """
    return_type = pa.struct(
        [("rss_json", pa.string()), ("record_texts", RECORD_TEXTS_TYPE)]
    )

    @F.arrow_udf(from_arrow_type(return_type))
    def convert_and_split(
        bodies: pa.Array, rss_flags: pa.Array, paths: pa.Array
    ) -> pa.Array:
        split_page = make_page_splitter()

        def parse_row(
            text: str | None, is_xml: bool | None, path_keys: list[str]
        ) -> tuple:
            rss_json = _rss_to_json(text) if is_xml else None
            return rss_json, split_page(rss_json if is_xml else text, path_keys)

        return map_rows(parse_row, return_type, bodies, rss_flags, paths)

    return convert_and_split(body, is_rss, path)


def parse_rss_elements(document: Column) -> Column:
    """Return one struct per child element of each item, or null if the document is not well-formed RSS."""

    @F.arrow_udf("string")
    def flatten_rss(documents: pa.Array) -> pa.Array:
        return map_rows(_elements_to_json, pa.string(), documents)

    return F.from_json(flatten_rss(document), ELEMENTS_TYPE)
