"""Load page layouts from JSON, so that new markup can be supported without code changes.

A file contains an array of objects, or one object per line; a directory contains such files. Each object has a
``name`` and any ``PageLayout`` attributes that override the site default. A field is ``path`` or ``path@attribute``:

    [{"name": "original"}, {"name": "long", "slots": 30, "fields": {"price": "tr[2]/td[1]/b"}}]
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import SparkSession

from lotline.operators.layout import SITE_LAYOUT, Field, LayoutError, PageLayout
from lotline.sources.small_files import read_whole_files


def _parse_entries(text: str) -> list:
    try:
        document = json.loads(text)
    except ValueError:
        return [json.loads(line) for line in text.splitlines() if line.strip()]
    return document if isinstance(document, list) else [document]


def parse_layouts(*texts: str) -> dict[str, PageLayout]:
    """Parse JSON strings into layouts keyed by name, in input order. Raise ``LayoutError`` naming a malformed one."""
    try:
        entries = [entry for text in texts for entry in _parse_entries(text)]
    except ValueError as error:
        raise LayoutError(f"The layouts are no JSON: {error}") from None
    layouts = {}
    for position, entry in enumerate(entries, 1):
        name = entry.pop("name", None) if isinstance(entry, dict) else None
        if not isinstance(name, str) or name in layouts:
            raise LayoutError(f"Layout number {position} needs a name of its own.")
        try:
            fields = {
                field: Field.parse(selector)
                for field, selector in entry.pop("fields", {}).items()
            }
            layouts[name] = replace(
                SITE_LAYOUT, fields={**SITE_LAYOUT.fields, **fields}, **entry
            )
        except (AttributeError, TypeError, ValueError) as error:
            raise LayoutError(f"The layout {name!r} is malformed: {error}") from None
    if not layouts:
        raise LayoutError("No layout was given.")
    return layouts


def read_layouts(spark: SparkSession, path: str) -> dict[str, PageLayout]:
    """Read the layouts from a file, or from the files in a directory in filename order."""
    files = read_whole_files(spark, path).select("_metadata.file_path", "value")
    return parse_layouts(*(text for _, text in sorted(files.collect())))


def read_layout(spark: SparkSession, path: str | None) -> PageLayout:
    """Read exactly one layout from a file, or return the site default if no path is given."""
    layout, *extra_layouts = (
        read_layouts(spark, path).values() if path else [SITE_LAYOUT]
    )
    if extra_layouts:
        raise LayoutError(
            f"{path} holds several layouts, and this job takes one. See scrape_with_layouts."
        )
    return layout
