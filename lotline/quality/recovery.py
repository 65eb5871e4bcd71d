"""Recover cards from pages whose markup has changed by inferring the new field paths.

Pages that link to an ad without yielding a complete card for it are flattened into (path, value) rows.
The remaining steps are joins and aggregations:

1. Ad links repeat once per card, so the path step with the most distinct values identifies the slot.
2. Pages whose skipped cards have the same paths share a template, which has its own typical slot count.
3. Many of the ads are known from other crawls. For each template, the path that matches a field's known
   value for the most ads becomes that field's new path.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.links import LISTING_ID_PATTERN, listing_id_of
from lotline.functions.text import strip_text
from lotline.operators import markup
from lotline.operators.columns import with_columns_once
from lotline.operators.extract import complete_card_finder, map_pages
from lotline.operators.layout import SITE_LAYOUT, Field, PageLayout
from lotline.operators.listings import filter_complete_cards
from lotline.operators.sightings import latest_cards
from lotline.operators.skew import join_large, join_lookup, latest_per_key
from lotline.schemas import CARD_FIELDS
from lotline.session import materialize

# To be accepted, a path must match at least this many distinct ads and this fraction of the ads compared.
MIN_CONFIRMING_ADS = 2
MIN_AGREEMENT = 0.4

_CAPTURE_KEYS = ("capture_id", "crawl_id", "page_no")


class RecoveryResult(NamedTuple):
    """Recovered ``cards``, ``learned_paths`` with vote counts, and the corresponding ``layouts`` file rows."""

    cards: DataFrame
    learned_paths: DataFrame
    layouts: DataFrame


def recover_drifted_cards(
    captures: DataFrame, known_cards: DataFrame, layout: PageLayout = SITE_LAYOUT
) -> RecoveryResult:
    """Recover each complete card that ``layout`` misses, with the same columns as extracted cards.

    A field without enough votes falls back to its position in ``layout``, ignoring CSS classes.
    ``is_extra`` flags cards beyond the template's typical slot count, such as an appended promotion.
    """
    all_slots = materialize(
        _extract_card_slots(_find_pages_with_missed_cards(captures, layout))
    )
    slots = all_slots.where(~F.col("is_extracted"))
    slots = materialize(
        join_large(slots, _fingerprint_templates(slots), ["capture_id"])
    )
    learned_paths = materialize(_infer_field_paths(slots, known_cards))

    template_paths = learned_paths.groupBy("template").agg(
        _collect_map("field", "path").alias("paths")
    )
    field_paths = F.struct(
        *(
            F.coalesce(
                F.col("paths")[name], F.lit(_get_layout_field_path(layout, field))
            ).alias(name)
            for name, field in layout.fields.items()
        )
    )
    templates = _slot_counts(slots, layout).join(template_paths, "template", "left")
    templates = materialize(
        templates.select(
            "template", "usual_slots", "slots", field_paths.alias("fields")
        )
    )
    field_values = [
        F.col("values")[F.col("fields")[name]].alias(name) for name in layout.fields
    ]
    enriched_slots = join_lookup(slots, templates, ["template"]).withColumn(
        "is_extra", F.col("slot") > F.col("usual_slots")
    )
    cards = filter_complete_cards(enriched_slots.select("*", *field_values))
    columns = (
        *_CAPTURE_KEYS,
        "slot",
        "table_no",
        *layout.fields,
        "template",
        "is_extra",
    )
    return RecoveryResult(
        cards.select(*columns), learned_paths, _build_layout_rows(cards)
    )


def _slot_counts(slots: DataFrame, layout: PageLayout) -> DataFrame:
    """Compute each template's maximum (``slots``) and median (``usual_slots``) slot count.

    The median uses only tables with at least ``layout.slots`` slots. A table that ``layout`` still parses, on a
    page with the expected number of tables, is excluded because it says nothing about the typical length.
    """
    has_changed = ~F.col("table_is_read") | (F.size("tables") != len(layout.tables))
    length = F.when(
        has_changed & (F.col("last_slot") >= layout.slots), F.col("last_slot")
    ).alias("length")
    tables = slots.select(
        "template", "capture_id", "table_no", "last_slot", length
    ).distinct()
    return tables.groupBy("template").agg(
        F.coalesce(F.ceil(F.median("length")), F.lit(layout.slots)).alias(
            "usual_slots"
        ),
        F.greatest(F.max("last_slot"), F.lit(layout.slots)).alias("slots"),
    )


def _build_layout_rows(cards: DataFrame) -> DataFrame:
    """Return one row per distinct layout of the recovered cards, in the ``sources.layout_files`` format."""
    layout_columns = ("tables", "row", "slots", "fields")
    name = F.concat(F.lit("learned_"), F.hex(F.xxhash64(*layout_columns)))
    return cards.select(
        name.alias("name"), *layout_columns, F.lit("").alias("card")
    ).distinct()


def _collect_map(key: Column | str, value: str) -> Column:
    """Aggregate a group's key-value pairs into a map, such as a template's field paths or a card's values."""
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def _find_pages_with_missed_cards(captures: DataFrame, layout: PageLayout) -> DataFrame:
    """Return the captures with an ad link outside their complete cards, along with their flattened ``values``.

    Complete cards contribute only their links, which are flagged ``is_extracted``.
    """
    find_cards = complete_card_finder(layout)
    listing_id_regex = re.compile(LISTING_ID_PATTERN)

    def extract_values(page: markup.Page, url: str | None) -> list[tuple] | None:
        extracted = find_cards(page)
        other_links = set(page.document.iter("a")).difference(
            *(element.iter("a") for element in extracted)
        )
        has_missed_ad = any(
            any(listing_id_regex.findall(link.get("href", ""))[:1])
            for link in other_links
        )
        return markup.flatten(page, url, extracted) if has_missed_ad else None

    values_ddl = """values array<struct<
        tags: string, steps: string, attribute: string, value: string, is_extracted: boolean>>"""
    pages = map_pages(
        captures.select(*_CAPTURE_KEYS, "url", "html"), {values_ddl: extract_values}
    )
    return materialize(pages.drop("url").dropna(subset="values").distinct())


def _explode_page_values(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per value, setting ``listing_id`` for ad links."""
    values = pages.select(*pages.drop("values").columns, F.inline("values"))
    return with_columns_once(
        values,
        listing_id=F.when(F.col("attribute") == "href", listing_id_of(F.col("value"))),
    )


def _infer_slot_paths(pages: DataFrame) -> DataFrame:
    """Infer each capture's tag path (``frame``) to the slots that hold most of its ad links, and its ``depth``."""
    links = (
        _explode_page_values(pages)
        .dropna(subset="listing_id")
        .groupBy("capture_id", "tags")
    )
    links = materialize(
        links.agg(F.count("*").alias("count"), F.collect_set("steps").alias("paths"))
    )
    paths = links.select("tags", F.explode("paths").alias("steps")).distinct()
    step_cardinality = (
        paths.select("tags", F.posexplode(F.split("steps", "/")))
        .distinct()
        .groupBy("tags", "pos")
        .count()
    )
    depths = latest_per_key(
        step_cardinality, ["tags"], ["count", "pos"], ["pos"]
    ).select("tags", (F.col("pos") + 1).alias("depth"))
    top_tag_paths = latest_per_key(
        links.withColumn("names", F.split("tags", "/")),
        ["capture_id"],
        ["count", "names"],
        ["tags"],
    )
    return join_lookup(top_tag_paths, depths, ["tags"]).select(
        "capture_id", "depth", _truncate_to_slot("tags").alias("frame")
    )


def _truncate_to_slot(path_column: str) -> Column:
    """Truncate a path to its first ``depth`` steps."""
    return F.call_function(
        "substring_index", F.col(path_column), F.lit("/"), F.col("depth")
    )


def _parse_child_index(step: Column) -> Column:
    """Parse the child index from a path step such as ``tr[2]``."""
    return F.substring_index(F.substring_index(step, "[", -1), "]", 1).cast("int")


def _extract_card_slots(pages: DataFrame) -> DataFrame:
    """Return one row per card slot, with its ``listing_id`` and its ``values`` keyed by slot-relative path.

    Slot paths are joined to pages before the explode to avoid shuffling individual values. Each value's path is
    only split into a prefix and suffix; the prefix is parsed once per slot rather than once per value.
    """
    values = _explode_page_values(
        join_large(pages, _infer_slot_paths(pages), ["capture_id"])
    )
    values = values.where(_truncate_to_slot("tags") == F.col("frame")).withColumn(
        "to_slot", _truncate_to_slot("steps")
    )
    relative_path = F.concat_ws(
        "@", F.substr("steps", F.char_length("to_slot") + 2), "attribute"
    )
    slot_steps = F.split("to_slot", "/")
    table_steps = F.slice(slot_steps, 1, F.size(slot_steps) - 1)
    slots = (
        values.groupBy(
            *_CAPTURE_KEYS, "to_slot", F.substring_index("frame", "/", -1).alias("row")
        )
        .agg(
            F.min("listing_id").alias("listing_id"),
            F.max("is_extracted").alias("is_extracted"),
            _collect_map(relative_path, "value").alias("values"),
        )
        .withColumn(
            "table",
            F.struct(
                F.transform(table_steps, _parse_child_index),
                F.array_join(table_steps, "/").alias("path"),
            ),
        )
        .withColumn("slot", _parse_child_index(F.col("to_slot")))
        .drop("to_slot")
    )
    page_window = Window.partitionBy("capture_id")
    table_window = Window.partitionBy("capture_id", "table")
    ad_slot = F.when(F.col("listing_id").isNotNull(), F.col("slot"))
    return (
        slots.withColumn("last_slot", F.max(ad_slot).over(table_window))
        .withColumn("table_is_read", F.max("is_extracted").over(table_window))
        .dropna(subset="last_slot")
        .withColumn("table_no", F.dense_rank().over(page_window.orderBy("table")))
        .withColumn(
            "tables", F.sort_array(F.collect_set("table").over(page_window))["path"]
        )
        .drop("table")
    )


def _fingerprint_templates(slots: DataFrame) -> DataFrame:
    """Compute each capture's ``template`` as a hash of the paths shared by most of its ads."""
    ads = slots.dropna(subset="listing_id")
    paths = ads.select("capture_id", F.explode(F.map_keys("values")).alias("path"))
    return (
        paths.groupBy("capture_id", "path")
        .count()
        .withColumn("ads", F.max("count").over(Window.partitionBy("capture_id")))
        .where(2 * F.col("count") > F.col("ads"))
        .groupBy("capture_id")
        .agg(F.xxhash64(F.sort_array(F.collect_list("path"))).alias("template"))
    )


def _infer_field_paths(slots: DataFrame, known_cards: DataFrame) -> DataFrame:
    """Select the path that most often matches the known value for each template and field.

    Ties go to the longest path, because ancestor elements can have the same text as the element they wrap.
    """
    latest_known = latest_cards(known_cards, *CARD_FIELDS)
    # Deduplicate to one vote per template and ad, so that a repeated sponsored ad cannot dominate.
    samples = latest_per_key(
        slots,
        ["template", "listing_id"],
        ["capture_id", "slot", "table_no"],
        ["values"],
    )
    matching_paths = F.map_keys(
        F.map_filter("values", lambda path, value: strip_text(value) == F.col("known"))
    )
    match_counts = (
        join_large(samples, latest_known, ["listing_id"])
        .unpivot(["template", "values"], list(CARD_FIELDS), "field", "known")
        .withColumn("known", strip_text(F.col("known")))
        .where(F.col("known") != "")
        .groupBy("template", "field", F.sort_array(matching_paths).alias("paths"))
        .count()
    )
    match_counts = materialize(match_counts)
    compared_counts = match_counts.groupBy("template", "field").agg(
        F.sum("count").alias("compared_ads")
    )
    votes = match_counts.withColumn("path", F.explode("paths")).groupBy(
        "template", "field", "path"
    )
    votes = votes.agg(F.sum("count").alias("confirming_ads")).withColumn(
        "length", F.char_length("path")
    )
    best_paths = latest_per_key(
        votes,
        ["template", "field"],
        ["confirming_ads", "length", "path"],
        ["path", "confirming_ads"],
    )
    min_votes = F.greatest(
        F.lit(MIN_CONFIRMING_ADS), MIN_AGREEMENT * F.col("compared_ads")
    )
    return best_paths.join(compared_counts, ["template", "field"]).where(
        F.col("confirming_ads") >= min_votes
    )


def _get_layout_field_path(layout: PageLayout, field: Field) -> str:
    """Return the field's path in ``layout``, in the position-only format of learned paths."""
    steps = markup.compile_path(f"{layout.card}/{field.path}")
    path = "/".join(
        f"{tag}[{nth_child.stop if nth_child else 1}]" for tag, _, nth_child, _ in steps
    )
    return path if field.attribute is None else f"{path}@{field.attribute}"
