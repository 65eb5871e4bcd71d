"""Redirect resolution for reposted listings, whose old page redirects to the new one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.http import CONCLUSIVE_STATUSES, REDIRECT_STATUSES, header_value
from lotline.functions.links import listing_id_of
from lotline.operators.graphs import resolve_chain_ends
from lotline.operators.sightings import with_listing_id
from lotline.operators.skew import join_lookup, latest_per_key
from lotline.schemas import PROBE_ORDER
from lotline.session import materialize


def resolve_redirects(probes: DataFrame) -> DataFrame:
    """Return the final redirect target of each listing whose latest conclusive probe is a redirect.

    ``final_status`` is null if the final listing was never probed. A chain that enters a cycle
    has ``is_loop`` set and a null ``final_listing_id``.
    """
    target = F.when(
        F.col("status").isin(*REDIRECT_STATUSES),
        listing_id_of(header_value(F.col("headers"), "Location")),
    )
    conclusive_probes = with_listing_id(
        probes.where(F.col("status").isin(*CONCLUSIVE_STATUSES))
    ).withColumn("target", target)
    latest_probes = materialize(
        latest_per_key(
            conclusive_probes, ["listing_id"], PROBE_ORDER, ["status", "target"]
        )
    )

    chain_ends = resolve_chain_ends(
        latest_probes.dropna(subset="target").select(
            F.col("listing_id").alias("node"), "target"
        )
    )
    statuses = latest_probes.select(
        F.col("listing_id").alias("target"), F.col("status").alias("final_status")
    )
    return join_lookup(chain_ends, statuses, ["target"], "left").select(
        F.col("node").alias("listing_id"),
        F.col("target").alias("final_listing_id"),
        F.col("hops").cast("int"),
        "final_status",
        F.col("target").isNull().alias("is_loop"),
    )
