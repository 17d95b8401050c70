"""Graph reports on businesses: entity resolution, supply networks and distance from dangerous recalls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval, struct, when

from recallkit.functions.grading import is_danger
from recallkit.functions.text import trimmed_or_null
from recallkit.operators.components import find_group_anchors, with_component
from recallkit.operators.distances import nearest_sources
from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.notices import (
    filter_valid_document_keys,
    filter_registered_businesses,
    with_document_key,
)
from recallkit.operators.rows import union_by_name
from recallkit.storage.scratch import materialize


def resolve_firms(company_df: DataFrame) -> DataFrame:
    """Cluster registration numbers into firms by transitively matching on name and address."""
    name = trimmed_or_null("bzenty_nm")
    address = trimmed_or_null("bzenty_addr")
    match_key = when(
        name.isNotNull() & address.isNotNull(),
        struct(name.alias("name"), address.alias("address")),
    )
    clusters_df = _cluster_businesses(
        filter_registered_businesses(company_df).select(
            "business_no", match_key.alias("link")
        )
    )
    return clusters_df.select("business_no", "least", "businesses").toDF(
        "business_no", "firm_no", "firm_size"
    )


def find_supply_networks(company_df: DataFrame) -> DataFrame:
    """Find the connected components of businesses linked by shared recall documents."""
    clusters_df = _cluster_businesses(_document_links(company_df)).select(
        "business_no", "least", "businesses", "links"
    )
    return clusters_df.toDF(
        "business_no", "network_no", "network_size", "network_documents"
    )


def compute_exposure_distance(
    company_df: DataFrame, product_df: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return each business's hop count to the nearest business in a recent dangerous recall; null if unreachable."""
    cutoff = product_df.agg(
        F.max("ntfctn_dt") - make_dt_interval(lit(lookback_days))
    ).scalar()
    dangerous_recalls_df = filter_valid_document_keys(
        product_df.filter(is_danger(col("rtrvl_rsn_cd")) & (col("ntfctn_dt") >= cutoff))
    )
    links_df = materialize(_document_links(company_df).distinct())
    edges_df = links_df.filter(col("link").isNotNull())
    sources_df = skew_safe_lookup(
        edges_df,
        dangerous_recalls_df.select(col("document").alias("link")).distinct(),
        "link",
        "left_semi",
    )
    distances_df = nearest_sources(
        edges_df, sources_df.select("business_no").distinct()
    )
    all_businesses_df = links_df.select("business_no").distinct()
    return all_businesses_df.join(
        distances_df.toDF("business_no", "steps_away", "nearest_source"),
        "business_no",
        "left",
    )


def _document_links(company_df: DataFrame) -> DataFrame:
    return with_document_key(filter_registered_businesses(company_df)).select(
        "business_no", col("document").alias("link")
    )


def _cluster_businesses(links_df: DataFrame) -> DataFrame:
    """Compute connected components from (business_no, link) rows.

    Each business gets its component's minimum number (`least`), size (`businesses`) and link count (`links`).
    """
    memberships_df = materialize(links_df.toDF("node", "group").distinct())
    edges_df = memberships_df.dropna(subset="group")
    anchors_df = find_group_anchors(edges_df)
    # Attribute each link to its anchor node so it is counted only once in its component.
    nodes_df = union_by_name(
        [
            memberships_df.select("node"),
            anchors_df.withColumn("node", col("anchor")).select("node", "anchor"),
        ]
    )
    link_counts_df = nodes_df.groupBy("node").agg(count("anchor").alias("anchored"))
    components_df = materialize(with_component(link_counts_df, edges_df, anchors_df))
    component_stats_df = components_df.groupBy("component").agg(
        F.min("node").alias("least"),
        count("*").alias("businesses"),
        F.sum("anchored").alias("links"),
    )
    return skew_safe_lookup(
        components_df, component_stats_df, "component"
    ).withColumnRenamed("node", "business_no")
