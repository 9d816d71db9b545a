"""Entity resolution: find the customer ids that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup
from tillhouse.operators.reshape import explode_records

# A contact shared by more ids than this is treated as a placeholder, such as a store's own phone number.
MAX_IDS_PER_CONTACT = 20


def build_contact_edges(
    customers: DataFrame, max_ids_per_contact: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Link each id to the lowest id with the same email address or phone number.

    Emails are trimmed and ASCII-lowercased, and phone numbers are reduced to digits. At most
    ``max_ids_per_contact + 1`` ids are collected per contact, which is enough to detect a placeholder.
    """
    normalized_exprs = {
        "email": f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}')",
        "phone": "regexp_replace(phone, '[^0-9]', '')",
    }
    contact_records = [
        {"id": "src_customer_id", "kind": f"'{kind}'", "contact": expr}
        for kind, expr in normalized_exprs.items()
    ]
    contacts = (
        explode_records(customers, contact_records)
        .filter("id IS NOT NULL AND contact <> ''")
        .distinct()
    )
    return (
        keep_first(contacts, ["kind", "contact"], ["id"], max_ids_per_contact + 1)
        .groupBy("kind", "contact")
        .agg(F.collect_list("id").alias("ids"))
        .filter(f"size(ids) BETWEEN 2 AND {max_ids_per_contact}")
        .select(F.explode("ids").alias("id"), F.array_min("ids").alias("lowest_id"))
    )


def find_duplicate_clusters(
    customers: DataFrame, max_ids_per_contact: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Return every customer id with its cluster's lowest id and size, following links transitively."""
    components = connected_components(
        build_contact_edges(customers, max_ids_per_contact)
    ).toDF("customer_id", "master")
    cluster_sizes = components.groupBy("master").agg((F.count("*") + 1).alias("size"))
    clustered = lookup(components, {"master": cluster_sizes}).unionByName(
        cluster_sizes.withColumn("customer_id", F.col("master"))
    )
    singleton_clusters = customers.selectExpr(
        "src_customer_id AS customer_id", "src_customer_id AS master", "1L AS size"
    )
    return (
        clustered.unionByName(singleton_clusters.dropna())
        .groupBy("customer_id")
        .agg(
            F.min("master").alias("master_customer_id"),
            F.max("size").alias("cluster_size"),
        )
    )
