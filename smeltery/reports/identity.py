"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.graphs import connected_components
from smeltery.operators.joins import join_dimension
from smeltery.shop import PLACEHOLDER_EMAIL
from smeltery.sources.scratch import materialize


def identity_clusters(
    accounts: DataFrame, placeholder_email: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Cluster customer IDs that are transitively linked by shared email addresses.

    `accounts` may contain multiple rows per ID, such as the full Bronze history. Emails are lowercased and
    trimmed before matching. Returns each ID with its cluster's minimum ID and size. Customers sharing an
    email are linked only to the minimum ID among them, so even a very common email adds one edge per customer.
    """
    normalized_email = F.lower(F.trim("email"))
    valid_email = F.when(
        normalized_email.contains("@") & (normalized_email != placeholder_email),
        normalized_email,
    )
    customer_emails = accounts.dropna(subset=["customer_id"]).select(
        "customer_id", valid_email.alias("address")
    )
    customer_emails = materialize(customer_emails.distinct(), "addresses")
    shared_emails = (
        customer_emails.dropna()
        .groupBy("address")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = (
        join_dimension(customer_emails.dropna(), shared_emails, ["address"])
        .select("first_holder", "customer_id")
        .toDF("a", "b")
    )

    components = connected_components(edges).toDF("customer_id", "label")
    cluster_stats = components.groupBy("label").agg(
        F.min("customer_id").alias("least"), F.count("*").alias("size")
    )
    return (
        customer_emails.select("customer_id")
        .distinct()
        .join(
            join_dimension(components, cluster_stats, ["label"]), "customer_id", "left"
        )
        .select(
            "customer_id",
            F.coalesce("least", "customer_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
