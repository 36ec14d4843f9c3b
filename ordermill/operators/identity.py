"""Identity resolution: group the customer accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import revenue
from ordermill.operators.frames import materialize, materialize_unless_small
from ordermill.operators.joins import skew_aware_join


def identity_groups(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each account to a person (the lowest linked customer id), with their account, order and revenue totals."""
    components = connected_components(account_links(customers)).toDF(
        "customer_id", "person_id"
    )
    person_id = F.coalesce("person_id", "customer_id").alias("person_id")
    accounts = customers.join(components, "customer_id", "left").select(
        "customer_id", person_id
    )

    customer_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), revenue().alias("revenue")
    )
    by_person = accounts.join(customer_totals, "customer_id", "left").groupBy(
        "person_id"
    )
    totals = by_person.agg(
        F.count("*").alias("accounts"),
        F.zeroifnull(F.sum("orders")).alias("person_orders"),
        F.zeroifnull(F.sum("revenue")).alias("person_revenue"),
    )
    return skew_aware_join(accounts, totals, "person_id", origin=components).select(
        "customer_id", *totals.columns
    )


def account_links(customers: DataFrame) -> DataFrame:
    """Return edges (``high``, ``low``) between accounts with the same email address, or the same name and city.

    Each account links only to the lowest id with the same match key, so n accounts produce n - 1 edges, not all pairs.
    """
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    # Prefixes prevent collisions between the two key types; the name's length disambiguates the name/city boundary.
    match_keys = F.array(
        F.when(F.col("email").contains("@"), F.concat(F.lit("email:"), email)),
        F.concat(F.length("name"), F.lit(":"), "name", "city"),
    )
    accounts = customers.select(
        F.col("customer_id").alias("high"), F.explode(match_keys).alias("trait")
    ).dropna()
    key_counts = accounts.groupBy("trait").agg(
        F.min("high").alias("low"), F.count("*").alias("holders")
    )
    shared_keys = materialize_unless_small(
        key_counts.filter(F.col("holders") > 1), "shared-traits"
    )
    return (
        skew_aware_join(accounts, shared_keys, "trait")
        .filter(F.col("high") != F.col("low"))
        .select("high", "low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``high``, ``low``), map each node to its component's root (lowest node). Roots get no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain of n nodes converges in about log n iterations.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_forest_of_stars(edges):
        for step in (_large_star, _small_star):
            edges = materialize(step(edges), "links")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the ``low`` endpoint of each edge with that node's lowest neighbour, if it has a lower one."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_aware_join(edges, _min_neighbours(edges), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "high").alias("has_lower"),
    )
    return degrees.filter(F.col("has_lower") & (F.col("degree") > 1)).isEmpty()
