"""Story syndication across outlets and detection of outlet networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.operators.components import connected_components
from newstone.operators.groups import (
    top_n_per_group,
    weighted_median_bounds,
    salted_join,
)
from newstone.operators.matching import Matcher
from newstone.session import materialize
from newstone.settings import FOREIGN_SCOPE
from newstone.sources.inputs import DataDir


def syndication_spread(
    spark: SparkSession, data_dir: DataDir, *, min_outlets: int = 3
) -> DataFrame:
    """Summarise each company story that several outlets published under the same title.

    Returns the first outlet, the time by which half the outlets had published, and the tone range.
    """
    corpus = Corpus(spark, data_dir)
    story_outlets = materialize(
        Matcher(corpus.companies)
        .rows_with_hits(corpus.usable_articles.dropna(subset="title"))
        .groupBy("title", "outlet", "scope")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("record_time").alias("joined"),
            F.min("tone").alias("min_tone"),
            F.max("tone").alias("max_tone"),
        )
    )
    stories = materialize(
        story_outlets.groupBy("title")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_outlets"),
            F.count_if(F.col("scope") == FOREIGN_SCOPE).alias("n_abroad"),
            F.min("joined").alias("first_time"),
            F.min_by("outlet", F.struct("joined", "outlet")).alias("first_outlet"),
            F.min("min_tone").alias("min_tone"),
            F.max("max_tone").alias("max_tone"),
        )
        .filter(F.col("n_outlets") >= min_outlets)
    )
    publish_times = salted_join(
        story_outlets, stories.select("title"), ["title"], spread_by="outlet"
    ).select("title", F.unix_seconds("joined").alias("value"), F.lit(1).alias("weight"))
    return stories.join(
        weighted_median_bounds(publish_times, ["title"]), "title"
    ).select(
        "title",
        "n_rows",
        "n_outlets",
        "n_abroad",
        "first_time",
        "first_outlet",
        F.timestamp_seconds("lower_middle").alias("half_time"),
        "min_tone",
        "max_tone",
    )


def outlet_networks(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    max_carriers: int = 50,
    min_shared: int = 2,
    min_overlap_percent: int = 10,
) -> DataFrame:
    """Cluster the domains that regularly publish the same titles, such as sister outlets.

    Titles on more than ``max_carriers`` domains are dropped as boilerplate or general wire copy.
    Two domains are linked if their remaining titles meet both the shared-count and Jaccard
    similarity thresholds. A network is named after its lexicographically smallest domain.
    """
    corpus = Corpus(spark, data_dir)
    domain_titles = materialize(
        corpus.with_domain(corpus.articles).select("domain", "title").distinct()
    ).dropna(subset="domain")
    # Keeping one domain over the limit is enough to detect the titles to drop.
    domain_sets = materialize(
        top_n_per_group(domain_titles.dropna(), ["title"], ["domain"], max_carriers + 1)
        .groupBy("title")
        .agg(F.array_sort(F.collect_list("domain")).alias("domains"))
        .filter(F.size("domains") <= max_carriers)
        .groupBy("domains")
        .agg(F.count("*").alias("n_common"))
        .withColumn("circle", F.monotonically_increasing_id())
    )
    members = domain_sets.select(
        "circle", "n_common", F.explode("domains").alias("domain")
    )
    title_counts = materialize(
        members.groupBy("domain").agg(F.sum("n_common").alias("n_titles"))
    )
    members_with_counts = salted_join(
        members, title_counts, ["domain"], spread_by="circle"
    )
    edges = _find_overlapping_domains(
        members_with_counts, min_shared, min_overlap_percent
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "domain")
    )
    networks = components.groupBy("component").agg(
        F.min("domain").alias("network"), F.count("*").alias("network_size")
    )
    return (
        domain_titles.select("domain")
        .distinct()
        .join(title_counts, "domain", "left")
        .join(
            salted_join(components, networks, ["component"], spread_by="domain"),
            "domain",
            "left",
        )
        .select(
            "domain",
            F.coalesce("network", "domain").alias("network"),
            F.coalesce("network_size", F.lit(1)).alias("network_size"),
            F.zeroifnull("n_titles").alias("n_titles"),
        )
    )


def _find_overlapping_domains(
    members: DataFrame, min_shared: int, min_percent: int
) -> DataFrame:
    """Return the domain pairs ``(a, b)`` with enough shared titles, given domain set memberships.

    The overlap cannot exceed the smaller domain's title count, so candidate pairs are pruned by
    size. This avoids pairing a large domain with the many small outlets that copy it.
    """
    a = F.col("a")
    b = F.col("b")
    shared = F.col("shared")
    domains_by_size = F.array_sort(F.collect_list(F.struct("n_titles", "domain")))
    candidates = F.filter(
        F.slice("domains", 1, F.col("position")),
        lambda smaller: 100 * smaller["n_titles"] >= min_percent * b["n_titles"],
    )
    return (
        members.filter(F.col("n_titles") >= min_shared)
        .groupBy("circle", "n_common")
        .agg(domains_by_size.alias("domains"))
        .select("*", F.posexplode("domains").alias("position", "b"))
        .select("n_common", b, F.explode(candidates).alias("a"))
        .groupBy(a, b)
        .agg(F.sum("n_common").alias("shared"))
        .filter(shared >= min_shared)
        .filter(100 * shared >= min_percent * (a["n_titles"] + b["n_titles"] - shared))
        .select(a["domain"].alias("a"), b["domain"].alias("b"))
    )
