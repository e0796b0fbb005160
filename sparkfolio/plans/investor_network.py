"""Influence of investors in the network of those who back the same companies.

Influence flows from each investor to the partners, in proportion to the companies that
they share; a small part is spread evenly.  The companies that two investors share are
counted once.  Each step then brings every investor's influence to these counts, which
stay where they are unless there are very many investors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed
from sparkfolio.sources import read_table
from sparkfolio.sources.schemas import COMPANIES

#: Share of influence that comes from partners.
PASSED_ON = 0.85
#: Largest relative error of an investor's influence.
TOLERANCE = 0.0005
#: Investors whose influence is broadcast, at most; that of more is joined by a shuffle.
BROADCAST_ROWS = 100_000


def investor_influence(companies: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """investor, partners and influence for everyone named with another investor in ``select_investors``.

    Sharing companies is mutual, so the steps can be combined as Chebyshev iteration does,
    which takes about a quarter as many as repeating them.  They end when the error is
    proven to be within ``tolerance`` for every investor: a step that changes no one
    by more than ``c`` per shared company leaves an error of at most
    ``c / (1 - passed_on)`` per shared company.
    """
    names = F.array_distinct(F.filter("select_investors", lambda name: name.isNotNull()))
    backed = companies.select(names.alias("names")).where(F.size("names") > 1).select("names", F.explode("names").alias("investor"))
    pairs = checkpointed(backed.select("investor", F.explode("names").alias("partner")).where("investor <> partner")
                         .groupBy("investor", "partner").agg(F.count("*").alias("shared")))
    state = checkpointed(pairs.groupBy("investor").agg(F.count("*").alias("partners"), F.sum("shared").alias("total")))
    n, total = state.agg(F.count("*"), F.sum("total")).first()
    spread = (1 - passed_on) / max(n, 1)
    state = state.withColumn("influence", F.col("total") / F.lit(float(total or 1))).withColumn("before", F.lit(0.0))

    weight, first = 1.0, True
    while True:
        # Without a hint, Spark may take the pairs for small and broadcast them.
        given = state.select(F.col("investor").alias("partner"), (F.col("influence") / F.col("total")).alias("given"))
        given = given.hint("broadcast" if n <= BROADCAST_ROWS else "merge")
        received = pairs.join(given, "partner").select("investor", (F.col("given") * F.col("shared")).alias("received"))
        state = checkpointed(state.unionByName(received, allowMissingColumns=True).groupBy("investor")
                             .agg(*(F.max(c).alias(c) for c in state.columns[1:]), (spread + passed_on * F.sum("received")).alias("after")))
        change, least = state.agg(F.max(F.abs(F.col("after") - F.col("influence")) / F.col("total")),
                                  F.min(F.col("influence") / F.col("total"))).first()
        if change is None or change / (1 - passed_on) <= tolerance * least:
            return state.select("investor", "partners", "influence")
        combined = weight * (F.col("after") - F.col("before")) + F.col("before")
        state = state.select("investor", "partners", "total", combined.alias("next"), F.col("influence").alias("before")) \
            .withColumnRenamed("next", "influence")
        weight = 1 / (1 - passed_on**2 / 2) if first else 1 / (1 - passed_on**2 * weight / 4)
        first = False


def unicorn_investor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank investors by influence among those who back the same unicorns, to choose partners for joint investments."""
    return investor_influence(read_table(spark, data_dir, COMPANIES))
