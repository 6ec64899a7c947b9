"""Navigation graph: PageRank over page transitions and a next-page model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.sessions import PAGE_TRANSITIONS_SQL
from clicktrail.workspace import ensure_checkpoint_dir


def next_page_model(transitions: DataFrame) -> DataFrame:
    """For each page: the most frequent next page (ties by page, binary order), its probability and support.

    The arg-max is an aggregate (``min_by`` on ``(-transitions, to_page)``), so a
    page with many successors is resolved with partial aggregation.
    """
    best = F.min_by("to_page", F.struct((-F.col("transitions")).alias("n"), F.col("to_page").alias("p")))
    return (
        transitions.groupBy("from_page")
        .agg(
            best.alias("next_page"),
            F.max("transitions").alias("top"),
            F.sum("transitions").alias("support"),
        )
        .select(
            "from_page",
            "next_page",
            (F.col("top") / F.col("support")).alias("probability"),
            F.col("support").cast("bigint").alias("support"),
        )
    )


def page_rank(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 2000,
    steps_per_check: int = 10,
    pages: DataFrame | None = None,
) -> DataFrame:
    """PageRank over weighted page-to-page moves.

    ``pages`` (one column) names pages that count as well where no move leads to or from them,
    such as those seen only in one-page sessions.

    The ranks solve rank(p) = (1-d)/V + d * (sum over a->p of rank(a) w(a,p)/out(a)
    + dangling/V), the rank mass of pages without out-edges spread evenly.
    With that uniform spreading, the ranks equal the solution of
    x = (1-d)/V + d * M x (no dangling term) divided by its sum (Langville and
    Meyer, "Deeper Inside PageRank").  That iteration needs no global sum per
    step and reads the previous vector only once: each step is one join of the
    edge list with x and one sum per target page, so ``steps_per_check`` steps
    run as one plan.  Then the vector is checkpointed to the shared checkpoint
    folder, and one scalar (the largest change of the last step, scaled to
    the normalized ranks) comes back to the driver.  The iteration stops once
    no rank moves by more than ``tolerance``; the final division by the sum is
    one more scalar.
    """
    spark = transitions.sparkSession
    ensure_checkpoint_dir(spark)
    # The input is computed once: every later step reads this checkpoint.
    weighted = transitions.select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("transitions").cast("double").alias("w")
    ).checkpoint()
    out_w = weighted.groupBy("src").agg(F.sum("w").alias("out"))
    edges = weighted.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("share")).checkpoint()
    nodes = (
        weighted.select(F.col("src").alias("page"))
        .union(weighted.select(F.col("dst").alias("page")))
        .union(pages if pages is not None else weighted.select("src").limit(0))
        .distinct()
        .checkpoint()
    )
    v = nodes.count()
    if v == 0:
        return spark.createDataFrame([], "page_url string, rank double")
    base = (1.0 - damping) / v
    # After the first step a page without in-edges keeps x = base, so the
    # vector only holds pages with in-edges and a missing source counts as base.
    sources_without_in_edges = nodes.join(edges.select(F.col("dst").alias("page")).distinct(), "page", "left_anti")
    lonely = sources_without_in_edges.count()

    def step(x: DataFrame, fill: float, keep_old: bool = False) -> DataFrame:
        joined = edges.join(x.select(F.col("page").alias("src"), "x"), "src", "left")
        new = joined.groupBy(F.col("dst").alias("page")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.coalesce("x", F.lit(fill)) * F.col("share"))).alias("x")
        )
        if keep_old:
            new = new.join(x.select("page", F.col("x").alias("old")), "page", "left").select(
                "page", "x", F.coalesce("old", F.lit(fill)).alias("old")
            )
        return new

    x = step(nodes.select("page", F.lit(1.0 / v).alias("x")), 1.0 / v).checkpoint()
    done = 1
    while done < max_iterations:
        for _ in range(steps_per_check - 1):
            x = step(x, base)
        x = step(x, base, keep_old=True).checkpoint()
        done += steps_per_check
        stats = x.agg(F.max(F.abs(F.col("x") - F.col("old"))).alias("delta"), F.sum("x").alias("mass")).first()
        x = x.select("page", "x")
        mass = (stats["mass"] or 0.0) + base * lonely
        if (stats["delta"] or 0.0) / mass <= tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge to {tolerance} within {max_iterations} steps")
    ranked = x.unionByName(sources_without_in_edges.select("page", F.lit(base).alias("x")))
    return ranked.select(F.col("page").alias("page_url"), (F.col("x") / F.lit(mass)).alias("rank"))


# Reference query in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
NEXT_PAGE_MODEL_SQL = f"""
WITH page_transitions AS ({PAGE_TRANSITIONS_SQL})
SELECT from_page, arg_min(to_page, (-transitions, to_page)) AS next_page,
       max(transitions) / sum(transitions) AS probability, sum(transitions)::BIGINT AS support
FROM page_transitions GROUP BY from_page
"""
