"""How visits come to the site, move through it and return.

Visits are those of :func:`sluice.plans.hits.sessions`. Work inside a visit is done in slots of half an
hour, of which only the first and last rows meet, so an endless visit of a very busy visitor is never
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.hits import HITS_CTE_SQL, parsed_hits, timed_places, visit_slots


def _page_views(hits: DataFrame) -> DataFrame:
    """Distinct page views with their slot: repeated lines are one view."""
    viewed = hits.where((F.col("page_event") == "0") & F.col("page_url").isNotNull())
    return timed_places(viewed).distinct()


def page_moves(hits: DataFrame) -> DataFrame:
    """How often a view of one page follows a view of another in the same visit, and in how many visits.

    ``from_page`` is NULL for the first view of a visit and ``to_page`` for its last. Pages are addresses
    without query and fragment.
    """
    page = F.regexp_extract("place.page_url", r"(?s)\A[^?#]*", 0)
    views = _page_views(hits).select("visitor_id", "slot", F.struct("place", "hit_id").alias("place"), page.alias("page"))
    in_slot = Window.partitionBy("visitor_id", "slot").orderBy("place")
    inside = views.withColumn("from_page", F.lag("page").over(in_slot)).where("from_page IS NOT NULL").select(
        "visitor_id", "slot", "from_page", F.col("page").alias("to_page"))
    ends = views.groupBy("visitor_id", "slot").agg(
        F.min_by("page", "place").alias("first_page"), F.max_by("page", "place").alias("last_page"))
    visits = visit_slots(timed_places(hits)).select("visitor_id", "slot", "session_start")
    in_visit = Window.partitionBy("visitor_id", "session_start").orderBy("slot")
    between = ends.join(visits, ["visitor_id", "slot"]).select(
        "visitor_id", "session_start", F.lag("last_page").over(in_visit).alias("from_page"), "first_page",
        F.when(F.lead("slot").over(in_visit).isNull(), F.col("last_page")).alias("exit_page"))
    entered = between.select("visitor_id", "session_start", "from_page", F.col("first_page").alias("to_page"))
    left = between.where("exit_page IS NOT NULL").select(
        "visitor_id", "session_start", F.col("exit_page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    counted = inside.groupBy("visitor_id", "slot", "from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    moves = (counted.join(visits, ["visitor_id", "slot"]).drop("slot")
             .unionByName(entered.unionByName(left).withColumn("moves", F.lit(1))))
    return (moves.groupBy("from_page", "to_page", "visitor_id", "session_start").agg(F.sum("moves").alias("moves"))
            .groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("visits")))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Which page follows which, where visits begin and where they end."""
    return page_moves(parsed_hits(spark, root))


def traffic_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per day and referring site: visits, visitors, and visits with a single page view."""
    hits = parsed_hits(spark, root)
    slots = visit_slots(timed_places(hits, "referrer"))
    views = _page_views(hits).groupBy("visitor_id", "slot").agg(F.count(F.lit(1)).alias("views"))
    visits = slots.join(views, ["visitor_id", "slot"], "left").groupBy("visitor_id", "session_start").agg(
        F.min("first").alias("first"), F.sum("views").alias("views"))
    site = F.when(F.contains("first.referrer", F.lit("//")),
                  F.lower(F.regexp_extract("first.referrer", r"(?s)\A.*?//([^/?#]*)", 1)))
    return visits.groupBy(F.to_date("session_start").alias("day"), site.alias("source")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors"),
        F.count_if(F.col("views") == 1).alias("bounces"))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the visitors first seen on a day, how many come back after how many days."""
    hits = parsed_hits(spark, root).where("visitor_id IS NOT NULL AND dateof IS NOT NULL")
    # At most one value for each calendar day, however busy the visitor.
    days = hits.groupBy("visitor_id").agg(F.collect_set("dateof").alias("days"))
    seen = days.select(F.array_min("days").alias("first_date"), F.explode("days").alias("day"))
    counts = seen.groupBy("first_date", F.datediff("day", "first_date").alias("days_after")).agg(
        F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("first_date"))
    return counts.withColumn("cohort", cohort)


# Sections of the shop that lead to an order, in this order.
ORDER_STEPS = ("product", "cart", "checkout")


def steps_reached(hits: DataFrame, steps: Sequence[str] = ORDER_STEPS) -> DataFrame:
    """``visitor_id``, ``session_start`` and ``reached`` of each visit: how many of ``steps`` it takes in order.

    A visit takes a step by viewing a page of that section of the site after it took the step before. Other
    pages may lie between, and steps that come too early do not count.
    """
    section = F.regexp_extract("place.page_url", r"(?s)\A(?:[^/?#]*//[^/?#]*)?/([^/?#]*)", 1)
    step = F.array_position(F.array(*(F.lit(s) for s in steps)), section)
    views = _page_views(hits).select("visitor_id", "slot", "place", step.alias("step")).where("step > 0")
    # Column <before>_<taken>: if a visit took <before> steps in earlier slots, where it has taken <taken> steps.
    in_slot = Window.partitionBy("visitor_id", "slot")
    for taken in range(1, len(steps) + 1):
        follows = lambda before: F.lit(True) if before == taken - 1 else F.col("place") > F.col(f"{before}_{taken - 1}")
        views = views.withColumns({
            f"{before}_{taken}": F.min(F.when((F.col("step") == taken) & follows(before), F.col("place"))).over(in_slot)
            for before in range(taken)})
    after = [sum((F.col(f"{before}_{taken}").isNotNull().cast("int") for taken in range(before + 1, len(steps) + 1)),
                 F.lit(before)) for before in range(len(steps) + 1)]
    slots = views.groupBy("visitor_id", "slot").agg(F.max(F.array(*after)).alias("after"))
    visits = visit_slots(timed_places(hits)).select("visitor_id", "slot", "session_start")
    moved = F.when(F.col("after").isNotNull(), F.struct("slot", "after"))
    return (visits.join(slots, ["visitor_id", "slot"], "left").groupBy("visitor_id", "session_start")
            .agg(F.sort_array(F.collect_list(moved)).alias("slots"))
            .select("visitor_id", "session_start",
                    F.aggregate("slots", F.lit(0), lambda taken, slot: F.get(slot["after"], taken)).alias("reached")))


def order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many visits look at a product, go on to the cart and then to the checkout."""
    visits = steps_reached(parsed_hits(spark, root))
    return visits.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        *(F.count_if(F.col("reached") >= taken).alias(step) for taken, step in enumerate(ORDER_STEPS, 1)))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_VISITS_SQL = HITS_CTE_SQL + """
, t AS (
  SELECT *, CASE WHEN regexp_matches(hit_id, '^-?[0-9]+$') THEN TRY_CAST(hit_id AS BIGINT) END AS n
  FROM hits WHERE visitor_id IS NOT NULL AND times IS NOT NULL
), g AS (
  SELECT *, times - lag(times) OVER (PARTITION BY visitor_id ORDER BY times) > INTERVAL 30 MINUTE AS late FROM t
), v AS (
  SELECT *, count(*) FILTER (WHERE late) OVER (PARTITION BY visitor_id ORDER BY times) AS visit FROM g
), views AS (
  SELECT DISTINCT visitor_id, visit, times, n, hit_id, page_url FROM v
  WHERE page_event = '0' AND page_url IS NOT NULL
)
"""

PAGE_FLOW_SQL = _VISITS_SQL + r"""
, p AS (
  SELECT *, regexp_extract(page_url, '^[^?#]*') AS page,
         row_number() OVER (PARTITION BY visitor_id, visit ORDER BY times, n NULLS FIRST, page_url, hit_id) AS i
  FROM views
), m AS (
  SELECT coalesce(a.visitor_id, b.visitor_id) AS visitor_id, coalesce(a.visit, b.visit) AS visit,
         a.page AS from_page, b.page AS to_page
  FROM p a FULL JOIN p b ON a.visitor_id = b.visitor_id AND a.visit = b.visit AND a.i + 1 = b.i
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT (visitor_id, visit)) AS visits FROM m GROUP BY 1, 2
"""

TRAFFIC_SOURCES_SQL = _VISITS_SQL + r"""
, f AS (
  SELECT visitor_id, visit, times, referrer,
         row_number() OVER (PARTITION BY visitor_id, visit
           ORDER BY times, n NULLS FIRST, page_url NULLS FIRST, referrer NULLS FIRST) AS i
  FROM v
), b AS (SELECT visitor_id, visit, count(*) AS views FROM views GROUP BY 1, 2)
SELECT CAST(times AS DATE) AS day,
       CASE WHEN contains(referrer, '//') THEN lower(regexp_extract(referrer, '//([^/?#]*)', 1)) END AS source,
       count(*) AS visits, count(DISTINCT visitor_id) AS visitors, count(*) FILTER (WHERE views = 1) AS bounces
FROM f LEFT JOIN b USING (visitor_id, visit) WHERE i = 1 GROUP BY 1, 2
"""

VISITOR_RETENTION_SQL = HITS_CTE_SQL + """
, d AS (SELECT DISTINCT visitor_id, dateof FROM hits WHERE visitor_id IS NOT NULL AND dateof IS NOT NULL),
f AS (SELECT *, min(dateof) OVER (PARTITION BY visitor_id) AS first_date FROM d),
c AS (SELECT first_date, count(DISTINCT visitor_id) AS cohort FROM f GROUP BY 1)
SELECT first_date, CAST(dateof - first_date AS INTEGER) AS days_after, count(*) AS visitors, any_value(cohort) AS cohort
FROM f JOIN c USING (first_date) GROUP BY 1, 2
"""

ORDER_FUNNEL_SQL = _VISITS_SQL + r"""
, p AS (
  SELECT visitor_id, visit, regexp_extract(page_url, '^(?:[^/?#]*//[^/?#]*)?/([^/?#]*)', 1) AS section,
         row_number() OVER (PARTITION BY visitor_id, visit ORDER BY times, n NULLS FIRST, page_url) AS i
  FROM views
), a AS (SELECT visitor_id, visit, min(i) AS i FROM p WHERE section = 'product' GROUP BY ALL),
b AS (SELECT visitor_id, visit, min(p.i) AS i FROM p JOIN a USING (visitor_id, visit)
      WHERE section = 'cart' AND p.i > a.i GROUP BY ALL),
c AS (SELECT visitor_id, visit, min(p.i) AS i FROM p JOIN b USING (visitor_id, visit)
      WHERE section = 'checkout' AND p.i > b.i GROUP BY ALL),
s AS (SELECT visitor_id, visit, CAST(min(times) AS DATE) AS day FROM v GROUP BY ALL)
SELECT day, count(*) AS visits, count(a.i) AS product, count(b.i) AS cart, count(c.i) AS checkout
FROM s LEFT JOIN a USING (visitor_id, visit) LEFT JOIN b USING (visitor_id, visit) LEFT JOIN c USING (visitor_id, visit)
GROUP BY day
"""
