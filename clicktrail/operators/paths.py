"""Navigation paths that many sessions share, whatever else their visitors look at in between."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import event_time
from clicktrail.workspace import ensure_checkpoint_dir

ANY_LENGTH = 2**31 - 1


def frequent_page_paths(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Paths of two or more pages that at least ``min_share`` of all sessions hold in this order, gaps allowed.

    Paths grow page by page over what is left of the sessions that hold them (Spark's PrefixSpan).
    A page that too few sessions visit is on no such path, so it goes before any session is gathered.
    """
    views = events.select("session_id", "page_url", event_time("timestamp").alias("t")).where("session_id is not null and page_url is not null")
    total = views.select("session_id").distinct().count()
    least = max(1, math.ceil(min_share * total - 1e-6))
    common = views.select("session_id", "page_url").distinct().groupBy("page_url").count().where(F.col("count") >= least).select("page_url")
    # Structs sort by time, nulls first, then by page.
    in_order = F.array_sort(F.collect_list(F.struct("t", "page_url")))
    ensure_checkpoint_dir(events.sparkSession)
    walks = views.join(common, "page_url").groupBy("session_id").agg(in_order.alias("views")).where(F.size("views") > 1).select(
        F.transform("views", lambda v: F.array(v["page_url"])).alias("sequence")).checkpoint()
    # Half a session less, so that rounding never asks for one more.
    support = min(1.0, (least - 0.5) / max(1, walks.count()))
    found = PrefixSpan(minSupport=support, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(walks)
    return found.where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("share")).where(
        F.col("sessions") >= least)
