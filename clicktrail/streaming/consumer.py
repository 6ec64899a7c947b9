"""The live consumer: window reports, running totals and raw monitoring started together.

Triggers follow the report's refresh need: page views every 30 seconds,
device statistics every minute, bounce rates every two minutes, running
totals every 15 seconds and the raw payload monitor every 10 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.text import utf8_text
from clicktrail.streaming import baskets, ingest, runner, windows

# Refresh interval of each live report.
REPORT_TRIGGERS = {
    "page_views": "30 seconds",
    "device_stats": "60 seconds",
    "bounce_rate": "120 seconds",
    "page_totals": "15 seconds",
    "raw_payloads": "10 seconds",
}


def start_window_reports(messages: DataFrame, root: str, triggers: dict[str, dict] | None = None
                         ) -> list[StreamingQuery]:
    """Start the page-view, device and bounce-rate reports on one decoded stream.

    Each report stores its complete table under ``<root>/<name>`` (read it with
    ``runner.latest_result``) and keeps its own checkpoint under ``<root>/checkpoints/<name>``, so every report can be
    restarted on its own.  Wait on them with ``runner.run_all``.
    """
    events = windows.decode_stream(messages)
    reports = {
        "page_views": windows.page_views(events),
        "device_stats": windows.device_stats(events),
        "bounce_rate": windows.bounce_rate(events),
    }
    started = []
    for name, df in reports.items():
        trigger = (triggers or {}).get(name, {"processingTime": REPORT_TRIGGERS[name]})
        started.append(
            runner.complete_to_table(df, name, f"{root}/{name}", f"{root}/checkpoints/{name}", trigger=trigger)
        )
    return started


def watch_window_reports(messages: DataFrame, triggers: dict[str, dict] | None = None) -> list[StreamingQuery]:
    """Print the three window reports to the console; pages and referrers with the highest figures come first."""
    events = windows.decode_stream(messages)
    reports = {
        "page_views": (windows.page_views(events), "count"),
        "device_stats": (windows.device_stats(events), None),
        "bounce_rate": (windows.bounce_rate(events), "bounce_rate"),
    }
    return [
        runner.console(df, name, largest_first=column,
                       trigger=(triggers or {}).get(name, {"processingTime": REPORT_TRIGGERS[name]}))
        for name, (df, column) in reports.items()
    ]


def start_page_totals(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Running page totals of identified users, compact decoding, under the stable name ``page_totals``."""
    return runner.complete_to_table(
        windows.page_totals(messages), "page_totals", f"{root}/page_totals", f"{root}/checkpoints/page_totals",
        trigger=trigger or {"processingTime": REPORT_TRIGGERS["page_totals"]},
    )


def start_raw_monitor(messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
    """Print each new payload once, as text, to the console."""
    raw = messages.select("partition", "offset", utf8_text("value").alias("value"))
    return runner.console(raw, "raw_payloads", mode="append",
                          trigger=trigger or {"processingTime": REPORT_TRIGGERS["raw_payloads"]})


def start_basket_alerts(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the visits behind abandoned-basket alerts current under ``<root>/visits``; read the alerts with ``baskets.current_alerts``.

    Each micro-batch writes only the visits that it changed, and the next one starts as soon as it ends.
    """
    return runner.foreach_batch(baskets.basket_states(messages), "basket_alerts", f"{root}/checkpoints/basket_alerts",
                                ingest.upsert_handler(f"{root}/visits", baskets.VISIT), mode="update",
                                trigger=runner.AS_SOON_AS_POSSIBLE if trigger is None else trigger)


def start_basket_matches(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each basket view matched with a purchase to ``<root>/matches``, once, as soon as both records have arrived."""
    return runner.append_to_table(baskets.basket_purchase_matches(messages), "basket_matches", f"{root}/matches",
                                  f"{root}/checkpoints/basket_matches", trigger=runner.AS_SOON_AS_POSSIBLE if trigger is None else trigger)
