"""Every job by name, and a command line to run one and write its result.

    python -m blotter.jobs list
    python -m blotter.jobs run category_profile_near_places --data /path/to/tables --out /path/to/result
    python -m blotter.jobs run per_tick_report --data /path/to/tables --out /path/to/result \\
        --state /path/to/state --every "10 seconds"

``--data`` is a folder holding the tables as ``<name>.parquet``. The result is
written as Parquet (``--format`` for another writer). Streaming jobs keep their
checkpoint and outputs in ``--state`` and resume from there; without it they
start anew below ``spark.checkpoint.dir``. ``--every`` runs them live, for
``--seconds`` or until they are stopped. ``--source`` passes options on to the
reader of the log, for instance ``format=kafka``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from blotter.plans import alerts, feed, ingest, ledger, messages, neighbourhood, profiles, quality, replay, risk, streams, surges, updates
from blotter.streaming.runner import Run

JOBS = {
    # Batch profiles of incidents near places of interest.
    "parse_incident_fields": profiles.parsed_incidents,
    "incident_counts": profiles.incident_counts,
    "incidents_near_places": profiles.incidents_near_places,
    "category_profile_near_places": profiles.category_profile_near_places,
    "victim_profile_near_places": profiles.victim_profile_near_places,
    "hourly_profile_near_places": profiles.hourly_profile_near_places,
    "noon_categories_near_places": profiles.noon_categories_near_places,
    "noon_share_by_category": profiles.noon_share_by_category,
    "hourly_identity_theft": profiles.hourly_identity_theft,
    "hourly_excluding_noon_categories": profiles.hourly_excluding_noon_categories,
    "hourly_watched_categories": profiles.hourly_watched_categories,
    "category_profile_citywide": profiles.category_profile_citywide,
    "area_profile_near_places": profiles.area_profile_near_places,
    "area_category_counts": profiles.area_category_counts,
    "category_hour_matrix": profiles.category_hour_matrix,
    "watched_share_by_area": profiles.watched_share_by_area,
    "daily_top_categories": profiles.daily_top_categories,
    "monthly_category_counts": profiles.monthly_category_counts,
    "top_categories_near_places": profiles.top_categories_near_places,
    "top_category_trends": profiles.top_category_trends,
    "monthly_totals_near_places": profiles.monthly_totals_near_places,
    "density_grid": profiles.density_grid_near_places,
    "densest_cells_citywide": profiles.densest_cells_citywide,
    "heatmap_sample_points": profiles.heatmap_sample_points,
    "watched_sample_points": profiles.watched_sample_points,
    "incidents_per_place": profiles.incidents_per_place,
    "monthly_counts_by_place": profiles.monthly_counts_by_place,
    "hotspot_kmeans": profiles.hotspot_kmeans,
    "hotspot_assignment_by_category": profiles.hotspot_assignment_by_category,
    "neighbourhood_report": neighbourhood.neighbourhood_report,
    "category_trend_direction": neighbourhood.category_trend_direction,
    "safer_schedule_by_place": neighbourhood.safer_schedule_by_place,
    "holiday_effect_by_category": risk.holiday_effect_by_category,
    "near_repeat_risk": risk.near_repeat_risk,
    # Data quality.
    "data_quality_summary": quality.data_quality_summary,
    "duplicate_incident_ids": quality.duplicate_incident_ids,
    "deduplicate_incidents": quality.deduplicate_incidents,
    "clean_incident_table": quality.clean_incident_table,
    "category_code_conflicts": quality.category_code_conflicts,
    "victim_age_quantiles_by_category": quality.victim_age_quantiles_by_category,
    "report_delay_quantiles": quality.report_delay_quantiles,
    "preview_incidents": quality.preview_incidents,
    "attach_coordinates_by_self_join": quality.attach_coordinates_by_self_join,
    # Ingest and feed.
    "ingest_incident_csv": ingest.ingest_incident_csv,
    "update_incident_table": updates.update_incident_table,
    "build_incident_feed": feed.publish_incident_feed,
    "simulated_live_board": replay.simulated_live_board,
    # Streams over the message log.
    "decode_incident_messages": streams.decode_incident_messages,
    "message_quarantine": streams.message_quarantine,
    "hourly_incident_count": streams.hourly_incident_count,
    "hourly_near_count": streams.hourly_near_count,
    "hourly_near_count_by_place": streams.hourly_near_count_by_place,
    "near_place_alerts": alerts.near_place_alerts,
    "area_surge_alerts": surges.area_surge_alerts,
    "hourly_ledger_with_corrections": ledger.hourly_ledger_with_corrections,
    "hourly_category_counts": streams.hourly_category_counts,
    "hourly_top_categories": streams.hourly_top_categories,
    "hourly_top_areas": streams.hourly_top_areas,
    "shard_hourly_counts": streams.shard_hourly_counts,
    "sliding_incident_count": streams.sliding_incident_count,
    "sliding_near_count": streams.sliding_near_count,
    "sliding_top_categories": streams.sliding_top_categories,
    "sliding_top_areas": streams.sliding_top_areas,
    "sliding_category_counts": streams.sliding_category_counts,
    "multi_horizon_report": streams.multi_horizon_report,
    "per_tick_report": streams.per_tick_report,
    "running_category_leaderboard": streams.running_category_leaderboard,
    "running_top5_categories": streams.running_top5_categories,
    "archive_incident_stream": streams.archive_incident_stream,
    "hourly_distinct_incidents_approx": streams.hourly_distinct_incidents_approx,
    "processing_time_tick_counts": streams.processing_time_tick_counts,
    # Batch scans of the message log.
    "deduplicate_messages": messages.deduplicate_messages,
    "late_message_report": messages.late_message_report,
    "message_lag_quantiles": messages.message_lag_quantiles,
    "hourly_distinct_incidents": messages.hourly_distinct_incidents,
    "arrival_time_hourly_count": messages.arrival_time_hourly_count,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter.jobs", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    stream = run.add_argument_group("streaming jobs")
    stream.add_argument("--state")
    stream.add_argument("--every")
    stream.add_argument("--seconds", type=float)
    stream.add_argument("--log")
    stream.add_argument("--source", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, fn in JOBS.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"blotter-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    job, options = JOBS[args.job], {}
    if "run" in inspect.signature(job).parameters:
        source = dict(option.split("=", 1) for option in args.source)
        options["run"] = Run(args.state, args.every, args.seconds, args.log, source)
    job(spark, args.data, **options).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
