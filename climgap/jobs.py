"""Name-to-function table of the batch jobs, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climgap.plans import (
    audits, current_ranking, incremental, means, models, parsing, quality, ranking, sketches, stages, stations, summaries, trends,
)

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "state_gap_ranking": ranking.state_gap_ranking,
    "state_gap_ranking_pooled": ranking.state_gap_ranking_pooled,
    "state_gap_ranking_full_temperature": ranking.state_gap_ranking_full_temperature,
    "state_gap_ranking_quoted_stations": ranking.state_gap_ranking_quoted_stations,
    "region_gap_ranking_for_country": ranking.region_gap_ranking_for_country,
    "monthly_weighted_means": means.monthly_weighted_means,
    "pooled_monthly_means": means.pooled_monthly_means,
    "state_extremes": means.state_extremes_table,
    "state_annual_means": means.state_annual_means,
    "state_daily_means": means.state_daily_means,
    "station_monthly_means": means.station_monthly_means,
    "station_climate_normals": means.station_climate_normals,
    "station_rolling_7day_mean": means.station_rolling_7day_mean,
    "run_all_stages": stages.run_all_stages,
    "resume_from_saved_join": stages.resume_from_saved_join,
    "combined_years_ranking": stages.combined_years_ranking,
    "deduplicated_state_gap_ranking": stages.deduplicated_state_gap_ranking,
    "station_gap_ranking": stages.station_gap_ranking,
    "on_time_daily_state_means": stages.on_time_daily_state_means,
    "ranking_revision_history": audits.ranking_revision_history,
    "ranking_from_deliveries": current_ranking.ranking_from_deliveries,
    "station_influence_on_gap": audits.station_influence_on_gap,
    "station_series_breaks": audits.station_series_breaks,
    "readings_by_listing_period": stations.readings_by_listing_period,
    "station_outages": quality.station_outages,
    "station_warming_trend": trends.station_warming_trend,
    "gap_ranking_uncertainty": trends.gap_ranking_uncertainty,
    "repair_saved_join": stages.repair_saved_join,
    "distinct_stations_by_span": sketches.distinct_stations_by_span,
    "exactly_once_file_ingest": incremental.exactly_once_file_ingest,
    "incremental_monthly_means_merge": incremental.incremental_monthly_means_merge,
    "parse_station_list": parsing.parse_station_list,
    "parse_reading_lines": parsing.parse_reading_lines,
    "parse_reading_lines_full": parsing.parse_reading_lines_full,
    "parse_saved_join": parsing.parse_saved_join,
    "malformed_reading_lines": parsing.malformed_reading_lines,
    "malformed_station_lines": parsing.malformed_station_lines,
    "reading_file_profile": quality.reading_file_profile,
    "delivery_lag_profile": quality.delivery_lag_profile,
    "station_quality_scorecard": quality.station_quality_scorecard,
    "conflicting_redeliveries": quality.conflicting_redeliveries,
    "latest_reading_per_station_day": quality.latest_reading_per_station_day,
    "orphan_reading_stations": quality.orphan_reading_stations,
    "duplicate_station_ids": quality.duplicate_station_ids,
    "heavy_hitter_station_ids": summaries.heavy_hitter_station_ids,
    "approx_temperature_quantiles": summaries.approx_temperature_quantiles,
    "temperature_outliers": summaries.temperature_outliers,
    "stateless_station_state_guess": stations.stateless_station_state_guess,
    "station_clusters_by_season": models.station_clusters_by_season,
    "monthly_mean_forecast": models.monthly_mean_forecast,
    "station_state_classifier": models.station_state_classifier,
    "missing_day_gap_filling": models.missing_day_gap_filling,
}

# The four stages on plain text files; each takes the session and paths, the last of them its output folder.
STAGE_COMMANDS: dict[str, Callable[..., object]] = {
    "stage-join": stages.join_text_files,
    "stage-means": stages.stage_means,
    "stage-extremes": stages.stage_extremes,
    "stage-sort": stages.stage_sort,
}
