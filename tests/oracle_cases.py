"""Queries paired with the expected-result SQL that states their result."""

import datetime as dt
from functools import partial

from spokewise.plans import (
    bike_matches, enrich, ingest, occupancy, quality, rate_reports, refresh, station_reports, trip_reports, upserts, usage, usage_reports, weather_reports,
)

NOW = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

ORACLE_CASES = {
    "usage_overcount": (station_reports.usage_overcount_from_tables, station_reports.USAGE_OVERCOUNT_SQL),
    "bike_relocations": (station_reports.bike_relocations_from_tables, station_reports.BIKE_RELOCATIONS_SQL),
    "station_stock_needs": (station_reports.station_stock_needs_from_tables, station_reports.STATION_STOCK_NEEDS_SQL),
    "usage_by_station_status_period": (station_reports.usage_by_station_status_period_from_tables,
                                       station_reports.USAGE_BY_STATION_STATUS_PERIOD_SQL),
    "split_price_lines": (ingest.split_price_lines_from_tables, ingest.SPLIT_PRICE_LINES_SQL),
    "ingest_bike_prices": (ingest.ingest_bike_prices_from_tables, ingest.INGEST_BIKE_PRICES_SQL),
    "ingest_rate_sheets": (ingest.ingest_rate_sheets_from_tables, ingest.INGEST_RATE_SHEETS_SQL),
    "parse_rate_sheet_rows": (ingest.parse_rate_sheet_rows_from_tables, ingest.PARSE_RATE_SHEET_ROWS_SQL),
    "parse_weather_csv": (ingest.parse_weather_csv_from_tables, ingest.PARSE_WEATHER_CSV_SQL),
    "ingest_weather": (ingest.ingest_weather_from_tables, ingest.INGEST_WEATHER_SQL),
    "daily_round_trip_usage": (usage.daily_round_trip_usage_from_tables, usage.DAILY_ROUND_TRIP_USAGE_SQL),
    "keep_last_trip_version": (usage.keep_last_trip_version_from_tables, usage.KEEP_LAST_TRIP_VERSION_SQL),
    "enrich_usage": (enrich.enrich_usage_from_tables, enrich.ENRICH_USAGE_SQL),
    "usage_with_latest_rate": (enrich.usage_with_latest_rate_from_tables, enrich.USAGE_WITH_LATEST_RATE_SQL),
    "duplicate_trip_deliveries": (trip_reports.duplicate_trip_deliveries_from_tables,
                                  trip_reports.DUPLICATE_TRIP_DELIVERIES_SQL),
    "late_trip_arrivals": (trip_reports.late_trip_arrivals_from_tables, trip_reports.LATE_TRIP_ARRIVALS_SQL),
    "malformed_end_station_trips": (trip_reports.malformed_end_station_trips_from_tables,
                                    trip_reports.MALFORMED_END_STATION_TRIPS_SQL),
    "station_rename_history": (trip_reports.station_rename_history_from_tables,
                               trip_reports.STATION_RENAME_HISTORY_SQL),
    "hourly_start_profile": (trip_reports.hourly_start_profile_from_tables, trip_reports.HOURLY_START_PROFILE_SQL),
    "round_trip_share_by_station": (trip_reports.round_trip_share_by_station_from_tables,
                                    trip_reports.ROUND_TRIP_SHARE_BY_STATION_SQL),
    "bike_lifetime_summary": (trip_reports.bike_lifetime_summary_from_tables,
                              trip_reports.BIKE_LIFETIME_SUMMARY_SQL),
    "heavy_start_stations": (trip_reports.heavy_start_stations_from_tables, trip_reports.HEAVY_START_STATIONS_SQL),
    "station_daily_minutes": (usage_reports.station_daily_minutes_from_tables,
                              usage_reports.STATION_DAILY_MINUTES_SQL),
    "top_bikes_per_station": (usage_reports.top_bikes_per_station_from_tables,
                              usage_reports.TOP_BIKES_PER_STATION_SQL),
    "busiest_station_days": (usage_reports.busiest_station_days_from_tables,
                             usage_reports.BUSIEST_STATION_DAYS_SQL),
    "preview_usage": (usage_reports.preview_usage_from_tables, usage_reports.PREVIEW_USAGE_SQL),
    "manufacturer_daily_minutes": (usage_reports.manufacturer_daily_minutes_from_tables,
                                   usage_reports.MANUFACTURER_DAILY_MINUTES_SQL),
    "daily_fleet_value": (usage_reports.daily_fleet_value_from_tables, usage_reports.DAILY_FLEET_VALUE_SQL),
    "usage_by_temperature_band": (usage_reports.usage_by_temperature_band_from_tables,
                                  usage_reports.USAGE_BY_TEMPERATURE_BAND_SQL),
    "temperature_usage_regression": (usage_reports.temperature_usage_regression_from_tables,
                                     usage_reports.TEMPERATURE_USAGE_REGRESSION_SQL),
    "price_line_quarantine": (quality.price_line_quarantine_from_tables, quality.PRICE_LINE_QUARANTINE_SQL),
    "conflicting_bike_prices": (quality.conflicting_bike_prices_from_tables, quality.CONFLICTING_BIKE_PRICES_SQL),
    "price_outlier_bikes": (quality.price_outlier_bikes_from_tables, quality.PRICE_OUTLIER_BIKES_SQL),
    "trip_rejection_summary": (quality.trip_rejection_summary_from_tables, quality.TRIP_REJECTION_SUMMARY_SQL),
    "usage_key_conflicts": (quality.usage_key_conflicts_from_tables, quality.USAGE_KEY_CONFLICTS_SQL),
    "enrichment_drop_report": (quality.enrichment_drop_report_from_tables, quality.ENRICHMENT_DROP_REPORT_SQL),
    "unpriced_bikes": (quality.unpriced_bikes_from_tables, quality.UNPRICED_BIKES_SQL),
    "station_status_conflicts": (quality.station_status_conflicts_from_tables,
                                 quality.STATION_STATUS_CONFLICTS_SQL),
    "bike_registry_changes": (quality.bike_registry_changes_from_tables, quality.BIKE_REGISTRY_CHANGES_SQL),
    "usage_history_changes": (quality.usage_history_changes_from_tables, quality.USAGE_HISTORY_CHANGES_SQL),
    "prepared_row_counts": (quality.prepared_row_counts_from_tables, quality.PREPARED_ROW_COUNTS_SQL),
    "monthly_rate_summary": (rate_reports.monthly_rate_summary_from_tables, rate_reports.MONTHLY_RATE_SUMMARY_SQL),
    "rate_day_over_day_change": (rate_reports.rate_day_over_day_change_from_tables,
                                 rate_reports.RATE_DAY_OVER_DAY_CHANGE_SQL),
    "currency_mapping": (rate_reports.currency_mapping_from_tables, rate_reports.CURRENCY_MAPPING_SQL),
    "sheet_banner_mismatch": (rate_reports.sheet_banner_mismatch_from_tables,
                              rate_reports.SHEET_BANNER_MISMATCH_SQL),
    "missing_rate_days": (rate_reports.missing_rate_days_from_tables, rate_reports.MISSING_RATE_DAYS_SQL),
    "bike_value_by_day": (rate_reports.bike_value_by_day_from_tables, rate_reports.BIKE_VALUE_BY_DAY_SQL),
    "bike_price_cross_currency": (rate_reports.bike_price_cross_currency_from_tables,
                                  rate_reports.BIKE_PRICE_CROSS_CURRENCY_SQL),
    "calendar_days": (rate_reports.calendar_days_from_tables, rate_reports.CALENDAR_DAYS_SQL),
    "sheet_request_urls": (rate_reports.sheet_request_urls_from_tables, rate_reports.SHEET_REQUEST_URLS_SQL),
    "weather_city_monthly": (weather_reports.weather_city_monthly_from_tables,
                             weather_reports.WEATHER_CITY_MONTHLY_SQL),
    "weather_conflicting_reports": (weather_reports.weather_conflicting_reports_from_tables,
                                    weather_reports.WEATHER_CONFLICTING_REPORTS_SQL),
    "weather_coverage_gaps": (weather_reports.weather_coverage_gaps_from_tables,
                              weather_reports.WEATHER_COVERAGE_GAPS_SQL),
    "upsert_bikes": (partial(upserts.upsert_bikes_from_tables, now=NOW), upserts.UPSERT_BIKES_SQL),
    "upsert_usage": (partial(upserts.upsert_usage_from_tables, now=NOW), upserts.UPSERT_USAGE_SQL),
    "refresh_warehouse": (partial(refresh.refresh_warehouse_from_tables, now=NOW), refresh.REFRESH_WAREHOUSE_SQL),
    "unpriced_bike_matches": (bike_matches.unpriced_bike_matches_from_tables, bike_matches.UNPRICED_BIKE_MATCHES_SQL),
    "bike_daily_occupancy": (occupancy.bike_daily_occupancy_from_tables, occupancy.BIKE_DAILY_OCCUPANCY_SQL),
    "station_catalogue": (quality.station_catalogue_from_tables, quality.STATION_CATALOGUE_SQL),
    "station_status_history": (quality.station_status_history_from_tables, quality.STATION_STATUS_HISTORY_SQL),
}
