"""Archive jobs against their SQL statements on the sf0.01 tables."""

import pytest

from tests.compare import assert_same_rows
from velotide.plans import archive, archive_sql

CASES = [
    ("accepted_sightings", archive.accepted_sightings, archive_sql.ACCEPTED_SIGHTINGS_SQL),
    ("duplicate_sighting_keys", archive.duplicate_sighting_keys, archive_sql.DUPLICATE_SIGHTING_KEYS_SQL),
    ("snapshot_timeline", archive.snapshot_timeline, archive_sql.SNAPSHOT_TIMELINE_SQL),
    ("trips_from_history", archive.trips_from_history, archive_sql.TRIPS_FROM_HISTORY_SQL),
    ("fleet_state_from_history", archive.fleet_state_from_history, archive_sql.FLEET_STATE_FROM_HISTORY_SQL),
    ("bike_presence_spells", archive.bike_presence_spells, archive_sql.BIKE_PRESENCE_SPELLS_SQL),
    ("state_as_of", archive.state_as_of, archive_sql.STATE_AS_OF_SQL),
    ("snapshot_slice", archive.snapshot_slice, archive_sql.SNAPSHOT_SLICE_SQL),
    ("pending_sightings", archive.pending_sightings, archive_sql.PENDING_SIGHTINGS_SQL),
    ("great_circle_distance", archive.great_circle_distance, archive_sql.GREAT_CIRCLE_DISTANCE_SQL),
    ("distance_units", archive.distance_units, archive_sql.DISTANCE_UNITS_SQL),
    ("trip_metrics", archive.trip_metrics, archive_sql.TRIP_METRICS_SQL),
    ("closed_trips_in_window", archive.closed_trips_in_window, archive_sql.CLOSED_TRIPS_IN_WINDOW_SQL),
    ("usage_by_bike", archive.usage_by_bike, archive_sql.USAGE_BY_BIKE_SQL),
    ("usage_total", archive.usage_total, archive_sql.USAGE_TOTAL_SQL),
    ("available_bikes", archive.available_bikes, archive_sql.AVAILABLE_BIKES_SQL),
    ("recently_freed_bikes", archive.recently_freed_bikes, archive_sql.RECENTLY_FREED_BIKES_SQL),
    ("bikes_within_radius", archive.bikes_within_radius, archive_sql.BIKES_WITHIN_RADIUS_SQL),
    ("nearby_free_bikes", archive.nearby_free_bikes, archive_sql.NEARBY_FREE_BIKES_SQL),
    ("fleet_availability_series", archive.fleet_availability_series, archive_sql.FLEET_AVAILABILITY_SERIES_SQL),
    ("station_occupancy", archive.station_occupancy, archive_sql.STATION_OCCUPANCY_SQL),
    ("hourly_trip_flow", archive.hourly_trip_flow, archive_sql.HOURLY_TRIP_FLOW_SQL),
    ("daily_usage_by_bike", archive.daily_usage_by_bike, archive_sql.DAILY_USAGE_BY_BIKE_SQL),
    ("long_idle_bikes", archive.long_idle_bikes, archive_sql.LONG_IDLE_BIKES_SQL),
    ("overdue_open_trips", archive.overdue_open_trips, archive_sql.OVERDUE_OPEN_TRIPS_SQL),
    ("origin_destination_grid", archive.origin_destination_grid, archive_sql.ORIGIN_DESTINATION_GRID_SQL),
    ("ridden_distance_by_bike", archive.ridden_distance_by_bike, archive_sql.RIDDEN_DISTANCE_BY_BIKE_SQL),
    ("stockouts_by_cell", archive.stockouts_by_cell, archive_sql.STOCKOUTS_BY_CELL_SQL),
    ("low_range_available_bikes", archive.low_range_available_bikes, archive_sql.LOW_RANGE_AVAILABLE_BIKES_SQL),
    ("clock_regressions", archive.clock_regressions, archive_sql.CLOCK_REGRESSIONS_SQL),
    ("top_bikes_by_distance", archive.top_bikes_by_distance, archive_sql.TOP_BIKES_BY_DISTANCE_SQL),
    ("bike_id_rotation_check", archive.bike_id_rotation_check, archive_sql.BIKE_ID_ROTATION_CHECK_SQL),
    ("sighting_quality_report", archive.sighting_quality_report, archive_sql.SIGHTING_QUALITY_REPORT_SQL),
    ("bike_utilisation", archive.bike_utilisation, archive_sql.BIKE_UTILISATION_SQL),
    ("snapshot_transitions", archive.snapshot_transitions, archive_sql.SNAPSHOT_TRANSITIONS_SQL),
    ("returned_bikes", archive.returned_bikes, archive_sql.RETURNED_BIKES_SQL),
    ("departed_bikes", archive.departed_bikes, archive_sql.DEPARTED_BIKES_SQL),
    ("close_returned_trips", archive.close_returned_trips, archive_sql.CLOSE_RETURNED_TRIPS_SQL),
    ("open_departure_trips", archive.open_departure_trips, archive_sql.OPEN_DEPARTURE_TRIPS_SQL),
    ("upsert_bike_state", archive.upsert_bike_state, archive_sql.UPSERT_BIKE_STATE_SQL),
    ("mark_absent_bikes", archive.mark_absent_bikes, archive_sql.MARK_ABSENT_BIKES_SQL),
    ("apply_snapshot", archive.apply_snapshot, archive_sql.APPLY_SNAPSHOT_SQL),
    ("latest_trip_per_bike", archive.latest_trip_per_bike, archive_sql.LATEST_TRIP_PER_BIKE_SQL),
]

ORDERED = {"usage_by_bike", "nearby_free_bikes", "top_bikes_by_distance"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, duck_con, name, job, sql):
    assert_same_rows(job(spark, data_dir), duck_con, sql, ordered=name in ORDERED)
