"""Registry of the batch jobs that run on the input tables and of all streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from zonetag.plans import (
    changes,
    deliveries,
    estimates,
    exports,
    exposure,
    grids,
    map_quality,
    models,
    overlays,
    partitioning,
    proximity,
    tag_quality,
    tagging,
)
from zonetag.streaming import replays
from zonetag.streaming.crossings import BoundaryCrossings
from zonetag.streaming.daily_counts import DailyLabelCounts
from zonetag.streaming.file_tagging import FileTagging
from zonetag.streaming.fires import ChangesInActiveFires, FireAlerts
from zonetag.streaming.job import StreamJob
from zonetag.streaming.occupancy import TileOccupancy
from zonetag.streaming.tag_maintenance import TagMaintenance

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        deliveries.tag_files_by_cell,
        deliveries.tag_files_keep_all,
        deliveries.check_files_strict,
        deliveries.scan_poi_files,
        deliveries.scan_boundary_files,
        deliveries.quarantine_bad_lines,
        exports.export_poi_lines,
        exports.export_lines_without_geometry,
        exports.export_quoted_round_trip,
        grids.geometry_envelopes,
        grids.poi_extent,
        grids.uniform_grid,
        grids.square_grid,
        grids.poi_cells_closed,
        grids.point_home_cell,
        grids.cell_histogram,
        grids.occupied_cells_numbered,
        grids.boundary_cells,
        grids.grid_multipolygon,
        grids.grid_summary,
        grids.cell_join_load,
        grids.cell_mode_audit,
        grids.grid_size_sweep,
        partitioning.copartition_by_cell,
        partitioning.window_read,
        partitioning.split_hot_cells,
        partitioning.median_split_partitions,
        partitioning.learned_partition_centres,
        partitioning.approx_balanced_grid,
        tagging.tag_points,
        tagging.tag_points_by_cell,
        tagging.tag_points_all_matches,
        tagging.tag_shapes,
        tagging.point_boundary_relation,
        tagging.envelope_candidate_pairs,
        tagging.tag_worst_risk,
        tagging.tag_two_layers,
        tagging.conflicting_tags,
        tag_quality.stacked_positions,
        tag_quality.map_coverage_by_district,
        tag_quality.loss_share_by_label,
        tag_quality.loss_hot_spots,
        proximity.nearest_boundary_within,
        proximity.k_nearest_boundaries,
        proximity.near_border_pois,
        proximity.value_concentration,
        proximity.density_clusters,
        exposure.exposure_by_label,
        exposure.exposure_by_boundary,
        exposure.account_risk_profile,
        exposure.top_exposed_per_district,
        exposure.exposure_tile_pyramid,
        exposure.fire_exposure_growth,
        exposure.high_risk_regions,
        map_quality.boundary_vertices,
        map_quality.boundary_measures,
        map_quality.boundary_validity,
        map_quality.repair_boundaries,
        map_quality.duplicate_boundaries,
        map_quality.simplify_boundaries,
        overlays.boundary_overlap_pairs,
        overlays.clip_boundaries_to_tiles,
        overlays.district_risk_overlay,
        overlays.dissolve_by_label,
        overlays.flatten_risk_map,
        overlays.footprint_share_by_label,
        changes.merge_poi_changes,
        changes.retag_after_boundary_changes,
        changes.tag_changes_as_of,
        changes.poi_tag_history,
        changes.daily_exposure_backfill,
        estimates.approx_tag_points,
        estimates.approx_accounts_per_cell,
        estimates.approx_value_quantiles,
        estimates.estimate_join_size,
        estimates.sample_per_cell,
        models.predict_unmapped_severity,
        models.loss_probability_model,
        replays.stream_tag_files,
        replays.stream_maintain_tags,
        replays.stream_daily_label_counts,
        replays.stream_boundary_crossings,
        replays.stream_tile_occupancy,
        replays.stream_fire_alerts,
        replays.stream_changes_in_active_fires,
    )
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "tag_files": FileTagging,
    "maintain_tags": TagMaintenance,
    "daily_label_counts": DailyLabelCounts,
    "boundary_crossings": BoundaryCrossings,
    "tile_occupancy": TileOccupancy,
    "fire_alerts": FireAlerts,
    "changes_in_active_fires": ChangesInActiveFires,
}
