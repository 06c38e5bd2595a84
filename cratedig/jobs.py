"""Every job by name, as a function of (spark, folder of stored tables)."""

from __future__ import annotations

from cratedig.operators import crawl, load, refresh
from cratedig.plans import analytics, clustering, identity, quality, reports
from cratedig.sources import dump
from cratedig.streaming import catalog_stream, monitors

JOBS = {
    **{name: reports.report_query(name) for name in reports.REPORTS},
    "run_report": reports.run_report,
    "reports_after_load": reports.reports_after_load,
    "top_styles": reports.top_styles_query,
    **{
        name: getattr(analytics, f"{name}_query")
        for name in (
            "artist_discography", "releases_per_year", "genre_by_decade", "style_by_decade", "style_cooccurrence",
            "genre_style_matrix", "rating_by_genre", "rating_histogram", "track_length_by_decade",
            "script_share_by_decade", "approx_length_quantiles", "approx_artists_per_genre", "credits_per_role",
            "artist_role_profile", "top_credited_artists", "collaborator_pairs", "versions_per_master",
            "release_genre_count_distribution", "release_style_count_distribution", "master_overview",
            "cover_titles", "artist_name_variants", "top_rated_masters_per_genre", "release_before_master",
            "various_artist_share", "tracks_per_release",
        )
    },
    "dangling_bridge_rows": quality.dangling_bridge_rows_query,
    "duplicate_bridge_rows": quality.duplicate_bridge_rows_query,
    **{
        name: getattr(crawl, f"{name}_query")
        for name in (
            "triage_responses", "route_pages", "next_page_links", "detail_links", "crawl_frontier",
            "crawl_depth_summary", "fetch_status_summary", "retry_queue", "changed_refetches", "redirect_map",
            "crawl_plan",
        )
    },
    "page_raw_fields": load.page_raw_fields_query,
    "rejected_pages": load.rejected_pages_query,
    **{
        f"load_{name}": getattr(load, f"load_{name}_query")
        for name in (
            "masters", "releases", "tracks", "artists", "genres", "styles", "roles", "master_versions",
            "master_genres", "master_styles", "master_tracks", "release_genres", "release_styles",
            "release_tracks", "credits",
        )
    },
    "load_catalog": load.load_catalog_query,
    "load_quarantine": load.load_quarantine_query,
    "export_catalog": load.export_catalog_query,
    "entity_history": load.entity_history_query,
    "load_conflicts": load.load_conflicts_query,
    "refresh_catalog": refresh.refresh_catalog_query,
    "import_database": dump.import_database_query,  # the folder is that of the dump
    "merge_redirects": identity.merge_redirects_query,
    "group_editions": identity.group_editions_query,
    "artist_distances": identity.artist_distances_query,
    **{
        name: getattr(clustering, f"{name}_query")
        for name in (
            "year_bounds", "scale_features", "release_tags", "tag_vocabulary", "tag_vectors", "assemble_features",
            "cluster_releases", "cluster_profiles", "cluster_cost_by_k",
            "assign_new_releases",
        )
    },
    "stream_catalog": catalog_stream.stream_catalog_query,
    "stream_decade_distribution": catalog_stream.stream_decade_distribution_query,
    "stream_fetch_windows": monitors.stream_fetch_windows_query,
}
