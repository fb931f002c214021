"""Reference SQL by query name, for checking the Spark jobs against DuckDB."""

from harvestry.plans import cleaning, listings, reports, review, work

ORACLE_SQL = {
    "normalize_prices": cleaning.NORMALIZED_PRICES_SQL,
    "label_categories": cleaning.CATEGORY_LABELS_SQL,
    "profile_column_lengths": cleaning.COLUMN_LENGTHS_SQL,
    "source_counts": listings.SOURCE_COUNTS_SQL,
    "quota_gaps": listings.QUOTA_GAPS_SQL,
    "dedup_keep_first": listings.FIRST_PER_PROFILE_SQL,
    "sort_alphabetical": listings.ALPHABETICAL_POSITIONS_SQL,
    "verify_city": listings.CITY_CHECK_SQL,
    "find_misplaced": listings.MISPLACED_ROWS_SQL,
    "category_overview": reports.CATEGORY_OVERVIEW_SQL,
    "geo_targets": work.RUN_CITIES_SQL,
    "rotate_subcategories": work.SUBCATEGORY_ROLES_SQL,
    "marketplace_requests": work.CATEGORY_PAGE_URLS_SQL,
    "directory_requests": work.SEARCH_PAGE_URLS_SQL,
    "normalize_urls": cleaning.NORMALIZED_URLS_SQL,
    "clean_addresses": cleaning.CLEANED_ADDRESSES_SQL,
    "normalize_ratings": cleaning.ROUNDED_RATINGS_SQL,
    "normalize_images": cleaning.FULL_SIZE_IMAGES_SQL,
    "shop_locations": listings.SELLER_LOCATIONS_SQL,
    "filter_names": listings.BLOCKED_NAMES_SQL,
    "resolve_untagged": listings.UNTAGGED_VERDICTS_SQL,
    "require_fields": listings.MISSING_FIELDS_SQL,
    "merge_sources": listings.MERGED_ROWS_SQL,
    "sort_by_dimension": listings.DECLARED_ORDER_POSITIONS_SQL,
    "fill_quota": listings.FIRST_COMPLETE_PER_CITY_SQL,
    "to_marketplace_rows": listings.MARKETPLACE_ROWS_SQL,
    "directory_coverage": listings.STATE_COVERAGE_SQL,
    "limit_work": listings.TRIAL_WORK_SQL,
    "pending_work": work.PENDING_ITEMS_SQL,
    "resume_pending_work": work.RESUMABLE_CITIES_SQL,
    "to_directory_rows": listings.DIRECTORY_ROWS_SQL,
    "type_for_publish": cleaning.PUBLISH_TYPES_SQL,
    "allocate_unique": listings.SEQUENTIAL_FIRST_PICKS_SQL,
    "scan_listings": listings.CATEGORY_ROWS_SQL,
    "upsert_metadata": reports.UPSERTED_METADATA_SQL,
    "publish_catalog": reports.PUBLISHED_ROWS_SQL,
    "apply_review_decisions": review.REVIEWED_ROWS_SQL,
    "route_rejected": review.ROUTED_BUSINESSES_SQL,
}
