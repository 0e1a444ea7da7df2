"""Schemas for the listing record and the input tables."""

from collections.abc import Mapping

# The listing fields in export order, with their Spark types. Prices are in million VND, areas in square metres.
LISTING_TYPES = {
    "post_id": "string",
    "url": "string",
    "post_date": "string",
    "post_type": "string",
    "is_urgent": "boolean",
    "seller_type": "string",
    "property_type": "string",
    "project_name": "string",
    "price": "double",
    "price_per_m2": "double",
    "area": "double",
    "area_used": "double",
    "floors": "int",
    "bedrooms": "int",
    "bathrooms": "int",
    "frontage": "double",
    "acces_road": "double",
    "house_direction": "string",
    "balcony_direction": "string",
    "floors_apartment": "int",
    "year_built": "int",
    "address_full": "string",
    "street": "string",
    "ward": "string",
    "district": "string",
    "city": "string",
    "legal_status": "string",
    "furniture_state": "string",
    "has_garage": "boolean",
    "has_pool": "boolean",
    "has_elevator": "boolean",
    "has_security": "boolean",
    "has_parking": "boolean",
    "management_fee": "double",
    "has_swimming_pool": "boolean",
    "has_gym": "boolean",
    "has_supermarket": "boolean",
    "building_density": "double",
    "crawled_at": "string",
    "source": "string",
}
LISTING_FIELDS = tuple(LISTING_TYPES)

# The model input columns produced by the cleaning job, in order.
MODEL_INPUT_TYPES = {
    "property_type": "string",
    "district": "string",
    "price_vnd": "double",
    "area_clean": "double",
    "price_per_m2_clean": "double",
    "bedrooms": "double",
    "bathrooms": "double",
    "floors": "double",
    "frontage": "double",
    "acces_road": "double",
    "legal_status": "string",
    "furniture_state": "string",
    "seller_type": "string",
}

MILLION = 1e6
BILLION = 1e9


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Render column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


LISTING_SCHEMA = to_ddl(LISTING_TYPES)
LISTING_TEXT_SCHEMA = to_ddl(dict.fromkeys(LISTING_FIELDS, "string"))
FETCH_LOG_SCHEMA = (
    "fetch_id bigint, portal string, url string, fetched_at timestamp_ntz, html string"
)

TABLE_SCHEMAS = {
    "portals": "portal string, base_url string, export_file string",
    "crawl_targets": (
        "target_id bigint, target_name string, portal string, base_url string, query_string string, "
        "start_page int, max_pages int"
    ),
    "search_pages": FETCH_LOG_SCHEMA,
    "detail_pages": FETCH_LOG_SCHEMA,
    "crawl_progress": "save_id bigint, target_id bigint, body string",
    "saved_listings": f"row_id bigint, target_id bigint, {LISTING_SCHEMA}",
    "listing_files": "file_name string, content string",
    "raw_listings": f"row_id bigint, source_file string, {LISTING_TEXT_SCHEMA}",
    "model_listings": f"listing_id bigint, {to_ddl(MODEL_INPUT_TYPES)}",
}
