"""Schema definitions for the raw tables and the master table."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if provided."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


VISITS_SCHEMA = schema(
    transaction_id=LONG,
    user_id=LONG,
    visit_year=INT,
    visit_month=INT,
    visit_mode_id=LONG,
    attraction_id=LONG,
    rating=INT,
)

RAW_TABLE_SCHEMAS = {
    "visits": VISITS_SCHEMA,
    "users": schema(
        user_id=LONG, continent_id=LONG, region_id=LONG, country_id=LONG, city_id=LONG
    ),
    "attractions": schema(
        attraction_id=LONG,
        attraction_type_id=LONG,
        attraction_name=TEXT,
        attraction_address=TEXT,
    ),
    "attraction_types": schema(attraction_type_id=LONG, attraction_type=TEXT),
    "visit_modes": schema(visit_mode_id=LONG, visit_mode_name=TEXT),
    "cities": schema(city_id=LONG, city_name=TEXT, country_id=LONG),
    "countries": schema(country_id=LONG, country_name=TEXT, region_id=LONG),
    "regions": schema(region_id=LONG, region_name=TEXT, continent_id=LONG),
    "continents": schema(continent_id=LONG, continent_name=TEXT),
    "trip_requests": schema(
        request_id=LONG,
        visit_mode_name=TEXT,
        user_continent=TEXT,
        user_region=TEXT,
        attraction_type=TEXT,
        visit_year=INT,
        visit_month=INT,
        attraction_avg_rating=DOUBLE,
        attraction_visit_count=LONG,
        user_avg_rating=DOUBLE,
        user_visit_count=LONG,
        rating=INT,
    ),
    "recommendation_requests": schema(
        request_id=LONG, user_id=LONG, recommender=TEXT, top_n=INT
    ),
    "workbook_files": schema(
        file_path=TEXT, modified_at=TimestampNTZType(), file_bytes=BinaryType()
    ),
}

JOINED_VISITS_SCHEMA = schema(
    VISITS_SCHEMA,
    continent_id=LONG,
    region_id=LONG,
    country_id=LONG,
    city_id=LONG,
    visit_mode_name=TEXT,
    attraction_type_id=LONG,
    attraction_name=TEXT,
    attraction_address=TEXT,
    attraction_type=TEXT,
    user_city=TEXT,
    user_country_id=LONG,
    user_country=TEXT,
    user_region_id=LONG,
    user_region=TEXT,
    user_continent_id=LONG,
    user_continent=TEXT,
)

CLEAN_VISITS_SCHEMA = schema(JOINED_VISITS_SCHEMA, season=TEXT, is_peak_season=INT)

MASTER_SCHEMA = schema(
    CLEAN_VISITS_SCHEMA,
    attraction_avg_rating=DOUBLE,
    attraction_visit_count=LONG,
    user_avg_rating=DOUBLE,
    user_visit_count=LONG,
    visit_mode_name_encoded=INT,
    user_continent_encoded=INT,
    user_region_encoded=INT,
    season_encoded=INT,
    attraction_type_encoded=INT,
)

VOCABULARIES_SCHEMA = schema(column_name=TEXT, label=TEXT, code=INT)


def get_id_column(table: str) -> str:
    """Return the name of a raw table's primary key column."""
    return RAW_TABLE_SCHEMAS[table].names[0]
