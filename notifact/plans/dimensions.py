"""Dry runs of incremental dimension loads. Each plan loads one dimension and returns it as written."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from notifact.functions.ages import lenient_band
from notifact.functions.dates import utc_midnight
from notifact.model import (
    CALENDAR,
    CALENDAR_RANGE,
    COMORBIDITY,
    INT,
    LOCATION,
    LONG,
    PROFILE,
    TEXT,
    UNKNOWN,
    DateRange,
    Dimension,
    columns,
)
from notifact.operators.cleaning import clean_fields
from notifact.operators.dimensions import (
    build_calendar,
    filter_known_values,
    extract_raw_natural_keys,
)
from notifact.session import create_scratch_folder
from notifact.sources.datasets import read_records, read_table
from notifact.warehouse.members import DimensionTable

_PATIENT_GROUP_ATTRIBUTES = ("municipio", "idadenadatanotificacao", "sexo")

# Ages aren't banded here, so this dimension keeps growing with the extract.
PATIENT_GROUP = Dimension(
    "dim_patient_group",
    columns(
        member_key=LONG,
        **dict.fromkeys(_PATIENT_GROUP_ATTRIBUTES, TEXT),
        load_number=INT
    ),
    natural_key=_PATIENT_GROUP_ATTRIBUTES,
    source_fields=_PATIENT_GROUP_ATTRIBUTES,
    unknown_member=(UNKNOWN, UNKNOWN, UNKNOWN, 0),
)


def calendar_extend(
    spark: SparkSession, data_dir: str, date_range: DateRange = CALENDAR_RANGE
) -> DataFrame:
    """Extend the stored calendar with any missing dates in `date_range`, flagged as `is_new`."""
    stored_df, table = _copy_stored_dimension(spark, data_dir, CALENDAR)
    table.add_keyed(build_calendar(spark, date_range))
    return _with_stored_key(table, stored_df).select(
        *CALENDAR.schema.names, isnull("stored_key").alias("is_new")
    )


def location_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract's new municipalities into the location dimension."""
    municipalities_df = extract_raw_natural_keys(
        read_records(spark, data_dir), LOCATION
    )
    return _merge_dimension(
        data_dir, LOCATION, filter_known_values(municipalities_df, "municipality")
    )


def profile_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract's new (age band, sex) pairs into the profile dimension, parsing ages leniently."""
    return _merge_dimension(
        data_dir,
        PROFILE,
        extract_raw_natural_keys(read_records(spark, data_dir), PROFILE, lenient_band),
    )


def comorbidity_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract's new combinations of comorbidity values into the comorbidity dimension."""
    return _merge_dimension(
        data_dir,
        COMORBIDITY,
        extract_raw_natural_keys(read_records(spark, data_dir), COMORBIDITY),
    )


def surrogate_key_allocation(
    spark: SparkSession, data_dir: str, split_date: date = date(2022, 1, 1)
) -> DataFrame:
    """Assign a large dimension's surrogate keys in two loads: records received before `split_date` (UTC), then the rest."""
    table = DimensionTable(
        spark, create_scratch_folder(spark, "dimension"), PATIENT_GROUP
    )
    table.initialize()
    records_df = clean_fields(read_records(spark, data_dir), _PATIENT_GROUP_ATTRIBUTES)
    is_before_split = col("received_at") < utc_midnight(split_date)
    for load_number, batch_filter in enumerate([is_before_split, ~is_before_split], 1):
        table.add_unseen(
            records_df.filter(batch_filter).select(
                *_PATIENT_GROUP_ATTRIBUTES, lit(load_number).alias("load_number")
            )
        )
    return table.read().select(*_PATIENT_GROUP_ATTRIBUTES, "member_key", "load_number")


def _merge_dimension(
    data_dir: str, dimension: Dimension, candidates_df: DataFrame
) -> DataFrame:
    stored_df, table = _copy_stored_dimension(
        candidates_df.sparkSession, data_dir, dimension
    )
    table.add_unseen(candidates_df)
    return _with_stored_key(table, stored_df).select(
        *dimension.attributes, dimension.key, "stored_key"
    )


def _copy_stored_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> tuple[DataFrame, DimensionTable]:
    stored_df = read_table(spark, data_dir, dimension.name)
    table = DimensionTable(spark, create_scratch_folder(spark, "dimension"), dimension)
    table.copy_from(stored_df)
    return stored_df, table


def _with_stored_key(table: DimensionTable, stored_df: DataFrame) -> DataFrame:
    """Return the dimension members with a `stored_key` column, which is null for members not in `stored_df`."""
    dimension = table.dimension
    return table.read().join(
        stored_df.withColumn("stored_key", col(dimension.key)),
        dimension.schema.names,
        "left",
    )
