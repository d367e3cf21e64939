"""The data model: notification fields, their values, and the star schema.

Source field names and values come from the Portuguese-language extracts. Warehouse names are in English.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
INSTANT = TimestampType()

# Categorical values used in the extracts.
CONFIRMED = "Confirmados"
DEATH = "Óbito pelo COVID-19"
YES = "Sim"
NO = "Não"
MALE = "M"
FEMALE = "F"

# Sentinel values for missing data and for the "all" category.
UNKNOWN = "DESCONHECIDO"
UNKNOWN_KEY = -1
UNKNOWN_YEAR = 0
UNKNOWN_MONTH = "N/A"
UNDATED_FLAT_MONTH = "NaT"
ALL = "Todos"

AGE_BANDS = (
    "0-9",
    "10-19",
    "20-29",
    "30-39",
    "40-49",
    "50-59",
    "60-69",
    "70-79",
    "80+",
)
SEXES = (MALE, FEMALE)


class DateRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def of_year(cls, year: int) -> "DateRange":
        return cls(date(year, 1, 1), date(year, 12, 31))


CALENDAR_RANGE = DateRange(date(2020, 1, 1), date(2026, 12, 31))


class Comorbidity(NamedTuple):
    """The source field, warehouse attribute and report label of a yes/no comorbidity flag."""

    field: str
    attribute: str
    label: str


COMORBIDITIES = (
    Comorbidity("comorbidadecardio", "cardio", "Cardiovascular"),
    Comorbidity("comorbidadediabetes", "diabetes", "Diabetes"),
    Comorbidity("comorbidadeobesidade", "obesity", "Obesidade"),
    Comorbidity("comorbidadepulmao", "lung", "Pulmonar"),
    Comorbidity("comorbidadetabagismo", "smoking", "Tabagismo"),
    Comorbidity("comorbidaderenal", "renal", "Renal"),
)
ANSWERS = tuple(comorbidity.attribute for comorbidity in COMORBIDITIES)

CORE_FIELDS = (
    "datanotificacao",
    "municipio",
    "idadenadatanotificacao",
    "sexo",
    "classificacao",
    "evolucao",
)
ANSWER_FIELDS = tuple(comorbidity.field for comorbidity in COMORBIDITIES)
FIELDS = CORE_FIELDS + ANSWER_FIELDS

# Maximum length of each field in the warehouse, in characters.
FIELD_WIDTHS = dict.fromkeys(FIELDS, 50) | dict.fromkeys(
    ("municipio", "classificacao", "evolucao"), 150
)


def columns(*leading_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from `leading_fields` followed by a nullable column per keyword argument, in order."""
    return StructType(
        [
            *leading_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


@dataclass(frozen=True)
class Dimension:
    """An insert-only dimension table whose first column is the surrogate key.

    `source_fields` are the record fields from which the natural key columns are derived.
    """

    name: str
    schema: StructType
    natural_key: tuple[str, ...]
    source_fields: tuple[str, ...]
    unknown_member: tuple

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[1:]


CALENDAR = Dimension(
    "dim_date",
    columns(date_key=LONG, cal_date=DATE, cal_year=INT, cal_month=INT, year_month=TEXT),
    natural_key=("cal_date",),
    source_fields=("datanotificacao",),
    unknown_member=(date(1900, 1, 1), UNKNOWN_YEAR, 0, UNKNOWN_MONTH),
)
LOCATION = Dimension(
    "dim_location",
    columns(location_key=LONG, municipality=TEXT),
    natural_key=("municipality",),
    source_fields=("municipio",),
    unknown_member=(UNKNOWN,),
)
PROFILE = Dimension(
    "dim_profile",
    columns(profile_key=LONG, age_band=TEXT, sex=TEXT),
    natural_key=("age_band", "sex"),
    source_fields=("idadenadatanotificacao", "sexo"),
    unknown_member=(UNKNOWN, UNKNOWN),
)
# In this dimension key -1 means "no comorbidity", so it is a real member and the most common one.
COMORBIDITY = Dimension(
    "dim_comorbidity",
    columns(comorbidity_key=LONG, **dict.fromkeys(ANSWERS, TEXT)),
    natural_key=ANSWERS,
    source_fields=ANSWER_FIELDS,
    unknown_member=(NO,) * len(ANSWERS),
)
OBSERVED_DIMENSIONS = (LOCATION, PROFILE, COMORBIDITY)
DIMENSIONS = (CALENDAR, *OBSERVED_DIMENSIONS)

FACT = "fact_notification"
FACT_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
FACT_MEASURES = ("notifications", "is_confirmed", "is_death")
FACT_SCHEMA = columns(
    **dict.fromkeys(FACT_KEYS, LONG), **dict.fromkeys(FACT_MEASURES, INT)
)
FACT_YEAR = "fact_year"

STAR_SCHEMAS = {FACT: FACT_SCHEMA} | {
    dimension.name: dimension.schema for dimension in DIMENSIONS
}
REQUIRED_COLUMNS = {FACT: ["is_confirmed", "is_death"]} | {
    dimension.name: dimension.schema.names for dimension in DIMENSIONS
}

FIELD_TYPES = dict.fromkeys(FIELDS, TEXT)
RECORD_SCHEMA = columns(record_id=LONG, received_at=INSTANT, **FIELD_TYPES)
UPDATE_SCHEMA = columns(
    update_id=LONG, record_id=LONG, received_at=INSTANT, **FIELD_TYPES
)
NAMED_REPORT_SCHEMA = columns(
    report_id=LONG,
    received_at=INSTANT,
    patient_name=TEXT,
    mother_name=TEXT,
    birth_date=TEXT,
    **FIELD_TYPES
)
LINE_SCHEMA = columns(line_id=LONG, file_name=TEXT, line_bytes=BinaryType())
