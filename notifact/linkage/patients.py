"""Record linkage for reports with patient names. A case is one person's reports of one illness.

Each report generates a few dozen match keys. A key omits whatever a single data entry error could corrupt, but
always includes the given name, to distinguish twins and siblings, and a birth date, mother or municipality, to
distinguish people with the same name. Reports that share a key are linked in arrival order, unless the gap is
long enough to imply a new illness. Pairs are never enumerated, and a hot key's window holds only one row per day.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    isnull,
    lag,
    least,
    length,
    lit,
    nullif,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
    unix_date,
    upper,
    when,
    xxhash64,
)

from notifact.functions.dates import utc_date
from notifact.model import UNKNOWN
from notifact.operators.components import connected_components
from notifact.operators.joins import broadcast_if_small, prepare_lookup
from notifact.session import scratch_table, small_tasks

MAX_GAP_DAYS = 60

# Keys are counted per hash bucket to minimize shuffling. A bucket this far above the average contains a hot key.
CROWD = 10_000
_HASH_BUCKETS = 1 << 12

# The placeholder that clerks enter when the birth date is unknown.
_PLACEHOLDER_BIRTH_DATE_PATTERN = r"\A\D*0?1/0?1/1900"
_DATE_PARTS_PATTERN = r"(\d\d?)/(\d\d?)/(\d{2,4})"
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if unicodedata.normalize("NFD", letter)[1:]
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def link_named_reports(
    reports: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return (report_id, case_id, case_reports, is_surplus) for every report.

    `case_id` is the case's lowest report_id, and its other reports are surplus. Matching ignores letter case,
    accents and padding, and tolerates a typo, a dropped family name, a wrong or missing birth date or a missing
    mother's name. A report without a patient name forms its own case.
    """
    with small_tasks(reports, growth=8):
        links = _link_by_match_key(
            scratch_table(_build_match_keys(reports)), max_gap_days
        )
        members = scratch_table(
            connected_components(links).toDF("report_id", "component")
        )
        cases = members.groupBy("component").agg(
            F.min("report_id").alias("case_id"), count("*").alias("case_reports")
        )
        linked = scratch_table(members.join(prepare_lookup(cases), "component"))
    case_id = coalesce("case_id", "report_id")
    return reports.join(broadcast_if_small(linked), "report_id", "left").select(
        "report_id",
        case_id.alias("case_id"),
        coalesce("case_reports", lit(1)).alias("case_reports"),
        (col("report_id") != case_id).alias("is_surplus"),
    )


def _link_by_match_key(keys: DataFrame, max_gap_days: int) -> DataFrame:
    """Link the reports that share each match key. Only hot keys are shuffled more than once."""
    keys = keys.dropna()
    bucket = pmod("key", lit(_HASH_BUCKETS))
    bucket_sizes = dict(keys.groupBy(bucket).count().collect())
    mean_size = sum(bucket_sizes.values()) / _HASH_BUCKETS
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > mean_size + CROWD
    ]
    if not skewed_buckets:
        return _link_consecutive_reports(keys, max_gap_days)

    hot_keys = keys.filter(bucket.isin(skewed_buckets))
    regular_keys = keys.filter(~bucket.isin(skewed_buckets))
    daily_groups = scratch_table(
        hot_keys.groupBy("key", "day").agg(
            F.min("report_id").alias("first"), count("*").alias("reports")
        )
    )
    same_day_links = hot_keys.join(
        daily_groups.filter(col("reports") > 1), ["key", "day"]
    ).select("report_id", "first")
    first_per_day = daily_groups.select(col("first").alias("report_id"), "day", "key")
    return _link_consecutive_reports(
        regular_keys.unionByName(first_per_day), max_gap_days
    ).union(same_day_links)


def _link_consecutive_reports(keys: DataFrame, max_gap_days: int) -> DataFrame:
    arrival_window = Window.partitionBy("key").orderBy("day", "report_id")
    is_within_gap = col("day") - lag("day").over(arrival_window) <= max(max_gap_days, 0)
    return keys.select(
        "report_id",
        when(is_within_gap, lag("report_id").over(arrival_window)).alias("earlier"),
    ).dropna()


def _build_match_keys(reports: DataFrame) -> DataFrame:
    """Return (report_id, day, key) for each match key whose parts are all non-null."""
    parsed = reports.select(
        "report_id",
        unix_date(utc_date(col("received_at"))).alias("day"),
        _words("patient_name").alias("name"),
        _words("mother_name").alias("mother"),
        _words("municipio").alias("town"),
        _birth_date_key().alias("birth"),
        regexp_extract("idadenadatanotificacao", "[0-9]+", 0)
        .try_cast("int")
        .alias("age"),
    )
    name, mother, birth, town, age = map(
        col, ("name", "mother", "birth", "town", "age")
    )
    given_name = get(name, 0)
    full_name = array_join(name, "")
    mother_given_name = get(mother, 0)
    family_names = [get(name, 1), when(F.size(name) > 2, get(name, F.size(name) - 1))]

    def build_typo_tolerant_keys(family_name: Column) -> Column:
        # Given names one typo apart become equal after deleting at most one letter from each.
        positions = sequence(lit(1), length(given_name) + 1)
        return transform(
            positions,
            lambda pos: _hash_match_key(
                0, overlay(given_name, lit(""), pos, 1), family_name, birth
            ),
        )

    exact_keys = array(
        _hash_match_key(1, full_name, birth),
        _hash_match_key(2, given_name, mother_given_name, birth),
        _hash_match_key(3, full_name, mother, town),
        _hash_match_key(4, full_name, town, age),
        *(
            _hash_match_key(5, given_name, family_name, mother_given_name, town, age)
            for family_name in family_names
        ),
    )
    keys = array_compact(
        concat(exact_keys, *map(build_typo_tolerant_keys, family_names))
    )
    return parsed.select("report_id", "day", explode(array_distinct(keys)).alias("key"))


def _hash_match_key(kind: int, *parts: Column) -> Column:
    return when(
        ~array_contains(array(*map(isnull, parts)), True), xxhash64(lit(kind), *parts)
    )


def _words(column_name: str) -> Column:
    """Tokenize a name into uppercase, unaccented words; null if it has no words or is "unknown"."""
    normalized = regexp_replace(
        translate(upper(column_name), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    words = array_remove(regexp_extract_all(normalized, lit(r"\p{L}+"), 0), UNKNOWN)
    return nullif(words, array().cast("array<string>"))


def _birth_date_key() -> Column:
    """Encode the birth date as an integer that ignores the century and the order of day and month."""
    day, month, year = (
        regexp_extract("birth_date", _DATE_PARTS_PATTERN, n).try_cast("int")
        for n in (1, 2, 3)
    )
    date_key = (least(day, month) * 100 + greatest(day, month)) * 100 + year % 100
    return when(~col("birth_date").rlike(_PLACEHOLDER_BIRTH_DATE_PATTERN), date_key)
