"""Record linkage for notifications that probably describe the same case.

Records have no personal identifier, and in a large town two people of the same age and sex are
notified on most days, so matching fields alone are weak evidence. Two records are linked if their fields
match and an unrelated record with the same values is unlikely to arrive that close in time.

1. Parse five match fields leniently: day, place (by its spelling cluster), age, sex and the six answers.
   Classification and outcome aren't compared, since a second report often updates them.
2. Deduplicate records that match on all five fields and arrive in the same second into one report, so that
   large numbers of duplicates never reach a window function.
3. Run every report through six blocking passes: one on all fields, and one excluding each field, which may
   then be null or differ in any way. Nulls match each other but contribute no evidence.
4. In each pass, sort matching reports by arrival time within overlapping time buckets. Link each report to
   its predecessor if the expected number of false matches is low enough. If two reports are close enough, so
   is every consecutive pair between them, so this finds all close pairs without enumerating them.
5. Treat each connected component of the link graph as a case.

The expected number of false matches is the relative frequency of the field values times the number of reports
arriving in between. Both are also measured locally, so a bulk upload is scored by its own size and distribution.

The six passes share two shuffles of unenriched reports. The number of reports in between is looked up only for the
few neighbours that would be close enough at the day's mean rate, since that count can only make a link less likely.
"""

from functools import partial
from math import prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    substring,
    unix_date,
    unix_seconds,
    upper,
    when,
    xxhash64,
)

from notifact.functions.ages import MAX_PLAUSIBLE_AGE
from notifact.functions.dates import SECONDS_PER_DAY, parse_date_lenient, month_label
from notifact.functions.measures import death_flag, sum_columns
from notifact.linkage.spellings import cluster_spellings
from notifact.model import ANSWER_FIELDS, NO, SEXES, UNKNOWN, UNKNOWN_MONTH, YES
from notifact.operators.cleaning import clean_fields, with_calendar_date
from notifact.operators.components import connected_components
from notifact.operators.frames import union_by_name
from notifact.operators.joins import broadcast_if_small, is_small, prepare_lookup
from notifact.operators.shuffles import packed_repartition
from notifact.operators.sieve import split_by_bloom_filter
from notifact.session import run_concurrently, scratch_table, small_tasks

MAX_FALSE_MATCH_PROBABILITY = 0.002
MAX_GAP_SECONDS = 7 * SECONDS_PER_DAY

# How many times less likely a second report is to have a different value for a field than to repeat or omit it.
_MISMATCH_PENALTIES = {"day": 4, "place": 20, "age": 4, "sex": 20, "answers": 10}
_MATCH_FIELDS = tuple(_MISMATCH_PENALTIES)
_OTHER_DATE_FORMATS = ("d/M/yyyy H:m:s", "d/M/yy", "d.M.yyyy")
_GAPS_PER_TIME_BUCKET = 4
# A few reports may all belong to one case. Only counts above this indicate a bulk upload.
_SPIKE_COUNT_OFFSET = 4
# Maps partition keys to the passes that compare all of those keys. A pass is identified by its excluded field.
_BLOCKING_PASSES = {
    ("day", "sex", "answers"): (None, "place", "age"),
    ("place", "age"): ("day", "sex", "answers"),
}
# The number of low-order bits per column that hold most of the variation within a time bucket.
_LOW_BITS = {"second": 22, "first_id": 20, "age": 7, "day": 8, "sex": 4, "answers": 10}
_SECONDS_PER_HOUR = 3600
_SHUFFLE_EXPANSION_FACTOR = 3


class _FrequencyStats(NamedTuple):
    """Materialized statistics on match field frequencies and report arrival counts."""

    days: DataFrame
    usual: DataFrame
    surges: DataFrame
    arrivals: DataFrame
    busy_seconds: DataFrame


def link_cases(
    records: DataFrame,
    max_probability: float = MAX_FALSE_MATCH_PROBABILITY,
    max_gap: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return (record_id, case_id, case_records, is_surplus) for records in cases with more than one record.

    `case_id` is the case's lowest record_id, and its other records are surplus. `max_probability` is the
    highest false match probability allowed for a link, so it also approximates the fraction of records that
    are falsely linked. Linked records arrive at most `max_gap` seconds apart.
    """
    with small_tasks(records, _SHUFFLE_EXPANSION_FACTOR):
        features = scratch_table(_extract_match_fields(records), dense=True)
        reports = _deduplicate_reports(features)
        return _assign_case_ids(
            features,
            reports,
            _compute_frequency_stats(reports),
            max_probability,
            max_gap,
        )


def compute_monthly_overcount(
    records: DataFrame,
    max_probability: float = MAX_FALSE_MATCH_PROBABILITY,
    max_gap: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Count total and duplicate notifications and deaths per warehouse month.

    The first record in a case that reports a death isn't a surplus death. `unjudged` counts records that are too
    incomplete, or arrived among too many similar records, to tell even a same-second duplicate from a false match.
    """
    with small_tasks(records, _SHUFFLE_EXPANSION_FACTOR):
        features = scratch_table(_extract_match_fields(records), dense=True)
        reports = _deduplicate_reports(features)
        stats = _compute_frequency_stats(reports)
        cases = scratch_table(
            _assign_case_ids(features, reports, stats, max_probability, max_gap)
        )
        linked = scratch_table(
            _prefiltered_join(
                features.select("record_id", "year_month", "died"), cases, "record_id"
            )
        )
        ambiguous_reports = scratch_table(
            _find_ambiguous_duplicates(reports, stats, max_probability).select(
                _report_struct()
            )
        )
        ambiguous_records = _prefiltered_join(
            features.select("year_month", _report_struct()), ambiguous_reports, "report"
        )
        first_deaths = (
            linked.filter("died")
            .groupBy("case_id")
            .agg(F.min("record_id").alias("first_death"))
        )
        duplicates = linked.filter("is_surplus").join(
            prepare_lookup(first_deaths), "case_id", "left"
        )

    def count_by_month(df: DataFrame, **conditions: Column) -> DataFrame:
        return df.groupBy("year_month").agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )

    all_rows, died = lit(True), col("died")
    is_duplicate_death = died & (col("record_id") > col("first_death"))
    monthly_counts = [
        count_by_month(features, notifications=all_rows, deaths=died),
        count_by_month(
            duplicates,
            surplus_notifications=all_rows,
            surplus_deaths=is_duplicate_death,
        ),
        count_by_month(ambiguous_records, unjudged=all_rows),
    ]
    aggregations = sum_columns(
        "notifications", "surplus_notifications", "deaths", "surplus_deaths", "unjudged"
    )
    return union_by_name(monthly_counts).groupBy("year_month").agg(*aggregations)


def _assign_case_ids(
    features: DataFrame,
    reports: DataFrame,
    stats: _FrequencyStats,
    max_probability: float,
    max_gap: int,
) -> DataFrame:
    duplicated = _with_field_frequencies(reports.filter(col("copies") > 1), stats)
    duplicated = _with_false_duplicate_probability(duplicated, stats).filter(
        col("chance") <= max_probability
    )
    first_ids = scratch_table(duplicated.select(_report_struct(), "first_id"))
    duplicate_links = _prefiltered_join(
        features.select(_report_struct(), "record_id"), first_ids, "report"
    ).drop("report")
    neighbour_links = _link_sorted_neighbours(reports, stats, max_probability, max_gap)
    members = scratch_table(
        connected_components(neighbour_links.union(duplicate_links))
    )
    cases = members.groupBy("component").agg(
        F.min("node").alias("case_id"), count("*").alias("case_records")
    )
    return members.join(prepare_lookup(cases), "component").select(
        col("node").alias("record_id"),
        "case_id",
        "case_records",
        (col("node") != col("case_id")).alias("is_surplus"),
    )


def _prefiltered_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join a selective, materialized lookup: broadcast it if small, or Bloom filter `df` before the shuffle."""
    if is_small(lookup):
        return df.join(broadcast(lookup), key)
    return split_by_bloom_filter(df, col(key), lookup.select(key)).suspects.join(
        lookup, key
    )


def _extract_match_fields(records: DataFrame) -> DataFrame:
    """Return each record's id, month, death flag, arrival second and numeric match fields (null if unparseable)."""
    canonical_names = scratch_table(
        cluster_spellings(records).select(
            col("spelling").alias("municipio"), "canonical"
        )
    )
    place = coalesce("canonical", "municipio")
    age = regexp_extract(
        "idadenadatanotificacao", r"\A\+?([0-9]{1,3})(?:[ .,]|\z)", 1
    ).try_cast("int")
    sex = upper(substring("sexo", 1, 1))
    answers = sum(
        3**digit
        * expr(
            f"CASE upper(left({name}, 1)) WHEN '{YES[0]}' THEN 2 WHEN '{NO[0]}' THEN 1 ELSE 0 END"
        )
        for digit, name in enumerate(ANSWER_FIELDS)
    )
    parsed = (
        with_calendar_date(clean_fields(records))
        .join(broadcast_if_small(canonical_names), "municipio", "left")
        .withColumns({"place": place, "age": age, "sex": sex, "answers": answers})
    )
    place, age, sex, answers = map(col, _MATCH_FIELDS[1:])
    return parsed.select(
        "record_id",
        month_label(col("cal_date"), UNKNOWN_MONTH).alias("year_month"),
        (death_flag(col("evolucao")) == 1).alias("died"),
        unix_seconds("received_at").alias("second"),
        unix_date(
            parse_date_lenient(col("datanotificacao"), _OTHER_DATE_FORMATS)
        ).alias("day"),
        when(~place.isin("", UNKNOWN), xxhash64(place)).alias("place"),
        when(age <= MAX_PLAUSIBLE_AGE, age).alias("age"),
        when(sex.isin(*SEXES), F.ascii(sex)).alias("sex"),
        when(answers != 0, answers).alias("answers"),
    )


def _report_struct() -> Column:
    return struct(*_MATCH_FIELDS, "second").alias("report")


def _deduplicate_reports(features: DataFrame) -> DataFrame:
    """Return distinct reports with their `first_id` and `copies`. For unique records, only a hash is shuffled."""
    # Hash collisions only send a few extra records to the exact grouping.
    report_hash = xxhash64(*_MATCH_FIELDS, "second").bitwiseAND((1 << 40) - 1)
    duplicate_hashes = scratch_table(
        features.groupBy(report_hash.alias("hash"))
        .count()
        .filter(col("count") > 1)
        .select("hash")
    )
    candidates, unique_records = split_by_bloom_filter(
        features, report_hash, duplicate_hashes
    )
    grouped = candidates.groupBy(*_MATCH_FIELDS, "second").agg(
        F.min("record_id"), count("*")
    )
    reports = unique_records.select(
        *_MATCH_FIELDS,
        "second",
        col("record_id").alias("first_id"),
        lit(1).alias("copies"),
    )
    return reports.union(scratch_table(grouped.toDF(*reports.columns)))


def _arrival_day() -> Column:
    return floor(col("second") / SECONDS_PER_DAY)


def _frequency_columns() -> dict[str, Column]:
    # The frequency of a notification day among reports that arrive together depends on the reporting delay.
    return {name: col(name).cast("long") for name in _MATCH_FIELDS} | {
        "day": col("arrival_day") - col("day")
    }


def _compute_frequency_stats(reports: DataFrame) -> _FrequencyStats:
    reports = reports.withColumn("arrival_day", _arrival_day())
    field_values = reports.withColumns(_frequency_columns()).unpivot(
        "arrival_day", list(_MATCH_FIELDS), "trait", "value"
    )
    daily_counts = scratch_table(field_values.groupBy(field_values.columns).count())
    daily_totals = scratch_table(
        daily_counts.groupBy("arrival_day")
        .agg((F.sum("count") / len(_MATCH_FIELDS)).cast("long").alias("that_day"))
        .withColumn("by_then", F.sum("that_day").over(Window.orderBy("arrival_day")))
    )
    baseline = daily_counts.groupBy("trait", "value").agg(
        (F.sum("count") / max(reports.count(), 1)).alias("share")
    )
    spikes = (
        daily_counts.join(broadcast_if_small(daily_totals), "arrival_day")
        .join(baseline, ["trait", "value"])
        .filter(_spike_frequency() > col("share"))
        .select("trait", "arrival_day", "value", "count")
    )
    writes = [partial(scratch_table, table) for table in (baseline, spikes)]
    writes.append(
        partial(
            scratch_table, _count_arrivals_per_second(reports, daily_totals), dense=True
        )
    )
    baseline, spikes, arrivals = run_concurrently(reports.sparkSession, writes)
    busy_seconds = scratch_table(
        arrivals.filter(col("arrived") > _SPIKE_COUNT_OFFSET).select(
            "second", "arrived"
        )
    )
    return _FrequencyStats(daily_totals, baseline, spikes, arrivals, busy_seconds)


def _spike_frequency() -> Column:
    return (col("count") - _SPIKE_COUNT_OFFSET) / col("that_day")


def _with_daily_stats(df: DataFrame, stats: _FrequencyStats) -> DataFrame:
    """Add the `arrival_day` of each `second`, that day's report count (`that_day`) and its `rate` per second."""
    daily_totals = broadcast_if_small(stats.days.select("arrival_day", "that_day"))
    df = df.withColumn("arrival_day", _arrival_day()).join(daily_totals, "arrival_day")
    return df.withColumn("rate", col("that_day") / SECONDS_PER_DAY)


def _with_field_frequencies(reports: DataFrame, stats: _FrequencyStats) -> DataFrame:
    """Add daily statistics and the relative frequency of each match field value to every report."""
    reports = _with_daily_stats(reports, stats)
    for name, value in _frequency_columns().items():
        reports = reports.withColumn("value", value)
        for table, join_keys in (
            (stats.usual, ["value"]),
            (stats.surges, ["arrival_day", "value"]),
        ):
            reports = reports.join(
                broadcast_if_small(table.filter(col("trait") == name).drop("trait")),
                join_keys,
                "left",
            )
        reports = reports.withColumn(
            f"{name}_share", greatest("share", _spike_frequency())
        ).drop("value", "share", "count")
    return reports


def _count_arrivals_per_second(
    reports: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Return the report count (`arrived`) and inclusive running total (`through`) for each second with reports."""
    second_counts = (
        reports.groupBy("second").count().withColumn("arrival_day", _arrival_day())
    )
    daily_running_total = F.sum("count").over(
        Window.partitionBy("arrival_day").orderBy("second")
    )
    with_totals = second_counts.withColumn("today", daily_running_total).join(
        broadcast_if_small(daily_totals), "arrival_day"
    )
    running_total = col("by_then") - col("that_day") + col("today")
    return with_totals.select(
        "second", col("count").alias("arrived"), running_total.alias("through")
    )


def _agreement_probability(left_out: str | None) -> Column:
    """Estimate the fraction of reports that match a report on the compared fields; null if all of them are null."""
    frequencies = [col(f"{name}_share") for name in _MATCH_FIELDS if name != left_out]
    return when(
        coalesce(*frequencies).isNotNull(),
        prod(coalesce(frequency, lit(1.0)) for frequency in frequencies),
    )


def _nearby_report_count(
    gap_seconds: Column | int, arrival_count: Column | int = 0
) -> Column:
    """Estimate the number of reports that arrive within `gap_seconds` before or after a report.

    `arrival_count` is the number of reports in the gap, including both endpoints. If it is omitted, the result
    is a lower bound.
    """
    return greatest(
        col("rate") * (2 * gap_seconds + 1),
        lit(2 * (arrival_count - _SPIKE_COUNT_OFFSET)),
    )


def _false_duplicate_probability(
    agreement_probability: Column, arrival_count: Column
) -> Column:
    return coalesce(
        agreement_probability * _nearby_report_count(0, arrival_count), lit(1.0)
    )


def _with_false_duplicate_probability(
    reports: DataFrame, stats: _FrequencyStats
) -> DataFrame:
    """Add `chance`, the probability of a false match in the same second. Requires the field frequency columns."""
    reports = reports.select(
        *_MATCH_FIELDS,
        "second",
        "first_id",
        "rate",
        _agreement_probability(None).alias("share"),
    )
    with_counts = reports.join(stats.busy_seconds, "second", "left")
    return with_counts.withColumn(
        "chance", _false_duplicate_probability(col("share"), col("arrived"))
    )


def _find_ambiguous_duplicates(
    reports: DataFrame, stats: _FrequencyStats, max_probability: float
) -> DataFrame:
    """Return reports whose duplicates could be false matches.

    Most reports are filtered out early by using the busiest second of their hour as an upper bound.
    """
    hour = floor(col("second") / _SECONDS_PER_HOUR)
    hourly_peaks = scratch_table(
        stats.busy_seconds.groupBy(hour.alias("hour")).agg(
            F.max("arrived").alias("peak")
        )
    )
    with_peaks = _with_field_frequencies(reports, stats).join(
        broadcast_if_small(hourly_peaks), hour == col("hour"), "left"
    )
    candidates = with_peaks.filter(
        _false_duplicate_probability(_agreement_probability(None), col("peak"))
        > max_probability
    )
    return _with_false_duplicate_probability(candidates, stats).filter(
        col("chance") > max_probability
    )


def _blocking_pass_struct(left_out: str | None) -> Column:
    """Build a struct with a report's blocking key and scoring inputs for one pass."""
    field_hashes = (xxhash64(name) for name in _MATCH_FIELDS if name != left_out)
    return struct(
        xxhash64(lit(left_out), *field_hashes).alias("block"),
        _agreement_probability(left_out).alias("share"),
        lit(_MISMATCH_PENALTIES.get(left_out, 1)).alias("rarity"),
        (col("age") if left_out == "age" else lit(None).cast("int")).alias("free_age"),
        (isnull(left_out) if left_out else lit(False)).alias("lacks"),
    )


def _link_sorted_neighbours(
    reports: DataFrame, stats: _FrequencyStats, max_probability: float, max_gap: int
) -> DataFrame:
    """Link the `first_id`s of reports that are consecutive in any blocking pass and close enough in time."""
    gap_seconds = col("later") - col("earlier")

    def filter_intervals(
        intervals: DataFrame, arrival_count: Column | int = 0
    ) -> DataFrame:
        with_rates = _with_daily_stats(
            intervals.withColumn("second", col("later")), stats
        )
        penalized_count = _nearby_report_count(gap_seconds, arrival_count) * col(
            "contradiction"
        )
        return with_rates.filter(
            (gap_seconds <= max_gap)
            & (col("share") * penalized_count <= max_probability)
        ).select(intervals.columns)

    # Run sequentially, so that the first shuffle is freed before the second is written.
    intervals = union_by_name(
        scratch_table(
            filter_intervals(
                _build_candidate_intervals(reports, stats, partition_keys, max_gap)
            )
        )
        for partition_keys in _BLOCKING_PASSES
    )
    endpoints = intervals.select(explode(array("earlier", "later")))
    arrivals = scratch_table(
        split_by_bloom_filter(stats.arrivals, col("second"), endpoints).suspects
    )
    start_totals = arrivals.select("second", col("through") - col("arrived")).toDF(
        "earlier", "before"
    )
    end_totals = arrivals.select("second", "through").toDF("later", "through")
    with_totals = intervals.join(start_totals, "earlier").join(end_totals, "later")
    return filter_intervals(with_totals, col("through") - col("before")).select(
        "first_id", "partner"
    )


def _build_candidate_intervals(
    reports: DataFrame,
    stats: _FrequencyStats,
    partition_keys: tuple[str, ...],
    max_gap: int,
) -> DataFrame:
    """Return candidate time intervals for each report and its predecessor (`partner`) in a blocking pass.

    The pair is linked if any of its intervals is short enough.
    """
    # Replicate reports near the end of a time bucket into the next, so that pairs across the boundary are compared.
    bucket_range = (
        floor((col("second") + shift) / (_GAPS_PER_TIME_BUCKET * max(max_gap, 1)))
        for shift in (0, max_gap)
    )
    fields = list(
        dict.fromkeys(
            [
                *partition_keys,
                "place",
                "sex",
                "answers",
                "second",
                *_MATCH_FIELDS,
                "first_id",
            ]
        )
    )
    # Sorting similar reports together improves shuffle compression. Spark would drop a sort after `explode`.
    bucketed = reports.sortWithinPartitions(*fields).select(
        explode(sequence(*bucket_range)).alias("slice"), *fields
    )
    low_bits = {
        name: bits for name, bits in _LOW_BITS.items() if name not in partition_keys
    }
    partitioned = packed_repartition(bucketed, ["slice", *partition_keys], low_bits)
    passes = inline(
        array(*map(_blocking_pass_struct, _BLOCKING_PASSES[partition_keys]))
    )
    entries = _with_field_frequencies(partitioned, stats).select(
        "first_id", "second", "slice", *partition_keys, passes
    )
    arrival_window = Window.partitionBy("block", "slice", *partition_keys).orderBy(
        "second", "first_id"
    )
    with_neighbours = entries.filter(isnotnull("share")).withColumns(
        {
            "partner": lag("first_id").over(arrival_window),
            "previous": lag("second").over(arrival_window),
            "years_apart": F.abs(
                col("free_age") - lag("free_age").over(arrival_window)
            ),
            "last_lacking": expr("lag(IF(lacks, second, NULL)) IGNORE NULLS").over(
                arrival_window
            ),
            "next_lacking": expr("lead(IF(lacks, second, NULL)) IGNORE NULLS").over(
                arrival_window
            ),
        }
    )

    def interval_struct(start: Column, end: Column, penalty: Column) -> Column:
        return struct(
            start.alias("earlier"), end.alias("later"), penalty.alias("contradiction")
        )

    # Unrelated patients are rarely close in age, so a small difference reduces the penalty, though never below 1.
    similar_age_probability = least(
        lit(1.0), (2 * col("years_apart") + 1) / MAX_PLAUSIBLE_AGE
    )
    # A report whose excluded field is null has no mismatch penalty, so it can link over a longer interval,
    # even past intervening reports.
    current = col("second")
    previous = col("previous")
    intervals = array(
        interval_struct(
            previous,
            current,
            greatest(lit(1.0), col("rarity") * similar_age_probability),
        ),
        interval_struct(col("last_lacking"), current, lit(1.0)),
        interval_struct(
            previous,
            when(col("lacks"), current).otherwise(col("next_lacking")),
            lit(1.0),
        ),
    )
    return with_neighbours.filter(previous.isNotNull()).select(
        "first_id", "partner", "share", inline(intervals)
    )
