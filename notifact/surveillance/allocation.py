"""Allocation of deaths with unknown age or sex, so that each municipality's age-sex pyramid sums to its total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from notifact.functions.measures import sum_columns
from notifact.model import AGE_BANDS, LOCATION, PROFILE, SEXES
from notifact.warehouse.star import Star, is_death

_UNKNOWN = -1
_NUM_CELLS = len(AGE_BANDS) * len(SEXES)


def allocate_unknown_deaths(star: Star, iterations: int = 20) -> DataFrame:
    """Return `known_deaths` and `allocated_deaths` per municipality and (age band, sex) cell.

    Uses expectation maximisation (EM). Cells are initialised to 1, and each iteration distributes every death
    across the cells consistent with its known attributes, in proportion to their current estimates. A municipality
    aggregates to at most thirty counts, so the iterations run within a single row, without further shuffles.
    """
    band_index = array_position(lit(list(AGE_BANDS)), col("age_band")) - 1
    sex_index = array_position(lit(list(SEXES)), col("sex")) - 1
    observed_df = (
        star.measures(LOCATION, PROFILE, where=is_death())
        .groupBy(
            "municipality",
            _encode_band_and_sex(band_index, sex_index).alias("knowledge"),
        )
        .agg(*sum_columns("deaths"))
        .groupBy("municipality")
        .agg(
            map_from_entries(collect_list(struct("knowledge", "deaths"))).alias(
                "observed"
            )
        )
    )
    initial_cells = array_repeat(lit(1.0), _NUM_CELLS)
    final_cells = aggregate(
        array_repeat(lit(0), iterations),
        initial_cells,
        lambda cells, _: _run_em_step(cells),
    )
    cell_band, cell_sex = _cell_indices(col("cell"))
    return observed_df.select(
        "*", posexplode(final_cells).alias("cell", "allocated_deaths")
    ).select(
        "municipality",
        get(lit(list(AGE_BANDS)), cell_band).alias("age_band"),
        get(lit(list(SEXES)), cell_sex).alias("sex"),
        _observed_deaths(cell_band, cell_sex).alias("known_deaths"),
        "allocated_deaths",
    )


def _run_em_step(cells: Column) -> Column:
    """Run one EM iteration and return the updated cell estimates, ordered by age band and then sex."""

    def sum_cells(start: Column, step: int, count: int) -> Column:
        indices = sequence(start, start + step * (count - 1), lit(step))
        return aggregate(indices, lit(0.0), lambda acc, index: acc + cells[index])

    def update_cell(estimate: Column, index: Column) -> Column:
        band_index, sex_index = _cell_indices(index)
        unknown = lit(_UNKNOWN)
        unknown_groups = [
            (
                _observed_deaths(band_index, unknown),
                sum_cells(index - sex_index, 1, len(SEXES)),
            ),
            (
                _observed_deaths(unknown, sex_index),
                sum_cells(sex_index, len(SEXES), len(AGE_BANDS)),
            ),
            (_observed_deaths(unknown, unknown), sum_cells(lit(0), 1, _NUM_CELLS)),
        ]
        shares = (
            when(deaths > 0, deaths * estimate / total).otherwise(0.0)
            for deaths, total in unknown_groups
        )
        return sum(shares, start=_observed_deaths(band_index, sex_index))

    return transform(cells, update_cell)


def _cell_indices(cell_index: Column) -> tuple[Column, Column]:
    return (cell_index / len(SEXES)).cast("int"), cell_index % len(SEXES)


def _encode_band_and_sex(band_index: Column, sex_index: Column) -> Column:
    """Encode an age band index and a sex index as a single integer key. Either index may be `_UNKNOWN`."""
    return (band_index * (len(SEXES) + 1) + sex_index).cast("int")


def _observed_deaths(band_index: Column, sex_index: Column) -> Column:
    return coalesce(
        col("observed")[_encode_band_and_sex(band_index, sex_index)], lit(0)
    )
