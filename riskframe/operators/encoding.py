"""One-hot encoding and crosstabs, with one output column per level of a categorical string column.

Levels are case-sensitive, but Spark column names are not. A column that is renamed to avoid a
collision stores its exact name in its metadata; see ``columns.exact_names``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.scalar import equals
from riskframe.functions.sql import array_of, literal, literals, quoted
from riskframe.operators.columns import (
    derive,
    drop_columns,
    project,
    deduplicate_column_names,
    text_columns,
    with_exact_names,
)
from riskframe.operators.grouping import aggregate, distinct_keys, group_size
from riskframe.operators.joins import GROUP_SIZE, attach_features, broadcast_if_small
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.reshaping import map_positions_to_names, unpivot_columns
from riskframe.operators.windows import join_group_aggregates
from riskframe.sources.storage import create_lookup_table

Levels = Mapping[str, Sequence[str]]


class LevelColumn(NamedTuple):
    """The output column for one level of a string column."""

    source: str
    level: str
    name: str

    @property
    def exact_name(self) -> str:
        return f"{self.source}_{self.level}"

    @property
    def condition(self) -> str:
        return equals(quoted(self.source), self.level)


def fit_levels(
    df: DataFrame, columns: Sequence[str] | None = None, max_levels: int | None = None
) -> Levels:
    """Collect the non-null levels of each string column in a single scan, sorted by code point.

    Each level becomes a column when encoded. Raises ``ValueError`` if the total exceeds ``max_levels``.
    """
    columns = text_columns(df) if columns is None else list(columns)
    levels_df = distinct_keys(
        unpivot_columns(df, [], columns, "string"), ["position", "value"]
    )
    level_rows = sorted(
        (levels_df if max_levels is None else levels_df.limit(max_levels + 1)).collect()
    )
    if max_levels is not None and len(level_rows) > max_levels:
        raise ValueError(
            f"the columns {', '.join(columns)} have more than {max_levels} levels between them"
        )
    return {
        name: [level for position, level in level_rows if position == i]
        for i, name in enumerate(columns)
    }


def level_columns(
    levels: Levels, reserved_names: Iterable[str] = ()
) -> list[LevelColumn]:
    """Return a uniquely named ``<source>_<level>`` column for each level, avoiding ``reserved_names``."""
    pairs = [(source, level) for source, values in levels.items() for level in values]
    names = deduplicate_column_names(
        (f"{source}_{level}" for source, level in pairs), reserved_names
    )
    return [
        LevelColumn(source, level, name) for (source, level), name in zip(pairs, names)
    ]


def one_hot(df: DataFrame, levels: Levels | None = None) -> DataFrame:
    """Replace string columns with one 0/1 indicator per level. Nulls and unseen levels encode as all zeros.

    If ``levels`` is omitted, levels are fitted on all string columns of ``df``.
    """
    levels = fit_levels(df) if levels is None else levels
    indicators = level_columns(levels, df.columns)
    encoded_df = project(
        df,
        {indicator.name: f"int({indicator.condition})" for indicator in indicators},
        keep=[name for name in df.columns if name not in levels],
    )
    return _with_level_names(encoded_df, indicators)


def one_hot_long(df: DataFrame, levels: Levels, keep: Sequence[str]) -> DataFrame:
    """One-hot encode in long format, using a lookup join to find the active ``indicator`` per row and string column.

    Also returns ``keep``, ``column_name``, ``indicator_no`` (1-based) and the column's ``level_count``.
    """
    positions = {source: i for i, source in enumerate(levels)}
    numbered_columns = enumerate(level_columns(levels), 1)
    lookup_rows = [
        (positions[col.source], col.level, col.exact_name, number)
        for number, col in numbered_columns
    ]
    lookup_df = create_lookup_table(
        df.sparkSession,
        lookup_rows,
        "position int, value string, indicator string, indicator_no int",
    )
    long_df = unpivot_columns(df, keep, levels, "string").join(
        broadcast_if_small(lookup_df), ["position", "value"], "left"
    )
    counts = array_of((literal(len(values)) for values in levels.values()), "int")
    encoded_df = project(
        long_df,
        {"level_count": f"{counts}[position]"},
        [*keep, "position", "indicator", "indicator_no"],
    )
    return map_positions_to_names(encoded_df, levels)


def one_hot_matrix(
    matrix: FeatureMatrix, levels: Levels | None = None
) -> FeatureMatrix:
    """One-hot encode the string columns of ``matrix.rows`` and append the indicators as features."""
    levels = fit_levels(matrix.rows) if levels is None else levels
    names = [indicator.exact_name for indicator in level_columns(levels)]
    arrays = [
        _indicator_array(source, values) for source, values in levels.items() if values
    ]
    return matrix.append(names, arrays).transform(drop_columns, levels)


def crosstab_counts(
    df: DataFrame, key: str, column: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per key and one count column per level, with 0 for absent pairs. Null levels are ignored."""
    level_map = fit_levels(df, [column]) if levels is None else {column: levels}
    count_columns = level_columns(level_map, df.columns)
    return _with_level_names(
        project(
            _count_arrays(df, key, column, level_map[column]),
            _level_count_exprs(level_map, count_columns),
            [key],
        ),
        count_columns,
    )


def crosstab_cells(
    df: DataFrame, key: str, column: str, levels: Sequence[str]
) -> DataFrame:
    """Return ``crosstab_counts`` in long format, with a ``row_count`` for every key and ``level``."""
    inline_expr = f"inline(arrays_zip({_levels_array(levels)}, {_counts_column(column)})) AS (level, row_count)"
    return _count_arrays(df, key, column, levels).selectExpr(quoted(key), inline_expr)


def attach_crosstab(
    df: DataFrame,
    key: str,
    levels: Levels,
    extra_aggregates: Mapping[str, str] | None = None,
    row_level_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join the per-key ``extra_aggregates``, followed by the per-key count of every level, onto each row.

    ``row_level_counts`` maps additional output names to string columns; each holds the count of the row's own
    level. Counts are joined as one array per string column, so the join plan does not grow with cardinality.
    """
    extra_aggregates = extra_aggregates or {}
    count_columns = level_columns(levels, df.columns)
    groups_df = aggregate(df, [key], {**extra_aggregates, GROUP_SIZE: "count(*)"})
    groups_df = attach_features(
        groups_df, [_count_arrays(df, key, *item) for item in levels.items()], key
    )
    zero_arrays = {
        f"_{name}_counts": f"array_repeat(0L, {len(values)})"
        for name, values in levels.items()
    }
    groups_df = derive(
        groups_df,
        {
            name: f"coalesce({quoted(name)}, {zeros})"
            for name, zeros in zero_arrays.items()
        },
    )
    count_exprs = _level_count_exprs(levels, count_columns)
    for name, column in (row_level_counts or {}).items():
        index = f"int(array_position({_levels_array(levels[column])}, {quoted(column)})) - 1"
        count_exprs[name] = (
            f"if({quoted(key)} IS NULL, NULL, coalesce(get({_counts_column(column)}, {index}), 0L))"
        )
    return _with_level_names(
        project(
            join_group_aggregates(df, groups_df, [key]),
            count_exprs,
            [*df.columns, *extra_aggregates],
        ),
        count_columns,
    )


def _indicator_array(source: str, levels: Sequence[str]) -> str:
    """Build a one-hot array by slicing a constant zero-padded array, keeping code size independent of cardinality."""
    num_levels = len(levels)
    padded_array = f"concat(array_repeat(0D, {num_levels - 1}), array(1D), array_repeat(0D, {num_levels}))"
    level_no = (
        f"coalesce(int(array_position(array({literals(levels)}), {quoted(source)})), 0)"
    )
    return f"slice({padded_array}, {num_levels + 1} - {level_no}, {num_levels})"


def _count_arrays(
    df: DataFrame, key: str, column: str, levels: Sequence[str]
) -> DataFrame:
    """Return one row per key with an array of counts, one for each level."""
    count_map = (
        f"map_from_entries(collect_list(struct({quoted(column)}, {GROUP_SIZE})))"
    )
    per_key_df = aggregate(
        group_size(df, [key, column], GROUP_SIZE),
        [key],
        {"_present": f"array({count_map})"},
    )
    counts = f"transform(_present, present -> transform({_levels_array(levels)}, level -> coalesce(present[level], 0L)))[0]"
    return per_key_df.selectExpr(quoted(key), f"{counts} AS {_counts_column(column)}")


def _counts_column(column: str) -> str:
    return quoted(f"_{column}_counts")


def _levels_array(levels: Sequence[str]) -> str:
    return array_of(map(literal, levels), "string")


def _level_count_exprs(
    levels: Levels, columns: Iterable[LevelColumn]
) -> dict[str, str]:
    exprs = [
        f"{_counts_column(source)}[{i}]"
        for source, values in levels.items()
        for i in range(len(values))
    ]
    return {column.name: expr for column, expr in zip(columns, exprs)}


def _with_level_names(df: DataFrame, columns: Iterable[LevelColumn]) -> DataFrame:
    return with_exact_names(df, {column.name: column.exact_name for column in columns})
