"""Data profiling: summary statistics for exploratory analysis and its charts.

Each profile processes all of its columns together instead of running one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskframe.functions.aggregate import StatisticSpec, statistic_exprs
from riskframe.functions.scalar import ratio
from riskframe.functions.sql import case_when, literal, quoted
from riskframe.operators.cleaning import bin_values, fill_constant
from riskframe.operators.columns import (
    derive,
    exact_names,
    numeric_columns,
    project,
    select_columns,
    text_columns,
)
from riskframe.operators.grouping import aggregate, group_size
from riskframe.operators.joins import attach_features, broadcast_if_small
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.ordering import number_rows, small_group_row_number
from riskframe.operators.quantiles import (
    FREQUENCY_COLUMN,
    MERGE_BUCKET_EXPR,
    QUARTILES,
    compute_quantiles_from_counts,
    compute_value_counts,
    exact_quantiles,
    sketch_quantiles,
)
from riskframe.operators.reshaping import (
    map_positions_to_names,
    union_with_source,
    unpivot_columns,
)
from riskframe.operators.tally import ObservedMetrics
from riskframe.sources.storage import create_lookup_table

# A HyperLogLog sketch has 2 ** SKETCH_BITS registers, giving a standard error of about 0.8%.
SKETCH_BITS = 14


def table_shapes(
    tables: Mapping[str, DataFrame],
    count_missing: bool = False,
    tallies: Mapping[str, ObservedMetrics] | None = None,
) -> DataFrame:
    """Count each table's rows, columns, string columns and non-string columns, and optionally its null values.

    A table is not scanned if ``tallies`` has completed ``observe_missing_counts`` metrics under its name.
    """
    tallies = tallies or {}

    def compute_shape(df: DataFrame, metrics: ObservedMetrics | None) -> DataFrame:
        column_count = len(df.columns)
        categorical_count = len(text_columns(df))
        stat_exprs = {
            "column_count": literal(column_count),
            "categorical_count": literal(categorical_count),
            "numerical_count": literal(column_count - categorical_count),
        }
        if count_missing:
            stat_exprs["missing_cells"] = (
                "aggregate(present, 0L, (total, cells) -> total + row_count - cells)"
            )
        totals = (
            aggregate(df, [], _non_null_count_exprs(df))
            if metrics is None
            else metrics.totals()
        )
        return project(totals, stat_exprs, keep=["row_count"])

    return union_with_source(
        {name: compute_shape(df, tallies.get(name)) for name, df in tables.items()}
    )


def classify_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``kind``: categorical for strings, otherwise numerical. Reads only the schema."""
    categorical = set(text_columns(df))
    kinds = [
        (name, "categorical" if name in categorical else "numerical")
        for name in df.columns
    ]
    return create_lookup_table(
        df.sparkSession, kinds, "column_name string, kind string"
    )


def observe_missing_counts(df: DataFrame) -> ObservedMetrics:
    """Collect the metrics for ``count_missing_values`` while another action scans the table."""
    return ObservedMetrics(df, _non_null_count_exprs(df))


def count_missing_values(
    df: DataFrame, metrics: ObservedMetrics | None = None
) -> DataFrame:
    """Return each column's ``row_count``, ``missing_count`` and ``missing_share``. Supports streaming.

    Pass the table's completed ``observe_missing_counts`` metrics to skip the scan.
    """
    totals = (
        aggregate(df, [], _non_null_count_exprs(df))
        if metrics is None
        else metrics.totals()
    )
    counts = totals.selectExpr(
        "posexplode(present) AS (position, present)", "row_count"
    )
    counts = map_positions_to_names(counts, exact_names(df).values())
    missing = "row_count - present"
    return project(
        counts,
        {"missing_count": missing, "missing_share": ratio(missing, "row_count")},
        ["column_name", "row_count"],
    )


def profile_missing_values(df: DataFrame, top: int | None = None) -> DataFrame:
    """Return each column's null ``total``, ``percent`` and ``missing_rank``, optionally for the ``top`` ranks only."""
    stat_exprs = {
        "total": "missing_count",
        "percent": ratio("100D * missing_count", "row_count"),
        "missing_rank": small_group_row_number(["-missing_count", "column_name"]),
    }
    profile = project(count_missing_values(df), stat_exprs, keep=["column_name"])
    return profile if top is None else profile.filter(f"missing_rank <= {top}")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value, with ``frequency_rank`` 1 for the most frequent. Scales to any cardinality."""
    ranked = number_rows(
        group_size(df, [column]), ["-row_count", column], name="frequency_rank"
    )
    return derive(ranked, {"frequency_rank": "int(frequency_rank)"})


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the row ``total`` of each class and its ``percent`` of all rows."""
    return group_size(df, [label], "total").withColumn(
        "percent", expr("100D * total") / _row_count_subquery(df)
    )


def count_categories(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the ``row_count`` for each non-null ``level`` of the categorical columns."""
    return _aggregate_by_category(df, columns, [], {"row_count": "count(*)"})


def compute_category_frequencies(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``count_categories`` with each category's ``share`` of all rows. The denominator includes nulls."""
    return count_categories(df, columns).withColumn(
        "share", col("row_count") / _row_count_subquery(df)
    )


def describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``level_count``, ``top_level`` and ``top_count`` for each categorical column that is not all null."""
    mode_expr = "min(struct(-row_count AS rarity, level)).level"
    return aggregate(
        count_categories(df, columns),
        ["column_name"],
        {
            "level_count": "count(*)",
            "top_level": mode_expr,
            "top_count": "max(row_count)",
        },
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each numeric column's count, mean, sample stddev, min, max and exact quartiles in one scan."""
    matrix = _pack_numeric_columns(df, columns)
    counts = compute_value_counts(matrix.cells(), ["position"], "value")
    quartiles = broadcast_if_small(
        compute_quantiles_from_counts(counts, ["position"], "value", QUARTILES)
    )
    # The median is within one standard deviation of the mean, so centring on it avoids catastrophic cancellation.
    count, sum_deviations, sum_squares = (
        f"sum({FREQUENCY_COLUMN}{term})"
        for term in ("", " * (value - p50)", " * pow(value - p50, 2)")
    )
    stat_exprs = {
        "value_count": count,
        "mean_value": f"sum({FREQUENCY_COLUMN} * value) / {count}",
        "std_value": f"sqrt({ratio(f'{sum_squares} - pow({sum_deviations}, 2) / {count}', f'{count} - 1')})",
        "min_value": "min(value)",
        "max_value": "max(value)",
        **{name: f"max({name})" for name in QUARTILES},
    }
    stats_df = aggregate(counts.join(quartiles, "position"), ["position"], stat_exprs)
    return _build_numeric_summary(
        matrix,
        stats_df,
        ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"],
    )


def describe_numeric_approx(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute each numeric column's count, mean, min, max and approximate quartiles in one scan."""
    matrix = _pack_numeric_columns(df, columns)
    quantiles_df = sketch_quantiles(
        matrix.cells(), ["position"], "value", QUARTILES.values()
    )
    stats_df = derive(
        quantiles_df, {name: f"quantiles[{i}]" for i, name in enumerate(QUARTILES)}
    )
    return _build_numeric_summary(
        matrix, stats_df, ["mean_value", "min_value", *QUARTILES, "max_value"]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind, missing-value statistics and numeric or categorical summary."""
    missing_stats = count_missing_values(df).selectExpr(
        "column_name",
        "row_count - missing_count AS value_count",
        "missing_count AS missing_total",
        f"{ratio('100D * missing_count', 'row_count')} AS missing_percent",
    )
    summaries = [
        missing_stats,
        describe_numeric(df).drop("value_count"),
        describe_categorical(df),
    ]
    profile = attach_features(classify_columns(df), summaries, "column_name")
    return derive(
        profile,
        {"level_count": "if(kind = 'categorical', coalesce(level_count, 0), NULL)"},
    )


def count_distinct_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``value_count`` and its ``distinct_estimate`` in one scan, shuffling no raw values."""
    # Hash first so that the sketch has a single input type and does not skip empty strings.
    hashes = project(
        df,
        {
            name: f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
            for name in columns
        },
    )
    partial_sketches = aggregate(
        derive(
            unpivot_columns(hashes, [], columns, "bigint"), {"_part": MERGE_BUCKET_EXPR}
        ),
        ["position", "_part"],
        {"_count": "count(value)", "_sketch": f"hll_sketch_agg(value, {SKETCH_BITS})"},
    )
    stat_exprs = {
        "value_count": "sum(_count)",
        "distinct_estimate": "hll_sketch_estimate(hll_union_agg(_sketch))",
    }
    column_lookup = create_lookup_table(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    estimates = column_lookup.join(
        aggregate(partial_sketches, ["position"], stat_exprs), "position", "left"
    )
    return fill_constant(estimates.drop("position"), 0)


def compute_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count rows in equal-width bins between each column's minimum and maximum, including empty bins.

    Bins are left-closed, and the last also includes its upper edge. The range of a constant column is
    extended by 0.5 on each side, and an all-null column has no bins.
    """
    bounds = (
        _pack_numeric_columns(df, columns)
        .per_feature({"low": "min(value)", "high": "max(value)"})
        .filter("low IS NOT NULL")
    )
    edges = {
        columns[position]: _compute_bin_edges(low, high, bins)
        for position, low, high in sorted(bounds.collect())
    }

    def build_bin_expr(name: str) -> str:
        branches = [
            (f"{quoted(name)} < {literal(edge)}", str(i))
            for i, edge in enumerate(edges[name][1:-1], 1)
        ]
        return case_when([(f"{quoted(name)} IS NULL", "NULL"), *branches], str(bins))

    long_df = unpivot_columns(
        project(df, {name: build_bin_expr(name) for name in edges}), [], edges, "int"
    )
    counts = map_positions_to_names(
        group_size(long_df, ["position", "value"]), edges
    ).withColumnRenamed("value", "bin_no")
    all_bins = create_lookup_table(
        df.sparkSession,
        [
            (name, i, *interval)
            for name in edges
            for i, interval in enumerate(pairwise(edges[name]), 1)
        ],
        "column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    return fill_constant(
        all_bins.join(counts, ["column_name", "bin_no"], "left"), 0, ["row_count"]
    )


def summarise_segments(
    df: DataFrame, keys: Sequence[str], spec: StatisticSpec
) -> DataFrame:
    """Aggregate like ``aggregate_by_spec``, with added support for an exact ``median`` on segments of any size."""
    keys = list(keys)
    non_median_spec = {
        column: [name for name in names if name != "median"]
        for column, names in spec.items()
    }
    summary = aggregate(
        df, keys, {"_rows": "count(*)", **statistic_exprs(non_median_spec)}
    )
    median_columns = [column for column, names in spec.items() if "median" in names]
    if median_columns:
        medians_df = exact_quantiles(
            unpivot_columns(df, keys, median_columns),
            [*keys, "position"],
            "value",
            {"middle": 0.5},
        )
        median_exprs = {
            f"{name}_median": f"max(if(position = {i}, middle, NULL))"
            for i, name in enumerate(median_columns)
        }
        summary = summary.join(aggregate(medians_df, keys, median_exprs), keys, "left")
    return select_columns(
        summary,
        [
            *keys,
            *(f"{column}_{name}" for column, names in spec.items() for name in names),
        ],
    )


def compute_target_rate(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Compute ``row_count``, ``default_count`` (rows with label 1) and ``default_rate`` for each group."""
    return aggregate(df, keys, _default_rate_exprs(label))


def compute_target_rate_by_category(
    df: DataFrame, label: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``compute_target_rate`` statistics for each non-null level of the categorical columns."""
    return _aggregate_by_category(df, columns, [label], _default_rate_exprs(label))


def compute_target_rate_by_bin(
    df: DataFrame, column: str, edges: Sequence[float], label: str
) -> DataFrame:
    """Apply ``compute_target_rate`` per right-closed bin, including empty bins. Out-of-range rows are excluded."""
    all_bins = create_lookup_table(
        df.sparkSession,
        [(i, *interval) for i, interval in enumerate(pairwise(map(float, edges)), 1)],
        "bin_no int, lower_edge double, upper_edge double",
    )
    rates = compute_target_rate(bin_values(df, column, edges), ["bin_no"], label)
    return fill_constant(
        all_bins.join(rates, "bin_no", "left"), 0, ["row_count", "default_count"]
    )


def _non_null_count_exprs(df: DataFrame) -> dict[str, str]:
    counts = ", ".join(f"count({quoted(name)})" for name in df.columns)
    return {"row_count": "count(*)", "present": f"array({counts})"}


def _pack_numeric_columns(
    df: DataFrame, columns: Sequence[str] | None
) -> FeatureMatrix:
    return FeatureMatrix.pack(
        df, columns=numeric_columns(df) if columns is None else columns
    )


def _build_numeric_summary(
    matrix: FeatureMatrix, stats_df: DataFrame, stat_columns: Sequence[str]
) -> DataFrame:
    report = matrix.report(stats_df)
    return report.selectExpr(
        "feature AS column_name",
        "coalesce(value_count, 0) AS value_count",
        *stat_columns,
    )


def _default_rate_exprs(label: str) -> dict[str, str]:
    default_count = f"count_if({quoted(label)} = 1)"
    return {
        "row_count": "count(*)",
        "default_count": default_count,
        "default_rate": f"{default_count} / count(*)",
    }


def _aggregate_by_category(
    df: DataFrame,
    columns: Sequence[str] | None,
    keep: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    columns = text_columns(df) if columns is None else columns
    stats_df = aggregate(
        unpivot_columns(df, keep, columns, "string"), ["position", "value"], aggregates
    )
    return map_positions_to_names(stats_df, columns).withColumnRenamed("value", "level")


def _row_count_subquery(df: DataFrame) -> Column:
    return df.selectExpr("count(*)").scalar()


def _compute_bin_edges(low: float, high: float, bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + i * ((high - low) / bins) for i in range(bins)] + [high]
