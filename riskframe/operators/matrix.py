"""A feature matrix that stores many numeric columns as a single array column."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from riskframe.functions.sql import array_of, literal, quoted
from riskframe.operators.columns import (
    derive,
    exact_names,
    project,
    deduplicate_column_names,
    with_exact_names,
)
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import attach_features
from riskframe.operators.reshaping import map_positions_to_names
from riskframe.session import (
    CODEGEN_SETTINGS,
    bind_to_isolated_session,
    bind_to_session,
)
from riskframe.sources.storage import checkpointed, create_lookup_table

FEATURES = "features"


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with an ``array<double>`` column ``features``, plus the feature name for each array position.

    Spark generates code per column and disables whole-stage code generation above 100 columns. Packed into
    one array, hundreds of features pass through joins and shuffles as a single value, already in the format
    needed for model training or matrix multiplication. Missing values are null elements. All other columns
    of ``rows``, such as the key and the label, are passed through unchanged.
    """

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        keep: Sequence[str] = (),
        columns: Sequence[str] | None = None,
    ) -> FeatureMatrix:
        """Pack ``columns`` (default: all except ``keep``) into a feature array, preserving their exact names."""
        names = exact_names(df, keep)
        columns = list(names) if columns is None else columns
        rows = project(df, {FEATURES: array_of(map(quoted, columns), "double")}, keep)
        return cls(rows, tuple(names[name] for name in columns))

    @property
    def other_columns(self) -> list[str]:
        return [name for name in self.rows.columns if name != FEATURES]

    def feature(self, name: str) -> str:
        """Return the SQL expression that selects the named feature."""
        return f"{FEATURES}[{self.names.index(name)}]"

    def transform(
        self, step: Callable[..., DataFrame], *args, **kwargs
    ) -> FeatureMatrix:
        """Apply a DataFrame transformation that does not modify the features, such as a filter or a split."""
        return FeatureMatrix(step(self.rows, *args, **kwargs), self.names)

    def select(self, names: Iterable[str]) -> FeatureMatrix:
        """Select the named features in the given order."""
        names = tuple(names)
        if names == self.names:
            return self
        positions = {name: i for i, name in enumerate(self.names)}
        if missing := [name for name in names if name not in positions]:
            raise ValueError(f"the matrix lacks the features {', '.join(missing)}")
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(names), lambda item: positions[item[1]] - item[0]
            )
        )
        slices = [
            f"slice({FEATURES}, {positions[run[0][1]] + 1}, {len(run)})" for run in runs
        ]
        return self._with_features(
            f"concat({', '.join(slices)})" if slices else array_of([], "double"), names
        )

    def drop(self, names: Collection[str]) -> FeatureMatrix:
        """Remove the named features."""
        return self.select(name for name in self.names if name not in names)

    def append(self, names: Iterable[str], arrays: Iterable[str]) -> FeatureMatrix:
        """Append the elements of ``array<double>`` expressions as new features."""
        return self._with_features(
            f"concat({', '.join([FEATURES, *arrays])})", (*self.names, *names)
        )

    def replace(self, name: str, expression: str) -> FeatureMatrix:
        """Replace the named feature with the result of a SQL expression."""
        index = self.names.index(name)
        before = f"slice({FEATURES}, 1, {index})"
        after = f"slice({FEATURES}, {index + 2}, {len(self.names)})"
        return self._with_features(
            f"concat({before}, {array_of([expression], 'double')}, {after})", self.names
        )

    def fill(self, fills: Mapping[str, float]) -> FeatureMatrix:
        """Replace nulls with the per-feature values in ``fills``."""
        fill_values = array_of(
            (literal(fills.get(name)) for name in self.names), "double"
        )
        filled_expr = (
            f"zip_with({FEATURES}, {fill_values}, (x, fill) -> coalesce(x, fill))"
        )
        # SQL lambdas are interpreted, so skip rows without nulls. array_contains is never false if an element is null.
        has_no_nulls = f"NOT array_contains({FEATURES}, double('inf'))"
        return self._with_features(
            f"if({has_no_nulls}, {FEATURES}, {filled_expr})", self.names
        )

    def join(self, others: Sequence[FeatureMatrix], key: str) -> FeatureMatrix:
        """Left join matrices that have one row per key and append their features. Unmatched keys get nulls.

        Spark's size estimate assumes one element per array, so it could broadcast a matrix hundreds of times
        larger than estimated. A sort-merge join hint ensures that no process has to hold an entire matrix.
        """
        right_dfs = [
            other.rows.withColumnRenamed(FEATURES, f"_part{i}").hint("merge")
            for i, other in enumerate(others)
        ]
        padded = [
            f"coalesce(_part{i}, array_repeat(double(NULL), {len(m.names)}))"
            for i, m in enumerate(others)
        ]
        rows = project(
            attach_features(self.rows, right_dfs, key),
            {FEATURES: f"concat({', '.join([FEATURES, *padded])})"},
            keep=self.other_columns,
        )
        return FeatureMatrix(
            rows, tuple(name for matrix in (self, *others) for name in matrix.names)
        )

    def measured(
        self, gaps: bool = True
    ) -> tuple[FeatureMatrix, int, dict[str, float]]:
        """Return the checkpointed matrix, its row count and, if ``gaps`` is set, each feature's null fraction.

        The metrics are observed while the checkpoint is written. The code generated for hundreds of features is
        split so that the JVM compiles it, even in a session created without the library's defaults.
        """
        spark = self.rows.sparkSession
        missing_conf = {
            key: value
            for key, value in CODEGEN_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        rows = (
            bind_to_isolated_session(self.rows, missing_conf)
            if missing_conf
            else self.rows
        )
        non_null_counts = array_of(
            (f"count({FEATURES}[{i}])" for i in range(len(self.names) if gaps else 0)),
            "bigint",
        )
        observation = Observation()
        rows = checkpointed(
            rows.observe(
                observation,
                expr("count(*) AS row_count"),
                expr(f"{non_null_counts} AS present"),
            )
        )
        count, non_null_counts = observation.get.get(
            "row_count", 0
        ), observation.get.get("present", ())
        null_fractions = (
            {name: (count - n) / count for name, n in zip(self.names, non_null_counts)}
            if count
            else {}
        )
        return (
            FeatureMatrix(bind_to_session(rows, spark), self.names),
            count,
            null_fractions,
        )

    def cells(self) -> DataFrame:
        """Explode the features into ``position`` and ``value`` rows, keeping nulls and the other columns."""
        # With plain posexplode, Spark adds an empty-array filter that evaluates the array a second time.
        explode_expr = f"posexplode_outer({FEATURES}) AS (position, value)"
        return self.rows.selectExpr(
            *map(quoted, self.other_columns), explode_expr
        ).filter("position IS NOT NULL")

    def per_feature(self, aggregates: Mapping[str, str]) -> DataFrame:
        """Compute per-feature aggregates by grouping ``cells`` on ``position``."""
        return aggregate(self.cells(), ["position"], aggregates)

    def report(self, stats_df: DataFrame) -> DataFrame:
        """Map statistics keyed by ``position`` to one row per ``feature`` and ``feature_no``, null if unmatched."""
        lookup_rows = [(i, name, i + 1) for i, name in enumerate(self.names)]
        features = create_lookup_table(
            self.rows.sparkSession,
            lookup_rows,
            "position int, feature string, feature_no int",
        )
        return features.join(stats_df, "position", "left").drop("position")

    def to_long(self) -> DataFrame:
        """Return ``cells`` with each position replaced by its ``feature`` name."""
        return map_positions_to_names(self.cells(), self.names, "feature")

    def to_wide(self) -> DataFrame:
        """Return the other columns plus one double column per feature; see ``columns.deduplicate_column_names``."""
        aliases = deduplicate_column_names(self.names, self.other_columns)
        wide_df = project(
            self.rows,
            {name: f"{FEATURES}[{i}]" for i, name in enumerate(aliases)},
            self.other_columns,
        )
        return with_exact_names(wide_df, dict(zip(aliases, self.names)))

    def _with_features(self, expression: str, names: tuple[str, ...]) -> FeatureMatrix:
        return FeatureMatrix(derive(self.rows, {FEATURES: expression}), names)
