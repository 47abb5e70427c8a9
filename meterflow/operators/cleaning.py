"""Cleaning of raw interval readings.

The cleaning run, in order:

1. normalise column names (trim; spaces and dots to '_'; drop parentheses);
2. parse the date column into a zone-less ``record_datetime`` and drop rows
   where it does not parse;
3. drop sensor glitches: rows with negative usage (zero and null are kept);
4. fill nulls of every numeric column (except key columns) with the column's
   exact median over the kept rows;
5. lower values above the column's 0.99 quantile (computed after filling) to
   that quantile;
6. add ``hour_of_day`` and the work ``shift``.

Cleaning is split into a *fit* step, which computes a small table of medians
and caps, and an *apply* step, which is a pure projection.  The fitted
parameters can be saved and reused, e.g. by the streaming cleaner.  NaN counts
as missing everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.numeric import nan_to_null
from meterflow.functions.text import trimmed
from meterflow.functions.time import hour_of_day, parse_timestamp, work_shift
from meterflow.operators.quantiles import exact_quantile_by, exact_quantile_values, interpolate, rank_targets, select_column_ranks
from meterflow.schema import KEY_COLUMNS
from meterflow.session import cut_lineage

CAP_QUANTILE = 0.99


def normalize_name(name: str) -> str:
    """Trim, turn spaces and dots into '_', delete parentheses; keep case."""
    return name.strip().replace(" ", "_").replace(".", "_").replace("(", "").replace(")", "")


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column by ``normalize_name``; fail on a collision."""
    new = [normalize_name(c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after normalisation: {new}")
    return df.toDF(*new)


def normalized_name_expr(c) -> Column:
    """``normalize_name`` as a column expression (for header text in data)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(trimmed(col), "[ .]", "_"), "[()]", "")


def find_column(columns: Sequence[str], needle: str) -> str:
    """First column whose lower-cased name contains ``needle``."""
    for c in columns:
        if needle in c.lower():
            return c
    raise ValueError(f"no column name contains {needle!r}: {list(columns)}")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = KEY_COLUMNS) -> list[str]:
    """Numeric (not boolean) columns, in table order, minus key columns."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)
    ]


@dataclass(frozen=True)
class CleaningColumns:
    """Which columns of a readings frame play which role in cleaning."""

    date: str
    usage: str
    filled: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        date_column: str | None = None,
        usage_column: str | None = None,
        key_columns: Sequence[str] = KEY_COLUMNS,
    ) -> "CleaningColumns":
        return cls(
            date=date_column or find_column(df.columns, "date"),
            usage=usage_column or find_column(df.columns, "usage"),
            filled=tuple(numeric_columns(df, key_columns)),
        )


def parse_readings(df: DataFrame, cols: CleaningColumns, date_format: str | None = None) -> DataFrame:
    """Add ``record_datetime``; NaN becomes null in floating columns.

    Also adds two flags used by the filters and the quality report:
    ``_bad_ts`` (date does not parse) and ``_glitch`` (valid time, usage < 0).
    """
    float_cols = {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    projected = [nan_to_null(c).alias(c) if c in float_cols else F.col(c) for c in df.columns]
    out = df.select(*projected, parse_timestamp(cols.date, date_format).alias("record_datetime"))
    bad_ts = F.col("record_datetime").isNull()
    return out.withColumn("_bad_ts", bad_ts).withColumn(
        "_glitch", (~bad_ts) & F.coalesce(F.col(cols.usage) < 0, F.lit(False))
    )


def kept_rows(parsed: DataFrame) -> DataFrame:
    """Rows that survive the timestamp and glitch filters (flags dropped)."""
    return parsed.where(~F.col("_bad_ts") & ~F.col("_glitch")).drop("_bad_ts", "_glitch")


@dataclass
class CleaningParams:
    """Fitted medians and caps of a whole-table cleaning run."""

    rows: int
    medians: dict[str, float | None]
    nulls: dict[str, int]
    caps: dict[str, float | None]

    def as_rows(self) -> list[tuple]:
        return [(c, self.medians[c], self.nulls[c], self.caps[c], self.rows) for c in self.medians]

    def to_frame(self, spark) -> DataFrame:
        schema = "column_name string, median double, nulls_filled bigint, cap double, kept_rows bigint"
        return spark.createDataFrame(self.as_rows(), schema)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "CleaningParams":
        rows = df.collect()
        return cls(
            rows=rows[0].kept_rows if rows and "kept_rows" in rows[0].asDict() else -1,
            medians={r.column_name: r.median for r in rows},
            nulls={r.column_name: r.nulls_filled for r in rows},
            caps={r.column_name: r.cap for r in rows},
        )


def fill_expr(c: str, median) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(median).cast("double"))


def cap_expr(value: Column, cap) -> Column:
    """Lower values above ``cap`` to it; nulls stay null."""
    return F.when(value > F.lit(cap).cast("double"), F.lit(cap).cast("double")).otherwise(value)


def fit_cleaning(kept: DataFrame, filled_columns: Sequence[str]) -> CleaningParams:
    """Exact medians over the kept rows, and exact caps over the rows after filling.

    Filling puts copies of the median among a column's values, so each value
    of the filled column follows from its rank among the others, and medians
    and caps come from one search: a pass that counts, one that sketches all
    columns and one that settles the ranks.  Only a few numbers per column
    reach the driver.
    """
    cols = list(filled_columns)
    # The passes share a narrow projection; keep it (spilling to disk as needed) so
    # parsing and filtering run once.  Lost blocks are recomputed from lineage.
    numeric = kept.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = numeric.agg(F.count("*"), *[F.count(c) for c in cols]).first()
        n_rows, counts = int(row[0]), dict(zip(cols, map(int, row[1:])))
        known = {c: n for c, n in counts.items() if n}
        nulls = {c: n_rows - n for c, n in counts.items()}
        ranks = {c: {k for _, k in rank_targets(n, [0.5])} for c, n in known.items()}
        for c, n in known.items():
            for _, k in rank_targets(n_rows, [CAP_QUANTILE]):
                ranks[c] |= {place for place in (k - nulls[c], k) if 0 <= place < n}
        found = select_column_ranks(numeric, {c: [(k, k) for k in sorted(of)] for c, of in ranks.items()}, known)
    finally:
        numeric.unpersist()
    medians, caps = dict.fromkeys(cols), dict.fromkeys(cols)
    for c, n in known.items():
        median = medians[c] = interpolate(0.5, n, *[found[c, k] for _, k in rank_targets(n, [0.5])])
        filled = lambda k: max(found.get((c, k - nulls[c]), median), min(median, found.get((c, k), median)))
        caps[c] = interpolate(CAP_QUANTILE, n_rows, *[filled(k) for _, k in rank_targets(n_rows, [CAP_QUANTILE])])
    return CleaningParams(rows=n_rows, medians=medians, nulls=nulls, caps=caps)


def add_time_features(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_of_day", hour_of_day("record_datetime")).withColumn(
        "shift", work_shift("hour_of_day")
    )


def apply_cleaning(kept: DataFrame, params: CleaningParams, filled_columns: Sequence[str]) -> DataFrame:
    """Fill and cap with fitted values, then add hour and shift.

    Output: the input columns in order (filled columns as doubles), then
    ``record_datetime``, ``hour_of_day`` and ``shift``.
    """
    filled = set(filled_columns)
    projected = [
        cap_expr(fill_expr(c, params.medians[c]), params.caps[c]).alias(c) if c in filled else F.col(c)
        for c in kept.columns
        if c != "record_datetime"
    ]
    return add_time_features(kept.select(*projected, "record_datetime"))


def clean_readings(
    raw: DataFrame,
    date_column: str | None = None,
    usage_column: str | None = None,
    key_columns: Sequence[str] = KEY_COLUMNS,
    date_format: str | None = None,
) -> tuple[DataFrame, CleaningParams]:
    """The whole cleaning run over a raw readings frame.

    ``date_format`` names another date layout, as in ``parse_timestamp``.
    Returns the cleaned rows (lazy) and the fitted parameters.
    """
    df = normalize_names(raw)
    cols = CleaningColumns.of(df, date_column, usage_column, key_columns)
    kept = kept_rows(parse_readings(df, cols, date_format))
    params = fit_cleaning(kept, cols.filled)
    return apply_cleaning(kept, params, cols.filled), params


def fit_cleaning_by(kept: DataFrame, filled_columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Medians and caps fitted separately per group of bounded size (e.g. per meter).

    Returns one wide row per group: ``by..., _med_<col>..., _cap_<col>...``.
    """
    cols, by = list(filled_columns), list(by)
    medians = exact_quantile_by(kept, cols, 0.5, by, "_med_")
    filled = kept.join(medians, by).select(
        *by, *[F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).alias(c) for c in cols]
    )
    return cut_lineage(medians.join(exact_quantile_by(filled, cols, CAP_QUANTILE, by, "_cap_"), by))


def apply_cleaning_by(
    kept: DataFrame, params_wide: DataFrame, filled_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill and cap with per-group parameters from ``fit_cleaning_by``."""
    filled = set(filled_columns)
    joined = kept.join(params_wide, list(by), "left")
    projected = []
    for c in kept.columns:
        if c == "record_datetime":
            continue
        if c in filled:
            v = F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}"))
            cap = F.col(f"_cap_{c}")
            projected.append(F.when(v > cap, cap).otherwise(v).alias(c))
        else:
            projected.append(F.col(c))
    return add_time_features(joined.select(*projected, "record_datetime"))


def drop_bad_timestamps(df: DataFrame, ts_column: str = "record_datetime") -> DataFrame:
    """Rows whose parsed time is present."""
    return df.where(F.col(ts_column).isNotNull())


def drop_glitches(df: DataFrame, usage_column: str = "usage_kwh") -> DataFrame:
    """Rows whose usage is not negative; zero, null and NaN usage are kept (NaN as null)."""
    u = nan_to_null(usage_column)
    return df.where((u >= 0) | u.isNull())


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls (and NaN) of ``columns`` with each column's exact median.

    Columns become doubles; a column with no value at all stays null.
    """
    cols = list(columns)
    prepared = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) if c in cols else F.col(c) for c in df.columns])
    medians = exact_quantile_values(prepared, cols, [0.5])
    return prepared.select(*[fill_expr(c, medians[c][1][0]).alias(c) if c in cols else F.col(c) for c in df.columns])


def cap_outliers(df: DataFrame, columns: Sequence[str], q: float = CAP_QUANTILE) -> DataFrame:
    """Lower values above each column's exact ``q`` quantile to it; rows are never dropped."""
    cols = list(columns)
    prepared = df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])
    caps = exact_quantile_values(prepared, cols, [q])
    return prepared.select(
        *[cap_expr(F.col(c), caps[c][1][0]).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
