"""DuckDB SQL fragments that serve as reference implementations of the profiling operators."""

from collections.abc import Mapping, Sequence


def finite_or_null(column: str) -> str:
    """Build SQL that casts the column to double and replaces non-finite values with null."""
    return f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"


def unpivot_numeric(
    source_sql: str, columns: Sequence[str], variable_column: str
) -> str:
    """Build SQL that unpivots ``columns`` to ``variable_column`` and a finite or null ``value``."""
    return " UNION ALL ".join(
        f"SELECT '{column}' AS {variable_column}, {finite_or_null(column)} AS value, * FROM ({source_sql})"
        for column in columns
    )


def unpivot_categorical(
    source_sql: str, columns: Sequence[str], variable_column: str
) -> str:
    """Build SQL that unpivots ``columns`` to ``variable_column`` and a string ``level``."""
    return " UNION ALL ".join(
        f"SELECT '{column}' AS {variable_column}, {column}::VARCHAR AS level, * FROM ({source_sql})"
        for column in columns
    )


def correlations(source_sql: str, columns: Sequence[str]) -> str:
    """Build SQL for the Pearson correlation of every ordered pair of columns."""
    pairs_sql = " UNION ALL ".join(f"""
        SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
               if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
        FROM (SELECT {finite_or_null(a)} AS x, {finite_or_null(b)} AS y FROM measured) WHERE x + y IS NOT NULL
        """ for a in columns for b in columns)
    return f"WITH measured AS ({source_sql}) {pairs_sql}"


def histogram(values_sql: str, key: str, series: Mapping[str, str]) -> str:
    """Build SQL for 20 equal-width bins of ``value`` per key, with a count per named condition."""
    bin_sql = "if(hi = lo, 1, least(20, 1 + floor(20 * (value - lo) / (hi - lo))))"
    counts_sql = ", ".join(
        f"count(*) FILTER ({condition} AND bin = {bin_sql}) AS {name}"
        for name, condition in series.items()
    )
    return f"""
    SELECT {key}, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 20 AS lower_edge,
           lo + bin * (hi - lo) / 20 AS upper_edge, {counts_sql}
    FROM (SELECT *, min(value) OVER same AS lo, max(value) OVER same AS hi
          FROM ({values_sql}) WHERE value IS NOT NULL WINDOW same AS (PARTITION BY {key})),
         generate_series(1, 20) bins(bin)
    GROUP BY {key}, bin, lo, hi
    """
