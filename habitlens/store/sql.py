"""DuckDB reference SQL for store maintenance, used by tests to verify the Spark queries."""

from habitlens.store.updates import PRODUCTS, PURCHASES, TARGETS, MergeTarget


def _accepted_rows_sql(target: MergeTarget, file_filter: str) -> str:
    return f"""
    SELECT * FROM (SELECT DISTINCT {", ".join(target.columns)}, file_no
                   FROM store_updates WHERE {file_filter})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in target.key)}
    QUALIFY count(*) OVER (PARTITION BY file_no, {", ".join(target.key)}) = 1
    """


def _merged_table_sql(target: MergeTarget) -> str:
    key = ", ".join(target.key)
    return f"""
    WITH winners AS (
        SELECT * FROM ({_accepted_rows_sql(target, f"target_table = '{target.name}'")})
        QUALIFY file_no = max(file_no) OVER (PARTITION BY {key})
    )
    SELECT * FROM winners
    UNION ALL
    SELECT {", ".join(target.columns)}, NULL FROM {target.name} ANTI JOIN winners USING ({key})
    """


def _merge_report_sql(target: MergeTarget) -> str:
    key = ", ".join(target.key)
    file_filter = f"target_table = '{target.name}'"
    return f"""
    SELECT target_table, file_no, source_rows, source_rows - distinct_rows AS repeated_rows,
           distinct_rows - coalesce(accepted, 0) AS rejected_rows,
           coalesce(accepted - fresh, 0) AS updated_rows, coalesce(fresh, 0) AS inserted_rows
    FROM (SELECT target_table, file_no, count(*) AS source_rows,
                 count(DISTINCT ({", ".join(target.columns)})) AS distinct_rows
          FROM store_updates WHERE {file_filter} GROUP BY ALL)
    LEFT JOIN (
        SELECT file_no, count(*) AS accepted, count(*) FILTER (earliest AND known IS NULL) AS fresh
        FROM (SELECT *, file_no = min(file_no) OVER (PARTITION BY {key}) AS earliest
              FROM ({_accepted_rows_sql(target, file_filter)}))
        LEFT JOIN (SELECT DISTINCT {key}, true AS known FROM {target.name}) USING ({key})
        GROUP BY file_no
    ) USING (file_no)
    """


def _validation_report_sql(
    input_name: str, from_clause: str, target: MergeTarget
) -> str:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in target.key)
    return f"""
    SELECT '{input_name}' AS input_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           []::VARCHAR[] AS missing_columns, row_count > 0 AS passed,
           coalesce(sum(n) FILTER ({has_null_key}), 0)::BIGINT AS null_key_rows,
           count(*) FILTER (n > 1 AND NOT ({has_null_key})) AS repeated_keys
    FROM (SELECT {", ".join(target.key)}, count(*) AS n FROM {from_clause} GROUP BY ALL)
    """


MERGED_PURCHASES = _merged_table_sql(PURCHASES)

MERGED_PRODUCTS = _merged_table_sql(PRODUCTS)

MERGE_REPORT = " UNION ALL ".join(map(_merge_report_sql, TARGETS))

INPUT_VALIDATION_REPORT = " UNION ALL ".join(
    _validation_report_sql(input_name, from_clause, target)
    for target in TARGETS
    for input_name, from_clause in (
        (target.name, target.name),
        (target.updates_name, f"store_updates WHERE target_table = '{target.name}'"),
    )
)

_LATEST_SNAPSHOT_FILTER = """
target_table = 'products_full'
AND file_no = (SELECT max(file_no) FROM store_updates WHERE target_table = 'products_full')
"""

CATALOGUE_CHANGES = f"""
WITH listed AS ({_accepted_rows_sql(PRODUCTS, _LATEST_SNAPSHOT_FILTER)}),
     named AS (SELECT product_id FROM store_updates WHERE {_LATEST_SNAPSHOT_FILTER})
SELECT * EXCLUDE file_no,
       if(product_id IN (SELECT product_id FROM products), 'updated', 'inserted') AS action
FROM listed
UNION ALL
SELECT *, if(product_id IN (FROM named) OR NOT EXISTS (FROM named), 'kept', 'deleted')
FROM products ANTI JOIN listed USING (product_id)
"""

REPLAYED_CATALOGUE = f"""
WITH versions AS (
    SELECT *, NULL::INT AS file_no, -1e12 AS turn FROM products
    UNION ALL SELECT *, file_no FROM ({_accepted_rows_sql(PRODUCTS, "target_table = 'products'")})
    UNION ALL SELECT *, file_no + 0.5 FROM ({_accepted_rows_sql(PRODUCTS, "target_table = 'products_full'")})
), listings AS (
    SELECT file_no + 0.5 AS listed_at, list(product_id) AS named
    FROM store_updates WHERE target_table = 'products_full' GROUP BY file_no
)
SELECT * EXCLUDE turn
FROM (FROM versions QUALIFY turn = max(turn) OVER (PARTITION BY product_id))
WHERE NOT EXISTS (FROM listings WHERE listed_at > turn AND NOT list_contains(named, product_id))
"""

EXPORTED_CATALOGUE = """
SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(aisle, '') AS aisle,
                  nullif(department, '') AS department)
FROM products
"""

PURCHASES_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           min(v) AS min_value, max(v) AS max_value,
           CASE WHEN '{name}' = 'days_since_prior_order' THEN 'float'
                WHEN min(v) < -2147483648 OR max(v) > 2147483647 THEN 'bigint'
                ELSE 'int' END AS narrow_type
    FROM (SELECT if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE) AS v
          FROM purchases JOIN products USING (product_id))
    """ for name in (*PURCHASES.columns, "aisle_id", "department_id"))
