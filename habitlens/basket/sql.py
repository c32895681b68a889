"""Brute-force DuckDB SQL reference for the recommender, used by tests to validate the Spark results."""

from habitlens.store.sql import MERGED_PRODUCTS, MERGED_PURCHASES


def _order_lines_sql(purchases: str = "purchases", products: str = "products") -> str:
    return f"""
    SELECT l.*, aisle_id, department_id FROM {purchases} l JOIN {products} USING (product_id)
    """


def _product_features_sql(lines_sql: str) -> str:
    return f"""
    SELECT product_id, aisle_id, department_id, count(DISTINCT user_id) AS n_users,
           median(order_dow)::DOUBLE AS median_dow,
           median(order_hour_of_day)::DOUBLE AS median_hour_of_day,
           avg(days_since_prior_order) FILTER (NOT isnan(days_since_prior_order))
               AS mean_days_between_orders,
           median(add_to_cart_order)::DOUBLE AS median_cart_position,
           coalesce(sum(reordered), 0)::BIGINT AS total_reordered
    FROM ({lines_sql}) WHERE aisle_id IS NOT NULL AND department_id IS NOT NULL GROUP BY ALL
    """


def _neighbors(lines_sql: str, k: int) -> str:
    return f"""
    WITH described AS (SELECT * FROM ({_product_features_sql(lines_sql)}) WHERE COLUMNS(*) IS NOT NULL), pairs AS (
        SELECT a.product_id, b.product_id AS neighbor_id, sqrt(
            (a.n_users - b.n_users) ** 2
            + (a.mean_days_between_orders - b.mean_days_between_orders) ** 2
            + (a.median_cart_position - b.median_cart_position) ** 2
            + (a.total_reordered - b.total_reordered) ** 2
            + 2 * ((a.aisle_id <> b.aisle_id)::INT + (a.department_id <> b.department_id)::INT
                   + (trunc(a.median_dow) <> trunc(b.median_dow))::INT
                   + (trunc(a.median_hour_of_day) <> trunc(b.median_hour_of_day))::INT)) AS distance
        FROM described a, described b
    )
    SELECT product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY neighbor_id <> product_id,
                              round(distance, 9), neighbor_id)::INT AS rank,
           neighbor_id, distance
    FROM pairs QUALIFY rank <= {k}
    """


def _top_products_sql(lines_sql: str, k: int) -> str:
    return f"""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id)::INT AS rank,
           product_id, count(*) AS weight
    FROM ({lines_sql}) GROUP BY user_id, product_id QUALIFY rank <= {k}
    """


def _recommendations_sql(
    lines_sql: str, k: int, train_lines_sql: str | None = None
) -> str:
    neighbors_sql = _neighbors(train_lines_sql or lines_sql, k)
    return f"""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9), product_id)::INT
               AS rank,
           product_id, score
    FROM (SELECT user_id, neighbor_id AS product_id, min((distance + 1) / weight) AS score
          FROM ({_top_products_sql(lines_sql, k)}) JOIN ({neighbors_sql}) USING (product_id)
          GROUP BY user_id, neighbor_id)
    QUALIFY rank <= {k}
    """


def _recommendation_lists_sql(ranked_sql: str) -> str:
    return f"""
    SELECT user_id, list(product_id ORDER BY rank) AS products FROM ({ranked_sql}) GROUP BY user_id
    """


PREPARED_LINES = f"""
SELECT *, max(order_number) OVER (PARTITION BY user_id) AS last_order,
       if(order_number = last_order, 'test', 'train') AS split
FROM ({_order_lines_sql()})
"""

_TRAIN_LINES = f"SELECT * FROM ({PREPARED_LINES}) WHERE split = 'train'"

_HOLDOUT_BASKETS = f"""
SELECT user_id, list(DISTINCT product_id) AS basket
FROM ({PREPARED_LINES}) WHERE split = 'test' GROUP BY user_id
"""

USER_TOP_PRODUCTS = _top_products_sql(_order_lines_sql(), 10)

PRODUCT_FEATURES = _product_features_sql(_order_lines_sql())

PRODUCT_COLD_START = f"""
SELECT product_id, gap IS NULL AS is_cold,
       coalesce(gap, median(gap) OVER ()) AS mean_days_between_orders
FROM (SELECT product_id, mean_days_between_orders AS gap FROM ({PRODUCT_FEATURES}))
"""

PRODUCT_VECTORS = f"""
WITH described AS (
    SELECT product_id,
           [n_users, mean_days_between_orders, median_cart_position, total_reordered] AS numbers,
           ['a' || aisle_id, 'b' || department_id, 'c' || trunc(median_dow)::BIGINT,
            'd' || trunc(median_hour_of_day)::BIGINT] AS levels
    FROM ({PRODUCT_FEATURES}) WHERE COLUMNS(*) IS NOT NULL
), places AS (
    SELECT list(DISTINCT level ORDER BY level) AS known
    FROM (SELECT unnest(levels) AS level FROM described)
)
SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS indx,
       numbers || [list_contains(levels, level)::DOUBLE FOR level IN known] AS vector
FROM described, places
"""

PRODUCT_NEIGHBORS = _neighbors(_order_lines_sql(), 10)

SHORT_AND_LONG_NEIGHBORS = f"""
SELECT k, n.* FROM ({_neighbors(_order_lines_sql(), 15)}) n JOIN (VALUES (5), (15)) lengths(k) ON rank <= k
"""

RECOMMENDATIONS = f"""
SELECT *, (user_id, product_id) IN (SELECT (user_id, product_id) FROM purchases) AS bought_before
FROM ({_recommendations_sql(_order_lines_sql(), 10)})
"""

REQUESTED_LISTS = f"""
SELECT * FROM ({_recommendation_lists_sql(_recommendations_sql(_order_lines_sql(), 5))}) SEMI JOIN store_updates USING (user_id)
"""

REFRESHED_LISTS = f"""
SELECT *, user_id NOT IN (SELECT user_id FROM purchases) AS is_new_user
FROM ({_recommendation_lists_sql(_recommendations_sql(_order_lines_sql(f"({MERGED_PURCHASES})", f"({MERGED_PRODUCTS})"), 10))})
"""

LISTS_BETWEEN_TRAININGS = f"""
SELECT user_id, served.products, served.products IS DISTINCT FROM trained.products AS changed
FROM ({_recommendation_lists_sql(_recommendations_sql(_order_lines_sql(f"({MERGED_PURCHASES})"), 10, _order_lines_sql()))}) served
LEFT JOIN ({_recommendation_lists_sql(_recommendations_sql(_order_lines_sql(), 10))}) trained USING (user_id)
"""

HOLDOUT_PRECISION = f"""
SELECT user_id, l.products, len(basket)::INT AS basket_size,
       len(list_intersect(l.products, basket))::INT AS hits, hits / 10 AS precision_at_10
FROM ({_recommendation_lists_sql(_recommendations_sql(_TRAIN_LINES, 10))}) l JOIN ({_HOLDOUT_BASKETS}) USING (user_id)
"""

BASELINE_SCORES = f"""
WITH scored AS (SELECT * FROM ({_HOLDOUT_BASKETS}) SEMI JOIN ({_TRAIN_LINES}) USING (user_id)), offers AS (
    SELECT 'popular' AS method, user_id, rank, product_id
    FROM scored, (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
                  FROM ({_TRAIN_LINES}) GROUP BY product_id QUALIFY rank <= 10)
    UNION ALL SELECT 'history', user_id, rank, product_id FROM ({_top_products_sql(_TRAIN_LINES, 10)})
    UNION ALL SELECT 'neighbors', user_id, rank, product_id FROM ({_recommendations_sql(_TRAIN_LINES, 10)})
), hits AS (
    SELECT method, row_number() OVER (PARTITION BY method, user_id ORDER BY rank) / rank
                   / least(10, len(basket)) AS credit
    FROM offers JOIN scored USING (user_id) WHERE list_contains(basket, product_id)
)
SELECT method, users, count(credit) / 10 / nullif(users, 0) AS mean_precision,
       coalesce(sum(credit), 0) / nullif(users, 0) AS mean_average_precision
FROM (VALUES ('popular'), ('history'), ('neighbors')) methods(method) LEFT JOIN hits USING (method),
     (SELECT count(*) AS users FROM scored)
GROUP BY method, users
"""


def _backtest_user_metrics_sql(fold: int) -> str:
    recency_rank = "dense_rank() OVER (PARTITION BY user_id ORDER BY order_number DESC)"
    train_sql, test_sql = (
        f"FROM ({_order_lines_sql()}) QUALIFY {recency_rank} {op} {fold}" for op in ">="
    )
    return f"""
    SELECT {fold} AS fold, order_dow,
           [place FOR place IN range(1, 11) IF list_contains(basket, l.products[place])] AS places,
           len(places) / 10 AS precision,
           coalesce(list_sum([n / places[n] FOR n IN range(1, len(places) + 1)]), 0)
               / least(10, len(basket)) AS average_precision
    FROM (SELECT user_id, list(DISTINCT product_id) AS basket, min(order_dow) AS order_dow
          FROM ({test_sql}) SEMI JOIN ({train_sql}) USING (user_id) GROUP BY user_id)
    LEFT JOIN ({_recommendation_lists_sql(_recommendations_sql(train_sql, 10))}) l USING (user_id)
    """


BACKTEST_SCORES = f"""
SELECT fold, order_dow, count(*) AS users, avg(precision) AS mean_precision,
       avg(average_precision) AS mean_average_precision,
       sum(sum(precision)) OVER folds / sum(count(*)) OVER folds AS fold_precision,
       sum(sum(average_precision)) OVER folds / sum(count(*)) OVER folds AS fold_average_precision
FROM ({" UNION ALL ".join(map(_backtest_user_metrics_sql, (1, 2, 3)))})
GROUP BY fold, order_dow WINDOW folds AS (PARTITION BY fold)
"""
