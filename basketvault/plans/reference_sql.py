"""Reference SQL for DuckDB over the raw tables, registered as views under their own names.

Each constant restates, in plain SQL straight from the raw tables, what one job returns for
the base delivery (business date 2024-01-01, load time 2024-01-01 00:00:00, source ``raw``).
The tests run the job on Spark and this SQL on DuckDB and compare the rows. The SQL goes from
the sources to the answer without the stored vault, so it also checks the trip through it.
"""

from __future__ import annotations

# Text of a whole-valued double without a fraction, as the hash prints it.
def _num(col: str) -> str:
    return (
        f"CASE WHEN {col} = floor({col}) AND abs({col}) < 1e37 "
        f"THEN CAST(CAST({col} AS HUGEINT) AS VARCHAR) ELSE CAST({col} AS VARCHAR) END"
    )


def _hash(*cols: str) -> str:
    return "md5(concat_ws('||', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '^^')" for c in cols) + "))"


_LOAD = "TIMESTAMP '2024-01-01 00:00:00'"
_DATE = "DATE '2024-01-01'"


def _staged(table: str, label: str, keys: tuple[str, ...]) -> str:
    return (
        f"SELECT *, {_hash(*keys)} AS hashkey, {_DATE} AS source_event_date, 'raw_{label}' AS record_source, "
        f"{_LOAD} AS load_timestamp FROM {table}"
    )


STG_AISLES_SQL = _staged("aisles", "aisles", ("aisle_id",))
STG_DEPARTMENTS_SQL = _staged("departments", "departments", ("department_id",))
STG_PRODUCTS_SQL = _staged("products", "products", ("product_id",))
STG_ORDERS_SQL = _staged("shop_orders", "orders", ("order_id",))
STG_ORDER_PRODUCTS_PRIOR_SQL = _staged("order_products_prior", "order_products_prior", ("order_id", "product_id"))
STG_ORDER_PRODUCTS_TRAIN_SQL = _staged("order_products_train", "order_products_train", ("order_id", "product_id"))

_GAP = _num("days_since_prior_order")

# The vault and current state as common table expressions. Every source row carries the
# business date (ef) and load time (lt) of its delivery; the base delivery has 2024-01-01.
def _sources(with_updates: bool) -> str:
    base = f"{_DATE} AS ef, {_LOAD} AS lt"
    products = f"SELECT product_id, product_name, aisle_id, department_id, {base} FROM products"
    orders = (
        "SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order, "
        f"{base} FROM shop_orders"
    )
    if with_updates:
        products += (
            " UNION ALL SELECT product_id, product_name, aisle_id, department_id, batch_date AS ef, "
            "CAST(received_at AS TIMESTAMP) AS lt FROM product_updates"
        )
        orders += (
            " UNION ALL SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, "
            "days_since_prior_order, batch_date AS ef, CAST(received_at AS TIMESTAMP) AS lt FROM order_updates"
        )
    return f"""
p_all AS ({products}),
o_all AS ({orders}),
lines_src AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, 'raw_order_products_prior' AS rs FROM order_products_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered, 'raw_order_products_train' AS rs FROM order_products_train
),"""


def _prelude(with_updates: bool) -> str:
    return _sources(with_updates) + f"""
v_hub_aisle AS (
  SELECT DISTINCT {_hash('aisle_id')} AS hk_aisle, aisle_id, {_LOAD} AS load_timestamp FROM aisles
  WHERE aisle_id IS NOT NULL),
v_hub_department AS (
  SELECT DISTINCT {_hash('department_id')} AS hk_department, department_id, {_LOAD} AS load_timestamp FROM departments
  WHERE department_id IS NOT NULL),
v_hub_product AS (
  SELECT {_hash('product_id')} AS hk_product, product_id, min(lt) AS load_timestamp FROM p_all
  WHERE product_id IS NOT NULL GROUP BY product_id),
v_hub_order AS (
  SELECT {_hash('order_id')} AS hk_order, order_id, min(lt) AS load_timestamp FROM o_all
  WHERE order_id IS NOT NULL GROUP BY order_id),
v_hub_user AS (
  SELECT {_hash('user_id')} AS hk_user, user_id, min(lt) AS load_timestamp FROM o_all
  WHERE user_id IS NOT NULL GROUP BY user_id),
v_link_order_user AS (
  SELECT {_hash('order_id', 'user_id')} AS hk_link_order_user, {_hash('order_id')} AS hk_order,
         {_hash('user_id')} AS hk_user, min(lt) AS load_timestamp
  FROM o_all WHERE order_id IS NOT NULL AND user_id IS NOT NULL GROUP BY order_id, user_id),
v_link_order_product AS (
  SELECT {_hash('order_id', 'product_id')} AS hk_link_order_product, {_hash('order_id')} AS hk_order,
         {_hash('product_id')} AS hk_product, min(rs) AS record_source
  FROM lines_src WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id),
v_link_product_aisle AS (
  SELECT {_hash('product_id', 'aisle_id')} AS hk_link_product_aisle, {_hash('product_id')} AS hk_product,
         {_hash('aisle_id')} AS hk_aisle, min(lt) AS load_timestamp
  FROM p_all WHERE product_id IS NOT NULL AND aisle_id IS NOT NULL GROUP BY product_id, aisle_id),
v_link_product_department AS (
  SELECT {_hash('product_id', 'department_id')} AS hk_link_product_department,
         {_hash('product_id')} AS hk_product, {_hash('department_id')} AS hk_department, min(lt) AS load_timestamp
  FROM p_all WHERE product_id IS NOT NULL AND department_id IS NOT NULL GROUP BY product_id, department_id),
v_sat_aisle AS (
  SELECT {_hash('aisle_id')} AS hk_aisle, {_hash('aisle')} AS hashdiff, min(aisle) AS aisle,
         {_DATE} AS effective_from, {_LOAD} AS load_timestamp
  FROM aisles WHERE aisle_id IS NOT NULL GROUP BY 1, 2),
v_sat_department AS (
  SELECT {_hash('department_id')} AS hk_department, {_hash('department')} AS hashdiff, min(department) AS department,
         {_DATE} AS effective_from, {_LOAD} AS load_timestamp
  FROM departments WHERE department_id IS NOT NULL GROUP BY 1, 2),
v_sat_product AS (
  SELECT {_hash('product_id')} AS hk_product, {_hash('product_name')} AS hashdiff,
         arg_min(product_name, lt) AS product_name, arg_min(ef, lt) AS effective_from, min(lt) AS load_timestamp
  FROM p_all WHERE product_id IS NOT NULL GROUP BY 1, 2),
v_sat_order AS (
  SELECT {_hash('order_id')} AS hk_order,
         {_hash('eval_set', 'order_number', 'order_dow', 'order_hour_of_day', _GAP)} AS hashdiff,
         arg_min(eval_set, lt) AS eval_set, arg_min(order_number, lt) AS order_number,
         arg_min(order_dow, lt) AS order_dow, arg_min(order_hour_of_day, lt) AS order_hour_of_day,
         arg_min(days_since_prior_order, lt) AS days_since_prior_order, arg_min(ef, lt) AS effective_from,
         min(lt) AS load_timestamp
  FROM o_all WHERE order_id IS NOT NULL GROUP BY 1, 2),
v_sat_line AS (
  SELECT {_hash('order_id', 'product_id')} AS hk_link_order_product, {_hash('add_to_cart_order', 'reordered')} AS hashdiff,
         min(add_to_cart_order) AS add_to_cart_order, min(reordered) AS reordered, min(rs) AS record_source,
         {_DATE} AS effective_from, {_LOAD} AS load_timestamp
  FROM lines_src WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
cur_aisle AS (SELECT * FROM v_sat_aisle QUALIFY row_number() OVER (PARTITION BY hk_aisle ORDER BY hashdiff DESC) = 1),
cur_department AS (
  SELECT * FROM v_sat_department QUALIFY row_number() OVER (PARTITION BY hk_department ORDER BY hashdiff DESC) = 1),
cur_product AS (
  SELECT * FROM v_sat_product QUALIFY row_number() OVER (
    PARTITION BY hk_product ORDER BY effective_from DESC, load_timestamp DESC, hashdiff DESC) = 1),
cur_order AS (
  SELECT * FROM v_sat_order QUALIFY row_number() OVER (
    PARTITION BY hk_order ORDER BY effective_from DESC, load_timestamp DESC, hashdiff DESC) = 1),
cur_line AS (
  SELECT * FROM v_sat_line QUALIFY row_number() OVER (PARTITION BY hk_link_order_product ORDER BY hashdiff DESC) = 1),
cur_product_aisle AS (
  SELECT * FROM v_link_product_aisle
  QUALIFY row_number() OVER (PARTITION BY hk_product ORDER BY load_timestamp DESC, hk_link_product_aisle DESC) = 1),
cur_product_department AS (
  SELECT * FROM v_link_product_department
  QUALIFY row_number() OVER (
    PARTITION BY hk_product ORDER BY load_timestamp DESC, hk_link_product_department DESC) = 1),
d_aisles AS (
  SELECT h.hk_aisle, h.aisle_id, s.aisle, 'raw_aisles' AS record_source, h.load_timestamp AS hub_load_timestamp,
         s.load_timestamp AS sat_load_timestamp
  FROM v_hub_aisle h LEFT JOIN cur_aisle s USING (hk_aisle)),
d_departments AS (
  SELECT h.hk_department, h.department_id, s.department, 'raw_departments' AS record_source,
         h.load_timestamp AS hub_load_timestamp, s.load_timestamp AS sat_load_timestamp
  FROM v_hub_department h LEFT JOIN cur_department s USING (hk_department)),
d_products AS (
  SELECT h.hk_product, h.product_id, s.product_name, la.hk_aisle, a.aisle_id, a.aisle, ld.hk_department,
         d.department_id, d.department, 'raw_products' AS record_source, h.load_timestamp AS hub_load_timestamp,
         s.load_timestamp AS sat_load_timestamp
  FROM v_hub_product h
  LEFT JOIN cur_product s USING (hk_product)
  LEFT JOIN cur_product_aisle la USING (hk_product)
  LEFT JOIN cur_product_department ld USING (hk_product)
  LEFT JOIN d_aisles a ON a.hk_aisle = la.hk_aisle
  LEFT JOIN d_departments d ON d.hk_department = ld.hk_department),
d_orders AS (
  SELECT h.hk_order, h.order_id, l.hk_user, u.user_id, s.eval_set, s.order_number, s.order_dow,
         CASE s.order_dow WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
              WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS order_dow_name,
         s.order_hour_of_day, s.days_since_prior_order, s.order_number = 1 AS is_first_order,
         'raw_orders' AS record_source, h.load_timestamp AS hub_load_timestamp, s.load_timestamp AS sat_load_timestamp
  FROM v_hub_order h
  LEFT JOIN cur_order s USING (hk_order)
  LEFT JOIN v_link_order_user l USING (hk_order)
  LEFT JOIN v_hub_user u ON u.hk_user = l.hk_user),
d_users AS (
  SELECT h.hk_user, h.user_id, coalesce(count(DISTINCT l.hk_order), 0) AS total_orders,
         min(o.order_number) AS first_order_number, max(o.order_number) AS latest_order_number,
         avg(o.days_since_prior_order) AS avg_days_since_prior_order, 'raw_orders' AS record_source,
         h.load_timestamp AS hub_load_timestamp
  FROM v_hub_user h
  LEFT JOIN v_link_order_user l USING (hk_user)
  LEFT JOIN d_orders o ON o.hk_order = l.hk_order
  GROUP BY h.hk_user, h.user_id, h.load_timestamp),
fact_base AS (
  SELECT l.hk_link_order_product, l.hk_order, l.hk_product, o.hk_user, p.hk_aisle, p.hk_department, o.order_id,
         o.user_id, p.product_id, p.product_name, p.aisle_id, p.aisle, p.department_id, p.department, o.eval_set,
         o.order_number, o.order_dow, o.order_dow_name, o.order_hour_of_day, o.days_since_prior_order,
         s.add_to_cart_order, s.reordered, s.reordered = 1 AS is_reordered, l.record_source,
         {_LOAD} AS link_load_timestamp, s.load_timestamp AS sat_load_timestamp
  FROM v_link_order_product l
  LEFT JOIN cur_line s USING (hk_link_order_product)
  LEFT JOIN d_orders o ON o.hk_order = l.hk_order
  LEFT JOIN d_products p ON p.hk_product = l.hk_product),
fact AS (
  SELECT hk_link_order_product, hk_order, hk_product, hk_user, hk_aisle, hk_department, order_id, user_id,
         product_id, product_name, aisle_id, aisle, department_id, department, eval_set, order_number, order_dow,
         order_dow_name, order_hour_of_day, days_since_prior_order, add_to_cart_order, reordered, is_reordered,
         count(*) OVER (PARTITION BY hk_order) AS basket_size, record_source, link_load_timestamp, sat_load_timestamp
  FROM fact_base),
rl AS (SELECT * FROM fact WHERE eval_set IN ('prior', 'train'))
"""


_VAULT_CTES = _prelude(False)
_DELIVERED_CTES = _prelude(True)


def _with(body: str, delivered: bool = False) -> str:
    return "WITH " + (_DELIVERED_CTES if delivered else _VAULT_CTES).strip() + "\n" + body


def _hub(hk: str, key: str, label: str) -> str:
    return _with(f"SELECT hk_{hk}, {key}, load_timestamp, 'raw_{label}' AS record_source FROM v_hub_{hk}")


HUB_AISLE_SQL = _hub("aisle", "aisle_id", "aisles")
HUB_DEPARTMENT_SQL = _hub("department", "department_id", "departments")
HUB_PRODUCT_SQL = _hub("product", "product_id", "products")
HUB_ORDER_SQL = _hub("order", "order_id", "orders")
HUB_USER_SQL = _hub("user", "user_id", "orders")


def _link(name: str, hubs: str, source: str) -> str:
    return _with(f"SELECT hk_{name}, {hubs}, {_LOAD} AS load_timestamp, {source} AS record_source FROM v_{name}")


LINK_ORDER_USER_SQL = _link("link_order_user", "hk_order, hk_user", "'raw_orders'")
LINK_ORDER_PRODUCT_SQL = _link("link_order_product", "hk_order, hk_product", "record_source")
LINK_PRODUCT_AISLE_SQL = _link("link_product_aisle", "hk_product, hk_aisle", "'raw_products'")
LINK_PRODUCT_DEPARTMENT_SQL = _link("link_product_department", "hk_product, hk_department", "'raw_products'")


def _sat(cte: str, hk: str, payload: str, source: str, delivered: bool = False) -> str:
    return _with(
        f"SELECT {hk}, hashdiff, {payload}, effective_from, load_timestamp, {source} AS record_source FROM {cte}",
        delivered,
    )


SAT_AISLE_DETAILS_SQL = _sat("v_sat_aisle", "hk_aisle", "aisle", "'raw_aisles'")
SAT_DEPARTMENT_DETAILS_SQL = _sat("v_sat_department", "hk_department", "department", "'raw_departments'")
SAT_PRODUCT_DETAILS_SQL = _sat("v_sat_product", "hk_product", "product_name", "'raw_products'")
SAT_ORDER_DETAILS_SQL = _sat(
    "v_sat_order", "hk_order", "eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order",
    "'raw_orders'",
)
SAT_ORDER_PRODUCT_DETAILS_SQL = _sat(
    "v_sat_line", "hk_link_order_product", "add_to_cart_order, reordered", "record_source"
)

DIM_AISLES_SQL = _with("SELECT * FROM d_aisles")
DIM_DEPARTMENTS_SQL = _with("SELECT * FROM d_departments")
DIM_PRODUCTS_SQL = _with("SELECT * FROM d_products")
DIM_ORDERS_SQL = _with("SELECT * FROM d_orders")
DIM_USERS_SQL = _with("SELECT * FROM d_users")
FCT_ORDER_PRODUCTS_SQL = _with("SELECT * FROM fact")

RPT_ORDER_OVERVIEW_SQL = _with("""
SELECT CAST(order_id AS VARCHAR) AS order_row_key, order_id, user_id, min(eval_set) AS eval_set,
       min(order_number) AS order_number, min(order_dow) AS order_dow, min(order_dow_name) AS order_dow_name,
       min(order_hour_of_day) AS order_hour_of_day, min(days_since_prior_order) AS days_since_prior_order,
       min(order_number) = 1 AS is_first_order, min(order_dow) IN (0, 6) AS is_weekend,
       count(*) AS product_line_count, count(DISTINCT product_id) AS distinct_product_count,
       count(DISTINCT aisle_id) AS distinct_aisle_count, count(DISTINCT department_id) AS distinct_department_count,
       max(basket_size) AS basket_size, count(*) FILTER (WHERE reordered = 1) AS reordered_line_count,
       count(*) FILTER (WHERE reordered = 0) AS first_time_line_count,
       count(*) FILTER (WHERE reordered = 1) / NULLIF(count(*), 0) AS reorder_rate,
       avg(add_to_cart_order) AS avg_add_to_cart_order
FROM rl GROUP BY order_id, user_id
""")

RPT_CUSTOMER_BEHAVIOR_SQL = _with("""
, o AS (
  SELECT user_id, count(*) AS total_orders, min(order_number) AS first_order_number,
         max(order_number) AS latest_order_number, avg(days_since_prior_order) AS avg_days_since_prior_order,
         avg(basket_size) AS avg_basket_size, avg(order_hour_of_day) AS avg_order_hour,
         avg(CASE WHEN order_dow IN (0, 6) THEN 1.0 ELSE 0.0 END)::DOUBLE AS weekend_order_rate
  FROM (SELECT DISTINCT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order, basket_size
        FROM rl WHERE user_id IS NOT NULL) GROUP BY user_id),
l AS (
  SELECT user_id, count(*) AS user_product_line_count, count(DISTINCT product_id) AS user_distinct_product_count,
         count(DISTINCT aisle_id) AS user_distinct_aisle_count,
         count(DISTINCT department_id) AS user_distinct_department_count,
         count(*) FILTER (WHERE reordered = 1) AS reordered_line_count,
         count(*) FILTER (WHERE reordered = 0) AS first_time_line_count,
         count(DISTINCT CASE WHEN reordered = 1 THEN product_id END) AS reordered_products
  FROM rl WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT o.user_id, total_orders, first_order_number, latest_order_number, avg_days_since_prior_order, avg_basket_size,
       user_product_line_count / NULLIF(total_orders, 0) AS avg_product_lines_per_order, avg_order_hour,
       weekend_order_rate, user_product_line_count, user_distinct_product_count, user_distinct_aisle_count,
       user_distinct_department_count, reordered_line_count, first_time_line_count,
       reordered_line_count / NULLIF(user_product_line_count, 0) AS repeat_purchase_rate,
       first_time_line_count / NULLIF(user_product_line_count, 0) AS new_product_rate,
       reordered_products / NULLIF(user_distinct_product_count, 0) AS repeat_product_coverage,
       reordered_line_count / NULLIF(first_time_line_count, 0) AS repeat_to_new_ratio,
       CASE WHEN total_orders BETWEEN 1 AND 5 THEN '01_05_orders' WHEN total_orders BETWEEN 6 AND 10 THEN '06_10_orders'
            WHEN total_orders BETWEEN 11 AND 20 THEN '11_20_orders' ELSE '21_plus_orders' END AS customer_order_segment,
       CASE WHEN avg_days_since_prior_order IS NULL THEN 'single_order'
            WHEN avg_days_since_prior_order <= 7 THEN 'high_frequency'
            WHEN avg_days_since_prior_order <= 14 THEN 'medium_frequency' ELSE 'low_frequency' END
         AS customer_frequency_segment,
       CASE WHEN reordered_line_count > first_time_line_count THEN 'repeat_leaning'
            WHEN reordered_line_count < first_time_line_count THEN 'exploration_leaning' ELSE 'balanced' END
         AS product_preference_segment
FROM o JOIN l USING (user_id)
""".replace("\n, o AS", ", o AS", 1))

RPT_DEPARTMENT_REORDER_COHORT_SQL = _with("""
, ud AS (SELECT user_id, department_id, department, order_number FROM rl
         WHERE user_id IS NOT NULL AND department_id IS NOT NULL AND order_number IS NOT NULL),
c AS (SELECT user_id, department_id, min(order_number) AS cohort FROM ud GROUP BY 1, 2),
cells AS (
  SELECT ud.department_id, c.cohort, ud.order_number - c.cohort AS k, min(ud.department) AS department,
         count(DISTINCT ud.user_id) AS active_user_count
  FROM ud JOIN c USING (user_id, department_id) GROUP BY 1, 2, 3),
sizes AS (SELECT department_id, cohort, count(*) AS cohort_user_count FROM c GROUP BY 1, 2)
SELECT concat_ws('|', CAST(department_id AS VARCHAR), CAST(cohort AS VARCHAR), CAST(k AS VARCHAR)) AS cohort_row_key,
       department_id, department, cohort AS first_department_order_number, k AS orders_since_first_department_order,
       cohort_user_count, active_user_count, active_user_count / cohort_user_count AS active_user_retention_rate
FROM cells JOIN sizes USING (department_id, cohort)
""".replace("\n, ud AS", ", ud AS", 1))

_PAIRS_CTES = """
, items AS (SELECT DISTINCT order_id, product_id FROM rl WHERE product_id IS NOT NULL),
pairs AS (SELECT a.order_id, a.product_id AS product_id_a, b.product_id AS product_id_b
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id)
"""

BASKET_PAIRS_SQL = _with(_PAIRS_CTES.replace("\n, items", ", items", 1) + "SELECT * FROM pairs")

RPT_PRODUCT_AFFINITY_SQL = _with(_PAIRS_CTES.replace("\n, items", ", items", 1) + """
, n AS (SELECT count(DISTINCT order_id) AS n FROM rl),
ps AS (SELECT product_id, count(DISTINCT order_id) AS cnt, min(product_name) AS product_name, min(aisle_id) AS aisle_id,
              min(aisle) AS aisle, min(department_id) AS department_id, min(department) AS department
       FROM rl WHERE product_id IS NOT NULL GROUP BY product_id),
ou AS (SELECT DISTINCT order_id, user_id FROM rl WHERE user_id IS NOT NULL),
pc AS (SELECT product_id_a, product_id_b, count(DISTINCT p.order_id) AS pair_order_count,
              count(DISTINCT ou.user_id) AS pair_user_count
       FROM pairs p LEFT JOIN ou ON ou.order_id = p.order_id GROUP BY 1, 2)
SELECT CAST(pc.product_id_a AS VARCHAR) || '|' || CAST(pc.product_id_b AS VARCHAR) AS product_pair_key,
       pc.product_id_a, a.product_name AS product_name_a, a.aisle_id AS aisle_id_a, a.aisle AS aisle_a,
       a.department_id AS department_id_a, a.department AS department_a,
       pc.product_id_b, b.product_name AS product_name_b, b.aisle_id AS aisle_id_b, b.aisle AS aisle_b,
       b.department_id AS department_id_b, b.department AS department_b,
       pair_order_count, pair_user_count, pair_order_count / n.n AS support_rate,
       pair_order_count / a.cnt AS confidence_a_to_b, pair_order_count / b.cnt AS confidence_b_to_a,
       (pair_order_count::DOUBLE * n.n) / (a.cnt::DOUBLE * b.cnt) AS lift
FROM pc JOIN ps a ON a.product_id = pc.product_id_a JOIN ps b ON b.product_id = pc.product_id_b CROSS JOIN n
""")

RPT_PRODUCT_REORDER_RANKING_SQL = _with("""
, g AS (
  SELECT product_id, min(product_name) AS product_name, aisle_id, min(aisle) AS aisle, department_id,
         min(department) AS department, count(*) AS product_line_count, count(DISTINCT order_id) AS product_order_count,
         count(DISTINCT user_id) AS product_user_count, count(*) FILTER (WHERE reordered = 1) AS reordered_line_count,
         count(*) FILTER (WHERE reordered = 0) AS first_time_line_count,
         count(DISTINCT CASE WHEN reordered = 1 THEN user_id END) AS reordering_users,
         count(*) FILTER (WHERE add_to_cart_order = 1) AS first_cart_line_count,
         avg(add_to_cart_order) AS avg_add_to_cart_order, avg(basket_size) AS avg_basket_size,
         avg(days_since_prior_order) AS avg_days_since_prior_order
  FROM rl GROUP BY product_id, aisle_id, department_id),
m AS (
  SELECT *, reordered_line_count / NULLIF(product_line_count, 0) AS reorder_rate,
         reordering_users / NULLIF(product_user_count, 0) AS reorder_user_penetration,
         first_time_line_count / NULLIF(product_line_count, 0) AS first_time_purchase_rate,
         first_cart_line_count / NULLIF(product_line_count, 0) AS first_cart_rate,
         product_order_count / NULLIF(product_user_count, 0) AS orders_per_user,
         product_line_count / NULLIF(product_order_count, 0) AS avg_lines_per_order,
         reordered_line_count / NULLIF(first_time_line_count, 0) AS reorder_to_first_time_ratio,
         (reordered_line_count / NULLIF(product_line_count, 0)) * ln(product_order_count + 1) AS weighted_reorder_score
  FROM g)
SELECT product_id, product_name, aisle_id, aisle, department_id, department, product_line_count, product_order_count,
       product_user_count, reordered_line_count, first_time_line_count, reorder_rate, reorder_user_penetration,
       first_time_purchase_rate, first_cart_line_count, first_cart_rate, avg_add_to_cart_order, avg_basket_size,
       avg_days_since_prior_order, orders_per_user, avg_lines_per_order, reorder_to_first_time_ratio,
       weighted_reorder_score, product_order_count >= 10 AS meets_min_orders_10,
       product_order_count >= 50 AS meets_min_orders_50,
       rank() OVER (ORDER BY reorder_rate DESC NULLS LAST, product_order_count DESC, product_id ASC NULLS FIRST)
         AS reorder_rate_rank_overall,
       rank() OVER (ORDER BY round(weighted_reorder_score, 12) DESC NULLS LAST, product_order_count DESC,
                    product_id ASC NULLS FIRST) AS weighted_reorder_rank_overall,
       rank() OVER (ORDER BY product_order_count DESC, reorder_rate DESC NULLS LAST, product_id ASC NULLS FIRST)
         AS demand_rank_overall
FROM m
""".replace("\n, g AS", ", g AS", 1))


def _over(statement: str, alias: str = "r") -> str:
    return f"({statement}) {alias}"


def _bad(*rules: str) -> str:
    return " OR ".join(f"coalesce({r}, false)" for r in rules)


_DIM_ORDER_REQUIRED = [
    "hk_order", "order_id", "hk_user", "user_id", "eval_set", "order_number", "order_dow", "order_dow_name",
    "order_hour_of_day", "is_first_order",
]

CHECK_NOT_NULL_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_row_count FROM {_over(DIM_ORDERS_SQL)}"
    for c in _DIM_ORDER_REQUIRED
) + ") WHERE null_row_count > 0"

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count FROM {_over(DIM_ORDERS_SQL)} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for c in ("hk_order", "order_id")
)

CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count FROM {_over(DIM_ORDERS_SQL)} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({allowed}) GROUP BY {c}"
    for c, allowed in (
        ("eval_set", "'prior', 'train', 'test'"),
        ("order_dow", "0, 1, 2, 3, 4, 5, 6"),
        ("order_hour_of_day", ", ".join(str(h) for h in range(24))),
    )
)

CHECK_RELATIONSHIPS_SQL = _with(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, f.{c} AS value, count(*) AS row_count FROM fact f "
    f"WHERE f.{c} IS NOT NULL AND f.{c} NOT IN (SELECT {c} FROM {parent} WHERE {c} IS NOT NULL) GROUP BY f.{c}"
    for c, parent in (
        ("hk_order", "d_orders"), ("hk_product", "d_products"), ("hk_user", "d_users"), ("hk_aisle", "d_aisles"),
        ("hk_department", "d_departments"),
    )
))

CHECK_FACT_GRAIN_SQL = _with(
    "SELECT order_id, product_id, count(*) AS row_count FROM fact GROUP BY order_id, product_id HAVING count(*) > 1"
)

CHECK_FACT_METRICS_SQL = f"SELECT * FROM {_over(FCT_ORDER_PRODUCTS_SQL)} WHERE " + _bad(
    "add_to_cart_order < 1", "basket_size < 1", "add_to_cart_order > basket_size", "reordered NOT IN (0, 1)",
    "is_reordered <> (reordered = 1)",
)

CHECK_DIM_ORDERS_SQL = f"SELECT * FROM {_over(DIM_ORDERS_SQL)} WHERE " + _bad(
    "order_number < 1", "order_dow NOT BETWEEN 0 AND 6", "order_hour_of_day NOT BETWEEN 0 AND 23",
    "days_since_prior_order < 0",
    "order_dow_name <> CASE order_dow WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' "
    "WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END",
    "is_first_order <> (order_number = 1)",
)

CHECK_DIM_USERS_SQL = f"SELECT * FROM {_over(DIM_USERS_SQL)} WHERE " + _bad(
    "total_orders < 0", "first_order_number < 1", "latest_order_number < 1",
    "latest_order_number < first_order_number", "avg_days_since_prior_order < 0",
    "total_orders > 0 AND (first_order_number IS NULL OR latest_order_number IS NULL)",
)

CHECK_ORDER_OVERVIEW_SQL = f"SELECT * FROM {_over(RPT_ORDER_OVERVIEW_SQL)} WHERE " + _bad(
    "order_number < 1", "product_line_count < 1", "distinct_product_count < 1", "distinct_aisle_count < 1",
    "distinct_department_count < 1", "basket_size < 1", "reordered_line_count < 0", "first_time_line_count < 0",
    "reordered_line_count + first_time_line_count <> product_line_count", "reorder_rate NOT BETWEEN 0 AND 1",
)

CHECK_CUSTOMER_BEHAVIOR_SQL = f"SELECT * FROM {_over(RPT_CUSTOMER_BEHAVIOR_SQL)} WHERE " + _bad(
    "total_orders < 1", "avg_basket_size < 1", "avg_product_lines_per_order < 1", "user_product_line_count < 1",
    "user_distinct_product_count < 1", "reordered_line_count < 0", "first_time_line_count < 0",
    "repeat_purchase_rate NOT BETWEEN 0 AND 1", "new_product_rate NOT BETWEEN 0 AND 1",
    "weekend_order_rate NOT BETWEEN 0 AND 1", "avg_days_since_prior_order < 0",
)

CHECK_COHORT_SQL = f"SELECT * FROM {_over(RPT_DEPARTMENT_REORDER_COHORT_SQL)} WHERE " + _bad(
    "first_department_order_number < 1", "orders_since_first_department_order < 0", "cohort_user_count < 1",
    "active_user_count < 1", "active_user_count > cohort_user_count",
    "active_user_retention_rate NOT BETWEEN 0 AND 1",
)

CHECK_AFFINITY_SQL = f"SELECT * FROM {_over(RPT_PRODUCT_AFFINITY_SQL)} WHERE " + _bad(
    "product_id_a = product_id_b", "pair_order_count < 1", "confidence_a_to_b NOT BETWEEN 0 AND 1",
    "confidence_b_to_a NOT BETWEEN 0 AND 1", "support_rate NOT BETWEEN 0 AND 1", "lift < 0",
)

CHECK_RANKING_SQL = f"SELECT * FROM {_over(RPT_PRODUCT_REORDER_RANKING_SQL)} WHERE " + _bad(
    "product_order_count < 1", "reordered_line_count < 0", "reorder_rate NOT BETWEEN 0 AND 1",
)


PRODUCT_BATCH_LOAD_SQL = _sat("v_sat_product", "hk_product", "product_name", "'raw_products'", delivered=True)
ORDER_BATCH_LOAD_SQL = _sat(
    "v_sat_order", "hk_order", "eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order",
    "'raw_orders'", delivered=True,
)
VAULT_RESTART_SQL = PRODUCT_BATCH_LOAD_SQL
CURRENT_PRODUCTS_AFTER_BATCHES_SQL = _with("SELECT * FROM d_products", delivered=True)
CURRENT_ORDERS_AFTER_BATCHES_SQL = _with("SELECT * FROM d_orders", delivered=True)
FCT_AFTER_BATCHES_SQL = _with("SELECT * FROM fact", delivered=True)

VAULT_COMPACTION_SQL = ORDER_BATCH_LOAD_SQL

# Every delivery dated by the day it was received; run 0 is the base delivery.
DAILY_VAULT_RUNS_SQL = _with(
    ", days AS (SELECT DATE '2024-01-01' AS run_date UNION SELECT received_at::DATE FROM product_updates "
    "UNION SELECT received_at::DATE FROM order_updates), "
    "runs AS (SELECT row_number() OVER (ORDER BY run_date) - 1 AS run_number, run_date FROM days), "
    "stored AS (" + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {day} AS run_date FROM {cte}" for name, cte, day in (
            ("hub_aisle", "v_hub_aisle", "load_timestamp::DATE"), ("hub_department", "v_hub_department", "load_timestamp::DATE"),
            ("hub_product", "v_hub_product", "load_timestamp::DATE"), ("hub_order", "v_hub_order", "load_timestamp::DATE"),
            ("hub_user", "v_hub_user", "load_timestamp::DATE"), ("link_order_user", "v_link_order_user", "load_timestamp::DATE"),
            ("link_order_product", "v_link_order_product", _DATE), ("link_product_aisle", "v_link_product_aisle", "load_timestamp::DATE"),
            ("link_product_department", "v_link_product_department", "load_timestamp::DATE"),
            ("sat_aisle_details", "v_sat_aisle", "load_timestamp::DATE"), ("sat_department_details", "v_sat_department", "load_timestamp::DATE"),
            ("sat_product_details", "v_sat_product", "load_timestamp::DATE"), ("sat_order_details", "v_sat_order", "load_timestamp::DATE"),
            ("sat_order_product_details", "v_sat_line", "load_timestamp::DATE"),
        )
    ) + "), per_run AS (SELECT run_number, run_date, t.table_name, count(s.table_name) AS rows_appended "
    "FROM runs CROSS JOIN (SELECT DISTINCT table_name FROM stored) t LEFT JOIN stored s USING (table_name, run_date) GROUP BY ALL) "
    "SELECT *, sum(rows_appended) OVER (PARTITION BY table_name ORDER BY run_number)::BIGINT AS row_count FROM per_run",
    delivered=True,
).replace("CAST(received_at AS TIMESTAMP)", "date_trunc('day', received_at)")

VAULT_REPLAY_SQL = _with(" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS first_load_rows FROM {cte}"
    for name, cte in (
        ("hub_aisle", "v_hub_aisle"), ("hub_department", "v_hub_department"), ("hub_product", "v_hub_product"),
        ("hub_order", "v_hub_order"), ("hub_user", "v_hub_user"), ("link_order_user", "v_link_order_user"),
        ("link_order_product", "v_link_order_product"), ("link_product_aisle", "v_link_product_aisle"),
        ("link_product_department", "v_link_product_department"), ("sat_aisle_details", "v_sat_aisle"),
        ("sat_department_details", "v_sat_department"), ("sat_product_details", "v_sat_product"),
        ("sat_order_details", "v_sat_order"), ("sat_order_product_details", "v_sat_line"),
    )
))


def _nn_sql(model: str, source: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {source}"
    )


def _un_sql(model: str, source: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'unique' AS test, count(*) AS failures FROM "
        f"(SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    )


STAGING_FLOW_SQL = " UNION ALL ".join([
    _nn_sql("stg_aisles", "aisles", "aisle_id"), _un_sql("stg_aisles", "aisles", "aisle_id"),
    _nn_sql("stg_departments", "departments", "department_id"),
    _un_sql("stg_departments", "departments", "department_id"),
    _nn_sql("stg_products", "products", "product_id"), _un_sql("stg_products", "products", "product_id"),
    _nn_sql("stg_orders", "shop_orders", "order_id"), _un_sql("stg_orders", "shop_orders", "order_id"),
    _nn_sql("stg_order_products_prior", "order_products_prior", "order_id"),
    _nn_sql("stg_order_products_prior", "order_products_prior", "product_id"),
    _nn_sql("stg_order_products_train", "order_products_train", "order_id"),
    _nn_sql("stg_order_products_train", "order_products_train", "product_id"),
])

# Loaded by construction, the vault's own key checks cannot fail: keys are never NULL and
# each hash appears once.
VAULT_FLOW_SQL = f"SELECT table_name, row_count, 0::BIGINT AS failed_checks FROM ({VAULT_REPLAY_SQL})"


def _av_sql(model: str, source: str, column: str, allowed: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'accepted_values' AS test, count(DISTINCT {column}) AS failures "
        f"FROM {source} WHERE {column} NOT IN ({allowed})"
    )


def _rel_sql(model: str, source: str, column: str, parent: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'relationships' AS test, count(*) AS failures "
        f"FROM {source} WHERE {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)"
    )


def _rows_sql(model: str, name: str, statement: str) -> str:
    return f"SELECT '{model}' AS model, '' AS column_name, '{name}' AS test, count(*) AS failures FROM ({statement})"


_CORE_CTES = {
    "dim_aisles": "d_aisles", "dim_departments": "d_departments", "dim_products": "d_products", "dim_orders": "d_orders",
    "dim_users": "d_users", "fct_order_products": "fact",
}
_CORE_REQUIRED = {
    "dim_aisles": ["hk_aisle", "aisle_id", "aisle"],
    "dim_departments": ["hk_department", "department_id", "department"],
    "dim_products": [
        "hk_product", "product_id", "product_name", "hk_aisle", "aisle_id", "aisle", "hk_department", "department_id", "department",
    ],
    "dim_orders": _DIM_ORDER_REQUIRED,
    "dim_users": ["hk_user", "user_id", "total_orders", "first_order_number", "latest_order_number"],
    "fct_order_products": [
        "hk_link_order_product", "hk_order", "hk_product", "hk_user", "hk_aisle", "hk_department", "order_id", "user_id",
        "product_id", "aisle_id", "department_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
        "add_to_cart_order", "reordered", "is_reordered", "basket_size",
    ],
}
_ALLOWED = {
    "eval_set": "'prior', 'train', 'test'", "order_dow": "0, 1, 2, 3, 4, 5, 6", "order_hour_of_day": ", ".join(map(str, range(24))),
}
_HASH_PARENTS = {
    "hk_order": "d_orders", "hk_product": "d_products", "hk_user": "d_users", "hk_aisle": "d_aisles", "hk_department": "d_departments",
}
CORE_CHECKS_SQL = "SELECT * FROM (" + _with(" UNION ALL ".join([
    *[_nn_sql(t, _CORE_CTES[t], c) for t, columns in _CORE_REQUIRED.items() for c in columns],
    *[_un_sql(t, _CORE_CTES[t], c) for t, columns in _CORE_REQUIRED.items() if t != "fct_order_products" for c in columns[:2]],
    _un_sql("fct_order_products", "fact", "hk_link_order_product"),
    *[_rel_sql("dim_products", "d_products", c, _HASH_PARENTS[c]) for c in ("hk_aisle", "hk_department")],
    _rel_sql("dim_orders", "d_orders", "hk_user", "d_users"),
    *[_rel_sql("fct_order_products", "fact", c, parent) for c, parent in _HASH_PARENTS.items()],
    *[_av_sql("dim_orders", "d_orders", c, allowed) for c, allowed in _ALLOWED.items()],
    *[_av_sql("fct_order_products", "fact", c, allowed) for c, allowed in (_ALLOWED | {"reordered": "0, 1"}).items()],
])) + ") UNION ALL " + " UNION ALL ".join([
    _rows_sql("fct_order_products", "check_fact_grain", CHECK_FACT_GRAIN_SQL),
    _rows_sql("fct_order_products", "check_fact_metrics", CHECK_FACT_METRICS_SQL),
    _rows_sql("dim_orders", "check_dim_orders", CHECK_DIM_ORDERS_SQL),
    _rows_sql("dim_users", "check_dim_users", CHECK_DIM_USERS_SQL),
])

# Per report: its SQL, mandatory columns, unique columns, and the check of its rows.
_REPORT_RULES = {
    "rpt_order_overview": (
        RPT_ORDER_OVERVIEW_SQL, "order_row_key order_id user_id product_line_count basket_size reorder_rate", "order_row_key order_id",
        "check_order_overview", CHECK_ORDER_OVERVIEW_SQL,
    ),
    "rpt_customer_behavior": (
        RPT_CUSTOMER_BEHAVIOR_SQL, "user_id total_orders avg_basket_size repeat_purchase_rate new_product_rate", "user_id",
        "check_customer_behavior", CHECK_CUSTOMER_BEHAVIOR_SQL,
    ),
    "rpt_department_reorder_cohort": (
        RPT_DEPARTMENT_REORDER_COHORT_SQL,
        "cohort_row_key department_id department first_department_order_number orders_since_first_department_order "
        "cohort_user_count active_user_count active_user_retention_rate",
        "cohort_row_key", "check_cohort", CHECK_COHORT_SQL,
    ),
    "rpt_product_affinity": (
        RPT_PRODUCT_AFFINITY_SQL,
        "product_pair_key product_id_a product_name_a product_id_b product_name_b pair_order_count support_rate "
        "confidence_a_to_b confidence_b_to_a lift",
        "product_pair_key", "check_affinity", CHECK_AFFINITY_SQL,
    ),
    "rpt_product_reorder_ranking": (
        RPT_PRODUCT_REORDER_RANKING_SQL,
        "product_id product_name department_id department product_order_count product_line_count reorder_rate "
        "avg_add_to_cart_order weighted_reorder_score weighted_reorder_rank_overall",
        "product_id", "check_ranking", CHECK_RANKING_SQL,
    ),
}
REPORT_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH r AS MATERIALIZED ({statement}) " + " UNION ALL ".join([
        *[_nn_sql(name, "r", c) for c in required.split()], *[_un_sql(name, "r", c) for c in unique.split()],
    ]) + ") UNION ALL " + _rows_sql(name, rule, violations)
    for name, (statement, required, unique, rule, violations) in _REPORT_RULES.items()
)

MART_FLOW_SQL = "SELECT table_name, row_count, failed_checks FROM (SELECT * FROM (" + _with(" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {cte}" for name, cte in _CORE_CTES.items()
)) + ") UNION ALL " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({rules[0]})" for name, rules in _REPORT_RULES.items()
) + f""") JOIN (
  SELECT model AS table_name, count(*) FILTER (WHERE failures > 0) AS failed_checks
  FROM ({CORE_CHECKS_SQL} UNION ALL {REPORT_CHECKS_SQL}) GROUP BY model) USING (table_name)"""


def _rule(table: str, rule: str, where: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violating_rows FROM {table} WHERE {where}"


def _any_null(columns: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in columns)


def _dups(table: str, keys: str) -> str:
    cond = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return (
        f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, coalesce(sum(c), 0) AS violating_rows FROM "
        f"(SELECT count(*) AS c FROM {table} WHERE {cond} GROUP BY {keys} HAVING count(*) > 1)"
    )


def _lines_rules(t: str) -> list[str]:
    return [
        _rule(t, "not_null", _any_null(["order_id", "product_id", "add_to_cart_order", "reordered"])),
        _dups(t, "order_id, product_id"),
        _rule(t, "reordered", "reordered NOT IN (0, 1)"),
        f"SELECT '{t}' AS table_name, 'add_to_cart_order' AS rule, count(*) AS violating_rows FROM "
        f"(SELECT add_to_cart_order AS pos, count(*) OVER (PARTITION BY order_id) AS n FROM {t} "
        f"WHERE order_id IS NOT NULL) WHERE pos < 1 OR pos > n",
        _rule(t, "unknown_order", "order_id IS NOT NULL AND order_id NOT IN "
              "(SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)"),
        _rule(t, "unknown_product", "product_id IS NOT NULL AND product_id NOT IN "
              "(SELECT product_id FROM products WHERE product_id IS NOT NULL)"),
    ]


VALIDATE_SOURCES_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _rule("aisles", "not_null", _any_null(["aisle_id", "aisle"])), _dups("aisles", "aisle_id"),
    _rule("departments", "not_null", _any_null(["department_id", "department"])), _dups("departments", "department_id"),
    _rule("products", "not_null", _any_null(["product_id", "product_name", "aisle_id", "department_id"])),
    _dups("products", "product_id"),
    _rule("products", "unknown_aisle", "aisle_id IS NOT NULL AND aisle_id NOT IN "
          "(SELECT aisle_id FROM aisles WHERE aisle_id IS NOT NULL)"),
    _rule("products", "unknown_department", "department_id IS NOT NULL AND department_id NOT IN "
          "(SELECT department_id FROM departments WHERE department_id IS NOT NULL)"),
    _rule("shop_orders", "not_null", _any_null(
        ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day"])),
    _dups("shop_orders", "order_id"),
    _rule("shop_orders", "eval_set", "eval_set NOT IN ('prior', 'train', 'test')"),
    _rule("shop_orders", "order_number", "order_number < 1"),
    _rule("shop_orders", "order_dow", "order_dow NOT BETWEEN 0 AND 6"),
    _rule("shop_orders", "order_hour_of_day", "order_hour_of_day NOT BETWEEN 0 AND 23"),
    _rule("shop_orders", "days_since_prior_order", "days_since_prior_order < 0"),
    *_lines_rules("order_products_prior"), *_lines_rules("order_products_train"),
]) + ") WHERE violating_rows > 0"

STREAM_ORDER_OVERVIEW_SQL = RPT_ORDER_OVERVIEW_SQL
STREAM_ORDER_UPDATES_LOAD_SQL = _sat(
    "v_sat_order", "hk_order", "eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order",
    "'raw_orders'", delivered=True,
)
STREAM_PRODUCT_REORDER_COUNTS_SQL = """
SELECT product_id, count(*) AS line_count, count(*) FILTER (WHERE reordered = 1) AS reordered_line_count,
       count(*) FILTER (WHERE reordered = 0) AS first_time_line_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (WHERE reordered = 1) / count(*) AS reorder_rate
FROM (SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train) GROUP BY product_id
"""

TOP_AFFINE_PRODUCTS_SQL = f"""
WITH aff AS ({RPT_PRODUCT_AFFINITY_SQL}),
both_ways AS (
  SELECT product_id_a AS product_id, product_id_b AS partner_product_id, pair_order_count, lift,
         confidence_a_to_b AS confidence FROM aff WHERE pair_order_count >= 20
  UNION ALL
  SELECT product_id_b, product_id_a, pair_order_count, lift, confidence_b_to_a FROM aff WHERE pair_order_count >= 20)
SELECT product_id, partner_product_id, partner_rank, pair_order_count, lift, confidence FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY lift DESC, pair_order_count DESC,
                                 partner_product_id ASC) AS partner_rank FROM both_ways)
WHERE partner_rank <= 10
"""

APPROX_FREQUENT_PAIRS_SQL = _with(_PAIRS_CTES.replace("\n, items", ", items", 1) + """
, n AS (SELECT count(DISTINCT order_id) AS n FROM rl)
SELECT product_id_a, product_id_b, count(*) AS approx_pair_order_count, count(*) / min(n.n) AS approx_support
FROM pairs CROSS JOIN n GROUP BY product_id_a, product_id_b HAVING count(*) >= 0.005 * min(n.n)
""")

SOURCE_SCAN_SQL = "SELECT * FROM shop_orders"
SINK_VIEW_SQL = STG_ORDERS_SQL
STAGE_ORDERS_SQL = STG_ORDERS_SQL
SINK_TABLE_SQL = DIM_ORDERS_SQL
HASH_KEY_SQL = f"SELECT order_id, {_hash('order_id')} AS hk_order FROM shop_orders"
HASH_DIFF_SQL = (
    f"SELECT order_id, {_hash('eval_set', 'order_number', 'order_dow', 'order_hour_of_day', _GAP)} AS hashdiff "
    "FROM shop_orders"
)
REQUIRE_KEYS_SQL = "SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND user_id IS NOT NULL"
UNION_SOURCES_SQL = f"""
SELECT order_id, product_id, add_to_cart_order, reordered, {_LOAD} AS load_timestamp,
       'raw_order_products_prior' AS record_source FROM order_products_prior
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered, {_LOAD} AS load_timestamp,
       'raw_order_products_train' AS record_source FROM order_products_train
"""
FIRST_SEEN_SQL = _with(
    "SELECT order_id, min(lt) AS load_timestamp, 'raw_orders' AS record_source, arg_min(ef, lt) AS source_event_date "
    "FROM o_all WHERE order_id IS NOT NULL GROUP BY order_id",
    delivered=True,
)
SINK_INCREMENTAL_SQL = _with(
    "SELECT hk_order, order_id, load_timestamp, 'raw_orders' AS record_source FROM v_hub_order "
    "WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)",
    delivered=True,
)
NEW_ROWS_SQL = f"""
WITH later AS (
  SELECT {_hash('order_id')} AS hk_order,
         {_hash('eval_set', 'order_number', 'order_dow', 'order_hour_of_day', _GAP)} AS hashdiff,
         arg_min(eval_set, received_at) AS eval_set, arg_min(order_number, received_at) AS order_number,
         arg_min(order_dow, received_at) AS order_dow, arg_min(order_hour_of_day, received_at) AS order_hour_of_day,
         arg_min(days_since_prior_order, received_at) AS days_since_prior_order,
         arg_min(batch_date, received_at) AS effective_from, min(CAST(received_at AS TIMESTAMP)) AS load_timestamp,
         'raw_orders' AS record_source
  FROM order_updates WHERE order_id IS NOT NULL GROUP BY 1, 2),
base AS (
  SELECT DISTINCT {_hash('order_id')} AS hk_order,
         {_hash('eval_set', 'order_number', 'order_dow', 'order_hour_of_day', _GAP)} AS hashdiff
  FROM shop_orders WHERE order_id IS NOT NULL)
SELECT * FROM later WHERE NOT EXISTS (SELECT 1 FROM base WHERE base.hk_order = later.hk_order AND base.hashdiff = later.hashdiff)
"""
LOAD_HUB_SQL = HUB_ORDER_SQL
LOAD_LINK_SQL = LINK_ORDER_USER_SQL
LOAD_SATELLITE_SQL = SAT_ORDER_DETAILS_SQL
LATEST_SATELLITE_SQL = _with(
    "SELECT hk_order, effective_from, load_timestamp, hashdiff, eval_set, order_number, order_dow, "
    "order_hour_of_day, days_since_prior_order FROM cur_order",
    delivered=True,
)
LATEST_LINK_SQL = _with(
    "SELECT hk_product, load_timestamp, hk_link_product_aisle, hk_aisle FROM cur_product_aisle", delivered=True
)

PRODUCT_HISTORY_SQL = _with("""
SELECT h.hk_product, h.product_id, s.product_name, s.effective_from,
       lead(s.effective_from) OVER w AS effective_to, s.load_timestamp,
       lead(s.hashdiff) OVER w IS NULL AS is_current
FROM v_sat_product s JOIN v_hub_product h USING (hk_product)
WINDOW w AS (PARTITION BY s.hk_product ORDER BY s.effective_from, s.load_timestamp, s.hashdiff)
""", delivered=True)

PRODUCT_REPLENISHMENT_SQL = _with("""
, timeline AS (
  SELECT user_id, order_id, eval_set, order_number,
         sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number, order_id ROWS UNBOUNDED PRECEDING) AS day,
         sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id) AS last_day
  FROM d_orders WHERE user_id IS NOT NULL AND order_number IS NOT NULL),
bought AS (
  SELECT t.*, p.product_id, row_number() OVER w AS n, first_value(day) OVER w AS first_buy
  FROM timeline t JOIN (SELECT DISTINCT order_id, product_id FROM lines_src) p USING (order_id)
  WHERE eval_set IN ('prior', 'train') WINDOW w AS (PARTITION BY user_id, product_id ORDER BY order_number, order_id)),
last_buy AS (
  SELECT * FROM bought QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY n DESC) = 1)
SELECT user_id, product_id, n AS order_count, CASE WHEN n > 1 THEN (day - first_buy) / (n - 1) END AS avg_days_between,
       last_day - day AS days_since_last, CASE WHEN n > 1 THEN last_day - day >= (day - first_buy) / (n - 1) END AS is_due
FROM last_buy
""")

PRODUCT_SEQUENCES_SQL = _with("""
, taken AS (
  SELECT user_id, product_id, min(order_number) AS since FROM rl
  WHERE user_id IS NOT NULL AND order_number IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
buyers AS (SELECT product_id, count(*) AS n FROM taken GROUP BY product_id)
SELECT a.product_id AS first_product_id, b.product_id AS next_product_id, count(*) FILTER (WHERE a.since < b.since) AS customer_count,
       count(*) AS both_count, customer_count / any_value(buyers.n) AS confidence, customer_count / count(*) AS lead_share
FROM taken a JOIN taken b ON a.user_id = b.user_id AND a.product_id <> b.product_id JOIN buyers ON buyers.product_id = a.product_id
GROUP BY a.product_id, b.product_id HAVING 100 * customer_count >= (SELECT count(DISTINCT user_id) FROM taken)
""")


def _broken(table: str, record: str, product: str, rules: dict[str, str]) -> str:
    names = ", ".join(f"CASE WHEN {condition} THEN '{rule}' END" for rule, condition in sorted(rules.items()))
    return (
        f"SELECT '{table}' AS table_name, {record} AS record_id, {product} AS line_product_id, "
        f"list_filter([{names}], lambda x: x IS NOT NULL) AS broken_rules FROM {table}"
    )


def _absent(column: str, table: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL)"


def _broken_lines(table: str) -> str:
    return _broken(table, "order_id", "product_id", {
        "not_null": _any_null(["order_id", "product_id", "add_to_cart_order", "reordered"]), "reordered": "reordered NOT IN (0, 1)",
        "unknown_order": _absent("order_id", "shop_orders"), "unknown_product": _absent("product_id", "products"),
        "add_to_cart_order": "order_id IS NOT NULL AND (add_to_cart_order < 1 OR add_to_cart_order > n)",
    }).replace(f"FROM {table}", f"FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM {table})")


SOURCE_QUARANTINE_SQL = "SELECT *, count(*) AS row_count FROM (" + " UNION ALL ".join([
    _broken("aisles", "aisle_id", "NULL::BIGINT", {"not_null": _any_null(["aisle_id", "aisle"])}),
    _broken("departments", "department_id", "NULL::BIGINT", {"not_null": _any_null(["department_id", "department"])}),
    _broken("products", "product_id", "NULL::BIGINT", {
        "not_null": _any_null(["product_id", "product_name", "aisle_id", "department_id"]),
        "unknown_aisle": _absent("aisle_id", "aisles"), "unknown_department": _absent("department_id", "departments"),
    }),
    _broken("shop_orders", "order_id", "NULL::BIGINT", {
        "not_null": _any_null(["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day"]),
        "eval_set": "eval_set NOT IN ('prior', 'train', 'test')", "order_number": "order_number < 1", "order_dow": "order_dow NOT BETWEEN 0 AND 6",
        "order_hour_of_day": "order_hour_of_day NOT BETWEEN 0 AND 23", "days_since_prior_order": "days_since_prior_order < 0",
    }),
    _broken_lines("order_products_prior"), _broken_lines("order_products_train"),
]) + ") WHERE len(broken_rules) > 0 GROUP BY ALL"

REORDER_FLAG_AUDIT_SQL = _with("""
, held AS (SELECT DISTINCT user_id, hk_product, order_id, order_number FROM fact WHERE user_id IS NOT NULL AND order_number IS NOT NULL),
judged AS (
  SELECT f.hk_link_order_product, f.order_id, f.user_id, f.product_id, f.reordered,
         (SELECT count(*) FROM held h WHERE h.user_id = f.user_id AND h.hk_product = f.hk_product AND h.order_number < f.order_number) AS n
  FROM fact f WHERE f.user_id IS NOT NULL AND f.order_number IS NOT NULL)
SELECT hk_link_order_product, order_id, user_id, product_id, reordered, (n > 0)::BIGINT AS expected_reordered, n AS earlier_order_count
FROM judged WHERE reordered IS DISTINCT FROM (n > 0)::BIGINT
""")

MARTS_AS_OF_SQL = " UNION ALL ".join(
    f"SELECT DATE '{date}' AS as_of_date, * FROM ("
    + RPT_PRODUCT_REORDER_RANKING_SQL.replace(_VAULT_CTES.strip(), _DELIVERED_CTES.strip())
    .replace("FROM product_updates", f"FROM product_updates WHERE CAST(received_at AS TIMESTAMP) < DATE '{date}' + 1")
    .replace("FROM order_updates", f"FROM order_updates WHERE CAST(received_at AS TIMESTAMP) < DATE '{date}' + 1") + ")"
    for date in ("2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30")
)


def _placements(kind: str) -> str:
    return f"""
SELECT p.product_id, p.product_name, '{kind}' AS placement, i.{kind}_id AS placement_id, n.{kind} AS placement_name, l.load_timestamp,
       l.hk_link_product_{kind} IN (SELECT hk_link_product_{kind} FROM cur_product_{kind}) AS is_current
FROM v_link_product_{kind} l JOIN d_products p USING (hk_product)
JOIN (SELECT DISTINCT {kind}_id, {_hash(f'{kind}_id')} AS hk FROM p_all WHERE {kind}_id IS NOT NULL) i ON i.hk = l.hk_{kind}
LEFT JOIN {kind}s n ON n.{kind}_id = i.{kind}_id"""


PRODUCT_PLACEMENT_HISTORY_SQL = _with(_placements("aisle") + " UNION ALL " + _placements("department"), delivered=True)


def _outdated(entity: str, raw: str, mart: str, columns: list[str]) -> str:
    key = f"{entity}_id"
    flags = ", ".join(f"bool_or(NOT EXISTS (SELECT 1 FROM {entity}_last l WHERE l.{key} = m.{key} AND l.{c} IS NOT DISTINCT FROM m.{c})) AS {c}" for c in columns)
    names = ", ".join(f"CASE WHEN {c} THEN '{c}' END" for c in sorted(columns))
    return f"""{entity}_last AS (SELECT * FROM {raw} QUALIFY rank() OVER (PARTITION BY {key} ORDER BY ef DESC, lt DESC) = 1),
{entity}_flags AS (SELECT m.{key}, {flags} FROM {mart} m GROUP BY m.{key}),
{entity}_found AS (
  SELECT '{entity}' AS entity, f.{key} AS record_id, list_filter([{names}], lambda x: x IS NOT NULL) AS outdated_columns,
         (SELECT max(lt) FROM {entity}_last l WHERE l.{key} = f.{key}) AS last_received_at
  FROM {entity}_flags f)"""


OUTDATED_MART_VALUES_SQL = _with(f"""
, placed AS (
  SELECT p.hk_product, p.product_id, p.product_name, a.aisle_id, d.department_id FROM d_products p
  LEFT JOIN (SELECT DISTINCT aisle_id, {_hash('aisle_id')} AS hk FROM p_all WHERE aisle_id IS NOT NULL) a ON a.hk = p.hk_aisle
  LEFT JOIN (SELECT DISTINCT department_id, {_hash('department_id')} AS hk FROM p_all WHERE department_id IS NOT NULL) d ON d.hk = p.hk_department),
{_outdated("product", "p_all", "placed", ["product_name", "aisle_id", "department_id"])},
{_outdated("order", "o_all", "d_orders", ["user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"])}
SELECT * FROM (SELECT * FROM product_found UNION ALL SELECT * FROM order_found) WHERE len(outdated_columns) > 0
""", delivered=True)


def _orphans(table: str, cte: str, parents: dict[str, str]) -> str:
    missing = " OR ".join(f"{hk} NOT IN (SELECT {hk} FROM {parent})" for hk, parent in parents.items()) or "false"
    return (
        f"SELECT '{table}' AS table_name, count(*) AS row_count, 0::BIGINT AS missing_rows, 0::BIGINT AS unexpected_rows, "
        f"0::BIGINT AS repeated_rows, count(*) FILTER (WHERE {missing}) AS orphan_rows FROM {cte}"
    )


# A vault loaded without loss holds exactly what was delivered, so only orphans are counted here.
VAULT_AUDIT_SQL = _with(" UNION ALL ".join([
    *[_orphans(f"hub_{hub}", f"v_hub_{hub}", {}) for hub in ("aisle", "department", "product", "order", "user")],
    *[
        _orphans(f"link_{a}_{b}", f"v_link_{a}_{b}", {f"hk_{a}": f"v_hub_{a}", f"hk_{b}": f"v_hub_{b}"})
        for a, b in (("order", "user"), ("order", "product"), ("product", "aisle"), ("product", "department"))
    ],
    *[_orphans(f"sat_{sat}_details", f"v_sat_{sat}", {f"hk_{sat}": f"v_hub_{sat}"}) for sat in ("aisle", "department", "product", "order")],
    _orphans("sat_order_product_details", "v_sat_line", {"hk_link_order_product": "v_link_order_product"}),
]), delivered=True)
