"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs`` compute.

Each constant is a complete query over the tables registered under their own
names (``price_obs``, ``forecast_messages``, ``obs_csv_lines``).  They are
written for clarity, not speed, and serve as independent statements of the
expected results in the tests.  Jobs whose results depend on a model fit or
on free text layout have no SQL here; their tests use brute-force checks.
"""

# Label and normalized category; the trimmed characters are ASCII white
# space and the no-break space (chr(160)).
LABELLED_CTE = """
labelled AS (
  SELECT *, average_price AS price,
         lower(trim(type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS category
  FROM price_obs
)"""

# Exact quartiles: smallest value with at least 25% / 75% of values at or below.
FENCES_CTE = """
price_counts AS (
  SELECT price AS v, count(*) AS c FROM labelled
  WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY 1
),
price_cum AS (
  SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM price_counts
),
quartiles AS (
  SELECT min(v) FILTER (WHERE cum >= ceil(0.25 * n)) AS q1,
         min(v) FILTER (WHERE cum >= ceil(0.75 * n)) AS q3
  FROM price_cum
),
fences AS (
  SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quartiles
)"""

KEPT_CTE = """
kept AS (
  SELECT l.* FROM labelled l, fences f
  WHERE l.price >= f.lower AND l.price <= f.upper AND NOT isnan(l.price)
)"""

# Keyed 80/20 split of a row index.
TRAIN_FLAG = "CAST(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80"

MODEL_ROWS_CTE = f"""
top_category AS (
  SELECT category AS top FROM kept WHERE category IS NOT NULL AND category <> ''
  GROUP BY category ORDER BY count(*) DESC, category ASC LIMIT 1
),
model_rows AS (
  SELECT k.row_index, k.obs_date,
         CAST(year(k.obs_date) AS INTEGER) AS year, CAST(month(k.obs_date) AS INTEGER) AS month,
         k.price, k.category, k.total_volume, k.plu_4046, k.plu_4225, k.plu_4770, k.total_bags,
         CASE WHEN k.category = t.top THEN 1.0 ELSE 0.0 END AS indicator,
         {TRAIN_FLAG.format(key='k.row_index')} AS is_train
  FROM kept k, top_category t
  WHERE k.obs_date IS NOT NULL AND k.category IS NOT NULL AND k.category <> ''
    AND k.total_volume IS NOT NULL AND NOT isnan(k.total_volume)
    AND k.plu_4046 IS NOT NULL AND NOT isnan(k.plu_4046)
    AND k.plu_4225 IS NOT NULL AND NOT isnan(k.plu_4225)
    AND k.plu_4770 IS NOT NULL AND NOT isnan(k.plu_4770)
    AND k.total_bags IS NOT NULL AND NOT isnan(k.total_bags)
)"""

KEPT_SPLIT_CTE = f"""
kept_split AS (
  SELECT *, CAST(year(obs_date) AS INTEGER) AS y, CAST(month(obs_date) AS INTEGER) AS m,
         {TRAIN_FLAG.format(key='row_index')} AS is_train
  FROM kept WHERE obs_date IS NOT NULL
),
train_pairs AS (
  SELECT CAST(row_number() OVER (ORDER BY y, m) AS INTEGER) AS step, y AS year, m AS month,
         CAST(lead(y) OVER (ORDER BY y, m) AS INTEGER) AS next_year,
         CAST(lead(m) OVER (ORDER BY y, m) AS INTEGER) AS next_month
  FROM (SELECT DISTINCT y, m FROM kept_split WHERE is_train)
)"""


def _with(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


def _half_up_pct(part: str, whole: str) -> str:
    return f"CAST((2000 * {part} + {whole}) // (2 * {whole}) AS DOUBLE) / 10.0"


KEPT_CTES = (LABELLED_CTE, FENCES_CTE, KEPT_CTE)

COUNT_ROWS_SQL = "SELECT count(*) AS n FROM price_obs"

PRICE_QUARTILES_SQL = _with(LABELLED_CTE, FENCES_CTE, body="SELECT q1, q3 FROM quartiles")

PRICE_FENCES_SQL = _with(LABELLED_CTE, FENCES_CTE, body="SELECT q1, q3, lower, upper FROM fences")

REMOVE_PRICE_OUTLIERS_SQL = _with(
    *KEPT_CTES,
    body="""SELECT row_index, obs_date, average_price, total_volume, plu_4046, plu_4225, plu_4770,
       total_bags, small_bags, large_bags, xlarge_bags, type, year, region FROM kept""",
)

OUTLIER_SHARE_SQL = _with(
    *KEPT_CTES,
    body=f"""SELECT kind, n, {_half_up_pct('n', 'total')} AS pct FROM (
  SELECT 'kept' AS kind, (SELECT count(*) FROM kept) AS n, (SELECT count(*) FROM price_obs) AS total
  UNION ALL
  SELECT 'removed', (SELECT count(*) FROM price_obs) - (SELECT count(*) FROM kept), (SELECT count(*) FROM price_obs)
)""",
)

OUTLIER_SHARE_BY_MONTH_SQL = _with(
    *KEPT_CTES,
    body=f"""SELECT year, month, all_rows, kept, all_rows - kept AS removed,
       {_half_up_pct('(all_rows - kept)', 'all_rows')} AS removed_pct
FROM (
  SELECT CAST(year(l.obs_date) AS INTEGER) AS year, CAST(month(l.obs_date) AS INTEGER) AS month,
         count(*) AS all_rows,
         count(*) FILTER (WHERE l.price >= f.lower AND l.price <= f.upper AND NOT isnan(l.price)) AS kept
  FROM labelled l, fences f WHERE l.obs_date IS NOT NULL GROUP BY 1, 2
)""",
)

ROWS_PER_DATE_SQL = _with(*KEPT_CTES, body="SELECT obs_date, count(*) AS n FROM kept GROUP BY 1")

DAILY_MEAN_PRICE_SQL = _with(
    *KEPT_CTES,
    body="SELECT obs_date, count(*) AS n, avg(price) AS avg_price FROM kept WHERE obs_date IS NOT NULL GROUP BY 1",
)

CATEGORY_SHARE_SQL = _with(
    *KEPT_CTES,
    body=f"""SELECT category, n, {_half_up_pct('n', 'total')} AS pct FROM (
  SELECT nullif(category, '') AS category, count(*) AS n, sum(count(*)) OVER () AS total
  FROM kept GROUP BY 1
)""",
)

CATEGORY_SHARE_BY_MONTH_SQL = _with(
    *KEPT_CTES,
    body=f"""SELECT year, month, category, n, {_half_up_pct('n', 'total')} AS pct FROM (
  SELECT *, sum(n) OVER (PARTITION BY year, month) AS total FROM (
    SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
           nullif(category, '') AS category, count(*) AS n
    FROM kept WHERE obs_date IS NOT NULL GROUP BY 1, 2, 3
  )
)""",
)

CATEGORY_MEAN_PRICE_SQL = _with(
    *KEPT_CTES, body="SELECT nullif(category, '') AS category, avg(price) AS avg_price FROM kept GROUP BY 1"
)

OBSERVED_MONTHS_SQL = _with(
    *KEPT_CTES,
    body="""SELECT DISTINCT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month
FROM kept WHERE obs_date IS NOT NULL""",
)

KEYED_SPLIT_SQL = f"""SELECT row_index, CASE WHEN {TRAIN_FLAG.format(key='row_index')} THEN 'train' ELSE 'eval' END AS side
FROM (SELECT DISTINCT row_index FROM price_obs)"""

KEYED_SPLIT_SIZES_SQL = _with(
    *KEPT_CTES,
    KEPT_SPLIT_CTE,
    body="""SELECT y AS year, m AS month, count(*) FILTER (WHERE is_train) AS train_rows,
       count(*) FILTER (WHERE NOT is_train) AS eval_rows
FROM kept_split GROUP BY 1, 2""",
)

MONTH_PAIRS_SQL = _with(*KEPT_CTES, KEPT_SPLIT_CTE, body="SELECT * FROM train_pairs")

TRAINING_HORIZON_SQL = _with(
    *KEPT_CTES, KEPT_SPLIT_CTE, body="SELECT * FROM train_pairs WHERE step <= (SELECT count(*) FROM train_pairs) - 35"
)

SCORABLE_STEPS_SQL = _with(
    *KEPT_CTES,
    KEPT_SPLIT_CTE,
    body="""SELECT p.step, p.year, p.month, p.next_year, p.next_month, count(*) AS eval_rows
FROM train_pairs p JOIN kept_split e ON e.y = p.next_year AND e.m = p.next_month AND NOT e.is_train
GROUP BY 1, 2, 3, 4, 5""",
)

DROP_INDEX_COLUMN_SQL = """SELECT obs_date, average_price, total_volume, plu_4046, plu_4225, plu_4770, total_bags,
       small_bags, large_bags, xlarge_bags, type, year, region FROM price_obs"""

SELECT_TRAINING_FEATURES_SQL = """SELECT total_volume, plu_4046, plu_4225, plu_4770, total_bags,
       CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, type FROM price_obs"""

RENAME_TO_STANDARD_NAMES_SQL = """SELECT obs_date, average_price AS price, total_volume, plu_4046, plu_4225, plu_4770,
       total_bags, type AS category FROM price_obs"""

CALENDAR_PARTS_SQL = """SELECT row_index, obs_date, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(month(obs_date) AS INTEGER) AS month, CAST(day(obs_date) AS INTEGER) AS day FROM price_obs"""

_MD = "(month(obs_date) * 100 + day(obs_date))"
SEASON_FLAGS_SQL = f"""SELECT row_index, obs_date,
       CAST(coalesce({_MD} BETWEEN 321 AND 620, false) AS INTEGER) AS spring,
       CAST(coalesce({_MD} BETWEEN 621 AND 922, false) AS INTEGER) AS summer,
       CAST(coalesce({_MD} BETWEEN 923 AND 1220, false) AS INTEGER) AS autumn
FROM price_obs"""

SEASON_FLAGS_WITH_WINTER_SQL = f"""SELECT row_index, obs_date,
       CAST(coalesce({_MD} BETWEEN 321 AND 620, false) AS INTEGER) AS spring,
       CAST(coalesce({_MD} BETWEEN 621 AND 922, false) AS INTEGER) AS summer,
       CAST(coalesce({_MD} BETWEEN 923 AND 1220, false) AS INTEGER) AS autumn,
       CAST(coalesce({_MD} >= 1221 OR {_MD} <= 319, false) AS INTEGER) AS winter
FROM price_obs"""

MONTH_SLICE_SQL = """SELECT * FROM price_obs WHERE obs_date >= DATE '2019-03-01' AND obs_date < DATE '2019-04-01'"""

PREVIEW_ROWS_SQL = """SELECT row_index, total_volume, plu_4046, plu_4225, plu_4770, total_bags,
       CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, type
FROM price_obs ORDER BY obs_date ASC NULLS LAST, row_index ASC LIMIT 10"""

SORT_CHRONOLOGICAL_SQL = """SELECT row_number() OVER (ORDER BY obs_date, row_index) AS pos, obs_date, row_index, average_price
FROM price_obs WHERE obs_date IS NOT NULL"""

CATEGORY_INDEX_SQL = _with(
    *KEPT_CTES,
    body="""SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category ASC) - 1 AS DOUBLE) AS category_index
FROM (SELECT category, count(*) AS n FROM kept WHERE category IS NOT NULL AND category <> '' GROUP BY 1)""",
)

CATEGORY_ONE_HOT_SQL = _with(
    *KEPT_CTES,
    body="""SELECT category, idx AS category_index,
       list_transform(range(0, k - 1), lambda i: CASE WHEN i = CAST(idx AS BIGINT) THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS category_vec
FROM (
  SELECT category, CAST(row_number() OVER (ORDER BY n DESC, category ASC) - 1 AS DOUBLE) AS idx, count(*) OVER () AS k
  FROM (SELECT category, count(*) AS n FROM kept WHERE category IS NOT NULL AND category <> '' GROUP BY 1)
)""",
)

MODEL_CTES = (LABELLED_CTE, FENCES_CTE, KEPT_CTE, MODEL_ROWS_CTE)

ASSEMBLE_FEATURES_SQL = _with(
    *MODEL_CTES,
    body="""SELECT row_index, [total_volume, plu_4046, plu_4225, plu_4770, total_bags,
       CAST(year AS DOUBLE), CAST(month AS DOUBLE)]::DOUBLE[] AS numeric FROM model_rows""",
)

_SCALED = ", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () ELSE 0.0 END"
    for c in ["total_volume", "plu_4046", "plu_4225", "plu_4770", "total_bags", "CAST(year AS DOUBLE)", "CAST(month AS DOUBLE)"]
)

STANDARDIZE_FEATURES_SQL = _with(*MODEL_CTES, body=f"SELECT row_index, [{_SCALED}]::DOUBLE[] AS scaled FROM model_rows")

LINEAR_FEATURE_TABLE_SQL = _with(
    *MODEL_CTES, body=f"SELECT row_index, price, [{_SCALED}, indicator]::DOUBLE[] AS features FROM model_rows"
)

TREE_FEATURE_TABLE_SQL = _with(
    *MODEL_CTES,
    body="""SELECT row_index, price, [total_volume, plu_4046, plu_4225, plu_4770, total_bags,
       CAST(year AS DOUBLE), CAST(month AS DOUBLE), indicator]::DOUBLE[] AS features FROM model_rows""",
)

VOLUME_ONLY_FORECAST_SQL = _with(
    *KEPT_CTES,
    f"""
rows AS (
  SELECT obs_date, CAST(year(obs_date) AS INTEGER) AS y, CAST(month(obs_date) AS INTEGER) AS m,
         price, total_volume, {TRAIN_FLAG.format(key='row_index')} AS is_train
  FROM kept WHERE obs_date IS NOT NULL AND total_volume IS NOT NULL AND NOT isnan(total_volume)
),
months AS (
  SELECT y, m, lead(y) OVER (ORDER BY y, m) AS ny, lead(m) OVER (ORDER BY y, m) AS nm
  FROM (SELECT DISTINCT y, m FROM rows WHERE is_train)
),
fits AS (
  SELECT y, m,
         CASE WHEN var_pop(total_volume) > 0 THEN covar_pop(price, total_volume) / var_pop(total_volume) ELSE 0.0 END AS slope,
         avg(price) AS my, avg(total_volume) AS mx
  FROM rows WHERE is_train GROUP BY 1, 2
)""",
    body="""SELECT e.obs_date, avg(e.price) AS avg_actual,
       avg((f.my - f.slope * f.mx) + f.slope * e.total_volume) AS avg_prediction
FROM months p JOIN fits f ON f.y = p.y AND f.m = p.m
JOIN rows e ON e.y = p.ny AND e.m = p.nm AND NOT e.is_train
GROUP BY 1""",
)

_SALES = ["total_volume", "plu_4046", "plu_4225", "plu_4770", "total_bags"]

FEATURE_SKEWNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature,
       CASE WHEN count({c}) FILTER (WHERE NOT isnan({c})) < 3 THEN NULL
            WHEN var_pop({c}) FILTER (WHERE NOT isnan({c})) = 0 THEN 0.0
            ELSE skewness({c}) FILTER (WHERE NOT isnan({c})) END AS skewness
FROM price_obs"""
    for c in _SALES
)

FEATURE_DENSITY_SQL = (
    "WITH vals AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS feature, {c} AS v FROM price_obs WHERE {c} IS NOT NULL AND NOT isnan({c})" for c in _SALES)
    + """
),
stats AS (
  SELECT feature, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
  FROM vals GROUP BY 1 HAVING count(*) >= 2
),
grid AS (
  SELECT feature, n, h, CAST(i AS INTEGER) AS i,
         CASE WHEN i = 199 THEN hi + 3 * h ELSE i * ((hi + 3 * h - (lo - 3 * h)) / 199.0) + (lo - 3 * h) END AS x
  FROM stats, range(0, 200) t(i) WHERE h > 0
)
SELECT g.feature, g.i, g.x, sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN vals v ON v.feature = g.feature
GROUP BY g.feature, g.i, g.x, g.n, g.h"""
)

SUBSCRIBE_FORECAST_STREAM_SQL = "SELECT msg_offset, published_at, decode(value) AS text FROM forecast_messages"

STREAM_FIRST_MESSAGES_SQL = "SELECT msg_offset, decode(value) AS text FROM forecast_messages ORDER BY msg_offset LIMIT 16"

REFERENCE_SQL = {
    "count_rows": COUNT_ROWS_SQL,
    "price_quartiles": PRICE_QUARTILES_SQL,
    "price_fences": PRICE_FENCES_SQL,
    "remove_price_outliers": REMOVE_PRICE_OUTLIERS_SQL,
    "outlier_share": OUTLIER_SHARE_SQL,
    "outlier_share_by_month": OUTLIER_SHARE_BY_MONTH_SQL,
    "rows_per_date": ROWS_PER_DATE_SQL,
    "daily_mean_price": DAILY_MEAN_PRICE_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "category_share_by_month": CATEGORY_SHARE_BY_MONTH_SQL,
    "category_mean_price": CATEGORY_MEAN_PRICE_SQL,
    "observed_months": OBSERVED_MONTHS_SQL,
    "keyed_split": KEYED_SPLIT_SQL,
    "keyed_split_sizes": KEYED_SPLIT_SIZES_SQL,
    "month_pairs": MONTH_PAIRS_SQL,
    "training_horizon": TRAINING_HORIZON_SQL,
    "scorable_steps": SCORABLE_STEPS_SQL,
    "drop_index_column": DROP_INDEX_COLUMN_SQL,
    "select_training_features": SELECT_TRAINING_FEATURES_SQL,
    "rename_to_standard_names": RENAME_TO_STANDARD_NAMES_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "season_flags": SEASON_FLAGS_SQL,
    "season_flags_with_winter": SEASON_FLAGS_WITH_WINTER_SQL,
    "month_slice": MONTH_SLICE_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "sort_chronological": SORT_CHRONOLOGICAL_SQL,
    "category_index": CATEGORY_INDEX_SQL,
    "category_one_hot": CATEGORY_ONE_HOT_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "linear_feature_table": LINEAR_FEATURE_TABLE_SQL,
    "tree_feature_table": TREE_FEATURE_TABLE_SQL,
    "volume_only_forecast": VOLUME_ONLY_FORECAST_SQL,
    "feature_skewness": FEATURE_SKEWNESS_SQL,
    "feature_density": FEATURE_DENSITY_SQL,
    "subscribe_forecast_stream": SUBSCRIBE_FORECAST_STREAM_SQL,
    "stream_first_messages": STREAM_FIRST_MESSAGES_SQL,
}
