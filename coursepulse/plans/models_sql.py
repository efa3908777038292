"""Reference SQL (DuckDB dialect) for the model jobs that have a closed form."""

from coursepulse.plans.sql_fragments import hash_split

_FLOWER_COLS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
_CLEAN_FLOWERS = f"""
SELECT sample_no, {", ".join(_FLOWER_COLS)}, species,
       CASE species WHEN 'setosa' THEN 0 WHEN 'versicolor' THEN 1 WHEN 'virginica' THEN 2 END AS label
FROM flower_samples
WHERE {" AND ".join(c + " IS NOT NULL" for c in _FLOWER_COLS)}
  AND species IN ('setosa', 'versicolor', 'virginica')
"""
_FLOWER_SPLIT = hash_split(_CLEAN_FLOWERS, ["sample_no", *_FLOWER_COLS, "species"], 1234, 0.2)

# Multinomial naive Bayes with smoothing 1: log prior ln((n_c + 1) / (n + 3)) and term shares
# ln((s_cj + 1) / (s_c + 4)); the prediction is the class with the highest score.
FLOWER_NAIVE_BAYES_SQL = f"""
WITH split AS {_FLOWER_SPLIT},
train AS (SELECT * FROM split WHERE NOT is_test),
test AS (SELECT *, row_number() OVER () AS rid FROM split WHERE is_test),
classes AS (
  SELECT label, count(*) AS n_c,
         {", ".join(f"sum({c}) AS s_{c}" for c in _FLOWER_COLS)}
  FROM train GROUP BY label
),
params AS (
  SELECT label,
         ln((n_c + 1.0) / ((SELECT count(*) FROM train) + 3.0)) AS log_prior,
         {", ".join(f"ln((s_{c} + 1.0) / ({' + '.join('s_' + x for x in _FLOWER_COLS)} + 4.0)) AS t_{c}"
                    for c in _FLOWER_COLS)}
  FROM classes
),
scores AS (
  SELECT t.rid, t.sample_no, t.label, p.label AS cls,
         p.log_prior + {" + ".join(f"t.{c} * p.t_{c}" for c in _FLOWER_COLS)} AS score
  FROM test t CROSS JOIN params p
)
SELECT sample_no, label, arg_max(cls, score)::INTEGER AS prediction
FROM scores GROUP BY rid, sample_no, label
"""

_CLEAN_LISTINGS = "SELECT listing_id, square, price FROM price_listings WHERE square IS NOT NULL AND price IS NOT NULL"
_PRICE_SPLIT = hash_split(_CLEAN_LISTINGS, ["listing_id", "square", "price"], 1234, 0.2)

# Elastic net on one standardised feature with an intercept, regularisation 0.3, L1 share 0.8:
# b = sign(r) * max(|r| - 0.24 / sy, 0) / (1 + 0.06 / sy) * sy / sx, a = mean(y) - b * mean(x).
PRICE_LINEAR_REGRESSION_SQL = f"""
WITH split AS {_PRICE_SPLIT},
stats AS (
  SELECT avg(square) AS mx, avg(price) AS my, stddev_pop(square) AS sx, stddev_pop(price) AS sy,
         corr(square, price) AS r
  FROM split WHERE NOT is_test
),
coef AS (
  SELECT sign(r) * greatest(abs(r) - 0.24 / sy, 0) / (1 + 0.06 / sy) * sy / sx AS b, mx, my FROM stats
)
SELECT s.listing_id, s.square, s.price, c.my - c.b * c.mx + c.b * s.square AS prediction
FROM split s CROSS JOIN coef c WHERE s.is_test
"""

REVIEW_TRAIN_TEST_SPLIT_SQL = f"""
SELECT review_id, CASE WHEN is_test THEN 'test' ELSE 'train' END AS part
FROM {hash_split("SELECT review_id, polarity FROM review_texts", ["review_id"], 1234, 0.3, ["polarity"])}
"""
