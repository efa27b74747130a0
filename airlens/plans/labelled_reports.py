"""Reports over the labelled files: parsing, validation, profiles, features.

Each function takes a session and the folder that holds the tables
(``resp_lines`` / ``cardio_lines`` as ``{name}.parquet``) and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the same tables; they serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.parsing import CSV_FIELD_PATTERN
from airlens.layouts import CARDIO, CARDIO_COVARIATES, FEATURES, FIRST_COVARIATE_FIELD, RESP, STATE_FIELD
from airlens.operators import features as feat
from airlens.operators import profile
from airlens.session import read_table
from airlens.sources.labelled import line_findings, parse_cardio, parse_labelled, parse_resp


def _resp(spark, tables_dir, keys=False):
    return parse_resp(read_table(spark, tables_dir, "resp_lines"), keys=keys)


def _cardio(spark, tables_dir, keys=False):
    return parse_cardio(read_table(spark, tables_dir, "cardio_lines"), keys=keys)


def resp_tsv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the tab-separated respiratory file."""
    return _resp(spark, tables_dir)


def cardio_csv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the comma-separated cardiovascular file, quotes honoured."""
    return _cardio(spark, tables_dir)


def labelled_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line either parser would drop or reject, with the reason."""
    resp = line_findings(read_table(spark, tables_dir, "resp_lines"), RESP)
    cardio = line_findings(read_table(spark, tables_dir, "cardio_lines"), CARDIO)
    return resp.unionByName(cardio)


def class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per respiratory class: mean good days, unhealthy days and maximum AQI."""
    return profile.class_profile(_resp(spark, tables_dir), "label")


def cardio_class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cardiovascular class: mean good days, unhealthy days and maximum AQI."""
    return profile.class_profile(_cardio(spark, tables_dir), "mortalityclass")


def yearly_class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class profile per data year of the respiratory file."""
    return profile.yearly_class_profile(_resp(spark, tables_dir, keys=("year",)), "label")


def gooddays_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min, max of gooddays, as doubles."""
    return profile.column_summary(_resp(spark, tables_dir), "gooddays")


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of all 15 features, one row per feature."""
    return profile.feature_summary(_resp(spark, tables_dir))


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features move together and with the class: Pearson's correlation of each pair."""
    return profile.correlations(_resp(spark, tables_dir), ("label", *FEATURES))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 parsed rows by (path, line_no)."""
    return profile.table_preview(_resp(spark, tables_dir), 20)


def county_year_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-years on more than one line, and how many versions they hold."""
    return profile.county_year_repeats(_resp(spark, tables_dir, keys=True), "label")


def feature_vector_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed row's 15 features as one array in vector order."""
    return feat.assemble_array(_resp(spark, tables_dir), "label")


def label_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class value to index by descending frequency."""
    return feat.class_frequencies(_resp(spark, tables_dir), "label").select(
        "label", "rows", "index")


def binary_feature_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with at most two distinct values and their category order."""
    return feat.binary_features(_resp(spark, tables_dir))


def cardio_covariate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cardiovascular class, how the 19 numeric covariates are filled and their means."""
    extra = tuple((name, FIRST_COVARIATE_FIELD + i) for i, name in enumerate(CARDIO_COVARIATES))
    rows = parse_cardio(read_table(spark, tables_dir, "cardio_lines"), extra=extra)
    return profile.covariate_profile(rows, CARDIO_COVARIATES, "mortalityclass")


def class_counts_minority_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per indexed cardiovascular class and the share of index 1."""
    freq = feat.class_frequencies(_cardio(spark, tables_dir), "mortalityclass")
    agg = freq.agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("index") == 0, F.col("rows"))).alias("index0_rows"),
        F.sum(F.when(F.col("index") == 1, F.col("rows"))).alias("index1_rows"),
        F.sum(F.when(F.col("index") >= 2, F.col("rows"))).alias("other_rows"),
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("rows", "index0_rows", "index1_rows", "other_rows")]
    out = agg.select(*counts)
    return out.withColumn("minority_share", F.try_divide(F.col("index1_rows").cast("double"), F.col("rows")))


def state_profile(resp: DataFrame, cardio: DataFrame) -> DataFrame:
    """Per state, the share of county-years in class 1 of each disease and of both, and their air quality.

    Only county-years found in both files count.  Where one repeats in a file, its last
    line counts.  Both sides are reduced to one row per county-year before they meet.
    """
    last = F.struct("path", "line_no")
    air = F.struct("state", "label", "gooddays", "unhealthydays", "maxAQI")
    left = resp.groupBy("county_id", "year").agg(F.max_by(air, last).alias("r"))
    right = cardio.groupBy("county_id", "year").agg(F.max_by("mortalityclass", last).alias("cardio"))
    share = lambda hit: F.avg(hit.cast("int"))
    ill, heart = F.col("r.label") == 1, F.col("cardio") == 1
    return left.join(right, ["county_id", "year"]).groupBy(F.col("r.state").alias("state")).agg(
        F.count(F.lit(1)).alias("county_years"), F.count_distinct("county_id").alias("counties"),
        share(ill).alias("resp_share"), share(heart).alias("cardio_share"), share(ill & heart).alias("both_share"),
        F.avg("r.gooddays").alias("avggood"), F.avg("r.unhealthydays").alias("avgunhealthy"), F.avg("r.maxAQI").alias("avgmaxaqi"))


def state_disease_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States compared by respiratory and cardiovascular mortality, beside their air quality."""
    resp = parse_labelled(read_table(spark, tables_dir, "resp_lines"), RESP, True, (("state", STATE_FIELD),))
    return state_profile(resp, _cardio(spark, tables_dir, keys=True))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _typed_select(class_field: int, class_col: str) -> str:
    cols = [f"CAST(trim(f[{class_field + 1}], {_WS}) AS DOUBLE) AS {class_col}"]
    cols += [f"CAST(trim(f[{6 + i}], {_WS}) AS DOUBLE) AS {name}" for i, name in enumerate(FEATURES)]
    return ",\n    ".join(cols)


# Parsed respiratory rows, with county_id and year.
RESP_ROWS_SQL = f"""
resp_tok AS (
  SELECT path, line_no, line, string_split(line, chr(9)) AS f FROM resp_lines
),
resp_rows AS (
  SELECT path, line_no,
    {_typed_select(21, "label")},
    CAST(trim(f[1], {_WS}) AS BIGINT) AS county_id,
    CAST(trim(f[4], {_WS}) AS INTEGER) AS year
  FROM resp_tok
  WHERE trim(line, {_WS}) <> '' AND trim(f[1], {_WS}) <> 'county_id'
)"""

# Parsed cardiovascular rows: fields split on commas outside double quotes.
CARDIO_ROWS_SQL = f"""
cardio_tok AS (
  SELECT path, line_no, line,
    list_transform(regexp_extract_all(',' || line, '{CSV_FIELD_PATTERN}', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM cardio_lines
),
cardio_rows AS (
  SELECT path, line_no,
    {_typed_select(41, "mortalityclass")}
  FROM cardio_tok
  WHERE trim(line, {_WS}) <> '' AND trim(f[1], {_WS}) <> 'county_id'
)"""

_FEATURE_LIST = ", ".join(FEATURES)

RESP_TSV_PARSE_SQL = f"""WITH {RESP_ROWS_SQL}
SELECT path, line_no, label, {_FEATURE_LIST} FROM resp_rows"""

CARDIO_CSV_PARSE_SQL = f"""WITH {CARDIO_ROWS_SQL}
SELECT path, line_no, mortalityclass, {_FEATURE_LIST} FROM cardio_rows"""

CLASS_PROFILE_SQL = f"""WITH {RESP_ROWS_SQL}
SELECT label, avg(gooddays) AS avggood, avg(unhealthydays) AS avgunhealthy, avg(maxAQI) AS avgmaxaqi
FROM resp_rows GROUP BY label"""

CARDIO_CLASS_PROFILE_SQL = f"""WITH {CARDIO_ROWS_SQL}
SELECT mortalityclass, avg(gooddays) AS avggood, avg(unhealthydays) AS avgunhealthy,
       avg(maxAQI) AS avgmaxaqi
FROM cardio_rows GROUP BY mortalityclass"""

YEARLY_CLASS_PROFILE_SQL = f"""WITH {RESP_ROWS_SQL}
SELECT year, label, count(*) AS rows, avg(gooddays) AS avggood, avg(unhealthydays) AS avgunhealthy,
       avg(maxAQI) AS avgmaxaqi
FROM resp_rows GROUP BY year, label"""

GOODDAYS_SUMMARY_SQL = f"""WITH {RESP_ROWS_SQL},
s AS (SELECT CAST(count(gooddays) AS DOUBLE) AS c, avg(gooddays) AS m, stddev_samp(gooddays) AS sd,
             min(gooddays) AS lo, max(gooddays) AS hi FROM resp_rows)
SELECT 'count' AS summary, c AS gooddays FROM s UNION ALL
SELECT 'mean', m FROM s UNION ALL
SELECT 'stddev', sd FROM s UNION ALL
SELECT 'min', lo FROM s UNION ALL
SELECT 'max', hi FROM s"""

FEATURE_SUMMARY_SQL = f"""WITH {RESP_ROWS_SQL},
long AS (
  SELECT u.feature, u.position, u.value FROM resp_rows,
  LATERAL (SELECT unnest([{", ".join(f"'{n}'" for n in FEATURES)}]) AS feature,
                  unnest(range(0, {len(FEATURES)})) AS position,
                  unnest([{_FEATURE_LIST}]) AS value) u
)
SELECT feature, CAST(position AS INTEGER) AS position, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max
FROM long GROUP BY feature, position"""

TABLE_PREVIEW_SQL = f"""WITH {RESP_ROWS_SQL}
SELECT path, line_no, label, {_FEATURE_LIST} FROM resp_rows ORDER BY path, line_no LIMIT 20"""

COUNTY_YEAR_REPEATS_SQL = f"""WITH {RESP_ROWS_SQL}
SELECT county_id, year, count(*) AS lines,
       count(DISTINCT ({", ".join(["label"] + list(FEATURES))})) AS versions,
       min(path || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS _first
FROM resp_rows GROUP BY county_id, year HAVING count(*) >= 2"""
COUNTY_YEAR_REPEATS_SQL = f"""SELECT county_id, year, lines, versions,
       split_part(_first, chr(1), 1) AS first_path,
       CAST(split_part(_first, chr(1), 2) AS BIGINT) AS first_line_no
FROM ({COUNTY_YEAR_REPEATS_SQL})"""

FEATURE_VECTOR_ASSEMBLY_SQL = f"""WITH {RESP_ROWS_SQL}
SELECT path, line_no, label, [{_FEATURE_LIST}] AS features FROM resp_rows"""

LABEL_FREQUENCY_INDEX_SQL = f"""WITH {RESP_ROWS_SQL},
c AS (SELECT label, count(*) AS rows FROM resp_rows GROUP BY label)
SELECT label, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS index
FROM c"""

BINARY_FEATURE_DETECTION_SQL = f"""WITH {RESP_ROWS_SQL},
long AS (
  SELECT u.position, u.value FROM resp_rows,
  LATERAL (SELECT unnest(range(0, {len(FEATURES)})) AS position, unnest([{_FEATURE_LIST}]) AS value) u
),
d AS (SELECT position, count(DISTINCT value) AS n, min(value) AS lo, max(value) AS hi
      FROM long GROUP BY position),
names AS (SELECT unnest([{", ".join(f"'{n}'" for n in FEATURES)}]) AS feature,
                 unnest(range(0, {len(FEATURES)})) AS position)
SELECT feature, CAST(names.position AS INTEGER) AS position, coalesce(n, 0) AS distinct_values,
       coalesce(n, 0) <= 2 AS is_categorical,
       CASE WHEN coalesce(n, 0) > 2 THEN NULL
            WHEN coalesce(n, 0) = 0 THEN CAST([] AS DOUBLE[])
            WHEN n = 1 THEN [lo]
            WHEN hi = 0 THEN [hi, lo]
            ELSE [lo, hi] END AS categories
FROM names LEFT JOIN d ON names.position = d.position"""

CLASS_COUNTS_MINORITY_SHARE_SQL = f"""WITH {CARDIO_ROWS_SQL},
c AS (SELECT mortalityclass, count(*) AS rows FROM cardio_rows GROUP BY mortalityclass),
i AS (SELECT rows, row_number() OVER (ORDER BY rows DESC, CAST(mortalityclass AS VARCHAR)) - 1 AS idx
      FROM c)
SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(rows) FILTER (WHERE idx = 0), 0) AS BIGINT) AS index0_rows,
       CAST(coalesce(sum(rows) FILTER (WHERE idx = 1), 0) AS BIGINT) AS index1_rows,
       CAST(coalesce(sum(rows) FILTER (WHERE idx >= 2), 0) AS BIGINT) AS other_rows,
       CAST(coalesce(sum(rows) FILTER (WHERE idx = 1), 0) AS DOUBLE) / nullif(sum(rows), 0) AS minority_share
FROM i"""

_DECIMAL_RE2 = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

LABELLED_LINE_VALIDATION_SQL = f"""WITH {RESP_ROWS_SQL}, {CARDIO_ROWS_SQL},
t AS (
  SELECT 'resp' AS source, path, line_no, line, f, 22 AS need, 21 AS cls FROM resp_tok
  UNION ALL
  SELECT 'cardio', path, line_no, line, f, 42, 41 FROM cardio_tok
),
k AS (
  SELECT *, trim(line, {_WS}) = '' AS blank,
         coalesce(trim(f[1], {_WS}) = 'county_id', false) AS header, len(f) < need AS short
  FROM t
)
SELECT source, path, line_no, 'blank' AS problem, CAST(NULL AS INTEGER) AS field FROM k WHERE blank
UNION ALL
SELECT source, path, line_no, 'header', NULL FROM k WHERE NOT blank AND header
UNION ALL
SELECT source, path, line_no, 'short', NULL FROM k WHERE NOT blank AND NOT header AND short
UNION ALL
SELECT source, path, line_no, 'not_number', CAST(pos AS INTEGER)
FROM (SELECT *, unnest(list_concat(range(5, 20), [cls])) AS pos FROM k
      WHERE NOT blank AND NOT header AND NOT short)
WHERE NOT regexp_full_match(trim(f[pos + 1], {_WS}), '{_DECIMAL_RE2}')"""

CARDIO_COVARIATE_PROFILE_SQL = f"""WITH {CARDIO_ROWS_SQL},
kept AS (
  SELECT t.f, r.mortalityclass FROM cardio_tok t JOIN cardio_rows r ON t.path = r.path AND t.line_no = r.line_no
),
long AS (
  SELECT mortalityclass, u.covariate, u.position, trim(f[{FIRST_COVARIATE_FIELD + 1} + u.position], {_WS}) AS text
  FROM kept, LATERAL (SELECT unnest([{", ".join(f"'{c}'" for c in CARDIO_COVARIATES)}]) AS covariate,
                             unnest(range(0, {len(CARDIO_COVARIATES)})) AS position) u
),
v AS (
  SELECT *, CASE WHEN regexp_full_match(text, '{_DECIMAL_RE2}') THEN CAST(text AS DOUBLE) END AS value FROM long
)
SELECT mortalityclass, covariate, CAST(position AS INTEGER) AS position, count(value) AS present,
       count_if(text IS NULL OR text IN ('', 'NA')) AS missing,
       count_if(NOT (text IS NULL OR text IN ('', 'NA')) AND value IS NULL) AS invalid,
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM v GROUP BY mortalityclass, covariate, position"""

STATE_DISEASE_PROFILE_SQL = f"""WITH {RESP_ROWS_SQL}, {CARDIO_ROWS_SQL},
r AS (
  SELECT county_id, year, trim(f[2], {_WS}) AS state, label, gooddays, unhealthydays, maxAQI
  FROM resp_rows JOIN resp_tok USING (path, line_no)
  QUALIFY row_number() OVER (PARTITION BY county_id, year ORDER BY path DESC, line_no DESC) = 1
),
h AS (
  SELECT CAST(trim(f[1], {_WS}) AS BIGINT) AS county_id, CAST(trim(f[4], {_WS}) AS INTEGER) AS year, mortalityclass
  FROM cardio_rows JOIN cardio_tok USING (path, line_no)
  QUALIFY row_number() OVER (PARTITION BY CAST(trim(f[1], {_WS}) AS BIGINT), CAST(trim(f[4], {_WS}) AS INTEGER)
                             ORDER BY path DESC, line_no DESC) = 1
)
SELECT state, count(*) AS county_years, count(DISTINCT county_id) AS counties,
       avg(CAST(label = 1 AS INTEGER)) AS resp_share, avg(CAST(mortalityclass = 1 AS INTEGER)) AS cardio_share,
       avg(CAST(label = 1 AND mortalityclass = 1 AS INTEGER)) AS both_share,
       avg(gooddays) AS avggood, avg(unhealthydays) AS avgunhealthy, avg(maxAQI) AS avgmaxaqi
FROM r JOIN h USING (county_id, year) GROUP BY state"""
