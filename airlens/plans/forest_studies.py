"""Forests that answer questions about the two forest jobs.

Do two-valued measures work as categories?  Does air quality say anything that a
county's age, smoking or income does not?  Do past years matter more than the
present one?  And how often is a county-year with a given score really in the rarer
class?  All of them use the rows, splits and settings of the two jobs.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.functions.parsing import decimal_or_null
from airlens.layouts import (
    CARDIO_COVARIATES, CARDIO_PRESET, CARDIO_TRAIN_FRACTION, FEATURES, FIRST_COVARIATE_FIELD, MORTALITY_PRESET,
    MORTALITY_TRAIN_FRACTION, SPLIT_SEED, ForestPreset,
)
from airlens.operators import features as feat
from airlens.operators import forest, metrics, sampling
from airlens.operators.nested_forests import score_counts
from airlens.operators.parallel import run_all
from airlens.plans.forest_jobs import held_out_metrics
from airlens.plans.labelled_reports import _cardio, _resp
from airlens.session import new_output_folder, read_table
from airlens.sources.labelled import parse_cardio
from airlens.sources.writers import write_line_list

#: A median's rank may be off by one part in so many rows.
MEDIAN_ACCURACY = 100_000
#: Forests that score each other's training rows for calibration, and decimal places that these scores are counted by.
CALIBRATION_FOLDS, CALIBRATION_DIGITS = 5, 4


def score_of_one() -> Column:
    """The forest's probability of index 1; a forest that never saw that class gives 0."""
    return F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))


# ---------------------------------------------------------------------------
# Two-valued features as categories.

def categorical_forest(spark: SparkSession, rows: DataFrame, out_dir: str, preset: ForestPreset = CARDIO_PRESET,
                       seed: int = SPLIT_SEED) -> DataFrame:
    """The rebalanced cardiovascular forest with two-valued features learned as categories.

    Returns feature, position, is_categorical, categories (original values in code
    order), importance and rank.  Writes the AUC on the untouched test rows to
    ``out_dir``/report.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data = forest.prepare(rows, "mortalityclass", CARDIO_TRAIN_FRACTION, seed)
        recode = forest.categorical_indexer().fit(data.train.unionByName(data.test))
        model = forest.fit_rebalanced(recode.transform(data.train), preset, data.partitions, seed, forest.INDEXED_FEATURES_COL)
        auc = held_out_metrics(forest.score(model, recode.transform(data.test)))["auc_roc"]
    finally:
        rows.unpersist()
    write_line_list(spark, [f"auc_roc: {auc}"], f"{out_dir}/report")
    codes = {int(i): sorted(values, key=values.get) for i, values in recode.categoryMaps.items()}
    weight = model.featureImportances.toArray().tolist()
    ranked = sorted(range(len(FEATURES)), key=lambda i: (-weight[i], i))
    return spark.createDataFrame(
        [(FEATURES[i], i, i in codes, [float(v) for v in codes[i]] if i in codes else None, weight[i], rank)
         for rank, i in enumerate(ranked, 1)],
        "feature string, position int, is_categorical boolean, categories array<double>, importance double, rank int")


def cardio_categorical_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind and importance of each feature when two-valued ones are learned as categories."""
    return categorical_forest(spark, _cardio(spark, tables_dir, keys=True), new_output_folder(spark, "categorical-forest"))


# ---------------------------------------------------------------------------
# Forests on the same rows with other inputs.

def compare_inputs(train: DataFrame, test: DataFrame, inputs: dict[str, tuple[str, ...]], preset: ForestPreset, partitions: int,
                   rebalanced: bool, seed: int = SPLIT_SEED) -> dict[str, float | None]:
    """Held-out AUC of one forest for each named set of input columns, all trained and tested on the same rows.

    None unless the training and the test rows each hold both classes.
    """
    spark, classes = train.sparkSession, F.count_distinct(forest.LABEL)
    if min(train.agg(classes).first()[0], test.agg(classes).first()[0]) < 2:
        return dict.fromkeys(inputs)
    folder = new_output_folder(spark, "inputs")

    def fit_and_score(place: int, columns: tuple[str, ...]) -> None:
        vectors = VectorAssembler(inputCols=list(columns), outputCol=forest.FEATURES_COL)
        rows = vectors.transform(train).select("path", "line_no", forest.LABEL, forest.FEATURES_COL)
        model = forest.fit_rebalanced(rows, preset, partitions, seed) if rebalanced else forest.fit(rows, preset, partitions)
        score_counts(model.transform(vectors.transform(test)), F.array(score_of_one()), forest.LABEL).write.parquet(f"{folder}/place={place}")

    run_all(spark, [partial(fit_and_score, i, columns) for i, columns in enumerate(inputs.values())], len(inputs))
    cells = spark.read.parquet(folder).select(F.col("place").cast("long").alias("run_id"), "label", "score", F.lit(2).alias("n_prob"), "n")
    aucs = {r["run_id"]: r["auc_roc"] for r in metrics.auc_from_cells(cells).collect()}
    return {name: aucs[i] for i, name in enumerate(inputs)}


def confounder_forests(lines: DataFrame, preset: ForestPreset = CARDIO_PRESET, seed: int = SPLIT_SEED) -> DataFrame:
    """AUC of cardiovascular forests on air quality, on the file's other covariates, and on both.

    A covariate that is missing or not a number takes the median of the training rows,
    or 0 if none of them has a value.
    """
    extra = tuple((name, FIRST_COVARIATE_FIELD + i) for i, name in enumerate(CARDIO_COVARIATES))
    parsed = parse_cardio(lines, keys=True, extra=extra)
    rows = parsed.select("path", "line_no", "county_id", "year", "mortalityclass", *FEATURES,
                         *(decimal_or_null(F.col(c)).alias(c) for c in CARDIO_COVARIATES)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mapping = feat.class_index_map(rows, "mortalityclass")
        feat.require_two_classes(mapping, "mortalityclass")
        indexed = rows.withColumn(forest.LABEL, feat.index_expr("mortalityclass", mapping))
        train, test = sampling.train_test(indexed, CARDIO_TRAIN_FRACTION, seed)
        medians = train.agg(*(F.percentile_approx(c, 0.5, MEDIAN_ACCURACY).alias(c) for c in CARDIO_COVARIATES)).first().asDict()
        gaps = sum((F.col(c).isNull().cast("long") for c in CARDIO_COVARIATES), F.lit(0))
        filled = rows.agg(F.sum(gaps)).first()[0]
        fill = {c: 0.0 if m is None else m for c, m in medians.items()}
        inputs = {"air": FEATURES, "covariates": CARDIO_COVARIATES, "both": FEATURES + CARDIO_COVARIATES}
        data = forest.TrainingData(train.fillna(fill), test.fillna(fill), mapping, "mortalityclass")
        aucs = compare_inputs(data.train, data.test, inputs, preset, data.partitions, True, seed)
        test_rows, ones = test.agg(F.count(F.lit(1)), F.count_if(F.col(forest.LABEL) == 1)).first()
    finally:
        rows.unpersist()
    train_rows = sum(n for _, _, n in mapping) - test_rows
    return lines.sparkSession.createDataFrame(
        [(name, len(columns), 0 if name == "air" else filled, train_rows, test_rows, ones, aucs[name]) for name, columns in inputs.items()],
        "feature_set string, features int, filled_values long, train_rows long, test_rows long, test_index1 long, auc_roc double")


def cardio_confounder_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether air quality predicts cardiovascular mortality beyond what the other covariates tell."""
    return confounder_forests(read_table(spark, tables_dir, "cardio_lines"))


def with_history(rows: DataFrame) -> DataFrame:
    """Rows of counties with earlier years, with each feature's mean over these as ``past_<feature>``.

    Of a repeated county-year the last line counts.  A window holds the years of one
    county, one row each.
    """
    others = [c for c in rows.columns if c not in ("county_id", "year", "path", "line_no")]
    last = rows.groupBy("county_id", "year").agg(F.max(F.struct("path", "line_no", *others)).alias("last")).select("county_id", "year", "last.*")
    earlier = Window.partitionBy("county_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return last.select("*", *(F.avg(c).over(earlier).alias(f"past_{c}") for c in FEATURES)).where(F.col(f"past_{FEATURES[0]}").isNotNull())


def history_forests(rows: DataFrame, preset: ForestPreset = MORTALITY_PRESET, seed: int = SPLIT_SEED) -> DataFrame:
    """AUC of respiratory forests on the same year's air, on the mean of all earlier years, and on both.

    Counties, not county-years, are split into training and test rows.
    """
    spark = rows.sparkSession
    mapping = feat.class_index_map(rows, "label")
    feat.require_two_classes(mapping, "label")
    known = with_history(rows.withColumn(forest.LABEL, feat.index_expr("label", mapping))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = sampling.train_test(known, MORTALITY_TRAIN_FRACTION, seed, keys=("county_id",))
        past = tuple(f"past_{c}" for c in FEATURES)
        inputs = {"current": FEATURES, "history": past, "both": FEATURES + past}
        aucs = compare_inputs(train, test, inputs, preset, forest.TrainingData(train, test, mapping, "label").partitions, False, seed)
        size = F.count_distinct("county_id"), F.count(F.lit(1)), F.count_if(F.col(forest.LABEL) == 1)
        (train_counties, train_rows, _), (test_counties, test_rows, ones) = train.agg(*size).first(), test.agg(*size).first()
    finally:
        known.unpersist()
    return spark.createDataFrame(
        [(name, len(columns), train_counties, test_counties, train_rows, test_rows, ones, aucs[name]) for name, columns in inputs.items()],
        "feature_set string, features int, train_counties long, test_counties long, train_rows long, test_rows long, test_index1 long, auc_roc double")


def exposure_history_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a county's past air predicts respiratory mortality better than the same year's."""
    return history_forests(_resp(spark, tables_dir, keys=True))


# ---------------------------------------------------------------------------
# Scores as probabilities.

def calibrated_risk(rows: DataFrame, preset: ForestPreset = CARDIO_PRESET, seed: int = SPLIT_SEED, parallelism: int = 6) -> DataFrame:
    """Test rows with the rebalanced forest's score and the share of rows with such a score that are in class 1.

    Every training row is scored by a forest that saw no row of its county-year.  An
    isotonic regression of the class on these scores, over the rows as they were before
    rebalancing, turns scores into shares: equal scores get equal shares and a higher
    score never a lower one.
    """
    spark = rows.sparkSession
    folder = new_output_folder(spark, "calibration")
    # Counting the classes, training and the test rows' scores all read the parsed rows, so they are parsed once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train = None
    try:
        data = forest.prepare(rows, "mortalityclass", CARDIO_TRAIN_FRACTION, seed)
        train = sampling.assign_folds(data.train, CALIBRATION_FOLDS, seed).persist(StorageLevel.MEMORY_AND_DISK)

        def score_fold(fold: int) -> None:
            model = forest.fit_rebalanced(train.where(F.col("fold") != fold), preset, data.partitions_beside(parallelism), seed)
            score_counts(model.transform(train.where(F.col("fold") == fold)), F.array(score_of_one()), forest.LABEL).write.parquet(
                f"{folder}/counts/fold={fold}")

        def score_test() -> None:
            model = forest.fit_rebalanced(train, preset, data.partitions, seed)
            model.transform(data.test).select(
                "path", "line_no", F.col(forest.LABEL).alias("label"), F.round(score_of_one(), 12).alias("score")).write.parquet(f"{folder}/test")

        run_all(spark, [score_test, *(partial(score_fold, fold) for fold in range(CALIBRATION_FOLDS))], parallelism)
    finally:
        if train is not None:
            train.unpersist()
        rows.unpersist()
    shares = spark.read.parquet(f"{folder}/counts").groupBy(F.round("score", CALIBRATION_DIGITS).alias("score")).agg(
        (F.sum(F.col("label") * F.col("n")) / F.sum("n")).alias("share"), F.sum("n").cast("double").alias("n"))
    curve = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="calibrated").fit(shares)
    return curve.transform(spark.read.parquet(f"{folder}/test"))


def calibrated_cardio_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardiovascular test rows with scores that match observed frequencies."""
    return calibrated_risk(_cardio(spark, tables_dir, keys=True))
