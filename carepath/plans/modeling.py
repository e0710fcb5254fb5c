"""Model jobs: the shipped continued-boosting trainer and scorer, evaluations, selection and tuning.

Boosted models train with the shipped trainer's budget, the defaults of ``BoostSettings``: up to 500
rounds a fit or step, stopping after 100 without a better held-out ROC AUC, and trees up to 15 deep.
Over many rows, each round takes at least one Spark job. A single fit takes minutes; the trainer that goes on through
every window makes at least 100 rounds for each window and fold, so pass smaller ``settings`` for a trial.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from statistics import median

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.models.boosting import BoostSettings, Booster, class_weight, feature_importance, node_table
from carepath.models.forest import impurity_decrease
from carepath.models.prepare import InputState, align_columns, assemble, fit_inputs, one_column_per_code
from carepath.models.search import draw_candidates, leaderboard, run_trials
from carepath.operators import metrics
from carepath.operators.vocabulary import allow_list_dict, parse_allow_list
from carepath.plans import cohorts
from carepath.plans import features as fp
from carepath.session import checkpoint_ready, path_exists, run_path, work_path
from carepath.sources.sinks import CSV, write_matrix, write_predictions

SHIPPED = BoostSettings()
FOREST_TREES = 500
FOREST_DEPTH = 30
TOP_FEATURES = 210
KEEP_IMPORTANCE = 0.001
SELECTED_FEATURES = 200
STEP_SCHEMA = "window_id int, fold int, rows bigint, positives bigint, train_auc double, valid_auc double, rounds int"


# ---------------------------------------------------------------- training rows


def labelled_rows(matrix: DataFrame, state: InputState, weight: float, keep: list[str]) -> DataFrame:
    """A labelled matrix as model rows: vector, label, class weight and a zero margin, with the ``keep`` columns."""
    rows = assemble(matrix, state, keep=[*keep, "death_in_next_window"])
    label = F.col("death_in_next_window").cast("double")
    return (rows.withColumn("label", label)
            .withColumn("weight", F.when(label == 1.0, F.lit(weight)).otherwise(F.lit(1.0)))
            .withColumn("margin", F.lit(0.0)))


def training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, InputState, float]:
    """The windowed training matrix as model rows with folds, class weights and a zero margin."""
    # The matrix is written once; folds, encoders and fits all read the stored rows.
    matrix = fp.windowed_training_features(spark, data_dir)
    folds = cohorts.stratified_folds(matrix.select("person_id", "window_id", "death_in_next_window"),
                                     "death_in_next_window", ["window_id"])
    matrix = matrix.join(folds.select("person_id", "window_id", "fold"), ["person_id", "window_id"])
    state = fit_inputs(matrix)
    bal = matrix.agg(F.count(F.lit(1)).alias("n"), F.sum("death_in_next_window").alias("p")).first()
    weight = class_weight(bal["n"], bal["p"] or 0)
    return labelled_rows(matrix, state, weight, ["person_id", "window_id", "fold"]), state, weight


# ---------------------------------------------------------------- shipped trainer and scorer


def _stored_start(spark: SparkSession, data_dir: str, settings: BoostSettings, progress: str) -> tuple[DataFrame, Booster]:
    """The training rows and the empty model of a run, written to its folder when that has none yet."""
    if not path_exists(spark, f"{progress}/start/meta/_SUCCESS"):
        rows, state, _ = training_rows(spark, data_dir)
        rows.drop("margin").write.mode("overwrite").parquet(f"{progress}/rows")
        Booster(settings, state=state).save(f"{progress}/start")
    start = Booster.load(f"{progress}/start")
    if start.settings != settings:
        raise ValueError(f"{progress} belongs to a run with other settings: {start.settings}")
    return spark.read.parquet(f"{progress}/rows"), start


def train_model(spark: SparkSession, data_dir: str, settings: BoostSettings = SHIPPED,
                model_path: str | None = None, progress: str | None = None) -> tuple[DataFrame, Booster, str]:
    """Grow one booster through every window (ascending) and fold 0, 1, 2, then save it.

    Per step the model grows on the two other folds of the window while watching fold f, with
    early stopping on fold f's ROC AUC. Windows without positives are tolerated (AUC is null).

    The folder ``progress`` keeps the training rows and the model after every window. A run that
    was stopped goes on behind its last finished window when it is started with the same folder,
    and ends with the model that it would have had. Without a folder, each run has a new one.
    """
    progress = progress or run_path(spark, "training_progress", data_dir)
    rows, booster = _stored_start(spark, data_dir, settings, progress)
    windows = [r[0] for r in rows.select("window_id").distinct().orderBy("window_id").collect()]
    finished = [w for w in windows if path_exists(spark, f"{progress}/window-{w}/model/meta/_SUCCESS")]
    if finished:
        booster = Booster.load(f"{progress}/window-{finished[-1]}/model")
    for w in windows[len(finished):]:
        # Only the window's rows take part: scored once by the model so far, then grown on.
        cur = booster.add_margin(rows.where(F.col("window_id") == F.lit(w)))
        steps = []
        for f in range(3):
            result, cur = booster.grow(cur, F.col("fold") != F.lit(f), F.col("fold") == F.lit(f))
            steps.append((w, f, result.valid_rows, result.valid_positives, result.train_auc, result.valid_auc, len(booster.trees)))
        spark.createDataFrame(steps, STEP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{progress}/window-{w}/steps")
        # The model is written last: with it, the window counts as finished.
        booster.save(f"{progress}/window-{w}/model")
    path = model_path or work_path(spark, "train_mortality_model", data_dir, "model")
    booster.save(path)
    steps = [f"{progress}/window-{w}/steps" for w in windows]
    log = spark.read.schema(STEP_SCHEMA).parquet(*steps) if steps else spark.createDataFrame([], STEP_SCHEMA)
    last = log.orderBy(F.col("window_id").desc(), F.col("fold").desc()).first()
    print(f"final train AUC {last.train_auc} valid AUC {last.valid_auc} after {len(booster.trees)} trees" if last else "no rows")
    return log, booster, path


def train_mortality_model(spark: SparkSession, data_dir: str, settings: BoostSettings = SHIPPED) -> DataFrame:
    """The shipped training job: one class-weighted booster continued through every window and fold."""
    return train_model(spark, data_dir, settings)[0]


def trained_model(spark: SparkSession, data_dir: str) -> tuple[Booster, str]:
    """The saved model of the training job over ``data_dir``, training it first when none is saved."""
    path = work_path(spark, "train_mortality_model", data_dir, "model")
    if path_exists(spark, f"{path}/meta/_SUCCESS"):
        return Booster.load(path), path
    _, booster, path = train_model(spark, data_dir)
    return booster, path


def aligned_scoring_features(spark: SparkSession, train_dir: str, score_dir: str, path: str | None = None) -> DataFrame:
    """The scoring matrix of one folder in the columns of another folder's training matrix.

    The layout is learned from the training folder alone. The matrix is also written with a header and
    one column per training column; the returned rows hold the code columns as one array.
    """
    state = fit_inputs(fp.windowed_features(fp.FeatureInputs(spark, train_dir)))
    run = run_path(spark, "aligned_scoring_features", score_dir)
    align_columns(fp.scoring_features(spark, score_dir), state).drop("window_id").write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    write_matrix(one_column_per_code(rows, state), path or f"{run}/matrix")
    return rows


def score_rows(booster: Booster, scoring_matrix: DataFrame) -> DataFrame:
    """Apply a saved model to scoring features with its training state; nothing is refitted."""
    rows = assemble(scoring_matrix, booster.state, keep=["person_id"])
    return booster.predict(rows).select("person_id", "score")


def score_patients(spark: SparkSession, data_dir: str, model_path: str | None = None, path: str | None = None) -> DataFrame:
    """The shipped scoring job: one death-risk score per person with a visit, from the saved model.

    The scores are written as person_id,score with a header, replacing earlier ones, and returned as stored.
    """
    booster = Booster.load(model_path) if model_path else trained_model(spark, data_dir)[0]
    path = path or run_path(spark, "score_patients", data_dir)
    write_predictions(score_rows(booster, fp.scoring_features(spark, data_dir)), path)
    return spark.read.options(**CSV).schema("person_id long, score double").csv(path)


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained model, load it back, and score the scoring rows with both copies."""
    booster, _ = trained_model(spark, data_dir)
    copy_path = work_path(spark, "model_save_reload", data_dir, "model")
    booster.save(copy_path)
    reloaded = Booster.load(copy_path)
    scoring = fp.scoring_features(spark, data_dir)
    a = score_rows(booster, scoring).withColumnRenamed("score", "score_saved")
    b = score_rows(reloaded, scoring).withColumnRenamed("score", "score_reloaded")
    return a.join(b, "person_id")


def tree_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the trained model's trees."""
    booster, path = trained_model(spark, data_dir)
    return node_table(spark, path, booster)


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split count, gain and cover per feature of the trained model."""
    return feature_importance(tree_split_table(spark, data_dir))


def learning_curve_by_window(spark: SparkSession, data_dir: str, settings: BoostSettings = SHIPPED) -> DataFrame:
    """Mean validation AUC per window of the continued model, against cumulative training rows."""
    log = train_mortality_model(spark, data_dir, settings)
    per = log.groupBy("window_id").agg(F.sum("rows").alias("_rows"), F.avg("valid_auc").alias("mean_valid_auc"))
    # One row per window: a handful of rows, so a running sum over all of them is tiny.
    w = Window.orderBy("window_id").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("window_id", F.sum("_rows").over(w).cast("long").alias("cumulative_rows"), "mean_valid_auc")


# ---------------------------------------------------------------- evaluations


def cross_validate(rows: DataFrame, settings: BoostSettings = SHIPPED) -> tuple[DataFrame, list[Booster]]:
    """Fresh booster per fold (fit on the other folds, early stopping on it); out-of-fold scores."""
    base = rows.checkpoint()

    def fit(fold: int) -> Booster:
        booster = Booster(settings)
        booster.grow(base, F.col("fold") != F.lit(fold), F.col("fold") == F.lit(fold))
        return booster

    # Folds are independent fits of many small jobs, so they run side by side.
    with ThreadPoolExecutor(3) as side_by_side:
        models = list(side_by_side.map(inheritable_thread_target(rows.sparkSession)(fit), range(3)))
    scored = [m.predict(base.where(F.col("fold") == F.lit(f)).drop("margin")) for f, m in enumerate(models)]
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return out, models


def cross_validated_evaluation(spark: SparkSession, data_dir: str, settings: BoostSettings = SHIPPED) -> DataFrame:
    """Three independent fold fits on the windowed training matrix; every row scored out of fold."""
    rows, _, _ = training_rows(spark, data_dir)
    scored, _ = cross_validate(rows, settings)
    return scored.select("person_id", "window_id", "fold", F.col("label").cast("int").alias("death_in_next_window"),
                         "score")


def evaluation_history(spark: SparkSession, data_dir: str, settings: BoostSettings = SHIPPED) -> DataFrame:
    """auc, aucpr, error and logloss per fold, split and round of the cross-validated fits."""
    rows, _, _ = training_rows(spark, data_dir)
    base = rows.checkpoint()
    _, models = cross_validate(base, settings)
    parts = []
    for f, booster in enumerate(models):
        staged = booster.add_staged_margins(base.select("fold", "label", "features"))
        long = staged.select(F.when(F.col("fold") == f, F.lit("valid")).otherwise(F.lit("train")).alias("split"), "label",
                             F.posexplode("margins").alias("at", "m"))
        long = long.select("split", "label", (F.col("at") + 1).alias("round"),
                           (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("m")))).alias("score")).checkpoint()
        by = ["split", "round"]
        auc = metrics.roc_auc(long, by=by).select(*by, F.lit("auc").alias("metric"), F.col("roc_auc").alias("value"))
        ap = metrics.average_precision(long, by=by).select(*by, F.lit("aucpr").alias("metric"),
                                                           F.col("average_precision").alias("value"))
        el = metrics.error_and_log_loss(long, by=by)
        err = el.select(*by, F.lit("error").alias("metric"), F.col("error").alias("value"))
        ll = el.select(*by, F.lit("logloss").alias("metric"), F.col("log_loss").alias("value"))
        parts.append(auc.unionByName(ap).unionByName(err).unionByName(ll).withColumn("fold", F.lit(f)))
    hist = parts[0]
    for p in parts[1:]:
        hist = hist.unionByName(p)
    valid_auc = hist.where((F.col("split") == "valid") & (F.col("metric") == "auc"))
    w = Window.partitionBy("fold").orderBy(F.col("value").desc_nulls_last(), "round")
    best = valid_auc.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("fold", F.col("round").alias("_best"))
    return (hist.join(best, "fold", "left")
            .select(F.col("fold").cast("int"), "split", "metric", F.col("round").cast("int"), F.col("value").cast("double"),
                    (F.col("round") == F.col("_best")).alias("is_best")))


def boosted_trees_holdout(spark: SparkSession, data_dir: str, settings: BoostSettings = SHIPPED) -> DataFrame:
    """Class-weighted boosting on the lookback features, early stopping on a stratified holdout."""
    matrix = fp.lookback_features(spark, data_dir)
    split = cohorts.stratified_split(matrix.select("person_id", "death_in_next_window"), "death_in_next_window")
    matrix = matrix.join(split.select("person_id", "split"), "person_id")
    state = fit_inputs(matrix)
    bal = matrix.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n"),
                                                      F.sum("death_in_next_window").alias("p")).first()
    rows = labelled_rows(matrix, state, class_weight(bal["n"], bal["p"] or 0), ["person_id", "split"]).checkpoint()
    booster = Booster(settings, state=state)
    booster.grow(rows, F.col("split") == "train", F.col("split") == "test")
    scored = booster.predict(rows.where(F.col("split") == "test").drop("margin")).checkpoint()
    print(f"test ROC AUC {metrics.roc_auc(scored, 'score', 'label').first()['roc_auc']} after {booster.best_round} trees")
    return scored.select("person_id", F.col("label").cast("int").alias("death_in_next_window"), "score")


def baseline_logistic_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """L2 logistic regression of death on scaled age, gender and race, strength chosen by 3-fold CV.

    Persons who are alike in everything that the model sees are one row with their number as its weight,
    so the many fits cost what differs, not what there is.
    """
    checkpoint_ready(spark)
    data = cohorts.baseline_cohort_features(spark, data_dir).checkpoint()
    terms = ["scaled_age", "gender_8532", "race_8516", "race_8515", "race_8527", "race_8557", "race_8657"]
    split = cohorts.stratified_split(data, "death")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    train = cohorts.stratified_folds(train, "death", k=3)
    vec = VectorAssembler(inputCols=terms, outputCol="features")
    alike = train.groupBy("fold", "death", *terms).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    train_v = vec.transform(alike).select("fold", "features", F.col("death").cast("double").alias("label"), "weight").checkpoint()
    n = max(1, train_v.agg(F.sum("weight")).first()[0] or 0)
    # Inverse strengths C of the source search, as Spark penalties 1 / (C * rows).
    grid_c = [10.0 ** k for k in range(-4, 5)]
    lr = LogisticRegression(elasticNetParam=0.0, tol=1e-4, maxIter=100, standardization=False, weightCol="weight")
    grid = ParamGridBuilder().addGrid(lr.regParam, [1.0 / (c * n) for c in grid_c]).build()
    # Grid points of one fold are independent fits, so a few of them run as concurrent Spark jobs.
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(weightCol="weight"),
                        foldCol="fold", seed=42, parallelism=4)
    model = cv.fit(train_v).bestModel
    path = model_path or work_path(spark, "baseline_logistic_model", data_dir, "model")
    model.write().overwrite().save(path)
    scored = model.transform(vec.transform(test)).select(
        F.col("death").alias("label"), vector_to_array("probability")[1].alias("score")).checkpoint()
    auc = metrics.roc_auc(scored).first()["roc_auc"]
    ap = metrics.average_precision(scored).first()["average_precision"]
    coef = list(model.coefficients.toArray())
    rows = [(t, float(c), auc, ap) for t, c in zip(terms, coef)] + [("intercept", float(model.intercept), auc, ap)]
    return spark.createDataFrame(rows, "term string, coefficient double, test_roc_auc double, test_average_precision double")


# ---------------------------------------------------------------- selection and tuning


def forest_importance(matrix: DataFrame, state: InputState, bootstrap: bool, trees: int = FOREST_TREES) -> DataFrame:
    """Importance of every model input for ``death_in_next_window``, from a random forest; without ``bootstrap``,
    only the features drawn per split are random."""
    rows = assemble(matrix, state, keep=["death_in_next_window"]).withColumn(
        "label", F.col("death_in_next_window").cast("double"))
    # The vector has a place for a stand-in code when there are no codes, hence no strict zip.
    found = zip(state.feature_columns, impurity_decrease(rows, trees, FOREST_DEPTH, bootstrap))
    return matrix.sparkSession.createDataFrame([(n, float(v)) for n, v in found], "feature string, importance double")


def ranked(importance: DataFrame) -> DataFrame:
    # One row per model input column: a bounded table, ranked in one window.
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return importance.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = fp.case_control_features(spark, data_dir)
    imp = forest_importance(matrix, fit_inputs(matrix), bootstrap=False)
    kept = imp.where(F.col("importance") > F.lit(KEEP_IMPORTANCE)).withColumn(
        "feature", F.regexp_replace("feature", "id_list_", ""))
    return ranked(kept).select("feature", "importance", "rank")


def feature_selection_by_importance(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rank code and scalar features by randomised-tree importance; export the kept names as a list."""
    kept = feature_selection(spark, data_dir).checkpoint()
    path = out_path or work_path(spark, "feature_selection_by_importance", data_dir, "features.txt")
    kept.orderBy("rank").select("feature").coalesce(1).write.mode("overwrite").text(path)
    return kept


def most_important(importance: DataFrame, most: int = SELECTED_FEATURES) -> list[str]:
    """The features with at least the median importance, at most ``most`` of them, the most important first."""
    found = ranked(importance).orderBy("rank").collect()
    middle = median(r.importance for r in found) if found else 0.0
    return [r.feature for r in found if r.importance >= middle][:most]


def selected_features(matrix: DataFrame, state: InputState, names: list[str]) -> DataFrame:
    """The prepared values of some model inputs, one column each, with the person and the label."""
    place = {name: i for i, name in enumerate(state.vocabulary)}
    values = [(F.col("code_indicators")[place[n]] if n in place else F.col(n)).cast("double").alias(n) for n in names]
    return align_columns(matrix, state).select("person_id", "death_in_next_window", *values)


def selected_feature_matrix(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The case-control matrix reduced to its most important features, so that models train in reasonable time.

    It is written with a header and one column per feature; the returned rows hold them as one map.
    """
    matrix = fp.case_control_features(spark, data_dir)
    state = fit_inputs(matrix)
    names = most_important(forest_importance(matrix, state, bootstrap=False))
    run = run_path(spark, "selected_feature_matrix", data_dir)
    selected_features(matrix, state, names).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    write_matrix(rows, path or f"{run}/matrix")
    features = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n) for n in names]))
    return rows.select("person_id", "death_in_next_window", features.cast("map<string,double>").alias("features"))


def compare_feature_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features in one top-210 list but not the other: randomised trees against a bootstrap forest."""
    matrix = fp.case_control_features(spark, data_dir)
    state = fit_inputs(matrix)
    et, rf = (forest_importance(matrix, state, bootstrap) for bootstrap in (False, True))
    top_et = ranked(et).where(F.col("rank") <= TOP_FEATURES)
    top_rf = ranked(rf).where(F.col("rank") <= TOP_FEATURES)
    only_et = top_et.join(top_rf.select("feature"), "feature", "left_anti").select(
        "feature", F.lit("extra_trees_only").alias("source"), "importance")
    only_rf = top_rf.join(top_et.select("feature"), "feature", "left_anti").select(
        "feature", F.lit("random_forest_only").alias("source"), "importance")
    return only_et.unionByName(only_rf)


#: MLlib grows trees to a depth of 30 at most.
SEARCH_SPACE = {
    "max_rounds": ("int", 50, 100),
    "max_depth": ("int", 1, 30),
    "learning_rate": ("loguniform", 0.01, 1.0),
    "row_share": ("uniform", 0.01, 1.0),
    "column_share": ("uniform", 0.01, 1.0),
    "min_instances": ("choice", [1, 5, 10]),
}


FOREST_SPACE = {
    "numTrees": ("int", 50, 500),
    "maxDepth": ("int", 2, 30),
    "featureSubsetStrategy": ("choice", ["sqrt", "log2", "onethird"]),
    "minInstancesPerNode": ("choice", [1, 2, 5, 10]),
    "subsamplingRate": ("uniform", 0.3, 1.0),
}


def hyperparameter_search(spark: SparkSession, data_dir: str, n: int = 8, target: float | None = None,
                          space: dict | None = None, log: str | None = None) -> DataFrame:
    """Seeded search over booster settings scored by 3-fold ROC AUC; ranked, best refit and saved.

    The number of rounds is searched too, so every fit runs all rounds of its candidate. The search
    ends early once a candidate's mean test score reaches ``target``. A search that was stopped
    repeats no finished fit when it is started with the same ``log`` folder.
    """
    rows, state, _ = training_rows(spark, data_dir)
    base = rows.checkpoint()
    candidates = draw_candidates(space or SEARCH_SPACE, n)

    def booster(candidate: dict) -> Booster:
        return Booster(replace(SHIPPED, patience=10 ** 6, **candidate), state=state)

    def fit(candidate: dict, fold: int) -> tuple[float | None, float | None]:
        model = booster(candidate)
        result, _ = model.grow(base, F.col("fold") != F.lit(fold), F.col("fold") == F.lit(fold))
        return result.train_auc, result.valid_auc

    # A fit of few rows keeps one task busy, so more of them run at once than a candidate has folds.
    trials = run_trials(spark, candidates, fit, log or run_path(spark, "search_trials", data_dir), target=target, side_by_side=8)
    board = leaderboard(trials, candidates)
    best = board.orderBy("rank", "candidate").first()
    if best is not None:
        model = booster(candidates[best["candidate"]])
        model.add_rounds(base, candidates[best["candidate"]]["max_rounds"])
        model.save(work_path(spark, "hyperparameter_search", data_dir, "best_model"))
    return board


def forest_search_leaderboard(spark: SparkSession, data_dir: str, n: int = 8, space: dict | None = None,
                              log: str | None = None) -> DataFrame:
    """Seeded search over random-forest settings: mean and spread of their train and test ROC AUC over three folds.

    ``log`` is as in ``hyperparameter_search``.
    """
    rows, _, _ = training_rows(spark, data_dir)
    base = rows.select("fold", "label", "features").checkpoint()
    candidates = draw_candidates(space or FOREST_SPACE, n)

    def fit(candidate: dict, fold: int) -> tuple[float | None, float | None]:
        in_fold = F.col("fold") == F.lit(fold)
        forest = RandomForestClassifier(seed=42, **candidate).fit(base.where(~in_fold))
        scored = forest.transform(base).select(in_fold.alias("held_out"), "label", vector_to_array("probability")[1].alias("score"))
        found = {r.held_out: r.roc_auc for r in metrics.roc_auc(scored, by=["held_out"]).collect()}
        return found.get(False), found.get(True)

    return leaderboard(run_trials(spark, candidates, fit, log or run_path(spark, "forest_trials", data_dir)), candidates)


def retrain_with_selected_features(spark: SparkSession, data_dir: str, settings: BoostSettings = SHIPPED) -> DataFrame:
    """Compare the current allow-list with one derived from importance ranking, on one person holdout."""
    inp = fp.FeatureInputs(spark, data_dir)
    current = inp.allow
    selected_path = work_path(spark, "retrain_with_selected_features", data_dir, "features.txt")
    feature_selection_by_importance(spark, data_dir, selected_path)
    selected = allow_list_dict(parse_allow_list(spark.read.text(selected_path).withColumnRenamed("value", "line")))
    out = []
    for version, allow in (("current", current), ("selected", selected)):
        matrix = fp.windowed_features(inp, labelled=True, allow=allow)
        matrix.write.mode("overwrite").parquet(work_path(spark, "retrain_with_selected_features", data_dir, version))
        people = matrix.groupBy("person_id").agg(F.max("death_in_next_window").alias("y"))
        split = cohorts.stratified_split(people, "y")
        m = matrix.join(split.select("person_id", "split"), "person_id")
        state = fit_inputs(m)
        bal = m.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("death_in_next_window").alias("p")).first()
        rows = labelled_rows(m, state, class_weight(bal["n"], bal["p"] or 0), ["person_id", "split"]).checkpoint()
        # A fifth of the training persons decides when to stop; the test persons are only scored.
        watched = F.pmod(F.xxhash64("person_id"), F.lit(5)) == 0
        b = Booster(settings, state=state)
        b.grow(rows, (F.col("split") == "train") & ~watched, (F.col("split") == "train") & watched)
        scored = b.predict(rows.where(F.col("split") == "test").drop("margin"))
        auc = metrics.roc_auc(scored, "score", "label").first()["roc_auc"]
        codes = sum(len(v) for v in allow.values())
        out.append((version, codes, len(state.feature_columns), auc))
    return spark.createDataFrame(out, "version string, allow_list_codes bigint, feature_columns bigint, test_roc_auc double")
