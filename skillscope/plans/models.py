"""Modelling and model-backed recommendation jobs over a folder of collector tables."""

from __future__ import annotations

import hashlib
import itertools
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import explore as ex
from skillscope.operators import models as md
from skillscope.operators import neighbours as nb
from skillscope.operators import products as pr
from skillscope.operators import recommend as rc
from skillscope.operators.forest import Forest
from skillscope.plans import market as mp
from skillscope.plans.recommend import Market
from skillscope.sources.store import TableStore


def _fitted(spark: SparkSession, data_dir: str, kind: str, **overrides):
    m = Market(spark, data_dir)
    model = md.fit_salary_model(m.vectors, m.vocabulary, kind, **overrides)
    return m, model


def _save(spark: SparkSession, data_dir: str, name: str, model) -> None:
    store = TableStore.for_source(spark, data_dir)
    model.write().overwrite().save(store.location(f"models/{name}"))


def _mark(rows: DataFrame, *parameters) -> str:
    """A digest of a table's rows, whatever their order, and of parameters."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return hashlib.sha256(repr((tuple(rows.agg(F.count("*"), total).first()), parameters)).encode()).hexdigest()[:16]


def fit_linear_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the selected features; fitted value per market offer."""
    m, model = _fitted(spark, data_dir, "linear")
    _save(spark, data_dir, "linear", model)
    return md.scored(model, m.vectors).select("job_id", "salary_mean", F.col("prediction").alias("fitted"))


def lasso_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return md.penalised_grid(m.offers.select("job_id", F.col("skills").alias("features"), "seniority",
                                             "salary_mean"), m.vocabulary).select(
        "alpha", "l1_ratio", "objective", "train_mse")


def knn_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid profile's salary as the mean midpoint of its five nearest market offers."""
    m = Market(spark, data_dir)
    return nb.neighbour_salary(m.valid_profiles(), m.vectors, m.vocabulary)


def salary_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fitted(spark, data_dir, "tree")
    return md.scored(model, m.vectors).select("job_id", "salary_mean", F.col("prediction").alias("fitted"))


def salary_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fitted(spark, data_dir, "forest")
    TableStore.for_source(spark, data_dir).replace("models/forest", model.parts)
    return md.scored(model, m.vectors).select("job_id", "salary_mean", F.col("prediction").alias("predicted"))


def salary_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fitted(spark, data_dir, "boosting")
    return md.scored(model, m.vectors).select("job_id", "salary_mean", F.col("prediction").alias("predicted"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fitted(spark, data_dir, "forest")
    rows = [(i + 1, name, value) for i, (name, value) in enumerate(md.importances(model, m.vocabulary))]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def coefficient_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of least squares, lasso and elastic net per feature (standardised
    features), with their pairwise correlations written beside them."""
    m = Market(spark, data_dir)
    rows = m.offers.select("job_id", F.col("skills").alias("features"), "seniority", "salary_mean")
    grid = md.penalised_grid(rows, m.vocabulary, alphas=(0.0, 0.1), l1_ratios=(1.0, 0.5)).collect()
    pick = {(r["alpha"], r["l1_ratio"]): r["coefficients"] for r in grid}
    names = md.feature_names(m.vocabulary)
    cols = {"linear": pick[(0.0, 1.0)], "lasso": pick[(0.1, 1.0)], "elastic_net": pick[(0.1, 0.5)]}
    table = md.coefficient_frame(spark, names, cols)
    mat = np.array([cols[c] for c in cols])
    corr = np.corrcoef(mat)
    pairs = [(a, b, float(corr[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    TableStore.for_source(spark, data_dir).replace(
        "coefficient_correlations", spark.createDataFrame(pairs, "model_a string, model_b string, r double"))
    return table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.regression_metrics(md.baseline_predictions(mp.market_table(spark, data_dir)))


REGRESSION_METRICS_SQL = mp.MARKET_CTES + """
, preds AS (
  SELECT 'global_mean' AS model, salary_mean, (SELECT avg(salary_mean) FROM market) AS prediction FROM market
  UNION ALL
  SELECT 'level_mean', m.salary_mean, l.p FROM market m
  JOIN (SELECT seniority, avg(salary_mean) AS p FROM market GROUP BY seniority) l ON m.seniority = l.seniority)
SELECT model, count(*) AS offers,
  CASE WHEN sum(salary_mean * salary_mean) - sum(salary_mean) * sum(salary_mean) / count(*) > 0 THEN
    1.0 - sum((salary_mean - prediction) * (salary_mean - prediction))
          / (sum(salary_mean * salary_mean) - sum(salary_mean) * sum(salary_mean) / count(*)) END AS r2,
  sum((salary_mean - prediction) * (salary_mean - prediction)) / count(*) AS mse,
  sqrt(sum((salary_mean - prediction) * (salary_mean - prediction)) / count(*)) AS rmse
FROM preds GROUP BY model
"""


# -- components and clusters --------------------------------------------------------------------

def _candidates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    market = mp.market_table(spark, data_dir)
    skills = sorted(r["skill"] for r in ex.skill_counts(market).select("skill").collect())
    return market.withColumn("features", F.col("skills")), skills


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    market, skills = _candidates(spark, data_dir)
    spectrum, _, _, _ = md.pca_spectrum(market, skills)
    return spectrum


def pca_scores(spark: SparkSession, data_dir: str, components: int = 20) -> DataFrame:
    market, skills = _candidates(spark, data_dir)
    _, vectors, names, _ = md.pca_spectrum(market, skills)
    TableStore.for_source(spark, data_dir).replace(
        "pca_loadings", md.loadings_table(spark, vectors, names, components))
    return md.pca_scores(market, names, vectors, components)


def _skill_corr_matrix(spark: SparkSession, data_dir: str) -> tuple[list[str], np.ndarray]:
    rows = ex.skill_correlation(mp.market_table(spark, data_dir)).collect()
    names = sorted({r["skill_a"] for r in rows})
    index = {s: i for i, s in enumerate(names)}
    mat = np.zeros((len(names), len(names)))
    for r in rows:
        mat[index[r["skill_a"]], index[r["skill_b"]]] = r["r"] if r["r"] is not None else 0.0
    return names, mat


def skill_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent skills placed by the two leading eigenvectors of their correlation matrix."""
    names, corr = _skill_corr_matrix(spark, data_dir)
    values, vectors = md.signed_eigen(corr)
    rows = [(s, float(vectors[i, 0] * np.sqrt(values[0])), float(vectors[i, 1] * np.sqrt(values[1])))
            for i, s in enumerate(names)]
    return spark.createDataFrame(rows, "skill string, x double, y double")


def category_clusters(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """Categories grouped by their standardised salary, level and skill-share profiles."""
    profile = ex.profile_zscores(ex.category_profile(mp.market_table(spark, data_dir)))
    wide = profile.groupBy("category").pivot("feature").agg(F.first(F.coalesce("z", F.lit(0.0))))
    feats = [c for c in wide.columns if c != "category"]
    vec = VectorAssembler(inputCols=feats, outputCol="v").transform(wide.fillna(0.0, subset=feats))
    model = BisectingKMeans(k=k, featuresCol="v", predictionCol="cluster", seed=1).fit(vec)
    return model.transform(vec).select("category", F.col("cluster").cast("int").alias("cluster"))


def skill_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Frequent skills grouped by their rows of the skill correlation matrix."""
    corr = ex.skill_correlation(mp.market_table(spark, data_dir))
    wide = corr.groupBy("skill_a").pivot("skill_b").agg(F.first(F.coalesce("r", F.lit(0.0))))
    feats = [c for c in wide.columns if c != "skill_a"]
    vec = VectorAssembler(inputCols=feats, outputCol="v").transform(wide.fillna(0.0, subset=feats))
    model = BisectingKMeans(k=k, featuresCol="v", predictionCol="cluster", seed=1).fit(vec)
    return model.transform(vec).select(F.col("skill_a").alias("skill"),
                                       F.col("cluster").cast("int").alias("cluster"))


# -- model-backed recommendations -----------------------------------------------------------------

def _recommender(spark: SparkSession, data_dir: str):
    """The market and its salary model, fitted once and loaded while the market stays the same."""
    store = TableStore.for_source(spark, data_dir)
    m = Market(spark, data_dir)
    rows = m.vectors.select("job_id", "features", "seniority", "salary_mean")
    name = f"models/forest-parts-{_mark(rows, m.vocabulary, md.forest_growth())}"
    if not store.exists(name):
        store.replace(name, md.fit_salary_model(m.vectors, m.vocabulary, "forest").parts)
    return m, Forest(store.read(name), tuple(sorted(m.vocabulary)))


def expected_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _recommender(spark, data_dir)
    return rc.expected_salary(m.valid_profiles(), model)


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _recommender(spark, data_dir)
    return rc.profile_summary(m.valid_profiles(), m.vectors, model)


def next_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _recommender(spark, data_dir)
    return rc.with_salary_after(rc.next_skill(m.valid_profiles(), m.vectors), m.valid_profiles(), model)


def skill_salary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _recommender(spark, data_dir)
    return rc.skill_salary_impact(m.valid_profiles(), m.vocabulary, model)


def uniform_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return rc.uniform_bundles(spark, m.vocabulary)


def weighted_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _recommender(spark, data_dir)
    impact = rc.skill_salary_impact(m.valid_profiles(), m.vocabulary, model)
    return rc.weighted_bundles(m.valid_profiles(), impact)


def rank_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _recommender(spark, data_dir)
    profiles = m.valid_profiles()
    impact = rc.skill_salary_impact(profiles, m.vocabulary, model)
    bundles = rc.weighted_bundles(profiles, impact).checkpoint()
    return rc.rank_bundles(profiles, bundles, m.vectors, model)


def batch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, summarise, suggest next skills and paths for every profile; write each part."""
    store = TableStore.for_source(spark, data_dir)
    m, model = _recommender(spark, data_dir)
    store.replace("profile_rejects", m.rejected_profiles())
    profiles, index = m.valid_profiles().checkpoint(), rc.OfferIndex(m.vectors)
    summary = store.replace("profile_summaries", rc.profile_summary(profiles, m.vectors, model, index=index))
    suggestions = rc.next_skill(profiles, m.vectors, index=index)
    nxt = store.replace("next_skills", rc.with_salary_after(suggestions, profiles, model))
    path = store.replace("career_paths", rc.career_path(spark, profiles, m.vectors, m.vocabulary, index=index))
    best = nxt.where(F.col("rank") == 1).select("profile_id", F.col("skill").alias("best_skill"),
                                                 F.col("reach_after").alias("best_reach"))
    lengths = path.where(F.col("step") > 0).groupBy("profile_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return summary.select("profile_id", "reach").join(best, "profile_id", "left").join(
        lengths, "profile_id", "left").select(
        "profile_id", "reach", "best_skill", "best_reach", F.coalesce("n", F.lit(0)).alias("path_length"))


# -- training run, holdout replay, screening and tuning ----------------------------------------

def _evaluate(predictions: DataFrame) -> float:
    row = md.regression_metrics(predictions.withColumn("model", F.lit("m"))).first()
    return float(row["r2"]) if row["r2"] is not None else float("nan")


def train_salary_model(spark: SparkSession, data_dir: str, depths=(15, 30)) -> dict:
    """The whole modelling run on the training split, with its state written to the store.

    Split by offer id; range trim and three-sigma bounds fitted on train
    only; features chosen on train; a forest tuned on the validation split
    over ``depths`` and refitted on train plus validation. Bounds, feature
    list and model are saved for later replay.
    """
    from skillscope.operators import features as fe

    store = TableStore.for_source(spark, data_dir)
    feats = mp.features_table(spark, data_dir)
    split = fe.group_split(feats)
    labelled = feats.join(split, "job_id").checkpoint()
    train = fe.salary_range_trim(labelled.where(F.col("split") == "train"))
    bounds = store.replace("training/bounds", fe.salary_bounds(train))
    train = fe.trim_by_bounds(train, bounds).checkpoint()
    selected = store.replace("training/features", ex.select_k_best(train))
    vocab = sorted(r["feature"] for r in selected.collect() if r["feature"] != ex.SENIORITY_FEATURE)
    valid = fe.trim_by_bounds(fe.salary_range_trim(labelled.where(F.col("split") == "validation")), bounds)
    train_v = train.withColumn("features", F.col("skills"))
    valid_v = valid.withColumn("features", F.col("skills"))
    scores = []
    for depth in depths:
        model = md.fit_salary_model(train_v, vocab, "forest", maxDepth=depth)
        scores.append((depth, _evaluate(md.predict(model, valid_v))))
    best_depth, best_r2 = max(scores, key=lambda t: (t[1], -t[0]))
    final = md.fit_salary_model(train_v.unionByName(valid_v), vocab, "forest", maxDepth=best_depth)
    store.replace("training/forest", final.parts)
    store.replace("training/input", spark.createDataFrame([(_mark(feats),)], "mark string"))
    return {"vocabulary": vocab, "bounds": bounds, "model": final, "labelled": labelled,
            "best_depth": best_depth, "validation_r2": best_r2, "train_rows": train.count(),
            "scores": scores}


def salary_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    state = train_salary_model(spark, data_dir)
    rows = [("train_rows", float(state["train_rows"])), ("features", float(len(state["vocabulary"]) + 1)),
            ("best_max_depth", float(state["best_depth"])), ("validation_r2", state["validation_r2"])]
    rows += [(f"validation_r2_depth_{d}", r) for d, r in state["scores"]]
    return spark.createDataFrame(rows, "item string, value double")


def holdout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the saved training state on the test split: actual and predicted salary per offer.

    Trains first only if no state is saved or the offers have changed since.
    """
    from skillscope.operators import features as fe

    store = TableStore.for_source(spark, data_dir)
    feats = mp.features_table(spark, data_dir)
    if not store.exists("training/forest") or store.read("training/input").first()["mark"] != _mark(feats):
        train_salary_model(spark, data_dir)
    test = feats.join(fe.group_split(feats).where(F.col("split") == "test"), "job_id")
    test = fe.trim_by_bounds(fe.salary_range_trim(test), store.read("training/bounds"))
    chosen = store.read("training/features").where(F.col("feature") != ex.SENIORITY_FEATURE).collect()
    model = Forest(store.read("training/forest"), tuple(sorted(row["feature"] for row in chosen)))
    return md.predict(model, test.withColumn("features", F.col("skills"))).select(
        "job_id", F.col("salary_mean").alias("actual"), F.col("prediction").alias("predicted"))


def feature_count_sweep(spark: SparkSession, data_dir: str, most: int = 199) -> DataFrame:
    """Validation error of linear and boosted models on the 1, 2, ... best features by F-score.

    Features are ranked and models fitted on the training split, with its salary
    bounds; the validation split, cut by the same bounds, gives the errors.
    """
    from skillscope.operators import features as fe

    feats = mp.features_table(spark, data_dir)
    split = feats.join(fe.group_split(feats), "job_id").where(F.col("split") != "test")
    ranged = fe.salary_range_trim(split).checkpoint()
    train = ranged.where(F.col("split") == "train")
    kept = fe.trim_by_bounds(ranged, fe.salary_bounds(train)).checkpoint()
    scores = ex.f_scores(kept.where(F.col("split") == "train")).where("f_score is not null")
    ranked = [row["feature"] for row in scores.orderBy(F.desc("f_score"), "feature").limit(most).collect()]
    sums = pr.product_sums(kept, [name for name in ranked if name != ex.SENIORITY_FEATURE], F.col("split"))
    rows = pr.feature_count_sweep(sums["train"], sums["validation"], ranked) if len(sums) == 2 else []
    return spark.createDataFrame(rows, "k int, feature string, linear_mse double, linear_change double, boosted_mse double, boosted_change double")


# Every family before tuning; boosting has 100 stages of depth 3 here, 1,200 deeper ones only after it.
SCREEN_MODELS = {
    "linear": ("linear", {}),
    "lasso": ("penalised", {"alpha": 1.0, "l1_ratio": 1.0}),
    "elastic_net": ("penalised", {"alpha": 1.0, "l1_ratio": 0.5}),
    "nearest": ("nearest", {"k": 5}),
    "tree": ("tree", {}),
    "forest": ("forest", {}),
    "boosting": ("boosting", {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "minInstancesPerNode": 1,
                              "featureSubsetStrategy": "all"}),
}


def _datasets(m: Market) -> dict[str, DataFrame]:
    """Selected features, Kaiser-rule components and 20 components, as ``vec`` columns."""
    from pyspark.ml.feature import PCA

    base, n = md.standardised(m.offers.select("job_id", F.col("skills").alias("features"), "seniority",
                                              "salary_mean"), m.vocabulary)
    base = base.select("job_id", "salary_mean", F.col("zvec").alias("z")).cache()
    spectrum, _, _, _ = md.pca_spectrum(m.offers.withColumn("features", F.col("skills")), m.vocabulary)
    kaiser = max(1, spectrum.where("kaiser").count())
    out = {"selected": base.withColumnRenamed("z", "vec")}
    for name, k in (("kaiser", kaiser), ("pca20", 20)):
        k = min(k, len(m.vocabulary) + 1)
        model = PCA(k=k, inputCol="z", outputCol="vec").fit(base)
        out[name] = model.transform(base).drop("z")
    return out


def _cv_r2(data: DataFrame, kind: str, points: list[dict], folds: int) -> list[float]:
    """Mean R-squared over hashed folds for each point of parameters.

    Boosted models that differ only in their number of stages are the first
    stages of the longest one, so one fit scores them all.
    """
    data = md.compact(data.withColumn("fold", F.pmod(F.xxhash64("job_id"), F.lit(folds)))).cache()
    if kind == "nearest":
        scores = []
        for point in points:
            found = md.neighbour_predictions(data, **point).cache()
            scores.append([_evaluate(found.where(F.col("fold") == f)) for f in range(folds)])
            found.unpersist()
        data.unpersist()
        return [float(np.mean(s)) for s in scores]
    shared = {}
    for i, point in enumerate(points):
        same = {k: v for k, v in point.items() if kind != "boosting" or k != "maxIter"}
        shared.setdefault(tuple(same.items()), []).append(i)

    def score(fold: int) -> list[float]:
        train, test = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        found = [float("nan")] * len(points)
        for group in shared.values():
            longest = max((points[i] for i in group), key=lambda p: p.get("maxIter", 0))
            model = (md.penalised_regressor(train, **longest) if kind == "penalised"
                     else md.regressor(kind, **longest)).fit(train)
            if len(group) == 1:
                found[group[0]] = _evaluate(model.transform(test))
                continue
            errors = model.evaluateEachIteration(test, "squared")
            variance = test.agg(F.var_pop(md.LABEL)).first()[0]
            for i in group:
                found[i] = 1 - errors[points[i]["maxIter"] - 1] / variance if variance else float("nan")
        return found

    # The folds' fits do not depend on each other; each is many small jobs in a row.
    with ThreadPoolExecutor(folds) as pool:
        scores = list(pool.map(inheritable_thread_target(score), range(folds)))
    data.unpersist()
    return [float(np.mean(s)) for s in zip(*scores)]


def model_screening(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Mean cross-validated R-squared of each model family on three inputs."""
    m = Market(spark, data_dir)
    rows = []
    for dname, data in _datasets(m).items():
        for mname, (kind, params) in SCREEN_MODELS.items():
            rows.append((dname, mname, _cv_r2(data, kind, [params], folds)[0]))
    return spark.createDataFrame(rows, "dataset string, model string, mean_r2 double")


# Per family the parameters to start from and the stages of its grid. A function
# gives the values to try around the best one so far. MLlib's trees end at depth 30.
TUNING_STAGES = {
    "lasso": ("penalised", {"l1_ratio": 1.0}, [{"alpha": (0.1, 0.5, 1.0)}]),
    "elastic_net": ("penalised", {}, [{"alpha": (0.1, 0.5, 1.0), "l1_ratio": (0.2, 0.5, 0.8)}]),
    "forest": ("forest", {"featureSubsetStrategy": "sqrt", "minInstancesPerNode": 2, "bootstrap": True}, [
        {"numTrees": (10, 50, 100, 200, 300, 400, 800, 1000), "maxDepth": (10, 20, 30)},
        {"numTrees": lambda n: (n * 4 // 5, n, n * 6 // 5),
         "featureSubsetStrategy": ("8", "sqrt", "14", "18", "22", "26", "30"), "bootstrap": (True, False)},
        {"minInstancesPerNode": (1, 2, 4, 8)},
    ]),
    "boosting": ("boosting", {"maxDepth": 5, "minInstancesPerNode": 50, "featureSubsetStrategy": "sqrt"}, [
        {"maxIter": (10, 50, 100, 200, 400, 800, 1200), "stepSize": (0.01, 0.05, 0.1, 0.2, 0.4)},
        {"maxDepth": (5, 9, 13, 17)},
        {"featureSubsetStrategy": ("4", "sqrt", "12", "14", "16", "18", "20", "24", "32")},
    ]),
}


def tune_in_stages(data: DataFrame, kind: str, start: dict, stages: list[dict], folds: int) -> tuple[dict, float]:
    """The best parameters and their R-squared; each stage varies the best point of those before."""
    best, scored = start, []
    for stage in stages:
        values = [v(best[name]) if callable(v) else v for name, v in stage.items()]
        points = [best | dict(zip(stage, chosen)) for chosen in itertools.product(*values)]
        scored += zip(points, _cv_r2(data, kind, points, folds))
        best, r2 = max(scored, key=lambda s: float("-inf") if np.isnan(s[1]) else s[1])
    return best, r2


def model_tuning(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Best parameters and cross-validated R-squared per model family over its staged grid."""
    m = Market(spark, data_dir)
    data, _ = md.standardised(m.vectors, m.vocabulary)
    data = data.select("job_id", F.col("zvec").alias("vec"), "salary_mean").checkpoint()
    rows = []
    for family, (kind, start, stages) in TUNING_STAGES.items():
        params, r2 = tune_in_stages(data, kind, start, stages, folds)
        rows.append((family, {k: str(v) for k, v in params.items()}, r2))
    return spark.createDataFrame(rows, "model string, params map<string,string>, cv_r2 double")
