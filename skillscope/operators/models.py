"""Salary models with pyspark.ml over the offer market.

An offer's features are its vocabulary skills (0/1) and its seniority level.
The skill array becomes a sparse vector through a vectoriser built from the
fixed, sorted vocabulary, so training, scoring and recommending all use one
column order. Fitting runs distributed in MLlib; only fitted parameters,
metrics and p x p matrices (p = number of features) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators.explore import SENIORITY_FEATURE
from skillscope.operators.forest import Forest, Growth, grow_forest

LABEL = "salary_mean"


def feature_names(vocabulary: Sequence[str]) -> list[str]:
    """Names of the vector slots: the sorted vocabulary, then the level."""
    return [*sorted(vocabulary), SENIORITY_FEATURE]


def vectoriser(vocabulary: Sequence[str], skills: str = "features", out: str = "vec") -> list:
    """Stages turning (skills array, seniority) into one feature vector."""
    cv = CountVectorizerModel.from_vocabulary(sorted(vocabulary), inputCol=skills, outputCol="_skill_vec",
                                              binary=True)
    asm = VectorAssembler(inputCols=["_skill_vec", "seniority_d"], outputCol=out)
    return [cv, asm]


def with_level(df: DataFrame) -> DataFrame:
    return df.withColumn("seniority_d", F.col("seniority").cast("double"))


def vectorise(df: DataFrame, vocabulary: Sequence[str], skills: str = "features") -> DataFrame:
    return PipelineModel(stages=vectoriser(vocabulary, skills)).transform(with_level(df))


# Presets of the model families; every parameter is set, so nothing falls back
# to a library default. Depth is capped at 30, MLlib's limit. Deep trees keep
# each row's node id cached (checkpointed every 10 levels) and split more
# nodes per pass over the data.
FOREST_PARAMS = dict(numTrees=100, maxDepth=30, featureSubsetStrategy="26", minInstancesPerNode=2,
                     bootstrap=False, seed=42, maxBins=32, cacheNodeIds=True, maxMemoryInMB=1024,
                     checkpointInterval=10)
BOOSTING_PARAMS = dict(maxIter=1200, maxDepth=13, stepSize=0.05, minInstancesPerNode=50,
                       featureSubsetStrategy="14", seed=42, maxBins=32, checkpointInterval=20)
TREE_PARAMS = dict(maxDepth=30, minInstancesPerNode=1, seed=42, maxBins=32, cacheNodeIds=True,
                   maxMemoryInMB=1024, checkpointInterval=10)


def regressor(kind: str, **overrides):
    """A regressor of one family reading ``vec`` and predicting ``prediction``."""
    common = dict(featuresCol="vec", labelCol=LABEL, predictionCol="prediction")
    if kind == "linear":
        params = dict(solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                      standardization=False)
        return LinearRegression(**common, **{**params, **overrides})
    if kind == "tree":
        return DecisionTreeRegressor(**common, **{**TREE_PARAMS, **overrides})
    if kind == "forest":
        return RandomForestRegressor(**common, **{**FOREST_PARAMS, **overrides})
    if kind == "boosting":
        return GBTRegressor(**common, **{**BOOSTING_PARAMS, **overrides})
    raise ValueError(f"unknown model family {kind!r}")


def compact(rows: DataFrame, rows_per_task: int = 20_000) -> DataFrame:
    """The rows stored in as few parts as their number asks for.

    Trees read them once or more per level, and a job over many tiny parts costs more
    than its work.
    """
    kept = rows.checkpoint()
    return kept.coalesce(max(1, math.ceil(kept.count() / rows_per_task)))


def forest_growth(**overrides) -> Growth:
    """The forest preset as it applies to skills and levels."""
    params = {**FOREST_PARAMS, **overrides}
    return Growth(params["numTrees"], params["maxDepth"], int(params["featureSubsetStrategy"]),
                  params["minInstancesPerNode"], params["seed"])


def fit_salary_model(train: DataFrame, vocabulary: Sequence[str], kind: str = "forest",
                     **overrides) -> PipelineModel | Forest:
    """A model fitted on market rows (features, seniority, salary_mean).

    A forest has about as many nodes as all its trees see offers, so it is kept as a
    table; the other families are a vectoriser plus a regressor.
    """
    if kind == "forest":
        return grow_forest(train, vocabulary, forest_growth(**overrides))
    pipeline = Pipeline(stages=[*vectoriser(vocabulary), regressor(kind, **overrides)])
    return pipeline.fit(compact(with_level(train).select("features", "seniority_d", LABEL)))


def predict(model: PipelineModel | Forest, rows: DataFrame, skills: str = "features") -> DataFrame:
    """Adds ``prediction`` for rows holding a skills array and a seniority level."""
    src = rows if skills == "features" else rows.withColumn("features", F.col(skills))
    if isinstance(model, Forest):
        return model.predict(src)
    return model.transform(with_level(src)).drop("_skill_vec", "vec", "seniority_d")


def regression_metrics(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction",
                       by: Sequence[str] = ("model",)) -> DataFrame:
    """R-squared, MSE and RMSE per group, from one pass of sums."""
    y, p = F.col(label), F.col(prediction)
    sums = predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("offers"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("offers")
    mse = F.col("sse") / F.col("offers")
    return sums.select(
        *by, "offers", F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"), mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )


def baseline_predictions(market: DataFrame) -> DataFrame:
    """Two reference predictors: the market mean, and the mean of the offer's level."""
    overall = market.agg(F.avg(LABEL).alias("prediction"))
    levels = market.groupBy("seniority").agg(F.avg(LABEL).alias("prediction"))
    g = market.select(LABEL).withColumn("_one", F.lit(0)).join(
        F.broadcast(overall.withColumn("_one", F.lit(0))), "_one").select(F.lit("global_mean").alias("model"),
                                                                          LABEL, "prediction")
    lv = market.join(F.broadcast(levels), "seniority").select(F.lit("level_mean").alias("model"), LABEL,
                                                               "prediction")
    return g.unionByName(lv)


# -- standardised design and penalised fits ------------------------------------------------

def standardised(market: DataFrame, vocabulary: Sequence[str]) -> tuple[DataFrame, int]:
    """``vec`` scaled to mean 0 and population deviation 1 (constant slots read 0)."""
    vec = vectorise(market, vocabulary)
    n = vec.count()
    scaled = StandardScaler(inputCol="vec", outputCol="_z", withMean=True, withStd=True).fit(vec).transform(vec)
    factor = math.sqrt(n / (n - 1)) if n > 1 else 1.0
    from pyspark.ml.feature import ElementwiseProduct
    from pyspark.ml.linalg import Vectors

    width = len(vocabulary) + 1
    prod = ElementwiseProduct(scalingVec=Vectors.dense([factor] * width), inputCol="_z", outputCol="zvec")
    return prod.transform(scaled).drop("_z"), n


def penalised_regressor(train: DataFrame, alpha: float, l1_ratio: float, column: str = "vec") -> LinearRegression:
    """Minimises (1 / 2n) SSE + alpha (l1 |b|_1 + (1 - l1) / 2 |b|_2^2) over the rows of ``train``.

    MLlib scales the L2 part by the label's deviation, so (alpha, l1) are
    converted to its (regParam, elasticNetParam).
    """
    sd = train.agg(F.stddev_pop(LABEL).alias("sd")).first()["sd"] or 1.0
    reg = alpha * (l1_ratio + sd * (1 - l1_ratio))
    enet = alpha * l1_ratio / reg if reg else 0.0  # no penalty: least squares
    return LinearRegression(featuresCol=column, labelCol=LABEL, regParam=reg, elasticNetParam=enet,
                            standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10)


def neighbour_predictions(data: DataFrame, k: int = 5, block_rows: int = 2000) -> DataFrame:
    """(job_id, fold, salary_mean, prediction): each row's mean salary over its ``k`` nearest rows of other folds.

    Rows lie in blocks; each pair of blocks gives every row its nearest of the
    other block, and the nearest of those are kept. Equal distances go to the smaller
    job_id. Each row meets every other, so the work grows with the square of the rows.
    """
    blocks = max(1, math.ceil(data.count() / block_rows))
    row = F.struct("job_id", "fold", F.col(LABEL).cast("double").alias("y"), vector_to_array("vec").alias("x"))
    packed = data.groupBy(F.pmod(F.xxhash64("job_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(row).alias("rows"))
    packed = packed.repartition(blocks, "block").checkpoint()
    pairs = packed.crossJoin(packed.select(F.col("rows").alias("others")))

    def nearest(batches):
        for batch in batches:
            for rows, others in zip(batch["rows"], batch["others"]):
                x, z = (np.array([r["x"] for r in side]) for side in (rows, others))
                ids, y, fold = (np.array([r[c] for r in others]) for c in ("job_id", "y", "fold"))
                order = np.argsort(ids, kind="stable")
                ids, y, fold, z = ids[order], y[order], fold[order], z[order]
                square = (x * x).sum(1)[:, None] + (z * z).sum(1)[None, :] - 2 * x @ z.T
                square = np.round(np.maximum(square, 0), 9)  # equal rows must tie
                square[np.array([r["fold"] for r in rows])[:, None] == fold[None, :]] = np.inf
                best = np.argsort(square, axis=1, kind="stable")[:, :k]
                i, j = np.repeat(np.arange(len(rows)), best.shape[1]), best.ravel()
                found = pd.DataFrame({
                    "job_id": [rows[a]["job_id"] for a in i], "fold": [rows[a]["fold"] for a in i],
                    LABEL: [rows[a]["y"] for a in i], "distance": square[i, j], "other": ids[j], "y": y[j],
                })
                yield found[np.isfinite(found["distance"])]

    id_type = data.schema["job_id"].dataType.simpleString()
    found = pairs.select("rows", "others").mapInPandas(
        nearest, f"job_id {id_type}, fold long, {LABEL} double, distance double, other {id_type}, y double")
    near = F.slice(F.sort_array(F.collect_list(F.struct("distance", "other", "y"))), 1, k)
    mean = F.aggregate("near", F.lit(0.0), lambda total, n: total + n["y"]) / F.size("near")
    return found.groupBy("job_id", "fold", LABEL).agg(near.alias("near")).select(
        "job_id", "fold", LABEL, mean.alias("prediction"))


def penalised_grid(market: DataFrame, vocabulary: Sequence[str], alphas: Sequence[float] = (0.1, 0.5, 1.0),
                   l1_ratios: Sequence[float] = (0.2, 0.5, 0.8, 1.0)) -> DataFrame:
    """Elastic-net fits over a grid; the objective and training MSE of each.

    The objective is that of ``penalised_regressor`` on standardised features.
    """
    spark = market.sparkSession
    data, n = standardised(market, vocabulary)
    data = data.select("zvec", LABEL).cache()
    rows = []
    for alpha in alphas:
        for rho in l1_ratios:
            m = penalised_regressor(data, alpha, rho, "zvec").fit(data)
            coef = np.asarray(m.coefficients.toArray())
            sse = m.transform(data).agg(F.sum((F.col(LABEL) - F.col("prediction")) ** 2).alias("s")).first()["s"]
            objective = sse / (2 * n) + alpha * (rho * np.abs(coef).sum() + (1 - rho) / 2 * float(coef @ coef))
            rows.append((float(alpha), float(rho), float(objective), float(sse / n), coef.tolist(),
                         float(m.intercept)))
    data.unpersist()
    return spark.createDataFrame(
        rows, "alpha double, l1_ratio double, objective double, train_mse double, coefficients array<double>, "
              "intercept double"
    )


# -- principal components --------------------------------------------------------------------

def correlation_matrix(vec_df: DataFrame, column: str = "vec") -> np.ndarray:
    """Pearson correlation matrix of a vector column, computed distributed (p x p to the driver)."""
    from pyspark.ml.stat import Correlation

    return np.asarray(Correlation.corr(vec_df, column).first()[0].toArray())


def signed_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues descending, unit eigenvectors as columns, each with its largest entry positive."""
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for k in range(vectors.shape[1]):
        i = int(np.argmax(np.abs(vectors[:, k])))
        if vectors[i, k] < 0:
            vectors[:, k] = -vectors[:, k]
    return values, vectors


def non_constant_features(market: DataFrame, vocabulary: Sequence[str]) -> tuple[list[str], DataFrame]:
    """Candidate features that vary over the market, and the market vectorised on them."""
    vec = vectorise(market, vocabulary)
    stats = vec.select(Summarizer.metrics("variance").summary(F.col("vec")).alias("s")).first()["s"]
    variance = np.asarray(stats["variance"].toArray())
    names = feature_names(vocabulary)
    keep = [names[i] for i in range(len(names)) if variance[i] > 0]
    skills = [f for f in keep if f != SENIORITY_FEATURE]
    vec2 = vectorise(market, skills)
    if SENIORITY_FEATURE not in keep:
        raise ValueError("the level is constant over the market")
    return [*sorted(skills), SENIORITY_FEATURE], vec2


def pca_spectrum(market: DataFrame, vocabulary: Sequence[str]) -> tuple[DataFrame, np.ndarray, list[str], int]:
    """Eigenvalues of the covariance (divisor n - 1) of the standardised features."""
    spark = market.sparkSession
    names, vec = non_constant_features(market, vocabulary)
    n = vec.count()
    corr = correlation_matrix(vec)
    cov = corr * (n / (n - 1))
    values, vectors = signed_eigen(cov)
    total = float(values.sum())
    cum = np.cumsum(values) / total
    rows = [(k + 1, float(values[k]), float(values[k] / total), float(cum[k]), bool(values[k] >= 1.0))
            for k in range(len(values))]
    df = spark.createDataFrame(rows, "component int, eigenvalue double, explained double, cumulative double, "
                                     "kaiser boolean")
    return df, vectors, names, n


def loadings_table(spark: SparkSession, vectors: np.ndarray, names: Sequence[str], components: int) -> DataFrame:
    rows = [(names[j], k + 1, float(vectors[j, k])) for k in range(min(components, vectors.shape[1]))
            for j in range(len(names))]
    return spark.createDataFrame(rows, "feature string, component int, loading double")


def pca_scores(market: DataFrame, names: Sequence[str], vectors: np.ndarray, components: int = 20) -> DataFrame:
    """Scores of each offer on the first components, from its held skills.

    With binary skills, z_j = (x_j - m_j) / s_j, so a score is a constant per
    component plus the sum over the offer's held skills of v_jk / s_j plus the
    level term. The weights table (features x components) is small and
    broadcast; the offers are exploded and summed per (offer, component).
    """
    spark = market.sparkSession
    skills = [f for f in names if f != SENIORITY_FEATURE]
    stats = market.select(
        *[F.avg(F.array_contains("skills", s).cast("double")).alias(f"m{i}") for i, s in enumerate(skills)],
        *[F.stddev_pop(F.array_contains("skills", s).cast("double")).alias(f"s{i}") for i, s in enumerate(skills)],
        F.avg(F.col("seniority").cast("double")).alias("ml"), F.stddev_pop(F.col("seniority").cast("double")).alias("sl"),
    ).first()
    m = np.array([stats[f"m{i}"] for i in range(len(skills))])
    s = np.array([stats[f"s{i}"] for i in range(len(skills))])
    ml, sl = stats["ml"], stats["sl"]
    kmax = min(components, vectors.shape[1])
    lvl = len(skills)
    weights, consts, level_w = [], [], []
    for k in range(kmax):
        v = vectors[:, k]
        consts.append(float(-(m / s * v[:lvl]).sum() - ml / sl * v[lvl]))
        level_w.append(float(v[lvl] / sl))
        for j, name in enumerate(skills):
            weights.append((name, k + 1, float(v[j] / s[j])))
    w = spark.createDataFrame(weights, "skill string, component int, w double")
    comp = spark.createDataFrame([(k + 1, consts[k], level_w[k]) for k in range(kmax)],
                                 "component int, c double, lw double")
    held = market.select("job_id", F.explode(F.array_intersect("skills", F.array(*[F.lit(x) for x in skills])))
                         .alias("skill"))
    part = held.join(F.broadcast(w), "skill").groupBy("job_id", "component").agg(F.sum("w").alias("sw"))
    base = _offers_by_component(market, comp)
    return base.join(part, ["job_id", "component"], "left").select(
        "job_id", "component", (F.col("c") + F.col("lw") * F.col("lv") + F.coalesce("sw", F.lit(0.0))).alias("score")
    )


def _offers_by_component(market: DataFrame, comp: DataFrame) -> DataFrame:
    """Each offer once per component, from the component list gathered into an array."""
    bag = comp.agg(F.collect_list(F.struct("component", "c", "lw")).alias("_comps"))
    rows = market.select("job_id", F.col("seniority").cast("double").alias("lv")).withColumn("_one", F.lit(0))
    joined = rows.join(F.broadcast(bag.withColumn("_one", F.lit(0))), "_one")
    return joined.select("job_id", "lv", F.inline("_comps"))


def coefficient_frame(spark: SparkSession, names: Sequence[str], columns: dict[str, Sequence[float]]) -> DataFrame:
    rows = [(name, *[float(columns[c][i]) for c in columns]) for i, name in enumerate(names)]
    schema = "feature string, " + ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


def importances(model: Forest, vocabulary: Sequence[str], top: int = 30) -> list[tuple[str, float]]:
    names = feature_names(vocabulary)
    imp = model.importances()
    pairs = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))
    return [(n, float(v)) for n, v in pairs[:top]]


def scored(model: PipelineModel | Forest, market: DataFrame) -> DataFrame:
    return predict(model, market).select("job_id", LABEL, "prediction")


