"""A model of early termination, fitted and applied with Spark ML.

Features are the trial traits the analyses compare: therapeutic area, phase,
enrollment size bucket (its own value when enrollment is missing) and
sponsor class, one-hot encoded (unseen values get their own slot).

All features are categorical, so the likelihood depends on the data only
through, per combination of values, how many trials stopped and how many did
not.  The training table is therefore that aggregate, two weighted rows per
combination, built by one partial aggregation; logistic regression with
those weights has the same optimum as on the individual trials, and each
L-BFGS iteration runs over a table whose size is bounded by the number of
combinations instead of the number of trials.  Scoring joins each trial to
its combination's risk.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialrisk.functions import columns as C
from trialrisk.operators.tables import stored
from trialrisk.session import run_dir

NO_AREA = "(none)"
CATEGORICAL = ("therapeutic_area_search_term", "phase_clean", "enrollment_bucket", "lead_sponsor_class")


def risk_features(trials: DataFrame) -> DataFrame:
    """Model inputs per clean trial: the four traits as text and the label."""
    return trials.select(
        "nct_id",
        F.coalesce(F.col("therapeutic_area_search_term"), F.lit(NO_AREA)).alias("therapeutic_area_search_term"),
        "phase_clean",
        F.coalesce(C.bucketize("enrollment_count"), F.lit("(unknown)")).alias("enrollment_bucket"),
        "lead_sponsor_class",
        F.col("terminated_flag").cast("double").alias("label"),
    )


def trait_counts(features: DataFrame, *keys: Column) -> DataFrame:
    """Per combination of trait values (and ``keys``): trials ``n`` and those that ``stopped``."""
    return features.groupBy(*keys, *CATEGORICAL).agg(
        F.sum("label").alias("stopped"), F.count(F.lit(1)).cast("double").alias("n")
    )


def training_table(counts: DataFrame) -> DataFrame:
    """Per row of ``trait_counts``: one row for stopped and one for other trials, weighted by count."""
    stopped = counts.select(*CATEGORICAL, F.lit(1.0).alias("label"), F.col("stopped").alias("weight"))
    other = counts.select(*CATEGORICAL, F.lit(0.0).alias("label"), (F.col("n") - F.col("stopped")).alias("weight"))
    return stopped.unionByName(other).filter(F.col("weight") > 0)


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50, weighted: bool = True) -> Pipeline:
    idx = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
        dropLast=False,
    )
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, tol=1e-9,
        # Indicator features need no scaling, and without it the penalty is
        # the same whether rows are trials or weighted combinations.
        standardization=False,
        **({"weightCol": "weight"} if weighted else {}),
    )
    return Pipeline(stages=[*idx, enc, assemble, lr])


def fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` and return its model as stored and loaded again.

    A freshly fitted model holds its training summary and through it the
    session, which can't be sent to tasks once the session has observed counts.
    """
    path = run_dir(rows.sparkSession, "risk_model")
    pipeline.fit(rows).write().save(path)
    return PipelineModel.load(path)


def fit_risk_model(trials: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the termination model on the per-combination counts of clean trials."""
    counts = stored(trait_counts(risk_features(trials)), "trait_counts")
    return fitted(risk_pipeline(reg_param, max_iter), training_table(counts))


def fit_risk_model_per_trial(trials: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """The same model fitted on one row per trial (slower; for checking the weighted fit)."""
    return fitted(risk_pipeline(reg_param, max_iter, weighted=False), risk_features(trials))


def score_trials(model: PipelineModel, trials: DataFrame) -> DataFrame:
    """Each trial with its traits, its observed flag and the modelled termination risk.

    The model is applied once per combination of trait values; trials get
    their combination's risk through a join with that small table.
    """
    features = risk_features(trials)
    combos = features.select(*CATEGORICAL).distinct()
    risks = model.transform(combos).select(
        *CATEGORICAL, F.round(vector_to_array("probability")[1], 6).alias("termination_risk")
    )
    return features.join(stored(risks, "risks"), list(CATEGORICAL), "left").select(
        "nct_id",
        *CATEGORICAL,
        F.col("label").cast("int").alias("terminated_flag"),
        "termination_risk",
    )


def termination_risk_model(trials: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Fit on all clean trials, then score every one of them."""
    return score_trials(fit_risk_model(trials, reg_param, max_iter), trials)


def held_out_risks(trials: DataFrame, folds: int = 5, reg_param: float = 1e-5, max_iter: int = 50) -> DataFrame:
    """Risk of every combination of traits from a model that saw no row of the studies it scores.

    Studies are dealt to ``folds`` by a hash of their id, null ids together;
    each fold is scored by a model fitted on the others.  Returns the area, the
    risk, trials ``n`` and ``stopped``.  The raw rows are read once: all models
    are fitted on the stored counts.  Without other folds the risk is 0.5.
    """
    fold = F.pmod(F.xxhash64(F.coalesce("nct_id", F.lit(""))), F.lit(folds)).alias("fold")
    counts, out = stored(trait_counts(risk_features(trials), fold), "fold_counts"), None
    for k in range(folds):
        others, own = counts.where(F.col("fold") != k), counts.where(F.col("fold") == k)
        if others.isEmpty():
            scored = own.withColumn("risk", F.lit(0.5))
        else:
            model = fitted(risk_pipeline(reg_param, max_iter), training_table(others))
            scored = model.transform(own).withColumn("risk", vector_to_array("probability")[1])
        scored = scored.select(CATEGORICAL[0], "risk", F.col("n").cast("long").alias("n"), F.col("stopped").cast("long").alias("stopped"))
        out = scored if out is None else out.union(scored)
    return stored(out, "held_out_risks")


def evaluate_risks(risks: DataFrame) -> DataFrame:
    """AUC and calibration by decile of risk per area, from the output of :func:`held_out_risks`.

    Trials of equal risk form a block; a block that a decile's edge cuts
    gives each side its share of the stopped trials.  Only blocks are sorted,
    never trials, so the largest area costs no more than its trait combinations.
    """
    area = CATEGORICAL[0]
    blocks = risks.groupBy(area, "risk").agg(F.sum("n").alias("n"), F.sum("stopped").alias("stopped"))
    in_area = Window.partitionBy(area)
    lower = in_area.orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)
    running = F.col("n") - F.col("stopped")
    blocks = blocks.select(
        "*",
        F.sum("n").over(in_area).alias("all"),
        F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("before"),
        (F.sum("stopped").over(in_area) * F.sum(running).over(in_area)).alias("pairs"),
        (F.col("stopped") * (F.coalesce(F.sum(running).over(lower), F.lit(0)) + running / 2)).alias("won"),
    )
    blocks = blocks.withColumn("auc", F.try_divide(F.sum("won").over(in_area), F.col("pairs")))

    def edge(decile: Column) -> Column:
        return decile * F.floor(F.col("all") / 10) + F.least(decile, F.col("all") % 10)

    def stopped_up_to(place: Column) -> Column:
        return F.floor(F.col("stopped") * (place - F.col("before")) / F.col("n"))

    parts = blocks.withColumn("decile", F.explode(F.sequence(F.lit(1), F.lit(10))))
    parts = parts.withColumn("from", F.greatest("before", edge(F.col("decile") - 1)))
    parts = parts.withColumn("to", F.least(F.col("before") + F.col("n"), edge(F.col("decile")))).where("to > from")
    size = F.col("to") - F.col("from")
    deciles = parts.groupBy(area, "decile").agg(
        F.sum(size).alias("n_trials"),
        F.sum(stopped_up_to(F.col("to")) - stopped_up_to(F.col("from"))).alias("terminated_trials"),
        F.sum(F.col("risk") * size).alias("expected"),
        F.first("auc").alias("auc"),
    )
    return deciles.select(
        F.nullif(F.col(area), F.lit(NO_AREA)).alias(area),
        "decile",
        "n_trials",
        "terminated_trials",
        (100 * F.col("expected") / F.col("n_trials")).alias("predicted_pct"),
        (100 * F.col("terminated_trials") / F.col("n_trials")).alias("observed_pct"),
        "auc",
    )


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``termination_risk`` against ``terminated_flag``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol="termination_risk", labelCol="label")
    return ev.evaluate(
        scored.select(F.col("termination_risk").cast("double"), F.col("terminated_flag").cast("double").alias("label"))
    )
