"""Learned reports: call-failure risk, blocklist suggestions, daily anomalies.

* :func:`call_failure_risk_model` - the chance that a reportable call fails,
  from carrier, kit, phone model, bearer, network and local hour; sets whose
  id is divisible by 5 are held out.
* :func:`manual_blocklist_suggestions` - tests that look like those which
  reviewers excluded by hand, though nobody has excluded them yet.
* :func:`daily_metric_anomaly_model` - each market and carrier's expected
  daily success rate learned from earlier half-years, flagging days outside
  the learned range.

Features are categories with few values (no device or test ids).  Tests with
the same features and label are counted first and weigh by their number, so
that every pass of a fit reads that small table and not the tests.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flags
from marketlens.functions.rates import count_if, pct
from marketlens.functions.time import local_hour
from marketlens.functions.text import fold
from marketlens.operators.joins import join_null_safe
from marketlens.operators.revisions import latest_decisions
from marketlens.sources.tables import dimension

HOLD_OUT_EVERY = 5


def _categorical_pipeline(columns: list[str], label: str, reg: float) -> Pipeline:
    idx = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in columns
    ]
    enc = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in columns],
        outputCols=[f"{c}_oh" for c in columns],
        handleInvalid="keep",
    )
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in columns], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, weightCol="n", regParam=reg, maxIter=100)
    return Pipeline(stages=[*idx, enc, vec, lr])


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("<none>"))


def _log_loss(p: Column, y: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
    return -(F.when(y == 1, F.log(q)).otherwise(F.log(1 - q)))


CALL_FEATURES = ["f_carrier", "f_kit", "f_phone", "f_bearer", "f_network", "f_hour", "f_emp"]
#: Training sets are dealt to this many parts; each part checks a model of the others.
FOLDS = 3
#: A gain counts as sure if it is above this many standard errors.
SURE = 3
#: Shares of the model in a prediction, among which the checks choose.
MODEL_SHARES = [k / 10 for k in range(11)]


def call_features(rep: DataFrame) -> DataFrame:
    calls = rep.filter(F.col("test_type_id") == flags.CALL)
    return calls.select(
        "test_id",
        "csid",
        F.when(F.col("csid") % HOLD_OUT_EVERY == 0, F.lit("test")).otherwise(F.lit("train")).alias(
            "split"
        ),
        flags.failed().alias("failed"),
        flags.failed().cast("double").alias("label"),
        _as_text(F.col("carrier")).alias("f_carrier"),
        _as_text(F.col("kit_type_id")).alias("f_kit"),
        _as_text(fold(F.col("friendly_name"))).alias("f_phone"),
        _as_text(F.col("call_network_type")).alias("f_bearer"),
        _as_text(F.col("best_network_type")).alias("f_network"),
        _as_text(local_hour("device_time", "zone")).alias("f_hour"),
        _as_text(F.upper(F.col("emp"))).alias("f_emp"),
    )


def _with_carrier_rate(calls: DataFrame, training: DataFrame) -> DataFrame:
    """``rate``: how often the carrier's training calls fail; all calls' rate for others."""
    share = F.sum(F.col("label") * F.col("n")) / F.sum("n")
    overall = training.agg(share.alias("overall"))
    rates = training.groupBy("f_carrier").agg(share.alias("carrier_rate"))
    joined = calls.join(dimension(rates), "f_carrier", "left").join(F.broadcast(overall))  # one row
    return joined.withColumn("rate", F.coalesce("carrier_rate", "overall")).drop("carrier_rate", "overall")


def call_failure_risk_model(rep: DataFrame, reg: float = 0.01) -> DataFrame:
    """Chance that each reportable call fails, learned from training sets.

    Sets with ``csid % 5 == 0`` are held out (``split = 'test'``).  The chance
    is a weighted mean of a logistic regression on all features and of the
    carrier's failure rate.  How much the regression counts is learned from
    training sets that it has not seen: the share is taken whose gain over the
    carrier's rate, less ``SURE`` standard errors over those sets, is largest.  So
    it counts for much where the features tell calls apart, and for nothing
    where they are noise.  Without training calls every chance is 0.5.
    """
    data = call_features(rep)
    train = data.filter(F.col("split") == "train")
    cases = train.groupBy("csid", "label", *CALL_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    part = F.pmod(F.xxhash64("csid"), F.lit(FOLDS))
    pipeline = _categorical_pipeline(CALL_FEATURES, "label", reg)
    chance = vector_to_array("probability")[1]
    result = ["test_id", "csid", "split", "failed"]
    if cases.isEmpty():
        return data.select(*result, F.lit(0.5).alias("p_fail"))
    checked = None
    for k in range(FOLDS):
        seen, unseen = cases.filter(part != k), cases.filter(part == k)
        if seen.isEmpty() or unseen.isEmpty():
            continue
        scored = _with_carrier_rate(pipeline.fit(seen).transform(unseen), seen)
        scored = scored.select("csid", "label", "n", "rate", chance.alias("model"))
        checked = scored if checked is None else checked.unionByName(scored)
    share = 0.0
    if checked is not None:
        loss = lambda s: _log_loss(F.col("model") * s + F.col("rate") * (1 - s), F.col("label"))
        gains = checked.groupBy("csid").agg(
            *(F.sum(F.col("n") * (loss(0.0) - loss(s))).alias(f"gain_{k}") for k, s in enumerate(MODEL_SHARES))
        )
        sure = lambda gain: F.sum(gain) - SURE * F.sqrt(F.count(gain)) * F.coalesce(F.stddev_samp(gain), F.lit(0.0))
        sure_gains = gains.agg(*(sure(f"gain_{k}") for k in range(len(MODEL_SHARES)))).first()
        share = MODEL_SHARES[max(range(len(MODEL_SHARES)), key=lambda k: (sure_gains[k], -k))]
    scored = _with_carrier_rate(pipeline.fit(cases).transform(data), cases)
    return scored.select(*result, (chance * share + F.col("rate") * (1 - share)).alias("p_fail"))


SUGGEST_FEATURES = ["f_carrier", "f_emp", "f_kit", "f_type", "f_valid", "f_outcome", "f_auto"]
#: A test is suggested if its score is at least this many times the share of tests excluded by hand.
MIN_LIFT = 1.5


def manual_blocklist_suggestions(
    enriched: DataFrame, revisions: DataFrame, min_lift: float = MIN_LIFT, reg: float = 0.01
) -> DataFrame:
    """Tests a reviewer should consider blocklisting, learned from past choices.

    The label is a manual exclusion remark after the review decisions in
    ``revisions``.  The model is fit on all tests.  Tests not yet blocklisted
    and without a remark are scored, and all those are returned that are
    ``min_lift`` times as likely to be excluded as tests are on the whole.
    ``suggestion_rank`` is a test's place in its set; equal scores share one.
    """
    t = enriched.join(latest_decisions(revisions), "test_id", "left")
    remark = F.coalesce("_rev_manual_blacklist_remark", "manual_blacklist_remark")
    outcome = (
        F.when(flags.failed(), F.lit("failed"))
        .when(flags.is_true(flags.ACCESS), F.lit("ok"))
        .otherwise(F.lit("unknown"))
    )
    data = t.select(
        "test_id",
        "csid",
        "device_id",
        remark.isNotNull().cast("double").alias("label"),
        (flags.is_true(F.coalesce("_rev_blocklisted", "blocklisted")) | remark.isNotNull()).alias("excluded"),
        _as_text(F.col("carrier")).alias("f_carrier"),
        _as_text(F.upper(F.col("emp"))).alias("f_emp"),
        _as_text(F.col("kit_type_id")).alias("f_kit"),
        _as_text(F.col("test_type_id")).alias("f_type"),
        _as_text(F.col("flag_valid")).alias("f_valid"),
        outcome.alias("f_outcome"),
        _as_text(fold(F.col("auto_bl_reason"))).alias("f_auto"),
    )
    cases = data.groupBy("label", *SUGGEST_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    usual = cases.agg(F.sum(F.col("label") * F.col("n")) / F.sum("n")).first()[0]
    if not usual:
        return data.limit(0).select(
            "csid", "test_id", "device_id", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("suggestion_rank")
        )
    model = _categorical_pipeline(SUGGEST_FEATURES, "label", reg).fit(cases)
    # Equal features have equal scores, so only their combinations are scored.
    scores = model.transform(cases.select(*SUGGEST_FEATURES).distinct()).select(
        *SUGGEST_FEATURES, vector_to_array("probability")[1].alias("score")
    )
    likely = dimension(scores.filter(F.col("score") >= min_lift * usual))
    found = data.filter(~F.col("excluded")).join(likely, SUGGEST_FEATURES).select("csid", "test_id", "device_id", "score")
    # Ranks come from the few scores of a set, so that no task orders all its tests.
    better = F.sum("n").over(Window.partitionBy("csid").orderBy(F.desc("score"))) - F.col("n")
    places = found.groupBy("csid", "score").agg(F.count(F.lit(1)).alias("n"))
    places = places.select("csid", "score", (better + 1).alias("suggestion_rank"))
    return join_null_safe(found, places, ["csid", "score"]).select(
        "csid", "test_id", "device_id", "score", "suggestion_rank"
    )


MIN_DAY_TESTS = 20
MIN_TRAINING_DAYS = 5
RANGE_SIGMAS = 3.0
#: Least spread of a learned range, in points: a history that never varied is no promise.
MIN_SPREAD = 0.5


def daily_metric_anomaly_model(rep: DataFrame, sigmas: float = RANGE_SIGMAS) -> DataFrame:
    """Days outside the range learned from each market's earlier half-years.

    Daily access and task success per market, carrier, test type and local
    day (market sets only, days with at least 20 tests).  For each
    half-year, the expected value and spread are the mean and standard
    deviation of the same market, carrier, type and measure over all
    earlier half-years (at least 5 days); a day is flagged when it lies
    more than ``sigmas`` deviations away.  A spread below ``MIN_SPREAD``
    counts as that much, a constant history included.
    """
    market = rep.filter((F.col("set_type_id") == 1) & F.col("loc_day").isNotNull())
    keys = ["market_id", "carrier", "test_type_id"]
    days = market.groupBy(*keys, "product_period", "loc_day").agg(
        F.count(F.lit(1)).alias("n"),
        pct(count_if(flags.is_true(flags.ACCESS)), count_if(F.col(flags.ACCESS).isNotNull())).alias(
            "acc"
        ),
        pct(count_if(flags.is_true(flags.TASK)), count_if(F.col(flags.TASK).isNotNull())).alias("task"),
    ).filter(F.col("n") >= MIN_DAY_TESTS)
    long = days.select(
        *keys,
        "product_period",
        "loc_day",
        F.explode(
            F.array(
                F.struct(F.lit("acc").alias("measure"), F.col("acc").cast("double").alias("value")),
                F.struct(F.lit("task").alias("measure"), F.col("task").cast("double").alias("value")),
            )
        ).alias("_m"),
    ).select(*keys, "product_period", "loc_day", "_m.measure", "_m.value").filter(
        F.col("value").isNotNull()
    )
    gkeys = keys + ["measure"]
    # Each day also counts for all later half-years of its series, which are few.
    periods = long.groupBy(*gkeys).agg(F.collect_set("product_period").alias("periods"))
    later = F.filter("periods", lambda p: p > F.col("product_period"))
    history = join_null_safe(long, periods, gkeys).select(*gkeys, "value", F.explode(later).alias("product_period"))
    learned = (
        history.groupBy(*gkeys, "product_period")
        .agg(F.count(F.lit(1)).alias("k"), F.avg("value").alias("expected"), F.stddev_samp("value").alias("spread"))
        .filter(F.col("k") >= MIN_TRAINING_DAYS)
        .select(*gkeys, "product_period", "expected", F.greatest("spread", F.lit(MIN_SPREAD)).alias("spread"))
    )
    j = join_null_safe(long, learned, gkeys + ["product_period"], "inner")
    z = (F.col("value") - F.col("expected")) / F.col("spread")
    return j.filter(F.abs(z) > sigmas).select(
        *keys,
        "product_period",
        "loc_day",
        "measure",
        "value",
        "expected",
        (F.col("expected") - sigmas * F.col("spread")).alias("lower"),
        (F.col("expected") + sigmas * F.col("spread")).alias("upper"),
        z.alias("z"),
    )
