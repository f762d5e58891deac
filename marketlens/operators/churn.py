"""Churn: who stops buying, what distinguishes them, and who is likely next.

A person churns when they place no delivered order within ``window_days``
(180) of a date. Everything here is built on one feature table,
``customer_features(as_of)``: per person with a delivered order on or before
a date, figures computed only from data dated on or before it.

* Training: the reference date R is the latest delivered purchase date and
  the cutoff C = R - window. The population is the people with a delivered
  order on or before C, the label is 1 when they have none after C, and the
  features are taken as of C, so the model never sees the period it predicts.
* ``churn_characteristics`` compares the features of churned and returning
  people at C, exactly (no model).
* ``churn_drivers`` reports the fitted model's standardised coefficients.
* ``current_churn_scores`` applies the model to features as of R, and
  ``high_risk_customers`` lists the people still inside the window who are
  most likely not to come back, each with the factor that pushes hardest.

The logistic regression comes from ``pyspark.ml``: training is a distributed
tree aggregate over the feature table, so neither the driver nor one task
holds the data. The feature table is materialized once per fit because the
scaler, the optimiser and scoring each read it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import item_revenue, ratio
from ..functions.rules import PURCHASE
from ..functions.stats import desc_rank
from ..runtime import materialize
from .customers import RISK_DAYS, dated_delivered, reference_date

FEATURES = (
    "orders_before", "days_since_last", "tenure_days", "revenue_before", "units_before",
    "avg_review_score", "reviews_before", "payments_before", "avg_installments", "voucher_share",
)

# Values the model uses for averages a person has nothing to average over:
# a neutral review score, a single installment, no voucher payments.
MODEL_DEFAULTS = {"avg_review_score": 3.0, "avg_installments": 1.0, "voucher_share": 0.0}


def held_out_by_suffix(suffixes: tuple[str, ...] = ("0", "1")) -> Callable[[Column], Column]:
    """A held-out rule: ids ending in one of the suffixes are never trained on."""
    def rule(customer_id: Column) -> Column:
        cond = F.lit(False)
        for s in suffixes:
            cond = cond | customer_id.endswith(s)
        return cond
    return rule


def _dated_orders(orders: DataFrame) -> DataFrame:
    return dated_delivered(orders).select(
        "order_id", "customer_unique_id", F.col(PURCHASE).cast("date").alias("_date"))


def customer_features(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                      as_of: Column) -> DataFrame:
    """One row per person with a dated delivered order on or before ``as_of`` (a date).

    Counts and sums cover those orders (their items and payments, and their
    reviews created on or before ``as_of``); days are counted back from
    ``as_of``. Averages with nothing to average are NULL. ``orders`` is the
    order fact; every per-order input is reduced to one row per person before
    the joins, so each join is person to person.
    """
    before = _dated_orders(orders).withColumn("_cut", as_of).where(F.col("_date") <= F.col("_cut"))
    keys = before.select("order_id", "customer_unique_id")  # the same for every join, so it is shuffled once
    per_person = before.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders_before"),
        F.max("_date").alias("_last"), F.min("_date").alias("_first"), F.max("_cut").alias("_cut"),
    )
    item_stats = items.join(keys, "order_id", "inner").groupBy("customer_unique_id").agg(
        F.sum(item_revenue()).cast("double").alias("revenue_before"),
        F.count(F.lit(1)).alias("units_before"))
    pay_stats = payments.join(keys, "order_id", "inner").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("payments_before"),
        F.avg("payment_installments").alias("avg_installments"),
        F.avg((F.col("payment_type") == "voucher").cast("double")).alias("voucher_share"))
    rev_stats = reviews.where(F.col("review_creation_date").cast("date") <= as_of) \
        .join(keys, "order_id", "inner") \
        .groupBy("customer_unique_id").agg(
            F.avg("review_score").alias("avg_review_score"), F.count(F.lit(1)).alias("reviews_before"))
    f = per_person.join(item_stats, "customer_unique_id", "left") \
        .join(pay_stats, "customer_unique_id", "left") \
        .join(rev_stats, "customer_unique_id", "left")
    return f.select(
        "customer_unique_id",
        F.col("orders_before").cast("double").alias("orders_before"),
        F.datediff("_cut", "_last").cast("double").alias("days_since_last"),
        F.datediff("_cut", "_first").cast("double").alias("tenure_days"),
        F.coalesce("revenue_before", F.lit(0.0)).alias("revenue_before"),
        F.coalesce("units_before", F.lit(0)).cast("double").alias("units_before"),
        F.col("avg_review_score").cast("double").alias("avg_review_score"),
        F.coalesce("reviews_before", F.lit(0)).cast("double").alias("reviews_before"),
        F.coalesce("payments_before", F.lit(0)).cast("double").alias("payments_before"),
        F.col("avg_installments").cast("double").alias("avg_installments"),
        F.col("voucher_share").cast("double").alias("voucher_share"),
    )


def churn_training_set(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                       window_days: int = RISK_DAYS) -> DataFrame:
    """Features as of the cutoff C = R - window, and the label: 1 when the person
    has no delivered order purchased after C."""
    cut = F.date_sub(reference_date(orders), window_days)
    back = _dated_orders(orders).where(F.col("_date") > cut) \
        .select("customer_unique_id").distinct().withColumn("_back", F.lit(True))
    feats = customer_features(orders, items, payments, reviews, cut)
    return feats.join(back, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.when(F.col("_back"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("label"),
        *FEATURES)


def model_inputs(features: DataFrame) -> DataFrame:
    """Features with the model's defaults filled in for empty averages."""
    return features.fillna(MODEL_DEFAULTS)


def fit_churn_model(training: DataFrame) -> PipelineModel:
    """Standardise the features and fit a lightly regularised logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(model_inputs(training))


def trained_churn_model(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                        held_out: Callable[[Column], Column] = held_out_by_suffix(),
                        window_days: int = RISK_DAYS) -> tuple[PipelineModel, DataFrame]:
    """The fitted model and the (materialized) labelled feature table it was fitted on."""
    data = materialize(churn_training_set(orders, items, payments, reviews, window_days))
    return fit_churn_model(data.where(~held_out(F.col("customer_unique_id")))), data


def churn_probability(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                      held_out: Callable[[Column], Column] = held_out_by_suffix(),
                      window_days: int = RISK_DAYS) -> DataFrame:
    """Train on people outside the held-out set, then score every person in the population.

    ``orders`` must be the order fact (keyed to the person). Returns
    customer_unique_id, label and churn_probability in [0, 1].
    """
    model, data = trained_churn_model(orders, items, payments, reviews, held_out, window_days)
    scored = model.transform(model_inputs(data))
    return scored.select("customer_unique_id", "label",
                         vector_to_array("probability")[1].alias("churn_probability"))


def churn_characteristics(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                          window_days: int = RISK_DAYS) -> DataFrame:
    """Per feature: its mean among people who churned after the cutoff and among
    those who came back, with how many people have a value in each group.

    One aggregate over the per-person table computes every mean; the single
    result row is then turned into one row per feature.
    """
    data = churn_training_set(orders, items, payments, reviews, window_days)
    churned = F.col("label") == 1
    aggs = []
    for f in FEATURES:
        v = F.col(f)
        aggs += [F.count(F.when(churned, v)).alias(f"{f}__cn"), F.avg(F.when(churned, v)).alias(f"{f}__cm"),
                 F.count(F.when(~churned, v)).alias(f"{f}__rn"), F.avg(F.when(~churned, v)).alias(f"{f}__rm")]
    row = data.agg(*aggs)
    per_feature = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__cn").alias("cn"), F.col(f"{f}__cm").alias("cm"),
                 F.col(f"{f}__rn").alias("rn"), F.col(f"{f}__rm").alias("rm"))
        for f in FEATURES])
    long = row.select(F.inline(per_feature))
    return long.select(
        "feature",
        F.col("cn").cast("long").alias("churned_customers"),
        F.col("cm").cast("double").alias("churned_mean"),
        F.col("rn").cast("long").alias("returning_customers"),
        F.col("rm").cast("double").alias("returning_mean"),
        (F.col("cm") - F.col("rm")).cast("double").alias("difference"),
    )


def _coefficients(model: PipelineModel) -> list[float]:
    """The logistic regression's coefficients, one per standardised feature."""
    return [float(c) for c in model.stages[-1].coefficients.toArray()]


def churn_drivers(model: PipelineModel, data: DataFrame) -> DataFrame:
    """The model's coefficient per standard deviation of each feature, its odds
    ratio, direction, and rank by absolute size.

    ``data`` is the table the model was fitted on; the result is built from
    it so that it stays a Spark plan over the data (one row per feature).
    """
    coefs = _coefficients(model)
    per_feature = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(c).alias("coefficient"))
                            for f, c in zip(FEATURES, coefs)])
    rows = data.limit(1).select(F.inline(per_feature))
    rank = F.row_number().over(Window.orderBy(F.abs("coefficient").desc(), F.asc("feature")))
    return rows.select(
        "feature", F.col("coefficient").cast("double").alias("coefficient_per_sd"),
        F.exp("coefficient").alias("odds_ratio_per_sd"),
        F.when(F.col("coefficient") > 0, F.lit("raises churn"))
        .when(F.col("coefficient") < 0, F.lit("lowers churn")).otherwise(F.lit("none")).alias("direction"),
        rank.cast("int").alias("importance_rank"),
    )


def current_churn_scores(model: PipelineModel, orders: DataFrame, items: DataFrame, payments: DataFrame,
                         reviews: DataFrame) -> DataFrame:
    """Every buying person scored on features as of the latest delivered purchase
    date, with the feature that adds most to their churn odds.

    A feature's contribution is its coefficient times the person's
    standardised value; ``main_risk_factor`` is the largest one.
    """
    feats = customer_features(orders, items, payments, reviews, reference_date(orders))
    scored = model.transform(model_inputs(feats))
    coefs = F.array(*[F.lit(c) for c in _coefficients(model)])
    names = F.array(*[F.lit(f) for f in FEATURES])
    z = vector_to_array("features")
    weighted = F.zip_with(z, coefs, lambda a, b: a * b)
    contributions = F.zip_with(weighted, names, lambda c, f: F.struct(c.alias("c"), f.alias("f")))
    top = F.array_max(contributions)
    return scored.select(
        "customer_unique_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("orders_before").cast("long").alias("total_orders"),
        F.col("days_since_last").cast("int").alias("days_since_last_order"),
        F.col("revenue_before").alias("total_revenue"),
        top["f"].alias("main_risk_factor"),
    )


def high_risk_customers(scores: DataFrame, k: int = 100, window_days: int = RISK_DAYS) -> DataFrame:
    """The k people not yet past the churn window who are most likely not to buy again.

    People whose last order is more than ``window_days`` old have already
    churned by the threshold rule; the list is of those a retention action
    can still reach. A distributed top-k (each task keeps its best k), then
    the k survivors are numbered; ties go to the smaller id.
    """
    order = [F.desc("churn_probability"), F.asc("customer_unique_id")]
    top = scores.where(F.col("days_since_last_order") <= window_days).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "customer_unique_id", "churn_probability", "total_orders", "days_since_last_order",
                      "total_revenue", "main_risk_factor")


def churn_model_evaluation(scored: DataFrame, held_out: Callable[[Column], Column] = held_out_by_suffix()) -> DataFrame:
    """Precision and recall on the held-out people at each threshold from 0 to 100 percent, and the AUC.

    ``scored`` is the result of ``churn_probability``. A person is flagged when
    their probability is at least the threshold. People are counted by the
    highest threshold that flags them, so the running totals cover 101 rows.

    The AUC is exact. With people ranked from the highest probability down and
    tied people sharing their mean rank, the ranks of those who came back,
    less the least that these could add up to, count the pairs in the right order.
    """
    people = scored.where(held_out(F.col("customer_unique_id")))
    churned = F.col("label") == 1
    highest = F.size(F.filter(F.sequence(F.lit(0), F.lit(100)), lambda t: F.col("churn_probability") >= t / 100)) - 1
    counts = people.groupBy(highest.alias("threshold_pct")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(churned).alias("_churned"))
    thresholds = people.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold_pct"))
    down, whole = Window.orderBy(F.desc("threshold_pct")), Window.partitionBy()
    total = lambda c, over: F.coalesce(F.sum(c).over(over), F.lit(0)).cast("long")
    table = thresholds.join(counts, "threshold_pct", "left").select(
        "threshold_pct", total("_n", whole).alias("people"), total("_churned", whole).alias("churned"),
        total("_n", down).alias("flagged"), total("_churned", down).alias("flagged_churned"))

    tied = desc_rank(people, "churn_probability", "_rank").groupBy("churn_probability", "_rank").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~churned).alias("_back"))
    back, lost = F.sum("_back").cast("double"), F.sum(F.col("_n") - F.col("_back")).cast("double")
    ranks = F.sum(F.col("_back") * (F.col("_rank") + (F.col("_n") - 1) / 2))
    auc = tied.agg(F.try_divide(ranks - back * (back + 1) / 2, back * lost)).scalar()
    return table.select("*", ratio("flagged_churned", "flagged").alias("precision"),
                        ratio("flagged_churned", "churned").alias("recall"), auc.alias("auc"))


# What each feature is called in an explanation.
FACTS = {
    "orders_before": "number of orders",
    "days_since_last": "number of days since the last order",
    "tenure_days": "number of days since the first order",
    "revenue_before": "total spending",
    "units_before": "number of products bought",
    "avg_review_score": "average review score",
    "reviews_before": "number of reviews",
    "payments_before": "number of payments",
    "avg_installments": "average number of installments",
    "voucher_share": "share of payments made by voucher",
}


def churn_explanations(model: PipelineModel, data: DataFrame) -> DataFrame:
    """Every factor behind each person's churn probability, strongest first, in plain words.

    ``data`` is the model's feature table. A factor's contribution is its
    coefficient times the person's distance from the average customer, in
    standard deviations; with the model's constant they add up to the log-odds.
    """
    given = data.withColumn("_given", F.struct(*FEATURES))
    scored = model.transform(model_inputs(given))
    z = vector_to_array("features")
    factors = []
    for i, (feature, coefficient) in enumerate(zip(FEATURES, _coefficients(model))):
        contribution = z[i] * F.lit(coefficient)
        value = F.col(f"_given.{feature}")
        percent = feature == "voucher_share"
        number = F.regexp_replace(F.format_number(value * 100 if percent else value, 2), r"\.?0+$", "")
        shown = F.concat(number, F.lit("%" if percent else ""))
        effect = F.when(contribution > 0, F.lit("raises")).when(contribution < 0, F.lit("lowers")).otherwise(F.lit("does not change"))
        sentence = F.concat(F.lit(f"The {FACTS[feature]} is "), F.coalesce(shown, F.lit("missing")), F.lit(", which "),
                            effect, F.lit(" the risk that this customer does not return."))
        factors.append(F.struct((-F.abs(contribution)).alias("weakness"), F.lit(FACTS[feature]).alias("factor"),
                                contribution.alias("contribution"), sentence.alias("explanation")))
    ranked = scored.select("customer_unique_id", vector_to_array("probability")[1].alias("churn_probability"),
                           F.posexplode(F.array_sort(F.array(*factors))).alias("place", "f"))
    return ranked.select("customer_unique_id", "churn_probability", (F.col("place") + 1).cast("int").alias("factor_rank"),
                         "f.factor", "f.contribution", "f.explanation")


def churn_window_validation(orders: DataFrame) -> DataFrame:
    """After each number of silent days, how likely is a customer still to return?

    Every purchase date of a person starts a wait for the next one. Waits without
    a next purchase are open at the latest purchase date and count only as long as
    they were observed (the product-limit estimate), so recent customers are not
    taken for lost ones. A churn window is right where ``later_return_share``, the
    share of those still silent who come back within the days observed, is small.
    The windows without a partition run over one row per day of the calendar.
    """
    dates = _dated_orders(orders).select("customer_unique_id", "_date").distinct()
    following = F.lead("_date").over(Window.partitionBy("customer_unique_id").orderBy("_date"))
    waits = dates.withColumn("_next", following).select(
        F.datediff(F.coalesce("_next", reference_date(orders)), "_date").alias("silent_days"), F.col("_next").isNotNull().alias("_ended"))
    lengths = waits.groupBy("silent_days").agg(F.count("*").alias("_waits"), F.count_if("_ended").alias("returns"))
    days = lengths.agg(F.max("silent_days").alias("_longest")).where(F.col("_longest").isNotNull()) \
        .select(F.explode(F.sequence(F.lit(0), "_longest")).alias("silent_days"))
    by_day = Window.orderBy("silent_days")
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = days.join(lengths, "silent_days", "left").na.fill(0, ["_waits", "returns"]) \
        .withColumn("waiting", F.sum("_waits").over(by_day.rowsBetween(0, Window.unboundedFollowing))) \
        .withColumn("still_silent_share", F.product(1 - F.col("returns") / F.col("waiting")).over(
            by_day.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.last("still_silent_share").over(all_days)
    return table.select(F.col("silent_days").cast("int").alias("silent_days"), "waiting", "returns", "still_silent_share",
                        (1 - F.try_divide(last, "still_silent_share")).alias("later_return_share"))


def customer_churn_features(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                            window_days: int = RISK_DAYS) -> DataFrame:
    """Plain customer figures at the cutoff, with the later outcome as ``label``, for any model.

    The cutoff is ``window_days`` before the latest delivered purchase date. Only
    delivered orders bought, deliveries made and reviews answered on or before it
    count, so nothing later changes a feature. Items, payments and reviews are
    reduced per order before they meet the person.
    """
    cut = F.date_sub(reference_date(orders), window_days)
    dated = dated_delivered(orders).select(
        "order_id", "customer_unique_id", F.col(PURCHASE).cast("date").alias("_date"), cut.alias("_cut"),
        F.col("order_delivered_customer_date").cast("date").alias("_delivered"),
        F.col("order_estimated_delivery_date").cast("date").alias("_estimated"))
    later = dated.where(F.col("_date") > F.col("_cut")).select("customer_unique_id").distinct().withColumn("_back", F.lit(0))
    per_order = items.groupBy("order_id").agg(F.count("*").alias("_units"), F.sum(item_revenue()).alias("_revenue"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"), F.max("payment_installments").alias("_installments"))
    scored = reviews.where(F.col("review_score").between(1, 5) & (F.col("review_answer_timestamp").cast("date") <= cut)) \
        .groupBy("order_id").agg(F.sum("review_score").alias("_score"), F.count("*").alias("_reviews"))
    known = dated.where(F.col("_date") <= F.col("_cut"))
    for part in (per_order, paid, scored):
        known = known.join(part, "order_id", "left")
    late = (F.col("_delivered") <= F.col("_cut")) & (F.col("_delivered") > F.col("_estimated"))
    none = F.lit(0)
    people = known.groupBy("customer_unique_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("_units"), none).alias("units"),
        F.coalesce(F.sum("_revenue"), none).cast("double").alias("revenue"),
        F.datediff(F.max("_cut"), F.max("_date")).alias("recency_days"),
        F.datediff(F.max("_date"), F.min("_date")).alias("lifetime_days"),
        F.coalesce(F.sum("_paid"), none).cast("double").alias("payment_value"),
        F.max("_installments").alias("max_installments"), F.count_if(late).alias("late_deliveries"),
        ratio(F.sum("_score"), F.sum("_reviews")).alias("avg_review_score"))
    return people.join(later, "customer_unique_id", "left").withColumn("label", F.coalesce("_back", F.lit(1))).drop("_back")
