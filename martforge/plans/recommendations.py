"""Recommending colleagues: who will meet whom in the coming weeks, learned from the interaction log.

A pair's history up to some day is summarised by how often and how lately the two were in contact. Past
days whose following four weeks are known teach a logistic regression how such a history leads to a
meeting; the same summary at the run date then gives every pair its probability. One aggregation over
the log makes the summaries of all days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.dates import start_of_day
from martforge.operators.events import valid_interactions
from martforge.plans.interactions import read_interactions
from martforge.sources.tables import new_run_folder, stage

DEFAULT_AS_OF = dt.date(2026, 10, 5)
# Whole weeks, like all of WINDOWS.
OUTCOME_DAYS = 28
TRAINING_PERIODS = 12
ACTIVE_DAYS = 84
WINDOWS = (7, 28, 84, 364)
PAIR = ["user_id", "object_id"]


def pair_histories(raw: DataFrame, as_of: dt.date, periods: int = TRAINING_PERIODS) -> DataFrame:
    """Summaries of every pair at ``as_of`` (period 0) and at the days 28, 56, ... days before it (1, 2, ...).

    A summary sees only what was started and loaded before its day. ``met`` tells whether the pair met in
    the 28 days from then on, as far as loaded before ``as_of``; it means nothing for period 0.
    """
    now = start_of_day(F.lit(as_of))
    past = raw.where((F.col("started_at") < now) & (F.col("loaded_at") < now))
    valid = valid_interactions(past, columns=("loaded_at",))
    days_before = lambda c: F.datediff(F.lit(as_of), F.to_date(c))
    started, loaded = days_before("started_at"), days_before("loaded_at")
    # No summary counts contacts from this week before as_of on; they only tell when the last one was.
    oldest = (OUTCOME_DAYS * periods + max(WINDOWS)) // 7
    dated = valid.select(
        *PAIR, (F.col("channel") == "meeting").alias("met"), started.alias("age"),
        F.least(F.floor((started - 1) / 7), F.lit(oldest)).cast("int").alias("week"),
        F.least(F.floor((F.least(started, loaded) - 1) / OUTCOME_DAYS), F.lit(periods)).cast("int").alias("known_to"),
    )
    weeks = dated.groupBy(*PAIR, "week", "known_to").agg(
        F.count(F.when(F.col("met"), 1)).alias("meetings"), F.count(F.when(~F.col("met"), 1)).alias("others"),
        F.min("age").alias("contact"), F.min(F.when(F.col("met"), F.col("age"))).alias("meeting"),
    )
    # A pair has few such weeks, at most as many as the periods span, so all its summaries come from one row.
    week = F.struct("week", "known_to", "meetings", "others", "contact", "meeting")
    pairs = weeks.groupBy(*PAIR).agg(F.collect_list(week).alias("weeks"), F.max("known_to").alias("known_to"))
    rows = pairs.select(*PAIR, "weeks", F.explode(F.sequence(F.lit(0), "known_to")).alias("period"))
    rows = rows.withColumn("known", F.filter("weeks", lambda w: w["known_to"] >= F.col("period")))
    start = F.col("period") * (OUTCOME_DAYS // 7)

    def count(kind: str, days: int) -> Column:
        return F.aggregate("known", F.lit(0).cast("bigint"), lambda n, w: n + F.when(w["week"] < start + days // 7, w[kind]).otherwise(0))

    last = lambda kind: F.array_min(F.transform("known", lambda w: w[kind])) - OUTCOME_DAYS * F.col("period")
    outcome = F.exists("weeks", lambda w: (w["meetings"] > 0) & (w["week"] < start) & (w["week"] >= start - OUTCOME_DAYS // 7))
    return rows.select(
        *PAIR, "period", *[count(kind, days).alias(f"{kind}_{days}") for kind in ("meetings", "others") for days in WINDOWS],
        last("contact").alias("last_contact"), last("meeting").alias("last_meeting"), outcome.cast("int").alias("met"),
    )


def features() -> dict[str, Column]:
    """What the regression sees of a summary: counts and days on a logarithmic scale.

    Pairs in touch lately and dormant ones have weights of their own.
    """
    summary = {f"{name}_{days}": F.log1p(f"{name}_{days}") for name in ("meetings", "others") for days in WINDOWS}
    summary |= {
        "last_contact": F.log("last_contact"),
        "last_meeting": F.log(F.coalesce("last_meeting", F.lit(10 * 365))),
        "never_met": F.col("last_meeting").isNull().cast("double"),
        "any": F.lit(1.0),
    }
    active = F.col("last_contact") <= ACTIVE_DAYS
    return {f"{state}_{n}": F.when(own, f).otherwise(0.0) for state, own in (("active", active), ("dormant", ~active)) for n, f in summary.items()}


def meeting_probability(histories: DataFrame) -> Column:
    """Learn from the periods with a known outcome; returns the probability as an expression on a summary."""
    known = histories.where("period > 0").select(F.col("met").cast("double").alias("label"), *[f.cast("double").alias(n) for n, f in features().items()])
    seen = known.agg(F.count("label").alias("n"), F.sum("label").alias("met")).first()
    if not seen["n"] or seen["met"] in (0, seen["n"]):
        return F.lit(float(seen["met"] / seen["n"]) if seen["n"] else 0.0)
    table = VectorAssembler(inputCols=list(features()), outputCol="features").transform(known)
    model = LogisticRegression(regParam=1e-4, maxIter=200, tol=1e-7).fit(table)
    total = F.lit(float(model.intercept))
    for weight, value in zip(model.coefficients.toArray().tolist(), features().values()):
        total = total + F.lit(weight) * value
    return 1 / (1 + F.exp(-total))


def contact_recommendations(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every pair with a past contact, with the probability that it meets within four weeks, ranked per user.

    Probabilities are rounded to six digits, so that ties and their order don't depend on how the work was
    divided. A user's pairs are ranked in one task; their number is bounded by that of the colleagues.
    """
    histories = stage(pair_histories(read_interactions(spark, tables_dir), as_of), new_run_folder(spark, "contact_recommendations"))
    scored = histories.where("period = 0").select(*PAIR, F.round(meeting_probability(histories), 6).alias("meet_score"))
    order = Window.partitionBy("user_id").orderBy(F.desc("meet_score"), "object_id")
    return scored.select("*", F.row_number().over(order).cast("bigint").alias("position"))
