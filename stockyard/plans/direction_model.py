"""Next-day price direction learnt from broker pressure, top-broker concentration and returns.

Features per (symbol, scrape date ``d``), all built with DataFrame operations:

* ``buy_pressure``: bought / (bought + sold) quantity over the day's periods,
* ``top3_buy_share``: share of the bought quantity held by the three largest net buyers,
* ``top3_sell_share``: the same for the three largest net sellers,
* ``ret_1d``: percent change of the last close on or before ``d``,
* ``ret_5d``: change of that close against the close five trading days earlier.

The label is whether the first close after ``d`` is above the last close on
or before it.  A logistic regression (Spark ML, trained on executors) is
fitted on the earlier 80% of scrape dates and scored on the later 20%.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import workspace_root

FEATURES = ["buy_pressure", "top3_buy_share", "top3_sell_share", "ret_1d", "ret_5d"]


def pressure_features(positions: DataFrame) -> DataFrame:
    """Broker pressure and concentration per (symbol, scrape date)."""
    per_broker = positions.groupBy("symbol", "scraped_date", "broker_id").agg(
        F.sum("buy_qty").alias("b"), F.sum("sell_qty").alias("s"), F.sum("net_qty").alias("n")
    )
    part = Window.partitionBy("symbol", "scraped_date")
    ranked = per_broker.select(
        "*",
        F.row_number().over(part.orderBy(F.col("n").desc(), "broker_id")).alias("__buy_rank"),
        F.row_number().over(part.orderBy(F.col("n").asc(), "broker_id")).alias("__sell_rank"),
    )
    day = ranked.groupBy("symbol", "scraped_date").agg(
        F.sum("b").alias("__b"),
        F.sum("s").alias("__s"),
        F.sum(F.when((F.col("__buy_rank") <= 3) & (F.col("n") > 0), F.col("n")).otherwise(0)).alias("__top_b"),
        F.sum(F.when((F.col("__sell_rank") <= 3) & (F.col("n") < 0), -F.col("n")).otherwise(0)).alias("__top_s"),
    )
    total = (F.col("__b") + F.col("__s")).cast("double")
    return day.select(
        "symbol",
        "scraped_date",
        F.try_divide(F.col("__b").cast("double"), total).alias("buy_pressure"),
        F.try_divide(F.col("__top_b").cast("double"), F.col("__b").cast("double")).alias("top3_buy_share"),
        F.try_divide(F.col("__top_s").cast("double"), F.col("__s").cast("double")).alias("top3_sell_share"),
    )


def labelled_examples(positions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Features joined as of each scrape date to the closes around it, with the next-day label."""
    w = Window.partitionBy("stock_symbol").orderBy("trade_date")
    closes = snapshots.select(
        F.col("stock_symbol").alias("symbol"),
        F.col("trade_date").alias("__d"),
        F.lit(0).alias("__kind"),
        F.struct(
            F.col("closing_price").cast("double").alias("c"),
            F.col("percent_change").cast("double").alias("r1"),
            F.try_divide(
                F.col("closing_price").cast("double"), F.lag("closing_price", 5).over(w).cast("double")
            ).alias("g5"),
        ).alias("__q"),
    )
    feats = pressure_features(positions)
    signals = feats.select(
        "symbol",
        F.col("scraped_date").alias("__d"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(closes.schema["__q"].dataType).alias("__q"),
        *FEATURES[:3],
    )
    both = closes.select("*", *[F.lit(None).cast("double").alias(c) for c in FEATURES[:3]]).unionByName(signals)
    ow = Window.partitionBy("symbol").orderBy("__d", "__kind")
    # Read backwards, the first close after a signal is the last one before it: a running value.
    backwards = Window.partitionBy("symbol").orderBy(F.desc("__d"), F.desc("__kind"))
    marked = both.select(
        "symbol",
        "__d",
        "__kind",
        *FEATURES[:3],
        F.last("__q", ignorenulls=True).over(ow.rowsBetween(Window.unboundedPreceding, 0)).alias("__q0"),
        F.last("__q", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("__q1"),
    ).where(F.col("__kind") == 1)
    return marked.select(
        "symbol",
        F.col("__d").alias("scraped_date"),
        *FEATURES[:3],
        F.col("__q0.r1").alias("ret_1d"),
        ((F.col("__q0.g5") - 1.0) * 100.0).alias("ret_5d"),
        (F.col("__q1.c") > F.col("__q0.c")).cast("double").alias("label"),
    ).dropna(subset=[*FEATURES, "label"])


def fit_and_score(examples: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Fit on the earlier scrape dates, score the later ones; one row of held-out metrics.

    The examples are checkpointed to the shared checkpoint folder first: the
    split, every optimiser pass and the evaluation then read them back instead
    of recomputing the feature joins, and a lost executor costs only a re-read.
    """
    workspace_root(examples.sparkSession)
    examples = examples.checkpoint(eager=True)
    dates = examples.select(F.unix_date("scraped_date").alias("__day"))
    cut = dates.select(F.percentile_approx("__day", train_share)).scalar()
    split = examples.withColumn("__train", F.unix_date("scraped_date") <= cut)
    train = split.where("__train")
    test = split.where("not __train")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    base_rate = train.agg(F.avg("label")).first()[0] or 0.0
    majority = 1.0 if base_rate >= 0.5 else 0.0
    metrics = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )
    return metrics.select(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        "test_rows",
        F.round("test_accuracy", 6).alias("test_accuracy"),
        F.round("majority_accuracy", 6).alias("majority_accuracy"),
        F.round(F.lit(auc), 6).alias("test_auc"),
    )
