"""Predicting how long a refresh run takes, to plan when and how many copies to start.

Each finished run is matched to the row count its mirror copied: the refresh_log row of the same
mirror whose stamp is the latest one at or before the run started (an as-of join, done as a
window over the union of both sides per mirror, so no pair of rows is ever enumerated; a mirror
is copied at most a few times a day, so one mirror's window stays small even when its name is
read by a large share of all statements).
Features are log(1 + rows), the connection (one-hot) and the start hour (one-hot); the label is
log(1 + seconds), because copy times grow roughly in proportion to size.  A linear regression
from Spark ML is fitted on a hash split of the runs and scored on the held-out part, next to a
baseline that predicts the training mean.
"""

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mirrorlake.functions.stamps import parse_stamp
from mirrorlake.operators.runs import run_outcomes
from mirrorlake.plans.lineage import cut

HELD_OUT_PERCENT = 20


def training_rows(refresh_runs: DataFrame, refresh_log: DataFrame, mirrors: DataFrame) -> DataFrame:
    """(run_id, conn_id, hour, n_rows, duration_seconds) of finished runs with a known copy size."""
    runs = (run_outcomes(refresh_runs)
            .filter(F.col("duration_seconds").isNotNull() & F.col("started_at").isNotNull())
            .select("run_id", "table_id", F.col("started_at").alias("t"), "duration_seconds"))
    copies = (refresh_log.filter(F.col("n_rows").isNotNull())
              .select("table_id", parse_stamp(F.col("stamp")).alias("t"), "n_rows")
              .filter(F.col("t").isNotNull()).dropDuplicates(["table_id", "t"]))
    events = (runs.select("table_id", "t", F.lit(1).alias("is_run"), "run_id", "duration_seconds",
                          F.lit(None).cast("long").alias("n_rows"))
              .unionByName(copies.select("table_id", "t", F.lit(0).alias("is_run"),
                                         F.lit(None).cast("long").alias("run_id"),
                                         F.lit(None).cast("long").alias("duration_seconds"), "n_rows")))
    # Copies sort before runs at the same time, so a copy stamped at a run's start counts.
    w = Window.partitionBy("table_id").orderBy("t", "is_run").rowsBetween(Window.unboundedPreceding, 0)
    matched = (events.withColumn("copied", F.last("n_rows", ignorenulls=True).over(w))
               .filter((F.col("is_run") == 1) & F.col("copied").isNotNull()))
    conns = mirrors.groupBy("table_id").agg(F.min("conn_id").alias("conn_id"))
    return (matched.join(conns, "table_id", "left")
            .select("run_id", F.coalesce("conn_id", F.lit("")).alias("conn_id"),
                    F.hour("t").alias("hour"), F.col("copied").alias("n_rows"), "duration_seconds"))


def duration_model(refresh_runs: DataFrame, refresh_log: DataFrame, mirrors: DataFrame, seed: int = 7) -> DataFrame:
    """Held-out quality of the fitted model and of the mean baseline.

    Rows: (model, split, n_runs, rmse_log, mae_log, r2_log), errors on log(1 + seconds).
    """
    # Fitting and scoring read the rows many times: materialise them once in the checkpoint folder.
    rows = cut(training_rows(refresh_runs, refresh_log, mirrors)
            .withColumn("connection", F.concat(F.lit("id "), "conn_id"))  # an id may be empty, the name of a feature may not
            .withColumn("log_rows", F.log1p(F.col("n_rows").cast("double")))
            .withColumn("label", F.log1p(F.col("duration_seconds").cast("double")))
            .withColumn("held_out", F.pmod(F.xxhash64("run_id", F.lit(seed)), F.lit(100)) < HELD_OUT_PERCENT))
    train, test = rows.filter(~F.col("held_out")), rows.filter("held_out")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["connection", "hour"], outputCols=["conn_ix", "hour_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["conn_ix", "hour_ix"], outputCols=["conn_vec", "hour_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["log_rows", "conn_vec", "hour_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ])
    model = pipeline.fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    out = []
    for split, part in (("train", train), ("held_out", test)):
        scored = model.transform(part)
        baseline = part.withColumn("prediction", F.lit(mean))
        for name, df in (("linear", scored), ("mean", baseline)):
            metrics = [RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=m).evaluate(df)
                       for m in ("rmse", "mae", "r2")]
            out.append((name, split, df.count(), *metrics))
    return rows.sparkSession.createDataFrame(
        out, "model string, split string, n_runs long, rmse_log double, mae_log double, r2_log double")
