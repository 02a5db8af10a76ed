"""Learned views: lead times, cancellations and ship days of orders,
customer segments and a daily volume forecast.

Training runs on Spark MLlib (distributed gradient steps over the
examples); examples are one row per order or customer, built with ordinary
aggregations. Features are hashed, so no dictionary of customers or
materials is gathered on the Spark driver, and are written once, as training
and scoring both read them. Each function returns an evaluation or prediction
table; splits are by a hash of the key, so they are stable across runs.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabline.config import DEFAULT, ReportConfig
from slabline.functions.dates import business_lead_time, event_time, parse_iso_day, received_day
from slabline.functions.text import event_day, material_key
from slabline.operators.lines import LEAD_LINES, REGION_LINES, aliased_type, is_sample, report_lines
from slabline.plans.orders import is_numbered, open_order_backlog, status_key
from slabline.plans.planning import company_holidays
from slabline.plans.trends import daily_sqft
from slabline.sources.tables import written_once

HASH_FEATURES = 1 << 14
SEED = 17


def held_out(key: Column, share_percent: int = 20) -> Column:
    """True for the stable ``share_percent`` of keys kept for testing."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < share_percent


def lead_time_examples(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One example per numbered order: its mean business-day lead time over
    the lead-time report's lines, with region, aliased type, material and
    month of receipt."""
    lines = report_lines(
        events,
        LEAD_LINES,
        cfg,
        {
            "region": F.col("regionName"),
            "type": aliased_type(cfg),
            "material": material_key("material"),
            "received": received_day("receivedDate"),
        },
    ).where(F.col("orderNumber") != 0)
    return lines.groupBy("orderNumber").agg(
        F.avg("dimension").alias("label"),
        F.coalesce(F.min("region"), F.lit("")).alias("region"),
        F.coalesce(F.min("type"), F.lit("")).alias("type"),
        F.coalesce(F.min("material"), F.lit("")).alias("material"),
        F.date_format(F.min("received"), "MM").alias("month"),
    )


def _regression_metrics(predictions: DataFrame, baseline: Column, split: str) -> DataFrame:
    err = F.col("prediction") - F.col("label")
    base_err = baseline - F.col("label")
    return predictions.agg(
        F.lit(split).alias("split"),
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(base_err)).alias("baseline_mae"),
    )


def lead_time_model(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Fit a regularised linear model of an order's lead time on hashed
    region, type, material and month of receipt; report error on the
    training and held-out orders beside always predicting the training
    mean."""
    examples = written_once(
        lead_time_examples(events, cfg).withColumn("test", held_out(F.col("orderNumber"))), "lead-time-examples")
    train = examples.where(~F.col("test"))
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["region", "type", "material", "month"],
                categoricalCols=["region", "type", "material", "month"],
                outputCol="features",
                numFeatures=HASH_FEATURES,
            ),
            LinearRegression(regParam=0.05, elasticNetParam=0.0, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(examples)
    return _regression_metrics(scored.where(~F.col("test")), F.lit(mean), "train").unionByName(
        _regression_metrics(scored.where(F.col("test")), F.lit(mean), "test")
    )


def cancellation_examples(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One example per numbered, non-sample order with an Accepted row:
    label 1 when it is logged as Cancelled at or after its first acceptance;
    customer, region, aliased type and its set of materials."""
    rows = events.where(is_numbered() & ~is_sample(cfg)).select(
        "orderNumber",
        "customerCode",
        "regionName",
        aliased_type(cfg).alias("type"),
        material_key("material").alias("material"),
        F.col("orderStatus"),
        event_time("eventDate").alias("t"),
    )
    orders = rows.groupBy("orderNumber").agg(
        F.min(F.when(F.col("orderStatus") == "Accepted", F.col("t"))).alias("accepted"),
        F.max(F.when(F.col("orderStatus") == "Cancelled", F.col("t"))).alias("cancelled"),
        F.coalesce(F.min("customerCode"), F.lit("")).alias("customer"),
        F.coalesce(F.min("regionName"), F.lit("")).alias("region"),
        F.coalesce(F.min("type"), F.lit("")).alias("type"),
        F.collect_set("material").alias("materials"),
    )
    later = F.coalesce(F.col("cancelled") >= F.col("accepted"), F.lit(False))
    return orders.where(F.col("accepted").isNotNull()).withColumn("label", later.cast("double")).drop(
        "accepted", "cancelled")


def cancellation_model(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each accepted order's chance of being cancelled, by a logistic model
    fitted on four fifths of them: orderNumber, split (train or test),
    cancelled (whether it was) and probability."""
    examples = written_once(
        cancellation_examples(events, cfg).withColumn("test", held_out(F.col("orderNumber"))), "cancellation-examples")
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["customer", "region", "type"],
                categoricalCols=["customer", "region", "type"],
                outputCol="categorical",
                numFeatures=HASH_FEATURES,
            ),
            HashingTF(inputCol="materials", outputCol="material_set", numFeatures=1 << 10, binary=True),
            VectorAssembler(inputCols=["categorical", "material_set"], outputCol="features"),
            LogisticRegression(regParam=0.1, maxIter=50),
        ]
    )
    model = pipeline.fit(examples.where(~F.col("test")))
    return model.transform(examples).select(
        "orderNumber",
        F.when(F.col("test"), "test").otherwise("train").alias("split"),
        (F.col("label") == 1).alias("cancelled"),
        vector_to_array("probability")[1].alias("probability"),
    )


def area_under_roc(predictions: DataFrame) -> float:
    """How well the probabilities of ``cancellation_model`` rank its orders:
    1 is perfect, 0.5 is chance."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=1000)
    return evaluator.evaluate(predictions.select("probability", F.col("cancelled").cast("double").alias("label")))


MATERIAL_BUCKETS = 256
TYPE_BUCKETS = 64


def customer_features(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per customer: the shares of materials and order types in its accepted
    lines, hashed into a fixed number of buckets, and its mean monthly
    accepted square feet. Lines are counted per customer, month, material and
    type first, so a large customer's never meet in one task."""
    lines = report_lines(
        events,
        REGION_LINES,
        cfg,
        {"customerCode": F.col("customerCode"), "material": material_key("material"), "type": aliased_type(cfg)},
    ).where((F.col("status") == "Accepted") & F.col("customerCode").isNotNull())
    bucket = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    cells = lines.groupBy(
        "customerCode", F.substring("eventDay", 1, 7).alias("month"),
        bucket("material", MATERIAL_BUCKETS).alias("material"),
        (bucket("type", TYPE_BUCKETS) + MATERIAL_BUCKETS).alias("type"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("sqft").alias("sqft"))
    totals = cells.groupBy("customerCode").agg(
        F.sum("lines").alias("lines"), F.sum("sqft").alias("sqft"), F.count_distinct("month").alias("months"))
    buckets = cells.select("customerCode", F.explode(F.array("material", "type")).alias("bucket"), "lines").groupBy(
        "customerCode", "bucket").agg(F.sum("lines").alias("n"))
    counts = buckets.groupBy("customerCode").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("counts"))
    places = F.sequence(F.lit(0), F.lit(MATERIAL_BUCKETS + TYPE_BUCKETS - 1))
    share = lambda i: F.coalesce(F.try_element_at("counts", i), F.lit(0)) / F.col("lines")
    return totals.join(counts, "customerCode").select(
        "customerCode", "lines", "sqft", "months",
        F.log1p(F.greatest(F.col("sqft"), F.lit(0)) / F.col("months")).alias("monthly_sqft"),
        F.transform(places, share).alias("shares"),
    )


#: What a tenfold monthly volume counts beside a full change of material,
#: which moves two shares by 1.
VOLUME_WEIGHT = 0.1


def customer_mix_clusters(events: DataFrame, cfg: ReportConfig = DEFAULT, k: int = 4) -> DataFrame:
    """Customer segments: k-means over the shares of materials and order
    types in a customer's accepted lines and, with less weight, the logarithm
    of its monthly volume."""
    volume = F.col("monthly_sqft") * (VOLUME_WEIGHT / float(np.log(10)))
    features = written_once(customer_features(events, cfg), "customer-features").withColumn(
        "features", array_to_vector(F.concat("shares", F.array(volume))))
    model = KMeans(k=k, seed=SEED, maxIter=30).fit(features)
    return model.transform(features).select(
        "customerCode", F.col("prediction").cast("int").alias("segment"), "lines", "sqft", "months", "monthly_sqft"
    )


OPEN_STAGES = ("accepted", "on hold", "fabricated")


def order_stages(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per numbered, non-sample order and open stage it reached: the
    stage's first day, the order's least region and type, and the first day
    it was shipped and cancelled, if it was."""
    day = parse_iso_day(event_day("eventDate"))
    rows = events.where(is_numbered() & ~is_sample(cfg) & day.isNotNull()).select(
        "orderNumber", F.trim(F.coalesce("regionName", F.lit(""))).alias("region"),
        F.coalesce(aliased_type(cfg), F.lit("")).alias("type"), status_key().alias("stage"), day.alias("day"))
    reached = rows.groupBy("orderNumber", "region", "type", "stage").agg(F.min("day").alias("day"))
    order = Window.partitionBy("orderNumber")
    first = lambda status: F.min(F.when(F.col("stage") == status, F.col("day"))).over(order)
    return reached.select(
        "orderNumber", "stage", "day", F.min("region").over(order).alias("region"), F.min("type").over(order).alias("type"),
        first("shipped").alias("shipped"), first("cancelled").alias("cancelled"),
    ).where(F.col("stage").isin(*OPEN_STAGES)).groupBy(
        "orderNumber", "stage", "region", "type", "shipped", "cancelled").agg(F.min("day").alias("day"))


def last_event_day(events: DataFrame) -> _dt.date:
    return events.agg(F.max(parse_iso_day(event_day("eventDate")))).first()[0]


#: Working days ahead for which a ship day can be named, about two years.
SHIP_HORIZON = 500


def expected_ship_days(
    events: DataFrame, holidays: DataFrame, cfg: ReportConfig = DEFAULT,
    today: _dt.date | None = None, settled_after: int = 60,
) -> DataFrame:
    """The day each open order is expected to ship, as seen on ``today`` (the
    last event day by default).

    A linear model learns the working days from entering a stage to shipping
    from the stage, region, type and the orders open in the shop that day.
    Stages entered in the last ``settled_after`` days are not learned from:
    only the quick ones among them have shipped. An open order is judged by
    the stage it entered last; one that is overdue is expected on the next
    working day, and ``days_overdue`` tells for how many working days it has
    been. At least one order must have shipped."""
    today = today or last_event_day(events)
    closed = company_holidays(holidays)
    stages = written_once(order_stages(events, cfg).where(F.col("day") <= F.lit(today)), "order-stages")
    load = open_order_backlog(events, cfg.with_options(calendar_end=today.isoformat())).select("day", "open_orders")
    load = written_once(load, "shop-load")

    waited = lambda end: business_lead_time(F.col("day"), end, closed) - 1
    shipped = stages.where(F.col("shipped") >= F.col("day")).join(load, "day").withColumn(
        "label", waited(F.col("shipped")).cast("double"))
    settled = shipped.where(F.col("day") < F.lit(today - _dt.timedelta(days=settled_after)))
    features = ["stage", "region", "type"]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=[*features, "open_orders"], categoricalCols=features, outputCol="features", numFeatures=1 << 10),
        LinearRegression(regParam=0.05, solver="normal"),
    ]).fit(shipped if settled.isEmpty() else settled)

    latest = Window.partitionBy("orderNumber").orderBy(
        F.desc("day"), F.desc(F.array_position(F.array(*map(F.lit, OPEN_STAGES)), F.col("stage"))))
    still_open = stages.where("shipped IS NULL AND cancelled IS NULL").withColumn("n", F.row_number().over(latest)).where("n = 1")
    open_now = load.where(F.col("day") == F.lit(today)).select("open_orders")
    scored = model.transform(still_open.withColumn("open_orders", F.lit(open_now.first()[0])))
    ahead = (today + _dt.timedelta(days=i) for i in range(1, 2 * SHIP_HORIZON))
    working = [d for d in ahead if d.weekday() < 5 and d not in closed][:SHIP_HORIZON]
    left = F.round(F.col("prediction")).cast("int") - waited(F.lit(today)).cast("int")
    return scored.select(
        "orderNumber", "stage", F.col("day").alias("stage_day"), "region", "type",
        F.element_at(F.lit(working), F.greatest(F.lit(1), F.least(left, F.lit(len(working))))).alias("expected_ship_day"),
        F.greatest(F.lit(0), -left).alias("days_overdue"),
    )


FORECAST_DAYS = 28


def _forecast_region(horizon: int):
    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        """Least squares on a linear trend and day-of-week levels."""
        pdf = pdf.sort_values("day_pos")
        t = pdf["day_pos"].to_numpy(dtype=float)
        dow = pdf["dow"].to_numpy()

        def design(t, dow):
            cols = [np.ones_like(t), t] + [(dow == d).astype(float) for d in range(1, 7)]
            return np.column_stack(cols)

        coef, *_ = np.linalg.lstsq(design(t, dow), pdf["sqft"].to_numpy(dtype=float), rcond=None)
        last_pos, last_day = int(t[-1]), pd.Timestamp(pdf["day"].iloc[-1])
        future_t = np.arange(last_pos + 1, last_pos + 1 + horizon, dtype=float)
        future_days = [last_day + pd.Timedelta(days=i) for i in range(1, horizon + 1)]
        future_dow = np.array([d.dayofweek for d in future_days])
        yhat = design(future_t, future_dow) @ coef
        return pd.DataFrame(
            {
                "region": pdf["region"].iloc[0],
                "eventDay": [d.strftime("%Y-%m-%d") for d in future_days],
                "forecast_sqft": np.maximum(yhat, 0.0),
            }
        )

    return forecast


def daily_volume_forecast(
    events: DataFrame, cfg: ReportConfig = DEFAULT, horizon: int = FORECAST_DAYS, end: str | None = None
) -> DataFrame:
    """Forecast daily accepted square feet per region for ``horizon`` days
    after ``end`` (the last event day by default): a linear trend plus
    day-of-week levels fitted per region on the zero-filled daily series.
    Each region's series is calendar-sized, so one task fits it."""
    end = end or last_event_day(events).isoformat()
    lines = report_lines(events, REGION_LINES, cfg, {"region": F.col("regionName")}).where(
        F.col("status") == "Accepted"
    )
    series = daily_sqft(lines, cfg.calendar_start, end, [("region", cfg.regions)]).select(
        "region",
        "day_pos",
        F.col("eventDay").cast("date").alias("day"),
        ((F.dayofweek(F.col("eventDay").cast("date")) + 5) % 7).alias("dow"),
        F.col("sqft").cast("double").alias("sqft"),
    )
    return series.groupBy("region").applyInPandas(
        _forecast_region(horizon), "region string, eventDay string, forecast_sqft double"
    )
