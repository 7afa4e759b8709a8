"""Trade feed checks: reconciliation against daily bars, and arrival latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide, when

from candlemill.functions.times import day_of, seconds_between, time_bucket_start
from candlemill.functions.validity import is_valid_bar
from candlemill.intraday.cleaning import sound_trades
from candlemill.models.staging import BAR_KEY, deduplicate_bars
from candlemill.operators.candles import HOUR
from candlemill.operators.percentiles import exact_percentile
from candlemill.scratch import materialize

# Delay thresholds in seconds. The lateness report counts the trades that exceed each one.
DELAY_LIMITS = {"over_1m": 60, "over_10m": 600, "over_1h": 3_600}

# Spark won't split a skewed join whose partitioning the next aggregation reuses, so use a separate join key.
_JOIN_KEY = "struct(symbol, date) AS match"


def reconcile(trades: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare trade price range and quantity with the bar per traded symbol and day, and count out-of-range trades."""
    first_day, last_day = trades.agg(day_of(F.min("ts")), day_of(F.max("ts"))).first()
    bars_in_range = raw.filter(
        is_valid_bar() & col("date").between(lit(first_day), lit(last_day))
    )
    bars = deduplicate_bars(bars_in_range).selectExpr(
        _JOIN_KEY, "low AS bar_low", "high AS bar_high", "volume"
    )
    has_bar = col("volume").isNotNull()
    return (
        sound_trades(trades)
        .withColumn("date", day_of("ts"))
        .selectExpr("*", _JOIN_KEY)
        .join(materialize(bars), "match", "left")
        .groupBy(*BAR_KEY, "bar_low", "bar_high", "volume")
        .agg(
            count("*").alias("trade_count"),
            F.min("price").alias("trade_low"),
            F.max("price").alias("trade_high"),
            F.sum("qty").alias("trade_qty"),
            count_if(expr("price NOT BETWEEN bar_low AND bar_high")).alias("outside"),
        )
        .select(
            *BAR_KEY,
            "trade_count",
            "trade_low",
            "trade_high",
            "trade_qty",
            "bar_low",
            "bar_high",
            when(has_bar, col("outside")).alias("outside_count"),
            try_divide("trade_qty", "volume").alias("volume_share"),
            when(~has_bar, "no_bar")
            .when(col("outside") > 0, "outside")
            .otherwise("ok")
            .alias("status"),
        )
    )


def lateness_by_hour(trades: DataFrame) -> DataFrame:
    """Return delivery counts, distinct trade counts and arrival delay statistics per event-time hour."""
    delays = materialize(
        trades.filter("ts IS NOT NULL")
        .groupBy("trade_id", "ts", "received_at")
        .agg(count("*").alias("copies"))
        .select(
            time_bucket_start("ts", HOUR).alias("hour_start"),
            seconds_between("ts", "received_at").alias("delay"),
            "copies",
        )
    )
    hourly_stats = delays.groupBy("hour_start").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("trade_count"),
        count_if(col("delay") < 0).alias("early"),
        *(
            count_if(col("delay") > seconds).alias(name)
            for name, seconds in DELAY_LIMITS.items()
        ),
        F.max("delay").alias("max_delay"),
    )
    p99 = exact_percentile(delays, ["hour_start"], "delay", 99).selectExpr(
        "hour_start", "lower AS p99_delay"
    )
    return hourly_stats.join(p99, "hour_start")
