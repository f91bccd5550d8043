"""Scored-log jobs: live filter, rounded view, retention and live tails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlot.operators import live
from motorlot.plans.common import new_table_path, start, table, write_and_read
from motorlot.sources.tables import table_path
from motorlot.streams.scored_log import run_to_sink, tail_scored

# The live page's viewer filter used by the bundled jobs.
VIEWER = live.LiveFilterSpec(
    exclude_brands="ВАЗ, ГАЗ",
    exclude_models="Lanos",
    year_from=2000,
    year_to=2018,
    price_from=0,
    price_to=20000,
)


def live_filter_scored(spark: SparkSession, folder: str) -> DataFrame:
    """The scored log through the viewer's exclusion and range filter."""
    start(spark)
    return live.live_filter(table(spark, folder, "scored_log"), VIEWER)


def floor_scored_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored row with measures rounded down and NaN shown as missing."""
    start(spark)
    return live.floor_measures(table(spark, folder, "scored_log"))


def retain_recent_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the 1,000 most recent inserts and write them as the new log."""
    start(spark)
    kept = live.retain_recent(table(spark, folder, "scored_log"), 1000)
    return write_and_read(kept, new_table_path(spark, "scored_log_retained"))


def tail_scored_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the scored log from its start into a checkpointed sink."""
    start(spark)
    work = new_table_path(spark, "tail_scored")
    stream = tail_scored(spark, table_path(folder, "scored_log"))
    return run_to_sink(stream, f"{work}/out", f"{work}/checkpoint")


def watch_scored_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live viewer: tail, filter with this viewer's spec, round measures down."""
    start(spark)
    work = new_table_path(spark, "watch_scored")
    stream = live.floor_measures(live.live_filter(tail_scored(spark, table_path(folder, "scored_log")), VIEWER))
    return run_to_sink(stream, f"{work}/out", f"{work}/checkpoint")


_VIEWER_WHERE = """
WHERE (category IS NULL OR category NOT IN ('ВАЗ', 'ГАЗ'))
  AND (model IS NULL OR model NOT IN ('Lanos'))
  AND year BETWEEN 2000 AND 2018 AND NOT isnan(year)
  AND price_usd BETWEEN 0 AND 20000 AND NOT isnan(price_usd)
"""

_FLOORED = """
SELECT seq, link, category,
       CAST(floor(CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END) AS BIGINT) AS price_usd,
       CAST(floor(CASE WHEN isnan(engine_cubic_cm) THEN NULL ELSE engine_cubic_cm END) AS BIGINT) AS engine_cubic_cm,
       CAST(floor(CASE WHEN isnan(race_km) THEN NULL ELSE race_km END) AS BIGINT) AS race_km,
       model, year, published,
       CAST(floor(CASE WHEN isnan(prediction) THEN NULL ELSE prediction END) AS BIGINT) AS prediction,
       model_name, model_owner
FROM scored_log
"""

LIVE_FILTER_SCORED_SQL = "SELECT * FROM scored_log" + _VIEWER_WHERE
FLOOR_SCORED_MEASURES_SQL = _FLOORED
RETAIN_RECENT_SCORED_SQL = "SELECT * FROM scored_log ORDER BY seq DESC LIMIT 1000"
TAIL_SCORED_LOG_SQL = "SELECT * FROM scored_log"
WATCH_SCORED_STREAM_SQL = _FLOORED + _VIEWER_WHERE
