"""Water-sensor jobs over ``sensor_lines`` (``line_id``, ``line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.functions.render import in_calendar_range, sensor_text, utc_hour_text
from tidal.functions.sensor import parse_sensor_lines, parsed_columns, topic_key
from tidal.operators.udfs import per_key
from tidal.sinks.files import read_bucketed_lines, write_bucketed_lines
from tidal.sources.tables import read_table


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_lines")


def sensor_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_sensor_lines(sensor_lines(spark, folder))[0]


def sensor_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return parse_sensor_lines(sensor_lines(spark, folder))[1]


def run_sensor_parse(spark: SparkSession, folder: str, readings_path: str, rejects_path: str,
                     mode: str = "errorifexists") -> None:
    """The whole parsing job: write the readings, and the lines that do not parse with a reason."""
    sensor_parse(spark, folder).write.mode(mode).parquet(readings_path)
    sensor_rejects(spark, folder).write.mode(mode).parquet(rejects_path)


def render_sensor_records(spark: SparkSession, folder: str) -> DataFrame:
    readings = sensor_parse(spark, folder)
    return readings.select("line_id", sensor_text(F.col("id"), F.col("ts"), F.col("vc")).alias("text"))


class AlarmPeriods:
    """Longest runs of readings above a level, from one sensor's readings in order."""

    def __init__(self):
        self.period = None

    def eval(self, reading, level: int):
        if reading["vc"] > level:
            first, sensor, start, _, n, highest = self.period or (reading["line_id"], reading["id"], reading["ts"], None, 0, reading["vc"])
            self.period = first, sensor, start, reading["ts"], n + 1, max(highest, reading["vc"])
        else:
            yield from self.terminate()

    def terminate(self):
        if self.period:
            yield self.period
        self.period = None


def sensor_periods(readings: DataFrame, level: int = 500, handler: type = AlarmPeriods,
                   schema: str = "first_line_id bigint, id string, start_ts bigint, end_ts bigint, readings bigint, max_vc int") -> DataFrame:
    """What a ``handler`` finds in each sensor's readings (line_id, id, ts, vc) by time; by default, alarm periods."""
    return per_key(readings, handler, "id", ["ts", "line_id"], schema, level)


def sensor_alarm_periods(spark: SparkSession, folder: str, level: int = 500) -> DataFrame:
    return sensor_periods(sensor_parse(spark, folder), level)


def run_sensor_alarms(lines: DataFrame, alarms_path: str, rejects_path: str, level: int = 500, mode: str = "errorifexists") -> None:
    """The whole alarm job: write the periods above ``level``, and the lines that do not parse with a reason."""
    readings, rejects = parse_sensor_lines(lines)
    sensor_periods(readings, level).write.mode(mode).parquet(alarms_path)
    rejects.write.mode(mode).parquet(rejects_path)


def hourly_layout(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed lines with their UTC hour bucket, and parsed lines whose time is outside years 1-9999."""
    parsed, _, ts, _ = parsed_columns(F.col("line"))
    timed = lines.where(parsed).withColumn("ts", ts)
    ok = in_calendar_range(F.col("ts"))
    placed = timed.where(ok).select("line_id", F.col("line").alias("value"),
                                     utc_hour_text(F.col("ts")).alias("bucket"))
    rejects = timed.where(~ok).select("line_id", "line", F.lit("time outside years 1-9999").alias("reason"))
    return placed, rejects


def write_hourly_files(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write each parsed line into its hour folder; returns the rejects."""
    placed, rejects = hourly_layout(sensor_lines(spark, folder))
    write_bucketed_lines(placed.select("value", "bucket"), out_path)
    return rejects


def sensor_hourly_layout(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_layout(sensor_lines(spark, folder))[0]


def read_hourly_files(spark: SparkSession, out_path: str) -> DataFrame:
    return read_bucketed_lines(spark, out_path)


def keyed_records(lines: DataFrame, topic: str = "ws") -> tuple[DataFrame, DataFrame]:
    """Topic records (line_id, topic, key, value) keyed by the text before the first comma, and rejects."""
    key = topic_key(F.col("line"))
    flagged = lines.withColumn("_key", key)
    records = flagged.where(F.col("_key").isNotNull()).select(
        "line_id", F.lit(topic).alias("topic"), F.encode("_key", "UTF-8").alias("key"),
        F.encode("line", "UTF-8").alias("value"))
    rejects = flagged.where(F.col("_key").isNull()).select("line_id", "line",
                                                          F.lit("line has no key").alias("reason"))
    return records, rejects


# ---------------------------------------------------------------- the same results as SQL (DuckDB)
# Independent statements of the same results over a view ``sensor_lines``.

SENSOR_PARSE_SQL = """
WITH f AS (SELECT line_id, line, string_split(line, ',') AS parts FROM sensor_lines)
SELECT line_id, parts[1] AS id, try_cast(parts[2] AS BIGINT) AS ts, try_cast(parts[3] AS INTEGER) AS vc
FROM f
WHERE regexp_full_match(coalesce(parts[2], ''), '[+-]?[0-9]+') AND regexp_full_match(coalesce(parts[3], ''), '[+-]?[0-9]+')
  AND try_cast(parts[2] AS BIGINT) IS NOT NULL AND try_cast(parts[3] AS INTEGER) IS NOT NULL"""
RENDER_SENSOR_RECORDS_SQL = f"""
SELECT line_id, 'WaterSensor{{id=''' || id || ''', ts=' || ts || ', vc=' || vc || '}}' AS text
FROM ({SENSOR_PARSE_SQL})"""
SENSOR_HOURLY_FILES_SQL = f"""
SELECT p.line_id, s.line AS value,
       strftime(make_timestamp(p.ts * 1000), '%Y-%m-%d %H') AS bucket
FROM ({SENSOR_PARSE_SQL}) p JOIN sensor_lines s USING (line_id)
WHERE p.ts BETWEEN -62135596800000 AND 253402300799999"""
SENSOR_TOPIC_KEYED_SQL = """
SELECT line_id, 'ws' AS topic, encode(split_part(line, ',', 1)) AS key, encode(line) AS value
FROM sensor_lines WHERE NOT regexp_full_match(line, ',+')"""
SENSOR_ALARM_PERIODS_SQL = f"""
WITH r AS (SELECT *, count(*) FILTER (WHERE vc <= 500) OVER (PARTITION BY id ORDER BY ts, line_id) AS run FROM ({SENSOR_PARSE_SQL}))
SELECT list(line_id ORDER BY ts, line_id)[1] AS first_line_id, id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(vc) AS max_vc
FROM r WHERE vc > 500 GROUP BY id, run"""
