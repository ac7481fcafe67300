"""Click-stream jobs: projections, filters, routing, counts, the running leader.

Inputs are ``click_log`` rows (``click_id``, ``user_name``, ``url``, ``ts_ms``, ``feed``)
read from a caller-supplied folder. Rows with equal ``click_id`` are repeated
deliveries of one click; counting jobs treat them as one. User names and URLs are
exact text: case and trailing spaces make different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.functions.render import event_text
from tidal.operators import routing
from tidal.operators.sequence import plan_blocks, prefix_max, running_count
from tidal.operators.sessions import GAP_MS, sessions, slots
from tidal.sources.tables import read_table

DEFAULT_USER = "kiro_vex"
DEFAULT_OTHER_USER = "loka_0000001"


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_log")


# ---------------------------------------------------------------- per-row transforms

def click_project_user(spark: SparkSession, folder: str) -> DataFrame:
    return clicks(spark, folder).select("user_name")


def click_project_tuple(spark: SparkSession, folder: str) -> DataFrame:
    return clicks(spark, folder).select("user_name", "ts_ms", F.lit(1).cast("int").alias("one"))


def filter_user(df: DataFrame, user: str = DEFAULT_USER) -> DataFrame:
    """Rows whose user_name equals ``user`` exactly (pushed into the parquet scan)."""
    return df.where(F.col("user_name") == F.lit(user))


def filter_keyword(df: DataFrame, keyword: str = "home") -> DataFrame:
    """Rows whose url contains ``keyword`` as a literal, case-sensitive substring."""
    return df.where(F.col("url").contains(F.lit(keyword)))


def click_filter_user(spark: SparkSession, folder: str, user: str = DEFAULT_USER) -> DataFrame:
    return filter_user(clicks(spark, folder), user)


def click_filter_keyword(spark: SparkSession, folder: str, keyword: str = "home") -> DataFrame:
    return filter_keyword(clicks(spark, folder), keyword)


def flatmap_text(df: DataFrame, url_user: str = DEFAULT_USER, render_user: str = DEFAULT_OTHER_USER) -> DataFrame:
    """Zero or one text per click: the url for one user, the rendered click for another."""
    user = F.col("user_name")
    value = (F.when((user == url_user) & F.col("url").isNotNull(), F.col("url"))
              .when(user == render_user, event_text(user, F.col("url"), F.col("ts_ms"))))
    return (df.where(user.isin(url_user, render_user))
              .select(value.alias("value")).where(F.col("value").isNotNull()))


def click_flatmap(spark: SparkSession, folder: str, url_user: str = DEFAULT_USER,
                  render_user: str = DEFAULT_OTHER_USER) -> DataFrame:
    return flatmap_text(clicks(spark, folder), url_user, render_user)


def render_click_records(spark: SparkSession, folder: str) -> DataFrame:
    df = clicks(spark, folder)
    return df.select("click_id", event_text(F.col("user_name"), F.col("url"), F.col("ts_ms")).alias("text"))


# ---------------------------------------------------------------- routing and layout

def click_route_split(spark: SparkSession, folder: str, first: str = DEFAULT_USER,
                      second: str = DEFAULT_OTHER_USER) -> DataFrame:
    return routing.route_by_user(clicks(spark, folder), first, second)


def run_route_split(spark: SparkSession, folder: str, out_path: str, first: str = DEFAULT_USER,
                    second: str = DEFAULT_OTHER_USER) -> None:
    """The split job: one pass over the clicks writes each route to its own folder."""
    routing.write_routes(routing.route_by_user(clicks(spark, folder), first, second), out_path)


def click_key_partition(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    return routing.key_partition(clicks(spark, folder), "user_name", partitions)


def feeds(spark: SparkSession, folder: str, names: tuple[str, str] = ("primary", "secondary")) -> tuple[DataFrame, DataFrame]:
    """The click log's rows of two named feeds."""
    df = clicks(spark, folder)
    return df.where(F.col("feed") == names[0]), df.where(F.col("feed") == names[1])


def click_union(spark: SparkSession, folder: str) -> DataFrame:
    a, b = feeds(spark, folder)
    return routing.union_checked(a, b)


# ---------------------------------------------------------------- counts and the leader

def distinct_clicks(df: DataFrame) -> DataFrame:
    """One row per click of a named user (repeated deliveries share a click_id)."""
    return df.where(F.col("user_name").isNotNull()).select("click_id", "user_name")


def user_counts(df: DataFrame) -> DataFrame:
    """Per user: clicks (distinct click_id) and last_click_id."""
    return (distinct_clicks(df).groupBy("user_name")
            .agg(F.count_distinct("click_id").alias("clicks"), F.max("click_id").alias("last_click_id")))


def clicks_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return user_counts(clicks(spark, folder))


def clicks_per_url(spark: SparkSession, folder: str) -> DataFrame:
    df = clicks(spark, folder).where(F.col("url").isNotNull())
    one_per_click = df.groupBy("click_id").agg(F.first("url").alias("url"), F.first("user_name").alias("user_name"))
    return (one_per_click.groupBy("url")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_name").alias("users")))


def running_user_counts(df: DataFrame, out_col: str = "clicks", plan=None, keep_block: bool = False) -> DataFrame:
    """One row per click: click_id, user_name and that user's clicks so far (skew-safe)."""
    base = distinct_clicks(df)
    return running_count(base, ["user_name"], ["click_id"], out_col, distinct_order=True,
                         plan=plan or plan_blocks(base, "click_id"), keep_block=keep_block)


def clicks_per_user_running(spark: SparkSession, folder: str) -> DataFrame:
    return running_user_counts(clicks(spark, folder)).select("click_id", "user_name", "clicks")


def running_leader(counted: DataFrame, plan=None) -> DataFrame:
    """Add leader and leader_clicks: the max of (count, click_id) over all earlier clicks."""
    plan = plan or plan_blocks(counted, "click_id")
    best = F.struct(F.col("user_clicks").alias("c"), F.col("click_id").alias("at"), F.col("user_name").alias("u"))
    led = prefix_max(counted, "click_id", best, "_lead", plan=plan)
    return led.select("click_id", "user_name", "user_clicks",
                      F.col("_lead.u").alias("leader"), F.col("_lead.c").alias("leader_clicks"))


def top_user_running(spark: SparkSession, folder: str) -> DataFrame:
    log = clicks(spark, folder)
    plan = plan_blocks(distinct_clicks(log), "click_id")
    return running_leader(running_user_counts(log, "user_clicks", plan, keep_block=True), plan)


def run_top_user(spark: SparkSession, folder: str, out_path: str, mode: str = "errorifexists") -> None:
    """The whole leader job: write the leader after each click as parquet."""
    top_user_running(spark, folder).write.mode(mode).parquet(out_path)


def leader_of(counts: DataFrame) -> DataFrame:
    """The user with the highest count, ties to the larger reaching click; no row if empty."""
    best = counts.agg(F.max(F.struct(F.col("clicks").alias("c"), F.col("last_click_id").alias("at"),
                                     F.col("user_name").alias("u"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.u").alias("user_name"), F.col("b.c").alias("clicks"), F.col("b.at").alias("reached_at"))


def top_user_final(spark: SparkSession, folder: str) -> DataFrame:
    return leader_of(user_counts(clicks(spark, folder)))


def user_sessions(clicks: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Each user's visits: their first and last time, number of clicks, entry and exit page."""
    named = clicks.where(F.col("user_name").isNotNull()).dropDuplicates(["click_id"])
    return sessions(slots(named, gap_ms), gap_ms)


def click_sessions(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    return user_sessions(clicks(spark, folder), gap_ms)


def run_click_sessions(clicks: DataFrame, out_path: str, gap_ms: int = GAP_MS, mode: str = "errorifexists") -> None:
    """The whole visit job: write all sessions as parquet."""
    user_sessions(clicks, gap_ms).write.mode(mode).parquet(out_path)


# ---------------------------------------------------------------- the same results as SQL (DuckDB)
# Independent statements of the same results over a view ``click_log``.

_EVENT_TEXT = ("'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null') || "
               "''', timestamp=' || strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.' || "
               "regexp_replace(lpad((((ts_ms % 1000) + 1000) % 1000)::VARCHAR, 3, '0'), '0{1,2}$', '') || '}'")

CLICK_PROJECT_USER_SQL = "SELECT user_name FROM click_log"
CLICK_PROJECT_TUPLE_SQL = "SELECT user_name, ts_ms, 1::INTEGER AS one FROM click_log"
CLICK_FILTER_USER_SQL = "SELECT * FROM click_log WHERE user_name = 'kiro_vex'"
CLICK_FILTER_KEYWORD_SQL = "SELECT * FROM click_log WHERE contains(url, 'home')"
CLICK_UNION_SQL = "SELECT * FROM click_log"
CLICK_ROUTE_SPLIT_SQL = """
SELECT *, CASE WHEN user_name = 'kiro_vex' THEN 'kiro_vex' WHEN user_name = 'loka_0000001' THEN 'loka_0000001'
               ELSE 'main' END AS route
FROM click_log"""
RENDER_CLICK_RECORDS_SQL = f"SELECT click_id, {_EVENT_TEXT} AS text FROM click_log"
CLICK_FLATMAP_SQL = f"""
SELECT CASE WHEN user_name = 'kiro_vex' THEN url ELSE {_EVENT_TEXT} END AS value
FROM click_log WHERE (user_name = 'kiro_vex' AND url IS NOT NULL) OR user_name = 'loka_0000001'"""
CLICKS_PER_USER_SQL = """
SELECT user_name, count(DISTINCT click_id) AS clicks, max(click_id) AS last_click_id
FROM click_log WHERE user_name IS NOT NULL GROUP BY user_name"""
CLICKS_PER_URL_SQL = """
SELECT url, count(DISTINCT click_id) AS clicks, count(DISTINCT user_name) AS users
FROM click_log WHERE url IS NOT NULL GROUP BY url"""
CLICKS_PER_USER_RUNNING_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name FROM click_log WHERE user_name IS NOT NULL)
SELECT click_id, user_name,
       count(*) OVER (PARTITION BY user_name ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clicks
FROM c"""
TOP_USER_RUNNING_SQL = f"""
WITH r AS ({CLICKS_PER_USER_RUNNING_SQL}),
l AS (SELECT click_id, user_name, clicks AS user_clicks,
             max({{'c': clicks, 'at': click_id, 'u': user_name}})
               OVER (ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
      FROM r)
SELECT click_id, user_name, user_clicks, best.u AS leader, best.c AS leader_clicks FROM l"""
TOP_USER_FINAL_SQL = f"""
WITH u AS ({CLICKS_PER_USER_SQL})
SELECT user_name, clicks, last_click_id AS reached_at FROM u ORDER BY clicks DESC, last_click_id DESC LIMIT 1"""
CLICK_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (click_id) * FROM click_log WHERE user_name IS NOT NULL),
p AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) AS pause FROM c),
s AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 1800000) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) AS n FROM p)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS clicks,
       list(url ORDER BY ts_ms, click_id)[1] AS entry_url, list(url ORDER BY ts_ms DESC, click_id DESC)[1] AS exit_url
FROM s GROUP BY user_name, n"""
