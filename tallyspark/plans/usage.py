"""Licence and usage reports over the user master and the client session log.

The session log is skewed: one integration account logs far more than anyone. Counts per user are
partial aggregates (combined map-side), and the session pairing splits each user's history by day
so no task holds one account's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import (LICENSE_SUMMARY_LABELS, OTHER_LICENSE, conform, decode,
                                          exact_ratio, license_label, superuser_label)
from tallyspark.operators.merge import BUCKET, merge_into, read_keyed
from tallyspark.plans.supply import as_of_column

LOGIN, LOGOUT, FAILED = "L", "O", "F"
USER_SPEC = ("user_id bigint, user_code string, user_name string, license_code string, license string, "
             "superuser_label string, created date, last_login date, days_since_login int")
# Recency bands of the activity report, first match wins.
ACTIVITY_BANDS = [(30, "Activo (0-30 días)"), (60, "Moderado (31-60 días)"), (90, "Bajo uso (61-90 días)")]
LOCKED_BAND, NEVER_BAND, IDLE_BAND = "Bloqueado", "Nunca ingresó", "Inactivo (+90 días)"


def _user_rows(users: DataFrame, as_of) -> DataFrame:
    return (users.withColumn("license", license_label("license_code"))
            .withColumn("superuser_label", superuser_label("superuser"))
            .withColumn("days_since_login", F.datediff(as_of_column(as_of), F.col("last_login"))))


def active_users(users: DataFrame, as_of) -> DataFrame:
    """Unlocked users (lock flag exactly ``N``) with licence type and days since last login."""
    return conform(_user_rows(users.filter(F.col("locked") == "N"), as_of), USER_SPEC)


def locked_users(users: DataFrame, as_of) -> DataFrame:
    """Locked users (lock flag exactly ``Y``); a NULL flag is in neither list."""
    return conform(_user_rows(users.filter(F.col("locked") == "Y"), as_of), USER_SPEC)


def unused_licenses(users: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Unlocked users who never logged in or whose last login is more than ``days`` days old."""
    rows = _user_rows(users.filter(F.col("locked") == "N"), as_of)
    return conform(rows.filter(F.col("last_login").isNull() | (F.col("days_since_login") > days)), USER_SPEC)


def license_summary(users: DataFrame) -> DataFrame:
    """Users, active, locked and superusers per raw licence code (NULL is its own group)."""
    out = (users.groupBy("license_code")
           .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("locked") == "N").alias("active"),
                F.count_if(F.col("locked") == "Y").alias("locked"),
                F.count_if(F.col("superuser") == "Y").alias("superusers"))
           .withColumn("license", decode("license_code", LICENSE_SUMMARY_LABELS, OTHER_LICENSE)))
    return conform(out, "license_code string, license string, total bigint, active bigint, locked bigint, "
                        "superusers bigint")


def user_activity_buckets(users: DataFrame, as_of) -> DataFrame:
    """Users per recency band and licence label."""
    days = F.datediff(as_of_column(as_of), F.col("last_login"))
    band = F.when(F.col("locked") == "Y", F.lit(LOCKED_BAND)).when(F.col("last_login").isNull(), F.lit(NEVER_BAND))
    for limit, label in ACTIVITY_BANDS:
        band = band.when(days <= limit, F.lit(label))
    band = band.otherwise(F.lit(IDLE_BAND))
    out = users.groupBy(band.alias("band"), license_label("license_code").alias("license")).agg(
        F.count(F.lit(1)).alias("users"))
    return conform(out, "band string, license string, users bigint")


def logins(sessions: DataFrame) -> DataFrame:
    """Login events once each (exact repeats dropped)."""
    return sessions.filter(F.col("action") == LOGIN).distinct()


def user_session_stats(users: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Every user with total logins, logins in the last 30 days and logins per completed month."""
    today = as_of_column(as_of)
    per_user = (logins(sessions).groupBy("user_code")
                .agg(F.count(F.lit(1)).alias("total_logins"),
                     F.count_if(F.col("session_date") >= F.date_sub(today, 30)).alias("logins_30d"),
                     F.min("session_date").alias("first_login")))
    # Completed months: one is over when the day of the month of the first login is reached.
    months = ((F.year(today) * 12 + F.month(today)) - (F.year("first_login") * 12 + F.month("first_login"))
              - (F.day(today) < F.day("first_login")).cast("int"))
    out = (users.join(per_user, "user_code", "left")
           .withColumn("license", license_label("license_code"))
           .withColumn("superuser_label", superuser_label("superuser"))
           .withColumn("state", F.when(F.col("locked") == "Y", F.lit("Bloqueado")).otherwise(F.lit("Activo")))
           .withColumn("logins_per_month", F.when(months > 0, exact_ratio(F.col("total_logins"), months, 2,
                                                                          den_scale=0))))
    return conform(out, "user_id bigint, user_code string, license string, superuser_label string, "
                        "state string, last_login date, total_logins bigint, logins_30d bigint, "
                        "first_login date, logins_per_month decimal(38,2)")


def top_users(users: DataFrame, sessions: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Unlocked users by recent logins, with active days, logins per day and rank (no row limit).

    ``rank`` is 1 + the number of users with more logins. It is computed from the histogram of
    login counts (one row per distinct count), so the only global ordering is over that histogram.
    """
    since = F.date_sub(as_of_column(as_of), days)
    recent = (logins(sessions).filter(F.col("session_date") >= since)
              .groupBy("user_code").agg(F.count(F.lit(1)).alias("logins"),
                                        F.count_distinct("session_date").alias("active_days")))
    unlocked = users.filter(F.col("locked") == "N").select(
        "user_id", "user_code", license_label("license_code").alias("license"))
    rows = unlocked.join(recent, "user_code", "inner")
    hist = rows.groupBy("logins").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("logins").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("logins", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).alias("rank"))
    out = (rows.join(F.broadcast(ranks), "logins", "inner")
           .withColumn("logins_per_day", exact_ratio(F.col("logins"), F.col("active_days"), 2, den_scale=0)))
    return conform(out, "user_id bigint, user_code string, license string, logins bigint, active_days bigint, "
                        "logins_per_day decimal(38,2), rank int")


def _minutes(span: Column) -> Column:
    """A difference of two zoneless timestamps in minutes, whatever the session's time zone."""
    part = {unit: F.extract(F.lit(unit), span).cast("double") for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    return part["DAY"] * 1440 + part["HOUR"] * 60 + part["MINUTE"] + part["SECOND"] / 60


def login_sessions(sessions: DataFrame) -> DataFrame:
    """Logins paired with the user's next event when that is a logout.

    Events are ordered per user by time, logins before logouts at the same instant. The next event
    is found within the user's day; the day's last event looks at the first event of the user's
    next active day (a window over one row per user and day), so a busy account is split by day.
    """
    ev = (sessions.filter(F.col("action").isin(LOGIN, LOGOUT)).distinct()
          .withColumn("day", F.to_date("session_ts"))
          .withColumn("_rank", F.when(F.col("action") == LOGIN, 0).otherwise(1)))
    order = [F.col("session_ts"), F.col("_rank"), F.col("workstation"), F.col("client_version")]
    in_day = Window.partitionBy("user_code", "day").orderBy(*order)
    ev = (ev.withColumn("_next_action", F.lead("action").over(in_day))
          .withColumn("_next_ts", F.lead("session_ts").over(in_day))
          .withColumn("_day_first", F.row_number().over(in_day) == 1))
    # The day's first event comes from the same window, so finding it needs no aggregate.
    firsts = ev.filter(F.col("_day_first")).select(
        "user_code", "day", F.struct("session_ts", "action").alias("_first"))
    next_day = Window.partitionBy("user_code").orderBy("day")
    firsts = firsts.select("user_code", "day", F.lead("_first").over(next_day).alias("_following"))
    starts = ev.filter(F.col("action") == LOGIN).join(firsts, ["user_code", "day"], "inner")
    nxt_action = F.coalesce(F.col("_next_action"), F.col("_following.action"))
    nxt_ts = F.when(F.col("_next_action").isNotNull(), F.col("_next_ts")).otherwise(F.col("_following.session_ts"))
    out = (starts.withColumn("start", F.col("session_ts"))
           .withColumn("end", F.when(nxt_action == LOGOUT, nxt_ts))
           .withColumn("minutes", _minutes(F.col("end") - F.col("start"))))
    return conform(out, "user_code string, start timestamp_ntz, end timestamp_ntz, minutes double")


def peak_concurrent_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Highest number of distinct users logged in at once, per start day and licence label.

    A session without a logout lasts until the end of its start day. Each user's overlapping
    sessions of a day are merged first, so a user counts once; the peak is then a sweep over
    +1/-1 events per day and licence, ends before starts at the same instant (end is exclusive).
    """
    labels = users.groupBy("user_code").agg(F.min(license_label("license_code")).alias("license"))
    s = (login_sessions(sessions).join(labels, "user_code", "inner")
         .withColumn("day", F.to_date("start"))
         .withColumn("end", F.coalesce(F.col("end"), F.date_add(F.col("day"), 1).cast("timestamp_ntz"))))
    by_user = Window.partitionBy("day", "license", "user_code").orderBy("start", "end")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    s = (s.withColumn("_reach", F.max("end").over(before))
         .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("start") >= F.col("_reach")), 1).otherwise(0))
         .withColumn("_island", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, 0))))
    islands = s.groupBy("day", "license", "user_code", "_island").agg(F.min("start").alias("start"),
                                                                      F.max("end").alias("end"))
    events = (islands.select("day", "license", F.col("start").alias("at"), F.lit(1).alias("delta"))
              .unionByName(islands.select("day", "license", F.col("end").alias("at"), F.lit(-1).alias("delta"))))
    sweep = Window.partitionBy("day", "license").orderBy("at", "delta").rowsBetween(Window.unboundedPreceding, 0)
    out = (events.withColumn("_open", F.sum("delta").over(sweep))
           .groupBy("day", "license").agg(F.max("_open").alias("peak")))
    return conform(out, "day date, license string, peak bigint")


def approx_monthly_active_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users with a login per month (HyperLogLog++, ``rsd`` relative standard deviation)
    and the exact number of login rows after dropping exact repeats."""
    ev = logins(sessions)
    out = (ev.groupBy(F.year("session_ts").alias("year"), F.month("session_ts").alias("month"))
           .agg(F.approx_count_distinct("user_code", rsd).alias("users"), F.count(F.lit(1)).alias("logins")))
    return conform(out, "year int, month int, users bigint, logins bigint")


def rolling_active_users(sessions: DataFrame, path: str, days: int = 30, precision: int = 14) -> DataFrame:
    """Distinct users who logged in on each day and in the ``days`` days up to it, within about one per cent.

    Each day's users are kept at ``path`` as a sketch of fixed size. A load only merges its own log rows into the
    sketches of their days; rows seen before change nothing. The report merges sketches, whatever the size of the
    log. It has every day from the first to the last with a login.
    """
    spark = sessions.sparkSession
    daily = (sessions.filter(F.col("action") == LOGIN).groupBy(F.to_date("session_ts").alias("day"))
             .agg(F.hll_sketch_agg("user_code", precision).alias("users")))
    merge_into(daily, path, ["day"], lambda df: df.groupBy("day", BUCKET).agg(F.hll_union_agg("users").alias("users")))
    kept = read_keyed(spark, path, daily.schema)
    last = kept.agg(F.max("day").alias("last"))
    reach = F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), "last")))
    out = (kept.crossJoin(F.broadcast(last)).select("day", "users", reach.alias("on")).groupBy(F.col("on"))
           .agg(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("day") == F.col("on"), F.col("users")))).alias("users"),
                F.hll_sketch_estimate(F.hll_union_agg("users")).alias("rolling_users")))
    return conform(out.withColumnRenamed("on", "day"), "day date, users bigint, rolling_users bigint")
