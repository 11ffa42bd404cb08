"""Crediting checkouts to the campaign that last brought the user.

The last touch before a checkout may be long ago, so ordering all events of a
user would be the plain plan, and one automated user can hold a large share of
a feed. Events are ordered within each day of a user instead. What a day hands
on is its last touch alone, and these few rows carry it over any number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsmith.operators.sessions import USER_KEY, campaign, is_checkout, sessionizable


def checkout_last_touch(events: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Each distinct checkout with the time and campaign of its user's last campaign visit before it.

    A visit in the same second is not before. Of several campaigns in one second
    the least name counts. Both are null for a user who came without one.
    """
    bucket = F.floor(F.col("time_stamp") / bucket_seconds)
    marked = sessionizable(events).withColumns({"named": campaign(F.col("url")), "paid": is_checkout(F.col("url"))})
    marked = marked.filter(F.col("paid") | F.col("named").isNotNull()).distinct().withColumn("bucket", bucket)
    in_bucket = Window.partitionBy(*USER_KEY, "bucket")
    same_second = F.min("named").over(Window.partitionBy(*USER_KEY, "bucket", "time_stamp"))
    earlier = in_bucket.orderBy(F.col("time_stamp").cast("bigint")).rangeBetween(Window.unboundedPreceding, -1)
    touch = F.when(F.col("second_named").isNotNull(), F.struct("time_stamp", "second_named"))
    # Both windows find their rows together after this one shuffle.
    touched = (
        marked.repartition(*USER_KEY, "bucket")
        .withColumn("second_named", same_second)
        .withColumn("touch", touch)
        .withColumn("before", F.max("touch").over(earlier))
    )
    days = touched.groupBy(*USER_KEY, "bucket").agg(F.max("touch").alias("touch"))
    older = Window.partitionBy(*USER_KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = days.select(*USER_KEY, "bucket", F.max("touch").over(older).alias("handed_on"))
    last = F.coalesce("before", "handed_on")
    return (
        touched.filter("paid")
        .join(handed_on, [*USER_KEY, "bucket"])
        .select(*USER_KEY, "url", "time_stamp", last["time_stamp"].alias("touch_time"), last["second_named"].alias("campaign"))
    )
