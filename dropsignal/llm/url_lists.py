"""Judge every capture of a URL by the lists that were in force when it was fetched.

List entries are dated: a domain is blocked, allowed or taken off on some day. Successive
entries for one domain become validity intervals, and an as-of join finds for each capture
the entries active on its day. The longest matching domain decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored

# A domain name has at most 127 labels.
_MAX_LABELS = 127


def host_of(url: Column) -> Column:
    """The host of a URL in small letters, without user, port and final dot; '' if none."""
    authority = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#\\]*)", 1)
    return F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(:\d*)?$", "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``entries`` (``domain``, ``verdict``, ``listed_on``) as intervals: each entry holds
    from its day until the day of the next entry for its domain.

    A null verdict takes the domain off the list. Of several entries on one day, ``block``
    wins over ``allow`` and both over null. Entries without domain or day never apply.
    """
    daily = (
        entries.where("domain is not null and listed_on is not null")
        .groupBy(F.lower("domain").alias("domain"), F.col("listed_on").cast("date").alias("valid_from"))
        .agg(F.max("verdict").alias("verdict"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return daily.withColumn("valid_to", following).where("verdict is not null")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``fetched_on``, ``verdict``, ``domain`` and ``listed_on`` of
    every row of ``captures`` (``page_id``, ``url``, ``fetched_on``).

    The last three are null where no entry was active; so are captures without host or day.
    Repeated rows are judged alike and other columns are ignored. Each host is matched once
    a day, however many captures it has.
    """
    rows = captures.select("page_id", host_of(F.coalesce("url", F.lit(""))).alias("host"), F.col("fetched_on").cast("date").alias("fetched_on"))
    intervals = stored(validity_intervals(entries), "url-lists")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(_MAX_LABELS))),
                          lambda i: F.array_join(F.slice(labels, i, _MAX_LABELS), "."))
    days = rows.where("host != '' and fetched_on is not null").select("host", "fetched_on").distinct()
    active = (
        days.withColumn("domain", F.explode(parents)).join(intervals, "domain")
        .where("fetched_on >= valid_from and (valid_to is null or fetched_on < valid_to)")
        .groupBy("host", "fetched_on")
        .agg(F.max_by(F.struct("verdict", "domain", F.col("valid_from").alias("listed_on")), F.length("domain")).alias("entry"))
    )
    return rows.join(stored(active, "url-lists"), ["host", "fetched_on"], "left").select("page_id", "host", "fetched_on", "entry.*")
