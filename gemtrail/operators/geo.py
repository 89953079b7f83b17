"""Address geolocation: range lookups, the location cache and its coverage.

A range table maps inclusive [ip_from, ip_to] address ranges to a place.
Lookups are equi-joins on a prefix grid: each range is assigned to the
longest even-length hexadecimal prefix at which it spans at most 256
prefixes and is listed once per prefix; each address probes one prefix per
level in use.  So neither IPv4 nor IPv6 needs a nested-loop join, and a
range never explodes into more than 256 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemtrail.functions import ip as IP

PLACE_FIELDS = ["country_code", "country_name", "region_name", "city_name", "latitude",
                "longitude", "zip_code", "time_zone"]
_TEXT_FIELDS = [f for f in PLACE_FIELDS if f not in ("latitude", "longitude")]
MISS = "-"

# Largest gridded range table (rows of about 100 bytes) broadcast to every task; beyond it the
# lookup is a shuffled equi-join on (level, prefix).
BROADCAST_RANGE_ROWS = 500_000


def _common_prefix_length(a: Column, b: Column, width: int) -> Column:
    same = F.filter(F.sequence(F.lit(1), F.lit(width)), lambda i: F.substr(a, F.lit(1), i) == F.substr(b, F.lit(1), i))
    return F.size(same)


def grid_ranges(ranges: DataFrame, width: int) -> DataFrame:
    """List each range under its level and the prefixes it spans at that level.

    ``ranges`` has ``lo`` and ``hi`` as ``width``-digit lowercase hex plus place fields.
    """
    common = _common_prefix_length(F.col("lo"), F.col("hi"), width)
    level = F.least(F.lit(width), F.floor(common / 2) * 2 + 2).cast("int")
    with_level = ranges.withColumn("level", level)
    head = F.substr(F.col("lo"), F.lit(1), F.col("level") - 2)
    first = F.conv(F.substr(F.col("lo"), F.col("level") - 1, F.lit(2)), 16, 10).cast("int")
    last = F.conv(F.substr(F.col("hi"), F.col("level") - 1, F.lit(2)), 16, 10).cast("int")
    return with_level.select(
        "*",
        F.explode(F.transform(F.sequence(first, last),
                              lambda i: F.concat(head, F.lpad(F.lower(F.hex(i)), 2, "0")))).alias("bucket"),
    )


def lookup_ranges(addresses: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """Find each address's range: the containing one with the greatest start.

    ``addresses`` holds distinct (``ip``, ``key``) with ``key`` the
    ``width``-digit hex value; ``ranges`` holds ``lo``, ``hi`` and the place
    fields.  Returns one row per address with ``hit`` and the place fields
    ('-' and 0.0 on a miss).
    """
    grid = grid_ranges(ranges, width)
    # one small job: the grid's size (for the broadcast decision) and its levels (at most width/2 values)
    stats = grid.agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("level")).alias("levels")).first()
    levels = list(stats["levels"])
    probes = addresses.select(
        "ip", "key",
        F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.substr(F.col("key"), F.lit(1), F.lit(lv)).alias("bucket"))
                            for lv in levels] or [F.struct(F.lit(0).alias("level"), F.lit("").alias("bucket"))])).alias("p"),
    ).select("ip", "key", F.col("p.level").alias("level"), F.col("p.bucket").alias("bucket"))
    side = grid.select("level", "bucket", "lo", "hi", *PLACE_FIELDS)
    if stats["rows"] <= BROADCAST_RANGE_ROWS:
        side = F.broadcast(side)
    cond = [probes.level == side.level, probes.bucket == side.bucket,
            probes.key >= side.lo, probes.key <= side.hi]
    hits = probes.join(side, cond, "inner").select(
        "ip", F.struct(*[F.col(f) for f in PLACE_FIELDS]).alias("place"), "lo"
    )
    best = hits.groupBy("ip").agg(F.max_by("place", "lo").alias("place"))
    joined = addresses.select("ip").join(best, "ip", "left")
    return joined.select(
        "ip",
        F.col("place").isNotNull().alias("hit"),
        *[F.coalesce(F.col(f"place.{f}"), F.lit(MISS)).alias(f) for f in _TEXT_FIELDS[:4]],
        F.coalesce(F.col("place.latitude"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("place.longitude"), F.lit(0.0)).alias("longitude"),
        *[F.coalesce(F.col(f"place.{f}"), F.lit(MISS)).alias(f) for f in _TEXT_FIELDS[4:]],
    )


def ipv4_ranges(geo_v4: DataFrame) -> DataFrame:
    return geo_v4.select(
        IP.long_to_hex(F.col("ip_from"), IP.IPV4_HEX_WIDTH).alias("lo"),
        IP.long_to_hex(F.col("ip_to"), IP.IPV4_HEX_WIDTH).alias("hi"),
        *PLACE_FIELDS,
    )


def ipv6_ranges(geo_v6: DataFrame) -> DataFrame:
    return geo_v6.select(F.lower("ip_from").alias("lo"), F.lower("ip_to").alias("hi"), *PLACE_FIELDS)


def ipv4_keys(ips: DataFrame) -> DataFrame:
    """Distinct IPv4 texts of ``ips.ip`` with their hex key."""
    return ips.select("ip").distinct().select("ip", IP.ipv4_hex(F.col("ip")).alias("key")).where(F.col("key").isNotNull())


def ipv6_keys(ips: DataFrame) -> DataFrame:
    """Distinct IPv6 texts of ``ips.ip`` with their hex key (IPv4 text excluded)."""
    distinct = ips.select("ip").distinct().where(F.col("ip").contains(":"))
    return distinct.select("ip", IP.ipv6_hex(F.col("ip")).alias("key")).where(F.col("key").isNotNull())


OUTPUT = ["ip", *PLACE_FIELDS]


def geolocate_ipv4(ips: DataFrame, geo_v4: DataFrame) -> DataFrame:
    """Location of each distinct IPv4 address; '-' and 0.0 when no range holds it."""
    return lookup_ranges(ipv4_keys(ips), ipv4_ranges(geo_v4), IP.IPV4_HEX_WIDTH).select(*OUTPUT)


def geolocate_ipv6(ips: DataFrame, geo_v6: DataFrame) -> DataFrame:
    """Location of each distinct IPv6 address; '-' and 0.0 when no range holds it."""
    return lookup_ranges(ipv6_keys(ips), ipv6_ranges(geo_v6), IP.IPV6_HEX_WIDTH).select(*OUTPUT)


def resolve_addresses(ips: DataFrame, geo_v4: DataFrame, geo_v6: DataFrame) -> DataFrame:
    """Resolve distinct addresses through the IPv4 ranges, else the IPv6 ranges.

    Returns ``ip``, ``form`` ('v4', 'v6' or NULL), ``hit`` and the place fields;
    text in neither form, or in no range, gets '-' and 0.0.
    """
    distinct = ips.select("ip").where(F.col("ip").isNotNull()).distinct()
    v4 = lookup_ranges(ipv4_keys(distinct), ipv4_ranges(geo_v4), IP.IPV4_HEX_WIDTH).withColumn("form", F.lit("v4"))
    v6 = lookup_ranges(ipv6_keys(distinct), ipv6_ranges(geo_v6), IP.IPV6_HEX_WIDTH).withColumn("form", F.lit("v6"))
    found = v4.unionByName(v6)
    joined = distinct.join(found, "ip", "left")
    return joined.select(
        "ip", "form", F.coalesce("hit", F.lit(False)).alias("hit"),
        *[F.coalesce(F.col(f), F.lit(MISS)).alias(f) for f in _TEXT_FIELDS[:4]],
        F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
        *[F.coalesce(F.col(f), F.lit(MISS)).alias(f) for f in _TEXT_FIELDS[4:]],
    )


def unseen_ips(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Event addresses the cache lacks, with their event counts.

    Events are counted per address first (combined map-side), so the
    anti-join sees one row per address.
    """
    per_ip = events.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    return per_ip.join(cache.select("ip").distinct(), "ip", "left_anti")


def _coordinate(text: Column) -> Column:
    return F.when(text != MISS, text.try_cast("double"))


def cached_records(cache: DataFrame) -> DataFrame:
    """One record per distinct cached address, coordinates read as doubles ('-' gives NULL)."""
    rec = F.struct(
        *[F.col(f) for f in _TEXT_FIELDS[:4]],
        _coordinate(F.col("latitude")).alias("latitude"),
        _coordinate(F.col("longtitude")).alias("longitude"),
        *[F.col(f) for f in _TEXT_FIELDS[4:]],
    )
    return cache.groupBy("ip").agg(F.max(rec).alias("r")).select("ip", *[F.col(f"r.{f}").alias(f) for f in PLACE_FIELDS])


def enrich_ip_locations(events: DataFrame, cache: DataFrame, geo_v4: DataFrame, geo_v6: DataFrame) -> DataFrame:
    """The cache extended with every new event address; cached records never change."""
    cached = cached_records(cache).withColumn("source", F.lit("cache"))
    new_ips = events.select("ip").where(F.col("ip").isNotNull()).distinct().join(
        cache.select("ip").distinct(), "ip", "left_anti"
    )
    looked_up = resolve_addresses(new_ips, geo_v4, geo_v6).select(*OUTPUT).withColumn("source", F.lit("lookup"))
    return cached.unionByName(looked_up)


def ip_coverage(events: DataFrame, cache: DataFrame, geo_v4: DataFrame, geo_v6: DataFrame) -> DataFrame:
    """One row: events, events with an address, distinct addresses, cached and resolvable ones.

    Two passes: one over the events for the row counts, one over the
    distinct addresses (flagged as cached by a semi-join-like left join) for
    the address counts.
    """
    spark = events.sparkSession
    counts = events.agg(F.count(F.lit(1)).alias("events"), F.count("ip").alias("with_ip")).first()
    ips = events.select("ip").where(F.col("ip").isNotNull()).distinct()
    cached = cache.select("ip").distinct().withColumn("cached", F.lit(True))
    resolved = resolve_addresses(ips, geo_v4, geo_v6).join(cached, "ip", "left")
    per_ip = resolved.agg(
        F.count(F.lit(1)).alias("distinct_ips"),
        F.count_if(F.col("cached").isNotNull()).alias("cached_ips"),
        F.count_if("hit").alias("resolvable_ips"),
    ).first()
    return spark.createDataFrame(
        [(counts["events"], counts["with_ip"], per_ip["distinct_ips"], per_ip["cached_ips"], per_ip["resolvable_ips"])],
        "events bigint, events_with_ip bigint, distinct_ips bigint, cached_ips bigint, resolvable_ips bigint",
    )


def stale_ip_locations(cache: DataFrame, geo_v4: DataFrame, geo_v6: DataFrame) -> DataFrame:
    """Cached records whose country, region or city differ from what the ranges say now."""
    cached = cache.groupBy("ip").agg(
        F.max(F.struct("country_code", "region_name", "city_name")).alias("c")
    )
    current = resolve_addresses(cached.select("ip"), geo_v4, geo_v6).where(F.col("form").isNotNull())
    joined = cached.join(current, "ip", "inner")
    differs = F.lit(False)
    for f in ("country_code", "region_name", "city_name"):
        differs = differs | ~F.col(f"c.{f}").eqNullSafe(F.col(f))
    return joined.where(differs).select(
        "ip",
        F.col("c.country_code").alias("cached_country_code"),
        F.col("c.region_name").alias("cached_region_name"),
        F.col("c.city_name").alias("cached_city_name"),
        F.col("country_code").alias("current_country_code"),
        F.col("region_name").alias("current_region_name"),
        F.col("city_name").alias("current_city_name"),
    )


def location_orphans(checkouts: DataFrame, staged_locations: DataFrame) -> DataFrame:
    """Checkout addresses (NULL already 'Unknown') that the location table does not know."""
    per_ip = checkouts.groupBy("ip").agg(F.count(F.lit(1)).alias("checkouts"))
    return per_ip.join(staged_locations.select("ip").distinct(), "ip", "left_anti")
