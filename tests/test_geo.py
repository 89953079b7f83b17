"""Range lookups against a brute-force scan, and the location cache jobs."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from gemtrail.operators import geo as G

PLACE = ["country_code", "country_name", "region_name", "city_name", "latitude", "longitude", "zip_code", "time_zone"]
RANGE_SCHEMA_V4 = ("ip_from bigint, ip_to bigint, country_code string, country_name string, region_name string, "
                   "city_name string, latitude double, longitude double, zip_code string, time_zone string")
RANGE_SCHEMA_V6 = RANGE_SCHEMA_V4.replace("ip_from bigint, ip_to bigint", "ip_from string, ip_to string")


def _random_ranges(rng: random.Random, lo: int, hi: int, count: int, max_width: int):
    starts = sorted({rng.randrange(lo, hi) for _ in range(count)})
    ranges = []
    for i, s in enumerate(starts):
        end_cap = starts[i + 1] - 1 if i + 1 < len(starts) else hi
        width = rng.randint(0, max_width)
        if rng.random() < 0.2:  # leave a gap before the next range
            end_cap = max(s, end_cap - 3)
        ranges.append((s, min(end_cap, s + width)))
    return ranges


def _brute(n: int, ranges):
    best = None
    for i, (a, b) in enumerate(ranges):
        if a <= n <= b and (best is None or a > ranges[best][0]):
            best = i
    return best


def test_ipv4_lookup_equals_brute_force(spark):
    rng = random.Random(7)
    base = int(ipaddress.IPv4Address("10.0.0.0"))
    ranges = _random_ranges(rng, base, base + (1 << 24) - 1, 300, 1 << 18)
    table = spark.createDataFrame(
        [(a, b, f"C{i}", f"N{i}", "R", "T", float(i), -float(i), "-", "+01:00") for i, (a, b) in enumerate(ranges)],
        RANGE_SCHEMA_V4)
    probes = set()
    for a, b in ranges:
        probes.update({a, b, b + 1, a - 1})
    probes.update(rng.randrange(base, base + (1 << 24)) for _ in range(300))
    ips = [str(ipaddress.IPv4Address(n)) for n in probes] + ["10.300.1.2", " 10.0.0.1", "::1", None]
    events = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = {r.ip: r for r in G.geolocate_ipv4(events, table).collect()}
    assert len(got) == len(probes)
    for n in probes:
        i = _brute(n, ranges)
        r = got[str(ipaddress.IPv4Address(n))]
        assert r.country_code == (f"C{i}" if i is not None else "-")
        assert r.latitude == (float(i) if i is not None else 0.0)


def test_ipv6_lookup_equals_brute_force(spark):
    rng = random.Random(11)
    base = int(ipaddress.IPv6Address("2001:db8::"))
    span = 1 << 96
    ranges = _random_ranges(rng, base, base + span - 1, 200, 1 << 90)
    # a few very narrow and single-address ranges
    ranges += [(base + span + 5, base + span + 5), (base + span + 10, base + span + 300)]
    table = spark.createDataFrame(
        [(f"{a:032x}", f"{b:032x}", f"C{i}", "N", "R", "T", 1.0, 2.0, "z", "+01:00") for i, (a, b) in enumerate(ranges)],
        RANGE_SCHEMA_V6)
    probes = set()
    for a, b in ranges:
        probes.update({a, b, b + 1, a - 1})
    probes.update(rng.randrange(base, base + span) for _ in range(200))
    texts = {str(ipaddress.IPv6Address(n)): n for n in probes}
    upper = {t.upper(): n for t, n in list(texts.items())[:20]}
    events = spark.createDataFrame([(t,) for t in [*texts, *upper, "10.0.0.1", "2001:db8::1%eth0"]], "ip string")
    got = {r.ip: r.country_code for r in G.geolocate_ipv6(events, table).collect()}
    assert len(got) == len(texts) + len(upper)
    for t, n in {**texts, **upper}.items():
        i = _brute(n, ranges)
        assert got[t] == (f"C{i}" if i is not None else "-"), t


def test_enrichment_keeps_cached_records(spark):
    cache = spark.createDataFrame(
        [("10.0.0.1", "XX", "Old", "r", "c", "1.5", "-", "z", "t"), ("10.0.0.1", "XX", "Old", "r", "c", "1.5", "-", "z", "t")],
        "ip string, country_code string, country_name string, region_name string, city_name string, "
        "latitude string, longtitude string, zip_code string, time_zone string")
    ranges = spark.createDataFrame([(167772160, 167772415, "DE", "Germany", "BE", "Berlin", 1.0, 2.0, "1", "+01:00")], RANGE_SCHEMA_V4)
    v6 = spark.createDataFrame([], RANGE_SCHEMA_V6)
    events = spark.createDataFrame([("10.0.0.1",), ("10.0.0.2",), ("10.0.0.2",), ("junk",), (None,), ("10.9.9.9",)], "ip string")
    got = {r.ip: (r.country_code, r.latitude, r.longitude, r.source) for r in G.enrich_ip_locations(events, cache, ranges, v6).collect()}
    assert got == {"10.0.0.1": ("XX", 1.5, None, "cache"), "10.0.0.2": ("DE", 1.0, 2.0, "lookup"),
                   "junk": ("-", 0.0, 0.0, "lookup"), "10.9.9.9": ("-", 0.0, 0.0, "lookup")}
    stale = G.stale_ip_locations(cache, ranges, v6).collect()
    assert [(r.ip, r.cached_country_code, r.current_country_code) for r in stale] == [("10.0.0.1", "XX", "DE")]


def test_coverage_counts(spark):
    cache = spark.createDataFrame([("10.0.0.1",)], "ip string").select(
        "ip", *[F.lit("-").alias(c) for c in ["country_code", "country_name", "region_name", "city_name",
                                              "latitude", "longtitude", "zip_code", "time_zone"]])
    ranges = spark.createDataFrame([(167772160, 167772415, "DE", "Germany", "BE", "Berlin", 1.0, 2.0, "1", "+01:00")], RANGE_SCHEMA_V4)
    v6 = spark.createDataFrame([("20010db8000000000000000000000000", "20010db8ffffffffffffffffffffffff", "NL", "N", "R", "C", 0.0, 0.0, "-", "+01:00")], RANGE_SCHEMA_V6)
    events = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",), ("2001:db8::5",), ("x",), (None,)], "ip string")
    row = G.ip_coverage(events, cache, ranges, v6).first()
    assert tuple(row) == (5, 4, 3, 1, 2)


def test_lookup_without_broadcast_gives_the_same_rows(spark, monkeypatch):
    rng = random.Random(3)
    base = int(ipaddress.IPv4Address("10.0.0.0"))
    ranges = _random_ranges(rng, base, base + (1 << 24) - 1, 100, 1 << 16)
    table = spark.createDataFrame(
        [(a, b, f"C{i}", "N", "R", "T", 0.0, 0.0, "-", "+01:00") for i, (a, b) in enumerate(ranges)], RANGE_SCHEMA_V4)
    ips = spark.createDataFrame([(str(ipaddress.IPv4Address(a)),) for a, _ in ranges] + [("10.255.255.255",)], "ip string")
    broadcast = sorted(map(tuple, G.geolocate_ipv4(ips, table).collect()))
    monkeypatch.setattr(G, "BROADCAST_RANGE_ROWS", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = G.geolocate_ipv4(ips, table)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, shuffled.collect())) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
