"""Join operators that Spark does not offer as one call.

* ``not_in``             - SQL's null-aware ``NOT IN`` as an anti join.
* ``network_join``       - attach every IPv4 network that strictly contains an address,
  as an equi-join on (prefix length, masked address) instead of a range join.
* ``interval_overlap_pairs`` - pairs of intervals that share time, through time bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.functions import expr as X
from tenantflow.functions import times


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is NOT IN the keys of ``right``, with SQL's meaning.

    If any right key is NULL the predicate is never true and the result is empty; a NULL
    left key is kept only when ``right`` is empty. Otherwise a left anti join on non-NULL
    keys. The two flags come from one aggregate row.
    """
    flags = right.agg(
        F.max(F.col(right_key).isNull().cast("int")).alias("has_null"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if flags["n"] and flags["has_null"]:
        return left.limit(0)
    if not flags["n"]:
        return left
    keys = right.select(F.col(right_key).alias("__k")).where(F.col("__k").isNotNull())
    return left.where(F.col(left_key).isNotNull()).join(
        keys, F.col(left_key) == F.col("__k"), "left_anti"
    )


def parse_networks(networks: DataFrame, addrs_col: str = "addrs") -> DataFrame:
    """Networks with their masked base address and prefix length; malformed ones dropped."""
    net = X.cidr_network(addrs_col)
    return (
        networks.withColumn("__net", net)
        .where(F.col("__net").isNotNull())
        .withColumn("network", F.col("__net.network"))
        .withColumn("prefix_len", F.col("__net.prefix_len"))
        .drop("__net")
    )


def network_join(
    rows: DataFrame,
    ip_col: str,
    networks: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Attach to each row every network (from ``parse_networks``) containing its address.

    Containment is strict by default: a /32 never contains its own address. The prefix
    lengths in use (at most 33) are read from the network table; each row is expanded once
    per length into its masked address, and the match is an equi-join on
    (prefix_len, network). The network side is broadcast only when its size allows.
    Rows with a NULL or malformed address give no match.
    """
    lengths = sorted(
        r[0] for r in networks.select("prefix_len").distinct().collect() if r[0] is not None
    )
    if strict:
        lengths = [n for n in lengths if n < 32]
    if not lengths:  # none can match
        return rows.join(networks, F.lit(False))
    addr = X.ipv4_to_long(ip_col)
    probes = F.array(
        *[
            F.struct(F.lit(n).alias("prefix_len"), X.mask_to_prefix(addr, F.lit(n)).alias("network"))
            for n in lengths
        ]
    )
    expanded = (
        rows.where(addr.isNotNull())
        .withColumn("__probe", F.explode(probes))
        .withColumn("__prefix_len", F.col("__probe.prefix_len"))
        .withColumn("__network", F.col("__probe.network"))
        .drop("__probe")
    )
    nets = networks.where(F.col("prefix_len").isin(lengths))
    joined = expanded.join(
        nets,
        (F.col("__prefix_len") == nets["prefix_len"]) & (F.col("__network") == nets["network"]),
    )
    return joined.drop("__prefix_len", "__network")


#: Widths of time bins, in microseconds: from a second, each four times as wide as the one before.
BIN_WIDTHS = [1_000_000 * 4**level for level in range(16)]


def interval_overlap_pairs(df: DataFrame, id_col: str, start_col: str, end_col: str, group_col: str) -> DataFrame:
    """Pairs (a < b) of rows in the same group whose half-open intervals share time.

    An interval is kept in bins about as wide as it is long, so it touches two of them at most. It
    looks for others in the bins of its own width and of all greater ones. Candidates thus share
    about as much time as the longer interval lasts, and a few long ones don't
    meet everything. Each pair is kept where both first meet. Returns id_a, id_b and overlap_ms.
    """
    s, e = F.col(start_col), F.col(end_col)
    rows = df.where(s.isNotNull() & e.isNotNull() & (e > s)).select(
        F.col(group_col).alias("g"), F.col(id_col).alias("id"), times.micros(s).alias("s"), times.micros(e).alias("e")
    )
    widths = F.array(*map(F.lit, BIN_WIDTHS))
    level = F.least(F.size(F.filter(widths, lambda w: w < F.col("e") - F.col("s"))), F.lit(len(BIN_WIDTHS) - 1))
    rows = rows.withColumn("level", level)
    used = sorted(r[0] for r in rows.select("level").distinct().collect())  # a row for each width

    def bins(level: Column) -> Column:
        width = F.get(widths, level)
        places = F.sequence(F.floor(F.col("s") / width), F.floor((F.col("e") - 1) / width))
        return F.transform(places, lambda place: F.struct(level.alias("bin_level"), place.alias("place")))

    own = rows.select("*", F.inline(bins(F.col("level")))).alias("b")
    wider = F.flatten(F.transform(F.filter(F.array(*map(F.lit, used)).cast("array<int>"), lambda x: x >= F.col("level")), bins))
    asked = rows.select("*", F.inline(wider)).alias("a")
    once = (F.col("a.level") < F.col("b.level")) | (F.col("a.id") < F.col("b.id"))
    start, end = F.greatest("a.s", "b.s"), F.least("a.e", "b.e")
    met = F.floor(start / F.get(widths, F.col("b.bin_level"))) == F.col("b.place")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("g", "bin_level", "place")]
    pairs = asked.join(own, [*same, once, F.col("a.id") != F.col("b.id"), start < end, met])
    return pairs.select(
        F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b"), ((end - start) / 1000.0).alias("overlap_ms")
    )
