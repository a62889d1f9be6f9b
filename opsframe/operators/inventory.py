"""Inventory summaries from paged listings: volumes, snapshots, images, scaling groups, subnets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions import addresses as ip
from opsframe.functions.ordering import with_position
from opsframe.functions.patterns import glob_to_like
from opsframe.sources.listings import elements, iso_ts, latest_element, has_tag, tag_value

POSTURE_NAMESPACE = "Infra/Posture"
# The four posture datapoints: output column, metric name and unit.
POSTURE_METRICS = [
    ("unattached_volumes", "UnattachedVolumes", "Count"),
    ("unattached_gib", "UnattachedVolumesTotalSizeGiB", "Gigabytes"),
    ("unencrypted_volumes", "UnencryptedVolumes", "Count"),
    ("unencrypted_snapshots", "UnencryptedSnapshots", "Count"),
]


def inventory_scan(pages: DataFrame) -> DataFrame:
    return elements(pages, "describe_volumes").select(
        "page_id", "scan_id", "account_id", "region", "VolumeId", "State", "Size", "Encrypted", "AvailabilityZone")


def _unattached(state: Column) -> Column:
    return ~F.coalesce(state == F.lit("in-use"), F.lit(False))


def _unencrypted(flag: Column) -> Column:
    return ~F.coalesce(flag, F.lit(False))


def _volume_counts(vols: DataFrame) -> list[Column]:
    unattached = _unattached(F.col("State"))
    return [
        F.count_if(unattached).alias("unattached_volumes"),
        F.coalesce(F.sum(F.when(unattached, F.coalesce(F.col("Size"), F.lit(0)))), F.lit(0))
        .cast("bigint").alias("unattached_gib"),
        F.count_if(_unencrypted(F.col("Encrypted"))).alias("unencrypted_volumes"),
    ]


def volume_posture(pages: DataFrame) -> DataFrame:
    """Per account and region: volumes, unattached count and GiB, unencrypted count.

    A volume listed on several pages counts once, from its latest page; a
    missing state counts as unattached, a missing size as 0 and a missing
    flag as unencrypted.
    """
    vols = latest_element(elements(pages, "describe_volumes"), ["account_id", "region", "VolumeId"])
    counts = vols.groupBy("account_id", "region").agg(F.count(F.lit(1)).alias("volumes"), *_volume_counts(vols))
    listed = pages.filter(F.col("api") == "describe_volumes").select("account_id", "region").distinct()
    return listed.join(counts, ["account_id", "region"], "left").select(
        "account_id", "region", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                  ["volumes", "unattached_volumes", "unattached_gib", "unencrypted_volumes"]])


def owned_snapshots(pages: DataFrame) -> DataFrame:
    snaps = elements(pages, "describe_snapshots")
    return snaps.filter(F.col("OwnerId") == F.col("account_id"))


def snapshot_posture(pages: DataFrame) -> DataFrame:
    snaps = latest_element(owned_snapshots(pages), ["account_id", "region", "SnapshotId"])
    counts = snaps.groupBy("account_id", "region").agg(
        F.count(F.lit(1)).alias("owned_snapshots"),
        F.count_if(_unencrypted(F.col("Encrypted"))).alias("unencrypted_snapshots"))
    listed = pages.filter(F.col("api") == "describe_snapshots").select("account_id", "region").distinct()
    return listed.join(counts, ["account_id", "region"], "left").select(
        "account_id", "region", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ["owned_snapshots", "unencrypted_snapshots"]])


def posture_by_scan(pages: DataFrame) -> DataFrame:
    """Per scan: the four posture totals, zeros when its lists are empty.

    Volume and snapshot totals are aggregated separately and joined on the
    scan id; every element is counted as listed.
    """
    vols = elements(pages, "describe_volumes").groupBy("scan_id").agg(*_volume_counts(
        elements(pages, "describe_volumes")))
    snaps = owned_snapshots(pages).groupBy("scan_id").agg(
        F.count_if(_unencrypted(F.col("Encrypted"))).alias("unencrypted_snapshots"))
    scans = pages.groupBy("scan_id").agg(
        F.first("account_id").alias("account_id"), F.first("region").alias("region"),
        F.min("captured_at").alias("captured_at"),
        F.count_if(F.col("api").isin("describe_volumes", "describe_snapshots")).alias("_n"))
    joined = scans.filter(F.col("_n") > 0).join(vols, "scan_id", "left").join(snaps, "scan_id", "left")
    return joined.select("scan_id", "account_id", "region", "captured_at",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c, _, _ in POSTURE_METRICS])


def posture_datapoints(posture: DataFrame) -> DataFrame:
    """Four datapoints per scan, dimension region, at the scan's capture time."""
    stacked = F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.lit(unit).alias("unit"), F.col(col).cast("double").alias("value"))
        for col, metric, unit in POSTURE_METRICS]))
    return posture.select(F.col("captured_at").alias("ts"), F.lit(POSTURE_NAMESPACE).alias("namespace"),
                          F.create_map(F.lit("region"), F.col("region")).alias("dims"), "scan_id", stacked).select(
        "ts", "namespace", "metric", "dims", "unit", "value", "scan_id")


def posture_events(posture: DataFrame) -> DataFrame:
    """Collector log lines per scan: start, collected and published events as JSON text."""
    totals = F.struct(F.col("region"), *[F.col(c).alias(m) for c, m, _ in POSTURE_METRICS])
    events = F.array(
        F.to_json(F.struct(F.lit("invocation_start").alias("event"), F.col("scan_id").alias("request_id"))),
        F.to_json(F.struct(F.lit("metrics_collected").alias("event"), F.col("scan_id").alias("request_id"),
                           F.lit(POSTURE_NAMESPACE).alias("namespace"), F.col("region"), totals.alias("metrics"))),
        F.to_json(F.struct(F.lit("metrics_published").alias("event"), F.col("scan_id").alias("request_id"),
                           F.lit(len(POSTURE_METRICS)).alias("metrics_sent"))),
    )
    return posture.select("scan_id", F.col("captured_at").alias("ts"), F.posexplode(events).alias("seq", "message"))


IMAGE_KEY = ["account_id", "region", "ImageId"]


def resource_filter(pages: DataFrame, owner_self: bool = True, tags: dict | None = None,
                    state: str | None = None, name_glob: str | None = None) -> DataFrame:
    """Images with a listing that passes every test: owner, exact tags, state and a name glob. The latest such listing counts."""
    rows = elements(pages, "describe_images")
    cond = F.lit(True)
    if owner_self:
        cond = cond & (F.col("OwnerId") == F.col("account_id"))
    for key, value in (tags or {}).items():
        cond = cond & has_tag("Tags", key, value)
    if state is not None:
        cond = cond & (F.col("State") == F.lit(state))
    if name_glob is not None:
        cond = cond & F.col("Name").like(glob_to_like(name_glob, single=False))
    return latest_element(rows.filter(cond), IMAGE_KEY).select(*IMAGE_KEY, "Name",
                                    iso_ts("CreationDate").alias("CreationDate"))


def image_cleanup_plan(pages: DataFrame, family: str) -> DataFrame:
    """Own images of a family, oldest first, one row per dependent snapshot."""
    own = elements(pages, "describe_images").filter(
        (F.col("OwnerId") == F.col("account_id")) & has_tag("Tags", "Family", family))
    chosen = latest_element(own, ["account_id", "ImageId"])
    ranked = with_position(chosen.withColumn("CreationDate", iso_ts("CreationDate")),
                           [F.asc("CreationDate"), F.asc("ImageId")])
    snaps = F.filter(F.transform(F.coalesce(F.col("BlockDeviceMappings"), F.array()),
                                 lambda m: m["Ebs"]["SnapshotId"]), lambda s: s.isNotNull())
    return ranked.select("pos", "account_id", "ImageId", "Name", "CreationDate",
                         F.explode_outer(F.when(F.size(snaps) > 0, snaps)).alias("snapshot_id"))


def latest_image(pages: DataFrame, state: str = "available") -> DataFrame:
    """Newest own image of each family per account and region, with the stamp after the family name."""
    listed = elements(pages, "describe_images").withColumn("family", tag_value("Tags", "Family"))
    fitting = listed.filter((F.col("OwnerId") == F.col("account_id")) & (F.col("State") == state) & F.col("family").isNotNull())
    chosen = latest_element(fitting, IMAGE_KEY).withColumn("CreationDate", iso_ts("CreationDate"))
    best = chosen.groupBy("account_id", "region", "family").agg(
        F.max_by(F.struct("ImageId", "Name", "CreationDate"), F.struct("CreationDate", "ImageId")).alias("_i"))
    prefix = F.concat(F.col("family"), F.lit("-"))
    stamp = F.when(F.col("_i.Name").startswith(prefix),
                   F.substring(F.col("_i.Name"), F.length(prefix) + 1, F.length("_i.Name")))
    return best.select("account_id", "region", "family", "_i.ImageId", "_i.Name", "_i.CreationDate",
                       stamp.alias("name_stamp"))


def group_status(pages: DataFrame) -> DataFrame:
    """Size limits, member count and one row per member, from each account's latest group page."""
    asg = pages.filter(F.col("api") == "describe_auto_scaling_groups")
    latest = asg.groupBy("account_id", "region").agg(F.max(F.struct("captured_at", "page_id")).alias("_p")).select(
        F.col("_p.page_id").alias("page_id"))
    groups = elements(asg.join(latest, "page_id", "left_semi"), "describe_auto_scaling_groups")
    return groups.select(
        "account_id", "region", F.col("AutoScalingGroupName").alias("group_name"),
        F.col("MinSize").alias("min_size"), F.col("MaxSize").alias("max_size"),
        F.col("DesiredCapacity").alias("desired"), F.col("HealthCheckType").alias("health_check_type"),
        F.coalesce(F.size("Instances"), F.lit(0)).cast("int").alias("member_count"),
        F.explode_outer("Instances").alias("m")).select(
        "account_id", "region", "group_name", "min_size", "max_size", "desired", "health_check_type",
        F.greatest("member_count", F.lit(0)).alias("member_count"),
        F.col("m.InstanceId").alias("instance_id"), F.col("m.AvailabilityZone").alias("zone"),
        F.col("m.LifecycleState").alias("lifecycle_state"), F.col("m.HealthStatus").alias("health_status"))


def recent_activities(pages: DataFrame, n: int = 5, status_codes: list[str] | None = None) -> DataFrame:
    """Each group's ``n`` latest scaling activities, optionally of some status codes only."""
    acts = latest_element(elements(pages, "describe_scaling_activities"), ["account_id", "ActivityId"])
    if status_codes is not None:
        acts = acts.filter(F.col("StatusCode").isin(*status_codes))
    w = Window.partitionBy("account_id", "AutoScalingGroupName").orderBy(F.desc("StartTime"), F.desc("ActivityId"))
    ranked = acts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("account_id", F.col("AutoScalingGroupName").alias("group_name"), "rank", "ActivityId",
                         F.timestamp_millis("StartTime").alias("StartTime"), "StatusCode", "Description")


def subnets(pages: DataFrame) -> DataFrame:
    """Each SubnetId once, from its latest page."""
    return latest_element(elements(pages, "describe_subnets"), ["SubnetId"])


def pick_per_zone(pages: DataFrame, n: int = 2) -> DataFrame:
    """Smallest subnet of each of the first ``n`` zones per network; flags networks with fewer."""
    per_zone = subnets(pages).groupBy("VpcId", "AvailabilityZone").agg(F.min("SubnetId").alias("SubnetId"))
    w = Window.partitionBy("VpcId").orderBy(F.asc_nulls_last("AvailabilityZone"))
    ranked = per_zone.withColumn("zone_rank", F.row_number().over(w).cast("int")).withColumn(
        "_zones", F.count(F.lit(1)).over(Window.partitionBy("VpcId")))
    return ranked.filter(F.col("zone_rank") <= n).select(
        "VpcId", "zone_rank", F.col("AvailabilityZone").alias("zone"), "SubnetId",
        (F.col("_zones") >= n).alias("enough"))


def normalize_cidrs(rows: DataFrame, column: str) -> DataFrame:
    """Validate an address-block column, complete bare addresses and derive numeric ranges.

    Each step is its own projection so the completed text and the parsed
    address are computed once per row.
    """
    step = rows.withColumn("_done", ip.complete_cidr(F.col(column)))
    step = step.withColumn("valid", ip.cidr_valid(F.col("_done")))
    step = step.withColumn("_addr", F.when(F.col("valid"), ip.ip_to_long(F.substring_index("_done", "/", 1))))
    step = step.withColumn("_p", F.when(F.col("valid"), ip.cidr_prefix(F.col("_done"))))
    step = step.withColumn("_size", ip.pow2(F.lit(32) - F.col("_p")))
    lo = F.col("_addr") - F.pmod(F.col("_addr"), F.col("_size"))
    step = step.withColumn("cidr", F.when(F.col("valid"), F.col("_done"))).withColumn("lo", lo)
    return step.withColumn("hi", F.col("lo") + F.col("_size") - F.lit(1)).drop("_done", "_addr", "_p", "_size")


def subnet_ranges(pages: DataFrame) -> DataFrame:
    return normalize_cidrs(subnets(pages).withColumn("raw", F.col("CidrBlock")), "raw").select(
        "SubnetId", "VpcId", "raw", "cidr", "lo", "hi", "valid")


def cidr_overlaps(ranges: DataFrame, by: str = "VpcId", name: str = "SubnetId") -> DataFrame:
    """Pairs of blocks in one network that share an address.

    Two CIDR blocks overlap exactly when the longer one, masked to the
    shorter one's prefix, equals it. Each block is expanded to its (at most
    33) enclosing prefixes and joined on (network, prefix, masked address),
    an equi-join that yields only overlapping pairs.
    """
    valid = ranges.filter("valid").select(by, name, "cidr", "lo", ip.cidr_prefix(F.col("cidr")).alias("p"))
    up = valid.select(by, F.col(name).alias("a"), F.col("cidr").alias("cidr_a"),
                      F.explode(F.sequence(F.lit(0), F.col("p"))).alias("q"), "lo")
    masked = up.withColumn("net", F.col("lo") - F.pmod(F.col("lo"), ip.pow2(32 - F.col("q"))))
    other = valid.select(by, F.col(name).alias("b"), F.col("cidr").alias("cidr_b"), F.col("p").alias("q"),
                         F.col("lo").alias("net"))
    pairs = masked.join(other, [by, "q", "net"]).filter(F.col("a") != F.col("b"))
    ordered = pairs.select(
        by, F.least("a", "b").alias("subnet_a"), F.greatest("a", "b").alias("subnet_b"),
        F.when(F.col("a") < F.col("b"), F.col("cidr_a")).otherwise(F.col("cidr_b")).alias("cidr_a"),
        F.when(F.col("a") < F.col("b"), F.col("cidr_b")).otherwise(F.col("cidr_a")).alias("cidr_b"))
    return ordered.dropDuplicates([by, "subnet_a", "subnet_b"])


def subnet_plan(networks: DataFrame, newbits: int, start: int, count: int) -> DataFrame:
    """Consecutive subnets of each network block; indexes that do not fit are rejected."""
    base = normalize_cidrs(networks, "VpcCidr").filter("valid")
    p = ip.cidr_prefix(F.col("cidr"))
    rows = base.select("VpcId", "lo", p.alias("p"), F.explode(F.sequence(F.lit(start), F.lit(start + count - 1))).alias("idx"))
    fits = (F.col("p") + newbits <= 32) & (F.col("idx") < (1 << newbits))
    size = ip.pow2(F.lit(32 - newbits) - F.col("p"))
    block = F.concat(ip.long_to_ip(F.col("lo") + F.col("idx") * size), F.lit("/"),
                     (F.col("p") + newbits).cast("string"))
    return rows.select("VpcId", F.col("idx").cast("int"), F.when(fits, block).alias("cidr"),
                       fits.alias("fits"))
