"""Inventory jobs over ``resource_pages`` (and CPU samples from ``metric_points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsframe.operators import capacity, inventory
from opsframe.session import scratch_path, work_dir
from opsframe.sources.listings import elements
from opsframe.sources.tables import read_table
from opsframe.sources.writers import metric_sink, write_counted


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resource_pages")


def inventory_scan(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_scan(_pages(spark, root))


INVENTORY_SCAN_SQL = """
WITH p AS (
  SELECT page_id, scan_id, account_id, region,
         from_json(body, '{"Volumes": [{"VolumeId": "VARCHAR", "State": "VARCHAR", "Size": "BIGINT",
                                        "Encrypted": "BOOLEAN", "AvailabilityZone": "VARCHAR"}]}') AS j
  FROM resource_pages WHERE api = 'describe_volumes'),
u AS (SELECT page_id, scan_id, account_id, region, unnest(j.Volumes) AS v FROM p)
SELECT page_id, scan_id, account_id, region, v.VolumeId AS VolumeId, v.State AS State, v.Size AS Size,
       v.Encrypted AS Encrypted, v.AvailabilityZone AS AvailabilityZone
FROM u
"""


def volume_posture(spark: SparkSession, root: str) -> DataFrame:
    return inventory.volume_posture(_pages(spark, root))


VOLUME_POSTURE_SQL = """
WITH p AS (
  SELECT page_id, account_id, region, captured_at,
         from_json(body, '{"Volumes": [{"VolumeId": "VARCHAR", "State": "VARCHAR", "Size": "BIGINT",
                                        "Encrypted": "BOOLEAN"}]}') AS j
  FROM resource_pages WHERE api = 'describe_volumes'),
u AS (SELECT account_id, region, captured_at, page_id, unnest(j.Volumes) AS v FROM p),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, region, v.VolumeId
                                                  ORDER BY captured_at DESC, page_id DESC) AS rn FROM u)
      WHERE rn = 1),
a AS (SELECT DISTINCT account_id, region FROM resource_pages WHERE api = 'describe_volumes'),
g AS (SELECT account_id, region, count(*) AS volumes,
             count(*) FILTER (WHERE v.State IS DISTINCT FROM 'in-use') AS unattached_volumes,
             sum(CASE WHEN v.State IS DISTINCT FROM 'in-use' THEN coalesce(v.Size, 0) ELSE 0 END) AS unattached_gib,
             count(*) FILTER (WHERE NOT coalesce(v.Encrypted, false)) AS unencrypted_volumes
      FROM l GROUP BY ALL)
SELECT a.account_id, a.region, coalesce(volumes, 0) AS volumes, coalesce(unattached_volumes, 0) AS unattached_volumes,
       coalesce(unattached_gib, 0) AS unattached_gib, coalesce(unencrypted_volumes, 0) AS unencrypted_volumes
FROM a LEFT JOIN g USING (account_id, region)
"""


def snapshot_posture(spark: SparkSession, root: str) -> DataFrame:
    return inventory.snapshot_posture(_pages(spark, root))


SNAPSHOT_POSTURE_SQL = """
WITH p AS (
  SELECT page_id, account_id, region, captured_at,
         from_json(body, '{"Snapshots": [{"SnapshotId": "VARCHAR", "OwnerId": "VARCHAR", "Encrypted": "BOOLEAN"}]}') AS j
  FROM resource_pages WHERE api = 'describe_snapshots'),
u AS (SELECT account_id, region, captured_at, page_id, unnest(j.Snapshots) AS s FROM p),
o AS (SELECT * FROM u WHERE s.OwnerId = account_id),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, region, s.SnapshotId
                                                  ORDER BY captured_at DESC, page_id DESC) AS rn FROM o)
      WHERE rn = 1),
a AS (SELECT DISTINCT account_id, region FROM resource_pages WHERE api = 'describe_snapshots'),
g AS (SELECT account_id, region, count(*) AS owned_snapshots,
             count(*) FILTER (WHERE NOT coalesce(s.Encrypted, false)) AS unencrypted_snapshots
      FROM l GROUP BY ALL)
SELECT a.account_id, a.region, coalesce(owned_snapshots, 0) AS owned_snapshots,
       coalesce(unencrypted_snapshots, 0) AS unencrypted_snapshots
FROM a LEFT JOIN g USING (account_id, region)
"""


def posture_collect(spark: SparkSession, root: str) -> DataFrame:
    """Publish each scan's counts as datapoints and event lines, and return the counts."""
    posture = _posture(spark, root)
    _publish(posture, scratch_path(spark, "metric-store"), scratch_path(spark, "collector-log"))
    return posture


def _posture(spark: SparkSession, root: str) -> DataFrame:
    work_dir(spark)
    return inventory.posture_by_scan(_pages(spark, root)).checkpoint()


def _publish(posture: DataFrame, store: str, log_dir: str) -> int:
    sent = metric_sink(inventory.posture_datapoints(posture), store)
    write_counted(inventory.posture_events(posture).select("message"), log_dir, mode="append", fmt="text")
    return sent


def publish_posture(spark: SparkSession, root: str, store: str, log_dir: str) -> int:
    """Publish four datapoints per scan and write the collector's event lines; returns points sent."""
    return _publish(_posture(spark, root), store, log_dir)


def resource_filter(spark: SparkSession, root: str) -> DataFrame:
    return inventory.resource_filter(_pages(spark, root), owner_self=True, tags={"Family": "web-hardened"},
                                     state="available", name_glob="web-hardened-*")


def image_cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    return inventory.image_cleanup_plan(_pages(spark, root), "web-base")


def latest_image(spark: SparkSession, root: str) -> DataFrame:
    return inventory.latest_image(_pages(spark, root))


def group_status(spark: SparkSession, root: str) -> DataFrame:
    return inventory.group_status(_pages(spark, root))


def recent_activities(spark: SparkSession, root: str) -> DataFrame:
    return inventory.recent_activities(_pages(spark, root), 5)


def pick_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return inventory.pick_per_zone(_pages(spark, root), 2)


def normalize_cidrs(spark: SparkSession, root: str) -> DataFrame:
    return inventory.subnet_ranges(_pages(spark, root)).select("SubnetId", "raw", "cidr", "lo", "hi", "valid")


def cidr_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return inventory.cidr_overlaps(inventory.subnet_ranges(_pages(spark, root)))


def subnet_plan(spark: SparkSession, root: str) -> DataFrame:
    networks = elements(_pages(spark, root), "describe_subnets").select("VpcId", "VpcCidr").distinct()
    return inventory.subnet_plan(networks, 8, 210, 50)


def scheduled_capacity(spark: SparkSession, root: str) -> DataFrame:
    actions = elements(_pages(spark, root), "describe_scheduled_actions").select(
        "ScheduledActionName", "AutoScalingGroupName", "Recurrence", "TimeZone", "MinSize", "MaxSize",
        "DesiredCapacity").distinct()
    return capacity.scheduled_capacity(read_table(spark, root, "metric_points"), actions, "asg-shop-api")
