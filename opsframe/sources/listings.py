"""Paged resource listings: each page's JSON body holds one list of resources.

The element schemas name the fields the jobs read; a missing field is NULL
and a page without the list (or an empty body) yields no elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAGS = "array<struct<Key:string,Value:string>>"

ELEMENTS = {
    "describe_volumes": ("Volumes", "struct<VolumeId:string,AvailabilityZone:string,CreateTime:string,"
                                    f"State:string,Size:bigint,Encrypted:boolean,Tags:{TAGS}>"),
    "describe_snapshots": ("Snapshots", "struct<SnapshotId:string,OwnerId:string,VolumeId:string,"
                                        "StartTime:string,State:string,Encrypted:boolean>"),
    "describe_images": ("Images", "struct<ImageId:string,Name:string,OwnerId:string,State:string,"
                                  f"CreationDate:string,Tags:{TAGS},BlockDeviceMappings:array<struct<"
                                  "DeviceName:string,Ebs:struct<SnapshotId:string,VolumeSize:bigint>>>>"),
    "describe_auto_scaling_groups": ("AutoScalingGroups", "struct<AutoScalingGroupName:string,MinSize:int,"
                                     "MaxSize:int,DesiredCapacity:int,HealthCheckType:string,Instances:array<"
                                     "struct<InstanceId:string,AvailabilityZone:string,LifecycleState:string,"
                                     "HealthStatus:string>>>"),
    "describe_scaling_activities": ("Activities", "struct<ActivityId:string,AutoScalingGroupName:string,"
                                    "Description:string,Cause:string,StartTime:bigint,StatusCode:string>"),
    "describe_scheduled_actions": ("ScheduledUpdateGroupActions", "struct<ScheduledActionName:string,"
                                   "AutoScalingGroupName:string,Recurrence:string,TimeZone:string,MinSize:int,"
                                   "MaxSize:int,DesiredCapacity:int>"),
    "describe_subnets": ("Subnets", f"struct<SubnetId:string,VpcId:string,VpcCidr:string,CidrBlock:string,"
                                    f"AvailabilityZone:string,Tags:{TAGS}>"),
}

PAGE_COLUMNS = ["page_id", "scan_id", "account_id", "region", "captured_at"]


def elements(pages: DataFrame, api: str) -> DataFrame:
    """One row per list element of ``api`` pages, with the page's columns in front."""
    field, schema = ELEMENTS[api]
    parsed = F.from_json("body", f"struct<{field}:array<{schema}>>")
    return pages.filter(F.col("api") == api).select(*PAGE_COLUMNS, F.inline(parsed[field]))


def latest_element(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the element from the page with the latest capture (ties: greatest page_id).

    An aggregate of ``max_by``, so a resource listed on many pages is
    combined map-side.
    """
    others = [c for c in rows.columns if c not in key]
    order = F.struct("captured_at", "page_id")
    return rows.groupBy(*key).agg(F.max_by(F.struct(*others), order).alias("_e")).select(*key, "_e.*")


def tag_value(tags: str, key: str):
    """Value of the first tag named ``key`` (exact), or NULL."""
    return F.get(F.filter(F.col(tags), lambda t: t["Key"] == F.lit(key)), 0)["Value"]


def has_tag(tags: str, key: str, value: str):
    """True if any tag named ``key`` has exactly this value."""
    return F.coalesce(F.exists(tags, lambda t: (t["Key"] == F.lit(key)) & (t["Value"] == F.lit(value))), F.lit(False))


def iso_ts(text: str):
    """ISO-8601 text such as ``2026-07-17T15:23:00.000Z`` as a UTC timestamp."""
    return F.try_to_timestamp(F.col(text), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
