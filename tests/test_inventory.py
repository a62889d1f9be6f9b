import datetime as dt
import fnmatch
import ipaddress
import json
import re

import pytest

from opsframe.plans import inventory as inv


def _pages(spark, root):
    return spark.read.parquet(f"{root}/resource_pages.parquet").collect()


def _elements(pages, api, field):
    for p in pages:
        if p.api != api:
            continue
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        for e in body.get(field) or []:
            yield p, e


def _latest(pairs, key):
    best = {}
    for p, e in pairs:
        k = key(p, e)
        if k not in best or (p.captured_at, p.page_id) > (best[k][0].captured_at, best[k][0].page_id):
            best[k] = (p, e)
    return best


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request, spark):
    root = request.getfixturevalue(request.param)
    return root, _pages(spark, root)


def test_inventory_scan(spark, data):
    root, pages = data
    want = sorted((p.page_id, e.get("VolumeId"), e.get("State"), e.get("Size"), e.get("Encrypted"))
                  for p, e in _elements(pages, "describe_volumes", "Volumes"))
    got = sorted((r.page_id, r.VolumeId, r.State, r.Size, r.Encrypted) for r in inv.inventory_scan(spark, root).collect())
    assert got == want


def test_volume_and_snapshot_posture(spark, data):
    root, pages = data
    vols = _latest(_elements(pages, "describe_volumes", "Volumes"), lambda p, e: (p.account_id, p.region, e.get("VolumeId")))
    want = {(p.account_id, p.region): [0, 0, 0, 0] for p in pages if p.api == "describe_volumes"}
    for (acct, region, _), (p, e) in vols.items():
        w = want[(acct, region)]
        w[0] += 1
        if e.get("State") != "in-use":
            w[1] += 1
            w[2] += e.get("Size") or 0
        if not e.get("Encrypted"):
            w[3] += 1
    got = {(r.account_id, r.region): [r.volumes, r.unattached_volumes, r.unattached_gib, r.unencrypted_volumes]
           for r in inv.volume_posture(spark, root).collect()}
    assert got == want
    snaps = _latest([(p, e) for p, e in _elements(pages, "describe_snapshots", "Snapshots") if e.get("OwnerId") == p.account_id],
                    lambda p, e: (p.account_id, p.region, e.get("SnapshotId")))
    want = {(p.account_id, p.region): [0, 0] for p in pages if p.api == "describe_snapshots"}
    for (acct, region, _), (p, e) in snaps.items():
        want[(acct, region)][0] += 1
        want[(acct, region)][1] += 0 if e.get("Encrypted") else 1
    got = {(r.account_id, r.region): [r.owned_snapshots, r.unencrypted_snapshots]
           for r in inv.snapshot_posture(spark, root).collect()}
    assert got == want


def test_posture_collect(spark, data):
    root, pages = data
    want = {}
    scans = {p.scan_id for p in pages if p.api in ("describe_volumes", "describe_snapshots")}
    for s in scans:
        want[s] = [min(p.captured_at for p in pages if p.scan_id == s), 0, 0, 0, 0]
    for p, e in _elements(pages, "describe_volumes", "Volumes"):
        w = want[p.scan_id]
        if e.get("State") != "in-use":
            w[1] += 1
            w[2] += e.get("Size") or 0
        w[3] += 0 if e.get("Encrypted") else 1
    for p, e in _elements(pages, "describe_snapshots", "Snapshots"):
        if e.get("OwnerId") == p.account_id and not e.get("Encrypted"):
            want[p.scan_id][4] += 1
    got = {r.scan_id: [r.captured_at, r.unattached_volumes, r.unattached_gib, r.unencrypted_volumes,
                       r.unencrypted_snapshots] for r in inv.posture_collect(spark, root).collect()}
    assert got == want


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")


def _family(e):
    return next((t.get("Value") for t in e.get("Tags") or [] if t.get("Key") == "Family"), None)


def test_images(spark, data):
    root, pages = data
    imgs = _latest(_elements(pages, "describe_images", "Images"), lambda p, e: (p.account_id, p.region, e.get("ImageId")))
    want = sorted((a, r, i) for (a, r, i), (p, e) in imgs.items()
                  if e.get("OwnerId") == a and _family(e) == "web-hardened" and e.get("State") == "available"
                  and fnmatch.fnmatchcase(e.get("Name") or "", "web-hardened-*"))
    got = sorted((r.account_id, r.region, r.ImageId) for r in inv.resource_filter(spark, root).collect())
    assert got == want
    best = {}
    for (a, r, i), (p, e) in imgs.items():
        f = _family(e)
        if e.get("OwnerId") == a and e.get("State") == "available" and f is not None:
            k = (a, r, f)
            cand = (_ts(e["CreationDate"]), i)
            if k not in best or cand > best[k]:
                best[k] = cand
    got = {(r.account_id, r.region, r.family): (r.CreationDate, r.ImageId) for r in inv.latest_image(spark, root).collect()}
    assert got == best


def test_cleanup_plan(spark, data):
    root, pages = data
    imgs = _latest(_elements(pages, "describe_images", "Images"), lambda p, e: (p.account_id, e.get("ImageId")))
    chosen = sorted(((_ts(e["CreationDate"]), i, a, e) for (a, i), (p, e) in imgs.items()
                     if e.get("OwnerId") == a and _family(e) == "web-base"), key=lambda t: (t[0], t[1]))
    want = set()
    for pos, (_, i, a, e) in enumerate(chosen, 1):
        snaps = [(m.get("Ebs") or {}).get("SnapshotId") for m in e.get("BlockDeviceMappings") or []]
        snaps = [s for s in snaps if s]
        for s in snaps or [None]:
            want.add((pos, a, i, s))
    got = {(r.pos, r.account_id, r.ImageId, r.snapshot_id) for r in inv.image_cleanup_plan(spark, root).collect()}
    assert got == want


def test_groups_and_activities(spark, data):
    root, pages = data
    latest = {}
    for p in pages:
        if p.api == "describe_auto_scaling_groups":
            k = (p.account_id, p.region)
            if k not in latest or (p.captured_at, p.page_id) > (latest[k].captured_at, latest[k].page_id):
                latest[k] = p
    want = set()
    for p in latest.values():
        for g in (json.loads(p.body).get("AutoScalingGroups") or []):
            members = g.get("Instances") or []
            for m in members or [{}]:
                want.add((p.account_id, p.region, g.get("AutoScalingGroupName"), len(members), m.get("InstanceId")))
    got = {(r.account_id, r.region, r.group_name, r.member_count, r.instance_id) for r in inv.group_status(spark, root).collect()}
    assert got == want
    acts = _latest(_elements(pages, "describe_scaling_activities", "Activities"), lambda p, e: (p.account_id, e.get("ActivityId")))
    by_group = {}
    for (a, i), (p, e) in acts.items():
        by_group.setdefault((a, e.get("AutoScalingGroupName")), []).append((e.get("StartTime"), i))
    want = set()
    for (a, g), items in by_group.items():
        for rank, (_, i) in enumerate(sorted(items, reverse=True)[:5], 1):
            want.add((a, g, rank, i))
    got = {(r.account_id, r.group_name, r.rank, r.ActivityId) for r in inv.recent_activities(spark, root).collect()}
    assert got == want


def _norm(raw):
    if raw is None:
        return None
    t = raw.strip()
    if "/" not in t:
        t += "/32"
    m = re.fullmatch(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})/(\d{1,2})", t)
    if not m or any(int(x) > 255 for x in m.groups()[:4]) or int(m.group(5)) > 32 or \
            (len(m.group(5)) > 1 and m.group(5)[0] == "0"):
        return None
    n = ipaddress.ip_network(f"{'.'.join(str(int(x)) for x in m.groups()[:4])}/{int(m.group(5))}", strict=False)
    return t, int(n.network_address), int(n.broadcast_address)


def test_cidrs(spark, data):
    root, pages = data
    subs = _latest(_elements(pages, "describe_subnets", "Subnets"), lambda p, e: e.get("SubnetId"))
    want = {}
    for sid, (p, e) in subs.items():
        n = _norm(e.get("CidrBlock"))
        want[sid] = (e.get("CidrBlock"), *(n or (None, None, None)), n is not None)
    got = {r.SubnetId: (r.raw, r.cidr, r.lo, r.hi, r.valid) for r in inv.normalize_cidrs(spark, root).collect()}
    assert got == want
    valid = [(e.get("VpcId"), sid, want[sid]) for sid, (p, e) in subs.items() if want[sid][4]]
    pairs = set()
    for v1, a, wa in valid:
        for v2, b, wb in valid:
            if v1 == v2 and a < b and wa[2] <= wb[3] and wb[2] <= wa[3]:
                pairs.add((v1, a, b, wa[1], wb[1]))
    got = {(r.VpcId, r.subnet_a, r.subnet_b, r.cidr_a, r.cidr_b) for r in inv.cidr_overlaps(spark, root).collect()}
    assert got == pairs


def test_cidr_overlap_golden(spark):
    from opsframe.operators.inventory import cidr_overlaps, normalize_cidrs
    rows = spark.createDataFrame([("v", "a", "10.0.0.0/16"), ("v", "b", "10.0.1.0/24"), ("v", "c", "10.0.1.7"),
                                  ("v", "d", "10.1.0.0/24"), ("w", "e", "10.0.1.0/24"), ("v", "f", "10.0.1.0/24")],
                                 "VpcId string, SubnetId string, raw string")
    got = {(r.subnet_a, r.subnet_b) for r in cidr_overlaps(normalize_cidrs(rows, "raw")).collect()}
    assert got == {("a", "b"), ("a", "c"), ("b", "c"), ("a", "f"), ("b", "f"), ("c", "f")}


def test_subnet_plan_and_zones(spark, data):
    root, pages = data
    nets = {(e.get("VpcId"), e.get("VpcCidr")) for p, e in _elements(pages, "describe_subnets", "Subnets")}
    want = set()
    for vpc, cidr in nets:
        n = _norm(cidr)
        if n is None:
            continue
        prefix = int(n[0].split("/")[1])
        for i in range(210, 260):
            fits = prefix + 8 <= 32 and i < 256
            block = f"{ipaddress.ip_address(n[1] + i * 2 ** (32 - prefix - 8))}/{prefix + 8}" if fits else None
            want.add((vpc, i, block, fits))
    assert {(r.VpcId, r.idx, r.cidr, r.fits) for r in inv.subnet_plan(spark, root).collect()} == want
    subs = _latest(_elements(pages, "describe_subnets", "Subnets"), lambda p, e: e.get("SubnetId"))
    zones = {}
    for sid, (p, e) in subs.items():
        zones.setdefault(e.get("VpcId"), {}).setdefault(e.get("AvailabilityZone"), []).append(sid)
    want = set()
    for vpc, zs in zones.items():
        names = sorted(zs, key=lambda z: (z is None, z))
        for rank, z in enumerate(names[:2], 1):
            want.add((vpc, rank, z, min(zs[z]), len(names) >= 2))
    assert {(r.VpcId, r.zone_rank, r.zone, r.SubnetId, r.enough) for r in inv.pick_per_zone(spark, root).collect()} == want


def test_schedule_examples(spark):
    from opsframe.operators.capacity import scheduled_capacity
    actions = spark.createDataFrame(
        [("business-hours", "g", "0 7 * * 1-5", "UTC", 2, 4, 2), ("after-hours", "g", "0 17 * * 1-5", "UTC", 1, 4, 1)],
        "ScheduledActionName string, AutoScalingGroupName string, Recurrence string, TimeZone string, "
        "MinSize int, MaxSize int, DesiredCapacity int")
    times = [dt.datetime(2026, 11, 2, 6, 59), dt.datetime(2026, 11, 2, 7, 0), dt.datetime(2026, 11, 6, 17, 0),
             dt.datetime(2026, 11, 7, 12, 0)]
    points = spark.createDataFrame([(t, "ns", "CPUUtilization", {"AutoScalingGroupName": "g"}, "Percent", 1.0)
                                    for t in times],
                                   "ts timestamp, namespace string, metric string, dims map<string,string>, "
                                   "unit string, value double")
    got = [r.min_size for r in scheduled_capacity(points, actions, "g").orderBy("ts").collect()]
    assert got == [1, 2, 1, 1]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inventory_scan_matches_sql(spark, request, which):
    from tests.oracle import assert_same
    root = request.getfixturevalue(which)
    assert_same(inv.inventory_scan(spark, root), inv.INVENTORY_SCAN_SQL, root)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_volume_posture_matches_sql(spark, request, which):
    from tests.oracle import assert_same
    root = request.getfixturevalue(which)
    assert_same(inv.volume_posture(spark, root), inv.VOLUME_POSTURE_SQL, root)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_posture_matches_sql(spark, request, which):
    from tests.oracle import assert_same
    root = request.getfixturevalue(which)
    assert_same(inv.snapshot_posture(spark, root), inv.SNAPSHOT_POSTURE_SQL, root)
