import datetime as dt
import ipaddress
import json

import pytest


PROTO = {"tcp": 6, "udp": 17, "icmp": 1}


def _in(cidr, addr):
    if cidr is None:
        return False
    try:
        return ipaddress.ip_address(addr) in ipaddress.ip_network(cidr.strip(), strict=False)
    except ValueError:
        return False


def _proto(rule, p):
    return rule.protocol == "-1" or PROTO.get((rule.protocol or "").lower()) == p


def _port(rule, port):
    return (rule.from_port is None or port >= rule.from_port) and (rule.to_port is None or port <= rule.to_port)


def _acl(rules, acl, direction, proto, peer, port):
    cands = sorted((r for r in rules if r.kind == "acl" and r.rule_set == acl and r.direction == direction
                    and _proto(r, proto) and _in(r.cidr, peer) and _port(r, port)),
                   key=lambda r: (r.rule_no is None, r.rule_no or 0))
    return cands[0] if cands else None


def _groups_ok(rules, groups, direction, proto, peer, port, peer_groups):
    return any(r.kind == "group" and r.rule_set in groups and r.direction == direction and _proto(r, proto)
               and _port(r, port) and (_in(r.cidr, peer) or (r.peer_group is not None and r.peer_group in peer_groups))
               for r in rules)


def _audit(f, hosts, rules):
    s, d = hosts.get(f.src_ip), hosts.get(f.dst_ip)
    same = s is not None and d is not None and s.subnet_id == d.subnet_id

    def acl_ok(h, direction, peer, port):
        if h is None or h.acl is None or same:
            return True
        r = _acl(rules, h.acl, direction, f.protocol, peer, port)
        return r is not None and r.action == "allow"

    if s is not None and not _groups_ok(rules, s.groups, "egress", f.protocol, f.dst_ip, f.dst_port,
                                        d.groups if d else []):
        return "blocked_source_group"
    if not acl_ok(s, "egress", f.dst_ip, f.dst_port):
        return "blocked_source_acl"
    if not acl_ok(d, "ingress", f.src_ip, f.dst_port):
        return "blocked_destination_acl"
    if d is not None and not _groups_ok(rules, d.groups, "ingress", f.protocol, f.src_ip, f.dst_port,
                                        s.groups if s else []):
        return "blocked_destination_group"
    if not acl_ok(d, "egress", f.src_ip, f.src_port) or not acl_ok(s, "ingress", f.dst_ip, f.src_port):
        return "blocked_reply_acl"
    return "allowed"


def _audited(flows):
    return [f for f in flows if f.protocol in (6, 17) and None not in (f.src_ip, f.dst_ip, f.src_port, f.dst_port)]


def test_flow_parse_edge_cases(spark):
    from opsframe.sources.logs import parse_flow_lines
    # Made-up flow lines: a good record, a NODATA record, a truncated one and a non-integer port.
    lines = spark.createDataFrame([("1793590050 10.0.0.1 10.0.0.2 5 443 6 10 ACCEPT",),
                                   ("1793662213 - - - - - - NODATA",), ("1793723017 10.43.211.93 10.42.2",),
                                   ("1793590050 10.0.0.1 10.0.0.2 x 443 6 10 ACCEPT",)], "message string")
    got = [(r.reason, r.dst_port, r.action) for r in parse_flow_lines(lines).collect()]
    assert got == [(None, 443, "ACCEPT"), (None, None, "NODATA"), ("field_count", None, None),
                   ("not_integer", 443, "ACCEPT")]
    assert parse_flow_lines(lines).first().start_ts == dt.datetime(2026, 11, 2, 3, 27, 30)
