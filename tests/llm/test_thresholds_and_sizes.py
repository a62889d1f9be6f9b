import os
import random

import pytest
from pyspark.sql import functions as F

from opsframe.llm.near_duplicates import band_shape, near_duplicates
from opsframe.llm.url_filters import judge_urls
from opsframe.llm.warc import read_warc, write_warc


@pytest.mark.parametrize("percent", [50, 65])
def test_links_are_found_at_low_thresholds(spark, percent):
    """300 made-up pairs of word sets, each just as alike as the threshold asks."""
    chance, rows = random.Random(percent), []
    for pair in range(300):
        shared = round(100 * 2 * percent / (100 + percent) + 0.5)
        words = [f"w{pair}x{n}" for n in range(200 - shared)]
        for side, mine in enumerate((words[:100], words[-100:])):
            chance.shuffle(mine)
            rows.append((2 * pair + side, " ".join(mine)))
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, percent).collect()}
    assert sum(found[2 * pair + 1] == 2 * pair for pair in range(300)) >= 297
    assert all(found[n] // 2 == n // 2 for n in found)


def test_band_shapes():
    assert band_shape(80) == band_shape(85) == band_shape(100) == (25, 5)
    assert all(bands * rows <= 192 for bands, rows in map(band_shape, range(101)))


def test_archives_are_cut_by_bytes(spark, tmp_path):
    pages = spark.range(40).select(F.col("id").alias("page_id"), F.lit("http://a.test/").alias("url"), F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 200_000)).alias("html"))
    write_warc(pages.coalesce(1), str(tmp_path / "out"), F.col("html"), file_bytes=1 << 20)
    sizes = [os.path.getsize(tmp_path / "out" / name) for name in os.listdir(tmp_path / "out") if name.startswith("part-")]
    assert len(sizes) >= 7 and max(sizes) < 1.3 * (1 << 20)
    back = read_warc(spark, str(tmp_path / "out"))
    assert back.filter("problem is null and payload_bytes > 200000").select("record_id").distinct().count() == 40 == back.count()


def test_urls_match_a_scan_of_all_rules(spark):
    """Made-up URLs and rules, judged one by one."""
    chance = random.Random(3)
    hosts = ["a.com", "b.a.com", "xa.com", "c.b.a.com", "net", "q.net", "com"]
    paths = ["/", "/x", "/x/", "/x/y", "/x/yz/", "/X/"]
    rules = sorted({(chance.choice(hosts), chance.choice(paths)): chance.choice(["allow", "block"]) for _ in range(20)}.items())
    urls = [f"http://{chance.choice(hosts)}{chance.choice(paths)}{chance.choice(['', 'y', '?q=/x/', '#/x'])}" for _ in range(300)] + ["", "a.com/x", None]
    judged = judge_urls(
        spark.createDataFrame([(n, u) for n, u in enumerate(urls)], "n long, url string"),
        spark.createDataFrame([(*key, verdict) for key, verdict in rules], "host string, path string, verdict string"))
    for row in judged.collect():
        fits = [(len(h + p), v == "block", h + p, v) for (h, p), v in rules if ("." + row.host).endswith("." + h) and row.path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[2:] if fits else (None, "allow")), row
    assert judged.count() == len(urls)
