"""Records and pages that are broken on purpose."""

import json
import time

from opsframe.llm.chat import canonical_turns
from opsframe.llm.html_text import page_text


def test_unreadable_records_become_rows_of_their_own(spark):
    turn = {"role": "user", "text": "fine \U0001f600"}
    records = [json.dumps(turn), r'{"role": "user", "text": "\ud83d"}', "[" * 100_000, '{"a":' * 5000 + "1" + "}" * 5000, json.dumps({"messages[]": [turn]}), "{cut off", None]
    rows = canonical_turns(spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "conv_id long, position long, record string")).collect()
    assert [(r.conv_id, r.text, r.unknown is None) for r in rows] == [(0, turn["text"], True), *((i, None, False) for i in range(1, 7))]
    assert rows[4].unknown == [r"messages\[\][].role", r"messages\[\][].text"]


def test_a_megabyte_of_unclosed_tags_takes_no_time():
    start = time.process_time()
    text = page_text("<div>before</div>" + "<p " * 350_000)
    assert time.process_time() - start < 1 and text.startswith("before")
    assert page_text("<p>one</p><!-- two <b>three</b>") == page_text("<p>one</p><!-- two") == page_text("<p>one</p>")
