"""Log loads parse each line once."""

from __future__ import annotations

import pytest
from starforge.sources import files


@pytest.mark.parametrize("load, parser", [
    (lambda spark, root: files.load_log_by_name(spark, root), "from_json("),
])
def test_accepting_a_line_does_not_parse_it_again(spark, scratch, load, parser):
    with open(f"{scratch}/log.json", "w", encoding="utf-8") as fh:  # made-up lines
        fh.write('{"artist": "A", "userId": "7", "ts": 5}\n{"artist": "B", "ts": "soon"}\nnot json\n')
    rows = load(spark, scratch)
    assert [(r.artist, r.user_id, r.ts) for r in rows.collect()] == [("A", 7, 5)]
    steps = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if parser in line]
    assert len(steps) == 1 and steps[0].count(parser) == 1
