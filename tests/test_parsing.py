"""Lines with empty fields, in both feeds (all lines are made up for the tests)."""

import pytest

from orderwash.sources import parse

LINES = {
    parse.WEB: [
        ';1010448.00;"TY7010";1/2/2001;"Toys";2.00;"A Name"', ";;;;;;", ";a;b;c;d;e;f",
        '5;1010448.00;"TY7010";1/2/2001;;2.00;"Name, ""A"""', "6;;;;;;", "7;1;2", '8;1;"open;1/2/2001;x;1;y',
    ],
    parse.CATALOG: [
        ',1000000081.00,8/97/29 00:00:00,Toys,TY7010,2.00,"77"', ",,,,,,", ",a,b,c,d,e,f",
        '5,1000000081.00,8/97/29 00:00:00,,TY7010,2.00,"77"', "6,,,,,,", "7,1,2", '8,1,"open,x,y,1,z',
    ],
}


@pytest.mark.parametrize("feed", LINES, ids=lambda feed: feed.name)
def test_every_line_is_a_record_or_in_quarantine(spark, feed):
    rows = [("f", i + 2, line) for i, line in enumerate(LINES[feed])]
    lines = spark.createDataFrame([("f", 1, "header"), *rows, ("f", 99, "")], "file_name string, line_no long, line string")
    records = {r.ID: r for r in parse.parse_records(lines, feed).collect()}
    assert set(records) == {5, 6}
    assert records[5].CATALOG is None and records[5].PCODE == "TY7010" and records[5].QTY == 2
    assert all(records[6][name] is None for name in feed.fields[1:])
    bad = {r.line for r in parse.malformed_lines(lines, feed).collect()}
    assert bad == {line for line in LINES[feed] if line[0] not in "56"}
