"""Dump lines are parsed once for all their fields.

All dump lines here are made up for the tests; the broken ones are broken on purpose.
"""

from __future__ import annotations

from conftest import ordered, rows

from linksearch.sources.dump import classify_lines, parse_pages


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_fields_come_from_one_parse(spark):
    lines = spark.createDataFrame([("<page/>",)], "line string")
    text = plan(parse_pages(lines, drop_malformed=True, with_time=True, with_redirect=True))
    assert text.count("MapInArrow") == 1 and "xpath" not in text and "from_xml" not in text


def test_what_stands_beside_the_element_and_in_namespaces(spark):
    lines = [
        "<page><title>A<b>&amp;</b></title><title>second</title><revision><text>x<![CDATA[<y>]]></text></revision></page>",
        "<page xmlns='urn:x'><title>B</title></page>",
        "<!-- before --><page/>",
        "<page/><?after it?>",
        "</_><_><page/>",
        "<!DOCTYPE page><page/>",
        None,
    ]
    got = classify_lines(spark.createDataFrame([(x,) for x in lines], "line string")).select(
        "accepted", "page.title", "page.text", "page.all_text")
    assert rows(got) == ordered([(True, "A&", "x<y>", "A&secondx<y>"), (True, "", "", "B")] + [(False, None, None, None)] * 5)
