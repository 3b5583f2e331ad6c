"""Work folders of a job are gone once its result is stored."""

from __future__ import annotations

from pathlib import Path

from linksearch.session import checkpoint_root, settled, stored


def test_settled_keeps_only_the_result(spark):
    def build():
        inner = settled(spark, lambda: stored(spark.range(5), "settled-a"), "settled-b")
        return stored(inner, "settled-c").where("id > 1")

    got = settled(spark, build, "settled-result")
    assert sorted(r["id"] for r in got.collect()) == [2, 3, 4]
    work = Path(checkpoint_root(spark).removeprefix("file:")) / "linksearch-work"
    assert [p.name[:14] for p in work.glob("settled-*")] == ["settled-result"]
