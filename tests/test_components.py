"""Connected components of links, and the size of their plans."""

from __future__ import annotations

from newsframe.operators import components


def test_components_are_found_with_plans_that_read_links_a_few_times(spark, monkeypatch):
    reads = []
    cut = components.cut_lineage

    def noted(df):
        reads.append(df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD"))
        return cut(df)

    monkeypatch.setattr(components, "cut_lineage", noted)
    # A path of nine nodes, a star whose centre is not its smallest node, and a link of a node to itself.
    links = [(i, i + 1) for i in range(100, 108)] + [(7, n) for n in range(3, 12)] + [(105, 105)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == dict.fromkeys(range(100, 109), 100) | dict.fromkeys(range(3, 12), 3)
    # Both directions of the links, for the smallest neighbours and for the join, of which one side is used again.
    assert max(reads) <= 6
