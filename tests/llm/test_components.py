from bidframe.llm.components import connected, with_links


def test_later_links_join_whole_groups(spark):
    first = [(1, 2), (2, 3), (10, 11), (20, 21), (30, 30)]
    later = [(3, 11), (40, 41), (41, 20), (2, 1)]
    table = lambda rows: spark.createDataFrame(rows, "a long, b long")
    step = with_links(connected(table(first)), table(later))
    assert sorted(map(tuple, step.select("node", "root").collect())) == [
        (1, 1), (2, 1), (3, 1), (10, 1), (11, 1), (20, 20), (21, 20), (40, 20), (41, 20)]
    assert sorted(map(tuple, with_links(step, table([])).select("node", "root").collect())) == sorted(
        map(tuple, connected(table(first + later)).select("node", "root").collect()))
