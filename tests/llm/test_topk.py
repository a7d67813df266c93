"""Vectors that have no or few others to be compared with."""

from cityflow.llm.topk import search_top_k


def test_lone_vector_does_not_end_the_search(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.25, 0.0]), (20, [1.0, 2.0, 3.0])]
    found = search_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", k=2)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 32 * 64), (0, 2, 2, 16 * 64)]
