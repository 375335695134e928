"""Inner-product search over queries that arrive in another order each time they are read."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from panelforge.llm import search


def test_queries_in_changing_order(spark):
    draw = np.random.default_rng(4)
    # Made-up vectors of very different lengths, so that one query's scores are far above another's.
    vectors = draw.integers(-9, 10, (400, 8)) * draw.integers(1, 200, (400, 1)).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<double>")

    def shuffled(batches):
        for batch in batches:
            order = np.random.default_rng().permutation(np.arange(1, batch.num_rows))
            yield batch.take(np.append(0, order))

    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = search.top_inner_products(df.coalesce(1).mapInArrow(shuffled, df.schema), df).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    got = defaultdict(dict)
    for r in rows:
        got[r.query_id][r.rank] = r.vec_id
    for q in range(400):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        assert [got[q].get(k) for k in range(1, 11)] == want
