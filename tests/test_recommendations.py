"""Products recommended to buyers, against a plain search."""

import random
from collections import defaultdict

from shopstream.operators.customers import recommend_products


def test_advice_equals_a_plain_search_and_ranks_no_table_of_all_candidates(spark, capsys):
    # Made-up buyers with one to eight of twenty products, four of them not in the catalog.
    draw, products = random.Random(5), [f"p{i:02d}" for i in range(20)]
    bought = {f"u{i}": set(draw.choices(products, range(1, 21), k=draw.randint(1, 8))) for i in range(60)}
    orders = spark.createDataFrame([(u, p) for u, owned in bought.items() for p in owned] + [(None, "p00"), ("u0", None)], "user_id string, product string")
    found = recommend_products(orders, spark.createDataFrame([(p,) for p in products[4:]], "product string"))

    buyers = defaultdict(set)
    for user, owned in bought.items():
        for p in owned:
            buyers[p].add(user)
    want = []
    for user, owned in bought.items():
        scores = {p: max(len(buyers[p] & buyers[q]) / len(buyers[q]) for q in owned) for p in products[4:] if p not in owned}
        best = sorted((-score, p) for p, score in scores.items() if score > 0)[:5]
        want += [(user, rank, p, -score) for rank, (score, p) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    # Every candidate of every set of products in one sorted table would take far more memory than the orders.
    found.explain()
    assert "Window" not in capsys.readouterr().out
