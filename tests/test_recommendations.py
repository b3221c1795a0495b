"""Related products, recommendations and cart predictions against expected rows written by hand; all events are made up."""

from pyspark.sql import functions as F

from shoplens.plans import recommendations
from tests.test_customers_catalogue import at, clean, rows


def seen(spark, sessions):
    """Views of the products of each (session, user)."""
    return clean(spark, [(at(1), "view", p, 1.0, user, session) for (session, user), ps in sessions.items() for p in ps])


def test_related_products(spark):
    events = seen(spark, {("a", 1): [1, 2, 2, 3], ("b", 2): [1, 2], ("c", 3): [4], (None, 4): [1, 4]})
    # 1 and 2 are seen in the same two sessions, 3 in one of them, 4 with nothing else.
    assert rows(recommendations.related_products(events)) == [
        (1, 1, 2, 2, 1.0), (1, 2, 3, 1, 0.5), (2, 1, 1, 2, 1.0), (2, 2, 3, 1, 0.5), (3, 1, 1, 1, 0.5), (3, 2, 2, 1, 0.5),
    ]
    assert rows(recommendations.related_products(events, k=1)) == [(1, 1, 2, 2, 1.0), (2, 1, 1, 2, 1.0), (3, 1, 1, 1, 0.5)]
    assert recommendations.related_products(events.limit(0)).count() == 0


def test_one_long_session_of_products_seen_nowhere_else(spark):
    related = recommendations.related_products(seen(spark, {("a", 1): range(1, 501)}), k=2)
    assert related.count() == 1000
    assert rows(related.where("productId in (1, 500)").select("productId", "relatedProductId")) == [(1, 2), (1, 3), (500, 1), (500, 2)]


def test_user_recommendations(spark):
    events = seen(spark, {("a", 1): [1, 2, 3], ("b", 2): [1, 2], (None, 5): [3], ("c", 6): [9]})
    # User 5 handled product 3 only; 1 and 2 are equally close to it. User 2 lacks 3, which 1 and 2 suggest alike.
    assert rows(recommendations.user_recommendations(events)) == [(2, 1, 3, 0.5, 1), (5, 1, 1, 0.5, 3), (5, 2, 2, 0.5, 3)]


def test_recommendations_do_not_depend_on_how_many_relations_come_first(spark):
    # Made-up visits: 30 users share 12 products in many combinations, so lists overlap and many scores tie.
    events = seen(spark, {(f"s{u}", u % 17): [p for p in range(1, 13) if (u * p + p * p) % 7 < 3] for u in range(1, 31)})
    whole = rows(recommendations.user_recommendations(events, n=3, k=6, first=6))
    assert len(whole) > 20
    assert rows(recommendations.user_recommendations(events, n=3, k=6, first=1)) == whole
    own = {(r.userId, r.productId) for r in events.collect()}
    related = recommendations.related_products(events, 6).collect()
    expected = []
    for user in sorted({u for u, _ in own}):
        best = {}
        for r in related:
            if (user, r.productId) in own and (user, r.relatedProductId) not in own:
                best[r.relatedProductId] = max(best.get(r.relatedProductId, (0, 0)), (r.similarity, -r.productId))
        ranked = sorted(best.items(), key=lambda c: (-c[1][0], c[0]))[:3]
        expected += [(user, i, p, score, -reason) for i, (p, (score, reason)) in enumerate(ranked, 1)]
    assert sorted(whole) == expected


def test_cart_sessions_look_only_at_what_came_before(spark):
    events = clean(spark, [
        (at(1, 1), "view", 1, 5.0, 1, "a"), (at(1, 2), "cart", 1, 5.0, 1, "a"), (at(1, 2), "view", 2, 90.0, 1, "a"),
        (at(1, 3), "cart", 2, 90.0, 1, "a"), (at(1, 4), "purchase", 1, 5.0, 1, "a"),
        (at(1, 1), "purchase", 1, 5.0, 2, "b"), (at(1, 2), "cart", 1, 5.0, 2, "b"), (at(1, 1), "view", 1, 5.0, 3, "c"),
    ])
    found = recommendations.cart_sessions(events).select("userSession", "purchased", *recommendations.CART_FEATURES)
    assert rows(found) == [("a", True, 1, 1, 1, 5.0, 5.0, 60.0, 2), ("b", False, 0, 1, 1, 5.0, 5.0, 60.0, 2)]


def test_cart_predictions_beat_a_constant_guess(spark):
    made = []
    for i in range(400):  # only sessions with a view before the cart go on to purchase
        made.append((at(2, 2), "cart", 1, 5.0, i, f"s{i}"))
        if i % 2:
            made += [(at(2, 1), "view", 1, 5.0, i, f"s{i}"), (at(2, 3), "purchase", 1, 5.0, i, f"s{i}")]
    events = clean(spark, made)
    predictions = recommendations.predict_cart_purchase(events)
    error = recommendations.purchase_prediction_error(events, predictions).first()
    assert 80 < error.sessions < 160 and error.error < 0.05 < 0.2 < error.constant_error
    nobody, only_buyers, no_buyers = events.limit(0), events.where("userId % 2 = 1"), events.where("userId % 2 = 0")
    assert recommendations.predict_cart_purchase(nobody).count() == 0
    for same, chance in ((only_buyers, 1.0), (no_buyers, 0.0)):
        assert recommendations.predict_cart_purchase(same).where(F.abs(F.col("probability") - chance) < 0.01).count() > 40
