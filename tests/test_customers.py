import pytest

from strata.queries import customers


def test_identity_clusters_follow_long_chains(spark):
    from strata.plans.customers import identity_clusters

    # Made-up contact data: ids chained alternately by e-mail and by phone digits.
    rows = []
    for i in range(40):
        email = f"u{i // 2}@mail.example" if i % 2 == 0 else f"u{(i - 1) // 2}@mail.example"
        phone = f"555-000-{(i + 1) // 2:04d}"
        rows.append((f"ID{i:03d}", email, phone))
    rows += [("LONE", "n/a", "12"), ("LONE", None, None), ("B1", " Pair@X.example ", None),
             ("B2", "pair@x.example", "(555) 123 4567"), (None, "pair@x.example", None)]
    customers = spark.createDataFrame(rows, "customerId string, email string, phone string")
    got = {r.customerId: (r.cluster_id, r.cluster_size)
           for r in identity_clusters(customers).collect()}
    assert all(got[f"ID{i:03d}"] == ("ID000", 40) for i in range(40))
    assert got["LONE"] == ("LONE", 1)
    assert got["B1"] == got["B2"] == ("B1", 2)
    assert len(got) == 43
