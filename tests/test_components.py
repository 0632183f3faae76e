"""Record linkage: connected components against a brute-force union-find."""

import datetime as dt
import random

from tests.helpers import raw
from vitalframe.operators.components import connected_components
from vitalframe.plans.analysis import duplicate_patient_groups
from vitalframe.sources.tables import read_table


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in parent:
        comp[n] = find(n)
    # label by the smallest member
    smallest = {}
    for n, r in comp.items():
        smallest[r] = min(smallest.get(r, n), n)
    return {n: smallest[r] for n, r in comp.items()}


def test_components_random_graph(spark):
    rng = random.Random(3)
    pairs = [(n, f"k{rng.randrange(300)}") for n in range(1, 600) for _ in range(rng.randrange(0, 3))]
    pairs += [(n, "chain%d" % (n // 2)) for n in range(1000, 1100)]  # a long chain of links
    pairs += [(n, "hot") for n in range(2000, 2400)]  # one key shared by many records
    df = spark.createDataFrame(pairs, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(pairs)


def test_duplicate_groups_links_transitively(spark):
    # made-up patients: 1-2 share an email, 2-3 share name and birth date, 4 is alone,
    # 5 has an empty email like 6 (empty emails never link)
    dob = dt.date(1980, 5, 5)
    customers = raw(spark, "customers", [
        {"customer_id": 1, "first_name": "Ann", "last_name": "Lee", "email": " A@X.org", "date_of_birth": dt.date(1970, 1, 1)},
        {"customer_id": 2, "first_name": "Bo", "last_name": "Ng", "email": "a@x.org ", "date_of_birth": dob},
        {"customer_id": 3, "first_name": " bo", "last_name": "NG", "email": "other@x.org", "date_of_birth": dob},
        {"customer_id": 4, "first_name": "Bo", "last_name": "Ng", "email": "z@x.org", "date_of_birth": None},
        {"customer_id": 5, "first_name": "Cy", "last_name": None, "email": "", "date_of_birth": dob},
        {"customer_id": 6, "first_name": "Cy", "last_name": None, "email": " ", "date_of_birth": dob},
    ])
    got = sorted(tuple(r) for r in duplicate_patient_groups(customers).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_duplicate_groups_on_table(spark, sf001):
    customers = read_table(spark, sf001, "customers")
    out = duplicate_patient_groups(customers).collect()
    assert out and all(r.group_size >= 2 and r.group_id <= r.customer_id for r in out)
    sizes = {}
    for r in out:
        sizes[r.group_id] = sizes.get(r.group_id, 0) + 1
    assert all(sizes[r.group_id] == r.group_size for r in out)


SPACES = " \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"


def _norm(s):
    return None if s is None else s.strip(SPACES).replace("İ", "i").lower()


def brute_force_groups(rows):
    pairs = []
    for r in rows:
        e = _norm(r.email)
        if e:
            pairs.append((r.customer_id, "e:" + e))
        f, l = _norm(r.first_name), _norm(r.last_name)
        if f is not None and l is not None and r.date_of_birth is not None:
            pairs.append((r.customer_id, ("n", f, l, r.date_of_birth)))
    comp = union_find(pairs)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    return sorted((n, c, sizes[c]) for n, c in comp.items() if sizes[c] >= 2)


def test_duplicate_groups_match_brute_force(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        customers = read_table(spark, folder, "customers")
        got = sorted(tuple(r) for r in duplicate_patient_groups(customers).collect())
        assert got == brute_force_groups(customers.collect())


def test_long_chain_is_one_component(spark):
    order = list(range(5000))
    random.Random(1).shuffle(order)
    pairs = [(n, i + d) for i, n in enumerate(order) for d in (0, 1)]
    got = connected_components(spark.createDataFrame(pairs, "node long, key long"))
    assert {r.component for r in got.collect()} == {0} and got.count() == 5000


def test_no_memberships(spark):
    assert connected_components(spark.createDataFrame([], "node long, key long")).count() == 0
