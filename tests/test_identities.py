import itertools
import random

from rxledger.operators.linking import linked_groups
from rxledger.plans.identities import prescriber_identities

COLUMNS = "npi bigint, last_name string, first_name string, city string, state string, specialty string"


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def groups(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_identities_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    # Made-up names over two letters, so that many are close to each other.
    rows = [(rng.randrange(150), "".join(rng.choices("ab", k=rng.randrange(9))) or None, rng.choice(["Jo", "J.O.", "Al", None]),
             rng.choice(["TROY", "RENO"]), rng.choice(["NY", "NV", "TX"]), rng.choice(["Eye care", "EYE-CARE", "Dentist", ""]))
            for _ in range(220)]
    rows += [(900, "Müller-Lee", "Ann", "X", "NY", "D"), (901, "MÜLLERLE", "ANN", "X", "NY", "d"), (902, "MULLERLE", "ANN", "X", "NY", "D"),
             (903, "MULLERL", "ANN", "Y", "NY", "D")]
    letters = lambda text: "".join(c for c in (text or "").upper() if c.isalpha())
    cleaned = [(r[0], letters(r[1]), letters(r[2]), r[3], r[4], letters(r[5])) for r in rows]
    links = [(a[0], b[0]) for a, b in itertools.combinations(cleaned, 2)
             if all(a[1:]) and all(b[1:]) and a[2:] == b[2:] and one_letter_apart(a[1], b[1])]
    want = groups({r[0] for r in rows}, links)
    sizes = {person: sum(p == person for p in want.values()) for person in want.values()}
    got = prescriber_identities(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, got)) == sorted((npi, person, sizes[person]) for npi, person in want.items())
    assert max(sizes.values()) > 5 and want[902] == 900 and want[903] == 903


def test_chains_and_stars(spark):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000)]
    got = {r["id"]: r["group_id"] for r in linked_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 60)} | {i: 1000 for i in range(1001, 1200)}


def test_no_providers(spark):
    assert prescriber_identities(spark.createDataFrame([], COLUMNS)).count() == 0
