import random
import re

from cartera.operators.identity import identity_links

SCHEMA = "nombre string, identificacion long, tipo_documento string"


def distance(a, b):
    """0 for equal names, 1 for one edit apart, else 2."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return 1 if len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :] else 2


def brute_force(rows):
    names = {}
    for name, number, kind in rows:
        if name is not None and number is not None:
            name = re.sub(" +", " ", name.lower().strip(" "))
            person = (number, (kind is not None, (kind or "").lower().strip(" ")))
            names.setdefault(person, set()).add(name)
    people = sorted(names)
    found = set()
    for i, a in enumerate(people):
        for b in people[i + 1 :]:
            least = min(distance(x, y) for x in names[a] for y in names[b])
            if least < 2:
                found.add((a[0], a[1][1] if a[1][0] else None, b[0], b[1][1] if b[1][0] else None, least))
    return found


def test_links_match_all_pairs(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("abñ 😀", k=rng.randint(0, 6))) for _ in range(300)] + ["Ana Ruiz", "ANA  RUIZ ", "Ana Ruis", "Aña Ruiz", "x" * 500, "x" * 499, None]
    rows = [(rng.choice(names), rng.choice([*range(-60, 60), None]), rng.choice(["CC", " cc", "TI", "", None])) for _ in range(400)]
    found = identity_links(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows)


def test_empty_table(spark):
    assert identity_links(spark.createDataFrame([], SCHEMA)).count() == 0
