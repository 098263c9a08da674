import random
from collections import Counter

import pytest

from cartera.sinks.validity import bring_in, extract_of, read_periods

SCHEMA = "a long, b string"


def test_every_extract_can_be_rebuilt(spark, tmp_path):
    rng, path = random.Random(2), str(tmp_path / "historia")
    rows = [(i % 5 or None, rng.choice(["x", None, " x"])) for i in range(12)]
    extracts = {f"2024-0{n}-01": rng.choices(rows, k=20) for n in range(1, 5)} | {"2024-05-01": [], "2024-06-01": rows}
    for date, data in extracts.items():
        bring_in(spark.createDataFrame(data, SCHEMA), date, path)
    columns = spark.createDataFrame([], SCHEMA).schema
    periods = read_periods(spark, columns, path)
    for date, data in extracts.items():
        assert Counter(map(tuple, extract_of(periods, date).collect())) == Counter(data)
    # One period per stretch with the same count: the next one differs or leaves a gap.
    found = sorted(periods.collect(), key=lambda r: (str(r[:2]), r.desde))
    for one, next_ in zip(found, found[1:], strict=False):
        if one[:2] == next_[:2]:
            gap = (next_.desde.month - one.hasta.month) > 1
            assert one.hasta < next_.desde and (gap or one.filas != next_.filas)

    before = Counter(map(tuple, periods.collect()))
    bring_in(spark.createDataFrame(extracts["2024-06-01"], SCHEMA), "2024-06-01", path)
    assert Counter(map(tuple, read_periods(spark, columns, path).collect())) == before
    bring_in(spark.createDataFrame([(1, "new")], SCHEMA), "2024-06-01", path)
    assert [tuple(r) for r in extract_of(read_periods(spark, columns, path), "2024-06-01").collect()] == [(1, "new")]
    with pytest.raises(ValueError, match="later"):
        bring_in(spark.createDataFrame([], SCHEMA), "2024-03-01", path)
