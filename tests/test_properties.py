"""SCD2 invariants over random batch sequences (ids, values and NULLs drawn by Hypothesis; all made up)."""

from __future__ import annotations

from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimflow.operators.scd2 import Scd2Spec, current_rows, scd2_apply

SPEC = Scd2Spec(natural_keys=("id",), tracked=("a",), surrogate_key="k", carried=("c",))
OPEN = date(9999, 12, 31)

value = st.one_of(st.none(), st.sampled_from(["x", "y", "X", " x"]))
batch = st.dictionaries(st.sampled_from(["e1", "e2", "e3", "e 4", "E5"]), st.tuples(value, value), max_size=5)


def check(dim_rows, seen):
    keys = [r["k"] for r in dim_rows]
    assert len(keys) == len(set(keys))
    by_id = {}
    for r in dim_rows:
        by_id.setdefault(r["id"], []).append(r)
    assert set(by_id) == seen
    for versions in by_id.values():
        versions.sort(key=lambda r: (r["start_date"], r["k"]))
        assert [r["is_current"] for r in versions].count("Y") == 1
        assert versions[-1]["is_current"] == "Y" and versions[-1]["end_date"] == OPEN
        for a, b in zip(versions, versions[1:]):
            assert a["end_date"] == b["start_date"] and a["is_current"] == "N"


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(batch, min_size=1, max_size=3), st.booleans(), st.integers(1, 4))
def test_invariants_hold_after_every_batch(spark, batches, null_safe, parts):
    spec = SPEC.with_null_safe(null_safe)
    dim, seen = None, set()
    for n, rows in enumerate(batches, 1):
        df = spark.createDataFrame([(i, a, c) for i, (a, c) in rows.items()], "id string, a string, c string")
        dim = scd2_apply(dim, df.repartition(parts), spec, date(2024, n, 1))
        dim = spark.createDataFrame(dim.collect(), dim.schema)
        seen |= set(rows)
        check([r.asDict() for r in dim.collect()], seen)
    if dim is not None and batches[-1]:
        last = spark.createDataFrame([(i, a, c) for i, (a, c) in batches[-1].items()], "id string, a string, c string")
        again = scd2_apply(dim, last, spec, date(2024, 12, 1))
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))
        assert current_rows(dim).count() == len(seen)
