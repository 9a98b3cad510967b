"""Properties of snapshots and changelogs on random write histories, against a dict model."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators import changelog as cl
from keelson.operators.snapshot import snapshot, snapshot_as_of
from tests.people import writes

score = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([10.0, 86.5, 87.0, 99.5]))
write = st.tuples(
    st.sampled_from([1, 2, 3, -5, 2**60]),
    st.sampled_from(["UPSERT", "UPSERT", "DELETE", "upsert"]),
    st.integers(1, 4),
    score,
)
histories = st.lists(write, min_size=1, max_size=25)


def build(spark, history, copies=True):
    rows = [(k, f"n{k}", 30, s, op, v, i) for i, (k, op, v, s) in enumerate(history)]
    if copies:
        rows += rows[: len(rows) // 3]
    return writes(spark, rows)


def model(history, upto=None):
    state = {}
    ordered = sorted(((v, i, k, op, s) for i, (k, op, v, s) in enumerate(history)), key=lambda t: (t[0], t[1]))
    for v, _, k, op, s in ordered:
        if upto is not None and v > upto:
            continue
        if op == "UPSERT":
            state[k] = s
        elif op == "DELETE":
            state.pop(k, None)
    return state


def as_map(rows):
    return {r["id"]: ("nan" if r["score"] is not None and math.isnan(r["score"]) else r["score"]) for r in rows}


def norm(state):
    return {k: ("nan" if v is not None and math.isnan(v) else v) for k, v in state.items()}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(history=histories)
def test_snapshot_equals_model(spark, history):
    assert as_map(snapshot(build(spark, history)).collect()) == norm(model(history))


@SETTINGS
@given(history=histories)
def test_hot_key_split_changes_nothing(spark, history):
    w = build(spark, history)
    cols = ["_change", "id", "score", "_version", "_seq", "_sub"]
    plain = sorted(map(tuple, cl.changelog(w).select(*cols).fillna(-1.0).collect()), key=str)
    split = sorted(map(tuple, cl.changelog(w, hot_key_rows=1, split_span=2).select(*cols).fillna(-1.0).collect()), key=str)
    assert plain == split


@SETTINGS
@given(history=histories, cut=st.integers(0, 4))
def test_hot_key_split_from_a_cut_changes_nothing(spark, history, cut):
    w = build(spark, history)
    cols = ["_change", "id", "score", "_version", "_seq", "_sub"]
    plain = sorted(map(tuple, cl.changes_between(w, after=cut).select(*cols).fillna(-1.0).collect()), key=str)
    split = cl.changes_between(w, after=cut, hot_key_rows=1, split_span=1).select(*cols).fillna(-1.0)
    assert plain == sorted(map(tuple, split.collect()), key=str)
